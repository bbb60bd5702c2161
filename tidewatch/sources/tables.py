"""Schemas of the stored tables and a reader that applies them.

Every table is read with an explicit schema; nothing is inferred.  Track
decimals stay decimals on read; analytics cast them to double where they use
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampType()
STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "vessel_pings": _schema(
        ("id", LONG), ("mmsi", LONG), ("vessel_name", STR), ("longitude", DBL),
        ("latitude", DBL), ("speed_knots", T.DecimalType(6, 2)),
        ("heading", T.DecimalType(6, 2)), ("course", T.DecimalType(6, 2)),
        ("nav_status", INT), ("source", STR), ("received_at", TS), ("created_at", TS)),
    "aircraft_pings": _schema(
        ("id", LONG), ("icao24", STR), ("callsign", STR), ("origin_country", STR),
        ("longitude", DBL), ("latitude", DBL), ("altitude_m", T.DecimalType(10, 2)),
        ("velocity_ms", T.DecimalType(8, 2)), ("heading", T.DecimalType(6, 2)),
        ("vertical_rate", T.DecimalType(8, 2)), ("squawk", STR), ("source", STR),
        ("received_at", TS), ("created_at", TS)),
    "ais_frames": _schema(
        ("frame_id", LONG), ("topic", STR), ("partition_no", INT),
        ("frame_offset", LONG), ("landed_at", TS), ("payload", STR)),
    "adsb_polls": _schema(("poll_id", LONG), ("polled_at", TS), ("body", STR)),
    "consumer_commits": _schema(
        ("group_id", STR), ("topic", STR), ("partition_no", INT),
        ("committed_offset", LONG), ("committed_at", TS)),
    "scene_catalog": _schema(
        ("product_id", STR), ("product_name", STR), ("collection", STR),
        ("product_type", STR), ("sensing_start", TS), ("publication_date", TS),
        ("footprint", STR), ("content_length", LONG), ("cloud_cover", DBL)),
    "scene_archives": _schema(
        ("path", STR), ("modified_at", TS), ("size_bytes", LONG),
        ("members", T.ArrayType(STR))),
    "aoi_boxes": _schema(
        ("aoi_name", STR), ("description", STR), ("min_lon", DBL), ("min_lat", DBL),
        ("max_lon", DBL), ("max_lat", DBL)),
    "raster_grids": _schema(
        ("aoi_name", STR), ("scene_date", STR), ("band", STR), ("epsg", INT),
        ("width", INT), ("height", INT), ("transform", T.ArrayType(DBL)),
        ("nodata", DBL)),
    "band_tiles": _schema(
        ("aoi_name", STR), ("scene_date", STR), ("band", STR), ("row_px", INT),
        ("col_px", INT), ("height", INT), ("width", INT),
        ("pixels", T.ArrayType(DBL))),
    "anomaly_events": _schema(
        ("id", LONG), ("aoi_name", STR), ("date_old", STR), ("date_new", STR),
        ("row_px", INT), ("col_px", INT), ("patch_size", INT), ("mean_delta", DBL),
        ("max_delta", DBL), ("ndvi_score", DBL), ("cnn_score", DBL),
        ("confidence", DBL), ("detected_at", TS), ("loaded_at", TS)),
    "anomaly_files": _schema(("path", STR), ("modified_at", TS), ("content", STR)),
}
# Scenes as they were delivered, before reprojection and clipping.
SCHEMAS |= {"scene_grids": SCHEMAS["raster_grids"], "scene_tiles": SCHEMAS["band_tiles"]}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """All times in the library are UTC: pin the session time zone, which
    governs how timestamps are formatted and parsed."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


TILE_ROWS = 128


def read_few_tiles_at_once(spark: SparkSession) -> None:
    """Parquet is read in batches of 4096 rows by default.  With a tile of pixels in each
    row, one batch takes gigabytes of a task's memory, so the session reads fewer rows."""
    size = "spark.sql.parquet.columnarReaderBatchSize"
    if int(spark.conf.get(size, "4096")) > TILE_ROWS:
        spark.conf.set(size, str(TILE_ROWS))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``base_dir`` with its declared schema (the
    session time zone is set to UTC, the library's time zone)."""
    use_utc(spark)
    if name in ("band_tiles", "scene_tiles"):
        read_few_tiles_at_once(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def latest_value(spark: SparkSession, base_dir: str, names: list[str], column: str = "received_at") -> Column:
    """The largest ``column`` (a time) over some tables, as a literal.

    One number per table is fetched; with Parquet aggregate pushdown it comes from
    the file footers.  As a literal, it lets time-window filters reach the scan
    (row-group statistics and day partitions).
    """
    values = [read_table(spark, base_dir, n).agg(F.unix_micros(F.max(column))).first()[0] for n in names]
    return F.timestamp_micros(F.lit(max((v for v in values if v is not None), default=None)).cast("long"))


def coerce_times(df: DataFrame, columns: list[str]) -> DataFrame:
    """Time columns as UTC timestamps: text is parsed (ISO-8601, with or
    without an offset), and a value that cannot be read becomes null."""
    out = df
    for c in columns:
        if c in df.columns and not isinstance(df.schema[c].dataType, T.TimestampType):
            out = out.withColumn(c, F.try_to_timestamp(F.col(c).cast("string")))
    return out


def read_tracks(spark: SparkSession, base_dir: str, name: str = "vessel_pings",
                time_columns: tuple[str, ...] = ("received_at", "created_at")) -> DataFrame:
    """A track table with its time columns as UTC timestamps (bad values null)."""
    return coerce_times(read_table(spark, base_dir, name), list(time_columns))
