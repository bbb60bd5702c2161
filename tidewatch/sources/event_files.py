"""Detector event files: one JSON array per area and date pair.

Reading: each element of a file's array is parsed on its own against an explicit
schema, so one that is no record gives nulls and leaves the others alone; area and
dates come from the path ``anomalies/<aoi_name>/anomalies_<old>_vs_<new>.json``.

Writing: files are laid out as ``<root>/aoi_name=<aoi>/file=anomalies_<old>_vs_<new>.json/``
through Spark's partitioned text writer with dynamic partition overwrite, so
writing a pair replaces that pair's file and leaves every other pair alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.json_text import RAW_LIST, with_json
from tidewatch.sources.ais import barrier

RECORD = T.StructType([
    T.StructField("row", T.IntegerType()), T.StructField("col", T.IntegerType()),
    T.StructField("patch_size", T.IntegerType()), T.StructField("mean_delta", T.DoubleType()),
    T.StructField("max_delta", T.DoubleType()), T.StructField("ndvi_score", T.DoubleType()),
    T.StructField("cnn_score", T.DoubleType()), T.StructField("confidence", T.DoubleType()),
    T.StructField("detected_at", T.StringType()),
])
PATH_PATTERN = r"anomalies/([^/]+)/anomalies_(.*)_vs_(.*)\.json$"

RECORD_COLUMNS = ["path", "position", "aoi_name", "date_old", "date_new", "row_px", "col_px", "patch_size",
                  "mean_delta", "max_delta", "ndvi_score", "cnn_score", "confidence", "detected_at"]


def parse_event_files(files: DataFrame) -> DataFrame:
    """Files with ``_records`` (the array's elements as text, or null) and ``parsed`` flag."""
    return with_json(files, "content", RAW_LIST, "_records").withColumn("parsed", barrier(F.col("_records").isNotNull()))


def read_event_records(files: DataFrame) -> DataFrame:
    """One typed record per element of each parsable file, keyed by (path, position)."""
    df = parse_event_files(files).where("parsed")
    ex = df.select("path", F.posexplode("_records").alias("position", "_raw")).withColumn("r", F.from_json("_raw", RECORD))
    return ex.select(
        "path", F.col("position").cast("int").alias("position"),
        F.regexp_extract("path", PATH_PATTERN, 1).alias("aoi_name"),
        F.regexp_extract("path", PATH_PATTERN, 2).alias("date_old"),
        F.regexp_extract("path", PATH_PATTERN, 3).alias("date_new"),
        F.col("r.row").alias("row_px"), F.col("r.col").alias("col_px"),
        F.col("r.patch_size").alias("patch_size"), F.col("r.mean_delta").alias("mean_delta"),
        F.col("r.max_delta").alias("max_delta"), F.col("r.ndvi_score").alias("ndvi_score"),
        F.col("r.cnn_score").alias("cnn_score"), F.col("r.confidence").alias("confidence"),
        F.try_to_timestamp(F.col("r.detected_at")).alias("detected_at"))


def event_file_rejects(files: DataFrame) -> DataFrame:
    """Files whose content is not a JSON array."""
    return parse_event_files(files).where(~F.col("parsed")).select("path", "modified_at")


def event_file_contents(events: DataFrame) -> DataFrame:
    """One row per (area, date pair): the JSON array text of its events, best
    confidence first.  A file holds all of one pair's events by definition."""
    rec = F.struct(
        (-F.coalesce(F.col("confidence"), F.lit(float("-inf")))).alias("_order"),
        F.col("row_px").alias("row"), F.col("col_px").alias("col"), "patch_size", "mean_delta",
        "max_delta", "ndvi_score", "cnn_score", "confidence",
        F.date_format("detected_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("detected_at"))
    grouped = events.groupBy("aoi_name", "date_old", "date_new").agg(
        F.array_sort(F.collect_list(rec)).alias("_recs"))
    content = F.to_json(F.transform("_recs", lambda r: r.dropFields("_order")),
                        {"ignoreNullFields": "false"})
    return grouped.select(
        "aoi_name", F.concat(F.lit("anomalies_"), F.col("date_old"), F.lit("_vs_"), F.col("date_new"),
                             F.lit(".json")).alias("file"), content.alias("content"))


def write_event_files(events: DataFrame, root: str) -> None:
    """Write one file per area and date pair, replacing only those pairs.

    Pairs without events get no file; an empty input writes nothing.  Pass
    staged (written) events when they are costly to compute, since the
    emptiness check and the write each evaluate the input.
    """
    contents = event_file_contents(events)
    if contents.isEmpty():
        return
    # One row per file after the grouping, so each partition folder gets one part file.
    (contents.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("aoi_name", "file").text(root))


def read_event_file_store(spark: SparkSession, root: str) -> DataFrame:
    """Files written by :func:`write_event_files` as (path, modified_at, content)."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField("aoi_name", T.StringType()),
                           T.StructField("file", T.StringType())])
    df = spark.read.schema(schema).option("wholetext", "true").text(root)
    return df.select(F.concat(F.lit("anomalies/"), "aoi_name", F.lit("/"), "file").alias("path"),
                     F.col("_metadata.file_modification_time").alias("modified_at"),
                     F.col("value").alias("content"))
