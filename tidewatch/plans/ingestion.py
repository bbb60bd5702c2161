"""Ingestion and loading jobs: feed messages to track tables, event files to
the event table, and the topic backlog.

Jobs that write do so below a fresh run folder of the session's work folder
(``spark.checkpoint.dir``) and return what they wrote, read back, so the
result is cut from the lineage and reflects the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.ranking import global_row_number
from tidewatch.operators import loading as ld
from tidewatch.operators.tracks import latest_aircraft, latest_vessels
from tidewatch.session import run_dir
from tidewatch.sources import adsb, ais
from tidewatch.sources import event_files as efiles
from tidewatch.sources.tables import SCHEMAS, latest_value, read_table, table_path

# ---------------------------------------------------------------------------
# Track ingestion
# ---------------------------------------------------------------------------


def write_vessel_tracks(decoded: DataFrame, tracks_path: str, rejects_path: str) -> None:
    """Append accepted frames to the track table (partitioned by day of
    ``received_at``) and refused frames with their reason to the quarantine."""
    # Rows are range-partitioned on (day, ship, time) and sorted inside each
    # file, so row-group statistics let one-ship and time-window reads skip
    # data; the time key splits even one very busy ship across tasks.
    (ais.accepted_frames(decoded).withColumn("day", F.to_date("received_at"))
     .repartitionByRange("day", "mmsi", "received_at").sortWithinPartitions("day", "mmsi", "received_at")
     .write.mode("append").partitionBy("day").parquet(tracks_path))
    ais.rejected_frames(decoded).write.mode("append").parquet(rejects_path)


def ingest_vessel_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode, validate and store landed ship frames; returns the stored tracks."""
    out = run_dir(spark, "vessel-ingest")
    frames = read_table(spark, tables_dir, "ais_frames")
    decoded = ais.decode_frames(frames)
    write_vessel_tracks(decoded, f"{out}/vessel_tracks", f"{out}/vessel_rejects")
    return spark.read.parquet(f"{out}/vessel_tracks").select(*ais.TRACK_COLUMNS)


def ais_frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ship frame ingestion refuses, with the first reason that applies."""
    return ais.rejected_frames(ais.decode_frames(read_table(spark, tables_dir, "ais_frames")))


def publish_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised ship positions as JSON records, also written as JSON lines."""
    out = run_dir(spark, "positions")
    records = ais.position_records(ais.decode_frames(read_table(spark, tables_dir, "ais_frames")))
    records.write.mode("overwrite").parquet(f"{out}/records")
    stored = spark.read.parquet(f"{out}/records")
    stored.select("value").write.mode("overwrite").text(f"{out}/topic")
    return stored


def write_aircraft_tracks(polls: DataFrame, tracks_path: str, quarantine_path: str) -> None:
    """Append accepted state vectors (partitioned by day) and set aside
    unparsable bodies."""
    (adsb.accepted_vectors(polls).withColumn("day", F.to_date("received_at"))
     .repartitionByRange("day", "icao24", "received_at").sortWithinPartitions("day", "icao24", "received_at")
     .write.mode("append").partitionBy("day").parquet(tracks_path))
    (adsb.parse_bodies(polls).where("malformed").select("poll_id", "polled_at", "body")
     .write.mode("append").parquet(quarantine_path))


def ingest_aircraft_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode, validate and store landed aircraft polls; returns stored tracks."""
    out = run_dir(spark, "aircraft-ingest")
    write_aircraft_tracks(read_table(spark, tables_dir, "adsb_polls"), f"{out}/aircraft_tracks",
                          f"{out}/aircraft_quarantine")
    return spark.read.parquet(f"{out}/aircraft_tracks").select(*adsb.TRACK_COLUMNS)


def append_tracks(spark: SparkSession, rows: DataFrame, order: list[str], folder: str, table: str) -> None:
    """Append accepted positions to a track table that the views read, with new ids that rise by ``order``.

    One writer at a time, since ids go on from the largest stored one.
    """
    stored = read_table(spark, folder, table)
    last = stored.agg(F.max("id")).first()[0] or 0
    numbered = global_row_number(rows, [(F.col(c), "asc") for c in order], "id", dtype="long")
    columns = [c for c in SCHEMAS[table].fieldNames() if c not in ("id", "created_at")]
    asset = "mmsi" if "mmsi" in columns else "icao24"
    (numbered.select((F.col("id") + last).alias("id"), *columns, F.current_timestamp().alias("created_at"),
                     F.to_date("received_at").alias("day"))
     .repartitionByRange("day", asset, "received_at").sortWithinPartitions("day", asset, "received_at")
     .write.mode("append").partitionBy("day").parquet(table_path(folder, table)))


def live_positions_from_feeds(spark: SparkSession, tables_dir: str, hours: float = 24, as_of=None) -> DataFrame:
    """Ingest both feeds into track tables, and read every ship's and aircraft's current position from those."""
    out = run_dir(spark, "live-tracks")
    frames, polls = read_table(spark, tables_dir, "ais_frames"), read_table(spark, tables_dir, "adsb_polls")
    if as_of is None:
        as_of = F.greatest(latest_value(spark, tables_dir, ["ais_frames"], "landed_at"),
                           latest_value(spark, tables_dir, ["adsb_polls"], "polled_at"))
    for table in ("vessel_pings", "aircraft_pings"):
        (spark.createDataFrame([], SCHEMAS[table]).withColumn("day", F.to_date("received_at"))
         .write.partitionBy("day").parquet(table_path(out, table)))
    decoded = ais.decode_frames(frames)
    append_tracks(spark, ais.accepted_frames(decoded), ["frame_id"], out, "vessel_pings")
    append_tracks(spark, adsb.accepted_vectors(polls), ["poll_id", "state_index"], out, "aircraft_pings")
    ais.rejected_frames(decoded).write.parquet(f"{out}/vessel_rejects")
    adsb.rejected_polls(polls).write.parquet(f"{out}/aircraft_rejects")
    ships = latest_vessels(read_table(spark, out, "vessel_pings"), as_of, hours)
    planes = latest_aircraft(read_table(spark, out, "aircraft_pings"), as_of, hours)

    def located(df: DataFrame, kind: str, asset: str, name: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(asset).cast("string").alias("asset_id"), F.col(name).alias("name"),
                         "latitude", "longitude", "heading", "received_at")

    return located(ships, "vessel", "mmsi", "vessel_name").unionByName(located(planes, "aircraft", "icao24", "callsign"))


def adsb_poll_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused poll body and state vector, with its first reason."""
    return adsb.rejected_polls(read_table(spark, tables_dir, "adsb_polls"))


def explode_state_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per state vector, before any filtering."""
    return adsb.explode_state_vectors(read_table(spark, tables_dir, "adsb_polls"))


def stream_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition, frames landed but not yet committed."""
    return ld.stream_backlog(read_table(spark, tables_dir, "ais_frames"),
                             read_table(spark, tables_dir, "consumer_commits"))


# ---------------------------------------------------------------------------
# Tables
# ---------------------------------------------------------------------------

TABLE_DDL = {
    "vessel_tracks": ("id BIGINT, mmsi BIGINT, vessel_name STRING, longitude DOUBLE, latitude DOUBLE, "
                      "speed_knots DECIMAL(6,2), heading DECIMAL(6,2), course DECIMAL(6,2), nav_status INT, "
                      "source STRING, received_at TIMESTAMP, created_at TIMESTAMP, event_time TIMESTAMP, "
                      "day DATE", "day"),
    "aircraft_tracks": ("id BIGINT, icao24 STRING, callsign STRING, origin_country STRING, "
                        "longitude DOUBLE, latitude DOUBLE, altitude_m DECIMAL(10,2), "
                        "velocity_ms DECIMAL(8,2), heading DECIMAL(6,2), vertical_rate DECIMAL(8,2), "
                        "squawk STRING, source STRING, received_at TIMESTAMP, created_at TIMESTAMP, "
                        "event_time TIMESTAMP, day DATE", "day"),
    "aoi": ("aoi_name STRING, description STRING, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, "
            "max_lat DOUBLE", None),
    "anomaly_events": ("id BIGINT, aoi_name STRING, date_old STRING, date_new STRING, row_px INT, "
                       "col_px INT, patch_size INT, mean_delta DOUBLE, max_delta DOUBLE, "
                       "ndvi_score DOUBLE, cnn_score DOUBLE, confidence DOUBLE, detected_at TIMESTAMP, "
                       "loaded_at TIMESTAMP", None),
}


def create_tables(spark: SparkSession, location: str, database: str = "tidewatch") -> list[str]:
    """Create the track, area and event tables if absent (Parquet, external
    location); existing tables and their rows are left untouched."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    made = []
    for name, (cols, part) in TABLE_DDL.items():
        partition = f" PARTITIONED BY ({part})" if part else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet{partition} "
                  f"LOCATION '{location}/{name}'")
        made.append(f"{database}.{name}")
    return made


def create_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the tables in a fresh location, fill the area table from the
    area boxes, create again (a no-op) and report each table's row count."""
    out = run_dir(spark, "tables")
    database = "tidewatch_" + out.rsplit("-", 1)[-1][:12]
    names = create_tables(spark, out, database)
    boxes = read_table(spark, tables_dir, "aoi_boxes")
    boxes.select("aoi_name", "description", "min_lon", "min_lat", "max_lon", "max_lat") \
        .write.insertInto(f"{database}.aoi")
    create_tables(spark, out, database)
    counts = [spark.table(n).select(F.lit(n.split(".")[1]).alias("table_name"),
                                    F.lit(n).alias("qualified_name")).groupBy("table_name", "qualified_name")
              .count() for n in names]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    listed = spark.createDataFrame([(n.split(".")[1],) for n in names], "table_name string")
    return (listed.join(result, "table_name", "left")
            .select("table_name", F.coalesce("count", F.lit(0)).alias("rows")))


# ---------------------------------------------------------------------------
# Event files and the event table
# ---------------------------------------------------------------------------

def read_event_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event records of every parsable event file.  Files that do not
    parse are written to a rejects output of the run."""
    files = read_table(spark, tables_dir, "anomaly_files")
    efiles.event_file_rejects(files).write.mode("overwrite").parquet(f"{run_dir(spark, 'event-files')}/rejects")
    return efiles.read_event_records(files)


def event_file_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event files whose content does not parse as a JSON array."""
    return efiles.event_file_rejects(read_table(spark, tables_dir, "anomaly_files"))


def load_new_events(spark: SparkSession, records: DataFrame, table_path: str, stage_path: str) -> DataFrame:
    """Append records whose key the event table lacks; returns the loaded rows.

    The new rows are staged (written) before the append, so the result does
    not change once the append makes their keys known.  One writer at a time.
    """
    table = spark.read.parquet(table_path)
    fresh = ld.new_records(records, table)
    loaded = (ld.assign_ids(fresh, records, table).withColumn("loaded_at", F.current_timestamp())
              .select(*ld.EVENT_COLUMNS))
    loaded.write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    staged.write.mode("append").parquet(table_path)
    return staged


def _copy_events(spark: SparkSession, tables_dir: str, path: str) -> None:
    read_table(spark, tables_dir, "anomaly_events").select(*ld.EVENT_COLUMNS) \
        .write.mode("overwrite").parquet(path)


def load_new_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed load of the event files into a copy of the event table, run
    twice; the second run loads nothing.  Returns the rows of the first run."""
    out = run_dir(spark, "event-load")
    table = f"{out}/anomaly_events"
    _copy_events(spark, tables_dir, table)
    records = efiles.read_event_records(read_table(spark, tables_dir, "anomaly_files"))
    first = load_new_events(spark, records, table, f"{out}/stage-1")
    second = load_new_events(spark, records, table, f"{out}/stage-2")
    if second.limit(1).count():
        raise RuntimeError("a second load of the same files added rows")
    return first.select("aoi_name", "date_old", "date_new", "row_px", "col_px", "patch_size", "mean_delta",
                        "max_delta", "ndvi_score", "cnn_score", "confidence", "detected_at", "id", "loaded_at")


def append_events(spark: SparkSession, records: DataFrame, table_path: str, stage_path: str) -> DataFrame:
    """Append every record (no duplicate check) with new ids and load time."""
    table = spark.read.parquet(table_path)
    rows = ld.assign_ids(records, records, table).withColumn("loaded_at", F.current_timestamp())
    rows.write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    staged.select(*ld.EVENT_COLUMNS).write.mode("append").parquet(table_path)
    return staged


def append_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily reload: append every event-file record to a copy of the table."""
    out = run_dir(spark, "event-append")
    table = f"{out}/anomaly_events"
    _copy_events(spark, tables_dir, table)
    records = efiles.read_event_records(read_table(spark, tables_dir, "anomaly_files"))
    staged = append_events(spark, records, table, f"{out}/stage")
    return staged.select("path", "position", "aoi_name", "date_old", "date_new", "row_px", "col_px",
                         "confidence", "detected_at", "id", "loaded_at")


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event file: parsed flag, records, loaded and skipped by the keyed load."""
    files = read_table(spark, tables_dir, "anomaly_files")
    table = read_table(spark, tables_dir, "anomaly_events")
    records = efiles.read_event_records(files)
    loaded = ld.new_records(records, table).groupBy("path").agg(F.count(F.lit(1)).alias("loaded"))
    parsed = efiles.parse_event_files(files).select(
        "path", "parsed", F.coalesce(F.size("_records"), F.lit(0)).cast("long").alias("records"))
    return (parsed.join(loaded, "path", "left")
            .select("path", "parsed", "records", F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"))
            .withColumn("skipped", F.col("records") - F.col("loaded")))


def write_event_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first-loaded copy of every event as one file per area and date
    pair, write again (replacing, not adding), and read the files back."""
    from tidewatch.operators.events import first_loaded_events
    out = run_dir(spark, "event-files")
    events = first_loaded_events(read_table(spark, tables_dir, "anomaly_events"))
    efiles.write_event_files(events, out)
    efiles.write_event_files(events, out)
    stored = efiles.read_event_file_store(spark, out)
    recs = efiles.read_event_records(stored)
    return recs.select("path", F.col("row_px").alias("row"), F.col("col_px").alias("col"), "confidence",
                       "detected_at")
