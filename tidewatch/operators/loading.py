"""Loading event records into the event table, and the topic backlog.

The keyed load checks existence for all records at once, with one anti-join
on the event key rather than one lookup per event.  New ids are deterministic: the largest
existing id plus a per-file offset plus the record's position, so recomputing
a lost partition gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EVENT_KEY = ["aoi_name", "date_old", "date_new", "row_px", "col_px"]
EVENT_COLUMNS = ["id", "aoi_name", "date_old", "date_new", "row_px", "col_px", "patch_size", "mean_delta",
                 "max_delta", "ndvi_score", "cnn_score", "confidence", "detected_at", "loaded_at"]


def _key_match(left: str, right: str) -> Column:
    cond = None
    for k in EVENT_KEY:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def first_copies(records: DataFrame) -> DataFrame:
    """The first record (lowest path, then position) of every event key."""
    cols = [c for c in records.columns if c not in EVENT_KEY]
    packed = F.struct(F.col("path").alias("path"), F.col("position").alias("position"),
                      *[F.col(c).alias(c) for c in cols if c not in ("path", "position")])
    best = records.groupBy(*EVENT_KEY).agg(F.min(packed).alias("_b"))
    return best.select(*EVENT_KEY, *[F.col("_b." + c).alias(c) for c in cols])


def new_records(records: DataFrame, table: DataFrame) -> DataFrame:
    """Records whose key the table lacks, first copy per key."""
    keys = table.select(*EVENT_KEY)
    return first_copies(records).alias("r").join(keys.alias("t"), _key_match("r", "t"), "left_anti")


def assign_ids(records: DataFrame, all_records: DataFrame, table: DataFrame) -> DataFrame:
    """Give records new ids above every existing id, stable across recomputation.

    ``id = max(existing id) + offset(file) + position + 1``, where a file's
    offset is the number of records in the files before it.  The window runs
    over one row per file, not per record.
    """
    max_id = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    per_file = all_records.groupBy("path").agg((F.max("position") + 1).alias("_n"))
    offsets = per_file.select(
        "path", (F.sum("_n").over(Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    return (records.join(offsets, "path").crossJoin(max_id)
            .withColumn("id", (F.col("_m") + F.coalesce(F.col("_off"), F.lit(0)) + F.col("position") + 1)
                        .cast("long"))
            .drop("_m", "_off"))


def stream_backlog(frames: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group and partition: end offset, committed offset, lag."""
    ends = frames.groupBy("topic", "partition_no").agg((F.max("frame_offset") + 1).alias("end_offset"))
    committed = commits.groupBy("group_id", "topic", "partition_no").agg(
        F.max("committed_offset").alias("committed_offset"))
    groups = commits.select("group_id", "topic").distinct()
    return (groups.join(ends, "topic")
            .join(committed, ["group_id", "topic", "partition_no"], "left")
            .select("group_id", "topic", "partition_no", "end_offset",
                    F.coalesce("committed_offset", F.lit(0)).cast("long").alias("committed_offset"))
            .withColumn("lag", F.col("end_offset") - F.col("committed_offset")))
