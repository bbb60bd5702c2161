"""Ship (AIS) messages: decoding landed frames into track rows.

A frame's payload is parsed against an explicit schema in two steps: the top
level keeps ``MetaData`` and each report as raw JSON text, so key presence
(``ShipName`` present as null versus missing) and empty ``{}`` reports can be
told apart by looking at those texts; the chosen texts are then parsed with
typed schemas.  Four JSON parses per frame in all.  Everything
is a Column expression, so batch and streaming share :func:`decode_frames`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.json_text import with_json

REPORTS = ("PositionReport", "StandardClassBPositionReport", "ExtendedClassBPositionReport")
SOURCE = "aisstream"

ENVELOPE = T.StructType([
    T.StructField("MessageType", T.StringType()),
    T.StructField("MetaData", T.StringType()),
    T.StructField("Message", T.StringType()),
])
MESSAGE = T.StructType([T.StructField(r, T.StringType()) for r in REPORTS])
METADATA = T.StructType([
    T.StructField("MMSI", T.LongType()),
    T.StructField("ShipName", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("time_utc", T.StringType()),
])
REPORT = T.StructType([
    T.StructField("Sog", T.DoubleType()),
    T.StructField("TrueHeading", T.DoubleType()),
    T.StructField("Cog", T.DoubleType()),
    T.StructField("NavigationalStatus", T.IntegerType()),
])
DEC = T.DecimalType(6, 2)

TRACK_COLUMNS = ["frame_id", "mmsi", "vessel_name", "latitude", "longitude", "speed_knots", "heading",
                 "course", "nav_status", "source", "event_time", "received_at"]


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _nonempty_object(text: Column) -> Column:
    """Raw JSON text is an object with at least one key (``{}`` is empty)."""
    return F.coalesce(text.rlike(r'^\s*\{\s*"'), F.lit(False))


def _key_is_null(obj_text: Column, key: str) -> Column:
    """The raw text of a JSON object holds ``key`` with the value null."""
    return F.coalesce(obj_text.rlike(r'"' + key + r'"\s*:\s*null'), F.lit(False))


def _has_key(obj_text: Column, key: str) -> Column:
    return F.coalesce(obj_text.rlike(r'"' + key + r'"\s*:'), F.lit(False))


def parse_feed_time(text: Column) -> Column:
    """Feed time text to a UTC timestamp, or null.

    Accepts ``yyyy-MM-dd HH:mm:ss[.fraction] +0000 UTC`` and ISO-8601 with an
    offset or ``Z``; fractions beyond microseconds are cut.
    """
    pat = r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d+))?\s*(?:(Z)|([+-]\d{2}):?(\d{2}))?(?:\s*UTC)?\s*$"
    ok = text.rlike(pat)
    frac = F.rpad(F.substring(F.regexp_extract(text, pat, 3), 1, 6), 6, "0")
    zone = F.when(F.regexp_extract(text, pat, 5) != "",
                  F.concat(F.regexp_extract(text, pat, 5), F.lit(":"), F.regexp_extract(text, pat, 6)))
    zone = F.when(F.regexp_extract(text, pat, 4) == "Z", F.lit("+00:00")).otherwise(zone)
    norm = F.concat(F.regexp_extract(text, pat, 1), F.lit("T"), F.regexp_extract(text, pat, 2),
                    F.lit("."), frac, zone)
    return F.when(ok & zone.isNotNull(),
                  F.try_to_timestamp(norm, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


def barrier(c: Column) -> Column:
    """``c`` unchanged, but marked non-deterministic.

    A filter on such a column stays above the projection that computes it.
    Without this, Catalyst pushes a filter on ``reason`` below the projection
    and inlines the whole decoding into the predicate, so every frame's JSON
    is parsed again there (about eight times slower).
    """
    return F.when(F.spark_partition_id() >= 0, c)


def _fits(value: Column, dtype: T.DecimalType) -> Column:
    return value.isNull() | value.try_cast(dtype).isNotNull()


def decode_frames(frames: DataFrame) -> DataFrame:
    """Every frame with its decoded fields and the first reject reason (or null).

    Reasons, in order: malformed, no_report, bad_mmsi, null_name,
    bad_position, overflow.
    """
    df = with_json(frames, "payload", ENVELOPE, "_env")
    malformed = F.col("_env").isNull()
    msg = F.from_json(F.col("_env.Message"), MESSAGE)
    df = df.withColumn("_msg", msg)
    report_text = F.coalesce(*[F.when(_nonempty_object(F.col("_msg." + r)), F.col("_msg." + r))
                               for r in REPORTS])
    df = (df.withColumn("_rep_text", report_text)
          .withColumn("_meta", F.from_json(F.col("_env.MetaData"), METADATA))
          .withColumn("_rep", F.from_json(F.col("_rep_text"), REPORT)))
    mmsi = F.col("_meta.MMSI")
    meta_text = F.col("_env.MetaData")
    name_present = _has_key(meta_text, "ShipName")
    lat, lon = F.col("_meta.latitude"), F.col("_meta.longitude")
    sog, hdg, cog = F.col("_rep.Sog"), F.col("_rep.TrueHeading"), F.col("_rep.Cog")
    overflow = ~(_fits(sog, DEC) & _fits(hdg, DEC) & _fits(cog, DEC))
    reason = (F.when(malformed, "malformed")
              .when(F.col("_rep_text").isNull(), "no_report")
              .when(mmsi.isNull() | (mmsi == 0), "bad_mmsi")
              .when(_key_is_null(meta_text, "ShipName"), "null_name")
              .when(lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0), "bad_position")
              .when(overflow, "overflow"))
    name = F.when(name_present, strip_ws(F.col("_meta.ShipName"))).otherwise(F.lit(""))
    return df.select(
        "frame_id", "topic", "partition_no", "frame_offset", "landed_at",
        mmsi.alias("mmsi"), name.alias("vessel_name"), lat.alias("latitude"), lon.alias("longitude"),
        sog.try_cast(DEC).alias("speed_knots"),
        hdg.try_cast(DEC).alias("heading"), cog.try_cast(DEC).alias("course"),
        F.col("_rep.NavigationalStatus").alias("nav_status"), F.lit(SOURCE).alias("source"),
        parse_feed_time(F.col("_meta.time_utc")).alias("event_time"),
        F.col("_meta.time_utc").alias("time_text"),
        F.col("landed_at").alias("received_at"), barrier(reason).alias("reason"),
        F.coalesce(overflow, F.lit(False)).alias("overflow"))


def accepted_frames(decoded: DataFrame) -> DataFrame:
    """Track rows of the frames ingestion accepts (redeliveries stay)."""
    return decoded.where(F.col("reason").isNull()).select(*TRACK_COLUMNS)


def rejected_frames(decoded: DataFrame) -> DataFrame:
    """One row per refused frame with the first reason that applies."""
    return decoded.where(F.col("reason").isNotNull()).select("frame_id", "partition_no", "frame_offset",
                                                             "reason")


def position_records(decoded: DataFrame) -> DataFrame:
    """Normalised ship positions as JSON records, for downstream consumers.

    Published before storage, so the position check does not apply: frames
    with a 0 coordinate are still published.
    """
    ok = decoded.where(F.col("reason").isNull()
                       | ((F.col("reason") == "bad_position") & ~F.col("overflow")))
    ts = F.coalesce(F.col("time_text"),
                    F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    rec = F.struct("mmsi", "vessel_name", "latitude", "longitude", "speed_knots", "heading", "course",
                   "nav_status", ts.alias("timestamp"), "source")
    return ok.select("frame_id", F.to_json(rec, {"ignoreNullFields": "false"}).alias("value"))
