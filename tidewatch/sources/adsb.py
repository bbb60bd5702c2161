"""Aircraft (ADS-B) poll responses: state vectors to track rows.

A poll body is ``{"time": ..., "states": [[17 slots], ...]}``.  The states are
taken as raw text, exploded with their index, and parsed one by one, and each
slot is read by position with ``try_cast``.  So a short vector, a state that is no
array or a value of the wrong type gives nulls and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.json_text import RAW_LIST, with_json
from tidewatch.sources.ais import barrier, strip_ws

SOURCE = "opensky"

# The seventeen state-vector slots, in wire order.
SLOTS = ["icao24", "callsign", "origin_country", "time_position", "last_contact", "longitude",
         "latitude", "baro_altitude", "on_ground", "velocity", "true_track", "vertical_rate",
         "sensors", "geo_altitude", "squawk", "spi", "position_source"]

BODY = T.StructType([T.StructField("states", T.StringType())])

TRACK_COLUMNS = ["poll_id", "state_index", "icao24", "callsign", "origin_country", "latitude", "longitude",
                 "altitude_m", "velocity_ms", "heading", "vertical_rate", "squawk", "source", "event_time",
                 "received_at"]

DECIMALS = {"altitude_m": T.DecimalType(10, 2), "velocity_ms": T.DecimalType(8, 2),
            "heading": T.DecimalType(6, 2), "vertical_rate": T.DecimalType(8, 2)}


def parse_bodies(polls: DataFrame) -> DataFrame:
    """Polls with the parsed body and a ``malformed`` flag."""
    df = with_json(polls, "body", BODY, "_b")
    return df.withColumn("malformed", barrier(F.col("_b").isNull()))


def _slot(i: int) -> Column:
    return F.try_element_at(F.col("_v"), F.lit(i + 1))


def _epoch(c: Column) -> Column:
    return F.timestamp_seconds(c.try_cast(T.DecimalType(20, 6)))


def explode_state_vectors(polls: DataFrame) -> DataFrame:
    """One typed row per state vector of each well-formed body, before filtering."""
    parsed = parse_bodies(polls).where(~F.col("malformed"))
    ex = parsed.select("poll_id", "polled_at", F.posexplode(F.from_json("_b.states", RAW_LIST)).alias("state_index", "_raw"))
    ex = ex.withColumn("_v", F.from_json("_raw", RAW_LIST))
    s = {name: _slot(i) for i, name in enumerate(SLOTS)}
    return ex.select(
        "poll_id", "polled_at", F.col("state_index").cast("int").alias("state_index"),
        s["icao24"].alias("icao24"), s["callsign"].alias("callsign"),
        s["origin_country"].alias("origin_country"),
        _epoch(s["time_position"]).alias("time_position"), _epoch(s["last_contact"]).alias("last_contact"),
        *[s[n].try_cast("double").alias(n) for n in ("longitude", "latitude", "baro_altitude")],
        s["on_ground"].try_cast("boolean").alias("on_ground"),
        *[s[n].try_cast("double").alias(n) for n in ("velocity", "true_track", "vertical_rate",
                                                     "geo_altitude")],
        s["squawk"].alias("squawk"), s["spi"].try_cast("boolean").alias("spi"),
        s["position_source"].try_cast("int").alias("position_source"))


def classify_vectors(vectors: DataFrame) -> DataFrame:
    """Normalised candidates with the first reject reason (or null).

    Reasons, in order: no_id, no_position, on_ground, overflow.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    values = {"altitude_m": F.col("baro_altitude"), "velocity_ms": F.col("velocity"),
              "heading": F.col("true_track"), "vertical_rate": F.col("vertical_rate")}
    fits = F.lit(True)
    for name, v in values.items():
        fits = fits & (v.isNull() | v.try_cast(DECIMALS[name]).isNotNull())
    reason = (F.when(F.col("icao24").isNull(), "no_id")
              .when(lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0), "no_position")
              .when(F.coalesce(F.col("on_ground"), F.lit(False)), "on_ground")
              .when(~fits, "overflow"))
    return vectors.select(
        "poll_id", "state_index", strip_ws(F.col("icao24")).alias("icao24"),
        F.coalesce(strip_ws(F.col("callsign")), F.lit("")).alias("callsign"),
        "origin_country", "latitude", "longitude",
        *[v.try_cast(DECIMALS[n]).alias(n) for n, v in values.items()],
        "squawk", F.lit(SOURCE).alias("source"), F.col("time_position").alias("event_time"),
        F.col("polled_at").alias("received_at"), barrier(reason).alias("reason"))


def accepted_vectors(polls: DataFrame) -> DataFrame:
    """Track rows of the state vectors ingestion accepts."""
    return classify_vectors(explode_state_vectors(polls)).where(F.col("reason").isNull()) \
        .select(*TRACK_COLUMNS)


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Refused bodies (state_index -1, 'malformed') and refused state vectors."""
    bad_bodies = (parse_bodies(polls).where(F.col("malformed"))
                  .select("poll_id", F.lit(-1).alias("state_index"), F.lit("malformed").alias("reason")))
    bad_vectors = (classify_vectors(explode_state_vectors(polls)).where(F.col("reason").isNotNull())
                   .select("poll_id", "state_index", "reason"))
    return bad_bodies.unionByName(bad_vectors)
