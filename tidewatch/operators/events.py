"""Change-event operators: placing events on the map, correlating them with
nearby traffic, priorities, ranking, summaries and the written assessment.

The correlation is a distance join made into an equi-join on grid cells
(:func:`tidewatch.functions.geo.distance_join`), aggregated per event before
it is joined back, so no per-event loop and no cross join is needed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.geo import EARTH_RADIUS_KM, circle_cells, distance_join, haversine_km, point_cell

PRIORITIES = ("URGENT", "HIGH", "MEDIUM", "LOW")
DEFAULT_PATCH = 512
SCENE_PATCHES = 24  # event pixel offsets assume a scene 24 patches wide


# ---------------------------------------------------------------------------
# Column helpers
# ---------------------------------------------------------------------------

def patch_or_default(col: str = "patch_size", default: int = DEFAULT_PATCH) -> Column:
    """Patch size, or ``default`` when null or 0."""
    p = F.col(col)
    return F.when(p.isNull() | (p == 0), F.lit(default)).otherwise(p)


def parse_scene_date(col) -> Column:
    """A scene date text as a timestamp: ``yyyyMMdd`` or ``yyyy-M-d``; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(c, F.lit("yyyyMMdd")))
            .when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_timestamp(c, F.lit("yyyy-M-d"))))


def display_date(col) -> Column:
    """``yyyy-MM-dd`` for a readable scene date, else ``N/A``."""
    return F.coalesce(F.date_format(parse_scene_date(col), "yyyy-MM-dd"), F.lit("N/A"))


def anomaly_id(date_col: str = "date_new", row_col: str = "row_px", col_col: str = "col_px") -> Column:
    """Readable id ``ANO-<yyyyMMdd>-<row>-<col>``; null date gives ``unknown``,
    unreadable text its first 10 characters without dashes."""
    d = F.col(date_col)
    ymd = F.regexp_extract(d, r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", 0)
    part = (F.when(d.isNull(), F.lit("unknown"))
            .when(d.rlike(r"^[0-9]{8}$"), d)
            .when(ymd != "", F.concat(F.regexp_extract(d, r"^([0-9]{4})-", 1),
                                      F.lpad(F.regexp_extract(d, r"^[0-9]{4}-([0-9]{1,2})-", 1), 2, "0"),
                                      F.lpad(F.regexp_extract(d, r"-([0-9]{1,2})$", 1), 2, "0")))
            .otherwise(F.regexp_replace(F.substring(d, 1, 10), "-", "")))
    return F.concat(F.lit("ANO-"), part, F.lit("-"), F.col(row_col).cast("string"), F.lit("-"),
                    F.col(col_col).cast("string"))


def priority(confidence: Column, n_assets: Column) -> Column:
    """URGENT / HIGH / MEDIUM / LOW from confidence and nearby asset count."""
    c, n = confidence, n_assets
    return (F.when((c >= 0.65) & (n >= 2), "URGENT")
            .when((c >= 0.65) | ((c >= 0.55) & (n >= 1)), "HIGH")
            .when(c >= 0.45, "MEDIUM").otherwise("LOW"))


def priority_rank(col: str = "priority") -> Column:
    return (F.when(F.col(col) == "URGENT", 0).when(F.col(col) == "HIGH", 1)
            .when(F.col(col) == "MEDIUM", 2).when(F.col(col) == "LOW", 3).otherwise(4))


def ranked_order(id_col: str = "event_id") -> list[Column]:
    """Priority, then confidence descending (nulls last), then id."""
    return [priority_rank(), F.col("confidence").desc_nulls_last(), F.col(id_col).asc()]


# ---------------------------------------------------------------------------
# Event table operators
# ---------------------------------------------------------------------------

EVENT_NUMBERS = ["row_px", "col_px", "patch_size", "mean_delta", "max_delta", "ndvi_score", "cnn_score",
                 "confidence"]
EVENT_TIMES = ["detected_at", "loaded_at", "created_at"]


def normalize_events(df: DataFrame) -> DataFrame:
    """Event query results made uniform: lower-case column names; the numeric
    columns as doubles and the time columns as timestamps, with unreadable
    values as null.  Columns that are absent are left absent."""
    out = df.toDF(*[c.lower() for c in df.columns])
    for c in EVENT_NUMBERS:
        if c in out.columns:
            out = out.withColumn(c, F.col(c).cast("string").try_cast("double"))
    for c in EVENT_TIMES:
        if c in out.columns:
            out = out.withColumn(c, F.try_to_timestamp(F.col(c).cast("string")))
    return out


def typed_events(events: DataFrame) -> DataFrame:
    """Every event with its scene dates as dates and its numbers as doubles.

    Unreadable dates and NaN become null.
    """
    def number(name: str) -> Column:
        value = F.col(name).cast("double")
        return F.when(~F.isnan(value), value).alias(name)

    def day(name: str) -> Column:
        text = F.regexp_replace(name, r"^\s+|\s+$", "")
        return parse_scene_date(text).cast("date").alias(name)

    return events.select(F.col("id").alias("event_id"), "aoi_name", day("date_old"), day("date_new"),
                         *[number(c) for c in ("row_px", "col_px", "patch_size", "mean_delta", "max_delta",
                                               "ndvi_score", "cnn_score", "confidence")], "detected_at")


def anomaly_centers(events: DataFrame, boxes: DataFrame, default_patch: int = DEFAULT_PATCH,
                    scene_patches: int = SCENE_PATCHES) -> DataFrame:
    """Map position and readable id of every event.

    The scene is taken as ``scene_patches`` patches wide inside its area's box;
    an event whose area has no box gets a null position.
    """
    p = patch_or_default(default=default_patch)

    def frac(x: str) -> Column:
        v = (F.col(x) + p / 2.0) / (F.lit(float(scene_patches)) * p)
        return F.least(F.lit(1.0), F.greatest(F.lit(0.0), v))

    b = boxes.select("aoi_name", "min_lon", "min_lat", "max_lon", "max_lat")
    df = events.join(b, "aoi_name", "left")
    return df.select(
        F.col("id").alias("event_id"), anomaly_id().alias("anomaly_id"),
        (F.col("max_lat") - frac("row_px") * (F.col("max_lat") - F.col("min_lat"))).alias("lat"),
        (F.col("min_lon") + frac("col_px") * (F.col("max_lon") - F.col("min_lon"))).alias("lon"),
        p.alias("patch_size"))


def nearby_assets(centres: DataFrame, assets: DataFrame, radius_km: float = 20.0) -> DataFrame:
    """Every (event, asset) pair within ``radius_km``; each pair once."""
    pairs = distance_join(centres.select("event_id", "lat", "lon"),
                          assets.select("kind", "asset_id", "latitude", "longitude", "received_at"),
                          radius_km)
    return pairs.select("event_id", "kind", "asset_id", "distance_km", "received_at")


def correlated_events(events: DataFrame, centres: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per event, matched or not, scored by the activity around it.

    Pairs are aggregated per event id first (partial aggregation), then joined
    back to the events; the event id, not the readable id, is the key.
    """
    activity = pairs.groupBy("event_id").agg(
        F.count_if(F.col("kind") == "vessel").alias("nearby_vessels"),
        F.count_if(F.col("kind") == "aircraft").alias("nearby_aircraft"),
        F.min("distance_km").alias("_nearest"),
        F.max("received_at").alias("last_activity"))
    ev = events.select(F.col("id").alias("event_id"), "confidence", "mean_delta", "cnn_score",
                       "ndvi_score", "date_old", "date_new", "row_px", "col_px")
    df = (ev.join(centres, "event_id")
          .join(activity, "event_id", "left"))
    nv = F.coalesce(F.col("nearby_vessels"), F.lit(0)).cast("long")
    na = F.coalesce(F.col("nearby_aircraft"), F.lit(0)).cast("long")
    return df.select(
        "event_id", "anomaly_id", priority(F.col("confidence"), nv + na).alias("priority"),
        F.lit("NEW").alias("status"), "confidence", F.col("mean_delta").alias("ndvi_delta"),
        "cnn_score", "ndvi_score", display_date("date_old").alias("date_old"),
        display_date("date_new").alias("date_new"), "lat", "lon", "row_px", "col_px",
        F.col("patch_size").cast("int").alias("patch_size"),
        nv.alias("nearby_vessels"), na.alias("nearby_aircraft"),
        F.round("_nearest", 2).alias("nearest_km"), "last_activity")


def activity_in_window(events: DataFrame, centres: DataFrame, positions: DataFrame, radius_km: float = 20.0,
                       group_rows: int = 500_000) -> DataFrame:
    """Ships and aircraft around every event between its two scene dates.

    ``positions`` has ``kind, asset_id, latitude, longitude, received_at``, and every one of them counts.  Events at
    the same place and time are searched once.  A place belongs to one area, a square a few radii wide, and a position
    to every area with a place whose circle touches its grid cell, so places need only look at their own area.  Areas are
    searched in groups of about ``group_rows`` positions.  All positions of an asset are in one group, which makes its
    counts sums; only an asset with more positions than that has several groups, and is brought together by its name.
    """
    place, asset, group = ["lat", "lon", "since", "until"], ["kind", "asset_id"], ["_area", "_lane", "_busy"]
    dated = events.select(F.col("id").alias("event_id"), F.unix_micros(parse_scene_date("date_old")).alias("since"),
                          F.unix_micros(parse_scene_date("date_new") + F.expr("INTERVAL 1 DAY")).alias("until"))
    dated = dated.join(centres.select("event_id", "lat", "lon"), "event_id")
    searched = (dated.select(*place).where("lat IS NOT NULL AND lon IS NOT NULL AND since < until").distinct()
                .withColumn("_area", point_cell("lat", "lon", 5 * radius_km)))
    # At most one row for each cell of the globe that an area can see, however many events there are.
    cells = (searched.withColumn("_cell", F.explode(circle_cells("lat", "lon", radius_km)))
             .groupBy("_cell", "_area").agg(F.min("since").alias("_from"), F.max("until").alias("_to")))
    placed = (positions.where("latitude IS NOT NULL AND longitude IS NOT NULL")
              .select(*asset, "latitude", "longitude", F.unix_micros("received_at").alias("at"),
                      point_cell("latitude", "longitude", radius_km).alias("_cell"))
              .join(F.broadcast(cells), "_cell").where("at >= _from AND at < _to").drop("_cell", "_from", "_to"))

    sizes = placed.groupBy("_area", *asset).agg(F.count("*").alias("_n"))
    lanes = sizes.groupBy("_area").agg(F.ceil(F.sum("_n") / group_rows).alias("_lanes"))
    busy = sizes.where(F.col("_n") > group_rows).select("_area", *asset, F.ceil(F.col("_n") / group_rows).alias("_slices"))
    dealt = placed.join(F.broadcast(lanes), "_area").join(F.broadcast(busy), ["_area", *asset], "left").select(
        "_area", *asset, "latitude", "longitude", "at", F.when(F.col("_slices").isNotNull(), F.concat_ws(":", *asset)).alias("_busy"),
        F.coalesce(F.pmod(F.xxhash64("at"), "_slices"), F.pmod(F.xxhash64(*asset), "_lanes")).alias("_lane"))
    groups = (busy.select("_area", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_lane"), F.concat_ws(":", *asset).alias("_busy"))
              .unionByName(lanes.select("_area", F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1)).alias("_lane"), F.lit(None).alias("_busy"))))
    wanted = searched.join(F.broadcast(groups), "_area").select(*place, *[F.col(c).alias(c) for c in group])

    counts = ["vessels", "aircraft", "pings"]
    parts = wanted.groupBy(*group).cogroup(dealt.groupBy(*group)).applyInArrow(
        activity_search(radius_km),
        "lat double, lon double, since long, until long, _busy string, vessels long, aircraft long, "
        "pings long, near_lat double, near_lon double, first long, last long")
    others = [F.min("nearest_km").alias("nearest_km"), F.min("first").alias("first"), F.max("last").alias("last")]
    whole = parts.withColumn("nearest_km", haversine_km("lat", "lon", "near_lat", "near_lon")).groupBy(*place, "_busy").agg(
        *[F.when(F.col("_busy").isNull(), F.sum(c)).otherwise(F.max(c)).alias(c) for c in counts[:2]], F.sum("pings").alias("pings"), *others)
    found = whole.groupBy(*place).agg(*[F.sum(c).alias(c) for c in counts], *others)
    return dated.join(found, place, "left").select(
        "event_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "nearest_km",
        F.timestamp_micros("first").alias("first_activity"), F.timestamp_micros("last").alias("last_activity"))


def activity_search(radius_km: float, block: int = 1 << 18) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """What each place of a group saw of the group's positions; places without any are left out.

    Distances are compared as chords of the unit sphere, for ``block`` pairs at a time.
    """
    limit = (2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)) ** 2

    def on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        lat, lon = np.radians(lat), np.radians(lon)
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])

    def search(places: pa.Table, seen: pa.Table) -> pa.Table:
        found = []
        if len(places) and len(seen):
            seen = seen.sort_by([("kind", "ascending"), ("asset_id", "ascending")])
            places = places.sort_by([("since", "ascending"), ("until", "ascending")])
            vessel = pc.equal(seen["kind"], "vessel").to_numpy()
            name = seen["asset_id"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
            lat, lon, at = (seen[c].to_numpy() for c in ("latitude", "longitude", "at"))
            since, until = places["since"].to_numpy(), places["until"].to_numpy()
            points, centres = on_sphere(lat, lon), on_sphere(places["lat"].to_numpy(), places["lon"].to_numpy())
            windows = np.flatnonzero(np.r_[True, (np.diff(since) != 0) | (np.diff(until) != 0), True])
            for begin, end in zip(windows[:-1], windows[1:]):
                inside = np.flatnonzero((at >= since[begin]) & (at < until[begin]))
                if not len(inside):
                    continue
                p, names, vessels = points[:, inside], name[inside], vessel[inside]
                starts = np.flatnonzero(np.r_[True, (np.diff(names) != 0) | (vessels[1:] != vessels[:-1])])
                by_time = np.argsort(at[inside])
                times, step = at[inside][by_time], max(1, block // len(inside))
                for k in range(begin, end, step):
                    rows = np.arange(k, min(k + step, end))
                    gap = sum((c[rows, None] - x) ** 2 for c, x in zip(centres, p))
                    near = gap <= limit
                    assets, in_time, nearest = np.logical_or.reduceat(near, starts, axis=1), near[:, by_time], inside[gap.argmin(axis=1)]
                    ships = assets[:, vessels[starts]].sum(axis=1)
                    found.append(np.rec.fromarrays(
                        [rows, ships, assets.sum(axis=1) - ships, near.sum(axis=1), lat[nearest], lon[nearest],
                         times[in_time.argmax(axis=1)], times[::-1][in_time[:, ::-1].argmax(axis=1)]],
                        names="row,vessels,aircraft,pings,near_lat,near_lon,first,last")[near.any(axis=1)])
        every = np.concatenate(found) if found else np.zeros(0, "i8,i8,i8,i8,f8,f8,i8,i8")
        out = places.select(["lat", "lon", "since", "until", "_busy"]).take(pa.array(every[every.dtype.names[0]]))
        for column, values in zip(("vessels", "aircraft", "pings", "near_lat", "near_lon", "first", "last"), every.dtype.names[1:]):
            out = out.append_column(column, pa.array(np.ascontiguousarray(every[values])))
        return out

    return search


def order_ranked(df: DataFrame, id_col: str = "event_id") -> DataFrame:
    return df.orderBy(*ranked_order(id_col))


def filter_events(correlated: DataFrame, min_confidence: float = 0.0,
                  priorities: Iterable[str] = PRIORITIES, min_ndvi_delta: float = 0.0) -> DataFrame:
    """Events at or above the levels and in the chosen priorities (nulls fail)."""
    return correlated.where((F.col("confidence") >= F.lit(float(min_confidence)))
                            & F.col("priority").isin(list(priorities))
                            & (F.col("ndvi_delta") >= F.lit(float(min_ndvi_delta))))


FILTERED_COLUMNS = ["event_id", "anomaly_id", "priority", "confidence", "ndvi_delta",
                    "nearby_vessels", "nearby_aircraft", "nearest_km"]


def dedupe_events(filtered: DataFrame) -> DataFrame:
    """One event per readable id: the first in ranked order.

    ``max``/``min`` over a struct led by the ranking key keeps this an
    aggregate with partial aggregation, however many events share an id.
    """
    key = F.struct(priority_rank().alias("_r"),
                   F.col("confidence").isNull().alias("_cn"),
                   (-F.col("confidence")).alias("_c"),
                   F.col("event_id").alias("_id"),
                   *[F.col(c).alias(c) for c in FILTERED_COLUMNS if c not in ("anomaly_id",)])
    best = filtered.groupBy("anomaly_id").agg(F.min(key).alias("_b"))
    return best.select("anomaly_id", *[F.col("_b." + c).alias(c) for c in FILTERED_COLUMNS
                                       if c != "anomaly_id"])


def ranked_events(deduped: DataFrame, n: int = 10) -> DataFrame:
    """The top ``n`` events in priority order, numbered from 1 (a top-k)."""
    top = deduped.orderBy(*ranked_order()).limit(n)
    w = Window.orderBy(*ranked_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "anomaly_id", "event_id",
                      "priority", "confidence", "nearby_vessels", "nearby_aircraft", "nearest_km")


def top_confidence_order() -> list[Column]:
    return [F.col("confidence").desc_nulls_last(), F.col("detected_at").desc_nulls_last(),
            F.col("id").asc()]


def top_anomalies(events: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most confident events, newest first among equals (a top-k)."""
    top = events.orderBy(*top_confidence_order()).limit(k)
    w = Window.orderBy(*top_confidence_order())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "aoi_name", "date_old",
                      "date_new", "row_px", "col_px", "confidence", "detected_at")


def anomalies_above(events: DataFrame, threshold: float = 0.0, limit: int | None = None) -> DataFrame:
    """Events with confidence >= threshold, best first, optionally limited.

    Without a limit the numbering is distributed: range partitioning on the
    order plus per-partition offsets, never one task holding every event.
    """
    kept = events.where(F.col("confidence") >= F.lit(float(threshold)))
    if limit is not None:
        top = kept.orderBy(*top_confidence_order()).limit(limit)
        ranked = top.select("id", "confidence", "detected_at").withColumn(
            "rank", F.row_number().over(Window.orderBy(*top_confidence_order())).cast("int"))
        return ranked.select("rank", "id", "confidence", "detected_at")
    from tidewatch.functions.ranking import global_row_number
    ranked = global_row_number(kept.select("id", "confidence", "detected_at"),
                               [(F.col("confidence"), "desc"), (F.col("detected_at"), "desc"), (F.col("id"), "asc")])
    return ranked.select("rank", "id", "confidence", "detected_at").orderBy("rank")


def anomaly_summary(events: DataFrame) -> DataFrame:
    """One row: count, mean and max confidence, distinct date pairs, date range."""
    return events.agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.round(F.avg("confidence"), 4), F.lit(0.0)).alias("mean_confidence"),
        F.coalesce(F.round(F.max("confidence"), 4), F.lit(0.0)).alias("max_confidence"),
        F.count_distinct("date_old", "date_new").alias("date_pairs"),
        F.coalesce(F.min("date_old"), F.lit("N/A")).alias("first_date"),
        F.coalesce(F.max("date_new"), F.lit("N/A")).alias("last_date"))


def score_anomalies(events: DataFrame) -> DataFrame:
    """Change score min(mean_delta, 1) and confidence, best first."""
    ndvi = F.when(F.col("mean_delta").isNull(), F.lit(None).cast("double")) \
        .otherwise(F.least(F.col("mean_delta"), F.lit(1.0)))
    conf = F.round((ndvi + F.col("cnn_score")) / 2.0, 4)
    return (events.select("id", ndvi.alias("ndvi_score"), conf.alias("confidence"))
            .orderBy(F.col("confidence").desc_nulls_last(), "id"))


EVENT_KEY = ["aoi_name", "date_old", "date_new", "row_px", "col_px"]


def first_loaded_events(events: DataFrame) -> DataFrame:
    """One row per event key: the copy with the earliest load time (then id)."""
    cols = [c for c in events.columns if c not in EVENT_KEY]
    packed = F.struct(F.col("loaded_at").isNull().alias("_n"), F.col("loaded_at").alias("_t"),
                      *[F.col(c).alias(c) for c in cols])
    best = events.groupBy(*EVENT_KEY).agg(F.min(packed).alias("_b"))
    return best.select(*EVENT_KEY, *[F.col("_b." + c).alias(c) for c in cols])


def assessment_bands(correlated: DataFrame) -> DataFrame:
    """Change, model-reliability and activity bands (null falls to the last)."""
    d, s = F.col("ndvi_delta"), F.col("cnn_score")
    n = F.col("nearby_vessels") + F.col("nearby_aircraft")
    return correlated.select(
        "event_id",
        F.when(d >= 0.35, "significant").when(d >= 0.20, "moderate").otherwise("low").alias("change_band"),
        F.when(s >= 0.95, "high").when(s >= 0.80, "moderate").otherwise("lower").alias("reliability"),
        F.when(n >= 3, "high").when(n >= 1, "some").otherwise("none").alias("activity"))


def _plural(n: Column, one: str, many: str) -> Column:
    return F.when(n == 1, F.lit(one)).otherwise(F.lit(many))


def analyst_summary(correlated: DataFrame, radius_km: float = 20.0) -> DataFrame:
    """A written assessment per event, built from the same facts and bands.

    Sections: header, surface change, collection window, movement,
    interpretation, priority and a review caveat.  Nearest-distance and
    last-activity sentences appear only when known; times are cut to seconds.
    """
    bands = assessment_bands(correlated)
    df = correlated.join(bands, "event_id")
    conf = F.format_string("%.3f", F.coalesce("confidence", F.lit(0.0)))
    delta = F.format_string("%.3f", F.coalesce("ndvi_delta", F.lit(0.0)))
    cnn = F.format_string("%.3f", F.coalesce("cnn_score", F.lit(0.0)))
    nv, na = F.col("nearby_vessels"), F.col("nearby_aircraft")
    n = nv + na
    radius = F.lit(f"{radius_km:.0f} km")
    change = F.concat_ws(
        "", F.lit("The vegetation index changed by "), delta, F.lit(" ("), F.col("change_band"),
        F.lit(" change); the patch model scored it "), cnn, F.lit(" ("), F.col("reliability"),
        F.lit(" model reliability)."))
    window = F.concat_ws("", F.lit("Compared scenes: "), F.col("date_old"), F.lit(" (before) and "),
                         F.col("date_new"), F.lit(" (after)."))
    counts = F.concat_ws(
        " and ",
        F.when(nv > 0, F.concat(nv.cast("string"), F.lit(" "), _plural(nv, "ship", "ships"))),
        F.when(na > 0, F.concat(na.cast("string"), F.lit(" aircraft"))))
    nearest = F.when(F.col("nearest_km").isNotNull(),
                     F.concat(F.lit(" Closest asset: "), F.format_string("%.1f", "nearest_km"), F.lit(" km.")))
    last = F.when(F.col("last_activity").isNotNull(),
                  F.concat(F.lit(" Latest nearby position: "),
                           F.date_format("last_activity", "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC.")))
    movement = F.when(n == 0, F.concat(F.lit("No ship or aircraft was seen within "), radius,
                                       F.lit(" of the change.")))\
        .otherwise(F.concat(F.lit("Seen within "), radius, F.lit(": "), counts, F.lit("."),
                            F.coalesce(nearest, F.lit("")), F.coalesce(last, F.lit(""))))
    interp = (F.when((F.col("change_band") != "low") & (n > 0),
                     F.lit("A marked surface change with traffic nearby; the two may be linked."))
              .when(F.col("change_band") != "low",
                    F.lit("A marked surface change with no traffic nearby; likely natural or unobserved."))
              .when(n > 0, F.lit("A weak surface change with traffic nearby; worth a second look."))
              .otherwise(F.lit("A weak surface change with no traffic nearby; low interest.")))
    prio = F.concat(F.lit("Priority "), F.col("priority"), F.lit(" at confidence "), conf,
                    F.when(F.col("activity") != "none", F.lit(" with corroborating movement."))
                    .otherwise(F.lit(" without corroborating movement.")))
    text = F.concat_ws(
        "\n",
        F.concat(F.lit("ASSESSMENT "), F.col("anomaly_id"), F.lit(" | "), F.col("priority"),
                 F.lit(" | confidence "), conf),
        F.lit("CHANGE"), change, F.lit("COLLECTION WINDOW"), window, F.lit("MOVEMENT"), movement,
        F.lit("INTERPRETATION"), interp, F.lit("PRIORITY"), prio,
        F.lit("Automated analysis: review by an analyst before any use."))
    return df.select("event_id", "anomaly_id", "priority", text.alias("summary"))


def overview_kpis(ships: DataFrame, planes: DataFrame, filtered_events: DataFrame) -> DataFrame:
    """One row of headline counts (events counted before deduplication),
    from one aggregate over the tagged union of the three inputs."""
    rows = (ships.select(F.lit("v").alias("_kind"), F.lit(None).cast("string").alias("priority"))
            .unionByName(planes.select(F.lit("a").alias("_kind"), F.lit(None).cast("string").alias("priority")))
            .unionByName(filtered_events.select(F.lit("e").alias("_kind"), "priority")))
    kind = F.col("_kind")
    return rows.agg(F.count_if(kind == "v").alias("vessels"), F.count_if(kind == "a").alias("aircraft"),
                    F.count_if(kind == "e").alias("events"),
                    F.count_if((kind == "e") & F.col("priority").isin("URGENT", "HIGH")).alias("high_priority"))


def correlated_vessels(filtered_events: DataFrame, centres: DataFrame, ships: DataFrame,
                       radius_km: float = 20.0) -> DataFrame:
    """Distinct ships within the radius of any surviving event, with the count
    of such events."""
    ev = filtered_events.select("event_id").join(centres.select("event_id", "lat", "lon"), "event_id")
    pairs = distance_join(ev, ships.select("mmsi", "latitude", "longitude"), radius_km)
    return pairs.groupBy("mmsi").agg(F.count_distinct("event_id").alias("events"))


def radius_rings(centres: DataFrame, radius_km: float = 20.0) -> DataFrame:
    """A closed 65-vertex ring around every event centre."""
    from tidewatch.functions.geo import radius_ring
    return (centres.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("event_id", radius_ring("lat", "lon", F.lit(float(radius_km))).alias("ring")))
