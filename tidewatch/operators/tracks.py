"""Track operators over stored ship and aircraft pings.

Every operator takes the track table as a DataFrame and returns a DataFrame;
``as_of`` may be a Python datetime, a timestamp string or a Column (such as a
scalar subquery), so a whole dashboard view stays one lazy plan.

Per-asset "newest ping" is an aggregate (``max`` over a struct led by the
ordering key), not a window: it is partially aggregated before the shuffle, so
one very busy ship costs one row per input partition rather than one task
holding all of its pings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.geo import EARTH_RADIUS_KM, circle_cells, haversine_km, point_cell

MOVING_THRESHOLD_KN = 0.5
VESSEL_STATES = ("Moving", "Docked", "Loitering")


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def in_window(df: DataFrame, as_of, hours: float = 24, time_col: str = "received_at") -> DataFrame:
    """Pings with ``time_col >= as_of - hours``; no upper bound.

    On track tables partitioned by ``day`` (of ``received_at``) the matching
    day predicate is added, so whole days outside the window are pruned.
    """
    cutoff = _ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(hours) * 3600.0))
    out = df.where(F.col(time_col) >= cutoff)
    if "day" in df.columns and time_col == "received_at":
        out = out.where(F.col("day") >= F.to_date(cutoff))
    return out


def newest_per_key(df: DataFrame, key: str, columns: Iterable[str],
                   order: tuple[str, ...] = ("received_at", "id"), newest: bool = True) -> DataFrame:
    """One row per ``key``: the row with the largest (or smallest) ``order`` tuple.

    Implemented as ``max``/``min`` of a struct whose leading fields are the
    ordering key, which Spark aggregates partially on each partition.
    """
    cols = [c for c in columns if c != key and c not in order]
    packed = F.struct(*[F.col(c).alias(c) for c in (*order, *cols)])
    agg = F.max(packed) if newest else F.min(packed)
    out = df.groupBy(key).agg(agg.alias("_row"))
    return out.select(key, *[F.col("_row." + c).alias(c) for c in (*order, *cols)])


# ---------------------------------------------------------------------------
# Latest positions, history, starts
# ---------------------------------------------------------------------------

def latest_vessels(pings: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Newest in-window ping per ``mmsi`` (ties: larger id); decimals as double."""
    cols = ["id", "vessel_name", "latitude", "longitude", "speed_knots", "heading",
            "course", "nav_status"]
    latest = newest_per_key(in_window(pings, as_of, hours), "mmsi", cols)
    return latest.select(
        "mmsi", "id", "vessel_name", "latitude", "longitude",
        F.col("speed_knots").cast("double").alias("speed_knots"),
        F.col("heading").cast("double").alias("heading"),
        F.col("course").cast("double").alias("course"),
        "nav_status", "received_at")


def latest_aircraft(pings: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Newest in-window ping per ``icao24`` (exact text; ties: larger id)."""
    cols = ["id", "callsign", "origin_country", "latitude", "longitude", "altitude_m",
            "velocity_ms", "heading", "vertical_rate"]
    latest = newest_per_key(in_window(pings, as_of, hours), "icao24", cols)
    return latest.select(
        "icao24", "id", "callsign", "origin_country", "latitude", "longitude",
        *[F.col(c).cast("double").alias(c) for c in ("altitude_m", "velocity_ms", "heading", "vertical_rate")],
        "received_at")


def track_starts(pings: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Oldest in-window ping per ship (ties: smaller id)."""
    first = newest_per_key(in_window(pings, as_of, hours), "mmsi",
                           ["latitude", "longitude"], newest=False)
    return first.select("mmsi", "id", "latitude", "longitude", "received_at")


def vessel_history(pings: DataFrame, mmsi: int, as_of, hours: float = 24) -> DataFrame:
    """All in-window pings of one ship, oldest first (ties by id)."""
    return (in_window(pings.where(F.col("mmsi") == F.lit(mmsi)), as_of, hours)
            .select("id", "mmsi", "vessel_name", "latitude", "longitude",
                    F.col("speed_knots").cast("double").alias("speed_knots"),
                    F.col("heading").cast("double").alias("heading"), "received_at")
            .orderBy("received_at", "id"))


def silent_vessels(pings: DataFrame, min_hours: float = 12) -> DataFrame:
    """Every silence of more than ``min_hours`` between two pings of a ship.

    Time is cut into steps of ``min_hours``, too short to hold a silence, so only
    the first and last ping of a step count.  The window over a ship's steps then
    stays small however often the ship reports.
    """
    if min_hours <= 0:
        raise ValueError("min_hours must be positive")
    ping = F.struct("received_at", "id", "latitude", "longitude")
    micros = float(min_hours) * 3_600_000_000
    steps = (pings.groupBy("mmsi", F.floor(F.unix_micros("received_at") / micros).alias("_step"))
             .agg(F.min(ping).alias("_first"), F.max(ping).alias("_last")))
    before = F.lag("_last").over(Window.partitionBy("mmsi").orderBy("_step"))
    gaps = steps.select("mmsi", before.alias("a"), F.col("_first").alias("b"))
    silent = F.unix_micros("b.received_at") - F.unix_micros("a.received_at")
    return gaps.where(silent > micros).select(
        "mmsi", F.col("a.received_at").alias("silent_from"), F.col("b.received_at").alias("silent_to"),
        (silent / 3_600_000_000).alias("hours"),
        haversine_km("a.latitude", "a.longitude", "b.latitude", "b.longitude").alias("moved_km"))


def vessel_encounters(pings: DataFrame, radius_km: float = 5.0, max_speed: float = 5.0, min_hours: int = 3) -> DataFrame:
    """Pairs of ships that kept slow company in at least ``min_hours`` clock hours, consecutive or not.

    A ship's newest ping stands for an hour, so a ship has one row per hour however often
    it reports.  Two ships meet in a grid cell of an hour: one of them is in the cell, and the
    other's circle touches it, so each pair is found once.
    """
    hour = F.date_trunc("hour", "received_at").alias("hour")
    newest = (pings.groupBy("mmsi", hour).agg(F.max(F.struct("received_at", "id", "latitude", "longitude", "speed_knots")).alias("p"))
              .where(F.col("p.speed_knots") <= max_speed).select("mmsi", "hour", "p.latitude", "p.longitude"))
    first = newest.select(F.col("mmsi").alias("mmsi_a"), "hour", F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"),
                          F.explode(circle_cells("latitude", "longitude", radius_km)).alias("_cell"))
    second = newest.select(F.col("mmsi").alias("mmsi_b"), "hour", "latitude", "longitude",
                           point_cell("latitude", "longitude", radius_km).alias("_cell"))
    met = (first.join(second, ["hour", "_cell"]).where("mmsi_a < mmsi_b")
           .withColumn("km", haversine_km("lat_a", "lon_a", "latitude", "longitude")).where(F.col("km") <= radius_km))
    return (met.groupBy("mmsi_a", "mmsi_b")
            .agg(F.count("*").alias("hours_met"), F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
                 F.min("km").alias("min_km")).where(F.col("hours_met") >= min_hours))


def track_stats(pings: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """Pings, mean and top speed per ship; null speeds are skipped."""
    speed = F.col("speed_knots").cast("double")
    return (in_window(pings, as_of, hours).groupBy("mmsi")
            .agg(F.count(F.lit(1)).alias("pings"), F.avg(speed).alias("mean_speed"),
                 F.max(speed).alias("max_speed")))


def track_paths(pings: DataFrame, as_of, hours: float = 24, min_points: int = 2) -> DataFrame:
    """Each ship's in-window [lon, lat] path, ordered by time then id."""
    pts = F.struct("received_at", "id", "longitude", "latitude")
    paths = (in_window(pings, as_of, hours).groupBy("mmsi")
             .agg(F.array_sort(F.collect_list(pts)).alias("_pts")))
    return (paths.select("mmsi", F.size("_pts").alias("points"),
                         F.transform("_pts", lambda p: F.array(p["longitude"], p["latitude"])).alias("path"))
            .where(F.col("points") >= min_points))


# ---------------------------------------------------------------------------
# Loitering
# ---------------------------------------------------------------------------

def loiter_candidates(pings: DataFrame, as_of, hours: float = 24, slow_knots: float = 5.0,
                      min_slow_pings: int = 3) -> DataFrame:
    """All in-window pings of ships with at least ``min_slow_pings`` in-window
    pings at or below ``slow_knots`` (null speeds do not count)."""
    window = in_window(pings, as_of, hours)
    slow = (window.groupBy("mmsi")
            .agg(F.count_if(F.col("speed_knots") <= F.lit(slow_knots)).alias("_slow"))
            .where(F.col("_slow") >= min_slow_pings))
    return (window.join(slow, "mmsi", "left_semi")
            .select("id", "mmsi", "vessel_name", "latitude", "longitude",
                    F.col("speed_knots").cast("double").alias("speed_knots"),
                    F.col("heading").cast("double").alias("heading"), "received_at")
            .orderBy("mmsi", "received_at", "id"))


def loitering_from_candidates(cands: DataFrame, min_pings: int = 8, max_avg_speed_knots: float = 5.0,
                              max_radius_km: float = 1.5, min_duration_minutes: float = 45.0) -> DataFrame:
    """Loitering measures per ship over candidate pings (null speed counts as 0).

    Cheap per-ship tests (count, duration, mean speed) run first in one partial
    aggregate; only ships that pass get the second pass for the largest distance
    from their mean position.
    """
    speed = F.coalesce(F.col("speed_knots").cast("double"), F.lit(0.0))
    stats = (cands.groupBy("mmsi").agg(
        F.count(F.lit(1)).alias("pings"),
        ((F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))) / 6.0e7)
        .alias("duration_min"),
        F.avg(speed).alias("mean_speed"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"))
        .where((F.col("pings") >= min_pings) & (F.col("duration_min") >= min_duration_minutes)
               & (F.col("mean_speed") <= max_avg_speed_knots)))
    radius = (cands.select("mmsi", "latitude", "longitude")
              .join(stats.select("mmsi", "center_lat", "center_lon"), "mmsi")
              .groupBy("mmsi")
              .agg(F.max(haversine_km("center_lat", "center_lon", "latitude", "longitude"))
                   .alias("max_radius_km")))
    return (stats.join(radius, "mmsi")
            .where(F.col("max_radius_km") <= max_radius_km)
            .select("mmsi", "pings", "duration_min", "mean_speed", "center_lat", "center_lon",
                    "max_radius_km"))


def loitering_vessels(pings: DataFrame, as_of, hours: float = 24, min_pings: int = 8,
                      max_avg_speed_knots: float = 5.0, max_radius_km: float = 1.5,
                      min_duration_minutes: float = 45.0, slow_knots: float = 5.0,
                      min_slow_pings: int = 3) -> DataFrame:
    """Ships that lingered slowly in a small area during the window.

    Candidate selection (``min_slow_pings`` pings at <= ``slow_knots``, nulls
    not counted) and the loitering tests (nulls counted as 0) are composed.
    The candidate test is folded into the same per-ship aggregate as the
    cheap measures, so the window is scanned and shuffled once before the
    radius pass.
    """
    window = in_window(pings, as_of, hours).select(
        "mmsi", "latitude", "longitude", "received_at", "speed_knots")
    speed0 = F.coalesce(F.col("speed_knots").cast("double"), F.lit(0.0))
    stats = (window.groupBy("mmsi").agg(
        F.count_if(F.col("speed_knots") <= F.lit(slow_knots)).alias("_slow"),
        F.count(F.lit(1)).alias("pings"),
        ((F.unix_micros(F.max("received_at")) - F.unix_micros(F.min("received_at"))) / 6.0e7)
        .alias("duration_min"),
        F.avg(speed0).alias("mean_speed"),
        F.avg("latitude").alias("center_lat"),
        F.avg("longitude").alias("center_lon"))
        .where((F.col("_slow") >= min_slow_pings) & (F.col("pings") >= min_pings)
               & (F.col("duration_min") >= min_duration_minutes)
               & (F.col("mean_speed") <= max_avg_speed_knots))
        .drop("_slow"))
    radius = (window.select("mmsi", "latitude", "longitude")
              .join(stats.select("mmsi", "center_lat", "center_lon"), "mmsi")
              .groupBy("mmsi")
              .agg(F.max(haversine_km("center_lat", "center_lon", "latitude", "longitude"))
                   .alias("max_radius_km")))
    return (stats.join(radius, "mmsi")
            .where(F.col("max_radius_km") <= max_radius_km)
            .select("mmsi", "pings", "duration_min", "mean_speed", "center_lat", "center_lon",
                    "max_radius_km"))


# ---------------------------------------------------------------------------
# Radius queries
# ---------------------------------------------------------------------------

def _in_radius(pings: DataFrame, key: str, lat: float, lon: float, radius_km: float,
               as_of, hours: float, cols: list[str]) -> DataFrame:
    # A bounding-box prefilter on latitude reaches the Parquet scan as a pushed
    # predicate; the exact distance test follows.
    dlat = radius_km / EARTH_RADIUS_KM * 57.29577951308232 * (1 + 1e-9) + 1e-9
    near = (in_window(pings, as_of, hours)
            .where(F.col("latitude").between(lat - dlat, lat + dlat)
                   | (F.col("latitude") > 90.0) | (F.col("latitude") < -90.0))
            .withColumn("distance_km", haversine_km(F.lit(float(lat)), F.lit(float(lon)),
                                                    "latitude", "longitude"))
            .where(F.col("distance_km") <= F.lit(float(radius_km))))
    return newest_per_key(near, key, cols + ["distance_km"])


def vessels_in_radius(pings: DataFrame, lat: float, lon: float, radius_km: float, as_of,
                      hours: float = 24) -> DataFrame:
    """Ships within ``radius_km`` of a point in the window, each at its newest
    position inside (filter first, then newest)."""
    out = _in_radius(pings, "mmsi", lat, lon, radius_km, as_of, hours,
                     ["vessel_name", "latitude", "longitude", "speed_knots"])
    return out.select("mmsi", "id", "vessel_name", "latitude", "longitude",
                      F.col("speed_knots").cast("double").alias("speed_knots"),
                      "received_at", "distance_km")


def aircraft_in_radius(pings: DataFrame, lat: float, lon: float, radius_km: float, as_of,
                       hours: float = 24) -> DataFrame:
    """Aircraft within ``radius_km`` of a point in the window, each at its newest
    position inside; altitude is ignored."""
    out = _in_radius(pings, "icao24", lat, lon, radius_km, as_of, hours,
                     ["callsign", "latitude", "longitude", "altitude_m"])
    return out.select("icao24", "id", "callsign", "latitude", "longitude",
                      F.col("altitude_m").cast("double").alias("altitude_m"),
                      "received_at", "distance_km")


# ---------------------------------------------------------------------------
# Filters, labels and counts for the asset views
# ---------------------------------------------------------------------------

def filter_vessels(latest: DataFrame, loitering: DataFrame,
                   states: Iterable[str] = ("Moving", "Docked"),
                   speed_range: tuple[float, float] = (0.0, 30.0),
                   moving_threshold: float = MOVING_THRESHOLD_KN) -> DataFrame:
    """Current ships in any chosen movement state and inside the speed range.

    A null speed fails every comparison, so such ships never pass.
    """
    states = set(states)
    unknown = states - set(VESSEL_STATES)
    if unknown:
        raise ValueError(f"unknown vessel states: {sorted(unknown)}")
    speed = F.col("speed_knots")
    flagged = latest.join(loitering.select("mmsi").distinct().withColumn("_loiter", F.lit(True)),
                          "mmsi", "left")
    is_loiter = F.coalesce(F.col("_loiter"), F.lit(False))
    if states:
        tests = []
        if "Moving" in states:
            tests.append(speed >= F.lit(moving_threshold))
        if "Docked" in states:
            tests.append(speed < F.lit(moving_threshold))
        if "Loitering" in states:
            tests.append(is_loiter)
        cond = tests[0]
        for t in tests[1:]:
            cond = cond | t
        flagged = flagged.where(cond)
    lo, hi = speed_range
    return (flagged.where(speed.between(F.lit(float(lo)), F.lit(float(hi))))
            .select("mmsi", "id", "latitude", "longitude", "speed_knots", "received_at"))


def filter_aircraft(latest: DataFrame, altitude_range: tuple[float, float] = (0.0, 15000.0)) -> DataFrame:
    """Current aircraft with altitude inside the inclusive range (null fails)."""
    lo, hi = altitude_range
    return (latest.where(F.col("altitude_m").between(F.lit(float(lo)), F.lit(float(hi))))
            .select("icao24", "id", "latitude", "longitude", "altitude_m", "received_at"))


def all_assets(vessels: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Ships and aircraft as one set of located assets (``kind``, ``asset_id``)."""
    v = vessels.select(F.lit("vessel").alias("kind"), F.col("mmsi").cast("string").alias("asset_id"),
                       "latitude", "longitude", "received_at")
    a = aircraft.select(F.lit("aircraft").alias("kind"), F.col("icao24").alias("asset_id"),
                        "latitude", "longitude", "received_at")
    return v.unionByName(a)


def classify_vessels(ships: DataFrame, loitering: DataFrame, correlated: DataFrame,
                     moving_threshold: float = MOVING_THRESHOLD_KN) -> DataFrame:
    """Speed class, movement status and flags for each ship."""
    speed = F.col("speed_knots")
    df = (ships.join(loitering.select("mmsi").distinct().withColumn("_l", F.lit(True)), "mmsi", "left")
          .join(correlated.select("mmsi").distinct().withColumn("_c", F.lit(True)), "mmsi", "left"))
    loit = F.coalesce(F.col("_l"), F.lit(False))
    corr = F.coalesce(F.col("_c"), F.lit(False))
    speed_class = (F.when(speed.isNull(), "unknown").when(speed < moving_threshold, "docked")
                   .when(speed < 5, "slow").when(speed < 12, "medium").otherwise("fast"))
    status = (F.when(loit, "Loitering").when(speed >= moving_threshold, "Moving").otherwise("Docked"))
    flags = F.concat_ws(" | ", F.when(corr, F.lit("Correlated")), F.when(loit, F.lit("Loitering")))
    flags = F.when(flags == "", F.lit("Normal")).otherwise(flags)
    return df.select("mmsi", speed_class.alias("speed_class"), status.alias("status"), flags.alias("flags"))


def _round_half_away(c: Column, digits: int = 0) -> Column:
    return F.round(c, digits)


def asset_details(vessels: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Display-ready details: gaps filled, numbers rounded (half away from zero)."""
    seen = F.date_format("received_at", "yyyy-MM-dd HH:mm:ss")
    v = vessels.select(
        F.lit("vessel").alias("kind"), F.col("mmsi").cast("string").alias("asset_id"),
        F.coalesce("vessel_name", F.lit("Unknown")).alias("name"),
        F.lit(None).cast("string").alias("country"),
        _round_half_away(F.coalesce("speed_knots", F.lit(0.0)), 1).alias("speed"),
        F.coalesce("heading", F.lit(0.0)).cast("int").alias("heading"),
        F.lit(None).cast("int").alias("altitude_m"), seen.alias("seen_at"))
    a = aircraft.select(
        F.lit("aircraft").alias("kind"), F.col("icao24").alias("asset_id"),
        F.coalesce(F.trim("callsign"), F.lit("Unknown")).alias("name"),
        F.coalesce("origin_country", F.lit("Unknown")).alias("country"),
        _round_half_away(F.coalesce("velocity_ms", F.lit(0.0)), 1).alias("speed"),
        _round_half_away(F.coalesce("heading", F.lit(0.0)), 0).cast("int").alias("heading"),
        _round_half_away(F.coalesce("altitude_m", F.lit(0.0)), 0).cast("int").alias("altitude_m"),
        seen.alias("seen_at"))
    return v.unionByName(a)


def asset_roster(ships: DataFrame, latest_ships: DataFrame, planes: DataFrame,
                 latest_planes: DataFrame) -> DataFrame:
    """``name (id)`` labels with a 1-based position per kind.

    Positions come from a distributed global numbering (range partitioning
    plus per-partition offsets), so a large fleet is never sorted in one task.
    """
    from tidewatch.functions.ranking import global_row_number
    s = ships.select("mmsi").join(latest_ships.select("mmsi", "vessel_name"), "mmsi")
    s = s.select(F.lit("vessel").alias("kind"), F.col("mmsi").cast("string").alias("asset_id"),
                 F.concat(F.coalesce("vessel_name", F.lit("Unknown")), F.lit(" ("),
                          F.col("mmsi").cast("string"), F.lit(")")).alias("label"), "vessel_name", "mmsi")
    s = global_row_number(s, [(F.col("vessel_name").cast("binary"), "asc_nulls_last"), (F.col("mmsi"), "asc")],
                          "position")
    clean = F.trim(F.col("callsign"))
    clean = F.when(clean.isNull() | (clean == ""), F.lit("Unknown")).otherwise(clean)
    p = planes.select("icao24").join(latest_planes.select("icao24", "callsign"), "icao24")
    p = p.select(F.lit("aircraft").alias("kind"), F.col("icao24").alias("asset_id"),
                 F.concat(clean, F.lit(" ("), F.col("icao24"), F.lit(")")).alias("label"), clean.alias("_clean"))
    p = global_row_number(p, [(F.col("_clean").cast("binary"), "asc"), (F.col("asset_id").cast("binary"), "asc")],
                          "position")
    cols = ["kind", "asset_id", "label", "position"]
    return s.select(*cols).unionByName(p.select(*cols))


def fleet_counts(ships: DataFrame, loitering: DataFrame, planes: DataFrame,
                 moving_threshold: float = MOVING_THRESHOLD_KN) -> DataFrame:
    """One row: visible ships, moving, docked, loitering, and visible aircraft.

    Ships and aircraft are tagged and unioned, then counted in one aggregate:
    no join between the counts.
    """
    speed = F.col("speed_knots")
    sv = (ships.join(loitering.select("mmsi").distinct().withColumn("_l", F.lit(True)), "mmsi", "left")
          .select(F.lit("v").alias("_kind"), speed, F.coalesce("_l", F.lit(False)).alias("_l")))
    av = planes.select(F.lit("a").alias("_kind"), F.lit(None).cast("double").alias("speed_knots"),
                       F.lit(False).alias("_l"))
    is_ship = F.col("_kind") == "v"
    return sv.unionByName(av).agg(
        F.count_if(is_ship).alias("vessels"),
        F.count_if(is_ship & (speed >= moving_threshold)).alias("moving"),
        F.count_if(is_ship & (speed < moving_threshold)).alias("docked"),
        F.count_if(is_ship & F.col("_l")).alias("loitering"),
        F.count_if(F.col("_kind") == "a").alias("aircraft"))


def _box_cells(x0: Column, y0: Column, x1: Column, y1: Column, cell: float) -> Column:
    cx = F.sequence(F.floor(x0 / cell).cast("long"), F.floor(x1 / cell).cast("long"))
    cy = F.sequence(F.floor(y0 / cell).cast("long"), F.floor(y1 / cell).cast("long"))
    return F.flatten(F.transform(cy, lambda j: F.transform(cx, lambda i: F.struct(i.alias("cx"), j.alias("cy")))))


def pings_in_aoi(pings: DataFrame, boxes: DataFrame, inclusive: bool = False, cell_deg: float = 1.0) -> DataFrame:
    """Every (ping, area) pair whose box contains the ping (boxes as given).

    Boxes are expanded to the ``cell_deg`` cells they cover and joined with each
    ping's cell before the exact test, so a ping meets only the boxes near it.
    Spark sends the boxes to the pings if they are few.
    """
    lon, lat = F.col("p.longitude"), F.col("p.latitude")
    if inclusive:
        cond = ((lon >= F.col("b.min_lon")) & (lon <= F.col("b.max_lon"))
                & (lat >= F.col("b.min_lat")) & (lat <= F.col("b.max_lat")))
    else:
        cond = ((lon > F.col("b.min_lon")) & (lon < F.col("b.max_lon"))
                & (lat > F.col("b.min_lat")) & (lat < F.col("b.max_lat")))
    b = boxes.where("min_lon <= max_lon AND min_lat <= max_lat").select(
        "aoi_name", "min_lon", "min_lat", "max_lon", "max_lat",
        F.explode(_box_cells(F.col("min_lon"), F.col("min_lat"), F.col("max_lon"), F.col("max_lat"), cell_deg)).alias("_cell"))
    p = pings.select("id", "mmsi", "longitude", "latitude", "received_at",
                     F.struct(F.floor(F.col("longitude") / cell_deg).cast("long").alias("cx"),
                              F.floor(F.col("latitude") / cell_deg).cast("long").alias("cy")).alias("_cell"))
    joined = p.alias("p").join(b.alias("b"), (F.col("p._cell") == F.col("b._cell")) & cond)
    return joined.select("b.aoi_name", "p.id", "p.mmsi", "p.received_at")
