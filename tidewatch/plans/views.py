"""Track and event views as whole jobs over a folder of tables.

Each job takes ``(spark, tables_dir)`` and returns one lazy DataFrame built
with the default parameters.  ``as_of`` defaults to the latest ``received_at``
in the track tables the job reads.  It is fetched first as one scalar (from
Parquet footers where possible) and used as a literal, so the time-window
filter reaches the scan and prunes row groups and day partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import events as ev
from tidewatch.operators import tracks as tr
from tidewatch.sources.tables import latest_value, read_table

HOURS = 24
RADIUS_KM = 20.0


class TrackContext:
    """Tables and shared defaults of one dashboard view."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of=None, hours: float = HOURS,
                 use_aircraft_for_clock: bool = True):
        self.spark = spark
        self.dir = tables_dir
        self.vessels = read_table(spark, tables_dir, "vessel_pings")
        self.aircraft = read_table(spark, tables_dir, "aircraft_pings")
        self.hours = hours
        if as_of is None:
            names = ["vessel_pings", "aircraft_pings"] if use_aircraft_for_clock else ["vessel_pings"]
            as_of = latest_value(spark, tables_dir, names)
        self.as_of = as_of

    def latest_vessels(self) -> DataFrame:
        return tr.latest_vessels(self.vessels, self.as_of, self.hours)

    def latest_aircraft(self) -> DataFrame:
        return tr.latest_aircraft(self.aircraft, self.as_of, self.hours)

    def loitering(self) -> DataFrame:
        return tr.loitering_vessels(self.vessels, self.as_of, self.hours)

    def filtered_vessels(self) -> DataFrame:
        return tr.filter_vessels(self.latest_vessels(), self.loitering())

    def filtered_aircraft(self) -> DataFrame:
        return tr.filter_aircraft(self.latest_aircraft())

    def assets(self) -> DataFrame:
        return tr.all_assets(self.filtered_vessels(), self.filtered_aircraft())


def _vessel_ctx(spark, tables_dir) -> TrackContext:
    return TrackContext(spark, tables_dir, use_aircraft_for_clock=False)


def _aircraft_ctx(spark, tables_dir) -> TrackContext:
    as_of = latest_value(spark, tables_dir, ["aircraft_pings"])
    return TrackContext(spark, tables_dir, as_of=as_of)


# --- ship-only views (clock: latest ship ping) --------------------------------

def latest_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position of every ship seen in the last 24 hours."""
    return _vessel_ctx(spark, tables_dir).latest_vessels()


def silent_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silence of more than 12 hours in a ship's track."""
    return tr.silent_vessels(read_table(spark, tables_dir, "vessel_pings"))


def vessel_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of ships that stayed within 5 km of each other at low speed in three hours or more."""
    return tr.vessel_encounters(read_table(spark, tables_dir, "vessel_pings"))


def activity_in_collection_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ships and aircraft within 20 km of every event between its two scene dates."""
    events = read_table(spark, tables_dir, "anomaly_events")

    def positions(name: str, kind: str, asset: str) -> DataFrame:
        return read_table(spark, tables_dir, name).select(
            F.lit(kind).alias("kind"), F.col(asset).cast("string").alias("asset_id"), "latitude", "longitude", "received_at")

    every = positions("vessel_pings", "vessel", "mmsi").unionByName(positions("aircraft_pings", "aircraft", "icao24"))
    return ev.activity_in_window(events, ev.anomaly_centers(events, read_table(spark, tables_dir, "aoi_boxes")), every, RADIUS_KM)


def typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table with dates and numbers in their own types."""
    return ev.typed_events(read_table(spark, tables_dir, "anomaly_events"))


def track_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each ship's track begins within the last 24 hours."""
    c = _vessel_ctx(spark, tables_dir)
    return tr.track_starts(c.vessels, c.as_of, c.hours)


def busiest_vessel(vessels: DataFrame):
    """The ship with the most pings (ties: smaller mmsi), or None."""
    top = (vessels.groupBy("mmsi").agg(F.count(F.lit(1)).alias("n"))
           .agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("mmsi").alias("mmsi"))).alias("b")))
    row = top.select("b.mmsi").first()
    return None if row is None else row[0]


def vessel_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pings of the busiest ship in the last 24 hours, oldest first."""
    c = _vessel_ctx(spark, tables_dir)
    return tr.vessel_history(c.vessels, busiest_vessel(c.vessels), c.as_of, c.hours)


def track_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ship: pings, mean and top speed in the last 24 hours."""
    c = _vessel_ctx(spark, tables_dir)
    return tr.track_stats(c.vessels, c.as_of, c.hours)


def track_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ship's time-ordered path in the last 24 hours."""
    c = _vessel_ctx(spark, tables_dir)
    return tr.track_paths(c.vessels, c.as_of, c.hours)


def loiter_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-window pings of ships slow often enough to test for loitering."""
    c = _vessel_ctx(spark, tables_dir)
    return tr.loiter_candidates(c.vessels, c.as_of, c.hours)


def loitering_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ships that lingered slowly in a small area in the last 24 hours."""
    return _vessel_ctx(spark, tables_dir).loitering()


def filter_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving and docked ships at 0-30 kn, the dashboard's default ship view."""
    return _vessel_ctx(spark, tables_dir).filtered_vessels()


def pings_in_aoi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored ship position, assigned to each area box that contains it."""
    return tr.pings_in_aoi(read_table(spark, tables_dir, "vessel_pings"),
                           read_table(spark, tables_dir, "aoi_boxes"))


def vessels_in_radius(spark: SparkSession, tables_dir: str, lat: float | None = None,
                      lon: float | None = None, radius_km: float = RADIUS_KM) -> DataFrame:
    """Ships within 20 km of a point in the last 24 hours, at their newest
    position there.  Without a point, the centre of the first area box."""
    c = _vessel_ctx(spark, tables_dir)
    if lat is None or lon is None:
        lat, lon = _default_centre(spark, tables_dir)
    return tr.vessels_in_radius(c.vessels, lat, lon, radius_km, c.as_of, c.hours)


def _default_centre(spark: SparkSession, tables_dir: str) -> tuple[float, float]:
    """Centre of the alphabetically first area box (a one-row lookup)."""
    row = (read_table(spark, tables_dir, "aoi_boxes")
           .orderBy("aoi_name").select(((F.col("min_lat") + F.col("max_lat")) / 2).alias("lat"),
                                       ((F.col("min_lon") + F.col("max_lon")) / 2).alias("lon"))
           .first())
    return float(row["lat"]), float(row["lon"])


# --- aircraft-only views (clock: latest aircraft ping) ------------------------

def latest_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current position of every aircraft seen in the last 24 hours."""
    return _aircraft_ctx(spark, tables_dir).latest_aircraft()


def filter_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft at 0-15,000 m, the dashboard's default aircraft view."""
    return _aircraft_ctx(spark, tables_dir).filtered_aircraft()


def aircraft_in_radius(spark: SparkSession, tables_dir: str, lat: float | None = None,
                       lon: float | None = None, radius_km: float = RADIUS_KM) -> DataFrame:
    """Aircraft within 20 km of a point in the last 24 hours, at their newest
    position there.  Without a point, the centre of the first area box."""
    c = _aircraft_ctx(spark, tables_dir)
    if lat is None or lon is None:
        lat, lon = _default_centre(spark, tables_dir)
    return tr.aircraft_in_radius(c.aircraft, lat, lon, radius_km, c.as_of, c.hours)


# --- views over ships and aircraft (clock: latest ping of either) -------------

def all_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filtered ships and aircraft as one set of located assets."""
    return TrackContext(spark, tables_dir).assets()


def asset_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display-ready details of every current ship and aircraft."""
    c = TrackContext(spark, tables_dir)
    return tr.asset_details(c.latest_vessels(), c.latest_aircraft())


def asset_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered name-and-id labels of visible ships and aircraft."""
    c = TrackContext(spark, tables_dir)
    return tr.asset_roster(c.filtered_vessels(), c.latest_vessels(), c.filtered_aircraft(),
                           c.latest_aircraft())


def fleet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts of visible ships by state, loitering ships and aircraft."""
    c = TrackContext(spark, tables_dir)
    return tr.fleet_counts(c.filtered_vessels(), c.loitering(), c.filtered_aircraft())


# --- event views --------------------------------------------------------------

class EventContext(TrackContext):
    """Adds the event table, area boxes and the correlation radius."""

    def __init__(self, spark: SparkSession, tables_dir: str, radius_km: float = RADIUS_KM, **kw):
        super().__init__(spark, tables_dir, **kw)
        self.events = read_table(spark, tables_dir, "anomaly_events")
        self.boxes = read_table(spark, tables_dir, "aoi_boxes")
        self.radius_km = radius_km

    def centres(self, events: DataFrame | None = None) -> DataFrame:
        return ev.anomaly_centers(self.events if events is None else events, self.boxes)

    def correlated(self, events: DataFrame | None = None) -> DataFrame:
        events = self.events if events is None else events
        centres = self.centres(events)
        pairs = ev.nearby_assets(centres, self.assets(), self.radius_km)
        return ev.correlated_events(events, centres, pairs)

    def filtered_events(self, events: DataFrame | None = None) -> DataFrame:
        return ev.filter_events(self.correlated(events))


def _events_only(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "anomaly_events")


def anomaly_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map position and readable id of every change event."""
    return ev.anomaly_centers(_events_only(spark, tables_dir),
                              read_table(spark, tables_dir, "aoi_boxes")).drop("patch_size")


def radius_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 65-vertex, 20 km ring around every placed change event."""
    centres = ev.anomaly_centers(_events_only(spark, tables_dir), read_table(spark, tables_dir, "aoi_boxes"))
    return ev.radius_rings(centres, RADIUS_KM)


def nearby_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (event, current asset) pair within 20 km."""
    c = EventContext(spark, tables_dir)
    return ev.nearby_assets(c.centres(), c.assets(), c.radius_km)


def correlated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change event scored by nearby activity, in priority order."""
    return ev.order_ranked(EventContext(spark, tables_dir).correlated())


def filter_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlated events that pass the default event filters, in priority order."""
    return ev.order_ranked(EventContext(spark, tables_dir).filtered_events()).select(*ev.FILTERED_COLUMNS)


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One filtered event per readable id, the best-ranked one."""
    return ev.dedupe_events(EventContext(spark, tables_dir).filtered_events())


def ranked_events(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top 10 deduplicated events in priority order."""
    return ev.ranked_events(ev.dedupe_events(EventContext(spark, tables_dir).filtered_events()), n)


def ranked_briefing(spark: SparkSession, tables_dir: str, k: int = 50, n: int = 10) -> DataFrame:
    """The analyst view end to end: the 50 most confident events, correlated with
    filtered traffic, filtered, deduplicated, top 10 ranked."""
    c = EventContext(spark, tables_dir)
    top = c.events.orderBy(*ev.top_confidence_order()).limit(k)
    return ev.ranked_events(ev.dedupe_events(c.filtered_events(top)), n)


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures: visible ships and aircraft, events, urgent-or-high events."""
    c = EventContext(spark, tables_dir)
    return ev.overview_kpis(c.filtered_vessels(), c.filtered_aircraft(), c.filtered_events())


def correlated_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visible ships within 20 km of any event that passed the event filters."""
    c = EventContext(spark, tables_dir)
    return ev.correlated_vessels(c.filtered_events(), c.centres(), c.filtered_vessels(), c.radius_km)


def classify_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed class, status and flags of every visible ship."""
    c = EventContext(spark, tables_dir)
    ships = c.filtered_vessels()
    corr = ev.correlated_vessels(c.filtered_events(), c.centres(), ships, c.radius_km)
    return tr.classify_vessels(ships, c.loitering(), corr)


def assessment_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change, reliability and activity bands of every correlated event."""
    return ev.assessment_bands(EventContext(spark, tables_dir).correlated())


def analyst_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A written assessment of every correlated event."""
    return ev.analyst_summary(EventContext(spark, tables_dir).correlated(), RADIUS_KM)


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row of the event table."""
    return ev.anomaly_summary(_events_only(spark, tables_dir))


def top_anomalies(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The 50 most confident change events."""
    return ev.top_anomalies(_events_only(spark, tables_dir), k)


def anomalies_above(spark: SparkSession, tables_dir: str, threshold: float = 0.0,
                    limit: int | None = None) -> DataFrame:
    """All change events at or above a confidence threshold, best first."""
    return ev.anomalies_above(_events_only(spark, tables_dir), threshold, limit)


def score_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change score and confidence of every event."""
    return ev.score_anomalies(_events_only(spark, tables_dir))


def first_loaded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event row per key, the copy loaded first (undoes daily reloads)."""
    return ev.first_loaded_events(_events_only(spark, tables_dir))


def aoi_footprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area box as a closed ring, its polygon text and its centre."""
    from tidewatch.functions.geo import box_ring
    b = read_table(spark, tables_dir, "aoi_boxes")
    pts = [("min_lon", "min_lat"), ("max_lon", "min_lat"), ("max_lon", "max_lat"),
           ("min_lon", "max_lat"), ("min_lon", "min_lat")]
    wkt = F.concat(F.lit("POLYGON(("),
                   F.concat_ws(",", *[F.concat_ws(" ", F.col(x).cast("string"), F.col(y).cast("string"))
                                      for x, y in pts]),
                   F.lit("))"))
    return b.select("aoi_name", box_ring("min_lon", "min_lat", "max_lon", "max_lat").alias("ring"),
                    wkt.alias("wkt"),
                    ((F.col("min_lon") + F.col("max_lon")) / 2).alias("center_lon"),
                    ((F.col("min_lat") + F.col("max_lat")) / 2).alias("center_lat"))
