"""Reference SQL (DuckDB dialect) stating what the view jobs return.

Each constant is a plain SQL statement over the stored tables registered as
views under their own names, with the same defaults as the jobs in
:mod:`tidewatch.plans.views`, :mod:`tidewatch.plans.ingestion` and
:mod:`tidewatch.plans.imagery`.  The tests run them in DuckDB and compare with
the Spark jobs.  Shared pieces are composed as text so every constant reads
as one statement.
"""

from __future__ import annotations

# "Now" of a view: the newest ping of the track tables the job reads.
AS_OF_VESSELS = "(SELECT max(received_at) FROM vessel_pings)"
AS_OF_AIRCRAFT = "(SELECT max(received_at) FROM aircraft_pings)"
AS_OF_BOTH = ("(SELECT max(t) FROM (SELECT received_at AS t FROM vessel_pings "
              "UNION ALL SELECT received_at FROM aircraft_pings))")


def hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine distance in km on a sphere of radius 6371.0."""
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {a} > 1.0 THEN 1.0 ELSE {a} END)))"


def rnd(x: str, digits: int) -> str:
    """Half-up rounding of a double's shortest decimal text, as Spark rounds."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


def window(table: str, as_of: str) -> str:
    return f"(SELECT * FROM {table} WHERE received_at >= {as_of} - INTERVAL 24 HOUR)"


def latest_vessels(as_of: str) -> str:
    return (f"SELECT mmsi, id, vessel_name, latitude, longitude, CAST(speed_knots AS DOUBLE) AS speed_knots, "
            f"CAST(heading AS DOUBLE) AS heading, CAST(course AS DOUBLE) AS course, nav_status, received_at "
            f"FROM {window('vessel_pings', as_of)} w "
            f"QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY received_at DESC, id DESC) = 1")


def latest_aircraft(as_of: str) -> str:
    return (f"SELECT icao24, id, callsign, origin_country, latitude, longitude, "
            f"CAST(altitude_m AS DOUBLE) AS altitude_m, CAST(velocity_ms AS DOUBLE) AS velocity_ms, "
            f"CAST(heading AS DOUBLE) AS heading, CAST(vertical_rate AS DOUBLE) AS vertical_rate, received_at "
            f"FROM {window('aircraft_pings', as_of)} w "
            f"QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY received_at DESC, id DESC) = 1")


def loitering(as_of: str) -> str:
    return (f"WITH w AS {window('vessel_pings', as_of)}, "
            f"s AS (SELECT mmsi, count(*) FILTER (WHERE speed_knots <= 5) AS slow, count(*) AS pings, "
            f"(epoch_us(max(received_at)) - epoch_us(min(received_at))) / 6.0e7 AS duration_min, "
            f"avg(coalesce(CAST(speed_knots AS DOUBLE), 0.0)) AS mean_speed, avg(latitude) AS center_lat, "
            f"avg(longitude) AS center_lon FROM w GROUP BY mmsi), "
            f"q AS (SELECT * FROM s WHERE slow >= 3 AND pings >= 8 AND duration_min >= 45 AND mean_speed <= 5.0), "
            f"r AS (SELECT q.mmsi, max({hav('q.center_lat', 'q.center_lon', 'w.latitude', 'w.longitude')}) "
            f"AS max_radius_km FROM q JOIN w ON q.mmsi = w.mmsi GROUP BY q.mmsi) "
            f"SELECT q.mmsi, q.pings, q.duration_min, q.mean_speed, q.center_lat, q.center_lon, r.max_radius_km "
            f"FROM q JOIN r ON q.mmsi = r.mmsi WHERE r.max_radius_km <= 1.5")


def filtered_vessels(as_of: str) -> str:
    # Default states Moving and Docked: any known speed passes the state test.
    return (f"SELECT mmsi, id, latitude, longitude, speed_knots, received_at FROM ({latest_vessels(as_of)}) v "
            f"WHERE (speed_knots >= 0.5 OR speed_knots < 0.5) AND speed_knots BETWEEN 0.0 AND 30.0")


def filtered_aircraft(as_of: str) -> str:
    return (f"SELECT icao24, id, latitude, longitude, altitude_m, received_at FROM ({latest_aircraft(as_of)}) a "
            f"WHERE altitude_m BETWEEN 0.0 AND 15000.0")


def assets(as_of: str) -> str:
    return (f"SELECT 'vessel' AS kind, CAST(mmsi AS VARCHAR) AS asset_id, latitude, longitude, received_at "
            f"FROM ({filtered_vessels(as_of)}) fv UNION ALL "
            f"SELECT 'aircraft' AS kind, icao24 AS asset_id, latitude, longitude, received_at "
            f"FROM ({filtered_aircraft(as_of)}) fa")


ANOMALY_ID = ("'ANO-' || CASE WHEN e.date_new IS NULL THEN 'unknown' "
              "WHEN regexp_full_match(e.date_new, '[0-9]{8}') THEN e.date_new "
              "WHEN regexp_full_match(e.date_new, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN "
              "split_part(e.date_new, '-', 1) || lpad(split_part(e.date_new, '-', 2), 2, '0') "
              "|| lpad(split_part(e.date_new, '-', 3), 2, '0') "
              "ELSE replace(left(e.date_new, 10), '-', '') END "
              "|| '-' || CAST(e.row_px AS VARCHAR) || '-' || CAST(e.col_px AS VARCHAR)")


def display_date(col: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN "
            f"strftime(try_strptime({col}, '%Y%m%d'), '%Y-%m-%d') "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
            f"strftime(make_date(CAST(split_part({col}, '-', 1) AS INTEGER), "
            f"CAST(split_part({col}, '-', 2) AS INTEGER), CAST(split_part({col}, '-', 3) AS INTEGER)), '%Y-%m-%d') "
            f"END, 'N/A')")


def centres(events: str = "anomaly_events") -> str:
    p = "(CASE WHEN e.patch_size IS NULL OR e.patch_size = 0 THEN 512 ELSE e.patch_size END)"

    def n(x: str) -> str:
        return f"least(1.0, greatest(0.0, (e.{x} + {p} / 2.0) / (24.0 * {p})))"

    return (f"SELECT e.id AS event_id, {ANOMALY_ID} AS anomaly_id, "
            f"b.max_lat - {n('row_px')} * (b.max_lat - b.min_lat) AS lat, "
            f"b.min_lon + {n('col_px')} * (b.max_lon - b.min_lon) AS lon, {p} AS patch_size "
            f"FROM {events} e LEFT JOIN aoi_boxes b ON e.aoi_name = b.aoi_name")


def pairs(events: str, as_of: str, radius: float = 20.0) -> str:
    return (f"SELECT c.event_id, a.kind, a.asset_id, {hav('c.lat', 'c.lon', 'a.latitude', 'a.longitude')} "
            f"AS distance_km, a.received_at FROM ({centres(events)}) c, ({assets(as_of)}) a "
            f"WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL "
            f"AND {hav('c.lat', 'c.lon', 'a.latitude', 'a.longitude')} <= {radius}")


PRIORITY_RANK = ("CASE priority WHEN 'URGENT' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 "
                 "WHEN 'LOW' THEN 3 ELSE 4 END")


def correlated(events: str = "anomaly_events", as_of: str = AS_OF_BOTH) -> str:
    n = "(coalesce(g.nv, 0) + coalesce(g.na, 0))"
    prio = (f"CASE WHEN e.confidence >= 0.65 AND {n} >= 2 THEN 'URGENT' "
            f"WHEN e.confidence >= 0.65 OR (e.confidence >= 0.55 AND {n} >= 1) THEN 'HIGH' "
            f"WHEN e.confidence >= 0.45 THEN 'MEDIUM' ELSE 'LOW' END")
    return (f"SELECT e.id AS event_id, c.anomaly_id, {prio} AS priority, 'NEW' AS status, e.confidence, "
            f"e.mean_delta AS ndvi_delta, e.cnn_score, e.ndvi_score, {display_date('e.date_old')} AS date_old, "
            f"{display_date('e.date_new')} AS date_new, c.lat, c.lon, e.row_px, e.col_px, "
            f"CAST(c.patch_size AS INTEGER) AS patch_size, CAST(coalesce(g.nv, 0) AS BIGINT) AS nearby_vessels, "
            f"CAST(coalesce(g.na, 0) AS BIGINT) AS nearby_aircraft, {rnd('g.nearest', 2)} AS nearest_km, "
            f"g.last_activity FROM {events} e JOIN ({centres(events)}) c ON c.event_id = e.id "
            f"LEFT JOIN (SELECT event_id, count(*) FILTER (WHERE kind = 'vessel') AS nv, "
            f"count(*) FILTER (WHERE kind = 'aircraft') AS na, min(distance_km) AS nearest, "
            f"max(received_at) AS last_activity FROM ({pairs(events, as_of)}) p GROUP BY event_id) g "
            f"ON g.event_id = e.id")


def filtered_events(events: str = "anomaly_events") -> str:
    return (f"SELECT * FROM ({correlated(events)}) ce WHERE confidence >= 0.0 "
            f"AND priority IN ('URGENT', 'HIGH', 'MEDIUM', 'LOW') AND ndvi_delta >= 0.0")


FILTERED_COLS = "event_id, anomaly_id, priority, confidence, ndvi_delta, nearby_vessels, nearby_aircraft, nearest_km"
RANK_ORDER = f"{PRIORITY_RANK}, confidence DESC NULLS LAST, event_id"


def deduped(events: str = "anomaly_events") -> str:
    return (f"SELECT anomaly_id, event_id, priority, confidence, ndvi_delta, nearby_vessels, nearby_aircraft, "
            f"nearest_km FROM ({filtered_events(events)}) fe "
            f"QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY {RANK_ORDER}) = 1")


def ranked(events: str = "anomaly_events", n: int = 10) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY {RANK_ORDER}) AS INTEGER) AS rank, anomaly_id, event_id, "
            f"priority, confidence, nearby_vessels, nearby_aircraft, nearest_km FROM ({deduped(events)}) d "
            f"ORDER BY {RANK_ORDER} LIMIT {n}")


TOP_ORDER = "confidence DESC NULLS LAST, detected_at DESC NULLS LAST, id"
TOP_EVENTS = f"(SELECT * FROM anomaly_events ORDER BY {TOP_ORDER} LIMIT 50)"

# --- track views -------------------------------------------------------------

LATEST_VESSELS_SQL = latest_vessels(AS_OF_VESSELS)
LATEST_AIRCRAFT_SQL = latest_aircraft(AS_OF_AIRCRAFT)
TRACK_STARTS_SQL = (f"SELECT mmsi, id, latitude, longitude, received_at FROM {window('vessel_pings', AS_OF_VESSELS)} w "
                    f"QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY received_at, id) = 1")
BUSIEST_VESSEL = "(SELECT mmsi FROM vessel_pings GROUP BY mmsi ORDER BY count(*) DESC, mmsi LIMIT 1)"
VESSEL_HISTORY_SQL = (f"SELECT id, mmsi, vessel_name, latitude, longitude, CAST(speed_knots AS DOUBLE) AS speed_knots, "
                      f"CAST(heading AS DOUBLE) AS heading, received_at FROM {window('vessel_pings', AS_OF_VESSELS)} w "
                      f"WHERE mmsi = {BUSIEST_VESSEL} ORDER BY received_at, id")
TRACK_STATS_SQL = (f"SELECT mmsi, count(*) AS pings, avg(CAST(speed_knots AS DOUBLE)) AS mean_speed, "
                   f"max(CAST(speed_knots AS DOUBLE)) AS max_speed FROM {window('vessel_pings', AS_OF_VESSELS)} w "
                   f"GROUP BY mmsi")
TRACK_PATHS_SQL = (f"SELECT mmsi, CAST(count(*) AS INTEGER) AS points, "
                   f"list([longitude, latitude] ORDER BY received_at, id) AS path "
                   f"FROM {window('vessel_pings', AS_OF_VESSELS)} w GROUP BY mmsi HAVING count(*) >= 2")
LOITER_CANDIDATES_SQL = (f"WITH w AS {window('vessel_pings', AS_OF_VESSELS)} "
                         f"SELECT id, mmsi, vessel_name, latitude, longitude, CAST(speed_knots AS DOUBLE) AS speed_knots, "
                         f"CAST(heading AS DOUBLE) AS heading, received_at FROM w WHERE mmsi IN "
                         f"(SELECT mmsi FROM w GROUP BY mmsi HAVING count(*) FILTER (WHERE speed_knots <= 5) >= 3) "
                         f"ORDER BY mmsi, received_at, id")
LOITERING_VESSELS_SQL = loitering(AS_OF_VESSELS)
FILTER_VESSELS_SQL = filtered_vessels(AS_OF_VESSELS)
FILTER_AIRCRAFT_SQL = filtered_aircraft(AS_OF_AIRCRAFT)
ALL_ASSETS_SQL = assets(AS_OF_BOTH)
FIRST_BOX_CENTRE_LAT = "(SELECT (min_lat + max_lat) / 2 FROM aoi_boxes ORDER BY aoi_name LIMIT 1)"
FIRST_BOX_CENTRE_LON = "(SELECT (min_lon + max_lon) / 2 FROM aoi_boxes ORDER BY aoi_name LIMIT 1)"
VESSELS_IN_RADIUS_SQL = (
    f"SELECT mmsi, id, vessel_name, latitude, longitude, CAST(speed_knots AS DOUBLE) AS speed_knots, received_at, "
    f"distance_km FROM (SELECT *, {hav(FIRST_BOX_CENTRE_LAT, FIRST_BOX_CENTRE_LON, 'latitude', 'longitude')} "
    f"AS distance_km FROM {window('vessel_pings', AS_OF_VESSELS)} w) d WHERE distance_km <= 20.0 "
    f"QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY received_at DESC, id DESC) = 1")
AIRCRAFT_IN_RADIUS_SQL = (
    f"SELECT icao24, id, callsign, latitude, longitude, CAST(altitude_m AS DOUBLE) AS altitude_m, received_at, "
    f"distance_km FROM (SELECT *, {hav(FIRST_BOX_CENTRE_LAT, FIRST_BOX_CENTRE_LON, 'latitude', 'longitude')} "
    f"AS distance_km FROM {window('aircraft_pings', AS_OF_AIRCRAFT)} w) d WHERE distance_km <= 20.0 "
    f"QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY received_at DESC, id DESC) = 1")
SEEN = "strftime(timezone('UTC', received_at), '%Y-%m-%d %H:%M:%S')"
ASSET_DETAILS_SQL = (
    f"SELECT 'vessel' AS kind, CAST(mmsi AS VARCHAR) AS asset_id, coalesce(vessel_name, 'Unknown') AS name, "
    f"CAST(NULL AS VARCHAR) AS country, {rnd('coalesce(speed_knots, 0.0)', 1)} AS speed, "
    f"CAST(trunc(coalesce(heading, 0.0)) AS INTEGER) AS heading, CAST(NULL AS INTEGER) AS altitude_m, "
    f"{SEEN} AS seen_at FROM ({latest_vessels(AS_OF_BOTH)}) v UNION ALL "
    f"SELECT 'aircraft', icao24, coalesce(trim(callsign), 'Unknown'), coalesce(origin_country, 'Unknown'), "
    f"{rnd('coalesce(velocity_ms, 0.0)', 1)}, CAST({rnd('coalesce(heading, 0.0)', 0)} AS INTEGER), "
    f"CAST({rnd('coalesce(altitude_m, 0.0)', 0)} AS INTEGER), {SEEN} FROM ({latest_aircraft(AS_OF_BOTH)}) a")
CLEAN_CALLSIGN = "(CASE WHEN trim(l.callsign) IS NULL OR trim(l.callsign) = '' THEN 'Unknown' ELSE trim(l.callsign) END)"
ASSET_ROSTER_SQL = (
    f"SELECT 'vessel' AS kind, CAST(f.mmsi AS VARCHAR) AS asset_id, "
    f"coalesce(l.vessel_name, 'Unknown') || ' (' || CAST(f.mmsi AS VARCHAR) || ')' AS label, "
    f"CAST(row_number() OVER (ORDER BY l.vessel_name NULLS LAST, f.mmsi) AS INTEGER) AS position "
    f"FROM ({filtered_vessels(AS_OF_BOTH)}) f JOIN ({latest_vessels(AS_OF_BOTH)}) l ON f.mmsi = l.mmsi "
    f"UNION ALL SELECT 'aircraft', f.icao24, {CLEAN_CALLSIGN} || ' (' || f.icao24 || ')', "
    f"CAST(row_number() OVER (ORDER BY {CLEAN_CALLSIGN}, f.icao24) AS INTEGER) "
    f"FROM ({filtered_aircraft(AS_OF_BOTH)}) f JOIN ({latest_aircraft(AS_OF_BOTH)}) l ON f.icao24 = l.icao24")
FLEET_COUNTS_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS vessels, CAST(count(*) FILTER (WHERE speed_knots >= 0.5) AS BIGINT) AS moving, "
    f"CAST(count(*) FILTER (WHERE speed_knots < 0.5) AS BIGINT) AS docked, "
    f"CAST(count(*) FILTER (WHERE mmsi IN (SELECT mmsi FROM ({loitering(AS_OF_BOTH)}) lv)) AS BIGINT) AS loitering, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({filtered_aircraft(AS_OF_BOTH)}) fa) AS aircraft "
    f"FROM ({filtered_vessels(AS_OF_BOTH)}) fv")
PINGS_IN_AOI_SQL = ("SELECT b.aoi_name, p.id, p.mmsi, p.received_at FROM vessel_pings p JOIN aoi_boxes b "
                    "ON p.longitude > b.min_lon AND p.longitude < b.max_lon "
                    "AND p.latitude > b.min_lat AND p.latitude < b.max_lat")

# --- event views -------------------------------------------------------------

ANOMALY_CENTERS_SQL = f"SELECT event_id, anomaly_id, lat, lon FROM ({centres()}) c"
RING = ("list_transform(range(65), lambda i: [c.lon + CASE WHEN abs(cos(radians(c.lat))) < 1e-6 THEN 0.0 "
        "ELSE 20.0 / (111.0 * cos(radians(c.lat))) * sin(radians(i * (360.0 / 64))) END, "
        "c.lat + 20.0 / 111.0 * cos(radians(i * (360.0 / 64)))])")
RADIUS_RINGS_SQL = f"SELECT event_id, {RING} AS ring FROM ({centres()}) c WHERE c.lat IS NOT NULL AND c.lon IS NOT NULL"
AOI_FOOTPRINTS_SQL = (
    "SELECT aoi_name, [[min_lon, min_lat], [max_lon, min_lat], [max_lon, max_lat], [min_lon, max_lat], "
    "[min_lon, min_lat]] AS ring, 'POLYGON((' || concat_ws(',', "
    "CAST(min_lon AS VARCHAR) || ' ' || CAST(min_lat AS VARCHAR), CAST(max_lon AS VARCHAR) || ' ' || CAST(min_lat AS VARCHAR), "
    "CAST(max_lon AS VARCHAR) || ' ' || CAST(max_lat AS VARCHAR), CAST(min_lon AS VARCHAR) || ' ' || CAST(max_lat AS VARCHAR), "
    "CAST(min_lon AS VARCHAR) || ' ' || CAST(min_lat AS VARCHAR)) || '))' AS wkt, "
    "(min_lon + max_lon) / 2 AS center_lon, (min_lat + max_lat) / 2 AS center_lat FROM aoi_boxes")
NEARBY_ASSETS_SQL = pairs("anomaly_events", AS_OF_BOTH)
CORRELATED_EVENTS_SQL = f"SELECT * FROM ({correlated()}) ce ORDER BY {RANK_ORDER}"
FILTER_EVENTS_SQL = f"SELECT {FILTERED_COLS} FROM ({filtered_events()}) fe ORDER BY {RANK_ORDER}"
DEDUPE_EVENTS_SQL = deduped()
RANKED_EVENTS_SQL = ranked()
RANKED_BRIEFING_SQL = ranked(TOP_EVENTS)
OVERVIEW_KPIS_SQL = (
    f"SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({filtered_vessels(AS_OF_BOTH)}) v) AS vessels, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM ({filtered_aircraft(AS_OF_BOTH)}) a) AS aircraft, "
    f"CAST(count(*) AS BIGINT) AS events, "
    f"CAST(count(*) FILTER (WHERE priority IN ('URGENT', 'HIGH')) AS BIGINT) AS high_priority "
    f"FROM ({filtered_events()}) fe")
CORRELATED_VESSELS_SQL = (
    f"SELECT v.mmsi, CAST(count(DISTINCT c.event_id) AS BIGINT) AS events "
    f"FROM ({filtered_events()}) fe JOIN ({centres()}) c ON c.event_id = fe.event_id, "
    f"({filtered_vessels(AS_OF_BOTH)}) v WHERE c.lat IS NOT NULL AND "
    f"{hav('c.lat', 'c.lon', 'v.latitude', 'v.longitude')} <= 20.0 GROUP BY v.mmsi")
CLASSIFY_VESSELS_SQL = (
    f"WITH f AS ({filtered_vessels(AS_OF_BOTH)}), l AS ({loitering(AS_OF_BOTH)}), "
    f"c AS ({CORRELATED_VESSELS_SQL}) "
    f"SELECT f.mmsi, CASE WHEN f.speed_knots IS NULL THEN 'unknown' WHEN f.speed_knots < 0.5 THEN 'docked' "
    f"WHEN f.speed_knots < 5 THEN 'slow' WHEN f.speed_knots < 12 THEN 'medium' ELSE 'fast' END AS speed_class, "
    f"CASE WHEN l.mmsi IS NOT NULL THEN 'Loitering' WHEN f.speed_knots >= 0.5 THEN 'Moving' ELSE 'Docked' END "
    f"AS status, CASE WHEN c.mmsi IS NOT NULL AND l.mmsi IS NOT NULL THEN 'Correlated | Loitering' "
    f"WHEN c.mmsi IS NOT NULL THEN 'Correlated' WHEN l.mmsi IS NOT NULL THEN 'Loitering' ELSE 'Normal' END AS flags "
    f"FROM f LEFT JOIN l ON f.mmsi = l.mmsi LEFT JOIN c ON f.mmsi = c.mmsi")
ASSESSMENT_BANDS_SQL = (
    f"SELECT event_id, CASE WHEN ndvi_delta >= 0.35 THEN 'significant' WHEN ndvi_delta >= 0.20 THEN 'moderate' "
    f"ELSE 'low' END AS change_band, CASE WHEN cnn_score >= 0.95 THEN 'high' WHEN cnn_score >= 0.80 THEN 'moderate' "
    f"ELSE 'lower' END AS reliability, CASE WHEN nearby_vessels + nearby_aircraft >= 3 THEN 'high' "
    f"WHEN nearby_vessels + nearby_aircraft >= 1 THEN 'some' ELSE 'none' END AS activity FROM ({correlated()}) ce")
ANOMALY_SUMMARY_SQL = (
    f"SELECT CAST(count(*) AS BIGINT) AS events, coalesce({rnd('avg(confidence)', 4)}, 0.0) AS mean_confidence, "
    f"coalesce({rnd('max(confidence)', 4)}, 0.0) AS max_confidence, "
    "CAST(count(DISTINCT (date_old, date_new)) FILTER (WHERE date_old IS NOT NULL AND date_new IS NOT NULL) AS BIGINT) "
    "AS date_pairs, coalesce(min(date_old), 'N/A') AS first_date, coalesce(max(date_new), 'N/A') AS last_date "
    "FROM anomaly_events")
TOP_ANOMALIES_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY {TOP_ORDER}) AS INTEGER) AS rank, id, aoi_name, "
                     f"date_old, date_new, row_px, col_px, confidence, detected_at FROM anomaly_events "
                     f"ORDER BY {TOP_ORDER} LIMIT 50")
ANOMALIES_ABOVE_SQL = (f"SELECT CAST(row_number() OVER (ORDER BY {TOP_ORDER}) AS INTEGER) AS rank, id, confidence, "
                       f"detected_at FROM anomaly_events WHERE confidence >= 0.0")
NDVI_SCORE = "(CASE WHEN mean_delta IS NULL THEN NULL ELSE least(mean_delta, 1.0) END)"
SCORE_ANOMALIES_SQL = (f"SELECT id, {NDVI_SCORE} AS ndvi_score, "
                       f"{rnd(f'({NDVI_SCORE} + cnn_score) / 2.0', 4)} AS confidence FROM anomaly_events "
                       "ORDER BY confidence DESC NULLS LAST, id")
FIRST_LOADED_EVENTS_SQL = (
    "SELECT aoi_name, date_old, date_new, row_px, col_px, id, patch_size, mean_delta, max_delta, ndvi_score, "
    "cnn_score, confidence, detected_at, loaded_at FROM anomaly_events QUALIFY row_number() OVER "
    "(PARTITION BY aoi_name, date_old, date_new, row_px, col_px ORDER BY loaded_at NULLS LAST, id) = 1")

# --- loading, scenes and rasters ----------------------------------------------

STREAM_BACKLOG_SQL = (
    "WITH e AS (SELECT topic, partition_no, max(frame_offset) + 1 AS end_offset FROM ais_frames "
    "GROUP BY topic, partition_no), g AS (SELECT DISTINCT group_id, topic FROM consumer_commits), "
    "c AS (SELECT group_id, topic, partition_no, max(committed_offset) AS committed_offset FROM consumer_commits "
    "GROUP BY group_id, topic, partition_no) "
    "SELECT g.group_id, g.topic, e.partition_no, e.end_offset, CAST(coalesce(c.committed_offset, 0) AS BIGINT) "
    "AS committed_offset, e.end_offset - coalesce(c.committed_offset, 0) AS lag FROM g JOIN e ON g.topic = e.topic "
    "LEFT JOIN c ON c.group_id = g.group_id AND c.topic = g.topic AND c.partition_no = e.partition_no")
SCENE_DATES_SQL = ("SELECT aoi_name, scene_date, CAST(row_number() OVER (PARTITION BY aoi_name ORDER BY scene_date) "
                   "AS INTEGER) AS ordinal FROM (SELECT DISTINCT aoi_name, scene_date FROM raster_grids) d")
LATEST_DATE_PAIR_SQL = (
    "SELECT aoi_name, date_old, date_new FROM (SELECT aoi_name, lag(scene_date) OVER w AS date_old, "
    "scene_date AS date_new, row_number() OVER w AS i, count(*) OVER (PARTITION BY aoi_name) AS n FROM "
    "(SELECT DISTINCT aoi_name, scene_date FROM raster_grids) d WINDOW w AS (PARTITION BY aoi_name ORDER BY scene_date)) x "
    "WHERE date_old IS NOT NULL AND i = n")
RASTER_INVENTORY_SQL = (
    "SELECT scene_date || '/' || aoi_name || '_' || scene_date || '_' || band || '.tif' AS key, aoi_name, scene_date, "
    "band FROM (SELECT DISTINCT aoi_name, scene_date, band FROM raster_grids) d ORDER BY key")
SCENE_KEYS_SQL = (
    "SELECT product_name, CASE WHEN regexp_full_match(left(split_part(product_name, '_', 3), 8), '[0-9]{8}') "
    "THEN left(split_part(product_name, '_', 3), 8) END AS scene_date FROM (SELECT DISTINCT product_name "
    "FROM scene_catalog) d")
EXTRACT_BANDS_SQL = (
    "SELECT path, band, member, resolution_m FROM (SELECT path, b.band, coalesce("
    "list_filter(members, lambda m: suffix(m, '_' || b.band || '_10m.jp2'))[1], "
    "list_filter(members, lambda m: suffix(m, '_' || b.band || '_20m.jp2'))[1]) AS member, "
    "CASE WHEN len(list_filter(members, lambda m: suffix(m, '_' || b.band || '_10m.jp2'))) > 0 THEN 10 "
    "WHEN len(list_filter(members, lambda m: suffix(m, '_' || b.band || '_20m.jp2'))) > 0 THEN 20 END AS resolution_m "
    "FROM scene_archives, (SELECT 'B04' AS band UNION ALL SELECT 'B08') b) x WHERE member IS NOT NULL")
LATEST_ARCHIVE_SQL = ("SELECT path, modified_at, size_bytes FROM scene_archives "
                      "ORDER BY modified_at DESC, path LIMIT 1")
TILE_PIXELS_SQL = (
    "SELECT aoi_name, scene_date, band, CAST(row_px + (i - 1) // width AS INTEGER) AS row, "
    "CAST(col_px + (i - 1) % width AS INTEGER) AS col, pixels[i] AS value "
    "FROM (SELECT *, generate_subscripts(pixels, 1) AS i FROM band_tiles) t")
NDVI_SQL = (
    f"WITH p AS ({TILE_PIXELS_SQL}) SELECT r.aoi_name, r.scene_date, r.row, r.col, "
    "CASE WHEN n.value IS NULL OR r.value IS NULL THEN CAST('NaN' AS DOUBLE) WHEN n.value + r.value = 0 THEN 0.0 "
    "ELSE (n.value - r.value) / (n.value + r.value) END AS ndvi "
    "FROM p r JOIN p n ON r.aoi_name = n.aoi_name AND r.scene_date = n.scene_date AND r.row = n.row "
    "AND r.col = n.col WHERE r.band = 'B04' AND n.band = 'B08'")
CHANNELS = (
    f"WITH p AS ({TILE_PIXELS_SQL}), q AS (SELECT aoi_name, scene_date, band, row, col, "
    "CASE WHEN isnan(value) OR isinf(value) OR value IS NULL THEN 0.0 ELSE value END AS v FROM p), "
    "ch AS (SELECT n.aoi_name, n.scene_date, n.row, n.col, n.v AS r, r.v AS g, r.v AS b FROM q n JOIN q r "
    "ON n.aoi_name = r.aoi_name AND n.scene_date = r.scene_date AND n.row = r.row AND n.col = r.col "
    "WHERE n.band = 'B08' AND r.band = 'B04')")
CONTRAST_STRETCH_SQL = (
    f"{CHANNELS}, vals AS (SELECT aoi_name, scene_date, unnest([r, g, b]) AS v FROM ch), "
    "lim AS (SELECT aoi_name, scene_date, quantile_cont(v, 0.02) AS lo, quantile_cont(v, 0.98) AS hi0 FROM vals "
    "GROUP BY aoi_name, scene_date), l2 AS (SELECT aoi_name, scene_date, lo, CASE WHEN hi0 <= lo THEN lo + 1 "
    "ELSE hi0 END AS hi FROM lim) SELECT ch.aoi_name, ch.scene_date, ch.row, ch.col, "
    "CAST(floor(255.0 * least(1.0, greatest(0.0, (ch.r - lo) / (hi - lo)))) AS INTEGER) AS r, "
    "CAST(floor(255.0 * least(1.0, greatest(0.0, (ch.g - lo) / (hi - lo)))) AS INTEGER) AS g, "
    "CAST(floor(255.0 * least(1.0, greatest(0.0, (ch.b - lo) / (hi - lo)))) AS INTEGER) AS b "
    "FROM ch JOIN l2 ON ch.aoi_name = l2.aoi_name AND ch.scene_date = l2.scene_date")
STREAM_LATEST_POSITIONS_SQL = (
    "SELECT kind, asset_id, id, latitude, longitude, received_at FROM ("
    "SELECT 'vessel' AS kind, CAST(mmsi AS VARCHAR) AS asset_id, id, latitude, longitude, received_at "
    "FROM vessel_pings UNION ALL SELECT 'aircraft', icao24, id, latitude, longitude, received_at FROM aircraft_pings) u "
    "QUALIFY row_number() OVER (PARTITION BY kind, asset_id ORDER BY received_at DESC, id DESC) = 1")
STREAM_CORRELATION_SQL = (f"SELECT event_id, anomaly_id, priority, confidence, nearby_vessels, nearby_aircraft, "
                          f"nearest_km, last_activity FROM ({correlated()}) ce ORDER BY {RANK_ORDER}")


# --- aircraft poll decoding ------------------------------------------------------


def slot(k: int) -> str:
    return f"json_extract_string(v, '$[{k}]')"


WELL_FORMED_POLLS = ("SELECT poll_id, polled_at, body FROM adsb_polls WHERE body IS NOT NULL AND json_valid(body) "
                     "AND json_type(body) = 'OBJECT'")
STATE_VECTORS = (
    f"SELECT poll_id, polled_at, unnest(json_extract(body, '$.states[*]')) AS v, "
    f"unnest(generate_series(0, CAST(json_array_length(body, '$.states') AS BIGINT) - 1)) AS state_index "
    f"FROM ({WELL_FORMED_POLLS}) p WHERE json_type(body, '$.states') = 'ARRAY'")
EXPLODE_STATE_VECTORS_SQL = (
    f"SELECT poll_id, polled_at, CAST(state_index AS INTEGER) AS state_index, {slot(0)} AS icao24, "
    f"{slot(1)} AS callsign, {slot(2)} AS origin_country, "
    f"to_timestamp(TRY_CAST({slot(3)} AS DECIMAL(20, 6))) AS time_position, "
    f"to_timestamp(TRY_CAST({slot(4)} AS DECIMAL(20, 6))) AS last_contact, "
    f"TRY_CAST({slot(5)} AS DOUBLE) AS longitude, TRY_CAST({slot(6)} AS DOUBLE) AS latitude, "
    f"TRY_CAST({slot(7)} AS DOUBLE) AS baro_altitude, TRY_CAST({slot(8)} AS BOOLEAN) AS on_ground, "
    f"TRY_CAST({slot(9)} AS DOUBLE) AS velocity, TRY_CAST({slot(10)} AS DOUBLE) AS true_track, "
    f"TRY_CAST({slot(11)} AS DOUBLE) AS vertical_rate, TRY_CAST({slot(13)} AS DOUBLE) AS geo_altitude, "
    f"{slot(14)} AS squawk, TRY_CAST({slot(15)} AS BOOLEAN) AS spi, "
    f"TRY_CAST({slot(16)} AS INTEGER) AS position_source FROM ({STATE_VECTORS}) s")


def fits(col: str, precision: int) -> str:
    return f"({col} IS NULL OR TRY_CAST({col} AS DECIMAL({precision}, 2)) IS NOT NULL)"


VECTOR_REASON = (
    "CASE WHEN icao24 IS NULL THEN 'no_id' "
    "WHEN latitude IS NULL OR longitude IS NULL OR latitude = 0 OR longitude = 0 THEN 'no_position' "
    "WHEN coalesce(on_ground, false) THEN 'on_ground' "
    f"WHEN NOT ({fits('baro_altitude', 10)} AND {fits('velocity', 8)} AND {fits('true_track', 6)} "
    f"AND {fits('vertical_rate', 8)}) THEN 'overflow' END")
STRIP = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
INGEST_AIRCRAFT_POLLS_SQL = (
    f"SELECT poll_id, state_index, {STRIP.format('icao24')} AS icao24, "
    f"coalesce({STRIP.format('callsign')}, '') AS callsign, origin_country, latitude, longitude, "
    f"TRY_CAST(baro_altitude AS DECIMAL(10, 2)) AS altitude_m, TRY_CAST(velocity AS DECIMAL(8, 2)) AS velocity_ms, "
    f"TRY_CAST(true_track AS DECIMAL(6, 2)) AS heading, TRY_CAST(vertical_rate AS DECIMAL(8, 2)) AS vertical_rate, "
    f"squawk, 'opensky' AS source, time_position AS event_time, polled_at AS received_at "
    f"FROM ({EXPLODE_STATE_VECTORS_SQL}) x WHERE ({VECTOR_REASON}) IS NULL")
ADSB_POLL_REJECTS_SQL = (
    f"SELECT poll_id, -1 AS state_index, 'malformed' AS reason FROM adsb_polls "
    f"WHERE poll_id NOT IN (SELECT poll_id FROM ({WELL_FORMED_POLLS}) w) UNION ALL "
    f"SELECT poll_id, state_index, {VECTOR_REASON} AS reason FROM ({EXPLODE_STATE_VECTORS_SQL}) x "
    f"WHERE ({VECTOR_REASON}) IS NOT NULL")

# --- ship frame decoding ------------------------------------------------------------

NUMERIC_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def jnum(path: str, sql_type: str = "DOUBLE") -> str:
    return (f"CASE WHEN json_type(pj, '{path}') IN {NUMERIC_JSON} "
            f"THEN CAST(json_extract_string(pj, '{path}') AS {sql_type}) END")


def rnum(field: str, sql_type: str = "DOUBLE") -> str:
    return (f"CASE WHEN json_type(rep, '$.{field}') IN {NUMERIC_JSON} "
            f"THEN TRY_CAST(json_extract_string(rep, '$.{field}') AS {sql_type}) END")


def nonempty(path: str) -> str:
    return (f"(json_type(pj, '{path}') = 'OBJECT' AND len(json_keys(pj, '{path}')) > 0)")


TIME_PATTERN = (r"^\s*(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.(\d+))?\s*(?:(Z)|([+-]\d{2}):?(\d{2}))?"
                r"(?:\s*UTC)?\s*$")


def feed_time(t: str) -> str:
    g = [f"regexp_extract({t}, '{TIME_PATTERN}', {i})" for i in range(7)]
    zone = f"CASE WHEN {g[4]} = 'Z' THEN '+00:00' WHEN {g[5]} <> '' THEN {g[5]} || ':' || {g[6]} END"
    return (f"CASE WHEN regexp_matches({t}, '{TIME_PATTERN}') AND ({zone}) IS NOT NULL THEN "
            f"TRY_CAST({g[1]} || ' ' || {g[2]} || '.' || rpad(left({g[3]}, 6), 6, '0') || ({zone}) AS TIMESTAMPTZ) END")


VALID = ("(SELECT *, CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload END AS pj "
         "FROM ais_frames)")
FRAMES = (
    "SELECT *, CASE WHEN pj IS NULL OR json_type(pj) <> 'OBJECT' "
    "OR NOT starts_with(ltrim(payload), '{') THEN NULL ELSE coalesce("
    f"CASE WHEN {nonempty('$.Message.PositionReport')} THEN json_extract(pj, '$.Message.PositionReport') END, "
    f"CASE WHEN {nonempty('$.Message.StandardClassBPositionReport')} "
    "THEN json_extract(pj, '$.Message.StandardClassBPositionReport') END, "
    f"CASE WHEN {nonempty('$.Message.ExtendedClassBPositionReport')} "
    f"THEN json_extract(pj, '$.Message.ExtendedClassBPositionReport') END) END AS rep FROM {VALID} v")
DECODED = (
    f"SELECT frame_id, partition_no, frame_offset, landed_at, payload, rep, "
    f"pj IS NULL OR json_type(pj) <> 'OBJECT' OR NOT starts_with(ltrim(payload), '{{') AS malformed, "
    f"{jnum('$.MetaData.MMSI', 'BIGINT')} AS mmsi, "
    f"coalesce(json_exists(pj, '$.MetaData.ShipName'), false) AS name_present, "
    f"coalesce(json_type(pj, '$.MetaData.ShipName') = 'NULL', false) AS name_null, "
    f"json_extract_string(pj, '$.MetaData.ShipName') AS ship_name, "
    f"{jnum('$.MetaData.latitude')} AS latitude, {jnum('$.MetaData.longitude')} AS longitude, "
    f"{rnum('Sog')} AS sog, {rnum('TrueHeading')} AS hdg, {rnum('Cog')} AS cog, "
    f"{rnum('NavigationalStatus', 'INTEGER')} AS nav_status, "
    f"json_extract_string(pj, '$.MetaData.time_utc') AS time_text FROM ({FRAMES}) f")
FRAME_REASON = (
    "CASE WHEN malformed THEN 'malformed' WHEN rep IS NULL THEN 'no_report' "
    "WHEN mmsi IS NULL OR mmsi = 0 THEN 'bad_mmsi' WHEN name_null THEN 'null_name' "
    "WHEN latitude IS NULL OR longitude IS NULL OR latitude = 0 OR longitude = 0 THEN 'bad_position' "
    f"WHEN NOT ({fits('sog', 6)} AND {fits('hdg', 6)} AND {fits('cog', 6)}) THEN 'overflow' END")
INGEST_VESSEL_FRAMES_SQL = (
    f"SELECT frame_id, mmsi, CASE WHEN name_present THEN {STRIP.format('ship_name')} ELSE '' END AS vessel_name, "
    f"latitude, longitude, TRY_CAST(sog AS DECIMAL(6, 2)) AS speed_knots, TRY_CAST(hdg AS DECIMAL(6, 2)) AS heading, "
    f"TRY_CAST(cog AS DECIMAL(6, 2)) AS course, nav_status, 'aisstream' AS source, "
    f"{feed_time('time_text')} AS event_time, landed_at AS received_at FROM ({DECODED}) d "
    f"WHERE ({FRAME_REASON}) IS NULL")
AIS_FRAME_REJECTS_SQL = (f"SELECT frame_id, partition_no, frame_offset, {FRAME_REASON} AS reason FROM ({DECODED}) d "
                         f"WHERE ({FRAME_REASON}) IS NOT NULL")

# --- event files ----------------------------------------------------------------------

EVENT_RECORD = ('[{"row": "INTEGER", "col": "INTEGER", "patch_size": "INTEGER", "mean_delta": "DOUBLE", '
                '"max_delta": "DOUBLE", "ndvi_score": "DOUBLE", "cnn_score": "DOUBLE", "confidence": "DOUBLE", '
                '"detected_at": "VARCHAR"}]')
EVENT_PATH = r"anomalies/([^/]+)/anomalies_(.*)_vs_(.*)\.json$"
PARSED_FILES = ("SELECT path, content, content IS NOT NULL AND json_valid(content) AND json_type(content) = 'ARRAY' "
                "AS parsed FROM anomaly_files")
READ_EVENT_FILES_SQL = (
    f"SELECT path, CAST(i - 1 AS INTEGER) AS position, regexp_extract(path, '{EVENT_PATH}', 1) AS aoi_name, "
    f"regexp_extract(path, '{EVENT_PATH}', 2) AS date_old, regexp_extract(path, '{EVENT_PATH}', 3) AS date_new, "
    f"r.row AS row_px, r.col AS col_px, r.patch_size, r.mean_delta, r.max_delta, r.ndvi_score, r.cnn_score, "
    f"r.confidence, TRY_CAST(r.detected_at AS TIMESTAMPTZ) AS detected_at FROM ("
    f"SELECT path, unnest(recs) AS r, unnest(generate_series(1, len(recs))) AS i FROM ("
    f"SELECT path, from_json(content, '{EVENT_RECORD}') AS recs FROM ({PARSED_FILES}) f WHERE parsed) a) b")
NEW_RECORDS = (
    f"SELECT * FROM ({READ_EVENT_FILES_SQL}) r WHERE NOT EXISTS (SELECT 1 FROM anomaly_events e "
    f"WHERE e.aoi_name IS NOT DISTINCT FROM r.aoi_name AND e.date_old IS NOT DISTINCT FROM r.date_old "
    f"AND e.date_new IS NOT DISTINCT FROM r.date_new AND e.row_px IS NOT DISTINCT FROM r.row_px "
    f"AND e.col_px IS NOT DISTINCT FROM r.col_px) QUALIFY row_number() OVER (PARTITION BY aoi_name, date_old, "
    f"date_new, row_px, col_px ORDER BY path, position) = 1")
LOAD_REPORT_SQL = (
    f"SELECT f.path, f.parsed, CAST(CASE WHEN f.parsed THEN json_array_length(f.content) ELSE 0 END AS BIGINT) "
    f"AS records, CAST(coalesce(n.loaded, 0) AS BIGINT) AS loaded, "
    f"CAST(CASE WHEN f.parsed THEN json_array_length(f.content) ELSE 0 END - coalesce(n.loaded, 0) AS BIGINT) "
    f"AS skipped FROM ({PARSED_FILES}) f LEFT JOIN (SELECT path, count(*) AS loaded FROM ({NEW_RECORDS}) x "
    f"GROUP BY path) n ON n.path = f.path")

# --- scene pairs, alignment and before/after pictures -------------------------------

INVENTORY = ("SELECT DISTINCT aoi_name, scene_date || '/' || aoi_name || '_' || scene_date || '_' || band || '.tif' "
             "AS key FROM raster_grids")


def pick(col: str) -> str:
    d = f"left(e.{col}, 10)"
    return (f"(SELECT max(i.key) FROM ({INVENTORY}) i WHERE i.aoi_name = e.aoi_name AND {d} IS NOT NULL AND "
            f"(contains(regexp_extract(i.key, '([^/]*)$', 1), {d}) "
            f"OR contains(regexp_extract(i.key, '([^/]*)$', 1), replace({d}, '-', ''))))")


def nth_last_key(n: int) -> str:
    return (f"(SELECT key FROM ({INVENTORY}) i WHERE i.aoi_name = e.aoi_name ORDER BY key DESC "
            f"LIMIT 1 OFFSET {n})")


BEFORE_AFTER_SCENES_SQL = (
    f"SELECT e.id AS event_id, CASE WHEN {pick('date_old')} IS NULL AND {pick('date_new')} IS NULL "
    f"THEN coalesce({nth_last_key(1)}, {nth_last_key(0)}) ELSE {pick('date_old')} END AS before_key, "
    f"CASE WHEN {pick('date_old')} IS NULL AND {pick('date_new')} IS NULL THEN {nth_last_key(0)} "
    f"ELSE {pick('date_new')} END AS after_key FROM anomaly_events e")

RED_GRIDS = ("SELECT DISTINCT ON (aoi_name, scene_date) aoi_name, scene_date, width, height, transform "
             "FROM raster_grids WHERE band = 'B04' ORDER BY aoi_name, scene_date")
PAIR_GRIDS = (
    f"SELECT p.aoi_name, p.date_old, p.date_new, o.width AS w_o, o.height AS h_o, o.transform AS t_o, "
    f"n.width AS w_n, n.height AS h_n, n.transform AS t_n FROM ({LATEST_DATE_PAIR_SQL}) p "
    f"JOIN ({RED_GRIDS}) o ON o.aoi_name = p.aoi_name AND o.scene_date = p.date_old "
    f"JOIN ({RED_GRIDS}) n ON n.aoi_name = p.aoi_name AND n.scene_date = p.date_new")
OLD_PIXELS = (
    f"SELECT g.*, r.row, c.col FROM ({PAIR_GRIDS}) g, "
    f"LATERAL (SELECT unnest(range(g.h_o)) AS row) r, LATERAL (SELECT unnest(range(g.w_o)) AS col) c")
UV = (
    "SELECT *, ((t_n[5] * (x - t_n[3]) - t_n[2] * (y - t_n[6])) / (t_n[1] * t_n[5] - t_n[2] * t_n[4])) - 0.5 AS u, "
    "((t_n[1] * (y - t_n[6]) - t_n[4] * (x - t_n[3])) / (t_n[1] * t_n[5] - t_n[2] * t_n[4])) - 0.5 AS v FROM ("
    "SELECT *, t_o[3] + t_o[1] * (col + 0.5) + t_o[2] * (row + 0.5) AS x, "
    f"t_o[6] + t_o[4] * (col + 0.5) + t_o[5] * (row + 0.5) AS y FROM ({OLD_PIXELS}) d) xy")
NEIGHBOURS = (
    "SELECT aoi_name, date_old, date_new, row, col, w_n, h_n, "
    "CAST(floor(v) AS BIGINT) + di AS nr, CAST(floor(u) AS BIGINT) + dj AS nc, "
    "(CASE WHEN di = 1 THEN v - floor(v) ELSE 1 - (v - floor(v)) END) "
    "* (CASE WHEN dj = 1 THEN u - floor(u) ELSE 1 - (u - floor(u)) END) AS w "
    f"FROM ({UV}) q, (SELECT 0 AS di UNION ALL SELECT 1) a, (SELECT 0 AS dj UNION ALL SELECT 1) b")
ALIGN_TO_GRID_SQL = (
    f"WITH nd AS ({NDVI_SQL}), pg AS ({PAIR_GRIDS}), "
    f"same AS (SELECT d.aoi_name, d.date_old, d.date_new, d.row, d.col, nd.ndvi AS ndvi_new FROM ({OLD_PIXELS}) d "
    f"LEFT JOIN nd ON nd.aoi_name = d.aoi_name AND nd.scene_date = d.date_new AND nd.row = d.row AND nd.col = d.col "
    f"WHERE d.w_o = d.w_n AND d.h_o = d.h_n AND d.t_o = d.t_n), "
    f"moved AS (SELECT n.aoi_name, n.date_old, n.date_new, n.row, n.col, "
    f"sum(n.w * nd.ndvi) FILTER (WHERE nd.ndvi IS NOT NULL) AS s, "
    f"sum(n.w) FILTER (WHERE nd.ndvi IS NOT NULL) AS ws "
    f"FROM ({NEIGHBOURS}) n JOIN pg ON pg.aoi_name = n.aoi_name AND pg.date_old = n.date_old "
    f"AND pg.date_new = n.date_new AND NOT (pg.w_o = pg.w_n AND pg.h_o = pg.h_n AND pg.t_o = pg.t_n) "
    f"LEFT JOIN nd ON nd.aoi_name = n.aoi_name AND nd.scene_date = n.date_new AND nd.row = n.nr AND nd.col = n.nc "
    f"WHERE n.nr >= 0 AND n.nr < n.h_n AND n.nc >= 0 AND n.nc < n.w_n "
    f"GROUP BY n.aoi_name, n.date_old, n.date_new, n.row, n.col), "
    f"moved_all AS (SELECT d.aoi_name, d.date_old, d.date_new, d.row, d.col, "
    f"CASE WHEN m.ws IS NULL OR m.ws = 0 THEN NULL ELSE m.s / m.ws END AS ndvi_new FROM ({OLD_PIXELS}) d "
    f"LEFT JOIN moved m ON m.aoi_name = d.aoi_name AND m.date_old = d.date_old AND m.date_new = d.date_new "
    f"AND m.row = d.row AND m.col = d.col WHERE NOT (d.w_o = d.w_n AND d.h_o = d.h_n AND d.t_o = d.t_n)) "
    f"SELECT aoi_name, date_old, date_new, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col, ndvi_new "
    f"FROM same UNION ALL SELECT aoi_name, date_old, date_new, CAST(row AS INTEGER), CAST(col AS INTEGER), ndvi_new "
    f"FROM moved_all")

DELTAS = (
    f"SELECT a.aoi_name, a.date_old, a.date_new, a.row, a.col, abs(a.ndvi_new - o.ndvi) AS delta "
    f"FROM ({ALIGN_TO_GRID_SQL}) a JOIN ({NDVI_SQL}) o ON o.aoi_name = a.aoi_name AND o.scene_date = a.date_old "
    f"AND o.row = a.row AND o.col = a.col WHERE a.ndvi_new IS NOT NULL AND o.ndvi IS NOT NULL")
PATCH = 512
PATCHES = (
    f"SELECT aoi_name, date_old, date_new, CAST(floor(row / {PATCH}) * {PATCH} AS INTEGER) AS row_px, "
    f"CAST(floor(col / {PATCH}) * {PATCH} AS INTEGER) AS col_px, "
    f"CASE WHEN count(*) FILTER (WHERE isnan(delta)) > 0 THEN CAST('NaN' AS DOUBLE) ELSE avg(delta) END AS mean_delta, "
    f"max(delta) AS max_delta, count(*) AS n, list(delta ORDER BY row, col) AS deltas "
    f"FROM ({DELTAS}) d GROUP BY ALL")
CHANGED_PATCHES_SQL = (
    f"SELECT aoi_name, date_old, date_new, row_px, col_px, {PATCH} AS patch_size, {rnd('mean_delta', 4)} AS mean_delta, "
    f"{rnd('max_delta', 4)} AS max_delta FROM ({PATCHES}) p WHERE NOT isnan(mean_delta) AND mean_delta >= 0.15")
PATCH_DATASET_SQL = (
    f"SELECT aoi_name, date_old, date_new, row_px, col_px, "
    f"CASE WHEN NOT isnan(mean_delta) AND mean_delta >= 0.15 THEN 1 ELSE 0 END AS label, "
    f"CAST(n AS INTEGER) AS n_pixels, "
    f"CAST(list_transform(range({PATCH * PATCH}), lambda i: deltas[(i % len(deltas)) + 1]) AS FLOAT[]) AS values "
    f"FROM ({PATCHES}) p")

WRITE_BAND_TILES_SQL = "SELECT aoi_name, scene_date, band, row_px, col_px, height, width, pixels FROM band_tiles"
WRITE_EVENT_FILES_SQL = (
    f"SELECT 'anomalies/' || aoi_name || '/anomalies_' || date_old || '_vs_' || date_new || '.json' AS path, "
    f"row_px AS row, col_px AS col, confidence, detected_at FROM ({FIRST_LOADED_EVENTS_SQL}) f")
EVENT_FILE_REJECTS_SQL = f"SELECT f.path, a.modified_at FROM ({PARSED_FILES}) f JOIN anomaly_files a ON a.path = f.path WHERE NOT f.parsed"
PATCH_LABEL_COUNTS_SQL = (
    f"SELECT label, count(*) AS patches FROM (SELECT CASE WHEN NOT isnan(mean_delta) AND mean_delta >= 0.15 "
    f"THEN 1 ELSE 0 END AS label FROM ({PATCHES}) p) l GROUP BY label ORDER BY label")

# --- scene search -------------------------------------------------------------------------


def orient(ax, ay, bx, by, cx, cy) -> str:
    return f"sign(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def on_segment(ax, ay, bx, by, px, py) -> str:
    return (f"({px} >= least({ax}, {bx}) AND {px} <= greatest({ax}, {bx}) "
            f"AND {py} >= least({ay}, {by}) AND {py} <= greatest({ay}, {by}))")


def meet(a, b, c, d) -> str:
    (ax, ay), (bx, by), (cx, cy), (dx, dy) = a, b, c, d
    o1, o2 = orient(ax, ay, bx, by, cx, cy), orient(ax, ay, bx, by, dx, dy)
    o3, o4 = orient(cx, cy, dx, dy, ax, ay), orient(cx, cy, dx, dy, bx, by)
    return (f"(({o1} <> {o2} AND {o3} <> {o4}) OR ({o1} = 0 AND {on_segment(ax, ay, bx, by, cx, cy)}) "
            f"OR ({o2} = 0 AND {on_segment(ax, ay, bx, by, dx, dy)}) "
            f"OR ({o3} = 0 AND {on_segment(cx, cy, dx, dy, ax, ay)}) "
            f"OR ({o4} = 0 AND {on_segment(cx, cy, dx, dy, bx, by)}))")


BOX_EDGES = [(("min_lon", "min_lat"), ("max_lon", "min_lat")), (("max_lon", "min_lat"), ("max_lon", "max_lat")),
             (("max_lon", "max_lat"), ("min_lon", "max_lat")), (("min_lon", "max_lat"), ("min_lon", "min_lat"))]
EDGE = ("e.a.x", "e.a.y"), ("e.b.x", "e.b.y")
CROSSES = " OR ".join(meet(EDGE[0], EDGE[1], p, q) for p, q in BOX_EDGES)
SEARCH_SCENES_SQL = (
    "WITH cat AS (SELECT DISTINCT ON (product_id) * FROM scene_catalog ORDER BY product_id), "
    "t AS (SELECT max(publication_date) AS as_of FROM scene_catalog), "
    "prod AS (SELECT product_id, product_name, sensing_start, list_transform(string_split(regexp_extract(footprint, "
    r"'\(\(\s*([^()]*?)\s*\)', 1), ','), lambda p: {'x': TRY_CAST(string_split(trim(p), ' ')[1] AS DOUBLE), "
    "'y': TRY_CAST(string_split(trim(p), ' ')[2] AS DOUBLE)}) AS pts FROM cat, t WHERE collection = 'SENTINEL-2' "
    "AND product_type = 'S2MSI2A' AND sensing_start > t.as_of - INTERVAL 30 DAY AND sensing_start < t.as_of), "
    "pe AS (SELECT *, list_transform(range(1, len(pts)), lambda i: {'a': pts[i], 'b': pts[i + 1]}) AS edges "
    "FROM prod WHERE len(pts) >= 2), "
    "hits AS (SELECT b.aoi_name, pe.product_id, pe.product_name, pe.sensing_start FROM pe, aoi_boxes b WHERE "
    "list_bool_or(list_transform(pts, lambda p: p.x >= b.min_lon AND p.x <= b.max_lon AND p.y >= b.min_lat "
    "AND p.y <= b.max_lat)) "
    f"OR list_bool_or(list_transform(edges, lambda e: {CROSSES.replace('min_lon', 'b.min_lon').replace('max_lon', 'b.max_lon').replace('min_lat', 'b.min_lat').replace('max_lat', 'b.max_lat')})) "
    "OR list_sum(list_transform(edges, lambda e: CASE WHEN (e.a.y > b.min_lat) <> (e.b.y > b.min_lat) AND "
    "b.min_lon < (e.b.x - e.a.x) * (b.min_lat - e.a.y) / (e.b.y - e.a.y) + e.a.x THEN 1 ELSE 0 END)) % 2 = 1) "
    "SELECT aoi_name, CAST(rank AS INTEGER) AS rank, product_id, product_name, sensing_start, rank = 1 AS chosen "
    "FROM (SELECT *, row_number() OVER (PARTITION BY aoi_name ORDER BY sensing_start DESC, product_id) AS rank "
    "FROM hits) r WHERE rank <= 5")


SILENT_VESSELS_SQL = f"""
SELECT mmsi, silent_from, silent_to, epoch_us(silent_to) / 3.6e9 - epoch_us(silent_from) / 3.6e9 AS hours,
       {hav("la", "lo", "latitude", "longitude")} AS moved_km
FROM (SELECT mmsi, lag(received_at) OVER w AS silent_from, received_at AS silent_to, latitude, longitude,
             lag(latitude) OVER w AS la, lag(longitude) OVER w AS lo
      FROM vessel_pings WINDOW w AS (PARTITION BY mmsi ORDER BY received_at, id))
WHERE silent_to > silent_from + INTERVAL 12 HOUR"""

TYPED_EVENTS_SQL = "SELECT id AS event_id, aoi_name, " + ", ".join(
    f"""CASE WHEN regexp_full_match(trim({c}), '[0-9]{{8}}') THEN try_strptime(trim({c}), '%Y%m%d')::DATE
        WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN try_cast(trim({c}) AS DATE) END AS {c}"""
    for c in ("date_old", "date_new")) + ", " + ", ".join(
    f"CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END AS {c}"
    for c in ("row_px", "col_px", "patch_size", "mean_delta", "max_delta", "ndvi_score", "cnn_score", "confidence")
) + ", detected_at FROM anomaly_events"

LIVE_POSITIONS_SQL = f"""
WITH clock AS (SELECT greatest((SELECT max(landed_at) FROM ais_frames), (SELECT max(polled_at) FROM adsb_polls)) AS t)
SELECT 'vessel' AS kind, CAST(mmsi AS VARCHAR) AS asset_id, vessel_name AS name, latitude, longitude,
       CAST(heading AS DOUBLE) AS heading, received_at
FROM ({INGEST_VESSEL_FRAMES_SQL}) v WHERE received_at >= (SELECT t FROM clock) - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY received_at DESC, frame_id DESC) = 1
UNION ALL
SELECT 'aircraft', icao24, callsign, latitude, longitude, CAST(heading AS DOUBLE), received_at
FROM ({INGEST_AIRCRAFT_POLLS_SQL}) a WHERE received_at >= (SELECT t FROM clock) - INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY received_at DESC, poll_id DESC, state_index DESC) = 1"""

BEFORE_AFTER_QUALITY_SQL = f"""
WITH scenes AS ({BEFORE_AFTER_SCENES_SQL}),
sides AS (SELECT event_id, 'before' AS side, before_key AS raster_key FROM scenes
          UNION ALL SELECT event_id, 'after', after_key FROM scenes),
grids AS (SELECT DISTINCT ON (aoi_name, scene_date, band) *,
                 scene_date || '/' || aoi_name || '_' || scene_date || '_' || band || '.tif' AS raster_key FROM raster_grids),
crops AS (SELECT event_id, side, raster_key, g.aoi_name, scene_date, band, nodata, width, height, row_px, col_px,
                 CASE WHEN coalesce(patch_size, 0) = 0 THEN 512 ELSE patch_size END AS p,
                 greatest(0, least(height - 1, row_px)) AS r, greatest(0, least(width - 1, col_px)) AS c
          FROM sides JOIN grids g USING (raster_key) JOIN anomaly_events e ON e.id = event_id),
windows AS (SELECT DISTINCT raster_key, nodata, aoi_name, scene_date, band, r, c, p FROM crops),
px AS (SELECT raster_key, r, c, p, nodata, value, CASE WHEN value IS NULL OR isnan(value) THEN 0 ELSE value END AS v
       FROM windows JOIN ({TILE_PIXELS_SQL}) t USING (aoi_name, scene_date, band)
       WHERE t."row" >= r AND t."row" < r + p AND t.col >= c AND t.col < c + p),
lims AS (SELECT raster_key, r, c, p, quantile_cont(v, 0.02) AS lo, quantile_cont(v, 0.98) AS top FROM px GROUP BY ALL),
shown AS (SELECT px.*, floor(greatest(0, least(255, 255 * (v - lo) / (CASE WHEN top > lo THEN top - lo ELSE 1 END)))) AS s
          FROM px JOIN lims USING (raster_key, r, c, p)),
found AS (SELECT raster_key, r, c, p, avg((s >= 230)::INT) AS bright_fraction,
                 greatest(avg(coalesce(value = nodata, false)::INT), avg(coalesce(value <= 0.000001, false)::INT),
                          avg((s <= 3)::INT)) AS nodata_fraction FROM shown GROUP BY ALL)
SELECT event_id, side, raster_key, least(row_px, col_px, height - row_px - p, width - col_px - p) < p / 4 AS near_edge,
       nodata_fraction, bright_fraction,
       CASE WHEN nodata_fraction >= 0.25 THEN 'high' WHEN nodata_fraction > 0 THEN 'some' ELSE 'none' END AS nodata_level,
       CASE WHEN bright_fraction >= 0.35 THEN 'high' WHEN bright_fraction >= 0.15 THEN 'moderate' ELSE 'low' END AS bright_level
FROM crops JOIN found USING (raster_key, r, c, p)"""

REFERENCE_SQL: dict[str, str] = {
    "silent_vessels": SILENT_VESSELS_SQL,
    "typed_events": TYPED_EVENTS_SQL,
    "live_positions_from_feeds": LIVE_POSITIONS_SQL,
    "before_after_quality": BEFORE_AFTER_QUALITY_SQL,
    "latest_vessels": LATEST_VESSELS_SQL,
    "latest_aircraft": LATEST_AIRCRAFT_SQL,
    "track_starts": TRACK_STARTS_SQL,
    "vessel_history": VESSEL_HISTORY_SQL,
    "track_stats": TRACK_STATS_SQL,
    "track_paths": TRACK_PATHS_SQL,
    "loiter_candidates": LOITER_CANDIDATES_SQL,
    "loitering_vessels": LOITERING_VESSELS_SQL,
    "vessels_in_radius": VESSELS_IN_RADIUS_SQL,
    "aircraft_in_radius": AIRCRAFT_IN_RADIUS_SQL,
    "filter_vessels": FILTER_VESSELS_SQL,
    "filter_aircraft": FILTER_AIRCRAFT_SQL,
    "all_assets": ALL_ASSETS_SQL,
    "asset_details": ASSET_DETAILS_SQL,
    "asset_roster": ASSET_ROSTER_SQL,
    "fleet_counts": FLEET_COUNTS_SQL,
    "pings_in_aoi": PINGS_IN_AOI_SQL,
    "anomaly_centers": ANOMALY_CENTERS_SQL,
    "radius_rings": RADIUS_RINGS_SQL,
    "aoi_footprints": AOI_FOOTPRINTS_SQL,
    "nearby_assets": NEARBY_ASSETS_SQL,
    "correlated_events": CORRELATED_EVENTS_SQL,
    "filter_events": FILTER_EVENTS_SQL,
    "dedupe_events": DEDUPE_EVENTS_SQL,
    "ranked_events": RANKED_EVENTS_SQL,
    "ranked_briefing": RANKED_BRIEFING_SQL,
    "overview_kpis": OVERVIEW_KPIS_SQL,
    "correlated_vessels": CORRELATED_VESSELS_SQL,
    "classify_vessels": CLASSIFY_VESSELS_SQL,
    "assessment_bands": ASSESSMENT_BANDS_SQL,
    "anomaly_summary": ANOMALY_SUMMARY_SQL,
    "top_anomalies": TOP_ANOMALIES_SQL,
    "anomalies_above": ANOMALIES_ABOVE_SQL,
    "score_anomalies": SCORE_ANOMALIES_SQL,
    "first_loaded_events": FIRST_LOADED_EVENTS_SQL,
    "stream_backlog": STREAM_BACKLOG_SQL,
    "scene_dates": SCENE_DATES_SQL,
    "latest_date_pair": LATEST_DATE_PAIR_SQL,
    "raster_inventory": RASTER_INVENTORY_SQL,
    "scene_keys": SCENE_KEYS_SQL,
    "extract_bands": EXTRACT_BANDS_SQL,
    "latest_archive": LATEST_ARCHIVE_SQL,
    "tile_pixels": TILE_PIXELS_SQL,
    "ndvi": NDVI_SQL,
    "contrast_stretch": CONTRAST_STRETCH_SQL,
    "explode_state_vectors": EXPLODE_STATE_VECTORS_SQL,
    "ingest_aircraft_polls": INGEST_AIRCRAFT_POLLS_SQL,
    "adsb_poll_rejects": ADSB_POLL_REJECTS_SQL,
    "ingest_vessel_frames": INGEST_VESSEL_FRAMES_SQL,
    "ais_frame_rejects": AIS_FRAME_REJECTS_SQL,
    "read_event_files": READ_EVENT_FILES_SQL,
    "load_report": LOAD_REPORT_SQL,
    "before_after_scenes": BEFORE_AFTER_SCENES_SQL,
    "align_to_grid": ALIGN_TO_GRID_SQL,
    "changed_patches": CHANGED_PATCHES_SQL,
    "patch_dataset": PATCH_DATASET_SQL,
    "write_band_tiles": WRITE_BAND_TILES_SQL,
    "write_event_files": WRITE_EVENT_FILES_SQL,
    "event_file_rejects": EVENT_FILE_REJECTS_SQL,
    "patch_label_counts": PATCH_LABEL_COUNTS_SQL,
    "search_scenes": SEARCH_SCENES_SQL,
}
