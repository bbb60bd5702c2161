"""Track operators on small tables built here, both sides of each threshold.

All positions and names are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tidewatch.operators import tracks as tr
from tidewatch.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 3, 10, 12, 0, 0)
AS_OF = dt.datetime(2024, 3, 11, 12, 0, 0)


def pings(spark, rows):
    """rows: (id, mmsi, minutes_after_T0, lat, lon, speed)"""
    data = []
    for i, m, mins, lat, lon, sp in rows:
        data.append((i, m, f"V{m}", lon, lat, None if sp is None else Decimal(str(sp)), Decimal("10.00"),
                     Decimal("11.00"), 0, "aisstream", T0 + dt.timedelta(minutes=mins), None))
    return spark.createDataFrame(data, SCHEMAS["vessel_pings"])


def loiter_rows(mmsi, n, span_min, speed=1.0, spread_deg=0.0, start_id=0):
    step = span_min / (n - 1)
    return [(start_id + k, mmsi, 600 + k * step, 1.0 + (spread_deg if k == 0 else 0.0), 103.0, speed)
            for k in range(n)]


def ids(df, col="mmsi"):
    return sorted(r[col] for r in df.collect())


def test_latest_ties_break_by_larger_id_and_cutoff_is_inclusive(spark):
    df = pings(spark, [(1, 7, 0, 1.0, 1.0, 1.0), (2, 7, 0, 2.0, 2.0, 1.0), (3, 8, 0, 1.0, 1.0, 1.0)])
    latest = {r.mmsi: r.id for r in tr.latest_vessels(df, T0 + dt.timedelta(hours=24), 24).collect()}
    assert latest == {7: 2, 8: 3}
    assert tr.latest_vessels(df, T0 + dt.timedelta(hours=24, microseconds=1), 24).count() == 0


def test_loitering_thresholds(spark):
    rows = (loiter_rows(1, 8, 45)                                   # exactly at every bound: loiters
            + loiter_rows(2, 7, 60, start_id=100)                   # 7 pings: no
            + loiter_rows(3, 8, 44.99, start_id=200)                # just under 45 min: no
            + loiter_rows(4, 8, 60, speed=5.0, start_id=300)        # mean exactly 5 kn: loiters
            + loiter_rows(5, 8, 60, speed=5.01, start_id=400)       # above 5 kn: no
            + loiter_rows(6, 8, 60, spread_deg=0.1, start_id=500)   # far from its centre: no
            + loiter_rows(7, 8, 60, speed=None, start_id=600))      # all speeds null: not a candidate
    df = pings(spark, rows)
    assert ids(tr.loitering_vessels(df, AS_OF, 48)) == [1, 4]
    cand = ids(tr.loiter_candidates(df, AS_OF, 48).select("mmsi").distinct())
    assert cand == [1, 2, 3, 4, 6]


def test_null_speed_counts_as_zero_in_the_mean_but_not_as_slow(spark):
    rows = loiter_rows(9, 8, 60, speed=6.0)
    rows = [r if k >= 3 else (r[0], r[1], r[2], r[3], r[4], 1.0) for k, r in enumerate(rows)]
    rows = [r if k not in (6, 7) else (r[0], r[1], r[2], r[3], r[4], None) for k, r in enumerate(rows)]
    out = tr.loitering_vessels(pings(spark, rows), AS_OF, 48).collect()
    assert len(out) == 1 and out[0].mean_speed == (3 * 1.0 + 3 * 6.0) / 8


def test_in_radius_filters_then_takes_newest(spark):
    # Ship 1 was near the point, then left; it appears at its last inside position.
    df = pings(spark, [(1, 1, 0, 1.30, 103.80, 1.0), (2, 1, 10, 1.31, 103.80, 1.0),
                       (3, 1, 20, 3.0, 103.80, 1.0), (4, 2, 0, 5.0, 5.0, 1.0)])
    out = tr.vessels_in_radius(df, 1.3, 103.8, 5.0, AS_OF, 48).collect()
    assert [(r.mmsi, r.id) for r in out] == [(1, 2)]


def test_filter_vessels_states_and_speed_range(spark):
    df = pings(spark, [(1, 1, 0, 1.0, 1.0, 0.2), (2, 2, 0, 1.0, 1.0, 7.0), (3, 3, 0, 1.0, 1.0, None),
                       (4, 4, 0, 1.0, 1.0, 31.0)])
    latest = tr.latest_vessels(df, AS_OF, 48)
    loit = latest.limit(0).select("mmsi")
    assert ids(tr.filter_vessels(latest, loit)) == [1, 2]
    assert ids(tr.filter_vessels(latest, loit, states=["Moving"])) == [2]
    assert ids(tr.filter_vessels(latest, loit, states=[])) == [1, 2]
    assert ids(tr.filter_vessels(latest, loit, speed_range=(0.0, 31.0))) == [1, 2, 4]


def test_paths_need_two_points_and_keep_order(spark):
    df = pings(spark, [(2, 1, 5, 2.0, 20.0, 1.0), (1, 1, 0, 1.0, 10.0, 1.0), (3, 2, 0, 1.0, 1.0, 1.0)])
    out = tr.track_paths(df, AS_OF, 48).collect()
    assert [(r.mmsi, r.points, r.path) for r in out] == [(1, 2, [[10.0, 1.0], [20.0, 2.0]])]


def test_pings_in_aoi_boundary(spark):
    df = pings(spark, [(1, 1, 0, 1.0, 103.5, 1.0), (2, 1, 0, 1.2, 103.8, 1.0)])
    boxes = spark.createDataFrame([("box", None, 103.5, 1.0, 104.5, 1.6)], SCHEMAS["aoi_boxes"])
    assert ids(tr.pings_in_aoi(df, boxes), "id") == [2]
    assert ids(tr.pings_in_aoi(df, boxes, inclusive=True), "id") == [1, 2]
    # The cell join used for very many boxes gives the same pairs.
    assert ids(tr.pings_in_aoi(df, boxes, cell_deg=0.5), "id") == [2]
    assert ids(tr.pings_in_aoi(df, boxes, inclusive=True, cell_deg=0.5), "id") == [1, 2]


def test_candidates_then_loitering_equals_the_single_pass(spark, sf001):
    from pyspark.sql import functions as F

    from tidewatch.sources.tables import read_table
    v = read_table(spark, sf001, "vessel_pings")
    as_of = v.agg(F.max("received_at")).first()[0]
    one = {r.mmsi: r for r in tr.loitering_vessels(v, as_of, 24).collect()}
    two = {r.mmsi: r for r in tr.loitering_from_candidates(tr.loiter_candidates(v, as_of, 24)).collect()}
    assert set(one) == set(two) and one
    for m in one:
        assert one[m].pings == two[m].pings
        assert abs(one[m].max_radius_km - two[m].max_radius_km) < 1e-9


def test_silences_are_longer_than_the_limit_and_end_with_any_ping(spark):
    df = pings(spark, [(1, 7, 0, 0.0, 179.5, 1.0), (2, 7, 720, 0.0, 179.5, None), (3, 7, 1441, 0.0, -179.5, 1.0),
                       (4, 7, 1441, 0.0, -179.0, 1.0), (5, 7, 5000, 0.0, -179.0, 1.0), (6, 8, 10, 1.0, 1.0, 1.0)])
    rows = sorted(tr.silent_vessels(df).collect(), key=lambda r: r.silent_from)
    assert [round(r.hours * 60) for r in rows] == [721, 3559]
    assert [round(r.moved_km) for r in rows] == [111, 0]  # across the antimeridian, the short way
