"""Great-circle distance and the grid-cell distance join."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.geo import distance_join, haversine_km


def py_hav(lat1, lon1, lat2, lon2):
    p1, l1, p2, l2 = map(math.radians, (lat1, lon1, lat2, lon2))
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(a, 1.0)))


def test_haversine_known_distance_and_nulls(spark):
    df = spark.createDataFrame([(1.25, 103.8, 1.35, 103.9), (None, 1.0, 2.0, 3.0), (0.0, 0.0, 0.0, 180.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(py_hav(1.25, 103.8, 1.35, 103.9), rel=1e-12)
    assert got[1] is None
    assert got[2] == pytest.approx(math.pi * 6371.0, rel=1e-12)


def brute_pairs(centres, points, radius):
    out = set()
    for cid, clat, clon in centres:
        for pid, plat, plon in points:
            if py_hav(clat, clon, plat, plon) <= radius:
                out.add((cid, pid))
    return out


def _points(rng, n, near):
    pts = []
    for i in range(n):
        lat0, lon0 = rng.choice(near)
        pts.append((i, max(-90.0, min(90.0, lat0 + rng.uniform(-1, 1))),
                    ((lon0 + rng.uniform(-1.5, 1.5) + 180) % 360) - 180))
    return pts


@pytest.mark.parametrize("radius", [5.0, 20.0, 200.0])
def test_grid_join_equals_cross_join_near_poles_and_antimeridian(spark, radius):
    rng = random.Random(int(radius))
    hot = [(89.9, 0.0), (-89.95, 120.0), (51.0, 179.9), (51.0, -179.95), (1.3, 103.8), (0.0, 180.0)]
    centres = _points(rng, 60, hot)
    points = _points(rng, 400, hot) + [(1000, 90.0, 10.0), (1001, -90.0, 0.0), (1002, 51.0, 180.0),
                                       (1003, 91.0, 10.0), (1004, 51.0, 181.0)]
    c = spark.createDataFrame(centres, "event_id int, lat double, lon double")
    p = spark.createDataFrame(points, "pid int, latitude double, longitude double")
    got = {(r.event_id, r.pid) for r in distance_join(c, p, radius).select("event_id", "pid").collect()}
    want = brute_pairs(centres, points, radius)
    assert got == want
    # each pair once
    assert distance_join(c, p, radius).count() == len(want)


def test_centres_without_position_have_no_pairs(spark):
    c = spark.createDataFrame([(1, None, None), (2, 1.0, 1.0)], "event_id int, lat double, lon double")
    p = spark.createDataFrame([(1, 1.0, 1.0)], "pid int, latitude double, longitude double")
    assert [r.event_id for r in distance_join(c, p, 20.0).collect()] == [2]


def test_radius_ring_is_closed(spark):
    from tidewatch.functions.geo import radius_ring
    df = spark.createDataFrame([(1.3, 103.8), (90.0, 0.0)], "lat double, lon double")
    rings = [r[0] for r in df.select(radius_ring("lat", "lon", F.lit(20.0))).collect()]
    for ring in rings:
        assert len(ring) == 65
        assert ring[0] == pytest.approx(ring[-1])
    assert rings[0][16][0] == pytest.approx(103.8 + 20 / (111 * math.cos(math.radians(1.3))))
    assert all(v[0] == 0.0 for v in rings[1])  # |cos(lat)| < 1e-6: no longitude offset
