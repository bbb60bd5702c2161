"""Joins in space and time against all pairs."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest

from tidewatch.operators.events import activity_in_window, activity_search
from tidewatch.operators.tracks import vessel_encounters

START = datetime(2024, 3, 1)


def km(a, b):
    """Great-circle distance of two (latitude, longitude)."""
    (la, lo), (lb, lp) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def places(rng, n, spread):
    """Made-up points near the antimeridian, near a pole and at the equator."""
    centres = [(52.0, 179.99), (89.95, 20.0), (0.0, 0.0)]
    return [((lat := centres[i % 3][0]) + rng.uniform(-spread, min(spread, 90 - lat)),
             (centres[i % 3][1] + rng.uniform(-spread, spread) * (40 if i % 3 == 1 else 1) + 180) % 360 - 180) for i in range(n)]


@pytest.mark.parametrize("group_rows", [500_000, 20])
def test_activity_equals_all_pairs(spark, group_rows):
    rng = random.Random(5)
    days = ["20240301", "2024-3-4", "20240320", "20240329", "unknown", None]
    centres = places(rng, 40, 0.3)
    events = [(i, rng.choice(days), rng.choice(days)) for i in range(40)]
    events += [(100 + i, *events[i][1:]) for i in range(5)]  # loaded again
    centres += centres[:5]
    moved = [(i, None if i == 7 else p[0], None if i == 7 else p[1]) for (i, *_), p in zip(events, centres)]
    seen = [(rng.choice(["vessel", "aircraft"]), str(rng.randrange(9)), *p, START + timedelta(hours=rng.uniform(-30, 800)))
            for p in places(rng, 1500, 0.5)]
    got = activity_in_window(spark.createDataFrame(events, "id long, date_old string, date_new string"),
                             spark.createDataFrame(moved, "event_id long, lat double, lon double"),
                             spark.createDataFrame(seen, "kind string, asset_id string, latitude double, longitude double, received_at timestamp"),
                             20.0, group_rows).collect()
    read = {"20240301": 0, "2024-3-4": 3, "20240320": 19, "20240329": 28}
    assert len(got) == len(events)
    matched = 0
    for r in got:
        (_, old, new), (_, lat, lon) = next((e, c) for e, c in zip(events, moved) if e[0] == r.event_id)
        near = [] if lat is None or old not in read or new not in read else [
            (km((lat, lon), s[2:4]), s) for s in seen
            if START + timedelta(days=read[old]) <= s[4] < START + timedelta(days=read[new] + 1) and km((lat, lon), s[2:4]) <= 20]
        assets = {s[:2] for _, s in near}
        matched += bool(near)
        assert (r.vessels, r.aircraft, r.pings) == (*[sum(a[0] == k for a in assets) for k in ("vessel", "aircraft")], len(near))
        assert r.nearest_km == (pytest.approx(min(near)[0]) if near else None)
        assert (r.first_activity, r.last_activity) == ((min(s[4] for _, s in near), max(s[4] for _, s in near)) if near else (None, None))
    assert matched > 5


def test_a_place_is_one_row_however_many_ships_it_saw():
    n = 5000
    places = pa.table({"lat": [0.0, 0.1], "lon": [0.0, 0.0], "since": [0, 0], "until": [n, 9], "_busy": pa.nulls(2, pa.string())})
    seen = pa.table({"kind": ["vessel"] * n, "asset_id": [str(i // 2) for i in range(n)], "latitude": [0.0] * n, "longitude": [0.01] * n,
                     "at": list(range(n))})
    got = activity_search(20.0)(places, seen).sort_by([("until", "descending")]).select(["vessels", "aircraft", "pings", "first", "last"])
    assert got.to_pylist() == [{"vessels": n // 2, "aircraft": 0, "pings": n, "first": 0, "last": n - 1},
                               {"vessels": 5, "aircraft": 0, "pings": 9, "first": 0, "last": 8}]


def test_encounters_equal_all_pairs(spark):
    rng = random.Random(2)
    pings = [(i, rng.randrange(12), *p, rng.choice([0.0, 2.5, 5.0, 5.01, None]), START + timedelta(minutes=rng.randrange(600)))
             for i, p in enumerate(places(rng, 900, 0.05))]
    got = vessel_encounters(spark.createDataFrame(
        pings, "id long, mmsi long, latitude double, longitude double, speed_knots double, received_at timestamp"), min_hours=2).collect()
    newest = {}
    for p in pings:
        key = (p[1], p[5].replace(minute=0))
        newest[key] = max(newest.get(key, p), p, key=lambda q: (q[5], q[0]))
    slow = {k: p for k, p in newest.items() if p[4] is not None and p[4] <= 5}
    met = {}
    for (a, hour), p in slow.items():
        for (b, other), q in slow.items():
            if a < b and hour == other and km(p[2:4], q[2:4]) <= 5:
                met.setdefault((a, b), []).append((hour, km(p[2:4], q[2:4])))
    want = {k: (len(v), min(v)[0], max(v)[0]) for k, v in met.items() if len(v) >= 2}
    assert {(r.mmsi_a, r.mmsi_b): (r.hours_met, r.first_hour, r.last_hour) for r in got} == want and want
    assert all(r.min_km == pytest.approx(min(d for _, d in met[r.mmsi_a, r.mmsi_b])) for r in got)
