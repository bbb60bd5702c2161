"""Scene catalogue, archives and table creation.

Product names, footprints and archive members are made up for the tests in
the catalogue's naming scheme.
"""

from __future__ import annotations

import datetime as dt

from tidewatch.operators import scenes as sc
from tidewatch.plans.ingestion import create_tables
from tidewatch.sources.tables import SCHEMAS

T = dt.datetime(2024, 3, 20)


def box(x0, y0, x1, y1):
    return f"POLYGON(({x0} {y0},{x1} {y0},{x1} {y1},{x0} {y1},{x0} {y0}))"


def product(pid, footprint, days_ago=1.0, collection="SENTINEL-2", ptype="S2MSI2A"):
    start = T - dt.timedelta(days=days_ago)
    name = f"S2A_MSIL2A_{start:%Y%m%dT%H%M%S}_N0511_R122_T58SKL_{start:%Y%m%dT%H%M%S}.SAFE"
    return (pid, name, collection, ptype, start, start, footprint, 1, None)


def test_search_matches_by_contact_and_ranks_newest_first(spark):
    cat = spark.createDataFrame([
        product("inside", box(103.6, 1.1, 103.7, 1.2), 1),
        product("touch_edge", box(104.5, 1.2, 105.0, 1.3), 2),       # shares the box's east edge
        product("touch_corner", box(102.0, 0.0, 103.5, 1.0), 3),     # shares only a corner
        product("covers", box(100.0, -5.0, 110.0, 5.0), 4),          # the box lies inside it
        product("second part", "MULTIPOLYGON(((50 50,51 50,51 51,50 50),(50.1 50.1,50.2 50.1,50.2 50.2,50.1 50.1)),"
                " ((103.0 1.3,105.0 1.3,105.0 1.35,103.0 1.3)))", 6),
        product("crossing", "POLYGON((103.0 1.3,105.0 1.3,105.0 1.35,103.0 1.3))", 5),
        product("outside", box(105.0, 2.0, 106.0, 3.0), 1.5),
        product("old", box(103.6, 1.1, 103.7, 1.2), 31),             # outside the 30-day window
        product("l1c", box(103.6, 1.1, 103.7, 1.2), 1, ptype="S2MSI1C"),
        product("inside", box(103.6, 1.1, 103.7, 1.2), 1),           # a repeated record
    ], SCHEMAS["scene_catalog"])
    boxes = spark.createDataFrame([("a", None, 103.5, 1.0, 104.5, 1.6)], SCHEMAS["aoi_boxes"])
    out = sc.search_scenes(cat, boxes, T, 30, k=6).orderBy("rank").collect()
    assert [(r.product_id, r.rank, r.chosen) for r in out] == [
        ("inside", 1, True), ("touch_edge", 2, False), ("touch_corner", 3, False), ("covers", 4, False),
        ("crossing", 5, False), ("second part", 6, False)]


def test_scene_keys_from_product_names(spark):
    cat = spark.createDataFrame([product("p", box(0, 0, 1, 1)), ("q", "BAD_NAME", "S", "T", T, T, "", 1, None),
                                 ("r", "A_B_2024x301T0", "S", "T", T, T, "", 1, None)], SCHEMAS["scene_catalog"])
    got = {r.product_name: r.scene_date for r in sc.scene_keys(cat).collect()}
    assert len(got) == 3 and got["BAD_NAME"] is None and got["A_B_2024x301T0"] is None
    assert [v for k, v in got.items() if k.startswith("S2A")] == ["20240319"]


def test_band_members_prefer_10m_in_archive_order(spark):
    arch = spark.createDataFrame([
        ("x.zip", T, 1, ["a/T_B04_20m.jp2", "a/T_B08_10m.jp2", "a/T_B04_10m.jp2", "a/T_B04_10m.jp2.aux",
                         "b/T_B08_10m.jp2"]),
        ("y.zip", T, 1, ["a/T_B8A_20m.jp2", "a/T_B04_20m.jp2"]),
    ], SCHEMAS["scene_archives"])
    got = sorted(tuple(r) for r in sc.extract_bands(arch).collect())
    assert got == [("x.zip", "B04", "a/T_B04_10m.jp2", 10), ("x.zip", "B08", "a/T_B08_10m.jp2", 10),
                   ("y.zip", "B04", "a/T_B04_20m.jp2", 20)]


def test_latest_archive_breaks_ties_by_path(spark):
    arch = spark.createDataFrame([("b.zip", T, 2, []), ("a.zip", T, 1, []), ("c.zip", T - dt.timedelta(1), 3, [])],
                                 SCHEMAS["scene_archives"])
    assert [r.path for r in sc.latest_archive(arch).collect()] == ["a.zip"]
    assert sc.latest_archive(arch.limit(0)).count() == 0


def test_create_tables_leaves_existing_rows(spark, tmp_path):
    names = create_tables(spark, str(tmp_path), "tidewatch_test_tables")
    spark.sql("INSERT INTO tidewatch_test_tables.aoi VALUES ('a', NULL, 1.0, 2.0, 3.0, 4.0)")
    assert create_tables(spark, str(tmp_path), "tidewatch_test_tables") == names
    assert spark.table("tidewatch_test_tables.aoi").count() == 1
    assert set(n.split(".")[1] for n in names) == {"vessel_tracks", "aircraft_tracks", "aoi", "anomaly_events"}
