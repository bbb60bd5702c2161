"""Raster operators on small scenes built from NumPy arrays, checked against
NumPy computations of the same quantities."""

from __future__ import annotations

import numpy as np
import pytest

from tidewatch.operators import imagery as im
from tidewatch.operators import raster as rs
from tidewatch.plans.imagery import read_band_tiles, write_band_tiles
from tidewatch.sources.tables import SCHEMAS

GEO = [0.01, 0.0, 103.5, 0.0, -0.01, 1.6]


def tile_rows(aoi, date, band, arr, tile=32):
    h, w = arr.shape
    rows = []
    for r in range(0, h, tile):
        for c in range(0, w, tile):
            block = arr[r:r + tile, c:c + tile]
            rows.append((aoi, date, band, r, c, block.shape[0], block.shape[1],
                         [float(x) for x in block.ravel()]))
    return rows


def tiles_df(spark, scenes, tile=32):
    rows = []
    for (aoi, date, band), arr in scenes.items():
        rows += tile_rows(aoi, date, band, arr, tile)
    return spark.createDataFrame(rows, SCHEMAS["band_tiles"])


def grids_df(spark, grids):
    rows = [(aoi, date, band, 4326, w, h, t, None) for (aoi, date, band), (w, h, t) in grids.items()]
    return spark.createDataFrame(rows, SCHEMAS["raster_grids"])


def ndvi_np(nir, red):
    s = nir + red
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(s == 0, 0.0, (nir - red) / s)


def as_array(rows, h, w, col="ndvi"):
    out = np.full((h, w), np.nan)
    for r in rows:
        out[r["row"], r["col"]] = r[col]
    return out


def test_tile_pixels_round_trip(spark):
    arr = np.arange(70 * 45, dtype=float).reshape(70, 45)
    t = tiles_df(spark, {("a", "d", "B04"): arr})
    px = rs.tile_pixels(t)
    assert px.count() == arr.size
    back = rs.pixels_to_tiles(px, tile_size=32)
    def key(r):
        return (r.row_px, r.col_px)
    got = sorted(back.collect(), key=key)
    want = sorted(t.collect(), key=key)
    assert [(r.row_px, r.col_px, r.height, r.width, r.pixels) for r in got] == \
        [(r.row_px, r.col_px, r.height, r.width, r.pixels) for r in want]


def test_ndvi_values(spark):
    rng = np.random.default_rng(42)
    red = rng.integers(0, 5000, (50, 50)).astype(float)
    nir = rng.integers(0, 5000, (50, 50)).astype(float)
    red[0, 0] = np.nan
    scenes = {("a", "r", "B04"): np.full((10, 10), 1000.0), ("a", "r", "B08"): np.full((10, 10), 3000.0),
              ("a", "z", "B04"): np.zeros((10, 10)), ("a", "z", "B08"): np.zeros((10, 10)),
              ("a", "x", "B04"): red, ("a", "x", "B08"): nir}
    out = rs.ndvi(tiles_df(spark, scenes)).collect()
    by = {}
    for r in out:
        by.setdefault(r.scene_date, []).append(r.asDict())
    assert all(r["ndvi"] == 0.5 for r in by["r"]) and len(by["r"]) == 100
    assert all(r["ndvi"] == 0.0 for r in by["z"])
    x = as_array(by["x"], 50, 50)
    assert np.isnan(x[0, 0])
    np.testing.assert_allclose(x[1:, 1:], ndvi_np(nir, red)[1:, 1:], rtol=1e-12)
    assert np.nanmin(x) >= -1 and np.nanmax(x) <= 1


def test_ndvi_when_band_tiles_do_not_line_up(spark):
    red, nir = np.full((40, 40), 1000.0), np.full((40, 40), 3000.0)
    rows = tile_rows("a", "d", "B04", red, 32) + tile_rows("a", "d", "B08", nir, 16)
    out = rs.ndvi(spark.createDataFrame(rows, SCHEMAS["band_tiles"])).collect()
    assert len(out) == 1600 and all(r.ndvi == 0.5 for r in out)


def change_scenes(h, w, red_old, nir_old, red_new, nir_new):
    return {("a", "20260409", "B04"): red_old, ("a", "20260409", "B08"): nir_old,
            ("a", "20260411", "B04"): red_new, ("a", "20260411", "B08"): nir_new}


def run_change(spark, scenes, grids, p, thr):
    t = tiles_df(spark, scenes)
    g = grids_df(spark, grids)
    pairs = rs.latest_date_pair(rs.scene_dates(g))
    nd = rs.ndvi(t)
    deltas = rs.pixel_deltas(nd, rs.align_to_grid(nd, g, pairs))
    return deltas, rs.changed_patches(deltas, p, thr)


def same_grids(h, w):
    return {(k[0], k[1], k[2]): (w, h, GEO) for k in change_scenes(h, w, *[None] * 4)}


@pytest.mark.parametrize("nir_new,expected", [(3000.0, 4), (1000.0 * 1.1 / 0.9, 0)])
def test_uniform_change_gives_every_patch_or_none(spark, nir_new, expected):
    h = w = 64
    ones = np.full((h, w), 1000.0)
    scenes = change_scenes(h, w, ones, ones, ones, np.full((h, w), nir_new))
    _, changed = run_change(spark, scenes, same_grids(h, w), 32, 0.15)
    rows = changed.collect()
    assert len(rows) == expected
    if expected:
        assert {(r.row_px, r.col_px) for r in rows} == {(0, 0), (0, 32), (32, 0), (32, 32)}
        assert all(r.mean_delta == 0.5 and r.patch_size == 32 for r in rows)


def test_edge_patches_and_threshold_match_numpy(spark):
    rng = np.random.default_rng(7)
    h, w, p = 45, 70, 16
    red0, nir0 = rng.uniform(500, 2000, (h, w)), rng.uniform(2000, 4000, (h, w))
    red1, nir1 = rng.uniform(500, 2000, (h, w)), rng.uniform(500, 4000, (h, w))
    red1[3, 3] = np.nan  # a NaN pixel makes its patch's mean NaN: never kept
    scenes = change_scenes(h, w, red0, nir0, red1, nir1)
    delta = np.abs(ndvi_np(nir1, red1) - ndvi_np(nir0, red0))
    means = {(r, c): delta[r:r + p, c:c + p].mean() for r in range(0, h, p) for c in range(0, w, p)}
    finite = sorted(v for v in means.values() if not np.isnan(v))
    thr = (finite[len(finite) // 2] + finite[len(finite) // 2 - 1]) / 2  # between two patch means
    deltas, changed = run_change(spark, scenes, same_grids(h, w), p, thr)
    want = {k: v for k, v in means.items() if not np.isnan(v) and v >= thr}
    got = {(r.row_px, r.col_px): r for r in changed.collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        assert r.mean_delta == pytest.approx(round(want[k], 4), abs=1e-12)
        assert r.max_delta == pytest.approx(round(delta[k[0]:k[0] + p, k[1]:k[1] + p].max(), 4), abs=1e-12)
    ds = rs.patch_dataset(deltas, p, thr).collect()
    assert len(ds) == len(means)
    for r in ds:
        block = delta[r.row_px:r.row_px + p, r.col_px:r.col_px + p].ravel()
        assert r.n_pixels == block.size
        assert r.label == int(not np.isnan(block.mean()) and block.mean() >= thr)
        assert len(r.values) == p * p
        expect = np.resize(block.astype(np.float32), p * p)
        np.testing.assert_array_equal(np.array(r.values, dtype=np.float32), expect)


def test_tile_path_equals_pixel_path(spark):
    rng = np.random.default_rng(9)
    h, w, p = 50, 70, 32
    arrs = [rng.uniform(500, 4000, (h, w)) for _ in range(4)]
    arrs[1][4, 4] = np.nan
    rows = (tile_rows("a", "20260409", "B04", arrs[0], 32) + tile_rows("a", "20260409", "B08", arrs[1], 32)
            + tile_rows("a", "20260411", "B04", arrs[2], 32) + tile_rows("a", "20260411", "B08", arrs[3], 16)
            + tile_rows("b", "20260409", "B04", arrs[0], 16) + tile_rows("b", "20260409", "B08", arrs[1], 16)
            + tile_rows("b", "20260411", "B04", arrs[2], 16) + tile_rows("b", "20260411", "B08", arrs[3], 16))
    t = spark.createDataFrame(rows, SCHEMAS["band_tiles"])
    grids = {**{("a", d, b): (w, h, GEO) for d in ("20260409", "20260411") for b in ("B04", "B08")},
             **{("b", d, b): (w, h, GEO) for d in ("20260409", "20260411") for b in ("B04", "B08")}}
    g = grids_df(spark, grids)
    pairs = rs.latest_date_pair(rs.scene_dates(g))
    nd = rs.ndvi(t)
    pixel = rs.pixel_deltas(nd, rs.align_to_grid(nd, g, pairs))
    cd = rs.ChangeDeltas(t, g, pairs)
    key = ["aoi_name", "date_old", "date_new", "row", "col"]

    def as_set(df):
        return {(r.aoi_name, r.row, r.col, "nan" if np.isnan(r.delta) else round(r.delta, 12))
                for r in df.select(*key, "delta").collect()}

    assert as_set(cd.all_pixels()) == as_set(pixel)
    want = {(r.aoi_name, r.row_px, r.col_px): r for r in rs.patch_stats(pixel, p).collect()}
    got = {(r.aoi_name, r.row_px, r.col_px): r for r in cd.patch_stats(p).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        same_nan = np.isnan(r.mean_delta) and np.isnan(want[k].mean_delta)
        assert same_nan or r.mean_delta == want[k].mean_delta
        assert r.n_pixels == want[k].n_pixels
    changed = rs.changed_patches(pixel, p, 0.1)
    assert sorted(map(tuple, cd.changed(p, 0.1).collect())) == sorted(map(tuple, changed.collect()))
    vals = rs.patch_values(cd.pixels_of(changed, p), p).collect()
    ref = {(r.aoi_name, r.row_px, r.col_px): r.deltas for r in rs.patch_values(pixel, p).collect()}
    assert vals and all(r.deltas == ref[(r.aoi_name, r.row_px, r.col_px)] for r in vals)


def test_mean_exactly_at_the_threshold_is_kept(spark):
    # NDVI 0 -> 0.25 exactly (red 3000, nir 5000): every delta is exactly 0.25.
    h = w = 20
    old, red, nir = np.full((h, w), 1000.0), np.full((h, w), 3000.0), np.full((h, w), 5000.0)
    _, changed = run_change(spark, change_scenes(h, w, old, old, red, nir), same_grids(h, w), 16, 0.25)
    assert sorted((r.row_px, r.col_px, r.mean_delta) for r in changed.collect()) == [
        (0, 0, 0.25), (0, 16, 0.25), (16, 0, 0.25), (16, 16, 0.25)]


def bilinear_np(new, t_old, t_new, h_old, w_old):
    a, b, c, d, e, f = t_old
    na, nb, nc, nd_, ne, nf = t_new
    out = np.full((h_old, w_old), np.nan)
    hn, wn = new.shape
    for row in range(h_old):
        for col in range(w_old):
            x = c + a * (col + 0.5) + b * (row + 0.5)
            y = f + d * (col + 0.5) + e * (row + 0.5)
            det = na * ne - nb * nd_
            u = (ne * (x - nc) - nb * (y - nf)) / det - 0.5
            v = (na * (y - nf) - nd_ * (x - nc)) / det - 0.5
            i0, j0 = int(np.floor(v)), int(np.floor(u))
            fy, fx = v - i0, u - j0
            s = ws = 0.0
            for di in (0, 1):
                for dj in (0, 1):
                    i, j = i0 + di, j0 + dj
                    if 0 <= i < hn and 0 <= j < wn:
                        wt = (fy if di else 1 - fy) * (fx if dj else 1 - fx)
                        s += wt * new[i, j]
                        ws += wt
            if ws > 0:
                out[row, col] = s / ws
    return out


def test_alignment_on_a_shifted_grid_matches_numpy(spark):
    rng = np.random.default_rng(3)
    h0, w0, h1, w1 = 20, 24, 22, 21
    t_old = [0.01, 0.0, 103.5, 0.0, -0.01, 1.6]
    t_new = [0.0105, 0.0, 103.4963, 0.0, -0.0098, 1.6031]
    red0, nir0 = rng.uniform(500, 2000, (h0, w0)), rng.uniform(2000, 4000, (h0, w0))
    red1, nir1 = rng.uniform(500, 2000, (h1, w1)), rng.uniform(2000, 4000, (h1, w1))
    scenes = {("a", "20260409", "B04"): red0, ("a", "20260409", "B08"): nir0,
              ("a", "20260411", "B04"): red1, ("a", "20260411", "B08"): nir1}
    grids = {("a", "20260409", "B04"): (w0, h0, t_old), ("a", "20260409", "B08"): (w0, h0, t_old),
             ("a", "20260411", "B04"): (w1, h1, t_new), ("a", "20260411", "B08"): (w1, h1, t_new)}
    t, g = tiles_df(spark, scenes), grids_df(spark, grids)
    pairs = rs.latest_date_pair(rs.scene_dates(g))
    aligned = rs.align_to_grid(rs.ndvi(t), g, pairs).collect()
    assert len(aligned) == h0 * w0
    got = as_array([r.asDict() for r in aligned], h0, w0, "ndvi_new")
    want = bilinear_np(ndvi_np(nir1, red1), t_old, t_new, h0, w0)
    np.testing.assert_allclose(got, want, rtol=1e-9, atol=1e-12, equal_nan=True)


def test_identical_grids_keep_new_values(spark):
    h, w = 10, 12
    rng = np.random.default_rng(5)
    arrs = [rng.uniform(500, 3000, (h, w)) for _ in range(4)]
    arrs[3][2, 2] = np.nan
    t = tiles_df(spark, change_scenes(h, w, *arrs))
    g = grids_df(spark, same_grids(h, w))
    out = rs.align_to_grid(rs.ndvi(t), g, rs.latest_date_pair(rs.scene_dates(g))).collect()
    got = as_array([r.asDict() for r in out], h, w, "ndvi_new")
    np.testing.assert_array_equal(got, ndvi_np(arrs[3], arrs[2]))


def test_contrast_stretch_matches_numpy_percentiles(spark):
    rng = np.random.default_rng(11)
    red, nir = rng.uniform(0, 3000, (30, 20)), rng.uniform(0, 6000, (30, 20))
    red[0, 0], nir[1, 1] = np.nan, np.inf
    t = tiles_df(spark, {("a", "d", "B04"): red, ("a", "d", "B08"): nir})
    ch = rs.display_channels(t)
    lim = rs.stretch_limits(ch).first()
    r0, n0 = np.nan_to_num(red, nan=0, posinf=0, neginf=0), np.nan_to_num(nir, nan=0, posinf=0, neginf=0)
    vals = np.concatenate([n0.ravel(), r0.ravel(), r0.ravel()])
    lo, hi = np.percentile(vals, 2), np.percentile(vals, 98)
    assert lim.lo == pytest.approx(lo, rel=1e-12) and lim.hi == pytest.approx(hi, rel=1e-12)
    img = {(r.row, r.col): r for r in rs.stretch(ch, rs.stretch_limits(ch)).collect()}
    def scale(v):
        return int(np.floor(255 * np.clip((v - lo) / (hi - lo), 0, 1)))
    assert img[(5, 7)].r == scale(n0[5, 7]) and img[(5, 7)].g == scale(r0[5, 7]) == img[(5, 7)].b
    approx = rs.occurring_stretch_limits(ch).first()
    s = np.sort(vals)
    n = len(s)
    for value, q in ((approx.lo, 0.02), (approx.hi, 0.98)):
        ranks = np.nonzero(s == value)[0]
        assert len(ranks) and np.min(np.abs(ranks - q * (n - 1))) <= 0.01 * n


def test_date_pairs(spark):
    g = grids_df(spark, {("a", "20260411", "B04"): (2, 2, GEO), ("a", "20260409", "B04"): (2, 2, GEO),
                         ("a", "20260409", "B08"): (2, 2, GEO), ("a", "20260401", "B04"): (2, 2, GEO),
                         ("solo", "20260409", "B04"): (2, 2, GEO)})
    d = rs.scene_dates(g)
    assert [tuple(r) for r in rs.latest_date_pair(d).collect()] == [("a", "20260409", "20260411")]
    assert sorted(tuple(r) for r in rs.latest_date_pair(d, backfill=True).collect()) == [
        ("a", "20260401", "20260409"), ("a", "20260409", "20260411")]


def test_write_band_tiles_replaces_only_written_dates(spark, tmp_path):
    scenes = {("a", "20260409", "B04"): np.ones((4, 4)), ("a", "20260411", "B04"): np.ones((4, 4))}
    root = str(tmp_path / "tiles")
    write_band_tiles(tiles_df(spark, scenes), root)
    newer = {("a", "20260411", "B04"): np.full((4, 4), 2.0)}
    write_band_tiles(tiles_df(spark, newer), root, dates=["20260411"])
    got = {r.scene_date: r.pixels[0] for r in read_band_tiles(spark, root).collect()}
    assert got == {"20260409": 1.0, "20260411": 2.0}
    assert read_band_tiles(spark, root).columns == SCHEMAS["band_tiles"].fieldNames()


def test_before_after_picks_and_fallback(spark):
    inv = spark.createDataFrame([("20240301/a_20240301_B04.tif", "a", "20240301", "B04"),
                                 ("20240308/a_20240308_B04.tif", "a", "20240308", "B04"),
                                 ("20240308/a_20240308_B08.tif", "a", "20240308", "B08"),
                                 ("20240301/b_20240301_B04.tif", "b", "20240301", "B04")],
                                "key string, aoi_name string, scene_date string, band string")
    ev = spark.createDataFrame([(1, "a", "20240301", "20240308"), (2, "a", "19990101", "19990108"),
                                (3, "b", "x", "y"), (4, "c", "20240301", "20240308"),
                                (5, "a", "2024-03-01", "20240309")],
                               "id long, aoi_name string, date_old string, date_new string")
    got = {r.event_id: (r.before_key, r.after_key) for r in rs.before_after_scenes(ev, inv).collect()}
    assert got[1] == ("20240301/a_20240301_B04.tif", "20240308/a_20240308_B08.tif")
    assert got[2] == ("20240308/a_20240308_B04.tif", "20240308/a_20240308_B08.tif")
    assert got[3] == ("20240301/b_20240301_B04.tif", "20240301/b_20240301_B04.tif")
    assert got[4] == (None, None)
    assert got[5] == ("20240301/a_20240301_B04.tif", None)


def test_downsample_and_utm_round_trip(spark):
    from pyspark.sql import functions as F
    ch = spark.createDataFrame([("a", "d", r, c, float(r), float(c), 1.0) for r in range(8) for c in range(6)],
                               "aoi_name string, scene_date string, row int, col int, r double, g double, b double")
    sizes = spark.createDataFrame([("a", "d", 6, 8)], "aoi_name string, scene_date string, width int, height int")
    same = im.bilinear_downsample(ch, sizes, 10, ["aoi_name", "scene_date"])
    assert same.count() == 48
    half = {(x.row, x.col): x for x in im.bilinear_downsample(ch, sizes, 4, ["aoi_name", "scene_date"]).collect()}
    assert set(half) == {(r, c) for r in range(4) for c in range(3)}
    assert half[(1, 1)].r == pytest.approx(2.5) and half[(1, 1)].g == pytest.approx(2.5)
    pts = spark.createDataFrame([(103.8, 1.3, 32648), (-10.9, 55.7, 32629), (151.2, -33.9, 32756)],
                                "lon double, lat double, epsg int")
    e, n = im.lonlat_to_utm(F.col("lon"), F.col("lat"), F.col("epsg"))
    back = pts.select("lon", "lat", *[c.alias(k) for c, k in zip(im.utm_to_lonlat(e, n, F.col("epsg")),
                                                                 ("lon2", "lat2"))], e.alias("e"))
    for r in back.collect():
        assert r.lon2 == pytest.approx(r.lon, abs=1e-7) and r.lat2 == pytest.approx(r.lat, abs=1e-7)
    # a known point: Singapore area in zone 48N has easting about 366 km
    assert back.first().e == pytest.approx(366_000, abs=2_000)


def test_moved_grid_deltas_equal_alignment_then_difference(spark, sf001):
    from tidewatch.sources.tables import read_table
    t, g = read_table(spark, sf001, "band_tiles"), read_table(spark, sf001, "raster_grids")
    pairs = rs.latest_date_pair(rs.scene_dates(g), backfill=True)
    nd = rs.ndvi(t)
    want = rs.pixel_deltas(nd, rs.align_to_grid(nd, g, pairs))
    moved_pairs = rs.pair_grids(g, pairs).where("NOT _same").select("aoi_name", "date_old", "date_new")
    assert moved_pairs.count() >= 1
    want = want.join(moved_pairs, ["aoi_name", "date_old", "date_new"], "left_semi")
    got = rs.ChangeDeltas(t, g, moved_pairs).all_pixels()

    def as_map(df):
        return {(r.aoi_name, r.date_old, r.date_new, r.row, r.col): r.delta for r in df.collect()}

    a, b = as_map(got), as_map(want)
    assert set(a) == set(b) and a
    for k, v in a.items():
        assert (np.isnan(v) and np.isnan(b[k])) or v == pytest.approx(b[k], rel=1e-12, abs=1e-15)


def test_moved_grid_with_a_band_that_lacks_a_tile(spark):
    """Bands cut differently are compared pixel by pixel, also after resampling (all values are made up)."""
    rng = np.random.default_rng(8)
    tiles, grids = [], []
    for date, shift in (("20240101", 0.0), ("20240108", 3.4)):
        grids += [("bay", date, band, 4326, 40, 30, [1.0, 0.0, shift, 0.0, -1.0, 50.0 - shift], 0.0) for band in ("B04", "B08")]
        for band in ("B04", "B08"):
            values = rng.uniform(100, 900, (30, 40))
            cuts = [0, 16, 32, 40] if band == "B04" or date > "20240101" else [0, 16, 25, 40]
            tiles += [("bay", date, band, 0, a, 30, b - a, values[:, a:b].ravel().tolist()) for a, b in zip(cuts, cuts[1:])
                      if (band, date, a) != ("B08", "20240108", 16)]
    t, g = spark.createDataFrame(tiles, SCHEMAS["band_tiles"]), spark.createDataFrame(grids, SCHEMAS["raster_grids"])
    pairs, nd = rs.latest_date_pair(rs.scene_dates(g)), rs.ndvi(t)
    want = {(r.row, r.col): r.delta for r in rs.pixel_deltas(nd, rs.align_to_grid(nd, g, pairs)).collect()}
    got = {(r.row, r.col): r.delta for r in rs.ChangeDeltas(t, g, pairs).all_pixels().collect()}
    assert 400 < len(want) < 1200 and got == pytest.approx(want, abs=1e-12)


def test_an_index_of_any_size_does_not_stop_the_job(spark):
    even = np.full((8, 8), 100.0)
    nearly = even.copy()
    nearly[0, 0] = -100.0000000001  # with near infrared 100, the band sum is almost zero
    deltas, _ = run_change(spark, change_scenes(8, 8, even, even, nearly, even), same_grids(8, 8), 4, 0.15)
    means = {(r.row_px, r.col_px): abs(r.mean_delta) for r in rs.patch_stats(deltas, 4).collect()}
    assert means.pop((0, 0)) > 1e9 and list(means.values()) == [0.0] * 3


def test_patch_boxes_outside_the_image_are_drawn_at_its_edge(spark):
    t = tiles_df(spark, {("a", "d", b): np.arange(80.0).reshape(8, 10) for b in ("B04", "B08")})
    g = grids_df(spark, {("a", "d", "B04"): (10, 8, GEO)})
    events = spark.createDataFrame([("a", "d", 2, 3, 3), ("a", "d", 50, 6, 8)],
                                   "aoi_name string, date_new string, row_px int, col_px int, patch_size int")
    boxed = {(r.row, r.col) for r in im.scene_overviews(t, g, events).where("on_patch_box").collect()}
    ring = {(r, c) for r in (2, 3, 4) for c in (3, 4, 5)} - {(3, 4)}
    assert boxed == ring | {(7, c) for c in range(6, 10)}


@pytest.fixture
def small_broadcasts(spark):
    """No table above 60 MB may be broadcast."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", str(60 << 20))
    yield
    spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_downsampling_does_not_broadcast_pixels(spark, small_broadcasts):
    from pyspark.sql import functions as F
    px = spark.range(1400 * 1400).select(F.lit("a").alias("aoi_name"), F.lit("d").alias("scene_date"), F.expr("int(id div 1400)").alias("row"),
                                         F.expr("int(id % 1400)").alias("col"), *[F.col("id").cast("double").alias(c) for c in "rgb"])
    sizes = spark.createDataFrame([("a", "d", 1400, 1400)], "aoi_name string, scene_date string, width int, height int")
    out = im.bilinear_downsample(px, sizes, 700, ["aoi_name", "scene_date"])
    got = out.agg(F.count("*"), F.sum("r"), F.max("col")).first()
    assert tuple(got) == (700 * 700, pytest.approx(700 * 700 * (1400 * 1400 - 1) / 2), 699)


@pytest.mark.parametrize("shift", [0.0, 0.5])
def test_alignment_of_a_large_grid_does_not_broadcast_pixels(spark, small_broadcasts, shift):
    from pyspark.sql import functions as F
    side, keys = 900, ["aoi_name", "scene_date"]
    tile = spark.range(2).select(F.lit("a").alias("aoi_name"), F.when(F.col("id") == 0, "20260409").otherwise("20260411").alias("scene_date"))
    g = grids_df(spark, {("a", d, b): (side, side, [1.0, 0.0, x, 0.0, -1.0, 0.0]) for d, x in (("20260409", 0.0), ("20260411", shift))
                         for b in ("B04", "B08")})
    one = tile.select(*keys, F.lit(0).alias("row_px"), F.lit(0).alias("col_px"), F.lit(10).alias("height"), F.lit(side).alias("width"),
                      F.array_repeat(F.lit(0.5), 10 * side).alias("pixels"))
    none = one.select(*keys, F.lit(0).alias("row"), F.lit(0).alias("col"), F.lit(0.5).alias("ndvi")).where("false")
    out = rs.align_to_grid(none, g, rs.latest_date_pair(rs.scene_dates(g)), one)
    got = out.agg(F.count("*"), F.count("ndvi_new"), F.min("ndvi_new"), F.max("ndvi_new")).first()
    assert tuple(got) == (side * side, 10 * side, 0.5, 0.5)


def test_clipping_shuffles_no_pixels(spark):
    arr = np.arange(70 * 45, dtype=float).reshape(70, 45)
    t = tiles_df(spark, {("a", "d", "B04"): arr})
    g = grids_df(spark, {("a", "d", "B04"): (45, 70, [1.0, 0.0, 100.0, 0.0, -1.0, 50.0])})
    boxes = spark.createDataFrame([("a", None, 110.0, 10.0, 140.0, 45.0)], SCHEMAS["aoi_boxes"])
    out = im.clip_to_aoi(t, g, boxes)
    got = as_array([r.asDict() for r in out.collect()], 35, 30, "value")
    np.testing.assert_array_equal(got, arr[5:40, 10:40])
    joins = [line for line in out._jdf.queryExecution().sparkPlan().toString().splitlines() if "Join" in line]
    assert "BroadcastHashJoin" in joins[0]  # the one with the pixels
