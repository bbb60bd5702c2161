"""Scene preparation against each source pixel's own place on the map."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.operators import imagery as im
from tidewatch.sources.tables import SCHEMAS


def scene(spark, epsg, width, height, transform, box, tile=50):
    """A made-up raster whose pixel values are 1 + row * 1000 + column, prepared."""
    grids = spark.createDataFrame([("bay", "20240101", "B04", epsg, width, height, transform, 0.0)], SCHEMAS["raster_grids"])
    tiles = []
    for r in range(0, height, tile):
        for c in range(0, width, tile):
            h, w = min(tile, height - r), min(tile, width - c)
            tiles.append(("bay", "20240101", "B04", r, c, h, w,
                          [float(1 + (r + i) * 1000 + c + j) for i in range(h) for j in range(w)]))
    boxes = spark.createDataFrame([("bay", "", *box)], SCHEMAS["aoi_boxes"])
    grid = im.prepared_grids(grids, boxes)
    rows = im.prepare_tiles(spark.createDataFrame(tiles, SCHEMAS["band_tiles"]), grid).collect()
    return {(r.row_px, r.col_px): r for r in rows}


def test_geographic_raster_is_cut_to_the_box(spark):
    tiles = scene(spark, 4326, 300, 200, [0.01, 0.0, 10.0, 0.0, -0.01, 5.0], (10.502, 4.001, 11.998, 4.799))
    assert set(tiles) == {(0, 0), (0, 128)}
    first = tiles[0, 0]
    assert (first.height, first.width) == (80, 128) and tiles[0, 128].width == 22
    values = np.array(first.pixels).reshape(80, 128) - 1
    assert (values == np.arange(20, 100)[:, None] * 1000 + np.arange(50, 178)).all()
    assert first.west == pytest.approx(10.5) and first.pixel_deg == pytest.approx(0.01)


def test_utm_pixels_keep_their_place_on_the_map(spark):
    step, x0, y0 = 200.0, 350000.0, 6200000.0
    tiles = scene(spark, 32629, 180, 140, [step, 0.0, x0, 0.0, -step, y0], (-20.0, 50.0, 0.0, 60.0))
    outside = checked = 0
    for t in tiles.values():
        row, col = np.divmod(np.arange(t.height * t.width), t.width)
        lon, lat = t.west + (col + 0.5) * t.pixel_deg, t.north - (row + 0.5) * t.pixel_deg
        places = spark.createDataFrame(list(zip(lon.tolist(), lat.tolist(), t.pixels)), "lon double, lat double, v double")
        x, y = im.lonlat_to_utm(F.col("lon"), F.col("lat"), F.lit(32629))
        for p in places.select(x.alias("x"), y.alias("y"), "v").collect():
            c, r = int((p.x - x0) // step), int((y0 - p.y) // step)
            inside = 0 <= c < 180 and 0 <= r < 140
            assert p.v == (1 + r * 1000 + c if inside else 0)
            outside, checked = outside + (not inside), checked + inside
    assert checked > 10_000 and outside > 100


def test_unknown_projection_is_named(spark):
    with pytest.raises(Exception, match="EPSG:3857 of raster 20240101/bay_20240101_B04.tif"):
        scene(spark, 3857, 4, 4, [10.0, 0.0, 0.0, 0.0, -10.0, 0.0], (-20.0, -50.0, 0.0, 60.0))
