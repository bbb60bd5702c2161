"""From delivered scenes to stored change events."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tidewatch.operators.resample import mosaic, resampled
from tidewatch.plans import imagery
from tidewatch.sources.tables import SCHEMAS


@pytest.fixture
def scenes(spark, tmp_path):
    """A made-up area with three scene dates in UTM; ground is cleared in one corner before the second."""
    tiles, grids = [], []
    for date in ("20240301", "20240308", "20240315"):
        for band in ("B04", "B08"):
            grids.append(("bay", date, band, 32629, 200, 160, [100.0, 0.0, 350000.0, 0.0, -100.0, 6200000.0], 0.0))
            values = np.full((160, 200), 500.0 if band == "B04" else 3000.0)
            if date > "20240301" and band == "B08":
                values[:130, :130] = 500.0
            tiles += [("bay", date, band, r, c, *(block := values[r:r + 128, c:c + 128]).shape, block.ravel().tolist())
                      for r in (0, 128) for c in (0, 128)]
    for name, rows in (("scene_tiles", tiles), ("scene_grids", grids), ("aoi_boxes", [("bay", "", -20.0, 50.0, 0.0, 60.0)]),
                       ("anomaly_events", [])):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_changes_are_found_and_loaded_once(spark, scenes, tmp_path):
    table = str(tmp_path / "events")
    first = imagery.scenes_to_events(spark, scenes, table).collect()
    assert [(r.aoi_name, r.date_old, r.date_new, r.row_px, r.col_px, r.patch_size) for r in first] == [
        ("bay", "20240301", "20240308", 0, 0, 512)]
    # The index falls from 2500 / 3500 to 0 on about half of the area; the warped raster has a margin without data.
    assert 0.25 < first[0].mean_delta < 0.4 and first[0].max_delta == pytest.approx(0.7143) and 0 <= first[0].cnn_score <= 1
    assert first[0].confidence == pytest.approx((first[0].ndvi_score + first[0].cnn_score) / 2, abs=1e-4)
    again = imagery.scenes_to_events(spark, scenes, table).collect()
    assert again == first and spark.read.parquet(table).count() == 1


def test_prepared_tiles_are_stored_by_date_and_band(spark, scenes, tmp_path):
    tiles, grids = imagery.prepare(spark, scenes, str(tmp_path / "out"))
    assert (tmp_path / "out/tiles/scene_date=20240308/band=B08").is_dir()
    size = {(r.scene_date, r.band): r.height * r.width for r in grids.collect()}
    stored = {}
    for t in tiles.collect():
        assert len(t.pixels) == t.height * t.width
        stored[t.scene_date, t.band] = stored.get((t.scene_date, t.band), 0) + t.height * t.width
    assert stored == size and len(size) == 6


def test_only_the_pixels_under_a_new_tile_are_brought_together(spark):
    raster = np.arange(12 * 11).reshape(12, 11).astype(float)
    tiles = spark.createDataFrame([("bay", "20240301", "B04", r, c, *(block := raster[r:r + 8, c:c + 8]).shape, block.ravel().tolist())
                                   for r in (0, 8) for c in (0, 8)], SCHEMAS["band_tiles"])
    crops = spark.createDataFrame([("bay", "20240301", "B04", 1, 6, 12, 5, 11), ("bay", "20240301", "B04", 2, 20, 24, 2, 5)],
                                  "aoi_name string, scene_date string, band string, new int, row0 int, row1 int, col0 int, col1 int")
    sent = resampled(tiles, crops, ["new"], lambda parts: pa.array([float(sum(map(len, filter(None, parts["pixels"].to_pylist()))))])).collect()
    assert {r.new: r.resampled for r in sent} == {1: [36.0], 2: [0.0]}
    put_together = resampled(tiles, crops, ["new"], lambda parts: pa.array(mosaic(parts)[0].ravel())).collect()
    assert {r.new: r.resampled for r in put_together} == {1: raster[6:12, 5:11].ravel().tolist(), 2: [0.0] * 12}


def test_tiles_without_a_partner_are_seen_from_their_extents(spark, scenes):
    tiles, grids = (spark.read.schema(SCHEMAS[n]).parquet(f"{scenes}/{n}.parquet") for n in ("scene_tiles", "scene_grids"))

    def loose(held):
        return imagery.ChangeContext(spark, scenes, True, tiles=held, grids=grids).loose_tiles()

    assert not loose(tiles)
    assert loose(tiles.where("scene_date != '20240308' OR row_px = 0"))
    assert loose(tiles.where("band != 'B04' OR row_px = 0"))
