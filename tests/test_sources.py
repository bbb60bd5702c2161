"""Raster files through a supplied decoder, and time coercion of tracks."""

from __future__ import annotations

import io

import numpy as np

from tidewatch.operators.raster import tile_pixels
from tidewatch.sources.rasters import tiles_from_files
from tidewatch.sources.tables import SCHEMAS, coerce_times, read_table


def npy_decoder(content: bytes) -> np.ndarray:
    return np.load(io.BytesIO(content))


def test_tiles_from_files_with_a_supplied_decoder(spark, tmp_path):
    arr = np.arange(50 * 40, dtype=float).reshape(50, 40)
    folder = tmp_path / "20240301"
    folder.mkdir()
    np.save(folder / "area_x_20240301_B04.npy", arr)
    (folder / "notes.txt").write_text("not a raster")
    tiles = tiles_from_files(spark, str(tmp_path), npy_decoder, tile=16)
    rows = tiles.collect()
    assert {(r.aoi_name, r.scene_date, r.band) for r in rows} == {("area_x", "20240301", "B04")}
    assert len(rows) == 4 * 3
    px = {(r.row, r.col): r.value for r in tile_pixels(tiles).collect()}
    assert len(px) == arr.size and px[(49, 39)] == arr[49, 39] and px[(17, 3)] == arr[17, 3]


def test_coerce_times(spark):
    df = spark.createDataFrame([("2024-03-05T10:11:12+00:00", 1), ("garbage", 2)], "received_at string, id int")
    out = coerce_times(df, ["received_at", "missing"]).orderBy("id").collect()
    assert out[0].received_at is not None and out[1].received_at is None


def test_tiles_are_read_few_at_a_time(spark, tmp_path):
    """A default batch of 4096 tiles would take gigabytes."""
    size = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.unset(size)
    spark.createDataFrame([], SCHEMAS["band_tiles"]).write.parquet(str(tmp_path / "band_tiles.parquet"))
    read_table(spark, str(tmp_path), "band_tiles")
    assert int(spark.conf.get(size)) <= 128
