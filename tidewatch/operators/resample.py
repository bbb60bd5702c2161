"""Resampling rasters tile by tile.

Every new tile is joined to the few source tiles under it and computed from them at
once, as NumPy arrays in the task that holds them. Pixels never travel one by one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RASTER = ["aoi_name", "scene_date", "band"]
#: What a source pixel is: not stored, stored as null, or a value.
ABSENT, NULL, VALUE = range(3)


def tiles_under(tiles: DataFrame, crops: DataFrame, cell: int = 512) -> DataFrame:
    """Each crop (``row0`` to ``col1`` of a raster) with every stored tile that it overlaps.

    Adds the tile's ``row_px, col_px, tile_height, tile_width`` and, if there, ``pixels``.  Crops and
    tiles meet in square cells of the raster, and each pair counts in the cell of
    its first common pixel only.
    """
    def cells(low: str | Column, high: str | Column) -> Column:
        low, high = (F.col(c) if isinstance(c, str) else c for c in (low, high))
        return F.explode(F.sequence(F.floor(low / cell), F.floor((high - 1) / cell)))

    wanted = crops.withColumn("_y", cells("row0", "row1")).withColumn("_x", cells("col0", "col1"))
    held = (tiles.select(*RASTER, "row_px", "col_px", F.col("height").alias("tile_height"), F.col("width").alias("tile_width"),
                         *[c for c in tiles.columns if c == "pixels"])
            .withColumn("_y", cells("row_px", F.col("row_px") + F.col("tile_height")))
            .withColumn("_x", cells("col_px", F.col("col_px") + F.col("tile_width"))))
    overlap = "row_px < row1 AND row_px + tile_height > row0 AND col_px < col1 AND col_px + tile_width > col0"
    return held.join(wanted, [*RASTER, "_y", "_x"]).where(overlap).where(
        (F.floor(F.greatest("row0", "row_px") / cell) == F.col("_y"))
        & (F.floor(F.greatest("col0", "col_px") / cell) == F.col("_x"))).drop("_y", "_x")


def cut_to_crop(under: DataFrame) -> DataFrame:
    """Tiles as ``tiles_under`` gives them, each cut to the part inside its crop, so that no other pixel is shuffled."""
    top, left = F.greatest("row0", "row_px"), F.greatest("col0", "col_px")
    height = F.least("row1", F.col("row_px") + F.col("tile_height")) - top
    width = F.least("col1", F.col("col_px") + F.col("tile_width")) - left
    lines = F.transform(F.sequence(top, top + height - 1), lambda row: F.slice(
        "pixels", (row - F.col("row_px")) * F.col("tile_width") + left - F.col("col_px") + 1, width))
    # The pixels come first: inside the function above, the new columns would hide the old ones of the same names.
    return under.withColumn("pixels", F.flatten(lines)).withColumns({"row_px": top, "col_px": left, "tile_height": height, "tile_width": width})


def mosaic(parts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The crop ``row0`` to ``col1`` put together from its tiles: values, and for each pixel ABSENT, NULL or VALUE."""
    row0, row1, col0, col1 = (parts[c][0].as_py() for c in ("row0", "row1", "col0", "col1"))
    values, state = np.zeros((row1 - row0, col1 - col0)), np.zeros((row1 - row0, col1 - col0), np.int8)
    for i in np.flatnonzero(parts["pixels"].is_valid().to_numpy()).tolist():
        top, left, height, width = (parts[c][i].as_py() for c in ("row_px", "col_px", "tile_height", "tile_width"))
        pixels = parts["pixels"][i].values
        rows = slice(max(top, row0) - top, min(top + height, row1) - top)
        cols = slice(max(left, col0) - left, min(left + width, col1) - left)
        place = (slice(rows.start + top - row0, rows.stop + top - row0), slice(cols.start + left - col0, cols.stop + left - col0))
        values[place] = pixels.fill_null(0.0).to_numpy().reshape(height, width)[rows, cols]
        state[place] = np.where(pixels.is_null().to_numpy(zero_copy_only=False).reshape(height, width)[rows, cols], NULL, VALUE)
    return values, state


def picked(parts: pa.Table, row: np.ndarray, col: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values and states of the source pixels at whole positions of the raster; ABSENT outside the crop."""
    values, state = mosaic(parts)
    row, col = row - parts["row0"][0].as_py(), col - parts["col0"][0].as_py()
    inside = (row >= 0) & (row < values.shape[0]) & (col >= 0) & (col < values.shape[1])
    row, col = np.where(inside, row, 0).astype(int), np.where(inside, col, 0).astype(int)
    return values[row, col], np.where(inside, state[row, col], ABSENT)


def nearest(parts: pa.Table, y: np.ndarray, x: np.ndarray) -> pa.Array:
    """The source pixel that contains each place (row and column with fractions), or 0 where there is none."""
    values, state = picked(parts, np.floor(y), np.floor(x))
    return pa.array(np.where(state == VALUE, values, 0.0).ravel(), mask=(state == NULL).ravel())


def bilinear(parts: pa.Table, y: np.ndarray, x: np.ndarray) -> pa.Array:
    """The weighted mean of the up to four pixels whose centres surround each place; null where there is none."""
    top, left = np.floor(y - 0.5), np.floor(x - 0.5)
    down, right = y - 0.5 - top, x - 0.5 - left
    total, weight = np.zeros(y.shape), np.zeros(y.shape)
    for row, part in ((top, 1 - down), (top + 1, down)):
        for col, share in ((left, (1 - right) * part), (left + 1, right * part)):
            values, state = picked(parts, row, col)
            total += np.where(state == VALUE, share * values, 0.0)
            weight += np.where(state == VALUE, share, 0.0)
    held = weight > 0
    return pa.array((total / np.where(held, weight, 1.0)).ravel(), mask=~held.ravel())


def resampled(tiles: DataFrame, crops: DataFrame, key: list[str], compute: Callable[[pa.Table], pa.Array]) -> DataFrame:
    """``key`` and ``resampled`` (all pixels, row by row) of every new tile, also of those without a source tile under them.

    ``crops`` has a row per new tile: its key (other names than the source tiles' columns), the part of the source it needs
    (``row0`` to ``col1``), and whatever ``compute`` reads. Each group holds one new tile's
    sources, so its size is bounded.
    """
    schema = crops.select(*key).withColumn("resampled", F.array().cast("array<double>")).schema

    def run(parts: pa.Table) -> pa.Table:
        parts = parts.combine_chunks()
        pixels = compute(parts)
        return parts.select(key).slice(0, 1).append_column("resampled", pa.ListArray.from_arrays([0, len(pixels)], pixels))

    parts = cut_to_crop(tiles_under(tiles, crops.where("row0 < row1 AND col0 < col1")))
    # Each new tile adds a row without pixels, so its group exists even where the source has nothing.
    alone = crops.withColumns({"row1": F.greatest("row1", F.col("row0") + 1), "col1": F.greatest("col1", F.col("col0") + 1)})
    return parts.unionByName(alone.select("*", *[F.lit(None).cast(parts.schema[c].dataType).alias(c) for c in parts.columns
                                                 if c not in alone.columns])).groupBy(*key).applyInArrow(run, schema)
