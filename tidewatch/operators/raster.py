"""Raster operators over band tiles: pixels, NDVI, grid alignment, changed
patches, training examples, contrast stretch and scene bookkeeping.

Storage form is ``band_tiles`` (one row per tile, row-major ``pixels``).  NDVI
is computed per tile with ``zip_with`` wherever the red and near-infrared
tiles line up, so the common case never leaves tile granularity; the pixel
form (``tile_pixels``) is used for the joins that need pixel keys, such as
resampling one date's grid onto another's.  Every grouping key includes the
area and dates, so many areas and date pairs run as one plan.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.percentiles import percentiles
from tidewatch.operators.resample import VALUE, bilinear, picked, resampled

RED, NIR = "B04", "B08"
SCENE = ["aoi_name", "scene_date"]


# ---------------------------------------------------------------------------
# Tiles and pixels
# ---------------------------------------------------------------------------

def explode_array(df: DataFrame, arr: str, value: str) -> DataFrame:
    """``posexplode`` of an array column into (i, value), keeping the others.

    The outer form is used with an explicit null test: for the plain form
    Catalyst infers a ``size(array) > 0`` filter, which re-evaluates a computed
    array (such as a ``zip_with``) a second time."""
    keep = [c for c in df.columns if c != arr]
    out = df.select(*keep, F.posexplode_outer(arr).alias("i", value))
    return out.where(F.col("i").isNotNull())


def tile_pixels(tiles: DataFrame, aoi_name: str | None = None, scene_date: str | None = None,
                band: str | None = None) -> DataFrame:
    """One row per pixel of every tile: (aoi_name, scene_date, band, row, col, value)."""
    t = tiles
    for name, value in (("aoi_name", aoi_name), ("scene_date", scene_date), ("band", band)):
        if value is not None:
            t = t.where(F.col(name) == F.lit(value))
    ex = explode_array(t.select("aoi_name", "scene_date", "band", "row_px", "col_px", "width", "pixels"),
                       "pixels", "value")
    return ex.select("aoi_name", "scene_date", "band",
                     (F.col("row_px") + F.floor(F.col("i") / F.col("width"))).cast("int").alias("row"),
                     (F.col("col_px") + F.col("i") % F.col("width")).cast("int").alias("col"),
                     "value")


def pixels_to_tiles(pixels: DataFrame, tile_size: int = 128, value_col: str = "value",
                    keys: tuple[str, ...] = ("aoi_name", "scene_date", "band")) -> DataFrame:
    """Group pixels back into tiles of ``tile_size``, row-major (edge tiles smaller).

    A tile holds at most ``tile_size``² pixels, so each group is bounded.
    """
    k = list(keys)
    g = (pixels.withColumn("row_px", (F.floor(F.col("row") / tile_size) * tile_size).cast("int"))
         .withColumn("col_px", (F.floor(F.col("col") / tile_size) * tile_size).cast("int")))
    agg = g.groupBy(*k, "row_px", "col_px").agg(
        F.array_sort(F.collect_list(F.struct("row", "col", F.col(value_col).alias("v")))).alias("_p"),
        (F.max("row") - F.min("row") + 1).cast("int").alias("height"),
        (F.max("col") - F.min("col") + 1).cast("int").alias("width"))
    return agg.select(*k, "row_px", "col_px", "height", "width",
                      F.transform("_p", lambda p: p["v"]).alias("pixels"))


def distinct_grids(grids: DataFrame) -> DataFrame:
    """One grid row per (aoi_name, scene_date, band); stored copies count once."""
    return grids.dropDuplicates(["aoi_name", "scene_date", "band"])


# ---------------------------------------------------------------------------
# NDVI
# ---------------------------------------------------------------------------

def ndvi_value(nir: Column, red: Column) -> Column:
    """(nir - red) / (nir + red), exactly 0 where the sum is 0; NaN propagates.

    A band value stored as null (an unreadable pixel) counts as NaN, so it
    propagates like one instead of silently dropping the pixel.
    """
    s = nir + red
    return (F.when(nir.isNull() | red.isNull(), F.lit(float("nan")))
            .when(s == 0, F.lit(0.0)).otherwise((nir - red) / s))


TILE_KEY = ["row_px", "col_px", "height", "width"]


def band_parts(tiles: DataFrame, combine: Callable[[Column, Column], Column]) -> tuple[DataFrame, DataFrame]:
    """``combine(nir, red)`` for every pixel with both bands, as (tiles, pixels).

    Tiles whose red and near-infrared extents agree are combined as arrays; the
    pixels of the others go through a pixel join and come as ``row, col, value``.
    """
    key = [*SCENE, *TILE_KEY]
    red = tiles.where(F.col("band") == RED)
    nir = tiles.where(F.col("band") == NIR)
    fast = red.select(*key, F.col("pixels").alias("red")).join(nir.select(*key, F.col("pixels").alias("nir")), key).select(
        *key, F.zip_with("nir", "red", combine).alias("pixels"))
    red_rest = red.join(nir.select(*key), key, "left_anti")
    nir_rest = nir.join(red.select(*key), key, "left_anti")
    pk = [*SCENE, "row", "col"]
    slow = (tile_pixels(red_rest).select(*pk, F.col("value").alias("red"))
            .join(tile_pixels(nir_rest).select(*pk, F.col("value").alias("nir")), pk)
            .select(*pk, combine(F.col("nir"), F.col("red")).alias("value")))
    return fast, slow


def ndvi_parts(tiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """NDVI as tiles, and as pixels where the two bands' tiles differ in extent."""
    fast, slow = band_parts(tiles, ndvi_value)
    return fast, slow.withColumnRenamed("value", "ndvi")


def ndvi_tile_pixels(nd_tiles: DataFrame) -> DataFrame:
    return tile_pixels(nd_tiles.withColumn("band", F.lit("NDVI"))).select(*SCENE, "row", "col",
                                                                          F.col("value").alias("ndvi"))


def ndvi(tiles: DataFrame) -> DataFrame:
    """Per-pixel NDVI for every area and date with both bands.

    Aligned tile pairs are combined per tile; pixels of tiles whose red and
    near-infrared extents differ go through a pixel join instead.
    """
    fast, slow = ndvi_parts(tiles)
    return ndvi_tile_pixels(fast).unionByName(slow)


# ---------------------------------------------------------------------------
# Scene dates and pairs
# ---------------------------------------------------------------------------

def scene_dates(grids: DataFrame) -> DataFrame:
    """Sorted distinct scene dates per area, numbered from 1."""
    d = grids.select("aoi_name", "scene_date").distinct()
    w = Window.partitionBy("aoi_name").orderBy("scene_date")
    return d.withColumn("ordinal", F.row_number().over(w).cast("int"))


def latest_date_pair(dates: DataFrame, backfill: bool = False) -> DataFrame:
    """The two newest dates per area, or every consecutive pair for a backfill."""
    w = Window.partitionBy("aoi_name").orderBy("scene_date")
    pairs = (dates.select("aoi_name", "scene_date")
             .withColumn("date_old", F.lag("scene_date").over(w))
             .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("aoi_name")))
             .withColumn("_i", F.row_number().over(w))
             .where(F.col("date_old").isNotNull()))
    if not backfill:
        pairs = pairs.where(F.col("_i") == F.col("_n"))
    return pairs.select("aoi_name", "date_old", F.col("scene_date").alias("date_new"))


def raster_key(date: Column, aoi: Column, band: Column) -> Column:
    """Storage key ``<date>/<aoi>_<date>_<band>.tif``."""
    return F.concat(date, F.lit("/"), aoi, F.lit("_"), date, F.lit("_"), band, F.lit(".tif"))


def raster_inventory(grids: DataFrame) -> DataFrame:
    """Sorted distinct storage keys of all stored band rasters."""
    d = grids.select("aoi_name", "scene_date", "band").distinct()
    return (d.select(raster_key(F.col("scene_date"), F.col("aoi_name"), F.col("band")).alias("key"),
                     "aoi_name", "scene_date", "band")
            .orderBy(F.col("key").cast("binary")))


def before_after_scenes(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per event, the stored rasters to show before and after the change.

    Matching is on distinct (area, date text) pairs against the area's keys,
    so the candidate set grows with dates per area, not with events.
    """
    inv = inventory.select("aoi_name", "key",
                           F.regexp_extract("key", r"([^/]*)$", 1).alias("_fname"))

    def picks(col: str) -> DataFrame:
        d = events.select("aoi_name", F.substring(F.col(col), 1, 10).alias("_d")).distinct() \
            .where(F.col("_d").isNotNull())
        m = d.join(inv, "aoi_name").where(
            F.col("_fname").contains(F.col("_d"))
            | F.col("_fname").contains(F.regexp_replace("_d", "-", "")))
        return m.groupBy("aoi_name", "_d").agg(F.max(F.col("key").cast("binary")).cast("string").alias("_k"))

    w = Window.partitionBy("aoi_name").orderBy(F.col("key").cast("binary").desc())
    last_two = (inv.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
                .groupBy("aoi_name").agg(
                    F.max(F.when(F.col("_r") == 1, F.col("key"))).alias("_last"),
                    F.max(F.when(F.col("_r") == 2, F.col("key"))).alias("_second")))
    old, new = picks("date_old"), picks("date_new")
    e = (events.select(F.col("id").alias("event_id"), "aoi_name",
                       F.substring("date_old", 1, 10).alias("_do"), F.substring("date_new", 1, 10).alias("_dn"))
         .join(old.withColumnRenamed("_d", "_do").withColumnRenamed("_k", "_before"), ["aoi_name", "_do"], "left")
         .join(new.withColumnRenamed("_d", "_dn").withColumnRenamed("_k", "_after"), ["aoi_name", "_dn"], "left")
         .join(last_two, "aoi_name", "left"))
    neither = F.col("_before").isNull() & F.col("_after").isNull()
    return e.select(
        "event_id",
        F.when(neither, F.coalesce("_second", "_last")).otherwise(F.col("_before")).alias("before_key"),
        F.when(neither, F.col("_last")).otherwise(F.col("_after")).alias("after_key"))


# ---------------------------------------------------------------------------
# Grid alignment
# ---------------------------------------------------------------------------

def grid_pixels(grid: DataFrame, keys: list[str]) -> DataFrame:
    """Every pixel (row, col) of each grid row.

    Rows are exploded first and spread over the cluster before columns are,
    so one large raster is never generated inside a single task.
    """
    rows = grid.select(*keys, "width", "height", "transform",
                       F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("row"))
    rows = rows.repartition(*[F.col(k) for k in keys], "row")
    return rows.select(*keys, "transform", "row", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("col"))


def pair_grids(grids: DataFrame, pairs: DataFrame) -> DataFrame:
    """Date pairs with both red-band grids and ``_same`` (identical grids)."""
    g = distinct_grids(grids).where(F.col("band") == RED).select(
        "aoi_name", "scene_date", "width", "height", "transform")
    go = g.select("aoi_name", F.col("scene_date").alias("date_old"), F.col("width").alias("w_o"),
                  F.col("height").alias("h_o"), F.col("transform").alias("t_o"))
    gn = g.select("aoi_name", F.col("scene_date").alias("date_new"), F.col("width").alias("w_n"),
                  F.col("height").alias("h_n"), F.col("transform").alias("t_n"))
    pg = pairs.join(go, ["aoi_name", "date_old"]).join(gn, ["aoi_name", "date_new"])
    same = (F.col("w_o") == F.col("w_n")) & (F.col("h_o") == F.col("h_n")) & (F.col("t_o") == F.col("t_n"))
    return pg.withColumn("_same", same)


def grid_tiles(pairs: DataFrame, size: int = 128) -> DataFrame:
    """Each pair with its older grid cut into tiles of ``size`` pixels (TILE_KEY)."""
    def starts(length: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(length) - 1, F.lit(size)))

    return (pairs.where("h_o > 0 AND w_o > 0").withColumn("row_px", starts("h_o")).withColumn("col_px", starts("w_o"))
            .withColumns({"height": F.least(F.lit(size), F.col("h_o") - F.col("row_px")),
                          "width": F.least(F.lit(size), F.col("w_o") - F.col("col_px"))}))


def align_to_grid(ndvi_px: DataFrame, grids: DataFrame, pairs: DataFrame, nd_tiles: DataFrame | None = None) -> DataFrame:
    """The newer date's NDVI resampled onto the older date's grid, bilinearly.

    For each old-grid pixel centre, its fractional position in the new grid is found
    through the new grid's inverse affine transform; the weights of the up to four
    neighbours inside the new raster are renormalised.  Pairs whose grids are identical
    take the new value at the same pixel.  The older grid is filled tile by tile, and only
    the result has a row for each pixel; NDVI in ``nd_tiles`` need not be unpacked either.
    """
    if nd_tiles is None:
        nd_tiles = ndvi_px.where("false").select(*SCENE, *[F.lit(0).alias(c) for c in TILE_KEY], F.array("ndvi").alias("pixels"))
    wanted = grid_tiles(pair_grids(grids, pairs))
    none = F.array_repeat(F.lit(None).cast("double"), F.col("height") * F.col("width"))
    filled = (wanted.select(*PAIR, *TILE_KEY).join(aligned_tiles(nd_tiles, ndvi_px, wanted), [*PAIR, *TILE_KEY], "left")
              .withColumn("aligned", F.coalesce("aligned", none)))
    px = explode_array(filled, "aligned", "ndvi_new")
    return px.select(*PAIR, (F.col("row_px") + F.floor(F.col("i") / F.col("width"))).cast("int").alias("row"),
                     (F.col("col_px") + F.col("i") % F.col("width")).cast("int").alias("col"), "ndvi_new")


# ---------------------------------------------------------------------------
# Change patches
# ---------------------------------------------------------------------------

def blend(parts: pa.Table) -> pa.Array:
    """The newer NDVI under one tile of the older grid, bilinearly; on identical grids, as it is."""
    row, col, height, width, old, new = (parts[c][0].as_py() for c in ("old_row", "old_col", "old_height", "old_width", "t_o", "t_n"))
    if parts["_same"][0].as_py():
        values, state = picked(parts, *np.mgrid[row:row + height, col:col + width])
        return pa.array(values.ravel(), mask=(state != VALUE).ravel())
    r, c = row + np.arange(height)[:, None] + 0.5, col + np.arange(width)[None, :] + 0.5
    dx, dy = old[2] + old[0] * c + old[1] * r - new[2], old[5] + old[3] * c + old[4] * r - new[5]
    det = new[0] * new[4] - new[1] * new[3]
    return bilinear(parts, (new[0] * dy - new[3] * dx) / det, (new[4] * dx - new[1] * dy) / det)


def aligned_tiles(nd_tiles: DataFrame, nd_slow: DataFrame, wanted: DataFrame) -> DataFrame:
    """The newer date's NDVI resampled to tiles of the older date's grid: PAIR, TILE_KEY and ``aligned``.

    ``wanted`` has the pair, both grids (as ``pair_grids``) and the tile.  The pixels under a
    tile follow from its corners.  Pixels without an aligned value are null.
    """
    t, tn = F.col("t_o"), F.col("t_n")
    det = tn[0] * tn[4] - tn[1] * tn[3]
    rows, cols = [], []
    for r in (F.col("row_px") + 0.5, F.col("row_px") + F.col("height") - 0.5):
        for c in (F.col("col_px") + 0.5, F.col("col_px") + F.col("width") - 0.5):
            dx, dy = t[2] + t[0] * c + t[1] * r - tn[2], t[5] + t[3] * c + t[4] * r - tn[5]
            rows.append((tn[0] * dy - tn[3] * dx) / det)
            cols.append((tn[4] * dx - tn[1] * dy) / det)
    names = dict(zip(TILE_KEY, ("old_row", "old_col", "old_height", "old_width")))
    crops = wanted.select(
        *PAIR, F.col("date_new").alias("scene_date"), F.lit("NDVI").alias("band"), "t_o", "t_n", "_same",
        *[F.col(c).alias(n) for c, n in names.items()],
        *[F.greatest(F.lit(0), F.floor(F.least(*v) - 1)).cast("int").alias(n) for v, n in ((rows, "row0"), (cols, "col0"))],
        F.least(F.col("h_n"), F.ceil(F.greatest(*rows) + 1)).cast("int").alias("row1"),
        F.least(F.col("w_n"), F.ceil(F.greatest(*cols) + 1)).cast("int").alias("col1"))
    one = F.lit(1)
    single = nd_slow.select(*SCENE, F.col("row").alias("row_px"), F.col("col").alias("col_px"), one.alias("height"), one.alias("width"),
                            F.array("ndvi").alias("pixels"))
    sources = nd_tiles.select(*SCENE, *TILE_KEY, "pixels").unionByName(single).withColumn("band", F.lit("NDVI"))
    found = resampled(sources, crops, [*PAIR, *names.values()], blend)
    return found.select(*PAIR, *[F.col(n).alias(c) for c, n in names.items()], F.col("resampled").alias("aligned"))


def pixel_deltas(ndvi_px: DataFrame, aligned: DataFrame) -> DataFrame:
    """|ndvi_new - ndvi_old| per old-grid pixel; pixels without both values drop."""
    old = ndvi_px.select("aoi_name", F.col("scene_date").alias("date_old"), "row", "col",
                         F.col("ndvi").alias("ndvi_old"))
    j = aligned.join(old, ["aoi_name", "date_old", "row", "col"])
    return (j.where(F.col("ndvi_new").isNotNull() & F.col("ndvi_old").isNotNull())
            .select("aoi_name", "date_old", "date_new", "row", "col",
                    F.abs(F.col("ndvi_new") - F.col("ndvi_old")).alias("delta")))


PAIR = ["aoi_name", "date_old", "date_new"]


class ChangeDeltas:
    """|NDVI change| of date pairs, kept in tile form wherever possible.

    For a pair on identical grids, old and new NDVI tiles with the same extent
    are differenced per tile with ``zip_with``; only the remaining pixels
    (tiles without a partner, misaligned bands) are in pixel form.  For a pair on
    different grids, the newer NDVI is resampled to the tiles of the older grid first.  Patch statistics
    combine per-tile partial sums, so a full-size raster is never exploded to
    one row per pixel just to be averaged.
    """

    def __init__(self, tiles: DataFrame, grids: DataFrame, pairs: DataFrame, kinds: set[bool] | None = None):
        nd_t, nd_slow = ndvi_parts(tiles)
        pg = pair_grids(grids, pairs)
        same = pg.where("_same").select(*PAIR)
        # The pair list is one row per area and date pair: look at it once (or
        # take what the caller saw) so that only branches with pairs are planned.
        if kinds is None:
            kinds = {bool(r["_same"]) for r in pg.select("_same").distinct().collect()}
        moved = self._moved(nd_t, nd_slow, pg.where(~F.col("_same"))) if False in kinds else None
        if moved and True not in kinds:
            self.tiles, self.pixels = moved
            return
        old_t = nd_t.select("aoi_name", F.col("scene_date").alias("date_old"), *TILE_KEY,
                            F.col("pixels").alias("_old"))
        new_t = nd_t.select("aoi_name", F.col("scene_date").alias("date_new"), *TILE_KEY,
                            F.col("pixels").alias("_new"))
        so = same.join(old_t, ["aoi_name", "date_old"])
        sn = same.join(new_t, ["aoi_name", "date_new"])
        matched = so.join(sn, [*PAIR, *TILE_KEY])
        self.tiles = matched.select(*PAIR, *TILE_KEY,
                                    F.zip_with("_new", "_old", lambda n, o: F.abs(n - o)).alias("deltas"))
        mk = matched.select(*PAIR, *TILE_KEY)

        def left_px(side: DataFrame, arr: str, date: str) -> DataFrame:
            rest = side.join(mk, [*PAIR, *TILE_KEY], "left_anti")
            ex = explode_array(rest.select(*PAIR, "row_px", "col_px", "width", arr), arr, "v")
            return ex.select(*PAIR, (F.col("row_px") + F.floor(F.col("i") / F.col("width"))).cast("int").alias("row"),
                             (F.col("col_px") + F.col("i") % F.col("width")).cast("int").alias("col"),
                             F.col("v").alias(date))

        slow_old = same.join(nd_slow.select("aoi_name", F.col("scene_date").alias("date_old"), "row", "col",
                                            F.col("ndvi").alias("_o")), ["aoi_name", "date_old"])
        slow_new = same.join(nd_slow.select("aoi_name", F.col("scene_date").alias("date_new"), "row", "col",
                                            F.col("ndvi").alias("_n")), ["aoi_name", "date_new"])
        o_px = left_px(so, "_old", "_o").unionByName(slow_old)
        n_px = left_px(sn, "_new", "_n").unionByName(slow_new)
        same_px = (o_px.join(n_px, [*PAIR, "row", "col"])
                   .select(*PAIR, "row", "col", F.abs(F.col("_n") - F.col("_o")).alias("delta")))
        self.pixels = same_px
        if moved:
            self.tiles, self.pixels = self.tiles.unionByName(moved[0]), self.pixels.unionByName(moved[1])

    @staticmethod
    def _moved(nd_t: DataFrame, nd_slow: DataFrame, pg: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Delta tiles and delta pixels of pairs on different grids.

        Tiles of the older date are compared with the newer NDVI resampled under them.  Old
        pixels that have no tile are compared through tiles of their surroundings.
        """
        old_t = nd_t.select("aoi_name", F.col("scene_date").alias("date_old"), *TILE_KEY, F.col("pixels").alias("_old"))
        old_px = nd_slow.select("aoi_name", F.col("scene_date").alias("date_old"), "row", "col", F.col("ndvi").alias("_o"))
        whole = aligned_tiles(nd_t, nd_slow, pg.join(old_t.drop("_old"), ["aoi_name", "date_old"]))
        tiles = (whole.join(old_t, ["aoi_name", "date_old", *TILE_KEY])
                 .select(*PAIR, *TILE_KEY, F.zip_with("aligned", "_old", lambda n, o: F.abs(n - o)).alias("deltas")))
        around = old_px.select("aoi_name", "date_old", *_patch_keys(128)).distinct().join(pg, ["aoi_name", "date_old"]).withColumns(
            {"height": F.least(F.lit(128), F.col("h_o") - F.col("row_px")), "width": F.least(F.lit(128), F.col("w_o") - F.col("col_px"))})
        ex = explode_array(aligned_tiles(nd_t, nd_slow, around), "aligned", "_n")
        ex = ex.select(*PAIR, (F.col("row_px") + F.floor(F.col("i") / F.col("width"))).cast("int").alias("row"),
                       (F.col("col_px") + F.col("i") % F.col("width")).cast("int").alias("col"), "_n").where("_n IS NOT NULL")
        pixels = ex.join(old_px, ["aoi_name", "date_old", "row", "col"]).select(*PAIR, "row", "col", F.abs(F.col("_n") - F.col("_o")).alias("delta"))
        return tiles, pixels

    def all_pixels(self) -> DataFrame:
        """Every delta in pixel form (explodes the delta tiles)."""
        ex = explode_array(self.tiles.select(*PAIR, "row_px", "col_px", "width", "deltas"), "deltas", "delta")
        px = ex.select(*PAIR, (F.col("row_px") + F.floor(F.col("i") / F.col("width"))).cast("int").alias("row"),
                       (F.col("col_px") + F.col("i") % F.col("width")).cast("int").alias("col"), "delta")
        return px.where("delta IS NOT NULL").unionByName(self.pixels)

    def pixels_of(self, patches: DataFrame, patch_size: int) -> DataFrame:
        """Deltas in pixel form of the given patches only.

        A patch's key is tiny beside its pixels, so the keys go to the tiles and no tile is shuffled.
        """
        p, place = patch_size, {"_pr": ("row_px", "height"), "_pc": ("col_px", "width")}
        keys = F.broadcast(patches.select(*PAIR, F.col("row_px").alias("_pr"), F.col("col_px").alias("_pc")))
        tiles = self.tiles
        for name, (first, size) in place.items():
            last = F.floor((F.col(first) + F.col(size) - 1) / p) * p
            tiles = tiles.withColumn(name, F.explode(F.sequence((F.floor(F.col(first) / p) * p).cast("int"), last.cast("int"), F.lit(p))))
        ex = explode_array(tiles.join(keys, [*PAIR, *place], "left_semi").select(*PAIR, *place, "row_px", "col_px", "width", "deltas"),
                           "deltas", "delta")
        px = ex.select(*PAIR, *place, (F.col("row_px") + F.floor(F.col("i") / F.col("width"))).cast("int").alias("row"),
                       (F.col("col_px") + F.col("i") % F.col("width")).cast("int").alias("col"), "delta").where("delta IS NOT NULL")
        # A tile that reaches into several patches gives each of them its own pixels.
        row, col = _patch_keys(p)
        inside = px.where((row == F.col("_pr")) & (col == F.col("_pc"))).drop(*place)
        loose = self.pixels.withColumns({"_pr": row, "_pc": col}).join(keys, [*PAIR, *place], "left_semi")
        return inside.unionByName(loose.select(*PAIR, "row", "col", "delta"))

    def patch_stats(self, patch_size: int) -> DataFrame:
        """Mean (order-independent), max and pixel count of every patch."""
        p = patch_size
        inside = ((F.floor(F.col("row_px") / p) == F.floor((F.col("row_px") + F.col("height") - 1) / p))
                  & (F.floor(F.col("col_px") / p) == F.floor((F.col("col_px") + F.col("width") - 1) / p)))
        whole = self.tiles.where(inside)
        units = F.aggregate("deltas", F.lit(0.0), lambda acc, x: acc + mean_units(x)).cast(UNITS)
        tile_part = whole.select(*PAIR, (F.floor(F.col("row_px") / p) * p).cast("int").alias("row_px"),
                                 (F.floor(F.col("col_px") / p) * p).cast("int").alias("col_px"),
                                 units.alias("_u"), F.size(F.filter("deltas", lambda x: x.isNotNull())).cast("long").alias("_n"),
                                 F.size(F.filter("deltas", lambda x: F.isnan(x))).cast("long").alias("_nan"),
                                 F.array_max("deltas").alias("_mx"))
        split = ChangeDeltasView(self.tiles.where(~inside), self.pixels).all_pixels()
        d = F.col("delta")
        px_part = split.select(*PAIR, *_patch_keys(p),
                               mean_units(d).cast(UNITS).alias("_u"), F.lit(1).cast("long").alias("_n"),
                               F.isnan(d).cast("long").alias("_nan"), d.alias("_mx"))
        parts = tile_part.unionByName(px_part)
        agg = parts.where("_n > 0").groupBy(*PAIR, "row_px", "col_px").agg(
            F.sum("_u").alias("_u"), F.sum("_n").alias("_n"), F.sum("_nan").alias("_nan"),
            F.max("_mx").alias("max_delta"))
        mean = F.when(F.col("_nan") > 0, F.lit(float("nan"))).otherwise(
            F.col("_u").cast("double") / F.col("_n") / F.lit(MEAN_RESOLUTION))
        return agg.select(*PAIR, "row_px", "col_px", mean.alias("mean_delta"), "max_delta",
                          F.col("_n").cast("int").alias("n_pixels"))

    def changed(self, patch_size: int = 512, threshold: float = 0.15) -> DataFrame:
        return changed_from_stats(self.patch_stats(patch_size), patch_size, threshold)


class ChangeDeltasView(ChangeDeltas):
    """A subset of a :class:`ChangeDeltas` (given tile and pixel parts)."""

    def __init__(self, tiles: DataFrame, pixels: DataFrame):
        self.tiles = tiles
        self.pixels = pixels


def _patch_keys(p: int) -> list[Column]:
    return [(F.floor(F.col("row") / p) * p).cast("int").alias("row_px"),
            (F.floor(F.col("col") / p) * p).cast("int").alias("col_px")]


# Deltas are summed as integers of this resolution: an exact, order-independent
# sum, so a patch's mean is the same in every job and every run however the
# pixels were partitioned (a floating sum depends on the order).
MEAN_RESOLUTION = 1e11
UNITS = "decimal(38,0)"


def mean_units(delta: Column) -> Column:
    """A delta in whole units of the resolution; NaN and null count as 0.

    A tile's usual deltas add up exactly as doubles, and sums of tiles are
    decimals. A band sum near zero makes an NDVI of any size, so 1e20 is the most.
    """
    return F.when(delta.isNull() | F.isnan(delta), 0.0).otherwise(F.rint(F.greatest(F.lit(-1e20), F.least(F.lit(1e20), delta)) * MEAN_RESOLUTION))


def exact_mean(col: str) -> Column:
    """Mean of a column (NaN if any value is NaN),
    from an integer sum at ``1 / MEAN_RESOLUTION`` resolution."""
    v = F.col(col)
    mean = F.sum(mean_units(v).cast(UNITS)).cast("double") / F.count(v) / F.lit(MEAN_RESOLUTION)
    return F.when(F.count_if(F.isnan(v)) > 0, F.lit(float("nan"))).otherwise(mean)


def patch_stats(deltas: DataFrame, patch_size: int = 512) -> DataFrame:
    """Mean and max delta of every patch (edge patches included, unrounded)."""
    return (deltas.select("aoi_name", "date_old", "date_new", *_patch_keys(patch_size), "delta")
            .groupBy("aoi_name", "date_old", "date_new", "row_px", "col_px")
            .agg(exact_mean("delta").alias("mean_delta"), F.max("delta").alias("max_delta"),
                 F.count(F.lit(1)).cast("int").alias("n_pixels")))


def changed_patches(deltas: DataFrame, patch_size: int = 512, threshold: float = 0.15) -> DataFrame:
    """Patches whose unrounded mean delta reaches the threshold (NaN never does)."""
    return changed_from_stats(patch_stats(deltas, patch_size), patch_size, threshold)


def changed_from_stats(s: DataFrame, patch_size: int, threshold: float) -> DataFrame:
    keep = ~F.isnan("mean_delta") & (F.col("mean_delta") >= F.lit(float(threshold)))
    return s.where(keep).select("aoi_name", "date_old", "date_new", "row_px", "col_px",
                                F.lit(patch_size).alias("patch_size"),
                                F.round("mean_delta", 4).alias("mean_delta"),
                                F.round("max_delta", 4).alias("max_delta"))


def patch_values(deltas: DataFrame, patch_size: int = 512) -> DataFrame:
    """Per patch: its deltas in row-major order (a patch holds at most p² pixels)."""
    return (deltas.select("aoi_name", "date_old", "date_new", *_patch_keys(patch_size), "row", "col", "delta")
            .groupBy("aoi_name", "date_old", "date_new", "row_px", "col_px")
            .agg(F.array_sort(F.collect_list(F.struct("row", "col", "delta"))).alias("_d"),
                 exact_mean("delta").alias("mean_delta"))
            .select("aoi_name", "date_old", "date_new", "row_px", "col_px", "mean_delta",
                    F.transform("_d", lambda s: s["delta"]).alias("deltas")))


def cyclic_fill(values: Column, length: int) -> Column:
    """``out[i] = values[i mod n]`` for i < length, as floats (no padding).

    Built from native array functions (repeat, flatten, slice), not a
    per-element lambda."""
    floats = values.cast("array<float>")
    copies = F.ceil(F.lit(float(length)) / F.size(values)).cast("int")
    return F.slice(F.flatten(F.array_repeat(floats, copies)), 1, length)


def patch_dataset(deltas: DataFrame, patch_size: int = 512, threshold: float = 0.15) -> DataFrame:
    """Every patch as a fixed-size example, labelled by the change threshold."""
    pv = patch_values(deltas, patch_size)
    label = F.when(~F.isnan("mean_delta") & (F.col("mean_delta") >= F.lit(float(threshold))), 1).otherwise(0)
    return pv.select("aoi_name", "date_old", "date_new", "row_px", "col_px", label.cast("int").alias("label"),
                     F.size("deltas").cast("int").alias("n_pixels"),
                     cyclic_fill(F.col("deltas"), patch_size * patch_size).alias("values"))


def label_counts(dataset: DataFrame) -> DataFrame:
    """Count of patches per label."""
    return dataset.groupBy("label").agg(F.count(F.lit(1)).alias("patches")).orderBy("label")


# ---------------------------------------------------------------------------
# Display images: contrast stretch
# ---------------------------------------------------------------------------

def display_channels(tiles: DataFrame) -> DataFrame:
    """Per pixel with both bands: r = B08, g = b = B04; non-finite values as 0."""
    def finite(c: Column) -> Column:
        return F.when(F.isnan(c) | (F.abs(c) == float("inf")) | c.isNull(), F.lit(0.0)).otherwise(c)

    fast, slow = band_parts(tiles, lambda nir, red: F.struct(finite(nir).alias("r"), finite(red).alias("g")))
    pixels = tile_pixels(fast.withColumn("band", F.lit("display"))).select(*SCENE, "row", "col", "value").unionByName(slow)
    return pixels.select(*SCENE, "row", "col", "value.r", "value.g", F.col("value.g").alias("b"))


def channel_percentiles(channels: DataFrame, low: float, high: float) -> DataFrame:
    """The percentiles ``lo`` and ``hi`` of the 3 x pixels channel values of each image."""
    values = channels.select(*SCENE, F.explode(F.array("r", "g", "b")).alias("v"))
    return percentiles(values.groupBy(*SCENE, "v").agg(F.count("*").alias("n")), SCENE, {"lo": low, "hi": high})


def stretch_limits(channels: DataFrame, low: float = 0.02, high: float = 0.98) -> DataFrame:
    """Exact 2nd and 98th percentiles per image (linear interpolation)."""
    lim = channel_percentiles(channels, low, high).select(*SCENE, "lo", "hi")
    return lim.withColumn("hi", F.when(F.col("hi") <= F.col("lo"), F.col("lo") + 1).otherwise(F.col("hi")))


def stretch(channels: DataFrame, limits: DataFrame) -> DataFrame:
    """8-bit values floor(255 * clip((v - lo) / (hi - lo), 0, 1)).

    The limits table has one row per image and is joined on the image key.
    """
    j = channels.join(limits, SCENE)

    def to8(c: str) -> Column:
        s = (F.col(c) - F.col("lo")) / (F.col("hi") - F.col("lo"))
        return F.floor(F.lit(255.0) * F.least(F.lit(1.0), F.greatest(F.lit(0.0), s))).cast("int")

    return j.select(*SCENE, "row", "col", to8("r").alias("r"), to8("g").alias("g"), to8("b").alias("b"))


def occurring_stretch_limits(channels: DataFrame, low: float = 0.02, high: float = 0.98) -> DataFrame:
    """Stretch limits that are values of the image: those at the ranks just below its percentiles."""
    return channel_percentiles(channels, low, high).select(*SCENE, F.col("lo_value").alias("lo"), F.col("hi_value").alias("hi"))
