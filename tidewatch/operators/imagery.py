"""Scene preparation and display operators: reprojection to geographic
coordinates, clipping to an area, downsampled previews, patch crops and their
quality diagnostics.

Coordinate transforms are Column expressions: affine grids directly, and UTM
(EPSG 326zz / 327zz) through the Krüger series (Karney 2011), so a warp is a
generated target-pixel table equi-joined to the source pixels.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.operators.events import patch_or_default
from tidewatch.operators.resample import RASTER, nearest, resampled, tiles_under
from tidewatch.operators.raster import SCENE, distinct_grids, display_channels, explode_array, grid_pixels, raster_key, \
    stretch, stretch_limits
from tidewatch.session import run_dir
from tidewatch.sources.ais import barrier

# WGS84 ellipsoid and UTM constants.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = WGS84_F / (2 - WGS84_F)
_A = WGS84_A / (1 + _N) * (1 + _N ** 2 / 4 + _N ** 4 / 64)
_ALPHA = (_N / 2 - 2 * _N ** 2 / 3 + 5 * _N ** 3 / 16, 13 * _N ** 2 / 48 - 3 * _N ** 3 / 5, 61 * _N ** 3 / 240)
_BETA = (_N / 2 - 2 * _N ** 2 / 3 + 37 * _N ** 3 / 96, _N ** 2 / 48 + _N ** 3 / 15, 17 * _N ** 3 / 480)
_DELTA = (2 * _N - 2 * _N ** 2 / 3 - 2 * _N ** 3, 7 * _N ** 2 / 3 - 8 * _N ** 3 / 5, 56 * _N ** 3 / 15)
_E2N = 2 * math.sqrt(_N) / (1 + _N)


def utm_zone(epsg: Column) -> Column:
    return F.when((epsg >= 32601) & (epsg <= 32660), epsg - 32600).when(
        (epsg >= 32701) & (epsg <= 32760), epsg - 32700)


def utm_central_lon(epsg: Column) -> Column:
    return F.lit(-183.0) + F.lit(6.0) * utm_zone(epsg)


def utm_false_northing(epsg: Column) -> Column:
    return F.when(epsg >= 32701, F.lit(UTM_FALSE_NORTHING_SOUTH)).otherwise(F.lit(0.0))


def transverse(lon, lat, central_lon, m=F):
    """Spherical transverse coordinates of the conformal latitude, about the central meridian.

    Takes Columns, or arrays with ``m=np``.
    """
    sin_phi = m.sin(m.radians(lat))
    t = m.sinh(m.atanh(sin_phi) - _E2N * m.atanh(_E2N * sin_phi))
    lam = m.radians(lon - central_lon)
    return m.atan2(t, m.cos(lam)), m.atanh(m.sin(lam) / m.sqrt(1 + t * t))


def transverse_to_utm(xi, eta, false_northing, m=F):
    """Easting and northing in metres, of Columns, or of arrays with ``m=np``."""
    east, north = eta, xi
    for j, a in enumerate(_ALPHA, 1):
        east = east + a * m.cos(2 * j * xi) * m.sinh(2 * j * eta)
        north = north + a * m.sin(2 * j * xi) * m.cosh(2 * j * eta)
    return UTM_FALSE_EASTING + UTM_K0 * _A * east, false_northing + UTM_K0 * _A * north


def lonlat_to_utm(lon: Column, lat: Column, epsg: Column) -> tuple[Column, Column]:
    """Forward transverse Mercator (Krüger series, 3 terms) to easting, northing."""
    return transverse_to_utm(*transverse(lon, lat, utm_central_lon(epsg)), utm_false_northing(epsg))


def utm_to_lonlat(e: Column, n: Column, epsg: Column) -> tuple[Column, Column]:
    """Inverse transverse Mercator (Krüger series, 3 terms) to lon, lat degrees."""
    xi = (n - utm_false_northing(epsg)) / F.lit(UTM_K0 * _A)
    eta = (e - F.lit(UTM_FALSE_EASTING)) / F.lit(UTM_K0 * _A)
    xi_p, eta_p = xi, eta
    for j, b in enumerate(_BETA, start=1):
        xi_p = xi_p - F.lit(b) * F.sin(2 * j * xi) * F.cosh(2 * j * eta)
        eta_p = eta_p - F.lit(b) * F.cos(2 * j * xi) * F.sinh(2 * j * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    phi = chi
    for j, d in enumerate(_DELTA, start=1):
        phi = phi + F.lit(d) * F.sin(2 * j * chi)
    lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return utm_central_lon(epsg) + F.degrees(lam), F.degrees(phi)


def _supported(value: Column, epsg: Column) -> Column:
    """The value; other projections than UTM stop the job with the code of the raster's projection."""
    unknown = F.raise_error(F.concat(F.lit("unsupported projection EPSG:"), epsg.cast("string"))).cast("double")
    return F.when(utm_zone(epsg).isNotNull(), value).otherwise(unknown)


def to_lonlat(x: Column, y: Column, epsg: Column) -> tuple[Column, Column]:
    lon, lat = utm_to_lonlat(x, y, epsg)
    geo = epsg == 4326
    return F.when(geo, x).otherwise(_supported(lon, epsg)), F.when(geo, y).otherwise(_supported(lat, epsg))


def from_lonlat(lon: Column, lat: Column, epsg: Column) -> tuple[Column, Column]:
    x, y = lonlat_to_utm(lon, lat, epsg)
    geo = epsg == 4326
    return F.when(geo, lon).otherwise(_supported(x, epsg)), F.when(geo, lat).otherwise(_supported(y, epsg))


# ---------------------------------------------------------------------------
# Reprojection and clipping
# ---------------------------------------------------------------------------

def geographic_grids(grids: DataFrame) -> DataFrame:
    """The derived EPSG:4326 grid of every raster: the box of its four corners
    in lon/lat, with the source's pixel counts.  Geographic sources keep theirs."""
    g = distinct_grids(grids)
    t = F.col("transform")
    corners = []
    for cc, rr in ((0, 0), (1, 0), (0, 1), (1, 1)):
        col, row = F.col("width") * cc, F.col("height") * rr
        x = t[2] + t[0] * col + t[1] * row
        y = t[5] + t[3] * col + t[4] * row
        corners.append(to_lonlat(x, y, F.col("epsg")))
    lon0 = F.least(*[c[0] for c in corners])
    lon1 = F.greatest(*[c[0] for c in corners])
    lat0 = F.least(*[c[1] for c in corners])
    lat1 = F.greatest(*[c[1] for c in corners])
    derived = F.array((lon1 - lon0) / F.col("width"), F.lit(0.0), lon0, F.lit(0.0),
                      -(lat1 - lat0) / F.col("height"), lat1)
    return g.select("aoi_name", "scene_date", "band", F.col("epsg").alias("src_epsg"),
                    F.col("transform").alias("src_transform"), F.col("width").alias("src_width"),
                    F.col("height").alias("src_height"), "width", "height",
                    F.when(F.col("epsg") == 4326, F.col("transform")).otherwise(derived).alias("transform"))


def reproject_bands(pixels: DataFrame, grids: DataFrame) -> DataFrame:
    """Every band warped onto its derived geographic grid, nearest neighbour.

    Each target pixel centre is mapped into the source grid (forward transform,
    then the inverse affine) and takes the value of the source pixel it falls
    in; target pixels outside the source are left out.
    """
    all_geo = geographic_grids(grids)
    keys = ["aoi_name", "scene_date", "band"]
    # Rasters already in geographic coordinates keep their grid: their pixels
    # pass through without a join.
    same = pixels.join(all_geo.where(F.col("src_epsg") == 4326).select(*keys), keys, "left_semi") \
        .select(*keys, "row", "col", "value")
    geo = all_geo.where(F.col("src_epsg") != 4326)
    dom = grid_pixels(geo, keys + ["src_epsg", "src_transform", "src_width", "src_height"])
    t = F.col("transform")
    lon = t[2] + t[0] * (F.col("col") + 0.5) + t[1] * (F.col("row") + 0.5)
    lat = t[5] + t[3] * (F.col("col") + 0.5) + t[4] * (F.col("row") + 0.5)
    sx, sy = from_lonlat(lon, lat, F.col("src_epsg"))
    s = F.col("src_transform")
    det = s[0] * s[4] - s[1] * s[3]
    dx, dy = sx - s[2], sy - s[5]
    scol = F.floor((s[4] * dx - s[1] * dy) / det)
    srow = F.floor((s[0] * dy - s[3] * dx) / det)
    m = dom.select(*keys, "row", "col", scol.cast("int").alias("_sc"), srow.cast("int").alias("_sr"),
                   "src_width", "src_height")
    m = m.where((F.col("_sc") >= 0) & (F.col("_sc") < F.col("src_width"))
                & (F.col("_sr") >= 0) & (F.col("_sr") < F.col("src_height")))
    src = pixels.select(*keys, F.col("row").alias("_sr"), F.col("col").alias("_sc"), "value")
    # Spark measures the target's rows before they become pixels, and would broadcast all of these.
    warped = m.hint("merge").join(src, keys + ["_sr", "_sc"]).select(*keys, "row", "col", "value")
    return same.unionByName(warped)


def clip_windows(grids: DataFrame, boxes: DataFrame) -> DataFrame:
    """Pixel window of each geographic raster inside its area's box, with the
    shifted grid origin."""
    g = distinct_grids(grids).join(boxes.select("aoi_name", "min_lon", "min_lat", "max_lon", "max_lat"),
                                   "aoi_name")
    t = F.col("transform")
    a, c, e, f = t[0], t[2], t[4], t[5]
    c0 = F.greatest(F.lit(0), F.least(F.col("width"), F.floor((F.col("min_lon") - c) / a)))
    c1 = F.greatest(F.lit(0), F.least(F.col("width"), F.ceil((F.col("max_lon") - c) / a)))
    r0 = F.greatest(F.lit(0), F.least(F.col("height"), F.floor((F.col("max_lat") - f) / e)))
    r1 = F.greatest(F.lit(0), F.least(F.col("height"), F.ceil((F.col("min_lat") - f) / e)))
    w = g.select("aoi_name", "scene_date", "band", "transform", c0.cast("int").alias("col0"),
                 c1.cast("int").alias("col1"), r0.cast("int").alias("row0"), r1.cast("int").alias("row1"))
    return w.select("aoi_name", "scene_date", "band", "row0", "row1", "col0", "col1",
                    (F.col("col1") - F.col("col0")).alias("width"), (F.col("row1") - F.col("row0")).alias("height"),
                    F.array(t[0], t[1], t[2] + t[0] * F.col("col0") + t[1] * F.col("row0"),
                            t[3], t[4], t[5] + t[3] * F.col("col0") + t[4] * F.col("row0")).alias("transform"))


def clip_to_aoi(tiles: DataFrame, grids: DataFrame, boxes: DataFrame) -> DataFrame:
    """Pixels of each raster inside its area's box, rebased to the window.

    The windows, one short row for each whole raster, go to the tiles, so neither tiles
    nor pixels are shuffled or sorted, and only tiles that reach into a window are unpacked.
    """
    win = F.broadcast(clip_windows(grids, boxes).select(*RASTER, "row0", "row1", "col0", "col1"))
    j = tiles.select(*RASTER, "row_px", "col_px", F.col("height").alias("_h"), F.col("width").alias("_w"), "pixels").join(win, RASTER)
    j = j.where("row_px < row1 AND row_px + _h > row0 AND col_px < col1 AND col_px + _w > col0")
    row = (F.col("row_px") + F.floor(F.col("i") / F.col("_w"))).cast("int")
    col = (F.col("col_px") + F.col("i") % F.col("_w")).cast("int")
    px = explode_array(j, "pixels", "value").withColumns({"row": row, "col": col})
    px = px.where("row >= row0 AND row < row1 AND col >= col0 AND col < col1")
    return px.select(*RASTER, (F.col("row") - F.col("row0")).alias("row"), (F.col("col") - F.col("col0")).alias("col"), "value")


def prepared_grids(grids: DataFrame, boxes: DataFrame) -> DataFrame:
    """The geographic grid of each raster, and the part of it inside the area's box.

    Pixels are squares of ``pixel_deg`` degrees, counted from the raster's smallest
    longitude (``west``) and largest latitude (``north``).  ``first_row`` to
    ``last_col`` are the pixels whose centres lie in the box; rasters that have none,
    and those of areas without a box, are left out.  An unsupported projection stops
    the job with the raster's name.
    """
    epsg = F.col("epsg")
    refused = F.raise_error(F.concat(F.lit("unsupported projection EPSG:"), epsg.cast("string"), F.lit(" of raster "),
                                     raster_key(F.col("scene_date"), F.col("aoi_name"), F.col("band"))))
    known = distinct_grids(grids).join(boxes.select("aoi_name", "min_lon", "min_lat", "max_lon", "max_lat"), "aoi_name") \
        .withColumn("epsg", F.when((epsg == 4326) | utm_zone(epsg).isNotNull(), epsg).otherwise(refused.cast("int")))

    def side(length: str, corner) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(length)), lambda i: F.struct(*[
            c.cast("int").alias(n) for c, n in zip(corner(i), ("c", "r"))]))

    border = known.select("*", F.explode(F.concat(
        side("width", lambda i: (i, F.lit(0))), side("width", lambda i: (i, F.col("height"))),
        side("height", lambda i: (F.lit(0), i)), side("height", lambda i: (F.col("width"), i)))).alias("p"))
    t, c, r = F.col("transform"), F.col("p.c"), F.col("p.r")
    lon, lat = to_lonlat(t[2] + t[0] * c + t[1] * r, t[5] + t[3] * c + t[4] * r, epsg)
    first, last = (c == 0) & (r == 0), (c == F.col("width")) & (r == F.col("height"))
    placed = border.withColumns({"lon": lon, "lat": lat}).groupBy(*known.columns).agg(
        F.min("lon").alias("west"), F.max("lon").alias("east"), F.min("lat").alias("south"), F.max("lat").alias("north"),
        *[(F.max(F.when(last, F.col(x))) - F.max(F.when(first, F.col(x)))).alias(f"d{x}") for x in ("lon", "lat")])
    size = F.hypot("dlon", "dlat") / F.hypot(F.col("width").cast("double"), F.col("height").cast("double"))
    placed = placed.withColumn("pixel_deg", size)

    def pixel(distance: Column, rounded) -> Column:
        return rounded(distance / F.col("pixel_deg") - 0.5).cast("int")

    return placed.select(
        *RASTER, "epsg", "transform", "width", "height", "nodata", "west", "north", "pixel_deg",
        pixel(F.col("north") - F.least("north", "max_lat"), F.ceil).alias("first_row"),
        pixel(F.col("north") - F.greatest("south", "min_lat"), F.floor).alias("last_row"),
        pixel(F.greatest("west", "min_lon") - F.col("west"), F.ceil).alias("first_col"),
        pixel(F.least("east", "max_lon") - F.col("west"), F.floor).alias("last_col")
    ).where("first_row <= last_row AND first_col <= last_col")


def stored_grids(grids: DataFrame) -> DataFrame:
    """The grids of prepared rasters after clipping, in the form of the grid table."""
    size = F.col("pixel_deg")
    return grids.select(
        *RASTER, F.lit(4326).alias("epsg"), (F.col("last_col") - F.col("first_col") + 1).alias("width"),
        (F.col("last_row") - F.col("first_row") + 1).alias("height"),
        F.array(size, F.lit(0.0), F.col("west") + F.col("first_col") * size, F.lit(0.0), -size,
                F.col("north") - F.col("first_row") * size).alias("transform"), "nodata")


def with_source_pixel(df: DataFrame, grid_row: Column, grid_col: Column) -> DataFrame:
    """Adds ``y, x``: row and column (with fractions) of the source raster under a point of a prepared grid."""
    epsg, t, geo = F.col("epsg"), F.col("transform"), F.col("epsg") == 4326
    lon, lat = F.col("west") + grid_col * F.col("pixel_deg"), F.col("north") - grid_row * F.col("pixel_deg")
    # Each barrier keeps later steps and filters from repeating what comes before it.
    xi, eta = transverse(lon, lat, utm_central_lon(epsg))
    df = df.withColumn("_at", barrier(F.struct(F.when(geo, lat).otherwise(xi).alias("xi"), F.when(geo, lon).otherwise(eta).alias("eta"))))
    xi, eta = F.col("_at.xi"), F.col("_at.eta")
    east, north = transverse_to_utm(xi, eta, utm_false_northing(epsg))
    df = df.withColumn("_at", barrier(F.struct((F.when(geo, eta).otherwise(east) - t[2]).alias("dx"),
                                               (F.when(geo, xi).otherwise(north) - t[5]).alias("dy"))))
    dx, dy, det = F.col("_at.dx"), F.col("_at.dy"), t[0] * t[4] - t[1] * t[3]
    return df.withColumns({"y": (t[0] * dy - t[3] * dx) / det, "x": (t[4] * dx - t[1] * dy) / det}).drop("_at")


def warp(parts: pa.Table) -> pa.Array:
    """One new tile of a prepared raster: each pixel's place in the source, computed exactly, and the source pixel there."""
    tile = {c: parts[c][0].as_py() for c in ("epsg", "transform", "west", "north", "pixel_deg", "top", "left", "new_height",
                                             "new_width", "central_lon", "false_northing")}
    lat = tile["north"] - (tile["top"] + np.arange(tile["new_height"])[:, None] + 0.5) * tile["pixel_deg"]
    lon = tile["west"] + (tile["left"] + np.arange(tile["new_width"])[None, :] + 0.5) * tile["pixel_deg"]
    if tile["epsg"] == 4326:
        x, y = np.broadcast_arrays(lon, lat)
    else:
        x, y = transverse_to_utm(*transverse(lon, lat, tile["central_lon"], np), tile["false_northing"], np)
    a, b, c, d, e, f = tile["transform"]
    return nearest(parts, (a * (y - f) - d * (x - c)) / (a * e - b * d), (e * (x - c) - b * (y - f)) / (a * e - b * d))


def prepare_tiles(tiles: DataFrame, grids: DataFrame, tile_size: int = 128) -> DataFrame:
    """Rasters warped to their prepared grids (nearest neighbour) and cut to their area's box.

    Every new tile is computed from the few source tiles under it.  Pixels outside the
    source are 0.
    """
    def starts(first: str, last: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(last) - F.col(first), F.lit(tile_size)))

    new = grids.withColumn("new_row", starts("first_row", "last_row")).withColumn("new_col", starts("first_col", "last_col"))
    new = new.withColumns({"new_height": F.least(F.lit(tile_size), F.col("last_row") - F.col("first_row") - F.col("new_row") + 1),
                           "new_width": F.least(F.lit(tile_size), F.col("last_col") - F.col("first_col") - F.col("new_col") + 1),
                           "top": F.col("first_row") + F.col("new_row"), "left": F.col("first_col") + F.col("new_col"),
                           "central_lon": utm_central_lon(F.col("epsg")), "false_northing": utm_false_northing(F.col("epsg"))})
    # The source pixels under a tile: its corners and the middles of its sides, with some room for their curvature.
    around = F.array(*[F.struct(F.lit(i / 2).alias("i"), F.lit(j / 2).alias("j")) for i in range(3) for j in range(3)])
    points = with_source_pixel(new.withColumn("q", F.explode(around)), F.col("top") + F.col("new_height") * F.col("q.i"),
                               F.col("left") + F.col("new_width") * F.col("q.j"))
    crops = points.groupBy(*new.columns).agg(
        *[F.greatest(F.lit(0), F.floor(F.min(c)) - 3).cast("int").alias(n) for c, n in (("y", "row0"), ("x", "col0"))],
        F.least(F.col("height"), F.ceil(F.max("y")) + 3).cast("int").alias("row1"),
        F.least(F.col("width"), F.ceil(F.max("x")) + 3).cast("int").alias("col1"))
    kept = [*RASTER, "new_row", "new_col", "new_height", "new_width", "west", "north", "top", "left", "pixel_deg"]
    return resampled(tiles, crops, kept, warp).select(
        *RASTER, F.col("new_row").alias("row_px"), F.col("new_col").alias("col_px"), F.col("new_height").alias("height"),
        F.col("new_width").alias("width"), F.col("resampled").alias("pixels"),
        (F.col("west") + F.col("left") * F.col("pixel_deg")).alias("west"),
        (F.col("north") - F.col("top") * F.col("pixel_deg")).alias("north"), "pixel_deg")


# ---------------------------------------------------------------------------
# Overviews and patch crops
# ---------------------------------------------------------------------------

def bilinear_downsample(channels: DataFrame, sizes: DataFrame, max_dim: int,
                        keys: list[str]) -> DataFrame:
    """Bilinear downsample of each image to at most ``max_dim`` a side (never
    up).  ``sizes`` gives width and height per image key; images already small
    enough pass through unchanged.

    Every pixel is added, with its weight, to the few new pixels whose centres lie
    next to it, so pixels are never joined to pixels.
    """
    small = sizes.where(F.greatest("width", "height") <= max_dim).select(*keys)
    keep = channels.join(small, keys, "left_semi").select(*keys, "row", "col", "r", "g", "b")
    scaled = sizes.where(F.greatest("width", "height") > max_dim).select(
        *keys, "width", "height", (F.greatest("width", "height") / F.lit(float(max_dim))).alias("scale"))
    scale = F.col("scale")

    def spread(df: DataFrame, at: str, size: str) -> DataFrame:
        """A row for each new row or column that the pixel has a part in: ``new_<at>``, and its weight ``_<at>``."""
        def part(i: Column) -> Column:
            place = scale * (i + 0.5) - 0.5
            before = F.floor(place)
            last = F.col(size) - 1
            return (F.when(F.least(before, last) == F.col(at), 1 - (place - before)).otherwise(0.0)
                    + F.when(F.least(before + 1, last) == F.col(at), place - before).otherwise(0.0))

        first = F.floor((F.col(at) - 0.5) / scale - 0.5)
        new = df.withColumn(f"new_{at}", F.explode(F.array(first, first + 1, first + 2)))
        i = F.col(f"new_{at}")
        inside = (i >= 0) & (i < F.greatest(F.lit(1), F.floor(F.col(size) / scale)))
        return new.where(inside).withColumn(f"_{at}", part(i)).where(F.col(f"_{at}") > 0)

    parts = spread(spread(channels.join(scaled, keys), "row", "height"), "col", "width")
    weight = F.col("_row") * F.col("_col")
    down = parts.groupBy(*keys, F.col("new_row").cast("int").alias("row"), F.col("new_col").cast("int").alias("col")).agg(
        *[(F.sum(weight * F.col(ch)) / F.sum(weight)).alias(ch) for ch in ("r", "g", "b")])
    return keep.unionByName(down)


def scene_overviews(tiles: DataFrame, grids: DataFrame, events: DataFrame, max_dim: int = 900) -> DataFrame:
    """Stretched colour previews (B08, B04, B04) at most ``max_dim`` a side, with
    the outline of every change event's patch box scaled onto its after scene.

    Columns: aoi_name, scene_date, row, col, r, g, b, on_patch_box.
    """
    ch = display_channels(tiles)
    sizes = distinct_grids(grids).where(F.col("band") == "B04").select(*SCENE, "width", "height")
    path = run_dir(tiles.sparkSession, "scene-previews")  # read several times
    bilinear_downsample(ch, sizes, max_dim, SCENE).write.parquet(path)
    small = tiles.sparkSession.read.parquet(path)
    img = stretch(small, stretch_limits(small))
    scale = sizes.select(*SCENE, "width", "height", F.greatest(
        F.lit(1.0), F.greatest("width", "height") / F.lit(float(max_dim))).alias("scale"))
    ev = (events.select("aoi_name", F.col("date_new").alias("scene_date"), "row_px", "col_px",
                        F.coalesce(F.when(F.col("patch_size") > 0, F.col("patch_size")), F.lit(512)).alias("p"))
          .join(scale, SCENE))
    def ends(start: str, length: str) -> list[Column]:
        """First and last pixel of a box on the preview, moved to the image's edge where it lies outside."""
        last = F.greatest(F.lit(1), F.floor(F.col(length) / F.col("scale"))).cast("int") - 1
        first = F.floor(F.col(start) / F.col("scale")).cast("int")
        side = F.greatest(F.lit(2), F.floor(F.col("p") / F.col("scale")).cast("int"))
        return [F.greatest(F.lit(0), F.least(last, at)) for at in (first, first + side - 1)]

    (x0, x1), (y0, y1) = ends("col_px", "width"), ends("row_px", "height")
    ev = ev.select(*SCENE, x0.alias("x0"), x1.alias("x1"), y0.alias("y0"), y1.alias("y1")).distinct()
    tb = (ev.withColumn("row", F.explode(F.array("y0", "y1")))
          .select(*SCENE, "row", F.explode(F.sequence("x0", "x1")).alias("col")))
    lr = (ev.withColumn("col", F.explode(F.array("x0", "x1")))
          .select(*SCENE, F.explode(F.sequence("y0", "y1")).alias("row"), "col"))
    outline = tb.unionByName(lr).distinct().withColumn("on_patch_box", F.lit(True))
    return (img.join(outline, [*SCENE, "row", "col"], "left")
            .withColumn("on_patch_box", F.coalesce("on_patch_box", F.lit(False))))


def side_windows(events: DataFrame, scenes: DataFrame, grids: DataFrame) -> DataFrame:
    """The crop of each event on its before and its after raster.

    ``scenes`` has the raster keys per event, as before_after_scenes gives them.
    Crops end at the raster's edge; ``near_edge`` comes from the event's own offsets.
    """
    grid = distinct_grids(grids).select(*RASTER, "width", "height", "nodata", raster_key(
        F.col("scene_date"), F.col("aoi_name"), F.col("band")).alias("raster_key"))
    sides = scenes.select("event_id", F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_key").alias("raster_key")) for side in ("before", "after")]))
        .alias("s")).select("event_id", "s.*")
    placed = events.select(F.col("id").alias("event_id"), "row_px", "col_px", patch_or_default().alias("p"))
    row0 = F.greatest(F.lit(0), F.least(F.col("height") - 1, F.col("row_px")))
    col0 = F.greatest(F.lit(0), F.least(F.col("width") - 1, F.col("col_px")))
    margin = F.least(F.col("row_px"), F.col("col_px"), F.col("height") - F.col("row_px") - F.col("p"),
                     F.col("width") - F.col("col_px") - F.col("p"))
    return (sides.join(placed, "event_id").join(grid, "raster_key")
            .select("event_id", "side", "raster_key", *RASTER, "nodata", row0.alias("row0"), col0.alias("col0"),
                    F.least(row0 + F.col("p"), "height").alias("row1"), F.least(col0 + F.col("p"), "width").alias("col1"),
                    (margin < F.col("p") / 4).alias("near_edge")))


def crop_levels(tiles: DataFrame, crops: DataFrame) -> DataFrame:
    """How often each pixel value occurs in each crop."""
    row = F.col("row_px") + F.floor(F.col("_i") / F.col("tile_width"))
    col = F.col("col_px") + F.col("_i") % F.col("tile_width")
    return (tiles_under(tiles, crops)
            .select(*crops.columns, "row_px", "col_px", "tile_width", F.posexplode("pixels").alias("_i", "value"))
            .where((row >= F.col("row0")) & (row < F.col("row1")) & (col >= F.col("col0")) & (col < F.col("col1")))
            .groupBy(*crops.columns, "value").agg(F.count("*").alias("n")))


def before_after_quality(tiles: DataFrame, grids: DataFrame, events: DataFrame, scenes: DataFrame) -> DataFrame:
    """No-data, brightness and edge warnings of each event's crop, before and after the change.

    A crop is stretched between its own 2nd and 98th percentile; missing pixels
    count as 0 there.  Each distinct crop is examined once.
    """
    windows = side_windows(events, scenes, grids)
    keys = [*RASTER, "row0", "row1", "col0", "col1"]
    shown = F.when(F.col("value").isNull() | F.isnan("value"), 0.0).otherwise(F.col("value"))
    levels = crop_levels(tiles, windows.select(*keys, "nodata").distinct()).withColumn("v", shown)
    limits = levels.groupBy(*keys).agg(F.percentile("v", F.array(F.lit(0.02), F.lit(0.98)), F.col("n")).alias("_p"))
    low = F.col("_p")[0]
    high = F.when(F.col("_p")[1] > low, F.col("_p")[1]).otherwise(low + 1)
    level = F.floor(F.greatest(F.lit(0.0), F.least(F.lit(255.0), 255 * (F.col("v") - low) / (high - low))))

    def share(test: Column) -> Column:
        return F.sum(F.when(test, F.col("n")).otherwise(0)) / F.sum("n")

    found = levels.join(limits, keys).groupBy(*keys).agg(
        F.greatest(share(F.col("value") == F.col("nodata")), share(F.col("value") <= 0.000001), share(level <= 3))
        .alias("nodata_fraction"), share(level >= 230).alias("bright_fraction"))
    dark, bright = F.col("nodata_fraction"), F.col("bright_fraction")
    return windows.join(found, keys, "left").select(
        "event_id", "side", "raster_key", "near_edge", "nodata_fraction", "bright_fraction",
        F.when(dark >= 0.25, "high").when(dark > 0, "some").when(dark.isNotNull(), "none").alias("nodata_level"),
        F.when(bright >= 0.35, "high").when(bright >= 0.15, "moderate").when(bright.isNotNull(), "low").alias("bright_level"))
