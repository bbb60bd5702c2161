"""Scene catalogue and archive operators: scene dates from product names,
scene search per area, band members of downloaded archives, next archive.

Scene search joins products to areas by footprint overlap.  Both sides are
expanded to the 1-degree cells their bounding boxes cover and equi-joined on
the cell, then the exact polygon/box intersection test (touching counts) is
applied to the candidate pairs, so no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BANDS = ("B04", "B08")
CELL_DEG = 1.0


def scene_keys(catalog: DataFrame) -> DataFrame:
    """Scene date of every distinct product name (null unless eight digits)."""
    names = catalog.select("product_name").distinct()
    d = F.substring(F.split_part(F.col("product_name"), F.lit("_"), F.lit(3)), 1, 8)
    return names.select("product_name", F.when(d.rlike(r"^[0-9]{8}$"), d).alias("scene_date"))


def outer_rings(wkt: Column) -> Column:
    """Texts of the outer rings of a WKT polygon or of all parts of a multi-polygon."""
    return F.regexp_extract_all(wkt, F.lit(r"\(\s*\(\s*([^()]+)\)"), F.lit(1))


def ring_points(ring: Column) -> Column:
    """Vertices of a ring's text as ``array<struct<x, y>>``."""
    pts = F.split(F.trim(ring), r"\s*,\s*")
    return F.transform(pts, lambda p: F.struct(
        F.split(F.trim(p), r"\s+")[0].try_cast("double").alias("x"),
        F.split(F.trim(p), r"\s+")[1].try_cast("double").alias("y")))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    v = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return F.signum(v)


def _on_segment(ax, ay, bx, by, px, py) -> Column:
    return ((px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))


def segments_meet(a, b, c, d) -> Column:
    """Closed segments ab and cd share at least one point."""
    (ax, ay), (bx, by), (cx, cy), (dx, dy) = a, b, c, d
    o1, o2 = _orient(ax, ay, bx, by, cx, cy), _orient(ax, ay, bx, by, dx, dy)
    o3, o4 = _orient(cx, cy, dx, dy, ax, ay), _orient(cx, cy, dx, dy, bx, by)
    general = (o1 != o2) & (o3 != o4)
    return (general
            | ((o1 == 0) & _on_segment(ax, ay, bx, by, cx, cy))
            | ((o2 == 0) & _on_segment(ax, ay, bx, by, dx, dy))
            | ((o3 == 0) & _on_segment(cx, cy, dx, dy, ax, ay))
            | ((o4 == 0) & _on_segment(cx, cy, dx, dy, bx, by)))


def polygon_meets_box(pts: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """A polygon (closed ring) and a box share a point: a vertex in the box, a
    box corner in the polygon, or an edge crossing a box edge."""
    inside = F.exists(pts, lambda p: (p["x"] >= x0) & (p["x"] <= x1) & (p["y"] >= y0) & (p["y"] <= y1))
    n = F.size(pts)
    edges = F.transform(F.sequence(F.lit(1), n - 1),
                        lambda i: F.struct(F.element_at(pts, i).alias("a"), F.element_at(pts, i + 1).alias("b")))
    box = [((x0, y0), (x1, y0)), ((x1, y0), (x1, y1)), ((x1, y1), (x0, y1)), ((x0, y1), (x0, y0))]
    crosses = F.exists(edges, lambda e: F.greatest(*[
        segments_meet((e["a"]["x"], e["a"]["y"]), (e["b"]["x"], e["b"]["y"]), p, q).cast("int")
        for p, q in box]) == 1)

    def corner_in(px, py) -> Column:
        def crossing(e) -> Column:
            straddles = (e["a"]["y"] > py) != (e["b"]["y"] > py)
            x_at = (e["b"]["x"] - e["a"]["x"]) * (py - e["a"]["y"]) / (e["b"]["y"] - e["a"]["y"]) + e["a"]["x"]
            # The division only runs for edges that straddle the ray.
            return F.when(straddles, F.when(px < x_at, 1).otherwise(0)).otherwise(0)

        flips = F.aggregate(edges, F.lit(0), lambda acc, e: acc + crossing(e))
        return flips % 2 == 1

    return inside | crosses | corner_in(x0, y0)


def _cells(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    cx = F.sequence(F.floor(x0 / CELL_DEG).cast("long"), F.floor(x1 / CELL_DEG).cast("long"))
    cy = F.sequence(F.floor(y0 / CELL_DEG).cast("long"), F.floor(y1 / CELL_DEG).cast("long"))
    return F.flatten(F.transform(cy, lambda j: F.transform(cx, lambda i: F.struct(i.alias("cx"), j.alias("cy")))))


def search_scenes(catalog: DataFrame, boxes: DataFrame, as_of, days_back: int = 30, k: int = 5) -> DataFrame:
    """Per area, the newest matching surface-reflectance scenes and the chosen one."""
    at = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    start = at - F.make_dt_interval(F.lit(days_back), F.lit(0), F.lit(0), F.lit(0))
    prods = (catalog.dropDuplicates(["product_id"])
             .where((F.col("collection") == "SENTINEL-2") & (F.col("product_type") == "S2MSI2A")
                    & (F.col("sensing_start") > start) & (F.col("sensing_start") < at))
             .select("*", F.posexplode(outer_rings(F.col("footprint"))).alias("_part", "_ring"))
             .withColumn("_pts", ring_points(F.col("_ring")))
             .where(F.size("_pts") >= 2)
             .withColumn("_x0", F.array_min(F.transform("_pts", lambda p: p["x"])))
             .withColumn("_x1", F.array_max(F.transform("_pts", lambda p: p["x"])))
             .withColumn("_y0", F.array_min(F.transform("_pts", lambda p: p["y"])))
             .withColumn("_y1", F.array_max(F.transform("_pts", lambda p: p["y"]))))
    prods = prods.withColumn("_cell", F.explode(_cells(F.col("_x0"), F.col("_y0"), F.col("_x1"), F.col("_y1"))))
    b = boxes.select("aoi_name", "min_lon", "min_lat", "max_lon", "max_lat").withColumn(
        "_cell", F.explode(_cells(F.col("min_lon"), F.col("min_lat"), F.col("max_lon"), F.col("max_lat"))))
    cand = (prods.join(b, "_cell")
            .select("aoi_name", "product_id", "product_name", "sensing_start", "_part", "_pts",
                    "min_lon", "min_lat", "max_lon", "max_lat")
            .dropDuplicates(["aoi_name", "product_id", "_part"]))
    hits = cand.where(polygon_meets_box(F.col("_pts"), F.col("min_lon"), F.col("min_lat"),
                                        F.col("max_lon"), F.col("max_lat"))).dropDuplicates(["aoi_name", "product_id"])
    w = Window.partitionBy("aoi_name").orderBy(F.col("sensing_start").desc(), "product_id")
    ranked = hits.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("aoi_name", "rank", "product_id", "product_name", "sensing_start",
                         (F.col("rank") == 1).alias("chosen"))


def extract_bands(archives: DataFrame, bands=BANDS) -> DataFrame:
    """Per archive and band: the first 10 m member, else the first 20 m one."""
    def pick(band: str, res: int) -> Column:
        return F.try_element_at(F.filter("members", lambda m: m.endswith(f"_{band}_{res}m.jp2")), F.lit(1))

    choices = F.array(*[F.struct(F.lit(b).alias("band"),
                                 F.coalesce(pick(b, 10), pick(b, 20)).alias("member"),
                                 F.when(pick(b, 10).isNotNull(), 10)
                                 .when(pick(b, 20).isNotNull(), 20).alias("resolution_m"))
                        for b in bands])
    ex = archives.select("path", F.explode(choices).alias("c"))
    return ex.where(F.col("c.member").isNotNull()).select("path", "c.band", "c.member",
                                                          F.col("c.resolution_m").cast("int").alias("resolution_m"))


def latest_archive(archives: DataFrame) -> DataFrame:
    """The archive with the newest modification time (ties: smallest path)."""
    return archives.orderBy(F.col("modified_at").desc(), F.col("path").asc()).limit(1) \
        .select("path", "modified_at", "size_bytes")
