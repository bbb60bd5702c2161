"""Geographic Column expressions: great-circle distance, points, rings and
the grid cells used to turn a distance join into an equi-join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by every distance in the library.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km on a sphere (haversine, ``asin`` form).

    The haversine term is clamped to 1 against rounding, without turning a
    null into 1 (``least`` would skip the null).
    """
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def point(lon, lat) -> Column:
    """A point as ``struct<lon, lat>``, longitude first."""
    return F.struct(_col(lon).alias("lon"), _col(lat).alias("lat"))


def box_ring(min_lon, min_lat, max_lon, max_lat) -> Column:
    """Closed five-point ring of a box as ``array<array<double>>`` of [lon, lat]."""
    a, b, c, d = (_col(x).cast("double") for x in (min_lon, min_lat, max_lon, max_lat))
    return F.array(F.array(a, b), F.array(c, b), F.array(c, d), F.array(a, d), F.array(a, b))


def radius_ring(lat, lon, radius_km, vertices: int = 64,
                km_per_degree: float = 111.0) -> Column:
    """Closed ring of ``vertices + 1`` [lon, lat] points approximating a circle.

    Flat-earth offsets of ``km_per_degree`` per degree; the longitude offset is
    divided by cos(lat), or 0 where that is below 1e-6.  No wrapping at 180.
    """
    lat_c, lon_c, r = _col(lat), _col(lon), _col(radius_km)
    coslat = F.cos(F.radians(lat_c))

    def vertex(i: Column) -> Column:
        ang = F.radians(i * F.lit(360.0 / vertices))
        dlat = r / F.lit(km_per_degree) * F.cos(ang)
        dlon = F.when(F.abs(coslat) < 1e-6, F.lit(0.0)).otherwise(
            r / (F.lit(km_per_degree) * coslat) * F.sin(ang))
        return F.array(lon_c + dlon, lat_c + dlat)

    return F.transform(F.sequence(F.lit(0), F.lit(vertices)), vertex)


# ---------------------------------------------------------------------------
# Grid cells for distance joins
# ---------------------------------------------------------------------------

def cell_degrees(radius_km: float) -> float:
    """Cell side in degrees: about the radius as an arc, so a circle spans few
    cells, and a whole fraction of 360 so that columns wrap at 180 exactly."""
    arc = max(math.degrees(radius_km / EARTH_RADIUS_KM), 1e-6)
    return 360.0 / math.ceil(360.0 / arc)


def _normalised(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Fold a latitude beyond a pole back over it (lon + 180): haversine treats
    (91, x) exactly as (89, x + 180), so the cell must too."""
    lat_m = F.pmod(lat + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)
    over = lat_m > 90.0
    under = lat_m < -90.0
    lat_n = F.when(over, F.lit(180.0) - lat_m).when(under, F.lit(-180.0) - lat_m).otherwise(lat_m)
    lon_n = F.when(over | under, lon + F.lit(180.0)).otherwise(lon)
    return lat_n, lon_n


def point_cell(lat, lon, radius_km: float) -> Column:
    """The one grid cell of a point, as ``struct<cy, cx>``."""
    cell = cell_degrees(radius_km)
    ncols = int(round(360.0 / cell))
    lat_n, lon_n = _normalised(_col(lat), _col(lon))
    cy = F.floor((lat_n + F.lit(90.0)) / F.lit(cell))
    cx = F.pmod(F.floor((lon_n + F.lit(180.0)) / F.lit(cell)), F.lit(ncols))
    return F.struct(cy.cast("long").alias("cy"), cx.cast("long").alias("cx"))


def circle_cells(lat, lon, radius_km: float) -> Column:
    """Every grid cell a circle of ``radius_km`` around (lat, lon) can touch.

    Half-height r/R; half-width asin(sin(r/R) / cos(lat)), wrapping at 180; all
    columns when a pole lies inside the circle.  Slightly widened, so rounding
    never loses a cell; the exact distance test follows the join.
    """
    cell = cell_degrees(radius_km)
    ncols = int(round(360.0 / cell))
    ang = radius_km / EARTH_RADIUS_KM
    dlat = math.degrees(ang) * (1 + 1e-9) + 1e-9
    lat_n, lon_n = _normalised(_col(lat), _col(lon))
    coslat = F.cos(F.radians(lat_n))
    ratio = F.lit(math.sin(min(ang, math.pi / 2))) / coslat
    all_cols = ((lat_n + F.lit(dlat) >= 90.0) | (lat_n - F.lit(dlat) <= -90.0)
                | (coslat <= 0.0) | (ratio >= 1.0) | F.lit(ang >= math.pi / 2))
    dlon = F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * (1 + 1e-9) + F.lit(1e-9)
    c0 = F.floor((lon_n - dlon + F.lit(180.0)) / F.lit(cell))
    c1 = F.floor((lon_n + dlon + F.lit(180.0)) / F.lit(cell))
    wide = all_cols | (c1 - c0 + 1 >= F.lit(ncols))
    cols = F.when(wide, F.sequence(F.lit(0).cast("long"), F.lit(ncols - 1).cast("long"))).otherwise(
        F.transform(F.sequence(c0.cast("long"), c1.cast("long")),
                    lambda c: F.pmod(c, F.lit(ncols).cast("long"))))
    r0 = F.floor((lat_n - F.lit(dlat) + F.lit(90.0)) / F.lit(cell)).cast("long")
    r1 = F.floor((lat_n + F.lit(dlat) + F.lit(90.0)) / F.lit(cell)).cast("long")
    rows = F.sequence(r0, r1)
    return F.flatten(F.transform(rows, lambda cy: F.transform(
        F.array_distinct(cols), lambda cx: F.struct(cy.alias("cy"), cx.alias("cx")))))


def distance_join(centres: DataFrame, points: DataFrame, radius_km: float,
                  centre_lat: str = "lat", centre_lon: str = "lon",
                  point_lat: str = "latitude", point_lon: str = "longitude",
                  distance_col: str = "distance_km") -> DataFrame:
    """All (centre, point) pairs within ``radius_km`` (inclusive), each once.

    Points fall in one cell about a radius wide; each centre is exploded to the
    cells its circle can touch; an equi-join on the cell finds candidates and
    the exact haversine test keeps the true pairs.  Both sides shuffle on the
    cell, so neither is broadcast unless adaptive execution measures it small.
    Column names of the two sides must not clash.
    """
    c = centres.where(F.col(centre_lat).isNotNull() & F.col(centre_lon).isNotNull()) \
        .withColumn("_cell", F.explode(circle_cells(centre_lat, centre_lon, radius_km)))
    p = points.where(F.col(point_lat).isNotNull() & F.col(point_lon).isNotNull()) \
        .withColumn("_cell", point_cell(point_lat, point_lon, radius_km))
    joined = c.join(p, "_cell").drop("_cell")
    dist = haversine_km(centre_lat, centre_lon, point_lat, point_lon)
    return joined.withColumn(distance_col, dist).where(F.col(distance_col) <= F.lit(float(radius_km)))
