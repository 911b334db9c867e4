"""Planar and spherical geometry as Spark column expressions.

Coordinates are WGS 84 degrees, longitude first. Spherical quantities use a
sphere of radius 6371.01 km; polygon edges on the sphere are great circles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used for distances and areas, in kilometres.
EARTH_RADIUS_KM = 6371.01
# Web Mercator stops at this latitude; points beyond are clamped to it.
MAX_MERCATOR_LAT = 85.05112878


def point(lon: Column, lat: Column) -> Column:
    """A ``struct<lon, lat>`` point."""
    return F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))


def bbox_center(min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column):
    """Arithmetic midpoint of a box as (lon, lat) columns; NULL box gives NULLs."""
    return (min_lon + max_lon) / 2, (min_lat + max_lat) / 2


def _clamp(value: Column, low, high) -> Column:
    # least/greatest skip NULLs, so keep NULL explicitly.
    return F.when(value.isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(value, F.lit(low)), F.lit(high)))


def tile_x(lon: Column, zoom: int) -> Column:
    """Slippy-map column index of ``lon`` at ``zoom``, clamped to the grid."""
    n = 1 << zoom
    x = F.floor((lon + 180.0) / 360.0 * n)
    return _clamp(x, 0, n - 1).cast("long")


def tile_y(lat: Column, zoom: int) -> Column:
    """Slippy-map row index (0 at the north) of ``lat`` at ``zoom``."""
    n = 1 << zoom
    s = F.sin(F.radians(_clamp(lat, -MAX_MERCATOR_LAT, MAX_MERCATOR_LAT)))
    y = F.floor((0.5 - F.log((1 + s) / (1 - s)) / (4 * math.pi)) * n)
    return _clamp(y, 0, n - 1).cast("long")


def quadkey_from_xy(x: Column, y: Column, zoom: int) -> Column:
    """Base-4 quadkey of tile (x, y): one digit per zoom, ``xbit + 2*ybit``.

    The bits are interleaved into one integer (x in even, y in odd positions),
    printed in base 4 and left-padded to ``zoom`` digits.
    """
    code = F.lit(0).cast("long")
    for bit in range(zoom):
        code = code + (F.shiftleft(F.shiftright(x, bit).bitwiseAND(1), 2 * bit)
                       + F.shiftleft(F.shiftright(y, bit).bitwiseAND(1), 2 * bit + 1))
    return F.when(x.isNull() | y.isNull(), F.lit(None)).otherwise(
        F.lpad(F.conv(code.cast("string"), 10, 4), zoom, "0"))


def quadkey(lon: Column, lat: Column, zoom: int = 15) -> Column:
    """Bing quadkey of the tile holding (lon, lat) at ``zoom``.

    Prefer :func:`with_quadkey` inside large projections: it computes the
    tile indices once as columns instead of inlining them per digit.
    """
    return quadkey_from_xy(tile_x(lon, zoom), tile_y(lat, zoom), zoom)


def with_quadkey(df, lon: str, lat: str, zoom: int, name: str = "quadkey"):
    """Add the zoom-``zoom`` quadkey of (lon, lat) as column ``name``.

    Tile indices are materialised as columns first, so the digit interleave
    refers to them instead of repeating the Mercator projection per bit.
    """
    tx, ty = f"_{name}_x", f"_{name}_y"
    return (df.withColumn(tx, tile_x(F.col(lon), zoom))
            .withColumn(ty, tile_y(F.col(lat), zoom))
            .withColumn(name, quadkey_from_xy(F.col(tx), F.col(ty), zoom))
            .drop(tx, ty))


def parent_quadkey(qk: Column, zoom: int) -> Column:
    """The enclosing tile at a coarser ``zoom``: the quadkey's prefix."""
    return F.substring(qk, 1, zoom)


def quadkey_to_xy(qk: Column):
    """Tile (x, y) of a quadkey, as two long columns."""
    code = F.conv(qk, 4, 10).cast("long")
    x = F.lit(0).cast("long")
    y = F.lit(0).cast("long")
    # Digits beyond the key's length are zero bits, so 30 digits cover zoom <= 30.
    for bit in range(30):
        x = x + F.shiftleft(F.shiftright(code, 2 * bit).bitwiseAND(1), bit)
        y = y + F.shiftleft(F.shiftright(code, 2 * bit + 1).bitwiseAND(1), bit)
    return x, y


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km (haversine) on the 6371.01 km sphere.

    NULL if a coordinate is.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    h = F.when(h > 1, 1.0).otherwise(h)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(h))


def bbox_area_m2(min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column) -> Column:
    """Area in m² of a lon/lat box whose edges are great circles.

    With ``t = tan(dlon / 2)`` the area is ``2R²·|atan(t·sin lat2) − atan(t·sin lat1)|``.
    A box that is flat on either axis has area 0; a NULL box gives NULL.
    """
    r_m = EARTH_RADIUS_KM * 1000.0
    t = F.tan(F.radians(max_lon - min_lon) / 2)
    area = 2 * r_m * r_m * F.abs(
        F.atan(t * F.sin(F.radians(max_lat))) - F.atan(t * F.sin(F.radians(min_lat))))
    flat = (min_lat == max_lat) | (min_lon == max_lon)
    return F.when(flat, F.lit(0.0)).otherwise(area)


def envelope_ring(min_lon: Column, min_lat: Column, max_lon: Column, max_lat: Column) -> Column:
    """Closed five-point ring around a box, first corner repeated last.

    A flat box still yields five points, so every row gets a polygon.
    """
    corners = [(min_lon, min_lat), (min_lon, max_lat), (max_lon, max_lat),
               (max_lon, min_lat), (min_lon, min_lat)]
    return F.array(*[point(x, y) for x, y in corners])
