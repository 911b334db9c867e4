"""Point sets per group: distinct points, their plain centroid and convex hull.

A group's geometry is the set of its distinct points, so a point uploaded
twice counts once. The centroid is the plain mean of that set and never needs
the points in one place. The hull is built in two bounded steps: points are
cut into chunks of at most ``chunk_size`` per group, each chunk is reduced to
its own hull, and the final hull is taken over the chunk hulls. A group with a
million points therefore never reaches one Python call as a whole.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, pandas_udf


def _cross(ox, oy, ax, ay, bx, by):
    return (ax - ox) * (by - oy) - (ay - oy) * (bx - ox)


def hull_vertices(xs: np.ndarray, ys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convex hull corners, counter-clockwise from the lowest (x, y).

    Andrew's monotone chain. Points on an edge are not corners. One distinct
    point gives one vertex; collinear points give the two extremes.
    """
    # Most groups have a handful of points, for which plain floats are much faster than arrays.
    pts = sorted(set(zip(np.asarray(xs, dtype=float).tolist(), np.asarray(ys, dtype=float).tolist())))
    if len(pts) <= 2:
        return np.array([x for x, _ in pts]), np.array([y for _, y in pts])

    def chain(points):
        out: list[tuple[float, float]] = []
        for px, py in points:
            while len(out) >= 2 and _cross(out[-2][0], out[-2][1], out[-1][0], out[-1][1], px, py) <= 0:
                out.pop()
            out.append((px, py))
        return out

    # Collinear input leaves only the two extremes in the ring.
    ring = chain(pts)[:-1] + chain(pts[::-1])[:-1]
    return np.array([x for x, _ in ring]), np.array([y for _, y in ring])


def hull_wkb_bytes(xs: np.ndarray, ys: np.ndarray) -> bytes | None:
    """Little-endian WKB of the hull: a point, a line or a closed polygon."""
    if len(xs) == 0:
        return None
    hx, hy = hull_vertices(np.asarray(xs, dtype=float), np.asarray(ys, dtype=float))
    n = len(hx)
    if n == 1:
        return struct.pack("<BIdd", 1, 1, hx[0], hy[0])
    if n == 2:
        return struct.pack("<BII", 1, 2, 2) + np.column_stack([hx, hy]).astype("<f8").tobytes()
    ring = np.column_stack([np.append(hx, hx[0]), np.append(hy, hy[0])]).astype("<f8")
    return struct.pack("<BIII", 1, 3, 1, n + 1) + ring.tobytes()


_VERTS = T.StructType([
    T.StructField("xs", T.ArrayType(T.DoubleType())),
    T.StructField("ys", T.ArrayType(T.DoubleType())),
])


@pandas_udf(_VERTS)
def partial_hull(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
    """Reduce each row's point list to its hull corners (Arrow batch UDF). NULL lists stay NULL."""
    out_x, out_y = [], []
    for x, y in zip(xs, ys):
        if x is None or len(x) <= 3:
            out_x.append(x)
            out_y.append(y)
            continue
        hx, hy = hull_vertices(np.asarray(x, dtype=float), np.asarray(y, dtype=float))
        out_x.append(hx)
        out_y.append(hy)
    return pd.DataFrame({"xs": out_x, "ys": out_y})


@arrow_udf(T.BinaryType())
def hull_wkb(xs: pa.Array, ys: pa.Array) -> pa.Array:
    """WKB of each row's convex hull (Arrow batch UDF)."""
    # Taken from the batch's two flat columns: a list for each row costs more than most hulls.
    ends = np.cumsum(pc.list_value_length(xs).to_numpy(zero_copy_only=False)).tolist()
    x, y = xs.flatten().to_pylist(), ys.flatten().to_pylist()
    return pa.array([struct.pack("<BIdd", 1, 1, x[start], y[start]) if end == start + 1
                     else hull_wkb_bytes(x[start:end], y[start:end])
                     for start, end in zip([0, *ends], ends)], pa.binary())


def distinct_points(df: DataFrame, keys: list[str], lon: str, lat: str) -> DataFrame:
    """Distinct (keys, lon, lat) rows; rows with a NULL coordinate are dropped."""
    return (df.select(*keys, F.col(lon).alias("lon"), F.col(lat).alias("lat"))
            .where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
            .dropDuplicates([*keys, "lon", "lat"]))


def exact_mean(col: str, over: WindowSpec | None = None):
    """Mean of a coordinate column that does not depend on summation order.

    Degrees fit ``DECIMAL(38,18)`` with room for 10^17 terms; a decimal sum is
    exact, so the same point set always yields the same bits, whatever the
    partitioning or the order rows arrive in.
    """
    mean = F.avg(F.col(col).cast("decimal(38,18)"))
    return (mean if over is None else mean.over(over)).cast("double")


def with_centroids(points: DataFrame, keys: list[str]) -> DataFrame:
    """Add the plain mean of its group's distinct points to each point."""
    # Ordered as the hulls need it, so that both share one sort.
    group = Window.partitionBy(*keys).orderBy("lon", "lat").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return points.withColumns({f"centroid_{c}": exact_mean(c, group) for c in ("lon", "lat")})


def centroids(points: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group: the plain mean of its distinct points, and their number."""
    return with_centroids(points, keys).groupBy(*keys).agg(
        F.first("centroid_lon").alias("centroid_lon"), F.first("centroid_lat").alias("centroid_lat"),
        F.count(F.lit(1)).alias("distinct_points"))


def convex_hulls(points: DataFrame, keys: list[str], chunk_size: int = 1024, carry: tuple[str, ...] = ()) -> DataFrame:
    """WKB hull of each group's distinct points, in two bounded passes.

    ``carry`` names columns to keep that are the same for all points of a group.
    """
    w = Window.partitionBy(*keys).orderBy("lon", "lat")
    kept = [F.first(c).alias(c) for c in carry]
    chunked = points.withColumn(
        "_chunk", F.floor((F.row_number().over(w) - 1) / F.lit(chunk_size)))
    # Only full chunks are reduced: a group has one other chunk at most, and most groups are just that.
    full = F.size("xs") >= chunk_size
    reduced = partial_hull(F.when(full, F.col("xs")), F.when(full, F.col("ys")))
    level1 = (chunked.groupBy(*keys, "_chunk")
              .agg(F.collect_list("lon").alias("xs"), F.collect_list("lat").alias("ys"), *kept)
              .select(*keys, *carry, F.when(full, reduced).otherwise(F.struct("xs", "ys")).alias("h")))
    return (level1.groupBy(*keys)
            .agg(F.collect_list("h").alias("_parts"), *kept)
            .select(*keys, *carry,
                    F.flatten(F.transform("_parts", lambda p: p["xs"])).alias("xs"),
                    F.flatten(F.transform("_parts", lambda p: p["ys"])).alias("ys"))
            .select(*keys, *carry, hull_wkb("xs", "ys").alias("convex_hull")))
