"""Exact k-means on whole numbers that measures few distances after the first round.

Each vector keeps its distances to all centroids from the last full scan, its
nearest one then being its home. Vectors with one home lie in a sphere around
it. When a centroid moves, the vectors of a sphere can come nearer to it by at
most a part of its drift, which follows from the angle under which the sphere
is seen from the middle of that drift (``loosening``). A vector whose home is
nearer than all these bounds allow for the others stays; the rest are ambiguous
and are measured against every centroid.

Bounds reach back to the last scan, not to the last round, so rounds write
nothing per vector. Once too many vectors are ambiguous, all are scanned again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapledger.llm import text as tx
from mapledger.llm.tables import staged, staged_briefly

#: Components from this on are left out, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and point, the components times ``scale`` rounded down.

    Left out are vectors that are null or not of this size, and those with a
    component that is null, not finite, or ``LARGEST`` or more as a point's.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size("embedding") == size) & F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    return vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("point"))


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """[i, j]: how much nearer centroid j's move can bring it to a point of sphere i.

    Sphere i has its centre at ``old[i]``. Seen from the middle of the move, let a
    point lie at an angle t to its direction. Twice its distance from there is at
    most the sum of its distances to both ends, from which follows that it gains
    no more than the move's length times cos t, and nothing if t is over 90 degrees.
    """
    move = new - old
    length = np.linalg.norm(move, axis=1)
    away = old[:, None, :] - (old + new)[None, :, :] / 2
    distance = np.linalg.norm(away, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((away * move[None]).sum(axis=2) / (distance * length), -1, 1))
        least = np.maximum(angle - np.arcsin(np.clip(radius[:, None] / distance, 0, 1)), 0)
        share = np.where(radius[:, None] < distance, np.maximum(np.cos(least), 0), 1)
    return np.where(length > 0, length * share, 0)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("point").flatten()).reshape(batch.num_rows, -1)


class Scan(NamedTuple):
    """All vectors with home and apart, their distances to ``centroids``; by home
    the vectors' number, sum and largest distance."""
    rows: DataFrame
    centroids: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radius: np.ndarray


def _collect(parts: DataFrame, n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Counts and sums by cluster; ``parts`` has (cluster, n, total), a few rows a task."""
    counts, sums = np.zeros(n, np.int64), np.zeros((n, size), np.int64)
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(size)]).collect():
        counts[row["cluster"]], sums[row["cluster"]] = row["n"], row[2:]
    return counts, sums


PARTS = "cluster int, n long, total array<long>"


def _parts(clusters: np.ndarray, points: np.ndarray, signs: np.ndarray | None = None) -> pa.RecordBatch:
    """Number and sum of the points by cluster, with the sign that each counts with."""
    signs = np.ones(len(points), np.int64) if signs is None else signs
    there = np.unique(clusters)
    return pa.RecordBatch.from_pydict({
        "cluster": pa.array(there, pa.int32()), "n": pa.array([signs[clusters == c].sum() for c in there], pa.int64()),
        "total": pa.array([(points * signs[:, None])[clusters == c].sum(axis=0) for c in there], pa.list_(pa.int64()))})


def scan(vectors: DataFrame, centroids: np.ndarray, held: ExitStack) -> Scan:
    """Measure every vector against every centroid."""
    def measure(batch: pa.RecordBatch) -> dict:
        apart = squared_distances(_points(batch), centroids)
        return {"vec_id": batch.column("vec_id"), "point": batch.column("point"),
                "home": apart.argmin(axis=1).astype(np.int32), "apart": pa.array(list(np.sqrt(apart)), pa.list_(pa.float64()))}

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _parts(np.array(batch.column("home")), _points(batch))

    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = held.enter_context(staged_briefly(
        tx.map_batches(vectors, measure, f"vec_id {kind}, point array<long>, home int, apart array<double>"), "vectors-scanned"))
    counts, sums = _collect(rows.select("home", "point").mapInArrow(add_up, PARTS), *centroids.shape)
    radius = np.zeros(len(centroids))
    for row in rows.groupBy("home").agg(F.max(F.col("apart")[F.col("home")]).alias("radius")).collect():
        radius[row["home"]] = row["radius"]
    return Scan(rows, centroids, counts, sums, radius)


def stays(last: Scan, centroids: np.ndarray) -> Column:
    """True for vectors whose home is sure to be nearest still."""
    old, new = last.centroids.astype(float), centroids.astype(float)
    # What rounding errors could hide is left to the exact measurement.
    loose = loosening(old, new, last.radius) + 1e-6 * (1 + last.radius.max())
    drift = np.linalg.norm(new - old, axis=1)
    np.fill_diagonal(loose, -np.inf)
    table = F.array(*[F.array(*[F.lit(float(x + d)) for x in row]) for row, d in zip(loose, drift, strict=True)])
    own = F.col("apart")[F.col("home")]
    return F.forall(F.zip_with("apart", table[F.col("home")], lambda a, x: a - x > own), lambda x: x)


def moves(last: Scan, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Changes of counts and sums since the last scan, and how many vectors were measured."""
    measured = len(centroids)  # counts them as one cluster more

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points, home = _points(batch), np.array(batch.column("home"))
                nearest = squared_distances(points, centroids).argmin(axis=1)
                left = nearest != home
                yield _parts(np.concatenate([nearest[left], home[left]]), np.concatenate([points[left], points[left]]),
                             np.repeat([1, -1], left.sum()))
                yield _parts(np.full(1, measured), np.zeros((1, points.shape[1]), np.int64), np.full(1, len(points)))

    parts = last.rows.where(~stays(last, centroids)).select("home", "point").mapInArrow(measure, PARTS)
    counts, sums = _collect(parts, measured + 1, centroids.shape[1])
    return counts[:-1], sums[:-1], int(counts[-1])


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024,
                    seed: int = 3, most_measured: float = 0.3) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) for each usable vector, and the final centroids.

    ``vectors`` has vec_id and embedding; ``whole_vectors`` says which are usable.
    Centroids start as the vectors with the smallest SHA-256 of ``seed:vec_id``.
    Each round takes every vector to its nearest centroid (the smaller number of
    several), then moves centroids to their vectors' means, rounded down; those
    without vectors stay. Distances are squared. All vectors are scanned again
    after a round that had to measure more than ``most_measured`` of them.
    With fewer vectors than clusters each starts one; no vectors give no rows.
    """
    points = staged(whole_vectors(vectors, size, scale), "vectors-whole")
    first = (points.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256), "point")
             .limit(clusters).select("point").collect())
    kind = points.schema["vec_id"].dataType.simpleString()
    if not first:
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    centroids = np.array([r["point"] for r in first], np.int64)

    with ExitStack() as held:
        last = scan(points, centroids, held)
        counts, sums = last.counts, last.sums
        for turn in range(rounds):
            there = counts > 0
            centroids = np.where(there[:, None], sums // np.maximum(counts, 1)[:, None], centroids)
            if turn == rounds - 1:
                break
            more, further, measured = moves(last, centroids)
            counts, sums = last.counts + more, last.sums + further
            if measured > most_measured * last.counts.sum():
                last = scan(points, centroids, held)

        def assign(batch: pa.RecordBatch) -> dict:
            own, cluster = _points(batch), np.array(batch.column("home"))
            open_ = ~np.array(batch.column("stays"))
            cluster[open_] = squared_distances(own[open_], centroids).argmin(axis=1)
            return {"vec_id": batch.column("vec_id"), "cluster": cluster, "distance": ((own - centroids[cluster]) ** 2).sum(axis=1)}

        rows = last.rows.select("vec_id", "point", "home", stays(last, centroids).alias("stays"))
        return staged(tx.map_batches(rows, assign, f"vec_id {kind}, cluster int, distance long"), "vectors-clustered"), centroids.tolist()
