"""Clustering with bounds against plain k-means on whole numbers."""

import hashlib
import math

import duckdb
import numpy as np
import pytest

from mapledger.llm import clustering, queries


def plain(vectors, clusters=8, rounds=10, size=64):
    points = {i: [math.floor(1024 * x) for x in v] for i, v in vectors
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for p in points.values():
            members[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: nearest(p) for i, p in points.items()}, centroids


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_clusters_of_whole_tables(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    found, centroids = plain(duckdb.sql(f"select vec_id, embedding from '{folder}/embeddings.parquet'").fetchall())
    spread = [sum(d for d, k in found.values() if k == c) for c in range(8)]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = {(i, k, d, spread[k], sum(spread), digest[k]) for i, (d, k) in found.items()}
    rows = queries.vector_clusters(spark, folder).collect()
    assert len(rows) == len(found) and set(map(tuple, rows)) == want


def test_strange_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, None), (7, [1.0]),
               (8, []), (9, [5.0, -5.0]), (9, [5.0, -5.0]), (10, [1e300, 0.0]), (11, [0.25, -0.0001])]
    rows = spark.createDataFrame([(*v, "kept out") for v in vectors], "vec_id long, embedding array<double>, cluster string")
    for few in (3, 50):
        done, centroids = clustering.cluster_vectors(rows, clusters=few, size=2)
        assert sorted(r["vec_id"] for r in done.collect()) == [1, 2, 9, 9, 11] and len(centroids) == min(few, 5)
    assert clustering.cluster_vectors(rows.limit(0), size=2)[0].count() == 0


def test_no_point_gains_more_than_the_bound():
    rng = np.random.default_rng(1)
    for spread in (0.1, 1, 10):
        old = rng.normal(size=(6, 4)) * 5
        new = old + rng.normal(size=(6, 4)) * spread
        radius = rng.random(6) * 4
        loose = clustering.loosening(old, new, radius)
        assert (loose <= np.linalg.norm(new - old, axis=1) + 1e-9).all()
        for i in range(6):
            inside = rng.normal(size=(5000, 4))
            inside *= radius[i] * rng.random((5000, 1)) ** 0.2 / np.linalg.norm(inside, axis=1, keepdims=True)
            points = old[i] + inside
            for j in range(6):
                gain = np.linalg.norm(points - old[j], axis=1) - np.linalg.norm(points - new[j], axis=1)
                assert gain.max() <= loose[i, j] + 1e-9
