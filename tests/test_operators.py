import random

import numpy as np
from pyspark.sql import functions as F

from mapledger.functions import wkb
from mapledger.operators import graph, pointset, roster, stats
from mapledger.operators.pointset import hull_vertices, hull_wkb_bytes
from mapledger.operators.windows import rolling_mean, running_total, trailing_avg


def test_windows_count_rows_not_days(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-05", "2024-01-09",
            "2024-02-01", "2024-02-02", "2024-03-01", "2024-03-05"]
    df = spark.createDataFrame([(d, float(i)) for i, d in enumerate(days)], "d string, v double") \
        .withColumn("d", F.col("d").cast("date"))
    out = df.select("d", trailing_avg("v", "d").alias("trailing"), rolling_mean("v", "d", 7).alias("rolling"),
                    running_total("v", "d").alias("c")).orderBy("d").collect()
    assert out[0].trailing == 0.0 and out[-1].trailing == 3.5
    assert [r.rolling for r in out] == [None] * 6 + [3.0, 4.0]
    assert out[-1].c == 28.0


def test_hull_cases():
    hx, hy = hull_vertices(np.array([0.0, 0.0, 3.0]), np.array([0.0, 0.0, 0.0]))
    assert sorted(zip(hx, hy)) == [(0.0, 0.0), (3.0, 0.0)]
    hx, hy = hull_vertices(np.array([0, 2, 2, 0, 1, 1.0]), np.array([0, 0, 2, 2, 1, 0.0]))
    assert sorted(zip(hx, hy)) == [(0, 0), (0, 2), (2, 0), (2, 2)]
    assert hull_wkb_bytes(np.array([5.0]), np.array([6.0]))[1:5] == (1).to_bytes(4, "little")
    line = hull_wkb_bytes(np.array([0.0, 1.0, 2.0]), np.array([0.0, 1.0, 2.0]))
    assert line[1:5] == (2).to_bytes(4, "little") and line[5:9] == (2).to_bytes(4, "little")


def test_hull_contains_every_point():
    rng = random.Random(3)
    for _ in range(50):
        n = rng.randint(3, 40)
        xs = np.array([rng.uniform(-5, 5) for _ in range(n)])
        ys = np.array([rng.uniform(-5, 5) for _ in range(n)])
        hx, hy = hull_vertices(xs, ys)
        m = len(hx)
        for px, py in zip(xs, ys):
            for i in range(m):
                ax, ay, bx, by = hx[i], hy[i], hx[(i + 1) % m], hy[(i + 1) % m]
                assert (bx - ax) * (py - ay) - (by - ay) * (px - ax) >= -1e-9


def test_centroid_and_hull_of_distinct_points(spark):
    rows = [(1, 0.0, 0.0), (1, 0.0, 0.0), (1, 3.0, 0.0), (2, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "k int, lon double, lat double")
    pts = pointset.distinct_points(df, ["k"], "lon", "lat")
    c = {r.k: (r.centroid_lon, r.centroid_lat) for r in pointset.centroids(pts, ["k"]).collect()}
    assert c[1] == (1.5, 0.0) and c[2] == (1.0, 1.0)
    h = (pointset.convex_hulls(pts, ["k"], chunk_size=1)
         .select("k", wkb.wkb_type(F.col("convex_hull")).alias("t")).collect())
    assert {r.k: r.t for r in h} == {1: 2, 2: 1}


def test_chunked_hull_equals_direct(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 3), rng.uniform(0, 1), rng.uniform(0, 1)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, lon double, lat double")
    pts = pointset.distinct_points(df, ["k"], "lon", "lat")
    a = {r.k: bytes(r.convex_hull) for r in pointset.convex_hulls(pts, ["k"], 7).collect()}
    b = {r.k: bytes(r.convex_hull) for r in pointset.convex_hulls(pts, ["k"], 100000).collect()}
    assert a == b


def test_only_full_chunks_are_reduced(spark):
    lists = spark.createDataFrame([(None, None), ([0.0, 1.0, 2.0, 1.0], [0.0, 0.0, 0.0, 1.0])], "xs array<double>, ys array<double>")
    got = [r.h.xs for r in lists.select(pointset.partial_hull("xs", "ys").alias("h")).collect()]
    assert got[0] is None and sorted(got[1]) == [0.0, 1.0, 2.0]


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = map(float, (x0, y0, x1, y1))
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1},
            {"lon": x0, "lat": y1}, {"lon": x0, "lat": y0}]


def test_roster_repeats_and_conflicts(spark):
    rows = [(1, 10, "A"), (1, 10, "A"), (2, 11, "B"), (2, 12, "B"), (3, 13, "C")]
    m = spark.createDataFrame(rows, "uid long, chapter_id long, chapter string")
    dup = {r.uid: (r.total_rows, r.distinct_rows, r.invalid, r.chapter_ids)
           for r in roster.roster_duplicates(m).collect()}
    assert dup == {1: (2, 1, False, [10]), 2: (2, 2, True, [11, 12])}
    assert sorted(r.uid for r in roster.valid_roster(m).collect()) == [1, 3]
    assert sorted((r.uid, r.chapter_id) for r in roster.conflicting_rows(m).collect()) == [(2, 11), (2, 12)]


def test_exact_median_matches_numpy(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 4), rng.choice([None, rng.uniform(0, 100)])) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r.median for r in stats.exact_median(df, ["g"], "v").collect()}
    for g in range(5):
        vals = [v for k, v in rows if k == g and v is not None]
        assert abs(got[g] - float(np.median(vals))) < 1e-9


def test_exact_median_with_one_hot_group(spark):
    rng = random.Random(2)
    rows = [(0, rng.uniform(0, 1)) for _ in range(3000)] + [(g, rng.uniform(0, 1)) for g in range(1, 40)
                                                             for _ in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    got = {r.g: r.median for r in stats.exact_median(df, ["g"], "v").collect()}
    for g in {k for k, _ in rows}:
        assert abs(got[g] - float(np.median([v for k, v in rows if k == g]))) < 1e-12


def _union_find(n, edges):
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for v in range(n):
        comps.setdefault(find(v), []).append(v)
    return {v: min(c) for c in comps.values() for v in c}


def test_connected_components_match_union_find(spark):
    rng = random.Random(4)
    n = 120
    edges = [(rng.randrange(n), rng.randrange(n)) for _ in range(90)]
    edges += [(i, i + 1) for i in range(60, 80)]  # a long chain
    vdf = spark.createDataFrame([(v,) for v in range(n)], "vertex long")
    edf = spark.createDataFrame(edges, "src long, dst long")
    for hot_rows in (2, 1_000_000):  # with and without vertices that count as hot
        got = {r.vertex: r.component for r in graph.connected_components(vdf, edf, hot_rows=hot_rows).collect()}
        assert got == _union_find(n, edges)
