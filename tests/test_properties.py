"""Properties: tiles nest by prefix, and results do not depend on partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mapledger.functions import geo
from mapledger.plans import fact, rollup


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(-180, 180), st.floats(-89.9, 89.9)), min_size=1, max_size=30))
def test_quadkey_prefix_is_parent_tile(spark, pts):
    df = spark.createDataFrame(pts, "lon double, lat double")
    rows = df.select(geo.quadkey(F.col("lon"), F.col("lat"), 15).alias("q15"),
                     geo.quadkey(F.col("lon"), F.col("lat"), 8).alias("q8"),
                     geo.tile_x(F.col("lon"), 8).alias("x8"), geo.tile_y(F.col("lat"), 8).alias("y8")).collect()
    for r in rows:
        assert r.q15[:8] == r.q8 and len(r.q15) == 15
        x, y = 0, 0
        for d in r.q8:
            x, y = 2 * x + (int(d) & 1), 2 * y + (int(d) >> 1)
        assert (x, y) == (r.x8, r.y8)


def test_rollup_does_not_depend_on_partitioning(spark, small):
    cs, hist, members = fact.inputs(spark, small)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            df = rollup.build_rollup(cs, hist, members, "2024-10-20")
            df = df.withColumn("hashtags", F.array_sort("hashtags"))
            results.append(sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else
                                        (tuple(sorted(v.items())) if isinstance(v, dict) else
                                         (tuple(v) if isinstance(v, list) else v)) for v in r)
                                  for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
