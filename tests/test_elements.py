"""Element analyses on small made-up histories, against plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from mapledger.operators.joins import lookup_join
from mapledger.plans import elements

SCHEMA = ("id long, type string, version long, changeset long, uid long, visible boolean, tags map<string,string>, "
          "lat double, lon double, nds array<long>")


def node(i, lat, lon, amenity="bench", version=1, visible=True):
    return i, "node", version, 1, 1, visible, {"amenity": amenity} if amenity else {}, lat, lon, []


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371010 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("lat, lon, spread", [
    (0, 0, 1), (51, 7, 1), (-33, 179.9999, 1), (12, -180, 1), (84.99, 180, 1), (89.9999, 0, 1), (-90, 40, 1), (89.99, -179.99, 6)])
def test_duplicates_equal_all_pairs(spark, lat, lon, spread):
    rng = random.Random(lat)
    degree = 111195
    places = {}
    for i in range(160):
        north = lat + rng.uniform(-60, 60) * spread / degree
        east = lon + rng.uniform(-60, 60) * spread / degree / max(1e-6, math.cos(math.radians(lat)))
        if abs(north) > 90:
            north, east = math.copysign(180, north) - north, east + 180
        places[i] = (north, (east + 180) % 360 - 180, rng.choice(("bench", "cafe", "Bench")))
    places |= {1000 + i: (float(lat), float(lon), "bench") for i in range(20)}
    got = {r["id"]: r for r in elements.duplicate_amenities(spark.createDataFrame([node(i, *p) for i, p in places.items()], SCHEMA)).collect()}
    for i, (*at, kind) in places.items():
        near = sorted((round(metres(at, to), 6), j) for j, (*to, other) in places.items() if j != i and other == kind and metres(at, to) <= 20)
        assert (i in got) == bool(near)
        if near:
            assert got[i]["duplicates"] == len(near) and got[i]["distance_m"] == pytest.approx(near[0][0], abs=1e-4)
            assert got[i]["nearest_id"] in {j for d, j in near if d <= near[0][0] + 1e-5}


def test_many_places_at_one_point_make_no_pairs(spark):
    many = spark.range(30_000).select(
        "id", F.lit("node").alias("type"), F.lit(1).alias("version"), F.lit(1).alias("changeset"), F.lit(True).alias("visible"),
        F.create_map(F.lit("amenity"), F.lit("bench")).alias("tags"), F.lit(10.0).alias("lat"), F.lit(20.0).alias("lon"))
    got = elements.duplicate_amenities(many).agg(F.min("duplicates"), F.max("duplicates"), F.sum("nearest_id"), F.max("distance_m")).first()
    assert tuple(got) == (29_999, 29_999, 1, 0.0)


def test_only_the_latest_version_is_a_place(spark):
    rows = [node(1, 1.0, 1.0), node(2, 1.0, 1.0), node(2, 1.0, 1.0), node(3, 1.0, 1.0), node(3, 1.0, 1.0, None, 2), node(4, 1.0, 1.0),
            node(4, None, None, None, 2, False), node(5, 1.0, 1.0, None), node(5, 1.0, 1.0, "bench", 2), node(6, None, 1.0)]
    got = {tuple(r) for r in elements.duplicate_amenities(spark.createDataFrame(rows, SCHEMA)).select("id", "duplicates", "nearest_id").collect()}
    assert got == {(1, 2, 2), (2, 2, 1), (5, 2, 1)}
    assert elements.duplicate_amenities(spark.createDataFrame([], SCHEMA)).count() == 0


def test_roads_keep_the_order_of_their_nodes(spark):
    at = {1: (0.0, 0.0), 2: (0.0, 1.0), 3: (1.0, 1.0), 4: None}
    roads = {10: [1, 2, 3], 11: [3, 1, 2, 2], 12: [1, 4, 2], 13: [2], 14: [], 15: [1, None, 3], 16: [1, 3, 1]}
    places = spark.createDataFrame([(n, *p) for n, p in at.items() if p], "node long, lat double, lon double")
    rows = spark.createDataFrame([(r, 1, nds) for r, nds in roads.items()], "road long, creator long, nds array<long>")
    for hot_rows in (1, 1_000_000):  # with and without nodes that many roads share
        got = elements.road_segments(rows, places, hot_rows).groupBy("road").agg(
            F.count_if(~F.col("last")).alias("n"), F.count_if("last").alias("ends"), F.count("km").alias("known"), F.sum("km").alias("km"))
        for r in got.collect():
            pairs = list(zip(roads[r["road"]], roads[r["road"]][1:]))
            known = [metres(at[a], at[b]) / 1000 for a, b in pairs if at.get(a) and at.get(b)]
            assert (r["n"], r["ends"], r["known"]) == (len(pairs), 1, len(known))
            assert (r["km"] or 0) == pytest.approx(sum(known))


def test_nodes_take_their_last_known_position(spark):
    rows = [node(1, 1.0, 1.0), node(1, 2.0, 2.0, None, 2), node(1, None, None, None, 3, False), node(2, None, None)]
    assert [tuple(r) for r in elements.node_positions(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, 2.0, 2.0)]


def test_lookup_join_equals_a_left_join(spark):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate([1] * 50 + [2] * 3 + [3, None, None])], "k long, i long")
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k long, v string")
    want = sorted(map(str, rows.join(lookup, "k", "left").select("k", "i", "v").collect()))
    for hot_rows in (0, 2, 10, 100):
        assert sorted(map(str, lookup_join(rows, lookup, "k", hot_rows).select("k", "i", "v").collect())) == want
