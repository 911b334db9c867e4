import datetime as dt
import math

from pyspark.sql import functions as F

from mapledger.functions import dates, geo, tags, wkb


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_quadkey_known_values(spark):
    row = one(spark, geo.quadkey(F.lit(36.8219), F.lit(-1.2921), 15).alias("q"),
              geo.quadkey_from_xy(F.lit(3).cast("long"), F.lit(5).cast("long"), 3).alias("t"))
    assert row.q == "300110102230313"
    assert row.t == "213"


def test_quadkey_clamps_and_prefix(spark):
    row = one(spark, geo.quadkey(F.lit(180.0), F.lit(89.9), 4).alias("ne"),
              geo.quadkey(F.lit(-180.0), F.lit(-89.9), 4).alias("sw"),
              geo.quadkey(F.lit(None).cast("double"), F.lit(1.0), 4).alias("null"))
    assert row.ne == "1111" and row.sw == "2222" and row.null is None


def test_quadkey_round_trip(spark):
    x, y = geo.quadkey_to_xy(F.lit("300110102230313"))
    row = one(spark, x.alias("x"), y.alias("y"))
    assert geo  # tile of the known point at zoom 15
    back = one(spark, geo.quadkey_from_xy(F.lit(row.x).cast("long"), F.lit(row.y).cast("long"), 15).alias("q"))
    assert back.q == "300110102230313"


def test_distance_and_area(spark):
    row = one(spark, geo.great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d"),
              geo.bbox_area_m2(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(1.0)).alias("a"),
              geo.bbox_area_m2(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("flat"))
    assert round(row.d, 6) == 111.195101
    assert round(row.a) == 12364036567
    assert row.flat == 0.0


def test_wkb_point_bytes_and_round_trip(spark):
    row = one(spark, wkb.wkb_point(F.lit(1.0), F.lit(2.0)).alias("w"))
    assert bytes(row.w).hex() == "0101000000000000000000f03f0000000000000040"
    vals = [(-179.99999, 89.5), (36.8219, -1.2921), (0.1, -0.3), (1e-310, 3.0)]
    df = spark.createDataFrame(vals, "lon double, lat double")
    out = (df.withColumn("w", wkb.wkb_point(F.col("lon"), F.col("lat"))).cache()
           .select("lon", "lat", wkb.wkb_point_lon(F.col("w")).alias("x"),
                   wkb.wkb_point_lat(F.col("w")).alias("y"), wkb.wkb_type(F.col("w")).alias("t")).collect())
    for r in out:
        assert (r.x, r.y, r.t) == (r.lon, r.lat, 1)


def test_epochs_and_calendar(spark):
    d = F.lit("2024-10-20").cast("date")
    row = one(spark, dates.epoch_seconds(d).alias("e"), dates.week_start(d).alias("w"),
              dates.epoch_seconds(dates.week_start(d)).alias("we"),
              dates.epoch_seconds(F.lit("2038-01-20").cast("date")).alias("late"),
              dates.epoch_millis(dates.mid_month(F.lit("2024-01-03").cast("date"))).alias("jan"),
              dates.mid_month(d).alias("mid"))
    assert row.e == 1729382400 and row.w == dt.date(2024, 10, 14) and row.we == 1728864000
    assert row.late == 2147558400
    assert row.jan == 1705276800000
    assert row.mid == dt.date(2024, 10, 15)


def test_hashtags_and_editor(spark):
    row = one(spark, tags.split_hashtags(F.lit("#a;;#B; c;")).alias("h"),
              tags.editor_name(F.lit("iD 2.27")).alias("e1"),
              tags.editor_name(F.lit("JOSM/1.5")).alias("e2"),
              tags.editor_name(F.lit(" lead")).alias("e3"),
              tags.split_hashtags(F.lit(None).cast("string")).alias("none"))
    assert row.h == ["#a", "", "#B", " c", ""]
    assert (row.e1, row.e2, row.e3, row.none) == ("iD", "JOSM/1.5", "", None)


def test_envelope_ring_closed_even_when_flat(spark):
    row = one(spark, geo.envelope_ring(F.lit(1.0), F.lit(2.0), F.lit(1.0), F.lit(5.0)).alias("g"))
    assert len(row.g) == 5 and row.g[0] == row.g[-1]
    assert math.isclose(row.g[1].lat, 5.0)


def test_array_histogram(spark):
    row = one(spark, tags.array_histogram(F.array(F.lit("a"), F.lit("b"), F.lit("a"),
                                                  F.lit(None).cast("string"), F.lit(""))).alias("h"),
              tags.array_histogram(F.lit(None).cast("array<string>")).alias("empty"))
    assert row.h == {"a": 2, "b": 1, "": 1}
    assert row.empty == {}


def test_wkt_point_round_trip(spark):
    df = spark.createDataFrame([(36.8219, -1.2921), (-0.5, 1e-7)], "lon double, lat double")
    out = df.select("lon", "lat", wkb.wkt_point(F.col("lon"), F.col("lat")).alias("t")).collect()
    for r in out:
        back = one(spark, *[c.alias(n) for c, n in zip(wkb.wkb_from_wkt_point(F.lit(r.t)), ("x", "y"))])
        assert r.t.startswith("POINT (") and (back.x, back.y) == (r.lon, r.lat)
