"""Publishing files, stored snapshots, SQL names and boundaries from GeoJSON."""

import csv
import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mapledger.plans import fact, jobs, layers, reports
from mapledger.sources import sinks, snapshot, tables

DS = "2024-06-09"


def lines(folder):
    return [line for name in os.listdir(folder) if name.startswith("part-") for line in open(f"{folder}/{name}")]


@pytest.fixture(scope="module")
def site(spark, small, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("site"))
    return out, {r["file"]: r["records"] for r in jobs.publish_site(spark, small, DS, out).collect()}


def test_published_files_hold_the_snapshot_of_their_day(spark, small, site):
    out, records = site
    stored = snapshot.read_snapshot(spark, fact.ensure_snapshot(spark, small, DS, "site-snapshots"), DS)
    r = fact.with_totals(fact.located(stored))
    assert r.agg(F.max("_day")).first()[0].isoformat() <= DS
    with open(f"{out}/daily_activity.csv") as file:
        days = list(csv.DictReader(file))
    want = layers.daily_activity(r).orderBy("day").collect()
    assert [(d["day"], int(d["all_feats"])) for d in days] == [(w["day"].isoformat(), w["all_feats"]) for w in want]
    months = [json.loads(open(f"{out}/monthly_activity_{name}.json").read()) for name in ("all_time", "last_1200_days", "last_year")]
    recent = reports.recent_monthly_activity(r, DS).groupBy("window_days").count().collect()
    assert [len(m) for m in months] == [reports.monthly_activity(r, DS).count(), *[dict(recent)[d] for d in (1200, 365)]]
    script = open(f"{out}/chapters_and_uids.jsonp").read()
    chapters = json.loads(script.removeprefix("var chapters = "))
    assert {c["chapter_id"] for c in chapters} == {x[0] for x in r.select("chapter_id").distinct().collect()}
    assert all(list(c) == ["chapter", "chapter_id", "city", "country", "university", "Chapter Name"] for c in chapters)
    tiles = [json.loads(line) for line in lines(f"{out}/tiles")]
    assert len({(t["z"], t["x"], t["y"]) for t in tiles}) == len(tiles)
    features = json.loads(open(f"{out}/daily_chapter_activity.geojson").read())["features"]
    top = json.loads(open(f"{out}/top_edited_countries.json").read())
    assert records == dict(zip(
        ("daily_activity.csv", "daily_chapter_activity.geojson", "monthly_activity_all_time.json", "monthly_activity_last_1200_days.json",
         "monthly_activity_last_year.json", "top_edited_countries.json", "chapters_and_uids.jsonp", "tiles"),
        (len(days), len(features), *map(len, months), len(top), len(chapters), len(tiles))))


def test_publishing_again_uses_what_is_stored(spark, small, site, monkeypatch):
    monkeypatch.setattr(fact, "build_snapshot", lambda *a: pytest.fail("the snapshot was built again"))
    assert {r["file"]: r["records"] for r in jobs.publish_site(spark, small, DS, site[0]).collect()} == site[1]


def test_a_stopped_write_leaves_the_old_files(spark, tmp_path):
    good = spark.range(5).select(F.col("id").cast("string").alias("value"))
    bad = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") < 900, F.col("id").cast("string")).otherwise(F.raise_error(F.lit("stopped"))).alias("value"))
    for path in (f"{tmp_path}/new", f"{tmp_path}/old"):
        if path.endswith("old"):
            sinks.write_folder(good, path)
        with pytest.raises(PySparkException):
            sinks.write_folder(bad, path)
    assert not os.path.exists(f"{tmp_path}/new") and len(lines(f"{tmp_path}/old")) == 5
    sinks.write_folder(good.limit(2), f"{tmp_path}/old")
    assert len(lines(f"{tmp_path}/old")) == 2


def test_new_snapshots_join_the_statistics(spark, small, tmp_path):
    before = spark.conf.get("spark.mapledger.output")
    spark.conf.set("spark.mapledger.output", str(tmp_path))  # other tests count the series' snapshots
    first = sorted(map(tuple, jobs.sql_relations(spark, small).collect()))
    assert sorted(map(tuple, jobs.sql_relations(spark, small).collect())) == first
    assert spark.sql("SELECT count(DISTINCT ds) FROM daily_stats").first()[0] == 3
    out = fact.ensure_snapshot(spark, small, "2024-09-01")
    stored = snapshot.read_snapshot(spark, out, "2024-09-01").count()
    assert spark.sql("SELECT count(*) FROM daily_stats WHERE ds = '2024-09-01'").first()[0] == stored > 0
    spark.conf.set("spark.mapledger.output", before)


def test_boundaries_from_geojson(spark, tmp_path):
    # Two made-up countries; members come in any order, with others between them.
    square, hole, isle = ([[x, y], [x + d, y], [x + d, y + d], [x, y]] for x, y, d in ((0.1, 0, 9), (1, 1e-7, 2), (20, -3.25, 1)))
    lake = {"geometry": {"coordinates": [square, hole], "type": "Polygon"}, "type": "Feature",
            "properties": {"pop": 5, "NAME": " Côte\tñ", "SUBREGION": "S", "CONTINENT": "C", "ADM0_A3": "AAA"}}
    isles = {"type": "Feature", "properties": {"ADM0_A3": "BBB", "NAME": None}, "bbox": [0, 0, 1, 1],
             "geometry": {"type": "MultiPolygon", "coordinates": [[square, hole], [isle]]}}
    path = tmp_path / "countries.geojson"
    path.write_text(json.dumps({"name": "x", "features": [isles, lake], "type": "FeatureCollection"}, indent=1, ensure_ascii=False))
    got = {r["edit_A3"]: r for r in tables.read_geojson_boundaries(spark, str(path)).collect()}

    def plain(geometry):
        return [[[[p["lon"], p["lat"]] for p in ring] for ring in part] for part in geometry]

    assert plain(got["AAA"]["geometry"]) == [[square, hole]] and plain(got["BBB"]["geometry"]) == [[square, hole], [isle]]
    assert (got["AAA"]["edit_country"], got["AAA"]["edit_subregion"], got["BBB"]["edit_country"]) == (" Côte\tñ", "S", None)


def test_country_reports_test_no_polygons(spark, small):
    jobs.geo_rows(spark, small)
    plan = jobs.edits_per_country(spark, small)._jdf.queryExecution().toString() + jobs.geo_rows(spark, small)._jdf.queryExecution().toString()
    assert "Join" not in plan


def test_features_are_points_lines_or_nothing(spark):
    # Made-up shapes.
    rows = [(1, []), (2, [(1.5, 2.0)]), (3, [(1.5, 2.0), (3.0, -4.25)])]
    shapes = spark.createDataFrame(rows, "id long, points array<struct<lon:double,lat:double>>")
    got = [json.loads(r[0]) for r in shapes.orderBy("id").select(sinks.line_feature(shapes)).collect()]
    assert [f["properties"] for f in got] == [{"id": i} for i, _ in rows]
    assert [f["geometry"] and (f["geometry"]["type"], f["geometry"]["coordinates"]) for f in got] == [
        None, ("Point", [1.5, 2.0]), ("LineString", [[1.5, 2.0], [3.0, -4.25]])]
