"""Jobs without a SQL statement of their result: checked against brute-force
versions, exact round trips or held-out accuracy."""

import glob
import json
import os
import tempfile
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mapledger.plans import duckdb_sql, fact, jobs, layers
from mapledger.sources import sinks, snapshot
from mapledger.streaming import rollup as stream_rollup
from mapledger.streaming import sources as stream_sources
from mapledger.sources import tables

from compare import assert_same_rows


def _rollup_rows(df):
    return {(r.uid, r.quadkey, r._day): r for r in df.collect()}


def test_daily_rollup_snapshot_rerun_is_idempotent(spark, small):
    first = jobs.daily_rollup(spark, small).count()
    again = jobs.daily_rollup(spark, small).count()
    out, ds = fact.ensure_rollup(spark, small)
    assert first == again == snapshot.read_snapshot(spark, out, ds).count()
    assert jobs.snapshot_row_count(spark, small).first().row_count == first
    row = jobs.daily_rollup(spark, small).first()
    assert len(row.sample_changeset_ids) <= 5 and row.arbitrary_changeset == row.sample_changeset_ids[0]


def test_rollup_totals_are_conserved(spark, small):
    r = fact.report_rows(spark, small)
    mcs = jobs.member_changesets(spark, small)
    a = r.agg(F.sum("new_features"), F.sum("total_changesets")).first()
    b = mcs.agg(F.sum("new_features"), F.count("id")).first()
    assert tuple(a) == tuple(b)
    d = layers.daily_activity(r).agg(F.sum("all_feats")).first()[0]
    w = layers.weekly_tile_summary(r).where("zoom = 8").agg(F.sum("all_feats")).first()[0]
    assert d == w == r.agg(F.sum("all_feats")).first()[0]


def test_decoded_geometry_matches_centres(spark, small):
    dec = jobs.decode_rollup_geometry(spark, small)
    con = duckdb.connect()
    for t in ["changesets", "planet_history", "members", "countries"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    pts = con.execute(duckdb_sql.FACT_ROWS + " SELECT uid, quadkey, _day, lon, lat FROM r").fetchall()
    assert_same_rows([(r.uid, r.quadkey, r._day, r.lon, r.lat) for r in dec.collect()], pts)
    for r in dec.collect():
        assert (r.hull_kind, r.hull_vertices >= 3) in {("point", False), ("line", False), ("polygon", True)}
        assert r.hull_kind != "point" or r.hull_vertices == 1


def test_tile_pyramid_counts_every_feature(spark, small):
    pyr = jobs.tile_pyramid(spark, small)
    r = fact.report_rows(spark, small)
    n_points = layers.daily_points(r).count()
    z15 = pyr.where("layer = 'z15agg'").agg(F.sum("features")).first()[0]
    assert z15 == n_points
    z10 = pyr.where("layer = 'z10agg'").groupBy("z").agg(F.sum("features").alias("f")).collect()
    assert {row.f for row in z10} == {layers.daily_tile_summary(r).count()}
    merged = jobs.merge_tile_layers(spark, small)
    assert merged.agg(F.sum("features")).first()[0] == pyr.agg(F.sum("features")).first()[0]


def test_export_dashboard_files_read_back(spark, small):
    manifest = {r.file: r.records for r in jobs.export_dashboard(spark, small).collect()}
    assert len(manifest) == 7
    out = f"{fact.snapshot_root(spark, small).rsplit('/', 1)[0]}/dashboard".removeprefix("file:")
    with open(f"{out}/daily_activity.csv") as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("day,all_feats_rolling_avg") and len(lines) - 1 == manifest["daily_activity.csv"]
    with open(f"{out}/daily_chapter_activity.geojson") as fh:
        doc = json.load(fh)
    assert len(doc["features"]) == manifest["daily_chapter_activity.geojson"]
    n = spark.read.text(f"{out}/z15_daily_bboxes.geojsonseq").count()
    assert n == manifest["z15_daily_bboxes.geojsonseq"]
    again = {r.file: r.records for r in jobs.export_dashboard(spark, small).collect()}
    assert again == manifest
    assert spark.read.text(f"{out}/z15_daily_bboxes.geojsonseq").count() == n


def test_json_array_round_trip(spark):
    df = spark.createDataFrame([(2, "b", None), (1, "a", 1.5)], "k int, s string, v double")
    path = tempfile.mkdtemp(prefix="run-") + "/out.json"
    sinks.write_json_array(df, path, ["k"], prefix="var x = ")
    with open(path) as fh:
        text = fh.read()
    assert text.startswith("var x = ")
    assert json.loads(text[len("var x = "):]) == [{"k": 1, "s": "a", "v": 1.5}, {"k": 2, "s": "b", "v": None}]


def test_churn_model_scores_everyone(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = jobs.contributor_churn_model(spark, root)
    r = fact.report_rows(spark, root)
    assert scored.count() == r.select("uid").distinct().count()
    row = scored.first()
    assert 0.0 <= row.p_active <= 1.0


def groups_of(links):
    """The smallest member of each one's connected group."""
    first = {x: x for pair in links for x in pair}

    def root(x):
        while first[x] != x:
            x = first[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        first[high] = low
    return {x: root(x) for x in first}


def test_graph_jobs(spark, small):
    r = fact.report_rows(spark, small).select("uid", "quadkey", "_day").collect()
    met = {}
    links = [(met.setdefault((x.quadkey, x._day), x.uid), x.uid) for x in r]
    want = groups_of(links)
    sizes = Counter(want.values())
    got = {g.uid: (g.group_uid, g.group_size) for g in jobs.co_mapping_groups(spark, small).collect()}
    assert got == {uid: (group, sizes[group]) for uid, group in want.items()}

    def place(quadkey):
        return tuple(int("".join(str(int(d) >> axis & 1) for d in quadkey), 2) for axis in (0, 1))

    tiles = {place(x.quadkey): x.quadkey for x in r}
    want = groups_of([(q, tiles[near]) for (x, y), q in tiles.items() for dx in (-1, 0, 1) for dy in (-1, 0, 1)
                      for near in ((x + dx, y + dy),) if near in tiles])
    sizes = Counter(want.values())
    got = {t.quadkey: (t.region, t.region_tiles) for t in jobs.active_tile_regions(spark, small).collect()}
    assert got == {q: (region, sizes[region]) for q, region in want.items()}


def _split_table(src: str, dest: str, parts: int, reverse: bool = False) -> None:
    t = pq.read_table(src)
    os.makedirs(dest)
    size = (t.num_rows + parts - 1) // parts
    chunks = [t.slice(i * size, size) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    for i, c in enumerate(chunks):
        pq.write_table(c, f"{dest}/part-{i:03d}.parquet")
        os.utime(f"{dest}/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


def test_streaming_rollup_equals_batch_with_late_and_repeated_rows(spark, small, monkeypatch):
    # Narrow id buckets so that batches touch some buckets and not others.
    monkeypatch.setattr(stream_rollup, "BUCKET_WIDTH", 5000)
    monkeypatch.setattr(stream_sources, "BATCH_BYTES", 1)  # Each file is a batch.
    work = tempfile.mkdtemp(prefix="run-")
    # History arrives in reverse order, so many versions come before their changesets.
    _split_table(f"{small}/changesets.parquet", f"{work}/cs", 3)
    _split_table(f"{small}/planet_history.parquet", f"{work}/hist", 3, reverse=True)
    members = tables.read_members(spark, small)
    out, ck = f"{work}/out", f"{work}/ck"
    state = stream_rollup.run_incremental_rollup(spark, f"{work}/cs", f"{work}/hist", members, out, ck)
    assert len(glob.glob(f"{ck}/commits/[0-9]*")) == 3
    batch_mcs = jobs.member_changesets(spark, small)
    assert_same_rows([tuple(r) for r in state.member_changesets().select(*batch_mcs.columns).collect()],
                     [tuple(r) for r in batch_mcs.collect()])
    # A restart with nothing new changes nothing.
    state = stream_rollup.run_incremental_rollup(spark, f"{work}/cs", f"{work}/hist", members, out, ck)
    batch_facts = jobs.daily_rollup(spark, small)
    # The order inside a group's hashtag list is not defined: compare sorted.
    cols = [F.array_sort(c).alias(c) if c == "hashtags" else F.col(c) for c in batch_facts.columns]
    assert_same_rows([tuple(r) for r in state.facts().select(*cols).collect()],
                     [tuple(r) for r in batch_facts.select(*cols).collect()])
    assert_same_rows([tuple(r) for r in state.hashtag_counts().collect()],
                     [tuple(r) for r in jobs.hashtag_counts(spark, small).collect()])


def test_streams_start_over_when_read_files_or_the_roster_change(spark, small):
    work = tempfile.mkdtemp(prefix="run-")
    changesets, history, members = (pq.read_table(f"{small}/{t}.parquet") for t in ("changesets", "planet_history", "members"))
    os.makedirs(f"{work}/changesets.parquet")

    def put(table, name, time):
        pq.write_table(table, f"{work}/{name}")
        os.utime(f"{work}/{name}", (time, time))

    def check():
        want = jobs.member_changesets(spark, work)
        got = jobs.stream_member_changesets(spark, work).select(*want.columns)
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
        assert jobs.stream_changeset_intake(spark, work).count() == jobs.changeset_intake(spark, work).count()
        return [jobs._stream_dirs(spark, work, "changeset_intake"), want.count()]

    third = changesets.num_rows // 3
    put(changesets.slice(0, third), "changesets.parquet/a.parquet", 1_000_000)
    put(history, "planet_history.parquet", 1_000_000)
    put(members.slice(0, members.num_rows // 2), "members.parquet", 1_000_000)
    first, n_first = check()
    put(changesets.slice(third, third), "changesets.parquet/b.parquet", 1_000_001)
    added, n_added = check()
    assert added == first and n_added > n_first
    put(changesets.slice(2 * third), "changesets.parquet/a.parquet", 1_000_002)
    rewritten, _ = check()
    assert rewritten != first
    put(members, "members.parquet", 1_000_003)
    assert check()[0] == rewritten


def test_chapter_index_and_report_files(spark, small):
    idx = jobs.chapter_index(spark, small).collect()
    r = fact.report_rows(spark, small)
    assert len(idx) == r.select("chapter_id").distinct().count()
    out = jobs.outputs_dir(spark, small).removeprefix("file:")
    with open(f"{out}/chapters.js") as fh:
        text = fh.read()
    assert text.startswith("var chapters = ")
    assert len(json.loads(text[len("var chapters = "):])) == len(idx)
    top = jobs.top_edited_countries(spark, small)
    with open(f"{out}/top_edited_countries.json") as fh:
        doc = json.load(fh)
    assert sum(len(m["top_countries"]) for m in doc) == top.count()
    for m in doc:
        assert all(isinstance(p[0], str) and isinstance(p[1], int) for p in m["top_countries"])
    monthly = jobs.monthly_activity(spark, small)
    with open(f"{out}/monthly_activity.json") as fh:
        recs = json.load(fh)
    assert len(recs) == monthly.count() and all(rec["month"] % 86400000 == 0 for rec in recs)


def test_intake_quarantine_accounts_for_every_id(spark, data_dir):
    folder = f"{data_dir}/odd"
    accepted = jobs.changeset_intake(spark, folder)
    base = fact.snapshot_root(spark, folder).rsplit("/", 1)[0]
    quarantined = spark.read.parquet(f"{base}/quarantine/changesets")
    ids = tables.read_changesets(spark, folder).select("id").distinct().count()
    assert accepted.count() + quarantined.count() == ids
    assert accepted.select("id").intersect(quarantined.select("id")).count() == 0
    bad = quarantined.where("NOT (min_lat IS NULL AND min_lon IS NULL AND max_lat IS NULL AND max_lon IS NULL)"
                            " AND NOT (min_lat IS NOT NULL AND min_lon IS NOT NULL AND max_lat IS NOT NULL"
                            " AND max_lon IS NOT NULL AND min_lat <= max_lat AND min_lon <= max_lon"
                            " AND min_lat >= -90 AND max_lat <= 90 AND min_lon >= -180 AND max_lon <= 180)")
    assert bad.count() == quarantined.count()


def test_a_later_session_uses_the_snapshot_again(spark, small, monkeypatch):
    from mapledger.plans import fact

    first = fact.ensure_rollup(spark, small)
    monkeypatch.setattr(fact, "_BUILT", {})
    monkeypatch.setattr(fact, "write_rollup", lambda *a: pytest.fail("the snapshot was built again"))
    assert fact.ensure_rollup(spark, small) == first


def test_reports_use_the_snapshot_that_daily_rollup_built(spark, small, monkeypatch):
    built = []
    write = fact.write_rollup
    monkeypatch.setattr(fact, "write_rollup", lambda *a: built.append(a) or write(*a))
    jobs.daily_rollup(spark, small)
    assert jobs.dataset_profile(spark, small).count() == 1 and len(built) == 1
    monkeypatch.setattr(fact, "_BUILT", {})
    assert jobs.dataset_profile(spark, small).count() == 1 and len(built) == 1
