"""Streams take a backlog of files together."""

import glob
import os
import tempfile
import threading

import pyarrow.parquet as pq
import pytest

from mapledger.plans import jobs
from mapledger.streaming import rollup as stream_rollup


@pytest.fixture(scope="module")
def backlog(small):
    """The input tables, with the changesets and the history in four files each."""
    work = tempfile.mkdtemp(prefix="run-")
    for name, parts in (("changesets", 4), ("planet_history", 4), ("members", 1)):
        table = pq.read_table(f"{small}/{name}.parquet")
        os.makedirs(f"{work}/{name}.parquet")
        size = -(-table.num_rows // parts)
        for i in range(parts):
            pq.write_table(table.slice(i * size, size), f"{work}/{name}.parquet/part-{i}.parquet")
    return work


@pytest.mark.parametrize("name, state", [
    ("stream_changeset_intake", "changeset_intake"),
    ("stream_daily_activity", "rollup"),
    ("stream_daily_rollup", "rollup"),
    ("stream_hashtag_counts", "rollup"),
    ("stream_member_changesets", "rollup"),
])
def test_a_backlog_of_files_is_one_batch(spark, backlog, name, state):
    assert getattr(jobs, name)(spark, backlog).count()
    streams = os.path.dirname(jobs._stream_dirs(spark, backlog, state)[0]).rsplit(f"/{state}", 1)[0]
    assert len(glob.glob(f"{streams}/{state}/**/commits/[0-9]*", recursive=True)) == 1


@pytest.mark.parametrize("name", [
    "stream_daily_activity",
    "stream_daily_rollup",
    "stream_hashtag_counts",
    "stream_member_changesets",
])
def test_streams_keep_only_what_their_tables_are_made_from(spark, backlog, name):
    assert getattr(jobs, name)(spark, backlog).count()
    out = f"{jobs._incremental(spark, backlog).out}/landing".removeprefix("file:")
    for table, unused in (("history", {"tags", "nds", "relation_members"}), ("changesets", {"user_name", "comments_count"})):
        files = glob.glob(f"{out}/{table}/*/*/*.parquet")
        assert files and not unused & set(pq.read_schema(files[0]).names)


def test_a_stream_writes_tables_side_by_side(spark, backlog, monkeypatch):
    write, pairs = stream_rollup._write, {name: threading.Barrier(2, timeout=60) for name in ("landing", "counts")}

    def meet(rows, path, *folders):
        if "/landing/" in path:
            pairs["landing"].wait()
        elif path.endswith(("/hashtag_counts", "/facts")):
            pairs["counts"].wait()
        write(rows, path, *folders)

    monkeypatch.setattr(stream_rollup, "_write", meet)
    work = tempfile.mkdtemp(prefix="run-")
    state = stream_rollup.run_incremental_rollup(
        spark, f"{backlog}/changesets.parquet", f"{backlog}/planet_history.parquet",
        jobs.tables.read_members(spark, backlog), f"{work}/out", f"{work}/checkpoint")
    want = jobs.hashtag_counts(spark, backlog).select("hashtag", "count")
    assert sorted(map(tuple, state.hashtag_counts().collect())) == sorted(map(tuple, want.collect()))
