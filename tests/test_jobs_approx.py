"""Approximate, model and streaming-intake jobs checked against exact values."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mapledger.plans import fact, jobs, reports
from mapledger.streaming import intake as stream_intake
from mapledger.streaming import sources


def test_approx_daily_mappers_within_five_percent(spark, small):
    r = fact.report_rows(spark, small)
    exact = {x.day: x.n for x in r.groupBy(F.col("_day").alias("day"))
             .agg(F.count_distinct("uid").alias("n")).collect()}
    est = {x.day: x.mappers_estimate for x in reports.approx_daily_mappers(r).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_stream_intake_matches_batch_across_batches(spark, small, monkeypatch):
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)  # Each file is a batch.
    work = tempfile.mkdtemp(prefix="run-")
    t = pq.read_table(f"{small}/changesets.parquet")
    os.makedirs(f"{work}/cs")
    size = (t.num_rows + 3) // 4
    for i in range(4):
        # The first rows arrive again in the last file: repeats across batches.
        chunk = t.slice(i * size, size) if i < 3 else t.slice(0, 50)
        pq.write_table(chunk, f"{work}/cs/part-{i:03d}.parquet")
        os.utime(f"{work}/cs/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))
    pq.write_table(t.slice(3 * size, size), f"{work}/cs/part-004.parquet")
    os.utime(f"{work}/cs/part-004.parquet", (1_000_010, 1_000_010))
    out, ck = f"{work}/out", f"{work}/ck"
    stream_intake.run_changeset_intake(spark, f"{work}/cs", out, ck)
    stream_intake.run_changeset_intake(spark, f"{work}/cs", out, ck)  # restart: nothing new
    got = sorted(x.id for x in stream_intake.read_accepted(spark, out).collect())
    want = sorted(x.id for x in jobs.changeset_intake(spark, small).collect())
    assert got == want


def test_snapshot_series(spark, small):
    rows = {x.ds: x for x in jobs.snapshot_series_counts(spark, small).collect()}
    assert sorted(rows) == ["2024-10-06", "2024-10-13", "2024-10-20"]
    counts = [rows[d].row_count for d in sorted(rows)]
    assert counts == sorted(counts)
    again = {x.ds: x.row_count for x in jobs.snapshot_series_counts(spark, small).collect()}
    assert again == {d: x.row_count for d, x in rows.items()}
