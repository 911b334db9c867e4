"""Joins and groupings are cut into more tasks for more input."""

import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mapledger import config
from mapledger.plans import fact, jobs
from mapledger.sources import snapshot


def test_partitions_follow_the_input(spark):
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert config.partitions_for(spark, 0) == own
    assert config.partitions_for(spark, 1000 * config.PARTITION_INPUT) == 1000


def test_small_tasks_leave_the_settings_as_they_were(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    before = [spark.conf.get(k) for k in keys]
    with pytest.raises(KeyError), config.small_tasks(spark, 77):
        assert spark.conf.get(keys[0]) == "77"
        raise KeyError
    assert [spark.conf.get(k) for k in keys] == before


def test_a_tables_size_needs_no_details_of_its_files(spark, tmp_path, monkeypatch):
    for i in range(3):
        os.makedirs(tmp_path / f"bucket={i}")
        pq.write_table(pa.table({"id": list(range(1000 * i))}), tmp_path / f"bucket={i}" / "rows.parquet")
    want = sum(os.path.getsize(f) for f in glob.glob(f"{tmp_path}/*/*.parquet"))
    monkeypatch.setattr(snapshot, "_input_files", None)
    assert snapshot.input_bytes(spark, [f"{tmp_path}", f"{tmp_path}/bucket=2/rows.parquet"]) == \
        want + os.path.getsize(tmp_path / "bucket=2" / "rows.parquet")


@pytest.fixture(scope="module")
def copy(small):
    work = tempfile.mkdtemp(prefix="run-")
    for name in ("changesets", "planet_history", "members", "countries"):
        pq.write_table(pq.read_table(f"{small}/{name}.parquet"), f"{work}/{name}.parquet")
    return work


@pytest.mark.parametrize("name", [
    "snapshot_row_count",
    "gender_totals",
    "top_chapters",
    "top_country_chapters",
])
def test_the_fact_table_is_built_in_more_tasks_for_more_input(spark, small, copy, monkeypatch, name):
    want = sorted(map(tuple, getattr(jobs, name)(spark, small).collect()))
    monkeypatch.setattr(config, "PARTITION_INPUT", 10_000)
    assert sorted(map(tuple, getattr(jobs, name)(spark, copy).collect())) == want
    files = glob.glob(f"{fact._member_changesets_path(spark, copy)}/part-*")
    assert len(files) > int(spark.conf.get("spark.sql.shuffle.partitions"))
