"""The fact table's tasks hold few sorted or hashed copies of their rows."""

from mapledger import config
from mapledger.plans import fact, jobs, rollup
from mapledger.sources import tables


def test_a_groups_points_are_read_and_joined_once(spark, small):
    rows = fact.stored_member_changesets(spark, small).drop("closed_at")
    got = rollup.daily_rollup(rows, tables.read_members(spark, small), "2024-01-01", partitioned=True)
    # Sample ids, tools, and the centroid together with the hull.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 3
    want = jobs.daily_rollup(spark, small)
    same = ["uid", "quadkey", "_day", "centroid", "convex_hull"]
    assert sorted(map(tuple, got.select(*same).collect())) == sorted(map(tuple, want.select(*same).collect()))


def _totals_plan(spark, small):
    changesets, history, members = fact.inputs(spark, small)
    totals = rollup.changeset_totals(history, rollup.changeset_geometry(changesets, members))
    return totals._jdf.queryExecution()


def test_removing_repeated_versions_keeps_one_number_for_each(spark, small):
    plan = _totals_plan(spark, small).optimizedPlan().toString()
    repeats = next(line for line in plan.splitlines() if "Aggregate [changeset" in line and "version" in line)
    assert repeats.count("first(") == 1


def test_the_history_is_not_sorted_to_find_members_versions(spark, small):
    plan = _totals_plan(spark, small).sparkPlan().toString()
    assert "ShuffledHashJoin [changeset" in plan


def test_large_joins_send_python_small_batches(spark):
    with config.small_tasks(spark, 8):
        assert int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= 1000
