"""The fact table as the jobs downstream of it see it.

``daily_rollup_job`` builds the table from a folder of input tables, writes it
as a dated snapshot and registers it. Layers and reports read that snapshot
back (one pruned partition) instead of recomputing it. Snapshots outlive the
session: the expensive joins and groupings run once per state of the input.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapledger import config
from mapledger.functions import wkb
from mapledger.operators import roster
from mapledger.plans import rollup
from mapledger.sources import snapshot, tables

_BUILT: dict[tuple[str, str, str], tuple[str, str]] = {}
_LOCK = threading.Lock()
#: The snapshots that are kept side by side, to compare the fact table over time.
SERIES = "series"


def snapshot_root(spark: SparkSession, root: str) -> str:
    """Folder of the fact-table snapshots built from input folder ``root``."""
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]
    return f"{config.output_root(spark)}/mapledger/{tag}/daily_rollup"


def table_name(root: str) -> str:
    return "daily_rollup_" + hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:10]


def inputs(spark: SparkSession, root: str):
    """(changesets, planet_history, members) read with declared schemas."""
    return (tables.read_changesets(spark, root), tables.read_history(spark, root),
            tables.read_members(spark, root))


def outputs_root(spark: SparkSession, root: str) -> str:
    """Folder of everything that is kept for input folder ``root``."""
    return snapshot_root(spark, root).rsplit("/", 1)[0]


def _version(spark: SparkSession, root: str, *more: str) -> str:
    """Changes when one of the tables that make the fact table does, or one of ``more``."""
    return snapshot.input_version(spark, [tables.table_path(root, t) for t in ("changesets", "planet_history", "members", *more)])


def version_path(spark: SparkSession, root: str, name: str, *more: str) -> str:
    """Where something is kept that is made from the fact table and the tables ``more``."""
    return f"{outputs_root(spark, root)}/{name}/{_version(spark, root, *more)}"


def _partitions(spark: SparkSession, root: str) -> int:
    """Partitions of the fact table's joins and groups: more for more input, so no task outgrows its memory."""
    return config.partitions_for(spark, snapshot.input_bytes(
        spark, [tables.table_path(root, t) for t in ("changesets", "planet_history")]))


def _member_changesets_path(spark: SparkSession, root: str) -> str:
    return f"{version_path(spark, root, 'member_changesets')}-{_partitions(spark, root)}"


def _member_changesets_name(path: str) -> str:
    return f"member_changesets_{hashlib.sha1(path.encode()).hexdigest()[:16]}"


def stored_member_changesets(spark: SparkSession, root: str) -> DataFrame:
    """Members' changesets with their counters and ``closed_at``, joined once.

    The join with the element history is the most expensive step of all jobs.
    Its result is kept as a table that is bucketed by the fact table's keys,
    until an input changes.
    """
    path = _member_changesets_path(spark, root)
    name = _member_changesets_name(path)
    if not snapshot.exists(spark, f"{path}/_SUCCESS"):
        cs, hist, members = inputs(spark, root)
        geometry = rollup.changeset_geometry(cs, members, carry=("closed_at",))
        rows = rollup.member_changesets(geometry, rollup.changeset_totals(hist, geometry))
        with config.small_tasks(spark, _partitions(spark, root)):
            return rollup.partition_by_group(rows, name, path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(rollup.KEYS)}) "
                  f"INTO {path.rsplit('-', 1)[1]} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def build_snapshot(spark: SparkSession, root: str, ds: str, out: str, whole: bool = False) -> None:
    """Write the fact table of the changesets created up to day ``ds`` as partition ``ds``.

    With ``whole`` it holds all changesets. Rewriting replaces only that
    partition, so a rerun after a failure yields the same data, never a doubled
    partition.
    """
    config.ship_package(spark)
    rows = stored_member_changesets(spark, root)
    rows = rows if whole else rows.where(F.col("_day") <= F.lit(ds).cast("date"))
    with config.small_tasks(spark, _partitions(spark, root)):
        snapshot.write_snapshot(rollup.daily_rollup(rows.drop("closed_at"), tables.read_members(spark, root), ds, partitioned=True), out)


def write_rollup(spark: SparkSession, root: str, ds: str | None = None,
                 out: str | None = None) -> tuple[str, str]:
    """Build the fact table from ``root`` and write it as partition ``ds``.

    Returns (snapshot folder, ds).
    """
    cs, _, members = inputs(spark, root)
    ds = ds or rollup.snapshot_name(cs)
    out = out or snapshot_root(spark, root)
    # Conflicting roster entries are set aside, never joined.
    (roster.conflicting_rows(members).write.mode("overwrite").option("compression", "zstd")
     .parquet(f"{out.rsplit('/', 1)[0]}/quarantine/roster"))
    build_snapshot(spark, root, ds, out, whole=True)
    snapshot.register_snapshot_table(spark, table_name(root), out, ds, snapshot.read_snapshot(spark, out, ds))
    return out, ds


def _note_build(spark: SparkSession, builds: str, version: str, ds: str) -> None:
    """Record in folder ``builds`` which state of the input the snapshot of ``ds`` is made from."""
    snapshot.write_snapshot(spark.createDataFrame([(version, ds)], "version string, ds string"), builds)


def _noted(spark: SparkSession, builds: str, version: str) -> list[str]:
    """Days of the finished snapshots that are made from this state of the input."""
    if not snapshot.exists(spark, builds):
        return []
    rows = spark.read.schema("version string, ds string").parquet(builds)
    return [r["ds"] for r in rows.where(F.col("version") == version).select("ds").collect()]


def _builds(spark: SparkSession, root: str) -> str:
    return f"{outputs_root(spark, root)}/builds"


def _key(spark: SparkSession, root: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, snapshot_root(spark, root), _version(spark, root)


def _build(spark: SparkSession, root: str) -> tuple[str, str]:
    key = _key(spark, root)
    ds = rollup.snapshot_name(inputs(spark, root)[0])
    _note_build(spark, _builds(spark, root), "unfinished", ds)
    _BUILT[key] = write_rollup(spark, root, ds)
    _note_build(spark, _builds(spark, root), key[-1], ds)
    return _BUILT[key]


def build_rollup(spark: SparkSession, root: str) -> tuple[str, str]:
    """Build the snapshot for ``root`` anew and record it; (folder, ds)."""
    with _LOCK:
        return _build(spark, root)


def ensure_rollup(spark: SparkSession, root: str) -> tuple[str, str]:
    """(folder, ds) of the snapshot for ``root``, built if its input is new.

    A snapshot of an earlier session is used again if no input file changed.
    """
    with _LOCK:
        key = _key(spark, root)
        if key not in _BUILT:
            known = _noted(spark, _builds(spark, root), key[-1])
            if not known:
                return _build(spark, root)
            _BUILT[key] = (snapshot_root(spark, root), known[0])
        return _BUILT[key]


def ensure_snapshot(spark: SparkSession, root: str, ds: str, series: str = SERIES) -> str:
    """Folder of a series of snapshots, with that of day ``ds`` among them.

    A snapshot holds the changesets created up to its day. It is built only if
    the series lacks it or an input has changed since.
    """
    base, version = outputs_root(spark, root), _version(spark, root)
    out, builds = f"{base}/{series}", f"{base}/{series}-builds"
    with _LOCK:
        if ds not in _noted(spark, builds, version):
            _note_build(spark, builds, "unfinished", ds)
            build_snapshot(spark, root, ds, out)
            _note_build(spark, builds, version, ds)
    if series == SERIES:
        snapshot.register_snapshot_table(spark, "daily_stats", out, ds, snapshot.read_snapshot(spark, out, ds))
    return out


def create_relations(spark: SparkSession, root: str) -> list[str]:
    """Make the fact table and its input readable in SQL under plain names.

    ``member_changesets`` and ``daily_rollup`` are views on what is stored for
    ``root``. ``daily_stats`` is a table of all snapshots of the series, and each
    one that is stored later joins it. Names that exist are pointed here. They
    last as long as the session's catalog does.
    """
    stored_member_changesets(spark, root)
    path = _member_changesets_path(spark, root)
    columns = ", ".join(f"`{c}`" for c in spark.table(_member_changesets_name(path)).columns if c != "closed_at")
    spark.sql(f"CREATE OR REPLACE VIEW member_changesets AS SELECT {columns} FROM {_member_changesets_name(path)}")
    out, ds = ensure_rollup(spark, root)
    snapshot.register_snapshot_table(spark, table_name(root), out, ds, snapshot.read_snapshot(spark, out, ds))
    spark.sql(f"CREATE OR REPLACE VIEW daily_rollup AS SELECT * FROM {table_name(root)} WHERE ds = '{ds}'")
    return ["member_changesets", "daily_rollup", "daily_stats"]


def rollup_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All fact-table rows of the snapshot built from ``root``."""
    out, ds = ensure_rollup(spark, root)
    return snapshot.read_snapshot(spark, out, ds)


def with_totals(r: DataFrame) -> DataFrame:
    """Add per-row totals: each category is its new plus edited count."""
    return r.withColumns({
        "highways": F.col("new_highways") + F.col("edited_highways"),
        "buildings": F.col("new_buildings") + F.col("edited_buildings"),
        "amenities": F.col("new_amenities") + F.col("edited_amenities"),
        "all_feats": F.col("new_features") + F.col("edited_features"),
    })


def with_centroid_coords(r: DataFrame) -> DataFrame:
    """Decode the WKB centroid into ``lon`` and ``lat`` columns, unless they are there."""
    if {"lon", "lat"} <= set(r.columns):
        return r
    return r.withColumns({"lon": wkb.wkb_point_lon(F.col("centroid")),
                          "lat": wkb.wkb_point_lat(F.col("centroid"))})


def located(r: DataFrame) -> DataFrame:
    """Rows with a centroid: the rows every layer and report works on."""
    return r.where(F.col("centroid").isNotNull())


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """``r``: located fact-table rows with their per-row totals."""
    return with_totals(located(rollup_snapshot(spark, root)))
