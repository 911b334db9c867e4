"""Session settings and shared storage locations.

Jobs that cut lineage or materialise intermediate tables write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  The folder is
read from the session and never invented here, so on a cluster every executor
sees the same storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# coalesces partitions at run time, and skew handling splits hot partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the settings the jobs assume (time zone UTC, AQE, zstd)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


#: Stored input for each partition of a large join or grouping.
PARTITION_INPUT = 16 << 20


def partitions_for(spark: SparkSession, input_bytes: int) -> int:
    """Shuffle partitions for this much stored input; no fewer than the session's."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-input_bytes // PARTITION_INPUT))


@contextmanager
def small_tasks(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Run the block's jobs with this many shuffle partitions, merged up to 8 MB only.

    Shuffled ids and flags take many times their compressed size once a task
    sorts them, so tasks of the usual 64 MB need gigabytes. Python gets lists
    in small batches, as Spark measures the whole batch again for each row.
    """
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
                "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured: a machine-local fallback would break on a
    cluster, where every executor must see the same files.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder "
            "(for example with SparkContext.setCheckpointDir)")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where snapshots, exports and stream state are kept between sessions.

    The folder in ``spark.mapledger.output``, or else the configured checkpoint
    folder itself. Spark makes a new sub-folder there for each session, which
    only serves scratch data.
    """
    path = spark.conf.get("spark.mapledger.output", None) or spark.conf.get("spark.checkpoint.dir", None)
    return (path or checkpoint_root(spark).rsplit("/", 1)[0]).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs with Arrow UDFs run code from this package on executors. When the
    package is not installed there, a zip of it is shipped with ``addPyFile``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="mapledger-pkg-")
    archive = os.path.join(out_dir, "mapledger.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
