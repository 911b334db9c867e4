"""Dated snapshots of the fact table, stored as Parquet partitioned by ``ds``.

Each ``ds=`` partition is a full copy of the table as of that date, not an
increment, so readers pick one partition. Writes replace only the partition
being written (dynamic partition overwrite) and are idempotent: rerunning a
stopped job rewrites the same partition instead of adding a second copy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def write_snapshot(df: DataFrame, root: str, partition_col: str = "ds") -> None:
    """Write ``df`` as zstd Parquet under ``root/ds=<value>``.

    Only the partitions present in ``df`` are replaced; other dates stay.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd")
     .partitionBy(partition_col)
     .parquet(root))


def register_snapshot_table(spark: SparkSession, name: str, root: str, ds: str,
                            schema_df: DataFrame) -> None:
    """Register the snapshots in ``root`` as an external partitioned table.

    An earlier table of this name is replaced, as it may point at another
    folder or lack partitions; its files stay. A rerun gives the same table.
    """
    if not _NAME.match(name):
        raise ValueError(f"bad table name {name!r}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                     for f in schema_df.schema.fields if f.name != "ds")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}, ds STRING) "
              f"USING parquet PARTITIONED BY (ds) LOCATION '{root}'")
    # Recovering partitions from the folder is idempotent and also picks up
    # a partition rewritten by a rerun.
    spark.catalog.recoverPartitions(name)
    spark.sql(f"REFRESH TABLE {name}")


def read_snapshot(spark: SparkSession, root: str, ds: str | None = None,
                  with_filename: bool = False) -> DataFrame:
    """Read one ``ds`` partition (pruned at the scan), or all of them.

    With ``with_filename`` a ``source_file`` column names the file each row
    came from.
    """
    df = spark.read.option("basePath", root).parquet(root)
    if ds is not None:
        df = df.where(F.col("ds") == F.lit(ds))
    # Partition discovery types ``ds`` as a date; the column is text.
    df = df.withColumn("ds", F.date_format(F.col("ds"), "yyyy-MM-dd")
                       if dict(df.dtypes).get("ds") == "date" else F.col("ds"))
    if with_filename:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder is there, in any store that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _input_files(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """Name, size and time of modification of each file of these tables."""
    found = []
    for path in paths:
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return found


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """Changes when a file of these tables is added, removed or rewritten."""
    found = [" ".join(map(str, f)) for f in _input_files(spark, paths)]
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Stored size of these tables.

    The store adds it up itself, as asking for each file's details takes
    seconds for a table of many partitions.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path) for path in paths]
    return sum(folder.getFileSystem(conf).getContentSummary(folder).getLength() for folder in folders)


def stored_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The rows stored at ``path``; ``make`` is only called if there are none.

    A write that was stopped is done again.
    """
    if not exists(spark, f"{path}/_SUCCESS"):
        make().write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
