"""Stream sources over Parquet tables, read in file (arrival) order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapledger.sources import snapshot


def watch_path(path: str) -> str:
    """A path the file stream source can watch.

    The source watches a folder or a glob. A table stored as one file is
    watched through a glob that matches just that file.
    """
    base = path.rstrip("/")
    if base.endswith(".parquet") and not os.path.isdir(base):
        return f"{base[:-1]}[{base[-1]}]"
    return base


#: Stored bytes that a micro-batch takes from each source; at least one file.
BATCH_BYTES = 8 << 30


def read_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Stream the Parquet files at ``path`` with a declared schema.

    Each micro-batch takes as many files as fit ``BATCH_BYTES``. What a batch
    updates costs as much for one file as for many, so a backlog of files is
    not taken one by one.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(watch_path(path)))


def read_files_stand(spark: SparkSession, checkpoint: str) -> bool:
    """Whether all files that a stream has read are still there, unchanged.

    The stream's own log has each file's path and time of modification; the
    stream itself never reads a path twice.
    """
    logs = f"{checkpoint}/sources"
    if not snapshot.exists(spark, logs):
        return True
    entry = F.from_json("value", "path string, timestamp long")
    read = (spark.read.option("recursiveFileLookup", "true").text(logs).where(F.col("value").startswith("{"))
            .select(entry.alias("f")).select("f.*").distinct())
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for row in read.toLocalIterator():
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row["path"]))
        store = path.getFileSystem(conf)
        if not store.exists(path) or store.getFileStatus(path).getModificationTime() != row["timestamp"]:
            return False
    return True


def state_folder(spark: SparkSession, base: str) -> str:
    """The folder under ``base`` that holds a stream's output and checkpoint.

    It stays the same while files are only added. Once a file that was read
    has changed or gone, the stream starts over in a new, numbered folder.
    """
    number = 0
    while snapshot.exists(spark, f"{base}/{number + 1}"):
        number += 1
    return f"{base}/{number if read_files_stand(spark, f'{base}/{number}/checkpoint') else number + 1}"
