"""Helpers for staged tables, joins of checked size and running totals."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapledger import config

BROADCAST_BYTES = 64 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(rows: DataFrame, path: str) -> DataFrame:
    """Write rows and read them back; shuffle files go once they are written."""
    conf = rows.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back.

    Cuts the lineage: what was computed is neither repeated nor lost with an
    executor.
    """
    return _write(rows, config.scratch_path(rows.sparkSession, name))


@contextmanager
def staged_briefly(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``staged``, but the rows are deleted at the end of the block.

    For large rows; whatever is made from them must be staged within the block.
    """
    spark = rows.sparkSession
    path = config.scratch_path(spark, name)
    try:
        yield _write(rows, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_side(rows: DataFrame, bytes_per_row: int = 64) -> DataFrame:
    """A side of a join, broadcast only if its counted rows fit 64 MB.

    ``rows`` should be staged, so that counting them is cheap. A larger side
    is left as it is, for a join that shuffles.
    """
    return F.broadcast(rows) if rows.count() * bytes_per_row <= BROADCAST_BYTES else rows


def text_key(column: str = "text") -> Column:
    """Tells rows apart that repeat an id with another text."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")), F.col(column).isNull())


def _same(other: str) -> Column:
    """Joins documents with the keys under this alias.

    Only the ids are matched at first, so texts are hashed for rows whose id is
    among the keys. The alias keeps apart columns of the same names.
    """
    return F.col("doc_id").eqNullSafe(F.col(f"{other}._id")) & F.coalesce(text_key() == F.col(f"{other}._key"), F.lit(False))


def _keys(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``docs`` but those whose (doc_id, text_key) is in ``dropped``.

    Null ids match null ids. The texts are shuffled only if the dropped keys
    are too many to broadcast.
    """
    return docs.join(small_side(_keys(dropped)).alias("_dropped"), _same("_dropped"), "left_anti")


def leave_one(docs: DataFrame, dropped: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` without the dropped keys, and one row of each repeated key.

    ``repeated`` is staged; it has the keys (doc_id, text_key) of rows that come
    more than once and of which one is to stay. Only these rows are compared.
    """
    keys = repeated.select("doc_id", "text_key").distinct()
    rest = without(docs, dropped.select("doc_id", "text_key").union(keys))
    if keys.isEmpty():
        return rest
    again = docs.join(_keys(keys).alias("_again"), _same("_again"), "left_semi")
    return rest.unionByName(again.dropDuplicates(["doc_id", "text"]))


def running_total(rows: DataFrame, groups: list[str], order: str, ties: list[str], value: Column, name: str,
                  bucket_rows: int = 2000) -> DataFrame:
    """Add, within each group, the sum of ``value`` over the rows before.

    ``order`` is a long column that holds hash values. Each group is cut into
    ranges of ``order`` of about ``bucket_rows`` rows; sums over whole ranges
    are added to sums within a range. So no task holds a whole group, however
    many rows share one key. ``rows`` should be staged; ``ties`` names further
    columns that settle the order of equal hash values.
    """
    buckets = max(1, -(-rows.count() // bucket_rows))
    share = (F.col(order).cast("double") / F.lit(2.0 ** 64) + 0.5) * buckets
    cut = rows.withColumn("_bucket", F.least(F.floor(share), F.lit(buckets - 1)).cast("long")).withColumn("_value", value.cast("long"))
    keys = [F.coalesce(F.col(g).cast("string"), F.lit("\0")).alias(f"_group{i}") for i, g in enumerate(groups)]
    names = [f"_group{i}" for i in range(len(groups))]
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = (cut.groupBy(*keys, "_bucket").agg(F.sum("_value").alias("_sum"))
            .select(*names, "_bucket", F.coalesce(F.sum("_sum").over(
                before.partitionBy(*names).orderBy("_bucket")), F.lit(0)).alias("_earlier")))
    within = F.coalesce(F.sum("_value").over(
        before.partitionBy(*names, "_bucket").orderBy(order, *ties)), F.lit(0))
    return (cut.select("*", *keys).withColumn("_within", within).join(sums, [*names, "_bucket"])
            .withColumn(name, F.col("_earlier") + F.col("_within"))
            .select(*rows.columns, name))
