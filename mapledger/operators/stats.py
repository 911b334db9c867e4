"""Grouped statistics that stay exact without holding a group in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], col: str, name: str = "median") -> DataFrame:
    """Exact median of ``col`` per group (mean of the two middle values).

    NULLs are skipped. Values are sorted by (group, value) with range
    partitioning, so a group holding a third of all rows is spread over many
    tasks instead of one. The sorted rows are checkpointed (range bounds come
    from a sample and must not change on recomputation); each row's rank in
    its group is then its position in its partition plus the counts of the
    group in earlier partitions, taken from a small per-partition table.
    Only the one or two middle rows of each group are kept and averaged.
    """
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = df.select(*keys, F.col(col).alias("_v")).where(F.col("_v").isNotNull())
    ordered = (vals.repartitionByRange(n_parts, *keys, "_v").sortWithinPartitions(*keys, "_v")
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id())
               .checkpoint())
    per_part = ordered.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_pos").alias("_p0"))
    w = Window.partitionBy(*keys).orderBy("_pid")
    per_part = (per_part
                .withColumn("_before", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                  F.lit(0)))
                .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys))))
    o, p = ordered.alias("o"), per_part.alias("p")
    cond = [F.col(f"o.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys] + [F.col("o._pid") == F.col("p._pid")]
    ranked = o.join(p, cond).select(
        *[F.col(f"o.{k}").alias(k) for k in keys], F.col("o._v").alias("_v"),
        (F.col("p._before") + F.col("o._pos") - F.col("p._p0") + 1).alias("_rank"), F.col("p._n").alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    return (ranked.where((F.col("_rank") == lo) | (F.col("_rank") == hi))
            .groupBy(*keys).agg(F.avg("_v").alias(name)))


def first_within_group(df: DataFrame, partition: list[str], order: list, k: int,
                       name: str = "place") -> DataFrame:
    """Rows ranked 1..k within each partition (row_number, ties by ``order``)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
