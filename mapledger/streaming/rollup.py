"""Incremental fact table: changesets and element versions stream in, late
and repeated rows included, and the derived tables are updated in place.

Both streams are merged into one stream of envelopes (one struct column per
source) so one query owns all writes. Each micro-batch:

1. appends its rows to landing tables partitioned by changeset-id range
   bucket (``changesets.id`` and ``planet_history.changeset`` share the
   bucket function) and by batch id, so a replayed batch overwrites itself.
   They hold what the derived tables are made from: all changesets without
   their comments, and the flags of element versions instead of their tags
   and shapes;
2. recomputes member changesets, their counters and hashtag counts for the
   touched buckets only, from everything landed in those buckets, and
   overwrites those bucket partitions (an upsert by id);
3. recomputes the fact rows and the per-day activity of the months those
   changesets fall in, overwriting those month partitions.

Because every step recomputes from landed rows, repeats count once and a
history row arriving weeks after its changeset still lands in the right
bucket and updates it. The snapshot date is taken from the landed rows when
read, so all rows carry the final date.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapledger import config, schemas
from mapledger.plans import fact, layers, rollup
from mapledger.sources import snapshot
from mapledger.streaming.sources import read_stream

# Changeset ids per bucket. Ids grow with upload time, so range buckets keep
# a batch of new uploads inside the newest buckets, and a late history row
# touches only the bucket of its own changeset.
BUCKET_WIDTH = 1 << 20
#: Names the layout of the landing tables. State of another layout is not continued.
LAYOUT = "flags"
CHANGESET_COLUMNS = ["id", "uid", "created_at", "num_changes", "min_lat", "min_lon", "max_lat", "max_lon"]


def _landed_changesets(changesets: DataFrame) -> DataFrame:
    used = F.map_filter("tags", lambda key, _: key.isin("hashtags", "created_by"))
    return changesets.select(*CHANGESET_COLUMNS, used.alias("tags"))


def _landed_history(history: DataFrame) -> DataFrame:
    return rollup.element_flags(rollup.meaningful_versions(history))


def _bucket(col: str) -> F.Column:
    return F.floor(F.col(col) / F.lit(BUCKET_WIDTH)).cast("long")


def _envelopes(spark: SparkSession, changesets_path: str, history_path: str) -> DataFrame:
    # Reduced before anything is kept or shuffled, so the scans skip the other columns.
    cs = _landed_changesets(read_stream(spark, changesets_path, schemas.CHANGESETS))
    h = _landed_history(read_stream(spark, history_path, schemas.PLANET_HISTORY))
    return (cs.select(F.struct(*cs.columns).alias("cs"), F.lit(None).cast(h.schema).alias("h"))
            .unionByName(h.select(F.lit(None).cast(cs.schema).alias("cs"), F.struct(*h.columns).alias("h"))))


def _write(rows: DataFrame, path: str, *folders: str) -> None:
    """Replace the partitions that ``rows`` has. Spark cuts large ones into
    several tasks and lets one task write many small ones."""
    rows.hint("rebalance", folders[0]).write.mode("overwrite").partitionBy(*folders).parquet(path)


def _together(spark: SparkSession, *writes: Callable[[], None]) -> None:
    """Run writes that don't need each other side by side, so none leaves cores idle at its end."""
    with ThreadPoolExecutor(len(writes)) as pool:
        for written in [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]:
            written.result()


class IncrementalRollup:
    """Tables maintained under ``out`` for a roster ``members``."""

    def __init__(self, spark: SparkSession, members: DataFrame, out: str):
        self.spark = spark
        self.members = members
        self.out = out.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def _read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p)

    def landed_changesets(self, buckets=None) -> DataFrame:
        df = self._read("landing/changesets")
        if buckets is not None:
            df = df.where(F.col("bucket").isin(buckets))
        return df.drop("bucket", "batch")

    def landed_history(self, buckets=None) -> DataFrame:
        if not self._exists("landing/history"):
            return _landed_history(self.spark.createDataFrame([], schemas.PLANET_HISTORY))
        df = self._read("landing/history")
        if buckets is not None:
            df = df.where(F.col("bucket").isin(buckets))
        return df.drop("bucket", "batch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch and update the touched partitions."""
        batch = batch.persist()
        cs = batch.where(F.col("cs").isNotNull()).select("cs.*")
        h = batch.where(F.col("h").isNotNull()).select("h.*")
        # Only the ids of touched buckets reach the driver.
        touched = sorted(r["bucket"] for r in
                         cs.select(_bucket("id").alias("bucket"))
                         .unionByName(h.select(_bucket("changeset").alias("bucket"))).distinct().collect())
        landed = [("changesets", cs, "id")] + ([] if h.isEmpty() else [("history", h, "changeset")])
        _together(self.spark, *[functools.partial(
            _write, df.withColumn("bucket", _bucket(key)).withColumn("batch", F.lit(batch_id)),
            self.path(f"landing/{name}"), "bucket", "batch") for name, df, key in landed])
        batch.unpersist()
        if touched and self._exists("landing/changesets"):
            landed = snapshot.input_bytes(self.spark, [self.path("landing")])
            with config.small_tasks(self.spark, config.partitions_for(self.spark, landed)):
                self._update(touched)

    def _update(self, buckets: list[int]) -> None:
        # Member changesets, their counters and hashtags only grow as rows
        # land, so overwriting the touched partitions is an upsert.
        cs = self.landed_changesets(buckets)
        geom = rollup.changeset_geometry(cs, self.members)
        mcs = rollup.member_changesets(geom, rollup.count_elements(self.landed_history(buckets), geom))
        mcs = mcs.withColumn("bucket", _bucket("id")).withColumn("month", F.trunc("_day", "month"))
        _write(mcs, self.path("member_changesets"), "bucket")
        # Later steps read the touched buckets back instead of recomputing them.
        mcs = self._read("member_changesets", mcs.schema).where(F.col("bucket").isin(buckets))
        tags = (mcs.select("bucket", F.explode("hashtags").alias("hashtag"))
                .groupBy("bucket", "hashtag").agg(F.count(F.lit(1)).alias("count")))
        _together(self.spark, lambda: _write(tags, self.path("hashtag_counts"), "bucket"),
                  lambda: self._update_facts(mcs))

    def _update_facts(self, mcs: DataFrame) -> None:
        # A fact row depends on the changesets of its (uid, tile, day), all in
        # one month: rebuild the touched months (a handful of recent months
        # for new uploads, the old month for a late row).
        months = [r["month"] for r in mcs.select("month").distinct().collect()]
        if not months:
            return
        all_mcs = self._read("member_changesets", mcs.schema).where(F.col("month").isin(months))
        facts = (rollup.daily_rollup(all_mcs.drop("bucket", "month"), self.members, "").drop("ds")
                 .withColumn("month", F.trunc("_day", "month")))
        _write(facts, self.path("facts"), "month")

        r = fact.with_totals(self._read("facts", facts.schema).where(F.col("month").isin(months)))
        daily = (layers.daily_activity(r).select("day", *layers.MEASURES)
                 .withColumn("month", F.trunc("day", "month")))
        _write(daily, self.path("daily_activity"), "month")

    def member_changesets(self, with_buckets: bool = False) -> DataFrame:
        df = self._read("member_changesets")
        return df if with_buckets else df.drop("bucket", "month")

    def snapshot_date(self) -> str:
        return rollup.snapshot_name(self.landed_changesets())

    def facts(self) -> DataFrame:
        """The fact table with the snapshot date of everything landed."""
        df = self._read("facts").drop("month").withColumn("ds", F.lit(self.snapshot_date()))
        return df

    def daily_activity(self) -> DataFrame:
        return self._read("daily_activity").select("day", *layers.MEASURES)

    def hashtag_counts(self) -> DataFrame:
        return self._read("hashtag_counts").groupBy("hashtag").agg(F.sum("count").alias("count"))


def run_incremental_rollup(spark: SparkSession, changesets_path: str, history_path: str,
                           members: DataFrame, out: str, checkpoint: str,
                           processing_time: str | None = None) -> IncrementalRollup:
    """Run the incremental pipeline over both streams.

    By default every available file is processed and the call returns; with
    ``processing_time`` the query keeps running on that trigger interval.
    """
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    state = IncrementalRollup(spark, members, out)
    writer = (_envelopes(spark, changesets_path, history_path).writeStream
              .foreachBatch(state.process).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    writer.start().awaitTermination()
    return state
