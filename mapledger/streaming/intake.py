"""Streaming changeset intake: de-duplicate across batches, quarantine bad boxes.

De-duplication keeps every id seen so far in the state store (no watermark:
no row is dropped for arriving late). Each micro-batch writes its accepted
and quarantined rows under its own batch id, so a batch replayed after a
restart overwrites its own output instead of adding a copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapledger import schemas
from mapledger.operators import intake
from mapledger.streaming.sources import read_stream


_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_changeset_intake(spark: SparkSession, source: str, out: str, checkpoint: str,
                         processing_time: str | None = None) -> None:
    """Run the intake stream.

    By default every available file is processed and the call returns; with
    ``processing_time`` (for example ``"1 minute"``) the query keeps running
    and the call waits for it. The id state lives in RocksDB unless another
    state store is configured, so it can grow past executor memory.
    """
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or \
            "HDFSBacked" in spark.conf.get("spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    stream = read_stream(spark, source, schemas.CHANGESETS).dropDuplicates(["id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_bad", intake.impossible_box()).withColumn("batch", F.lit(batch_id))
        for name, cond in (("accepted", ~F.col("_bad")), ("quarantine", F.col("_bad"))):
            (flagged.where(cond).drop("_bad").write.mode("overwrite")
             .partitionBy("batch").parquet(f"{out}/{name}"))

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    writer.start().awaitTermination()


def read_accepted(spark: SparkSession, out: str) -> DataFrame:
    """Accepted changesets written so far (one row per distinct id)."""
    cols = [f.name for f in schemas.CHANGESETS.fields]
    return spark.read.parquet(f"{out}/accepted").select(*cols)
