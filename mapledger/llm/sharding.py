"""Stable assignment of rows to shards by jump consistent hashing.

The shard follows from a row's key and the number of shards alone (Lamping
and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm", 2014). With
one more shard, rows only move into the new one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.llm.tables import running_total, staged
from mapledger.llm.text import map_batches


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Equal keys share
    a shard, null being a key like others. Columns of these names are replaced.
    """
    own = [c for c in rows.columns if c not in ("shard", "grown_shard", "slot", "_hash")]

    def convert(batch: pa.RecordBatch) -> dict:
        keys = batch.column("_hash").to_numpy(zero_copy_only=False).view(np.uint64)
        return {c: batch.column(c) for c in (*own, "_hash")} | {
            "shard": pa.array(jump_hash(keys, shards), pa.int32()),
            "grown_shard": pa.array(jump_hash(keys, shards + 1), pa.int32())}

    hashed = rows.select(*own, F.xxhash64(F.col(key), F.col(key).isNull()).alias("_hash"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in hashed.schema)
    placed = staged(map_batches(hashed, convert, f"{fields}, shard int, grown_shard int"), "shards")
    return running_total(placed, ["shard"], "_hash", own, F.lit(1), "slot").drop("_hash")
