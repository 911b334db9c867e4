"""Joins that stay balanced when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, hot_rows: int = 1_000_000) -> DataFrame:
    """Left join of ``rows`` to a ``lookup`` that has each ``key`` once at most.

    Rows of a key with more than ``hot_rows`` rows aren't brought together:
    their lookup rows go to all tasks. There is one such key for every
    ``hot_rows`` rows at most, which bounds what is broadcast. ``rows`` is read
    twice and should be cheap to read.
    """
    hot = rows.groupBy(key).count().where(F.col("count") > hot_rows).where(F.col(key).isNotNull()).select(key).checkpoint()
    if hot.isEmpty():
        return rows.join(lookup, key, "left")
    few = F.broadcast(hot)
    apart = rows.join(few, key, "left_anti").join(lookup, key, "left")
    together = rows.join(few, key, "left_semi").join(F.broadcast(lookup.join(few, key, "left_semi")), key, "left")
    return apart.unionByName(together)
