"""Exact copies of texts, found by progressive refinement.

Texts are grouped by length, then by length and a hash of their first bytes,
then by a hash of the whole text. Each step only looks at groups that have two
members or more after the last one. The whole text is only hashed for rows whose
length and first characters occur again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.llm.tables import leave_one, small_side, staged, text_key


def exact_copies(docs: DataFrame, carry: tuple[str, ...] = (), head_chars: int = 256) -> DataFrame:
    """doc_id, text_key, ``carry``, keep_id, group_size and kept for every row.

    Null counts as the empty text. Of equal texts the row with the largest
    doc_id is kept (``keep_id``); if that id repeats, one of its rows is. A
    null id is smaller than any other. text_key is null where a text needed no
    comparison beyond its first characters.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", "text", *carry, F.octet_length(text).alias("_size"))
    head = F.xxhash64(F.substring(text, 1, head_chars))
    sizes = staged(rows.groupBy("_size").count().where("count > 1").select("_size"), "copies-sizes")
    heads = staged(rows.join(small_side(sizes), "_size").groupBy("_size", head.alias("_head")).count()
                   .where("count > 1").select("_size", "_head", F.lit(True).alias("_shared")), "copies-heads")
    hashed = staged(
        rows.withColumn("_head", head).join(small_side(heads), ["_size", "_head"], "left")
        .select("doc_id", F.when(F.col("_shared"), text_key()).alias("text_key"), *carry, F.when(F.col("_shared"), F.sha2(text, 256)).alias("_content"),
                F.monotonically_increasing_id().alias("_row")), "copies-hashed")
    groups = staged(hashed.where(F.col("_content").isNotNull()).groupBy("_content")
                    .agg(F.count("*").alias("_n"), F.max(F.struct("doc_id", "_row")).alias("_keep")).where("_n > 1"), "copies-groups")
    copy = F.col("_n").isNotNull()
    # A text that was never hashed stands alone; its row number spreads such rows.
    own = F.coalesce(F.col("_content"), F.col("_row").cast("string"))
    return hashed.withColumn("_content", own).join(small_side(groups, 128), "_content", "left").select(
        "doc_id", "text_key", *carry,
        F.when(copy, F.col("_keep.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
        F.when(copy, F.col("_keep._row") == F.col("_row")).otherwise(True).alias("kept"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns."""
    lost = staged(exact_copies(docs).where(~F.col("kept"))
                  .select("doc_id", "text_key", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("again")), "copies-lost")
    return leave_one(docs, lost, lost.where("again"))
