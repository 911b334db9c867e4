"""Roster validation: one row per member uid, or the uid is excluded.

A uid listed twice would multiply every count it is joined to. Exact repeated
rows are harmless and collapse to one; a uid that still has two different
rows is a conflict and is left out of the valid roster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roster_duplicates(members: DataFrame) -> DataFrame:
    """One row per uid occurring in more than one roster row.

    ``total_rows`` counts rows, ``distinct_rows`` counts different rows,
    ``invalid`` flags conflicting entries and ``chapter_ids`` lists the
    uid's distinct chapters ascending.
    """
    cols = members.columns
    per_row = members.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("uid")
            .agg(F.sum("_n").alias("total_rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.sort_array(F.collect_set("chapter_id")).alias("chapter_ids"))
            .where(F.col("total_rows") > 1)
            .select("uid", "total_rows", "distinct_rows",
                    (F.col("distinct_rows") > 1).alias("invalid"), "chapter_ids"))


def valid_roster(members: DataFrame) -> DataFrame:
    """Members with exact repeats collapsed and conflicting uids removed.

    Both steps group on keys only (whole row, then uid); no roster row is
    collected into a list, so a uid repeated many times costs no memory.
    """
    distinct_rows = members.where(F.col("uid").isNotNull()).distinct()
    conflicted = (distinct_rows.groupBy("uid").agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select("uid"))
    return distinct_rows.join(conflicted, "uid", "left_anti").select(*members.columns)


def conflicting_rows(members: DataFrame) -> DataFrame:
    """Roster rows of uids with two or more different rows (the quarantine)."""
    bad = roster_duplicates(members).where(F.col("invalid")).select("uid")
    return members.where(F.col("uid").isNotNull()).distinct().join(bad, "uid", "left_semi")
