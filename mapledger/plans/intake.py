"""Intake and validation jobs on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.operators import intake, roster
from mapledger.functions import geo


def changeset_intake(changesets: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Distinct changesets with a possible box; impossible boxes are written
    to ``quarantine_path`` (when given) instead of being returned."""
    accepted, quarantined = intake.split_changesets(changesets)
    if quarantine_path is not None:
        quarantined.write.mode("overwrite").option("compression", "zstd").parquet(quarantine_path)
    return accepted


def roster_validation(members: DataFrame) -> DataFrame:
    """Roster uids listed more than once; conflicting ones are invalid."""
    return roster.roster_duplicates(members)


def history_orphans(history: DataFrame, changesets: DataFrame) -> DataFrame:
    """Element versions whose changeset is absent from ``changesets``."""
    known = changesets.select(F.col("id").alias("changeset")).where(F.col("changeset").isNotNull())
    orphans = history.join(known, "changeset", "left_anti")
    return orphans.groupBy("changeset").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("type", "id", "version").alias("distinct_versions"),
        F.min("edited_at").alias("first_edit"),
        F.max("edited_at").alias("last_edit"))


def changesets_without_history(changesets: DataFrame, history: DataFrame) -> DataFrame:
    """Non-empty changesets that no element version names."""
    # Distinct ids are reduced map-side before the shuffle: one row per
    # changeset instead of one per element version.
    named = history.select(F.col("changeset").alias("id")).where(F.col("id").isNotNull()).distinct()
    cs = intake.distinct_by_key(changesets.where(F.col("num_changes") > 0), ["id"])
    return cs.join(named, "id", "left_anti").select("id", "uid", "created_at", "num_changes")


def bbox_quality_report(changesets: DataFrame, max_km: float = 1000.0,
                        cutoff: str = "2015-01-01 00:00:00") -> DataFrame:
    """Monthly quality profile of all uploads: repeats, empty, flat and
    oversized boxes, open uploads and rows before the history cut-off."""
    month = F.trunc(F.to_date("created_at"), "month")
    # Rows equal in id are exact copies, so distinct rows are distinct ids.
    rows = changesets.groupBy(month.alias("month_start")).agg(F.count(F.lit(1)).alias("row_count"),
                                                              F.count_distinct("id")
                                                              .alias("_distinct_rows"))
    box_null = F.col("min_lat").isNull() & F.col("min_lon").isNull() \
        & F.col("max_lat").isNull() & F.col("max_lon").isNull()
    present = F.col("min_lat").isNotNull() & F.col("min_lon").isNotNull() \
        & F.col("max_lat").isNotNull() & F.col("max_lon").isNotNull()
    flat = present & ((F.col("min_lat") == F.col("max_lat")) | (F.col("min_lon") == F.col("max_lon")))
    diam = geo.great_circle_km(F.col("min_lon"), F.col("min_lat"), F.col("max_lon"), F.col("max_lat"))
    dedup = intake.distinct_by_key(changesets, ["id"])
    per_id = dedup.groupBy(month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("changesets"),
        F.count_if(box_null).alias("null_box"),
        F.count_if(F.coalesce(flat, F.lit(False))).alias("flat_box"),
        F.count_if(F.coalesce(diam >= max_km, F.lit(False))).alias("oversized_box"),
        F.count_if(F.coalesce(F.col("is_open"), F.lit(False))).alias("open_changesets"),
        F.count_if(F.col("created_at") <= F.lit(cutoff).cast("timestamp_ntz")).alias("before_cutoff"))
    return (rows.join(per_id, "month_start", "left")
            .select("month_start", "row_count",
                    (F.col("row_count") - F.col("_distinct_rows")).alias("repeated_rows"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                      ["changesets", "null_box", "flat_box", "oversized_box",
                       "open_changesets", "before_cutoff"]]))
