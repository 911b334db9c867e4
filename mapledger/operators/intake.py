"""Intake of raw changesets: exact-repeat removal and box quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOX = ["min_lat", "min_lon", "max_lat", "max_lon"]


def impossible_box() -> Column:
    """True for a box that cannot describe an upload.

    Some but not all corners NULL, min above max, or a coordinate outside
    the valid degree ranges. A box with all four corners NULL is an empty
    upload and is valid.
    """
    nulls = sum(F.col(c).isNull().cast("int") for c in BOX)
    partial = (nulls > 0) & (nulls < 4)
    inverted = (F.col("min_lat") > F.col("max_lat")) | (F.col("min_lon") > F.col("max_lon"))
    out_of_range = (
        (F.col("min_lat") < -90) | (F.col("max_lat") > 90) | (F.col("min_lat") > 90)
        | (F.col("max_lat") < -90) | (F.col("min_lon") < -180) | (F.col("max_lon") > 180)
        | (F.col("min_lon") > 180) | (F.col("max_lon") < -180))
    return partial | F.coalesce(inverted | out_of_range, F.lit(False))


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in the key are copies.

    ``dropDuplicates`` on the key shuffles only the key columns' hash and keeps
    a partial (map-side) first-row aggregate, so repeated rows are removed
    before the shuffle moves them.
    """
    return df.dropDuplicates(keys)


def split_changesets(changesets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) changesets, one row per distinct id each.

    Repeated rows are equal in every column, so deduplicating on ``id`` keeps
    each upload once; impossible boxes go to the quarantine output instead.
    """
    dedup = distinct_by_key(changesets, ["id"]).withColumn("_bad", impossible_box())
    accepted = dedup.where(~F.col("_bad")).drop("_bad")
    quarantined = dedup.where(F.col("_bad")).drop("_bad")
    return accepted, quarantined
