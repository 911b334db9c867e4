"""Reports on members' changesets themselves, before they are rolled up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.operators import roster
from mapledger.plans import rollup

CATEGORIES = ("buildings", "highways", "amenities")


def campaign_results(member_cs: DataFrame, members: DataFrame) -> DataFrame:
    """Per hashtag: its days, uploads, mappers, chapters and mapped features.

    An upload counts once for each different hashtag, however often it repeats
    one. Uploads shrink to one row per hashtag and mapper before mappers and
    their chapters are counted, so no distinct count holds a campaign's uploads.
    """
    feats = {c: F.col(f"new_{c}") + F.col(f"edited_{c}") for c in CATEGORIES}
    feats["all_feats"] = F.col("new_features") + F.col("edited_features")
    by_mapper = (member_cs.select("uid", "_day", F.explode(F.array_distinct("hashtags")).alias("hashtag"), *[v.alias(k) for k, v in feats.items()])
                 .groupBy("hashtag", "uid")
                 .agg(F.min("_day").alias("first_day"), F.max("_day").alias("last_day"), F.count(F.lit(1)).alias("changesets"),
                      *[F.sum(c).alias(c) for c in feats]))
    return (by_mapper.join(roster.valid_roster(members).select("uid", "chapter_id"), "uid").groupBy("hashtag")
            .agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("changesets").alias("changesets"),
                 F.count(F.lit(1)).alias("mappers"), F.count_distinct("chapter_id").alias("chapters"), *[F.sum(c).alias(c) for c in feats]))


def refresh_changes(member_cs: DataFrame, published: str, refreshed: str) -> DataFrame:
    """Days whose statistics differ between two refreshes of the fact table.

    Uploads enter a refresh once they are closed, at the end of its day at the
    latest; those that close late join days that are already published. Both
    states of each fact row come from one grouping of the changesets, which
    need ``closed_at``. ``already_published`` marks days up to ``published``.
    """
    def closed_by(day: str):
        return F.col("closed_at") < F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")

    before, feats = closed_by(published), F.col("new_features") + F.col("edited_features")
    rows = member_cs.where(closed_by(refreshed)).groupBy(*rollup.KEYS).agg(
        F.count_if(before).alias("_before"), F.count(F.lit(1)).alias("_after"),
        F.sum(F.when(before, feats).otherwise(0)).alias("feats_before"), F.sum(feats).alias("feats_after"))
    added = F.col("_before") == 0
    days = rows.groupBy(F.col("_day").alias("day")).agg(
        F.count_if(added).alias("added_rows"), F.count_if(~added & (F.col("_before") != F.col("_after"))).alias("changed_rows"),
        F.sum("feats_before").alias("feats_before"), F.sum("feats_after").alias("feats_after"))
    return (days.where("added_rows + changed_rows > 0")
            .withColumn("already_published", F.col("day") <= F.lit(published).cast("date")))
