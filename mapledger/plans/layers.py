"""Timeline and map layers derived from the fact table rows ``r``.

Every function takes ``r`` (located rows with per-row totals, see
:func:`mapledger.plans.fact.report_rows`). Mean points are plain means of a
group's *distinct* centroids, computed in two aggregation levels: first per
(group, point), then per group, so no point list is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.functions import dates, geo
from mapledger.operators.pointset import exact_mean
from mapledger.operators.windows import trailing_avg
from mapledger.plans.fact import with_centroid_coords

MEASURES = ["all_feats", "buildings", "highways", "amenities", "users", "chapters"]


def daily_activity(r: DataFrame) -> DataFrame:
    """Per day: feature sums, distinct mappers and chapter ids, each with the
    mean over this and up to seven preceding active days."""
    daily = r.groupBy(F.col("_day").alias("day")).agg(
        F.sum("all_feats").alias("all_feats"),
        F.sum("buildings").alias("buildings"),
        F.sum("highways").alias("highways"),
        F.sum("amenities").alias("amenities"),
        F.count_distinct("uid").alias("users"),
        F.count_distinct("chapter_id").alias("chapters"),
    )
    cols = ["day"]
    for m in MEASURES:
        cols += [trailing_avg(m, "day").alias(f"{m}_rolling_avg"), F.col(m)]
    return daily.select(*cols)


def daily_activity_preview(r: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` earliest days of the timeline, averages from the full series."""
    return daily_activity(r).orderBy("day").limit(n)


def chapter_tile_activity(r: DataFrame, zoom: int = 8, with_mappers: bool = False) -> DataFrame:
    """Per (day, chapter name, zoom-``zoom`` tile): category sums, ``other``,
    and the mean of the distinct centroids; optionally distinct mappers."""
    base = with_centroid_coords(r).withColumn("_tile", geo.parent_quadkey(F.col("quadkey"), zoom))
    keys = ["_day", "chapter", "_tile"]
    lvl1 = base.groupBy(*keys, "lon", "lat").agg(
        F.sum("amenities").alias("amenities"), F.sum("buildings").alias("buildings"),
        F.sum("highways").alias("highways"), F.sum("all_feats").alias("all_feats"))
    lvl2 = lvl1.groupBy(*keys).agg(
        F.sum("amenities").alias("amenities"), F.sum("buildings").alias("buildings"),
        F.sum("highways").alias("highways"), F.sum("all_feats").alias("all_feats"),
        exact_mean("lon").alias("lon"), exact_mean("lat").alias("lat"))
    if with_mappers:
        mappers = base.groupBy(*keys).agg(F.count_distinct("uid").alias("mappers"))
        cond = [lvl2[k].eqNullSafe(mappers[k]) for k in keys]
        lvl2 = lvl2.join(mappers, cond, "inner").select(lvl2["*"], mappers["mappers"])
    out = [dates.iso_date(F.col("_day")).alias("date"), F.col("chapter")]
    out += [F.col("mappers")] if with_mappers else [F.col("_tile").alias("quadkey")]
    out += [F.col("amenities").cast("int").alias("amenities"),
            F.col("buildings").cast("int").alias("buildings"),
            F.col("highways").cast("int").alias("highways"),
            (F.col("all_feats") - F.col("amenities") - F.col("buildings") - F.col("highways"))
            .cast("int").alias("other"),
            "lon", "lat"]
    return lvl2.select(*out)


def daily_chapter_activity(r: DataFrame, zoom: int = 8) -> DataFrame:
    """Per day, chapter name and zoom-8 tile: category sums and mean point."""
    return chapter_tile_activity(r, zoom)


def workshop_chapter_activity(r: DataFrame, since: str = "2023-01-01", zoom: int = 8) -> DataFrame:
    """Chapter activity on or after ``since``, with mappers and no tile column."""
    return chapter_tile_activity(r.where(F.col("_day") >= F.lit(since).cast("date")), zoom,
                                 with_mappers=True)


def tile_summary(r: DataFrame, period, zooms: list[int]) -> DataFrame:
    """Per (period start, uid, parent tile) for each zoom: smallest chapter id,
    epoch seconds of the period start, feature sum and mean distinct point.

    All zooms come from one scan: rows are exploded over the zoom list before
    the shared two-level aggregation.
    """
    base = (with_centroid_coords(r)
            .withColumn("_start", period(F.col("_day")))
            .withColumn("zoom", F.explode(F.array(*[F.lit(z) for z in zooms])))
            .withColumn("_tile", F.expr("substring(quadkey, 1, zoom)")))
    keys = ["zoom", "_start", "uid", "_tile"]
    lvl1 = base.groupBy(*keys, "lon", "lat").agg(
        F.min("chapter_id").alias("chapter_id"), F.sum("all_feats").alias("all_feats"))
    lvl2 = lvl1.groupBy(*keys).agg(
        F.min("chapter_id").alias("chapter_id"), F.sum("all_feats").alias("all_feats"),
        exact_mean("lon").alias("lon"), exact_mean("lat").alias("lat"))
    return lvl2.select(F.col("zoom").cast("int").alias("zoom"), "chapter_id",
                       dates.epoch_seconds(F.col("_start")).alias("timestamp"),
                       "all_feats", "lon", "lat")


def weekly_tile_summary(r: DataFrame, zooms=(8, 10)) -> DataFrame:
    """Per week (Monday start), mapper and zoom-8/zoom-10 tile."""
    return tile_summary(r, dates.week_start, list(zooms))


def daily_tile_summary(r: DataFrame, zoom: int = 10) -> DataFrame:
    """Per day, mapper and zoom-10 tile (no zoom column)."""
    return tile_summary(r, lambda d: d, [zoom]).drop("zoom")


def daily_points(r: DataFrame) -> DataFrame:
    """One point per fact row with its feature totals and day epoch."""
    return with_centroid_coords(r).select(
        "chapter_id", dates.epoch_seconds(F.col("_day")).alias("timestamp"),
        "all_feats", "amenities", "buildings", "highways", "lon", "lat")


def daily_bboxes(r: DataFrame) -> DataFrame:
    """One closed box ring per fact row with its feature totals."""
    return r.select(
        "chapter_id", dates.epoch_seconds(F.col("_day")).alias("timestamp"),
        "all_feats", "amenities", "buildings", "highways",
        geo.envelope_ring(F.col("min_lon"), F.col("min_lat"),
                          F.col("max_lon"), F.col("max_lat")).alias("geometry"))
