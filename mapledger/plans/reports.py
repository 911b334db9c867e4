"""Reports on the fact-table rows ``r`` (located rows with per-row totals).

Conventions: a "mapper" is a distinct uid; chapters are counted by name
(exact text, NULL names skipped) unless a report says by id. Months are
labelled with their 15th day (``dates.mid_month``) or their first day
(``dates.month_start``) as each report states. Reporting periods are
half-open: ``start <= _day < end``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapledger.functions import dates
from mapledger.operators import stats
from mapledger.operators.windows import rolling_mean
from mapledger.plans.fact import with_centroid_coords

AS_OF = "2024-10-20"
PERIOD = ("2024-01-01", "2024-08-18")

def mappers():
    """Distinct uids."""
    return F.count_distinct("uid")


def chapter_names():
    """Distinct chapter names; NULL names are not counted."""
    return F.count_distinct("chapter")


def _in_period(r: DataFrame, start: str, end: str) -> DataFrame:
    return r.where((F.col("_day") >= F.lit(start).cast("date")) & (F.col("_day") < F.lit(end).cast("date")))


def dataset_profile(rollup_rows: DataFrame) -> DataFrame:
    """Rows, latest day and NULL centroids over all rows; mappers and chapter
    names among rows with a centroid. One pass, no join."""
    has = F.col("centroid").isNotNull()
    return rollup_rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("_day").alias("latest_day"),
        F.count_if(~has).alias("null_centroids"),
        F.count_distinct(F.when(has, F.col("uid"))).alias("mappers"),
        F.count_distinct(F.when(has, F.col("chapter"))).alias("chapters"))


def hashtag_counts(r: DataFrame) -> DataFrame:
    """Occurrences of each exact hashtag text, most used first."""
    return (r.select(F.explode("hashtags").alias("hashtag"))
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), "hashtag"))


def monthly_activity(r: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per finished month (15th label): new and edited sums, users, chapters."""
    first = F.trunc(F.lit(as_of).cast("date"), "month")
    return (r.where(F.col("_day") < first)
            .groupBy(dates.mid_month(F.col("_day")).alias("month"))
            .agg(*[F.sum(c).alias(c) for c in
                   ["new_buildings", "new_highways", "new_amenities",
                    "edited_buildings", "edited_highways", "edited_amenities"]],
                 mappers().alias("users"), chapter_names().alias("chapters")))


def recent_months(monthly: DataFrame, as_of: str = AS_OF, windows=(1200, 365)) -> DataFrame:
    """Rows of ``monthly_activity`` for months after ``first_of_month(as_of) - days``, per window."""
    first = F.trunc(F.lit(as_of).cast("date"), "month")
    win = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days")
    return (monthly.select(win, "*")
            .where(F.col("month") > F.date_sub(first, F.col("window_days")))
            .withColumn("window_days", F.col("window_days").cast("int")))


def recent_monthly_activity(r: DataFrame, as_of: str = AS_OF, windows=(1200, 365)) -> DataFrame:
    """The monthly activity of recent months, per window."""
    return recent_months(monthly_activity(r, as_of), as_of, windows)


def period_participation(r: DataFrame, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Mappers and chapter names in the period, and mappers whose first day
    in all of ``r`` falls in it.

    A uid has one roster row, hence one chapter, so one grouping by
    (uid, chapter) feeds all three counts in a single pass.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    inp = (F.col("_day") >= lo) & (F.col("_day") < hi)
    per_uid = r.groupBy("uid", "chapter").agg(F.min("_day").alias("_first"),
                                              F.max(inp.cast("int")).alias("_active"))
    active = F.col("_active") == 1
    return per_uid.agg(
        F.count_distinct(F.when(active, F.col("uid"))).alias("mappers"),
        F.count_distinct(F.when(active, F.col("chapter"))).alias("chapters"),
        F.count_distinct(F.when((F.col("_first") >= lo) & (F.col("_first") < hi), F.col("uid")))
        .alias("first_time_mappers"))


def period_object_breakdown(r: DataFrame, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """New and edited objects in the period by category; ``other`` is the
    kind's features minus its three categories (categories overlap)."""
    p = _in_period(r, start, end)
    cols = [f"{k}_{c}" for k in ("new", "edited") for c in ("buildings", "highways", "amenities", "features")]
    s = p.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])
    rows = []
    for kind in ("new", "edited"):
        for cat in ("buildings", "highways", "amenities"):
            rows.append(f"'{kind}', '{cat}', {kind}_{cat}")
        rows.append(f"'{kind}', 'other', {kind}_features - {kind}_buildings - {kind}_highways - {kind}_amenities")
    return s.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) AS (kind, category, objects)")


def _top(df: DataFrame, metric: str, tie: str, k: int) -> DataFrame:
    return df.orderBy(F.desc(metric), F.asc(tie)).limit(k)


def top_chapters(r: DataFrame, start: str = PERIOD[0], end: str = PERIOD[1], k: int = 5) -> DataFrame:
    """The ``k`` chapter names with most features in the period."""
    g = (_in_period(r, start, end).where(F.col("chapter").isNotNull()).groupBy("chapter")
         .agg(mappers().alias("Mappers"),
              *[F.sum(c).alias(c) for c in ["new_features", "edited_features", "sum_edits", "all_feats",
                                             "highways", "buildings", "amenities"]]))
    return _top(g, "all_feats", "chapter", k)


def top_home_countries(r: DataFrame, start: str = PERIOD[0], end: str = PERIOD[1], k: int = 15) -> DataFrame:
    """The ``k`` roster home countries with most new features in the period."""
    g = (_in_period(r, start, end).where(F.col("country").isNotNull()).groupBy("country")
         .agg(*[F.sum(c).alias(c) for c in ["new_features", "new_buildings", "new_highways",
                                            "new_amenities", "edited_features"]],
              chapter_names().alias("chapters"), mappers().alias("mappers")))
    return _top(g, "new_features", "country", k)


def edit_concentration(r: DataFrame, start: str = PERIOD[0], end: str = PERIOD[1]) -> DataFrame:
    """Map points of the period: colour by new features, size ``ln(1 + all_feats)``."""
    return with_centroid_coords(_in_period(r, start, end)).select(
        "uid", "quadkey", "_day", "lon", "lat", "new_features",
        F.log1p(F.col("all_feats").cast("double")).alias("marker_size"))


def monthly_totals(r: DataFrame) -> DataFrame:
    """All months (15th label): new features by category, edited features,
    chapter names and mappers."""
    return (r.groupBy(dates.mid_month(F.col("_day")).alias("month"))
            .agg(*[F.sum(c).alias(c) for c in ["new_features", "new_buildings", "new_highways",
                                               "new_amenities", "edited_features"]],
                 chapter_names().alias("chapters"), mappers().alias("mappers")))


def active_contributors(r: DataFrame, start: str = PERIOD[0], end: str = PERIOD[1],
                        min_days: int = 42) -> DataFrame:
    """Mappers with at least ``min_days`` distinct days, and how many of
    them have a row in the period."""
    inp = (F.col("_day") >= F.lit(start).cast("date")) & (F.col("_day") < F.lit(end).cast("date"))
    per_uid = r.groupBy("uid").agg(F.count_distinct("_day").alias("_days"),
                                   F.max(inp.cast("int")).alias("_in_period"))
    active = per_uid.where(F.col("_days") >= min_days)
    return active.agg(F.count(F.lit(1)).alias("active_contributors"),
                      F.coalesce(F.sum("_in_period"), F.lit(0)).cast("long").alias("active_in_period"))


def monthly_chapters_rolling(r: DataFrame, n: int = 7) -> DataFrame:
    """Chapter names per month with an ``n``-month rolling mean."""
    m = r.groupBy(dates.mid_month(F.col("_day")).alias("month")).agg(chapter_names().alias("chapters"))
    return m.select("month", "chapters", rolling_mean("chapters", "month", n).alias("chapters_rolling_7"))


def monthly_mappers_rolling(r: DataFrame, n: int = 7) -> DataFrame:
    """Mappers per month with an ``n``-month rolling mean."""
    m = r.groupBy(dates.mid_month(F.col("_day")).alias("month")).agg(mappers().alias("mappers"))
    return m.select("month", "mappers", rolling_mean("mappers", "month", n).alias("mappers_rolling_7"))


def editor_tool_usage(r: DataFrame) -> DataFrame:
    """Member changesets per month and editor, merged from per-row tool maps."""
    return (r.select(dates.month_start(F.col("_day")).alias("month_start"),
                     F.explode("tools").alias("editor", "n"))
            .groupBy("month_start", "editor").agg(F.sum("n").alias("changesets"))
            .where(F.col("changesets") > 0))


def hashtag_monthly_trend(r: DataFrame) -> DataFrame:
    """Per month and hashtag: occurrences and distinct mappers."""
    return (r.select(dates.month_start(F.col("_day")).alias("month_start"), "uid",
                     F.explode("hashtags").alias("hashtag"))
            .groupBy("month_start", "hashtag")
            .agg(F.count(F.lit(1)).alias("occurrences"), mappers().alias("mappers")))


def mapper_activity_summary(r: DataFrame) -> DataFrame:
    """Per mapper: first and last day, active days, tiles, changesets, sums."""
    return r.groupBy("uid").agg(
        F.min("chapter_id").alias("chapter_id"),
        F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
        F.count_distinct("_day").alias("active_days"),
        F.count_distinct("quadkey").alias("tiles"),
        F.sum("total_changesets").alias("changesets"),
        F.sum("all_feats").alias("all_feats"), F.sum("sum_edits").alias("sum_edits"))


def chapter_leaderboard(r: DataFrame) -> DataFrame:
    """Chapter ids ranked by features (ties share a rank, gaps follow)."""
    g = r.groupBy("chapter_id").agg(F.min("chapter").alias("chapter"), mappers().alias("mappers"),
                                    F.sum("all_feats").alias("all_feats"),
                                    F.sum("sum_edits").alias("sum_edits"))
    # One row per chapter id: a single ordered window over a small table.
    return g.withColumn("rank", F.rank().over(Window.orderBy(F.desc("all_feats"))).cast("int"))


def top_mappers_per_chapter(r: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` mappers with most features in each chapter id."""
    g = r.groupBy("chapter_id", "uid").agg(F.sum("all_feats").alias("all_feats"))
    top = stats.first_within_group(g, ["chapter_id"], [F.desc("all_feats"), F.asc("uid")], k)
    return top.select("chapter_id", F.col("place").cast("int").alias("place"), "uid", "all_feats")


def cohort_monthly_retention(r: DataFrame) -> DataFrame:
    """Cohorts by month of first edit; active cohort members per later month."""
    months = r.select("uid", dates.month_start(F.col("_day")).alias("month")).distinct()
    cohorts = months.groupBy("uid").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    act = (months.join(cohorts, "uid").groupBy("cohort", since.alias("months_since"))
           .agg(F.count_distinct("uid").alias("active_mappers")))
    return act.join(sizes, "cohort").select("cohort", "months_since", "active_mappers", "cohort_size")


def chapter_monthly_activity(r: DataFrame) -> DataFrame:
    """Per month and chapter id: mappers, changesets, edits and features."""
    return (r.groupBy(dates.month_start(F.col("_day")).alias("month_start"), "chapter_id")
            .agg(mappers().alias("mappers"), F.sum("total_changesets").alias("changesets"),
                 *[F.sum(c).alias(c) for c in ["sum_edits", "all_feats", "buildings", "highways", "amenities"]]))


def chapter_engagement(roster: DataFrame, r: DataFrame) -> DataFrame:
    """Per roster chapter id: members, members who ever edited, their share."""
    editors = r.select("uid").distinct().withColumn("_edits", F.lit(1))
    m = roster.select("chapter_id", "uid").distinct().join(editors, "uid", "left")
    return (m.groupBy("chapter_id")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.count("_edits").alias("editing_members"))
            .withColumn("editing_share", F.col("editing_members") / F.col("members")))


def campus_distance_by_chapter(r: DataFrame, local_km: float = 50.0) -> DataFrame:
    """Per chapter id: rows with a campus distance, exact median, local share."""
    d = r.where(F.col("km_to_university").isNotNull())
    counts = d.groupBy("chapter_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg((F.col("km_to_university") < local_km).cast("double")).alias("local_share"))
    med = stats.exact_median(d, ["chapter_id"], "km_to_university", "median_km")
    return counts.join(med, "chapter_id").select("chapter_id", "row_count", "median_km", "local_share")


def approx_daily_mappers(r: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct mappers per day (relative sd ``rsd``)."""
    return r.groupBy(F.col("_day").alias("day")).agg(
        F.approx_count_distinct("uid", rsd).alias("mappers_estimate"))


def mapper_streaks(r: DataFrame) -> DataFrame:
    """Per mapper: runs of consecutive active days (gaps and islands).

    Consecutive days minus their rank within the mapper give the same anchor
    date, so each run is one (uid, anchor) group. The window is per mapper
    over distinct days, which the calendar bounds. ``current_streak`` is the
    run ending on the snapshot's latest day, 0 if the mapper was not active
    then.
    """
    days = r.select("uid", "_day").distinct()
    w = Window.partitionBy("uid").orderBy("_day")
    anchored = days.withColumn("_anchor", F.date_sub("_day", F.row_number().over(w).cast("int")))
    runs = anchored.groupBy("uid", "_anchor").agg(F.count(F.lit(1)).alias("_len"), F.max("_day").alias("_end"))
    latest = r.agg(F.max("_day")).first()[0]
    per_uid = runs.groupBy("uid").agg(
        F.count(F.lit(1)).alias("streaks"), F.max("_len").alias("longest_streak"),
        F.max_by("_len", "_end").alias("_last_len"), F.max("_end").alias("last_day"))
    return (per_uid
            .select("uid", "streaks", "longest_streak", "last_day",
                    F.when(F.col("last_day") == F.lit(latest), F.col("_last_len"))
                    .otherwise(F.lit(0)).cast("long").alias("current_streak")))


def chapter_tile_overlap(r: DataFrame, zoom: int = 12) -> DataFrame:
    """Tiles at ``zoom`` edited by more than one chapter id, to spot chapters
    mapping the same area: chapters, mappers, rows and features per tile."""
    t = r.withColumn("tile", F.substring("quadkey", 1, zoom))
    return (t.groupBy("tile").agg(F.count_distinct("chapter_id").alias("chapters"),
                                  F.count_distinct("uid").alias("mappers"),
                                  F.count(F.lit(1)).alias("row_count"),
                                  F.sum("all_feats").alias("all_feats"))
            .where(F.col("chapters") > 1))


def chapter_index(r: DataFrame) -> DataFrame:
    """One row per chapter id with its descriptive columns, sorted by name.

    The row kept for a chapter id is the one of its latest day, highest uid
    (a deterministic pick, as the roster may differ between members).
    """
    pick = F.max_by(F.struct("chapter", "city", "country", "university"),
                    F.struct("_day", "uid"))
    return (r.groupBy("chapter_id").agg(pick.alias("_c"))
            .select(F.col("_c.chapter").alias("chapter"), "chapter_id", F.col("_c.city").alias("city"),
                    F.col("_c.country").alias("country"), F.col("_c.university").alias("university"),
                    F.col("_c.chapter").alias("Chapter Name"))
            .orderBy(F.asc_nulls_last("chapter"), "chapter_id"))
