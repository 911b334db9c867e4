"""Entry points: each job as a function of (spark, root).

``root`` is a folder holding ``changesets.parquet``, ``planet_history.parquet``,
``members.parquet`` and ``countries.parquet``. Jobs downstream of the fact
table read the snapshot written by :func:`daily_rollup` for that folder.
Side outputs (quarantine, snapshots, exports) go under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapledger.operators import roster
from mapledger import config
from mapledger.plans import (analytics, elements, export, fact, geo_reports, intake, layers, publish, reports, rollup,
                             tiles, uploads)
from mapledger.sources import sinks, snapshot, tables


def outputs_dir(spark: SparkSession, root: str) -> str:
    """Folder for the report and layer files built from ``root``.

    Jobs that write a file compute their result once (a reliable checkpoint
    in the shared folder), write it, and return the same rows.
    """
    return f"{fact.snapshot_root(spark, root).rsplit('/', 1)[0]}/outputs"


# --- intake and validation -------------------------------------------------

def changeset_intake(spark: SparkSession, root: str) -> DataFrame:
    """Distinct changesets with a possible box; the rest is quarantined."""
    out = f"{fact.snapshot_root(spark, root).rsplit('/', 1)[0]}/quarantine/changesets"
    return intake.changeset_intake(tables.read_changesets(spark, root), out)


def roster_validation(spark: SparkSession, root: str) -> DataFrame:
    """Roster uids listed more than once, flagged when conflicting."""
    return intake.roster_validation(tables.read_members(spark, root))


def history_orphans(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose changeset is missing, per changeset."""
    return intake.history_orphans(tables.read_history(spark, root), tables.read_changesets(spark, root))


def changesets_without_history(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty changesets without any element version."""
    return intake.changesets_without_history(tables.read_changesets(spark, root),
                                             tables.read_history(spark, root))


def bbox_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly quality profile of all changesets."""
    return intake.bbox_quality_report(tables.read_changesets(spark, root))


# --- building the fact table -----------------------------------------------

def changeset_geometry(spark: SparkSession, root: str) -> DataFrame:
    cs, _hist, members = fact.inputs(spark, root)
    return rollup.changeset_geometry(cs, members)


def changeset_totals(spark: SparkSession, root: str) -> DataFrame:
    cs, hist, members = fact.inputs(spark, root)
    return rollup.changeset_totals(hist, rollup.changeset_geometry(cs, members))


def member_changesets(spark: SparkSession, root: str) -> DataFrame:
    cs, hist, members = fact.inputs(spark, root)
    geom = rollup.changeset_geometry(cs, members)
    return rollup.member_changesets(geom, rollup.changeset_totals(hist, geom))


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Build, write and register the snapshot; return its rows read back."""
    out, ds = fact.build_rollup(spark, root)
    return snapshot.read_snapshot(spark, out, ds)


def latest_snapshot_date(spark: SparkSession, root: str) -> DataFrame:
    return rollup.latest_snapshot_date(tables.read_changesets(spark, root))


def snapshot_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the written snapshot partition, read from storage."""
    out, ds = fact.ensure_rollup(spark, root)
    return (snapshot.read_snapshot(spark, out, ds).groupBy("ds")
            .agg(F.count(F.lit(1)).alias("row_count")))


def country_boundaries(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_boundaries(spark, root)


# --- timeline and map layers -----------------------------------------------

def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily timeline; also written as ``daily_activity.csv``."""
    df = layers.daily_activity(fact.report_rows(spark, root)).checkpoint()
    sinks.write_csv(df, f"{outputs_dir(spark, root)}/daily_activity.csv", ["day"])
    return df


def daily_activity_preview(spark: SparkSession, root: str) -> DataFrame:
    return layers.daily_activity_preview(fact.report_rows(spark, root))


def daily_chapter_activity(spark: SparkSession, root: str) -> DataFrame:
    """Chapter activity per day and tile; also written as a FeatureCollection."""
    df = layers.daily_chapter_activity(fact.report_rows(spark, root)).checkpoint()
    sinks.write_geojson(df, f"{outputs_dir(spark, root)}/daily_chapter_activity.geojson",
                        ["date", "chapter", "quadkey"])
    return df


def workshop_chapter_activity(spark: SparkSession, root: str) -> DataFrame:
    """Workshop chapter activity; also written as a FeatureCollection."""
    df = layers.workshop_chapter_activity(fact.report_rows(spark, root)).checkpoint()
    sinks.write_geojson(df, f"{outputs_dir(spark, root)}/workshop_chapter_activity.geojson",
                        ["date", "chapter", "mappers", "lon", "lat"])
    return df


def weekly_tile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly tile summaries; zooms 8 and 10 also written as GeoJSONSeq."""
    df = layers.weekly_tile_summary(fact.report_rows(spark, root)).checkpoint()
    for z in (8, 10):
        sinks.write_geojsonseq(df.where(F.col("zoom") == z).drop("zoom"),
                               f"{outputs_dir(spark, root)}/z{z}_weekly.geojsonseq")
    return df


def daily_tile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily zoom-10 tile summaries; also written as ``z10_daily`` GeoJSONSeq."""
    df = layers.daily_tile_summary(fact.report_rows(spark, root)).checkpoint()
    sinks.write_geojsonseq(df, f"{outputs_dir(spark, root)}/z10_daily.geojsonseq")
    return df


def daily_points(spark: SparkSession, root: str) -> DataFrame:
    """Per-row points; also written as ``z15_daily`` GeoJSONSeq."""
    df = layers.daily_points(fact.report_rows(spark, root)).checkpoint()
    sinks.write_geojsonseq(df, f"{outputs_dir(spark, root)}/z15_daily.geojsonseq")
    return df


def daily_bboxes(spark: SparkSession, root: str) -> DataFrame:
    """Per-row boxes; also written as ``z15_daily_bboxes`` GeoJSONSeq."""
    df = layers.daily_bboxes(fact.report_rows(spark, root)).checkpoint()
    sinks.write_geojsonseq(df, f"{outputs_dir(spark, root)}/z15_daily_bboxes.geojsonseq",
                           sinks.polygon_feature(df))
    return df


# --- reports on the fact table ---------------------------------------------

def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.dataset_profile(fact.rollup_snapshot(spark, root))


def chapter_engagement(spark: SparkSession, root: str) -> DataFrame:
    roster_rows = roster.valid_roster(tables.read_members(spark, root))
    return reports.chapter_engagement(roster_rows, fact.report_rows(spark, root))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.hashtag_counts(fact.report_rows(spark, root))


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Finished months; also written as JSON records (month in epoch ms)."""
    df = reports.monthly_activity(fact.report_rows(spark, root)).checkpoint()
    publish.monthly_json(df, f"{outputs_dir(spark, root)}/monthly_activity.json")
    return df


def recent_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Recent months per window; one JSON file per window."""
    df = reports.recent_monthly_activity(fact.report_rows(spark, root)).checkpoint()
    for days in (1200, 365):
        publish.monthly_json(df.where(F.col("window_days") == days).drop("window_days"),
                             f"{outputs_dir(spark, root)}/monthly_activity_{days}d.json")
    return df


def period_participation(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_participation(fact.report_rows(spark, root))


def period_object_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.period_object_breakdown(fact.report_rows(spark, root))


def top_chapters(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_chapters(fact.report_rows(spark, root))


def top_home_countries(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_home_countries(fact.report_rows(spark, root))


def edit_concentration(spark: SparkSession, root: str) -> DataFrame:
    return reports.edit_concentration(fact.report_rows(spark, root))


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_totals(fact.report_rows(spark, root))


def active_contributors(spark: SparkSession, root: str) -> DataFrame:
    return reports.active_contributors(fact.report_rows(spark, root))


def monthly_chapters_rolling(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_chapters_rolling(fact.report_rows(spark, root))


def monthly_mappers_rolling(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_mappers_rolling(fact.report_rows(spark, root))


def editor_tool_usage(spark: SparkSession, root: str) -> DataFrame:
    return reports.editor_tool_usage(fact.report_rows(spark, root))


def hashtag_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.hashtag_monthly_trend(fact.report_rows(spark, root))


def mapper_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.mapper_activity_summary(fact.report_rows(spark, root))


def chapter_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return reports.chapter_leaderboard(fact.report_rows(spark, root))


def top_mappers_per_chapter(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_mappers_per_chapter(fact.report_rows(spark, root))


def cohort_monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_monthly_retention(fact.report_rows(spark, root))


def chapter_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.chapter_monthly_activity(fact.report_rows(spark, root))


def campus_distance_by_chapter(spark: SparkSession, root: str) -> DataFrame:
    return reports.campus_distance_by_chapter(fact.report_rows(spark, root))


def approx_daily_mappers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_daily_mappers(fact.report_rows(spark, root))


# --- reports on fact rows tagged with their edited country -----------------

def geo_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows joined to the countries containing their centroids.

    They are stored with the snapshot, so reports read them without testing
    points against polygons again.
    """
    def tag() -> DataFrame:
        rows = fact.report_rows(spark, root).drop("convex_hull", "sample_changeset_ids", "tools", "hashtags")
        return geo_reports.geo_rows(rows, tables.read_boundaries(spark, root))

    return snapshot.stored_once(spark, fact.version_path(spark, root, "edit_countries", "countries"), tag)


def tag_edit_countries(spark: SparkSession, root: str) -> DataFrame:
    return geo_rows(spark, root).select(*geo_reports.ROW_KEY, *geo_reports.EDIT_COLS)


def top_edited_countries(spark: SparkSession, root: str) -> DataFrame:
    """Top countries per recent month; also written as nested JSON."""
    df = geo_reports.top_edited_countries(geo_rows(spark, root)).checkpoint()
    publish.top_countries_json(df, f"{outputs_dir(spark, root)}/top_edited_countries.json")
    return df


def top_country_chapters(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.top_country_chapters(geo_rows(spark, root))


def median_campus_distance(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.median_campus_distance(geo_rows(spark, root))


def monthly_gender_activity(spark: SparkSession, root: str) -> DataFrame:
    """Also written as ``monthly_gender_activity.csv`` with a header."""
    df = geo_reports.monthly_gender_activity(geo_rows(spark, root)).checkpoint()
    sinks.write_csv(df, f"{outputs_dir(spark, root)}/monthly_gender_activity.csv", ["month", "gender"])
    return df


def monthly_gender_mappers_pivot(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.monthly_gender_mappers_pivot(geo_rows(spark, root))


def gender_totals(spark: SparkSession, root: str) -> DataFrame:
    """Also written as ``gender_totals.csv`` with a header."""
    df = geo_reports.gender_totals(geo_rows(spark, root)).checkpoint()
    sinks.write_csv(df, f"{outputs_dir(spark, root)}/gender_totals.csv", ["gender"])
    return df


def continent_daily_mappers(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.continent_daily_mappers(geo_rows(spark, root))


def continent_cumulative_features(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.continent_cumulative_features(geo_rows(spark, root))


def edits_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Also written as ``edits_per_country.csv`` with a header."""
    df = geo_reports.edits_per_country(geo_rows(spark, root)).checkpoint()
    sinks.write_csv(df, f"{outputs_dir(spark, root)}/edits_per_country.csv", ["edit_A3"])
    return df


def country_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.country_monthly_activity(geo_rows(spark, root))


def home_vs_edit_country(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.home_vs_edit_country(geo_rows(spark, root))


def approx_campus_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return geo_reports.approx_campus_distance_quantiles(geo_rows(spark, root))


# --- tiles, exports and snapshots --------------------------------------------

def _tile_assignments(spark: SparkSession, root: str) -> DataFrame:
    r = fact.report_rows(spark, root)
    return tiles.tile_assignments(layers.weekly_tile_summary(r), layers.daily_tile_summary(r),
                                  layers.daily_points(r), layers.daily_bboxes(r))


def tile_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Write tile assignments by layer and zoom, then summarise per tile."""
    out = f"{fact.snapshot_root(spark, root).rsplit('/', 1)[0]}/tiles"
    (_tile_assignments(spark, root).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("layer", "z").parquet(out))
    written = spark.read.parquet(out).withColumn("z", F.col("z").cast("int"))
    return tiles.tile_pyramid(written).select("layer", "z", "x", "y", "features", "all_feats")


def merge_tile_layers(spark: SparkSession, root: str) -> DataFrame:
    return tiles.merge_tile_layers(tiles.tile_pyramid(_tile_assignments(spark, root)))


def export_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Write all dashboard files from the snapshot; return the manifest."""
    out = f"{fact.snapshot_root(spark, root).rsplit('/', 1)[0]}/dashboard"
    return export.export_dashboard(spark, fact.report_rows(spark, root), out)


def publish_site(spark: SparkSession, root: str, ds: str = "2024-06-09", out: str | None = None) -> DataFrame:
    """Publish the stored snapshot of day ``ds`` to a folder; (ds, file, records).

    The snapshot is built only if it isn't stored yet. Its rows with coordinates
    and countries are kept as well, so publishing again only writes the files.
    """
    base = fact.outputs_root(spark, root)

    def copy() -> DataFrame:
        stored = snapshot.read_snapshot(spark, fact.ensure_snapshot(spark, root, ds, "site-snapshots"), ds)
        return fact.with_centroid_coords(fact.with_totals(fact.located(stored)))

    r = snapshot.stored_once(spark, fact.version_path(spark, root, f"site-rows/{ds}"), copy)
    geo = snapshot.stored_once(spark, fact.version_path(spark, root, f"site-countries/{ds}", "countries"),
                               lambda: geo_reports.geo_rows(r, tables.read_boundaries(spark, root)))
    return export.publish_site(spark, r, geo, ds, out or f"{base}/site")


def sql_relations(spark: SparkSession, root: str) -> DataFrame:
    """Create the relations for SQL users and describe each by a query on it."""
    snapshot_series_counts(spark, root)
    names = fact.create_relations(spark, root)
    return spark.sql("\nUNION ALL\n".join(
        f"SELECT '{n}' AS relation, count(*) AS row_count, count(DISTINCT uid) AS mappers, max(_day) AS latest_day FROM {n}" for n in names))


def decode_rollup_geometry(spark: SparkSession, root: str) -> DataFrame:
    return export.decode_rollup_geometry(fact.rollup_snapshot(spark, root))


def snapshot_series_counts(spark: SparkSession, root: str,
                           days=("2024-10-06", "2024-10-13", "2024-10-20")) -> DataFrame:
    """Three weekly full snapshots in one partitioned table, counted per ds.

    Each snapshot holds the changesets created before its day ends and is a
    partition of its own (rewriting it replaces only it); the table is read
    back with all partitions.
    """
    for d in days:
        out = fact.ensure_snapshot(spark, root, d)
    allp = snapshot.read_snapshot(spark, out).where(F.col("ds").isin(*days))
    return (allp.groupBy("ds").agg(F.count(F.lit(1)).alias("row_count"),
                                   F.sum(F.col("new_features") + F.col("edited_features")).alias("all_feats")))


# --- analyses ------------------------------------------------------------------

def active_tile_regions(spark: SparkSession, root: str) -> DataFrame:
    return analytics.active_tile_regions(fact.report_rows(spark, root))


def co_mapping_groups(spark: SparkSession, root: str) -> DataFrame:
    return analytics.co_mapping_groups(fact.report_rows(spark, root))


def hotspot_clusters(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hotspot_clusters(fact.report_rows(spark, root))


def approx_hashtag_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    config.ship_package(spark)
    return analytics.approx_hashtag_heavy_hitters(fact.report_rows(spark, root))


def contributor_churn_model(spark: SparkSession, root: str) -> DataFrame:
    return analytics.contributor_churn_model(fact.report_rows(spark, root))


def changeset_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return analytics.changeset_anomaly_scores(
        fact.stored_member_changesets(spark, root).drop("closed_at"), tables.read_changesets(spark, root))


def campaign_results(spark: SparkSession, root: str) -> DataFrame:
    return uploads.campaign_results(fact.stored_member_changesets(spark, root), tables.read_members(spark, root))


def refresh_changes(spark: SparkSession, root: str, published: str = "2024-06-09", refreshed: str = "2024-10-20") -> DataFrame:
    """Days that a refresh changes, compared with what was published earlier."""
    return uploads.refresh_changes(fact.stored_member_changesets(spark, root), published, refreshed)


# --- what becomes of mapped elements -------------------------------------------

def feature_survival(spark: SparkSession, root: str) -> DataFrame:
    cs, hist, members = fact.inputs(spark, root)
    return elements.feature_survival(hist, rollup.changeset_geometry(cs, members), members)


def mapped_road_km(spark: SparkSession, root: str) -> DataFrame:
    cs, hist, members = fact.inputs(spark, root)
    return elements.mapped_road_km(hist, rollup.changeset_geometry(cs, members), members)


def duplicate_amenities(spark: SparkSession, root: str) -> DataFrame:
    return elements.duplicate_amenities(tables.read_history(spark, root))


def standing_features(spark: SparkSession, root: str) -> DataFrame:
    """Members' features as they stand today; also written as GeoJSONSeq."""
    cs, hist, members = fact.inputs(spark, root)
    df = elements.standing_features(hist, rollup.changeset_geometry(cs, members), members).checkpoint()
    sinks.write_geojsonseq(df, f"{outputs_dir(spark, root)}/standing_features.geojsonseq", sinks.line_feature(df))
    return df


def volunteer_hours(spark: SparkSession, root: str) -> DataFrame:
    return elements.volunteer_hours(tables.read_history(spark, root), tables.read_members(spark, root))


# --- streaming ingest --------------------------------------------------------------

def _stream_dirs(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Output and checkpoint folder, kept while input files are only added."""
    from mapledger.streaming import sources
    base = fact.snapshot_root(spark, root).rsplit("/", 1)[0]
    state = sources.state_folder(spark, f"{base}/streams/{name}")
    return f"{state}/out", f"{state}/checkpoint"


def stream_changeset_intake(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming intake over all available files; return accepted rows."""
    from mapledger.streaming import intake as stream_intake
    out, ck = _stream_dirs(spark, root, "changeset_intake")
    stream_intake.run_changeset_intake(spark, tables.table_path(root, "changesets"), out, ck)
    return stream_intake.read_accepted(spark, out)


def _incremental(spark: SparkSession, root: str):
    from mapledger.streaming import rollup as stream_rollup
    config.ship_package(spark)
    # Changesets are matched to the roster as they arrive: a changed roster needs them all again.
    roster_version = snapshot.input_version(spark, [tables.table_path(root, "members")])
    out, ck = _stream_dirs(spark, root, f"rollup/{stream_rollup.LAYOUT}-{roster_version}")
    return stream_rollup.run_incremental_rollup(
        spark, tables.table_path(root, "changesets"), tables.table_path(root, "planet_history"),
        tables.read_members(spark, root), out, ck)


def stream_member_changesets(spark: SparkSession, root: str) -> DataFrame:
    return _incremental(spark, root).member_changesets()


def stream_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _incremental(spark, root).facts()


def stream_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return _incremental(spark, root).daily_activity()


def stream_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return _incremental(spark, root).hashtag_counts()


def mapper_streaks(spark: SparkSession, root: str) -> DataFrame:
    return reports.mapper_streaks(fact.report_rows(spark, root))


def chapter_tile_overlap(spark: SparkSession, root: str) -> DataFrame:
    return reports.chapter_tile_overlap(fact.report_rows(spark, root))


def chapter_index(spark: SparkSession, root: str) -> DataFrame:
    """Chapters with their descriptive columns; also written as JSONP."""
    df = reports.chapter_index(fact.report_rows(spark, root)).checkpoint()
    publish.chapter_index_jsonp(df, f"{outputs_dir(spark, root)}/chapters.js")
    return df
