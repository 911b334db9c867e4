"""Every job whose result plain SQL can state, checked against DuckDB."""

import duckdb
import pytest

from mapledger.plans import duckdb_sql, jobs

from compare import assert_same_rows

TABLES = ["changesets", "planet_history", "members", "countries"]

CHECKED = [
    "changeset_intake", "roster_validation", "history_orphans", "changesets_without_history",
    "bbox_quality_report", "changeset_geometry", "changeset_totals", "member_changesets",
    "latest_snapshot_date", "snapshot_row_count", "dataset_profile", "daily_activity",
    "daily_activity_preview", "daily_chapter_activity", "workshop_chapter_activity",
    "weekly_tile_summary", "daily_tile_summary", "daily_points", "hashtag_counts",
    "monthly_activity", "recent_monthly_activity", "period_participation", "period_object_breakdown",
    "top_chapters", "top_home_countries", "edit_concentration", "monthly_totals",
    "active_contributors", "monthly_chapters_rolling", "monthly_mappers_rolling", "editor_tool_usage",
    "hashtag_monthly_trend", "mapper_activity_summary", "chapter_leaderboard",
    "top_mappers_per_chapter", "cohort_monthly_retention", "chapter_monthly_activity",
    "chapter_engagement", "campus_distance_by_chapter", "tag_edit_countries", "top_edited_countries",
    "top_country_chapters", "median_campus_distance", "monthly_gender_activity", "gender_totals",
    "continent_daily_mappers", "continent_cumulative_features", "edits_per_country",
    "country_monthly_activity", "home_vs_edit_country", "mapper_streaks", "chapter_tile_overlap",
    "tile_pyramid", "merge_tile_layers", "export_dashboard", "snapshot_series_counts",
    "chapter_index", "campaign_results", "refresh_changes", "feature_survival", "mapped_road_km", "duplicate_amenities",
    "sql_relations", "standing_features", "volunteer_hours",
]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, data_dir, dataset, name):
    folder = f"{data_dir}/{dataset}"
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    expected = _duck(folder).execute(getattr(duckdb_sql, name.upper())).fetchall()
    assert_same_rows(got, expected)
