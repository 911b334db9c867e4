"""Dashboard export: every dashboard file from one snapshot, read once.

The snapshot rows are persisted once and feed all outputs. Each output is
computed once: small ones are kept for the count, layers are counted as lines of
what was written. The counts form the manifest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from mapledger.functions import wkb
from mapledger.plans import geo_reports, layers, publish, reports, tiles
from mapledger.sources import sinks


def write_counted(df: DataFrame, path: str, write: Callable[[DataFrame, str], None]) -> int:
    """Write an output and return how many records it has."""
    if path.endswith("seq"):
        write(df, path)
        return df.sparkSession.read.text(path).count()
    kept = df.checkpoint()
    write(kept, path)
    return kept.count()


def publish_site(spark: SparkSession, r: DataFrame, geo: DataFrame, ds: str, out: str) -> DataFrame:
    """Write all files of the dashboard site for the snapshot of day ``ds``.

    ``r`` has the snapshot's rows, ``geo`` the same with the country they lie in.
    Reports end with that day. Returns (ds, file, records); each file replaces
    an earlier one of its name once it is complete.
    """
    months = reports.monthly_activity(r, ds).checkpoint()

    def recent(days: int) -> DataFrame:
        return reports.recent_months(months, ds, (days,)).drop("window_days")

    boxes = layers.daily_bboxes(r)
    pairs = tiles.tile_assignments(layers.weekly_tile_summary(r), layers.daily_tile_summary(r), layers.daily_points(r), boxes)
    top = geo_reports.top_edited_countries(geo, ds).checkpoint()
    files = [
        ("daily_activity.csv", layers.daily_activity(r), lambda df, p: sinks.write_csv(df, p, ["day"])),
        ("daily_chapter_activity.geojson", layers.daily_chapter_activity(r), lambda df, p: sinks.write_geojson(df, p, ["date", "chapter", "quadkey"])),
        ("monthly_activity_all_time.json", months, publish.monthly_json),
        ("monthly_activity_last_1200_days.json", recent(1200), publish.monthly_json),
        ("monthly_activity_last_year.json", recent(365), publish.monthly_json),
        ("top_edited_countries.json", top.select("month").distinct(), lambda _, p: publish.top_countries_json(top, p)),
        ("chapters_and_uids.jsonp", reports.chapter_index(r), publish.chapter_index_jsonp),
        ("tiles", tiles.merge_tile_layers(tiles.tile_pyramid(pairs)), lambda df, p: sinks.write_folder(df.select(sinks.json_records(df)), p)),
    ]
    manifest = [(ds, name, write_counted(df, f"{out.rstrip('/')}/{name}", write)) for name, df, write in files]
    return spark.createDataFrame(manifest, "ds string, file string, records bigint")


def export_dashboard(spark: SparkSession, r: DataFrame, out: str) -> DataFrame:
    """Write the dashboard files under ``out``; return (file, records)."""
    r = r.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        weekly = layers.weekly_tile_summary(r)
        outputs = [
            ("daily_activity.csv", layers.daily_activity(r),
             lambda df, p: sinks.write_csv(df, p, ["day"])),
            ("daily_chapter_activity.geojson", layers.daily_chapter_activity(r),
             lambda df, p: sinks.write_geojson(df, p, ["date", "chapter", "quadkey"])),
            ("z8_weekly.geojsonseq", weekly.where(F.col("zoom") == 8).drop("zoom"), sinks.write_geojsonseq),
            ("z10_weekly.geojsonseq", weekly.where(F.col("zoom") == 10).drop("zoom"), sinks.write_geojsonseq),
            ("z10_daily.geojsonseq", layers.daily_tile_summary(r), sinks.write_geojsonseq),
            ("z15_daily.geojsonseq", layers.daily_points(r), sinks.write_geojsonseq),
            ("z15_daily_bboxes.geojsonseq", layers.daily_bboxes(r),
             lambda df, p: sinks.write_geojsonseq(df, p, sinks.polygon_feature(df))),
        ]
        manifest = [(name, write_counted(df, f"{out.rstrip('/')}/{name}", write)) for name, df, write in outputs]
    finally:
        r.unpersist()
    return spark.createDataFrame(manifest, "file string, records bigint")


def decode_rollup_geometry(rollup_rows: DataFrame) -> DataFrame:
    """Centroid coordinates and hull shape decoded from the snapshot's WKB."""
    h = F.col("convex_hull")
    kind = wkb.wkb_type(h)
    verts = (F.when(kind == wkb.WKB_POINT, F.lit(1))
             .when(kind == wkb.WKB_LINESTRING, wkb.wkb_count_at(h, 5))
             .when(kind == wkb.WKB_POLYGON, wkb.wkb_count_at(h, 9) - 1))
    return rollup_rows.select(
        "uid", "quadkey", "_day",
        wkb.wkb_point_lon(F.col("centroid")).alias("lon"),
        wkb.wkb_point_lat(F.col("centroid")).alias("lat"),
        F.when(kind == wkb.WKB_POINT, "point").when(kind == wkb.WKB_LINESTRING, "line")
        .when(kind == wkb.WKB_POLYGON, "polygon").alias("hull_kind"),
        verts.cast("int").alias("hull_vertices"))
