"""The daily fact table: one row per member, zoom-15 tile and day.

Pipeline::

    changesets ─ intake ─┐
    members ─ roster ────┴─ changeset_geometry ─┐
    planet_history ─ meaningful versions ───────┴─ changeset_totals
                       member_changesets (geometry ⋈ totals, diameter < 1000 km)
                       daily_rollup (group by uid, quadkey, _day) ─ snapshot ds=<date>

Shuffles: the history is shuffled once by ``changeset``; de-duplication and
the twelve counters reuse that partitioning. The per-changeset rows are
shuffled once by (uid, quadkey, _day); the sums, distinct points, sample ids
and tool histograms all reuse it.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapledger import config, schemas
from mapledger.functions import dates, geo, tags, wkb
from mapledger.operators import intake, pointset, roster

CUTOFF = "2015-01-01 00:00:00"
MAX_DIAMETER_KM = 1000.0
KEYS = ["uid", "quadkey", "_day"]
SAMPLE_IDS = 5


def changeset_geometry(changesets: DataFrame, members: DataFrame,
                       since: str = CUTOFF, zoom: int = 15, carry: tuple[str, ...] = ()) -> DataFrame:
    """Members' changesets created strictly after ``since``, with geometry.

    One row per distinct changeset id whose uid is in the valid roster:
    hashtags, editor, day, box centre, zoom-15 quadkey, box diagonal (km) and
    spherical box area (m², 0 for a flat box). A NULL box gives NULL geometry.
    ``carry`` names further columns of ``changesets`` to keep.
    """
    members_uid = roster.valid_roster(members).select("uid")
    # Only two tags are used: extract them before any shuffle so the tag map
    # (with comments of up to ~1,000 characters) never leaves the scan.
    cs = (changesets
          .where(F.col("created_at") > F.lit(since).cast("timestamp_ntz"))
          .select("id", "uid", "created_at", "num_changes", "min_lat", "min_lon", "max_lat", "max_lon", *carry,
                  tags.split_hashtags(tags.tag_value("tags", "hashtags")).alias("hashtags"),
                  tags.editor_name(tags.tag_value("tags", "created_by")).alias("created_by"))
          .join(members_uid, "uid", "left_semi"))
    cs = intake.distinct_by_key(cs, ["id"])
    lon, lat = geo.bbox_center(F.col("min_lon"), F.col("min_lat"), F.col("max_lon"), F.col("max_lat"))
    cs = geo.with_quadkey(cs.withColumns({"center_lon": lon, "center_lat": lat}),
                          "center_lon", "center_lat", zoom)
    return cs.select(
        "id", "uid", "hashtags", "created_by",
        dates.day_of(F.col("created_at")).alias("_day"),
        "num_changes",
        "center_lon", "center_lat", "quadkey",
        "min_lat", "min_lon", "max_lat", "max_lon",
        geo.great_circle_km(F.col("min_lon"), F.col("min_lat"),
                            F.col("max_lon"), F.col("max_lat")).alias("diameter"),
        geo.bbox_area_m2(F.col("min_lon"), F.col("min_lat"),
                         F.col("max_lon"), F.col("max_lat")).alias("area"),
        *carry,
    )


def meaningful_versions(history: DataFrame) -> DataFrame:
    """Element versions that matter for counting edits.

    Tagged elements, every way and relation, and nodes past version 1. An
    untagged new node is only geometry of some way and is not counted.
    """
    return history.where(
        (F.size("tags") > 0)
        | F.col("type").isin("way", "relation")
        | ((F.col("type") == "node") & (F.col("version") > 1)))


def element_flags(history: DataFrame) -> DataFrame:
    """Per version: the few facts the counters need, instead of the tag map.

    Computing the flags before any shuffle keeps the (large) tag maps out of
    the exchange: only ids and five booleans move between executors.
    """
    return history.select(
        "changeset", "id", "type", "version",
        F.coalesce(F.col("visible"), F.lit(True)).alias("visible"),
        (F.size("tags") > 0).alias("tagged"),
        tags.has_tag("tags", "highway").alias("has_highway"),
        tags.has_tag("tags", "building").alias("has_building"),
        tags.has_tag("tags", "amenity").alias("has_amenity"),
    )


def counted_in() -> F.Column:
    """An integer with a bit for each of the twelve counters that a version counts in."""
    v1 = F.col("version") == 1
    later = F.col("version") > 1
    tagged = F.col("tagged")
    node = F.col("type") == "node"
    visible = F.col("visible")
    hw, bd, am = F.col("has_highway"), F.col("has_building"), F.col("has_amenity")
    preds = {
        "new_highways": hw & v1, "new_buildings": bd & v1, "new_amenities": am & v1,
        "edited_highways": hw & later, "edited_buildings": bd & later,
        "edited_amenities": am & later,
        "edited_vertices": node & later & ~tagged & visible,
        "deleted_elements": ~visible,
        "deleted_nodes": ~visible & node,
        "edited_elements": later,
        "edited_features": later & tagged,
        "new_features": v1,
    }
    bits = [F.when(preds[name], 1 << i).otherwise(0) for i, name in enumerate(schemas.COUNTERS)]
    return functools.reduce(F.Column.bitwiseOR, bits)


def element_counters() -> list:
    """The twelve counters as ``count_if`` aggregates over ``counted_in``."""
    return [F.count_if(F.col("counted_in").bitwiseAND(1 << i) != 0).alias(name)
            for i, name in enumerate(schemas.COUNTERS)]


def changeset_totals(history: DataFrame, geometry: DataFrame) -> DataFrame:
    """Twelve element counters per member changeset.

    Only changesets with at least one meaningful version get a row.
    """
    return count_elements(element_flags(meaningful_versions(history)), geometry)


def count_elements(flags: DataFrame, geometry: DataFrame) -> DataFrame:
    """The counters, from the flags of meaningful element versions.

    History rows naming a changeset outside ``geometry`` are ignored; exact
    repeated versions count once.
    """
    # Looked up in a hash table of ids: a merge join would sort the whole history.
    ids = geometry.select(F.col("id").alias("changeset")).hint("shuffle_hash")
    # One number a version: removing repeats keeps a row of memory for every version.
    hist = (flags.select("changeset", "type", "id", "version", counted_in().alias("counted_in"))
            .join(ids, "changeset", "left_semi")
            .dropDuplicates(["changeset", "type", "id", "version"]))
    return hist.groupBy("changeset").agg(*element_counters())


def member_changesets(geometry: DataFrame, totals: DataFrame,
                      max_km: float = MAX_DIAMETER_KM) -> DataFrame:
    """Changesets with geometry and counters, diameter strictly below ``max_km``.

    The diameter test runs before the join so oversized and empty uploads
    never reach the shuffle; a NULL diameter (no box) drops the row.
    """
    kept = geometry.where(F.col("diameter") < max_km)
    return (kept.join(totals.withColumnRenamed("changeset", "id"), "id", "inner")
            .select(*geometry.columns, *schemas.COUNTERS))


def latest_snapshot_date(changesets: DataFrame) -> DataFrame:
    """One row: the date of the newest changeset, which names the snapshot."""
    return changesets.agg(F.to_date(F.max("created_at")).alias("latest_day"))


def snapshot_name(changesets: DataFrame) -> str:
    """The ``yyyy-MM-dd`` partition value of a snapshot of ``changesets``."""
    day = latest_snapshot_date(changesets).first()["latest_day"]
    if day is None:
        raise ValueError("no changesets: cannot name a snapshot")
    return day.isoformat() if isinstance(day, dt.date) else str(day)


def partition_by_group(member_cs: DataFrame, name: str | None = None, path: str | None = None) -> DataFrame:
    """Write per-changeset rows as a table bucketed by (uid, quadkey, _day).

    The rollup reads its input in four branches (sums, sample ids, tools,
    points). Writing the rows once into a bucketed table runs the upstream
    joins once, cuts the lineage (a lost executor re-reads the table), and gives every branch a scan that is already hash-partitioned by the group
    keys, so the aggregations and the joins back to the group rows need no
    further shuffle. Without ``name`` and ``path`` it is a table of its own in
    the shared checkpoint folder.
    """
    spark = member_cs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = name or f"rollup_stage_{uuid.uuid4().hex[:12]}"
    path = path or f"{config.checkpoint_root(spark)}/mapledger-stage/{name}"
    # Hash partitioning on the same keys and count puts exactly one bucket in
    # each task, so the write makes one file per bucket.
    (member_cs.repartition(n, *KEYS).write.mode("overwrite").bucketBy(n, *KEYS)
     .option("path", path).saveAsTable(name))
    return spark.table(name)


def daily_rollup(member_cs: DataFrame, members: DataFrame, ds: str,
                 hull_chunk: int = 1024, partitioned: bool = False) -> DataFrame:
    """Fact table rows per (uid, quadkey, _day) with roster columns and ``ds``.

    Counters and ``sum_edits`` are sums; ``total_changesets`` counts ids;
    ``arbitrary_changeset`` is the smallest id and ``sample_changeset_ids``
    the five smallest. ``hashtags`` concatenates the group's lists, ``tools``
    counts changesets per editor. The group's distinct centres give the WKB
    centroid (plain mean) and convex hull. ``km_to_university`` is the
    great-circle distance from the chapter's campus to the centroid.

    With ``partitioned`` the input is already partitioned by the group keys
    (see :func:`partition_by_group`).
    """
    # A fixed number of parts: merged ones would leave cores idle while the last hulls are computed.
    parts = int(member_cs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    m = member_cs if partitioned else member_cs.repartition(parts, *KEYS)

    sums = m.groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in schemas.COUNTERS],
        F.sum("num_changes").alias("sum_edits"),
        F.count("id").alias("total_changesets"),
        F.min("id").alias("arbitrary_changeset"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        # Summed as decimals: exact, so the total does not depend on row order.
        F.sum(F.col("area").cast("decimal(38,6)")).cast("double").alias("total_area"),
        F.flatten(F.collect_list(F.coalesce("hashtags", F.array().cast("array<string>"))))
        .alias("hashtags"),
    )

    # Five smallest ids: rank inside each group, keep five, then gather them.
    w = Window.partitionBy(*KEYS).orderBy("id")
    samples = (m.select(*KEYS, "id").withColumn("_rn", F.row_number().over(w))
               .where(F.col("_rn") <= SAMPLE_IDS)
               .groupBy(*KEYS).agg(F.sort_array(F.collect_list("id")).alias("sample_changeset_ids")))

    tools = (m.where(F.col("created_by").isNotNull())
             .groupBy(*KEYS, "created_by").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(*KEYS).agg(F.map_from_entries(
                 F.collect_list(F.struct("created_by", "_n"))).alias("tools")))

    pts = pointset.with_centroids(pointset.distinct_points(m, KEYS, "center_lon", "center_lat"), KEYS)
    hulls = pointset.convex_hulls(pts, KEYS, hull_chunk, carry=("centroid_lon", "centroid_lat"))

    valid = roster.valid_roster(members)
    g = (sums.join(samples, KEYS, "left")
         .join(tools, KEYS, "left")
         .join(hulls, KEYS, "left")
         .join(valid, "uid", "inner"))
    km = F.when(F.col("chapter_lon").isNotNull() & F.col("chapter_lat").isNotNull()
                & F.col("centroid_lon").isNotNull(),
                geo.great_circle_km(F.col("chapter_lon"), F.col("chapter_lat"),
                                    F.col("centroid_lon"), F.col("centroid_lat")))
    g = g.withColumn("centroid", wkb.wkb_point(F.col("centroid_lon"), F.col("centroid_lat")))
    return g.select(
        "_day", "quadkey", "centroid",
        "convex_hull",
        *ROLLUP_COUNTER_ORDER,
        "sum_edits", "arbitrary_changeset", "sample_changeset_ids", "total_changesets",
        "min_lon", "max_lon", "min_lat", "max_lat", "total_area", "tools", "hashtags",
        *schemas.MEMBER_COLUMNS,
        km.alias("km_to_university"),
        F.lit(ds).alias("ds"),
    )


# Counter order in the fact table.
ROLLUP_COUNTER_ORDER = [
    "new_highways", "new_buildings", "new_amenities",
    "edited_highways", "edited_buildings", "edited_amenities",
    "new_features", "edited_features", "edited_vertices",
    "edited_elements", "deleted_elements", "deleted_nodes",
]


def build_rollup(changesets: DataFrame, history: DataFrame, members: DataFrame,
                 ds: str | None = None) -> DataFrame:
    """Raw tables to fact table; ``ds`` defaults to the latest changeset date."""
    geom = changeset_geometry(changesets, members)
    totals = changeset_totals(history, geom)
    mcs = partition_by_group(member_changesets(geom, totals))
    return daily_rollup(mcs, members, ds or snapshot_name(changesets), partitioned=True)
