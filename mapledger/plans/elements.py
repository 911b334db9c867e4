"""Analyses of the element history: what becomes of features after their upload.

``created`` is the part of the changeset geometry that counts as members'
changesets: those with a box under the size limit. A changeset that creates a
feature always has counters, so these jobs need no second pass over the history
to find members' changesets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapledger.functions import geo, tags
from mapledger.operators import roster
from mapledger.operators.joins import lookup_join
from mapledger.plans import rollup


def counted_changesets(geometry: DataFrame) -> DataFrame:
    """(changeset, creator) of the uploads whose features count for members."""
    return geometry.where(F.col("diameter") < rollup.MAX_DIAMETER_KM).select(
        F.col("id").alias("changeset"), F.col("uid").alias("creator"))


def _by_chapter(by_member: DataFrame, members: DataFrame, sums: list[str]) -> DataFrame:
    """Sums per chapter id of a table with one row per ``creator``."""
    chapters = roster.valid_roster(members).select(F.col("uid").alias("creator"), "chapter_id")
    return by_member.join(chapters, "creator").groupBy("chapter_id").agg(*[F.sum(c).alias(c) for c in sums])


def feature_survival(history: DataFrame, geometry: DataFrame, members: DataFrame) -> DataFrame:
    """Per chapter: features its members created, and how many of them were later
    edited, edited by somebody else, or deleted.

    The history is read once. Each element's versions shrink to one row before
    they are shuffled: who uploaded version 1, the smallest and largest uid of
    later versions, and whether the last one is visible.
    """
    first, later = F.col("version") == 1, F.col("version") > 1
    feature = (F.size("tags") > 0) | F.col("type").isin("way", "relation")
    lives = history.groupBy("type", "id").agg(
        F.max(F.when(first & feature, F.col("changeset"))).alias("changeset"),
        F.max(later).alias("edited"),
        F.min(F.when(later, F.col("uid"))).alias("_least"), F.max(F.when(later, F.col("uid"))).alias("_most"),
        F.max(later & F.col("uid").isNull()).alias("_nobody"),
        F.max_by(F.coalesce("visible", F.lit(True)), "version").alias("visible"))
    alone = ~F.col("_nobody") & F.coalesce((F.col("_least") == F.col("creator")) & (F.col("_most") == F.col("creator")), F.lit(True))
    by_member = (lives.where(F.col("changeset").isNotNull()).join(counted_changesets(geometry), "changeset")
                 .groupBy("creator").agg(F.count(F.lit(1)).alias("created"), F.count_if("edited").alias("edited"),
                                         F.count_if(F.col("edited") & ~alone).alias("edited_by_others"),
                                         F.count_if(~F.col("visible")).alias("deleted")))
    counts = ["created", "edited", "edited_by_others", "deleted"]
    return _by_chapter(by_member, members, counts).select(
        "chapter_id", *counts, ((F.col("created") - F.col("deleted")) / F.col("created")).alias("surviving_share"))


def node_positions(history: DataFrame) -> DataFrame:
    """(node, lat, lon): each node's position in its highest version that has one."""
    placed = history.where((F.col("type") == "node") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (placed.groupBy(F.col("id").alias("node")).agg(F.max_by(F.struct("lat", "lon"), "version").alias("_at"))
            .select("node", "_at.lat", "_at.lon"))


def new_roads(history: DataFrame, geometry: DataFrame) -> DataFrame:
    """(road, creator, nds) of ways that began as roads in members' changesets."""
    ways = history.where((F.col("type") == "way") & (F.col("version") == 1) & tags.has_tag("tags", "highway"))
    return (ways.select("changeset", F.col("id").alias("road"), "nds").join(counted_changesets(geometry), "changeset")
            .dropDuplicates(["road"]).select("road", "creator", "nds"))


def road_segments(roads: DataFrame, positions: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """(road, creator, place, last, km) for each entry of a road's node list.

    ``km`` leads to the next entry; it is null if either position is unknown.
    ``last`` is true for the last entry, and for the one row of an empty list.
    """
    stops = roads.select("road", "creator", F.size("nds").alias("_n"), F.posexplode_outer("nds").alias("place", "node")).checkpoint()
    line = Window.partitionBy("road").orderBy("place")
    ahead = {c: F.lead(c).over(line).alias(f"_next_{c}") for c in ("lat", "lon")}
    return (lookup_join(stops, positions, "node", hot_rows).select("*", *ahead.values())
            .select("road", "creator", "place", (F.col("place").isNull() | (F.col("place") == F.col("_n") - 1)).alias("last"),
                    geo.great_circle_km(F.col("lon"), F.col("lat"), F.col("_next_lon"), F.col("_next_lat")).alias("km")))


def mapped_road_km(history: DataFrame, geometry: DataFrame, members: DataFrame) -> DataFrame:
    """Per chapter: new roads, their segments, those without a length, and kilometres."""
    segments = road_segments(new_roads(history, geometry).checkpoint(), node_positions(history))
    # Summed as decimals: exact, so the total does not depend on row order.
    by_member = segments.groupBy("creator").agg(
        F.count_if("last").alias("roads"), F.count_if(~F.col("last")).alias("segments"),
        F.count_if(~F.col("last") & F.col("km").isNull()).alias("missing_segments"),
        F.coalesce(F.sum(F.col("km").cast("decimal(24,12)")), F.lit(0)).alias("km"))
    return _by_chapter(by_member, members, ["roads", "segments", "missing_segments", "km"]).withColumn("km", F.col("km").cast("double"))


def amenity_places(history: DataFrame) -> DataFrame:
    """(id, amenity, changeset, lat, lon) of nodes that are an amenity now.

    Untagged first versions, most of the history, can't be a place's latest
    version and are left out before anything is shuffled.
    """
    amenity = tags.tag_value("tags", "amenity")
    nodes = history.where((F.col("type") == "node") & (amenity.isNotNull() | (F.col("version") > 1)))
    latest = nodes.groupBy("id").agg(F.max_by(F.struct(
        amenity.alias("amenity"), "changeset", F.coalesce("visible", F.lit(True)).alias("visible"), "lat", "lon"), "version").alias("_now"))
    now = latest.select("id", "_now.*")
    return now.where("visible and amenity is not null and lat is not null and lon is not null").drop("visible")


class Grid:
    """Cells of about ``side_m`` metres: rows of equal height, cut into fewer columns
    towards the poles. Column 0 begins at 180 degrees west."""

    def __init__(self, side_m: float):
        self._height = math.degrees(side_m / (geo.EARTH_RADIUS_KM * 1000))

    def row(self, lat: Column) -> Column:
        return F.floor((lat + 90) / self._height)

    def columns(self, row: Column) -> Column:
        """How many columns a row has; cells are ``side_m`` wide where the row is narrowest."""
        far = F.greatest(F.abs(row * self._height - 90), F.abs((row + 1) * self._height - 90))
        return F.greatest(F.floor(360 * F.cos(F.radians(F.least(far, F.lit(90.0)))) / self._height), F.lit(1))

    def column(self, lon: Column, columns: Column) -> Column:
        """Unwrapped: longitudes beyond 180 degrees give columns before 0 or after the last."""
        return F.floor((lon + 180) / 360 * columns)

    def reached(self, points: DataFrame, metres: float) -> DataFrame:
        """One row for each cell (``row``, ``column``) that lies within ``metres`` of a point."""
        angle = metres * (1 + 1e-6) / (geo.EARTH_RADIUS_KM * 1000)
        up = math.degrees(angle)
        # No point within the distance is further east or west; round a pole, all longitudes are near.
        side = F.when(F.abs(F.col("lat")) + up < 90, F.degrees(F.asin(F.least(F.sin(F.lit(angle)) / F.cos(F.radians("lat")), F.lit(1.0))))).otherwise(180.0)
        rows = points.withColumn("row", F.explode(F.sequence(self.row(F.col("lat") - up), self.row(F.col("lat") + up)))).withColumn("_columns", self.columns(F.col("row")))
        west, east = (self.column(F.col("lon") + s, F.col("_columns")) for s in (-side, side))
        cells = rows.withColumn("column", F.explode(F.sequence(west, F.least(east, west + F.col("_columns") - 1))))
        return cells.withColumn("column", F.pmod("column", "_columns")).drop("_columns")


def duplicate_amenities(history: DataFrame, metres: float = 20.0, cell_m: float = 60.0) -> DataFrame:
    """Places with another of the same amenity at most ``metres`` away.

    Places at one point are counted as one spot, so many of them make no pairs.
    Spots meet in grid cells; each looks into the cells that it can reach.
    """
    # Both names of the date line's meridian are one.
    places = amenity_places(history).withColumn("lon", F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon"))).checkpoint()
    at = ["amenity", "lat", "lon"]
    spots = places.groupBy(*at).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).checkpoint()
    grid = Grid(cell_m)
    there = spots.withColumn("row", grid.row(F.col("lat"))).select(
        "amenity", "row", grid.column(F.col("lon"), grid.columns(F.col("row"))).alias("column"),
        F.col("first").alias("_first"), F.col("n").alias("_n"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    distance = 1000 * geo.great_circle_km(F.col("lon"), F.col("lat"), F.col("_lon"), F.col("_lat"))
    near = (grid.reached(spots, metres).join(there, ["amenity", "row", "column"]).where(F.col("first") != F.col("_first"))
            .withColumn("distance_m", distance).where(F.col("distance_m") <= metres)
            .groupBy("first").agg(F.sum("_n").alias("_others"), F.min(F.struct("distance_m", F.col("_first").alias("nearest_id"))).alias("_nearest")))
    known = places.join(spots.join(near, "first", "left").where("n > 1 or _others is not null"), at)
    second = known.where("n > 1 and id != first").groupBy("first").agg(F.min("id").alias("_second"))
    here = F.when(F.col("n") > 1, F.struct(F.lit(0.0).alias("distance_m"), F.when(F.col("id") == F.col("first"), F.col("_second"))
                                           .otherwise(F.col("first")).alias("nearest_id")))
    return (known.join(second, "first", "left").withColumn("_nearest", F.least(here, F.col("_nearest")))
            .select("id", "amenity", "changeset", (F.col("n") - 1 + F.coalesce("_others", F.lit(0))).alias("duplicates"),
                    "_nearest.nearest_id", "_nearest.distance_m"))


def standing_features(history: DataFrame, geometry: DataFrame, members: DataFrame, hot_rows: int = 1_000_000) -> DataFrame:
    """Tagged nodes and ways that members created, as they stand in the map today.

    ``points`` are the positions of a way's nodes in order, or of the node
    itself; ``missing_nodes`` counts those without one. Tags and node lists, the
    wide columns, are only read for the latest versions of these features.
    """
    shapes = history.where(F.col("type").isin("node", "way"))
    feature = (F.size("tags") > 0) | (F.col("type") == "way")
    last = shapes.groupBy("type", "id").agg(
        F.max(F.when((F.col("version") == 1) & feature, F.col("changeset"))).alias("changeset"), F.max("version").alias("version"))
    chapters = roster.valid_roster(members).select(F.col("uid").alias("creator"), "chapter_id")
    created = last.join(counted_changesets(geometry), "changeset").join(chapters, "creator").select("type", "id", "version", "chapter_id")
    now = (shapes.where(F.coalesce("visible", F.lit(True)) & (F.size("tags") > 0)).select("type", "id", "version", "tags", "nds")
           .join(created, ["type", "id", "version"]).dropDuplicates(["type", "id"])).checkpoint()
    nodes = F.when(F.col("type") == "node", F.array("id")).otherwise(F.col("nds"))
    stops = now.select("type", "id", F.posexplode(nodes).alias("place", "node")).checkpoint()
    point = F.when(F.col("lat").isNotNull(), F.struct("place", F.struct("lon", "lat").alias("point")))
    lines = (lookup_join(stops, node_positions(history), "node", hot_rows).groupBy("type", "id")
             .agg(F.sort_array(F.collect_list(point)).alias("_stops"), F.count_if(F.col("lat").isNull()).alias("missing_nodes")))
    none = F.array().cast("array<struct<lon:double,lat:double>>")
    return now.join(lines, ["type", "id"], "left").select(
        "type", "id", "chapter_id", "version", "tags", F.coalesce(F.col("_stops")["point"], none).alias("points"),
        F.coalesce("missing_nodes", F.lit(0).cast("long")).alias("missing_nodes"))


def volunteer_hours(history: DataFrame, members: DataFrame, since: str = rollup.CUTOFF, gap_s: int = 3600) -> DataFrame:
    """Per chapter and month: mappers, their sessions, and hours between first and last edit.

    A session ends where a mapper pauses for more than ``gap_s`` seconds, and
    belongs to the month in which it begins. Edits first shrink to the first and
    last one in each stretch of ``gap_s`` seconds of the clock, which can't hold
    such a pause: a mapper with a tenth of the history leaves few rows.
    """
    gap = gap_s * 1_000_000
    moment = F.unix_micros(F.col("edited_at").cast("timestamp"))
    stretches = (history.where((F.col("edited_at") > F.lit(since).cast("timestamp_ntz")) & F.col("uid").isNotNull())
                 .groupBy("uid", F.floor(moment / gap).alias("_stretch")).agg(F.min(moment).alias("first"), F.max(moment).alias("last"))
                 .join(roster.valid_roster(members).select("uid", "chapter_id"), "uid"))
    order = Window.partitionBy("uid").orderBy("_stretch")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True)).cast("int")
    sessions = (stretches.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(order))
                .groupBy("chapter_id", "uid", "_session").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    month = F.trunc(F.timestamp_micros("first").cast("date"), "month").alias("month_start")
    return sessions.groupBy("chapter_id", month).agg(
        F.count_distinct("uid").alias("mappers"), F.count(F.lit(1)).alias("sessions"),
        (F.sum(F.col("last") - F.col("first")) / 3_600_000_000).alias("hours"))
