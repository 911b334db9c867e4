"""Declared schemas of the four input tables.

Readers apply these schemas instead of trusting file footers, so a file with a
missing or retyped column fails fast at the scan rather than deep in a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

MULTIPOLYGON = T.ArrayType(T.ArrayType(T.ArrayType(POINT)))

TAGS = T.MapType(T.StringType(), T.StringType())

CHANGESETS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("is_open", T.BooleanType()),
    T.StructField("num_changes", T.LongType()),
    T.StructField("comments_count", T.LongType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("tags", TAGS),
])

RELATION_MEMBER = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("ref", T.LongType()),
    T.StructField("role", T.StringType()),
])

PLANET_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("changeset", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("edited_at", T.TimestampNTZType()),
    T.StructField("visible", T.BooleanType()),
    T.StructField("tags", TAGS),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("nds", T.ArrayType(T.LongType())),
    T.StructField("relation_members", T.ArrayType(RELATION_MEMBER)),
])

MEMBERS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("chapter_id", T.LongType()),
    T.StructField("chapter", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("university", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("chapter_lon", T.DoubleType()),
    T.StructField("chapter_lat", T.DoubleType()),
    T.StructField("joined_on", T.DateType()),
    T.StructField("role", T.StringType()),
])

COUNTRIES = T.StructType([
    T.StructField("ADM0_A3", T.StringType()),
    T.StructField("NAME", T.StringType()),
    T.StructField("CONTINENT", T.StringType()),
    T.StructField("SUBREGION", T.StringType()),
    T.StructField("geometry", MULTIPOLYGON),
])

TABLES = {
    "changesets": CHANGESETS,
    "planet_history": PLANET_HISTORY,
    "members": MEMBERS,
    "countries": COUNTRIES,
}

# Roster columns carried into the fact table, in output order.
MEMBER_COLUMNS = [f.name for f in MEMBERS.fields]

# The twelve per-changeset element counters, in output order.
COUNTERS = [
    "new_highways", "new_buildings", "new_amenities",
    "edited_highways", "edited_buildings", "edited_amenities",
    "edited_vertices", "deleted_elements", "deleted_nodes",
    "edited_elements", "edited_features", "new_features",
]
