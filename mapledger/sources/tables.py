"""Readers for the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapledger import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` files."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Scan a Parquet file or folder, optionally with a declared schema.

    With a schema, columns are read by name and cast where the file stores a
    compatible type (for example decimal coordinates), so downstream jobs see
    exactly the declared types. Missing required columns raise.
    """
    df = spark.read.parquet(path)
    if schema is None:
        return df
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [c for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*cols, *extra)


def read_changesets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "changesets"), schemas.CHANGESETS)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "planet_history"), schemas.PLANET_HISTORY)


def read_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "members"), schemas.MEMBERS)


def read_countries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "countries"), schemas.COUNTRIES)


def read_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Country polygons with attribute columns renamed for the spatial join."""
    return read_countries(spark, root).select(
        F.col("ADM0_A3").alias("edit_A3"),
        F.col("NAME").alias("edit_country"),
        F.col("CONTINENT").alias("edit_continent"),
        F.col("SUBREGION").alias("edit_subregion"),
        "geometry",
    )


def read_geojson_boundaries(spark: SparkSession, path: str, code: str = "ADM0_A3", name: str = "NAME",
                            continent: str = "CONTINENT", subregion: str = "SUBREGION") -> DataFrame:
    """Country polygons of a GeoJSON FeatureCollection, as ``read_boundaries`` returns them.

    The names of the four properties can be given; others are ignored. A Polygon
    becomes a multipolygon of one part, other geometries have none. The file is
    one document, so one task parses it: boundaries of all countries in full
    detail are some 25 MB.
    """
    names = {"edit_A3": code, "edit_country": name, "edit_continent": continent, "edit_subregion": subregion}
    properties = ", ".join(f"`{n}`: string" for n in dict.fromkeys(names.values()))
    # How deep the coordinates are nested depends on the type, so they are read as text first.
    features = (spark.read.schema(f"features array<struct<properties: struct<{properties}>, geometry: struct<type: string, coordinates: string>>>")
                .option("multiLine", True).json(path).select(F.explode("features").alias("f")))
    ring = "array<array<array<double>>>"
    shape = F.col("f.geometry.coordinates")
    parts = (F.when(F.col("f.geometry.type") == "Polygon", F.array(F.from_json(shape, ring)))
             .when(F.col("f.geometry.type") == "MultiPolygon", F.from_json(shape, f"array<{ring}>")))

    def vertex(position):
        return F.struct(position[0].alias("lon"), position[1].alias("lat"))

    geometry = F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))
    return features.select(*[F.col("f.properties")[n].alias(c) for c, n in names.items()], geometry.alias("geometry"))
