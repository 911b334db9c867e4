"""Writers for dashboard files: CSV, JSON records, GeoJSON and GeoJSONSeq.

Row-level layers are written as newline-delimited JSON by every task in
parallel, as a folder of part files. Small aggregated outputs that must be one
document (CSV with a header, a JSON array, a FeatureCollection) are written by
one task. Both go into a scratch folder beside their place first and are then
renamed, so a reader finds the old output, the new one or none, never a part.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_JSON_OPTS = {"ignoreNullFields": "false"}


def _jvm_fs(df: DataFrame, path: str):
    sc = df.sparkSession.sparkContext
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def write_single_file(df: DataFrame, path: str, write) -> None:
    """Write ``df`` as one file at ``path`` through a scratch folder."""
    parent = path.rstrip("/").rsplit("/", 1)[0]
    scratch = f"{parent}/_scratch-{uuid.uuid4().hex}"
    write(df.coalesce(1).write.mode("errorifexists"), scratch)
    jvm, fs, target = _jvm_fs(df, path)
    parts = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(scratch))
             if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {scratch}, found {len(parts)}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    rename_opts = jvm.org.apache.hadoop.fs.Options.Rename
    opts = df.sparkSession.sparkContext._gateway.new_array(rename_opts, 1)
    opts[0] = rename_opts.OVERWRITE
    fc.rename(parts[0], target, opts)
    fs.delete(jvm.org.apache.hadoop.fs.Path(scratch), True)


def write_folder(lines: DataFrame, path: str) -> None:
    """Write rows of text as a folder of part files at ``path``.

    An earlier folder there is moved to ``_replaced`` beside it, where readers
    don't look. It is left for the operator to remove.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    run = uuid.uuid4().hex
    scratch = f"{parent}/_scratch-{run}"
    lines.write.mode("errorifexists").text(scratch)
    jvm, fs, target = _jvm_fs(lines, path)
    if fs.exists(target):
        aside = jvm.org.apache.hadoop.fs.Path(f"{parent}/_replaced/{name}-{run}")
        fs.mkdirs(aside.getParent())
        if not fs.rename(target, aside):
            raise RuntimeError(f"{path} can't be replaced")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(scratch), target):
        raise RuntimeError(f"{scratch} can't be moved to {path}")


def write_csv(df: DataFrame, path: str, order: list | None = None) -> None:
    """One CSV file with a header row, optionally sorted."""
    out = df.orderBy(*order) if order else df
    write_single_file(out, path, lambda w, p: w.option("header", True).csv(p))


def json_records(df: DataFrame) -> Column:
    """Each row as a JSON object text, NULL fields kept."""
    return F.to_json(F.struct(*df.columns), _JSON_OPTS)


def framed_lines(lines: DataFrame, head: str, tail: str, sep: str = ",") -> DataFrame:
    """Rows of text forming ``head`` + lines joined by ``sep`` + ``tail``.

    ``lines`` has a sort key ``_k`` and the text ``_v``. Each element is its
    own row (the separator leads every element but the first), so no row
    ever holds the whole document; the rows come out ranged by section and
    position, ready to be written in order by one task.
    """
    spark = lines.sparkSession
    body = lines.select(F.lit(1).alias("_s"), F.row_number().over(Window.orderBy("_k")).alias("_i"), "_v")
    body = body.select("_s", "_i", F.when(F.col("_i") == 1, F.col("_v"))
                       .otherwise(F.concat(F.lit(sep), F.col("_v"))).alias("_v"))
    frame = spark.createDataFrame([(0, 0, head), (2, 0, tail)], "_s int, _i int, _v string")
    return (frame.unionByName(body.withColumn("_s", F.col("_s").cast("int"))
                              .withColumn("_i", F.col("_i").cast("int")))
            .orderBy("_s", "_i").select(F.col("_v").alias("value")))


def write_json_array(df: DataFrame, path: str, order: list, prefix: str = "") -> None:
    """One JSON array of records sorted by ``order``; ``prefix`` goes first
    (for example ``var chapters = `` for a JSONP file)."""
    keyed = df.select(F.struct(*order).alias("_k"), json_records(df).alias("_v"))
    write_single_file(framed_lines(keyed, prefix + "[", "]"), path, lambda w, p: w.text(p))


def point_feature(df: DataFrame, lon: str = "lon", lat: str = "lat") -> Column:
    """GeoJSON Feature text of a point; other columns become properties."""
    props = [c for c in df.columns if c not in (lon, lat)]
    geom = F.struct(F.lit("Point").alias("type"), F.array(F.col(lon), F.col(lat)).alias("coordinates"))
    return F.to_json(F.struct(F.lit("Feature").alias("type"), F.struct(*props).alias("properties"),
                              geom.alias("geometry")), _JSON_OPTS)


def polygon_feature(df: DataFrame, ring: str = "geometry") -> Column:
    """GeoJSON Feature text of a one-ring polygon given as ``array<struct<lon, lat>>``."""
    props = [c for c in df.columns if c != ring]
    coords = F.array(F.transform(F.col(ring), lambda p: F.array(p["lon"], p["lat"])))
    geom = F.struct(F.lit("Polygon").alias("type"), coords.alias("coordinates"))
    return F.to_json(F.struct(F.lit("Feature").alias("type"), F.struct(*props).alias("properties"),
                              geom.alias("geometry")), _JSON_OPTS)


def line_feature(df: DataFrame, points: str = "points") -> Column:
    """GeoJSON Feature text of a point or a line given as ``array<struct<lon, lat>>``.

    One position makes a Point, more a LineString, none a feature without geometry.
    """
    props = F.to_json(F.struct(*[c for c in df.columns if c != points]), _JSON_OPTS)
    at = F.transform(F.col(points), lambda p: F.array(p["lon"], p["lat"]))
    shape = (F.when(F.size(points) == 0, "null")
             .when(F.size(points) == 1, F.concat(F.lit('{"type":"Point","coordinates":'), F.to_json(at[0]), F.lit("}")))
             .otherwise(F.concat(F.lit('{"type":"LineString","coordinates":'), F.to_json(at), F.lit("}"))))
    return F.concat(F.lit('{"type":"Feature","properties":'), props, F.lit(',"geometry":'), shape, F.lit("}"))


def write_geojson(df: DataFrame, path: str, order: list, feature: Column | None = None) -> None:
    """One FeatureCollection document with features sorted by ``order``."""
    feat = feature if feature is not None else point_feature(df)
    keyed = df.select(F.struct(*order).alias("_k"), feat.alias("_v"))
    write_single_file(framed_lines(keyed, '{"type":"FeatureCollection","features":[', "]}"), path,
                 lambda w, p: w.text(p))


def write_geojsonseq(df: DataFrame, path: str, feature: Column | None = None) -> None:
    """Newline-delimited GeoJSON Features, written by all tasks in parallel."""
    feat = feature if feature is not None else point_feature(df)
    write_folder(df.select(feat.alias("value")), path)
