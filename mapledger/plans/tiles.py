"""Tile pyramid: every layer feature assigned to each Web Mercator tile it
touches at the layer's zooms, and the layers merged per tile.

Features are never thinned: each (feature, tile) pair is one row, so even the
16 tiles of zoom 2 are summed with map-side partial aggregation instead of
collecting whole tiles into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.functions import geo

def point_tiles(points: DataFrame, layer: str, zooms: list[int]) -> DataFrame:
    """(layer, z, x, y, all_feats) for point features at each of ``zooms``."""
    result = None
    for z in zooms:
        part = points.select(F.lit(layer).alias("layer"), F.lit(z).cast("int").alias("z"),
                             geo.tile_x(F.col("lon"), z).cast("int").alias("x"),
                             geo.tile_y(F.col("lat"), z).cast("int").alias("y"), "all_feats")
        result = part if result is None else result.unionByName(part)
    return result


def box_tiles(boxes: DataFrame, layer: str, zoom: int) -> DataFrame:
    """(layer, z, x, y, all_feats) for boxes: every tile from the north-west
    corner's tile to the south-east corner's tile, inclusive."""
    ring = F.col("geometry")
    min_lon = F.array_min(F.transform(ring, lambda p: p["lon"]))
    max_lon = F.array_max(F.transform(ring, lambda p: p["lon"]))
    min_lat = F.array_min(F.transform(ring, lambda p: p["lat"]))
    max_lat = F.array_max(F.transform(ring, lambda p: p["lat"]))
    b = boxes.select("all_feats",
                     geo.tile_x(min_lon, zoom).alias("x0"), geo.tile_x(max_lon, zoom).alias("x1"),
                     geo.tile_y(max_lat, zoom).alias("y0"), geo.tile_y(min_lat, zoom).alias("y1"))
    cols = b.select(F.explode(F.sequence("x0", "x1")).alias("x"), "y0", "y1", "all_feats")
    cells = cols.select("x", F.explode(F.sequence("y0", "y1")).alias("y"), "all_feats")
    return cells.select(F.lit(layer).alias("layer"), F.lit(zoom).cast("int").alias("z"),
                        F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), "all_feats")


def tile_assignments(weekly: DataFrame, daily10: DataFrame, points: DataFrame,
                     bboxes: DataFrame) -> DataFrame:
    """All (layer, z, x, y, all_feats) feature-tile pairs of the four layers."""
    return (point_tiles(weekly.where(F.col("zoom") == 8), "z8agg", [2])
            .unionByName(point_tiles(daily10, "z10agg", [3, 4, 5]))
            .unionByName(point_tiles(points, "z15agg", [6]))
            .unionByName(box_tiles(bboxes, "z15agg_bbox", 6)))


def tile_pyramid(assignments: DataFrame) -> DataFrame:
    """Per (layer, z, x, y): features touching the tile and their feature sum."""
    return assignments.groupBy("layer", "z", "x", "y").agg(
        F.count(F.lit(1)).alias("features"), F.sum("all_feats").alias("all_feats"))


def merge_tile_layers(pyramid: DataFrame) -> DataFrame:
    """One row per (z, x, y) across layers: layer names, summed measures."""
    return pyramid.groupBy("z", "x", "y").agg(
        F.sort_array(F.collect_set("layer")).alias("layers"),
        F.sum("features").alias("features"), F.sum("all_feats").alias("all_feats"))
