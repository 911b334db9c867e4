"""Connected components of an undirected graph with DataFrame joins.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest vertex in O(log² n) rounds, each a groupBy and a
join on vertex id. Lineage is cut with a reliable checkpoint every round, so
a lost executor recomputes one round, not the whole loop. The centre of a large
star has very many edges; they are dealt over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapledger.operators.joins import lookup_join


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _with_least(n: DataFrame, m: DataFrame, hot_rows: int | None) -> DataFrame:
    return n.join(m, "u") if hot_rows is None else lookup_join(n, m, "u", hot_rows)


def _large_star(edges: DataFrame, hot_rows: int | None) -> DataFrame:
    n = _neighbours(edges)
    m = n.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (_with_least(n.where(F.col("v") > F.col("u")), m, hot_rows)
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame, hot_rows: int | None) -> DataFrame:
    n = _neighbours(edges).where(F.col("v") < F.col("u"))
    m = n.groupBy("u").agg(F.min("v").alias("m"))
    moved = _with_least(n, m, hot_rows).select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 64, hot_rows: int = 1_000_000) -> DataFrame:
    """(vertex, component) with component = smallest vertex id in the component.

    ``vertices`` has a ``vertex`` column; ``edges`` has ``src`` and ``dst``
    (undirected, self-loops and repeats allowed). Vertices without edges are
    their own component. Vertices with more than ``hot_rows`` edges are joined
    without bringing these together.
    """
    e = (edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
         .where(F.col("a") != F.col("b")).distinct().checkpoint())
    # Rounds never add edges, so a small graph has no such vertex at any time.
    hot = hot_rows if e.count() > hot_rows else None
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e, hot), hot).checkpoint()
        changed = (nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count())
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every edge points from a vertex to its component's minimum.
    label = e.select(F.col("b").alias("vertex"), F.col("b").alias("component")).unionByName(
        e.select(F.col("a").alias("vertex"), F.col("b").alias("component"))).distinct()
    return (vertices.select("vertex").distinct().join(label, "vertex", "left")
            .select("vertex", F.coalesce("component", "vertex").alias("component")))
