"""Token budgets for a mixture of sources, and the documents that fill them.

Target weights are given along a tree, such as domain, language and source. A
budget flows from the root down: at each node it is split among the children
by weight, and what a child can't use goes to its siblings first. As a node
never gets more than all below it can supply, only what a whole family can't
use reaches its parent's siblings. Each leaf then takes its tokens from seeded
shuffles of its documents, epoch after epoch, the last one in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapledger.llm.tables import running_total, small_side, staged, text_key

WORD = r"[^\x20\x09-\x0D]+"


class Shares(dict[str, float]):
    """Weights of a level that are target shares among the names they list.

    Other names, such as that of missing values, are no part of the target: they
    get as much of the budget as they have of the supply, and the listed names
    share the rest.
    """


def word_count(column: str = "text") -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("long")


def share_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children; adds ``share``.

    ``children`` has the columns of ``parent``, ``budget``, ``weight`` and
    ``supply``. A child gets the lesser of its supply and its weight times a
    level that is common to its siblings; weight 0 gets nothing.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    full_at = F.when(weight > 0, F.col("supply") / weight).otherwise(F.lit(float("inf")))
    keys = [F.coalesce(F.col(p).cast("string"), F.lit("\0")) for p in parent] or [F.lit(0)]
    order = Window.partitionBy(*keys).orderBy("_full_at", "_weight", "supply")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    family = Window.partitionBy(*keys)
    rows = children.withColumn("_weight", weight).withColumn("_full_at", full_at)
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("_weight") > 0, F.col("supply"))).over(before), F.lit(0))
    level = left / F.sum("_weight").over(after)
    # The level of the first child that it doesn't fill; those after it have lower ones.
    return (rows.withColumn("_level", F.when(F.col("_weight") > 0, level))
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(family))
            .withColumn("share", F.least(F.col("supply").cast("double"), F.coalesce(
                F.when(F.col("_weight") > 0, F.col("_level") * F.col("_weight")).otherwise(F.lit(0.0)), F.col("supply").cast("double"))))
            .drop("_weight", "_full_at", "_level"))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float) -> DataFrame:
    """Add ``budget`` to leaves that have the columns ``levels`` and ``supply``.

    ``weights`` has, by level, the weight of each name there; names that it
    doesn't list weigh 1, or go by supply if the weights are ``Shares``.
    """
    known = leaves.withColumn("budget", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        parent, node = levels[:depth], levels[:depth + 1]
        given = weights.get(level) or {}
        weight = F.lit(1.0)
        for name, value in given.items():
            weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
        nodes = known.groupBy(*node).agg(F.sum("supply").alias("supply"), F.first("budget").alias("budget")).withColumn("weight", weight)
        if isinstance(given, Shares):
            family, listed = Window.partitionBy(*(parent or [F.lit(0)])), F.col(level).isin(*given)
            supply = F.sum("supply").over(family)
            target = F.sum(F.when(listed, F.col("weight"))).over(family)
            rest = F.coalesce(F.sum(F.when(listed, F.col("supply"))).over(family), F.lit(0))
            nodes = nodes.withColumn("weight", F.when(supply > 0, F.when(~listed, F.col("supply") / supply).when(
                target > 0, F.col("weight") / target * rest / supply)).otherwise(F.lit(0.0)))
        shares = share_out(nodes, parent).select(*node, F.col("share").alias("budget"))
        known = known.drop("budget").join(shares, node)
    return known


def mix_documents(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]],
                  budget: int | None = None, tokens: Column | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """The documents of the mixture with their columns, ``epoch`` and ``n_tokens``.

    ``levels`` names the tree's levels from the top and the column that holds
    each; a null there is a name of its own. ``budget`` is the mixture's number
    of tokens, by default as many as the documents have. A document is taken
    whole if its leaf's budget isn't used up before it, and comes once for each
    epoch that takes it, ``max_epochs`` times at most. Rows that repeat an id
    and text go together.
    """
    own = [c for c in docs.columns if c not in ("epoch", "n_tokens")]
    names = [f"_level{i}" for i in range(len(levels))]
    tokens = word_count() if tokens is None else tokens

    def drawn(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch.cast("int"), F.col("doc_id"), text_key())

    marked = docs.select(*own, *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values(), strict=True)],
                         tokens.alias("n_tokens"))
    rows = staged(marked.select("doc_id", text_key().alias("_key"), *names, "n_tokens"), "mixing-tokens")
    leaves = rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens")).withColumn("supply", F.col("tokens") * max_epochs)
    total = rows.agg(F.sum("n_tokens")).first()[0] or 0
    by_name = {n: weights.get(level) or {} for n, level in zip(names, levels, strict=True)}
    budgets = leaf_budgets(leaves, names, by_name, total if budget is None else budget)
    plan = staged(budgets.withColumn("whole", F.when(F.col("tokens") > 0, F.floor(
        F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(0)).cast("int"))
        .withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens")), "mixing-plan")
    # The last epoch takes a prefix: all documents up to a hash value.
    last = staged(rows.join(small_side(plan.where("rest >= 1").select(*names, "whole", "rest")), names)
                  .withColumn("_drawn", F.xxhash64(F.lit(seed), F.col("whole") + 1, F.col("doc_id"), F.col("_key"))), "mixing-last")
    ends = (running_total(last, names, "_drawn", ["doc_id", "_key"], F.col("n_tokens"), "_start")
            .where("_start < rest").groupBy(*names).agg(F.max("_drawn").alias("_end")))
    table = staged(plan.join(ends, names, "left").select(*names, "whole", "_end"), "mixing-leaves")
    epochs = F.sequence(F.lit(1), F.col("whole") + F.when(drawn(F.col("whole") + 1) <= F.col("_end"), 1).otherwise(0))
    return (marked.join(small_side(table, 256), names)
            .where((F.col("whole") > 0) | (drawn(F.col("whole") + 1) <= F.col("_end")))
            .withColumn("epoch", F.explode(epochs)).select(*own, "epoch", "n_tokens"))
