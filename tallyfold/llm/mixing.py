"""Mix documents of many sources to target weights by budgets that flow down a tree.

Levels such as domain, language and source form a tree.  A node's token budget is shared among its children by
weight; what a child cannot fill goes to its siblings first, and reaches other branches only when the whole node is
exhausted.  Each source then contributes its documents in a seeded order up to its budget, in several epochs if need be.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 1024  # of a source's seeded order; only one of them is sorted


def source_family(source: Column) -> Column:
    """The crawl that a source belongs to: its name without the number at the end but for the tens."""
    return F.regexp_replace(source, r"\d$", "")


def _weight(column: str, weights: Mapping[str, float]) -> Column:
    value = F.lit(1.0)
    for name, weight in weights.items():
        value = F.when(F.col(column) == name, F.lit(float(weight))).otherwise(value)
    return value


def share_budget(nodes: DataFrame, parent: Sequence[str], child: str) -> DataFrame:
    """Add the ``budget`` of each node, given its ``parent_budget``, ``capacity`` and ``weight``.

    Nodes get budgets in proportion to their weights, but no more than their capacity; the rest goes to their siblings in
    the same way.  In the order of capacity for each unit of weight, the filled nodes come first, and the largest share
    for a unit of weight that any place in this order would leave is the one that the others get.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    by_fill = siblings.orderBy(F.coalesce(F.try_divide("capacity", "weight"), F.lit(float("inf"))), child)
    filled = F.sum("capacity").over(by_fill) - F.col("capacity")
    weight_left = F.sum("weight").over(siblings) - F.sum("weight").over(by_fill) + F.col("weight")
    return (nodes.withColumn("unit", F.try_divide(F.col("parent_budget") - filled, weight_left))
            .withColumn("unit", F.coalesce(F.max("unit").over(siblings), F.lit(0.0)))
            .withColumn("budget", F.greatest(F.lit(0.0), F.least("capacity", F.col("weight") * F.col("unit"))))
            .drop("unit"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], share: float,
                 max_epochs: int) -> DataFrame:
    """``levels, tokens, budget`` of every leaf, from its number of ``tokens``."""
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    parents = None
    for depth, level in enumerate(levels):
        path = list(levels[:depth + 1])
        nodes = (leaves.groupBy(*path).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
                 .withColumn("weight", _weight(level, weights.get(level, {}))))
        if parents is None:
            nodes = nodes.withColumn("parent_budget", F.lit(share * total))
        else:
            nodes = nodes.join(parents, path[:-1])
        parents = share_budget(nodes, path[:-1], level).select(*path, F.col("budget").alias("parent_budget"))
    return leaves.join(parents.withColumnRenamed("parent_budget", "budget"), list(levels))


def mix_sources(documents: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]],
                share: float = 0.8, max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """Rows of ``documents`` mixed to target weights, with the ``epoch`` (from 1) that each belongs to.

    ``levels`` names the tree's levels from the top and gives their value for a document; ``weights`` gives the weight of
    values at a level (1 unless given).  The result has ``share`` of all tokens (words), but for less than one document at
    each leaf, and no document more than ``max_epochs`` times.  An ``epoch`` column of the input is replaced; all others
    come through as they are.

    A null level is a value of its own (written as empty).  Texts without words cost nothing and come with every epoch
    of their leaf that is reached.  Repeated rows are taken together.  The order within a leaf depends on seed, id and text
    only.  Texts are never shuffled: rows are compared with the last one that their leaf takes.
    """
    names = [f"level_{name}" for name in levels]
    keyed = documents.select(
        F.struct(*documents.columns).alias("document"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("mix_position"),
        *(F.coalesce(value.cast("string"), F.lit("")).alias(column) for column, value in zip(names, levels.values(), strict=True)))
    by_level = {f"level_{name}": given for name, given in weights.items()}
    sized = stored(keyed.select(*names, "mix_position", F.coalesce(F.regexp_count("document.text", F.lit(WORD)), F.lit(0)).alias("tokens")))
    leaves = stored(sized.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    budgets = leaf_budgets(leaves, names, by_level, share, max_epochs)
    full = F.coalesce(F.floor(F.try_divide("budget", "tokens")), F.lit(1))
    budgets = stored(budgets.withColumn("full_epochs", full)
                     .withColumn("rest", F.col("budget") - F.col("full_epochs") * F.col("tokens")))

    # The slice of each leaf's order in which the rest of the budget ends, and the last row before that.
    piece = F.shiftright("mix_position", 54).alias("piece")
    order = Window.partitionBy(*names).orderBy("piece")
    pieces = (sized.groupBy(*names, piece).agg(F.sum("tokens").alias("n"))
              .withColumn("before", F.sum("n").over(order) - F.col("n"))
              .join(budgets.select(*names, "rest"), names)
              .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("n"))))
    running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("mix_position"))
    last = (sized.withColumn("piece", F.shiftright("mix_position", 54))
            .join(pieces.select(*names, "piece", "before", "rest"), [*names, "piece"])
            .withColumn("taken", F.col("before") + running <= F.col("rest"))
            .groupBy(*names).agg(F.coalesce(F.max(F.when(F.col("taken"), F.col("mix_position"))),
                                            F.min("mix_position") - 1).alias("last")))
    ends = stored(budgets.join(last, names, "left").select(*names, "full_epochs", "last"))
    copies = F.col("full_epochs") + F.coalesce((F.col("mix_position") <= F.col("last")).cast("int"), F.lit(0))
    epochs = F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int"))).otherwise(F.array().cast("array<int>"))
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c != "epoch"]
    return keyed.join(ends, names).select(*kept, F.explode(epochs).alias("epoch"))
