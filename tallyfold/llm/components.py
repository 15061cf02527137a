"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.storage import stored


def _pairs(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return (links.filter("node != linked")
            .select(F.greatest("node", "linked").alias("node"), F.least("node", "linked").alias("linked")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the smallest node next to it."""
    both = links.unionByName(links.select(F.col("linked").alias("node"), F.col("node").alias("linked")))
    smallest = stored(both.groupBy("node").agg(F.min("linked").alias("smallest")))
    return _pairs(both.filter("linked > node").join(smallest, "node")
                  .select(F.col("linked").alias("node"), F.least("node", "smallest").alias("linked")))


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    smallest = stored(links.groupBy("node").agg(F.min("linked").alias("smallest")))
    moved = links.join(smallest, "node").select(F.col("linked").alias("node"), F.col("smallest").alias("linked"))
    return _pairs(moved.unionByName(smallest.withColumnRenamed("smallest", "linked")))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has columns ``node`` and ``linked``; links have no direction, may repeat and may join a node to
    itself.  Returns ``node, component`` for every node with a link to another one.  Alternates the
    large-star and small-star steps, which need a number of rounds logarithmic in the longest chain, and
    stores the links after each round.  The smallest neighbours are stored before they are joined, so that Spark can
    divide the links of a node that very many others point to.
    """
    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("node", "linked").cast("decimal(38,0)"))).first()

    links = stored(_pairs(links))
    before, now = None, state(links)
    while now != before:
        links = stored(_small_star(_large_star(links)))
        before, now = now, state(links)
    members = links.select("node", F.col("linked").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
