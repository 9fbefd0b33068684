"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfold.llm.runtime import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node connected to it) for every node of
    ``links`` (columns src and dst, in any direction).

    Alternates two steps until nothing changes, in a number of rounds that grows with the
    logarithm of the number of nodes. Large-star links every larger neighbour of a node to
    the node's smallest neighbour; small-star does so with the smaller neighbours. Links
    never become more, and each round is written to the shared checkpoint folder.
    """
    links = links.where("src != dst").select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to")).distinct()
    links = staged(links, "links")
    while True:
        nexts = staged(_small_star(_large_star(links)), "links")
        if _summary(nexts) == _summary(links):
            break
        links = nexts
    # Every node now has one link, to the smallest node of its component.
    return links.select("node", F.col("to").alias("component")).union(
        links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())


def _summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links, and in practice only for those."""
    pair = F.xxhash64("node", "to").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(pair)).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("to", "node")).toDF("node", "to")
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    return both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    return (
        links.join(least, "node").where("to != least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        .union(least.select("node", "least")).distinct())
