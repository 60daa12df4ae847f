"""Connected components of a graph given as a table of links.

Large-star and small-star steps alternate (Kiveris et al., "Connected Components in
MapReduce and Beyond"): each step hangs a node's neighbours on the smallest of them,
until every component is a star around its smallest node. Every step is an aggregation
and a join whose hot keys Spark can split; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    hung = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every linked node but the smallest of each component.

    ``links`` has the columns ``a`` and ``b``; direction, repetition and loops don't matter. The
    component is its smallest node.
    """
    links = scratch.save(links.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        step = scratch.save(_small_star(_large_star(links)).where("a != b").distinct())
        scratch.drop(links)
        links = step
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
