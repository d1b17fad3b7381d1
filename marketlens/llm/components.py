"""Connected components of a large graph by alternating star contractions.

Every round rewires each node to the smallest node it sees, first for larger neighbours and then for
smaller ones, until the graph is a set of stars around the smallest node of each component. The
number of rounds grows with the logarithm of the graph's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _neat(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return _neat(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _neat(moved.union(least.select("a", "least")))


def _signature(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(20,0)"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node with a link (``a``, ``b``).

    The minimum per node is combined before the shuffle and the joins can be split, so a node with
    very many links doesn't hold a task up. Every round is checkpointed.
    """
    links = _neat(links).checkpoint()
    seen = _signature(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = _signature(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
