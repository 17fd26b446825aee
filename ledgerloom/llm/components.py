"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each node's component, as rows ``(node, component)``.

    ``edges`` has two bigint columns ``a`` and ``b``; order, repeats and self-loops
    do not matter, rows with a null are ignored, and nodes without an edge do not appear.

    Until every node hangs on one root, two steps alternate: link every larger
    neighbour of a node to the node's smallest neighbour, then every smaller one.
    Each step keeps at most one edge per edge it read, minima are combined before
    the shuffle, and the number of rounds grows with the logarithm of the longest path.
    """
    edges = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _all_stars(links):
        links = stored(_small_star(_large_star(links)))
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.union(links.select("b", "b").distinct())


def _all_stars(links: DataFrame) -> bool:
    """Whether no node has two parents or is a parent and a child."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("far"))
    return (larger.join(nearest, "a").select(F.col("far").alias("a"), F.col("low").alias("b"))
            .where("a <> b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(nearest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return nearest.select("a", F.col("low").alias("b")).union(moved).distinct()
