"""Rings: nodes of directed graphs that can reach each other.

All graphs are searched at once.  In each pass every node takes the greatest name that reaches it.
A node that keeps its own name and the nodes of that name that lead to it form one ring.  Edges between
different names lie in no ring, and nodes that nothing enters or leaves are dropped first, so little is left after a pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Store = Callable[[DataFrame], DataFrame]


def ring_members(edges: DataFrame, graph: list[str], store: Store) -> DataFrame:
    """Nodes that share a ring with another node, as ``*graph, node, ring``; ``ring`` is its greatest node.

    ``edges`` has the columns ``graph``, which name the graph and are never null, and ``a`` and ``b`` (text).
    Repeated edges, edges from a node to itself and edges with a null end do not matter.
    ``store`` writes a table and returns it; it is called for each step, so that no plan grows with their number.
    """
    edges = store(edges.filter("a <> b").select(*graph, "a", "b").distinct())
    rings = store(edges.limit(0).select(*graph, F.col("a").alias("node"), F.col("b").alias("ring")))
    while True:
        edges = _inner_edges(edges, graph, store)
        if edges.isEmpty():
            return rings
        nodes = edges.select(*graph, F.col("a").alias("node"))  # every node left has an edge out
        names = _spread(nodes.distinct().withColumn("name", F.col("node")), edges, graph, store)
        ends = edges
        for end in "ab":
            ends = ends.join(names.withColumnsRenamed({"node": end, "name": f"name_{end}"}), [*graph, end])
        alike = store(ends.filter("name_a = name_b").select(*graph, "a", "b", F.col("name_a").alias("name")))
        back = alike.select(*graph, F.col("b").alias("a"), F.col("a").alias("b"), "name")
        found = _reached(names.filter("node = name"), back, graph, store)
        sizes = found.groupBy(*graph, F.col("name").alias("ring")).count().filter("count > 1")
        members = found.withColumnRenamed("name", "ring").join(sizes.drop("count"), [*graph, "ring"], "left_semi")
        rings = store(rings.unionByName(members))
        for end in "ab":
            alike = alike.join(found.select(*graph, F.col("node").alias(end)), [*graph, end], "left_anti")
        edges = store(alike.select(*graph, "a", "b"))


def _inner_edges(edges: DataFrame, graph: list[str], store: Store) -> DataFrame:
    """Edges left after dropping, again and again, nodes without an edge in or without an edge out."""
    left, before = edges.count(), None
    while left != before:
        inner = edges.join(edges.select(*graph, F.col("b").alias("a")).distinct(), [*graph, "a"], "left_semi")
        inner = inner.join(edges.select(*graph, F.col("a").alias("b")).distinct(), [*graph, "b"], "left_semi")
        edges = store(inner.select(*graph, "a", "b"))
        before, left = left, edges.count()
    return edges


def _spread(names: DataFrame, edges: DataFrame, graph: list[str], store: Store) -> DataFrame:
    """Let every node take the greatest name that reaches it; only nodes renamed last pass theirs on."""
    names = changed = store(names)
    while not changed.isEmpty():
        told = changed.withColumnRenamed("node", "a").join(edges, [*graph, "a"]).groupBy(*graph, F.col("b").alias("node")).agg(
            F.max("name").alias("told"))
        new = store(names.join(told, [*graph, "node"], "left").select(
            *graph, "node", F.greatest("name", "told").alias("name"), F.coalesce(F.col("told") > F.col("name"), F.lit(False)).alias("changed")))
        names, changed = new.drop("changed"), new.filter("changed").drop("changed")
    return names


def _reached(start: DataFrame, edges: DataFrame, graph: list[str], store: Store) -> DataFrame:
    """Nodes that edges of one name lead to from the start, itself included."""
    found = new = store(start)
    while not new.isEmpty():
        ahead = new.withColumnRenamed("node", "a").join(edges, [*graph, "a", "name"]).select(*graph, F.col("b").alias("node"), "name")
        new = store(ahead.distinct().join(found, [*graph, "node"], "left_anti"))
        found = found.unionByName(new)
    return found
