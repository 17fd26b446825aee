"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a distinct sequence of first turns.  A conversation is a path from the root, so a
node is named by its depth and a hash of the turns up to it, and any conversation that passes
a node can tell which nodes lie above it.

Sums over subtrees are found by centroid decomposition.  The centroid of a component is the
deepest node that still has half of the component below it.  Taking it out splits the
component into one part per child and one above; the total below the centroid is added to
every node between the centroid and the component's top.  All large components are split at
once, so the number of rounds grows with the logarithm of the largest one, however deep the
trie is.  Components that fit one task are summed there.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lookups import look_up
from .store import stored

NODE = ["depth", "a", "b"]
COMPONENT_TURNS = 200_000  # components with at most this many turns are summed in one task


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      component_turns: int = COMPONENT_TURNS) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie, and the conversations that end at each node.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.  Turns
    are ordered by ``turn``, null first, and by a hash of role and text where it is equal; a null
    role or text counts as empty, a repeated row as a further turn, and rows without ``conv_id`` are
    ignored.  ``conversations`` may name conversations without any turn, which end at the root.

    The first table has one row per node: ``depth``, ``a`` and ``b`` (its name), ``conv_id`` (smallest
    member), ``parent_conv_id`` (that of its parent, null at the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included) and ``saved_chars``
    (over its subtree, the characters of each node's last text times its members but one).  The second
    has ``depth``, ``a``, ``b`` and ``conv_id``.  Without conversations both are empty.
    """
    steps = stored(_steps(turns, conversations))
    nodes = steps.groupBy(NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_chars").alias("n_chars"),
        F.min("above_a").alias("above_a"), F.min("above_b").alias("above_b"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("below"))
    nodes = stored(nodes)
    parent = [(F.col("depth") - 1).alias("depth"), F.col("above_a").alias("a"), F.col("above_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(parent).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))
    sums = _subtree_sums(nodes.select(
        *NODE, "above_a", "above_b", "conv_id", "below", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_chars")), steps, component_turns)
    named = nodes.select(*NODE, "conv_id", "n_convs", "n_children", "above_a", "above_b").join(sums, NODE)
    # A node has no more children than members, so members bound how often it is looked up.
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"), F.col("b").alias("above_b"),
                         F.col("conv_id").alias("parent_conv_id"), "n_convs").withColumnRenamed("n_convs", "uses")
    below = look_up(named.where("depth > 0"), above, ["depth", "above_a", "above_b"], "uses", steps.count())
    root = named.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    columns = [*NODE, "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    return below.select(columns).union(root.select(columns)), steps.where("depth = length").select(*NODE, "conv_id")


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation at every depth: the node it has reached, the node above, and its whole length.

    The hash of a sequence combines the hashes of its turns and their places, in two halves of 64 bits.
    """
    said = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    rows = turns.select("conv_id", F.lit(1).alias("begun"), "turn", F.xxhash64(F.lit(1), *said).alias("turn_a"),
                        F.xxhash64(F.lit(2), *said).alias("turn_b"), F.length(said[1]).cast("long").alias("n_chars"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    starts = ids.distinct().select("conv_id", F.lit(0).alias("begun"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                   zero.alias("turn_a"), zero.alias("turn_b"), zero.alias("n_chars"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("begun", F.col("turn").asc_nulls_first(), "turn_a", "turn_b")
    placed = rows.union(starts).where("conv_id IS NOT NULL").select(
        "conv_id", "n_chars", "begun", "turn", "turn_a", "turn_b", (F.row_number().over(order) - 1).alias("depth"),
        (F.count("*").over(whole) - 1).alias("length"))
    own = {h: F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64("depth", f"turn_{h}")) for h in "ab"}
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("conv_id", "depth", "length", "n_chars", *[F.bit_xor(own[h]).over(so_far).alias(h) for h in "ab"],
                         *[own[h].alias(f"own_{h}") for h in "ab"]).select(
        "conv_id", "depth", "length", "n_chars", "a", "b",
        *[F.col(h).bitwiseXOR(F.col(f"own_{h}")).alias(f"above_{h}") for h in "ab"])


def _subtree_sums(nodes: DataFrame, steps: DataFrame, component_turns: int) -> DataFrame:
    """Sums of ``n_leaves`` and ``saved_chars`` over every node's subtree.

    ``below`` is the number of turns from the node on, over all its members: the weight that the
    decomposition halves.  Each conversation knows it, so it needs no sum over the trie.
    """
    sums = ["n_leaves", "saved_chars"]
    state = nodes.withColumn("top", F.struct(F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")))
    added = []  # rows of a node and an amount that belongs to its sums
    while True:
        sizes = state.groupBy("top").agg(F.max("below").alias("size"))
        large = stored(sizes.where(F.col("size") > component_turns))
        small = state.join(large, "top", "left_anti")
        added.append(_sum_small(small, math.ceil(steps.count() / component_turns) + 1))
        if large.isEmpty():
            break
        open_nodes = state.join(large, "top")
        centroids = stored(open_nodes.where("2 * below >= size").groupBy("top").agg(
            F.max_by(F.struct(*NODE, "conv_id", "below"), "depth").alias("cut")))
        # A node lies below the centroid if its conversation goes through the centroid.
        passed = steps.select("conv_id", (F.col("depth") - 1).alias("at"), F.struct(*NODE).alias("child"),
                              F.col("above_a").alias("via_a"), F.col("above_b").alias("via_b"))
        split = open_nodes.join(centroids, "top").withColumn("at", F.when(F.col("depth") > F.col("cut.depth"), F.col("cut.depth")))
        split = split.join(passed, ["conv_id", "at"], "left").withColumn(
            "child", F.when((F.col("via_a") == F.col("cut.a")) & (F.col("via_b") == F.col("cut.b")), F.col("child")))
        is_cut = F.struct(*NODE) == F.struct("cut.depth", "cut.a", "cut.b")
        split = stored(split.select(nodes.columns + ["top", "child", is_cut.alias("is_cut")]))
        totals = split.where("is_cut OR child IS NOT NULL").groupBy("top").agg(*[F.sum(s).alias(s) for s in sums])
        line = steps.join(centroids.select("top", F.col("cut.conv_id").alias("conv_id"), F.col("cut.depth").alias("last"),
                                           F.col("cut.below").alias("gone")), "conv_id")
        line = line.where("depth BETWEEN top.depth AND last").select(*NODE, "top", "gone")
        added.append(stored(line.join(totals, "top").select(*NODE, *sums)))
        above = split.where("NOT is_cut AND child IS NULL").join(line.select(*NODE, "gone"), NODE, "left")
        above = above.withColumn("below", F.col("below") - F.coalesce("gone", F.lit(0)))
        under = split.where("child IS NOT NULL").withColumn("top", F.col("child"))
        state = stored(above.select(state.columns).union(under.select(state.columns)))
    whole = added[0]
    for rows in added[1:]:
        whole = whole.union(rows)
    return whole.groupBy(NODE).agg(*[F.sum(s).alias(s) for s in sums])


def _sum_small(nodes: DataFrame, tasks: int) -> DataFrame:
    rows = nodes.select(*NODE, "above_a", "above_b", "n_leaves", "saved_chars", F.pmod(F.xxhash64("top"), F.lit(tasks)).alias("part"))
    return rows.groupBy("part").applyInPandas(_sum_upwards, "depth int, a long, b long, n_leaves long, saved_chars long")


def _sum_upwards(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add every node's sums to its parent's, the deepest nodes first."""
    nodes = nodes.sort_values("depth", ascending=False, ignore_index=True)
    place = {name: i for i, name in enumerate(zip(nodes["depth"], nodes["a"], nodes["b"]))}
    leaves, saved = nodes["n_leaves"].tolist(), nodes["saved_chars"].tolist()
    for i, above in enumerate(zip(nodes["depth"] - 1, nodes["above_a"], nodes["above_b"])):
        parent = place.get(above)
        if parent is not None and parent != i:
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    return nodes[NODE].assign(n_leaves=np.array(leaves, np.int64), saved_chars=np.array(saved, np.int64))
