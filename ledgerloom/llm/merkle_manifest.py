"""Merkle manifest of a dataset: one root that fixes every row, a proof for each row, and the versions that changed rows lead to.

The tree is persistent.  A changed row does not alter it: it copies the nodes from its leaf to
the root and shares all others, so each change has a version and a root of its own.

Leaves are numbered within their group and cut into aligned blocks.  A task builds the part of
the tree above one block; the tops of the blocks are the leaves of the next part, until one node
is left per group, and the groups' nodes form the last tree in the same way.  Proofs and versions
are then continued downwards, each block taking what lies above it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .store import stored

BLOCK_LEVELS = 12  # a task holds the tree above this many binary levels of leaves
_ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits
_PROOF = "array<struct<left:string,right:string>>"
_SIDES = pa.struct([("left", pa.string()), ("right", pa.string())])


def leaf_hash(*values: str | Column) -> Column:
    """SHA-256 of values, each preceded by its length in bytes and ``:``; ``-`` stands for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: str, proof: str) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda node, side: F.sha2(
        F.concat(F.coalesce(side["left"], F.lit("")), node, F.coalesce(side["right"], F.lit(""))), 256))


def merkle_manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Proof and roots of every leaf, and the version of the tree that its change leads to.

    ``leaves`` has ``id``, ``group``, ``leaf`` (a hash in hexadecimal text) and ``changed`` (the hash
    of the row's altered state, or null); other columns are not read.  Within a group, leaves are in order of
    ``id``, null first, then ``leaf``; a repeated row is a leaf of its own.  Groups are in order of
    their text, null first.  Every two neighbours become the SHA-256 of their joined hashes, a last single
    one that of its own hash, until one is left.

    Returns ``id``, ``leaf``, ``subroot`` (its group's node), ``root``, ``proof`` (the neighbour of each node
    from the leaf to the root, on its left or right, or on neither) and ``copied`` (the nodes of the changed row's
    version from its leaf to its root; all others are shared with the tree; null without a change).
    """
    group = F.col("group").cast("string")
    named = leaves.select("id", "leaf", "changed", F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"))
    stages = _climb(_placed(named, ["id", "leaf"]), block_levels)
    # One node is left per group; these nodes are the leaves of the tree above.
    groups = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "leaf", F.lit(None).cast("string").alias("changed"))
    upper = _climb(_placed(groups, ["id"]), block_levels)
    whole = upper[-1].select("tree", F.lit(0).cast("long").alias("block"), F.array().cast(_PROOF).alias("proof"),
                             F.col("leaf").alias("root"), F.lit(None).cast("string").alias("subroot"))
    above_groups = _descend(upper[:-1], whole, block_levels)
    above = above_groups.select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("block"), "proof", "root",
                                F.col("leaf").alias("subroot"))
    return _descend(stages[:-1], above, block_levels).select("id", "leaf", "subroot", "root", "proof", "copied")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each tree: ``pos``, from 0, and ``n``, how many there are.

    Rows are sorted into ranges; a row's number is its place in its range after those of the ranges before.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", _ROW_BITS).alias("part")
    spans = ranges.groupBy("tree", part).agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    in_tree = Window.partitionBy("tree")
    before = F.sum("rows").over(in_tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    spans = stored(spans.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(in_tree).alias("n")))
    return ranges.withColumn("part", part).join(spans, ["tree", "part"]).select(
        "tree", "id", "leaf", "changed", (F.col("place") + F.col("shift")).alias("pos"), "n")


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the tops of their blocks, the tops of these, and so on until each tree has one."""
    stages = [nodes]
    while True:
        blocks = stages[-1].withColumn("block", F.shiftright("pos", levels)).select("tree", "block", "pos", "n", "leaf")
        tops = blocks.groupBy("tree", "block").applyInArrow(
            lambda block: _top(block, levels), "tree string, pos long, n long, leaf string")
        tops = stored(tops)
        stages.append(tops.select("tree", F.lit(None).cast("string").alias("id"), "leaf", F.lit(None).cast("string").alias("changed"),
                                  "pos", "n"))
        if tops.where("n > 1").isEmpty():
            return stages


def _descend(stages: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Give each node of the lowest stage the proof and version through all stages; ``above`` continues the highest one."""
    for nodes in reversed(stages):
        kind = nodes.schema["id"].dataType.simpleString()
        blocks = nodes.withColumn("block", F.shiftright("pos", levels))
        found = blocks.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
            lambda block, upper: _proofs(block, upper, levels),
            f"tree string, pos long, id {kind}, leaf string, subroot string, root string, proof {_PROOF}, copied array<string>")
        above = found.select("tree", F.col("pos").alias("block"), "proof", "root", "subroot")
    return found


def _hash(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _block_tree(block: pa.Table, levels: int) -> list[list[str]]:
    """Levels of the tree above a block whose rows are in order, lowest first."""
    whole = block.column("n")[0].as_py() <= 1 << levels
    tree = [block.column("leaf").to_pylist()]
    while len(tree[-1]) > 1 if whole else len(tree) <= levels:
        last = tree[-1]
        tree.append([_hash(*last[i : i + 2]) for i in range(0, len(last), 2)])
    return tree


def _top(block: pa.Table, levels: int) -> pa.Table:
    block = block.sort_by("pos")
    n = -(-block.column("n")[0].as_py() >> levels)
    return pa.table({"tree": block.column("tree")[:1], "pos": block.column("block")[:1],
                     "n": pa.array([n], pa.int64()), "leaf": [_block_tree(block, levels)[-1][0]]})


def _proofs(block: pa.Table, upper: pa.Table, levels: int) -> pa.Table:
    block = block.sort_by("pos")
    tree = _block_tree(block, levels)
    above = [(side["left"], side["right"]) for side in upper.column("proof")[0].as_py()]
    lefts, rights, copied = [], [], []
    for i, changed in enumerate(block.column("changed").to_pylist()):
        sides = []
        for level in tree[:-1]:
            sides.append((level[i - 1], None) if i % 2 else (None, level[i + 1] if i + 1 < len(level) else None))
            i //= 2
        sides += above
        lefts += [left for left, _ in sides]
        rights += [right for _, right in sides]
        copied.append(None if changed is None else _copy_path(changed, sides))
    sides = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], fields=list(_SIDES))
    depth = len(tree) - 1 + len(above)
    offsets = pa.array(range(0, depth * len(block) + 1, depth) if depth else [0] * (len(block) + 1), pa.int32())
    same = {name: pa.repeat(upper.column(name)[0], len(block)) for name in ("subroot", "root")}
    return pa.table({"tree": block.column("tree"), "pos": block.column("pos"), "id": block.column("id"), "leaf": block.column("leaf"),
                     **same, "proof": pa.ListArray.from_arrays(offsets, sides), "copied": pa.array(copied, pa.list_(pa.string()))})


def _copy_path(leaf: str, sides: list[tuple[str | None, str | None]]) -> list[str]:
    """Copies of the nodes from a changed leaf to the root."""
    path = [leaf]
    for left, right in sides:
        path.append(_hash(left or "", path[-1], right or ""))
    return path
