"""The distributed manifest against a tree built in memory."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.merkle_manifest import fold_proof, leaf_hash, merkle_manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for each node the siblings on its way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            proofs[leaf].append(nodes[i ^ 1] if i ^ 1 < len(nodes) else "")
            at[leaf] = i // 2
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


ROWS = [(i, "abé"[i % 3] if i % 5 else None, f"text {i}") for i in range(70)] + [(None, "a", None), (7, "a", ""), (7, "a", ""), (900, "lone", "x")]


@pytest.mark.parametrize("block_levels", [1, 2, 12])
def test_manifest_equals_one_tree(spark, block_levels):
    df = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "id long, group string, text string, tree string, pos int").repartition(3)
    altered = F.when(F.col("id") % 7 == 0, leaf_hash("id", "group", F.concat("text", F.lit("!"))))
    found = merkle_manifest(df.withColumn("leaf", leaf_hash("id", "group", "text")).withColumn("changed", altered), block_levels)
    got = found.withColumn("folded", fold_proof("leaf", "proof")).collect()

    def leaf(i, group, text):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, group, text)])

    key = lambda r: (r[1] is not None, (r[1] or "").encode())
    groups = [[(r[0], leaf(*r)) for r in sorted(g, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))]
              for _, g in groupby(sorted(ROWS, key=key), key)]
    tops = [climb([h for _, h in g]) for g in groups]
    root, upper = climb([top for top, _ in tops])
    want = sorted((h, str(i), top, root, tuple(proof + up)) for g, (top, proofs), up in zip(groups, tops, upper) for (i, h), proof in zip(g, proofs))
    assert sorted((r.leaf, str(r.id), r.subroot, r.root, tuple((s.left or "") + (s.right or "") for s in r.proof)) for r in got) == want
    assert all(r.folded == root for r in got)
    # A changed row leads to another root, by as many copied nodes as the tree is high.
    assert {r.id for r in got if r.copied} == {i for i, _, text in ROWS if i is not None and i % 7 == 0}
    assert all(r.copied[-1] != root and len(r.copied) == len(r.proof) + 1 for r in got if r.copied)


def test_small_manifests(spark):
    schema = "id string, group int, leaf string, changed string"
    assert merkle_manifest(spark.createDataFrame([], schema)).count() == 0
    row = merkle_manifest(spark.createDataFrame([("k", 3, "ab", "cd")], schema)).first()
    assert (row.subroot, row.root, row.proof, row.copied) == ("ab", "ab", [], ["cd"])
