"""The conversation trie against a version that visits every prefix in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.conversation_trie import conversation_trie
from ledgerloom.llm.digests import list_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth string, n_convs string"


def brute(turns: list, ids: set) -> list[tuple]:
    talks = {c: [] for c in ids}
    for conv, turn, role, text in sorted((t for t in turns if t[0] is not None), key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = defaultdict(list)
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(conv)
    out = []
    for node, convs in members.items():
        inside = [m for m in members if m[:len(node)] == node]
        leaves = [m for m in inside if not any(len(o) == len(m) + 1 and o[:-1] == m for o in members)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in inside if m)
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(m) == len(node) + 1 for m in inside), len(leaves), saved))
    return sorted(out, key=str)


@pytest.mark.parametrize("component_turns", [1, 25, 200_000])
def test_trie_equals_every_prefix(spark, component_turns):
    rng = random.Random(3)
    turns = []  # invented chat turns
    for conv in range(60):
        for turn in range(rng.randint(1, 6)):
            turns.append((conv, turn if turn else None, rng.choice(["user", None]), rng.choice(["a", "bb", "ccc"])))
    turns += [(100 + k, t, "user", "same") for k in range(3) for t in range(40)]  # deep and repeated
    turns += [(None, 1, "user", "no conversation"), (200, 1, None, None), (201, 1, "", "")]
    ids = {7, 300, 301}
    df = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA)
    nodes, ends = conversation_trie(df, spark.createDataFrame([(i,) for i in ids], "conv_id long"), component_turns)
    got = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars").collect()
    assert sorted(map(tuple, got), key=str) == brute(turns, ids)
    assert ends.count() == len({t[0] for t in turns if t[0] is not None} | ids)
    assert {r.conv_id for r in ends.where("depth = 0").collect()} == {300, 301}


def test_repeated_rows_are_turns_and_no_rows_give_no_nodes(spark):
    rows = spark.createDataFrame([(1, 1, "user", "hi", "", "")] * 2, SCHEMA)
    assert conversation_trie(rows)[0].agg(F.max("depth")).first()[0] == 2
    nodes, ends = conversation_trie(rows.where("false"))
    assert nodes.count() == ends.count() == 0


def test_digests_cover_each_ordered_list(spark):
    rows = [(k, v) for k in (None, 1, 2) for v in range(k or 30_000)]
    got = {r.k: r.sha256 for r in list_digests(spark.createDataFrame(rows, "k int, v long").orderBy(F.rand(1)), "k", "v").collect()}
    want = {k: hashlib.sha256(",".join(str(v) for v in range(k or 30_000)).encode()).hexdigest() for k in (None, 1, 2)}
    assert got == want
