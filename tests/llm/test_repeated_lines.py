"""Repeated lines against a version that counts all lines in memory."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from ledgerloom.llm import repeated_lines
from ledgerloom.llm.repeated_lines import drop_repeated_lines


def brute(rows: list, min_chars: int, min_documents: int) -> list[tuple]:
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    holders = defaultdict(list)
    for doc, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_documents
                or doc == max((h for h in holders[key(x)] if h is not None), default=None)]
        out.append((doc, len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(out, key=str)


def rows_of(seed: int) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    lines = ["".join(rng.choices("abÉ é\x1c\xa0", k=rng.randint(0, 14))) for _ in range(60)] + ["ÉÉÉÉÉÉÉÉ", "A  shared LINE ", "\ta  shared line"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for i in range(80)]
    odd = [None, "", "\n\n", " \t", "a  shared line", "x" * 100_000, "\n".join(["a  shared line"] * 2000)]
    return rows + list(enumerate(odd, 100)) + [(None, "a  shared line\nown"), rows[3], rows[3], (3, "a  shared line")]


@pytest.mark.parametrize("min_chars,min_documents", [(8, 3), (8, 1), (0, 5), (40, 5)])
def test_lines_equal_a_full_count(spark, min_chars, min_documents):
    rows = rows_of(min_documents)
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, line string, n int").repartition(5)
    got = drop_repeated_lines(df, min_chars=min_chars, min_documents=min_documents).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, min_chars, min_documents)


def test_a_full_filter_only_costs_time(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "_contains", lambda bitmap, bits: (bits >= 0).all(axis=1))
    rows = rows_of(9)
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=8).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, 8, 5)


def test_no_documents(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id string, text string")).count() == 0
