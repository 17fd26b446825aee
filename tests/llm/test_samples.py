"""Which texts the learned operators are fitted on, and texts that have no language."""

from __future__ import annotations

from ledgerloom.llm.language import identify_language, language_samples
from ledgerloom.llm.toxicity import training_labels


def test_samples_are_whole_texts_and_bounded(spark):
    rows = [(f"{lang} {'word ' * 300}end {k}", lang) for lang in ("xx", "yy") for k in range(30)] + [(None, "xx"), ("text", None)]
    got = language_samples(spark.createDataFrame(rows, "text string, lang string"), texts=5)
    assert got.keys() == {"xx", "yy"}
    assert got["xx"].count(b"end") == 1 and len(got["xx"]) > 1500  # equal but for a number, which is no letter


def test_signs_and_numbers_have_no_language(spark):
    docs = spark.createDataFrame([(1, "5² ½ _"), (2, None), (3, "the"), (3, "the")], "doc_id long, text string")
    got = identify_language(docs, {"en": b"the and of", "fr": b"le et de"}).collect()
    assert sorted((r.doc_id, r.lang_pred == "und") for r in got) == [(1, True), (2, True), (3, False), (3, False)]
    assert all(r.rejected for r in got if r.lang_pred == "und")


def test_training_labels_are_bounded_per_kind(spark):
    labels = spark.createDataFrame([(k, k % 3 == 0 and 1 or 0, "x") for k in range(60)] + [(None, 1, "x"), (99, None, "x")],
                                   "doc_id long, toxic int, text string")
    got = training_labels(labels, texts=15).collect()
    assert sorted(r.toxic for r in got) == [0] * 15 + [1] * 15
    assert training_labels(labels.where("false")).count() == 0
