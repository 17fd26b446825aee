"""The stages of the pipeline on small built documents, among them nulls, repeated rows and clashing names."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

import corpus_pipeline
from ledgerloom.llm.store import new_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, lang_pred string"


@pytest.fixture(scope="module")
def built(spark):
    """Texts of two made-up languages: copies, a near copy, a shared passage, a benchmark passage, odd rows."""
    rng = random.Random(12)
    speak = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(600)]
             for lang, letters in (("aa", "abcdefghi"), ("bb", "jklmnopqé"))}

    def say(lang: str, n: int) -> str:
        return " ".join(rng.choices(speak[lang], k=n))

    plain = {k: (say(lang, 80), lang) for k, lang in enumerate(["aa", "bb"] * 20)}
    item, shared = say("aa", 20), say("bb", 40)
    texts = plain | {
        100: plain[0], 101: (plain[1][0] + " end", "bb"),  # a copy and a near copy
        110: (say("bb", 60) + " " + shared, "bb"), 111: (shared + " " + say("bb", 60), None),
        120: (say("aa", 30) + " " + item, "aa"), 130: (None, "aa"), 131: ("12 !", None), 132: ("", None)}
    rows = [(i, text, lang, "s", len(text or ""), "k", "p") for i, (text, lang) in texts.items()]
    rows += [rows[5], (None, say("aa", 50), "aa", None, None, None, None)]
    folder = new_folder(spark, "test")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {i: text for i, (text, _) in texts.items()}, shared


def rows_of(df) -> dict:
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_stages_by_themselves(spark, built):
    folder, texts, shared = built
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert known.schema.names == docs.schema.names
    found = known.collect()
    assert sorted(str(r.doc_id) for r in found) == sorted([str(i) for i in texts if i not in (130, 131, 132)] + ["5", "None"])
    assert {r.doc_id: r.lang for r in found}[111] == "bb" and all(r["kept"] == "k" for r in found if r.doc_id is not None)

    single = rows_of(corpus_pipeline.keep_one_of_each(spark, docs, folder))
    assert set(single) == {*texts, None} - {100, 101}

    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()
    left = {r.doc_id: r for r in cut}
    assert 100 not in left and len(cut) == docs.count() - 1  # nothing is left of the copy
    assert left[110].text == texts[110] and shared not in left[111].text
    assert all(r.n_chars == len(r.text) for r in cut if r.text is not None and r.doc_id is not None)
    assert left[130].text == left[132].text == "" and left[None].text

    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert {r.doc_id for r in clean.collect()} == {*texts, None} - {120} and clean.count() == docs.count() - 1

    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name


def test_whole_run(spark, built):
    folder, texts, _ = built
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = rows_of(corpus_pipeline.run(spark, folder))
    assert set(got) == {*texts, None} - {100, 101, 120, 130, 131, 132}
    assert list(got[0].ids) == library.encode(texts[0]) and got[0].n_tokens == len(got[0].ids)
