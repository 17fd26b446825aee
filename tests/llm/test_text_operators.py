"""Text operators against brute-force versions, exact round trips and held-out accuracy on small built rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.contamination import contamination
from ledgerloom.llm.language import identify_language, language_samples
from ledgerloom.llm.license_scan import license_labels
from ledgerloom.llm.main_text import compose_page, main_text, page_blocks
from ledgerloom.llm.near_duplicates import choose_bands, near_duplicate_classes
from ledgerloom.llm.pieces import PieceModel, decode_pieces, encode_pieces
from ledgerloom.llm.quality import order_rules, quality_verdicts
from ledgerloom.llm.repeated_passages import remove_repeated_passages, sort_suffixes
from ledgerloom.llm.token_files import WordEncoder, read_token_files, write_token_files
from ledgerloom.llm.toxicity import fit_severity, grade_severity

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, block string, n_words string, component string"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words(text: str | None) -> list[str]:
    return WORD.findall(lower(text or ""))


def invented(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéf", k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Invented texts with copies, near copies, a shared passage, and odd rows."""
    rng = random.Random(4)
    base = [invented(rng, n) for n in (60, 80, 120, 300)]
    near = [base[2].replace(" ", "  ", 3) + " end", " ".join(base[2].split()[1:]), " ".join(base[2].split()[:-2] + ["x", "y"])]
    shared = invented(rng, 40)
    mixed = [f"{invented(rng, 30)} {shared}\n{invented(rng, 5)}" for _ in range(4)]
    odd = [None, "", " \n\t", "é", "one two", "One, two!", "a" * 400, "ab" * 30 + "é" * 60, "x y z " * 50, invented(rng, 20_000), "\x00 \x1c b"]
    rows = [*base, *base[:2], *near, *mixed, *odd]
    return [*enumerate(rows), (3, base[3]), (None, base[0])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "b", "w", "c") for i, t in texts], SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, *columns) -> dict:
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect() if r.doc_id is not None}


def test_contamination_matches_brute_force(spark, docs, none, texts):
    items = [("7", texts[0][1]), ("10", " ".join(texts[3][1].split()[50:70])), ("3", "One two"), ("4", None), ("5", "?"), ("7", texts[0][1])]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(contamination(docs, bench), "n_words", "n_hit", "item_ids", "contaminated")
    for i, text in texts[:-1]:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            n = min(13, len(wanted))
            windows = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            for k in range(len(own) - n + 1) if n else ():
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(item)
        assert got[i] == (len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)), i
    assert contamination(docs, bench).count() == len(texts)
    assert contamination(none, bench).count() == 0
    assert contamination(docs, bench.limit(0)).where("contaminated").count() == 0


def test_near_duplicates_match_brute_force(docs, none, texts):
    sets = {}
    for k, (i, text) in enumerate(texts[:-1]):
        own = words(text)
        sets[k] = (i, {tuple(own[a : a + 5]) for a in range(max(len(own) - 4, 1))} if own else set())
    parent, links = {k: k for k in sets}, Counter()
    for a in sets:
        for b in range(a):
            both = len(sets[a][1] & sets[b][1])
            if both and both >= 0.8 * len(sets[a][1] | sets[b][1]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if p == high else p for k, p in parent.items()}
    classes = {k: min(sets[m][0] for m in sets if parent[m] == parent[k]) for k in sets}
    got = near_duplicate_classes(docs).collect()
    assert len(got) == len(texts)
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in got if r.doc_id is not None) == Counter(
        (sets[k][0], classes[k], links[k]) for k in sets)
    assert near_duplicate_classes(none).count() == 0


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("ledgerloom.llm.near_duplicates.BLOCK_DOCS", 8)
    base = invented(random.Random(1), 200).split()
    rows = [(k, " ".join([*base[:k], f"new{k}", *base[k:]])) for k in range(60)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 59)}


def test_bands_reach_the_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 91), (7, 7), (None, 4)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {k: 0 for k in range(41)} | {90: 90, 91: 90}


def test_repeated_passages_match_brute_force(docs, none, texts):
    holders: dict[bytes, int] = {}
    for i, text in texts[:-1]:
        data = (text or "").encode()
        for k in range(len(data) - 49):
            holders[data[k : k + 50]] = min(i, holders.get(data[k : k + 50], i))
    got = by_id(remove_repeated_passages(docs), "n_bytes", "n_removed", "n_spans", "kept")
    whole = by_id(remove_repeated_passages(docs, whole_characters=True), "kept")
    for i, text in texts[:-1]:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49):
            if holders[data[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert got[i] == (len(data), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum(), kept), i
        whole[i][0].decode()
    assert remove_repeated_passages(none).count() == 0


def test_suffixes_are_sorted():
    rng = np.random.default_rng(2)
    text = np.concatenate([np.tile(rng.integers(97, 99, 70, dtype=np.uint8), 5), rng.integers(97, 100, 300, dtype=np.uint8), np.zeros(58, np.uint8)])
    suffixes = rng.permutation(600)
    order, group = sort_suffixes(text, suffixes, 50)
    strings = [text[s : s + 50].tobytes() for s in suffixes[order]]
    assert strings == sorted(strings)
    assert len(set(strings)) == len(set(group.tolist())) == len(set(zip(strings, group.tolist())))


def test_pieces_equal_the_library_and_decode(docs, none, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = by_id(decode_pieces(encode_pieces(docs, path), path), "ids", "text")
    for i, text in texts[:-1]:
        assert list(got[i][0]) == library.encode(text or ""), i
        assert got[i][1] == (text or ""), i
    model = PieceModel(path)
    assert model.decode(model.encode(["a ▁b 😀\n"])[0]) == "a  b 😀\n"
    long = ["a" * 5000, "ab" * 300 + "é" * 400, "x😀y" * 200, "abcdefghij" * 90, "abcdefghij" * 90 + "k", " " * 500 + "x"]
    assert [ids.tolist() for ids in model.encode(long)] == library.encode(long)
    assert encode_pieces(none, path).count() == 0


def test_token_files_hold_the_library_ids(docs, none, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    manifest = write_token_files(docs, path)
    place = 0
    rows = sorted(read_token_files(manifest).collect(), key=lambda r: r.start)
    expected = sorted(texts, key=lambda t: -1 if t[0] is None else t[0])
    for row, (i, text) in zip(rows, expected, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (i, place, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        place += len(ids)
    assert read_token_files(write_token_files(none, path)).count() == 0


def test_words_of_any_script_get_the_library_ids():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    codes = [c for c in range(0x20000) if not 0xD800 <= c < 0xE000 and not 0x3400 <= c < 0xD7A0][::3] + [0x1E4EC, 0x2B73A, 0x323B0]
    texts = [f"a{chr(c)}b 1{chr(c)}. {chr(c)}\u0301x" for c in codes]
    for text, coded in zip(texts, encoder.tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(encoder.encode(text), encoder.type).tolist() == coded.ids, ascii(text)


def test_rules_are_ordered_by_rejections_per_second(spark):
    docs = spark.range(3000).selectExpr("repeat('some words ', 20) AS text")
    slow = F.regexp_count(F.repeat("text", F.lit(300)), F.lit("[a-z]+ s")) > 0
    rules = {"never": F.length("text") < 0, "slow": slow, "fast": F.length("text") > 0}
    for names in (["never", "slow", "fast"], ["fast", "never", "slow"]):
        assert order_rules(docs, {name: rules[name] for name in names}) == ["fast", "slow", "never"]


def test_quality_counts_match_brute_force(docs, none, texts):
    got = by_id(quality_verdicts(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for i, text in texts[:-1]:
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        many = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if many[run] > 1 for j in range(5)}
        assert got[i] == (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
                          len(repeated), len(own) < 10 or 100 * len(repeated) > 20 * len(own)), i
    assert quality_verdicts(none).count() == 0


def test_quality_cascade_names_a_reason(spark):
    rows = [(1, "word " * 3 + "a b c d e f g h"), (2, " ".join(f"{c}b#" for c in "abcdefghijkl")), (3, "a b c d e f g h i j " + "z" * 60)]
    got = by_id(quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string")), "kept", "failed_rule")
    assert got == {1: (True, None), 2: (False, "mostly signs"), 3: (False, "one character over and over")}


def test_licences(spark, none):
    rows = [(1, "x CC-BY 4.0, all rights RESERVED. cc by"), (2, "y Licensed under the Apache License, Version 2.0."), (3, None), (4, "cc all by rights"),
            (5, "This program is free software: you can now redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation"), (None, "cc by")]
    got = by_id(license_labels(spark.createDataFrame(rows, "doc_id long, text string")), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert got[1] == (10, 3, 1, 8, "cc-by,reserved", "cc-by,reserved")
    assert got[2] == (9, 0, None, None, "", "apache-2.0")
    assert got[3] == (0, 0, None, None, "", "") and got[4] == (4, 0, None, None, "", "")
    assert got[5][1:] == (1, 20, 20, "gpl", "gpl,gpl-notice")
    assert license_labels(none).count() == 0


def test_language_of_held_out_texts(spark, none):
    rng = random.Random(8)
    # Made-up languages: each has words of its own over one alphabet.
    speak = {lang: ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(3, 9))) for _ in range(80)] for lang in ("aa", "bb", "cc")}
    rows = [(k, " ".join(rng.choices(speak[lang], k=rng.randint(5, 60))), lang) for k, lang in enumerate(list(speak) * 60)]
    rows += [(900, None, "aa"), (901, "12 !", None), (902, "", "bb")]
    all_docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language_samples(all_docs.where("doc_id < 90 OR doc_id >= 900"))
    got = by_id(identify_language(all_docs, samples), "lang_pred", "rejected")
    assert np.mean([got[k][0] == lang for k, _, lang in rows[90:180]]) > 0.98
    assert all(got[k] == ("und", True) for k in (900, 901, 902))
    assert identify_language(none, language_samples(none.withColumn("lang", F.lit("x")))).count() == 0


def test_severity_grows_with_toxic_words(spark, none):
    rng = random.Random(5)
    # Made-up stand-ins for insults.
    bad = [f"grumpf{end}" for end in ("", "en", "ig", "er")] + ["zonk", "blarg"]
    rows = []
    for k in range(600):
        text = [invented(rng, 1) for _ in range(rng.randint(20, 60))]
        hits = rng.randint(1, 5) if k % 5 == 0 else 0
        rows.append((k, " ".join(text + rng.sample(bad, hits)), int(hits > 0), hits))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int, hits int")
    model = fit_severity(labelled.where("doc_id < 400"))
    got = by_id(grade_severity(labelled, model), "severity", "toxic")
    held_out = rows[400:]
    assert np.mean([got[k][1] == bool(toxic) for k, _, toxic, _ in held_out]) > 0.97
    assert np.mean([got[k][0] for k, _, _, hits in held_out if hits > 3]) > np.mean([got[k][0] for k, _, _, hits in held_out if hits == 1])
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "a")], "doc_id long, text string")
    assert not any(r.toxic for r in grade_severity(odd, model).collect())
    assert grade_severity(none, fit_severity(none.withColumn("toxic", F.lit(1)))).count() == 0


def test_main_text_of_unseen_layouts(spark):
    rng = random.Random(77)
    pages, wanted = [], []
    for k in range(120):
        html, labels = compose_page(rng)
        pages.append((k, html))
        wanted.append("\n".join(b[1] for b, main in zip(page_blocks(html), labels) if main))
    pages += [(500, None), (501, ""), (502, "<p"), (503, "<nav><a href=x>Home</a></nav>")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert np.mean([got[k] == text for k, text in enumerate(wanted)]) > 0.9
    assert got[500] == got[501] == got[502] == ""
    html = ("<title>t</title><div class=sidebar>Login</div><article><h1>A &amp;  B</h1><p>First <b>bold\n word</b>.<p>Second one.</article>"
            "<footer>&copy; me</footer>")
    one = main_text(spark.createDataFrame([(1, html)], "page_id long, html string")).first()
    assert one.text == "A & B\nFirst bold word.\nSecond one."


def test_main_text_of_long_deep_and_repeated_pages(spark):
    schema = "page_id long, html string, text string, n_blocks string"
    short = "<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>One sentence of the article, and more.</article>"
    long = "<article>" + "<p>A paragraph of a long article, one of many.</p>" * 20_000 + "</article>"
    deep = "<article>" + "<x-a><p>Text below tags that nobody closes." * 20_000
    rows = [(1, short), (1, short), (None, short), (2, long), (3, deep)]
    got = [(r.page_id, r.text) for r in main_text(spark.createDataFrame([(*row, "x", "y") for row in rows], schema).coalesce(1)).collect()]
    alone = main_text(spark.createDataFrame([(1, short, "", "")], schema)).first().text
    assert got[:3] == [(1, alone), (1, alone), (None, alone)] and alone.startswith("Title\nOne")
    assert [text.count("\n") + 1 for _, text in got[3:]] == [20_000, 20_000]
    assert main_text(spark.createDataFrame([], schema)).count() == 0
