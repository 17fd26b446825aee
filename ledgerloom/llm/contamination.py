"""Find benchmark passages in documents with a prefix-filtered set join.

Every benchmark item is cut into windows of ``window`` words (a shorter item is
one window).  A window is a set of word shingles with their places.  As the whole
window must be contained, one shingle is a sufficient prefix: the rarest one
over the whole corpus.  Only it is joined; its place gives the only possible start
of the window, and the window counts if its other shingles stand at their places too.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .memory import releasing
from .store import stored
from .words import Words, text_chunks

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 5


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  window: int = 13, one_in: int = 20) -> DataFrame:
    """Benchmark words found in each document.

    Returns ``doc_id, n_words, n_hit, n_items, item_ids, contaminated``: words, words
    inside an occurring window, items with such a window, their ids in text order, and
    whether at least one word in ``one_in`` (and at least one) is hit.

    Null and empty texts have no words and are never contaminated; an item without
    words occurs nowhere.  Rows that share an id share their hits.  Rows with a null
    id are returned without hits.
    """
    bench = items.select(F.col(item_id_col).cast("string").alias("item"),
                         F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    windows = stored(bench.mapInArrow(releasing(_window_reader(window)), "item string, win long, len int, place int, gram long"))
    short = [r.len for r in windows.where(F.col("len") < SHINGLE_WORDS).select("len").distinct().collect()]
    text = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    wanted = windows.select("gram").distinct()
    grams = text.where("doc_id IS NOT NULL").mapInArrow(
        releasing(_gram_reader(sorted({SHINGLE_WORDS, *short}))), "doc_id long, pos int, gram long")
    found = stored(grams.join(wanted, "gram", "left_semi").distinct())

    places = windows.select("win", "len", "place", "gram").distinct()
    counts = found.groupBy("gram").agg(F.count("*").alias("n"))
    ranked = places.join(counts, "gram", "left").fillna(0, "n")
    rarest = (ranked.groupBy("win", "len").agg(F.min(F.struct("n", "gram", "place")).alias("r"), F.count("*").alias("all"))
              .where("r.n > 0").select("win", "len", "all", F.col("r.gram").alias("gram"), F.col("r.place").alias("place")))
    starts = (found.join(rarest, "gram").where("pos >= place")
              .select("doc_id", "win", "len", "all", (F.col("pos") - F.col("place")).alias("start")))
    expected = starts.join(places.select("win", "place", "gram"), "win").withColumn("pos", F.col("start") + F.col("place"))
    hits = (expected.join(found, ["doc_id", "pos", "gram"], "left_semi")
            .groupBy("doc_id", "start", "len", "win", "all").count().where("count = all"))
    hits = stored(hits.select("doc_id", "start", "len", "win"))

    in_order = Window.partitionBy("doc_id").orderBy("start")
    covered = (hits.groupBy("doc_id", "start").agg((F.col("start") + F.max("len")).alias("stop"))
               .withColumn("before", F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
               .groupBy("doc_id").agg(F.sum(F.greatest(F.lit(0), F.col("stop") - F.greatest(
                   "start", F.coalesce("before", F.lit(0))))).alias("n_hit")))
    occurring = (hits.select("doc_id", "win").distinct().join(windows.select("win", "item").distinct(), "win")
                 .groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("item_ids")))
    per_doc = covered.join(occurring, "doc_id")
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (text.select("doc_id", F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("n_words"))
            .join(per_doc, "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated")))


def _gram_reader(lengths: list[int]):
    """Word n-grams of the given lengths of every text, with the number of their first word."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_chunks(batch.column("text")):
                words = Words(data, offsets)
                for n in lengths:
                    text, pos = words.gram_positions(n)
                    gram = words.grams(n)[words.bounds[text] + pos]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row:end][text]), pa.array(pos.astype(np.int32)), pa.array(gram.view(np.int64))],
                        ["doc_id", "pos", "gram"])

    return read


def _window_reader(window: int):
    """For every window of every item: its hash, its length and its shingles with their places.

    Shingles are taken so that they cover the window: at each multiple of their
    length and at its end, besides every other place, of which the rarest may be the best to join on.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("item").to_pylist()
            for row, end, data, offsets in text_chunks(batch.column("text")):
                words = Words(data, offsets)
                grams_of = cache(words.grams)
                out: dict[str, list] = {k: [] for k in ("item", "win", "len", "place", "gram")}
                for k in range(end - row):
                    n = min(int(words.counts[k]), window)
                    size = min(n, SHINGLE_WORDS)
                    for start in range(words.bounds[k], words.bounds[k + 1] - n + 1) if n else ():
                        win = int(grams_of(n)[start].view(np.int64))
                        grams = grams_of(size)[start : start + n - size + 1].view(np.int64)
                        out["item"] += [names[row + k]] * len(grams)
                        out["win"] += [win] * len(grams)
                        out["len"] += [n] * len(grams)
                        out["place"] += range(len(grams))
                        out["gram"] += grams.tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["item"], pa.string()), pa.array(out["win"], pa.int64()), pa.array(out["len"], pa.int32()),
                     pa.array(out["place"], pa.int32()), pa.array(out["gram"], pa.int64())], list(out))

    return read
