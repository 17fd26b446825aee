"""Join documents whose sets of word n-grams have a high Jaccard similarity.

Equal texts are merged first, so copies cost one row each.  MinHash values of the
remaining texts are cut into bands; texts that share a band are candidates, and
linking each to the smallest id of its band yields candidate groups without listing
pairs.  Each group is then verified on the full n-gram sets.  A large group is cut
by set size and by hash into blocks, and each pair of blocks whose sizes allow a
link is one unit of work: no task holds a whole group and no row is a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .memory import releasing
from .store import stored
from .words import Words, mix, text_chunks

BLOCK_DOCS = 1024  # texts of a group that are compared in one block


def choose_bands(similarity: float, recall: float, max_hashes: int = 160) -> tuple[int, int]:
    """Bands and rows per band that find a pair of this similarity with this probability.

    More rows per band let fewer dissimilar pairs through but need more bands; the
    most rows that fit ``max_hashes`` values are taken.
    """
    best = (1, 1)
    for rows in range(1, max_hashes + 1):
        chance = similarity**rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-chance))
        if bands * rows <= max_hashes:
            best = (bands, rows)
    return best


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                           similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Class of every document under links of Jaccard similarity ``similarity`` or more.

    Returns ``doc_id, class_id, n_links``: the smallest id reachable over links, and
    the number of other documents directly linked, copies included.

    A text of fewer than ``words`` words is linked only to texts with the same words.
    Null, empty and wordless texts are linked to nothing.  Rows with a null id are
    returned with a null class.  Rows that repeat an id are returned each and count as copies.
    """
    text = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    prints = stored(text.where("doc_id IS NOT NULL").mapInArrow(
        releasing(_fingerprints(words, *choose_bands(similarity, recall))),
        "doc_id long, n_words long, n_grams long, same_a long, same_b long, bands array<long>"))
    same = ["n_words", "same_a", "same_b"]
    copies = prints.where("n_words > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    firsts = prints.join(copies.withColumn("doc_id", F.col("first_id")), ["doc_id", *same]).dropDuplicates(["doc_id"])

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(banded.join(hubs, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    units = stored(_comparison_units(groups.join(firsts, F.col("node") == F.col("doc_id")), similarity))
    parts = units.count() // BLOCK_DOCS + 1
    compared = (text.join(units, "doc_id").withColumn("part", F.pmod(F.xxhash64("unit"), F.lit(parts)))
                .withColumn("text", F.col("text").cast("binary")).dropDuplicates(["doc_id", "unit", "side"])
                .groupBy("part").applyInPandas(releasing(_compare(words, similarity)), "doc_id long, links long, low long"))
    links = stored(compared)
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    linked = links.groupBy("doc_id").agg(F.sum("links").alias("links")).join(
        classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")

    # Stored, so that the join below starts from two plain shuffles, of which Spark can split a hot group of copies.
    merged = stored(copies.join(linked.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
                    .select(*same, F.coalesce("component", "first_id").alias("class_id"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    placed = prints.join(merged, same).select("doc_id", "class_id", "n_links")
    alone = prints.where("n_words = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    unnamed = text.where("doc_id IS NULL").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return placed.union(alone).union(unnamed)


def _fingerprints(words: int, bands: int, rows: int):
    rng = np.random.default_rng(5)
    masks = rng.integers(0, 2**63, bands * rows, dtype=np.uint64)
    factors = rng.integers(0, 2**63, bands * rows, dtype=np.uint64) | np.uint64(1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column("text")):
                found = Words(data, offsets)
                n = len(found.counts)
                owner, pos = found.gram_positions(words)
                grams = found.grams(words)[found.bounds[owner] + pos]
                long = np.flatnonzero(found.counts >= words)
                first = np.searchsorted(owner, long)
                bands_of = np.zeros((bands, len(long)), np.uint64)
                sizes = np.minimum(found.counts, 1)
                if len(long):
                    for band in range(bands):
                        for k in range(band * rows, band * rows + rows):
                            low = np.minimum.reduceat((grams ^ masks[k]) * factors[k], first)
                            bands_of[band] = mix(bands_of[band] * np.uint64(31) + low + np.uint64(band))
                    stops = np.append(first[1:], len(grams))
                    sizes[long] = [len(np.unique(grams[a:b])) for a, b in zip(first, stops)]
                text = np.repeat(np.arange(n), found.counts)
                place = (np.arange(len(text)) - found.bounds[text]).astype(np.uint64)
                codes = mix(found.hashes + place * np.uint64(0x9E3779B97F4A7C15))
                same = np.zeros((2, n), np.uint64)
                filled = found.counts > 0
                for k, values in enumerate((codes, mix(codes + np.uint64(7)))):
                    if len(values):
                        same[k, filled] = np.add.reduceat(values, found.bounds[:-1][filled])
                ends = np.concatenate([[0], np.cumsum(np.where(found.counts >= words, bands, 0))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(found.counts.astype(np.int64)),
                     pa.array(sizes.astype(np.int64)), pa.array(same[0].view(np.int64)), pa.array(same[1].view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                              pa.array(np.ascontiguousarray(bands_of.T).reshape(-1).view(np.int64)))],
                    ["doc_id", "n_words", "n_grams", "same_a", "same_b", "bands"])

    return read


def _comparison_units(members: DataFrame, similarity: float) -> DataFrame:
    """Which blocks of its group each text meets: ``doc_id, copies, unit, side``.

    Two sets of similarity ``s`` differ in size by a factor of ``1 / s`` at most, so
    with sizes graded by that factor only equal and neighbouring grades can link.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    graded = members.join(sizes, "component").select(
        "component", "doc_id", "copies",
        F.when(F.col("group_size") <= BLOCK_DOCS, 0)
        .otherwise(F.floor(F.log("n_grams") / math.log(1 / similarity) + 1e-9)).cast("int").alias("grade"))
    grades = graded.groupBy("component", "grade").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    near = grades.select("component", F.explode(F.array("grade", F.col("grade") + 1)).alias("grade2"), "grade", "blocks")
    pairs = (near.join(grades.select("component", F.col("grade").alias("grade2"), F.col("blocks").alias("blocks2")),
                       ["component", "grade2"])
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("block2", F.explode(F.sequence(F.lit(0), F.col("blocks2") - 1)))
             .where("grade < grade2 OR block <= block2")
             .withColumn("unit", F.xxhash64("component", "grade", "block", "grade2", "block2")))
    sides = pairs.select("component", "grade", "block", "unit", F.lit(0).alias("side")).union(
        pairs.where("grade < grade2 OR block < block2").select("component", "grade2", "block2", "unit", F.lit(1)))
    blocked = graded.join(grades, ["component", "grade"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    return blocked.join(sides, ["component", "grade", "block"]).select("doc_id", "copies", "unit", "side")


def _compare(words: int, similarity: float):
    """Linked copies of each text within its unit, and the smallest id it is connected to there."""

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["unit", "doc_id"], ignore_index=True)
        sets: list[np.ndarray] = []
        for _, _, data, offsets in text_chunks(pa.array(part["text"], pa.large_binary())):
            found = Words(data, offsets)
            owner, pos = found.gram_positions(words)
            grams = found.grams(words)[found.bounds[owner] + pos]
            cuts = np.searchsorted(owner, np.arange(len(found.counts) + 1))
            sets += [np.unique(grams[a:b]) for a, b in zip(cuts, cuts[1:])]
        ids, copies, side = (part[c].to_numpy() for c in ("doc_id", "copies", "side"))
        cuts = np.append(np.flatnonzero(np.diff(part["unit"].to_numpy(), prepend=np.nan)), len(part))
        out = []
        for a, b in zip(cuts, cuts[1:]):
            linked = similar_sets(sets[a:b], similarity)
            if side[a:b].any():
                linked &= side[a:b, None] != side[None, a:b]
            label = np.arange(b - a)
            while True:
                low = np.minimum(label, np.where(linked, label[None, :], b - a).min(axis=1))
                if (low == label).all():
                    break
                label = low
            has = np.flatnonzero(linked.any(axis=1))
            out.append(pd.DataFrame({"doc_id": ids[a:b][has], "links": (linked @ copies[a:b])[has], "low": ids[a:b][label[has]]}))
        return pd.concat(out)

    return compare


def similar_sets(sets: list[np.ndarray], similarity: float, columns: int = 4096) -> np.ndarray:
    """Whether each pair of different sets reaches the similarity, as a square boolean matrix."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, value, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = uses[value] > 1
    number = np.cumsum(uses > 1) - 1
    value, owner = number[value[shared]], owner[shared]
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    common = np.zeros((n, n), np.float32)
    width = int(value[-1]) + 1 if len(value) else 0
    for start in range(0, width, columns):
        a, b = np.searchsorted(value, [start, start + columns])
        holds = np.zeros((n, min(columns, width - start)), np.float32)
        holds[owner[a:b], value[a:b] - start] = 1
        common += holds @ holds.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    linked &= common > 0
    np.fill_diagonal(linked, False)
    return linked
