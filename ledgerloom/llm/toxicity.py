"""Grade the severity of toxic language with a cumulative-link ordinal regression.

Features are words and their beginnings, which inflected forms share, hashed into buckets; only buckets tied to toxic texts in the
training sample are kept.  Labels say toxic or not; toxic training texts are graded
by how many tied words they hold.  The model has one weight per bucket, shared by all
thresholds: P(grade > k) = sigmoid(features . weights - threshold k).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, text_chunks

BUCKETS = 1 << 22
BEGINNINGS = (4, 5, 6, 7, 8)  # bytes
GRADES = 3  # above 0, which is not toxic


@dataclass
class SeverityModel:
    weights: np.ndarray  # per bucket
    thresholds: np.ndarray  # one per grade above 0, ascending

    def exceed(self, score: np.ndarray) -> np.ndarray:
        """Probability of more than each grade but the highest."""
        return 1 / (1 + np.exp(self.thresholds[None, :] - score[:, None]))


def _text_words(column: pa.Array, used: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct buckets of each text: first row, row after the last, text number, bucket.

    With ``used``, a flag per bucket, the others are left out.
    """
    for row, end, data, offsets in text_chunks(column):
        words = Words(data, offsets)
        owner = np.repeat(np.arange(end - row), words.counts)
        pairs = []
        for word, hashes in [(slice(None), words.hashes), *map(words.beginnings, BEGINNINGS)]:
            bucket = (hashes % np.uint64(BUCKETS)).astype(np.int64)
            keep = slice(None) if used is None else used[bucket]
            pairs.append((owner[word] * BUCKETS + bucket)[keep])
        distinct = np.unique(np.concatenate(pairs))
        yield row, end, distinct // BUCKETS, distinct % BUCKETS


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, owner, bucket in _text_words(batch.column("text")):
            cuts = np.searchsorted(owner, np.arange(end - row + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").slice(row, end - row), pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(bucket.astype(np.int32)))],
                ["toxic", "buckets"])


def training_labels(labels: DataFrame, id_col: str = "doc_id", toxic_col: str = "toxic", texts: int = 3000) -> DataFrame:
    """At most ``texts`` toxic and as many other ids with their labels, the first by a hash of the id.

    Chosen from the labels alone, so that only these texts need to be fetched.  Rows without id or label are not used.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(toxic_col).isNotNull()).select(id_col, toxic_col)
    first = [known.where(kind).orderBy(F.xxhash64(id_col), id_col).limit(texts) for kind in (F.col(toxic_col) > 0, F.col(toxic_col) <= 0)]
    return first[0].union(first[1])


def fit_severity(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic", texts: int = 3000,
                 min_texts: int = 5, steps: int = 300) -> SeverityModel:
    """Fit on at most ``texts`` toxic and as many other texts, chosen by a hash of the text.

    Rows without text or label are not used, and equal texts count once.  A word is
    tied to toxic texts if ``min_texts`` of them hold it and it is ten times as common there.
    Without such words the model calls nothing toxic.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(toxic_col).isNotNull()).select(
        F.col(text_col).alias("text"), (F.col(toxic_col) > 0).cast("int").alias("toxic"), F.xxhash64(text_col).alias("rank"))
    many = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, texts / max(many.get(1, 0), 1))).otherwise(min(1.0, texts / max(many.get(0, 0), 1)))
    chosen = known.where(F.pmod("rank", F.lit(1_000_000)) < share * 1_000_000)
    rows = chosen.select("toxic", "text").mapInArrow(_buckets, "toxic int, buckets array<int>").toArrow().to_pandas()
    rows = rows[~rows["buckets"].map(lambda own: own.tobytes()).duplicated()]
    toxic = rows["toxic"].to_numpy(bool)
    none = SeverityModel(np.zeros(BUCKETS), np.full(GRADES, 10.0))
    if not toxic.any() or toxic.all() or not rows["buckets"].map(len).any():
        return none
    owner = np.repeat(np.arange(len(rows)), rows["buckets"].map(len))
    bucket = np.concatenate([np.asarray(b, np.int64) for b in rows["buckets"]])
    held = np.bincount(bucket[toxic[owner]], minlength=BUCKETS)
    others = np.bincount(bucket[~toxic[owner]], minlength=BUCKETS)
    tied = (held >= min_texts) & (held / toxic.sum() > 10 * (others + 1) / (~toxic).sum())
    if not tied.any():
        return none
    keep = tied[bucket]
    owner, column = owner[keep], np.unique(bucket[keep], return_inverse=True)[1]
    names = np.flatnonzero(tied)
    hits = np.bincount(owner, minlength=len(rows))
    found = toxic & (hits > 0)
    if not found.any():
        return none
    limits = np.quantile(hits[found], np.arange(1, GRADES) / GRADES)
    grade = np.where(found, 1 + (hits[:, None] > limits[None, :]).sum(axis=1), 0)

    above = grade[:, None] > np.arange(GRADES)[None, :]
    weights, thresholds = np.full(len(names), 1.0), np.arange(1.0, GRADES + 1)
    moments = [np.zeros(len(names) + GRADES), np.zeros(len(names) + GRADES)]
    for step in range(1, steps + 1):  # Adam on the mean log loss of all thresholds
        score = np.bincount(owner, weights[column], minlength=len(rows))
        error = SeverityModel(weights, thresholds).exceed(score) - above
        slope = np.concatenate([np.bincount(column, error.sum(axis=1)[owner], minlength=len(names)), -error.sum(axis=0)]) / len(rows)
        slope[: len(names)] += 1e-5 * weights
        moments = [0.9 * moments[0] + 0.1 * slope, 0.99 * moments[1] + 0.01 * slope**2]
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, thresholds = weights - move[: len(names)], np.sort(thresholds - move[len(names) :])
    full = np.zeros(BUCKETS)
    full[names] = weights
    return SeverityModel(full, thresholds)


def grade_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text",
                   min_probability: float = 0.2) -> DataFrame:
    """Expected severity of every text: ``doc_id, severity, toxic_probability, toxic``.

    ``severity`` is the expected grade, from 0 to 3; ``toxic`` tells whether a grade above 0
    has more than ``min_probability``.  Null and empty texts have no features and severity near 0.
    Null ids and repeated rows are graded like others.
    """
    names = np.flatnonzero(model.weights)
    weights, thresholds = model.weights[names], model.thresholds

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = np.zeros(BUCKETS)
        full[names] = weights
        fitted = SeverityModel(full, thresholds)
        for batch in batches:
            for row, end, owner, bucket in _text_words(batch.column("text"), full != 0):
                above = fitted.exceed(np.bincount(owner, full[bucket], minlength=end - row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] > min_probability)],
                    ["doc_id", "severity", "toxic_probability", "toxic"])

    text = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return text.mapInArrow(grade, "doc_id long, severity double, toxic_probability double, toxic boolean")
