"""Identify a text's language by which language's sample compresses it best.

Each language is known by a zstandard raw-content dictionary: a stretch of its own
text.  A text is cut into pieces, every piece is compressed with each dictionary,
and the language with the smallest total wins.  Pieces keep a long text from
serving as its own dictionary, so the totals stay apart at every length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from .memory import releasing

UNKNOWN = "und"
PIECE_BYTES = 2048
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> str:
    """Lower-cased words with single spaces: case, digits and signs say little about the language."""
    return NO_LETTERS.sub(" ", text.lower()).strip()


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", order: Column | None = None,
                     texts: int = 300) -> dict[str, bytes]:
    """Dictionary content per language: the whole texts of a bounded sample.

    ``texts`` texts of each language are used, the first by ``order`` (a 64-bit hash, by default of the text).
    Only hashes low enough to be among the first are sorted, however many texts there are.
    Rows without text or language are not used.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), (F.xxhash64(text_col) if order is None else order).alias("rank"))
    share = known.groupBy("lang").agg((F.lit(4.0 * texts) / F.count("*")).alias("share"))  # one row per language
    low = known.join(F.broadcast(share), "lang").where(F.col("rank") <= F.lit(2.0**64) * F.col("share") - F.lit(2.0**63))
    first = Window.partitionBy("lang").orderBy("rank", "text")
    rows = low.withColumn("n", F.row_number().over(first)).where(F.col("n") <= texts).orderBy("lang", "n").collect()
    samples: dict[str, list[str]] = {}
    for row in rows:
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: " ".join(dict.fromkeys(map(letters_only, own))).encode() for lang, own in sorted(samples.items())}


def identify_language(docs: DataFrame, samples: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
                      min_margin: float = 0.01, level: int = 3) -> DataFrame:
    """Language of every text: ``doc_id, lang_pred, score, rejected``.

    ``score`` (0 to 1) grows with the margin by which the second-best language
    compresses worse.  A text is ``rejected`` if that margin is below ``min_margin``
    of its compressed size, or if it is ``und``: null, empty or without a letter.
    With equal sizes the first language by name is taken.  With a single known
    language every text with a letter is that language.  Repeated rows and null ids are kept;
    ids of any type, also a struct of several columns, are handed through.
    """
    languages = list(samples)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for lang in languages:
            content = zstandard.ZstdCompressionDict(samples[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            coders.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False))
        for batch in batches:
            best, score, rejected = [], [], []
            for text in batch.column("text"):  # one text at a time, as a list of them all would double the memory
                words = letters_only(text.as_py() or "")
                data = words.encode()
                if not any(map(str.isalpha, words)) or not coders:
                    best.append(UNKNOWN), score.append(0.0), rejected.append(True)
                    continue
                pieces = [data[k : k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
                sizes = np.array([sum(map(len, map(coder.compress, pieces))) for coder in coders], float)
                order = np.argsort(sizes, kind="stable")
                margin = sizes[order[1]] / sizes[order[0]] - 1 if len(sizes) > 1 else 1.0
                best.append(languages[order[0]])
                score.append(float(1 - np.exp(-20 * margin)))
                rejected.append(bool(margin < min_margin))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    ids = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return ids.mapInArrow(releasing(identify), StructType([
        ids.schema["doc_id"], StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())]))
