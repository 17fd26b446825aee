"""Remove lines that many documents share, but for one document that keeps them.

Two Bloom filters run over all lines: one of lines seen once, one of lines seen again.  A line
that is not in the second is unique, and most are; only the others are shuffled, to be counted
exactly.  Every task fills filters of its own.  When two are merged, what both have seen once
has been seen twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lookups import look_up
from .store import stored

MIN_CHARS = 40
MIN_DOCUMENTS = 5
# Bits per filter.  Each worker holds two of at most 128 MB; beyond some 200 million lines more unique
# lines pass for repeated ones and are shuffled too, 24 bytes each, with the same result.
LEAST_BITS, MOST_BITS = 1 << 19, 1 << 30
BITS_PER_LINE = 8
_SLICE = 1 << 16  # bytes of a filter that are sent and merged as one row
_SPACE = b" \t\n\x0b\x0c\r"


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Text of every document without the lines that at least ``min_documents`` documents hold.

    Lines end at ``\\n`` and are compared without white space at their ends and with A-Z lower-cased, if that leaves
    at least ``min_chars`` characters.  The document with the largest id keeps its copies of such a line.
    A null text counts as empty, which is one empty line.  Every row counts as a document; rows that
    share the largest id all keep the line, and a null id is smaller than any other.  Other columns are not read.

    Returns the id, ``n_lines`` (before), ``n_dropped`` and ``text`` (the other lines, joined by ``\\n``).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    again = docs.sparkSession.sparkContext.broadcast(_seen_again(rows, min_chars))
    suspects = stored(rows.mapInArrow(lambda batches: _suspects(batches, again.value, min_chars), f"id {kind}, line binary"))
    repeated = stored(suspects.groupBy("line").agg(F.count("*").alias("n"), F.max("id").alias("keeper"))
                      .where(F.col("n") >= min_documents))
    dropped = look_up(suspects, repeated, ["line"], "n", suspects.count()).where("NOT id <=> keeper")
    dropped = dropped.groupBy(F.col("id").alias("owner")).agg(F.collect_set("line").alias("lines"))
    # Always a shuffled join: the lines to drop grow with the documents.
    joined = rows.join(dropped.hint("merge"), F.col("id").eqNullSafe(F.col("owner")), "left").select("id", "text", "lines")
    return joined.mapInArrow(lambda batches: _cut(batches, min_chars),
                             f"id {kind}, n_lines long, n_dropped long, text string").withColumnRenamed("id", id_col)


def _line_key(line: bytes, min_chars: int) -> bytes | None:
    """16-byte digest of a line as it is compared, or None if it is too short."""
    line = line.strip(_SPACE)
    if len(line) < min_chars or not line.isascii() and len(line.decode(errors="replace")) < min_chars:
        return None
    return hashlib.blake2b(line.lower(), digest_size=16).digest()  # lower-cases A-Z only


def _document_keys(texts: pa.Array, min_chars: int) -> Iterator[tuple[int, list[bytes]]]:
    """Row number and distinct line keys of each text that has any."""
    for row, text in enumerate(texts.cast(pa.binary())):
        keys = {_line_key(line, min_chars) for line in text.as_py().split(b"\n")} - {None}
        if keys:
            yield row, list(keys)


def _bits(keys: list[bytes], n_bits: int) -> np.ndarray:
    """Two bit numbers for each key."""
    return np.frombuffer(b"".join(keys), np.uint32).reshape(-1, 4)[:, :2] & np.uint32(n_bits - 1)


def _contains(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return ((bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1).all(axis=1)


def _add(bitmap: np.ndarray, bits: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, bits.ravel() >> 3, np.uint8(1) << (bits.ravel() & 7).astype(np.uint8))


def _seen_again(rows: DataFrame, min_chars: int) -> np.ndarray:
    """The filter of lines seen at least twice."""
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    most_lines = n_bytes // max(min_chars, 1)  # a line that counts has at least as many bytes
    n_bits = LEAST_BITS
    while n_bits < min(BITS_PER_LINE * most_lines, MOST_BITS):
        n_bits *= 2
    schema = "slice int, once binary, again binary"
    own = rows.select("text").mapInArrow(lambda batches: _fill(batches, n_bits, min_chars), schema)
    merged = own.repartition("slice").mapInArrow(_merge, schema).select("slice", "again").toArrow()
    again = np.zeros(n_bits // 8, np.uint8)
    for number, part in zip(merged.column(0).to_pylist(), merged.column(1)):
        again[number * _SLICE : (number + 1) * _SLICE] = np.frombuffer(part.as_buffer(), np.uint8)
    return again


def _fill(batches: Iterator[pa.RecordBatch], n_bits: int, min_chars: int) -> Iterator[pa.RecordBatch]:
    once, again = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)
    for batch in batches:
        counts: dict[bytes, int] = {}
        for _, keys in _document_keys(batch.column(0), min_chars):
            for key in keys:
                counts[key] = counts.get(key, 0) + 1
        if counts:
            bits = _bits(list(counts), n_bits)
            _add(again, bits[_contains(once, bits) | (np.fromiter(counts.values(), np.int64) > 1)])
            _add(once, bits)
    for number in range(len(once) // _SLICE):
        part = slice(number * _SLICE, (number + 1) * _SLICE)
        if once[part].any():
            yield _filter_rows([number], [once[part]], [again[part]])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the filters' slices as they arrive; only one of each is held."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for number, *parts in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            once, again = (np.frombuffer(part.as_buffer(), np.uint8) for part in parts)
            if number not in merged:
                merged[number] = once.copy(), again.copy()
                continue
            seen, seen_again = merged[number]
            seen_again |= again | seen & once
            seen |= once
    for number, (once, again) in merged.items():
        yield _filter_rows([number], [once], [again])


def _filter_rows(numbers: list[int], once: list[np.ndarray], again: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), *[pa.array([p.tobytes() for p in parts], pa.binary())
                                                                         for parts in (once, again)]], ["slice", "once", "again"])


def _suspects(batches: Iterator[pa.RecordBatch], again: np.ndarray, min_chars: int) -> Iterator[pa.RecordBatch]:
    """One row for each document and line that may have been seen before."""
    for batch in batches:
        places, found = [], []
        for row, keys in _document_keys(batch.column("text"), min_chars):
            places += [row] * len(keys)
            found += keys
        if found:
            hit = _contains(again, _bits(found, len(again) * 8))
            ids = batch.column("id").take(pa.array(np.array(places)[hit], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary()).filter(pa.array(hit))], ["id", "line"])


def _cut(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_lines, n_dropped, texts = [], [], []
        for text, drop in zip(batch.column("text").cast(pa.binary()), batch.column("lines")):
            lines = text.as_py().split(b"\n")
            drop = set(drop.as_py() or ())
            left = [line for line in lines if _line_key(line, min_chars) not in drop] if drop else lines
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
            texts.append(b"\n".join(left))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()),
                                          pa.array(texts, pa.binary()).cast(pa.string())], ["id", "n_lines", "n_dropped", "text"])
