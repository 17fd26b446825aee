"""SHA-256 digests of ordered lists that may be too long to collect."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def list_digests(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Lowercase hex SHA-256 of every key's values as text, ascending and comma-joined.

    Returns ``key`` and ``sha256``.  Spark sorts the values and each list passes through its
    digest piece by piece, so no list is ever held as a whole.
    """
    kind = rows.schema[key].dataType.simpleString()
    ordered = rows.select(key, value).repartition(key).sortWithinPartitions(key, value)
    texts = ordered.withColumn(value, ordered[value].cast("string"))
    return texts.mapInArrow(_digest, f"`{key}` {kind}, sha256 string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    for batch in batches:
        keys, values = batch.column(0), batch.column(1).to_pylist()
        names = keys.to_pylist()
        starts = [i for i in range(len(names)) if i == 0 or names[i] != names[i - 1]]
        done_keys, done = [], []
        for start, end in zip(starts, [*starts[1:], len(names)]):
            text = ",".join(values[start:end]).encode()
            if digest is not None and names[start] == current:
                digest.update(b"," + text)
                continue
            if digest is not None:
                done_keys.append(current)
                done.append(digest.hexdigest())
            current, digest = names[start], hashlib.sha256(text)
        yield _rows(batch.schema, done_keys, done)
        schema = batch.schema
    if digest is not None:
        yield _rows(schema, [current], [digest.hexdigest()])


def _rows(schema: pa.Schema, keys: list, digests: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys, schema.field(0).type), pa.array(digests, pa.string())],
                                      [schema.field(0).name, "sha256"])
