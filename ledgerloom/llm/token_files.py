"""Token ids of a corpus as flat binary files with document offsets.

One pair of files holds the documents of one partition, in ascending order of id:

* ``<name>.ids``: the token ids of its documents one after the other, as unsigned
  little-endian integers of 16 bits, or 32 if the vocabulary needs them;
* ``<name>.index``: per document its id and the end of its ids within the file, as signed
  64-bit integers.

The manifest orders the files and gives each its base: the number of ids before it,
a prefix sum over the files.  Base plus offset is a document's place in the corpus.
"""

from __future__ import annotations

import os
import re
import unicodedata
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.fs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .store import new_folder

PART_BYTES = 32 << 20  # text per pair of files
NO_ID = -(2**63)  # stands for a null document id in the index
CACHED_WORDS = 1_000_000  # about 200 MB


@cache
def _recent_characters() -> re.Pattern:
    """Characters added after Unicode 3.2, but for signs such as emoji.

    Libraries know them or not by their age, and so split, lower-case or compose them differently.
    """
    runs: list[list[int]] = []
    for code in range(0x80, 0x110000):
        if unicodedata.ucd_3_2_0.category(chr(code)) == "Cn" and unicodedata.category(chr(code))[0] != "S":
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
    return re.compile("[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in runs) + "]")


class WordEncoder:
    """Ids of a text by a tokenizer that lower-cases, drops white space and never joins words.

    As each stretch between white space is encoded by itself, its ids are kept and
    reused; texts are mostly words seen before.  ``split`` finds the tokenizer's words within a stretch.
    """

    # Contractions, runs of letters, single digits, runs of other signs.
    WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
    # Special tokens, and characters that Python and the tokenizer split or lower-case differently.
    UNUSUAL = re.compile("[\x1c-\x1fΣ]|<\\|")

    def __init__(self, path: str, split: str = WORDS):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.coded = [i.to_bytes(self.type.itemsize, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.split = regex.compile(split)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if self.UNUSUAL.search(text):
            return self._whole(text)
        stretches = text.split()
        known = self.known
        for new in {s for s in stretches if s not in known}:
            if not new.isascii() and _recent_characters().search(new):
                return self._whole(text)
            known[new] = b"".join(map(self._word, self.split.findall(unicodedata.normalize("NFC", new).lower())))
        ids = b"".join([known[s] for s in stretches])
        for kept in (self.known, self.words):
            if len(kept) > CACHED_WORDS:
                kept.clear()
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.type).tobytes()

    def _word(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            letters = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
            ids = self.words[word] = b"".join([self.coded[token.id] for token in self.model.tokenize(letters)])
        return ids


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find the words of earlier ones."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    local = re.fullmatch(r"(?:file:/*)?(/.*|[^:]*)", folder)
    if local:
        return pyarrow.fs.LocalFileSystem(), "/" + local[1].lstrip("/") if folder.startswith("file:") else os.path.abspath(folder)
    return pyarrow.fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, write the files and return their manifest: ``file, n_docs, n_tokens, base, dtype``.

    ``end_id`` closes every document, so null and empty texts have one id.  Null document ids
    come first; rows that repeat an id are all written.  ``folder`` must be one that all executors
    reach; by default a new one below the shared folder.  A task writes under a name of
    its own, and only files of finished tasks enter the manifest.
    """
    spark = docs.sparkSession
    folder = folder or new_folder(spark, "tokens")
    text = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = (text.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, (files, path) = _encoder(tokenizer_path), _open(folder)
        files.create_dir(path, recursive=True)
        name = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        end, tokens, count = np.array([end_id], encoder.type).tobytes(), 0, 0
        with files.open_output_stream(f"{path}/{name}.ids") as ids, files.open_output_stream(f"{path}/{name}.index") as index:
            for batch in batches:
                stops = []
                for one in batch["text"]:
                    data = encoder.encode(one) + end
                    ids.write(data)
                    tokens += len(data) // encoder.type.itemsize
                    stops.append(tokens)
                known = batch["doc_id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64)
                index.write(np.stack([known, np.array(stops, np.int64)], axis=1).astype("<i8").tobytes())
                count += len(stops)
        if count:
            yield pd.DataFrame({"file": [f"{folder}/{name}"], "n_docs": [count], "n_tokens": [tokens], "dtype": [encoder.type.str]})

    ordered = text.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInPandas(write, "file string, n_docs long, n_tokens long, dtype string").collect()
    base, rows = 0, []
    for row in sorted(written, key=lambda r: os.path.basename(r.file)):  # names begin with the partition's number
        rows.append((row.file, row.n_docs, row.n_tokens, base, row.dtype))
        base += row.n_tokens
    return spark.createDataFrame(rows, "file string, n_docs long, n_tokens long, base long, dtype string")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Documents of the files: ``doc_id, start, n_tokens, ids``, with ids as little-endian 32-bit integers.

    ``start`` counts the ids of all documents before.  Local files are memory-mapped.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                files, path = _open(part.file)
                if isinstance(files, pyarrow.fs.LocalFileSystem):
                    ids, index = np.memmap(f"{path}.ids", part.dtype, "r"), np.memmap(f"{path}.index", "<i8", "r")
                else:
                    ids, index = (np.frombuffer(files.open_input_file(f"{path}.{end}").read(), kind)
                                  for end, kind in (("ids", part.dtype), ("index", "<i8")))
                doc, stops = index.reshape(-1, 2).T
                starts = np.append(0, stops[:-1])
                for k in range(0, len(doc), 1000):
                    a, b = starts[k : k + 1000], stops[k : k + 1000]
                    known = pd.Series(doc[k : k + 1000], dtype="Int64")
                    yield pd.DataFrame({"doc_id": known.mask(known == NO_ID), "start": a + part.base, "n_tokens": b - a,
                                        "ids": [ids[x:y].astype("<u4").tobytes() for x, y in zip(a, b)]})

    files = max(manifest.count(), 1)
    return manifest.repartition(files, "file").mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")
