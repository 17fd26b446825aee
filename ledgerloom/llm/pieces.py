"""Encode texts into the pieces of a SentencePiece BPE model, and decode them, by streaming Viterbi.

A sequence of pieces is the model's own encoding exactly if every two neighbours
are: merging the characters of both must give back the two.  That makes encoding a
search for the best path over text positions in which a step is a piece that fits its
predecessor.  Only positions within the longest piece's length of the current one can
still be extended; once all of their paths pass one boundary, the pieces before it are final.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from .memory import releasing

SPACE = "▁"  # stands for a space within pieces
CACHED_WORDS = 800_000  # about 200 MB, and half as much for as many pairs of pieces
NEVER = float("-inf")  # score of parts that do not merge
NO_PIECE = -1  # a character outside the vocabulary, spelled in bytes


class PieceModel:
    """Vocabulary of a model whose pieces hold spaces only at their start."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.texts = [model.id_to_piece(i) for i in range(size)]
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.ids = {text: i for i, text in enumerate(self.texts) if i not in special}
        self.scores = {text: model.get_score(i) for text, i in self.ids.items()}
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.spelled = [b"" if i in special else text.encode() for i, text in enumerate(self.texts)]  # control ids give nothing
        for byte, i in self.bytes.items():
            self.spelled[i] = bytes([byte])
        self.longest = max(map(len, self.ids))
        self.tree: dict = {}  # last letter: subtree of the letters before; the empty string: id of the piece that begins there
        for text, i in self.ids.items():
            node = self.tree
            for letter in reversed(text):
                node = node.setdefault(letter, {})
            node[""] = i
        self.before, self.back = "", {0: (-1, NO_PIECE)}  # the text searched last, and its steps
        # Runs of text that no piece reaches across: to the next space, or line break if no piece holds one.
        stops = SPACE if any("\n" in text for text in self.ids) else SPACE + "\n"
        self.runs = re.compile(f"{SPACE}+[^{stops}]*|[^{stops}]+|\n")
        self.fitting: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the characters of both pieces, best score first, ends in these two."""
        if len(self.fitting) > CACHED_WORDS:
            self.fitting.clear()
        fit = self.fitting[left * len(self.texts) + right] = self._stay_apart(self.texts[left], self.texts[right])
        return fit

    def _stay_apart(self, left: str, right: str) -> bool:
        parts, border, score = [*left, *right], len(left), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while (best := max(scores)) > NEVER:
            at = scores.index(best)
            if at == border - 1:
                return False
            border -= at < border
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for k in (at - 1, at):
                if 0 <= k < len(scores):
                    scores[k] = score(parts[k] + parts[k + 1], NEVER)
        return len(parts) == 2

    def stream(self, text: str) -> Iterator[int]:
        """Ids of a text in order, each given out as soon as no later character can change it.

        Steps up to the end of a beginning that the text before had as well are taken over from it.
        """
        tree, fitting, vocabulary = self.tree, self.fitting, len(self.texts)
        longest, size = self.longest, len(text)
        before, back = self.before, self.back  # position: where its last piece begins, and that piece
        self.before = ""
        known = done = 0
        for a, b in zip(text, before):
            if a != b:
                break
            known += 1
        for stop in range(known + 1, size + 1):
            node = tree
            for start in range(stop - 1, max(stop - longest, done) - 1, -1):
                node = node.get(text[start])
                if node is None:
                    back[stop] = (stop - 1, NO_PIECE)
                    break
                if "" in node:
                    piece, last = node[""], back[start][1]
                    fit = True if last < 0 else fitting.get(last * vocabulary + piece)
                    if self.fits(last, piece) if fit is None else fit:
                        back[stop] = (start, piece)
                        break
            else:
                back[stop] = (stop - 1, NO_PIECE)
            if stop - done >= 4 * longest:
                alive = set(range(stop - longest + 1, stop + 1))
                while len(alive) > 1:  # follow all open paths back to their common boundary
                    farthest = max(alive)
                    alive.remove(farthest)
                    alive.add(back[farthest][0])
                common = alive.pop()
                yield from self._path(text, back, done, common)
                back = {p: back[p] for p in range(common, stop + 1)}
                done = common
        yield from self._path(text, back, done, size)
        if done:
            self.back = {0: (-1, NO_PIECE)}
        else:
            self.before = text

    def _path(self, text: str, back: dict[int, tuple[int, int]], start: int, stop: int) -> list[int]:
        ids: list[int] = []
        while stop > start:
            end = stop
            stop, piece = back[end]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(text[stop:end].encode())]
        return ids[::-1]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; runs between spaces are encoded once, in order, and reused."""
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        words = [self.runs.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        for word in sorted(set().union(*words).difference(known)):
            known[word] = np.array([*self.stream(word)], np.int32).tobytes()
        return [np.frombuffer(b"".join(map(known.__getitem__, own)), np.int32) for own in words]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, without the space that encoding puts first; control ids give nothing."""
        text = b"".join(map(self.spelled.__getitem__, ids.tolist())).decode(errors="replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


_models: dict[str, PieceModel] = {}


def _model(path: str) -> PieceModel:
    """One model per worker process, so that later tasks find the words of earlier ones."""
    if path not in _models:
        _models[path] = PieceModel(path)
    return _models[path]


def encode_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every text: ``doc_id, ids``.

    Null and empty texts have none; every row is kept.  Ids of any type, also a struct of several
    columns, are handed through.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                ids = model.encode(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])

    text = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return text.mapInArrow(releasing(encode), StructType([text.schema["doc_id"], StructField("ids", ArrayType(IntegerType()))]))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Adds the decoded ``text`` to rows of ``doc_id, ids``: the original, with any U+2581 as a space."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                ids = part.column("ids")
                values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
                texts = [model.decode(values[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    ids = encoded.select("doc_id", "ids")
    return ids.mapInArrow(releasing(decode), StructType([*ids.schema, StructField("text", StringType())]))
