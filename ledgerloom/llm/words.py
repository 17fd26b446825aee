"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy.

A word is a maximal run of ASCII digits, letters and non-ASCII characters, with
A-Z lower-cased.  Both rules act on single bytes of UTF-8, so whole Arrow
buffers are handled without building Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18  # texts are handled in runs of about this size, a longer text by itself

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_IS_WORD = (
    ((_BYTES >= ord("0")) & (_BYTES <= ord("9"))) | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
    | _UPPER | (_BYTES >= 128)
)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_CODES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; kept, as every chunk needs them."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, CHUNK_BYTES + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            table = np.full(size, np.uint64(base))
            table[0] = 1
            both.append(np.multiply.accumulate(table))
        _powers = (both[0], both[1])
    return _powers


class Words:
    """Words of consecutive texts: hash of each word and where each text's words begin."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        offsets = offsets - offsets[0]
        is_word = _IS_WORD[data]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        before = np.zeros(len(data), bool)
        before[1:] = is_word[:-1]
        before[inner] = False
        after = np.zeros(len(data), bool)
        after[:-1] = is_word[1:]
        after[inner - 1] = False
        self.starts = np.flatnonzero(is_word & ~before)
        self.ends = np.flatnonzero(is_word & ~after) + 1
        powers, inverse = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[_LOWER[data]] * powers[: len(data)], out=sums[1:])
        self._sums, self._inverse = sums, inverse
        self.hashes = self._hash(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.bounds)

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def beginnings(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words longer than ``size`` bytes, and the hash of their first ``size`` bytes."""
        longer = np.flatnonzero(self.ends - self.starts > size)
        return longer, self._hash(self.starts[longer], self.starts[longer] + size)

    def grams(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on; the last ``n - 1`` of a text run over its end."""
        total = np.full(max(len(self.hashes) - n + 1, 0), np.uint64(n))
        for k in range(n):
            total = total * np.uint64(0xC2B2AE3D27D4EB4F) + self.hashes[k : k + len(total)]
        return mix(total)

    def gram_positions(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Text number and word number of every ``n``-gram that lies within one text."""
        per_text = np.maximum(self.counts - n + 1, 0)
        text = np.repeat(np.arange(len(per_text)), per_text)
        first = np.cumsum(per_text) - per_text
        return text, np.arange(len(text)) - first[text]


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of at most ``limit`` bytes: first row, row after the last, bytes, offsets.

    The column must hold no nulls.
    """
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    whole = column.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole is not None and whole.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1]
        row = end
