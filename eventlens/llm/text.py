"""Texts of an Arrow batch as NumPy arrays: bytes, words and word n-grams.

Every function works on whole texts. A null text counts as empty. Words are
maximal runs of bytes other than blank and the control characters 0x09-0x0D.
Hashes are 64 bits wide and depend on the content alone, so they agree between
tasks, executors and runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text that are turned into arrays at once; a longer text stands alone.
CHUNK_BYTES = 1 << 21

_MULTIPLIER = 0x9E3779B97F4A7C17
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers over the whole word (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[65:91] = _BYTE_CODE[97:123]


class Cache(dict):
    """A cache that stays behind when Spark ships a function that uses it."""

    def __reduce__(self):
        return Cache, ()


_powers = Cache()


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash multiplier (or of its inverse) modulo 2^64."""
    known = _powers.get(inverse)
    if known is None or len(known) < n:
        size = max(n, CHUNK_BYTES + 1)
        known = np.full(size, _INVERSE if inverse else _MULTIPLIER, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if size <= 4 * CHUNK_BYTES:
            _powers[inverse] = known
    return known[:n]


class Texts:
    """Some texts, concatenated: `data` holds the bytes, text i lies at offsets[i]:offsets[i + 1]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        if column.null_count:
            column = pc.fill_null(column, "")
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, lower: bool = False) -> np.ndarray:
        """Running polynomial hash; element i covers the first i bytes."""
        total = np.zeros(len(self.data) + 1, np.uint64)
        codes = (_LOWER_CODE if lower else _BYTE_CODE)[self.data]
        codes *= powers(len(self.data))
        np.cumsum(codes, out=total[1:])
        return total

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and end of every word, and where each text's words begin in these lists."""
        n = len(self.data)
        blank = np.ones(n + 2, bool)
        blank[1:-1] = _SPACE[self.data]
        cut = np.zeros(n + 1, bool)
        cut[self.offsets] = True
        inside = ~blank[1:-1]
        starts = np.flatnonzero(inside & (blank[:-2] | cut[:-1]))
        ends = np.flatnonzero(inside & (blank[2:] | cut[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def spans(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of the bytes of each span; equal bytes have equal hashes wherever they stand."""
        total = self.prefix_hashes(lower)
        return mix((total[ends] - total[starts]) * powers(len(self.data) + 1, inverse=True)[starts])


def ngrams(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word windows of each text, and where each text's windows begin.

    A text of fewer than n words, but at least one, has its whole sequence as
    its only window."""
    count = np.diff(first)
    windows = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], windows)
    length = np.repeat(np.minimum(count, n), windows)
    total = length.astype(np.uint64)
    for k in range(n):
        inside = length > k
        step = words[np.minimum(at + k, len(words) - 1)] if len(words) else total
        total = np.where(inside, mix(total * np.uint64(_MULTIPLIER) + step), total)
    return total, begin


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts take at most `limit` bytes together, or hold one row."""
    size = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(total, total[start] + limit, "right")) - 1)
        yield start, end
        start = end


def blocks_for(docs: DataFrame, column: str = "text", block_bytes: int = 16 << 20) -> int:
    """How many blocks of about `block_bytes` of text the rows make, one at least."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, math.ceil(total / block_bytes))
