"""Texts of an Arrow batch as flat byte arrays: words, word hashes and shingles.

All functions work on whole batches with NumPy, so no Python object is made
per word. Words are runs of ASCII letters, digits and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_WORD_BYTE = (
    ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; text i is bytes[offsets[i]:offsets[i+1]].

    The column must hold no nulls.
    """
    _, offsets, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, bounds.astype(np.int64)


def row_blocks(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about `limit` bytes each; a longer text gets a range of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every word of the texts `offsets` delimit, in order.

    The hash of a word is a polynomial over its bytes, taken from running sums.
    """
    first, last = int(offsets[0]), int(offsets[-1])
    data = raw[first:last]
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    word = _WORD_BYTE[data]
    fresh = np.zeros(n + 1, bool)
    fresh[offsets - first] = True
    begins = word.copy()
    begins[1:] &= ~word[:-1] | fresh[1:n]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | fresh[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return RangeHashes(data).of(start, end), np.searchsorted(offsets - first, start, side="right") - 1


class RangeHashes:
    """Hashes of any byte ranges of one array, from running polynomial sums."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _powers(_FACTOR, len(data)), out=self._sums[1:])
        self._scale = _powers(_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._scale[start])


def shingles(words: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every run of `size` words; a shorter text that has words is one shingle."""
    if len(words) == 0:
        return words, text
    count = np.bincount(text)
    begin = np.concatenate([[0], np.cumsum(count)[:-1]])
    place = np.arange(len(words)) - begin[text]
    keep = (place <= count[text] - size) | ((count[text] < size) & (place == 0))
    at = np.flatnonzero(keep)
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        inside = k < count[text[at]]
        step = np.where(inside, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
        value = value * _FACTOR + step
    return mix(value), text[at]
