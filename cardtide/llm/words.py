"""Words of UTF-8 texts as arrays of 64-bit hashes, computed for many texts at once.

A word is a run of ASCII letters (folded to lower case), digits and non-ASCII
characters.  UTF-8 keeps ASCII bytes apart from all others, so word borders are found
on the bytes.  The texts of an Arrow batch are taken in slices of bounded size; only
a single text larger than the bound makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IS_WORD = ((FOLD >= 97) & (FOLD <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (the SplitMix64 finaliser)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = np.uint64(0x2545F4914F6CDD1D)
_BYTE_VALUES = mix(FOLD.astype(np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a larger slice comes."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            cls.up = _powers(int(_BASE), n)
            cls.down = _powers(pow(int(_BASE), -1, 1 << 64), n)
        return cls.up, cls.down


@dataclass
class Words:
    """Words of several texts: word ``i`` has ``hashes[i]``; text ``t`` holds ``first[t]:first[t + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.first[text] : self.first[text + 1]]


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts ``data[offsets[t]:offsets[t + 1]]``; start and end are byte positions in ``data``."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = IS_WORD[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _Powers.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into ``(first row, end row, bytes, offsets)``; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words, and the text of each.  A text of fewer words, but not none, is one run."""
    h, text = words.hashes, words.text_of
    out = np.zeros(len(h), np.uint64)
    left = words.first[1:][text] - np.arange(len(h))
    for k in range(size):
        near = left > k
        out[near] = mix(out[near] + h[np.flatnonzero(near) + k])
    length = np.diff(words.first)[text]
    keep = (left >= size) | ((length < size) & (left == length))
    return out[keep], text[keep]


def long_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, at a cost that does not grow with ``size``."""
    up, down = _Powers.upto(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    return mix((total[size:] - total[:-size]) * down[: len(total) - size])
