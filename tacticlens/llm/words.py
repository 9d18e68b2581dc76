"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than the blanks 0x20 and 0x09 to 0x0D.  The
functions work on slices of an Arrow column, so memory follows the slice size
and the longest single text, not the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scatter 64-bit values evenly (a bijection for each salt)."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(256, dtype=np.uint64), 1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers[base]
    if len(known) < n:
        known = np.full(n, base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


@dataclass
class Texts:
    """Some texts end to end: their bytes, and where each one starts."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of marked bytes; a run never crosses texts."""
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        starts, ends = self.offsets[:-1][full], self.offsets[1:][full] - 1
        first[starts], last[ends] = inside[starts], inside[ends]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes in each range; ``lower`` folds A-Z."""
        data = _LOWER[self.data] if lower else self.data
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, len(data)), out=total[1:])
        back = _powers_of(_BASE_INVERSE, len(data) + 1)
        return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and the index of each text's first word."""
        starts, ends = self.runs(~_BLANK[self.data])
        return starts, ends, np.searchsorted(starts, self.offsets)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a text column into runs of rows of about ``limit`` bytes (one row at least)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, end, Texts(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``size`` words, sorted, as hashes.

    A text with fewer words has its whole sequence as the only run; one
    without words has none.
    """
    counts = np.diff(firsts)
    start = np.repeat(firsts[:-1], counts)
    end = np.repeat(firsts[1:], counts)
    at = np.arange(firsts[0], firsts[-1])
    code = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for j in range(size):
        code = code * np.uint64(_BASE) + np.where(at + j < end, padded[at + j], np.uint64(0))
    code = mix(code)
    keep = (at + size <= end) | (at == start)
    kept = np.concatenate([[0], np.cumsum(keep)])[firsts - firsts[0]]
    code = code[keep]
    return [np.unique(code[a:b]) for a, b in zip(kept[:-1], kept[1:])]
