"""Vectorised word splitting and hashing for Arrow batches of texts.

A batch's texts lie end to end in one byte buffer, so words of thousands of
documents are found and hashed with a few array operations.  Blocks are cut by
bytes, never by content: a text is always processed whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


class Words(NamedTuple):
    """Words of a block: owning row, byte range and 64-bit hash, in text order."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` at most (one text may exceed it)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with row offsets (a null text is empty)."""
    column = pa.concat_arrays([column.cast(pa.large_string()).fill_null("")])
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def byte_values(separators: bytes, lower: bool) -> np.ndarray:
    """A 64-bit value per byte: 0 for separators; A-Z count as a-z when ``lower``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS[0]) < n:
        size = max(n, 1 << 19)
        for k, base in enumerate((_STEP, _BACK)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _POWERS[k] = np.cumprod(p)
    return _POWERS[0][:n], _POWERS[1][:n]


class RunningHash:
    """64-bit hashes of any byte ranges of ``data``, as polynomials taken from running sums.

    A hash costs the same however long its range is.
    """

    def __init__(self, data: np.ndarray, values: np.ndarray):
        up, self.down = _powers(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[:-1], out=self.total[1:])

    def ranges(self, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        return mix((self.total[begin + size] - self.total[begin]) * self.down[begin])

    def pieces(self, size: int) -> np.ndarray:
        """The ``size`` bytes from every position on."""
        return mix((self.total[size:] - self.total[:-size]) * self.down[:len(self.total) - size])


def split_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Words:
    """Maximal runs of non-separator bytes; a word never crosses rows."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty(0, np.uint64))
    inside = np.zeros(n + 1, bool)
    inside[:-1] = (values != 0)[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    cuts = offsets[:-1][offsets[:-1] < n]
    first[cuts] = inside[cuts]
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[1:][offsets[1:] > 0] - 1
    last[cuts] = inside[cuts]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end, RunningHash(data, values).ranges(start, end - start))


WHITESPACE = bytes([32, *range(9, 14)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
