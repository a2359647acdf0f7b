"""Suffix arrays of integer sequences in numpy, sorted as deep as needed."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in suffix order, and each position's rank: equal for suffixes equal over ``depth`` symbols at least.

    Larsson-Sadakane refinement: suffixes sorted over h symbols are sorted over
    2h by the rank of their position h further on, and only groups that still
    tie are sorted again.  Symbols must not be negative; a suffix that ends is
    smaller than its extensions.
    """
    n = len(symbols)
    # As many symbols as fit in one integer make the first key; numbering those in use makes them small.
    used = np.flatnonzero(np.bincount(symbols)) if n else symbols
    number = np.zeros(int(used.max(initial=0)) + 1, np.int64)
    number[used] = np.arange(1, len(used) + 1)
    bits = (len(used) + 1).bit_length()
    done = max(1, min(62 // bits, depth))
    symbols = np.r_[number[symbols], np.zeros(done, np.int64)]
    keys = symbols[:n].copy()
    for k in range(1, done):
        keys <<= bits
        keys |= symbols[k:n + k]
    order = np.argsort(keys)
    rank, active = np.empty(n, np.int64), np.arange(n)
    new, at = _changes(keys[order]), order
    while n:
        # A group's rank is the place of its first member; groups of one are done.
        begin = active[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        rank[at] = begin
        tied = ~(new & np.r_[new[1:], True])
        active, begin, at = active[tied], begin[tied], at[tied]
        if done >= depth or not len(active):
            break
        ahead = np.where(at + done < n, rank[np.minimum(at + done, n - 1)] + 1, 0)
        keys = begin * (n + 1) + ahead
        again = np.argsort(keys)
        new, at = _changes(keys[again]), at[again]
        order[active] = at
        done *= 2
    return order, rank


def _changes(values: np.ndarray) -> np.ndarray:
    """Where a value differs from the one before it."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return new


def find_suffixes(text: np.ndarray, order: np.ndarray, queries: np.ndarray, begin: np.ndarray, need: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each query suffix ``queries[begin:]``, the range of ``order`` that shares its first ``need`` symbols.

    All queries are searched side by side: each further symbol narrows a range
    by two binary searches.  An absent query gets an empty range.
    """
    low, high = np.zeros(len(begin), np.int64), np.full(len(begin), len(order), np.int64)
    for depth in range(int(need.max(initial=0))):
        open_ = np.flatnonzero((depth < need) & (low < high))
        if not len(open_):
            break
        wanted = queries[begin[open_] + depth]
        bounds = []
        for past in (False, True):
            a, b = low[open_].copy(), high[open_].copy()
            while (busy := a < b).any():
                middle = (a + b) // 2
                at = order[np.minimum(middle, len(order) - 1)] + depth
                symbol = np.where(at < len(text), text[np.minimum(at, len(text) - 1)], -1)
                below = busy & ((symbol <= wanted) if past else (symbol < wanted))
                a, b = np.where(below, middle + 1, a), np.where(busy & ~below, middle, b)
            bounds.append(a)
        low[open_], high[open_] = bounds
    return low, high


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, ``limit`` at most.

    ``text`` (uint8) needs ``limit`` bytes after the last suffix.  Eight bytes are
    compared at a time, for the pairs that still agree; the last step tells
    the exact byte.
    """
    eight = np.lib.stride_tricks.sliding_window_view(text, 8)
    shared, open_ = np.zeros(len(order), np.int64), np.arange(1, len(order))
    for at in range(0, limit, 8):
        a, b = (np.ascontiguousarray(eight[order[open_ - k] + at]).view("<u8").ravel() for k in (0, 1))
        differ = a ^ b
        same = differ == 0
        low = differ[~same] & (~differ[~same] + np.uint64(1))
        shared[open_[~same]] = at + np.log2(low.astype(np.float64)).astype(np.int64) // 8
        open_ = open_[same]
    shared[open_] = limit
    return np.minimum(shared, limit)
