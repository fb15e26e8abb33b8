"""A compressed full-text index over numbers, searched for many patterns at once.

The text is kept only as its Burrows-Wheeler transform in a wavelet matrix of
packed bits. Backward search narrows the suffix range of every pattern by one
symbol a step. Suffixes are sorted by their first ``depth`` symbols, which is
enough for patterns up to that length.
"""

from __future__ import annotations

import numpy as np


def ranks(values: np.ndarray) -> np.ndarray:
    """The place of each value among the different values in ascending order,
    in half the memory where it fits."""
    small = np.int32 if len(values) < 1 << 31 else np.int64
    order = np.argsort(values, kind="stable").astype(small)
    new = np.zeros(len(values), bool)
    np.not_equal(values[order[1:]], values[order[:-1]], out=new[1:])
    out = np.empty(len(values), small)
    out[order] = np.cumsum(new, dtype=small)
    return out


class _Bits:
    """Packed bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.frombuffer(packed.tobytes() + bytes(16 - len(packed) % 8), "<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Index over ``text``, whole numbers from 0 to ``symbols`` - 1. A pattern
    must not hold 0, which separates the parts of the text."""

    def __init__(self, text: np.ndarray, symbols: int, depth: int):
        n = len(text)
        rank, step = text, 1
        while step < depth:
            pairs = rank.astype(np.int64)
            pairs *= n + symbols + 1
            pairs[:max(0, n - step)] += rank[step:] + 1
            rank = ranks(pairs)
            step *= 2
        #: Place in the text of each suffix, in sorted order.
        self.suffixes = np.argsort(rank, kind="stable").astype(np.int32 if n < 1 << 31 else np.int64)
        del rank
        self.first = np.r_[0, np.cumsum(np.bincount(text, minlength=symbols))]
        level = text[self.suffixes - 1]
        self.levels = []
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            bit = (level >> shift & 1).astype(bool)
            self.levels.append((shift, _Bits(bit), int(n - bit.sum())))
            level = np.concatenate([level[~bit], level[bit]])
        self.base = self._down(np.arange(symbols), np.zeros(symbols, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first, end) of each pattern's range in ``suffixes``; equal where
        the pattern doesn't occur. One pattern a row."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.suffixes), np.int64)
        alive = np.arange(len(patterns))
        for column in range(patterns.shape[1] - 1, -1, -1):
            symbol = patterns[alive, column]
            start = self.first[symbol] - self.base[symbol]
            low[alive], high[alive] = start + self._down(symbol, low[alive]), start + self._down(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)
