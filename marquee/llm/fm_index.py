"""An FM-index over symbol sequences: count and locate patterns by backward search.

The Burrows-Wheeler transform is kept as a wavelet tree, one bit array per bit
of the symbols, with counts per 64-bit word, so the rank of a symbol takes one
step per level. All searches work on arrays of patterns at once.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in sorted order, by prefix doubling."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank[order] = np.cumsum(np.r_[0, ordered[1:] != ordered[:-1]])
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class _Bits:
    """A bit array with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FMIndex:
    """Index of ``text``, an array of positive symbols; every ``sample``-th text
    position is kept to locate matches."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.r_[text, 0]  # 0 ends the text and sorts first
        order = suffix_order(text)
        transformed = text[order - 1]
        self.depth = int(text.max()).bit_length()
        self.firsts = np.r_[0, np.cumsum(np.bincount(text))]
        self.levels, symbols = [], transformed
        for level in range(self.depth - 1, -1, -1):
            bits = symbols >> level & 1
            self.levels.append(_Bits(bits))
            symbols = np.r_[symbols[bits == 0], symbols[bits == 1]]
        self.sampled = _Bits(order % sample == 0)
        self.positions = order[order % sample == 0]

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before ``at`` in the transform."""
        start, end = np.zeros_like(at), at
        for i, bits in enumerate(self.levels):
            one = (symbol >> (self.depth - 1 - i) & 1).astype(bool)
            a, b = bits.ones(start), bits.ones(end)
            start, end = np.where(one, bits.zeros + a, start - a), np.where(one, bits.zeros + b, end - b)
        return end - start

    def _symbol(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for bits in self.levels:
            a = bits.ones(at)
            one = bits.ones(at + 1) - a
            symbol, at = symbol * 2 + one, np.where(one == 1, bits.zeros + a, at - a)
        return symbol

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``patterns``, the range of suffixes that begin with it."""
        known = (patterns < len(self.firsts) - 1).all(axis=1)
        low, high = np.zeros(len(patterns), np.int64), np.where(known, self.firsts[-1], 0)
        for column in patterns.T[::-1]:
            open_ = np.flatnonzero(low < high)
            symbol = column[open_]
            low[open_], high[open_] = (self.firsts[symbol] + self.rank(symbol, x[open_]) for x in (low.copy(), high.copy()))
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, found by stepping back to a sampled one."""
        found, at, steps = np.zeros(len(rows), np.int64), rows.copy(), 0
        left = np.arange(len(rows))
        while len(left):
            here = self.sampled.ones(at)
            hit = self.sampled.ones(at + 1) > here
            found[left[hit]] = self.positions[here[hit]] + steps
            left, at, steps = left[~hit], at[~hit], steps + 1
            symbol = self._symbol(at)
            at = self.firsts[symbol] + self.rank(symbol, at)
        return found
