"""A compressed full-text index over words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by at least their first ``depth`` symbols."""
    rank, known = text.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while known < depth:
        ahead = np.zeros(len(rank), dtype=np.int64)
        ahead[:-known] = rank[known:] + 1
        pair = rank * (rank.max() + 2) + ahead
        order = np.argsort(pair, kind="stable")
        fresh = np.concatenate(([0], np.diff(pair[order]) != 0))
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(fresh)
        known *= 2
    return order


class WaveletTree:
    """Counts of each symbol in any prefix, from one packed bit row per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.bits = max(1, int(n_symbols - 1).bit_length())
        self.rows, self.before, self.zeros = [], [], []
        for level in reversed(range(self.bits)):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, dtype=bool)), bitorder="little").view("<u8")
            self.rows.append(packed)
            self.before.append(np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.uint32))))
            self.zeros.append(len(ones) - int(ones.sum()))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        every = np.arange(n_symbols)
        self.starts = self._descend(every, np.zeros(n_symbols, dtype=np.int64))

    def _descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for row, before, zeros, level in zip(self.rows, self.before, self.zeros, reversed(range(self.bits)), strict=True):
            word, bit = ends >> 6, (ends & 63).astype(np.uint64)
            ones = before[word] + np.bitwise_count(row[word] & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
            ends = np.where(symbols >> level & 1, zeros + ones, ends - ones)
        return ends

    def count(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the matching end."""
        return self._descend(symbols, ends) - self.starts[symbols]


class FMIndex:
    """Finds patterns of up to ``depth`` symbols in ``text``, whose symbols are below ``n_symbols``."""

    def __init__(self, text: np.ndarray, n_symbols: int, depth: int):
        self.suffixes = sort_suffixes(text, depth + 1)
        self.tree = WaveletTree(text[self.suffixes - 1], n_symbols)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_symbols))))

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) of the patterns at ``starts`` of ``text``, read backwards.

        A pattern with at most one occurrence left is not followed further;
        its range then holds that occurrence of its end alone.
        """
        last = text[starts + length - 1]
        low, high = self.first[last], self.first[last + 1]
        open_ = np.flatnonzero(high - low > 1)
        for back in range(length - 2, -1, -1):
            symbol = text[starts[open_] + back]
            low[open_] = self.first[symbol] + self.tree.count(symbol, low[open_])
            high[open_] = self.first[symbol] + self.tree.count(symbol, high[open_])
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high
