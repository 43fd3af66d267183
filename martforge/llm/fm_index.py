"""An FM-index over numbered words, in numpy.

Text is a sequence of symbols 1..n, cut by boundaries (symbol 0) that no search
crosses.  Suffixes compare up to their first boundary and then by position,
which keeps the order of suffixes consistent with the order of their tails:
all that backward search and the walk to a sampled position need.
"""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text keep their place in the index.
SAMPLED = 8
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)
_BELOW = np.array([(0xFF00 >> k) & 0xFF for k in range(8)], np.uint8)  # the first k bits of a byte


def suffix_order(text: np.ndarray, symbols: int) -> np.ndarray:
    """Positions of ``text`` (which ends with a boundary) in the order of their suffixes."""
    n = len(text)
    width = max(int(symbols).bit_length(), 1)
    depth = min(n, max(1, 62 // width))
    key = np.zeros(n, np.int64)
    open_ = np.ones(n, bool)  # no boundary met yet
    for k in range(depth):
        key <<= width
        ahead = np.zeros(n, np.int64)
        ahead[: n - k] = text[k:]
        key += np.where(open_, ahead, 0)
        open_ &= ahead != 0
    order = np.argsort(key, kind="stable")
    sorted_key, still_open = key[order], open_[order]
    same = np.zeros(n, bool)  # as the row above, and not settled by a boundary
    same[1:] = (sorted_key[1:] == sorted_key[:-1]) & still_open[1:]
    rank = np.empty(n, np.int64)
    while True:
        rows = np.arange(n)
        rank[order] = np.maximum.accumulate(np.where(same, 0, rows))
        tied = same.copy()
        tied[:-1] |= same[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at] * n + rank[at + depth]
        by = np.argsort(key, kind="stable")
        order[slots] = at[by]
        key = key[by]
        same[slots] = False
        same[slots[1:]] = key[1:] == key[:-1]
        depth *= 2


class WaveletRanks:
    """How often a symbol occurs before a row, from one bit vector per bit of the symbols."""

    def __init__(self, row_symbols: np.ndarray, symbols: int):
        self.width = max(int(symbols).bit_length(), 1)
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        for level in reversed(range(self.width)):
            bit = (row_symbols >> level) & 1 == 1
            packed = np.append(np.packbits(bit), np.uint8(0))
            before = np.zeros(len(packed), np.int32)
            np.cumsum(_ONES[packed[:-1]], out=before[1:])
            self.levels.append((packed, before, int(len(bit) - before[-1])))
            row_symbols = np.concatenate([row_symbols[~bit], row_symbols[bit]])
        every = np.arange(symbols + 1)
        self.first = self._descend(every, np.zeros(symbols + 1, np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for level, (packed, before, zeros) in zip(reversed(range(self.width)), self.levels, strict=True):
            byte = row >> 3
            ones = before[byte] + _ONES[packed[byte] & _BELOW[row & 7]]
            row = np.where((symbol >> level) & 1 == 1, zeros + ones, row - ones)
        return row

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self._descend(symbol, row) - self.first[symbol]


class FMIndex:
    def __init__(self, text: np.ndarray, symbols: int):
        """``text``: integers 0..symbols, ending with 0."""
        order = suffix_order(text, symbols)
        self.before = text[order - 1]  # the symbol before each suffix; the text's last symbol, 0, precedes its start
        self.ranks = WaveletRanks(self.before, symbols)
        self.start = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols + 1))])
        kept = (order % SAMPLED == 0) | (self.before == 0)  # no walk crosses a boundary
        self.sampled_rows, self.sampled_at = np.flatnonzero(kept), order[kept]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.start[symbol] + self.ranks.rank(symbol, row)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and row after the last of each phrase (rows of equal length, symbols from 1)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before), np.int64)
        left = np.arange(len(phrases))
        for symbol in phrases.T[::-1]:
            low[left] = self._step(symbol[left], low[left])
            high[left] = self._step(symbol[left], high[left])
            left = left[low[left] < high[left]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in ``rows``."""
        found = np.empty(len(rows), np.int64)
        left, rows = np.arange(len(rows)), rows.copy()
        steps = 0
        while len(left):
            k = np.searchsorted(self.sampled_rows, rows)
            here = self.sampled_rows[np.minimum(k, len(self.sampled_rows) - 1)] == rows
            found[left[here]] = self.sampled_at[k[here]] + steps
            left, rows = left[~here], rows[~here]
            rows = self._step(self.before[rows], rows)
            steps += 1
        return found
