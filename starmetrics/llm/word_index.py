"""An FM-index over the words of a shard of texts: exact phrase search by backward steps.

The words are symbols. The index keeps the Burrows-Wheeler transform of the sequence in a
wavelet matrix, whose ranks take one lookup per bit of a symbol, and every eighth place of
the suffix array. All phrases are searched at once, one numpy step per word.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling. Each separator (0) counts as a symbol of its
    own, so comparisons end there and repeated texts cost no more than their longest run."""
    n = len(symbols)
    breaks = np.cumsum(symbols == 0)
    rank = np.where(symbols == 0, breaks, symbols + breaks[-1]).astype(np.int64)
    step = 1
    while True:
        key = rank * (int(rank.max()) + 1)
        key[:-step] += rank[step:] if step < n else 0
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        new = np.concatenate([[1], np.cumsum(ranked[1:] != ranked[:-1]) + 1])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n or step >= n:
            return order
        step *= 2


class WordIndex:
    """Index of a sequence of symbols 1..sigma, with 0 between runs and at both ends."""

    def __init__(self, symbols: np.ndarray, sigma: int):
        order = _suffix_array(symbols)
        self.last = symbols[order - 1]       # the symbol before each suffix; symbols[-1] is 0
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=sigma + 1))])
        self.levels, sequence = [], self.last
        for bit in reversed(range(max(1, sigma.bit_length()))):
            ones = (sequence >> bit) & 1 == 1
            ranks = np.zeros(len(ones) + 1, np.int32)
            np.cumsum(ones, out=ranks[1:])
            self.levels.append((bit, ranks, len(ones) - int(ranks[-1])))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        # Places just after a separator are sampled too, so no walk has to cross one.
        self.sampled = (order % SAMPLE == 0) | (self.last == 0)
        self.places = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def _rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        low = np.zeros_like(row)
        for bit, ranks, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low_ones, row_ones = ranks[low], ranks[row]
            low = np.where(one, zeros + low_ones, low - low_ones)
            row = np.where(one, zeros + row_ones, row - row_ones)
        return row - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffix order that begin with each phrase (a padded row of symbols)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for back in range(1, int(lengths.max(initial=0)) + 1):
            at = np.flatnonzero((lengths >= back) & (high > low))
            symbol = phrases[at, lengths[at] - back]
            low[at] = self.first[symbol] + self._rank(symbol, low[at])
            high[at] = self.first[symbol] + self._rank(symbol, high[at])
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows begin: walk back to a sampled place."""
        place = np.empty(len(rows), np.int64)
        at, steps = np.arange(len(rows)), 0
        while len(at):
            known = self.sampled[rows]
            place[at[known]] = self.places[self.sample_rank[rows[known]]] + steps
            at, rows = at[~known], rows[~known]
            symbol = self.last[rows]
            rows = self.first[symbol] + self._rank(symbol, rows)
            steps += 1
        return place
