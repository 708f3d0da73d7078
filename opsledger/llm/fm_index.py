"""FM-index over a shard of word ids: suffix order, wavelet-tree ranks, sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE = 16   # every so many text positions are kept; the others are reached by stepping back


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order.

    Zeros end a passage and differ from each other, by position, so no comparison runs
    past one; the last word must be zero. Prefix lengths double, and only suffixes that
    still share their prefix with another take part.
    """
    n = len(words)
    stops = words == 0
    first = words.astype(np.int64) + int(stops.sum())
    first[stops] = np.arange(int(stops.sum()))
    order = np.argsort(first, kind="stable")
    rank = np.empty(n, np.int64)
    slots, keys, known = np.arange(n), first[order], 1
    while len(slots):
        new = np.ones(len(slots) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(slots)), 0))]
        slots = slots[~(new[:-1] & new[1:])]
        open_ = order[slots]
        keys = rank[open_] * n + rank[open_ + known] if len(slots) else keys[:0]
        by = np.argsort(keys, kind="stable")
        order[slots], keys, known = open_[by], keys[by], 2 * known
    return order


class FMIndex:
    """Searches word phrases in a sequence of word ids in which zeros separate passages."""

    def __init__(self, words: np.ndarray):
        order = suffix_order(words)
        before = words[order - 1]
        self.size, self.before_stop = len(words), before == 0
        size = int(words.max()) + 2
        self.levels, sequence = [], before
        for bit in range(size.bit_length() - 1, -1, -1):
            ones = (sequence >> bit & 1).astype(bool)
            count = np.zeros(self.size + 1, np.int32)
            np.cumsum(ones, out=count[1:])
            self.levels.append((bit, self.size - int(count[-1]), count))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])
        symbols = np.arange(size)
        starts = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=size))[:-1]])
        self.shift = starts - self._down(symbols, np.zeros(size, np.int64))
        marked = self.before_stop | (order % SAMPLE == 0)
        self.marked, self.sample_no, self.samples = marked, np.cumsum(marked) - 1, order[marked]

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros, count in self.levels:
            ones = count[at]
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def _extend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row of ``symbol`` followed by what stands before row ``at``."""
        return self._down(symbol, at) + self.shift[symbol]

    def _back(self, at: np.ndarray) -> np.ndarray:
        """Row of the suffix that starts one word earlier."""
        symbol = np.zeros(len(at), np.int64)
        row = at
        for bit, zeros, count in self.levels:
            ones = count[row]
            one = count[row + 1] > ones
            symbol |= one.astype(np.int64) << bit
            row = np.where(one, zeros + ones, row - ones)
        return row + self.shift[symbol]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase number, start position)`` of every occurrence.

        ``phrases`` has a phrase a row, filled up with zeros on the left.
        """
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        known = phrases.max(axis=1, initial=0) < len(self.shift)
        alive = alive[known]
        high[~known] = 0
        for column in range(phrases.shape[1] - 1, -1, -1):
            alive = alive[phrases[alive, column] > 0]
            symbol = phrases[alive, column]
            low[alive], high[alive] = self._extend(symbol, low[alive]), self._extend(symbol, high[alive])
            alive = alive[low[alive] < high[alive]]
        count = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), count)
        row = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]
        start, walk, steps = np.empty(len(which), np.int64), np.arange(len(which)), 0
        while len(walk):
            done = self.marked[row]
            start[walk[done]] = self.samples[self.sample_no[row[done]]] + steps
            walk, row, steps = walk[~done], self._back(row[~done]), steps + 1
        return which, start
