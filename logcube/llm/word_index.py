"""A compressed full-text index over words: backward search on a wavelet matrix."""

from __future__ import annotations

import numpy as np


class WordIndex:
    """Counts how often a sequence of words occurs in ``runs``, for sequences within one run.

    Suffixes are sorted by their first words only, at least as many as the longest run has, which is
    all that backward search needs.  The words before them are kept as a wavelet matrix of packed
    bits.  Every run has a weight, the number of its copies.
    """

    def __init__(self, runs: list[np.ndarray], weights: np.ndarray) -> None:
        sizes = np.array([len(run) for run in runs], np.int64)
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        words = np.concatenate([np.append(run, run[:1]) for run in runs])
        inside = np.ones(len(words), bool)
        inside[self.ends] = False
        known, place = np.unique(words, return_inverse=True)
        self.text = np.where(inside, place + 1, 0)
        order = self._sorted_suffixes(int(sizes.max()))
        before = self.text[order - 1]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(self.text, minlength=len(known) + 1))))[:-1]
        self.weight = np.concatenate(([0], np.cumsum(np.repeat(weights, sizes + 1)[order])))
        self.levels = []
        for bit in reversed(range(int(len(known)).bit_length())):
            ones = (before >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            small = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[:len(small)] = small
            counted = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.levels.append((bit, packed, counted, len(ones) - int(counted[-1])))
            before = np.concatenate((before[~ones], before[ones]))
        symbols = np.arange(len(known) + 1)
        self.first = self.first - self._down(np.zeros_like(symbols), symbols)

    def _sorted_suffixes(self, depth: int) -> np.ndarray:
        """Positions of the text, sorted by the ``depth`` or more words from there on."""
        rank, order, sorted_by = self.text, np.argsort(self.text, kind="stable"), 1
        while sorted_by < depth:
            onward = np.zeros_like(rank)
            onward[:-sorted_by] = rank[sorted_by:] + 1
            key = rank * (int(rank.max()) + 2) + onward
            order = np.argsort(key, kind="stable")
            rank = np.zeros_like(rank)
            rank[order] = np.cumsum(np.append(False, np.diff(key[order]) != 0))
            sorted_by *= 2
            if rank[order[-1]] == len(order) - 1:
                break
        return order

    def _down(self, places: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        for bit, packed, counted, zeros in self.levels:
            word = places >> 6
            below = packed[word] & ((np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1))
            ones = counted[word] + np.bitwise_count(below)
            places = np.where(symbols >> bit & 1, zeros + ones, places - ones)
        return places

    def extend(self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each symbol and go on as the given ranges do."""
        both = self._down(np.concatenate((low, high)), np.tile(symbols, 2)) + np.tile(self.first[symbols], 2)
        return both[:len(low)], both[len(low):]

    def repeated_windows(self, window: int) -> np.ndarray:
        """For each run a bit per start of a ``window``, lowest first: whether its words occur again.

        All runs are read at once, each from its end to its start.  A match grows while what it holds
        occurs twice or more; where it stops, the next one ends as far left as it must.
        """
        found = np.zeros(len(self.ends), np.int64)
        run = np.arange(len(found))
        end, at = self.ends.copy(), self.ends.copy()
        low, high = np.zeros_like(end), np.full_like(end, len(self.text))
        while len(run):
            next_low, next_high = self.extend(low, high, self.text[at - 1])
            grows = self.weight[next_high] - self.weight[next_low] > 1
            # Windows that hold all of a match and the word before it occur once.
            stop = np.where(end - at >= window, at + window - 1, end - 1)
            at = np.where(grows, at - 1, stop)
            low, high = np.where(grows, next_low, 0), np.where(grows, next_high, len(self.text))
            end = np.where(grows, end, stop)
            hit = grows & (end - at >= window)
            found[run[hit]] |= 1 << (at[hit] - self.starts[run[hit]])
            left = (at > self.starts[run]) & (end - self.starts[run] >= window)
            run, end, at, low, high = run[left], end[left], at[left], low[left], high[left]
        return found
