"""FM-index over word numbers: finds phrases in a shard of texts by backward search."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there.

    Zeros are separators; each counts as a symbol of its own, so that equal
    passages compare only up to their next separator.
    """
    size = len(symbols)
    rank = np.empty(size, np.int64)
    gaps = np.flatnonzero(symbols == 0)
    rank[:] = symbols.astype(np.int64) + len(gaps)
    rank[gaps] = np.arange(len(gaps))
    step = 1
    order = np.argsort(rank, kind="stable")
    while True:
        ordered = rank[order]
        new = np.empty(size, np.int64)
        new[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        if not size or new[order[-1]] == size - 1:
            return order
        follow = np.zeros(size, np.int64)
        follow[: size - step] = new[step:] + 1
        rank = new * (size + 1) + follow
        order = np.argsort(rank, kind="stable")
        step *= 2


class WaveletRanks:
    """Counts how often a symbol occurs before a place, one bit level of the symbols at a time."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (symbols >> bit) & 1
            before = np.concatenate(([0], np.cumsum(ones)))
            zeros = len(symbols) - int(before[-1])
            self._levels.append((bit, before, zeros))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        first = np.zeros_like(places)
        for bit, before, zeros in self._levels:
            one = (symbols >> bit) & 1 == 1
            first = np.where(one, zeros + before[first], first - before[first])
            places = np.where(one, zeros + before[places], places - before[places])
        return places - first


class FmIndex:
    """``symbols``: positive word numbers with a zero before each text and at the end.

    The place of every ``sample``-th word and of every first word is stored; other
    occurrences walk back, word by word, to the nearest stored one.
    """

    def __init__(self, symbols: np.ndarray, sample: int = 8):
        order = suffix_order(symbols)
        self._before = symbols[order - 1]  # the last separator precedes the first
        self._ranks = WaveletRanks(self._before)
        self._starts = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        stored = (order % sample == 0) | (self._before == 0)
        self._stored_before = np.concatenate(([0], np.cumsum(stored)))
        self._stored = order[stored]
        self._is_stored = stored

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases that occur, with the first and last-but-one suffix row of each.

        Row k of ``phrases`` has ``lengths[k]`` word numbers, then anything; -1 is a word the texts don't have.
        """
        alive = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._before), np.int64)
        for step in range(1, int(lengths.max(initial=0)) + 1):
            going = lengths[alive] >= step
            own = alive[going]
            words = phrases[own, lengths[own] - step].astype(np.int64)
            known = (words > 0) & (words < len(self._starts) - 1)
            at = np.where(known, words, 0)
            low_new = self._starts[at] + self._ranks.rank(at, low[own])
            high_new = self._starts[at] + self._ranks.rank(at, high[own])
            low[own], high[own] = low_new, np.where(known, high_new, low_new)
            alive = alive[high[alive] > low[alive]]
        return alive, low[alive], high[alive]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Position in the symbols of each suffix row."""
        places, walked, todo = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        rows = rows.copy()
        while len(todo):
            ready = self._is_stored[rows]
            places[todo[ready]] = self._stored[self._stored_before[rows[ready]]] + walked
            todo, rows = todo[~ready], rows[~ready]
            symbols = self._before[rows].astype(np.int64)
            rows = self._starts[symbols] + self._ranks.rank(symbols, rows)
            walked += 1
        return places
