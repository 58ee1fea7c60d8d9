"""Counts of phrases as weighted acyclic automata.

A phrase is a row of symbols (64-bit integers).  An automaton has one layer of arcs
for each place in a phrase; an arc carries a symbol, the weight of the phrase that
ends with it (0 if none does) and the state it leads to.  States from which the same
phrases continue with the same weights are stored once.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

Phrases = list[tuple[np.ndarray, np.ndarray]]  # for each length from 1 on: sorted rows of symbols, and their counts


def _starts(rows: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the one before; the first one does."""
    if not len(rows):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]).any(axis=1))))


def summed(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in order, with the sums of their counts."""
    if not len(rows):
        return rows, counts
    order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    first = _starts(rows)
    return rows[first], np.add.reduceat(counts, first)


def union(parts: Iterable[Phrases]) -> Phrases:
    """All phrases of all parts; equal ones get the sum of their counts."""
    together = zip(*parts, strict=True)
    return [summed(np.concatenate([rows for rows, _ in same]), np.concatenate([counts for _, counts in same])) for same in together]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _ramp(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def build(phrases: Phrases) -> bytes:
    """The automaton of the phrases, put together from the last place to the first."""
    layers, deeper, marks, states = [], None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for size in range(len(phrases), 0, -1):
        rows, counts = phrases[size - 1]
        if deeper is not None:  # the heads of longer phrases need arcs as well
            rows = np.concatenate((rows, deeper))
            order = np.lexsort(rows.T[::-1])
            rows = rows[order]
            first = _starts(rows)
            own = order[first]  # a phrase comes before an equal head
            leads = np.maximum(np.maximum.reduceat(order, first) - len(counts), -1) if len(first) else first
            weights = np.where(own < len(counts), np.append(counts, 0)[np.minimum(own, len(counts))], 0)
            rows = rows[first]
        else:
            leads, weights = np.full(len(rows), -1), counts
        # leads: which state below the arc leads to, -1 for none
        target = np.where(leads >= 0, np.append(states, 0)[leads] + 1, 0)
        mark = np.where(leads >= 0, np.append(marks, np.uint64(0))[leads], np.uint64(0))
        heads = _starts(rows[:, :-1]) if size > 1 else np.zeros(min(len(rows), 1), np.int64)
        arcs = _mix(_mix(_mix(rows[:, -1]) + weights.astype(np.uint64)) + mark)
        marks = np.add.reduceat(arcs, heads) if len(heads) else arcs  # equal for equal states
        _, first, states = np.unique(marks, return_index=True, return_inverse=True)
        sizes = np.diff(np.append(heads, len(rows)))[first]
        kept = np.repeat(heads[first], sizes) + _ramp(sizes)
        layers.append((np.append(0, np.cumsum(sizes)), rows[kept, -1].view(np.int64), weights[kept], target[kept]))
        deeper = rows[heads, :-1]
    parts = [np.array([len(phrases)])]
    for bounds, *arcs in reversed(layers):
        parts += [np.array([len(bounds), len(arcs[0])]), bounds, *arcs]
    return np.concatenate(parts).astype("<i8").tobytes()


class Automaton:
    """A built automaton, to be listed or searched."""

    def __init__(self, data: bytes):
        values = np.frombuffer(data, "<i8")
        self.depth, self._layers, at = int(values[0]), [], 1
        for _ in range(self.depth):
            states, arcs = values[at : at + 2].tolist()
            cuts = np.cumsum([at + 2, states, arcs, arcs, arcs])
            self._layers.append([values[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
            at = int(cuts[-1])

    def phrases(self) -> Phrases:
        """All phrases in order, with their weights."""
        rows, states, result = np.zeros((1, 0), np.uint64), np.zeros(1, np.int64), []
        for bounds, symbols, weights, target in self._layers:
            if len(bounds) < 2:
                rows, states = rows[:0], states[:0]
            sizes = np.diff(bounds)[states]
            arcs = np.repeat(bounds[states], sizes) + _ramp(sizes)
            rows = np.column_stack((np.repeat(rows, sizes, axis=0), symbols[arcs].view(np.uint64)))
            ends, goes_on = weights[arcs] > 0, target[arcs] > 0
            result.append((rows[ends], weights[arcs][ends]))
            rows, states = rows[goes_on], target[arcs][goes_on] - 1
        return result

    def weights(self, rows: np.ndarray) -> np.ndarray:
        """The weight of each row, 0 for unknown phrases; all are of one length."""
        states, found = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for place in range(rows.shape[1]):
            bounds, symbols, weights, target = self._layers[place]
            if not len(symbols):
                return np.zeros(len(rows), np.int64)
            symbols, wanted = symbols.view(np.uint64), rows[:, place]
            low, end = bounds[np.maximum(states, 0)], np.where(states >= 0, bounds[np.maximum(states, 0) + 1], 0)
            high = end
            while (open_ := low < high).any():  # halve the arcs of each state until its symbol is met
                middle = np.minimum((low + high) // 2, len(symbols) - 1)
                right = open_ & (symbols[middle] < wanted)
                low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
            at = np.minimum(low, len(symbols) - 1)
            hit = (low < end) & (symbols[at] == wanted)
            found, states = np.where(hit, weights[at], 0), np.where(hit, target[at] - 1, -1)
        return found
