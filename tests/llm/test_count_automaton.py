import numpy as np
import pytest

from landverdict.llm.count_automaton import Automaton, build, summed, union


def _phrases(counts, depth):
    """Sorted arrays from a dictionary of tuples."""
    result = []
    for size in range(1, depth + 1):
        own = [(list(p), n) for p, n in counts.items() if len(p) == size]
        result.append(summed(np.array([p for p, _ in own], np.uint64).reshape(-1, size), np.array([n for _, n in own], np.int64)))
    return result


def _dictionary(phrases):
    return {tuple(p): n for rows, counts in phrases for p, n in zip(rows.tolist(), counts.tolist(), strict=True)}


@pytest.mark.parametrize("seed", range(8))
def test_lists_sums_and_finds_phrases(seed):
    rng = np.random.default_rng(seed)
    symbols = [0, 1, 7, 2**63, 2**64 - 1][: 2 + seed % 4]
    some = lambda: {tuple(int(symbols[s]) for s in rng.integers(0, len(symbols), rng.integers(1, 5))): int(rng.integers(1, 3)) for _ in range(seed * 12)}
    parts = [some() for _ in range(3)]
    want = {}
    for part in parts:
        assert _dictionary(Automaton(build(_phrases(part, 4))).phrases()) == part
        for phrase, count in part.items():
            want[phrase] = want.get(phrase, 0) + count
    joined = Automaton(build(union(Automaton(build(_phrases(part, 4))).phrases() for part in parts)))
    assert _dictionary(joined.phrases()) == want
    for size in range(1, 5):
        asked = rng.choice(np.array(symbols + [5], np.uint64), (50, size))
        assert joined.weights(asked).tolist() == [want.get(tuple(row), 0) for row in asked.tolist()]


def test_equal_endings_are_stored_once():
    many = {(first, *end): 1 for first in range(1000) for end in [(1, 2, 3), (1, 2, 4), (5, 6, 7)]}
    assert len(build(_phrases(many, 4))) < 8 * (3 * 1000 + 60)
