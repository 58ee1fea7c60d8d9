import hashlib
import random
from collections import defaultdict

import pytest

from landverdict.llm import chat_trie


def _plain(convs):
    """The trie by brute force: every prefix of every conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    result = set()
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        leaf = lambda other: not any(len(n) == len(other) + 1 and n[: len(other)] == other for n in members)
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        children = sum(len(other) == len(node) + 1 for other in below)
        result.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children, sum(map(leaf, below)), saved, digest))
    return result


@pytest.mark.parametrize("slice_turns", [1, 7, 200_000])
def test_finds_and_sums_every_prefix(spark, slice_turns):
    rng = random.Random(slice_turns)
    # chat turns made up for the test
    said = [("user", "hi"), ("user", ""), ("", "user"), ("assistant", "né ok"), ("assistant", "bye"), ("user", "h" * 30)]
    convs = {conv: tuple(rng.choice(said[: rng.randint(1, 6)]) for _ in range(rng.randint(0, 6))) for conv in range(-3, 80)}
    convs |= {conv: (said[0], said[3]) for conv in range(100, 130)} | {200: tuple(said * 10), 201: tuple(said * 10)}
    rows = [(conv, n or None, role or None, text or None, b"") for conv, turns in convs.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", b"")], "conv_id long, turn int, role string, text string, parent binary")
    ids = spark.createDataFrame([(conv,) for conv in convs], "conv_id long")
    found = chat_trie.prefix_trie(table, ids, slice_turns=slice_turns).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == _plain(convs)


def test_equal_order_and_empty_table(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 0, "user", "b"), (3, 0, "user", "b"), (3, 0, "user", "b")]
    schema = "conv_id long, turn int, role string, text string"
    found = chat_trie.prefix_trie(spark.createDataFrame(rows, schema)).collect()
    assert [r.n_convs for r in found if r.conv_id == 1 and r.depth == 2] == [2]
    assert [r.n_convs for r in found if r.conv_id == 3 and r.depth == 2] == [1]
    assert chat_trie.prefix_trie(spark.createDataFrame([], schema)).collect() == []
