import random

import pytest

from landverdict.llm.repeats import cut_repeats


def _plain(rows, length):
    """The same by brute force: every string that was seen before is cut."""
    seen, result = {}, []
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        out = [False] * len(data)
        for at in range(len(data) - length + 1):
            piece = data[at : at + length]
            if piece in seen:
                out[at : at + length] = [True] * length
            seen.setdefault(piece, (doc, at))
        spans = [at for at in range(len(data)) if out[at] and not (at and out[at - 1])]
        result.append((doc, len(data), spans, sum(out), bytes(b for b, gone in zip(data, out, strict=True) if not gone)))
    return result


def _cut(spark, rows, length):
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as rank", "2 as start").repartition(3)
    found = cut_repeats(table, length).collect()
    result = [(r.doc_id, r.n_bytes, [s["first"] for s in r.spans], sum(s["end"] - s["first"] for s in r.spans), bytes(r.kept)) for r in found]
    return sorted(result, key=lambda r: (r[0] is not None, r[0]))


@pytest.mark.parametrize("length", [100, 12, 2])
def test_cuts_what_a_plain_search_cuts(spark, length):
    rng = random.Random(length)
    words = ["été", "of", "the", "a", "sea", "ab", "ba", "stone", "river", "\n"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [line(40) for _ in range(4)]
    rows = [(None, shared[0]), (0, None), (1, ""), (2, "x" * 500), (3, "ab" * 300), (4, "y" + "x" * 130)]
    for doc in range(5, 60):
        text = line(rng.randint(1, 80))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            text += passage[rng.randint(0, 60) : rng.randint(80, len(passage))] + line(rng.randint(0, 9))
        rows.append((doc, text))
    rows += [(60 + n, rows[20][1]) for n in range(5)]
    assert _cut(spark, rows, length) == _plain(rows, length)


def test_long_text_and_repeated_rows(spark):
    rng = random.Random(5)
    text = "".join(rng.choice("abcdef ") for _ in range(90_000))
    rows = [(1, text), (2, "z" + text[30_000:70_000] + "z"), (3, "short"), (3, "short"), (4, text[:150]), (4, text[:150])]
    found = _cut(spark, rows, 100)
    assert [(r[0], r[2], r[3]) for r in found] == [(1, [], 0), (2, [1], 40_000), (3, [], 0), (3, [], 0), (4, [0], 150), (4, [0], 150)]


def test_empty_table(spark):
    assert _cut(spark, [], 100) == []
