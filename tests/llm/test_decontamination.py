import random

import numpy as np
import pytest

from landverdict.llm import decontamination as dec
from landverdict.llm.fm_index import FmIndex


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    symbols = np.concatenate(([0], rng.integers(0, 4, 400), [0])).astype(np.int32)
    index = FmIndex(symbols, sample=5)
    phrases = rng.integers(1, 5, (80, 4))
    lengths = rng.integers(1, 5, 80)
    found = {k: set(index.locate(np.arange(low, high)).tolist()) for k, low, high in zip(*(x.tolist() for x in index.search(phrases, lengths)))}
    for k, (phrase, length) in enumerate(zip(phrases, lengths)):
        places = {p for p in range(len(symbols) - length + 1) if (symbols[p : p + length] == phrase[:length]).all()}
        assert found.get(k, set()) == places


def slow(text, items, window):
    own, hit, names = dec.words((text or "").encode()), set(), set()
    for item, passage in items:
        words = dec.words((passage or "").encode())
        phrases = [words[k : k + window] for k in range(max(1, len(words) - window + 1))] if words else []
        for phrase in phrases:
            for at in range(len(own) - len(phrase) + 1):
                if own[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    names.update([] if item is None else [str(item)])
    return len(own), hit, sorted(names)


def made_up_tables(spark):
    rng = random.Random(6)
    some = lambda count, extra=(): " ".join(rng.choice(["Da", "ba", "é9", "ca", *extra]) for _ in range(count))
    items = [(k, some(rng.choice([0, 2, 5, 7]))) for k in range(8)] + [(None, "ca ca ba ca"), (20, None), (3, "Da-é9 ca;ca")]
    docs = [(k, some(rng.randint(0, 60), ["ZZ", "x,"])) for k in range(150)] + [(900, None), (901, ""), (902, "word " * 60_000 + items[0][1]), (5, "again")]
    table = spark.createDataFrame([(doc, text, None, len(text or "")) for doc, text in docs], "doc_id long, text string, items string, n_chars long")
    return items, docs, table, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("shard_words", [1 << 20, 100])
def test_hits_equal_those_of_a_plain_search(spark, monkeypatch, shard_words):
    monkeypatch.setattr(dec, "_SHARD_WORDS", shard_words)
    items, docs, _, _ = made_up_tables(spark)
    phrases = dec.Phrases(items, 4)
    found = dec.find_passages([(text or "").encode() for _, text in docs], phrases)
    for (_, text), (count, spans, names) in zip(docs, found):
        assert (count, {w for a, b in spans for w in range(a, b)}, sorted(names)) == slow(text, items, 4)


def test_blocks_of_the_benchmark_give_the_same_result(spark):
    items, docs, table, benchmark = made_up_tables(spark)
    small = table.where("doc_id <> 5")
    one = {r.doc_id: r for r in dec.benchmark_passages(small, benchmark, window=4).collect()}
    more = {r.doc_id: r for r in dec.benchmark_passages(small, benchmark.unionAll(benchmark.selectExpr("item_id", "repeat('q ', 700000) text").limit(1)), window=4, block_mb=1).collect()}
    assert one == more and len(one) == small.count()


def test_cutting_leaves_no_passage_and_clean_documents_alone(spark):
    items, docs, table, benchmark = made_up_tables(spark)
    kept = dec.cut_passages(table, benchmark, window=4)
    assert kept.schema == table.schema
    rows = {(r.doc_id, r.text): r for r in kept.collect()}
    assert all(not slow(text, items, 4)[1] and row.n_chars == len(text or "") for (_, text), row in rows.items())
    assert all((doc, text) in rows for doc, text in docs if not slow(text, items, 4)[1])
    assert dec.cut_passages(table.where("false"), benchmark).count() == 0
    assert dec.cut_passages(table, benchmark.where("false")).count() == table.count()
