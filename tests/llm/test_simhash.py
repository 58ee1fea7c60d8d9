import random

import numpy as np
import xxhash

from landverdict.llm import simhash


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate(dict.fromkeys([32, 9, 10, 11, 12, 13], " ")).split(" ")
    words = [word for word in words if word]
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    rng = random.Random(3)
    texts = ["", " \n", "one", "Two WORDS", "É é x\x1cy a b c d e", "a\x85b c d\x0be\x0cf g"]
    texts += [" ".join(rng.choice("abcdefg") * rng.randint(1, 3) for _ in range(rng.randint(1, 40))) for _ in range(50)]
    for text in texts:
        assert simhash.fingerprint(text.encode()) == slow_fingerprint(text), text


def test_close_fingerprints_meet_at_the_nearest_anchor():
    rng = random.Random(5)
    for _ in range(300):
        one = rng.getrandbits(64)
        other = one
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            other ^= 1 << bit
        rows, keys, nearest = simhash.anchors(np.array([one, other], np.uint64))
        assert set(keys[(rows == 0) & nearest]) & set(keys[rows == 1]), (one, other)


def reachable(ids, bits, limit):
    component = {}
    for start in sorted(ids):
        if start in component:
            continue
        wave = [start]
        component[start] = start
        while wave:
            at = wave.pop()
            for other in ids:
                if other not in component and (bits[at] ^ bits[other]).bit_count() <= limit:
                    component[other] = start
                    wave.append(other)
    return component


def rows_with_copies():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(4))
    rows = [(5000 + k, " ".join(word() for _ in range(rng.randint(3, 90)))) for k in range(60)]
    for k in range(120):
        words = rows[k % 7][1].split()
        for _ in range(k % 3):
            words[rng.randrange(len(words))] = word()
        rows.append((k, " ".join(words)))
    return rows + [(7000, ""), (7001, None), (7002, "\n"), (6999, "x"), (6998, "x")]


def test_components_equal_those_of_all_pairs(spark):
    rows = rows_with_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bits = {doc: slow_fingerprint(text or "") for doc, text in rows}
    want = reachable(list(bits), bits, 4)
    for block_rows in (20_000, 10):
        found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, block_rows=block_rows).collect()}
        assert found == {doc: (f"{bits[doc]:016x}", want[doc]) for doc in bits}


def test_large_groups_keep_their_components(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**63, 5, np.uint64)
    bits = np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, (40, 3)).astype(np.uint64)).sum(axis=1, dtype=np.uint64) for c in centres])
    groups, nearest = np.zeros(len(bits), np.int64), np.ones(len(bits), bool)
    by_pairs = simhash._links(groups, bits, nearest, 4)
    monkeypatch.setattr(simhash, "_PAIRS", 10)
    by_search = simhash._links(groups, bits, nearest, 4)
    assert dict(zip(*by_pairs)) == dict(zip(*by_search))


def test_one_of_each_keeps_columns_and_odd_rows(spark):
    text = "some words that make a text of more than one shingle"
    rows = [(3, text, 1, "a"), (2, text, 2, "b"), (2, text, 2, "b"), (9, "another text that is not like the first one", 3, None), (None, text, 4, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int, bits string")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[3], rows[4]], key=str)
    assert simhash.one_of_each(docs.where("false")).count() == 0
