import random

from landverdict.llm import versions


def test_recovers_exactly_the_paragraphs_that_differ(spark):
    rng = random.Random(2)
    line = lambda: " ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(rng.randint(1, 8)))
    rows = [(0, None, None), (1, "", None), (2, "a b", None), (3, "same\nsame", "same"), (4, "x " * 5000, "x " * 5000 + "y")]
    for doc in range(5, 60):
        old = [line() for _ in range(rng.choice([1, 3, 20, 150]))]
        new = [p for p in old if rng.random() < rng.choice([0, 0.5, 1])] + [line() for _ in range(rng.choice([0, 2, 40]))]
        rows.append((doc, "\n".join(old), "\n".join(new)))
    table = spark.createDataFrame(rows, "doc_id long, text string, new_text string")
    digests = table.select("doc_id", versions.paragraph_digests(table.text).alias("a"), versions.paragraph_digests(table.new_text).alias("b"))
    want = {r.doc_id: (set(r.a), set(r.b)) for r in digests.collect()}
    for found in versions.compare_versions(table).collect():
        old, new = want[found.doc_id]
        assert (sorted(found.gone), sorted(found.come)) == (sorted(old - new), sorted(new - old)), found.doc_id
        assert (found.fingerprint == found.new_fingerprint) == (old == new)
        assert found.likeness == (1 - len(old ^ new) / (len(old) + len(new)) if old or new else 1)


def test_long_paragraphs_count_in_pieces(spark):
    text = "one two three four five six seven eight nine ten\neleven\n\n twelve"
    digests = spark.createDataFrame([(text,)], "text string").select(versions.paragraph_digests(versions.column("text")))
    assert len(digests.first()[0]) == 4
