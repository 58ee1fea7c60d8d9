import random
import re
from collections import Counter

from landverdict.llm.collocations import collocations

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _plain(rows, least, top):
    """The same by brute force, with whole numbers of any size."""
    found, words = {}, Counter()
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(_LOWER)):
            own = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(own)
            counts.update(tuple(own[a : a + n]) for n in range(1, 6) for a in range(len(own) - n + 1))
    result = []
    for lang, counts in found.items():
        good = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[a : a + n] for p, f in good.items() for n in range(2, len(p)) for a in range(len(p) - n + 1) if f >= counts[p[a : a + n]]}
        scored = []
        for p, a in good.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def test_ranks_like_a_plain_count(spark):
    rng = random.Random(4)
    words = ["the", "The", "of", "ÉTÉ", "été", "new", "york", "x", "ab", "ba", " ", "a\x00b"]
    joints = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b"]
    rows = [(None, "en"), ("", None), (" . ", "fr"), ("word" * 900_000 + " the of", "en")]
    for _ in range(400):
        parts = rng.choices([*words, "new york city is big", "of the"], k=rng.randint(1, 30))
        rows.append(("".join(p + rng.choice(joints) for p in parts), rng.choice(["en", "en", "fr", None])))
    table = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 as phrase", "2 as n").repartition(5)
    for least, top in ((5, 40), (2, 10_000)):
        found = sorted(tuple(row) for row in collocations(table, least=least, top=top).collect())
        assert found == _plain(rows, least, top)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations(empty).collect() == []
    assert collocations(spark.createDataFrame([("a b", "en")], "text string, lang string")).collect() == []
