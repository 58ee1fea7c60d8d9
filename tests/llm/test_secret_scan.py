"""All credentials in these tests are made up."""

import random
import re

import numpy as np

from landverdict.llm import secret_scan as scan


def made_up_texts(seed, count):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["the", "on", "er", "ing", "ha"]) for _ in range(rng.randint(1, 7)))
    key = lambda n, signs: "".join(rng.choice(signs) for _ in range(n))
    found = []
    for _ in range(count):
        secret = rng.choice([f'token = "{key(40, "0123456789abcdef")}"', f"password={key(18, '0123456789abcdef')}", "AKIA" + key(16, "ABCDEFGHIJ0123456789"), str(rng.randrange(10**15, 10**16)), word()])
        found.append(" ".join([*(word() for _ in range(20)), secret, *(word() for _ in range(20))]))
    return found


def test_patterns_take_whole_leftmost_matches():
    long = "0123456789abcdef" * 2
    text = f"Token: secret: abcdefghij API_key'='{long}' ſecret=abcdefghij AKIA0123456789AB AKIA0123456789ABC x{long}g password=a.b"
    found = [(scan.KINDS[kind], text[a:b]) for a, kind, b in scan.known_secrets(text)]
    assert found == [("assign", f"API_key'='{long}"), ("hex", long), ("access", "AKIA0123456789AB"), ("access", "AKIA0123456789ABC"), ("hex", long)]


def windows_of(texts):
    found = [(w, known) for text in texts for a, b, known in scan.candidates(text, scan.known_secrets(text)) for w in scan.windows(text, a, b)]
    return np.frombuffer(b"".join(w for w, _ in found), np.uint8).reshape(-1, scan._WINDOW), np.array([k for _, k in found])


def test_network_tells_held_out_findings():
    model = scan.fit(*windows_of(made_up_texts(1, 600)))
    rows, labels = windows_of(made_up_texts(2, 300))
    found = model.score(rows) >= model.threshold
    assert found[labels].mean() >= 0.9 and found[~labels].mean() < 0.01
    assert scan.fit(rows[labels], labels[labels]) is None


def test_finds_and_masks_in_whole_texts(spark):
    key = "0123456789abcdef" * 2
    rows = [(1, f"x {key}", 34, "a"), (1, f"x {key}", 34, "a"), (2, None, 0, "b"), (3, "", 0, None), (None, "word " * 50_000 + "password=" + key, 1, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, secrets string")
    model = scan.fit(*windows_of(made_up_texts(3, 300)))
    found = sorted(((r.doc_id, [(s.kind, s.first, s.end) for s in r.secrets]) for r in scan.find_secrets(docs, model).collect()), key=str)
    assert found == [(1, [("hex", 2, 34)]), (1, [("hex", 2, 34)]), (2, []), (3, []), (None, [("assign", 250_000, 250_041), ("hex", 250_009, 250_041)])]
    masked = sorted(map(tuple, scan.mask_secrets(docs, model).collect()), key=str)
    assert masked[:4] == [(1, "x [secret]", 10, "a"), (1, "x [secret]", 10, "a"), (2, None, 0, "b"), (3, "", 0, None)]
    assert masked[4][1] == "word " * 50_000 + "[secret]" and masked[4][2] == 250_008
    assert scan.find_secrets(docs.where("false"), None).count() == 0


def test_labelled_findings_come_from_the_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts(4, 100))), "doc_id long, text string")
    rows, labels = scan.labelled_findings(docs)
    assert 0 < labels.sum() < len(labels) and rows.shape == (len(labels), scan._WINDOW)
    assert all(re.search(rb"[0-9]", bytes(row & 127)) for row in rows[labels])
