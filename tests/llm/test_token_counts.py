import math
import os
import random

from landverdict.llm import token_counts


def slow_count(word, scores):
    """Best of all ways to cut a word into pieces."""
    if not word:
        return 0.0, 0
    ways = [(slow_count(word[:-n], scores), scores[word[-n:]], 1) for n in range(len(word), 0, -1) if word[-n:] in scores]
    if word[-1] not in scores:
        size = len(word[-1].encode())
        ways.append((slow_count(word[:-1], scores), -25.0 * size, size))
    return max(((before[0] + score, before[1] + count) for before, score, count in ways), key=lambda way: way[0])


def test_shared_prefixes_give_the_best_segmentation():
    rng = random.Random(1)
    pieces = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(30)}
    scores = {piece: -math.log(1 + k) - rng.random() for k, piece in enumerate(sorted(pieces))}
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(0, 9))) for _ in range(200)}
    trie = token_counts.PrefixTrie(scores)
    trie.insert(set(list(words)[:50]))
    trie.insert(words)
    assert trie.counts == {word: slow_count(word, scores)[1] for word in words}


def test_counts_whole_texts(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "the house", 0), (1, "the house", 0), (2, None, 0), (3, "", 0), (4, "the " * 30_000, 0), (None, "一\U0001f600", 0)], "doc_id long, text string, n_words int")
    found = sorted(map(tuple, token_counts.count_tokens(docs, model).collect()), key=str)
    assert found[:5] == [(1, 2, 2), (1, 2, 2), (2, 0, 0), (3, 0, 0), (4, 30_000, 30_000)]
    assert found[5][1] == 1 and found[5][2] >= 2
    assert token_counts.count_tokens(docs.where("false"), model).count() == 0
