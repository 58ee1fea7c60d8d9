import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from landverdict.llm import token_store
from landverdict.llm.word_encoder import WordEncoder


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("most", [0, 1, 255, 256, 49_407, 2**32 - 1])
def test_planes_give_the_ids_back(plane_bits, most):
    for size in (0, 1, 7, 8, 1000):
        ids = np.random.default_rng(size).integers(0, most, size, np.uint32, endpoint=True)
        assert (token_store.unpack_ids(token_store.pack_ids(ids, block=64, plane_bits=plane_bits)) == ids).all()


def test_words_encode_like_whole_texts(tokenizer_file):
    rng = random.Random(1)
    signs = "abcXYZ ,.'!\n\téÉßµª́İΣ一\x1c\x85  019<|>"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 60))) for _ in range(3000)] + ["it's <|endoftext|> don't.", "a.. b., c,. Éa.", "Á. x"]
    whole = Tokenizer.from_file(tokenizer_file).encode_batch(texts, add_special_tokens=False)
    encoder = WordEncoder(tokenizer_file, max_words=500)
    for at in range(0, len(texts), 100):
        found = encoder.encode(texts[at : at + 100])
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in found] == [e.ids for e in whole[at : at + 100]]


def test_store_keeps_document_order(spark, tokenizer_file, tmp_path):
    rows = [(k * 7919 % 1000, "the house " * (k % 9), k) for k in range(300)] + [(5000, None, 0), (5001, "", 0), (-3, "word " * 40_000, 0), (5002, "b", 0), (5002, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    store = str(tmp_path / "store")
    token_store.write_tokens(docs, store, tokenizer_file, 2, chunk_ids=500)
    found = sorted(token_store.read_tokens(spark, store).collect(), key=lambda r: r.start)
    tokenizer, start = Tokenizer.from_file(tokenizer_file), 0
    assert len(found) == len(rows)
    for row, (doc, text, _) in zip(found, sorted(rows, key=lambda r: (r[0], r[1] or ""))):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (doc, start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens
    empty = str(tmp_path / "empty")
    token_store.write_tokens(docs.where("false"), empty, tokenizer_file, 2)
    assert token_store.read_tokens(spark, empty).count() == 0
