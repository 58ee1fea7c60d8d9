"""Token counts under a unigram vocabulary, scored once per shared prefix of the distinct words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from landverdict.llm.tables import column, small_batches, texts

SPACE = "▁"  # stands for the blank before a word
_BYTE_SCORE = -25.0


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probability of each piece of a vocabulary that is ordered by frequency, after Zipf's law."""
    model = SentencePieceProcessor(model_file=model_file)
    plain = [model.id_to_piece(n) for n in range(model.get_piece_size()) if not (model.is_unknown(n) or model.is_control(n) or model.is_byte(n))]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(plain, 1)}


class PrefixTrie:
    """The best segmentation of words into pieces, by forward scores along a trie of the words.

    The trie is walked depth first, so only the scores on the way from its root to
    the present word are held.  A word's token count is kept at its end for later
    texts, for about ``max_words`` words at a time.
    """

    def __init__(self, scores: Mapping[str, float], max_words: int = 350_000):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._max_words = max_words
        self.counts: dict[str, int] = {}

    def insert(self, words: set[str]) -> None:
        """Count the tokens of those words that aren't known yet.

        At each depth the best score of all pieces that end there wins; among equals
        the longest piece.  A character without a piece is spelled in its bytes.
        """
        if len(self.counts) > self._max_words:
            self.counts.clear()
        scores, longest, before = self._scores, self._longest, ""
        best, tokens = [0.0], [0]
        for word in sorted(words.difference(self.counts)):
            depth, most = 0, min(len(before), len(word))
            while depth < most and before[depth] == word[depth]:
                depth += 1
            del best[depth + 1 :], tokens[depth + 1 :]
            for end in range(depth + 1, len(word) + 1):
                top, count = -math.inf, 0
                for start in range(max(0, end - longest), end):
                    score = scores.get(word[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                if word[end - 1] not in scores:
                    size = len(word[end - 1].encode("utf-8", "replace"))
                    if best[end - 1] + size * _BYTE_SCORE > top:
                        top, count = best[end - 1] + size * _BYTE_SCORE, tokens[end - 1] + size
                best.append(top)
                tokens.append(count)
            self.counts[word] = tokens[-1]
            before = word


@cache
def _trie(model_file: str) -> PrefixTrie:
    return PrefixTrie(piece_scores(model_file))


def count_tokens(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``n_words`` and ``n_tokens`` of the whole text.

    Words are what lies between white space, each with a mark for the blank before
    it.  Null and empty texts have none; repeated rows stay; other columns are ignored.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(model_file)
        for batch in small_batches(batches, 2000):
            words = [[SPACE + word for word in text.split()] for text in texts(batch)]
            trie.insert(set(chain.from_iterable(words)))
            own = trie.counts.__getitem__
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(w) for w in words], pa.int64()), pa.array([sum(map(own, w)) for w in words], pa.int64())], ["doc_id", "n_words", "n_tokens"]
            )

    rows = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_words long, n_tokens long")
