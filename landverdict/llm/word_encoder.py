"""Token ids of whole texts, encoding each distinct word only once per task."""

from __future__ import annotations

from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers


_LONG = 64  # letters; longer words are not remembered


class Words:
    """The words of some texts: the ``distinct`` ones, which of them stands at each ``place``, and where each text's places start and end (``bounds``)."""

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        self.distinct, self.place = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        self.bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()


class WordEncoder:
    """Encodes texts with a lower-casing tokenizer whose tokens never reach across white space.

    For such a tokenizer the ids of a text are the ids of its words in a row, so
    a word met before costs one dictionary look-up.  Words of western letters,
    also before a full stop or comma, go to the tokenizer's merge model directly;
    all others pass through the whole tokenizer.  About ``max_words`` words of
    ordinary length are remembered; then the memory is emptied and filled anew.
    """

    def __init__(self, tokenizer_file: str, max_words: int = 350_000):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        self._max_words = max_words
        self._ids: dict[str, bytes] = {}
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # how the merge model spells each letter up to U+00FF
        self._letters = {n: spell(chr(n).lower())[0][0] for n in range(256) if chr(n).isalpha()}
        self._ends = {"": b""} | {end: self._encode([end])[0] for end in ".,"}
        if self._encode(["Één other, word."]) != self.encode(["Één other, word."]):
            raise ValueError("the tokenizer keeps case or white space, so words can't be encoded one by one")

    def _encode(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: Iterable[str]) -> None:
        known, other = self._ids, []
        for word in words:
            stem = word[:-1] if word[-1:] in self._ends else word
            if not stem.isalpha() or not (stem.isascii() or max(stem) <= "\u00ff"):
                other.append(word)
                continue
            plain = stem.lower()
            if plain not in known:
                known[plain] = array("I", [token.id for token in self._model.tokenize(plain.translate(self._letters))]).tobytes()
            known[word] = known[plain] + self._ends[word[len(stem) :]]
        for at in range(0, len(other), 10_000):
            part = other[at : at + 10_000]
            known.update(zip(part, self._encode(part), strict=True))

    def _ids_of(self, words: list[str]) -> list[bytes]:
        new = [word for word in words if word not in self._ids]
        if len(self._ids) + len(new) > self._max_words:
            self._ids.clear()
            new = words
        self._learn(new)
        found = list(map(self._ids.__getitem__, words))
        for word in new:
            if len(word) > _LONG:
                self._ids.pop(word, None)
                self._ids.pop(word[:-1].lower(), None)
                self._ids.pop(word.lower(), None)
        return found

    def token_counts(self, words: Words) -> np.ndarray:
        """How many ids each text has."""
        sizes = np.fromiter(map(len, self._ids_of(words.distinct)), np.int64, len(words.distinct)) // 4
        return np.diff(np.append(0, np.cumsum(sizes[words.place]))[words.bounds])

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """Per text its ids as 32-bit integers in the machine's byte order; none for null."""
        words = Words(pa.array(texts, pa.string()))
        known = self._ids_of(words.distinct)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        ends = np.cumsum(sizes[words.place])
        # each word's ids are copied from where they start among those of the distinct words
        shift = (np.cumsum(sizes) - sizes)[words.place] - (ends - sizes[words.place])
        ids = np.frombuffer(b"".join(known), np.uint32)[np.repeat(shift, sizes[words.place]) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.append(0, ends)[words.bounds].tolist()
        return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
