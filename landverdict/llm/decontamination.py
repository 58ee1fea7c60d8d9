"""Finds and cuts passages of evaluation sets out of training documents."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landverdict.llm.fm_index import FmIndex
from landverdict.llm.tables import checkpointed, column, small_batches, texts, utf8

WINDOW = 10
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: A to Z in lower case; every other byte that is no digit, letter or part of a longer character as a blank.
_PLAIN = bytes(n if n >= 128 or chr(n).isalnum() else 32 for n in range(256)).lower()
_SHARD_WORDS = 1 << 20


def words(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(_PLAIN).split()


class Phrases:
    """All windows of consecutive words of some items, each window once, with the items that have it."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int):
        found: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            own = words((text or "").encode("utf-8", "replace"))
            for at in range(min(len(own), max(1, len(own) - window + 1))):
                found.setdefault(tuple(own[at : at + window]), set()).update([] if item is None else [str(item)])
        self.number = {word: n for n, word in enumerate(dict.fromkeys(chain.from_iterable(found)), 1)}
        self.lengths = np.array([len(phrase) for phrase in found], np.int64)
        self.words = np.zeros((len(found), window), np.int32)
        for row, phrase in zip(self.words, found, strict=True):
            row[: len(phrase)] = [self.number[word] for word in phrase]
        self.items = [sorted(own) for own in found.values()]


def _occurrences(shard: list[np.ndarray], phrases: Phrases) -> Iterator[tuple[int, int, int]]:
    """(document, first word, phrase) of every occurrence in the documents' word numbers (0: in no phrase).

    Only unbroken runs of phrase words that are long enough for some phrase enter the index.
    """
    sizes = np.array([len(own) for own in shard])
    symbols = np.concatenate([x for own in shard for x in (own, [0])]).astype(np.int32)
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], symbols > 0)).astype(np.int8)))
    first, end = edges[::2], edges[1::2]
    long_enough = end - first >= phrases.lengths.min()
    first, end = first[long_enough], end[long_enough]
    if not len(first):
        return
    mark = np.zeros(len(symbols) + 1, np.int8)
    mark[first] += 1
    mark[end + 1] -= 1  # with the separator behind each run
    place = np.flatnonzero(np.cumsum(mark)[:-1])
    place = np.concatenate((place[:1], place))  # and one separator before the first
    kept = symbols[place]
    kept[0] = 0
    index = FmIndex(kept)
    hit, low, high = index.search(phrases.words, phrases.lengths)
    counts = high - low
    rows = np.repeat(low - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
    at = place[index.locate(rows)]
    docs = np.searchsorted(starts, at, "right") - 1
    yield from zip(docs.tolist(), (at - starts[docs]).tolist(), np.repeat(hit, counts).tolist(), strict=True)


def find_passages(documents: list[bytes], phrases: Phrases) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """Per document: number of words, merged spans of hit words (first, end), items with an occurring window."""
    found, shard, held = [], [], 0

    def search() -> None:
        nonlocal shard, held
        spans: list[list[tuple[int, int]]] = [[] for _ in shard]
        items: list[set[str]] = [set() for _ in shard]
        for doc, at, phrase in _occurrences(shard, phrases) if len(phrases.lengths) and shard else ():
            spans[doc].append((at, at + int(phrases.lengths[phrase])))
            items[doc].update(phrases.items[phrase])
        for own, hits, names in zip(shard, spans, items, strict=True):
            merged: list[tuple[int, int]] = []
            for start, end in sorted(hits):
                if merged and start <= merged[-1][1]:
                    merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
                else:
                    merged.append((start, end))
            found.append((len(own), merged, names))
        shard, held = [], 0

    for text in documents:
        own = words(text)
        shard.append(np.fromiter(map(phrases.number.get, own, repeat(0)), np.int32, len(own)))
        held += len(own)
        if held >= _SHARD_WORDS:
            search()
    search()
    return found


def phrase_blocks(benchmark: DataFrame, *, item_col: str = "item_id", text_col: str = "text", window: int = WINDOW, block_mb: int = 16) -> Iterator[Phrases]:
    """The items' windows in blocks of about ``block_mb`` of text, so that a task holds only one block at a time."""
    items = benchmark.select(column(item_col).cast("string").alias("item"), column(text_col).cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // (block_mb << 20)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        yield Phrases(((row.item, row.text) for row in part.toLocalIterator()), window)


_FOUND = "doc_id long, n_words long, spans array<struct<first:long,end:long>>, items array<string>"


def benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    window: int = WINDOW, block_mb: int = 16,
) -> DataFrame:
    """Where documents repeat windows of ``window`` words of benchmark items.

    Returns per document ``doc_id``, ``n_words``, ``spans`` (merged spans of hit
    words, end exclusive) and ``items`` (sorted ids of the items found).  Words are
    runs of digits, letters and characters beyond ASCII, A to Z in lower case.  An
    item of fewer words than a window is one window; one without words is none.
    Null texts have no words; items without an id hit words but aren't named;
    repeated rows are answered one by one, or once where the benchmark fills
    several blocks; other columns are ignored.
    """

    rows = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).cast("string").alias("text"))
    context, blocks, found = docs.sparkSession.sparkContext, 0, None
    for phrases in phrase_blocks(benchmark, item_col=item_col, text_col=item_text_col, window=window, block_mb=block_mb):
        shared = context.broadcast(phrases)

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, 5000):
                counts, spans, items = zip(*find_passages(utf8(batch), shared.value), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()),
                     pa.array([[{"first": a, "end": b} for a, b in own] for own in spans], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                     pa.array([sorted(own) for own in items], pa.list_(pa.string()))],
                    ["doc_id", "n_words", "spans", "items"],
                )

        part = rows.mapInArrow(search, _FOUND)
        found, blocks = part if found is None else found.unionByName(part), blocks + 1
    if blocks == 1:
        return found
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), _merged(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )


def _merged(spans):
    """Sorted spans, those that touch or overlap as one."""
    join = lambda done, span: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= span["first"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(F.element_at(done, -1)["first"].alias("first"), F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end")))),
    ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.expr("cast(array() as array<struct<first:bigint,end:bigint>>)"), join)


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    places = [match.span() for match in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : places[first][0]])
        at = places[end - 1][1]
    return "\n".join([*kept, text[at:]])


def cut_passages(docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", length_col: str | None = "n_chars", window: int = WINDOW, block_mb: int = 16) -> DataFrame:
    """The documents without the passages that :func:`benchmark_passages` finds.

    Keeps all columns and all documents but those of which no word is left after
    a cut.  ``length_col``, if the table has it, gets the new length of a cut text.
    Cutting goes on until the joined rest repeats no window either.
    """
    context, result = docs.sparkSession.sparkContext, docs
    for number, phrases in enumerate(phrase_blocks(benchmark, window=window, block_mb=block_mb)):
        shared = context.broadcast(phrases)

        def clean(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, 5000):
                own, todo, gone = texts(batch, text_col), list(range(batch.num_rows)), set()
                cut = set()
                while todo:
                    hits = find_passages([own[k].encode("utf-8", "replace") for k in todo], shared.value)
                    hits = [(k, n, spans) for k, (n, spans, _) in zip(todo, hits, strict=True) if spans]
                    for k, n, spans in hits:
                        own[k] = _cut(own[k], spans)
                        if n == sum(end - first for first, end in spans):
                            gone.add(k)
                    todo = [k for k, *_ in hits if k not in gone]
                    cut.update(todo)
                if cut or gone:
                    new = [own[k] if k in cut else old for k, old in enumerate(batch.column(text_col).to_pylist())]
                    batch = batch.set_column(batch.schema.get_field_index(text_col), batch.schema.field(text_col), pa.array(new, batch.schema.field(text_col).type))
                    if length_col in batch.schema.names:
                        field = batch.schema.field(length_col)
                        sizes = [len(own[k]) if k in cut else old for k, old in enumerate(batch.column(length_col).to_pylist())]
                        batch = batch.set_column(batch.schema.get_field_index(length_col), field, pa.array(sizes, field.type))
                    batch = batch.filter(pa.array([k not in gone for k in range(batch.num_rows)]))
                yield batch

        result = (checkpointed(result) if number else result).mapInArrow(clean, docs.schema)
    return result
