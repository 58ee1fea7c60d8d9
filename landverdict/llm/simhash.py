"""Near-duplicate documents by SimHash fingerprints compared around the anchors of covering codes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landverdict.llm.components import components
from landverdict.llm.tables import checkpointed, column, small_batches, utf8

SHINGLE_WORDS = 4
MAX_BITS = 4
_SEED = 42
_PAIRS = 1 << 21


def shingles(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of the text's word shingles.

    Words are what lies between ASCII white space, A to Z in lower case; fewer
    words than a shingle make one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, "<u8")
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1])).tolist()
    ends = (ends - 1).tolist()
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], _SEED) for a, b in zip(starts, ends[last:], strict=False)], "<u8")


def majority(hashes: np.ndarray) -> int:
    """64 bits, each set if it is set in over half the hashes; 0 without hashes."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text: what most hashes of its shingles have in each bit; 0 without words."""
    return majority(shingles(text, shingle_words))


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, per row; a null text has no words."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            bits = np.array([fingerprint(text, shingle_words) for text in utf8(batch)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).cast("string").alias("text")).mapInArrow(measure, "doc_id long, bits long")


#: The 64 bits in three bands (first bit, bits).  Of at most 5 differing bits, one band has at most one.
_BANDS = ((0, 21), (21, 21), (42, 22))
_CODED = 15  # bits of a band in the Hamming code; the others are taken as they are


def _syndromes() -> np.ndarray:
    """For each word of 15 bits the exclusive or of the numbers (1 to 15) of its set bits; code words have 0."""
    found = np.zeros(1, np.int64)
    for bit in range(_CODED):
        found = np.concatenate((found, found ^ (bit + 1)))
    return found


_SYNDROME = _syndromes()
#: By syndrome: the changes of at most two bits that lead to a code word, the nearest code word first.
_TO_CODE = [[1 << (s - 1) if s else 0] + [(1 << (a - 1)) | (1 << ((a ^ s) - 1)) for a in range(1, 16) if s and a < a ^ s] for s in range(16)]
_CHANGES = np.array([row + [-1] * (8 - len(row)) for row in _TO_CODE], np.int64)


def anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(fingerprint's index, anchor, whether it is the nearest anchor) for every anchor that a fingerprint is compared at.

    The anchors of a band are the words whose first 15 bits are in the perfect
    Hamming code, so each word lies within one bit of its nearest anchor.  A
    fingerprint goes to every anchor within that covering radius plus one
    differing bit: two that differ in one bit of the band meet at the nearest
    anchor of either.
    """
    rows, keys, nearest = [], [], []
    every = np.arange(len(bits))
    for band, (first, width) in enumerate(_BANDS):
        own = ((bits >> np.uint64(first)) & np.uint64((1 << width) - 1)).astype(np.int64)
        changes = _CHANGES[_SYNDROME[own & ((1 << _CODED) - 1)]]
        home = own ^ changes[:, 0]
        for k in range(8 + width - _CODED):
            there = every if k == 0 or k >= 8 else np.flatnonzero(changes[:, k] >= 0)
            key = home ^ (1 << (_CODED + k - 8)) if k >= 8 else (own ^ changes[:, k])[there]
            rows.append(there)
            keys.append(key | (band << 32))
            nearest.append(np.full(len(there), k == 0))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(nearest)


def forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the first row it is linked to, directly or not."""
    first = np.arange(size)
    while True:
        low = np.minimum(first[a], first[b])
        new = first.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, first[a], low)
        np.minimum.at(new, first[b], low)
        new = new[new]
        if np.array_equal(new, first):
            return first
        first = new


def _spread(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what lies within ``max_bits`` among many fingerprints: each row found leaves the search."""
    left, found = np.arange(len(bits)), [[], []]
    while len(left):
        wave, left = [left[0]], left[1:]
        while wave and len(left):
            row = wave.pop()
            near = np.bitwise_count(bits[left] ^ bits[row]) <= max_bits
            reached = left[near]
            if len(reached):
                found[0].append(np.full(len(reached), row))
                found[1].append(reached)
                wave.extend(reached.tolist())
                left = left[~near]
    none = [np.zeros(0, np.int64)]
    return np.concatenate(found[0] or none), np.concatenate(found[1] or none)


def _links(groups: np.ndarray, bits: np.ndarray, nearest: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of one group whose fingerprints are close: as few as keep all connected."""
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(groups)])))
    size_of, start_of = np.repeat(sizes, sizes), np.repeat(starts, sizes)
    homes = np.add.reduceat(nearest.astype(np.int64), starts)
    large = homes * sizes > _PAIRS
    a, b = [], []
    for start, size in zip(starts[large], sizes[large], strict=True):
        own = _spread(bits[start : start + size], max_bits)
        a.append(own[0] + start)
        b.append(own[1] + start)
    rows = np.flatnonzero(nearest & ~np.repeat(large, sizes))
    ends = np.cumsum(size_of[rows])
    at = 0
    while at < len(rows):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _PAIRS, "right")))
        own = rows[at:upto]
        counts = size_of[own]
        left = np.repeat(own, counts)
        right = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(start_of[own], counts)
        close = (np.bitwise_count(bits[left] ^ bits[right]) <= max_bits) & (left != right)
        a.append(left[close])
        b.append(right[close])
        at = upto
    if not a:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = forest(len(groups), np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(first != np.arange(len(first)))
    return linked, first[linked]


def fingerprint_groups(distinct: DataFrame, *, max_bits: int = MAX_BITS, block_rows: int = 20_000) -> DataFrame:
    """Per fingerprint ``bits`` and ``component_id``, the smallest ``first`` among all fingerprints close to it, directly or through others.

    ``distinct`` is read several times; it has each fingerprint ``bits`` once and
    with it ``first``, a long that no other fingerprint has.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("the bands find fingerprints that differ in at most 5 bits")

    def replicas(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, first = (batch.column(name).to_numpy() for name in ("bits", "first"))
            rows, keys, nearest = anchors(bits.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[rows]), pa.array(first[rows]), pa.array(nearest)], ["anchor", "bits", "first", "nearest"])

    placed = distinct.mapInArrow(replicas, "anchor long, bits long, first long, nearest boolean")
    crowded = placed.groupBy("anchor").count().where(F.col("count") > block_rows).select("anchor", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    )
    dealt = placed.join(crowded, "anchor", "left").withColumn("pair", F.explode(pairs)).drop("blocks")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            if batch is not None:
                new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
                rest = {name: np.concatenate((rest[name], new[name])) for name in new} if rest else new
            if not rest or not len(rest["bits"]):
                continue
            anchor, pair = rest["anchor"], rest["pair"]
            groups = np.concatenate(([0], np.cumsum((anchor[1:] != anchor[:-1]) | (pair[1:] != pair[:-1]))))
            whole = len(groups) if batch is None else int(np.searchsorted(groups, groups[-1]))  # the last group may go on
            if whole:
                a, b = _links(groups[:whole], rest["bits"][:whole].view(np.uint64), rest["nearest"][:whole], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(rest["first"][a]), pa.array(rest["first"][b])], ["a", "b"])
                rest = {name: values[whole:] for name, values in rest.items()}

    links = dealt.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair", "first").mapInArrow(compare, "a long, b long")
    groups = components(links)
    return distinct.join(groups, distinct["first"] == groups["node"], "left").select("bits", F.coalesce("component", "first").alias("component_id"))


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, block_rows: int = 20_000,
) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most ``max_bits`` bits (up to 5), directly or through others.

    Returns per row ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id in its group.  Equal fingerprints are compared once, and a group
    at one anchor yields links that keep it together, not all its pairs.  Anchors
    with over ``block_rows`` fingerprints are split into blocks that are compared
    pair by pair in tasks of their own.  Null and empty texts share fingerprint
    zero.  Rows without an id get the component of their fingerprint, null if no
    row with an id is near; repeated rows stay; other columns are ignored.
    """
    marked = checkpointed(fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words))
    distinct = checkpointed(marked.groupBy("bits").agg(F.min("doc_id").alias("first")).where("first is not null"))
    known = fingerprint_groups(distinct, max_bits=max_bits, block_rows=block_rows)
    return marked.join(known, "bits", "left").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def one_of_each(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest id stays, with all its columns.

    Rows that repeat an id count as copies of one document.  Rows without an id
    can't be told apart and all stay.
    """
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words, max_bits=max_bits)
    copies = found.where("component_id < doc_id").select(F.col("doc_id").alias("__copy")).distinct()
    key = column(id_col).cast("long")
    kept = docs.join(copies, key == F.col("__copy"), "left_anti")
    first = F.row_number().over(Window.partitionBy(key).orderBy(column(text_col)))
    return kept.withColumn("__row", first).where(key.isNull() | (F.col("__row") == 1)).drop("__row")
