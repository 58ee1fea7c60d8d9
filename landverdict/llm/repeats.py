"""Removes passages that repeat earlier text, found by prefix doubling over all documents.

Every start of a passage has a rank that names the bytes following it.  Ranks of
longer strings come from pairs of ranks, one at the start and one further on; Spark
sorts the pairs, and a start leaves as soon as its string is unique.  The string
grows at each step until it has the full length of a passage.

So that not every byte of the corpus is sorted, a step ranks one position for a run
of neighbouring starts: the one with the least rank among all that lie in the
passage.  Equal passages choose the same position.  Runs whose whole surroundings
are equal are settled at once; only those that share the ranked string but differ
around it go on to the next, longer one.  At full length each start stands for
itself, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landverdict.llm.tables import column, small_batches, utf8
from landverdict.streaming.workspace import fresh_folder, work_root

_BLOCK = 1 << 15  # starts worked on at a time
_BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64)
_HIGH = np.uint64(0xFFFFFFFF00000000)
_VERSION_BITS, _COUNT_BITS = 25, 7  # of a place; the bits above hold the start


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The rank that a pair of ranks gets."""
    rank = first * np.uint64(0x9E3779B97F4A7C15)
    rank ^= rank >> np.uint64(32)
    rank += second
    rank *= np.uint64(0xD6E8FEB86659FD93)
    rank ^= rank >> np.uint64(32)
    return rank


def _doubled(ranks: np.ndarray, size: int, length: int) -> np.ndarray:
    """From the ranks of all strings of ``size`` bytes those of ``length`` bytes, by pairs at growing offsets."""
    while size < length:
        offset = min(size, length - size)
        ranks = _pair(ranks[:-offset], ranks[offset:])
        size += offset
    return ranks


def _chosen(ranks: np.ndarray, width: int) -> np.ndarray:
    """For each position the place of the least rank among the next ``width``, the first one of equals."""
    if width == 1:
        return np.arange(len(ranks))
    least, size = (ranks & _HIGH) | np.arange(len(ranks), dtype=np.uint64), 1
    while size < width:
        offset = min(size, width - size)
        least = np.minimum(least[:-offset], least[offset:])
        size += offset
    return (least & ~_HIGH).astype(np.int64)


def _runs(passages: list[bytes], sampled: int, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of starts that share a ranked position: passage, first start, number of starts, rank, rank of the surroundings."""
    waiting, size = [], 0

    def ranked() -> tuple[np.ndarray, ...]:
        codes = np.frombuffer(b"".join(passages[n][at : at + _BLOCK + length - 1] for n, at in waiting), np.uint8)
        sizes = np.array([min(len(passages[n]) - at, _BLOCK + length - 1) for n, at in waiting])
        ends = np.cumsum(sizes)
        bounds = np.zeros(len(codes) + 1, np.int8)
        bounds[ends - sizes] += 1
        bounds[ends - length + 1] -= 1
        inside = np.cumsum(bounds[: len(codes) - length + 1]) > 0
        short = _doubled(_BYTES[codes], 1, sampled)
        whole, place = _doubled(short, sampled, length), _chosen(short, length - sampled + 1)
        change = np.flatnonzero((place[1:] != place[:-1]) | (inside[1:] != inside[:-1])) + 1
        first, last = np.concatenate(([0], change)), np.concatenate((change, [len(place)])) - 1
        first, last = first[inside[first]], last[inside[first]]
        count = last - first + 1
        around = _pair(_pair(whole[first], whole[last] ^ np.uint64(length)), count.astype(np.uint64))
        part = np.searchsorted(ends, first, "right")
        numbers, offsets = np.array(waiting).T
        return numbers[part], first - (ends - sizes)[part] + offsets[part], count, short[place[first]], around

    for number, passage in enumerate(passages):
        for at in range(0, len(passage) - length + 1, _BLOCK):
            waiting.append((number, at))
            size += min(len(passage) - at, _BLOCK)
            if size >= _BLOCK:
                yield ranked()
                waiting, size = [], 0
    if waiting:
        yield ranked()


def _ranks(sampled: int, length: int, keep: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows to sort: ``rank``, ``around``, ``doc_id``, ``place`` and, if ``keep``, the ``passage`` with all strings of the run.

    Of equal runs in a batch only the first is sorted.  The others are known to
    repeat; they pass with 0 starts in ``place`` and their number in ``around``.
    """

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            passages, docs = utf8(batch, "passage"), batch.column("doc_id")
            found = list(_runs(passages, sampled, length))
            if not found:
                continue
            number, start, count, rank, around = (np.concatenate(part) for part in zip(*found, strict=True))
            ids = docs.to_numpy(zero_copy_only=False) if not docs.null_count else np.array([-(1 << 63) if d is None else d for d in docs.to_pylist()])
            version, base = (batch.column(c).to_numpy()[number] for c in ("version", "start"))
            place = (start + base << _VERSION_BITS + _COUNT_BITS) | version << _COUNT_BITS
            order = np.lexsort((place, ids[number], docs.is_valid().to_numpy(zero_copy_only=False)[number], around, rank))
            new = np.concatenate(([True], (np.diff(rank[order]) != 0) | (np.diff(around[order]) != 0)))
            leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
            repeated = np.zeros(len(order), bool)
            repeated[order] = (place[leader] != place[order]) | (ids[number][leader] != ids[number][order])
            spread = _pair(place.astype(np.uint64), ids[number].view(np.uint64))
            columns = {
                "rank": np.where(repeated, spread, rank).view(np.int64), "around": np.where(repeated, count.astype(np.uint64), around).view(np.int64),
                "doc_id": docs.take(pa.array(number)), "place": place | np.where(repeated, 0, count),
            }
            if keep:
                ends = start + count + length - 1
                columns["passage"] = pa.array(
                    [None if out else passages[n][a:b] for out, n, a, b in zip(repeated.tolist(), number.tolist(), start.tolist(), ends.tolist(), strict=True)], pa.binary()
                )
            yield pa.RecordBatch.from_pydict(columns)

    return rank


def _written(df: DataFrame) -> DataFrame:
    folder = fresh_folder(work_root(df.sparkSession), "repeats")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _sorted_out(ranked: DataFrame) -> DataFrame:
    """Sort the ranks and keep what repeats (``open`` false) or is still undecided (``open`` true)."""
    count = F.col("place").bitwiseAND((1 << _COUNT_BITS) - 1)
    earliest = F.rank().over(Window.partitionBy("rank", "around").orderBy("doc_id", F.shiftright("place", _COUNT_BITS))) == 1
    same = Window.partitionBy("rank")
    judged = ranked.withColumns({"first": earliest, "alone": F.min("around").over(same) == F.max("around").over(same), "count": count})
    return judged.where((F.col("count") == 0) | ~F.col("first") | ~F.col("alone")).select(
        "doc_id", F.shiftright("place", _VERSION_BITS + _COUNT_BITS).alias("start"),
        F.shiftright("place", _COUNT_BITS).bitwiseAND((1 << _VERSION_BITS) - 1).alias("version"),
        F.when(F.col("count") == 0, F.col("around")).otherwise(F.col("count")).alias("count"), ((F.col("count") > 0) & F.col("first")).alias("open"),
        *(["passage"] if "passage" in ranked.columns else []),
    )


def _with_runs(texts: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """Each text with the runs of starts found in it."""
    lists = runs.groupBy(F.col("doc_id").alias("__doc"), F.col("version").alias("__version")).agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    return texts.join(lists, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.col("version") == F.col("__version")), how)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed for the way to their runs."""
    for batch in small_batches(batches):
        compress = zstandard.ZstdCompressor(level=3).compress
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(map(compress, utf8(batch, "passage")), pa.binary())], batch.schema.names)


def _unpacked(batch: pa.RecordBatch) -> list[bytes]:
    decompress = zstandard.ZstdDecompressor().decompress
    return [decompress(text) for text in batch.column("passage").to_pylist()]


def _undecided(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The passages that hold all strings of each run."""

    def passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 200):
            sizes, runs = np.diff(batch.column("runs").offsets.to_numpy()), batch.column("runs").flatten()
            start, count = (runs.field(name).to_numpy() for name in ("start", "count"))
            texts, number = _unpacked(batch), np.repeat(np.arange(len(sizes)), sizes)
            own = [texts[n][a:b] for n, a, b in zip(number.tolist(), start.tolist(), (start + count + length - 1).tolist(), strict=True)]
            rows = batch.select(["doc_id", "version"]).take(pa.array(number))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(start), pa.array(own, pa.binary())], ["doc_id", "version", "start", "passage"])

    return passages


def _cut(length: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            spans, kept, sizes = [], [], []
            for text, runs in zip(_unpacked(batch), batch.column("runs"), strict=True):
                own, rest, at = [], [], 0
                if runs.is_valid:
                    start, count = (runs.values.field(c).to_numpy() for c in ("start", "count"))
                    order = np.argsort(start)
                    first, end = start[order], np.maximum.accumulate((start + count + length - 1)[order])
                    gap = np.flatnonzero(first[1:] > end[:-1])
                    own = list(zip(first[np.concatenate(([0], gap + 1))].tolist(), end[np.concatenate((gap, [len(end) - 1]))].tolist(), strict=True))
                for a, b in own:
                    rest.append(text[at:a])
                    at = b
                rest.append(text[at:])
                spans.append([{"first": a, "end": b} for a, b in own])
                kept.append(b"".join(rest))
                sizes.append(len(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    return cut


def cut_repeats(docs: DataFrame, length: int = 100, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same
    document.  Strings never reach across documents, may overlap, and are judged on
    the texts as given.  Returns per row ``doc_id``, ``n_bytes``, ``spans`` (the
    places cut out, as ``first`` and ``end``, merged where they touch) and ``kept``
    (the remaining bytes, which may break a character at a cut).

    A null text is empty.  Rows without an id count as earliest.  Different texts
    with one id are told apart by a checksum; equal rows count as one document and
    get the same answer.  An empty table gives no rows; other columns are ignored.
    ``length`` may be 2 to 150.
    """
    if not 2 <= length <= 150:
        raise ValueError("length may be 2 to 150")
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    texts = docs.select(
        column(id_col).cast("long").alias("doc_id"), F.xxhash64(text).bitwiseAND((1 << _VERSION_BITS) - 1).alias("version"), text.cast("binary").alias("passage")
    )
    sampled = 1 << max(length // 3, 1).bit_length() - 1
    schema = "rank long, around long, doc_id long, place long"
    found = _written(_sorted_out(texts.withColumn("start", F.lit(0).cast("long")).mapInArrow(_ranks(sampled, length, keep=False), schema)))
    repeated = found.where("not open")
    packed = texts.mapInArrow(_packed, "doc_id long, version long, passage binary")
    undecided = _with_runs(packed, found.where("open"), "inner").mapInArrow(_undecided(length), "doc_id long, version long, start long, passage binary")
    while sampled < length:
        sampled = min(2 * sampled, length)
        keep = sampled < length
        found = _written(_sorted_out(undecided.mapInArrow(_ranks(sampled, length, keep), schema + ", passage binary" * keep)))
        repeated = repeated.unionByName(found.where("not open").drop("passage"))
        if keep:
            undecided = found.where("open").select("doc_id", "version", "start", "passage")
    schema = "doc_id long, n_bytes long, spans array<struct<first:long,end:long>>, kept binary"
    return _with_runs(packed, repeated, "left").mapInArrow(_cut(length), schema)
