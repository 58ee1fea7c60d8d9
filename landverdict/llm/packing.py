"""Best-fit packing of documents into training sequences without conflicts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landverdict.llm import minhash, simhash
from landverdict.llm.tables import checkpointed, column, small_batches
from landverdict.llm.token_store import encoder
from landverdict.llm.word_encoder import Words

_EMPTY = 1  # bit that no bin has and every document asks for: it keeps searches off lengths without a bin


class OpenBins:
    """Bins ordered by their free room; each carries one bit per source and per duplicate cluster in it.

    A tree over the free room holds, for each span of rooms, the bits that all
    its bins have.  If a document shares one of them, no bin there can take it,
    so the search for the next larger room skips the whole span.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._size = 1 << capacity.bit_length()
        self._common = [-1] * (2 * self._size)
        self._bins: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]
        self.count = 0

    def _refresh(self, room: int) -> None:
        node, common = self._size + room, -1
        for bits in self._bins[room]:
            common &= bits
        while self._common[node] != common:
            self._common[node] = common
            if node == 1:
                break
            common = self._common[node ^ 1] & common
            node >>= 1

    def _tightest(self, length: int, bits: int) -> tuple[int, int] | None:
        """Smallest sufficient room with a bin that has none of the bits."""
        node = self._size + length
        while node:
            if not self._common[node] & bits:
                if node < self._size:
                    node *= 2
                    continue
                for taken in self._bins[node - self._size]:
                    if not taken & bits:
                        return node - self._size, taken
            while node & 1:
                node >>= 1
            node += node > 0
        return None

    def place(self, length: int, bits: int) -> tuple[int, int]:
        """Put a document into the tightest compatible bin, a new one if there is none: (bin, offset in it)."""
        found = self._tightest(length, bits | _EMPTY)
        if found:
            room, taken = found
            same = self._bins[room][taken]
            number = same.pop()
            if not same:
                del self._bins[room][taken]
                self._refresh(room)
        else:
            room, taken, number = self.capacity, 0, self.count
            self.count += 1
        self._bins[room - length].setdefault(taken | bits, []).append(number)
        self._refresh(room - length)
        return number, self.capacity - room


def _bits(keys: list, first: int) -> tuple[list[int], int]:
    """A bit for each key that occurs more than once, from bit ``first`` on; none for null and for keys that can't conflict."""
    bit = {key: 1 << (first + n) for n, key in enumerate(k for k, count in Counter(keys).items() if count > 1 and k is not None)}
    return [bit.get(key, 0) for key in keys], first + len(bit)


def pack(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[np.ndarray, int]:
    """Rows (document, start in it, length, bin, offset in the bin) and the number of bins."""
    by_source, free = _bits(sources, 1)
    by_cluster, _ = _bits(clusters, free)
    bins, placed = OpenBins(capacity), []
    for doc in sorted(range(len(lengths)), key=lambda d: (-(lengths[d] % capacity), d)):
        whole, rest = divmod(lengths[doc], capacity)
        for piece in range(whole):
            placed.append((doc, piece * capacity, capacity, bins.count, 0))
            bins.count += 1
        if rest or not whole:
            number, offset = bins.place(rest, by_source[doc] | by_cluster[doc])
            placed.append((doc, whole * capacity, rest, number, offset))
    return np.array(placed, np.int64).reshape(-1, 5), bins.count


def _joined(clusters: list, signatures: list) -> list[int]:
    """One number for all documents that are linked by an equal cluster or a near copy's signature."""
    first: dict = {}
    same = np.array([at if key is None else first.setdefault(key, at) for at, key in enumerate(clusters)], np.int64)
    a, b = minhash.links(signatures)
    return simhash.forest(len(clusters), np.concatenate((np.arange(len(clusters)), a)), np.concatenate((same, b))).tolist()


def pack_documents(
    lengths: DataFrame, capacity: int, *, id_col: str = "doc_id", length_col: str = "n_tokens", source_col: str = "source",
    cluster_col: str = "cluster", signature_col: str | None = None, window: int = 20_000,
) -> DataFrame:
    """Pack documents of known length into sequences of ``capacity`` tokens.

    No sequence holds two documents of one source or of one duplicate cluster, nor
    two near copies by the signatures of ``minhash``, if there is a column of them.
    Within windows of ``window`` documents, dealt out evenly over the corpus, the
    longest comes first and goes to the fullest sequence that has room and no
    conflict.  A document longer than a sequence is cut: its whole pieces fill
    sequences of their own and the rest is packed like any other document.

    Returns ``sequence_id``, ``doc_id``, ``doc_start``, ``n_tokens``, ``offset``
    (place in the sequence), one row per piece; every token lands exactly once.
    Null sources, clusters and signatures never conflict; a null, zero or negative length
    takes no room but keeps its row; repeated rows are packed as separate
    documents; an empty table gives no rows; other columns are ignored.
    """

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[pa.RecordBatch] = []

        def packed() -> pa.RecordBatch:
            nonlocal next_id
            rows = pa.Table.from_batches(waiting)
            waiting.clear()
            lengths, sources, clusters, signatures = (rows.column(c).to_pylist() for c in ("n", "source", "cluster", "signature"))
            found, count = pack(lengths, sources, _joined(clusters, signatures), capacity)
            docs = rows.column("doc_id").combine_chunks().take(pa.array(found[:, 0]))
            result = [pa.array(found[:, 3] + next_id), docs, *(pa.array(found[:, k]) for k in (1, 2, 4))]
            next_id += count
            return pa.RecordBatch.from_arrays(result, ["sequence_id", "doc_id", "doc_start", "n_tokens", "offset"])

        for batch in small_batches(batches, window):
            while batch.num_rows:
                room = window - sum(b.num_rows for b in waiting)
                waiting.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in waiting) == window:
                    yield packed()
        if waiting:
            yield packed()

    rows = lengths.select(
        column(id_col).cast("long").alias("doc_id"),
        F.greatest(F.coalesce(column(length_col).cast("long"), F.lit(0)), F.lit(0)).alias("n"),
        column(source_col).cast("string").alias("source"),
        column(cluster_col).cast("string").alias("cluster"),
        (column(signature_col) if signature_col else F.lit(None)).cast("binary").alias("signature"),
    )
    parts = int(lengths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(parts, F.xxhash64("doc_id", "n", "source", "cluster"))
    # a fixed order, so that a task that runs again packs the same way
    dealt = dealt.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "n", "source", "cluster", "signature")
    return dealt.mapInArrow(fill, "sequence_id long, doc_id long, doc_start long, n_tokens long, offset long")


def _shingles(words: Words) -> Iterator[np.ndarray]:
    """Per text the hashes of its shingles of four words, A to Z in lower case; fewer words make one shingle."""
    hashes = np.array([xxhash.xxh64_intdigest(word.encode("utf-8", "replace").lower()) for word in words.distinct], np.uint64)[words.place]
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        own = hashes[start:end]
        size = min(len(own), simhash.SHINGLE_WORDS)
        joined = np.zeros(len(own) - size + 1 if size else 0, np.uint64)
        for place in range(size):
            joined = (joined ^ own[place : place + len(joined)]) * np.uint64(0x9E3779B97F4A7C15)
            joined ^= joined >> np.uint64(32)
        yield joined


def token_lengths(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document ``doc_id``, ``source``, ``n_tokens`` (an end mark included), ``cluster`` and ``signature``.

    The cluster is equal for texts with close fingerprints, directly or through
    others, as in ``simhash.near_duplicates``; each row gets that of its own text,
    also without an id or with a repeated one.  Fingerprints differ in too many bits
    where a few sentences of a text were changed; its signature tells those copies.
    """

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = Words(batch.column("text"))
            counts = encoder(tokenizer_file).token_counts(words) + 1
            bits, signatures = [], []
            for hashes in _shingles(words):
                bits.append(simhash.majority(hashes))
                signatures.append(minhash.signature(hashes))
            bits = np.array(bits, np.uint64).view(np.int64)
            columns = [batch.column("doc_id"), batch.column("source"), pa.array(counts, pa.int64()), pa.array(bits), pa.array(signatures, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "n_tokens", "bits", "signature"])

    rows = docs.select(column(id_col).cast("long").alias("doc_id"), column(source_col).cast("string").alias("source"), column(text_col).cast("string").alias("text"))
    measured = checkpointed(rows.mapInArrow(measure, "doc_id long, source string, n_tokens long, bits long, signature binary"))
    distinct = checkpointed(measured.select("bits", F.col("bits").alias("first")).distinct())
    clusters = simhash.fingerprint_groups(distinct).withColumnRenamed("component_id", "cluster")
    return measured.join(clusters, "bits", "left").select("doc_id", "source", "n_tokens", "cluster", "signature")
