"""Token ids of a corpus as bit planes: written once in document order, read back in pieces.

A store is a Parquet folder, so Spark commits it whole and any file system that
Spark knows can hold it.  Each row is one chunk of consecutive whole documents:

``part``, ``chunk``      place of the chunk in the corpus order
``start``                ids before the chunk in its part
``doc_ids``, ``lengths`` its documents and how many ids each has
``ids``                  the ids as planes, see :func:`pack_ids`
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landverdict.llm.tables import column, small_batches, texts
from landverdict.llm.word_encoder import WordEncoder

_HEAD = struct.Struct("<4sIIHH")
_MAGIC = b"IDPL"
_LITTLE = np.dtype("<u4")


def pack_ids(ids: np.ndarray, block: int = 65_536, plane_bits: int = 8, level: int = 3) -> bytes:
    """Ids in blocks of ``block``, each turned into planes of 1 or 8 bits that are compressed one by one.

    Layout: head (magic, number of ids, block size, plane bits, planes), the
    compressed size of every plane of every block, then the planes.  Planes
    above the highest bit in use are left out.
    """
    if plane_bits not in (1, 8):
        raise ValueError("planes have 1 or 8 bits")
    ids = np.ascontiguousarray(ids, _LITTLE)
    planes = -(-int(ids.max(initial=0)).bit_length() // plane_bits)
    compress, parts = zstandard.ZstdCompressor(level=level).compress, []
    for at in range(0, len(ids), block):
        rows = ids[at : at + block].view(np.uint8).reshape(-1, 4)
        if plane_bits == 1:
            rows = np.unpackbits(rows, axis=1, bitorder="little")
        for plane in range(planes):
            values = rows[:, plane]
            parts.append(compress((np.packbits(values, bitorder="little") if plane_bits == 1 else values).tobytes()))
    sizes = np.array([len(part) for part in parts], _LITTLE)
    return b"".join([_HEAD.pack(_MAGIC, len(ids), block, plane_bits, planes), sizes.tobytes(), *parts])


def unpack_ids(data: bytes) -> np.ndarray:
    """The ids that :func:`pack_ids` stored."""
    magic, count, block, plane_bits, planes = _HEAD.unpack_from(data)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    blocks = -(-count // block)
    sizes = np.frombuffer(data, _LITTLE, blocks * planes, _HEAD.size).tolist()
    at, size, decompress = _HEAD.size + 4 * len(sizes), iter(sizes), zstandard.ZstdDecompressor().decompress
    ids = np.zeros(count, _LITTLE)
    for first in range(0, count, block):
        part = ids[first : first + block]
        rows = np.zeros((len(part), 32 if plane_bits == 1 else 4), np.uint8)
        for plane in range(planes):
            length = next(size)
            values = np.frombuffer(decompress(data[at : at + length]), np.uint8)
            rows[:, plane] = np.unpackbits(values, count=len(part), bitorder="little") if plane_bits == 1 else values
            at += length
        part[:] = (np.packbits(rows, axis=1, bitorder="little") if plane_bits == 1 else rows).view(_LITTLE)[:, 0]
    return ids


@cache
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_file)


_CHUNK = "part int, chunk long, start long, doc_ids array<long>, lengths array<long>, ids binary"


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, *, id_col: str = "doc_id", text_col: str = "text",
    chunk_ids: int = 1 << 20, plane_bits: int = 8,
) -> None:
    """Encode every whole text, close it with ``end_id`` and write the ids in ascending document order.

    A null text counts as empty and has the end id only.  Rows without an id
    come first; rows that share an id are ordered by text.  An empty table
    gives an empty store.  Other columns are ignored.  ``folder`` must not exist.
    """

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, number = TaskContext.get().partitionId(), 0, 0
        own, docs_in, count = [], [], 0
        end = np.array([end_id], np.uint32).tobytes()

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(own), np.uint32)
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "chunk": [number], "start": [start], "doc_ids": pa.array([docs_in], pa.list_(pa.int64())),
                 "lengths": [[len(x) // 4 for x in own]], "ids": [pack_ids(ids, plane_bits=plane_bits)]}
            )

        for batch in small_batches(batches):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer_file).encode(texts(batch)), strict=True):
                own.append(ids + end)
                docs_in.append(doc)
                count += len(own[-1]) // 4
                if count >= chunk_ids:
                    yield chunk()
                    own, docs_in, start, number, count = [], [], start + count, number + 1, 0
        if own:
            yield chunk()

    rows = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(chunks, _CHUNK).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""
    stored = spark.read.schema(_CHUNK).parquet(folder)
    sizes = stored.select("part", F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    ends = {row.part: row.n for row in sizes.collect()}  # one row for each written file
    before, total = {}, 0
    for part in sorted(ends):
        before[part], total = total, total + ends[part]

    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            ids, lengths = unpack_ids(row["ids"]), np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            first = ends - lengths
            yield pa.RecordBatch.from_pydict(
                {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": first + row["start"] + before[row["part"]], "n_tokens": lengths,
                 "ids": [ids[a:b].tobytes() for a, b in zip(first, ends, strict=True)]}
            )

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
