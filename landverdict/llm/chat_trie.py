"""A trie of the turns that conversations begin with, built by peeling off last turns.

Conversations are sorted by their turns and cut into slices.  In each slice the work
goes from the deepest turn up: conversations that end at a depth join the nodes that
survive from below, nodes of equal turns merge, then each loses its last turn and
hands its sums to the node that remains.  So every node is found and summed in one
pass.  Only nodes on a slice's first or last path may have a part in another slice;
these few are merged across slices and peeled in the same way.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landverdict.llm.tables import checkpointed, column, small_batches

_NODE = pa.schema(
    [("id", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
     ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string()), ("open", pa.bool_())]
)
_NODE_SQL = (
    "id binary, parent binary, depth long, size long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends string, open boolean"
)


class _Node:
    """One node while it is put together; ``open`` if another slice may have a part of it."""

    __slots__ = ("id", "parent", "depth", "size", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "open")

    def __init__(self, own: bytes, parent: bytes | None, depth: int, size: int, is_open: bool):
        self.id, self.parent, self.depth, self.size, self.open = own, parent, depth, size, is_open
        self.conv_id = self.parent_conv_id = self.ends = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0

    def add_members(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs

    def close(self) -> None:
        """All members and children are in."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.size

    def add_child(self, child: _Node) -> None:
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved += child.saved


def _table(nodes: list[_Node]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([getattr(node, field.name) for node in nodes], field.type) for field in _NODE], schema=_NODE)


def _peel(sequences: list[dict]) -> Iterator[_Node]:
    """All nodes of a slice of sorted, distinct sequences with ``path``, ``sizes``, ``n_convs``, ``conv_id`` and ``ends``."""
    ended, ids = defaultdict(list), []
    for number, row in enumerate(sequences):
        own = [b""]
        for turn in row["path"]:
            own.append(hashlib.md5(own[-1] + turn).digest())
        ids.append(own)
        ended[len(own) - 1].append(number)
    border = {*ids[0], *ids[-1]}
    alive: list[tuple[int, _Node]] = []  # nodes one turn deeper, each with a sequence that passes through it
    for depth in range(max(ended), -1, -1):
        level: dict[bytes, tuple[int, _Node]] = {}

        def node_at(number: int, depth: int = depth, level: dict = level) -> _Node:
            own = ids[number][depth]
            if own not in level:
                size = sequences[number]["sizes"][depth - 1] if depth else 0
                level[own] = number, _Node(own, ids[number][depth - 1] if depth else None, depth, size, own in border)
            return level[own][1]

        for number in ended.pop(depth, []):
            node = node_at(number)
            node.add_members(sequences[number]["conv_id"], sequences[number]["n_convs"])
            node.ends = sequences[number]["ends"]
        for number, child in alive:
            parent = node_at(number)
            parent.add_members(child.conv_id, child.n_convs)
            if not child.open:
                parent.add_child(child)
        for number, child in alive:
            child.parent_conv_id = None if level[ids[number][depth]][1].open else level[ids[number][depth]][1].conv_id
            yield child
        alive = list(level.values())
        for _, node in alive:
            if not node.open:
                node.close()
    yield from (node for _, node in alive)


def _slices(slice_turns: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def peeled(sequences: list[dict]) -> Iterator[pa.RecordBatch]:
        nodes = _peel(sequences)
        while part := list(islice(nodes, 10_000)):
            yield _table(part)

    def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, turns = [], 0
        for batch in small_batches(batches):
            for row in batch.to_pylist():
                waiting.append(row)
                turns += len(row["path"]) + 1
                if turns >= slice_turns:
                    yield from peeled(waiting)
                    waiting, turns = [], 0
        if waiting:
            yield from peeled(waiting)

    return slices


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of nodes that lie in several slices; all of them come in one task."""
    levels: dict[int, dict[bytes, _Node]] = defaultdict(dict)
    for batch in batches:
        for row in batch.to_pylist():
            node = levels[row["depth"]].setdefault(row["id"], _Node(row["id"], row["parent"], row["depth"], row["size"], False))
            node.add_members(row["conv_id"], row["n_convs"])
            node.n_children += row["n_children"]
            node.n_leaves += row["n_leaves"]
            node.saved += row["saved"]
            node.ends = node.ends or row["ends"]
    for depth in sorted(levels, reverse=True):
        for node in levels[depth].values():
            node.close()
            if depth:
                parent = levels[depth - 1][node.parent]
                parent.add_child(node)
                node.parent_conv_id = parent.conv_id
        yield _table(list(levels[depth].values()))


def _lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the lists of conversations that end alike, from rows sorted by end and conversation."""
    part, number = TaskContext.get().partitionId() << 40, 0
    for batch in small_batches(batches, 100_000):
        rows = []
        for end, group in groupby(zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist(), strict=True), lambda row: row[0]):
            rows.append((end, part + number, ",".join(str(conv) for _, conv in group)))
            number += 1
        ends, places, texts = zip(*rows, strict=True)
        yield pa.RecordBatch.from_pydict({"end": pa.array(ends, pa.binary()), "place": places, "convs": texts})


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each whole list, from its pieces in order; no list is held whole."""
    last, digest = None, None
    for batch in batches:
        done = []
        for end, text in zip(batch.column("end").to_pylist(), batch.column("convs").to_pylist(), strict=True):
            if end == last:
                digest.update(b",")
            else:
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = end, hashlib.sha256()
            digest.update(text.encode())
        if done:
            yield pa.RecordBatch.from_pydict({"end": [end for end, _ in done], "ends": [text for _, text in done]})
    if digest:
        yield pa.RecordBatch.from_pydict({"end": [last], "ends": [digest.hexdigest()]})


def prefix_trie(turns: DataFrame, without_turns: DataFrame | None = None, *, slice_turns: int = 200_000) -> DataFrame:
    """One row for each distinct sequence of first turns that conversations share or have.

    ``turns`` has ``conv_id``, ``turn`` (the order, null first), ``role`` and
    ``text``; ``without_turns`` may list more ``conv_id``, whose conversations are
    empty unless they have turns.  Returns

    ``conv_id``, ``depth``  the smallest conversation that begins so, and the number of turns; together they name the node
    ``parent_conv_id``      the same of the node without the last turn; null for the root
    ``n_convs``             conversations that begin so
    ``n_children``          nodes with one more turn
    ``n_leaves``            nodes without children below, or the node itself
    ``saved_tokens``        bytes of text that need no second encoding if each node at or below this one is encoded once
    ``ends_sha256``         SHA-256 digest of the conversations that end here, ascending, joined by commas

    Null roles and texts are empty; turns with equal order are sorted by content, and
    repeated rows are turns of their own.  Rows without a conversation id are left
    out.  No conversations give no rows; other columns are ignored.  A task peels
    about ``slice_turns`` turns at a time and holds their digests, never their texts.
    """
    role, text = (F.coalesce(column(name).cast("string"), F.lit("")) for name in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(F.col("turn"), key.alias("key"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if without_turns is not None:
        more = without_turns.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(more, allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    end = F.aggregate("path", F.lit(b""), lambda done, turn: F.unhex(F.md5(F.concat(done, turn))))
    convs = checkpointed(whole.select("conv_id", F.col("turns.key").alias("path"), F.col("turns.size").alias("sizes")).withColumn("end", end))
    lists = convs.select("end", "conv_id").repartitionByRange("end", "conv_id").sortWithinPartitions("end", "conv_id").mapInArrow(_lists, "end binary, place long, convs string")
    ends = lists.repartition("end").sortWithinPartitions("end", "place").mapInArrow(_digests, "end binary, ends string")
    sequences = convs.groupBy("end").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    paths = convs.select("conv_id", "path", "sizes")
    distinct = checkpointed(sequences.join(ends, "end").drop("end").join(paths, "conv_id"))
    nodes = checkpointed(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_slices(slice_turns), _NODE_SQL))
    joined = checkpointed(nodes.where("open").repartition(1).mapInArrow(_joined, _NODE_SQL))
    closed = nodes.where("not open")
    parents = joined.select(F.col("id").alias("parent"), F.col("conv_id").alias("__conv"))
    below = closed.where("parent_conv_id is null").join(parents, "parent").withColumn("parent_conv_id", F.col("__conv")).drop("__conv")
    return joined.unionByName(below).unionByName(closed.where("parent_conv_id is not null")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
