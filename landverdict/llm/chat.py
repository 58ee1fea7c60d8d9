"""Chats as training texts: windows of whole turns within a token budget, with the parts to learn marked."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from landverdict.llm.tables import column, small_batches
from landverdict.llm.token_store import encoder

_START, _END = "<|im_start|>", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""No ``<|`` is left: it becomes ``<\|``, and what already looks so gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted text."""
    return [(_unescape_role(role), unescape(said)) for role, said in _TURN.findall(text)]


class Windows:
    """Cuts one conversation into windows while its turns arrive.

    ``sums`` are prefix sums of the turns' tokens, so the last turn that fits and
    the first one to repeat are found by bisection.
    """

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.turns: list[tuple[str, str, str]] = []  # head, escaped text, role
        self.sums = [0]
        self.system: tuple[tuple[str, str, str], int] | None = None
        self.new = 0  # turns before this one have been in a window
        self.count = 0

    def add(self, role: str, head: str, text: str, tokens: int) -> Iterator[dict]:
        if role == "system" and not self.turns and not self.count:
            self.system = ((head, text, role), tokens)
        self.turns.append((head, text, role))
        self.sums.append(self.sums[-1] + tokens)
        while self.sums[-1] - self.sums[self._first()] + self._kept() > self.budget and self.new < len(self.turns) - 1:
            yield self._window()

    def close(self) -> Iterator[dict]:
        while self.new < len(self.turns):
            yield self._window()

    def _kept(self) -> int:
        """Tokens of the system turn where it has to be repeated."""
        return self.system[1] if self.system and self.count else 0

    def _first(self) -> int:
        """First turn to repeat: at most ``history`` tokens, and fewer if the next new turn needs the room."""
        next_turn = self.sums[self.new + 1] - self.sums[self.new] if self.new < len(self.turns) else 0
        room = max(0, min(self.history, self.budget - self._kept() - next_turn))
        return min(self.new, bisect_left(self.sums, self.sums[self.new] - room))

    def _window(self) -> dict:
        first, kept = self._first(), self._kept()
        end = max(self.new + 1, bisect_right(self.sums, self.sums[first] + self.budget - kept) - 1)
        turns = ([self.system[0]] if kept else []) + self.turns[first:end]
        repeated = len(turns) - (end - self.new)
        parts, spans, at = [], [], 0
        for number, (head, text, role) in enumerate(turns):
            parts += [head, text, _END]
            if role == "assistant" and number >= repeated:
                spans.append({"first": at + len(head), "end": at + len(head) + len(text)})
            at += len(head) + len(text) + len(_END)
        window = {"window": self.count, "text": "".join(parts), "repeated": repeated, "loss": spans, "n_tokens": kept + self.sums[end] - self.sums[first]}
        self.count, self.new = self.count + 1, end
        # turns that no later window repeats; the system turn is held by itself
        old = max(self._first(), int(self.count == 1 and self.system is not None))
        self.turns, self.sums, self.new = self.turns[old:], [s - self.sums[old] for s in self.sums[old:]], self.new - old
        return window


_SPAN = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
_FIELDS = {"conv_id": pa.int64(), "window": pa.int64(), "text": pa.string(), "repeated": pa.int64(), "loss": _SPAN, "n_tokens": pa.int64()}


def chat_windows(
    chats: DataFrame, tokenizer_file: str, *, budget: int = 2048, history: int = 256, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """Format conversations, one row per turn, as windows of whole turns.

    Returns ``conv_id``, ``window`` (from 0), ``text``, ``repeated`` (turns at the
    beginning that an earlier window had), ``loss`` (spans of characters to learn:
    each assistant text in the window where it is new) and ``n_tokens``.  A leading
    system turn opens every window, then come the last turns of up to ``history``
    tokens and as many new ones as the budget holds.  A turn over the budget has a
    window without history to itself, which then exceeds it.

    Null roles and texts count as empty.  Turns without a number come first; those
    with the same number, also repeated rows, are ordered by role and text.  An
    empty table gives no rows; other columns are ignored.  A conversation may have
    any number of turns: they pass through in order and only the present window is held.
    """

    def format_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present, own, ready = None, None, []
        for batch in small_batches(batches):
            rows = [(r["conv_id"], r["role"] or "", r["text"] or "") for r in batch.to_pylist()]
            formatted = [(f"{_START}{_escape_role(role)}\n", escape(text)) for _, role, text in rows]
            tokens = encoder(tokenizer_file).encode(head + text + _END for head, text in formatted)
            for (conv, role, _), (head, text), ids in zip(rows, formatted, tokens, strict=True):
                if own is None or conv != present:
                    ready += [{"conv_id": present} | w for w in own.close()] if own else []
                    present, own = conv, Windows(budget, history)
                ready += [{"conv_id": conv} | w for w in own.add(role, head, text, len(ids) // 4)]
            yield pa.RecordBatch.from_pylist(ready, pa.schema(_FIELDS))
            ready = []
        if own:
            yield pa.RecordBatch.from_pylist([{"conv_id": present} | w for w in own.close()], pa.schema(_FIELDS))

    rows = chats.select(
        column(conv_col).cast("long").alias("conv_id"), column(turn_col).alias("turn"), column(role_col).cast("string").alias("role"), column(text_col).cast("string").alias("text")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(format_turns, "conv_id long, window long, text string, repeated long, loss array<struct<first:long,end:long>>, n_tokens long")


def read_chats(windows: DataFrame) -> DataFrame:
    """What formatted windows say, read from their texts: per conversation the turns and the text to learn, as counts and digests.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn that is new in
    its window, ``loss_sha256`` all text in the loss spans, control strings restored.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        rows = (row for batch in small_batches(batches) for row in batch.to_pylist())
        for conv, own in groupby(rows, lambda row: row["conv_id"]):
            turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            for row in own:
                for role, text in parse(row["text"])[row["repeated"] :]:
                    turns.update(f"{role}\n{text}\n".encode())
                    counts[0] += 1
                for span in row["loss"]:
                    text = unescape(row["text"][span["first"] : span["end"]])
                    loss.update(text.encode())
                    counts[1] += len(text)
                counts[2] += len(row["text"])
            values = [conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]]
            yield pa.RecordBatch.from_arrays([pa.array([v], pa.string() if isinstance(v, str) else pa.int64()) for v in values], names)

    ordered = windows.select("conv_id", "window", "text", "repeated", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "window")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
