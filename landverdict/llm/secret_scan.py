"""Secrets in texts: known patterns, and a small character network for what the patterns miss."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landverdict.llm.tables import column, small_batches, texts

KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_BEFORE, _INSIDE, _AFTER = 20, 40, 12  # characters of a window
_WIDTH, _WINDOW = 5, _BEFORE + _INSIDE + _AFTER

Span = tuple[int, int, int]  # start, place in KINDS, end


def known_secrets(text: str) -> list[Span]:
    """Matches of the patterns, by start: assigned values of 8 or more characters, access keys, long hexadecimal strings."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, known: list[Span]) -> list[tuple[int, int, bool]]:
    """Unbroken runs of key characters with whether a known secret overlaps them."""
    found, at = [], 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(known) and known[at][2] <= start and known[at][0] < start:
            at += 1
        found.append((start, end, any(a < end and start < b for a, _, b in known[at : at + 4])))
    return found


def windows(text: str, start: int, end: int) -> list[bytes]:
    """A candidate with its surroundings, one character a byte; a long one in pieces.  128 marks its own characters."""
    before = text[max(0, start - _BEFORE) : start].encode("ascii", "replace").rjust(_BEFORE, b"\0")
    after = text[end : end + _AFTER].encode("ascii", "replace")
    pieces = [text[at : min(end, at + _INSIDE)].encode("ascii") for at in range(start, end, _INSIDE)]
    return [(before + piece.translate(_OWN) + after).ljust(_WINDOW, b"\0") for piece in pieces]


_OWN = bytes((n + 128) % 256 for n in range(256))


@dataclass
class SecretModel:
    """One convolution over characters, the highest response of each filter, and a calibrated logistic output."""

    filters: np.ndarray  # width, character, filter
    bias: np.ndarray
    output: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter and where it is."""
        places = rows.shape[1] - _WIDTH + 1
        total = sum(self.filters[k][rows[:, k : k + places]] for k in range(_WIDTH))
        return np.maximum(total.max(axis=1) + self.bias, 0), total.argmax(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a secret."""
        found = np.concatenate([self.respond(rows[at : at + 512])[0] for at in range(0, len(rows), 512)] or [np.zeros((0, len(self.bias)))])
        return _logistic((found @ self.output[:-1] + self.output[-1]) * self.calibration[0] + self.calibration[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit(rows: np.ndarray, labels: np.ndarray, *, recall: float = 0.95, filters: int = 16, steps: int = 1500, seed: int = 1) -> SecretModel | None:
    """Train on windows of labelled findings; None with fewer than four secrets or other findings.

    Every third finding is held out.  On these the output is calibrated by logistic
    regression, and the threshold is the highest that still finds the share
    ``recall`` of the secrets, but no less than one half.  In half of the drawn
    windows the surroundings are blanked, so that a secret is also known by itself.
    """
    if min(labels.sum(), (~labels).sum()) < 4:
        return None
    rng = np.random.default_rng(seed)
    held = np.zeros(len(rows), bool)
    for kind in (True, False):
        held[rng.permutation(np.flatnonzero(labels == kind))[::3]] = True
    good, bad = np.flatnonzero(labels & ~held), np.flatnonzero(~labels & ~held)
    model = SecretModel(rng.normal(0, 0.1, (_WIDTH, 256, filters)).astype(np.float32), np.zeros(filters), rng.normal(0, 0.3, filters + 1))
    memory = [np.zeros_like(model.filters), np.zeros_like(model.bias), np.zeros_like(model.output)]
    for _ in range(steps):
        own = np.concatenate((rng.choice(good, 32), rng.choice(bad, 32)))
        batch, wanted = rows[own].copy(), labels[own]
        batch[(rng.random(len(own)) < 0.5)[:, None] & (batch < 128)] = 0
        highest, where = model.respond(batch)
        error = (_logistic(highest @ model.output[:-1] + model.output[-1]) - wanted) / len(own)
        back = np.outer(error, model.output[:-1]) * (highest > 0)
        slopes = [np.zeros_like(model.filters), back.sum(axis=0), np.append(highest.T @ error, error.sum())]
        for k in range(_WIDTH):
            np.add.at(slopes[0][k], (np.take_along_axis(batch, where + k, axis=1), np.arange(filters)), back)
        for weights, slope, square in zip((model.filters, model.bias, model.output), slopes, memory, strict=True):
            square += slope * slope
            weights -= 0.05 * slope / (np.sqrt(square) + 1e-6)
    model.calibration = _calibrate(model, rows[held], labels[held])
    model.threshold = max(0.5, float(np.quantile(model.score(rows[held & labels]), 1 - recall, method="lower")))
    return model


def _calibrate(model: SecretModel, rows: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that fit the held-out labels, with targets a little inside 0 and 1."""
    probable = np.clip(model.score(rows), 1e-9, 1 - 1e-9)
    raw, slope, offset = np.log(probable / (1 - probable)), 1.0, 0.0
    target = np.where(labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    weight = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())
    for _ in range(500):
        error = weight * (_logistic(slope * raw + offset) - target)
        slope, offset = max(0.05, slope - 0.1 * float(error @ raw)), offset - 0.1 * float(error.sum())
    return slope, offset


def labelled_findings(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", max_docs: int = 20_000, others: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Windows of candidates in about ``max_docs`` documents, and whether a pattern knows them as a secret; of all others one in ``others``."""
    share = min(1.0, max_docs / max(1, docs.count()))
    rows = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for text in texts(batch):
                for start, end, known in candidates(text, known_secrets(text)):
                    if known or (start + end) % others == 0:
                        found += [(window, known) for window in windows(text, start, end)]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.binary()), pa.array([k for _, k in found], pa.bool_())], ["seen", "secret"])

    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("text")
    found = sorted((row.seen, row.secret) for row in chosen.mapInArrow(find, "seen binary, secret boolean").distinct().collect())
    return np.frombuffer(b"".join(bytes(seen) for seen, _ in found), np.uint8).reshape(-1, _WINDOW), np.array([secret for _, secret in found], bool)


def secrets_in(own: list[str], model: SecretModel | None) -> list[list[Span]]:
    """All secrets of each text by start: those the patterns know and, apart from these, what the network finds."""
    found, rows, places = [known_secrets(text) for text in own], [], []
    if model:
        for number, text in enumerate(own):
            for start, end, known in candidates(text, found[number]):
                if not known:
                    pieces = windows(text, start, end)
                    rows += pieces
                    places += [(number, start, end)] * len(pieces)
        scores = model.score(np.frombuffer(b"".join(rows), np.uint8).reshape(-1, _WINDOW))
        for number, start, end in dict.fromkeys(places[k] for k in np.flatnonzero(scores >= model.threshold)):
            found[number].append((start, 3, end))
    return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, model: SecretModel | None, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id`` and ``secrets``: spans with ``first`` and ``end`` (characters, end exclusive) and ``kind``, by start.

    A null text has none; repeated rows stay; an empty table gives no rows; other
    columns are ignored.  Without a model only the patterns are used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [[{"first": a, "end": b, "kind": KINDS[k]} for a, k, b in spans] for spans in secrets_in(texts(batch), shared.value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    rows = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, secrets array<struct<first:long,end:long,kind:string>>")


def mask_secrets(docs: DataFrame, model: SecretModel | None, *, text_col: str = "text", length_col: str = "n_chars", mask: str = "[secret]") -> DataFrame:
    """All documents with all their columns; each secret in a text is replaced by ``mask`` and ``length_col``, if there, by the new length."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = batch.column(text_col).to_pylist()
            lengths = batch.column(length_col).to_pylist() if length_col in batch.schema.names else None
            for number, spans in enumerate(secrets_in(texts(batch, text_col), shared.value)):
                parts, at = [], 0
                for start, _, end in spans:
                    if start >= at:
                        parts += [own[number][at:start], mask]
                    at = max(at, end)
                if spans:
                    own[number] = "".join([*parts, own[number][at:]])
                    if lengths:
                        lengths[number] = len(own[number])
            for name, values in ((text_col, own), (length_col, lengths)):
                if values is not None:
                    field = batch.schema.field(name)
                    batch = batch.set_column(batch.schema.get_field_index(name), field, pa.array(values, field.type))
            yield batch

    return docs.mapInArrow(clean, docs.schema)
