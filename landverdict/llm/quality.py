"""Text quality learnt from trusted good documents and unlabelled ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landverdict.llm.tables import column, small_batches, utf8


def features(text: bytes) -> np.ndarray:
    """What a text looks like: shares of each ASCII character, repetition, and lengths of words, lines and the whole."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    words, lines = text.split(), text.split(b"\n")
    count = max(1, len(words))
    twice = sum(map(bytes.__eq__, words, words[1:])) / count
    marked = sum(not word[-2:].isalnum() and len(word) > 2 and word[-2:].isascii() for word in words) / count
    shout = sum(map(bytes.isupper, words)) / count
    title = sum(map(bytes.istitle, words)) / count
    shape = [counts[128:].sum() / size, twice, marked, shout, title, len(set(words)) / count, len(set(lines)) / len(lines), np.log1p(size) / 10, np.log1p(size / count), np.log1p(size / len(lines)) / 5]
    return np.concatenate((np.sqrt(counts[:128] / size), shape)).astype(np.float32)


FEATURES = 138


@dataclass
class QualityModel:
    """A network with one hidden layer over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good quality, 0 to 1."""
        return 1 / (1 + np.exp(-np.clip(_forward(self.weights, (rows - self.mean) / self.scale)[1], -30, 30)))


def _forward(weights: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(rows @ weights[0] + weights[1], 0)
    return hidden, hidden @ weights[2] + weights[3][0]


def fit(positives: np.ndarray, unlabelled: np.ndarray, prior: float, *, hidden: int = 24, steps: int = 3000, batch: int = 512, decay: float = 1e-3, seed: int = 1) -> QualityModel:
    """Minimise the non-negative unbiased risk of positive-unlabelled learning.

    The share ``prior`` of unlabelled texts is good.  The risk on bad texts is that of
    taking all unlabelled ones for bad, less ``prior`` times that of the positives; where
    an estimate falls below zero, the step goes the other way, so that the network
    doesn't learn the positives by heart.  At last the output is shifted so that the
    score one half lies where about the share ``prior`` of unlabelled texts is above
    it, in the widest gap between outputs there.
    """
    if not len(positives) or not len(unlabelled):  # nothing to learn: every text is as good as the share says
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), [np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.array([np.log(prior / (1 - prior))])])
    rng = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-2
    positives, unlabelled = (positives - mean) / scale, (unlabelled - mean) / scale
    size = unlabelled.shape[1]
    weights = [rng.normal(0, np.sqrt(2 / size), (size, hidden)), np.zeros(hidden), rng.normal(0, np.sqrt(1 / hidden), hidden), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        good, any_ = positives[rng.integers(0, len(positives), batch)], unlabelled[rng.integers(0, len(unlabelled), batch)]
        rows = np.concatenate((good, any_))
        inner, out = _forward(weights, rows)
        probable = 1 / (1 + np.exp(-np.clip(out, -30, 30)))
        as_bad = np.logaddexp(0, out)  # logistic loss of the label "bad"; its slope is ``probable``
        bad_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        slope = np.concatenate((-prior * probable[:batch], probable[batch:])) / batch
        if bad_risk >= 0:
            slope[:batch] += prior * (probable[:batch] - 1) / batch
        else:
            slope = -slope
        back = np.outer(slope, weights[2]) * (inner > 0)
        slopes = [rows.T @ back + decay * weights[0], back.sum(axis=0), inner.T @ slope + decay * weights[2], np.array([slope.sum()])]
        rate = 0.003 * (1 - step / (steps + 1)) + 1e-5
        for w, g, m, v in zip(weights, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    outputs = np.sort(_forward(weights, unlabelled)[1])
    near = outputs[int(0.8 * (1 - prior) * len(outputs)) : int(1.1 * (1 - prior) * len(outputs)) + 2]
    if len(near) > 1:
        gap = int(np.diff(near).argmax())
        weights[3] -= (near[gap] + near[gap + 1]) / 2
    return QualityModel(mean, scale, weights)


def _chosen(rows: DataFrame, count: int, most: int) -> DataFrame:
    """About ``most`` of ``count`` rows, taken evenly by a hash of their ``id``."""
    return rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(min(1.0, most / max(1, count)) * (1 << 20)))


def _measured(texts: DataFrame) -> np.ndarray:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([pa.array([features(text).tobytes() for text in utf8(batch)], pa.binary())], ["found"])

    found = sorted(row.found for row in texts.select("text").mapInArrow(measure, "found binary").collect())
    return np.array([np.frombuffer(row, np.float32) for row in found], np.float32).reshape(-1, FEATURES)


def train(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = 6000) -> QualityModel:
    """Learn from at most about ``max_rows`` documents labelled 1 and twice as many of any kind.

    Pass only rows that may be learnt from.  The share of good documents is that
    among the labelled rows; their texts are used only where the label is 1.  Without
    documents or good labels all texts get the same score.  Null texts count as empty,
    labels other than 0 and 1 are ignored, and repeated rows count again.
    """
    texts = docs.select(column(id_col).alias("id"), column(text_col).cast("string").alias("text"))
    marks = labels.select(column(id_col).alias("id"), column(label_col).cast("int").alias("label")).where("label in (0, 1)")
    prior, good = marks.agg(F.avg("label"), F.sum("label")).first()
    if not good:
        return fit(np.zeros((0, FEATURES)), np.zeros((0, FEATURES)), 0.5)
    trusted = F.broadcast(_chosen(marks.where("label = 1"), good, max_rows).select("id").distinct())  # at most about max_rows numbers
    positives = _measured(texts.join(trusted, "id", "left_semi"))
    return fit(positives, _measured(_chosen(texts, docs.count(), 2 * max_rows)), float(np.clip(prior, 0.01, 0.99)))


def score_quality(docs: DataFrame, model: QualityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id`` and ``score``, the probability that the whole text is good.

    Null counts as an empty text, which is scored like any other; repeated rows
    stay; an empty table gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = np.array([features(text) for text in utf8(batch)], np.float32).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(rows).astype(np.float64))], ["doc_id", "score"])

    rows = docs.select(column(id_col).cast("long").alias("doc_id"), column(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double")
