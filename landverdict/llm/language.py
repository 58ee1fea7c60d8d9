"""Language of pages and documents: what the text says, weighed with what is declared about it."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landverdict.llm.tables import checkpointed, column, small_batches, utf8

UNKNOWN = "und"
_BUCKETS = 1 << 16
#: Letters in lower case, other ASCII characters as blanks.
_LETTERS = bytes(n if n >= 128 or chr(n).isalpha() else 32 for n in range(256)).lower()


def _trigrams(text: bytes) -> np.ndarray:
    """Hashed runs of three bytes of the letters of a text, with single blanks between words."""
    plain = np.frombuffer(b" ".join([b"", *text.translate(_LETTERS).split(), b""]), np.uint8).astype(np.uint32)
    if len(plain) < 3:
        return np.zeros(0, np.int64)
    return (((plain[:-2] << 16 | plain[1:-1] << 8 | plain[2:]) * np.uint32(2_654_435_761)) >> np.uint32(16)).astype(np.int64)


class TextModel:
    """Log likelihood of texts under each language; the last one is unknown and has every trigram alike."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = [*languages, UNKNOWN]
        smooth = counts + 0.1
        known = np.log(smooth / smooth.sum(axis=1, keepdims=True))
        self.weights = np.vstack([known, np.full((1, _BUCKETS), -math.log(_BUCKETS))]).T.astype(np.float32)

    def score(self, text: bytes) -> np.ndarray:
        """Each byte is part of three trigrams, so a third of their sum."""
        grams, total = _trigrams(text), np.zeros(len(self.languages))
        for at in range(0, len(grams), 1 << 16):
            total += self.weights[grams[at : at + (1 << 16)]].sum(axis=0, dtype=np.float64)
        return total / 3


def train_text_model(texts: DataFrame, *, text_col: str = "text", language_col: str = "lang", max_rows: int = 4000) -> TextModel:
    """Trigram counts of every language that any row is labelled with.

    Each language is learnt from all its distinct texts or, where it has more, from
    about ``max_rows`` of them, chosen evenly by a hash of the text.
    """
    lang = F.substring_index(F.lower(F.trim(column(language_col).cast("string"))), "-", 1)  # as identify reads declared languages
    rows = texts.select(column(text_col).cast("string").alias("text"), lang.alias("lang")).where(F.col("text").isNotNull() & ~F.col("lang").isin("", UNKNOWN))
    found = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))  # one row for each language
    shares = found.select(F.col("lang").alias("known"), (F.lit(float(max_rows)) / F.col("texts")).alias("share"))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < F.col("share") * float(1 << 40)
    sample = rows.join(F.broadcast(shares), (F.col("lang") == F.col("known")) & chosen).select("text", "lang").distinct().repartition(4)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            for text, lang in zip(utf8(batch), batch.column("lang").to_pylist(), strict=True):
                found.setdefault(lang, np.zeros(_BUCKETS, np.int64))
                found[lang] += np.bincount(_trigrams(text), minlength=_BUCKETS)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(found), pa.string()), "counts": pa.array([zlib.compress(c.tobytes(), 1) for c in found.values()], pa.binary())})

    total: dict[str, np.ndarray] = {}
    for row in sample.mapInArrow(count, "lang string, counts binary").collect():  # four tasks, one row for each language
        total[row.lang] = total.get(row.lang, 0) + np.frombuffer(zlib.decompress(row.counts), np.int64)
    languages = sorted(total)
    return TextModel(languages, np.stack([total[lang] for lang in languages]) if languages else np.zeros((0, _BUCKETS)))


def page_evidence(pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Text, declared markup language, host and address suffix of web pages: ``doc_id``, ``text``, ``declared``, ``host``, ``suffix``."""
    html, url = F.coalesce(column(html_col).cast("string"), F.lit("")), column(url_col).cast("string")
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*+>|&#?\w+;", " ")
    host = F.nullif(F.lower(F.regexp_extract(url, r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    declared = F.nullif(F.regexp_extract(html, r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([A-Za-z]+)", 1), F.lit(""))
    return pages.select(column(id_col).alias("doc_id"), text.alias("text"), declared.alias("declared"), host.alias("host"), F.substring_index(host, ".", -1).alias("suffix"))


def identify(
    docs: DataFrame, model: TextModel, *, id_col: str = "doc_id", text_col: str = "text", declared_col: str | None = "declared", host_col: str | None = "host",
    suffix_col: str | None = "suffix", strength: float = 20.0, least: float = 0.5,
) -> DataFrame:
    """The most probable language of each row after all evidence.

    By Bayes' rule, the text's likelihood is multiplied with how often the declared
    language goes with each language and with the prior of the row's host.  Priors are
    the shares of languages that the texts alone suggest, without the row itself: those
    of a host are drawn towards those of its address suffix, as if ``strength`` pages
    came from there, and those of a suffix likewise towards all rows.

    Returns per row ``doc_id``, ``language``, ``probability`` and ``accepted``: the text
    has letters, its language isn't unknown and has a probability of ``least`` or more.
    Evidence that is null, or whose column is None, has no weight.  Repeated rows are
    answered one by one; an empty table gives no rows; other columns are ignored.
    """
    names, every = model.languages, range(len(model.languages))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_of = lambda name: (column(name) if name else F.lit(None)).cast("string")

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            scores = [shared.value.score(text) for text in utf8(batch)]
            likely = np.array(scores).reshape(-1, len(names))
            shares = np.exp(likely - likely.max(axis=1, keepdims=True))
            shares /= shares.sum(axis=1, keepdims=True)
            letters = pa.array(likely[:, 0] != 0)
            own = [batch.column(name) for name in ("doc_id", "declared", "host", "suffix")]
            yield pa.RecordBatch.from_arrays([*own, letters, *map(pa.array, likely.T), *map(pa.array, shares.T)], found_names)

    found_names = ["doc_id", "declared", "host", "suffix", "letters", *(f"l{k}" for k in every), *(f"p{k}" for k in every)]
    rows = docs.select(
        column(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text"), F.substring_index(F.lower(F.trim(text_of(declared_col))), "-", 1).alias("declared"),
        text_of(host_col).alias("host"), text_of(suffix_col).alias("suffix"),
    )
    kinds = "doc_id long, declared string, host string, suffix string, letters boolean, " + ", ".join(f"{c} double" for c in found_names[5:])
    found = checkpointed(rows.mapInArrow(score, kinds))
    has = found.where("letters")

    sums = lambda mark, of="p": [F.sum(f"{of}{k}").alias(f"{mark}{k}") for k in every]
    hosts = has.groupBy("suffix", "host").agg(*sums("h"))
    suffixes = checkpointed(hosts.groupBy("suffix").agg(*sums("s", "h")))  # few rows: one for each suffix
    everywhere = suffixes.agg(*sums("a", "s")).first()
    everywhere = [(everywhere[k] or 0) + 1 for k in every]
    declared = F.when(F.col("declared").isin(names), F.col("declared")).otherwise(F.lit("other"))
    pairs = {r.declared: r for r in has.where("declared is not null").groupBy(declared.alias("declared")).agg(*sums("p")).collect()}  # at most a row for each language
    seen = [sum(r[f"p{k}"] for r in pairs.values()) for k in every]

    fits = {name: np.log([((r[f"p{k}"] or 0) + 1) / (seen[k] + len(names) + 1) for k in every]) for name, r in pairs.items()}
    overall = np.array(everywhere) / sum(everywhere)

    joined = found.join(suffixes.withColumnRenamed("suffix", "s_suffix"), F.col("suffix").eqNullSafe(F.col("s_suffix")), "left")
    keys = hosts.withColumnsRenamed({"suffix": "h_suffix", "host": "h_host"})
    joined = joined.join(keys, F.col("host").eqNullSafe(F.col("h_host")) & F.col("suffix").eqNullSafe(F.col("h_suffix")), "left")

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = lambda mark: np.stack([batch.column(f"{mark}{k}").fill_null(0).to_numpy(zero_copy_only=False) for k in every], axis=1)
            letters, known = (batch.column(name).to_numpy(zero_copy_only=False).astype(bool) for name in ("letters", "has_host"))
            own = table("p") * letters[:, None]

            def toward(mark: str, above: np.ndarray) -> np.ndarray:
                others = np.maximum(table(mark) - own, 0)
                return (others + strength * above) / (others.sum(axis=1, keepdims=True) + strength)

            prior = toward("s", overall)
            prior = np.where(known[:, None], toward("h", prior), prior)
            total = table("l") + np.log(prior) + np.array([fits.get(name, np.zeros(len(names))) for name in batch.column("declared").to_pylist()]).reshape(-1, len(names))
            best = total.argmax(axis=1)
            probable = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            accepted = letters & (best != len(names) - 1) & (probable >= least)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([names[k] for k in best], pa.string()), pa.array(probable), pa.array(accepted)], ["doc_id", "language", "probability", "accepted"])

    ready = joined.withColumns({"declared": F.when(F.col("declared").isNotNull(), declared), "has_host": F.col("host").isNotNull()})
    return ready.mapInArrow(weigh, "doc_id long, language string, probability double, accepted boolean")
