"""Word sequences that occur together far more often than their parts suggest.

Phrases are counted in rounds of growing length: words, pairs, then all longer ones.
A phrase can only be frequent if its parts are, so each round leaves out what holds a
part that the last one found rare.  Every task sorts the phrases of its texts into
count automata, one for each range of first words; the automata of a range are united
and their weights summed.  The counts of a phrase's parts are looked up in the
automata of the ranges that the parts begin in.

A word is known by a 64-bit symbol made from its letters and its language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landverdict.llm.count_automaton import Automaton, Phrases, build, summed, union
from landverdict.llm.tables import checkpointed, column, small_batches, utf8

LONGEST = 5
_FILTER_BITS = 26  # 8 MB, whatever the size of the corpus; a fuller filter only lets more rare phrases through
_FLUSH = 3_000_000  # phrases that a task gathers before it builds automata
_BLOCK = 1 << 20
_BASE = 0x5851F42D4C957F2D
_LETTERS = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z count as a-z
_KIND = np.zeros(256, np.uint8)  # 0: letter, 1: blank, 2: end of a piece
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2 to the 64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = _powers(_BASE, 2 * _BLOCK), _powers(pow(_BASE, -1, 1 << 64), 2 * _BLOCK)


class _Words:
    """The words of a batch: their symbols, the piece each is in, and where they are in ``data``."""

    def __init__(self, texts: list[bytes], languages: list[int]):
        self.data = b"\n".join([*texts, b""])
        codes, ends = np.frombuffer(self.data, np.uint8), np.cumsum([len(text) + 1 for text in texts])
        at, pieces, found = 0, 0, [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
        while at < len(codes):
            end = min(at + _BLOCK, len(codes))
            while _KIND[codes[end - 1]] == 0:  # a block ends with a word
                rest = np.flatnonzero(_KIND[codes[end : end + _BLOCK]])
                end = end + int(rest[0]) + 1 if len(rest) else min(end + _BLOCK, len(codes))
            part = codes[at:end]
            kind = _KIND[part]
            edges = np.diff(np.concatenate(([0], kind == 0)).astype(np.int8))
            first, last = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
            long = len(part) > 2 * _BLOCK
            up, down = (_powers(_BASE, len(part)), _powers(pow(_BASE, -1, 1 << 64), len(part))) if long else (_UP, _DOWN)
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_LETTERS[part] * up[: len(part)], out=sums[1:])
            ended = np.cumsum(kind == 2)
            found.append(((sums[last] - sums[first]) * down[first], ended[first] + pieces, first + at, last + at))
            at, pieces = end, pieces + int(ended[-1])
        symbols, self.pieces, self.first, self.end = (np.concatenate(part) for part in zip(*found, strict=True))
        self.text = np.searchsorted(ends, self.first, "right")
        self.symbols = _mix(symbols + np.array([*languages, 0], np.uint64)[self.text])


def _texts(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    return docs.select(F.coalesce(column(text_col).cast("string"), F.lit("")).alias("text"), F.coalesce(column(lang_col).cast("string"), F.lit("und")).alias("lang"))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[str], _Words]]:
    for batch in small_batches(batches, 2000):
        languages = batch.column("lang").to_pylist()
        seeds = {lang: xxhash.xxh64_intdigest(lang) for lang in set(languages)}
        yield languages, _Words(utf8(batch), [seeds[lang] for lang in languages])


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, and under a null word the number of all words of a language."""
    for languages, words in _read(batches):
        symbols, at, counts = np.unique(words.symbols, return_index=True, return_counts=True)
        lang = [languages[text] for text in words.text[at].tolist()]
        known = [words.data[a:b].lower().decode() for a, b in zip(words.first[at].tolist(), words.end[at].tolist(), strict=True)]
        totals: dict[str, int] = {}
        for name, count in zip(lang, counts.tolist(), strict=True):
            totals[name] = totals.get(name, 0) + count
        yield pa.RecordBatch.from_pydict(
            {"symbol": pa.array([*symbols.view(np.int64).tolist(), *[0] * len(totals)], pa.int64()), "lang": pa.array([*lang, *totals], pa.string()),
             "word": pa.array([*known, *[None] * len(totals)], pa.string()), "n": pa.array([*counts.tolist(), *totals.values()], pa.int64())}
        )


def _ranges(rows: np.ndarray, bits: int) -> np.ndarray:
    """The range a phrase belongs to, by its first two words: the second one splits ranges of frequent first words."""
    first, second = (bits + 1) // 2, bits // 2
    own = (rows[:, 0] >> np.uint64(64 - first)) << np.uint64(second)
    if rows.shape[1] > 1 and second:
        own = own | rows[:, 1] >> np.uint64(64 - second)
    return own.astype(np.int64)


def _automata(phrases: Phrases, bits: int) -> Iterator[pa.RecordBatch]:
    """One automaton for each range that has phrases."""
    parts = []
    for rows, counts in phrases:
        own = _ranges(rows, bits)
        order = np.argsort(own, kind="stable")
        parts.append((rows[order], counts[order], np.searchsorted(own[order], np.arange((1 << bits) + 1))))
    for number in range(1 << bits):
        own = [(rows[cut[number] : cut[number + 1]], counts[cut[number] : cut[number + 1]]) for rows, counts, cut in parts]
        if any(len(rows) for rows, _ in own):
            yield pa.RecordBatch.from_pydict({"range": [number], "automaton": pa.array([build(own)], pa.binary())})


def _held(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in a filter."""
    slots = keys >> np.uint64(64 - _FILTER_BITS)
    return (known[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return _mix(first * np.uint64(3) + _mix(second))


def _phrase_counts(lengths: range, frequent, bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Automata of all phrases of these lengths whose words (for pairs) or pairs (for longer ones) may be frequent."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting, size = np.frombuffer(frequent.value, np.uint8), [], 0
        for _, words in _read(batches):
            symbols = words.symbols
            linked = words.pieces[1:] == words.pieces[:-1]
            if lengths.start == 2:
                good = _held(known, symbols)
                linked &= good[1:] & good[:-1]
            else:
                linked &= _held(known, _pairs(symbols[:-1], symbols[1:]))
            own: Phrases = [(np.zeros((0, n), np.uint64), np.zeros(0, np.int64)) for n in range(1, lengths.start)]
            for length in lengths:
                begins = np.flatnonzero(np.logical_and.reduce([linked[n : len(linked) - length + 2 + n] for n in range(length - 1)])) if len(linked) > length - 2 else np.zeros(0, np.int64)
                own.append(summed(symbols[begins[:, None] + np.arange(length)], np.ones(len(begins), np.int64)))
            waiting.append(own)
            size += sum(len(rows) for rows, _ in own)
            if size >= _FLUSH:
                yield from _automata(union(waiting), bits)
                waiting, size = [], 0
        if waiting:
            yield from _automata(union(waiting), bits)

    return count


def _united(least: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The automata of each range as one, without phrases of fewer than ``least``; the rows come sorted by range."""

    def unite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, fresh = None, [], 0

        def done() -> Iterator[pa.RecordBatch]:
            kept = [(rows[counts >= least], counts[counts >= least]) for rows, counts in union(parts)]
            if any(len(rows) for rows, _ in kept):
                yield pa.RecordBatch.from_pydict({"range": [current], "automaton": pa.array([build(kept)], pa.binary())})

        for batch in batches:
            for number, data in zip(batch.column("range").to_pylist(), batch.column("automaton").to_pylist(), strict=True):
                if number != current and parts:
                    yield from done()
                    parts, fresh = [], 0
                current = number
                parts.append(Automaton(data).phrases())
                fresh += sum(len(rows) for rows, _ in parts[-1])
                if fresh > sum(len(rows) for rows, _ in parts[0]) + _FLUSH:
                    parts, fresh = [union(parts)], 0
        if parts:
            yield from done()

    return unite


def _filter(keys: DataFrame) -> bytes:
    """A bit for each slot that a key falls into; keys come as ``key``."""
    block = 15  # bits of a slot's place in a block of 4 KB

    def bits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            slots = np.unique(batch.column("slot").to_numpy())
            for number in np.unique(slots >> block).tolist():
                own = blocks.setdefault(number, np.zeros(1 << block, bool))
                own[slots[slots >> block == number] & (1 << block) - 1] = True
        if blocks:
            yield pa.RecordBatch.from_pydict({"block": list(blocks), "bits": [np.packbits(own, bitorder="little").tobytes() for own in blocks.values()]})

    slots = keys.select(F.shiftrightunsigned("key", 64 - _FILTER_BITS).alias("slot"))
    known = np.zeros((1 << _FILTER_BITS - block, 1 << block - 3), np.uint8)
    for row in slots.repartition(F.shiftright("slot", block)).mapInArrow(bits, "block long, bits binary").toLocalIterator():
        known[row.block] = np.frombuffer(row.bits, np.uint8)
    return known.tobytes()


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All phrases of automata: ``phrase``, ``a`` and ``key``, by which a filter knows pairs."""
    for batch in batches:
        for data in batch.column("automaton").to_pylist():
            for rows, counts in Automaton(data).phrases():
                keys = _pairs(rows[:, 0], rows[:, 1]) if rows.shape[1] == 2 else np.zeros(len(rows), np.uint64)
                phrases = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.view(np.int64).reshape(-1))
                yield pa.RecordBatch.from_arrays([phrases, pa.array(counts, pa.int64()), pa.array(keys.view(np.int64))], ["phrase", "a", "key"])


def _symbol_automata(bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def single(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _automata([summed(batch.column("symbol").to_numpy().view(np.uint64)[:, None], batch.column("n").to_numpy())], bits)

    return single


def _cuts(bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each phrase and each place to cut it the two parts, with the range that each part begins in."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases = batch.column("phrase")
            sizes = np.diff(phrases.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                rows = own.column("phrase").flatten().to_numpy().view(np.uint64).reshape(-1, size)
                for at in range(1, size):
                    for head, part in ((True, rows[:, :at]), (False, rows[:, at:])):
                        parts = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * part.shape[1], np.ascontiguousarray(part).view(np.int64).reshape(-1))
                        columns = [pa.array(_ranges(part, bits)), own.column("phrase"), own.column("a"), pa.array(np.full(len(part), at)), pa.array([head] * len(part)), parts]
                        yield pa.RecordBatch.from_arrays(columns, ["range", "phrase", "a", "at", "head", "part"])

    return cut


def _looked_up(asked: pa.Table, automata: pa.Table) -> pa.Table:
    """The count of each part, from the automata of its range."""
    counts = np.zeros(len(asked), np.int64)
    parts = asked.column("part").combine_chunks()
    sizes = np.diff(parts.offsets.to_numpy())
    known = [Automaton(data) for data in automata.column("automaton").to_pylist()]
    for size in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == size)
        rows = parts.take(pa.array(own)).flatten().to_numpy().view(np.uint64).reshape(-1, size)
        counts[own] = sum(automaton.weights(rows) for automaton in known if automaton.depth >= size)
    return asked.drop_columns(["range"]).append_column("f", pa.array(counts))


def collocations(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at
    blanks and tabs; A-Z count as a-z.  Phrases have 2 to 5 words of one piece and
    occur at least ``least`` times, overlaps included.  Cut in two, a phrase of count
    ``a`` with parts of counts ``l`` and ``r`` scores ``1000 * a * n / (l * r)``,
    rounded down, where ``n`` counts all words of the language; the worst cut counts,
    the first one of equals.  Phrases that never occur outside one longer phrase are
    left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``; ties go to the greater ``a``, then to the phrase that sorts first.

    A null language is ``und``; null and empty texts have no words; every one of
    repeated rows counts; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    bits = max(int(spark.conf.get("spark.sql.shuffle.partitions")) - 1, 1).bit_length()
    texts, automata = _texts(docs, text_col, lang_col), "range long, automaton binary"
    counted = texts.mapInArrow(_word_counts, "symbol long, lang string, word string, n long").groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n"))
    counted = checkpointed(counted.where((F.col("n") >= least) | F.col("word").isNull()))
    words, totals = counted.where("word is not null"), counted.where("word is null").select("lang", "n")

    def phrases(lengths: range, frequent: DataFrame) -> DataFrame:
        known = spark.sparkContext.broadcast(_filter(frequent))
        found = texts.mapInArrow(_phrase_counts(lengths, known, bits), automata)
        return checkpointed(found.repartition("range").sortWithinPartitions("range").mapInArrow(_united(least), automata))

    listed = "phrase array<long>, a long, key long"
    pairs = phrases(range(2, 3), words.select(F.col("symbol").alias("key")))
    longer = phrases(range(3, LONGEST + 1), pairs.mapInArrow(_listed, listed).select("key"))
    single = words.select("symbol", "n").mapInArrow(_symbol_automata(bits), automata)
    candidates = pairs.unionByName(longer).mapInArrow(_listed, listed).select("phrase", "a")
    asked = candidates.mapInArrow(_cuts(bits), "range long, phrase array<long>, a long, at long, head boolean, part array<long>")
    known = single.unionByName(pairs).unionByName(longer)
    parts = asked.groupBy("range").cogroup(known.groupBy("range")).applyInArrow(_looked_up, "phrase array<long>, a long, at long, head boolean, part array<long>, f long")
    parts = checkpointed(parts)

    inside = parts.where("f = a and size(part) > 1").select(F.col("part").alias("phrase")).distinct()
    cuts = parts.join(inside, "phrase", "left_anti").groupBy("phrase", "a", "at").agg(F.max(F.when(F.col("head"), F.col("f"))).alias("l"), F.max(F.when(~F.col("head"), F.col("f"))).alias("r"))
    spelled = cuts.select("phrase").distinct().select("phrase", F.posexplode("phrase").alias("place", "symbol")).join(words.select("symbol", "lang", "word"), "symbol")
    spelled = spelled.groupBy("phrase", "lang").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]), " ").alias("text"))
    score = F.expr("(cast(a as decimal(19,0)) * cast(n as decimal(15,0)) * 1000BD) div (cast(l as decimal(19,0)) * cast(r as decimal(18,0)))")  # exact
    scored = cuts.join(spelled, "phrase").join(totals, "lang").withColumn("score", score)
    worst = scored.groupBy("lang", F.col("text").alias("phrase"), "a", "n").agg(F.min(F.struct("score", "at", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = worst.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
