"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch: every paragraph digest goes
into three of 24 cells, and a cell keeps how many it got, their exclusive or and
that of their check hashes.  Subtracting the cells of two versions removes what
they share; cells with one digest left are peeled off until nothing remains.
Where that fails, the digests are dealt out over eight times the cells and those
are subtracted and peeled in turn.  All of it runs as SQL expressions inside a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landverdict.llm.tables import column

PARAGRAPH_WORDS = 8
_TABLES, _CELLS = 3, 8  # cells in each table; a digest has one in each
_ROUNDS = 12
_SPLITS = 16  # of eight ways each, by the digests' bits from 16 on
_NONE = "cast(array() as array<bigint>)"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda done, value: done.bitwiseXOR(value))


def paragraph_digests(text: Column, words: int = PARAGRAPH_WORDS) -> Column:
    """Distinct hashes of a text's paragraphs, those of over ``words`` words in pieces of so many; none for null."""
    pieces = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(rf"(?:\S+[^\S\n]*+){{1,{words}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(F.rtrim(piece))))


def _single(cell: Column) -> Column:
    return (F.abs(cell["n"]) == 1) & (F.xxhash64(cell["d"]) == cell["c"])


def sketch(digests: Column) -> Column:
    """The 24 cells: ``n`` digests, exclusive or of the digests ``d`` and of their check hashes ``c``.

    Three bits of a digest choose its cell in the first table, the next three in
    the second, and so on: those whose bits under the ``mask`` have the ``value``.
    """
    cells = [(_CELLS - 1 << 3 * table, cell << 3 * table) for table in range(_TABLES) for cell in range(_CELLS)]
    masks, values = (F.lit(list(part)).cast("array<bigint>") for part in zip(*cells, strict=True))

    def contents(mask: Column, value: Column) -> Column:
        own = F.filter(digests, lambda d: d.bitwiseAND(mask) == value)
        return _let(
            own, lambda got: F.struct(F.size(got).alias("n"), _xor(got).alias("d"), _xor(F.transform(got, lambda d: F.xxhash64(d))).alias("c"), mask.alias("mask"), value.alias("value"))
        )

    return F.zip_with(masks, values, contents)


def _minus(a: Column, b: Column) -> Column:
    return F.struct(
        (a["n"] - b["n"]).alias("n"), a["d"].bitwiseXOR(b["d"]).alias("d"), a["c"].bitwiseXOR(b["c"]).alias("c"), a["mask"].alias("mask"), a["value"].alias("value")
    )


def fingerprint(cells: Column) -> Column:
    """A sketch as text: per cell the count and the two hashes in hexadecimal digits."""
    return F.array_join(F.transform(cells, lambda cell: F.concat(F.hex(cell["n"]), F.lit("."), F.hex(cell["d"]), F.lit("."), F.hex(cell["c"]))), "-")


def _filled(cells: Column) -> Column:
    return F.filter(cells, lambda cell: (cell["n"] != 0) | (cell["d"] != 0) | (cell["c"] != 0))


def _peeled(old: Column, new: Column) -> Column:
    """Of two sketches: the cells ``left`` filled after peeling and the recovered digests ``gone`` and ``come``."""
    start = _filled(F.zip_with(old, new, _minus))
    state = F.struct(start.alias("left"), F.expr(_NONE).alias("gone"), F.expr(_NONE).alias("come"), F.lit(True).alias("going"))

    def peel(done: Column, _: Column) -> Column:
        single = F.filter(done["left"], _single)
        found = F.array_distinct(F.transform(single, lambda cell: F.struct(cell["n"].alias("n"), cell["d"].alias("d"), cell["c"].alias("c"))))

        def without(got: Column) -> Column:
            rest = lambda cell: F.aggregate(F.filter(got, lambda one: one["d"].bitwiseAND(cell["mask"]) == cell["value"]), cell, _minus)
            return F.struct(
                _filled(F.transform(done["left"], rest)).alias("left"),
                F.concat(done["gone"], F.transform(F.filter(got, lambda one: one["n"] == 1), lambda one: one["d"])).alias("gone"),
                F.concat(done["come"], F.transform(F.filter(got, lambda one: one["n"] == -1), lambda one: one["d"])).alias("come"),
                F.lit(True).alias("going"),
            )

        stuck = F.struct(done["left"].alias("left"), done["gone"].alias("gone"), done["come"].alias("come"), F.lit(False).alias("going"))
        return F.when(done["going"] & (F.size(done["left"]) > 0), _let(found, lambda got: F.when(F.size(got) > 0, without(got)).otherwise(stuck))).otherwise(done)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), state, peel)


def _group(old: Column, new: Column, old_cells: Column, new_cells: Column) -> Column:
    return F.struct(old.alias("old"), new.alias("new"), old_cells.alias("old_cells"), new_cells.alias("new_cells"))


def differing(old: Column, new: Column, old_cells: Column, new_cells: Column) -> Column:
    """Digests only in the ``old`` version (``gone``) and only in the new one (``come``), given their digests and sketches."""
    none = F.expr(_NONE)
    cell = "struct<n:int,d:bigint,c:bigint,mask:bigint,value:bigint>"
    group = f"array<struct<old:array<bigint>,new:array<bigint>,old_cells:array<{cell}>,new_cells:array<{cell}>>>"
    start = F.struct(F.array(_group(old, new, old_cells, new_cells)).cast(group).alias("open"), none.alias("gone"), none.alias("come"))

    def attempt(done: Column, split: Column) -> Column:
        tried = F.transform(done["open"], lambda own: F.struct(own.alias("own"), _peeled(own["old_cells"], own["new_cells"]).alias("got")))

        def sort_out(results: Column) -> Column:
            clear = lambda one: F.size(one["got"]["left"]) == 0
            dealt = lambda digests, part: F.filter(digests, lambda d: F.call_function("shiftright", d, split * 3 + 16).bitwiseAND(F.lit(7)) == part)
            both = lambda own, part: F.struct(dealt(own["old"], part).alias("old"), dealt(own["new"], part).alias("new"))
            again = F.flatten(
                F.transform(
                    F.filter(results, lambda one: ~clear(one)),
                    lambda one: F.transform(F.sequence(F.lit(0), F.lit(7)), lambda part: _let(both(one["own"], part), lambda g: _group(g["old"], g["new"], sketch(g["old"]), sketch(g["new"])))),
                )
            )
            ready = F.filter(results, clear)
            return F.struct(
                again.alias("open"),
                F.concat(done["gone"], F.flatten(F.transform(ready, lambda one: one["got"]["gone"]))).alias("gone"),
                F.concat(done["come"], F.flatten(F.transform(ready, lambda one: one["got"]["come"]))).alias("come"),
            )

        return F.when(F.size(done["open"]) > 0, _let(tried, sort_out)).otherwise(done)

    return F.aggregate(F.sequence(F.lit(0), F.lit(_SPLITS - 1)), start, attempt, lambda done: F.struct(done["gone"].alias("gone"), done["come"].alias("come")))


def likeness(old: Column, new: Column, found: Column) -> Column:
    """Share of the two versions' paragraphs that both have, 0 to 1, given their digests and what differs; 1 if neither has any."""
    total = F.size(old) + F.size(new)
    return F.when(total == 0, 1.0).otherwise(1 - (F.size(found["gone"]) + F.size(found["come"])) / total)


def compare_versions(versions: DataFrame, *, id_col: str = "doc_id", old_col: str = "text", new_col: str = "new_text", words: int = PARAGRAPH_WORDS) -> DataFrame:
    """Fingerprints of two versions of each document and the paragraphs that tell them apart.

    Returns per row ``doc_id``, ``fingerprint``, ``new_fingerprint``, ``gone`` and
    ``come`` (digests only in the old or new version) and ``likeness``.  Null and
    empty texts have no paragraphs; a paragraph counts once however often it is
    repeated; repeated rows stay; other columns are ignored.
    """
    rows = versions.select(column(id_col).alias("doc_id"), paragraph_digests(column(old_col), words).alias("old"), paragraph_digests(column(new_col), words).alias("new"))
    cells = rows.withColumns({"old_cells": sketch(F.col("old")), "new_cells": sketch(F.col("new"))})
    found = cells.withColumn("found", differing(*map(F.col, ("old", "new", "old_cells", "new_cells"))))
    return found.select(
        "doc_id", fingerprint(F.col("old_cells")).alias("fingerprint"), fingerprint(F.col("new_cells")).alias("new_fingerprint"), "found.gone", "found.come",
        likeness(F.col("old"), F.col("new"), F.col("found")).alias("likeness"),
    )
