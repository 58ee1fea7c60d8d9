"""Column functions for cleaning register text, numbers and dates.

All are native Spark expressions, so they stay inside whole-stage codegen.
Unparseable input yields null (``try_*``), never an error.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# every precomposed Latin letter whose decomposition starts with a plain one, and that plain letter
_PLAIN = {chr(n): unicodedata.normalize("NFD", chr(n))[0] for n in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))}
_PLAIN = {letter: plain for letter, plain in _PLAIN.items() if plain.isascii()}
ACCENTED, UNACCENTED = "".join(_PLAIN), "".join(_PLAIN.values())


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c) -> Column:
    """Join key normaliser: upper-case, surrounding blanks removed."""
    return F.upper(F.trim(col_(c)))


def br_number(c) -> Column:
    """Brazilian number text: every '.' dropped, ',' becomes '.', then parsed.

    '1.234,56' reads 1234.56 and '12.5' reads 125 (the registers publish numbers in
    the Brazilian format); blank or unparseable text gives null.
    """
    t = F.replace(F.replace(col_(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return t.try_cast("double")


def try_double(c) -> Column:
    return col_(c).try_cast("double")


def try_long(c) -> Column:
    """Integer text to bigint; '51.0' or 'abc' give null."""
    return col_(c).try_cast("bigint")


def clean_tax_id(c, chars: str = ".-/") -> Column:
    """Tax id with the punctuation characters removed."""
    return F.translate(col_(c), chars, "")


def digits_only(c) -> Column:
    return F.regexp_replace(col_(c), r"[^0-9]", "")


def date_cascade(c, formats=("dd/MM/yyyy", "yyyy-MM-dd")) -> Column:
    """First 10 trimmed characters parsed by the first format that fits, else null."""
    head = F.substring(F.trim(col_(c)), 1, 10)
    return F.coalesce(*[F.try_to_date(head, f) for f in formats])


def iso_timestamp(c) -> Column:
    """ISO-8601 text (space or 'T', optional fraction and offset) to a UTC timestamp."""
    return col_(c).try_cast("timestamp")


def strip_accents(c) -> Column:
    """Remove diacritics: precomposed letters mapped to their base letter,
    then combining marks (decomposed input) deleted."""
    return F.regexp_replace(F.translate(col_(c), ACCENTED, UNACCENTED), r"\p{M}", "")


def nullif_empty(c) -> Column:
    c = col_(c)
    return F.when(c != "", c)


def number_text(c) -> Column:
    """Double to text without a trailing '.0' for whole numbers (-12.0 gives '-12')."""
    return F.regexp_replace(col_(c).cast("string"), r"\.0$", "")
