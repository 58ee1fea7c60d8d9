"""Register files delivered as delimited text.

Every column is read as text (no inference); header names are normalised to
lower-case ASCII identifiers.  Two delivery styles exist: comma-separated
UTF-8 where malformed lines are dropped, and ';'-separated Windows-1252
where short lines are padded with nulls.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Windows-1252 code points 0x80-0x9F read as Latin-1 control characters, and
# the characters they stand for in Windows-1252
LATIN1_CONTROLS = "\x80\x82\x83\x84\x85\x86\x87\x88\x89\x8a\x8b\x8c\x8e\x91\x92\x93\x94\x95\x96\x97\x98\x99\x9a\x9b\x9c\x9e\x9f"
CP1252_CHARS = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"

_WHOLE_LINE = "_whole_line"


def split_fields(line: Column, sep: str) -> Column:
    """The fields of a line, quotes and blanks kept; a separator inside quotes doesn't count."""
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(rf'{sep}("[^"]*+(?:""[^"]*+)*+"[^{sep}]*+|[^{sep}]*+)'), F.lit(1))


def normalise_header(name: str) -> str:
    """'Nº do Processo ' → 'n_do_processo': accents dropped, non-alphanumerics to '_'."""
    text = unicodedata.normalize("NFKD", name.strip()).encode("ascii", "ignore").decode("ascii").lower()
    return re.sub(r"[^a-z0-9]+", "_", text).strip("_")


def _normalise_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalise_header(c.lstrip("﻿")) for c in df.columns])


def read_register_csv(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """All-text CSV with header and quotes; malformed lines (wrong field count) dropped."""
    df = (
        spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
        .option("encoding", encoding).option("inferSchema", False).option("mode", "DROPMALFORMED").csv(path)
    )
    return _normalise_columns(df)


def read_cp1252_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """';'-separated Windows-1252 text; short lines padded with nulls.

    Read as ISO-8859-1 (identical except bytes 0x80-0x9F), then those code
    points are translated to their Windows-1252 characters.
    """
    df = (
        spark.read.option("header", True).option("sep", sep).option("encoding", "ISO-8859-1")
        .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path)
    )
    df = _normalise_columns(df)
    return df.select(*[F.translate(F.col(c), LATIN1_CONTROLS, CP1252_CHARS).alias(c) for c in df.columns])


def read_delivered_text(spark: SparkSession, paths: Sequence[str], sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Files of one layout with a header, all as text: values unchanged, empty fields null.

    A value may hold separators, quotes and line breaks if it is quoted.  Lines with
    too few fields are filled up with nulls, those with too many are skipped.
    ``encoding`` may also be ``windows-1252``.
    """
    western = encoding.lower() in ("windows-1252", "cp1252")
    reader = spark.read.options(sep=sep, quote='"', escape='"', encoding="ISO-8859-1" if western else encoding, header=True, multiLine=True)
    names = reader.csv(paths[0]).columns
    schema = ", ".join(f"`{name}` string" for name in [*names, _WHOLE_LINE])
    rows = reader.schema(schema).option("columnNameOfCorruptRecord", _WHOLE_LINE).csv(list(paths))
    # Spark keeps the text of lines whose number of fields is wrong: only these are split again to count
    rows = rows.where(F.col(_WHOLE_LINE).isNull() | (F.size(split_fields(F.col(_WHOLE_LINE), sep)) < len(names)))
    value = lambda name: F.nullif(F.translate(F.col(f"`{name}`"), LATIN1_CONTROLS, CP1252_CHARS) if western else F.col(f"`{name}`"), F.lit(""))
    return rows.select(*[value(name).alias(normalise_header(name.lstrip("\ufeff"))) for name in names])
