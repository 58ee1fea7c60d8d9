"""Query points from uploaded text files, held as one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'


def _fields(line, separator):
    """The unquoted fields of a line, however many, for either separator."""
    parse = lambda sep: F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(rf"{sep}(\s*+{_QUOTED}[^{sep}]*+|[^{sep}]*+)"), F.lit(1))
    inner = lambda field: F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    plain = lambda field: F.when(F.trim(field).rlike(f"^{_QUOTED}$"), inner(F.trim(field))).otherwise(field)
    return F.transform(F.when(separator == ";", parse(";")).otherwise(parse(",")), plain)


def read_points(files: DataFrame, max_rows: int | None = None) -> DataFrame:
    """All points of the files: ``point_key``, ``file_id``, ``line``, ``alias``, ``reference_id``, ``lat``, ``lon``.

    ``files`` has ``file_id`` and the whole ``content``: a header line, then a point
    per line, separated by comma or semicolon, whichever the header has first.  A
    column ``coords`` holds latitude and longitude together, parted by either;
    else the first columns whose names contain ``lat`` and ``lon`` or ``log`` do,
    with decimal point or comma.  ``line`` counts from 1, without the header and
    blank lines.  ``alias`` is the column ``property_alias`` as given, null if blank;
    ``reference_id`` falls back to file and line there.
    Lines without two coordinates in range are dropped.  ``max_rows`` limits the
    lines taken from each file; by default all are read.
    """
    text = F.regexp_replace(F.regexp_replace("content", "^﻿", ""), r"\r\n?", "\n")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    head = F.element_at(F.col("lines"), 1)
    rows = files.select("file_id", lines.alias("lines")).where(F.size("lines") > 1)
    rows = rows.withColumn("separator", F.when(F.regexp_extract(head, "[,;]", 0) == ";", ";").otherwise(","))
    rows = rows.withColumn("names", F.transform(_fields(head, F.col("separator")), lambda name: F.lower(F.trim(name))))
    place = lambda pattern: F.array_position(F.transform("names", lambda name: name.rlike(pattern)), True).cast("int")
    rows = rows.select(
        "file_id", "separator", place("^coords$").alias("both"), place("lat").alias("at_lat"), place("lon|log").alias("at_lon"), place("^property_alias$").alias("at_name"),
        F.posexplode(F.slice("lines", 2, max_rows if max_rows is not None else 2**31 - 1)).alias("at", "text"),
    ).withColumn("line", F.col("at") + 1)
    rows = rows.withColumn("fields", _fields(F.col("text"), F.col("separator")))
    field = lambda at: F.when(F.col(at) > 0, F.get("fields", F.col(at) - 1))
    number = lambda value: F.regexp_extract(F.replace(F.trim(value), F.lit(","), F.lit(".")), f"^{_NUMBER}$", 0).try_cast("double")
    pair = lambda at: F.regexp_extract(F.regexp_replace(field("both"), r"[\s\[\](){}]", ""), f"^({_NUMBER})[,;]({_NUMBER})$", at).try_cast("double")
    points = rows.select(
        F.concat_ws(":", "file_id", "line").alias("point_key"), "file_id", "line", F.when(field("at_name").rlike(r"\S"), field("at_name")).alias("alias"),
        F.when(F.col("both") > 0, pair(1)).otherwise(number(field("at_lat"))).alias("lat"),
        F.when(F.col("both") > 0, pair(2)).otherwise(number(field("at_lon"))).alias("lon"),
    )
    return points.where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)).select(
        "point_key", "file_id", "line", "alias", F.coalesce("alias", "point_key").alias("reference_id"), "lat", "lon"
    )
