"""Deliveries of files landed in tables, nothing twice.

A table grows by whole loads.  Each load is a folder of its own that counts from
the moment Spark marks it as complete, with its rows and the content hashes on
them together.  A load that was stopped half-way is not seen, and doing it again
adds everything once.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from ..streaming.incremental import VersionedTable
from .csv import read_delivered_text

LINEAGE_COLUMNS = ("file_hash", "source_filename", "ingested_at")

# target table and the columns that tell its files: one name of every group must be there, the first target that fits wins
ALERT_TARGETS = {
    "crossings": [("codsicar", "cod_imovel", "cod_sigef")],
    "alerts": [("alertid", "alerta_id"), ("geom", "geometry")],
}


class GrowingTable(VersionedTable):
    """A table made of all its complete loads; one writer at a time."""

    def read(self) -> DataFrame | None:
        loads = [f"{self.root}/{load}" for load in self.versions()]
        return self.spark.read.option("mergeSchema", True).parquet(*loads) if loads else None


@pandas_udf(StructType().add("columns", ArrayType(StringType())).add("layout", StringType()).add("rows", LongType()))
def _footer(tails: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Column names, names with types, and row count from the last bytes of Parquet files; no columns for other files."""

    def described(tail):
        try:
            footer = pq.read_metadata(io.BytesIO(tail))
            schema = footer.schema.to_arrow_schema()
            return schema.names, ",".join(f"{field.name} {field.type}" for field in schema), footer.num_rows
        except (pa.ArrowException, OSError):
            return [], "", 0

    for batch in tails:
        yield pd.DataFrame([described(tail) for tail in batch], columns=["columns", "layout", "rows"])


def delivered_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every file below the paths: ``path``, ``file_path`` (as in ``_metadata``), ``source_filename`` and ``file_hash``, the MD5 of its bytes.

    Files are read in Spark's tasks, one row each, so none may have over 2 GB.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths if isinstance(paths, str) else list(paths))
    return files.select("path", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("source_filename"), F.md5("content").alias("file_hash"), "content")


def target_by_columns(columns: Column, targets: Mapping[str, Sequence[Sequence[str]]]) -> Column:
    """The first target whose telling columns are among the lower-case ``columns``, else null."""
    fits = lambda groups: reduce(Column.__and__, [F.arrays_overlap(columns, F.array(*map(F.lit, names))) for names in groups])
    return F.coalesce(*[F.when(fits(groups), F.lit(name)) for name, groups in targets.items()])


def recognised_files(spark: SparkSession, paths: str | Sequence[str], targets: Mapping[str, Sequence[Sequence[str]]] = ALERT_TARGETS) -> DataFrame:
    """Delivered Parquet files with their ``columns`` in lower case, ``layout``, ``rows`` and ``target`` (null: a stranger).

    Only the footer of a file goes to Python.
    """
    last = F.hex(F.expr("substring(content, -8, 4)"))  # length of the footer, lowest byte first
    length = F.conv(F.concat(*[last.substr(at, 2) for at in (7, 5, 3, 1)]), 16, 10).cast("long")
    tail = F.expr("substring(content, cast(-least(length(content), footer + 12) as int), length(content))")
    files = delivered_files(spark, paths).withColumn("footer", F.coalesce(length, F.lit(0))).withColumn("found", _footer(tail))
    columns = F.transform("found.columns", F.lower)
    return files.select(
        "path", "file_path", "source_filename", "file_hash", columns.alias("columns"), "found.layout", "found.rows", target_by_columns(columns, targets).alias("target")
    )


def _not_loaded(files: DataFrame, table: GrowingTable, known_by: Sequence[str]) -> DataFrame:
    """One file of each content that the table doesn't hold yet."""
    loaded = table.read()
    fresh = files if loaded is None else files.join(loaded.select(*known_by).distinct(), list(known_by), "left_anti")
    first = fresh.groupBy(*known_by).agg(F.min_by(F.struct(*[name for name in files.columns]), "path").alias("file"))
    return first.select("file.*")


def _stamped(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Rows read from files, as text, with content hash, file name and load time."""
    kept = [F.col(f"`{name}`").cast("string").alias(name.lower()) for name in rows.columns]
    lineage = files.select("file_path", "file_hash", "source_filename")
    return rows.select(*kept, F.col("_metadata.file_path").alias("file_path")).join(lineage, "file_path").drop("file_path").withColumn("ingested_at", F.current_timestamp())


def load_recognised(files: DataFrame, tables: Mapping[str, GrowingTable]) -> None:
    """Add the rows of recognised files to their target tables; content that a table holds is skipped, as is a second copy in the delivery.

    Columns become text under lower-case names.  Strangers and files without rows add nothing.
    """
    spark = files.sparkSession
    for target, table in tables.items():
        # names of files, not their rows, come to the driver, as Spark's reader takes paths
        new = _not_loaded(files.where((F.col("target") == target) & (F.col("rows") > 0)), table, ["file_hash"]).select("path", "file_path", "file_hash", "source_filename", "layout").collect()
        if not new:
            continue
        lineage = spark.createDataFrame(new)
        alike: dict[str, list[str]] = {}
        for file in new:
            alike.setdefault(file.layout, []).append(file.path)
        parts = [_stamped(spark.read.parquet(*paths), lineage) for paths in alike.values()]
        table.publish(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))


def load_text(
    spark: SparkSession, paths: str | Sequence[str], table: GrowingTable, sep: str = ",", encoding: str = "UTF-8", known_by: Sequence[str] = ("file_hash",)
) -> None:
    """Add delivered text files to a table, as text, under lower-case names.

    A file that the table holds adds nothing.  It is known by its content, or, with
    ``source_filename`` in ``known_by``, by name and content together.  All files
    of one call have the same columns in the same order.
    """
    files = delivered_files(spark, paths).drop("content")
    new = _not_loaded(files, table, known_by).collect()
    if new:
        table.publish(_stamped(read_delivered_text(spark, [file.path for file in new], sep, encoding), spark.createDataFrame(new)))


def filled_columns(table: DataFrame) -> DataFrame:
    """Per source file and column: ``rows``, ``filled`` (values that aren't null) and ``characters``, their total length."""
    names = [name for name in table.columns if name not in LINEAGE_COLUMNS]
    figures = [F.struct(F.count(name).alias("filled"), F.coalesce(F.sum(F.char_length(name)), F.lit(0)).alias("characters")).alias(name) for name in names]
    by_file = table.groupBy("source_filename").agg(F.count("*").alias("rows"), *figures)
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("of")) for name in names])
    return by_file.select("source_filename", "rows", F.explode(pairs).alias("c")).select("source_filename", "c.column_name", "rows", "c.of.filled", "c.of.characters")
