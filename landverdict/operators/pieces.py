"""Joins and unions of large or overlapping outlines, cell by cell.

Each outline is cut at the borders of a grid, and only pieces of one cell meet.  Areas
are summed over the cells.  So no row holds more of an outline than one cell does, and
no group more outlines than meet in one cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import pairs as P
from ..functions.clip import cell_pieces
from .spatial import _Y_SPAN, spread

_PIECE = [("cell", pa.int64()), ("xs", pa.list_(pa.float64())), ("ys", pa.list_(pa.float64())), ("ends", pa.list_(pa.int32()))]


def cut_to_cells(shapes: DataFrame, columns: list[str], cell_deg: float, flat: bool = True) -> DataFrame:
    """One row for each outline and cell it reaches: ``columns``, ``cell`` and the piece, in the equal-area plane if ``flat``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, parts = [], []
            for at, shape in enumerate(zip(*(batch.column(name) for name in ("xs", "ys", "ends")), strict=True)):
                for col, row, xs, ys, ends in cell_pieces(*(part.values.to_numpy() for part in shape), cell_deg, flat):
                    kept.append(at)
                    parts.append((col * _Y_SPAN + row, xs, ys, ends))
                    if len(parts) == 10_000:
                        yield table(batch, kept, parts)
                        kept, parts = [], []
            if parts:
                yield table(batch, kept, parts)

    def table(batch: pa.RecordBatch, kept: list[int], parts: list[tuple]) -> pa.RecordBatch:
        own = batch.select(columns).take(pa.array(kept, pa.int64()))
        pieces = [pa.array(values, kind) for values, (_, kind) in zip(zip(*parts, strict=True), _PIECE, strict=True)]
        return pa.RecordBatch.from_arrays([*own.columns, *pieces], [*columns, *(name for name, _ in _PIECE)])

    rows = spread(shapes.where("size(xs) > 0").select(*columns, "xs", "ys", F.col("ends").cast("array<int>").alias("ends")))
    own = ", ".join(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in columns)
    return rows.mapInArrow(cut, f"{own}, cell long, xs array<double>, ys array<double>, ends array<int>")


def _shapes(table: pa.Table) -> list[tuple[np.ndarray, ...]]:
    return list(zip(*([part.values.to_numpy() for part in table.column(name)] for name in ("xs", "ys", "ends")), strict=True))


def with_box(pieces: DataFrame, side: str = "") -> DataFrame:
    """Add the box of each piece, ``<side>xmin`` to ``<side>ymax``."""
    ends = {"min": F.array_min, "max": F.array_max}
    return pieces.withColumns({f"{side}{axis}{end}": of(f"{side}{axis}s") for axis in "xy" for end, of in ends.items()})


def boxes_meet(side: str = "r_") -> Column:
    """Whether the box without a prefix and that of ``side`` have a point in common."""
    return (F.col("xmin") <= F.col(f"{side}xmax")) & (F.col(f"{side}xmin") <= F.col("xmax")) & (F.col("ymin") <= F.col(f"{side}ymax")) & (F.col(f"{side}ymin") <= F.col("ymax"))


def areas_by_cell(pieces: DataFrame, key: str, measures: dict[str, Callable[[dict[str, list]], float]]) -> DataFrame:
    """Per ``key`` areas in hectares, worked out in each cell from its pieces and summed.

    ``pieces`` has ``key``, ``cell``, ``role`` and the piece.  A measure gets the pieces
    of one key in one cell as lists by role.
    """
    names = list(measures)

    def measure(group: pa.Table) -> pa.Table:
        roles, shapes = group.column("role").to_pylist(), _shapes(group)
        own: dict[str, list] = {}
        for role, shape in zip(roles, shapes, strict=True):
            own.setdefault(role, []).append(shape)
        return pa.table({key: group.column(key)[:1], **{name: [float(measures[name](own))] for name in names}})

    kind = pieces.schema[key].dataType.simpleString()
    found = pieces.select(key, "cell", "role", "xs", "ys", "ends").groupBy(key, "cell").applyInArrow(measure, ", ".join([f"`{key}` {kind}", *(f"`{name}` double" for name in names)]))
    return found.groupBy(key).agg(*[F.sum(name).alias(name) for name in names])


def _outlines(xs: pa.Array, ys: pa.Array, ends: pa.Array) -> P.Outlines:
    flat, count = (lambda column: column.flatten().to_numpy()), (lambda column: column.value_lengths().to_numpy())
    return P.outlines(flat(xs), flat(ys), count(xs), flat(ends), count(ends), flat=True)


def piece_pairs(left: DataFrame, right: DataFrame, left_columns: list[str], right_columns: list[str], cell_deg: float) -> DataFrame:
    """Pieces of both sides (the right one's outline as ``r_xs``, ``r_ys``, ``r_ends``) that lie in one cell and whose boxes meet.

    The tasks are numbered explicitly, as a few rows of a crowded cell can make much work.
    """
    outline = ("xs", "ys", "ends")
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a = with_box(cut_to_cells(left, left_columns, cell_deg)).repartition(tasks, "cell")
    b = with_box(cut_to_cells(right, right_columns, cell_deg).withColumnsRenamed({name: f"r_{name}" for name in outline}), "r_").repartition(tasks, "cell")
    return a.join(b, "cell").where(boxes_meet()).select(*left_columns, *right_columns, *outline, *(f"r_{name}" for name in outline))


def pieces_near(pieces: DataFrame, own: DataFrame, key: str) -> DataFrame:
    """Each piece once for every ``key`` that it may reach: the box around the key's pieces in the same cell meets its own."""
    edges = {f"r_{axis}{end}": of(f"{axis}{end}") for axis in "xy" for end, of in {"min": F.min, "max": F.max}.items()}
    around = with_box(own).groupBy(key, "cell").agg(*[edge.alias(name) for name, edge in edges.items()])
    return with_box(pieces).join(around, "cell").where(boxes_meet()).select(key, "cell", "xs", "ys", "ends")


def overlap_areas(left: DataFrame, right: DataFrame, left_columns: list[str], right_columns: list[str], cell_deg: float) -> DataFrame:
    """Shared area in hectares (``overlap_ha``) of each pair that shares some; the columns, keys first, must differ between the sides."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            areas = P.common_area_ha(*(_outlines(*(batch.column(side + name) for name in ("xs", "ys", "ends"))) for side in ("", "r_")))
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, pa.array(areas, pa.float64())], [*columns, "overlap_ha"])

    columns = [*left_columns, *right_columns]
    pairs = piece_pairs(left, right, left_columns, right_columns, cell_deg)
    ddl = ", ".join(f"`{name}` {pairs.schema[name].dataType.simpleString()}" for name in columns)
    found = pairs.mapInArrow(measure, f"{ddl}, overlap_ha double")
    return found.where("overlap_ha > 0").groupBy(*columns).agg(F.sum("overlap_ha").alias("overlap_ha"))
