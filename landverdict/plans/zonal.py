"""Terrain and vegetation figures of outlines from elevation and image tiles.

Outlines become runs of pixels, one row for each tile they reach.  The layers of a
tile (heights, slopes, vegetation index) meet all runs in it once; what each outline
gets from a tile is summed up over its tiles.  No row holds a single pixel, and no
tile is copied for the outlines in it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import raster as R
from ..operators.dedup import latest_per_key
from ..operators.spatial import spread

MAX_CLOUDY_PCT = 30.0
COMPOSITE_DAYS = 90
TILE = ["tile_col", "tile_row"]
GRID = R.PixelGrid()
LAYERS = ("elevation", "slope", "ndvi")


def _lists(column) -> np.ndarray:
    """One row of numbers for each list, NaN for null."""
    return np.array([np.asarray(values.values.to_numpy(zero_copy_only=False), float) for values in column])


def _doubles(rows) -> pa.Array:
    return pa.array([pa.array(row, from_pandas=True) if row is not None else None for row in rows], pa.list_(pa.float64()))


def terrain_layers(elevation_tiles: DataFrame, grid: R.PixelGrid = GRID) -> DataFrame:
    """``elevation`` and ``slope`` of each tile place, from its latest tile and the edges of the four around it."""
    latest = latest_per_key(elevation_tiles.select(*TILE, "tile_id", "ingested_at", "heights"), TILE, ["ingested_at", "tile_id"])
    side, heights = grid.side, F.col("heights")
    line = lambda at, step: F.transform(F.sequence(F.lit(0), F.lit(side - 1)), lambda k: F.get("heights", F.lit(at) + k * step))
    lent = [  # what a tile lends: to which neighbour, on which side of it
        (0, -1, "south", F.slice(heights, 1, side)),
        (0, 1, "north", F.slice(heights, side * (side - 1) + 1, side)),
        (-1, 0, "east", line(0, side)),
        (1, 0, "west", line(side - 1, side)),
    ]
    parts = [F.struct((F.col("tile_col") + x).alias("tile_col"), (F.col("tile_row") + y).alias("tile_row"), F.lit(name).alias("place"), edge.alias("edge")) for x, y, name, edge in lent]
    own = F.struct("tile_col", "tile_row", F.lit("own").alias("place"), heights.alias("edge"))
    edges = latest.select(F.explode(F.array(own, *parts)).alias("p")).select("p.*")
    places = ("own", "north", "south", "west", "east")
    tiles = edges.groupBy(*TILE).agg(*[F.first(F.when(F.col("place") == name, F.col("edge")), ignorenulls=True).alias(name) for name in places]).where("own is not null")

    def layers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            none = np.full(side, np.nan)
            values = [[none if row[name] is None else np.array(row[name], float) for name in places] for row in rows]
            slope = [R.slopes(*own, row["tile_row"] * side, grid) for own, row in zip(values, rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _doubles(own[0] for own in values), _doubles(slope)], [*TILE, "elevation", "slope"])

    return tiles.mapInArrow(layers, "tile_col long, tile_row long, elevation array<double>, slope array<double>")


def last_image_day(image_tiles: DataFrame) -> dt.date | None:
    """The day after the last image."""
    return image_tiles.select(F.date_add(F.max(F.to_date("acquired_on")), 1)).first()[0]


def vegetation_layer(image_tiles: DataFrame, end: dt.date | None, days: int = COMPOSITE_DAYS, grid: R.PixelGrid = GRID) -> DataFrame:
    """``ndvi`` of each tile place: the median over clear views in images of little cloud from the ``days`` before ``end``."""
    day = F.to_date("acquired_on")
    chosen = image_tiles.where((F.col("cloudy_pct") < MAX_CLOUDY_PCT) & (day < F.lit(end)) & (day >= F.date_sub(F.lit(end), days)))

    def median(images: pa.Table) -> pa.Table:
        red, nir, classes = (_lists(images.column(name)) for name in ("red", "nir", "scene_class"))
        return pa.table({"tile_col": images.column("tile_col")[:1], "tile_row": images.column("tile_row")[:1], "ndvi": _doubles([R.composite(red, nir, classes)])})

    return chosen.select(*TILE, "red", "nir", "scene_class").groupBy(*TILE).applyInArrow(median, "tile_col long, tile_row long, ndvi array<double>")


def shape_runs(shapes: DataFrame, key: str, grid: R.PixelGrid = GRID) -> DataFrame:
    """For each outline and tile it reaches: ``key`` and runs of pixels in the tile (``starts`` and ``sizes``)."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, cols, rows, starts, sizes = [], [], [], [], []
            for name, xs, ys, ends in zip(*(batch.column(c) for c in range(4)), strict=True):
                row, col, size = R.pixel_runs(*(part.values.to_numpy() for part in (xs, ys, ends)), grid)
                tile = np.stack((col // grid.side, row // grid.side))
                order = np.lexsort(tile)
                tile, start = tile[:, order], ((row % grid.side) * grid.side + col % grid.side)[order]
                cuts = np.flatnonzero(np.diff(tile, prepend=np.iinfo(np.int64).min, axis=1).any(axis=0))
                keys += [name.as_py()] * len(cuts)
                cols += tile[0, cuts].tolist()
                rows += tile[1, cuts].tolist()
                starts += np.split(start, cuts[1:]) if len(cuts) else []
                sizes += np.split(size[order], cuts[1:]) if len(cuts) else []
            spans = [pa.array(part, pa.list_(pa.int64())) for part in (starts, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(cols, pa.int64()), pa.array(rows, pa.int64()), *spans], ["key", *TILE, "starts", "sizes"])

    found = spread(shapes.where("size(xs) > 0").select(F.col(key).cast("string").alias("key"), "xs", "ys", "ends"))
    return found.mapInArrow(runs, "key string, tile_col long, tile_row long, starts array<long>, sizes array<long>")


def _pixels(row: dict) -> np.ndarray:
    sizes = np.array(row["sizes"], np.int64)
    return np.repeat(np.array(row["starts"], np.int64), sizes) + R.ramp(sizes)


def zonal_figures(runs: DataFrame, layers: DataFrame, within: DataFrame | None = None, grid: R.PixelGrid = GRID) -> DataFrame:
    """Per ``key`` the minimum, maximum and mean of each layer over its pixels with a value, null without any.

    ``layers`` has one row for each tile place, with some of the columns of
    ``LAYERS``.  With ``within``, runs of other outlines, only pixels in at least one
    of those count.  Outlines that no tile covers give no row.
    """
    names = [name for name in LAYERS if name in layers.columns]
    marked, everywhere = runs.withColumn("counted", F.lit(True)), within is None
    if within is not None:
        marked = marked.unionByName(within.withColumn("counted", F.lit(False)))

    def figures(outlines: pa.Table, tile: pa.Table) -> pa.Table:
        values = {name: _lists(tile.column(name).slice(0, 1))[0] if len(tile) and tile.column(name)[0].is_valid else None for name in names}
        rows = outlines.to_pylist() if len(tile) else []
        allowed = np.full(grid.side**2, everywhere)
        for row in rows:
            if not row["counted"]:
                allowed[_pixels(row)] = True
        found = []
        for row in rows:
            if row["counted"]:
                pixels = _pixels(row)
                pixels = pixels[allowed[pixels]]
                own = {"key": row["key"]}
                for name, layer in values.items():
                    seen = layer[pixels] if layer is not None else np.empty(0)
                    seen = seen[~np.isnan(seen)]
                    own |= {f"{name}_n": len(seen), f"{name}_sum": float(seen.sum()), f"{name}_min": float(seen.min()) if len(seen) else None, f"{name}_max": float(seen.max()) if len(seen) else None}
                found.append(own)
        return pa.Table.from_pylist(found, schema)

    fields = [(f"{name}_{part}", pa.int64() if part == "n" else pa.float64()) for name in names for part in ("n", "sum", "min", "max")]
    schema = pa.schema([("key", pa.string()), *fields])
    ddl = ", ".join(["key string", *(f"{name} {'long' if kind == pa.int64() else 'double'}" for name, kind in fields)])
    parts = marked.groupBy(*TILE).cogroup(layers.groupBy(*TILE)).applyInArrow(figures, ddl)
    per_layer = [
        column
        for name in names
        for column in (
            F.min(f"{name}_min").alias(f"{name}_min"), F.max(f"{name}_max").alias(f"{name}_max"),
            (F.sum(f"{name}_sum") / F.nullif(F.sum(f"{name}_n"), F.lit(0))).alias(f"{name}_mean"), F.sum(f"{name}_n").alias(f"{name}_pixels"),
        )
    ]
    return parts.groupBy("key").agg(*per_layer)


def parcel_readings(parcels: DataFrame, grid_cells: DataFrame, elevation_tiles: DataFrame, image_tiles: DataFrame, end: dt.date | None = None) -> DataFrame:
    """One reading per parcel, in the columns of the landed satellite readings; null where no tile shows the parcel."""
    layers = terrain_layers(elevation_tiles).join(vegetation_layer(image_tiles, end or last_image_day(image_tiles)), TILE, "full")
    found = zonal_figures(shape_runs(parcels, "property_id"), layers).withColumnRenamed("key", "property_id")
    return parcels.select("property_id").join(grid_cells.select("property_id", "grid_id"), "property_id", "left").join(found, "property_id", "left").select(
        "property_id", "grid_id", "elevation_min", "elevation_max", F.col("slope_mean").alias("slope_degrees_mean"), F.col("slope_max").alias("slope_degrees_max"), "ndvi_mean", "ndvi_max",
    )


def margin_readings(margins: DataFrame, parcels: DataFrame, zones: DataFrame, grid_cells: DataFrame, image_tiles: DataFrame, end: dt.date | None = None) -> DataFrame:
    """The vegetation of each parcel's water margins alone, for the parcels listed in ``margins``."""
    end = end or last_image_day(image_tiles)
    listed = margins.select("property_id")
    inside = shape_runs(parcels.join(listed, "property_id", "left_semi"), "property_id")
    found = zonal_figures(inside, vegetation_layer(image_tiles, end), within=shape_runs(zones, "zone_key")).withColumnRenamed("key", "property_id")
    last = F.lit(end).cast("date")
    return listed.join(grid_cells.select("property_id", "grid_id"), "property_id", "left").join(found, "property_id", "left").select(
        "property_id", "grid_id", F.col("ndvi_mean").alias("app_ndvi_mean"), F.col("ndvi_min").alias("app_ndvi_min"), F.col("ndvi_max").alias("app_ndvi_max"),
        F.date_sub(last, COMPOSITE_DAYS).alias("analysis_start_date"), last.alias("analysis_end_date"),
    )
