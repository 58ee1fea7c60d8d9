"""Satellite readings: incremental per-parcel classes, their union, the
refresh work list and the per-cell layout of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..params import DEFAULT, Params
from ..sources.landing import SCHEMAS
from ..streaming.incremental import VersionedTable, incremental_run, merge_newer
from . import staging as S


def classify_topography(latest: DataFrame, p: Params = DEFAULT) -> DataFrame:
    slope = F.col("max_slope_degrees")
    ndvi = F.col("ndvi_mean")
    low = F.coalesce(ndvi < p.low_vegetation_ndvi, F.lit(False))
    high = F.coalesce(slope > p.high_slope_deg, F.lit(False))
    return latest.select(
        "property_id", "grid_id", "min_elevation_meters", "max_elevation_meters", "avg_slope_degrees",
        "max_slope_degrees", "ndvi_mean", "ndvi_max", "processed_at",
        high.alias("is_high_slope_risk"),
        R.vegetation_state(ndvi, p).alias("vegetation_state"),
        low.alias("is_low_vegetation_risk"),
        (high & low).alias("is_critical_environmental_violation"),
        R.relief_class(F.col("avg_slope_degrees")).alias("relief_classification"),
    )


def stage_topography_incremental(topo_readings: DataFrame, target: DataFrame | None = None, p: Params = DEFAULT) -> DataFrame:
    """Latest reading per parcel after merging readings newer than ``target``'s maximum."""
    typed = S.typed_topography(topo_readings)
    if target is not None:
        target = target.select(*typed.columns)
    merged = merge_newer(target, typed, ["property_id"], "processed_at", tie_break=list(typed.columns[2:]))
    return classify_topography(merged, p)


def refresh_topography(topo_readings: DataFrame, table: VersionedTable, p: Params = DEFAULT) -> DataFrame:
    """One incremental run: merge newer readings into the persisted table, return its classes."""
    typed = S.typed_topography(topo_readings)
    merged = incremental_run(table, typed, ["property_id"], "processed_at", tie_break=list(typed.columns[2:]))
    return classify_topography(merged, p)


def refresh_margin(margin_readings: DataFrame, table: VersionedTable, p: Params = DEFAULT) -> DataFrame:
    typed = S.typed_margin(margin_readings)
    merged = incremental_run(table, typed, ["property_id"], "processed_at", tie_break=list(typed.columns[2:]))
    return classify_margin(merged, p)


def classify_margin(latest: DataFrame, p: Params = DEFAULT) -> DataFrame:
    ndvi = F.col("app_ndvi_mean")
    return latest.select(
        "property_id", "grid_id", "app_ndvi_mean", "app_ndvi_min", "app_ndvi_max", "processed_at",
        "analysis_start_date", "analysis_end_date",
        R.margin_status(ndvi, p).alias("app_vegetation_status"),
        F.coalesce(ndvi < p.degraded_margin_ndvi, F.lit(False)).alias("is_app_violation_risk"),
    )


def stage_margin_vegetation_incremental(margin_readings: DataFrame, target: DataFrame | None = None, p: Params = DEFAULT) -> DataFrame:
    typed = S.typed_margin(margin_readings)
    if target is not None:
        target = target.select(*typed.columns)
    merged = merge_newer(target, typed, ["property_id"], "processed_at", tie_break=list(typed.columns[2:]))
    return classify_margin(merged, p)


def satellite_metrics_union(topo: DataFrame, margin: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Topography classes left-joined with margin classes, plus the selective-clearing alert."""
    m = margin.select(
        "property_id",
        F.col("app_ndvi_mean").alias("m_ndvi"),
        "app_vegetation_status",
        "is_app_violation_risk",
        F.col("processed_at").alias("m_processed_at"),
        F.lit(True).alias("m_present"),
    )
    j = topo.join(m, "property_id", "left")
    has_margin = F.col("m_present").isNotNull()
    selective = F.coalesce((F.col("ndvi_mean") > p.selective_clearing_ndvi) & (F.col("m_ndvi") < p.degraded_margin_ndvi), F.lit(False))
    return j.select(
        "property_id",
        "grid_id",
        "max_slope_degrees",
        "avg_slope_degrees",
        F.col("ndvi_mean").alias("general_ndvi_mean"),
        F.col("vegetation_state").alias("general_vegetation_state"),
        "is_high_slope_risk",
        F.coalesce("m_ndvi", F.lit(0.0)).alias("app_ndvi_mean"),
        F.when(has_margin, F.col("app_vegetation_status")).otherwise(F.lit("NO_APP_DATA")).alias("app_vegetation_status"),
        F.when(has_margin, F.col("is_app_violation_risk")).otherwise(F.lit(False)).alias("is_app_violation_risk"),
        selective.alias("alert_selective_deforestation_in_app"),
        F.when(has_margin, F.greatest("processed_at", "m_processed_at")).otherwise(F.col("processed_at")).alias("last_satellite_update"),
    )


def satellite_refresh_worklist(grid_cells: DataFrame, topo_readings: DataFrame, batch_size: int = DEFAULT.refresh_batch_size) -> DataFrame:
    """Next ``batch_size`` grid cells (ascending) holding parcels with no topography reading yet."""
    done = topo_readings.select("grid_id").distinct()
    todo = grid_cells.groupBy("grid_id").agg(F.count(F.lit(1)).alias("parcels")).join(done, "grid_id", "left_anti")
    return todo.orderBy("grid_id").limit(batch_size)


def write_readings_by_cell(readings: DataFrame, folder: str, spread_per_cell: int = 4) -> None:
    """One output folder per grid cell (``grid_id=<cell>``); null cells get their own folder.

    Rows are shuffled by (cell, small salt): each cell folder gets at most
    ``spread_per_cell`` files, and a cell holding a large share of the rows
    is written by several tasks instead of one.
    """
    salt = F.pmod(F.xxhash64(*readings.columns), F.lit(spread_per_cell))
    readings.repartition("grid_id", salt).write.mode("errorifexists").partitionBy("grid_id").parquet(folder)


def read_readings_by_cell(spark, folder: str, schema=SCHEMAS["topo_readings"]) -> DataFrame:
    """All cell folders read back as one table; grid_id kept as text."""
    df = spark.read.schema(schema).option("basePath", folder).parquet(folder)
    return df.select(*schema.fieldNames())
