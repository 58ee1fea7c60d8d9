"""Deforestation alerts after the forest-code cut-off, per crossing and per parcel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..params import DEFAULT, Params
from . import staging as S


def recent_deforestation_by_parcel(
    alert_shapes: DataFrame, alert_crossings: DataFrame, parcel_register: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """Alerts detected on or after the cut-off joined to the parcels they cross."""
    return recent_from_staged(S.stage_alerts(alert_shapes), S.stage_alert_crossings(alert_crossings, parcel_register), params)


def recent_from_staged(alerts: DataFrame, crossings: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Recent alerts joined to staged crossings (e.g. crossings kept current by a stream)."""
    alerts = alerts.filter(F.col("detection_date") >= F.lit(params.cutoff_date))
    return alerts.join(crossings, "alert_id").select(
        "alert_id",
        "car_code",
        "detection_date",
        "detection_year",
        "alert_area_ha",
        F.col("overlap_area_ha").alias("deforestation_overlap_ha"),
        "source",
        "biome",
    )


def summarize_deforestation(recent: DataFrame) -> DataFrame:
    """Per parcel: total area, latest date and the alert id of the latest detection."""
    return recent.groupBy("car_code").agg(
        F.sum("deforestation_overlap_ha").alias("total_deforested_ha"),
        F.max("detection_date").alias("latest_deforestation_date"),
        F.max_by("alert_id", F.struct("detection_date", "alert_id")).alias("latest_alert_id"),
        F.count(F.lit(1)).alias("alert_count"),
    )


def parcel_deforestation_summary(
    alert_shapes: DataFrame, alert_crossings: DataFrame, parcel_register: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    return summarize_deforestation(recent_deforestation_by_parcel(alert_shapes, alert_crossings, parcel_register, params))
