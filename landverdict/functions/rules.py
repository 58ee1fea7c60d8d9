"""Business rules as column expressions (thresholds from ``Params``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..params import DEFAULT, Params


def relief_class(avg_slope: Column) -> Column:
    """Relief class by mean slope (degrees), EMBRAPA bands."""
    return (
        F.when(avg_slope <= 3, "PLANO")
        .when(avg_slope <= 8, "SUAVE ONDULADO")
        .when(avg_slope <= 20, "ONDULADO")
        .when(avg_slope <= 45, "FORTE ONDULADO")
        .when(avg_slope <= 75, "MONTANHOSO")
        .otherwise("ESCARPADO")
    )


def vegetation_state(ndvi: Column, p: Params = DEFAULT) -> Column:
    return F.when(ndvi.isNull(), "CLOUD_COVERED").when(ndvi < p.low_vegetation_ndvi, "LOW_VEGETATION").otherwise(
        "HEALTHY_VEGETATION"
    )


def margin_status(ndvi: Column, p: Params = DEFAULT) -> Column:
    return (
        F.when(ndvi.isNull(), "CLOUD_COVERED")
        .when(ndvi < p.degraded_margin_ndvi, "DEGRADED_APP")
        .when(ndvi < p.recovering_margin_ndvi, "RECOVERING_APP")
        .otherwise("HEALTHY_APP")
    )


def reserve_status(biome: Column, balance: Column, p: Params = DEFAULT) -> Column:
    return (
        F.when(biome.isNull(), "PENDENTE")
        .when(balance > p.reserve_band_ha, "SURPLUS")
        .when(balance >= -p.reserve_band_ha, "REGULAR")
        .otherwise("DEFICIT")
    )


def margin_width_m(river_order: Column, is_river: Column) -> Column:
    """Protected margin width (m) by stream order: order 5+ 30 m, 3-4 50 m, else 100 m; lakes 30 m."""
    return (
        F.when(~is_river, F.lit(30.0))
        .when(river_order >= 5, F.lit(30.0))
        .when(river_order.between(3, 4), F.lit(50.0))
        .otherwise(F.lit(100.0))
    )
