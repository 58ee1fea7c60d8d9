"""Embargo register summaries: status value counts and age classes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import date_cascade
from ..params import DEFAULT, Params
from .staging import DMY_THEN_ISO


def embargo_status_counts(embargo_register: DataFrame) -> DataFrame:
    """Raw form-status values with row counts; null is its own group."""
    return embargo_register.groupBy("des_status_formulario").agg(F.count(F.lit(1)).alias("rows"))


def default_as_of(embargo_register: DataFrame) -> dt.date:
    """The register's own latest load date (one scalar)."""
    value = embargo_register.agg(F.max(F.to_date("ingested_at"))).first()[0]
    return value or dt.date.today()


def embargo_age_classes(embargo_register: DataFrame, as_of: dt.date | None = None, p: Params = DEFAULT) -> DataFrame:
    """Issued embargoes with a location, classed by age against the cut-off and ``as_of``."""
    if as_of is None:
        as_of = default_as_of(embargo_register)
    ref_day = F.lit(as_of)
    located = (F.col("num_longitude_tad").isNotNull() & F.col("num_latitude_tad").isNotNull()) | F.col(
        "geom_area_embargada"
    ).isNotNull()
    df = embargo_register.filter((F.col("des_status_formulario") == "Emitido") & located).select(
        "cpf_cnpj_embargado",
        date_cascade("dat_embargo", DMY_THEN_ISO).alias("embargo_date"),
        date_cascade("dat_ult_alter_geom", DMY_THEN_ISO).alias("_geom_date"),
    )
    ref = F.coalesce("embargo_date", "_geom_date")
    age = F.floor(F.datediff(ref_day, F.col("embargo_date")) / F.lit(365.25)).cast("bigint")
    status = (
        F.when(F.col("reference_date") > ref_day, "inconclusive_history")
        .when(F.col("reference_date").isNull(), "insufficient_data")
        .when(F.col("reference_date") < F.lit(p.cutoff_date), "consolidated_area")
        .when(F.col("reference_date") < F.add_months(ref_day, -60), "post_code_transition")
        .when(F.col("reference_date") <= F.add_months(ref_day, -12), "recent_violation")
        .otherwise("active_enforcement")
    )
    out = df.withColumn("reference_date", ref)
    return out.select(
        "cpf_cnpj_embargado",
        "embargo_date",
        "reference_date",
        F.col("embargo_date").isNull().alias("is_date_estimated"),
        age.alias("embargo_age"),
        status.alias("compliance_status"),
    )
