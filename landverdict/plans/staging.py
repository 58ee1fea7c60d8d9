"""Staging jobs: one cleaned, typed, deduplicated table per landed register.

Each function takes the raw landed DataFrame(s) and returns the staged
DataFrame.  Keys are normalised with ``upper(trim())`` where the registers
spell them inconsistently; "latest" always means greatest ``ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import (
    br_number,
    clean_tax_id,
    date_cascade,
    iso_timestamp,
    norm_key,
    try_double,
    try_long,
)
from ..operators.dedup import latest_per_key

DMY_THEN_ISO = ("dd/MM/yyyy", "yyyy-MM-dd")
ALERT_DATE_FORMATS = ("yyyy-MM-dd", "dd-MM-yyyy", "dd/MM/yyyy")

# declared environmental themes: output name and landed column, in unpivot order
THEMES = [
    ("RESERVA_LEGAL_PROPOSTA", "area_reserva_legal_proposta"),
    ("RESERVA_LEGAL_AVERBADA", "area_reserva_legal_averbada"),
    ("APP", "area_preservacao_permanente"),
    ("VEGETACAO_NATIVA", "area_remanescente_vegetacao_nativa"),
    ("AREA_CONSOLIDADA", "area_rural_consolidada"),
    ("USO_RESTRITO", "area_uso_restrito"),
]


def stage_parcels(parcel_register: DataFrame) -> DataFrame:
    """Latest row per normalised parcel code, kept only with positive declared area."""
    df = parcel_register.select(
        norm_key("cod_imovel").alias("property_id"),
        F.col("num_area").alias("area_ha"),
        F.col("mod_fiscal").alias("fiscal_modules"),
        F.col("ind_status").alias("status_code"),
        F.col("des_condic").alias("condition_text"),
        F.col("ind_tipo").alias("parcel_type"),
        F.col("municipio").alias("city"),
        F.col("cod_estado").alias("state"),
        F.col("wkt_geom").alias("geometry_wkt"),
        "file_hash",
        "source_filename",
        "ingested_at",
    )
    latest = latest_per_key(df, ["property_id"])
    return latest.filter(F.col("area_ha") > 0)


def stage_parcel_themes(parcel_themes: DataFrame) -> DataFrame:
    """Six declared-area columns unpivoted to (parcel, theme) rows; positive values, latest per pair."""
    wide = parcel_themes.select(
        norm_key("registro_car").alias("property_id"),
        *[br_number(src).alias(name) for name, src in THEMES],
        "file_hash",
        "ingested_at",
    )
    long = wide.unpivot(
        ["property_id", "file_hash", "ingested_at"],
        [name for name, _ in THEMES],
        "theme_name",
        "theme_area_ha",
    ).filter(F.col("theme_area_ha") > 0)
    out = latest_per_key(long, ["property_id", "theme_name"])
    return out.select("property_id", "theme_name", "theme_area_ha", "file_hash", "ingested_at")


def stage_parcel_registration(parcel_themes: DataFrame) -> DataFrame:
    """Registration status, condition and dates per parcel, latest load wins."""
    df = parcel_themes.select(
        norm_key("registro_car").alias("property_id"),
        date_cascade("data_inscricao", DMY_THEN_ISO).alias("registration_date"),
        date_cascade("data_alteracao_condicao_cadastro", DMY_THEN_ISO).alias("last_update_date"),
        date_cascade("data_ultima_retificacao", DMY_THEN_ISO).alias("rectification_date"),
        F.trim("situacao_cadastro").alias("registration_status"),
        F.col("condicao_cadastro").alias("registration_condition"),
        "file_hash",
        "ingested_at",
    )
    return latest_per_key(df, ["property_id"])


def stage_parcel_overlaps(parcel_overlaps: DataFrame) -> DataFrame:
    """Registered overlaps, latest per (parcel, description, source)."""
    df = parcel_overlaps.select(
        norm_key("registro_car").alias("property_id"),
        F.col("descricao").alias("overlap_name"),
        F.col("origem").alias("overlap_source"),
        br_number("percentual").alias("overlap_pct"),
        br_number("area_de_conflito").alias("overlap_area_ha"),
        "file_hash",
        "ingested_at",
    )
    return latest_per_key(df, ["property_id", "overlap_name", "overlap_source"])


def typed_alerts(alert_shapes: DataFrame) -> DataFrame:
    """Alerts typed and dated, latest per alert id, before any geometry test."""
    df = alert_shapes.select(
        F.col("alertid").try_cast("bigint").alias("alert_id"),
        F.col("alertcode").try_cast("bigint").alias("alert_code"),
        F.col("detectyear").try_cast("bigint").alias("detection_year"),
        date_cascade("detectat", ALERT_DATE_FORMATS).alias("detection_date"),
        try_double("alertha").alias("alert_area_ha"),
        "source",
        "biome",
        "geometry_wkt",
        "ingested_at",
    )
    return latest_per_key(df, ["alert_id"])


STAGED_ALERT_COLUMNS = [
    "alert_id", "alert_code", "detection_year", "detection_date", "alert_area_ha", "source", "biome", "geometry_wkt", "ingested_at",
]


def stage_alerts(alert_shapes: DataFrame) -> DataFrame:
    """Latest row per alert, dated and with a polygonal outline of positive area."""
    from .geometry_prep import alert_geometries

    return alert_geometries(alert_shapes).select(*STAGED_ALERT_COLUMNS)


def typed_crossings(alert_crossings: DataFrame) -> DataFrame:
    return alert_crossings.select(
        F.col("alertid").try_cast("bigint").alias("alert_id"),
        norm_key("codsicar").alias("car_code"),
        try_double("interha").alias("overlap_area_ha"),
        "ingested_at",
    )


def known_parcel_codes(parcel_register: DataFrame) -> DataFrame:
    """Distinct normalised parcel codes of every load (no area filter)."""
    return parcel_register.select(norm_key("cod_imovel").alias("car_code")).distinct()


def stage_alert_crossings(alert_crossings: DataFrame, parcel_register: DataFrame) -> DataFrame:
    """Latest row per (alert, parcel) pair, positive overlap, parcel known to the register."""
    latest = latest_per_key(typed_crossings(alert_crossings), ["alert_id", "car_code"])
    return latest.filter(F.col("overlap_area_ha") > 0).join(
        known_parcel_codes(parcel_register), "car_code", "left_semi"
    ).select("alert_id", "car_code", "overlap_area_ha", "ingested_at")


def stage_water_zones(protected_areas: DataFrame) -> DataFrame:
    """River (ANA) and lake (IBGE_BC250) margin zones, latest per zone code."""
    df = protected_areas.filter(F.col("register").isin("ANA", "IBGE_BC250")).select(
        "register",
        F.col("area_code").alias("zone_code"),
        "river_order",
        "app_width_m",
        F.col("wkt").alias("geometry_wkt"),
        "file_hash",
        "ingested_at",
    )
    return latest_per_key(df, ["register", "zone_code"])


def stage_traditional_lands(protected_areas: DataFrame) -> DataFrame:
    """Indigenous (FUNAI) and quilombola (INCRA) territories, latest per code."""
    reg = F.col("register")
    df = protected_areas.filter(reg.isin("FUNAI", "INCRA")).select(
        F.when(reg == "FUNAI", "INDIGENOUS_LAND").otherwise("QUILOMBOLA").alias("territory_type"),
        F.col("area_code").alias("territory_code"),
        norm_key("area_name").alias("territory_name"),
        norm_key("subtype").alias("stage_name"),
        norm_key("ethnic_group").alias("ethnicity_name"),
        norm_key("modality").alias("modality_name"),
        norm_key("state_abbr").alias("state"),
        norm_key("municipality").alias("city"),
        F.when(reg == "INCRA", br_number("area_ha")).otherwise(try_double("area_ha")).alias("area_ha"),
        F.col("wkt").alias("geometry_wkt"),
        "ingested_at",
    )
    return latest_per_key(df, ["territory_type", "territory_code"])


def stage_biomes(biome_shapes: DataFrame) -> DataFrame:
    """Biome outlines, names upper-cased and trimmed, latest per biome code."""
    df = biome_shapes.select(
        F.col("cd_bioma").cast("string").alias("biome_code"),
        norm_key("bioma").alias("biome_name"),
        F.col("geom").alias("geometry_wkt"),
        "file_hash",
        "source_filename",
        "ingested_at",
    )
    return latest_per_key(df, ["biome_code"])


def repair_coordinate(c):
    """Coordinate text repair: decimal commas, lost or doubled decimal points.

    u = text without ','.  When u without '.' is longer than five characters,
    the '.' right after an optional '-' and two digits is removed; otherwise
    '.' is dropped and ',' becomes the decimal point.  Then parsed, else null.
    """
    t = F.col(c)
    u = F.replace(t, F.lit(","), F.lit(""))
    long_form = F.length(F.replace(u, F.lit("."), F.lit(""))) > 5
    repaired = F.when(long_form, F.regexp_replace(u, r"^(-?[0-9]{2})\.", "$1")).otherwise(
        F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    )
    return repaired.try_cast("double")


def stage_embargoes(embargo_register: DataFrame, state: str = "MT") -> DataFrame:
    """Embargoes of one state, deduplicated by location/date/outline, cleaned and typed."""
    src = embargo_register.filter(F.col("uf") == state)
    keys = ["num_longitude_tad", "num_latitude_tad", "dat_embargo", "geom_area_embargada"]
    latest = latest_per_key(src, keys)
    # the dedup key identifies a staged embargo; kept as a stable row id
    row_key = F.sha2(F.to_json(F.struct(*[F.col(k) for k in keys])), 256)
    return latest.select(
        row_key.alias("embargo_key"),
        clean_tax_id("cpf_cnpj_embargado", ".-/,").alias("tax_id"),
        F.col("uf").alias("state"),
        F.col("municipio").alias("city"),
        F.col("des_status_formulario").alias("form_status"),
        F.col("tipo_area").alias("area_type"),
        date_cascade("dat_embargo", DMY_THEN_ISO).alias("embargo_date"),
        br_number("qtd_area_embargada").alias("reported_area_ha"),
        repair_coordinate("num_longitude_tad").alias("longitude"),
        repair_coordinate("num_latitude_tad").alias("latitude"),
        F.col("geom_area_embargada").alias("geometry_wkt"),
        F.col("dat_desembargo").isNull().alias("is_active_embargo"),
        "file_hash",
        "ingested_at",
    )


def stage_labor_list(labor_list: DataFrame) -> DataFrame:
    """Forced-labour list: latest per (tax id, workplace, inclusion date) as landed."""
    keys = ["cnpjcpf", "estabelecimento", "inclusao_no_cadastro_de_empregadores"]
    latest = latest_per_key(labor_list, keys)
    return latest.select(
        F.col("id").alias("record_id"),
        norm_key("empregador").alias("employer_name"),
        clean_tax_id("cnpjcpf", ".-/").alias("tax_id"),
        norm_key("uf").alias("state"),
        norm_key("estabelecimento").alias("property_location_raw"),
        try_long("ano_da_acao_fiscal").alias("fiscal_year"),
        try_long("trabalhadores_envolvidos").alias("workers_count"),
        norm_key("cnae").alias("economic_activity_code"),
        date_cascade("inclusao_no_cadastro_de_empregadores", DMY_THEN_ISO).alias("inclusion_date"),
        date_cascade("decisao_administrativa_de_procedencia", DMY_THEN_ISO).alias("decision_date"),
        "ingested_at",
    )


def stage_land_certs(land_certs: DataFrame) -> DataFrame:
    """Certified parcels: latest per certification code, code present."""
    df = land_certs.filter(F.col("codigo_imo").isNotNull()).select(
        F.col("codigo_imo").alias("property_id"),
        F.col("parcela_co").alias("parcel_code"),
        F.col("nome_area").alias("property_name"),
        "status",
        F.col("situacao_i").alias("situation"),
        date_cascade("data_submi", DMY_THEN_ISO).alias("submission_date"),
        date_cascade("data_aprov", DMY_THEN_ISO).alias("approval_date"),
        date_cascade("registro_d", DMY_THEN_ISO).alias("registry_date"),
        F.col("municipio_").alias("city_code"),
        try_long("uf_id").alias("state_id"),
        F.col("geom").alias("geometry_wkt"),
        "ingested_at",
    )
    return latest_per_key(df, ["property_id"])


def typed_topography(topo_readings: DataFrame) -> DataFrame:
    """Readings typed: processed_at parsed, elevation and slope nulls as 0."""
    return topo_readings.select(
        "property_id",
        "grid_id",
        F.coalesce("elevation_min", F.lit(0.0)).alias("min_elevation_meters"),
        F.coalesce("elevation_max", F.lit(0.0)).alias("max_elevation_meters"),
        F.coalesce("slope_degrees_mean", F.lit(0.0)).alias("avg_slope_degrees"),
        F.coalesce("slope_degrees_max", F.lit(0.0)).alias("max_slope_degrees"),
        "ndvi_mean",
        "ndvi_max",
        iso_timestamp("processed_at").alias("processed_at"),
    )


def typed_margin(margin_readings: DataFrame) -> DataFrame:
    return margin_readings.select(
        "property_id",
        "grid_id",
        "app_ndvi_mean",
        "app_ndvi_min",
        "app_ndvi_max",
        iso_timestamp("processed_at").alias("processed_at"),
        F.try_to_date(F.col("analysis_start_date"), "yyyy-MM-dd").alias("analysis_start_date"),
        F.try_to_date(F.col("analysis_end_date"), "yyyy-MM-dd").alias("analysis_end_date"),
    )
