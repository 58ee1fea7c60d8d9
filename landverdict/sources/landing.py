"""Landed register tables: explicit schemas and readers.

Every landed table is text as delivered plus lineage columns (``file_hash``,
``source_filename``, ``ingested_at``).  Reading with an explicit schema keeps
staging independent of what a file's footer happens to infer, and lets the
Parquet scan prune columns and push filters.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE = [
    StructField("file_hash", StringType()),
    StructField("source_filename", StringType()),
    StructField("ingested_at", TimestampType()),
]


def _text(*names):
    return [StructField(n, StringType()) for n in names]


SCHEMAS: dict[str, StructType] = {
    "parcel_register": StructType(
        _text("cod_imovel")
        + [StructField("num_area", DoubleType()), StructField("mod_fiscal", DoubleType())]
        + _text("ind_status", "des_condic", "ind_tipo", "municipio", "cod_estado", "wkt_geom")
        + LINEAGE
    ),
    "parcel_themes": StructType(
        _text(
            "registro_car",
            "area_reserva_legal_proposta",
            "area_reserva_legal_averbada",
            "area_preservacao_permanente",
            "area_remanescente_vegetacao_nativa",
            "area_rural_consolidada",
            "area_uso_restrito",
            "data_inscricao",
            "data_alteracao_condicao_cadastro",
            "data_ultima_retificacao",
            "situacao_cadastro",
            "condicao_cadastro",
        )
        + LINEAGE
    ),
    "parcel_overlaps": StructType(_text("registro_car", "descricao", "origem", "percentual", "area_de_conflito") + LINEAGE),
    "land_certs": StructType(
        _text(
            "codigo_imo", "parcela_co", "nome_area", "status", "situacao_i", "data_submi", "data_aprov",
            "registro_d", "municipio_", "uf_id", "geom",
        )
        + LINEAGE
    ),
    "embargo_register": StructType(
        _text(
            "cpf_cnpj_embargado", "nome_embargado", "uf", "municipio", "des_status_formulario", "tipo_area",
            "dat_embargo", "dat_desembargo", "qtd_area_embargada", "num_longitude_tad", "num_latitude_tad",
            "geom_area_embargada", "dat_ult_alter_geom", "dat_ult_alteracao", "ultima_atualizacao_relatorio",
        )
        + LINEAGE
    ),
    "labor_list": StructType(
        _text(
            "id", "empregador", "cnpjcpf", "uf", "estabelecimento", "ano_da_acao_fiscal", "trabalhadores_envolvidos",
            "cnae", "inclusao_no_cadastro_de_empregadores", "decisao_administrativa_de_procedencia",
        )
        + LINEAGE
    ),
    "alert_shapes": StructType(
        _text("alertid", "alertcode", "detectyear", "detectat", "alertha", "source", "biome", "geometry_wkt") + LINEAGE
    ),
    "alert_crossings": StructType(_text("alertid", "codsicar", "interha") + LINEAGE),
    "topo_readings": StructType(
        _text("property_id", "grid_id")
        + [
            StructField(n, DoubleType())
            for n in ("elevation_min", "elevation_max", "slope_degrees_mean", "slope_degrees_max", "ndvi_mean", "ndvi_max")
        ]
        + _text("processed_at")
        + LINEAGE
    ),
    "margin_readings": StructType(
        _text("property_id", "grid_id")
        + [StructField(n, DoubleType()) for n in ("app_ndvi_mean", "app_ndvi_min", "app_ndvi_max")]
        + _text("processed_at", "analysis_start_date", "analysis_end_date")
        + LINEAGE
    ),
    "biome_shapes": StructType(_text("cd_bioma", "bioma", "geom") + LINEAGE),
    "protected_areas": StructType(
        _text("register", "area_code", "area_name", "subtype", "ethnic_group", "modality", "state_abbr", "municipality")
        + [StructField("river_order", LongType()), StructField("app_width_m", DoubleType())]
        + _text("area_ha", "wkt")
        + LINEAGE
    ),
}

LANDING_TABLES = tuple(SCHEMAS)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_landing(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Landing:
    """Lazy accessor for the landed tables of one folder: ``Landing(spark, d).parcel_register``.

    With ``until`` (a UTC time) every table is as it was then: rows loaded later are left out.
    """

    def __init__(self, spark: SparkSession, base_dir: str, until: dt.datetime | None = None):
        # register times are UTC; text timestamps without an offset must parse as UTC
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.base_dir = base_dir
        self.until = until
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            rows = read_landing(self.spark, self.base_dir, name)
            # as text, so that the time zone of the machine doesn't matter
            self._cache[name] = rows if self.until is None else rows.where(F.col("ingested_at") <= F.lit(self.until.isoformat(sep=" ")).cast("timestamp"))
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
