"""Geometry preparation jobs: parse outlines once, keep vertex arrays, area,
centroid and bounding box as columns for the spatial joins downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..params import DEFAULT, RESERVE_RATE_AMAZON, RESERVE_RATE_CERRADO, RESERVE_RATE_OTHER, Params
from ..operators.spatial import envelope_filter, spread
from . import staging as S

SHAPE = ["xs", "ys", "ends", "xmin", "ymin", "xmax", "ymax"]


def with_geometry(df: DataFrame, wkt_col: str = "geometry_wkt") -> DataFrame:
    """Add the parsed geometry struct ``g`` (rows spread first: parsing is CPU-bound)."""
    return spread(df).withColumn("g", G.parse_wkt(F.col(wkt_col)))


def _flat(df: DataFrame, keep: list) -> DataFrame:
    return df.select(
        *keep,
        F.col("g.area_ha").alias("geometry_area_ha"),
        F.col("g.centroid_lon").alias("centroid_lon"),
        F.col("g.centroid_lat").alias("centroid_lat"),
        *G.geometry_fields("g"),
    )


def alert_geometries(alert_shapes: DataFrame) -> DataFrame:
    """Staged alerts (latest, dated) whose outline is polygonal with positive area, with shapes."""
    latest = S.typed_alerts(alert_shapes).filter(F.col("detection_date").isNotNull())
    parsed = with_geometry(latest).filter(F.col("g.polygonal") & (F.col("g.area_ha") > 0))
    return parsed.select(*S.STAGED_ALERT_COLUMNS, *G.geometry_fields("g"))


def parcel_geometries(parcel_register: DataFrame) -> DataFrame:
    """Staged parcels with a polygonal outline: shape arrays, area, centroid, box."""
    staged = S.stage_parcels(parcel_register)
    parsed = with_geometry(staged).filter(F.col("g.polygonal"))
    return _flat(parsed, ["property_id", "area_ha", "city"])


PARCEL_GEOMETRY_COLUMNS = [
    "property_id", "area_ha", "city", "geometry_area_ha", "centroid_lon", "centroid_lat", "xmin", "ymin", "xmax", "ymax",
]


def certified_geometries(land_certs: DataFrame) -> DataFrame:
    """Staged certified parcels whose outline parses (third ordinate dropped)."""
    staged = S.stage_land_certs(land_certs)
    parsed = with_geometry(staged).filter(F.col("g.polygonal"))
    return _flat(parsed, ["property_id", "property_name", "state_id"])


CERTIFIED_GEOMETRY_COLUMNS = [
    "property_id", "property_name", "state_id", "geometry_area_ha", "centroid_lon", "centroid_lat", "xmin", "ymin", "xmax", "ymax",
]


def reserve_rate(biome_name):
    """Legal-reserve share by biome; null without a biome."""
    b = F.col(biome_name) if isinstance(biome_name, str) else biome_name
    return (
        F.when(b.isNull(), F.lit(None).cast("double"))
        .when(b == "AMAZÔNIA", F.lit(RESERVE_RATE_AMAZON))
        .when(b == "CERRADO", F.lit(RESERVE_RATE_CERRADO))
        .otherwise(F.lit(RESERVE_RATE_OTHER))
    )


def biome_geometries(biome_shapes: DataFrame) -> DataFrame:
    """Staged biomes with a polygonal outline."""
    parsed = with_geometry(S.stage_biomes(biome_shapes)).filter(F.col("g.polygonal"))
    return parsed.select("biome_code", "biome_name", *G.geometry_fields("g"))


def reference_geometries(biome_shapes: DataFrame, protected_areas: DataFrame) -> DataFrame:
    """Biomes, traditional territories and water-margin zones in one typed table."""
    biomes = S.stage_biomes(biome_shapes).select(
        F.col("biome_code").alias("restriction_id"),
        F.col("biome_name").alias("restriction_name"),
        F.lit("BIOME").alias("restriction_type"),
        F.col("biome_name").alias("restriction_subtype"),
        reserve_rate("biome_name").alias("legal_reserve_perc"),
        F.lit(False).alias("is_hard_block"),
        F.lit(2).alias("priority_level"),
        "geometry_wkt",
    )
    lands = S.stage_traditional_lands(protected_areas).select(
        F.col("territory_code").alias("restriction_id"),
        F.col("territory_name").alias("restriction_name"),
        F.col("territory_type").alias("restriction_type"),
        F.col("stage_name").alias("restriction_subtype"),
        F.lit(None).cast("double").alias("legal_reserve_perc"),
        F.lit(True).alias("is_hard_block"),
        F.lit(1).alias("priority_level"),
        "geometry_wkt",
    )
    zones = S.stage_water_zones(protected_areas)
    river = F.col("register") == "ANA"
    water = zones.select(
        F.col("zone_code").alias("restriction_id"),
        F.when(river, F.concat(F.lit("APP RIO - ORDEM "), F.col("river_order").cast("string")))
        .otherwise(F.lit("APP MASSA DAGUA"))
        .alias("restriction_name"),
        F.lit("APP_ZONE").alias("restriction_type"),
        F.when(river, F.lit("RIVER")).otherwise(F.lit("WATER_BODY")).alias("restriction_subtype"),
        F.lit(None).cast("double").alias("legal_reserve_perc"),
        F.lit(True).alias("is_hard_block"),
        F.lit(1).alias("priority_level"),
        "geometry_wkt",
    )
    union = biomes.unionByName(lands).unionByName(water)
    parsed = with_geometry(union).filter(F.col("g.polygonal"))
    return parsed.select(
        "restriction_id", "restriction_name", "restriction_type", "restriction_subtype", "legal_reserve_perc",
        "is_hard_block", "priority_level", *G.geometry_fields("g"),
    )


REFERENCE_COLUMNS = [
    "restriction_id", "restriction_name", "restriction_type", "restriction_subtype", "legal_reserve_perc",
    "is_hard_block", "priority_level", "xmin", "ymin", "xmax", "ymax",
]


def embargo_geometries(embargo_register: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Embargo outlines: the WKT polygon, else a disc around a valid reported point.

    ``embargo_key`` (the staged row id) lets spatial joins bring a shape back by key.
    """
    staged = S.stage_embargoes(embargo_register).filter(
        F.col("geometry_wkt").isNotNull() | (F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    )
    parsed = with_geometry(staged)
    point_ok = F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
    source = (
        F.when(F.coalesce(F.col("g.polygonal"), F.lit(False)), F.lit("POLYGON"))
        .when(point_ok, F.lit("POINT_BUFFER"))
        .otherwise(F.lit("NO_GEOM"))
    )
    disc = G.disc_geometry(F.col("longitude"), F.col("latitude"), params.point_buffer_m)
    with_src = parsed.withColumn("geom_source", source)
    shaped = with_src.withColumn(
        "g",
        F.when(F.col("geom_source") == "POLYGON", F.col("g")).when(F.col("geom_source") == "POINT_BUFFER", disc),
    )
    return shaped.select(
        "embargo_key",
        "tax_id",
        "embargo_date",
        "is_active_embargo",
        "geom_source",
        F.col("g.area_ha").alias("area_ha"),
        *G.geometry_fields("g"),
    )


EMBARGO_GEOMETRY_COLUMNS = ["tax_id", "embargo_date", "is_active_embargo", "geom_source", "area_ha", "xmin", "ymin", "xmax", "ymax"]


def biome_geometries_simplified(biome_shapes: DataFrame, tolerance_m: float = 100.0) -> DataFrame:
    """Biome outlines simplified by ``tolerance_m``, with box, area and reserve rate."""
    parsed = with_geometry(S.stage_biomes(biome_shapes)).filter(F.col("g.polygonal"))
    simple = parsed.withColumn("s", G.simplify_geometry("g", tolerance_m))
    return simple.select(
        "biome_code",
        "biome_name",
        reserve_rate("biome_name").alias("legal_reserve_perc"),
        F.size("g.xs").alias("vertices_before"),
        F.size("s.xs").alias("vertices_after"),
        F.col("g.area_ha").alias("area_ha_before"),
        F.col("s.area_ha").alias("area_ha_after"),
        F.col("s.xmin").alias("xmin"),
        F.col("s.ymin").alias("ymin"),
        F.col("s.xmax").alias("xmax"),
        F.col("s.ymax").alias("ymax"),
    )


def envelope_load_filter(parcel_register: DataFrame, envelope: tuple = DEFAULT.envelope) -> DataFrame:
    """Parcels whose filled outline meets the envelope, touching included."""
    return envelope_filter(parcel_geometries(parcel_register), envelope).select("property_id", "xmin", "ymin", "xmax", "ymax")
