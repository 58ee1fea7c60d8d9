"""Spatial jobs over prepared geometry tables (see ``geometry_prep``).

Inputs carry ``xs, ys, ends`` and a bounding box; all joins go through the
cell equi-join operators in ``operators.spatial``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules as R
from ..functions.text import number_text
from ..functions import kernels as K
from ..operators import pieces as PC
from ..operators import spatial as SP
from ..operators.dedup import best_per_key
from ..params import DEFAULT, Params
from .geometry_prep import reserve_rate, with_geometry
from ..functions import geometry as G

TERRITORY_TYPES = ("INDIGENOUS_LAND", "QUILOMBOLA")


def _shape_cols(prefix="g"):
    return G.geometry_fields(prefix)


def territory_shapes(traditional_lands: DataFrame) -> DataFrame:
    """Staged traditional lands with parsed outlines, keyed by type and code."""
    parsed = with_geometry(traditional_lands).filter(F.col("g.polygonal"))
    return parsed.select(
        F.concat_ws("\u0001", "territory_type", "territory_code").alias("ref_key"),
        "territory_type", "territory_code", "territory_name", *_shape_cols(),
    )


def territory_overlap_blocks(parcels: DataFrame, territories: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Parcels overlapping traditional territories by more than the minimum, with detail."""
    hits = PC.overlap_areas(parcels, territories, ["property_id"], ["territory_type", "territory_code", "territory_name"], p.fine_cell_deg)
    detail = hits.where(F.col("overlap_ha") > p.territory_min_overlap_ha).select(
        "property_id",
        F.col("territory_type").alias("restriction_type"),
        F.col("territory_code").alias("restriction_id"),
        F.col("territory_name").alias("restriction_name"),
        "overlap_ha",
    )
    return detail.groupBy("property_id").agg(
        F.array_sort(
            F.collect_list(F.struct("restriction_type", "restriction_id", "restriction_name", "overlap_ha"))
        ).alias("overlaps_details"),
        F.sum("overlap_ha").alias("total_overlap_ha"),
        F.count(F.lit(1)).alias("overlap_count"),
    )


def cells_of(shapes: DataFrame, columns: list[str], p: Params = DEFAULT) -> DataFrame:
    """Large outlines as pieces of one cell each, with their boxes; the nearest piece is as near as the outline."""
    pieces = PC.cut_to_cells(shapes, columns, p.fine_cell_deg, flat=False)
    return pieces.select(
        *columns, "xs", "ys", "ends", F.array_min("xs").alias("xmin"), F.array_min("ys").alias("ymin"), F.array_max("xs").alias("xmax"), F.array_max("ys").alias("ymax")
    )


def nearest_biome(parcels: DataFrame, biomes: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Nearest biome within the search radius of each parcel centroid (ties: lower code)."""
    pts = parcels.select("property_id", F.col("centroid_lon").alias("lon"), F.col("centroid_lat").alias("lat")).filter(
        F.col("lon").isNotNull()
    )
    near = SP.nearest_within(
        pts, cells_of(biomes, ["biome_code", "biome_name"], p), "property_id", "biome_code", p.biome_max_distance_m, p.fine_cell_deg, right_extra=("biome_name",)
    )
    best = best_per_key(near, ["l_id"], ["distance_m", "r_id"])
    return best.select(
        F.col("l_id").alias("property_id"), F.col("r_id").alias("biome_code"), F.col("r_biome_name").alias("biome_name"), "distance_m"
    )


def legal_reserve_metrics(parcels: DataFrame, themes: DataFrame, near_biome: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Legal-reserve requirement, declared reserve, balance, deficit and status per parcel."""
    t = themes.groupBy("property_id").agg(
        *[
            F.sum(F.when(F.col("theme_name") == name, F.col("theme_area_ha"))).alias(alias)
            for name, alias in [
                ("RESERVA_LEGAL_PROPOSTA", "rl_proposed"),
                ("RESERVA_LEGAL_AVERBADA", "rl_registered"),
                ("APP", "app_ha"),
                ("VEGETACAO_NATIVA", "native_ha"),
            ]
        ]
    )
    j = (
        parcels.select("property_id", "area_ha")
        .join(t, "property_id", "left")
        .join(near_biome.select("property_id", "biome_name"), "property_id", "left")
    )
    perc = reserve_rate("biome_name")
    declared = F.coalesce("rl_registered", F.lit(0.0)) + F.coalesce("rl_proposed", F.lit(0.0))
    out = j.select(
        "property_id",
        F.col("area_ha").alias("total_area_ha"),
        "biome_name",
        declared.alias("total_rl_declared_ha"),
        F.coalesce("app_ha", F.lit(0.0)).alias("total_app_declared_ha"),
        F.coalesce("native_ha", F.lit(0.0)).alias("total_native_veg_ha"),
        perc.alias("legal_reserve_perc"),
    )
    required = F.col("total_area_ha") * F.col("legal_reserve_perc")
    out = out.withColumn("required_rl_ha", required).withColumn(
        "rl_balance_ha", F.col("total_rl_declared_ha") - F.col("required_rl_ha")
    )
    deficit = F.when(F.col("required_rl_ha").isNotNull(), F.greatest(F.lit(0.0), F.col("required_rl_ha") - F.col("total_rl_declared_ha")))
    return out.withColumn("rl_deficit_ha", deficit).withColumn(
        "rl_status", R.reserve_status(F.col("biome_name"), F.col("rl_balance_ha"), p)
    )


def parcel_grid_cells(parcels: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Parcel centroid → grid cell key ``GRID_<lat>_<lon>`` at 0.1 degrees."""
    lat = F.round("centroid_lat", 1)
    lon = F.round("centroid_lon", 1)
    return parcels.filter(F.col("centroid_lat").isNotNull()).select(
        "property_id",
        F.concat(F.lit("GRID_"), number_text(lat), F.lit("_"), number_text(lon)).alias("grid_id"),
        lat.alias("latitude_rounded"),
        lon.alias("longitude_rounded"),
        F.col("centroid_lat").alias("original_latitude"),
        F.col("centroid_lon").alias("original_longitude"),
    )


def embargo_shapes(embargo_geoms: DataFrame) -> DataFrame:
    """Embargo rows that have an outline (polygon or point disc)."""
    return embargo_geoms.filter(F.col("geom_source").isin("POLYGON", "POINT_BUFFER"))


def parcel_embargo_exposure(parcels: DataFrame, embargo_geoms: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per parcel: summed embargo overlap area, earliest date (1900-01-01 when all unknown), count."""
    emb = embargo_shapes(embargo_geoms)
    hits = SP.intersects_join(parcels, emb, "property_id", "embargo_key", p.fine_cell_deg, with_area=True)
    dated = hits.join(emb.select(F.col("embargo_key").alias("r_id"), "embargo_date"), "r_id")
    return dated.groupBy(F.col("l_id").alias("property_id")).agg(
        F.sum("overlap_ha").alias("embargo_area_ha"),
        F.coalesce(F.min("embargo_date"), F.lit(dt.date(1900, 1, 1))).alias("embargo_date"),
        F.count(F.lit(1)).alias("embargo_count"),
    )


def certified_embargo_overlap(certs: DataFrame, embargo_geoms: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per certified parcel: earliest date, summed overlap and count of intersecting embargoes in the state box."""
    xmin, ymin, xmax, ymax = p.envelope
    emb = embargo_shapes(embargo_geoms).filter(
        (F.col("xmin") <= xmax) & (F.col("xmax") >= xmin) & (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin)
    )
    hits = SP.intersects_join(certs, emb, "property_id", "embargo_key", p.fine_cell_deg, with_area=True)
    dated = hits.join(emb.select(F.col("embargo_key").alias("r_id"), "embargo_date"), "r_id")
    return dated.groupBy(F.col("l_id").alias("property_id")).agg(
        F.min("embargo_date").alias("earliest_embargo_date"),
        F.sum("overlap_ha").alias("total_embargo_area_ha"),
        F.count(F.lit(1)).alias("total_embargo_records"),
    )


def certified_reference_match(certs: DataFrame, references: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Best reference area per (certified parcel, type): nearest biome, any intersecting block."""
    refs = references.withColumn("ref_key", F.concat_ws("\u0001", "restriction_type", "restriction_id"))
    biomes = refs.filter(F.col("restriction_type") == "BIOME")
    blocks = refs.filter(F.col("restriction_type") != "BIOME")
    pts = certs.select("property_id", F.col("centroid_lon").alias("lon"), F.col("centroid_lat").alias("lat")).filter(
        F.col("lon").isNotNull()
    )
    near = SP.nearest_within(pts, cells_of(biomes, ["ref_key"], p), "property_id", "ref_key", p.biome_max_distance_m, p.fine_cell_deg).groupBy("l_id", "r_id").agg(
        F.min("distance_m").alias("distance_m")
    ).select(
        "l_id", "r_id", F.col("distance_m").alias("score")
    )
    touch = SP.intersects_join(certs, blocks, "property_id", "ref_key", p.fine_cell_deg).select(
        "l_id", "r_id", F.lit(0.0).alias("score")
    )
    info = refs.select(
        F.col("ref_key").alias("r_id"), "restriction_type", "restriction_id", "restriction_name", "restriction_subtype",
        "legal_reserve_perc", "is_hard_block", "priority_level",
    )
    cands = near.unionByName(touch).join(info, "r_id")
    best = best_per_key(cands.drop("r_id"), ["l_id", "restriction_type"], ["score", "restriction_id"])
    return best.select(
        F.col("l_id").alias("property_id"), "restriction_type", "restriction_id", "restriction_name",
        "restriction_subtype", "legal_reserve_perc", "is_hard_block", "priority_level",
    )


def alert_parcel_overlay(alerts: DataFrame, parcels: DataFrame, crossings: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Alert × parcel intersection areas recomputed from outlines, beside the published figure."""
    hits = SP.overlay_join(alerts, parcels, "alert_id", "property_id", p.fine_cell_deg, 0.0)
    pub = crossings.select(F.col("alert_id").alias("l_id"), F.col("car_code").alias("r_id"), F.col("overlap_area_ha").alias("published_ha"))
    return hits.join(pub, ["l_id", "r_id"], "left").select(
        F.col("l_id").alias("alert_id"), F.col("r_id").alias("property_id"), F.col("overlap_ha").alias("overlay_ha"), "published_ha"
    )


def parcel_overlap_pairs(parcels: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Distinct parcel pairs (ordered by id) whose outlines share positive area."""
    j = SP.shape_pairs(
        parcels, parcels, "property_id", "property_id", p.fine_cell_deg,
        left_extra=("geometry_area_ha",), right_extra=("geometry_area_ha",),
    ).filter(F.col("l_id") < F.col("r_id"))
    area = G.intersection_area_ha("l_xs", "l_ys", "l_ends", "r_xs", "r_ys", "r_ends")
    smaller = F.least("l_geometry_area_ha", "r_geometry_area_ha")
    out = j.select("l_id", "r_id", area.alias("overlap_ha"), smaller.alias("smaller")).filter(F.col("overlap_ha") > 0)
    return out.select(
        F.col("l_id").alias("property_id"), F.col("r_id").alias("other_id"), "overlap_ha",
        (F.col("overlap_ha") / F.col("smaller")).alias("share_of_smaller"),
    )


def certified_to_register_match(certs: DataFrame, parcels: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Certified parcels linked to land-register parcels by shared area; best link flagged."""
    hits = SP.overlay_join(certs, parcels, "property_id", "property_id", p.fine_cell_deg, 0.0)
    areas = certs.select(F.col("property_id").alias("l_id"), F.col("geometry_area_ha").alias("cert_area"))
    j = hits.join(areas, "l_id")
    best = best_per_key(
        j.select("l_id", "r_id", (-F.col("overlap_ha")).alias("neg")), ["l_id"], ["neg", "r_id"]
    ).select("l_id", F.col("r_id").alias("best_r"))
    return j.join(best, "l_id").select(
        F.col("l_id").alias("cert_id"),
        F.col("r_id").alias("property_id"),
        "overlap_ha",
        (F.col("overlap_ha") / F.col("cert_area")).alias("cert_share"),
        (F.col("r_id") == F.col("best_r")).alias("is_best"),
    )


def margin_zone_union_area(parcels: DataFrame, zones: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Per parcel: area of parcel ∩ (union of margin zones), overlapping zones counted once.

    The union is taken in each grid cell, so no task holds all zones of a parcel.
    """
    count = PC.overlap_areas(parcels, zones, ["property_id"], ["zone_key"], p.fine_cell_deg).groupBy("property_id").agg(F.count("*").alias("zone_count"))
    own = PC.cut_to_cells(parcels, ["property_id"], p.fine_cell_deg).withColumn("role", F.lit("parcel"))
    wet = PC.pieces_near(PC.cut_to_cells(zones, ["zone_key"], p.fine_cell_deg), own, "property_id").withColumn("role", F.lit("zone"))
    inside = lambda pieces: K.common_area_ha([pieces.get("parcel", []), pieces.get("zone", [])])
    area = PC.areas_by_cell(own.join(wet.select("property_id", "cell").distinct(), ["property_id", "cell"], "left_semi").unionByName(wet), "property_id", {"margin_area_ha": inside})
    return area.join(count, "property_id")


def reserve_rate_by_overlap(parcels: DataFrame, biomes: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Legal-reserve rate and required reserve from the biome that covers most of each parcel.

    Shares that differ by less than a millionth of the parcel tie; the lower biome
    code wins.  Parcels outside all biomes keep their row without a rate.
    """
    shares = PC.overlap_areas(parcels, biomes, ["property_id"], ["biome_code", "biome_name"], p.fine_cell_deg)
    listed = shares.groupBy("property_id").agg(F.collect_list(F.struct("biome_code", "biome_name", "overlap_ha")).alias("found"), F.max("overlap_ha").alias("most"))
    near = F.filter("found", lambda b: b["overlap_ha"] >= F.col("most") - F.col("geometry_area_ha") * 1e-6)
    best = parcels.select("property_id", "area_ha", "geometry_area_ha").join(listed, "property_id", "left").withColumn("best", F.array_min(near))
    rate = reserve_rate(F.col("best.biome_name"))
    return best.select(
        "property_id", "best.biome_code", "best.biome_name", F.coalesce("best.overlap_ha", F.lit(0.0)).alias("overlap_ha"),
        rate.alias("legal_reserve_perc"), (F.col("area_ha") * rate).alias("required_rl_ha"),
    )


def water_zone_shapes(zones_staged: DataFrame) -> DataFrame:
    parsed = with_geometry(zones_staged).filter(F.col("g.polygonal"))
    return parsed.select(F.concat_ws("\u0001", "register", "zone_code").alias("zone_key"), *_shape_cols())
