"""Data-quality queries over staged and final tables; each returns violating rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.text import norm_key
from ..operators import quality as Q
from ..operators import spatial as SP
from ..operators.dedup import latest_per_key
from ..params import DEFAULT, Params
from . import staging as S
from .verdict import BLOCKING_TAGS, ELIGIBLE, is_blocking


def dq_parcel_key_collisions(parcel_register: DataFrame, parcel_themes: DataFrame) -> DataFrame:
    """Parcel codes spelled differently only by case or surrounding blanks."""

    def one(df, column, name):
        return (
            df.select(F.col(column).alias("raw"))
            .groupBy(norm_key("raw").alias("normalised_code"))
            .agg(F.array_sort(F.collect_set("raw")).alias("spellings"), F.count(F.lit(1)).alias("rows"))
            .filter(F.size("spellings") > 1)
            .select(F.lit(name).alias("source_table"), "normalised_code", "spellings", "rows")
        )

    return one(parcel_register, "cod_imovel", "parcel_register").unionByName(one(parcel_themes, "registro_car", "parcel_themes"))


def dq_orphan_crossings(alert_crossings: DataFrame, parcel_register: DataFrame) -> DataFrame:
    """Crossing parcel codes unknown to the land register, with raw row counts."""
    codes = alert_crossings.select(norm_key("codsicar").alias("car_code")).filter(F.col("car_code").isNotNull())
    orphans = Q.relationships(codes, "car_code", S.known_parcel_codes(parcel_register), "car_code")
    return orphans.groupBy("car_code").agg(F.count(F.lit(1)).alias("rows"))


def classify_geometry(df: DataFrame, wkt: str, source: str) -> DataFrame:
    g = G.parse_wkt(F.col(wkt))
    return (
        SP.spread(df.filter(F.col(wkt).isNotNull()).select(wkt))
        .select(g.alias("g"))
        .filter(F.col("g.problem").isNotNull())
        .select(F.lit(source).alias("source"), F.col("g.problem").alias("problem"))
    )


def dq_geometry_validity(
    parcel_register, land_certs, embargo_register, alert_shapes, biome_shapes, protected_areas
) -> DataFrame:
    """Per source: counts of unparseable, empty, non-polygonal and zero-area outlines."""
    latest_protected = latest_per_key(protected_areas, ["register", "area_code"])
    parts = [
        classify_geometry(S.stage_parcels(parcel_register), "geometry_wkt", "stage_parcels"),
        classify_geometry(S.stage_land_certs(land_certs), "geometry_wkt", "stage_land_certs"),
        classify_geometry(S.stage_embargoes(embargo_register), "geometry_wkt", "stage_embargoes"),
        classify_geometry(S.typed_alerts(alert_shapes), "geometry_wkt", "stage_alerts"),
        classify_geometry(S.stage_biomes(biome_shapes), "geometry_wkt", "stage_biomes"),
        classify_geometry(latest_protected, "wkt", "protected_areas"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("source", "problem").agg(F.count(F.lit(1)).alias("count"))


def dq_area_sanity(parcel_register: DataFrame, parcel_overlaps: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Negative declared areas and registered overlaps larger than their parcel (+ tolerance)."""
    latest = latest_per_key(
        parcel_register.select(norm_key("cod_imovel").alias("property_id"), "num_area", "ingested_at", "wkt_geom", "file_hash"),
        ["property_id"],
    )
    negative = latest.filter(F.col("num_area") < 0).select(
        F.lit("NEGATIVE_AREA").alias("check"), "property_id", F.lit(None).cast("string").alias("detail"), F.col("num_area").alias("value")
    )
    parcels = S.stage_parcels(parcel_register).select("property_id", "area_ha")
    too_large = (
        S.stage_parcel_overlaps(parcel_overlaps)
        .join(parcels, "property_id")
        .filter(F.col("overlap_area_ha") > F.col("area_ha") + params.overlap_tolerance_ha)
        .select(F.lit("OVERLAP_TOO_LARGE").alias("check"), "property_id", F.col("overlap_name").alias("detail"), F.col("overlap_area_ha").alias("value"))
    )
    return negative.unionByName(too_large)


def dq_satellite_freshness(topography: DataFrame, as_of=None, params: Params = DEFAULT) -> DataFrame:
    """Parcels whose latest topography reading is older than the freshness window."""
    if as_of is None:
        # default: the table's own high-water mark (one scalar reaches the driver)
        as_of = topography.agg(F.max("processed_at")).first()[0]
    ref = F.lit(as_of).cast("timestamp")
    stale = topography.filter(F.col("processed_at") < ref - F.expr(f"INTERVAL {params.freshness_days} DAYS"))
    days = F.floor((F.unix_timestamp(ref) - F.unix_timestamp("processed_at")) / 86400).cast("bigint")
    return stale.select("property_id", "processed_at", days.alias("days_old"))


def dq_name_match_explosion(bridge: DataFrame, params: Params = DEFAULT, exclude_tax_ids: tuple = ()) -> DataFrame:
    """Farm names matching more certified parcels than the threshold.

    ``exclude_tax_ids`` lists employers already reviewed (known legitimate fan-out).
    """
    if exclude_tax_ids:
        bridge = bridge.filter(~F.col("tax_id").isin(*exclude_tax_ids))
    return (
        bridge.groupBy("slave_labor_farm_name")
        .agg(F.countDistinct("sigef_property_id").alias("matches"))
        .filter(F.col("matches") > params.name_match_explosion)
    )


def dq_reserve_rate_matches_biome(reserve: DataFrame, by_overlap: DataFrame) -> DataFrame:
    """Parcels whose reserve rate, taken from the biome at their centroid, isn't that of the biome covering most of them."""
    most = by_overlap.select("property_id", F.col("biome_name").alias("most_covering_biome"), F.col("legal_reserve_perc").alias("expected_perc"))
    rows = reserve.select("property_id", "biome_name", "legal_reserve_perc").join(most, "property_id")
    return rows.where(~F.col("legal_reserve_perc").eqNullSafe(F.col("expected_perc")))


def dq_margin_width_by_order(water_zones: DataFrame) -> DataFrame:
    """Margin zones whose declared width disagrees with the width their stream order requires."""
    from ..functions.rules import margin_width_m

    expected = margin_width_m(F.col("river_order"), F.col("register") == "ANA")
    return water_zones.select("register", "zone_code", "river_order", "app_width_m", expected.alias("expected_width_m")).filter(
        ~F.col("app_width_m").eqNullSafe(F.col("expected_width_m"))
    )


def dq_low_confidence_social(social: DataFrame) -> DataFrame:
    """Parcels linked to forced labour by a contained farm name only, which needs a look by hand."""
    return social.filter(F.col("match_confidence") != "HIGH")


def dq_verdict_rules(verdict: DataFrame, tagged: DataFrame, parcels: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Verdict rows breaking business rules, one row per (rule, parcel)."""
    status = F.col("final_eligibility_status")
    tags = F.col("internal_risks_found")
    eligible = status == ELIGIBLE
    v = verdict.join(
        tagged.select(
            "property_id", "is_ti_overlap", "is_quilombola_overlap", "app_vegetation_status", "is_app_violation_risk",
            "embargo_date",
        ).withColumnRenamed("embargo_date", "t_embargo_date"),
        "property_id",
        "left",
    )
    rules = {
        "ELIGIBLE_WITH_BLOCKING_TAG": eligible & is_blocking(tags),
        "ELIGIBLE_ON_TRADITIONAL_TERRITORY": eligible & (F.col("is_ti_overlap") | F.col("is_quilombola_overlap")),
        "ELIGIBLE_WITH_DEGRADED_MARGIN": eligible & (F.col("app_vegetation_status") == "DEGRADED_APP"),
        "ELIGIBLE_WITH_RECENT_EMBARGO": eligible
        & (F.col("embargo_area_ha") > params.noise_ha)
        & (F.col("embargo_date") >= F.lit(params.cutoff_date)),
        "ELIGIBLE_WITH_DEFORESTATION": eligible & (F.col("mapbiomas_deforested_ha") > params.noise_ha),
        "ELIGIBLE_ABOVE_SLOPE_LIMIT": eligible & (F.col("max_slope_degrees") > params.blocking_slope_deg),
        "BLOCKED_STATUS_WITHOUT_TAG": status.startswith("NOT ELIGIBLE") & ~is_blocking(tags),
        "CAR_STATUS_MISMATCH": (status == "NOT ELIGIBLE - CAR STATUS") & ~tags.contains("CAR_STATUS"),
        "ADJACENCY_WITHOUT_NEIGHBOUR": (status == "WARNING - RISK BY ADJACENCY") & F.col("adjacency_details").isNull(),
        "NEGATIVE_AREA": (F.col("embargo_area_ha") < 0) | (F.col("mapbiomas_deforested_ha") < 0) | (F.col("area_ha") < 0),
        "ELIGIBLE_WITH_CANCELLED_REGISTRATION": eligible & F.col("car_status").isin("CANCELADO", "SUSPENSO"),
    }
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()]))
    out = v.select(F.explode(broken).alias("rule"), "property_id", "final_eligibility_status", "internal_risks_found")
    # eligible parcel touching a blocked parcel without the adjacency warning
    blocked = parcels.join(tagged.filter(is_blocking("internal_risks_found")).select("property_id"), "property_id")
    eligible_shapes = parcels.join(verdict.filter(eligible).select("property_id"), "property_id")
    touching = SP.intersects_join(eligible_shapes, blocked, "property_id", "property_id", params.fine_cell_deg, exclude_self=True)
    adj = touching.select(F.col("l_id").alias("property_id")).distinct().join(verdict, "property_id").select(
        F.lit("ELIGIBLE_NEXT_TO_BLOCKED").alias("rule"), "property_id", "final_eligibility_status", "internal_risks_found"
    )
    dupes = Q.unique(verdict, ["property_id"]).join(verdict, "property_id").select(
        F.lit("VERDICT_FANOUT").alias("rule"), "property_id", "final_eligibility_status", "internal_risks_found"
    )
    return out.unionByName(adj).unionByName(dupes)


def verdict_publish_checks(verdict: DataFrame) -> dict[str, DataFrame]:
    """Checks that gate publishing a verdict table."""
    return {
        "property_id_not_null": Q.not_null(verdict, "property_id"),
        "property_id_unique": Q.unique(verdict, ["property_id"]),
        "status_not_null": Q.not_null(verdict, "final_eligibility_status"),
        "areas_not_negative": Q.expression_is_true(verdict, "embargo_area_ha >= 0 AND mapbiomas_deforested_ha >= 0"),
        "blocked_has_tag": Q.expression_is_true(
            verdict,
            "NOT (final_eligibility_status LIKE 'NOT ELIGIBLE%') OR ("
            + " OR ".join(f"internal_risks_found LIKE '%{t}%'" for t in BLOCKING_TAGS)
            + ")",
        ),
    }
