"""Runnable jobs: each takes ``(spark, landing_dir)`` and returns a DataFrame.

``landing_dir`` holds the landed register tables as ``<name>.parquet``.
These are the entry points a scheduler or notebook calls; the logic lives
in ``plans`` (jobs), ``operators`` (reusable operators), ``functions``
(column functions and geometry kernels), ``sources`` and ``streaming``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .params import DEFAULT
from .plans import breaches as BR
from .plans import checks as CK
from .plans import deforestation as D
from .plans import embargo_reports as ER
from .plans import geometry_prep as GP
from .plans import history as H
from .plans import lookup as LK
from .plans import margins as MZ
from .plans import overlays as O
from .plans import report as RP
from .plans import satellite as SAT
from .plans import social as SOC
from .plans import staging as S
from .plans import verdict as V
from .plans import zonal as Z
from .plans.pipeline import Pipeline
from .session import materialize
from .sources import deliveries as DL
from .sources import ingest as ING
from .sources.landing import SCHEMAS, Landing, table_path
from .sources.point_files import read_points
from .streaming.file_stream import run_file_stream
from .streaming.incremental import VersionedTable
from .streaming.workspace import fresh_folder, work_root


# what tells the landed alert tables apart, as in sources/deliveries.py
LANDED_ALERTS = {"alert_crossings": [("codsicar",)], "alert_shapes": [("alertid",), ("geometry_wkt",)]}


def _landing(spark, d):
    return Landing(spark, d)


# staging

def stage_parcels(spark: SparkSession, d: str) -> DataFrame:
    """Land-register parcels: latest row per normalised parcel code, positive declared area."""
    return S.stage_parcels(_landing(spark, d).parcel_register)


def stage_parcel_themes(spark: SparkSession, d: str) -> DataFrame:
    """Declared environmental areas per parcel, one row per (parcel, theme), latest positive value."""
    return S.stage_parcel_themes(_landing(spark, d).parcel_themes)


def stage_parcel_registration(spark: SparkSession, d: str) -> DataFrame:
    """Registration status, condition and dates per parcel, latest load wins."""
    return S.stage_parcel_registration(_landing(spark, d).parcel_themes)


def stage_parcel_overlaps(spark: SparkSession, d: str) -> DataFrame:
    """Overlaps declared in the land register, numbers parsed, latest per (parcel, description, source)."""
    return S.stage_parcel_overlaps(_landing(spark, d).parcel_overlaps)


def stage_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Deforestation alerts typed and dated, latest per alert, polygonal outline with positive area."""
    return S.stage_alerts(_landing(spark, d).alert_shapes)


def stage_alert_crossings(spark: SparkSession, d: str) -> DataFrame:
    """Alert-to-parcel crossings: latest per pair, positive overlap, parcel known to the register."""
    L = _landing(spark, d)
    return S.stage_alert_crossings(L.alert_crossings, L.parcel_register)


def stage_water_zones(spark: SparkSession, d: str) -> DataFrame:
    """River and lake margin protection zones, latest per zone code."""
    return S.stage_water_zones(_landing(spark, d).protected_areas)


def stage_traditional_lands(spark: SparkSession, d: str) -> DataFrame:
    """Indigenous and quilombola territories, names normalised, latest per territory code."""
    return S.stage_traditional_lands(_landing(spark, d).protected_areas)


def stage_biomes(spark: SparkSession, d: str) -> DataFrame:
    """Biome outlines, names normalised, latest per biome code."""
    return S.stage_biomes(_landing(spark, d).biome_shapes)


def stage_embargoes(spark: SparkSession, d: str) -> DataFrame:
    """Embargoes of one state: deduplicated, tax id, dates, numbers and coordinates cleaned, active flag."""
    return S.stage_embargoes(_landing(spark, d).embargo_register).drop("embargo_key")


def stage_labor_list(spark: SparkSession, d: str) -> DataFrame:
    """Forced-labour employer list cleaned, latest per (tax id, workplace, inclusion date)."""
    return S.stage_labor_list(_landing(spark, d).labor_list)


def stage_land_certs(spark: SparkSession, d: str) -> DataFrame:
    """Certified land parcels, latest per certification code."""
    return S.stage_land_certs(_landing(spark, d).land_certs)


def stage_topography_incremental(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Merge the landed readings into the persisted topography table (a new one unless ``target``)."""
    table = VersionedTable(spark, target or fresh_folder(work_root(spark), "topography"))
    return SAT.refresh_topography(_landing(spark, d).topo_readings, table)


def stage_margin_vegetation_incremental(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Merge the landed readings into the persisted margin table (a new one unless ``target``)."""
    table = VersionedTable(spark, target or fresh_folder(work_root(spark), "margin-vegetation"))
    return SAT.refresh_margin(_landing(spark, d).margin_readings, table)


# geometry preparation

def parcel_geometry_prep(spark: SparkSession, d: str) -> DataFrame:
    """Parcel outlines parsed: area (ha), area centroid and bounding box per parcel."""
    return GP.parcel_geometries(_landing(spark, d).parcel_register).select(*GP.PARCEL_GEOMETRY_COLUMNS)


def certified_geometry_prep(spark: SparkSession, d: str) -> DataFrame:
    """Certified parcel outlines flattened to 2-D and parsed: area, centroid, box."""
    return GP.certified_geometries(_landing(spark, d).land_certs).select(*GP.CERTIFIED_GEOMETRY_COLUMNS)


def reference_geometries(spark: SparkSession, d: str) -> DataFrame:
    """Biomes, traditional territories and water margins in one typed table with reserve rate and box."""
    L = _landing(spark, d)
    return GP.reference_geometries(L.biome_shapes, L.protected_areas).select(*GP.REFERENCE_COLUMNS)


def embargo_geometries(spark: SparkSession, d: str) -> DataFrame:
    """Embargo outlines: the reported polygon, else a 50 m disc around a valid point."""
    return GP.embargo_geometries(_landing(spark, d).embargo_register).select(*GP.EMBARGO_GEOMETRY_COLUMNS)


def biome_geometries_simplified(spark: SparkSession, d: str) -> DataFrame:
    """Biome outlines simplified to 100 m, with vertex counts, areas, box and reserve rate."""
    return GP.biome_geometries_simplified(_landing(spark, d).biome_shapes)


def envelope_load_filter(spark: SparkSession, d: str) -> DataFrame:
    """Parcels whose outline touches the state envelope."""
    return GP.envelope_load_filter(_landing(spark, d).parcel_register, DEFAULT.envelope)


# social

def labor_place_normalization(spark: SparkSession, d: str) -> DataFrame:
    """Forced-labour workplace text split into farm, city and state with a farm match key."""
    return SOC.labor_place_normalization(_landing(spark, d).labor_list)


def labor_certified_name_bridge(spark: SparkSession, d: str) -> DataFrame:
    """Forced-labour farms linked to certified parcels of the same state by normalised name."""
    L = _landing(spark, d)
    return SOC.labor_certified_name_bridge(L.labor_list, L.land_certs)


def labor_embargo_identity(spark: SparkSession, d: str) -> DataFrame:
    """Forced-labour employers and embargoed parties matched by tax id; repeat offenders flagged."""
    L = _landing(spark, d)
    return SOC.labor_embargo_identity(L.labor_list, L.embargo_register)


# deforestation

def recent_deforestation_by_parcel(spark: SparkSession, d: str) -> DataFrame:
    """Alerts detected on or after the forest-code cut-off joined to the parcels they cross."""
    L = _landing(spark, d)
    return D.recent_deforestation_by_parcel(L.alert_shapes, L.alert_crossings, L.parcel_register)


def parcel_deforestation_summary(spark: SparkSession, d: str) -> DataFrame:
    """Per parcel: recent deforested area, latest detection date and alert, alert count."""
    L = _landing(spark, d)
    return D.parcel_deforestation_summary(L.alert_shapes, L.alert_crossings, L.parcel_register)


# spatial

def legal_reserve_metrics(spark: SparkSession, d: str) -> DataFrame:
    """Legal-reserve requirement, declared reserve, balance, deficit and status per parcel."""
    return Pipeline(spark, d).legal_reserve


def nearest_biome(spark: SparkSession, d: str) -> DataFrame:
    """Nearest biome within 1 km of each parcel centroid, with its distance."""
    return Pipeline(spark, d).nearest_biome


def parcel_grid_cells(spark: SparkSession, d: str) -> DataFrame:
    """Each parcel's 0.1-degree grid cell from its centroid."""
    return Pipeline(spark, d).grid_cells


def territory_overlap_blocks(spark: SparkSession, d: str) -> DataFrame:
    """Parcels overlapping traditional territories by more than 0.1 ha, with per-territory detail."""
    return Pipeline(spark, d).territory_blocks


def certified_embargo_overlap(spark: SparkSession, d: str) -> DataFrame:
    """Per certified parcel: earliest date, overlap area and count of intersecting embargoes."""
    P = Pipeline(spark, d)
    return O.certified_embargo_overlap(P.certs, P.embargo_geoms, P.p)


def certified_reference_match(spark: SparkSession, d: str) -> DataFrame:
    """Best reference area per (certified parcel, type): nearest biome, any intersecting block."""
    P = Pipeline(spark, d)
    return O.certified_reference_match(P.certs, P.references, P.p)


def alert_parcel_overlay(spark: SparkSession, d: str) -> DataFrame:
    """Alert-by-parcel overlap recomputed from outlines, beside the published crossing figure."""
    P = Pipeline(spark, d)
    alerts = GP.alert_geometries(P.landing.alert_shapes)
    return O.alert_parcel_overlay(alerts, P.parcels, P.alert_crossings, P.p)


def parcel_overlap_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of land-register parcels whose outlines share positive area."""
    P = Pipeline(spark, d)
    return O.parcel_overlap_pairs(P.parcels, P.p)


def certified_to_register_match(spark: SparkSession, d: str) -> DataFrame:
    """Certified parcels linked to land-register parcels by shared area; best link flagged."""
    P = Pipeline(spark, d)
    return O.certified_to_register_match(P.certs, P.parcels, P.p)


def margin_zone_union_area(spark: SparkSession, d: str) -> DataFrame:
    """Per parcel: area inside water-margin zones, overlapping zones counted once."""
    P = Pipeline(spark, d)
    return O.margin_zone_union_area(P.parcels, P.water_zones, P.p)


def parcel_embargo_exposure(spark: SparkSession, d: str) -> DataFrame:
    """Per parcel: overlapped embargo area, earliest embargo date and count."""
    return Pipeline(spark, d).embargo_exposure


def satellite_metrics_union(spark: SparkSession, d: str) -> DataFrame:
    """Topography and margin vegetation per parcel with the selective-clearing alert."""
    return Pipeline(spark, d).satellite


def spatial_risk_stack(spark: SparkSession, d: str) -> DataFrame:
    """Labour-linked land, active embargo overlap and recent deforestation stacked per parcel."""
    return Pipeline(spark, d).risk_stack


def parcel_social_risk(spark: SparkSession, d: str) -> DataFrame:
    """Per parcel: strongest forced-labour match confidence and linked employers."""
    return Pipeline(spark, d).social_risk


def parcel_protected_flags(spark: SparkSession, d: str) -> DataFrame:
    """Per parcel: indigenous, quilombola and conservation-unit flags and protected overlap area."""
    return Pipeline(spark, d).protected_flags


def parcel_risk_tags(spark: SparkSession, d: str) -> DataFrame:
    """Per parcel: ordered internal risk tags, the basis of the verdict."""
    return Pipeline(spark, d).tagged.select("property_id", "internal_risks_found")


def neighbour_contamination(spark: SparkSession, d: str) -> DataFrame:
    """Parcels touching a different parcel with a blocking risk, with the neighbours' tags."""
    return Pipeline(spark, d).neighbours


def compliance_verdict(spark: SparkSession, d: str) -> DataFrame:
    """One credit-eligibility verdict per parcel with status, tags, adjacency, metrics and evidence."""
    return Pipeline(spark, d).verdict.select(*V.VERDICT_COLUMNS)


YEAR_START = dt.datetime(2025, 1, 1)


def verdict_changes(spark: SparkSession, d: str, since: dt.datetime = YEAR_START) -> DataFrame:
    """Parcels whose verdict changed since a load time (UTC), with status and risks before and after."""
    return H.verdict_changes(Pipeline(spark, d, until=since).verdict, Pipeline(spark, d).verdict)


def dq_outdated_verdict(spark: SparkSession, d: str, published_at: dt.datetime = YEAR_START) -> DataFrame:
    """Parcels whose verdict as of a load time (UTC) no longer fits today's embargo and deforestation evidence."""
    P = Pipeline(spark, d)
    return H.outdated_verdicts(Pipeline(spark, d, until=published_at).verdict, P.verdict, P.deforestation_summary, P.p)


def deforestation_inside_embargo(spark: SparkSession, d: str) -> DataFrame:
    """Alerts detected inside areas already under an active embargo: hectares, embargoes, first date and tax ids."""
    P = Pipeline(spark, d)
    return BR.deforestation_inside_embargo(GP.alert_geometries(P.landing.alert_shapes), P.embargo_geoms, P.p)


def redrawn_parcels(spark: SparkSession, d: str) -> DataFrame:
    """Parcels whose redrawn outline leaves out land once declared, and how much of it is embargoed or cleared."""
    P = Pipeline(spark, d)
    return BR.redrawn_parcels(P.landing.parcel_register, P.embargo_geoms, GP.alert_geometries(P.landing.alert_shapes), P.p)


def parcel_reserve_rate_by_biome_overlap(spark: SparkSession, d: str) -> DataFrame:
    """Legal-reserve rate of each parcel from the biome that covers most of its area."""
    P = Pipeline(spark, d)
    return O.reserve_rate_by_overlap(P.parcels, P.biomes, P.p)


def certified_name_match_review(spark: SparkSession, d: str) -> DataFrame:
    """For review by hand: every forced-labour farm name that a certified parcel matched, and the employers behind it."""
    return SOC.certified_name_match_review(Pipeline(spark, d).labor_bridge)


# satellite work

def satellite_refresh_worklist(spark: SparkSession, d: str) -> DataFrame:
    """Next batch of grid cells holding parcels without a topography reading."""
    P = Pipeline(spark, d)
    return SAT.satellite_refresh_worklist(P.grid_cells, P.landing.topo_readings, P.p.refresh_batch_size)


def readings_by_grid_cell(spark: SparkSession, d: str) -> DataFrame:
    """Write topography readings per grid cell into a fresh folder and read them back."""
    folder = fresh_folder(work_root(spark), "readings-by-cell")
    SAT.write_readings_by_cell(_landing(spark, d).topo_readings, folder)
    return SAT.read_readings_by_cell(spark, folder)


def _kept_by_cell(readings: DataFrame) -> DataFrame:
    """Written with one folder for each grid cell, then read back."""
    folder = fresh_folder(work_root(readings.sparkSession), "readings-by-cell")
    SAT.write_readings_by_cell(readings, folder)
    return SAT.read_readings_by_cell(readings.sparkSession, folder, readings.schema)


def satellite_readings_from_tiles(spark: SparkSession, d: str, end: dt.date | None = None) -> DataFrame:
    """Terrain and vegetation readings of each parcel, taken from the elevation and image tiles."""
    P = Pipeline(spark, d)
    tiles, images = (spark.read.parquet(table_path(d, name)) for name in ("elevation_tiles", "image_tiles"))
    return _kept_by_cell(Z.parcel_readings(P.parcels, P.grid_cells, tiles, images, end))


def margin_readings_from_images(spark: SparkSession, d: str, end: dt.date | None = None) -> DataFrame:
    """Vegetation of each parcel's water margins alone, taken from the image tiles."""
    P = Pipeline(spark, d)
    margins = O.margin_zone_union_area(P.parcels, P.water_zones, P.p)
    return _kept_by_cell(Z.margin_readings(margins, P.parcels, P.water_zones, P.grid_cells, spark.read.parquet(table_path(d, "image_tiles")), end))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Written to a fresh folder and read back."""
    folder = fresh_folder(work_root(df.sparkSession), name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def margin_zones_from_water(spark: SparkSession, d: str) -> DataFrame:
    """Protection margins drawn around the rivers and lakes of the state, written as a table with text outlines."""
    return _written(MZ.margin_zones(spark.read.parquet(table_path(d, "water_bodies"))), "margin-zones")


def zonal_topography_stats(spark: SparkSession, d: str) -> DataFrame:
    """Heights and slopes of the parcels that elevation tiles cover, with the number of pixels."""
    tiles = spark.read.parquet(table_path(d, "elevation_tiles"))
    found = Z.zonal_figures(Z.shape_runs(Pipeline(spark, d).parcels, "property_id"), Z.terrain_layers(tiles))
    return found.where("elevation_pixels > 0").select(
        F.col("key").alias("property_id"), "elevation_min", "elevation_max", F.col("slope_mean").alias("slope_degrees_mean"),
        F.col("slope_max").alias("slope_degrees_max"), F.col("elevation_pixels").alias("pixels"),
    )


def zonal_vegetation_composite(spark: SparkSession, d: str) -> DataFrame:
    """Vegetation index of the parcels and water margins that clear images cover, with the number of pixels."""
    P, images = Pipeline(spark, d), spark.read.parquet(table_path(d, "image_tiles"))
    layer = Z.vegetation_layer(images, Z.last_image_day(images))
    kinds = {"PARCEL": (P.parcels, "property_id"), "WATER_MARGIN": (P.water_zones, "zone_key")}
    runs = [Z.shape_runs(shapes, key).withColumn("key", F.concat(F.lit(f"{kind} "), "key")) for kind, (shapes, key) in kinds.items()]
    found = Z.zonal_figures(runs[0].unionByName(runs[1]), layer).where("ndvi_pixels > 0")
    kind, shape = F.substring_index("key", " ", 1), F.expr("substring(key, instr(key, ' ') + 1)")
    return found.select(shape.alias("shape_id"), kind.alias("shape_kind"), "ndvi_mean", "ndvi_max", F.col("ndvi_pixels").alias("pixels"))


# quality

def dq_parcel_key_collisions(spark: SparkSession, d: str) -> DataFrame:
    """Parcel codes spelled differently only by case or blanks (join fan-out risk)."""
    L = _landing(spark, d)
    return CK.dq_parcel_key_collisions(L.parcel_register, L.parcel_themes)


def dq_orphan_crossings(spark: SparkSession, d: str) -> DataFrame:
    """Crossing parcel codes unknown to the land register."""
    L = _landing(spark, d)
    return CK.dq_orphan_crossings(L.alert_crossings, L.parcel_register)


def dq_geometry_validity(spark: SparkSession, d: str) -> DataFrame:
    """Counts of unparseable, empty, non-polygonal and zero-area outlines per source."""
    L = _landing(spark, d)
    return CK.dq_geometry_validity(
        L.parcel_register, L.land_certs, L.embargo_register, L.alert_shapes, L.biome_shapes, L.protected_areas
    )


def dq_area_sanity(spark: SparkSession, d: str) -> DataFrame:
    """Negative declared areas and registered overlaps larger than their parcel."""
    L = _landing(spark, d)
    return CK.dq_area_sanity(L.parcel_register, L.parcel_overlaps)


def dq_satellite_freshness(spark: SparkSession, d: str) -> DataFrame:
    """Parcels whose latest topography reading is more than 90 days old."""
    return CK.dq_satellite_freshness(SAT.stage_topography_incremental(_landing(spark, d).topo_readings))


def dq_name_match_explosion(spark: SparkSession, d: str) -> DataFrame:
    """Farm names matching more than 15 certified parcels."""
    return CK.dq_name_match_explosion(Pipeline(spark, d).labor_bridge)


def dq_verdict_rules(spark: SparkSession, d: str) -> DataFrame:
    """Verdict rows breaking business rules (eligible on blocked land, status-tag mismatches, fan-out)."""
    P = Pipeline(spark, d)
    return CK.dq_verdict_rules(materialize(P.verdict), P.tagged, P.parcels, P.p)


# embargo reports

def embargo_status_counts(spark: SparkSession, d: str) -> DataFrame:
    """Value counts of the embargo form status, nulls included."""
    return ER.embargo_status_counts(_landing(spark, d).embargo_register)


def embargo_age_classes(spark: SparkSession, d: str) -> DataFrame:
    """Issued embargoes classed by age against the forest-code cut-off."""
    return ER.embargo_age_classes(_landing(spark, d).embargo_register)


# lookup and report

def point_lookup(spark: SparkSession, d: str) -> DataFrame:
    """For each embargo reported point, the largest parcel strictly containing it."""
    P = Pipeline(spark, d)
    return LK.point_lookup(LK.embargo_points(P.landing.embargo_register), P.parcels, P.p)


def point_lookup_response(spark: SparkSession, d: str) -> DataFrame:
    """Verdict record (status, risks, evidence, metrics) for every embargo reported point."""
    P = Pipeline(spark, d)
    found = LK.point_lookup(LK.embargo_points(P.landing.embargo_register), P.parcels, P.p)
    return LK.lookup_response(found, P.verdict)


def dq_reserve_rate_matches_biome(spark: SparkSession, d: str) -> DataFrame:
    """Parcels whose reserve rate differs from that of the biome covering most of them."""
    P = Pipeline(spark, d)
    return CK.dq_reserve_rate_matches_biome(P.legal_reserve, O.reserve_rate_by_overlap(P.parcels, P.biomes, P.p))


def dq_margin_width_by_order(spark: SparkSession, d: str) -> DataFrame:
    """Margin zones whose declared width differs from the width their stream order requires."""
    return CK.dq_margin_width_by_order(S.stage_water_zones(_landing(spark, d).protected_areas))


def dq_low_confidence_social(spark: SparkSession, d: str) -> DataFrame:
    """Parcels linked to forced labour by a contained farm name only."""
    return CK.dq_low_confidence_social(Pipeline(spark, d).social_risk)


def parcel_search(spark: SparkSession, d: str, q: str = "", lon=None, lat=None, tol: float = 0.01, min_area_ha: float = 0.0) -> DataFrame:
    """Parcels by city text, centroid within a coordinate box ± tolerance, and minimum area."""
    return RP.parcel_search(Pipeline(spark, d).parcels, q, lon, lat, tol, min_area_ha)


def facet_values(spark: SparkSession, d: str) -> DataFrame:
    """Sorted distinct biome, city and status values with parcel counts, for report filters."""
    return RP.facet_values(Pipeline(spark, d).verdict)


def facet_values_by_biome(spark: SparkSession, d: str) -> DataFrame:
    """The cities and statuses on offer in each biome, with parcel counts."""
    return RP.facet_values_by_biome(Pipeline(spark, d).verdict)


def report_selection(spark: SparkSession, d: str, biomes: Sequence[str] = ("AMAZÔNIA",), only_deforested: bool = True, **filters) -> DataFrame:
    """The verdict narrowed by a reader's filters; by default deforested parcels of the Amazon."""
    P = Pipeline(spark, d)
    chosen = RP.report_selection(P.verdict, P.parcels, biomes=biomes, only_deforested=only_deforested, **filters)
    return chosen.select("property_id", "final_eligibility_status", "city", "biome_name", "area_ha", "mapbiomas_deforested_ha", "rl_deficit_ha")


def report_kpis(spark: SparkSession, d: str) -> DataFrame:
    """Report totals per city: parcels, eligible, blocked, warned, area, embargoed and deforested ha."""
    return RP.report_kpis(Pipeline(spark, d).verdict)


def report_view(spark: SparkSession, d: str) -> DataFrame:
    """Report rows with short labels, cleaned evidence bullets, alert link and zero-filled metrics."""
    P = Pipeline(spark, d)
    return RP.report_view(V.with_offenders(P.verdict, P.social_risk))


def slim_export(spark: SparkSession, d: str) -> DataFrame:
    """Write the slim export (zstd Parquet) to a fresh folder and return it as read back."""
    P = Pipeline(spark, d)
    folder = fresh_folder(work_root(spark), "slim-export")
    RP.write_slim_export(P.verdict.select(*V.VERDICT_COLUMNS), folder)
    return spark.read.parquet(folder)


def geo_export_wkb(spark: SparkSession, d: str) -> DataFrame:
    """Verdict rows with the parcel outline as WKB and its coordinate reference."""
    P = Pipeline(spark, d)
    return RP.geo_export_wkb(P.verdict.select(*V.VERDICT_COLUMNS), S.stage_parcels(P.landing.parcel_register))


def geo_file_export(spark: SparkSession, d: str) -> DataFrame:
    """Write the verdict with parcel outlines as geo files that map tools open, and read back outlines and status."""
    P = Pipeline(spark, d)
    folder = fresh_folder(work_root(spark), "geo-export")
    RP.write_geo_file(P.verdict.select(*V.VERDICT_COLUMNS), S.stage_parcels(P.landing.parcel_register), folder)
    return spark.read.parquet(folder).select("property_id", "final_eligibility_status", "area_ha", "embargo_date", "geometry")


# ingestion

def uploaded_points_verdict(spark: SparkSession, d: str) -> DataFrame:
    """For every point of the uploaded files, the parcel it lies in and that parcel's verdict."""
    P = Pipeline(spark, d)
    return LK.uploaded_points_verdict(read_points(spark.read.parquet(table_path(d, "point_uploads"))), P.parcels, P.verdict, P.p)


def lookup_points_from_csv(spark: SparkSession, d: str) -> DataFrame:
    """Points of all uploaded text files with the largest parcel that contains each."""
    P = Pipeline(spark, d)
    return LK.point_lookup(read_points(spark.read.parquet(table_path(d, "point_uploads"))), P.parcels, P.p)


def loaded_file_manifest(spark: SparkSession, d: str) -> DataFrame:
    """Per landed table and file hash: rows, first and last load and number of loads."""
    return ING.loaded_file_manifest(spark, d)


def route_by_columns(spark: SparkSession, d: str) -> DataFrame:
    """Landed alert files with the table that their columns tell, and their rows, read from the files' footers."""
    files = DL.recognised_files(spark, [table_path(d, "alert_shapes"), table_path(d, "alert_crossings")], LANDED_ALERTS)
    return files.select(
        F.col("path").alias("source_file"), F.coalesce("target", F.lit("REJECTED")).alias("target_table"), F.array_join(F.array_sort("columns"), ",").alias("column_set"), "rows"
    )


def landing_stream_crossings(spark: SparkSession, d: str, rebuild_verdict: bool = True, state: str | None = None) -> DataFrame:
    """Alert crossings read as a file stream and upserted into a staged table.

    Each landed file is taken once (checkpointed); each batch keeps the latest
    row per pair; the known-parcel and positive-overlap filters apply on read.
    After every load the verdict is rebuilt from the staged crossings and
    published (checked, clustered) under the job's folder.  With the same
    ``state`` folder a later call takes only files that are new; without one
    the job starts afresh.
    """
    from .plans.publish import publish_verdict_only

    root = state or fresh_folder(work_root(spark), "crossings-stream")
    table = VersionedTable(spark, os.path.join(root, "staged"))
    known = S.known_parcel_codes(_landing(spark, d).parcel_register)

    def current(staged: DataFrame) -> DataFrame:
        return staged.filter(F.col("overlap_area_ha") > 0).join(known, "car_code", "left_semi").select(
            "alert_id", "car_code", "overlap_area_ha", "ingested_at"
        )

    def after_load(staged: DataFrame) -> None:
        pipeline = Pipeline(spark, d, alert_crossings=current(staged))
        publish_verdict_only(pipeline, fresh_folder(root, "verdict"))

    run_file_stream(
        spark,
        landing_dir=os.path.join(d, "alert_crossings*.parquet"),  # a file, or a folder of files
        schema=SCHEMAS["alert_crossings"],
        transform=S.typed_crossings,
        table=table,
        checkpoint=os.path.join(root, "checkpoint"),
        keys=["alert_id", "car_code"],
        order=["ingested_at", "overlap_area_ha"],
        after_load=after_load if rebuild_verdict else None,
    )
    return current(table.read())


def verdict_refresh_after_load(spark: SparkSession, d: str) -> DataFrame:
    """Rebuild and publish the verdict from the current inputs, gated by quality checks."""
    from .plans.publish import publish_verdict

    folder = fresh_folder(work_root(spark), "verdict")
    return publish_verdict(Pipeline(spark, d), folder)
