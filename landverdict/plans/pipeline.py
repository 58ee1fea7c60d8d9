"""The whole compliance build over one folder of landed tables.

``Pipeline`` builds each intermediate table once, on first use, and
materialises the prepared geometry tables because several spatial joins
read them.  Everything else stays one lazy plan for Catalyst to optimise.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..params import DEFAULT, Params
from ..session import materialize
from ..sources.landing import Landing
from . import deforestation as D
from . import geometry_prep as GP
from . import overlays as O
from . import satellite as SAT
from . import social as SOC
from . import staging as S
from . import verdict as V


class Pipeline:
    def __init__(self, spark: SparkSession, landing_dir: str, params: Params = DEFAULT,
                 topography: DataFrame | None = None, margin: DataFrame | None = None,
                 alert_crossings: DataFrame | None = None, until: dt.datetime | None = None):
        self.spark = spark
        self.landing = Landing(spark, landing_dir, until)
        self.p = params
        self._topography = topography
        self._margin = margin
        self._alert_crossings = alert_crossings

    # staged registers
    @cached_property
    def parcel_themes(self) -> DataFrame:
        return S.stage_parcel_themes(self.landing.parcel_themes)

    @cached_property
    def parcel_registration(self) -> DataFrame:
        return S.stage_parcel_registration(self.landing.parcel_themes)

    @cached_property
    def parcel_overlaps(self) -> DataFrame:
        return S.stage_parcel_overlaps(self.landing.parcel_overlaps)

    @cached_property
    def alert_crossings(self) -> DataFrame:
        if self._alert_crossings is not None:
            return self._alert_crossings
        return S.stage_alert_crossings(self.landing.alert_crossings, self.landing.parcel_register)

    @cached_property
    def topography(self) -> DataFrame:
        if self._topography is not None:
            return self._topography
        return SAT.stage_topography_incremental(self.landing.topo_readings, p=self.p)

    @cached_property
    def margin(self) -> DataFrame:
        if self._margin is not None:
            return self._margin
        return SAT.stage_margin_vegetation_incremental(self.landing.margin_readings, p=self.p)

    # prepared geometry (materialised: read by several joins)
    @cached_property
    def parcels(self) -> DataFrame:
        return materialize(GP.parcel_geometries(self.landing.parcel_register))

    @cached_property
    def certs(self) -> DataFrame:
        return materialize(GP.certified_geometries(self.landing.land_certs))

    @cached_property
    def biomes(self) -> DataFrame:
        return GP.biome_geometries(self.landing.biome_shapes)

    @cached_property
    def references(self) -> DataFrame:
        return materialize(GP.reference_geometries(self.landing.biome_shapes, self.landing.protected_areas))

    @cached_property
    def embargo_geoms(self) -> DataFrame:
        return materialize(GP.embargo_geometries(self.landing.embargo_register, self.p))

    @cached_property
    def territories(self) -> DataFrame:
        return O.territory_shapes(S.stage_traditional_lands(self.landing.protected_areas))

    @cached_property
    def water_zones(self) -> DataFrame:
        return O.water_zone_shapes(S.stage_water_zones(self.landing.protected_areas))

    # intermediate results
    @cached_property
    def labor_bridge(self) -> DataFrame:
        return SOC.labor_certified_name_bridge(self.landing.labor_list, self.landing.land_certs)

    @cached_property
    def recent_deforestation(self) -> DataFrame:
        return D.recent_from_staged(S.stage_alerts(self.landing.alert_shapes), self.alert_crossings, self.p)

    @cached_property
    def deforestation_summary(self) -> DataFrame:
        return D.summarize_deforestation(self.recent_deforestation)

    @cached_property
    def territory_blocks(self) -> DataFrame:
        return O.territory_overlap_blocks(self.parcels, self.territories, self.p)

    @cached_property
    def nearest_biome(self) -> DataFrame:
        return O.nearest_biome(self.parcels, self.biomes, self.p)

    @cached_property
    def legal_reserve(self) -> DataFrame:
        return O.legal_reserve_metrics(self.parcels, self.parcel_themes, self.nearest_biome, self.p)

    @cached_property
    def grid_cells(self) -> DataFrame:
        return O.parcel_grid_cells(self.parcels, self.p)

    @cached_property
    def satellite(self) -> DataFrame:
        return SAT.satellite_metrics_union(self.topography, self.margin, self.p)

    @cached_property
    def embargo_exposure(self) -> DataFrame:
        return O.parcel_embargo_exposure(self.parcels, self.embargo_geoms, self.p)

    @cached_property
    def labor_parcels(self) -> DataFrame:
        # materialised: both the tags and the report's employer names read these pairs
        return materialize(V.labor_linked_parcels(self.parcels, self.certs, self.labor_bridge, self.p))

    @cached_property
    def risk_stack(self) -> DataFrame:
        return V.spatial_risk_stack(
            self.parcels, self.labor_parcels, self.labor_bridge, self.embargo_geoms, self.recent_deforestation, self.p
        )

    @cached_property
    def social_risk(self) -> DataFrame:
        return V.parcel_social_risk(self.labor_bridge, self.labor_parcels)

    @cached_property
    def protected_flags(self) -> DataFrame:
        return V.parcel_protected_flags(self.parcels, self.parcel_overlaps, self.territory_blocks)

    @cached_property
    def evidence(self) -> DataFrame:
        return V.parcel_evidence(
            self.parcels,
            self.parcel_registration,
            self.social_risk,
            self.protected_flags,
            self.embargo_exposure,
            self.deforestation_summary,
            self.satellite,
            self.legal_reserve,
        )

    @cached_property
    def tagged(self) -> DataFrame:
        return V.tagged_parcels(self.evidence, self.p)

    @cached_property
    def neighbours(self) -> DataFrame:
        return V.neighbour_contamination(self.tagged, self.parcels, self.p)

    @cached_property
    def verdict(self) -> DataFrame:
        return V.compliance_verdict(self.tagged, self.neighbours, self.p)
