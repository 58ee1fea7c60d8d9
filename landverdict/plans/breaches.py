"""Land cleared inside embargoes, and land that redrawn parcels no longer declare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import kernels as K
from ..operators import pieces as PC
from ..params import DEFAULT, Params
from ..session import materialize
from . import staging as S
from .geometry_prep import with_geometry
from ..functions.geometry import geometry_fields


def drawn_embargoes(embargo_geoms: DataFrame) -> DataFrame:
    """Active embargoes with an outline of their own."""
    return embargo_geoms.where((F.col("geom_source") == "POLYGON") & F.col("is_active_embargo"))


def deforestation_inside_embargo(alerts: DataFrame, embargo_geoms: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Alerts detected after an embargo began on land inside it: area broken (counted once), embargoes, first date and tax ids."""
    dated = drawn_embargoes(embargo_geoms).where("embargo_date is not null")
    pairs = PC.overlap_areas(alerts, dated, ["alert_id", "detection_date"], ["embargo_key", "embargo_date", "tax_id"], p.fine_cell_deg)
    broken = materialize(pairs.where((F.col("detection_date") > F.col("embargo_date")) & (F.col("overlap_ha") > p.alert_min_ha)))
    cleared = PC.cut_to_cells(alerts.join(broken, "alert_id", "left_semi"), ["alert_id"], p.fine_cell_deg).withColumn("role", F.lit("alert"))
    closed = PC.cut_to_cells(dated.join(broken, "embargo_key", "left_semi"), ["embargo_key"], p.fine_cell_deg)
    closed = closed.join(broken.select("embargo_key", "alert_id"), "embargo_key").join(cleared.select("alert_id", "cell"), ["alert_id", "cell"], "left_semi")
    both = cleared.unionByName(closed.drop("embargo_key").withColumn("role", F.lit("embargo")))
    area = PC.areas_by_cell(both, "alert_id", {"broken_ha": lambda own: K.common_area_ha([own.get("alert", []), own.get("embargo", [])])})
    return area.join(
        broken.groupBy("alert_id", "detection_date").agg(
            F.count("*").alias("embargo_count"), F.min("embargo_date").alias("first_embargo_date"), F.array_sort(F.collect_set("tax_id")).alias("tax_ids")
        ),
        "alert_id",
    ).select("alert_id", "detection_date", "broken_ha", "embargo_count", "first_embargo_date", "tax_ids")


def _dropped(*roles: str):
    """Area inside an earlier outline and the roles named, outside the present outline."""

    def area(own: dict[str, list]) -> float:
        groups = [own.get(role, []) for role in ("earlier", *roles)]
        whole = K.common_area_ha(groups)
        return max(whole - K.common_area_ha([*groups, own.get("present", [])]), 0.0) if whole else 0.0

    return area


def redrawn_parcels(parcel_register: DataFrame, embargo_geoms: DataFrame, alerts: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Parcels whose present outline leaves out land that an earlier one declared, and how much of it is embargoed or cleared."""
    code = F.upper(F.trim("cod_imovel"))
    present = S.stage_parcels(parcel_register).select("property_id", F.col("ingested_at").alias("since"), "geometry_wkt")
    older = parcel_register.select(code.alias("property_id"), F.col("wkt_geom").alias("geometry_wkt"), "ingested_at").join(present.select("property_id", "since"), "property_id")
    older = older.where("ingested_at < since").select("property_id", "geometry_wkt").distinct()
    outlines = present.select("property_id", "geometry_wkt", F.lit("present").alias("role")).unionByName(older.withColumn("role", F.lit("earlier")))
    changed = outlines.join(older.select("property_id").distinct(), "property_id", "left_semi")
    parsed = with_geometry(changed).where("g.polygonal").select("property_id", "role", *geometry_fields("g"))
    own = materialize(PC.cut_to_cells(parsed, ["property_id", "role"], p.fine_cell_deg))
    known = own.where("role = 'present'").select("property_id").distinct()  # without a present outline nothing can be told
    own = own.join(known, "property_id", "left_semi")
    earlier = own.where("role = 'earlier'")
    recent = alerts.where(F.col("detection_date") >= F.lit(p.cutoff_date))
    over = [
        PC.pieces_near(PC.cut_to_cells(shapes, [key], p.fine_cell_deg), earlier, "property_id").withColumn("role", F.lit(role))
        for shapes, key, role in ((drawn_embargoes(embargo_geoms), "embargo_key", "embargo"), (recent, "alert_id", "cleared"))
    ]
    measures = {"dropped_ha": _dropped(), "dropped_embargo_ha": _dropped("embargo"), "dropped_deforested_ha": _dropped("cleared")}
    return PC.areas_by_cell(own.unionByName(over[0]).unionByName(over[1]), "property_id", measures).where(F.col("dropped_ha") > p.noise_ha)
