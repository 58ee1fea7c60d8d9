import datetime as dt

from pyspark.sql import functions as F
from landverdict.plans.checks import dq_verdict_rules

EVIDENCE = (
    "property_id string, match_confidence string, is_ti_overlap boolean, is_quilombola_overlap boolean, "
    "registration_status string, biome_name string, embargo_area_ha double, embargo_date date, "
    "mapbiomas_deforested_ha double, is_uc_overlap boolean, total_protected_overlap_ha double, "
    "is_app_violation_risk boolean, alert_selective_deforestation_in_app boolean, max_slope_degrees double, "
    "app_vegetation_status string, rl_status string"
)
BASE = dict(
    match_confidence=None, is_ti_overlap=False, is_quilombola_overlap=False, registration_status=None, biome_name="CERRADO",
    embargo_area_ha=0.0, embargo_date=None, mapbiomas_deforested_ha=0.0, is_uc_overlap=False, total_protected_overlap_ha=0.0,
    is_app_violation_risk=False, alert_selective_deforestation_in_app=False, max_slope_degrees=10.0,
    app_vegetation_status="HEALTHY_APP", rl_status="REGULAR",
)
FIELDS = [f.split()[0] for f in EVIDENCE.split(", ")]


def _evidence(spark, cases):
    rows = []
    for pid, over in cases:
        d = {**BASE, **over, "property_id": pid}
        rows.append(tuple(d[f] for f in FIELDS))
    return spark.createDataFrame(rows, EVIDENCE)


def test_verdict_rules_flag_eligible_with_blocking_tag(spark):
    verdict = spark.createDataFrame(
        [("p1", "ELIGIBLE", "MAPBIOMAS", None, 0.0, 5.0, 10.0, None, 1.0, "ATIVO"),
         ("p2", "ELIGIBLE", "", None, 0.0, 0.0, 10.0, None, 1.0, "CANCELADO")],
        "property_id string, final_eligibility_status string, internal_risks_found string, adjacency_details string, "
        "embargo_area_ha double, mapbiomas_deforested_ha double, max_slope_degrees double, embargo_date date, area_ha double, "
        "car_status string",
    )
    tagged = verdict.select(
        "property_id", "internal_risks_found", F.lit(False).alias("is_ti_overlap"), F.lit(False).alias("is_quilombola_overlap"),
        F.lit("HEALTHY_APP").alias("app_vegetation_status"), F.lit(False).alias("is_app_violation_risk"), "embargo_date",
    )
    schema = "property_id string, xs array<double>, ys array<double>, ends array<int>, xmin double, ymin double, xmax double, ymax double"
    parcels = spark.createDataFrame(
        [("p1", [0.0, 1.0, 1.0, 0.0], [0.0, 0.0, 1.0, 1.0], [4], 0.0, 0.0, 1.0, 1.0),
         ("p2", [1.0, 2.0, 2.0, 1.0], [0.0, 0.0, 1.0, 1.0], [4], 1.0, 0.0, 2.0, 1.0)],
        schema,
    )
    got = {(r.rule, r.property_id) for r in dq_verdict_rules(verdict, tagged, parcels).collect()}
    assert ("ELIGIBLE_WITH_BLOCKING_TAG", "p1") in got
    assert ("ELIGIBLE_WITH_DEFORESTATION", "p1") in got
    assert ("ELIGIBLE_NEXT_TO_BLOCKED", "p2") in got
    assert ("ELIGIBLE_WITH_CANCELLED_REGISTRATION", "p2") in got
    assert not any(rule == "VERDICT_FANOUT" for rule, _ in got)


def test_margin_width_rule(spark):
    from landverdict.functions.rules import margin_width_m

    df = spark.createDataFrame([(6, True), (5, True), (4, True), (3, True), (2, True), (None, True), (0, False)], "o bigint, river boolean")
    got = [r[0] for r in df.select(margin_width_m(F.col("o"), F.col("river"))).collect()]
    assert got == [30.0, 30.0, 50.0, 50.0, 100.0, 100.0, 30.0]


def test_margin_width_check_names_only_wrong_widths(spark):
    from landverdict.plans.checks import dq_margin_width_by_order

    rows = [("ANA", "right", 5, 30.0), ("ANA", "narrow", 3, 30.0), ("ANA", "source", 1, 100.0), ("ANA", "no width", 4, None), ("LAKE", "lake", None, 30.0), ("LAKE", "wide", None, 50.0)]
    zones = spark.createDataFrame(rows, "register string, zone_code string, river_order int, app_width_m double")
    found = {r.zone_code: r.expected_width_m for r in dq_margin_width_by_order(zones).collect()}
    assert found == {"narrow": 50.0, "no width": 50.0, "wide": 30.0}
