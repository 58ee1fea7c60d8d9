"""Margins around water match closed forms and a plain distance test."""

import math

import numpy as np
import pytest

from landverdict import jobs
from landverdict.functions import geometry as G
from landverdict.functions import kernels as K
from landverdict.plans.margins import margin_zones

METRE = 1 / (math.pi / 180 * 6_371_010)  # in degrees of latitude


def _rows(spark, *rows):
    return {r.water_id: r for r in margin_zones(spark.createDataFrame(rows, "water_id long, kind string, river_order long, wkt string")).collect()}


def test_closed_forms(spark):
    km, k = 1000 * METRE, math.cos(math.radians(12))
    found = _rows(
        spark,
        (1, "RIVER", 6, f"LINESTRING (-55 -12, {-55 + 5 * km / k} -12)"),
        (2, "LAKE", None, f"SRID=4674;POLYGON Z ((-55 -12 1, {-55 + km / k} -12 1, {-55 + km / k} {-12 + km} 1, -55 {-12 + km} 1, -55 -12 1))"),
        (3, "RIVER", None, f"LINESTRING (-55 -12, -55 {-12 + km}, -55 -12)"),
        (4, "RIVER", 3, f"MULTILINESTRING ((-55 -12, -55 {-12 + km}), (-54 -12, -54 {-12 + km}))"),
        (5, "RIVER", 4, "LINESTRING (-40 -12, -41 -12)"), (6, "RIVER", 4, "LINESTRING (-55 -12, -5"), (7, "LAKE", None, None), (8, "LAKE", None, "POINT (-55 -12)"),
    )
    assert found.keys() == {1, 2, 3, 4}
    line = lambda length, width: (2 * length * width + math.pi * width**2) / 1e4
    assert found[1].area_ha == pytest.approx(line(5000, 30), rel=0.01) and found[1].app_width_m == 30
    assert found[2].area_ha == pytest.approx((1000**2 + 4 * 1000 * 30 + math.pi * 900) / 1e4, rel=0.002)
    assert found[3].area_ha == pytest.approx(line(1000, 100), rel=0.01)
    assert found[4].area_ha == pytest.approx(2 * line(1000, 50), rel=0.01) and found[4].zone_wkt.startswith("MULTIPOLYGON")
    for row in found.values():
        _, problem, xs, ys, ends = G.parse_wkt_text(row.zone_wkt)
        assert problem is None and K.geometry_measures(xs, ys, ends)[0] == pytest.approx(row.area_ha, rel=1e-3)


def test_given_water_bodies(spark, sf001):
    found = jobs.margin_zones_from_water(spark, sf001).collect()
    assert len(found) > 10 and all(r.area_ha > 0 for r in found)
