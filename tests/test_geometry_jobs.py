"""Geometry jobs on landed data equal an all-pairs computation done without the cell join."""

import numpy as np
import pytest

from landverdict.functions import kernels as K
from landverdict.plans import geometry_prep as GP
from landverdict.plans import overlays as O
from landverdict.sources.landing import Landing


@pytest.fixture(scope="module")
def landing(spark, sf001):
    return Landing(spark, sf001)


@pytest.fixture(scope="module")
def parcels(landing):
    return GP.parcel_geometries(landing.parcel_register).cache()


def _shapes(df, key):
    return [(getattr(r, key), np.array(r.xs), np.array(r.ys), np.array(r.ends), (r.xmin, r.ymin, r.xmax, r.ymax)) for r in df.collect()]


def _boxes_meet(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def test_parcel_overlap_pairs_all_pairs(parcels):
    shapes = sorted(_shapes(parcels, "property_id"), key=lambda s: s[0])
    want = {}
    for i, a in enumerate(shapes):
        for b in shapes[i + 1 :]:
            if _boxes_meet(a[4], b[4]):
                area = K.intersection_area_ha(a[1], a[2], a[3], b[1], b[2], b[3])
                if area > 0:
                    want[(a[0], b[0])] = area
    got = {(r.property_id, r.other_id): r.overlap_ha for r in O.parcel_overlap_pairs(parcels).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_alert_parcel_overlay_all_pairs(landing, parcels):
    alerts = GP.alert_geometries(landing.alert_shapes)
    a_shapes = _shapes(alerts, "alert_id")
    p_shapes = _shapes(parcels, "property_id")
    want = {}
    for a in a_shapes:
        for p in p_shapes:
            if _boxes_meet(a[4], p[4]):
                area = K.intersection_area_ha(a[1], a[2], a[3], p[1], p[2], p[3])
                if area > 0:
                    want[(a[0], p[0])] = area
    crossings = alerts.sparkSession.createDataFrame([], "alert_id bigint, car_code string, overlap_area_ha double")
    got = {(r.alert_id, r.property_id): r.overlay_ha for r in O.alert_parcel_overlay(alerts, parcels, crossings).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_nearest_biome_all_pairs(landing, parcels):
    biomes = GP.biome_geometries(landing.biome_shapes)
    b_shapes = _shapes(biomes, "biome_code")
    want = {}
    for r in parcels.select("property_id", "centroid_lon", "centroid_lat").collect():
        if r.centroid_lon is None:
            continue
        best = None
        for code, xs, ys, ends, _ in b_shapes:
            d = K.distance_point_m(xs, ys, ends, r.centroid_lon, r.centroid_lat)
            if d <= 1000.0 and (best is None or (d, code) < best):
                best = (d, code)
        if best is not None:
            want[r.property_id] = best
    got = {r.property_id: (r.distance_m, r.biome_code) for r in O.nearest_biome(parcels, biomes).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][1] == want[k][1] and abs(got[k][0] - want[k][0]) < 1e-6 for k in want)
