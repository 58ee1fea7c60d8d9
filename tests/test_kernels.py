import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from landverdict.functions import kernels as K
from landverdict.functions import pairs as P

R = K.EARTH_RADIUS_M


def rect(x0, y0, x1, y1):
    return np.array([x0, x1, x1, x0, x0]), np.array([y0, y0, y1, y1, y0]), np.array([5])


def rect_ha(x0, y0, x1, y1):
    return R * R * math.radians(x1 - x0) * (math.sin(math.radians(y1)) - math.sin(math.radians(y0))) / 1e4


def test_rectangle_area_matches_closed_form():
    a = rect(-52.4, -9.93, -52.39, -9.92)
    area, lon, lat = K.geometry_measures(*a)
    assert math.isclose(area, rect_ha(-52.4, -9.93, -52.39, -9.92), rel_tol=1e-9)
    assert math.isclose(lon, -52.395, abs_tol=1e-9)


def test_intersection_of_rectangles_matches_closed_form():
    a = rect(-52.4, -9.93, -52.39, -9.92)
    b = rect(-52.395, -9.925, -52.38, -9.91)
    assert math.isclose(K.intersection_area_ha(*a, *b), rect_ha(-52.395, -9.925, -52.39, -9.92), rel_tol=1e-9)


def test_touching_rectangles_intersect_with_zero_area():
    a = rect(0, 0, 1, 1)
    b = rect(1, 0, 2, 1)
    corner = rect(1, 1, 2, 2)
    assert K.intersection_area_ha(*a, *b) == 0.0
    assert K.intersects(*a, *b)
    assert K.intersects(*a, *corner)
    assert not K.intersects(*a, *rect(1.0001, 0, 2, 1))


def test_hole_and_bowtie_even_odd():
    xs = np.array([0, 10, 10, 0, 0, 2, 4, 4, 2, 2.0])
    ys = np.array([0, 0, 10, 10, 0, 2, 2, 4, 4, 2.0])
    area, cx, cy = K.area_centroid(xs, ys, [5, 10])
    assert area == 96.0
    assert math.isclose(cx, (500 - 12) / 96)
    bow = K.area_centroid(np.array([0, 2, 2, 0, 0.0]), np.array([0, 2, 0, 2, 0.0]), [5])
    assert math.isclose(bow[0], 2.0)


def test_point_tests_and_distance():
    a = rect(0, 0, 1, 1)
    assert K.contains_point(*a, 0.5, 0.5)
    assert not K.contains_point(*a, 0.0, 0.5)  # boundary excluded
    assert K.distance_point_m(*a, 0.5, 0.5) == 0.0
    d = K.distance_point_m(*rect(-52.4, -9.93, -52.39, -9.92), -52.38, -9.925)
    assert math.isclose(d, 0.01 * math.cos(math.radians(9.925)) * R * math.pi / 180, rel_tol=1e-6)


def test_disc_area_close_to_circle():
    xs, ys, ends = K.disc(-55.0, -12.0, 50.0)
    area_m2 = K.geometry_measures(xs, ys, ends)[0] * 1e4
    assert abs(area_m2 - math.pi * 2500) / (math.pi * 2500) < 0.02


def test_union_of_overlapping_zones_counted_once():
    p = rect(0, 0, 1, 1)
    zones = [rect(0.2, 0, 0.6, 1), rect(0.4, 0, 0.8, 1)]
    assert math.isclose(K.clipped_union_area_ha(*p, zones), rect_ha(0.2, 0, 0.8, 1), rel_tol=1e-9)


def _poly(seed, n, cx, cy):
    rng = np.random.default_rng(seed)
    th = np.sort(rng.random(n)) * 2 * math.pi
    r = 0.5 + 0.5 * rng.random(n)
    xs = cx + r * np.cos(th)
    ys = cy + r * np.sin(th)
    return xs, ys, np.array([n])


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10_000), st.integers(3, 30), st.floats(-1, 1), st.floats(-1, 1))
def test_intersection_properties(seed, n, dx, dy):
    a = _poly(seed, n, 0.0, 0.0)
    b = _poly(seed + 1, n, dx, dy)
    ea = K.edges(*a)
    eb = K.edges(*b)
    box = (-3, -3, 3, 3)
    inter = K.covered_length_area([[ea], [eb]], box)
    union = K.covered_length_area([[ea, eb]], box)
    area_a = K.covered_length_area([[ea]], box)
    area_b = K.covered_length_area([[eb]], box)
    assert inter <= min(area_a, area_b) + 1e-12
    assert math.isclose(inter, K.covered_length_area([[eb], [ea]], box), abs_tol=1e-12)
    assert math.isclose(area_a + area_b, union + inter, rel_tol=1e-9, abs_tol=1e-12)
    shifted = K.covered_length_area([[K.edges(a[0] + 0.25, a[1], a[2])], [K.edges(b[0] + 0.25, b[1], b[2])]], (-3, -3, 3.5, 3))
    assert math.isclose(inter, shifted, rel_tol=1e-7, abs_tol=1e-12)


@settings(max_examples=30, deadline=None)
@given(st.integers(0, 10_000), st.integers(3, 40))
def test_simple_polygon_area_matches_shoelace(seed, n):
    rng = np.random.default_rng(seed)
    turn, far = 2 * np.pi * (np.arange(n) + rng.uniform(0, 0.9, n)) / n, rng.uniform(0.1, 1, n)  # never crosses itself
    xs, ys, ends = far * np.cos(turn), far * np.sin(turn), [n]
    shoelace = 0.5 * abs(np.sum(xs * np.roll(ys, -1) - np.roll(xs, -1) * ys))
    assert math.isclose(K.area_centroid(xs, ys, ends)[0], shoelace, rel_tol=1e-9)


def test_simplify_keeps_shape_within_tolerance():
    xs, ys, ends = _poly(7, 400, -55.0, -12.0)
    sx, sy, se = K.simplify(xs, ys, ends, 100.0)
    assert len(sx) < len(xs)
    a0 = K.geometry_measures(xs, ys, ends)[0]
    a1 = K.geometry_measures(sx, sy, se)[0]
    assert abs(a0 - a1) / a0 < 0.01


def _measured(shapes):
    joined = [np.concatenate([np.asarray(shape[k], float) for shape in shapes]) for k in (0, 1)]
    sizes, rings = (np.array([len(shape[k]) for shape in shapes]) for k in (0, 2))
    return P.measures(*joined, sizes, np.concatenate([shape[2] for shape in shapes]), rings)


def test_outlines_measured_together_agree_with_the_sweep():
    turn = np.linspace(0, 2 * np.pi, 400)
    shapes = [
        ([0, 1, 1, 0, 0], [5, 5, 6, 6, 5], [5]),
        ([0, 1, 0], [-3, -3, -2], [3]),  # open
        ([0, 2, 2, 0, 0], [0, 2, 0, 2, 0], [5]),  # crosses itself
        ([0, 1, 1, 0, 0, 1, 1, 0, 0], [0, 0, 1, 1, 0, 0, 1, 1, 0], [9]),  # drawn twice: nothing is filled
        ([0, 4, 4, 0, 0, 1, 2, 2, 1, 1], [0, 0, 4, 4, 0, 1, 1, 2, 2, 1], [5, 10]),  # with a hole
        ([0, 2, 2, 2, 0, 0], [0, 0, 3, 2, 2, 0], [6]),  # with a spike
        ([0, 1, 2, 0], [0, 0, 0, 0], [4]),  # flat
        (np.cos(turn), np.sin(turn), [400]),
    ]
    for k, (area, lon, lat) in enumerate(zip(*_measured(shapes), strict=True)):
        assert np.allclose([area, lon, lat], K.geometry_measures(*shapes[k]), rtol=1e-9, atol=1e-9, equal_nan=True), k


def test_plain_rings_need_no_sweep(monkeypatch):
    monkeypatch.setattr(K, "geometry_measures", None)
    area, lon, _ = _measured([([k, k + 1, k + 1, k, k], [5, 5, 6, 6, 5], [5]) for k in range(50)])
    assert np.allclose(area, area[0]) and np.allclose(lon, np.arange(50) + 0.5)
