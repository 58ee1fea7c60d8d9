"""Areas summed over grid cells equal those of whole outlines; figures on squares are worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from landverdict.functions import kernels as K
from landverdict.functions.clip import cell_pieces
from landverdict.operators import pieces as PC
from landverdict.plans import breaches as BR
from landverdict.plans import overlays as O

SHAPE = "xs array<double>, ys array<double>, ends array<int>"


def _square(x, y, size):
    east, north = x + size, y + size
    return [float(v) for v in (x, east, east, x)], [float(v) for v in (y, y, north, north)], [4]


def _hectares(x, y, width, height):
    band = math.sin(math.radians(y + height)) - math.sin(math.radians(y))
    return math.radians(width) * band * 6_371_010**2 / 1e4


def test_pieces_add_up_to_the_outline():
    rng = np.random.default_rng(0)
    for count in (3, 5, 9):
        for _ in range(20):
            xs, ys = rng.uniform(-55.4, -54.9, count), rng.uniform(-12.3, -11.9, count)
            whole = K.geometry_measures(xs, ys, [count])[0]
            parts = [K.common_area_ha([[piece]]) for _, _, *piece in cell_pieces(xs, ys, [count], 0.1)]
            assert sum(parts) == pytest.approx(whole, rel=1e-9)


def test_a_stray_vertex_gives_few_cells():
    assert len(list(cell_pieces(np.array([-55.0, -55.01, 0.0]), np.array([-12.0, -12.01, 0.0]), [3], 0.1))) < 1000


def test_shared_sloping_edges_share_no_area():
    rng = np.random.default_rng(8)
    for _ in range(300):
        a, b = rng.uniform(-55.2, -55, 2), rng.uniform(-12.2, -12, 2)
        left, right = (a[0] - 0.3, a[1]), (a[0] + 0.3, a[1])
        one, other = np.array([a, b, left]), np.array([b, a, right])
        side = lambda p, a=a, b=b: (b[0] - a[0]) * (p[1] - a[1]) > (b[1] - a[1]) * (p[0] - a[0])
        if side(left) != side(right):
            assert K.intersection_area_ha(*one.T, [3], *other.T, [3]) == 0


def test_only_pieces_whose_boxes_meet_are_measured(spark):
    farms = [(n, *_square(-55.099 + 0.01 * (n % 9), -12.099 + 0.01 * (n // 9), 0.004)) for n in range(81)]
    left, right = (spark.createDataFrame(farms, f"{key} long, {SHAPE}") for key in "ab")
    pairs = PC.piece_pairs(left, right, ["a"], ["b"], 0.1)
    assert sorted((r.a, r.b) for r in pairs.collect()) == [(n, n) for n in range(81)]
    near = PC.pieces_near(PC.cut_to_cells(right, ["b"], 0.1), PC.cut_to_cells(left, ["a"], 0.1), "a")
    assert sorted(r.a for r in near.collect()) == list(range(81))


def test_overlap_areas_equal_whole_outlines(spark):
    rng = np.random.default_rng(2)
    shapes = [(n, rng.uniform(-55.3, -55, 6).tolist(), rng.uniform(-12.3, -12, 6).tolist(), [3, 6]) for n in range(24)]
    left = spark.createDataFrame(shapes[:12], f"a long, {SHAPE}")
    right = spark.createDataFrame(shapes[12:], f"b long, {SHAPE}")
    got = {(r.a, r.b): r.overlap_ha for r in PC.overlap_areas(left, right, ["a"], ["b"], 0.1).collect()}
    want = {(a[0], b[0]): K.intersection_area_ha(*map(np.array, (*a[1:], *b[1:]))) for a in shapes[:12] for b in shapes[12:]}
    assert got == {pair: pytest.approx(area, rel=1e-6, abs=1e-6) for pair, area in want.items() if area > 0}


def test_margins_count_once(spark):
    parcels = spark.createDataFrame([("p", *_square(-55.05, -12.05, 0.1)), ("q", *_square(-50, -12, 0.1))], f"property_id string, {SHAPE}")
    zones = [("a", *_square(-55.05, -12.05, 0.06)), ("b", *_square(-55.05, -12.05, 0.06)), ("c", *_square(-55.15, -12.05, 0.1)), ("d", *_square(-55.01, -12.05, 0.06))]
    found = O.margin_zone_union_area(parcels, spark.createDataFrame(zones, f"zone_key string, {SHAPE}")).collect()
    assert [(r.property_id, r.zone_count) for r in found] == [("p", 3)]  # the third zone only touches
    assert found[0].margin_area_ha == pytest.approx(_hectares(-55.05, -12.05, 0.1, 0.06), rel=1e-9)


def test_reserve_rate_of_the_covering_biome(spark):
    rows = [("west", 10.0, *_square(-55.3, -12, 0.1)), ("even", 10.0, *_square(-55.05, -12, 0.1)), ("out", 10.0, *_square(-54.9, -12, 0.1))]
    parcels = spark.createDataFrame([(*r[:2], _hectares(-55, -12, 0.1, 0.1), *r[2:]) for r in rows], f"property_id string, area_ha double, geometry_area_ha double, {SHAPE}")
    biomes = [("2", "AMAZÔNIA", *_square(-56, -12.5, 1)), ("1", "CERRADO", [-55.0, -54.9, -54.9, -55.0], [-12.5, -12.5, -11.5, -11.5], [4])]
    found = {r.property_id: r for r in O.reserve_rate_by_overlap(parcels, spark.createDataFrame(biomes, f"biome_code string, biome_name string, {SHAPE}")).collect()}
    assert (found["west"].biome_name, found["west"].required_rl_ha) == ("AMAZÔNIA", 8.0)
    assert (found["even"].biome_code, found["even"].legal_reserve_perc) == ("1", 0.35)  # a tie
    assert tuple(found["out"])[1:] == (None, None, 0.0, None, None)


def test_clearing_inside_embargoes(spark):
    day = dt.date
    alerts = spark.createDataFrame([(1, day(2020, 1, 2), *_square(-55, -12, 0.02)), (2, day(2010, 1, 1), *_square(-55, -12, 0.02)), (3, day(2020, 1, 2), *_square(-54, -12, 0.02))], f"alert_id long, detection_date date, {SHAPE}")
    embargoes = [
        ("a", "7", day(2015, 1, 1), True, "POLYGON", *_square(-55, -12, 0.01)), ("b", None, day(2012, 1, 1), True, "POLYGON", *_square(-55, -12, 0.01)),
        ("c", "5", day(2020, 1, 2), True, "POLYGON", *_square(-55, -12, 0.02)), ("d", "5", day(2012, 1, 1), False, "POLYGON", *_square(-55, -12, 0.02)),
        ("e", "5", None, True, "POLYGON", *_square(-55, -12, 0.02)), ("f", "5", day(2012, 1, 1), True, "POINT_BUFFER", *_square(-55, -12, 0.02)),
    ]
    table = spark.createDataFrame(embargoes, f"embargo_key string, tax_id string, embargo_date date, is_active_embargo boolean, geom_source string, {SHAPE}")
    found = BR.deforestation_inside_embargo(alerts, table).collect()
    assert [tuple(r) for r in found] == [(1, day(2020, 1, 2), pytest.approx(_hectares(-55, -12, 0.01, 0.01)), 2, day(2012, 1, 1), ["7"])]


def test_redrawn_parcels(spark):
    text = lambda x, size: f"POLYGON (({x} -12, {x + size} -12, {x + size} -11.98, {x} -11.98, {x} -12))"
    load = lambda n: dt.datetime(2024, n, 1)
    rows = [("A", 1.0, text(-55.04, 0.04), load(1)), (" a", None, text(-55.06, 0.04), load(2)), ("A", 1.0, text(-55.02, 0.02), load(3)), ("B", 1.0, text(-53, 0.02), load(1)), ("B", 1.0, text(-53, 0.04), load(2)), ("C", 1.0, "x", load(2)), ("C", 1.0, text(-52, 1), load(1))]
    register = spark.createDataFrame(rows, "cod_imovel string, num_area double, wkt_geom string, ingested_at timestamp")
    register = register.selectExpr("*", *[f"cast(null as string) as {c}" for c in ("mod_fiscal", "ind_status", "des_condic", "ind_tipo", "municipio", "cod_estado", "file_hash", "source_filename")])
    embargoes = spark.createDataFrame([("e", True, "POLYGON", *_square(-55.05, -12, 0.02))] * 2, f"embargo_key string, is_active_embargo boolean, geom_source string, {SHAPE}")
    alerts = spark.createDataFrame([(1, dt.date(2008, 7, 22), *_square(-55.01, -12, 0.02)), (2, dt.date(2008, 7, 21), *_square(-55.06, -12, 0.02))], f"alert_id long, detection_date date, {SHAPE}")
    found = [tuple(r) for r in BR.redrawn_parcels(register, embargoes, alerts).collect()]
    assert found == [("A", pytest.approx(_hectares(-55.06, -12, 0.04, 0.02)), pytest.approx(_hectares(-55.05, -12, 0.02, 0.02)), 0.0)]
