import itertools

import numpy as np
from pyspark.sql import functions as F

from landverdict.functions import geometry as G
from landverdict.functions import kernels as K
from landverdict.operators import spatial as SP

SCHEMA = "id string, xs array<double>, ys array<double>, ends array<int>, xmin double, ymin double, xmax double, ymax double"


def rect_row(i, x0, y0, x1, y1):
    return (i, [x0, x1, x1, x0, x0], [y0, y0, y1, y1, y0], [5], x0, y0, x1, y1)


def shapes(spark, rects):
    return spark.createDataFrame([rect_row(*r) for r in rects], SCHEMA)


# small rectangles around cell boundaries (0.1 degree cells), negative degrees,
# shared edges, a shared corner, one large rectangle spanning many cells
LEFT = [
    ("a", -52.35, -9.95, -52.25, -9.85),
    ("b", -52.25, -9.95, -52.15, -9.85),
    ("c", -52.15, -9.85, -52.05, -9.75),
    ("d", -52.6, -10.2, -51.9, -9.6),
    ("e", -50.0, -8.0, -49.99, -7.99),
]
RIGHT = [
    ("r1", -52.3, -9.9, -52.2, -9.8),
    ("r2", -52.25, -9.85, -52.2, -9.8),
    ("r3", -52.149, -9.849, -52.1, -9.8),
    ("r4", -49.0, -8.0, -48.9, -7.9),
]


def brute_force(left, right, fn):
    out = {}
    for (i, *a), (j, *b) in itertools.product(left, right):
        ga = rect_row(i, *a)[1:4]
        gb = rect_row(j, *b)[1:4]
        out[(i, j)] = fn(*ga, *gb)
    return out


def test_overlay_join_equals_brute_force(spark):
    got = {(r.l_id, r.r_id): r.overlap_ha for r in SP.overlay_join(shapes(spark, LEFT), shapes(spark, RIGHT), "id", "id", 0.1).collect()}
    want = {k: v for k, v in brute_force(LEFT, RIGHT, K.intersection_area_ha).items() if v > 0}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9


def test_intersects_join_includes_touching_and_each_pair_once(spark):
    rows = SP.intersects_join(shapes(spark, LEFT), shapes(spark, LEFT), "id", "id", 0.1, exclude_self=True).collect()
    got = [(r.l_id, r.r_id) for r in rows]
    assert len(got) == len(set(got))
    want = {k for k, v in brute_force(LEFT, LEFT, K.intersects).items() if v and k[0] != k[1]}
    assert set(got) == want
    assert ("a", "b") in want and ("b", "c") in want  # shared edge, shared corner


def test_overlay_plan_is_an_equi_join(spark):
    plan = SP.overlay_join(shapes(spark, LEFT), shapes(spark, RIGHT), "id", "id", 0.1)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_points_strictly_inside_and_nearest(spark):
    pts = spark.createDataFrame(
        [("p1", -52.3, -9.9), ("p2", -52.25, -9.9), ("p3", -49.995, -7.995), ("p4", -49.98, -7.995)],
        "pid string, lon double, lat double",
    )
    inside = {(r.l_id, r.r_id) for r in SP.points_in_shapes(pts, shapes(spark, LEFT), "pid", "id", 0.1).collect()}
    # p2 sits on the shared edge of a and b: strictly inside neither, inside d
    assert inside == {("p1", "a"), ("p1", "d"), ("p2", "d"), ("p3", "e")}
    near = {(r.l_id, r.r_id): r.distance_m for r in SP.nearest_within(pts, shapes(spark, LEFT), "pid", "id", 2000.0, 1.0).collect()}
    assert near[("p3", "e")] == 0.0
    d4 = K.distance_point_m(*rect_row("e", -50.0, -8.0, -49.99, -7.99)[1:4], -49.98, -7.995)
    assert abs(near[("p4", "e")] - d4) < 1e-6 and 1000 < d4 < 1200


def test_envelope_filter_touching_counts(spark):
    df = shapes(spark, [("in", 0.2, 0.2, 0.4, 0.4), ("edge", 1.0, 0.2, 1.5, 0.4), ("out", 1.01, 0.2, 1.5, 0.4), ("across", 0.9, 0.9, 1.2, 1.2)])
    got = {r.id for r in SP.envelope_filter(df, (0.0, 0.0, 1.0, 1.0)).collect()}
    assert got == {"in", "edge", "across"}


def test_cell_ids_floor_for_negative_degrees(spark):
    df = spark.createDataFrame([(-0.05, -0.05, 0.05, 0.05)], "xmin double, ymin double, xmax double, ymax double")
    cells = df.select(F.explode(SP.cell_ids(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), 0.1))).collect()
    assert len(cells) == 4


def test_union_area_job_matches_kernel(spark):
    from landverdict.plans.overlays import margin_zone_union_area

    parcels = shapes(spark, [("p", 0.0, 0.0, 0.01, 0.01)]).withColumnRenamed("id", "property_id")
    zones = shapes(spark, [("z1", 0.002, -0.01, 0.006, 0.02), ("z2", 0.004, -0.01, 0.008, 0.02), ("z3", 0.5, 0.5, 0.6, 0.6)]).withColumnRenamed("id", "zone_key")
    row = margin_zone_union_area(parcels, zones).collect()[0]
    want = K.geometry_measures(np.array([0.002, 0.008, 0.008, 0.002]), np.array([0.0, 0.0, 0.01, 0.01]), [4])[0]
    assert row.zone_count == 2 and abs(row.margin_area_ha - want) < 1e-9


def test_pairs_are_not_shuffled_with_their_outlines(spark):
    for pairs in (SP.overlay_join, SP.intersects_join):
        plan = pairs(shapes(spark, LEFT), shapes(spark, RIGHT), "id", "id", 0.1)._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan[: plan.index("Exchange")]


def test_column_kernels_equal_the_single_pair_kernels(spark):
    rng = np.random.default_rng(5)
    rows = [(n, *(v for _ in "ab" for v in (rng.uniform(-55, -54, 6).tolist(), rng.uniform(-12, -11, 6).tolist(), [3, 6]))) for n in range(40)]
    rows.append((40, None, None, None, *rows[0][4:]))
    names = ("ax", "ay", "ae", "bx", "by", "be")
    df = spark.createDataFrame(rows, "n long, ax array<double>, ay array<double>, ae array<int>, bx array<double>, by array<double>, be array<int>")
    found = df.select("n", G.geometries_intersect(*names).alias("hit"), G.intersection_area_ha(*names).alias("ha"), G.meeting_area_ha(*names).alias("meeting")).orderBy("n").collect()
    for row, (_, *sides) in zip(found[:40], rows, strict=False):
        pair = [np.array(side) for side in sides]
        area = K.intersection_area_ha(*pair)
        assert row.hit == bool(K.intersects(*pair)) and abs(row.ha - area) < 1e-6
        assert (row.meeting is not None) == row.hit and abs((row.meeting or 0) - area) < 1e-6
    assert found[40].hit is None and found[40].meeting is None
