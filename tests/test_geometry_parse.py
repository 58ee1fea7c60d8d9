import time

import numpy as np

from landverdict.functions.geometry import parse_wkt_text, wkt_to_wkb


def test_polygon_with_srid_and_third_ordinate():
    kind, problem, xs, ys, ends = parse_wkt_text("SRID=4674;POLYGON Z ((0 0 5, 1 0 5, 1 1 5, 0 1 5, 0 0 5))")
    assert kind == "POLYGON" and problem is None
    assert list(xs) == [0, 1, 1, 0, 0] and list(ends) == [5]


def test_multipolygon_with_hole_keeps_all_rings():
    text = "MULTIPOLYGON (((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1)), ((5 5, 6 5, 6 6, 5 5)))"
    kind, problem, xs, ys, ends = parse_wkt_text(text)
    assert kind == "MULTIPOLYGON" and problem is None
    assert list(ends) == [5, 10, 14]


def test_problem_classes():
    assert parse_wkt_text("POLYGON ((0 0, 1 0, 1 1") [1] == "UNPARSEABLE"
    assert parse_wkt_text("POLYGON EMPTY")[1] == "EMPTY"
    assert parse_wkt_text("POINT (1 2)")[1] == "NOT_POLYGON"
    assert parse_wkt_text("LINESTRING (1 2, 3 4)")[1] == "NOT_POLYGON"
    assert parse_wkt_text("abc")[1] == "UNPARSEABLE"
    assert parse_wkt_text(None) is None


def test_self_crossing_ring_is_polygonal():
    kind, problem, xs, ys, ends = parse_wkt_text("POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))")
    assert problem is None and np.asarray(xs).size == 5


def test_wkb_header():
    wkb = wkt_to_wkb("POLYGON ((0 0, 1 0, 1 1, 0 0))")
    assert wkb[:1] == b"\x01" and int.from_bytes(wkb[1:5], "little") == 3
    assert wkt_to_wkb("POINT (1 2)") is None


def test_geojson_text(spark):
    import json

    from pyspark.sql import functions as F

    from landverdict.functions.geometry import to_geojson

    df = spark.createDataFrame(
        [([0.0, 1.0, 1.0, 0.0, 0.0, 0.2, 0.4, 0.4, 0.2], [0.0, 0.0, 1.0, 1.0, 0.0, 0.2, 0.2, 0.4, 0.2], [5, 9])],
        "xs array<double>, ys array<double>, ends array<int>",
    ).select(F.struct("xs", "ys", "ends").alias("g"))
    doc = json.loads(df.select(to_geojson("g")).first()[0])
    assert doc["type"] == "Polygon" and len(doc["coordinates"]) == 2
    assert doc["coordinates"][1][0] == [0.2, 0.2] and len(doc["coordinates"][0]) == 5


def test_geometry_validity_classes(spark):
    from landverdict.plans.checks import classify_geometry

    df = spark.createDataFrame(
        [
            ("POLYGON ((0 0, 1 0, 1 1, 0 0))",),
            ("SRID=4674;POLYGON Z ((0 0 1, 1 0 1, 1 1 1, 0 0 1))",),
            ("POLYGON ((0 0, 1 0, 1",),
            ("POLYGON EMPTY",),
            ("POINT (1 2)",),
            # collinear along a parallel: zero area in the (lon, sin lat) plane
            ("POLYGON ((0 5, 1 5, 2 5, 0 5))",),
            (None,),
        ],
        "wkt string",
    )
    got = sorted(r.problem for r in classify_geometry(df, "wkt", "s").collect())
    assert got == ["EMPTY", "NOT_POLYGON", "UNPARSEABLE", "ZERO_AREA"]


def test_cut_off_text_is_classified_in_linear_time():
    start = time.perf_counter()
    text = "POLYGON Z ((" + ", ".join(f"-55 -12 {350 + k}" for k in range(10_000))
    assert parse_wkt_text(text)[1] == "UNPARSEABLE"
    assert time.perf_counter() - start < 2


def test_collections_are_no_polygons():
    assert parse_wkt_text("GEOMETRYCOLLECTION (POINT (1 2), LINESTRING (0 0, 1 1))")[1] == "NOT_POLYGON"
