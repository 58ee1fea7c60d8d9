"""Geometry columns: WKT parsing, measures and pairwise kernels as Arrow UDFs.

A parsed geometry is a struct column (see ``GEOMETRY``) holding all vertices
of all rings in flat ``xs``/``ys`` arrays plus ring end offsets, filled
even-odd.  Flat double arrays reach the vectorised UDFs as numpy arrays, and
the bounding box is plain doubles so cell keys and box filters stay native
Spark expressions.

Text rules: a leading ``SRID=n;`` is dropped, a third (or fourth) ordinate is
ignored, only POLYGON and MULTIPOLYGON are polygonal.  Problems are
classified as UNPARSEABLE, EMPTY, NOT_POLYGON or ZERO_AREA.
"""

from __future__ import annotations

import math
import re
import struct as pystruct

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from . import kernels as K
from . import pairs as P

GEOMETRY = StructType(
    [
        StructField("kind", StringType()),
        StructField("problem", StringType()),
        StructField("polygonal", BooleanType()),
        StructField("xs", ArrayType(DoubleType())),
        StructField("ys", ArrayType(DoubleType())),
        StructField("ends", ArrayType(IntegerType())),
        StructField("xmin", DoubleType()),
        StructField("ymin", DoubleType()),
        StructField("xmax", DoubleType()),
        StructField("ymax", DoubleType()),
        StructField("area_ha", DoubleType()),
        StructField("centroid_lon", DoubleType()),
        StructField("centroid_lat", DoubleType()),
    ]
)

def _once(udf):
    """Evaluate a costly UDF exactly once where it is placed.

    Flagged non-deterministic, the optimizer neither copies it into a
    pushed-down filter nor inlines it twice when projections collapse.
    """
    return udf.asNondeterministic()


_NUM = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"
_PT = rf"{_NUM}(?:\s+{_NUM}){{1,3}}"
_RING = rf"\(\s*{_PT}(?:\s*,\s*{_PT})*\s*\)"
_POLY = rf"\(\s*{_RING}(?:\s*,\s*{_RING})*\s*\)"
_MPOLY = rf"\(\s*{_POLY}(?:\s*,\s*{_POLY})*\s*\)"
_POLY_RE = re.compile(_POLY)
_MPOLY_RE = re.compile(_MPOLY)
_HEAD_RE = re.compile(r"^\s*(?:SRID=\d+\s*;)?\s*([A-Za-z]+)\s*(ZM|Z|M)?\s*(.*?)\s*$", re.S | re.I)
_OTHER_BODY_RE = re.compile(r"^\((?:[\s\d.,()eE+-])*\)$")
_COLLECTION_RE = re.compile(r"^\([\sA-Za-z\d.,()+-]*\)$")
_RING_TEXT_RE = re.compile(r"\(([^()]*)\)")
_OTHER_KINDS = {"POINT", "LINESTRING", "MULTIPOINT", "MULTILINESTRING", "GEOMETRYCOLLECTION", "TRIANGLE", "TIN"}


def _ring_coords(text: str):
    pts = text.split(",")
    dims = len(pts[0].split())
    vals = np.array(text.replace(",", " ").split(), dtype=float)
    if vals.size == dims * len(pts):
        vals = vals.reshape(-1, dims)
        return vals[:, 0], vals[:, 1]
    xy = np.array([p.split()[:2] for p in pts], dtype=float)
    return xy[:, 0], xy[:, 1]


def text_body(text):
    """The coordinates of a WKT string, with their outer parentheses."""
    return _HEAD_RE.match(text).group(3)


def parse_wkt_text(text):
    """Parse one WKT string to (kind, problem, xs, ys, ends); xs None unless polygonal."""
    if text is None:
        return None
    m = _HEAD_RE.match(text)
    if not m:
        return ("", "UNPARSEABLE", None, None, None)
    kind, body = m.group(1).upper(), m.group(3)
    if body.upper() == "EMPTY":
        return (kind, "EMPTY", None, None, None)
    if kind in ("POLYGON", "MULTIPOLYGON"):
        pattern = _POLY_RE if kind == "POLYGON" else _MPOLY_RE
        if not pattern.fullmatch(body):
            return (kind, "UNPARSEABLE", None, None, None)
        xs, ys, ends = [], [], []
        n = 0
        for ring in _RING_TEXT_RE.findall(body):
            rx, ry = _ring_coords(ring)
            xs.append(rx)
            ys.append(ry)
            n += rx.size
            ends.append(n)
        return (kind, None, np.concatenate(xs), np.concatenate(ys), np.array(ends, dtype=np.int32))
    if kind == "GEOMETRYCOLLECTION" and _COLLECTION_RE.match(body) and body.count("(") == body.count(")"):
        return (kind, "NOT_POLYGON", None, None, None)
    if kind in _OTHER_KINDS and _OTHER_BODY_RE.match(body) and body.count("(") == body.count(")"):
        return (kind, "NOT_POLYGON", None, None, None)
    return (kind, "UNPARSEABLE", None, None, None)


def _geometry_row(kind, problem, xs, ys, ends, area, clon, clat):
    if not area > 0:
        problem = "ZERO_AREA"
        clon = clat = None
    return (
        kind,
        problem,
        True,
        xs,
        ys,
        ends,
        float(xs.min()),
        float(ys.min()),
        float(xs.max()),
        float(ys.max()),
        float(area),
        clon,
        clat,
    )


_GEOM_FIELDS = [f.name for f in GEOMETRY.fields]


def _frame(parsed: list) -> pd.DataFrame:
    """Geometry rows of (kind, problem, xs, ys, ends) or None, all outlines measured in one go."""
    drawn = [shape for shape in parsed if shape is not None and shape[2] is not None]
    sizes, rings = (np.array([len(shape[k]) for shape in drawn], np.int64) for k in (2, 4))
    found = P.measures(_joined([s[2] for s in drawn], float), _joined([s[3] for s in drawn], float), sizes, _joined([s[4] for s in drawn], np.int64), rings)
    measured = zip(*(values.tolist() for values in found), strict=True)
    nothing = (None,) * len(_GEOM_FIELDS)
    rows = []
    for shape in parsed:
        if shape is None:
            rows.append(nothing)
        elif shape[2] is None:
            rows.append((*shape[:2], False, *nothing[3:]))
        else:
            rows.append(_geometry_row(*shape, *next(measured)))
    return pd.DataFrame(rows, columns=_GEOM_FIELDS)


@pandas_udf(GEOMETRY)
def _parse_wkt_udf(wkt: pd.Series) -> pd.DataFrame:
    return _frame([parse_wkt_text(text) for text in wkt])


_parse_wkt_udf = _once(_parse_wkt_udf)


def parse_wkt(wkt: Column) -> Column:
    """WKT text column to the geometry struct (null text gives a null struct)."""
    return _parse_wkt_udf(wkt)


def geometry_fields(prefix: str = "g") -> list[Column]:
    """Flat columns xs, ys, ends, xmin..ymax from a geometry struct column."""
    return [F.col(f"{prefix}.{n}").alias(n) for n in ("xs", "ys", "ends", "xmin", "ymin", "xmax", "ymax")]


def _joined(arrays: list, kind: type) -> np.ndarray:
    return np.concatenate(arrays).astype(kind, copy=False) if arrays else np.empty(0, kind)


def _outlines(xs: pd.Series, ys: pd.Series, ends: pd.Series) -> P.Outlines:
    """All outlines of a column, null ones without edges."""
    size = lambda column: np.fromiter((0 if part is None else len(part) for part in column), np.int64, len(column))
    drawn = lambda column, kind: _joined([part for part in column if part is not None], kind)
    return P.outlines(drawn(xs, float), drawn(ys, float), size(xs), drawn(ends, np.int64), size(ends))


def _missing(a: pd.Series, b: pd.Series) -> np.ndarray:
    return (a.isna() | b.isna()).to_numpy()


@pandas_udf(DoubleType())
def intersection_area_ha(ax: pd.Series, ay: pd.Series, ae: pd.Series, bx: pd.Series, by: pd.Series, be: pd.Series) -> pd.Series:
    """Area (ha) of the intersection of two geometries, per row."""
    return pd.Series(np.where(_missing(ax, bx), np.nan, P.common_area_ha(_outlines(ax, ay, ae), _outlines(bx, by, be))))


intersection_area_ha = _once(intersection_area_ha)


@pandas_udf(DoubleType())
def meeting_area_ha(ax: pd.Series, ay: pd.Series, ae: pd.Series, bx: pd.Series, by: pd.Series, be: pd.Series) -> pd.Series:
    """Area (ha) of the intersection, 0 where two geometries only touch and null where they don't meet."""
    a, b = _outlines(ax, ay, ae), _outlines(bx, by, be)
    meet = P.intersect(a, b)
    return pd.Series(P.common_area_ha(a, b, meet), dtype="Float64").mask(~meet)


meeting_area_ha = _once(meeting_area_ha)


@pandas_udf(BooleanType())
def geometries_intersect(ax: pd.Series, ay: pd.Series, ae: pd.Series, bx: pd.Series, by: pd.Series, be: pd.Series) -> pd.Series:
    """Closed intersection test (touching counts), per row."""
    return pd.Series(P.intersect(_outlines(ax, ay, ae), _outlines(bx, by, be)), dtype="boolean").mask(_missing(ax, bx))


geometries_intersect = _once(geometries_intersect)


@pandas_udf(DoubleType())
def point_distance_m(xs: pd.Series, ys: pd.Series, ends: pd.Series, px: pd.Series, py: pd.Series) -> pd.Series:
    """Metres from a point to a filled geometry, 0 inside."""
    out = np.empty(len(xs))
    for i, (a, b, c, x, y) in enumerate(zip(xs, ys, ends, px, py)):
        out[i] = K.distance_point_m(a, b, c, x, y) if a is not None else np.nan
    return pd.Series(out)


point_distance_m = _once(point_distance_m)


@pandas_udf(BooleanType())
def point_strictly_inside(xs: pd.Series, ys: pd.Series, ends: pd.Series, px: pd.Series, py: pd.Series) -> pd.Series:
    """Strict containment (boundary excluded) of a point in a filled geometry."""
    return pd.Series(
        [bool(K.contains_point(a, b, c, x, y)) if a is not None else None for a, b, c, x, y in zip(xs, ys, ends, px, py)],
        dtype="object",
    )


point_strictly_inside = _once(point_strictly_inside)


@pandas_udf(GEOMETRY)
def _disc_udf(lon: pd.Series, lat: pd.Series, radius: pd.Series) -> pd.DataFrame:
    rows = []
    for x, y, r in zip(lon, lat, radius):
        if x is None or y is None or pd.isna(x) or pd.isna(y):
            rows.append(None)
            continue
        xs, ys, ends = K.disc(float(x), float(y), float(r))
        rows.append(("POLYGON", None, xs, ys, ends.astype(np.int32)))
    return _frame(rows)


_disc_udf = _once(_disc_udf)


def disc_geometry(lon: Column, lat: Column, radius_m: float) -> Column:
    """A 32-sided polygon approximating a disc of ``radius_m`` around a point."""
    return _disc_udf(lon, lat, F.lit(float(radius_m)))


@pandas_udf(GEOMETRY)
def _simplify_udf(xs: pd.Series, ys: pd.Series, ends: pd.Series, tol: pd.Series) -> pd.DataFrame:
    rows = []
    for a, b, c, t in zip(xs, ys, ends, tol):
        if a is None:
            rows.append(None)
            continue
        sx, sy, se = K.simplify(a, b, c, float(t))
        rows.append(("POLYGON", None, sx, sy, np.asarray(se, dtype=np.int32)))
    return _frame(rows)


_simplify_udf = _once(_simplify_udf)


def simplify_geometry(prefix: str, tolerance_m: float) -> Column:
    """Douglas-Peucker simplification of a geometry struct column by metres."""
    return _simplify_udf(F.col(f"{prefix}.xs"), F.col(f"{prefix}.ys"), F.col(f"{prefix}.ends"), F.lit(float(tolerance_m)))


def _wkb_polygon(rings) -> bytes:
    parts = [pystruct.pack("<BII", 1, 3, len(rings))]
    for rx, ry in rings:
        parts.append(pystruct.pack("<I", rx.size))
        parts.append(np.column_stack([rx, ry]).astype("<f8").tobytes())
    return b"".join(parts)


def wkt_to_wkb(text):
    """ISO WKB (little-endian, 2-D) of a polygonal WKT: parts, rings and vertices as they stand, open rings left open."""
    parsed = parse_wkt_text(text)
    if parsed is None or parsed[2] is None:
        return None
    m = _HEAD_RE.match(text)
    kind, body = m.group(1).upper(), m.group(3)
    if kind == "POLYGON":
        return _wkb_polygon([_ring_coords(r) for r in _RING_TEXT_RE.findall(body)])
    polys = re.findall(r"\(\s*(\([^()]*\)(?:\s*,\s*\([^()]*\))*)\s*\)", body)
    out = [pystruct.pack("<BII", 1, 6, len(polys))]
    for p in polys:
        out.append(_wkb_polygon([_ring_coords(r) for r in _RING_TEXT_RE.findall(p)]))
    return b"".join(out)


@pandas_udf(BinaryType())
def wkb_from_wkt(wkt: pd.Series) -> pd.Series:
    """Polygonal WKT to WKB bytes (null when not polygonal)."""
    return pd.Series([wkt_to_wkb(t) for t in wkt], dtype="object")


wkb_from_wkt = _once(wkb_from_wkt)


def degrees_for_metres(metres: float, lat_abs_max: float = 85.0) -> tuple[float, float]:
    """(dlon, dlat) degrees covering ``metres`` at any latitude up to ``lat_abs_max``."""
    dlat = metres / K.EARTH_RADIUS_M / K.DEG
    return dlat / math.cos(lat_abs_max * K.DEG), dlat


def disc_area_check(radius_m: float) -> float:
    """Area (ha) of the disc polygon used for a point buffer."""
    xs, ys, ends = K.disc(0.0, 0.0, radius_m)
    return K.geometry_measures(xs, ys, ends)[0]


def to_geojson(prefix: str = "g") -> Column:
    """GeoJSON text of a geometry struct: one Polygon whose rings are all rings (even-odd).

    Built with native array functions (no UDF); an empty or null geometry gives null.
    """
    xs, ys, ends = F.col(f"{prefix}.xs"), F.col(f"{prefix}.ys"), F.col(f"{prefix}.ends")
    starts = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
    rings = F.transform(
        F.arrays_zip(starts.alias("s"), ends.alias("e")),
        lambda r: F.transform(
            F.sequence(r["s"] + 1, r["e"]), lambda k: F.array(F.element_at(xs, k), F.element_at(ys, k))
        ),
    )
    doc = F.struct(F.lit("Polygon").alias("type"), rings.alias("coordinates"))
    return F.when(F.size(xs) > 0, F.to_json(doc))
