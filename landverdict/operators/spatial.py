"""Spatial joins as equi-joins on grid cells.

Catalyst has no spatial join: a bare box or distance predicate plans as a
nested-loop join.  Every spatial join here is therefore

1. explode each side's bounding box into the grid cells it covers,
2. equi-join on the cell id (hash join; AQE splits skewed cells),
3. keep pairs whose boxes meet, and emit each pair once: only in the cell
   holding the corner (max xmin, max ymin) of the two boxes, which both
   boxes cover, so no extra ``distinct`` shuffle is needed,
4. carry the vertex arrays with each cell row and run the exact numpy
   kernel on the joined pairs where they arise.  Pairs can far outnumber the
   shapes, so they are never shuffled.

Cell size is a parameter: fine cells for parcel-sized shapes, coarse cells
when one side is biome-sized, so the exploded row count stays bounded by
``box area / cell²`` on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.kernels import DEG, EARTH_RADIUS_M

BOX = ("xmin", "ymin", "xmax", "ymax")
_Y_SPAN = 1 << 22  # cell ids: cx * 2^22 + cy; |cy| stays far below 2^21 for cells ≥ 0.001°


def cell_ids(xmin: Column, ymin: Column, xmax: Column, ymax: Column, size: float) -> Column:
    """Array of cell ids covering a box (floor-based, correct for negative degrees)."""
    x0, x1 = F.floor(xmin / size), F.floor(xmax / size)
    y0, y1 = F.floor(ymin / size), F.floor(ymax / size)
    return F.flatten(
        F.transform(
            F.sequence(x0, x1),
            lambda cx: F.transform(F.sequence(y0, y1), lambda cy: cx * F.lit(_Y_SPAN) + cy),
        )
    )


def grow_box(df: DataFrame, metres: float) -> DataFrame:
    """Widen xmin..ymax by ``metres`` (longitude scaled by the box's widest latitude)."""
    if not metres:
        return df
    dlat = metres / EARTH_RADIUS_M / DEG
    lat = F.least(F.greatest(F.abs("ymin"), F.abs("ymax")) + F.lit(dlat), F.lit(89.0))
    dlon = F.lit(dlat) / F.cos(F.radians(lat))
    return (
        df.withColumn("xmin", F.col("xmin") - dlon)
        .withColumn("xmax", F.col("xmax") + dlon)
        .withColumn("ymin", F.col("ymin") - F.lit(dlat))
        .withColumn("ymax", F.col("ymax") + F.lit(dlat))
    )


def spread(df: DataFrame) -> DataFrame:
    """Round-robin rows over ``spark.sql.shuffle.partitions`` tasks before a CPU-heavy UDF.

    Outlines are small rows whose cost is the exact kernel, so
    size-based partition coalescing would otherwise pack them into a few
    tasks; an explicit partition count is left alone by AQE and scales with
    the cluster's own shuffle setting.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


SHAPE = ("xs", "ys", "ends")


def _side(df: DataFrame, key: str, side: str, carry: tuple = ()) -> DataFrame:
    cols = [F.col(key).alias(f"{side}_id")]
    cols += [F.col(c).alias(f"{side}_{c}") for c in BOX]
    cols += [F.col(c).alias(f"{side}_{c}") for c in carry]
    return df.select(*cols).filter(F.col(f"{side}_xmin").isNotNull() & ~F.isnan(f"{side}_xmin"))


def _cell_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, cell_deg: float,
               grow_right_m: float = 0.0, left_carry: tuple = (), right_carry: tuple = ()) -> DataFrame:
    """Pairs whose boxes meet (closed), once each, carrying the requested columns.

    The cells are dealt over ``spark.sql.shuffle.partitions`` tasks: an explicit count is
    left alone by AQE, which would pack small rows with costly kernels into a few tasks.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    l = _side(left, left_key, "l", left_carry)
    r = _side(grow_box(right, grow_right_m), right_key, "r", right_carry)
    lc = l.withColumn("cell", F.explode(cell_ids(*[F.col(f"l_{c}") for c in BOX], cell_deg)))
    rc = r.withColumn("cell", F.explode(cell_ids(*[F.col(f"r_{c}") for c in BOX], cell_deg)))
    px = F.greatest("l_xmin", "r_xmin")
    py = F.greatest("l_ymin", "r_ymin")
    ref_cell = F.floor(px / cell_deg) * F.lit(_Y_SPAN) + F.floor(py / cell_deg)
    return lc.repartition(tasks, "cell").join(rc.repartition(tasks, "cell"), "cell").filter(
        (F.col("l_xmin") <= F.col("r_xmax"))
        & (F.col("r_xmin") <= F.col("l_xmax"))
        & (F.col("l_ymin") <= F.col("r_ymax"))
        & (F.col("r_ymin") <= F.col("l_ymax"))
        & (ref_cell == F.col("cell"))
    )


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    cell_deg: float,
    grow_right_m: float = 0.0,
) -> DataFrame:
    """(l_id, r_id) pairs whose boxes meet (closed), each pair once.

    ``grow_right_m`` widens the right boxes first (distance joins).
    """
    return _cell_join(left, right, left_key, right_key, cell_deg, grow_right_m).select("l_id", "r_id")


def shape_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    cell_deg: float,
    left_extra: tuple = (),
    right_extra: tuple = (),
    exclude_self: bool = False,
) -> DataFrame:
    """Candidate pairs with both shapes (``l_xs``... ``r_ends``) carried through the cell join.

    Shapes travel with their cell rows instead of being joined back by id:
    one shuffle per side instead of three, at the price of repeating a
    shape once per cell it covers (a few for parcel-sized shapes at fine
    cells; biome-sized shapes use coarse cells).
    """
    pairs = _cell_join(left, right, left_key, right_key, cell_deg,
                       left_carry=SHAPE + tuple(left_extra), right_carry=SHAPE + tuple(right_extra))
    if exclude_self:
        pairs = pairs.filter(F.col("l_id") != F.col("r_id"))
    return pairs


def _extras(left_extra, right_extra):
    return [F.col(f"l_{c}") for c in left_extra] + [F.col(f"r_{c}") for c in right_extra]


def overlay_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    cell_deg: float,
    min_area_ha: float | None = 0.0,
    exclude_self: bool = False,
    left_extra: tuple = (),
    right_extra: tuple = (),
) -> DataFrame:
    """(l_id, r_id, overlap_ha) for shape pairs with intersection area > ``min_area_ha``.

    Both sides need ``xs, ys, ends`` and the box columns.  With
    ``min_area_ha=None`` every candidate pair is returned with its area.
    ``left_extra``/``right_extra`` columns ride along as ``l_<name>``/``r_<name>``.
    """
    shaped = shape_pairs(left, right, left_key, right_key, cell_deg, left_extra, right_extra, exclude_self=exclude_self)
    out = shaped.select(
        "l_id",
        "r_id",
        *_extras(left_extra, right_extra),
        G.intersection_area_ha("l_xs", "l_ys", "l_ends", "r_xs", "r_ys", "r_ends").alias("overlap_ha"),
    )
    if min_area_ha is not None:
        out = out.filter(F.col("overlap_ha") > min_area_ha)
    return out


def intersects_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    cell_deg: float,
    exclude_self: bool = False,
    with_area: bool = False,
    left_extra: tuple = (),
    right_extra: tuple = (),
) -> DataFrame:
    """(l_id, r_id[, overlap_ha]) for shape pairs that intersect, touching included."""
    shaped = shape_pairs(left, right, left_key, right_key, cell_deg, left_extra, right_extra, exclude_self=exclude_self)
    outlines = ("l_xs", "l_ys", "l_ends", "r_xs", "r_ys", "r_ends")
    cols = [F.col("l_id"), F.col("r_id"), *_extras(left_extra, right_extra)]
    if with_area:
        return shaped.select(*cols, G.meeting_area_ha(*outlines).alias("overlap_ha")).filter("overlap_ha is not null")
    return shaped.filter(G.geometries_intersect(*outlines)).select(*cols)


def points_box(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Give points a degenerate box so they can enter a cell join."""
    return (
        points.withColumn("xmin", F.col(lon))
        .withColumn("xmax", F.col(lon))
        .withColumn("ymin", F.col(lat))
        .withColumn("ymax", F.col(lat))
    )


def _point_pairs(points, shapes, point_key, shape_key, cell_deg, lon, lat, grow_m=0.0, right_extra=()):
    pts = points_box(points.select(point_key, F.col(lon).alias("p_lon"), F.col(lat).alias("p_lat")), "p_lon", "p_lat")
    pairs = _cell_join(pts, shapes, point_key, shape_key, cell_deg, grow_right_m=grow_m,
                       left_carry=("p_lon", "p_lat"), right_carry=SHAPE + tuple(right_extra))
    return pairs


def nearest_within(
    points: DataFrame,
    shapes: DataFrame,
    point_key: str,
    shape_key: str,
    max_m: float,
    cell_deg: float,
    lon: str = "lon",
    lat: str = "lat",
    right_extra: tuple = (),
) -> DataFrame:
    """(l_id, r_id, distance_m) for every shape within ``max_m`` of a point (0 inside)."""
    pairs = _point_pairs(points, shapes, point_key, shape_key, cell_deg, lon, lat, grow_m=max_m, right_extra=right_extra)
    d = pairs.select(
        "l_id", "r_id", *_extras((), right_extra),
        G.point_distance_m("r_xs", "r_ys", "r_ends", "l_p_lon", "l_p_lat").alias("distance_m"),
    )
    return d.filter(F.col("distance_m") <= max_m)


def points_in_shapes(
    points: DataFrame,
    shapes: DataFrame,
    point_key: str,
    shape_key: str,
    cell_deg: float,
    lon: str = "lon",
    lat: str = "lat",
) -> DataFrame:
    """(l_id, r_id) for every shape strictly containing a point (boundary excluded)."""
    pairs = _point_pairs(points, shapes, point_key, shape_key, cell_deg, lon, lat)
    return pairs.filter(G.point_strictly_inside("r_xs", "r_ys", "r_ends", "l_p_lon", "l_p_lat")).select("l_id", "r_id")


def envelope_filter(shapes: DataFrame, envelope: tuple) -> DataFrame:
    """Shapes whose filled outline meets a closed lon/lat envelope.

    The box test is plain comparisons (pushed into a stored table's scan);
    only shapes whose box straddles the envelope edge run the exact test,
    with the envelope passed as literal arrays, so no join is needed.
    """
    xmin, ymin, xmax, ymax = envelope
    box_meets = (F.col("xmin") <= xmax) & (F.col("xmax") >= xmin) & (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin)
    box_inside = (F.col("xmin") >= xmin) & (F.col("xmax") <= xmax) & (F.col("ymin") >= ymin) & (F.col("ymax") <= ymax)
    env_xs = F.array(*[F.lit(float(v)) for v in (xmin, xmax, xmax, xmin, xmin)])
    env_ys = F.array(*[F.lit(float(v)) for v in (ymin, ymin, ymax, ymax, ymin)])
    env_ends = F.array(F.lit(5))
    exact = G.geometries_intersect(F.col("xs"), F.col("ys"), F.col("ends"), env_xs, env_ys, env_ends)
    boxed = shapes.filter(box_meets)
    return boxed.filter(box_inside).unionByName(boxed.filter(~box_inside).filter(exact))
