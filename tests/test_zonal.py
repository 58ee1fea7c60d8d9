"""Figures from tiles equal a pixel-by-pixel computation, and a small raster worked out by hand."""

import datetime as dt
import math
import statistics

import numpy as np
import pytest

from landverdict import jobs
from landverdict.functions import kernels as K
from landverdict.functions import raster as R
from landverdict.plans import zonal as Z
from landverdict.plans.pipeline import Pipeline
from landverdict.sources.landing import table_path

GRID = R.PixelGrid()


def test_runs_hold_the_centres_inside():
    rng = np.random.default_rng(1)
    for _ in range(30):
        xs, ys = rng.uniform(-61.9, -61.6, 6), rng.uniform(-7.3, -7.0, 6)
        row, col, size = R.pixel_runs(xs, ys, [6], GRID)
        got = {(r, c + k) for r, c, n in zip(row.tolist(), col.tolist(), size.tolist(), strict=True) for k in range(n)}
        rows, cols = np.mgrid[-2:152, 48:202]
        lon, lat = GRID.west + GRID.step * (cols.ravel() + 0.5), GRID.latitude(rows.ravel())
        inside = K.point_in_fill(lon, K.to_area_plane(lat), K.edges(xs, K.to_area_plane(ys), [6]))
        assert got == set(zip(rows.ravel()[inside].tolist(), cols.ravel()[inside].tolist(), strict=True))
        assert (col // 50 == (col + size - 1) // 50).all()


def test_small_raster_by_hand(spark):
    """Two adjoining tiles rise 10 m with each column; the right one has a void and an outdated version."""
    heights = lambda first: [10 * (first + k % 50) for k in range(2500)]
    right = heights(50)
    right[0] = None
    day = dt.datetime(2025, 1, 1)
    rows = [(1, 0, 0, heights(0), day), (2, 1, 0, [9999] * 2500, day), (3, 1, 0, right, dt.datetime(2025, 2, 1))]
    tiles = spark.createDataFrame(rows, "tile_id long, tile_col long, tile_row long, heights array<long>, ingested_at timestamp")
    found = {r.tile_col: r for r in Z.terrain_layers(tiles).collect()}
    slope = lambda row: math.degrees(math.atan(20 / (0.004 * math.pi / 180 * 6_371_010 * math.cos(math.radians(-7.0000005 - 0.002 * (row + 0.5))))))
    left, right = found[0].slope, found[1].slope
    assert left[50] is None and left[1] is None  # no neighbour in the west or north
    assert left[51] == pytest.approx(slope(1)) and left[99] == pytest.approx(slope(1))  # the second lies at the seam
    assert right[50] is None and right[51] == pytest.approx(slope(1))  # below the void
    assert right[49] is None and found[1].elevation[0] is None and found[1].elevation[1] == 510


def test_composite_takes_the_median_of_clear_views():
    red, nir = [[1, 1, 0, 2], [1, 3, 0, 2], [1, 1, 5, 2]], [[3, 1, 0, 2], [1, 1, 0, 6], [9, 1, 5, 2]]
    classes = [[4, 4, 4, 8], [4, 4, 4, 4], [4, 0, 3, 11]]
    found = R.composite(red, nir, classes)
    assert found[:2].tolist() == [0.5, -0.25] and np.isnan(found[2]) and found[3] == 0.5


def test_readings_equal_a_walk_over_all_pixels(spark, sf001):
    P = Pipeline(spark, sf001)
    tiles = spark.read.parquet(table_path(sf001, "elevation_tiles")).collect()
    images = spark.read.parquet(table_path(sf001, "image_tiles")).collect()
    heights, views = {}, {}
    for tile in sorted(tiles, key=lambda t: (t.ingested_at, t.tile_id)):
        heights |= {(50 * tile.tile_row + k // 50, 50 * tile.tile_col + k % 50): h for k, h in enumerate(tile.heights)}
    end = dt.date.fromisoformat(max(image.acquired_on for image in images)) + dt.timedelta(1)
    for image in images:
        if image.cloudy_pct is not None and image.cloudy_pct < 30 and dt.date.fromisoformat(image.acquired_on) >= end - dt.timedelta(90):
            for k, (red, nir, kind) in enumerate(zip(image.red, image.nir, image.scene_class, strict=True)):
                if kind not in R.HIDDEN_CLASSES:
                    views.setdefault((50 * image.tile_row + k // 50, 50 * image.tile_col + k % 50), []).append((nir - red) / (nir + red))
    got = {r.property_id: r for r in jobs.satellite_readings_from_tiles(spark, sf001).collect()}
    shapes = {r.property_id: r for r in P.parcels.collect()}
    assert got.keys() == shapes.keys()
    zones = [K.edges(r.xs, K.to_area_plane(r.ys), r.ends) + ((r.xmin, r.ymin, r.xmax, r.ymax),) for r in P.water_zones.collect()]
    margins = {r.property_id: r for r in jobs.margin_readings_from_images(spark, sf001).collect()}
    seen = 0
    for name, shape in list(shapes.items())[::4]:
        row, col, size = R.pixel_runs(shape.xs, shape.ys, shape.ends, GRID)
        pixels = [(r, c + k) for r, c, n in zip(row.tolist(), col.tolist(), size.tolist(), strict=True) for k in range(n)]
        high = [heights[p] for p in pixels if heights.get(p) is not None]
        green = {p: statistics.median(views[p]) for p in pixels if p in views}
        assert (got[name].elevation_min, got[name].elevation_max) == ((min(high), max(high)) if high else (None, None))
        assert got[name].ndvi_mean == (pytest.approx(statistics.fmean(green.values())) if green else None)
        seen += bool(green)
        if name in margins and green:
            where = lambda p: (GRID.west + GRID.step * (p[1] + 0.5), float(GRID.latitude(p[0])))
            near = [z for z in zones if z[4][0] <= shape.xmax and z[4][2] >= shape.xmin and z[4][1] <= shape.ymax and z[4][3] >= shape.ymin]
            wet = [v for p, v in green.items() if any(K.point_in_fill(where(p)[0], K.to_area_plane(where(p)[1]), z[:4])[0] for z in near)]
            assert margins[name].app_ndvi_max == (pytest.approx(max(wet)) if wet else None)
    assert seen > 5
