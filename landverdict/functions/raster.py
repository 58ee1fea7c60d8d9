"""Outlines as runs of pixels, and slopes and composites of image tiles (numpy only)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from .kernels import DEG, EARTH_RADIUS_M, edges, to_area_plane


@dataclass(frozen=True)
class PixelGrid:
    """Square pixels counted from a north-west corner, in square tiles stored row by row."""

    west: float = -62.0000005
    north: float = -7.0000005
    step: float = 0.002
    side: int = 50

    def latitude(self, row):
        """Latitude of the pixel centres of a row."""
        return self.north - self.step * (np.asarray(row) + 0.5)


def ramp(sizes):
    """0, 1, ... for each size in turn."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def pixel_runs(xs, ys, ends, grid: PixelGrid):
    """Runs of pixels whose centre lies in the even-odd fill: row, first column, columns; no run crosses a tile's edge."""
    x0, y0, x1, y1 = edges(xs, ys, ends)
    # rows whose centre is between the two latitudes, the upper one excluded, so that joined edges count once
    first = np.floor((grid.north - np.maximum(y0, y1)) / grid.step - 0.5).astype(np.int64) + 1
    last = np.floor((grid.north - np.minimum(y0, y1)) / grid.step - 0.5).astype(np.int64)
    sizes = np.maximum(last - first + 1, 0)
    edge = np.repeat(np.arange(len(sizes)), sizes)
    row = first[edge] + ramp(sizes)
    s0, s1 = to_area_plane(y0), to_area_plane(y1)
    x = x0[edge] + (to_area_plane(grid.latitude(row)) - s0[edge]) * (x1 - x0)[edge] / (s1 - s0)[edge]
    order = np.lexsort((x, row))
    row, x = row[order][::2], x[order]
    begin = np.floor((x[::2] - grid.west) / grid.step - 0.5).astype(np.int64) + 1
    end = np.ceil((x[1::2] - grid.west) / grid.step - 0.5).astype(np.int64)
    row, begin, end = row[begin < end], begin[begin < end], end[begin < end]
    tiles = (end - 1) // grid.side - begin // grid.side + 1
    part = ramp(tiles)
    row, begin, end = (np.repeat(v, tiles) for v in (row, begin, end))
    edge_of = (begin // grid.side + part) * grid.side
    begin, end = np.maximum(begin, edge_of), np.minimum(end, edge_of + grid.side)
    return row, begin, end - begin


def slopes(heights, north, south, west, east, first_row: int, grid: PixelGrid):
    """Slope in degrees of each pixel of a tile, NaN where it or one of its four neighbours has no height.

    ``north`` to ``east`` are the adjoining rows and columns of the neighbouring tiles.
    """
    wide = np.full((grid.side + 2, grid.side + 2), np.nan)
    wide[1:-1, 1:-1] = heights.reshape(grid.side, grid.side)
    wide[0, 1:-1], wide[-1, 1:-1], wide[1:-1, 0], wide[1:-1, -1] = north, south, west, east
    metres = 2 * grid.step * DEG * EARTH_RADIUS_M
    across = metres * np.cos(grid.latitude(first_row + np.arange(grid.side)) * DEG)[:, None]
    gradient = np.hypot((wide[1:-1, 2:] - wide[1:-1, :-2]) / across, (wide[2:, 1:-1] - wide[:-2, 1:-1]) / metres)
    return np.where(np.isnan(wide[1:-1, 1:-1]), np.nan, np.degrees(np.arctan(gradient))).reshape(-1)


#: scene classes without a view of the ground: no data, cloud shadow, medium and high cloud, thin cirrus, snow
HIDDEN_CLASSES = (0, 3, 8, 9, 10, 11)


def composite(red, nir, classes):
    """Median vegetation index of each pixel over the images (one row each) that show it, NaN if none does."""
    red, nir = np.asarray(red, float), np.asarray(nir, float)
    total = red + nir
    index = np.full(total.shape, np.nan)
    np.divide(nir - red, total, out=index, where=~np.isin(classes, HIDDEN_CLASSES) & (total != 0))
    index.sort(axis=0)  # NaN goes last
    seen = np.sum(~np.isnan(index), axis=0)
    middle, at = np.maximum(seen - 1, 0), np.arange(index.shape[1])
    return (index[middle // 2, at] + index[(middle + 1) // 2, at]) / 2
