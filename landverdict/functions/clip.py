"""Outlines cut into the cells of a grid (numpy only).

Cutting goes by halves: an outline's cells are split in two until one is left, so
empty parts of a wide outline are dropped early.  A cell that lies wholly inside
becomes a plain rectangle.  The even-odd fill of the pieces adds up to that of the
outline.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from . import kernels as K


def half(xs, ys, ends, at: float, upper: bool):
    """The part of an outline on one side of the vertical line x = ``at``."""
    inside = xs >= at if upper else xs <= at
    if inside.all():
        return xs, ys, ends
    if not inside.any():
        return xs[:0], ys[:0], ends[:0]
    follow = np.arange(1, len(xs) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    follow[ends[ends > starts] - 1] = starts[ends > starts]
    cross = np.flatnonzero(inside != inside[follow])
    a, b = cross, follow[cross]
    # from the same end for both outlines that share an edge
    turned = (xs[a] > xs[b]) | ((xs[a] == xs[b]) & (ys[a] > ys[b]))
    a, b = np.where(turned, b, a), np.where(turned, a, b)
    meet = ys[a] + (at - xs[a]) * (ys[b] - ys[a]) / (xs[b] - xs[a])
    place = np.concatenate((np.flatnonzero(inside) * 2, cross * 2 + 1))
    order = np.argsort(place, kind="stable")
    kept = np.searchsorted(place[order], 2 * ends)
    return np.concatenate((xs[inside], np.full(len(cross), at)))[order], np.concatenate((ys[inside], meet))[order], kept[np.diff(kept, prepend=0) > 0]


def _plain(xs, ys, ends, box) -> bool | None:
    """Whether a piece fills its box or none of it; None if its outline runs through the box."""
    x0, y0, x1, y1 = K.edges(xs, ys, ends)
    border = np.zeros(len(x0), bool)
    for a, b, low, high in ((x0, x1, box[0], box[2]), (y0, y1, box[1], box[3])):
        border |= (a == b) & ((a == low) | (a == high))
    if not border.all():
        return None
    return bool(K.point_in_fill((box[0] + box[2]) / 2, (box[1] + box[3]) / 2, (x0, y0, x1, y1))[0])


def cell_pieces(xs, ys, ends, size: float, flat: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Column and row of each cell that an outline reaches, with the piece in it.

    Cells have ``size`` degrees.  With ``flat`` the outline is cut, and its pieces are
    returned, in the equal-area plane of longitude and sine of latitude.
    """
    line = (lambda row: float(K.to_area_plane(row * size))) if flat else (lambda row: row * size)
    left, right = int(np.floor(xs.min() / size)), int(np.floor(xs.max() / size)) + 1
    low, high = int(np.floor(ys.min() / size)), int(np.floor(ys.max() / size)) + 1
    waiting = [(left, low, right, high, xs, K.to_area_plane(ys) if flat else ys, np.asarray(ends, np.int64))]
    while waiting:
        left, low, right, high, xs, ys, ends = waiting.pop()
        if len(xs) < 3:
            continue
        full = None if len(xs) > 4 * (right - left + high - low) + 8 else _plain(xs, ys, ends, (left * size, line(low), right * size, line(high)))
        if full:
            for col in range(left, right):
                for row in range(low, high):
                    yield col, row, np.array([col, col + 1, col + 1, col]) * size, np.array([line(row)] * 2 + [line(row + 1)] * 2), np.array([4])
        elif full is None and right - left == high - low == 1:
            yield left, low, xs, ys, ends
        elif full is None and right - left >= high - low:
            middle = (left + right) // 2
            waiting.append((left, low, middle, high, *half(xs, ys, ends, middle * size, False)))
            waiting.append((middle, low, right, high, *half(xs, ys, ends, middle * size, True)))
        elif full is None:
            middle = (low + high) // 2
            for upper, bottom, top in ((False, low, middle), (True, middle, high)):
                y, x, e = half(ys, xs, ends, line(middle), upper)
                waiting.append((left, bottom, right, top, x, y, e))
