"""The pairwise kernels of ``kernels`` for many pairs of outlines in one call (numpy only).

An outline has some tens of vertices, so calls for single pairs cost far more than their
arithmetic.  Here the edges of a whole batch lie in flat arrays with the number of their
pair, and each step runs over all of them.  Edges that can't reach the common box of
their pair are left out first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from . import kernels as K

_BLOCK = 1 << 20  # pairs of edges, or edges in slabs, held at once
_MOST_EDGES = 256  # of a ring whose edges are compared each with each
_SURE_HA = 1e-4  # an area that rounding can't make of nothing


class Outlines(NamedTuple):
    """Edges of many outlines in the equal-area plane, outline after outline."""

    owner: np.ndarray
    x0: np.ndarray
    y0: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    rings: np.ndarray  # the first edge of each ring
    box: np.ndarray  # one column for each outline: least x and y, greatest x and y


def outlines(xs, ys, sizes, ends, ring_counts, flat: bool = False) -> Outlines:
    """Outlines from their vertices and ring ends, joined, with the number of each; ``flat`` if in the equal-area plane already."""
    ys = ys if flat else K.to_area_plane(ys)
    first = np.cumsum(sizes) - sizes
    stop = ends + np.repeat(first, ring_counts)
    start = np.concatenate(([0], stop[:-1])) if len(stop) else stop
    start, stop = start[stop > start], stop[stop > start]
    follow = np.arange(1, len(xs) + 1)
    follow[stop - 1] = start
    box = np.full((4, len(sizes)), np.nan)
    drawn = sizes > 0
    if drawn.any():
        at = first[drawn]
        box[:, drawn] = [np.minimum.reduceat(xs, at), np.minimum.reduceat(ys, at), np.maximum.reduceat(xs, at), np.maximum.reduceat(ys, at)]
    return Outlines(np.repeat(np.arange(len(sizes)), sizes), xs, ys, xs[follow], ys[follow], start, box)


def _common_box(a: Outlines, b: Outlines) -> np.ndarray:
    return np.concatenate((np.maximum(a.box[:2], b.box[:2]), np.minimum(a.box[2:], b.box[2:])))


def _matches(start: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each entry i with each of its ``count[i]`` partners from ``start[i]`` on, in blocks."""
    total, at = np.cumsum(count), 0
    while at < len(count):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + _BLOCK, side="right")))
        some = count[at:to]
        left = np.repeat(np.arange(at, to), some)
        yield left, np.arange(len(left)) - np.repeat(np.cumsum(some) - some, some) + np.repeat(start[at:to], some)
        at = to


def _spans(owner: np.ndarray, pairs: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of each pair start, and how many it has."""
    count = np.bincount(owner, minlength=pairs)
    return np.cumsum(count) - count, count


def _reaching(s: Outlines, box: np.ndarray) -> np.ndarray:
    low_x, low_y, high_x, high_y = box[:, s.owner]
    return np.flatnonzero(
        (np.maximum(s.x0, s.x1) >= low_x) & (np.minimum(s.x0, s.x1) <= high_x) & (np.maximum(s.y0, s.y1) >= low_y) & (np.minimum(s.y0, s.y1) <= high_y)
    )


def _edges_touch(a: Outlines, b: Outlines, box: np.ndarray) -> np.ndarray:
    ia, ib = _reaching(a, box), _reaching(b, box)
    hit = np.zeros(box.shape[1], bool)
    start, count = _spans(b.owner[ib], len(hit))
    ax0, ay0, ax1, ay1 = (v[ia] for v in a[1:5])
    bx0, by0, bx1, by1 = (v[ib] for v in b[1:5])
    a_low, a_high, a_left, a_right = np.minimum(ay0, ay1), np.maximum(ay0, ay1), np.minimum(ax0, ax1), np.maximum(ax0, ax1)
    b_low, b_high, b_left, b_right = np.minimum(by0, by1), np.maximum(by0, by1), np.minimum(bx0, bx1), np.maximum(bx0, bx1)
    owner = a.owner[ia]
    for i, j in _matches(start[owner], count[owner]):
        near = np.flatnonzero((a_left[i] <= b_right[j]) & (b_left[j] <= a_right[i]) & (a_low[i] <= b_high[j]) & (b_low[j] <= a_high[i]))
        i, j = i[near], j[near]
        p, q = (ax0[i], ay0[i], ax1[i], ay1[i]), (bx0[j], by0[j], bx1[j], by1[j])
        o1, o2 = K._orient(*p, *q[:2]), K._orient(*p, *q[2:])
        o3, o4 = K._orient(*q, *p[:2]), K._orient(*q, *p[2:])
        # collinear edges passed the box test, so they overlap
        hit[owner[i[((o1 * o2 <= 0) & (o3 * o4 <= 0)) | ((o1 == 0) & (o2 == 0))]]] = True
    return hit


def _ring_inside(a: Outlines, b: Outlines, asked: np.ndarray) -> np.ndarray:
    """Whether a ring of ``a`` starts inside or on ``b``, for the pairs asked for."""
    found = np.zeros(len(asked), bool)
    points = a.rings[asked[a.owner[a.rings]]]
    owner, px, py = a.owner[points], a.x0[points], a.y0[points]
    start, count = _spans(b.owner, len(asked))
    for i, j in _matches(start[owner], count[owner]):
        x, y, x0, y0, x1, y1 = px[i], py[i], b.x0[j], b.y0[j], b.x1[j], b.y1[j]
        cross = (y0 > y) != (y1 > y)
        with np.errstate(divide="ignore", invalid="ignore"):
            right = cross & (x0 + (y - y0) * (x1 - x0) / (y1 - y0) > x)
        odd = np.bincount(i[right], minlength=len(points)) % 2 == 1
        found[owner[odd]] = True
        on = (x >= np.minimum(x0, x1)) & (x <= np.maximum(x0, x1)) & (y >= np.minimum(y0, y1)) & (y <= np.maximum(y0, y1))
        found[owner[i[on & (K._orient(x0, y0, x1, y1, x, y) == 0)]]] = True
    return found


def intersect(a: Outlines, b: Outlines) -> np.ndarray:
    """Whether the outlines of each pair meet; touching edges or corners count."""
    box = _common_box(a, b)
    near = (box[0] <= box[2]) & (box[1] <= box[3])
    hit = _edges_touch(a, b, np.where(near, box, np.nan))
    hit |= _ring_inside(a, b, near & ~hit)
    return hit | _ring_inside(b, a, near & ~hit)


def _plain(s: Outlines, ring_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges with some length, and the outlines of one ring that meets itself nowhere but at its corners."""
    edge = np.flatnonzero((s.x0 != s.x1) | (s.y0 != s.y1))
    start, count = _spans(s.owner[edge], len(ring_counts))
    plain = (ring_counts == 1) & (count >= 3) & (count <= _MOST_EDGES)
    asked = edge[plain[s.owner[edge]]]
    owner, x0, y0, x1, y1 = (v[asked] for v in s[:5])
    left, right, low, high = np.minimum(x0, x1), np.maximum(x0, x1), np.minimum(y0, y1), np.maximum(y0, y1)
    start, count = _spans(owner, len(ring_counts))
    first, last = start[owner], start[owner] + count[owner]
    own = np.arange(len(owner))
    follow = np.minimum(own + 2, last)  # the next edge shares a corner
    for i, j in _matches(follow, last - follow):
        near = (left[i] <= right[j]) & (left[j] <= right[i]) & (low[i] <= high[j]) & (low[j] <= high[i])
        near &= (i != first[i]) | (j != last[i] - 1)  # so do the first and the last
        i, j = i[near], j[near]
        a, b = (x0[i], y0[i], x1[i], y1[i]), (x0[j], y0[j], x1[j], y1[j])
        apart = (K._orient(*a, *b[:2]) * K._orient(*a, *b[2:]) > 0) | (K._orient(*b, *a[:2]) * K._orient(*b, *a[2:]) > 0)
        plain[owner[i[~apart]]] = False
    return edge, plain


def measures(xs, ys, sizes, ends, ring_counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Area (ha) and area centroid (lon, lat) of each outline, as ``kernels.geometry_measures`` gives them.

    Most outlines are one ring that never meets itself, and the sum over its edges is
    exact.  The others, and those of hardly any area, take the slab sweep.
    """
    s = outlines(xs, ys, sizes, ends, ring_counts)
    edge, plain = _plain(s, ring_counts)
    owner, many = s.owner[edge], len(sizes)
    x0, y0, x1, y1 = (v[edge] - s.box[k][owner] for v, k in zip(s[1:5], (0, 1, 0, 1), strict=True))
    cross = x0 * y1 - x1 * y0
    twice = np.bincount(owner, cross, many)
    area = np.abs(twice) / 2 * K.AREA_FACTOR_M2 / 1e4
    with np.errstate(divide="ignore", invalid="ignore"):
        lon = s.box[0] + np.bincount(owner, (x0 + x1) * cross, many) / (3 * twice)
        lat = np.degrees(np.arcsin(np.clip(s.box[1] + np.bincount(owner, (y0 + y1) * cross, many) / (3 * twice), -1, 1)))
    vertex, ring = np.cumsum(sizes), np.cumsum(ring_counts)
    for k in np.flatnonzero(~(plain & (area > _SURE_HA))):
        own = slice(vertex[k] - sizes[k], vertex[k])
        area[k], lon[k], lat[k] = K.geometry_measures(xs[own], ys[own], ends[ring[k] - ring_counts[k] : ring[k]])
    return area, lon, lat


def _crossings(owner, x0, y0, x1, y1, near) -> tuple[np.ndarray, np.ndarray]:
    """Pair and height of each place where two of its edges cross, among the edges ``near``."""
    owner, x0, y0, x1, y1 = (v[near] for v in (owner, x0, y0, x1, y1))
    left, right, dx, dy = np.minimum(x0, x1), np.maximum(x0, x1), x1 - x0, y1 - y0
    last = np.searchsorted(owner, owner, side="right")
    own = np.arange(len(owner)) + 1
    pairs, heights = [owner[:0]], [y0[:0]]
    for i, j in _matches(own, last - own):
        some = np.flatnonzero((left[i] <= right[j]) & (left[j] <= right[i]) & (y0[i] <= y1[j]) & (y0[j] <= y1[i]))
        i, j = i[some], j[some]
        den = dx[i] * dy[j] - dy[i] * dx[j]
        i, j, den = i[den != 0], j[den != 0], den[den != 0]
        rx, ry = x0[j] - x0[i], y0[j] - y0[i]
        t, u = (rx * dy[j] - ry * dx[j]) / den, (rx * dy[i] - ry * dx[i]) / den
        cross = (t > 0) & (t < 1) & (u > 0) & (u < 1)
        pairs.append(owner[i[cross]])
        heights.append(y0[i[cross]] + t[cross] * dy[i[cross]])
    return np.concatenate(pairs), np.concatenate(heights)


def common_area_ha(a: Outlines, b: Outlines, meet: np.ndarray | None = None) -> np.ndarray:
    """Area in hectares that the outlines of each pair share, by the slab sweep of ``kernels``; ``meet`` if known already."""
    low_x, low_y, high_x, high_y = _common_box(a, b)
    meet = (intersect(a, b) if meet is None else meet) & (high_x > low_x) & (high_y > low_y)
    sides = []
    for s in (a, b):
        up = s.y1 >= s.y0
        edge = [s.owner, *(np.where(up, *v) for v in ((s.x0, s.x1), (s.y0, s.y1), (s.x1, s.x0), (s.y1, s.y0)))]
        own, x0, y0, x1, y1 = edge
        keep = meet[own] & (y1 > low_y[own]) & (y0 < high_y[own]) & (y0 != y1) & (np.minimum(x0, x1) <= high_x[own])
        sides.append([v[keep] for v in edge])
    is_b = np.repeat([0, 1], [len(side[0]) for side in sides])
    owner, x0, y0, x1, y1 = (np.concatenate(v) for v in zip(*sides, strict=True))
    order = np.argsort(owner, kind="stable")
    owner, x0, y0, x1, y1, is_b = (v[order] for v in (owner, x0, y0, x1, y1, is_b))

    crossed, height = _crossings(owner, x0, y0, x1, y1, np.maximum(x0, x1) >= low_x[owner])
    inner = (height > low_y[crossed]) & (height < high_y[crossed])
    # slab borders: the ends of all edges and their crossings, each height once in a pair
    pair = np.concatenate((owner, owner, crossed[inner]))
    heights = np.concatenate((np.maximum(y0, low_y[owner]), np.minimum(y1, high_y[owner]), height[inner]))
    order = np.lexsort((heights, pair))
    pair, heights = pair[order], heights[order]
    new = np.ones(len(pair), bool)
    new[1:] = (pair[1:] != pair[:-1]) | (heights[1:] != heights[:-1])
    border = np.empty(len(pair), np.int64)
    border[order] = np.cumsum(new) - 1
    pair, heights = pair[new], heights[new]
    first, last = border[: len(owner)], border[len(owner) : 2 * len(owner)]

    area = np.zeros(len(meet))
    span = np.cumsum(last - first)
    at = 0
    while at < len(owner):
        done = span[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(span, done + _BLOCK, side="right")))
        to = int(np.searchsorted(owner, owner[to - 1], side="right"))  # whole pairs
        count = last[at:to] - first[at:to]
        edge = np.repeat(np.arange(at, to), count)
        slab = np.arange(len(edge)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[at:to], count)
        middle = 0.5 * (heights[slab] + heights[slab + 1])
        x = x0[edge] + (middle - y0[edge]) * ((x1[edge] - x0[edge]) / (y1[edge] - y0[edge]))
        # edges right of the common box were left out, so its border closes each slab
        closing = np.unique(slab)
        slab, x = np.concatenate((slab, closing)), np.concatenate((x, high_x[pair[closing]]))
        side = np.concatenate((is_b[edge], np.full(len(closing), 2)))
        order = np.lexsort((x, slab))
        slab, x, side = slab[order], x[order], side[order]
        begins = np.searchsorted(slab, slab)
        inside = np.ones(len(slab), bool)
        for one in (0, 1):
            passed = np.cumsum(side == one)
            inside &= (passed - np.where(begins > 0, passed[begins - 1], 0)) % 2 == 1
        run = np.flatnonzero(inside[:-1] & (slab[:-1] == slab[1:]))
        own, slab = pair[slab[run]], slab[run]
        width = np.clip(x[run + 1], low_x[own], high_x[own]) - np.clip(x[run], low_x[own], high_x[own])
        area += np.bincount(own, width * (heights[slab + 1] - heights[slab]), len(area))
        at = to
    found = area * K.AREA_FACTOR_M2 / 1e4
    return np.where(found > K._NOISE_HA, found, 0.0)
