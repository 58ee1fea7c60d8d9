"""Exact planar geometry kernels on flat vertex arrays (numpy only).

A geometry is three arrays: ``xs`` and ``ys`` hold every vertex of every
ring, ``ends`` holds the exclusive end offset of each ring.  Filling is
even-odd over all rings, so holes, multipolygons and self-crossing rings are
one case.  Every ring is closed implicitly (last vertex back to first).

Areas use the slab sweep: split the plane into horizontal slabs at every
vertex height and at every height where two edges cross.  Inside one slab no
two edges cross, so the covered length along a horizontal line is linear in
y and the midpoint rule integrates it exactly.

These functions run inside Arrow-batched pandas UDFs, one call per row or
per candidate pair that Spark has already joined and partitioned.
"""

from __future__ import annotations

import math

import numpy as np

EARTH_RADIUS_M = 6_371_010.0
DEG = math.pi / 180.0
# planar area in (lon degrees, sin latitude) times this gives square metres
AREA_FACTOR_M2 = EARTH_RADIUS_M * EARTH_RADIUS_M * DEG

_PAIR_CHUNK = 512
_NOISE_HA = 1e-9  # what rounding can leave of outlines that only touch


def edges(xs, ys, ends):
    """Edges (x0, y0, x1, y1) of all rings, each ring closed implicitly."""
    xs = np.asarray(xs, dtype=float)
    ys = np.asarray(ys, dtype=float)
    ends = np.asarray(ends, dtype=np.int64)
    n = xs.shape[0]
    if n == 0:
        e = np.empty(0)
        return e, e, e, e
    nxt = np.arange(1, n + 1)
    starts = np.concatenate(([0], ends[:-1]))
    valid = ends > starts
    nxt[ends[valid] - 1] = starts[valid]
    return xs, ys, xs[nxt], ys[nxt]


def _band_edges(e, ylo, yhi, xhi=None):
    """Edges that can cross a horizontal line strictly inside (ylo, yhi)."""
    x0, y0, x1, y1 = e
    keep = (np.maximum(y0, y1) > ylo) & (np.minimum(y0, y1) < yhi) & (y0 != y1)
    if xhi is not None:
        keep &= np.minimum(x0, x1) <= xhi
    x0, y0, x1, y1 = x0[keep], y0[keep], x1[keep], y1[keep]
    # from the lower end up, so that an edge shared by two outlines is computed alike for both
    down = y0 > y1
    return np.where(down, x1, x0), np.where(down, y1, y0), np.where(down, x0, x1), np.where(down, y0, y1)


def _crossing_heights(e, ylo, yhi):
    """Heights inside (ylo, yhi) where two of the given edges cross.

    Edges are sorted by their lower y so each chunk is only compared with
    edges whose y-range can overlap it.
    """
    x0, y0, x1, y1 = e
    n = x0.shape[0]
    if n < 2:
        return np.empty(0)
    ey_lo = np.minimum(y0, y1)
    order = np.argsort(ey_lo, kind="stable")
    x0, y0, x1, y1, ey_lo = x0[order], y0[order], x1[order], y1[order], ey_lo[order]
    ey_hi = np.maximum(y0, y1)
    ex_lo = np.minimum(x0, x1)
    ex_hi = np.maximum(x0, x1)
    dx = x1 - x0
    dy = y1 - y0
    out = []
    for a in range(0, n, _PAIR_CHUNK):
        b = min(n, a + _PAIR_CHUNK)
        jend = int(np.searchsorted(ey_lo, ey_hi[a:b].max(), side="right"))
        i = slice(a, b)
        j = slice(a, jend)
        box = (
            (ex_lo[i, None] <= ex_hi[None, j])
            & (ex_lo[None, j] <= ex_hi[i, None])
            & (ey_lo[None, j] <= ey_hi[i, None])
            & (ey_lo[i, None] <= ey_hi[None, j])
        )
        box &= np.arange(a, b)[:, None] < np.arange(a, jend)[None, :]
        ii, jj = np.nonzero(box)
        if ii.size == 0:
            continue
        ii = ii + a
        jj = jj + a
        den = dx[ii] * dy[jj] - dy[ii] * dx[jj]
        ok = den != 0
        ii, jj, den = ii[ok], jj[ok], den[ok]
        rx = x0[jj] - x0[ii]
        ry = y0[jj] - y0[ii]
        t = (rx * dy[jj] - ry * dx[jj]) / den
        u = (rx * dy[ii] - ry * dx[ii]) / den
        hit = (t > 0) & (t < 1) & (u > 0) & (u < 1)
        if hit.any():
            yc = y0[ii[hit]] + t[hit] * dy[ii[hit]]
            out.append(yc[(yc > ylo) & (yc < yhi)])
    if not out:
        return np.empty(0)
    return np.concatenate(out)


def _slabs(edge_sets, ylo, yhi):
    """Slab boundaries covering (ylo, yhi) for the union of edge sets."""
    ys = [np.array([ylo, yhi])]
    for x0, y0, x1, y1 in edge_sets:
        for v in (y0, y1):
            ys.append(v[(v > ylo) & (v < yhi)])
    allx0 = np.concatenate([e[0] for e in edge_sets])
    ally0 = np.concatenate([e[1] for e in edge_sets])
    allx1 = np.concatenate([e[2] for e in edge_sets])
    ally1 = np.concatenate([e[3] for e in edge_sets])
    ys.append(_crossing_heights((allx0, ally0, allx1, ally1), ylo, yhi))
    b = np.unique(np.concatenate(ys))
    return b[:-1], b[1:]


def _sparse_crossings(e, lo, hi):
    """(slab index, edge index, x at slab mid) for every edge spanning a slab.

    Slab boundaries include every vertex height, so an edge spans a
    contiguous run of whole slabs.
    """
    x0, y0, x1, y1 = e
    s0 = np.searchsorted(lo, np.minimum(y0, y1), side="left")
    s1 = np.searchsorted(hi, np.maximum(y0, y1), side="right")
    cnt = np.maximum(s1 - s0, 0)
    total = int(cnt.sum())
    if total == 0:
        z = np.empty(0, dtype=np.int64)
        return z, z, np.empty(0)
    eidx = np.repeat(np.arange(x0.shape[0]), cnt)
    first = np.repeat(np.cumsum(cnt) - cnt, cnt)
    sidx = np.arange(total) - first + np.repeat(s0, cnt)
    mid = 0.5 * (lo[sidx] + hi[sidx])
    x = x0[eidx] + (mid - y0[eidx]) * ((x1 - x0) / (y1 - y0))[eidx]
    return sidx, eidx, x


def _segment_sum_by_slab(slab, vals, nslabs):
    return np.bincount(slab, weights=vals, minlength=nslabs)


def covered_length_area(groups, box):
    """Area of the region inside ALL groups, a group being the union of its members.

    ``groups`` is a list of lists of edge tuples; each member is filled
    even-odd on its own.  ``box`` = (xlo, ylo, xhi, yhi) bounds the region.
    """
    xlo, ylo, xhi, yhi = box
    # a box of zero width or height (shapes meeting along a line) holds no area
    if not (xhi > xlo and yhi > ylo):
        return 0.0
    members = []
    for g, group in enumerate(groups):
        for e in group:
            members.append((g, _band_edges(e, ylo, yhi, xhi)))
    if any(m[1][0].size == 0 for m in members if len(groups[m[0]]) == 1):
        return 0.0
    edge_sets = [m[1] for m in members if m[1][0].size]
    if not edge_sets:
        return 0.0
    lo, hi = _slabs(edge_sets, ylo, yhi)
    ns = lo.size
    sl, xl, lab = [], [], []
    for k, (_, e) in enumerate(members):
        if e[0].size:
            s, _, x = _sparse_crossings(e, lo, hi)
            sl.append(s)
            xl.append(x)
            lab.append(np.full(s.size, k))
    # a sentinel at xhi closes a region whose right edges were dropped
    sl.append(np.arange(ns))
    xl.append(np.full(ns, float(xhi)))
    lab.append(np.full(ns, -1))
    slab = np.concatenate(sl)
    x = np.concatenate(xl)
    lab = np.concatenate(lab)
    order = np.lexsort((x, slab))
    slab, x, lab = slab[order], x[order], lab[order]
    # first position of each slab, to restart running counts per slab
    starts = np.searchsorted(slab, np.arange(ns), side="left")
    start_of = starts[slab]
    ngroups = len(groups)
    group_count = np.zeros(slab.size, dtype=np.int64)
    for g in range(ngroups):
        inside_g = np.zeros(slab.size, dtype=bool)
        for k, (mg, e) in enumerate(members):
            if mg != g or e[0].size == 0:
                continue
            c = np.cumsum(lab == k)
            before = np.where(start_of > 0, c[start_of - 1], 0)
            inside_g |= (c - before) % 2 == 1
        group_count += inside_g
    inside = group_count == ngroups
    same = slab[:-1] == slab[1:]
    seg = np.clip(x[1:], xlo, xhi) - np.clip(x[:-1], xlo, xhi)
    seg = np.where(inside[:-1] & same, seg, 0.0)
    length = _segment_sum_by_slab(slab[:-1], seg, ns)
    return float(np.sum(length * (hi - lo)))


def area_centroid(xs, ys, ends):
    """Even-odd area and area centroid of one geometry in its own plane."""
    e = edges(xs, ys, ends)
    if e[0].size < 3:
        return 0.0, math.nan, math.nan
    ylo, yhi = float(np.min(ys)), float(np.max(ys))
    if not yhi > ylo:
        return 0.0, math.nan, math.nan
    e = _band_edges(e, ylo, yhi)
    lo, hi = _slabs([e], ylo, yhi)
    ns = lo.size
    x0, y0, x1, y1 = e
    slab, eidx, x = _sparse_crossings(e, lo, hi)
    order = np.lexsort((x, slab))
    slab, eidx, x = slab[order], eidx[order], x[order]
    starts = np.searchsorted(slab, np.arange(ns), side="left")
    rank = np.arange(slab.size) - starts[slab]
    pair = (rank % 2 == 0)[:-1] & (slab[:-1] == slab[1:])
    sl = slab[:-1][pair]
    el, er = eidx[:-1][pair], eidx[1:][pair]
    slope = (x1 - x0) / (y1 - y0)
    y_lo, y_hi = lo[sl], hi[sl]
    y_m = 0.5 * (y_lo + y_hi)
    h = y_hi - y_lo

    def at(idx, y):
        return x0[idx] + (y - y0[idx]) * slope[idx]

    xl0, xr0 = at(el, y_lo), at(er, y_lo)
    xl1, xr1 = at(el, y_hi), at(er, y_hi)
    xlm, xrm = x[:-1][pair], x[1:][pair]
    w0, w1, wm = xr0 - xl0, xr1 - xl1, xrm - xlm
    area = float(np.sum(wm * h))
    if area <= 0:
        return 0.0, math.nan, math.nan

    def fx(a, b):
        return 0.5 * (b * b - a * a)

    sx = float(np.sum((fx(xl0, xr0) + 4 * fx(xlm, xrm) + fx(xl1, xr1)) * h) / 6.0)
    sy = float(np.sum((y_lo * w0 + 4 * y_m * wm + y_hi * w1) * h) / 6.0)
    return area, sx / area, sy / area


def to_area_plane(ys_deg):
    """Latitude degrees to the equal-area plane ordinate sin(latitude)."""
    return np.sin(np.asarray(ys_deg, dtype=float) * DEG)


def geometry_measures(xs, ys, ends):
    """Area (ha) and area centroid (lon, lat degrees) on the sphere."""
    a, cx, cy = area_centroid(xs, to_area_plane(ys), ends)
    if a <= 0:
        return 0.0, math.nan, math.nan
    return a * AREA_FACTOR_M2 / 1e4, cx, math.degrees(math.asin(max(-1.0, min(1.0, cy))))


def _bbox(xs, ys):
    return float(np.min(xs)), float(np.min(ys)), float(np.max(xs)), float(np.max(ys))


def intersection_area_ha(ax, ay, aends, bx, by, bends):
    """Area (ha) of the even-odd fill of A intersected with that of B."""
    if len(ax) == 0 or len(bx) == 0:
        return 0.0
    ay_s, by_s = to_area_plane(ay), to_area_plane(by)
    a_box, b_box = _bbox(ax, ay_s), _bbox(bx, by_s)
    box = (max(a_box[0], b_box[0]), max(a_box[1], b_box[1]), min(a_box[2], b_box[2]), min(a_box[3], b_box[3]))
    return _hectares(covered_length_area([[edges(ax, ay_s, aends)], [edges(bx, by_s, bends)]], box))


def clipped_union_area_ha(px, py, pends, zones):
    """Area (ha) of P intersected with the union of zones, overlaps counted once.

    ``zones`` is a list of (xs, ys, ends).
    """
    if len(px) == 0 or not zones:
        return 0.0
    py_s = to_area_plane(py)
    p_box = _bbox(px, py_s)
    members = []
    zx_lo, zy_lo, zx_hi, zy_hi = math.inf, math.inf, -math.inf, -math.inf
    for zx, zy, zends in zones:
        if len(zx) == 0:
            continue
        zy_s = to_area_plane(zy)
        b = _bbox(zx, zy_s)
        zx_lo, zy_lo = min(zx_lo, b[0]), min(zy_lo, b[1])
        zx_hi, zy_hi = max(zx_hi, b[2]), max(zy_hi, b[3])
        members.append(edges(zx, zy_s, zends))
    if not members:
        return 0.0
    box = (max(p_box[0], zx_lo), max(p_box[1], zy_lo), min(p_box[2], zx_hi), min(p_box[3], zy_hi))
    return _hectares(covered_length_area([[edges(px, py_s, pends)], members], box))


def _hectares(area):
    """An area of the equal-area plane in hectares; 0 if it is no more than rounding leaves."""
    found = area * AREA_FACTOR_M2 / 1e4
    return found if found > _NOISE_HA else 0.0


def common_area_ha(groups):
    """Area (ha) inside all groups, each the union of outlines (xs, ys, ends) in the equal-area plane."""
    if not all(groups):
        return 0.0
    boxes = [[_bbox(xs, ys) for xs, ys, _ in group] for group in groups]
    low = [max(min(box[k] for box in group) for group in boxes) for k in (0, 1)]
    high = [min(max(box[k] for box in group) for group in boxes) for k in (2, 3)]
    return _hectares(covered_length_area([[edges(*shape) for shape in group] for group in groups], (*low, *high)))


def _orient(ax, ay, bx, by, cx, cy):
    return np.sign((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_touch(ea, eb):
    """True if any edge of ``ea`` meets any edge of ``eb`` (closed segments)."""
    ax0, ay0, ax1, ay1 = ea
    bx0, by0, bx1, by1 = eb
    n = ax0.shape[0]
    if n == 0 or bx0.shape[0] == 0:
        return False
    b_xlo, b_xhi = np.minimum(bx0, bx1), np.maximum(bx0, bx1)
    b_ylo, b_yhi = np.minimum(by0, by1), np.maximum(by0, by1)
    for a in range(0, n, _PAIR_CHUNK):
        s = slice(a, min(n, a + _PAIR_CHUNK))
        p0x, p0y, p1x, p1y = ax0[s, None], ay0[s, None], ax1[s, None], ay1[s, None]
        box = (
            (np.minimum(p0x, p1x) <= b_xhi)
            & (b_xlo <= np.maximum(p0x, p1x))
            & (np.minimum(p0y, p1y) <= b_yhi)
            & (b_ylo <= np.maximum(p0y, p1y))
        )
        ii, jj = np.nonzero(box)
        if ii.size == 0:
            continue
        px0, py0, px1, py1 = ax0[a + ii], ay0[a + ii], ax1[a + ii], ay1[a + ii]
        qx0, qy0, qx1, qy1 = bx0[jj], by0[jj], bx1[jj], by1[jj]
        o1 = _orient(px0, py0, px1, py1, qx0, qy0)
        o2 = _orient(px0, py0, px1, py1, qx1, qy1)
        o3 = _orient(qx0, qy0, qx1, qy1, px0, py0)
        o4 = _orient(qx0, qy0, qx1, qy1, px1, py1)
        # collinear pairs already passed the box test, so they overlap
        hit = ((o1 * o2 <= 0) & (o3 * o4 <= 0)) | ((o1 == 0) & (o2 == 0))
        if hit.any():
            return True
    return False


def point_in_fill(px, py, e, strict=True):
    """Even-odd point-in-polygon test for many points against one edge set.

    With ``strict`` a point on the boundary is outside, otherwise inside.
    """
    x0, y0, x1, y1 = e
    px = np.atleast_1d(np.asarray(px, dtype=float))[:, None]
    py = np.atleast_1d(np.asarray(py, dtype=float))[:, None]
    cross = (y0[None, :] > py) != (y1[None, :] > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xc = x0[None, :] + (py - y0[None, :]) * (x1 - x0)[None, :] / (y1 - y0)[None, :]
    inside = (np.sum(cross & (xc > px), axis=1) % 2) == 1
    on_edge = (
        (_orient(x0[None, :], y0[None, :], x1[None, :], y1[None, :], px, py) == 0)
        & (px >= np.minimum(x0, x1)[None, :])
        & (px <= np.maximum(x0, x1)[None, :])
        & (py >= np.minimum(y0, y1)[None, :])
        & (py <= np.maximum(y0, y1)[None, :])
    ).any(axis=1)
    if strict:
        return inside & ~on_edge
    return inside | on_edge


def _ring_starts(ends):
    ends = np.asarray(ends, dtype=np.int64)
    starts = np.concatenate(([0], ends[:-1]))
    return starts[ends > starts]


def intersects(ax, ay, aends, bx, by, bends):
    """Closed intersection test in the plane of areas: touching edges or corners count."""
    if len(ax) == 0 or len(bx) == 0:
        return False
    ax, ay, bx, by = (np.asarray(v, dtype=float) for v in (ax, ay, bx, by))
    if ax.min() > bx.max() or bx.min() > ax.max() or ay.min() > by.max() or by.min() > ay.max():
        return False
    ay, by = to_area_plane(ay), to_area_plane(by)
    ea, eb = edges(ax, ay, aends), edges(bx, by, bends)
    if segments_touch(ea, eb):
        return True
    sa = _ring_starts(aends)
    if point_in_fill(ax[sa], ay[sa], eb, strict=False).any():
        return True
    sb = _ring_starts(bends)
    return bool(point_in_fill(bx[sb], by[sb], ea, strict=False).any())


def contains_point(xs, ys, ends, px, py):
    """Strict containment of one point (boundary excluded), edges straight in the plane of areas."""
    if len(xs) == 0:
        return False
    return bool(point_in_fill([px], to_area_plane([py]), edges(xs, to_area_plane(ys), ends), strict=True)[0])


def distance_point_m(xs, ys, ends, px, py):
    """Metres from a point to the filled geometry (0 inside or on the boundary).

    Uses a local equirectangular plane at the point, accurate to well under a
    metre at the kilometre scale this is used for.
    """
    if len(xs) == 0:
        return math.nan
    e = edges(xs, ys, ends)
    if point_in_fill([px], [py], e, strict=False)[0]:
        return 0.0
    k = math.cos(py * DEG)
    x0, y0, x1, y1 = e
    ux0, uy0 = (x0 - px) * k, y0 - py
    ux1, uy1 = (x1 - px) * k, y1 - py
    dx, dy = ux1 - ux0, uy1 - uy0
    ll = dx * dx + dy * dy
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.where(ll > 0, -(ux0 * dx + uy0 * dy) / ll, 0.0)
    t = np.clip(t, 0.0, 1.0)
    cx, cy = ux0 + t * dx, uy0 + t * dy
    return float(np.sqrt(np.min(cx * cx + cy * cy)) * DEG * EARTH_RADIUS_M)


def disc(lon, lat, radius_m, sides=32):
    """Regular polygon of ``sides`` vertices approximating a disc (degrees)."""
    th = np.arange(sides) * (2 * math.pi / sides)
    dlat = radius_m / EARTH_RADIUS_M / DEG
    dlon = dlat / max(math.cos(lat * DEG), 1e-12)
    xs = lon + dlon * np.cos(th)
    ys = lat + dlat * np.sin(th)
    return np.append(xs, xs[0]), np.append(ys, ys[0]), np.array([sides + 1])


def simplify(xs, ys, ends, tolerance_m):
    """Douglas-Peucker per ring in a local metric plane; rings keep ≥ 4 points."""
    xs = np.asarray(xs, dtype=float)
    ys = np.asarray(ys, dtype=float)
    if xs.size == 0:
        return xs, ys, np.asarray(ends, dtype=np.int64)
    k = math.cos(float(np.mean(ys)) * DEG)
    out_x, out_y, out_e = [], [], []
    starts = np.concatenate(([0], np.asarray(ends[:-1], dtype=np.int64)))
    for s, t in zip(starts, ends):
        rx, ry = xs[s:t], ys[s:t]
        if rx.size <= 4:
            keep = np.ones(rx.size, dtype=bool)
        else:
            mx = rx * k * DEG * EARTH_RADIUS_M
            my = ry * DEG * EARTH_RADIUS_M
            keep = np.zeros(rx.size, dtype=bool)
            keep[0] = keep[-1] = True
            stack = [(0, rx.size - 1)]
            while stack:
                i, j = stack.pop()
                if j <= i + 1:
                    continue
                dx, dy = mx[j] - mx[i], my[j] - my[i]
                ll = math.hypot(dx, dy)
                seg = slice(i + 1, j)
                if ll == 0:
                    d = np.hypot(mx[seg] - mx[i], my[seg] - my[i])
                else:
                    d = np.abs(dx * (my[seg] - my[i]) - dy * (mx[seg] - mx[i])) / ll
                m = int(np.argmax(d))
                if d[m] > tolerance_m:
                    keep[i + 1 + m] = True
                    stack.append((i, i + 1 + m))
                    stack.append((i + 1 + m, j))
            if keep.sum() < 4:
                # keep the farthest points so the ring stays a polygon
                idx = np.argsort(-np.hypot(mx - mx[0], my - my[0]))[:2]
                keep[idx] = True
        out_x.append(rx[keep])
        out_y.append(ry[keep])
        out_e.append(int(keep.sum()))
    return np.concatenate(out_x), np.concatenate(out_y), np.cumsum(out_e)
