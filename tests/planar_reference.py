"""Plain-Python area of overlap between polygons with holes, a reference for the SQL version.

Rings are lists of ``[x, y]`` pairs, closed (last equals first); the first
ring is the shell and the others are holes inside it.  The intersection area
of two rings is computed by Sutherland-Hodgman clipping, which needs the
clipping ring to be convex; holes are handled by inclusion-exclusion.
"""

from __future__ import annotations

# Relative area below which an intersection counts as empty.
AREA_TOLERANCE = 1e-9


def _open(ring):
    pts = [(float(p[0]), float(p[1])) for p in ring]
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts = pts[:-1]
    return pts


def signed_area(pts) -> float:
    n = len(pts)
    return 0.5 * sum(pts[i][0] * pts[(i + 1) % n][1] - pts[(i + 1) % n][0] * pts[i][1] for i in range(n))


def is_convex(pts) -> bool:
    n = len(pts)
    sign = 0
    for i in range(n):
        (ax, ay), (bx, by), (cx, cy) = pts[i], pts[(i + 1) % n], pts[(i + 2) % n]
        cross = (bx - ax) * (cy - by) - (by - ay) * (cx - bx)
        if cross != 0:
            s = 1 if cross > 0 else -1
            if sign and s != sign:
                return False
            sign = s
    return True


def _clip(subject, clipper):
    """Part of ``subject`` inside the convex, counter-clockwise ``clipper``."""
    out = list(subject)
    m = len(clipper)
    for k in range(m):
        if not out:
            break
        (ax, ay), (bx, by) = clipper[k], clipper[(k + 1) % m]

        def side(p):
            return (bx - ax) * (p[1] - ay) - (by - ay) * (p[0] - ax)

        src, out = out, []
        for i, cur in enumerate(src):
            prev = src[i - 1]
            sc, sp = side(cur), side(prev)
            if sc >= 0:
                if sp < 0:
                    t = sp / (sp - sc)
                    out.append((prev[0] + t * (cur[0] - prev[0]), prev[1] + t * (cur[1] - prev[1])))
                out.append(cur)
            elif sp >= 0:
                t = sp / (sp - sc)
                out.append((prev[0] + t * (cur[0] - prev[0]), prev[1] + t * (cur[1] - prev[1])))
    return out


def ring_overlap_area(p, q) -> float | None:
    """Area shared by two simple rings; None when neither is convex."""
    if is_convex(q):
        subject, clipper = p, q
    elif is_convex(p):
        subject, clipper = q, p
    else:
        return None
    if signed_area(clipper) < 0:
        clipper = clipper[::-1]
    piece = _clip(subject, clipper)
    return abs(signed_area(piece)) if len(piece) >= 3 else 0.0


def polygon_area(rings) -> float:
    shell, holes = _open(rings[0]), [_open(h) for h in rings[1:]]
    return abs(signed_area(shell)) - sum(abs(signed_area(h)) for h in holes)


def overlap_area(a, b) -> float | None:
    """Area of ``a`` ∩ ``b`` for polygons with holes (holes disjoint and inside their shell)."""
    ra, rb = [_open(r) for r in a], [_open(r) for r in b]
    total = 0.0
    for i, x in enumerate(ra):
        for j, y in enumerate(rb):
            area = ring_overlap_area(x, y)
            if area is None:
                return None
            total += area if (i == 0) == (j == 0) else -area
    return total


def polygons_overlap(a, b) -> bool | None:
    """Interiors share area and each polygon has area outside the other."""
    if a is None or b is None:
        return None
    a, b = [list(r) for r in a], [list(r) for r in b]
    shared = overlap_area(a, b)
    if shared is None:
        return None
    area_a, area_b = polygon_area(a), polygon_area(b)
    eps = AREA_TOLERANCE * max(area_a, area_b, 1.0)
    return shared > eps and shared < area_a - eps and shared < area_b - eps

