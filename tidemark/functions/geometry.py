"""Planar geometry as Spark SQL expressions over arrays of points.

A geometry is ``rings: ARRAY<ARRAY<STRUCT<x DOUBLE, y DOUBLE>>>``: one ring
of one point for a point, one ring for a line string, and shell then holes
for a polygon (rings are closed: the last point repeats the first).  The
predicates are written with higher-order array functions, so they run inside
the JVM on whatever partition holds the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM = r"[-+]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
_PT = f"{NUM} {NUM}"
# Repetitions never give back what they matched, so a ring of any length is read without recursion.
_LIST = rf"\( ?{_PT}(?: ?, ?{_PT})*+ ?\)"
POINT_RE = rf"^POINT ?\( ?{_PT} ?\)$"
LINESTRING_RE = rf"^LINESTRING ?{_LIST}$"
POLYGON_RE = rf"^POLYGON ?\( ?{_LIST}(?: ?, ?{_LIST})*+ ?\)$"

# Distance below which a point counts as lying on a segment.
ON_EDGE_TOLERANCE = 1e-9
# Rounding of distances, as a share of the coordinates they come from.
ROUNDING = 1e-14


def parse_wkt(wkt: Column) -> Column:
    """``STRUCT<valid, kind, rings>`` from WKT text (any keyword case and spacing)."""
    norm = F.upper(F.trim(F.regexp_replace(wkt, r"\s+", " ")))
    kind = (F.when(norm.rlike(POINT_RE), F.lit("point"))
            .when(norm.rlike(LINESTRING_RE), F.lit("linestring"))
            .when(norm.rlike(POLYGON_RE), F.lit("polygon")))
    bodies = F.regexp_extract_all(norm, F.lit(r"\(([^()]*)\)"), 1)
    rings = F.transform(bodies, lambda body: F.transform(
        F.split(F.trim(body), " ?, ?"),
        lambda p: F.struct(F.split(F.trim(p), " ")[0].cast("double").alias("x"),
                           F.split(F.trim(p), " ")[1].cast("double").alias("y"))))
    closed = F.forall(rings, lambda r: (F.size(r) >= 4) & (F.element_at(r, 1) == F.element_at(r, -1)))
    valid = (F.when(kind == "point", F.lit(True))
             .when(kind == "linestring", F.size(F.element_at(rings, 1)) >= 2)
             .when(kind == "polygon", closed)
             .otherwise(F.lit(False)))
    return F.struct(valid.alias("valid"), F.when(valid, kind).alias("kind"), F.when(valid, rings).alias("rings"))


def bounds(rings: Column) -> list[Column]:
    """``min_x, min_y, max_x, max_y`` over every point."""
    pts = F.flatten(rings)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return [F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
            F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y")]


def _orient(a: str, b: str, c: str) -> str:
    return f"(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def _in_box(a: str, b: str, p: str) -> str:
    return (f"({p}.x BETWEEN least({a}.x, {b}.x) AND greatest({a}.x, {b}.x) AND "
            f"{p}.y BETWEEN least({a}.y, {b}.y) AND greatest({a}.y, {b}.y))")


def _on_segment(a: str, b: str, p: str) -> str:
    length = f"sqrt(pow({b}.x - {a}.x, 2) + pow({b}.y - {a}.y, 2))"
    return f"(abs({_orient(a, b, p)}) <= {ON_EDGE_TOLERANCE} * greatest({length}, 1.0) AND {_in_box(a, b, p)})"


def _edge(ring: str, i: str) -> tuple[str, str]:
    return f"element_at({ring}, {i})", f"element_at({ring}, {i} + 1)"


def on_ring_sql(ring: str, p: str) -> str:
    """SQL: point ``p`` lies on an edge or vertex of ``ring``."""
    a, b = _edge(ring, "i")
    return f"exists(sequence(1, size({ring}) - 1), i -> {_on_segment(a, b, p)})"


def inside_ring_sql(ring: str, p: str) -> str:
    """SQL: even-odd crossing test of ``p`` against ``ring`` (boundary undefined)."""
    a, b = _edge(ring, "i")
    crosses = (f"((({a}.y > {p}.y) != ({b}.y > {p}.y)) AND "
               f"({p}.x < ({b}.x - {a}.x) * ({p}.y - {a}.y) / ({b}.y - {a}.y) + {a}.x))")
    return f"aggregate(sequence(1, size({ring}) - 1), false, (acc, i) -> acc != {crosses})"


def polygon_interior_sql(rings: str, p: str) -> str:
    """SQL: ``p`` is strictly inside the polygon (not on a boundary, not in a hole)."""
    boundary = f"exists({rings}, r -> {on_ring_sql('r', p)})"
    in_shell = inside_ring_sql(f"element_at({rings}, 1)", p)
    in_hole = f"exists(slice({rings}, 2, size({rings})), h -> {inside_ring_sql('h', p)})"
    # Few points are in the shell, so the costly test of the boundary comes last.
    return f"({in_shell} AND NOT {in_hole} AND NOT {boundary})"


def ring_edges(rings: Column) -> Column:
    """The edges of every ring, from ``x, y`` to ``to_x, to_y``, as arrays that ``strictly_inside`` tests.

    ``near`` is what the cross product of an edge and a point on it may reach by rounding.
    """
    def edge(a: Column, b: Column) -> Column:
        length = F.sqrt(F.pow(b["x"] - a["x"], 2) + F.pow(b["y"] - a["y"], 2))
        return F.struct(a["x"].alias("x"), a["y"].alias("y"), b["x"].alias("to_x"), b["y"].alias("to_y"),
                        (F.greatest(length, F.lit(1.0)) * ON_EDGE_TOLERANCE).alias("near"))

    return F.transform(rings, lambda r: F.zip_with(F.slice(r, 1, F.size(r) - 1), F.slice(r, 2, F.size(r) - 1), edge))


def strictly_inside(edges: Column, x: Column, y: Column) -> Column:
    """Whether a point is in a polygon, given by its ``ring_edges``, but not in a hole or on a boundary.

    It decides as ``polygon_interior_sql`` does. Edges are prepared once per polygon and most points
    are decided by the few edges at their height, which matters where millions of pairs are tested.
    """
    def odd_crossings(ring: Column) -> Column:
        def crossed(odd: Column, e: Column) -> Column:
            return odd != (((e["y"] > y) != (e["to_y"] > y))
                           & (x < (e["to_x"] - e["x"]) * (y - e["y"]) / (e["to_y"] - e["y"]) + e["x"]))
        return F.aggregate(ring, F.lit(False), crossed)

    def touches(e: Column) -> Column:
        return ((F.abs((e["to_x"] - e["x"]) * (y - e["y"]) - (e["to_y"] - e["y"]) * (x - e["x"])) <= e["near"])
                & x.between(F.least(e["x"], e["to_x"]), F.greatest(e["x"], e["to_x"]))
                & y.between(F.least(e["y"], e["to_y"]), F.greatest(e["y"], e["to_y"])))

    holes = F.slice(edges, 2, F.size(edges))
    return (odd_crossings(F.element_at(edges, 1)) & ~F.exists(edges, lambda ring: F.exists(ring, touches))
            & ((F.size(edges) == 1) | ~F.exists(holes, odd_crossings)))


def segments_meet_sql(p1: str, p2: str, q1: str, q2: str) -> str:
    """SQL: closed segments ``p1p2`` and ``q1q2`` share at least one point.

    Most pairs are told apart by one side of one segment and by their bounding boxes.
    """
    d1, d2 = _orient(q1, q2, p1), _orient(q1, q2, p2)
    d3, d4 = _orient(p1, p2, q1), _orient(p1, p2, q2)
    proper = (f"(if({d1} > 0, {d2} < 0, {d1} < 0 AND {d2} > 0) AND "
              f"if({d3} > 0, {d4} < 0, {d3} < 0 AND {d4} > 0))")
    boxes_meet = " AND ".join(f"least({a}.{c}, {b}.{c}) <= greatest({d}.{c}, {e}.{c})"
                              for a, b, d, e in ((p1, p2, q1, q2), (q1, q2, p1, p2)) for c in "xy")
    touch = (f"(({d1} = 0 AND {_in_box(q1, q2, p1)}) OR ({d2} = 0 AND {_in_box(q1, q2, p2)}) OR "
             f"({d3} = 0 AND {_in_box(p1, p2, q1)}) OR ({d4} = 0 AND {_in_box(p1, p2, q2)}))")
    return f"({proper} OR ({boxes_meet} AND {touch}))"


def _segments(points: str) -> str:
    """SQL: the segments of an array of points, from ``a`` to ``b``."""
    return (f"zip_with(slice({points}, 1, size({points}) - 1), slice({points}, 2, size({points}) - 1), "
            f"(a, b) -> named_struct('a', a, 'b', b))")


def line_meets_polygon_sql(line: str, rings: str) -> str:
    """SQL: a line string (``line``, an array of points) and a closed polygon share a point.

    Either some segment of the line meets some polygon edge, or the line
    lies wholly in the interior (tested with its first vertex).
    """
    meet = segments_meet_sql("s.a", "s.b", "e.a", "e.b")
    edges = f"exists({_segments(line)}, s -> exists({rings}, rg -> exists({_segments('rg')}, e -> {meet})))"
    first = f"element_at({line}, 1)"
    return f"({edges} OR {polygon_interior_sql(rings, first)})"


def grid_cells(min_x: Column, min_y: Column, max_x: Column, max_y: Column, cell: Column) -> Column:
    """Every grid cell ``(cx, cy)`` of side ``cell`` that a bounding box touches, as an array of structs."""
    xs = F.sequence(F.floor(min_x / cell), F.floor(max_x / cell))
    ys = F.sequence(F.floor(min_y / cell), F.floor(max_y / cell))
    return F.flatten(F.transform(xs, lambda cx: F.transform(
        ys, lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def polygon_edges(rings: Column) -> Column:
    """The edges of a polygon, each directed so that the polygon's inside lies to its left.

    An edge runs from ``x, y`` to ``to_x, to_y``; it has a unit direction ``ux, uy``, a ``length``
    and ``near``, the distance below which rounding can't tell a point from the edge.
    """
    def edge(a: Column, b: Column) -> Column:
        length = F.sqrt(F.pow(b["x"] - a["x"], 2) + F.pow(b["y"] - a["y"], 2))
        reach = F.greatest(*[F.abs(p[c]) for p in (a, b) for c in ("x", "y")])
        return F.struct(a["x"].alias("x"), a["y"].alias("y"), b["x"].alias("to_x"), b["y"].alias("to_y"),
                        ((b["x"] - a["x"]) / length).alias("ux"), ((b["y"] - a["y"]) / length).alias("uy"),
                        length.alias("length"), F.greatest(F.lit(ON_EDGE_TOLERANCE), reach * ROUNDING).alias("near"))

    def directed(ring: Column, number: Column) -> Column:
        start, end = F.slice(ring, 1, F.size(ring) - 1), F.slice(ring, 2, F.size(ring) - 1)
        # Areas are taken from the first point, so that far-off coordinates don't drown small rings.
        origin = F.element_at(ring, 1)
        parts = F.zip_with(start, end, lambda a, b: (a["x"] - origin["x"]) * (b["y"] - origin["y"])
                           - (b["x"] - origin["x"]) * (a["y"] - origin["y"]))
        left = F.aggregate(parts, F.lit(0.0), lambda total, part: total + part) > 0
        distinct = lambda a, b: F.when((a["x"] != b["x"]) | (a["y"] != b["y"]), edge(a, b))
        return F.when(left == (number == 0), F.zip_with(start, end, distinct)).otherwise(
            F.zip_with(end, start, distinct))

    return F.array_compact(F.flatten(F.transform(rings, directed)))


def _offset(edge: Column, x: Column, y: Column) -> Column:
    """Signed distance of a point from the line through an edge, positive to its left."""
    return edge["ux"] * (y - edge["y"]) - edge["uy"] * (x - edge["x"])


def _along(edge: Column, x: Column, y: Column) -> Column:
    """How far along an edge a point lies."""
    return edge["ux"] * (x - edge["x"]) + edge["uy"] * (y - edge["y"])


# Most sides of a convex polygon that points are compared with one by one, without functions over arrays.
SIDES = 8


def convex_sides(rings: Column) -> Column:
    """The sides of a convex polygon and ``sure``, the distance from all of them that decides; null for other polygons."""
    edges = polygon_edges(rings)
    convex = (F.size(rings) == 1) & (F.size(edges) <= SIDES) & F.forall(
        edges, lambda e: F.forall(edges, lambda corner: _offset(e, corner["x"], corner["y"]) >= -e["near"]))
    # Twice the distance within which a point counts as on the boundary, which is longer for very short edges.
    reach = F.array_max(F.transform(edges, lambda e: F.greatest(e["near"], F.lit(ON_EDGE_TOLERANCE) / e["length"]))) * 2
    sides = F.transform(edges, lambda e: F.struct(e["x"].alias("x"), e["y"].alias("y"), e["ux"].alias("ux"), e["uy"].alias("uy")))
    return F.when(convex, F.struct(sides.alias("sides"), reach.alias("sure")))


def inside_polygon(convex: Column, edges: Column, x: Column, y: Column) -> Column:
    """``strictly_inside``, with a quick answer for points clearly in or out of a convex polygon (``convex_sides``)."""
    depth = F.least(*[_offset(F.get(convex["sides"], i), x, y) for i in range(SIDES)])
    return (F.when(depth > convex["sure"], True).when(depth < -convex["sure"], False)
            .otherwise(strictly_inside(edges, x, y)))


INSIDE, OUTSIDE, SAME_SIDE, OTHER_SIDE = "inside", "outside", "same side", "other side"


def boundary_places(edges: Column, others: Column) -> Column:
    """Where the boundary of one polygon runs in relation to another, as an array of distinct places.

    Edges are split where they meet the other boundary.  Each part then lies
    wholly ``inside`` or ``outside`` the other polygon or on its boundary, with
    both insides on the ``same side`` or each on the ``other side`` of it.
    """
    def cuts(edge: Column) -> Column:
        def meeting(other: Column) -> Column:
            near = F.greatest(edge["near"], other["near"])
            first, last = _offset(other, edge["x"], edge["y"]), _offset(other, edge["to_x"], edge["to_y"])
            low, high = _offset(edge, other["x"], other["y"]), _offset(edge, other["to_x"], other["to_y"])
            crossing = (first * last < 0) & (F.least(low, high) <= near) & (F.greatest(low, high) >= -near)
            return F.array(F.when(crossing, edge["length"] * first / (first - last)),
                           F.when(F.abs(low) <= near, _along(edge, other["x"], other["y"])))

        found = F.filter(F.flatten(F.transform(others, meeting)), lambda at: (at > 0) & (at < edge["length"]))
        return F.array_sort(F.concat(F.array(F.lit(0.0), edge["length"]), found))

    def place(edge: Column, x: Column, y: Column) -> Column:
        def touches(other: Column) -> Column:
            near = F.greatest(edge["near"], other["near"])
            return (F.abs(_offset(other, x, y)) <= near) & _along(other, x, y).between(-near, other["length"] + near)

        def crossed(odd: Column, other: Column) -> Column:
            to_the_right = (_offset(other, x, y) > 0) == (other["to_y"] > other["y"])
            return odd != (((other["y"] > y) != (other["to_y"] > y)) & to_the_right)

        def side(other: Column) -> Column:
            return F.when(edge["ux"] * other["ux"] + edge["uy"] * other["uy"] > 0, SAME_SIDE).otherwise(OTHER_SIDE)

        shared = F.get(F.transform(F.filter(others, touches), side), 0)
        return F.coalesce(shared, F.when(F.aggregate(others, F.lit(False), crossed), INSIDE).otherwise(OUTSIDE))

    def places(edge: Column) -> Column:
        def parts(at: Column) -> Column:
            pairs = F.zip_with(F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at) - 1),
                               lambda a, b: F.when(b - a > 10 * edge["near"], (a + b) / 2))
            points = F.transform(F.array_compact(pairs), lambda m: F.struct(
                (edge["x"] + edge["ux"] * m).alias("x"), (edge["y"] + edge["uy"] * m).alias("y")))
            return F.transform(points, lambda p: place(edge, p["x"], p["y"]))

        return F.flatten(F.transform(F.array(cuts(edge)), parts))

    return F.array_distinct(F.flatten(F.transform(edges, places)))


def partly_overlap(places_a: Column, places_b: Column) -> Column:
    """Whether two polygons share area and each has area of its own, from the places of both boundaries.

    A boundary that runs inside the other polygon has shared area on one side
    and area of the other polygon alone on its other side.
    """
    a_inside, b_inside = F.array_contains(places_a, INSIDE), F.array_contains(places_b, INSIDE)
    apart = F.array_contains(places_a, OTHER_SIDE)
    shared = a_inside | b_inside | F.array_contains(places_a, SAME_SIDE)
    only_a = F.array_contains(places_a, OUTSIDE) | b_inside | apart
    only_b = F.array_contains(places_b, OUTSIDE) | a_inside | apart
    return shared & only_a & only_b
