"""Spatial predicates against brute-force geometry, on built shapes and on the tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import physical_plan
from tests.planar_reference import polygons_overlap
from tidemark.functions import geometry
from tidemark.operators import spatial
from tidemark.plans import spatial as plans


def _features(spark, items):
    return spark.createDataFrame([(i, layer, wkt) for i, (layer, wkt) in enumerate(items, start=1)],
                                 "feature_id bigint, layer string, wkt string")


def test_wkt_parsing(spark):
    items = [("zone", "polygon((0 0,10 0,10 10,0 10,0 0),(2 2, 4 2, 4 4, 2 4, 2 2))"),
             ("route", " LINESTRING (1 1, 2 2)\n"), ("lot", "POINT(3 4)"), ("zone", "POLYGON ((0 0, 1 0, 1 1, 0 0)"),
             ("zone", "POLYGON ((0 0, 1 0, 1 1, 0 1))"), ("zone", "POLYGON EMPTY"), ("zone", None),
             ("route", "LINESTRING (1 1)")]
    got = {r.feature_id: r for r in spatial.geometry_table(_features(spark, items)).collect()}
    assert got[1].kind == "polygon" and len(got[1].rings) == 2 and (got[1].min_x, got[1].max_y) == (0.0, 10.0)
    assert got[2].kind == "linestring" and got[3].kind == "point" and got[3].rings[0][0].y == 4.0
    assert [got[i].valid for i in (4, 5, 6, 7, 8)] == [False] * 5
    assert got[5].kind is None and got[5].rings is None


def _inside(px, py, ring):
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def _on(px, py, ring):
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        if (bx - ax) * (py - ay) - (by - ay) * (px - ax) == 0 and min(ax, bx) <= px <= max(ax, bx) \
                and min(ay, by) <= py <= max(ay, by):
            return True
    return False


def _contains(rings, px, py):
    if any(_on(px, py, r) for r in rings):
        return False
    return _inside(px, py, rings[0]) and not any(_inside(px, py, h) for h in rings[1:])


def test_contains_matches_brute_force_with_edges_and_holes(spark):
    zones = [("zone", "POLYGON ((0 0, 40 0, 40 40, 0 40, 0 0), (10 10, 20 10, 20 20, 10 20, 10 10))"),
             ("zone", "POLYGON ((50 20, 70 0, 90 20, 70 40, 50 20))"), ("zone", "POLYGON ((0 50, 30 50, 0 80, 0 50))")]
    geoms = spatial.geometry_table(_features(spark, zones))
    rnd = random.Random(1)
    pts = [(i, float(rnd.randint(-5, 95)), float(rnd.randint(-5, 85))) for i in range(2500)]
    pts += [(3000, 10.0, 15.0), (3001, 15.0, 15.0), (3002, 40.0, 20.0), (3003, 70.0, 0.0), (3004, 15.0, 50.0)]
    positions = spark.createDataFrame(pts, "pos_id bigint, x double, y double")
    got = {(r.feature_id, r.pos_id) for r in spatial.contains_pairs(geoms, positions, cell=16.0).collect()}
    divided = [spatial.contains_pairs(geoms, positions, cell=16.0, pairs_per_task=100, max_broadcast=size)
               for size in (0, 1_000_000)]
    want = set()
    for g in geoms.collect():
        rings = [[(p.x, p.y) for p in ring] for ring in g.rings]
        want |= {(g.feature_id, i) for i, x, y in pts if _contains(rings, x, y)}
    for pairs in divided:
        assert sorted(map(tuple, pairs.collect())) == sorted(want)
        assert pairs.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 200
    assert got == want and (1, 3001) not in got and (1, 3000) not in got


def test_pairs_that_meet_in_one_task_are_grouped_without_a_shuffle(spark):
    rnd = random.Random(2)
    corners = [(rnd.uniform(0, 90), rnd.uniform(0, 90), rnd.uniform(1, 70)) for _ in range(40)]
    # Squares, and arrows whose tail is cut into: one kind is convex, the other is not.
    shapes = [((x, y), (x + w, y), (x + w, y + w), (x, y + w)) if i % 2 else
              ((x, y), (x + w, y), (x + w / 2, y + w / 3), (x, y + w)) for i, (x, y, w) in enumerate(corners)]
    text = ["POLYGON ((" + ", ".join(f"{x!r} {y!r}" for x, y in (*ring, ring[0])) + "))" for ring in shapes]
    geoms = spatial.geometry_table(_features(spark, [("zone", wkt) for wkt in text]))
    pts = [(i, f"car {i % 7}", rnd.uniform(-5, 165), rnd.uniform(-5, 165)) for i in range(2000)]
    pts += [(2000 + i, "car 0", *ring[0]) for i, ring in enumerate(shapes)]
    positions = spark.createDataFrame(pts, "pos_id bigint, car string, x double, y double")
    pairs = spatial.contains_pairs(geoms, positions, cell=16.0, keep=("car",), together=("car",), pairs_per_task=500)
    want = sorted((g.feature_id, i, car) for g in geoms.collect() for i, car, x, y in pts
                  if _contains([[(p.x, p.y) for p in ring] for ring in g.rings], x, y))
    assert sorted(map(tuple, pairs.select("feature_id", "pos_id", "car").collect())) == want
    met = pairs.groupBy("feature_id", "car").agg(F.count_distinct(F.struct(*spatial.MET)).alias("n"))
    assert met.agg(F.max("n")).first()[0] == 1 and pairs.select("part").distinct().count() > 1
    grouped = pairs.groupBy(*spatial.MET, "feature_id", "car").count()
    assert physical_plan(grouped).count("Exchange hashpartitioning") == physical_plan(pairs).count("Exchange hashpartitioning")


def test_positions_go_only_to_cells_with_zones_that_reach_them(spark):
    zones = spatial.zones(spatial.geometry_table(_features(spark, [("zone", "POLYGON ((1 1, 9 1, 9 9, 1 9, 1 1))")])))
    pts = [(1, "a", 5.0, 5.0), (1, "a", 5.0, 5.0), (2, None, 6.0, 5.0), (3, "a", None, 5.0), (4, "a", 9.0, 5.0),
           (None, "b", 2.0, 2.0), (5, "b", 900.0, 900.0)]
    positions = spark.createDataFrame(pts, "pos_id bigint, car string, x double, y double")
    pairs = spatial.contains_pairs(zones, positions, cell=8.0, keep=("car",), together=("car",))
    found = sorted(map(tuple, pairs.select("feature_id", "pos_id", "car").collect()), key=str)
    assert found == sorted([(1, 1, "a"), (1, 1, "a"), (1, 2, None), (1, None, "b")], key=str)
    # Only rows with a zone in reach are left before positions and zones are brought together.
    joins = [line for line in physical_plan(pairs).splitlines() if "BroadcastHashJoin" in line]
    assert any("Inner" in line for line in joins)


def test_intersects_and_overlaps_cases(spark):
    items = [("zone", "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (3 3, 7 3, 7 7, 3 7, 3 3))"),   # 1 with hole
             ("route", "LINESTRING (4 4, 6 6)"),        # 2 inside the hole: no
             ("route", "LINESTRING (10 5, 20 5)"),      # 3 touches the edge: yes
             ("route", "LINESTRING (1 1, 2 1)"),        # 4 wholly inside: yes
             ("route", "LINESTRING (-5 -5, -1 20)"),    # 5 outside: no
             ("zone", "POLYGON ((10 0, 20 0, 20 10, 10 10, 10 0))"),  # 6 shares an edge with 1: no overlap
             ("zone", "POLYGON ((5 -5, 15 -5, 15 2, 5 2, 5 -5))"),    # 7 overlaps 1 and 6
             ("zone", "POLYGON ((4 4, 6 4, 6 6, 4 6, 4 4))"),         # 8 inside the hole of 1: no overlap
             ("zone", "POLYGON ((10 0, 20 0, 20 10, 10 10, 10 0))")]  # 9 equal to 6: no overlap
    geoms = spatial.geometry_table(_features(spark, items))
    zones, routes = spatial.zones(geoms), spatial.routes(geoms)
    hits = {(r.zone_id, r.route_id) for r in spatial.intersects_pairs(zones, routes, cell=4.0).collect()}
    assert hits == {(1, 3), (1, 4), (6, 3), (8, 2), (9, 3)}
    pairs = {(r.zone_a, r.zone_b) for r in spatial.overlaps_pairs(zones, cell=4.0).collect()}
    assert pairs == {(1, 7), (6, 7), (7, 9)}
    labels = spatial.cluster_sizes(spatial.connected_components(zones.select("feature_id"),
                                                                spatial.overlaps_pairs(zones, cell=4.0)))
    got = {r.feature_id: (r.cluster_id, r.cluster_size) for r in labels.collect()}
    assert got[9] == (1, 4) and got[8] == (8, 1)


def test_overlap_helper():
    square = [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]
    shifted = [[[1, 0], [3, 0], [3, 2], [1, 2], [1, 0]]]
    assert polygons_overlap(square, shifted) is True
    assert polygons_overlap(square, square) is False
    assert polygons_overlap(square, [[[2, 0], [4, 0], [4, 2], [2, 2], [2, 0]]]) is False


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_contains_equals_brute_force(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip("no such table folder")
    got = {(r.feature_id, r.pos_id) for r in plans.zone_contains_positions(spark, base).collect()}
    zones = [(g.feature_id, [[(p.x, p.y) for p in ring] for ring in g.rings])
             for g in spatial.zones(plans.geometries(spark, base)).collect()]
    pts = [(r.pos_id, r.x, r.y) for r in plans.positions(spark, base).where("x is not null and y is not null")
           .select("pos_id", "x", "y").collect()]
    want = {(fid, pid) for fid, rings in zones for pid, x, y in pts if _contains(rings, x, y)}
    assert got == want


def _shape(rnd, fid):
    x, y = rnd.randint(0, 60), rnd.randint(0, 60)
    w, h = rnd.randint(2, 30), rnd.randint(2, 30)
    kind = rnd.choice(["rect", "diamond", "triangle", "holed"])
    if kind == "rect":
        rings = [[(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]]
    elif kind == "diamond":
        rings = [[(x, y + h), (x + w, y), (x + 2 * w, y + h), (x + w, y + 2 * h), (x, y + h)]]
    elif kind == "triangle":
        rings = [[(x, y), (x + w, y), (x, y + h), (x, y)]]
    else:
        w, h = max(w, 6), max(h, 6)
        rings = [[(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)],
                 [(x + 2, y + 2), (x + w - 2, y + 2), (x + w - 2, y + h - 2), (x + 2, y + h - 2), (x + 2, y + 2)]]
    wkt = "POLYGON (" + ", ".join("(" + ", ".join(f"{a} {b}" for a, b in r) + ")" for r in rings) + ")"
    return fid, rings, wkt


def test_sql_overlaps_match_python_reference(spark):
    rnd = random.Random(5)
    shapes = [_shape(rnd, i) for i in range(1, 61)]
    shapes.append((61, shapes[0][1], shapes[0][2]))  # an equal copy
    feats = spark.createDataFrame([(fid, "zone", wkt) for fid, _, wkt in shapes],
                                  "feature_id bigint, layer string, wkt string")
    zones = spatial.zones(spatial.geometry_table(feats))
    got = {(r.zone_a, r.zone_b) for r in spatial.overlaps_pairs(zones, cell=8.0).collect()}
    want = {(a, b) for a, ra, _ in shapes for b, rb, _ in shapes
            if a < b and polygons_overlap([[list(p) for p in r] for r in ra], [[list(p) for p in r] for r in rb])}
    assert got == want and len(want) > 10


def _blocks(rnd):
    """A concave outline on whole numbers (a comb of columns on a common base) and the unit squares it covers."""
    x, y, base = rnd.randint(0, 12), rnd.randint(0, 12), rnd.randint(1, 3)
    heights = [base + rnd.randint(0, 6) for _ in range(rnd.randint(2, 7))]
    ring = [(x, y)]
    for i, h in enumerate(heights):
        ring += [(x + i, y + h), (x + i + 1, y + h)]
    ring += [(x + len(heights), y), (x, y)]
    cells = {(x + i, y + j) for i, h in enumerate(heights) for j in range(h)}
    if rnd.random() < 0.5:  # turned by a quarter, so that combs meet from two sides
        ring, cells = [(b, a) for a, b in ring], {(b, a) for a, b in cells}
    return ring, cells


@pytest.mark.parametrize("unit, shift", [(1, 0), (0.1, 7000.3), (1000, -3_000_000)])
def test_concave_overlaps_equal_shared_squares(spark, unit, shift):
    rnd = random.Random(11)
    shapes = [_blocks(rnd) for _ in range(70)]
    wkt = ["POLYGON ((" + ", ".join(f"{x * unit + shift} {y * unit + shift}" for x, y in ring) + "))"
           for ring, _ in shapes]
    zones = spatial.zones(spatial.geometry_table(_features(spark, [("zone", w) for w in wkt])))
    got = {(r.zone_a, r.zone_b) for r in spatial.overlaps_pairs(zones, cell=4.0 * unit).collect()}
    covered = list(enumerate((cells for _, cells in shapes), start=1))
    want = {(i, j) for i, a in covered for j, b in covered if i < j and a & b and a - b and b - a}
    assert got == want and len(want) > 100


def test_overlaps_of_any_shape_and_size(spark):
    items = [("zone", "POLYGON ((0 0, 20000 0, 20000 20000, 0 20000, 0 0))"),                # 1 a large zone
             ("zone", "POLYGON ((20001 5, 19999.9 5.01, 20001 5.02, 20001 5))"),             # 2 a thin triangle into it
             ("zone", "POLYGON ((-10 -10, -1 -10, -1 -7, -7 -7, -7 -1, -10 -1, -10 -10))"),  # 3 and 4: an L and
             ("zone", "POLYGON ((-8 -8, -8 1, -5 1, -5 -5, 1 -5, 1 -8, -8 -8))"),            # one across its inner corner
             ("zone", "POLYGON ((-2500000 -2500000, 2500000 -2500000, 2500000 -9, -2500000 -9, -2500000 -2500000))"),
             ("zone", "POLYGON ((20000 100, 20010 90, 20010 110, 20000 100))")]              # 6 touches 1 in a point
    geoms = spatial.geometry_table(_features(spark, items))
    pairs = {(r.zone_a, r.zone_b) for r in spatial.overlaps_pairs(spatial.zones(geoms)).collect()}
    assert pairs == {(1, 2), (3, 4), (3, 5)}
    positions = spark.createDataFrame([(1, 5.0, 5.0), (2, -9.5, -9.5), (3, 2e6, -1e6)], "pos_id long, x double, y double")
    inside = {tuple(r) for r in spatial.contains_pairs(spatial.zones(geoms), positions, cell=1.0).collect()}
    assert inside == {(1, 1), (3, 2), (5, 2), (5, 3)}


def test_no_zones(spark):
    none = spatial.zones(spatial.geometry_table(_features(spark, [("zone", None), ("route", "LINESTRING (0 0, 1 1)")])))
    positions = spark.createDataFrame([(1, 5.0, 5.0)], "pos_id long, x double, y double")
    assert spatial.overlaps_pairs(none).count() == 0 and spatial.contains_pairs(none, positions).count() == 0


def test_table_overlaps_match_python_reference(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    zones = [(g.feature_id, [[[p.x, p.y] for p in ring] for ring in g.rings])
             for g in spatial.zones(plans.geometries(spark, base)).collect()]
    got = {(r.zone_a, r.zone_b) for r in plans.zone_overlaps_zones(spark, base).collect()}
    want = {(a, b) for a, ra in zones for b, rb in zones if a < b and polygons_overlap(ra, rb)}
    assert got == want


def test_components_on_a_long_chain(spark):
    n = 40
    nodes = spark.createDataFrame([(i,) for i in range(n)], "feature_id bigint")
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(100, 101)], "zone_a bigint, zone_b bigint")
    nodes = nodes.unionByName(spark.createDataFrame([(100,), (101,)], "feature_id bigint"))
    labels = {r.feature_id: r.cluster_id for r in spatial.connected_components(nodes, edges).collect()}
    assert all(labels[i] == 0 for i in range(n)) and labels[100] == labels[101] == 100


def test_lines_meet_polygons_where_they_share_a_point(spark):
    square = "POLYGON ((0 0, 8 0, 8 8, 0 8, 0 0), (2 2, 6 2, 6 6, 2 6, 2 2))"
    lines = {"LINESTRING (3 3, 5 5)": False, "LINESTRING (3 3, 6 4)": True, "LINESTRING (1 1, 1 3)": True,
             "LINESTRING (8 8, 9 9)": True, "LINESTRING (9 0, 12 0)": False, "LINESTRING (7 9, 9 7)": True,
             "LINESTRING (7 10, 10 7)": False, "LINESTRING (-1 4, 9 4)": True, "LINESTRING (8 2, 8 3)": True,
             "LINESTRING (4 4, 4 4)": False, "LINESTRING (9 9, 10 1, 7 1)": True}
    features = [(i, line, square) for i, line in enumerate(lines)]
    shapes = spark.createDataFrame(features, "id int, line string, polygon string").select(
        "id", geometry.parse_wkt(F.col("line"))["rings"][0].alias("line"), geometry.parse_wkt(F.col("polygon"))["rings"].alias("rings"))
    met = shapes.select("id", F.expr(geometry.line_meets_polygon_sql("line", "rings"))).collect()
    assert [row[1] for row in sorted(met)] == list(lines.values())


def test_boundary_is_tested_only_for_points_in_the_shell():
    test = geometry.polygon_interior_sql("rings", "p")
    assert test.index(geometry.inside_ring_sql("element_at(rings, 1)", "p")) < test.index(geometry.on_ring_sql("r", "p"))
