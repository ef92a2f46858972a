"""Spatial joins between map features and vehicle positions.

Joins are grid joins: shapes are equi-joined on grid cells that their
bounding boxes touch, so no pair of far-apart features is ever compared.
Cells come in several sizes, each side four times the one below, and a shape
belongs to the size that covers it with four cells at most.  Pairs meet at
the size of the larger shape, in the cell holding the lower-left corner of
the two boxes' intersection, which makes every pair appear once without a
``distinct``.  Exact predicates then run on the candidate pairs, to which the
shapes themselves are attached only then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geometry import (boundary_places, bounds, convex_sides, grid_cells, inside_polygon,
                                         line_meets_polygon_sql, parse_wkt, partly_overlap, polygon_edges, ring_edges)
from tidemark.operators import components
from tidemark.operators.joins import BROADCAST_BYTES, json_bytes
from tidemark.session import ensure_checkpoint_dir

# Side of the smallest grid cells in map units, and how much longer each next size is.
DEFAULT_CELL = 500.0
GROWTH = 4
# For positions in zones, how much longer each next size of cell is, and the squares along a cell's side.
ZONE_GROWTH = 2
SQUARES = 4
# Pairs of a position and a zone in the same square that one task tests.
PAIRS_PER_TASK = 5_000_000

BOX = ("min_x", "min_y", "max_x", "max_y")
# Where a position and a zone meet: the size and place of a cell, and the part of it if it is crowded.
MET = ("at_level", "cx", "cy", "part")


def geometry_table(features: DataFrame) -> DataFrame:
    """Parse WKT into ``valid, kind, rings`` and the bounding box."""
    parsed = features.withColumn("_g", parse_wkt(F.col("wkt")))
    return parsed.select("feature_id", "layer", F.col("_g.valid").alias("valid"), F.col("_g.kind").alias("kind"),
                         F.col("_g.rings").alias("rings"), *bounds(F.col("_g.rings")))


def zones(geoms: DataFrame) -> DataFrame:
    return geoms.where((F.col("layer") == "zone") & (F.col("kind") == "polygon"))


def routes(geoms: DataFrame) -> DataFrame:
    return geoms.where((F.col("layer") == "route") & (F.col("kind") == "linestring"))


def _grid_level(cell: float, growth: int = GROWTH) -> Column:
    """The size of cell (0 is the smallest) whose side is no shorter than the bounding box."""
    side = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    return F.greatest(F.lit(0), F.ceil(F.log(side / cell) / F.log(F.lit(float(growth)))).cast("int"))


def _levels_in_use(shapes: DataFrame) -> list[int]:
    """The cell sizes that shapes belong to: a handful, since each is four times the one below."""
    return sorted(row["level"] for row in shapes.select("level").distinct().collect())


def _side(level: Column, cell: float, growth: int = GROWTH) -> Column:
    return F.pow(F.lit(float(growth)), level) * cell


def _cells(shapes: DataFrame, cell: float, levels: list[int]) -> DataFrame:
    """One row per cell that a shape touches, at its own size (``own``) and all larger ones in use."""
    sizes = F.filter(F.array(*[F.lit(n) for n in levels]), lambda n: n >= F.col("level"))
    spread = shapes.withColumn("at_level", F.explode(sizes))
    touched = grid_cells(*[F.col(c) for c in BOX], _side(F.col("at_level"), cell))
    return (spread.withColumn("own", F.col("at_level") == F.col("level")).withColumn("_c", F.explode(touched))
            .select("*", "_c.cx", "_c.cy").drop("_c", "level"))


def in_box(positions: DataFrame, min_x: float, min_y: float, max_x: float, max_y: float) -> DataFrame:
    """Positions in the half-open box ``[min_x, max_x) x [min_y, max_y)``; the scan gets the bounds."""
    return positions.where((F.col("x") >= min_x) & (F.col("x") < max_x)
                           & (F.col("y") >= min_y) & (F.col("y") < max_y))


def contains_pairs(zone_geoms: DataFrame, positions: DataFrame, cell: float = DEFAULT_CELL,
                   keep: tuple[str, ...] = (), max_broadcast: int = BROADCAST_BYTES,
                   pairs_per_task: int = PAIRS_PER_TASK, together: tuple[str, ...] = ()) -> DataFrame:
    """``(feature_id, pos_id, *keep)`` for every position strictly inside a zone.

    A zone belongs to one size of cell and touches small squares of such
    cells; a point lies in one square of each size, so each pair appears once.  Where zones and positions
    are dense, few bytes of input make many pairs, so the work is divided by
    the number of pairs to test: positions are dealt to more tasks while the
    zones' squares fit a broadcast of ``max_broadcast`` bytes; otherwise both
    sides meet by cell, and crowded cells are split.
    ``keep`` carries position columns along, so callers need no second join.

    Pairs may far outnumber positions, which makes another shuffle of them
    costly.  With ``together``, some of the ``keep`` columns, one task finds all
    pairs of a zone that are equal in them.  The pairs then have the columns
    ``MET`` too; Spark groups by those, the zone and ``together`` without a shuffle.
    """
    ensure_checkpoint_dir(zone_geoms.sparkSession)
    # The zone side is stored once, so its size check and the join share one parse.
    zones_once = (zone_geoms.select("feature_id", ring_edges(F.col("rings")).alias("edges"),
                                    convex_sides(F.col("rings")).alias("convex"), *BOX,
                                    _grid_level(cell, ZONE_GROWTH).alias("at_level")).checkpoint(eager=True))
    levels = _levels_in_use(zones_once.select(F.col("at_level").alias("level")))
    side, square = _side(F.col("at_level"), cell, ZONE_GROWTH), ["at_level", "sx", "sy"]
    *home, part = MET
    in_reach = ((F.col("pt.x") > F.col("min_x")) & (F.col("pt.x") < F.col("max_x"))
                & (F.col("pt.y") > F.col("min_y")) & (F.col("pt.y") < F.col("max_y")))
    # A zone is no wider than a cell of its size: it lies in the cell of its lower-left corner and the next ones.
    zones_once = zones_once.withColumns({"cx": F.floor(F.col("min_x") / side), "cy": F.floor(F.col("min_y") / side)})

    def squares(areas: DataFrame) -> DataFrame:
        touched = areas.withColumn("_s", F.explode(grid_cells(*[F.col(c) for c in BOX], side / SQUARES)))
        return touched.withColumns({"sx": F.col("_s.cx"), "sy": F.col("_s.cy")}).drop("_s")

    def placed(points: DataFrame) -> DataFrame:
        return (points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
                .select("pos_id", *keep, F.struct("x", "y").alias("pt"),
                        F.explode(F.array(*[F.lit(n) for n in levels]).cast("array<int>")).alias("at_level"))
                .withColumns({"sx": F.floor(F.col("pt.x") / (side / SQUARES)), "sy": F.floor(F.col("pt.y") / (side / SQUARES))}))

    tests = (placed(positions).groupBy(*square).agg(F.count(F.lit(1)).alias("points"))
             .join(squares(zones_once).groupBy(*square, "cx", "cy").agg(F.count(F.lit(1)).alias("zones")), square)
             .groupBy(*home).agg(F.sum(F.col("points") * F.col("zones")).alias("pairs")).checkpoint(eager=True))
    tasks = -(-(tests.agg(F.sum("pairs")).first()[0] or 0) // pairs_per_task)
    if not together and json_bytes(squares(zones_once)) <= max_broadcast:
        wide = positions.repartition(tasks) if tasks > positions.rdd.getNumPartitions() else positions
        cand = placed(wide).join(F.broadcast(squares(zones_once).drop("cx", "cy")), square)
    else:
        # Each crowded cell fills a task at least, so there are never more of them than tasks.
        crowded = F.broadcast(tests.where(F.col("pairs") > pairs_per_task)
                              .select(*home, F.ceil(F.col("pairs") / pairs_per_task).cast("int").alias("parts")))
        count = max(tasks, int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        corners = F.array(*[F.struct(F.lit(i).alias("x"), F.lit(j).alias("y")) for i in (0, 1) for j in (0, 1)])
        points = (placed(positions).withColumn("_back", F.explode(corners))
                  .withColumns({"cx": F.floor(F.col("sx") / SQUARES) - F.col("_back.x"),
                                "cy": F.floor(F.col("sy") / SQUARES) - F.col("_back.y")}).drop("_back", "sx", "sy"))
        # Of the cells around a position, it is sent only to those with zones that reach it.
        reach = zones_once.groupBy(*home).agg(F.min("min_x").alias("min_x"), F.min("min_y").alias("min_y"),
                                              F.max("max_x").alias("max_x"), F.max("max_y").alias("max_y"))
        if json_bytes(reach) <= max_broadcast:
            points = points.join(F.broadcast(reach), home).where(in_reach).drop(*BOX)
        points = (points.join(crowded, home, "left")
                  .withColumn(part, F.pmod(F.xxhash64(*(together or ["pos_id"])), F.coalesce("parts", F.lit(1))).cast("int")))
        areas = (zones_once.join(crowded, home, "left")
                 .withColumn(part, F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))))
        # The zones of a task are few beside its positions, so only they are held and nothing is sorted.
        areas = areas.drop("parts").repartition(count, *MET).hint("shuffle_hash")
        cand = points.drop("parts").repartition(count, *MET).join(areas, list(MET))
    inside = cand.where(in_reach).where(inside_polygon(F.col("convex"), F.col("edges"), F.col("pt.x"), F.col("pt.y")))
    return inside.select(*(MET if together else ()), "feature_id", "pos_id", *keep)


def _box_pairs(left: DataFrame, right: DataFrame, cell: float) -> DataFrame:
    """``(left_id, right_id)`` of shapes whose closed boxes intersect, each pair once."""
    ensure_checkpoint_dir(left.sparkSession)
    sides = [shapes.select(F.col("feature_id").alias(f"{name}_id"), *BOX, _grid_level(cell).alias("level"))
             for name, shapes in (("left", left), ("right", right))]
    levels = _levels_in_use(sides[0].select("level").unionByName(sides[1].select("level")))
    lc, rc = [_cells(side, cell, levels) for side in sides]
    for c in BOX:
        lc, rc = lc.withColumnRenamed(c, f"l_{c}"), rc.withColumnRenamed(c, f"r_{c}")
    keys = ["at_level", "cx", "cy"]
    # One of a pair is at its own cell size: two small shapes never meet in a large cell.
    met = (lc.where("own").drop("own").join(rc.drop("own"), keys)
           .unionByName(lc.where("not own").drop("own").join(rc.where("own").drop("own"), keys)))
    overlap = ((F.col("l_min_x") <= F.col("r_max_x")) & (F.col("r_min_x") <= F.col("l_max_x"))
               & (F.col("l_min_y") <= F.col("r_max_y")) & (F.col("r_min_y") <= F.col("l_max_y")))
    side = _side(F.col("at_level"), cell)
    ref_x = F.floor(F.greatest("l_min_x", "r_min_x") / side)
    ref_y = F.floor(F.greatest("l_min_y", "r_min_y") / side)
    return met.where(overlap & (F.col("cx") == ref_x) & (F.col("cy") == ref_y)).select("left_id", "right_id")


def intersects_pairs(zone_geoms: DataFrame, route_geoms: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """``(zone_id, route_id)`` when the line and the closed polygon share a point."""
    ensure_checkpoint_dir(zone_geoms.sparkSession)
    # Both sides are stored once: they are read for their boxes and again for their shapes.
    areas = zone_geoms.select("feature_id", "rings", *BOX).checkpoint(eager=True)
    lines = route_geoms.select("feature_id", F.element_at("rings", 1).alias("line"), *BOX).checkpoint(eager=True)
    pairs = _box_pairs(areas, lines, cell).toDF("zone_id", "route_id")
    shapes = (pairs.join(areas.select(F.col("feature_id").alias("zone_id"), "rings"), "zone_id")
              .join(lines.select(F.col("feature_id").alias("route_id"), "line"), "route_id"))
    return shapes.where(F.expr(line_meets_polygon_sql("line", "rings"))).select("zone_id", "route_id")


def overlaps_pairs(zone_geoms: DataFrame, cell: float = DEFAULT_CELL) -> DataFrame:
    """``(zone_a, zone_b)``, ``zone_a < zone_b``, whose interiors meet while neither covers the other.

    Polygons may have any shape, concave or with holes, and the shared area
    may be of any size: the decision follows from where each boundary runs,
    inside the other polygon, outside of it or along its boundary.
    """
    ensure_checkpoint_dir(zone_geoms.sparkSession)
    areas = zone_geoms.select("feature_id", polygon_edges(F.col("rings")).alias("edges"), *BOX).checkpoint(eager=True)
    pairs = _box_pairs(areas, areas, cell).toDF("zone_a", "zone_b").where(F.col("zone_a") < F.col("zone_b"))
    shapes = (pairs.join(areas.select(F.col("feature_id").alias("zone_a"), F.col("edges").alias("edges_a")), "zone_a")
              .join(areas.select(F.col("feature_id").alias("zone_b"), F.col("edges").alias("edges_b")), "zone_b"))
    placed = shapes.select("zone_a", "zone_b", boundary_places(F.col("edges_a"), F.col("edges_b")).alias("places_a"),
                           boundary_places(F.col("edges_b"), F.col("edges_a")).alias("places_b"))
    return placed.where(partly_overlap(F.col("places_a"), F.col("places_b"))).select("zone_a", "zone_b")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(feature_id, cluster_id)``: the smallest node id reachable through ``edges``, or the node's own."""
    reached = components.connected_components(edges, "zone_a", "zone_b").withColumnRenamed("node", "feature_id")
    return nodes.join(reached, "feature_id", "left").select(
        "feature_id", F.coalesce("component", "feature_id").alias("cluster_id"))


def cluster_sizes(labels: DataFrame) -> DataFrame:
    """Attach the number of nodes of each cluster (a combinable count, joined back)."""
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("feature_id", "cluster_id", "cluster_size")
