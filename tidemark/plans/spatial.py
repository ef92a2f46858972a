"""Spatial jobs over map features (``geo_features``) and ``vehicle_positions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import spatial
from tidemark.sources.tables import read_table

# Half-open box of the box filter: [5000, 7000) x [7000, 9000).
BOX = (5000.0, 7000.0, 7000.0, 9000.0)


def geometries(spark: SparkSession, base_dir: str) -> DataFrame:
    return spatial.geometry_table(read_table(spark, base_dir, "geo_features", spread=True))


def positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vehicle_positions")


def geometry_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """WKT features as kind, rings of points and bounding box."""
    return geometries(spark, base_dir)


def positions_in_box(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicle positions inside the configured half-open box."""
    min_x, max_x, min_y, max_y = BOX
    kept = spatial.in_box(positions(spark, base_dir), min_x, min_y, max_x, max_y)
    return kept.select("pos_id", "plate_num", "x", "y")


def zone_contains_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone polygons paired with the positions strictly inside them."""
    return spatial.contains_pairs(spatial.zones(geometries(spark, base_dir)), positions(spark, base_dir))


def zone_intersects_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone polygons paired with the routes that share a point with them."""
    geoms = geometries(spark, base_dir)
    return spatial.intersects_pairs(spatial.zones(geoms), spatial.routes(geoms))


def zone_overlaps_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone pairs whose interiors meet while neither covers the other."""
    return spatial.overlaps_pairs(spatial.zones(geometries(spark, base_dir)))


def zone_overlap_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zones grouped into clusters linked by chains of overlaps."""
    zones = spatial.zones(geometries(spark, base_dir))
    labels = spatial.connected_components(zones.select("feature_id"), spatial.overlaps_pairs(zones))
    return spatial.cluster_sizes(labels)


def zone_occupancy_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position reports and distinct vehicles inside each zone per hour."""
    reports = positions(spark, base_dir).withColumn("hour", F.date_trunc("hour", "ts"))
    seen = ("hour", "plate_num")
    pairs = spatial.contains_pairs(spatial.zones(geometries(spark, base_dir)), reports, keep=seen, together=seen)
    # A vehicle's reports of an hour meet a zone in one task, so each part counts its own vehicles and the counts add up.
    return (pairs.groupBy(*spatial.MET, "feature_id", *seen).agg(F.count(F.lit(1)).alias("positions"))
            .groupBy(*spatial.MET, "feature_id", "hour")
            .agg(F.sum("positions").alias("positions"), F.count("plate_num").alias("vehicles"))
            .groupBy("feature_id", "hour").agg(F.sum("positions").alias("positions"), F.sum("vehicles").alias("vehicles")))


def latest_vehicle_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last known position of each vehicle (latest ts, then greatest pos_id)."""
    pos = positions(spark, base_dir).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    best = F.max(F.struct("ts", "pos_id", "x", "y"))
    return (pos.groupBy("plate_num").agg(best.alias("w"))
            .select("plate_num", "w.pos_id", "w.x", "w.y", "w.ts"))
