"""Jobs over the user-behaviour topic (``behavior_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import cdc, traffic
from tidemark.sources.tables import read_table


def behavior_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour records with redelivered copies removed."""
    return cdc.distinct_records(read_table(spark, base_dir, "behavior_log", spread=True), traffic.RECORD_KEY)


def counted_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countable records; copies are removed after parsing, so only parsed fields are shuffled."""
    raw = read_table(spark, base_dir, "behavior_log", spread=True)
    return cdc.distinct_records(traffic.counted(raw), traffic.RECORD_KEY)


def hourly_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and exact distinct users per hour label."""
    return traffic.hourly_pv_uv(counted_events(spark, base_dir))


def hourly_pv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per hour label."""
    return traffic.hourly_pv(counted_events(spark, base_dir))


def hourly_uv_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and an approximate distinct-user count per hour label."""
    return traffic.hourly_pv_uv_approx(counted_events(spark, base_dir))


def heavy_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users, such as crawlers, that produce at least 1% of the records."""
    return traffic.heavy_users(counted_events(spark, base_dir))


def behavior_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour records the traffic job cannot count, with the reason."""
    raw = read_table(spark, base_dir, "behavior_log", spread=True)
    return cdc.distinct_records(traffic.behavior_rejects(raw), traffic.RECORD_KEY)
