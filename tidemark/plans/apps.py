"""Jobs over the nested application-event topic (``app_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import apps
from tidemark.sources.tables import read_table


def app_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "app_messages", spread=True)


def nested_event_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The application events as a typed, flattened table."""
    return apps.event_table(app_messages(spark, base_dir))


def app_event_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct users per hour and message type."""
    return apps.hourly_event_counts(nested_event_table(spark, base_dir))


def json_array_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag arrays as records, with each message's array rendered back to JSON."""
    return apps.tag_records(app_messages(spark, base_dir))
