"""Nested application events: a declared JSON schema, tag arrays, hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import object_reject_reason, with_parsed
from tidemark.operators.traffic import ISO_FORM

TAG = T.StructType([T.StructField("name", T.StringType()), T.StructField("code", T.StringType())])

APP_EVENT_FIELDS = T.StructType([
    T.StructField("rowtime", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("event", T.StructType([T.StructField("message_type", T.StringType()),
                                         T.StructField("message", T.StringType())])),
    T.StructField("tags", T.ArrayType(TAG)),
])


def parse_app_events(messages: DataFrame) -> DataFrame:
    """Messages that are JSON objects, with the parsed struct in ``_a``."""
    parsed = with_parsed(messages, "value", APP_EVENT_FIELDS, "_a")
    return parsed.where(object_reject_reason(F.col("value"), F.col("_a")).isNull())


def event_table(messages: DataFrame) -> DataFrame:
    """The typed, flattened event table; missing fields and events give nulls."""
    a = F.col("_a")
    rowtime = F.when(a["rowtime"].rlike(ISO_FORM[0]), F.try_to_timestamp(a["rowtime"], F.lit(ISO_FORM[1])))
    return parse_app_events(messages).select(
        "kafka_offset", rowtime.alias("rowtime"), a["user_name"].alias("user_name"),
        a["event"]["message_type"].alias("message_type"), a["event"]["message"].alias("message"))


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Events and exact distinct users per hour and upper-cased message type."""
    timed = events.where(F.col("rowtime").isNotNull())
    return (timed.groupBy(F.date_trunc("hour", "rowtime").alias("hour"),
                          F.upper("message_type").alias("message_type"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_name").alias("users")))


def tag_records(messages: DataFrame) -> DataFrame:
    """One row per tag element, with the message's tag array rendered back as JSON.

    ``to_json`` leaves out absent fields and keeps ``name`` before ``code``,
    so ``tags_json`` parses back to the same records.  Other fields of an
    unexpected type don't cost a message its tags.
    """
    tags = F.col("_a")["tags"]
    with_json = parse_app_events(messages).select(
        "kafka_offset", tags.alias("tags"), F.to_json(tags).alias("tags_json"))
    return with_json.select("kafka_offset", F.posexplode("tags").alias("idx", "tag"), "tags_json").select(
        "kafka_offset", "idx", F.col("tag.name").alias("name"), F.col("tag.code").alias("code"), "tags_json")
