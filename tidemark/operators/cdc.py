"""Change-capture messages: envelopes, rejects, change rows, archive lines.

A message is a JSON change envelope: ``id, database, table, es, ts, type,
isDdl, sql, pkNames, mysqlType, data[], old[]``.  ``es`` is the commit time
(epoch ms), ``ts`` the time the change reached the log.  ``data`` holds one
object per changed row and ``old`` the previous values of the changed
columns of an UPDATE, aligned with ``data`` by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json import (ENVELOPE_FIELDS, boolean_text, digits_to_bigint,
                                     object_reject_reason, text_to_boolean, with_parsed)
from tidemark.functions.text import csv_field, null_text

RECORD_KEY = ("topic", "kafka_partition", "kafka_offset")
POSITION_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts")

FAILED_BUCKET = "failed_00000000"


def distinct_records(raw: DataFrame, key: Sequence[str] = RECORD_KEY) -> DataFrame:
    """Drop redelivered copies: rows equal in the record key are the same record."""
    return raw.dropDuplicates(list(key))


def parse_messages(records: DataFrame) -> DataFrame:
    """Attach the parsed envelope (``_env``) and a ``reject_reason`` column.

    The message text is parsed once, in this projection; every later column
    reads fields of ``_env``.
    """
    parsed = with_parsed(records, "value", ENVELOPE_FIELDS, "_env")
    return parsed.withColumn("reject_reason", object_reject_reason(F.col("value"), F.col("_env")))


def envelope_columns(env: Column) -> list[Column]:
    """Typed envelope columns from the parsed struct."""
    data = env["data"]
    return [
        digits_to_bigint(env["id"]).alias("id"),
        env["database"].alias("database"),
        env["table"].alias("table"),
        digits_to_bigint(env["es"]).alias("es"),
        digits_to_bigint(env["ts"]).alias("ts"),
        env["type"].alias("type"),
        text_to_boolean(env["isDdl"]).alias("is_ddl"),
        env["sql"].alias("sql"),
        env["pkNames"].alias("pk_names"),
        data.alias("data"),
        env["old"].alias("old"),
        F.when(data.isNotNull(), F.size(data)).alias("n_rows"),
        boolean_text(env["isDdl"]).alias("is_ddl_text"),
        env["mysqlType"].alias("mysql_type"),
    ]


def envelopes(records: DataFrame, passthrough: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """One typed row per parseable record.

    Besides the envelope fields this carries ``is_ddl_text`` (the flag as the
    text ``true``/``false``, used for routing) and ``mysql_type``.
    """
    parsed = parse_messages(records).where(F.col("reject_reason").isNull())
    return parsed.select(*passthrough, *envelope_columns(F.col("_env")))


def rejects(records: DataFrame) -> DataFrame:
    """Records that cannot be parsed, with ``value`` unchanged and the reason."""
    parsed = parse_messages(records).where(F.col("reject_reason").isNotNull())
    return parsed.select(*POSITION_COLUMNS, "value", F.col("reject_reason").alias("reason"))


def change_rows(envs: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """One row per non-null element of ``data``; ``pos`` counts null elements too."""
    keep = [c for c in passthrough if c not in
            {"topic", "kafka_partition", "kafka_offset", "id", "database", "table", "es", "ts", "type"}]
    exploded = envs.select(
        "topic", "kafka_partition", "kafka_offset", "id", "database", "table", "es", "ts", "type",
        *keep, F.posexplode("data").alias("pos", "row"))
    return (exploded.where(F.col("row").isNotNull())
            .select("topic", "kafka_partition", "kafka_offset", "pos", "id", "database", "table",
                    "es", "ts", "type", F.timestamp_millis("es").alias("event_time"), "row", *keep))


def _day(es: Column, zone: str) -> Column:
    instant = F.timestamp_millis(es)
    local = instant if zone == "UTC" else F.from_utc_timestamp(instant, zone)
    return F.date_format(local, "yyyyMMdd")


def day_bucket(database: Column, table: Column, es: Column, zone: str = "UTC") -> Column:
    """``database/table/dt=yyyyMMdd`` by the day of ``es`` in ``zone``, or the failed folder.

    The session runs in UTC, so the default needs no conversion.
    """
    day = _day(es, zone)
    bucket = F.concat(database, F.lit("/"), table, F.lit("/dt="), day)
    return F.coalesce(bucket, F.lit(FAILED_BUCKET))


def event_day(es: Column, zone: str = "UTC") -> Column:
    """The ``dt`` partition value of an archived change: its day in ``zone``."""
    return F.coalesce(_day(es, zone), F.lit(FAILED_BUCKET))


def record_buckets(records: DataFrame) -> DataFrame:
    """The archive folder of every record; unparseable records get the failed folder."""
    parsed = parse_messages(records)
    env = F.col("_env")
    ok = F.col("reject_reason").isNull()
    bucket = day_bucket(env["database"], env["table"], digits_to_bigint(env["es"]))
    return parsed.select(*RECORD_KEY, F.when(ok, bucket).otherwise(F.lit(FAILED_BUCKET)).alias("bucket"))


ENVELOPE_LINE_FIELDS = ("id", "database", "table", "es", "ts", "type")


def _line_values(rows: DataFrame, columns: Sequence[str]) -> list[Column]:
    values = [F.col(c).cast("string") for c in ENVELOPE_LINE_FIELDS]
    values += [F.col("row")[c] for c in columns]
    return values


def archive_lines(rows: DataFrame, columns: Sequence[str], quoted: bool = False, zone: str = "UTC") -> DataFrame:
    """Render change rows as ``id,database,table,es,ts,type,<columns>`` lines.

    Unquoted lines print a missing value as ``null`` and do not escape commas,
    as downstream readers of the archive expect.  ``quoted=True`` applies CSV
    quoting instead, so every value survives a round trip.
    """
    values = _line_values(rows, columns)
    if quoted:
        line = F.concat_ws(",", *[csv_field(v) for v in values])
    else:
        line = F.concat_ws(",", *[null_text(v) for v in values])
    return rows.select("database", "table", event_day(F.col("es"), zone).alias("dt"), line.alias("line"))
