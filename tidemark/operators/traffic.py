"""Page-view traffic from the user-behaviour topic.

Each record is a JSON object ``{"user_id", "item_id", "category_id",
"behavior", "ts"}`` with string fields; ``ts`` is ``yyyy-MM-ddTHH:mm:ssZ`` or
``yyyy-MM-dd HH:mm:ss`` (both UTC).  Records are counted by the hour of
``ts`` whatever their arrival delay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json import object_reject_reason, with_parsed

BEHAVIOR_FIELDS = T.StructType([T.StructField(n, T.StringType())
                                for n in ("user_id", "item_id", "category_id", "behavior", "ts")])

RECORD_KEY = ("kafka_partition", "kafka_offset")

# Accepted event-time layouts: ISO with a trailing Z, and the SQL layout.
ISO_FORM = (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "yyyy-MM-dd'T'HH:mm:ss'Z'")
SQL_FORM = (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss")


def parse_event_time(text: Column) -> Column:
    """Either accepted layout as a timestamp; anything else (or an impossible date) is null."""
    return (F.when(text.rlike(ISO_FORM[0]), F.try_to_timestamp(text, F.lit(ISO_FORM[1])))
            .when(text.rlike(SQL_FORM[0]), F.try_to_timestamp(text, F.lit(SQL_FORM[1]))))


def parse_behavior(records: DataFrame) -> DataFrame:
    """Attach typed fields, ``event_ts`` and ``reason`` (null for a countable record)."""
    parsed = with_parsed(records, "value", BEHAVIOR_FIELDS, "_b")
    b = F.col("_b")
    event_ts = parse_event_time(b["ts"])
    reason = F.coalesce(object_reject_reason(F.col("value"), b),
                        F.when(b["ts"].isNull(), F.lit("no_ts")),
                        F.when(event_ts.isNull(), F.lit("bad_ts")))
    return parsed.select("*", b["user_id"].alias("user_id"), b["behavior"].alias("behavior"),
                         event_ts.alias("event_ts"), reason.alias("reason")).drop("_b")


def hour_label(ts: Column) -> Column:
    """``yyyy-MM-dd HH:00`` of a timestamp (the session runs in UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:00")


def counted(records: DataFrame) -> DataFrame:
    """Countable records with their hour label ``dt``."""
    ok = parse_behavior(records).where(F.col("reason").isNull())
    return ok.select("kafka_partition", "kafka_offset", "kafka_ts", "user_id", "behavior", "event_ts",
                     hour_label(F.col("event_ts")).alias("dt"))


def behavior_rejects(records: DataFrame) -> DataFrame:
    """Records the traffic job skips, with ``value`` unchanged and the reason."""
    bad = parse_behavior(records).where(F.col("reason").isNotNull())
    return bad.select("kafka_partition", "kafka_offset", "kafka_ts", "value", "reason")


def hourly_pv(events: DataFrame) -> DataFrame:
    """Records per hour label."""
    return events.groupBy("dt").agg(F.count(F.lit(1)).alias("pv"))


def hourly_pv_uv(events: DataFrame) -> DataFrame:
    """Records and exact distinct users per hour label.

    Spark plans the distinct count as a grouping by ``(dt, user_id)`` with
    map-side combining, so a crawler's many records collapse to one row per
    task before any shuffle.
    """
    return events.groupBy("dt").agg(F.count(F.lit(1)).alias("pv"),
                                    F.count_distinct("user_id").alias("uv"))


def hourly_pv_uv_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Records and a HyperLogLog++ estimate of distinct users per hour label.

    The sketch has a fixed size per hour, so an hour of any size costs the
    same memory; ``rsd`` is the relative standard deviation of the estimate.
    """
    return events.groupBy("dt").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("uv_approx"))


def heavy_users(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of the records with a known user.

    Per-user counts are combined on the map side, so even a crawler that owns
    a large part of the log reaches the shuffle as one partial row per task.
    """
    known = events.where(F.col("user_id").isNotNull())
    per_user = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    # The total is one row, attached to every user through a broadcast key.
    total = per_user.agg(F.sum("n").alias("total")).withColumn("_one", F.lit(1))
    joined = per_user.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return (joined.where(F.col("n") >= F.col("total") * F.lit(min_share))
            .select("user_id", F.col("n").cast("double").alias("est_records"),
                    (F.col("n") / F.col("total")).alias("share")))
