"""Routing of change messages by a versioned rule table.

The rule table holds ``(isddl, db_name, table_name)`` keys, each stamped with
``snapshot_at``, the time its version of the table took effect; every
version is a full set.  A message is routed by the version in effect at its
arrival time, so a new version affects only later messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.scan import preceding_max

RULE_KEY = ("isddl", "db_name", "table_name")
# Most rule versions that each message is compared with one by one.
COMPARED_VERSIONS = 200


def rules_distinct(rules: DataFrame) -> DataFrame:
    """Each snapshot reduced to its distinct routing keys; rule ids are ignored."""
    return rules.select("snapshot_at", *RULE_KEY).distinct()


def snapshot_intervals(rules: DataFrame) -> DataFrame:
    """``[valid_from, valid_to)`` of every snapshot; the newest is open-ended."""
    starts = rules.select(F.col("snapshot_at").alias("valid_from")).distinct()
    # One row per snapshot version: a small, bounded set ordered on one task.
    nxt = F.lead("valid_from").over(Window.orderBy("valid_from"))
    return starts.select("valid_from", nxt.alias("valid_to"))


def rules_in_effect(rules: DataFrame) -> DataFrame:
    """Distinct rule keys with the interval in which their snapshot applies."""
    keys = rules_distinct(rules)
    intervals = snapshot_intervals(rules)
    return keys.join(intervals, keys["snapshot_at"] == intervals["valid_from"]).drop("valid_from")


def _in_interval(ts_col, start_col, end_col):
    return (ts_col >= start_col) & (end_col.isNull() | (ts_col < end_col))


def route(envs: DataFrame, rules: DataFrame, arrival: str = "kafka_ts") -> DataFrame:
    """Keep messages whose ``(is_ddl_text, database, table)`` is a rule in effect.

    An equi-join on the three key columns against the broadcast rule set, with
    the snapshot interval as an extra join condition; a message passes once
    however many equal rules there are.  No rules in effect means no output.
    """
    live = broadcast_if_small(rules_in_effect(rules))
    cond = ((envs["is_ddl_text"] == live["isddl"]) & (envs["database"] == live["db_name"])
            & (envs["table"] == live["table_name"])
            & _in_interval(envs[arrival], live["snapshot_at"], live["valid_to"]))
    return envs.join(live, cond, "left_semi")


def with_snapshot(envs: DataFrame, rules: DataFrame, arrival: str = "kafka_ts",
                  max_compared: int = COMPARED_VERSIONS) -> DataFrame:
    """Add ``snapshot_at``: the rule version in effect at each message's arrival.

    With few versions the interval table is broadcast and the range
    condition is checked locally on every task.  Beyond ``max_compared``
    versions this becomes an as-of join: versions and messages are put in
    one time order (a version before messages of the same instant) and each
    message takes the running maximum of version times before it, computed
    by a range-chunked scan.
    """
    starts = rules.select(F.col("snapshot_at").alias("valid_from")).distinct()
    if starts.limit(max_compared + 1).count() <= max_compared:
        # Few versions: order them on one task (a bounded table) and broadcast the intervals.
        small = F.broadcast(snapshot_intervals(rules))
        cond = _in_interval(envs[arrival], small["valid_from"], small["valid_to"])
        joined = envs.join(small, cond, "left")
        return joined.drop("valid_to").withColumnRenamed("valid_from", "snapshot_at")
    versions = starts.select(F.col("valid_from").alias("_t"), F.lit(0).alias("_kind"),
                             F.col("valid_from").alias("_version"))
    messages = envs.withColumn("_t", F.col(arrival)).withColumn("_kind", F.lit(1))
    both = messages.unionByName(versions, allowMissingColumns=True)
    order = ["_t", "_kind", "topic", "kafka_partition", "kafka_offset"]
    scanned = preceding_max(both, order, "_version", "snapshot_at")
    return scanned.where(F.col("_kind") == 1).drop("_t", "_kind", "_version")


def routing_stats(envs: DataFrame, rules: DataFrame, max_compared: int = COMPARED_VERSIONS) -> DataFrame:
    """Records per snapshot and routing key, and whether that key was routed.

    Messages are counted per key first; only the small per-key result meets
    the rule keys.
    """
    counted = (with_snapshot(envs, rules, max_compared=max_compared)
               .groupBy("snapshot_at", "is_ddl_text", "database", "table")
               .agg(F.count(F.lit(1)).alias("records")))
    keys = broadcast_if_small(
        rules_distinct(rules).select(F.col("snapshot_at").alias("rule_snapshot"), *RULE_KEY,
                                     F.lit(True).alias("routed")))
    cond = ((counted["snapshot_at"] == keys["rule_snapshot"]) & (counted["is_ddl_text"] == keys["isddl"])
            & (counted["database"] == keys["db_name"]) & (counted["table"] == keys["table_name"]))
    matched = counted.join(keys, cond, "left")
    return matched.select("snapshot_at", "is_ddl_text", "database", "table",
                          F.coalesce(F.col("routed"), F.lit(False)).alias("routed"), "records")


def snapshot_diff(rules: DataFrame) -> DataFrame:
    """Routing keys each rule version adds or removes relative to the version before it.

    Versions are few (one row each), so their order is computed over a small
    table; the keys are compared with an equi-join on the previous version.
    """
    keys = rules_distinct(rules)
    versions = snapshot_intervals(rules).select(
        F.col("valid_from").alias("snapshot_at"),
        F.lag("valid_from").over(Window.orderBy("valid_from")).alias("previous_at"))
    current = keys.join(versions, "snapshot_at")
    prior = keys.select(F.col("snapshot_at").alias("previous_at"), *RULE_KEY)
    cols = ["previous_at", *RULE_KEY]
    null_safe = [current[c].eqNullSafe(prior[c]) for c in cols]
    cond = null_safe[0]
    for c in null_safe[1:]:
        cond = cond & c
    added = (current.where(F.col("previous_at").isNotNull()).join(prior, cond, "left_anti")
             .select("snapshot_at", *RULE_KEY, F.lit("added").alias("change")))
    shifted = prior.join(versions.where(F.col("previous_at").isNotNull()), "previous_at")
    back = [shifted[c].eqNullSafe(keys[c]) for c in RULE_KEY] + [shifted["snapshot_at"] == keys["snapshot_at"]]
    cond2 = back[0]
    for c in back[1:]:
        cond2 = cond2 & c
    removed = (shifted.join(keys, cond2, "left_anti")
               .select("snapshot_at", *RULE_KEY, F.lit("removed").alias("change")))
    return added.unionByName(removed)
