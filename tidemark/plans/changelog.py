"""Jobs over the database change topics (``binlog_raw``) and the rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc, monitoring, replica, routing
from tidemark.sources.tables import read_table

ENVELOPE_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "kafka_ts", "id", "database", "table",
                    "es", "ts", "type", "is_ddl", "sql", "pk_names", "data", "old", "n_rows")
CHANGE_ROW_COLUMNS = ("topic", "kafka_partition", "kafka_offset", "pos", "id", "database", "table",
                      "es", "ts", "type", "event_time", "row")

# Payload columns written after the envelope fields in archive lines.
ARCHIVE_COLUMNS = ("id", "name", "addr")

# Replica of member.user_info: row-key template and family:qualifier cells.
USER_REPLICA_TABLE = ("member", "user_info")
USER_ROWKEY_TEMPLATE = "${id}_${name}_${sex}"
USER_CELL_MAPPING = "cf:name,cf:sex"
USER_QUALIFIERS = ("name", "sex")

# Point in event time at which the replica is reconstructed (2026-10-08 00:00:00 UTC).
AS_OF_CUTOFF_ES = 1791417600000

USER_HISTORY_COLUMNS = ("name", "age", "sex", "addr")


def raw_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "binlog_raw", spread=True)


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change-topic records with redelivered copies removed."""
    return cdc.distinct_records(raw_changes(spark, base_dir))


def parsed_envelopes(spark: SparkSession, base_dir: str, dedupe: bool = True, where=None) -> DataFrame:
    """Typed envelopes, optionally filtered, with copies removed last.

    Copies of a record are identical, so removing them after parsing and
    filtering gives the same rows while the shuffle carries only the parsed
    columns a job uses, and only for the records it keeps.
    """
    envs = cdc.envelopes(raw_changes(spark, base_dir))
    if where is not None:
        envs = envs.where(where)
    return cdc.distinct_records(envs) if dedupe else envs


def changes(spark: SparkSession, base_dir: str, dedupe: bool = True, where=None) -> DataFrame:
    """Change rows carrying ``is_ddl`` and ``kafka_ts`` for later filters."""
    return cdc.change_rows(parsed_envelopes(spark, base_dir, dedupe, where), passthrough=("is_ddl", "kafka_ts"))


def cdc_envelopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The parsed change log: one typed envelope row per distinct record.

    Every field is kept here, so copies are removed before parsing: the
    shuffle then carries the compact message text rather than parsed maps.
    """
    return cdc.envelopes(records(spark, base_dir)).select(*ENVELOPE_COLUMNS)


def cdc_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cannot be parsed, kept with the reason instead of being lost."""
    return cdc.distinct_records(cdc.rejects(raw_changes(spark, base_dir)))


def change_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One change record per changed row, repeating the envelope fields."""
    return changes(spark, base_dir).select(*CHANGE_ROW_COLUMNS)


def cdc_event_day_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive folder ``database/table/dt=yyyyMMdd`` of every record."""
    return cdc.distinct_records(cdc.record_buckets(raw_changes(spark, base_dir)))


def ddl_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Schema-change statements per source table."""
    return monitoring.ddl_log(parsed_envelopes(spark, base_dir))


def cdc_changed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Before and after values of every column an UPDATE changed."""
    return monitoring.changed_columns(parsed_envelopes(spark, base_dir))


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often parking orders move from one status to another, from UPDATE before/after images."""
    changed = monitoring.changed_columns(parsed_envelopes(
        spark, base_dir, where=(F.col("database") == "parking") & (F.col("table") == "order_info")))
    status = changed.where(F.col("column_name") == "status")
    return (status.groupBy(F.col("before").alias("from_status"), F.col("after").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("row_id").alias("orders")))


def source_schema_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payload columns and declared source types of each captured table."""
    envs = parsed_envelopes(spark, base_dir, where=F.col("is_ddl") == F.lit(False))
    return monitoring.schema_inventory(envs)


def table_change_counts_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and changed rows per table, operation and event hour."""
    return monitoring.change_counts_hourly(parsed_envelopes(spark, base_dir))


def most_changed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequently changed rows of each source table."""
    rows = changes(spark, base_dir, where=F.col("is_ddl") == F.lit(False))
    keyed = rows.withColumn("pk", F.col("row")["id"]).where(F.col("pk").isNotNull())
    return monitoring.most_changed(keyed, 10)


def redelivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated deliveries and producer retries per change topic."""
    return monitoring.redelivery(raw_changes(spark, base_dir))


def capture_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate commit-to-log and commit-to-topic delay percentiles per table."""
    return monitoring.capture_lag(parsed_envelopes(spark, base_dir))


def topic_mirror(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record of the change topics as it is written to the mirror."""
    return records(spark, base_dir).select("topic", "kafka_key", "value")


def rules(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sync_rules")


def rules_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rule snapshot reduced to its distinct routing keys."""
    return routing.rules_distinct(rules(spark, base_dir))


def rule_routing_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records per rule snapshot and routing key, and whether the rules passed them."""
    return routing.routing_stats(parsed_envelopes(spark, base_dir), rules(spark, base_dir))


def rule_snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routing keys each rule version adds or removes, for auditing rule changes."""
    return routing.snapshot_diff(rules(spark, base_dir))


def routed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change rows of the messages the rule snapshot in effect lets through."""
    routed = routing.route(parsed_envelopes(spark, base_dir), rules(spark, base_dir))
    return cdc.change_rows(routed)


def binlog_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-routed change rows as unquoted archive lines with their folder columns."""
    return cdc.archive_lines(routed_rows(spark, base_dir), ARCHIVE_COLUMNS)


def archive_partition_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines and UTF-8 bytes per archive folder, to size part files and spot hot days."""
    lines = binlog_archive(spark, base_dir)
    return lines.groupBy("database", "table", "dt").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"))


def archive_lines_quoted(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive with CSV quoting, so every value survives a round trip."""
    return cdc.archive_lines(routed_rows(spark, base_dir), ARCHIVE_COLUMNS, quoted=True)


def _user_rows(spark: SparkSession, base_dir: str, dedupe: bool = True) -> DataFrame:
    db, table = USER_REPLICA_TABLE
    # Filter on envelope columns before flattening, so only this table is exploded.
    one_table = parsed_envelopes(spark, base_dir, dedupe, where=(F.col("is_ddl") == F.lit(False))
                                 & (F.col("database") == db) & (F.col("table") == table))
    return cdc.change_rows(one_table)


def user_cells(spark: SparkSession, base_dir: str, dedupe: bool = True) -> DataFrame:
    return replica.cells(_user_rows(spark, base_dir, dedupe), USER_ROWKEY_TEMPLATE, USER_CELL_MAPPING,
                         passthrough=("kafka_offset",))


def binlog_replica_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """member.user_info changes as versioned cells under the templated row key."""
    return user_cells(spark, base_dir).select(*replica.CELL_COLUMNS)


def replica_latest_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest value and version of every member.user_info cell."""
    return replica.latest_cells(user_cells(spark, base_dir, dedupe=False))


def replica_latest_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The member.user_info replica as readers see it.

    Copies resolve to the same winner, so the cells are not de-duplicated
    first; the grouping absorbs them.
    """
    return replica.latest_rows(user_cells(spark, base_dir, dedupe=False), USER_QUALIFIERS)


def replica_with_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The member.user_info replica with row keys whose newest change is a delete removed."""
    return replica.latest_rows(user_cells(spark, base_dir, dedupe=False), USER_QUALIFIERS,
                               apply_deletes=True)


def _keyed_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = changes(spark, base_dir, dedupe=False)
    rows = rows.where((F.col("is_ddl") == F.lit(False)) & F.col("es").isNotNull())
    return rows.withColumn("pk", F.col("row")["id"]).where(F.col("pk").isNotNull())


def cdc_merge_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every source table by primary key, deletes applied."""
    return replica.merge_latest(_keyed_changes(spark, base_dir))


def replica_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state as it stood at the configured point in event time."""
    return replica.merge_latest(_keyed_changes(spark, base_dir), cutoff_es=AS_OF_CUTOFF_ES)


def user_history_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of member.user_info rows."""
    db, table = USER_REPLICA_TABLE
    rows = _keyed_changes(spark, base_dir).where((F.col("database") == db) & (F.col("table") == table))
    return replica.history_versions(rows, USER_HISTORY_COLUMNS)
