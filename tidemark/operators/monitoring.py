"""Capture monitoring over the parsed change log.

Every statistic here is a combinable aggregate, so Spark combines rows on
the map side before the shuffle; a single hot table or key adds at most one
partial row per task to the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Commit times above this are 14-digit values a broken producer writes.
MAX_EPOCH_MS = 10 ** 13


def non_null_elements(data: Column) -> Column:
    """Number of non-null elements of ``data``; 0 when it is null or empty."""
    return F.coalesce(F.size(F.filter(data, lambda e: e.isNotNull())), F.lit(0))


def hour_of_millis(es: Column) -> Column:
    """Start of the UTC hour of an epoch-millisecond time."""
    return F.date_trunc("hour", F.timestamp_millis(es))


def change_counts_hourly(envs: DataFrame) -> DataFrame:
    """Messages and changed rows per source table, operation type and event hour."""
    return (envs.where(F.col("es").isNotNull())
            .groupBy("database", "table", "type", hour_of_millis(F.col("es")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(non_null_elements(F.col("data"))).cast("bigint").alias("rows")))


def ddl_log(envs: DataFrame) -> DataFrame:
    """Schema-change messages with their statements."""
    return envs.where(F.col("is_ddl")).select(
        "topic", "kafka_partition", "kafka_offset", "database", "table", "es", "ts", "type", "sql")


def changed_columns(envs: DataFrame) -> DataFrame:
    """Each column an UPDATE changed, with its value before and after.

    ``old`` lines up with ``data`` by position and holds only the changed
    columns; positions where either side is null give nothing.
    """
    updates = envs.where((F.col("type") == "UPDATE") & F.col("old").isNotNull())
    per_pos = updates.select("topic", "kafka_partition", "kafka_offset", "database", "table", "es",
                             "data", F.posexplode("old").alias("pos", "before_row"))
    paired = (per_pos.withColumn("after_row", F.get(F.col("data"), F.col("pos")))
              .where(F.col("before_row").isNotNull() & F.col("after_row").isNotNull()))
    return paired.select(
        "topic", "kafka_partition", "kafka_offset", "pos", "database", "table", "es",
        F.col("after_row")["id"].alias("row_id"), "after_row",
        F.explode("before_row").alias("column_name", "before"),
    ).select("topic", "kafka_partition", "kafka_offset", "pos", "database", "table", "es", "row_id",
             "column_name", "before", F.col("after_row")[F.col("column_name")].alias("after"))


def schema_inventory(envs: DataFrame) -> DataFrame:
    """Payload columns and declared source types per captured table.

    Column usage comes from the keys of non-null data elements; the declared
    type is the one in the latest message (by ``es``, then offset) that
    declares the column.  Both kinds of observation are exploded into one
    stream and resolved in a single grouping, so each message is read once.
    """
    used = F.flatten(F.transform(
        F.filter(F.coalesce(F.col("data"), F.array()), lambda e: e.isNotNull()),
        lambda e: F.transform(F.map_entries(e), lambda kv: F.struct(
            kv["key"].alias("column_name"), F.lit(True).alias("used"), kv["value"].isNull().alias("is_null"),
            F.lit(None).cast("string").alias("declared")))))
    declared = F.transform(F.map_entries(F.coalesce(F.col("mysql_type"), F.create_map().cast("map<string,string>"))),
                           lambda kv: F.struct(kv["key"].alias("column_name"), F.lit(False).alias("used"),
                                               F.lit(False).alias("is_null"), kv["value"].alias("declared")))
    seen = envs.select("database", "table", "es", "kafka_offset",
                       F.explode(F.concat(used, declared)).alias("o"))
    order = F.when(F.col("o.declared").isNotNull(), F.struct("es", "kafka_offset"))
    return (seen.groupBy("database", "table", F.col("o.column_name").alias("column_name"))
            .agg(F.max_by(F.col("o.declared"), order).alias("mysql_type"),
                 F.count_if(F.col("o.used")).alias("rows_seen"),
                 F.count_if(F.col("o.used") & F.col("o.is_null")).alias("null_values")))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    spread_by: str, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a ``rank`` from 1.

    Rows are first ranked within ``(group, hash bucket of spread_by)`` so that
    a group with very many members is split over many tasks; only ``k`` rows
    per bucket reach the final per-group ranking.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    pre = df.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def most_changed(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequently changed primary keys of each source table."""
    counts = rows.groupBy("database", "table", "pk").agg(F.count(F.lit(1)).alias("changes"))
    ranked = top_k_per_group(counts, ["database", "table"],
                             [F.col("changes").desc(), F.col("pk").asc()], k, "pk")
    return ranked.select("database", "table", F.col("rank").cast("int").alias("rank"), "pk", "changes")


def redelivery(raw: DataFrame) -> DataFrame:
    """Duplicate delivery per topic.

    ``redelivered`` counts extra copies of one record (same partition and
    offset); ``retried`` counts records whose value repeats that of a record
    with a smaller offset, as a producer retry does.  Values are compared by
    their SHA-256 digest and length, computed before any shuffle, so the
    exchanges carry 40 bytes per record instead of the message text.
    """
    keyed = raw.select("topic", "kafka_partition", "kafka_offset",
                       F.when(F.col("value").isNotNull() & (F.col("value") != ""),
                              F.struct(F.sha2(F.col("value"), 256).alias("h"),
                                       F.length("value").alias("n"))).alias("digest"))
    per_record = (keyed.groupBy("topic", "kafka_partition", "kafka_offset")
                  .agg(F.count(F.lit(1)).alias("copies"), F.max("digest").alias("digest")))
    delivered = per_record.groupBy("topic").agg(F.sum("copies").alias("delivered"),
                                                F.count(F.lit(1)).alias("records"))
    per_offset = (per_record.where(F.col("digest").isNotNull())
                  .groupBy("topic", "digest", "kafka_offset").agg(F.count(F.lit(1)).alias("n")))
    per_value = (per_offset.groupBy("topic", "digest")
                 .agg((F.sum("n") - F.min_by("n", "kafka_offset")).alias("retried")))
    retried = per_value.groupBy("topic").agg(F.sum("retried").alias("retried"))
    out = delivered.join(retried, "topic", "left")
    return out.select("topic", F.col("delivered").cast("bigint"), "records",
                      (F.col("delivered") - F.col("records")).cast("bigint").alias("redelivered"),
                      F.coalesce(F.col("retried"), F.lit(0)).cast("bigint").alias("retried"))


def capture_lag(envs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of commit-to-log and commit-to-topic delay per table.

    ``percentile_approx`` keeps a bounded sketch per group, so a large table
    never gathers its delays on one task; with ``accuracy`` 10,000 the rank
    error is at most 0.01% of the group size.
    """
    ok = envs.where(F.col("es").isNotNull() & F.col("ts").isNotNull() & (F.col("ts") < MAX_EPOCH_MS))
    log_lag = (F.col("ts") - F.col("es")).cast("double")
    topic_lag = (F.unix_millis(F.col("kafka_ts")) - F.col("es")).cast("double")
    agg = ok.groupBy("database", "table").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(log_lag, [0.5, 0.99], accuracy).alias("log"),
        F.percentile_approx(topic_lag, [0.5, 0.9, 0.99], accuracy).alias("topic"))
    return agg.select("database", "table", "n",
                      F.col("log")[0].alias("log_p50"), F.col("log")[1].alias("log_p99"),
                      F.col("topic")[0].alias("topic_p50"), F.col("topic")[1].alias("topic_p90"),
                      F.col("topic")[2].alias("topic_p99"))
