"""Warehouse load of the untyped score rows (``score_rows``)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import warehouse
from tidemark.operators.warehouse import TargetColumn
from tidemark.sources.tables import read_table

# Target table layout as the warehouse reports it.
SCORE_TARGET = (TargetColumn("user_id", "UInt64"), TargetColumn("score", "String"),
                TargetColumn("deleted", "UInt8"), TargetColumn("create_time", "DateTime"))
SCORE_SOURCES = ("user_id", "score", "deleted", "create_time")
SHARDS = 4


def _coerced(spark: SparkSession, base_dir: str, keep_nulls: bool = False) -> DataFrame:
    staged = read_table(spark, base_dir, "score_rows", spread=True)
    return warehouse.coerce(staged, SCORE_SOURCES, SCORE_TARGET, keep_nulls=keep_nulls)


def warehouse_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows with zero defaults, each assigned to one of four shards by user id."""
    rows = warehouse.loaded(_coerced(spark, base_dir), SCORE_TARGET, keep=("load_seq",))
    return rows.withColumn("shard", warehouse.shard_of(rows["user_id"], SHARDS))


def warehouse_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging rows that fail a cast, with the first failing target column."""
    return warehouse.quarantined(_coerced(spark, base_dir), ("load_seq",) + SCORE_SOURCES)


def coerce_keep_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows with missing values kept as nulls instead of zero defaults."""
    return warehouse.loaded(_coerced(spark, base_dir, keep_nulls=True), SCORE_TARGET, keep=("load_seq",))


def versioned_users_final(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded table read as a replacing table: newest version per user."""
    rows = warehouse.loaded(_coerced(spark, base_dir), SCORE_TARGET, keep=("load_seq",))
    return warehouse.replacing_final(rows, ["user_id"], ["create_time", "load_seq"],
                                     ["score", "deleted", "create_time", "load_seq"])


def load_to_shards(staged: DataFrame, target: Sequence[TargetColumn], sources: Sequence[str],
                   write_shard: Callable[[DataFrame, int], None], write_rejects: Callable[[DataFrame], None],
                   shards: int = SHARDS, key: str | None = None) -> None:
    """Load staging rows into a sharded warehouse table.

    The target types are checked before any row moves; rows that fail a cast
    go to ``write_rejects``; every other row goes to the shard its key
    hashes to, through ``write_shard(rows, shard)`` (for example
    ``sinks.jdbc.append`` bound to that shard's URL).  Each shard receives
    all of its rows, the last partial batch included.
    """
    warehouse.check_target(target)
    coerced = warehouse.coerce(staged, sources, target).persist()
    try:
        write_rejects(warehouse.quarantined(coerced, staged.columns))
        rows = warehouse.loaded(coerced, target)
        shard_key = key or target[0].name
        rows = rows.withColumn("_shard", warehouse.shard_of(F.col(shard_key), shards))
        for shard in range(shards):
            write_shard(rows.where(F.col("_shard") == shard).drop("_shard"), shard)
    finally:
        coerced.unpersist()
