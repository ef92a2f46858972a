"""Warehouse coercion: zero defaults, strict casts, rejects, shards, replacing reads."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tidemark.operators import warehouse
from tidemark.operators.warehouse import TargetColumn
from tidemark.plans.warehouse import SCORE_SOURCES, SCORE_TARGET
from pyspark.sql import functions as F

SCHEMA = "load_seq bigint, user_id string, score string, deleted string, create_time string"


def _coerce(spark, rows, keep_nulls=False):
    return warehouse.coerce(spark.createDataFrame(rows, SCHEMA), SCORE_SOURCES, SCORE_TARGET, keep_nulls)


def test_defaults_casts_and_rejects(spark):
    rows = [(1, "18446744073709551615", " 7 ", "255", "2026-10-05 00:00:01"),
            (2, "", "null", None, "null"),
            (3, "18446744073709551616", "1", "0", "2026-10-05 00:00:00"),
            (4, "5", "1", "true", "2026-10-05 00:00:00"),
            (5, "5", "1", "1", "2026-10-05T00:00:00"),
            (6, "5", "1", "1", "2026-02-30 00:00:00"),
            (7, "-1", "1", "256", "x")]
    c = _coerce(spark, rows)
    loaded = {r.load_seq: r for r in warehouse.loaded(c, SCORE_TARGET, keep=("load_seq",)).collect()}
    assert loaded[1].user_id == Decimal("18446744073709551615") and loaded[1].score == " 7 "
    assert loaded[2].user_id == 0 and loaded[2].score == "null" and loaded[2].deleted == 0
    assert loaded[2].create_time == datetime(1970, 1, 1)
    bad = {r.load_seq: r.bad_column for r in warehouse.quarantined(c, ["load_seq"]).collect()}
    assert bad == {3: "user_id", 4: "deleted", 5: "create_time", 6: "create_time", 7: "user_id"}
    kept = {r.load_seq: r for r in warehouse.loaded(_coerce(spark, rows, True), SCORE_TARGET,
                                                      keep=("load_seq",)).collect()}
    assert kept[2].user_id is None and kept[2].score is None and kept[2].create_time is None


def test_unknown_target_type_refused():
    with pytest.raises(ValueError):
        warehouse.check_target([TargetColumn("a", "Array(String)")])


def test_shard_is_stable_per_key(spark):
    df = spark.createDataFrame([(i % 7,) for i in range(100)], "k bigint")
    shards = {}
    for r in df.select("k", warehouse.shard_of(df["k"], 4).alias("s")).collect():
        assert 0 <= r.s < 4
        assert shards.setdefault(r.k, r.s) == r.s


def test_replacing_final_prefers_time_then_sequence(spark):
    rows = spark.createDataFrame([(1, 5, datetime(2026, 1, 1), "a"), (1, 6, datetime(2026, 1, 1), "b"),
                                  (1, 4, datetime(2025, 1, 1), "c"), (2, 1, datetime(2020, 1, 1), "d")],
                                 "user_id bigint, load_seq bigint, create_time timestamp, score string")
    out = {r.user_id: r.score for r in warehouse.replacing_final(
        rows, ["user_id"], ["create_time", "load_seq"], ["score", "create_time", "load_seq"]).collect()}
    assert out == {1: "b", 2: "d"}


def test_load_to_shards_writes_every_row_once(spark, sf001, workdir):
    import os

    from tidemark.plans.warehouse import load_to_shards
    staged = spark.read.parquet(os.path.join(sf001, "score_rows.parquet"))
    written = {}

    def write_shard(rows, shard):
        rows.write.parquet(os.path.join(workdir, f"shard={shard}"))
        written[shard] = True

    def write_rejects(rows):
        rows.write.parquet(os.path.join(workdir, "rejects"))

    load_to_shards(staged, SCORE_TARGET, SCORE_SOURCES, write_shard, write_rejects)
    loaded = spark.read.parquet(os.path.join(workdir, "shard=*"))
    rejects = spark.read.parquet(os.path.join(workdir, "rejects"))
    assert sorted(written) == [0, 1, 2, 3]
    assert loaded.count() + rejects.count() == staged.count()
    by_shard = None
    for shard in range(4):
        part = spark.read.parquet(os.path.join(workdir, f"shard={shard}")).select("user_id", F.lit(shard).alias("s"))
        by_shard = part if by_shard is None else by_shard.unionByName(part)
    spread = by_shard.groupBy("user_id").agg(F.count_distinct("s").alias("n"))
    assert spread.where(F.col("n") > 1).count() == 0
