"""Rule routing by the snapshot in effect at arrival; rules here are made up."""

from __future__ import annotations

from datetime import datetime

from tidemark.operators import routing
from tests.conftest import physical_plan

ENV_SCHEMA = "kafka_offset bigint, kafka_ts timestamp, is_ddl_text string, database string, table string"
RULE_SCHEMA = "id bigint, isddl string, db_name string, table_name string, snapshot_at timestamp"


def test_snapshot_in_effect_decides(spark):
    t1, t2 = datetime(2026, 10, 5), datetime(2026, 10, 6)
    rules = spark.createDataFrame([
        (1, "false", "db", "a", t1), (2, "false", "db", "a", t1),  # same rule twice
        (3, "false", "db", "b", t2), (4, "False", "db", "c", t2), (5, "false", "db ", "d", t2),
    ], RULE_SCHEMA)
    envs = spark.createDataFrame([
        (0, datetime(2026, 10, 4), "false", "db", "a"),   # before any rules
        (1, datetime(2026, 10, 5, 1), "false", "db", "a"),
        (2, datetime(2026, 10, 5, 1), "false", "db", "b"),  # rule comes later
        (3, datetime(2026, 10, 6, 1), "false", "db", "a"),  # dropped by the newer snapshot
        (4, datetime(2026, 10, 6, 1), "false", "db", "b"),
        (5, datetime(2026, 10, 6, 1), "false", "db", "c"),  # case differs
        (6, datetime(2026, 10, 6, 1), "false", "db", "d"),  # trailing space differs
        (7, datetime(2026, 10, 6, 1), None, "db", "b"),     # missing flag
    ], ENV_SCHEMA)
    passed = sorted(r.kafka_offset for r in routing.route(envs, rules).collect())
    assert passed == [1, 4]
    stats = {(r.snapshot_at, r.table): (r.routed, r.records) for r in routing.routing_stats(envs, rules).collect()
             if r.is_ddl_text is not None}
    assert stats[(None, "a")] == (False, 1)
    assert stats[(t1, "a")] == (True, 1) and stats[(t2, "a")] == (False, 1) and stats[(t2, "b")] == (True, 1)


def test_no_rules_no_output(spark):
    rules = spark.createDataFrame([], RULE_SCHEMA)
    envs = spark.createDataFrame([(0, datetime(2026, 10, 5), "false", "db", "a")], ENV_SCHEMA)
    assert routing.route(envs, rules).count() == 0


def test_rules_distinct_keeps_exact_values(spark):
    t = datetime(2026, 10, 5)
    rules = spark.createDataFrame([(1, "false", "p", "x", t), (2, "false", "p", "x", t), (3, "false", "p ", "x", t),
                                   (4, None, "p", "x", t), (5, None, "p", "x", t)], RULE_SCHEMA)
    assert routing.rules_distinct(rules).count() == 3


def test_route_plan_broadcasts_rules(spark):
    rules = spark.createDataFrame([(1, "false", "db", "a", datetime(2026, 10, 5))], RULE_SCHEMA)
    envs = spark.createDataFrame([(0, datetime(2026, 10, 5), "false", "db", "a")], ENV_SCHEMA)
    plan = physical_plan(routing.route(envs, rules))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_snapshot_as_of_join_matches_broadcast_path(spark, sf001):
    from tidemark.plans import changelog
    envs = changelog.parsed_envelopes(spark, sf001)
    rules = changelog.rules(spark, sf001)
    broadcast = sorted((tuple(r) for r in routing.routing_stats(envs, rules).collect()), key=repr)
    as_of = sorted((tuple(r) for r in routing.routing_stats(envs, rules, max_compared=0).collect()), key=repr)
    assert as_of == broadcast
    plan = physical_plan(routing.with_snapshot(envs, rules, max_compared=0))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
