"""Behaviour-record parsing, skip reasons and hourly counts; records are made up."""

from __future__ import annotations

from datetime import datetime

from tidemark.operators import traffic
from tests.conftest import physical_plan


def _records(spark, values):
    rows = [(0, i, datetime(2026, 10, 5), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")


def test_reasons_and_hours(spark):
    values = ['{"user_id":"1","ts":"2026-10-05T01:02:03Z"}', '{"user_id":"2","ts":"2026-10-05 01:59:59"}',
              '{"user_id":null,"ts":"2026-10-05T01:00:00Z","ua":"x"}', None, "", "{trunc", '{"user_id":"1"}',
              '{"user_id":"1","ts":"2026/10/05 01:00:00"}', '{"user_id":"1","ts":"2026-13-05T01:00:00Z"}',
              '{"user_id":"1","ts":null}']
    recs = _records(spark, values)
    reasons = {r.kafka_offset: r.reason for r in traffic.behavior_rejects(recs).collect()}
    assert reasons == {3: "null", 4: "empty", 5: "malformed", 6: "no_ts", 7: "bad_ts", 8: "bad_ts", 9: "no_ts"}
    hourly = traffic.hourly_pv_uv(traffic.counted(recs)).collect()
    assert [(r.dt, r.pv, r.uv) for r in hourly] == [("2026-10-05 01:00", 3, 2)]


def test_heavy_users_threshold(spark):
    values = ['{"user_id":"crawler","ts":"2026-10-05T01:02:03Z"}'] * 50
    values += ['{"user_id":"u%d","ts":"2026-10-05T01:02:03Z"}' % i for i in range(150)]
    heavy = traffic.heavy_users(traffic.counted(_records(spark, values)), 0.01).collect()
    assert [(r.user_id, r.est_records, round(r.share, 3)) for r in heavy] == [("crawler", 50.0, 0.25)]


def test_parse_once(spark):
    plan = physical_plan(traffic.counted(_records(spark, ["{}"])))
    assert plan.count("from_json") == 1
