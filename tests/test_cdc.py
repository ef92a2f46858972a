"""Change envelopes, rejects, change rows, day buckets and archive lines on built rows.

All messages here are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime

from tidemark.operators import cdc
from tests.conftest import physical_plan

ES = 1592381570000  # 2020-06-17 08:12:50 UTC


def _records(spark, values):
    data = [("t", 0, i, datetime(2020, 6, 17), v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "topic string, kafka_partition int, kafka_offset bigint, "
                                       "kafka_ts timestamp, value string")


def _msg(**kw):
    base = {"id": 3, "database": "test", "table": "user_info", "type": "UPDATE", "isDdl": False,
            "es": ES, "ts": ES + 824, "sql": "", "pkNames": ["id"],
            "data": [{"id": "1", "name": "ada", "addr": "东区"}, {"id": "2", "name": "bo", "addr": None}],
            "old": [{"name": "a"}, {"name": "b"}]}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...}, ensure_ascii=False)


def test_rejects_and_envelopes_cover_every_record(spark):
    values = [_msg(), None, "", "{not json", '{"id": 1} trailing', "[1, 2]", '"text"', _msg(id="2")]
    recs = _records(spark, values)
    reasons = {r.kafka_offset: r.reason for r in cdc.rejects(recs).collect()}
    assert reasons == {1: "null", 2: "empty", 3: "malformed", 4: "malformed", 5: "malformed", 6: "malformed"}
    envs = {r.kafka_offset: r for r in cdc.envelopes(recs).collect()}
    assert set(envs) == {0, 7}
    assert envs[7].id == 2 and envs[0].id == 3
    assert envs[0].n_rows == 2 and envs[0].is_ddl is False


def test_flag_and_number_parsing(spark):
    values = [_msg(isDdl="true"), _msg(isDdl="false"), _msg(isDdl=...), _msg(isDdl="True"),
              _msg(es="12"), _msg(es=...), _msg(id="x1")]
    envs = sorted(cdc.envelopes(_records(spark, values)).collect(), key=lambda r: r.kafka_offset)
    assert [e.is_ddl for e in envs[:4]] == [True, False, None, None]
    assert [e.is_ddl_text for e in envs[:4]] == ["true", "false", None, None]
    assert envs[4].es == 12 and envs[5].es is None and envs[6].id is None


def test_change_rows_skip_null_elements_but_count_positions(spark):
    values = [_msg(data=[None, {"id": "9", "type": "x"}]), _msg(data=None), _msg(data=[]), _msg(data=...)]
    rows = cdc.change_rows(cdc.envelopes(_records(spark, values))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.pos == 1 and r.type == "UPDATE" and r.row == {"id": "9", "type": "x"} and r.id == 3
    assert r.event_time == datetime(2020, 6, 17, 8, 12, 50)


def test_day_bucket_and_failures(spark):
    values = [_msg(), _msg(es=...), "{bad", _msg(database=None)]
    got = {r.kafka_offset: r.bucket for r in cdc.record_buckets(_records(spark, values)).collect()}
    assert got == {0: "test/user_info/dt=20200617", 1: "failed_00000000", 2: "failed_00000000",
                   3: "failed_00000000"}


def test_archive_lines_print_null_and_keep_commas(spark):
    values = [_msg(data=[{"id": "2", "name": "bo, jr", "addr": None}])]
    rows = cdc.change_rows(cdc.envelopes(_records(spark, values)))
    line = cdc.archive_lines(rows, ["id", "name", "addr"]).collect()[0]
    assert line.line == f"3,test,user_info,{ES},{ES + 824},UPDATE,2,bo, jr,null"
    assert line.dt == "20200617"


def test_quoted_lines_round_trip(spark):
    tricky = [{"id": "1", "name": 'say "hi", then\nleave', "addr": ""},
              {"id": "2", "name": "null", "addr": None}, {"id": "3", "name": "a\r\nb"}]
    rows = cdc.change_rows(cdc.envelopes(_records(spark, [_msg(data=tricky)])))
    lines = sorted(r.line for r in cdc.archive_lines(rows, ["id", "name", "addr"], quoted=True).collect())
    parsed = [next(csv.reader(io.StringIO(line, newline=""))) for line in lines]
    assert [p[6:] for p in parsed] == [["1", 'say "hi", then\nleave', ""], ["2", "null", ""], ["3", "a\r\nb", ""]]
    assert lines[0].endswith(',""')  # an empty string stays distinguishable from a null
    assert lines[1].endswith(",null,")


def test_parse_happens_once(spark):
    envs = cdc.envelopes(_records(spark, [_msg()]))
    plan = physical_plan(envs)
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_copies_count_once(spark):
    recs = _records(spark, [_msg()])
    doubled = recs.unionByName(recs)
    assert cdc.envelopes(cdc.distinct_records(doubled)).count() == 1
    assert doubled.count() == 2


def test_event_day_in_another_zone(spark):
    rows = cdc.change_rows(cdc.envelopes(_records(spark, [_msg(es=1592431200000)])))  # 2020-06-17 22:00 UTC
    assert {r.dt for r in cdc.archive_lines(rows, ["id"]).collect()} == {"20200617"}
    assert {r.dt for r in cdc.archive_lines(rows, ["id"], zone="Asia/Shanghai").collect()} == {"20200618"}


def test_field_of_unexpected_type_keeps_the_message(spark):
    values = ['{"id": 7, "database": "d", "table": "t", "data": "oops", "isDdl": false}',
              '{"id": 8, "database": "d", "table": "t", "data": [{"a": "1"}], "mysqlType": [1]}']
    recs = _records(spark, values)
    envs = {r.kafka_offset: r for r in cdc.envelopes(recs).collect()}
    assert envs[0].id == 7 and envs[0].data is None and envs[0].is_ddl is False
    assert envs[1].id == 8 and envs[1].n_rows == 1
    assert cdc.rejects(recs).count() == 0
