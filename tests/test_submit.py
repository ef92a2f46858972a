"""The SQL-script job: statement splitting and the bundled traffic script."""

from __future__ import annotations

from tidemark.plans import submit, traffic


def test_split_statements_respects_quotes_and_comments():
    script = ("SET a = 1; -- a comment; with a semicolon\n"
              "SELECT ';' AS x, \"q;\" AS y, `c;` AS z;\n\n"
              "INSERT INTO t SELECT 'it\\'s; fine';   ;")
    assert submit.split_statements(script) == [
        "SET a = 1",
        "SELECT ';' AS x, \"q;\" AS y, `c;` AS z",
        "INSERT INTO t SELECT 'it\\'s; fine'",
    ]


def test_script_job_equals_the_dataframe_job(spark, sf001):
    got = sorted(tuple(r) for r in submit.sql_script_submit(spark, sf001).collect())
    want = sorted(tuple(r) for r in traffic.hourly_traffic(spark, sf001).collect())
    assert got == want
