"""Inputs at the edge of what parsers accept; messages and shapes are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.geometry import parse_wkt
from tidemark.functions.json import ENVELOPE_FIELDS, object_reject_reason, with_parsed
from tidemark.operators import apps, spatial, warehouse

ACCEPTED = ['{"id":1}', ' {"id":1}\n', '{"id":"}{"}', "{}", '{"id":1,"data":"odd"}']
REFUSED = ['{"id":1} junk }', '{"id":1} , 0]  }', '{"id":1}{"id":2}', '{"id":1},{"id":2}', "{'id':1}", '{"id":NaN}', '{"id":1', "[{}]", "x"]


def test_exactly_one_json_object_is_accepted(spark):
    rows = spark.createDataFrame([(v,) for v in ACCEPTED + REFUSED], "value string")
    parsed = with_parsed(rows, "value", ENVELOPE_FIELDS, "p")
    reasons = {r[0]: r[1] for r in parsed.select("value", object_reject_reason(F.col("value"), F.col("p"))).collect()}
    assert [reasons[v] for v in ACCEPTED] == [None] * len(ACCEPTED)
    assert [reasons[v] for v in REFUSED] == ["malformed"] * len(REFUSED)


def test_tags_survive_an_odd_field_beside_them(spark):
    rows = spark.createDataFrame([(1, '{"event":"oops","tags":[{"name":"a","code":"b"}]}')], "kafka_offset long, value string")
    assert [(r["name"], r["code"]) for r in apps.tag_records(rows).collect()] == [("a", "b")]


def test_polygon_of_many_points(spark):
    n = 50_000
    ring = [f"{9 * math.cos(2 * math.pi * i / n):.6f} {9 * math.sin(2 * math.pi * i / n):.6f}" for i in range(n)]
    shape = spark.createDataFrame([(f"POLYGON(({', '.join(ring + ring[:1])}))",)], "wkt string")
    row = shape.select(parse_wkt(F.col("wkt")).alias("g")).select("g.valid", F.size(F.col("g.rings")[0])).first()
    assert tuple(row) == (True, n + 1)


def test_cluster_of_a_long_chain_in_any_numbering(spark):
    chain = [1, *range(150, 1, -1)]
    edges = spark.createDataFrame([(min(p), max(p)) for p in zip(chain, chain[1:])], "zone_a long, zone_b long")
    nodes = spark.createDataFrame([(i,) for i in [*chain, 999]], "feature_id long")
    got = {r["feature_id"]: r["cluster_id"] for r in spatial.connected_components(nodes, edges).collect()}
    assert got == {i: 1 for i in chain} | {999: 999}


def test_target_columns_come_from_the_database_types():
    schema = T.StructType([T.StructField(n, T.StringType(), True, {"jdbcClientType": t}) for n, t in (
        ("user_id", "UInt64"), ("score", "String"), ("deleted", "UInt8"), ("create_time", "DateTime"))])
    assert [c.type_name for c in warehouse.target_from_schema(schema)] == ["UInt64", "String", "UInt8", "DateTime"]
    with pytest.raises(ValueError):
        warehouse.target_from_schema(T.StructType([T.StructField("x", T.StringType(), True, {"jdbcClientType": "IPv6"})]))
