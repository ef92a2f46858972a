"""What streams remember between batches, keyed upserts and lookups by key."""

from __future__ import annotations

import json
import os
import re

from tidemark.sinks.upsert import upsert, upsert_statement
from tidemark.sources.lookup import rows_by_key


class Recorder:
    """Made-up connection: appends what it is asked to a file, answers from a fixed table."""

    def __init__(self, path):
        self.path = path

    def cursor(self):
        return self

    def _note(self, *entry):
        with open(f"{self.path}/{os.getpid()}-{id(self)}", "a", encoding="utf-8") as out:
            out.write(json.dumps(entry) + "\n")

    def executemany(self, statement, rows):
        self._note(statement, rows)

    def execute(self, statement, keys):
        self._note(statement, keys)
        self.found = [(k, int(k[1:])) for k in keys if k != "k3"]

    def fetchall(self):
        return self.found

    def commit(self):
        pass

    def close(self):
        pass


def _noted(path):
    return [json.loads(line) for name in os.listdir(path) for line in open(f"{path}/{name}", encoding="utf-8")]


def test_upsert_sends_absolute_values(spark, workdir):
    hours = spark.createDataFrame([("10:00", 5, 2), ("11:00", 7, 3)], "dt string, pv long, uv long")
    for _ in range(2):
        upsert(hours, lambda: Recorder(workdir), "traffic", ["dt"], batch_size=1)
    statement = "INSERT INTO traffic (dt, pv, uv) VALUES (%s, %s, %s) ON DUPLICATE KEY UPDATE pv = VALUES(pv), uv = VALUES(uv)"
    assert sorted(_noted(workdir)) == sorted([[statement, [["10:00", 5, 2]]], [statement, [["11:00", 7, 3]]]] * 2)
    assert upsert_statement("t", ["k", "v"], ["k"], "standard", "?") == (
        "INSERT INTO t (k, v) VALUES (?, ?) ON CONFLICT (k) DO UPDATE SET v = excluded.v")


def test_lookup_asks_only_for_the_keys_given(spark, workdir):
    keys = spark.createDataFrame([("k1",), ("k2",), (None,), ("k1",), ("k3",)], "orderId string").coalesce(1)
    got = rows_by_key(keys, lambda: Recorder(workdir), "order_dim", "order_id", "order_id string, energy int",
                      ["order_id", "energy"], group_size=2)
    assert sorted(map(tuple, got.collect())) == [("k1", 1), ("k2", 2)]
    asked = _noted(workdir)
    assert sorted(k for _, group in asked for k in group) == ["k1", "k2", "k3"]
    assert all(re.fullmatch(r"SELECT order_id, energy FROM order_dim WHERE order_id IN \(%s(, %s)?\)", s) for s, _ in asked)
