"""Periodic runs of words, compared with a search over every period."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np

from tests.llm import plain
from tidemark.llm import periodic_runs

repetitive = st.tuples(st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(0, 3), min_size=1, max_size=9),
                       st.integers(0, 8), st.lists(st.integers(0, 2), max_size=9)).map(
    lambda t: t[0] + t[1] * t[2] + t[3])


@settings(max_examples=300, deadline=None)
@given(st.lists(repetitive, max_size=4))
def test_runs_equal_a_search_over_every_period(texts):
    hashed = [np.array([w * 7919 + 13 for w in t], np.uint64) for t in texts]
    assert periodic_runs.periodic_runs(hashed) == [plain.periodic_runs(t) for t in texts]


def test_texts_are_collapsed(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", 50)
    long = " ".join(f"w{i % 977}" for i in range(3_000))
    docs = [(1, "start " + "again and " * 9 + "again end"), (1, "start " + "again and " * 9 + "again end"), (2, None),
            (3, ""), (4, " \n\t"), (None, "a b " * 12), (5, "one\ntwo  three"), (6, long), (7, "x " * 11),
            (8, "a b c d e f " * 2 + "a b c d e f g " * 3)]
    table = spark.createDataFrame([(i, t, "mine", 0) for i, t in docs], "doc_id long, text string, runs string, id int")
    got = periodic_runs.collapse_runs(table)
    expected = []
    for doc, text in docs:
        words = [w for w in (text or "").translate(plain.ASCII_SPACES).split(" ") if w]
        runs = plain.periodic_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted(((r[0], r[1], [tuple(x) for x in r[2]], r[3]) for r in got.collect()), key=str) == sorted(
        expected, key=str)
    summary = {r["doc_id"]: r for r in periodic_runs.run_summary(got).collect()}
    assert tuple(summary[1])[1:6] == (1, 1, 19, 2, 9500)
    assert summary[1]["runs_sha256"] == hashlib.sha256(b"1,19,2\n").hexdigest()
    assert summary[1]["collapsed_sha256"] == hashlib.sha256(b"start again and end").hexdigest()
    assert tuple(summary[2]) == (2, 0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_summary(periodic_runs.collapse_runs(none)).collect() == []
