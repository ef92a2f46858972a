"""The similarity join of shingle sets, compared with all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.conftest import physical_plan
from tests.llm import plain
from tidemark.llm import set_groups, set_join


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


@pytest.mark.parametrize("percent", [85, 60])
def test_similar_sets_share_a_signature(percent):
    rng = np.random.default_rng(3)
    checked = 0
    for _ in range(4000):
        size = int(rng.choice([1, 4, 7, 9, 14, 30, 100, 500]))
        a = rng.integers(0, 2**64, size, np.uint64)
        taken = rng.random(size) < rng.uniform(0, 0.3)
        b = np.append(a[~taken], rng.integers(0, 2**64, int(rng.integers(0, 1 + size // 6)), np.uint64))
        a, b = np.unique(a), np.unique(b)
        common = len(np.intersect1d(a, b))
        if 100 * common >= percent * (len(a) + len(b) - common) and common < max(len(a), len(b)):
            checked += 1
            assert len(np.intersect1d(set_join.signatures(a, percent), set_join.signatures(b, percent)))
    assert checked > 800


@pytest.mark.parametrize("block", [1024, 6])
def test_components_equal_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(set_join, "BLOCK_SETS", block)
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", 2000 * block)
    base = words(1, 150)
    docs = [(100 + i, " ".join(base)) for i in range(3)]
    for i in range(90):  # from hardly to heavily edited; some share edits, some are shorter
        rng = random.Random(i // 2)
        text = list(base)
        for place in rng.sample(range(150), i // 8):
            text[place] = f"edit{rng.randrange(10**6)}"
        text[-1 - i % 3] = f"own{i}"
        docs.append((200 + i, " ".join(text[:150 - i % 7])))
    docs += [(400 + i, " ".join(base[:60] + words(50 + i, 90))) for i in range(12)]
    docs += [(500, None), (501, ""), (502, " \n"), (503, "One two"), (504, "one TWO"), (505, "one two three"),
             (None, "one two"), (None, "alone here"), (506, " ".join(words(7, 20_000))), (100, " ".join(base)),
             (507, "a b c d e f g h i"), (508, "a b c d e f g h i j"), (509, "a b c d e f g h x")]
    table = spark.createDataFrame([(i, t, "mine", 1) for i, t in docs], "doc_id long, text string, set string, n int")
    got = set_join.linked_documents(table).collect()
    expected = [(doc, len(plain.shingles(text, 4)), group)
                for (doc, text), group in zip(docs, plain.groups(docs, 85, 4))]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert 20 < len({r["component_id"] for r in got}) < 90


def test_no_rows(spark):
    assert set_join.linked_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_signatures_are_shuffled_once_and_never_broadcast(spark, monkeypatch):
    signed = spark.createDataFrame([(7, 9, [1, 2]), (7, 9, [1, 2]), (8, 9, [2, 3]), (9, 9, [4]), (9, 9, [4])],
                                   "set long, n_shingles long, signatures array<long>")
    plans = []
    monkeypatch.setattr(set_join, "stored", lambda df, name: plans.append(physical_plan(df)) or df)
    lists = set_join._lists(signed)
    assert sorted(map(tuple, lists.collect())) == [(2, 7, 9, 2), (2, 8, 9, 1)]
    assert "".join(plans).count("Exchange") == 1


def test_lists_of_the_same_sets_count_once(spark):
    lists = [(value, name, 9, 1) for value, names in ((1, (7, 8)), (2, (8, 7)), (3, (7, 8, 9)), (4, (8, 9))) for name in names]
    kept = set_join._different(spark.createDataFrame(lists, "value long, set long, n long, copies long"))
    assert sorted(map(tuple, kept.collect())) == [row for row in lists if row[0] != 2]


def test_rows_of_a_long_list_are_not_dealt_to_one_task(spark):
    lists = spark.createDataFrame([(1, 7, 9, 7), (1, 8, 6, 8), (2, 5, 9, 5), (2, 6, 9, 5)],
                                  "value long, set long, n long, component long")
    found = set_groups._open(lists)
    assert sorted(map(tuple, found.collect())) == [(1, 7, 9, 7, 6, 7), (1, 8, 6, 8, 6, 7)]
    assert "hashpartitioning(value" not in physical_plan(found)


def test_groups_without_any_id(spark):
    first, second = words(11, 150), words(12, 150)
    docs = [(None, " ".join(first)), (None, " ".join(first[:-1])), (None, " ".join(second)), (5, " ".join(second[:-1]))]
    got = set_join.linked_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 147, None), (None, 146, None), (None, 147, 5), (5, 146, 5)], key=str)


def test_few_signatures_for_a_set():
    shingles = np.unique(np.random.default_rng(5).integers(0, 2**64, 490, np.uint64))
    assert len(set_join.signatures(shingles, 85)) < 200
