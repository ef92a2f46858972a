"""Documents: decontamination, line and near-duplicate removal, toxicity."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tidemark.llm import decontamination, line_dedup, near_duplicates, toxicity

DOCS = "doc_id long, text string, sketch string, removed_lines string"


def table(spark, rows, schema=DOCS):
    """Rows of id and text, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "mine", "mine") for i, t in rows], schema)


def invented_words(seed, n, vocabulary=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=80), st.lists(st.integers(1, 5), min_size=1, max_size=4))
def test_index_finds_every_occurrence(text, phrase):
    index = decontamination.FmIndex(np.array(text))
    found = sorted(index.search(np.array([phrase]))[1].tolist())
    assert found == [i for i in range(len(text) - len(phrase) + 1) if text[i:i + len(phrase)] == phrase]


def test_contamination_equals_lookup_of_every_phrase(spark):
    item = invented_words(1, 40)
    items = [(1, " ".join(item)), (2, "Short phrase"), (3, ""), (4, None), (None, " ".join(item[5:30])),
             (5, " ".join(item[10:30]))]
    filler = invented_words(2, 600)
    docs = [(1, " ".join(filler[:100] + item[3:25] + filler[100:150])), (2, " ".join(item).upper() + "!"),
            (3, None), (4, ""), (5, "?!"), (6, "a SHORT, phrase here " + " ".join(filler)),
            (7, " ".join(item[:12])), (2, " ".join(item).upper() + "!"), (None, " ".join(item)),
            (8, " ".join((item[:20] + ["x"]) * 400))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (decontamination.BLOCK_BYTES, 100):
        got = decontamination.contamination(table(spark, docs), benchmark, block_bytes=block_bytes).collect()
        expected = [(doc, *plain.phrase_hits(text, items)) for doc, text in docs]
        assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], list(r["items"])) for r in got), key=str) == sorted(
            expected, key=str)
        assert all(r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"]) for r in got)


def test_shards_cut_long_texts_without_losing_phrases(monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 20)
    item = invented_words(3, 15)
    phrases = decontamination.Phrases.of([("1", " ".join(item).encode())], 13)
    text = " ".join(item * 9)
    (n, spans, items), = decontamination.find_phrases([text.encode()], phrases)
    assert (n, sum(b - a for a, b in spans), items) == plain.phrase_hits(text, [(1, " ".join(item))])


def test_no_documents_or_no_benchmark(spark):
    none = table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(none, items).collect() == []
    assert [r["n_hit"] for r in decontamination.contamination(table(spark, [(1, "a b")]), items).collect()] == [0]
    assert near_duplicates.near_duplicates(none).collect() == []
    assert line_dedup.without_repeated_lines(none).collect() == []


def test_repeated_runs_of_lines_go_but_for_the_first(spark):
    passage = [" ".join(invented_words(s, 9)) for s in range(8)]
    docs = [(1, "\n".join(["start", *passage, "end"])), (2, "\n".join(["other", *passage[:6], "more"])),
            (3, "\n".join([passage[0], "between", passage[1]])), (4, None), (5, ""), (6, "\n".join(passage)),
            (7, "\n".join(passage[:3] + ["", "  "] + passage[3:])), (8, "\n".join(["again " * 30] * 3)),
            (9, " ".join(invented_words(99, 20_000)))]
    got = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(table(spark, docs), min_words=40).collect()}
    assert [got[i]["text"] for i, _ in docs] == plain.without_repeats(docs, 40)
    assert got[1]["removed_lines"] == [] and got[3]["removed_lines"] == [] and got[6]["text"] == ""
    assert got[2]["sketch"] == "mine"


def test_repeated_runs_go_to_their_last_line(spark):
    lines = [" ".join(invented_words(20 + i, n)) for i, n in enumerate((60, 20, 20, 3, 45, 9, 1))]
    docs = [(1, "\n".join(lines)), (2, "\n".join(["new", *lines[:3], "other"])), (3, "\n".join(lines)),
            (4, "\n".join(["new", *lines[2:6], "", "other"])), (5, "\n".join(lines[1:3]))]
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(table(spark, docs)).collect()}
    assert [got[i] for i, _ in docs] == plain.without_repeats(docs, 50)
    assert (got[2], got[3], got[4], got[5]) == ("new\nother", "", "new\n\nother", docs[4][1])


def test_document_delivered_twice_matches_others(spark):
    passage = "\n".join(" ".join(invented_words(40 + i, 9)) for i in range(8))
    docs = [(1, f"start\n{passage}"), (1, f"start\n{passage}"), (2, f"{passage}\nend"), (3, f"new\n{passage}"),
            (3, f"new\n{passage}"), (None, "one line"), (None, "one line")]
    got = line_dedup.without_repeated_lines(table(spark, docs)).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in got), key=str) == sorted(
        [(1, docs[0][1])] * 2 + [(2, "end")] + [(3, "new")] * 2 + [(None, "one line")] * 2, key=str)


def test_columns_named_like_those_of_the_operator_stay(spark):
    line = " ".join(invented_words(7, 60))
    docs = table(spark, [(1, line), (2, f"new\n{line}")]).selectExpr(
        "doc_id", "text", "'a' as id", "'b' as copy", "'c' as _dedup_id", "'d' as lines", "'e' as removed_lines")
    got = {r["doc_id"]: tuple(r)[1:] for r in line_dedup.without_repeated_lines(docs).select(docs.columns).collect()}
    assert got == {1: (line, "a", "b", "c", "d", []), 2: ("new", "a", "b", "c", "d", [1])}


@pytest.mark.parametrize("block", [512, 7])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block * 1000)
    base = invented_words(5, 120)
    docs = [(100 + i, " ".join(base)) for i in range(3)]
    for i in range(40):  # near copies, from hardly to heavily edited
        rng = random.Random(i)
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        docs.append((200 + i, " ".join(words)))
    shared = " ".join(base[:30])
    docs += [(300 + i, shared + " " + " ".join(invented_words(1000 + i, 100))) for i in range(20)]
    docs += [(400, None), (401, ""), (402, " \n"), (403, "One two"), (404, "one TWO"), (405, "one two three"),
             (406, "one two"), (None, "one two"), (None, "alone here"), (407, " ".join(invented_words(7, 20_000)))]
    got = near_duplicates.near_duplicates(table(spark, docs)).collect()
    expected = [(doc, len(plain.shingles(text)), group, doc == group)
                for (doc, text), group in zip(docs, plain.groups(docs))]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_copies_that_resemble_only_some_others(spark):
    base = invented_words(11, 400)
    docs = []
    for i in range(150):  # most are too far from the original and from each other, some are linked in chains
        rng = random.Random(i // 2)
        words = list(base)
        for place in rng.sample(range(400), 14 + i // 4 % 20):
            words[place] = f"edit{rng.randrange(10**6)}"
        words[i] = f"own{i}"
        docs.append((i, " ".join(words)))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(table(spark, docs)).collect()}
    assert got == {doc: group for (doc, _), group in zip(docs, plain.groups(docs))}
    assert 10 < len(set(got.values())) < 140


def test_heavily_edited_copies_are_not_compared_in_blocks(spark, monkeypatch):
    base = invented_words(13, 400)
    docs = []
    for i in range(60):  # each too far from all others, though they share most of their words
        words = list(base)
        for place in random.Random(i).sample(range(400), 20):
            words[place] = f"edit{i}of{place}"
        docs.append((i, " ".join(words)))
    compared, in_blocks = [], near_duplicates.in_blocks
    monkeypatch.setattr(near_duplicates, "in_blocks",
                        lambda members, *rest: compared.append(members.count()) or in_blocks(members, *rest))
    got = near_duplicates.near_duplicates(table(spark, docs)).collect()
    assert {r["component_id"] for r in got} == set(range(60))
    assert compared[0] == 0


def test_lower_similarity_than_sketches_allow_is_refused(spark):
    with pytest.raises(ValueError):
        near_duplicates.near_duplicates(table(spark, []), percent=60)


def test_toxicity_is_learnt_from_labels(spark):
    # Made-up insults with random endings, spread over otherwise random text.
    def text(seed, toxic):
        words = invented_words(seed, 80, 500)
        words = ["".join("klmnoprstu"[int(d)] for d in w[1:].zfill(4)) for w in words]
        for k in range(4 if toxic else 0):
            words.insert(7 * k + seed % 5, ("grumbax", "zwiffel")[(seed + k) % 2] + "aeiou"[(seed + k) % 5])
        return " ".join(words)

    rows = [(i, text(i, i % 3 == 0)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = table(spark, rows + [(900, None), (901, ""), (902, "12 %"), (None, rows[0][1]), (903, rows[1][1] * 500)])
    model = toxicity.train(*toxicity.labelled_sample(docs, labels))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    held_out = range(200, 300)
    assert sum(got[i]["predicted"] == int(i % 3 == 0) for i in held_out) >= 95
    assert [got[i]["predicted"] for i in (900, 901, 902, None, 903)] == [0, 0, 0, 1, 0]
    assert all(0 <= r["score"] <= 1 and (r["score"] >= 0.5) == bool(r["predicted"]) for r in got.values())


def test_without_labels_nothing_is_toxic(spark):
    docs = table(spark, [(1, "any text")])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(*toxicity.labelled_sample(docs, labels))
    assert [r["predicted"] for r in toxicity.score_toxicity(docs, model).collect()] == [0]


def test_training_texts_do_not_reach_the_driver(spark, monkeypatch):
    docs = table(spark, [(i, " ".join(invented_words(i, 200))) for i in range(20)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    collect, received = type(docs).collect, []
    monkeypatch.setattr(type(docs), "collect", lambda self: received.append(collect(self)) or received[-1])
    toxicity.train(*toxicity.labelled_sample(docs, labels))
    assert received and all(len(str(value)) < 50 for rows in received for row in rows for value in row)
