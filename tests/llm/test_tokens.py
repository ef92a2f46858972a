"""Token counts and packing against the tokenizer applied to whole texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import packing, token_counts, token_words
from tidemark.llm.token_words import PieceCounts, WordIds, load_tokenizer

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["Hello", "world's", " ", "  ", "\n", "\n\n", "\t", "　", "\x1c", "\x01", "é", "é", "́", "12", "...",
         "<|endoftext|>", "<|startoftext|>", "don't", "İ", "中文", "🙂", "'s", "\r\n", "\x85"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_pieces_give_the_ids_of_whole_texts(text):
    whole = load_tokenizer(BYTES).encode(text, add_special_tokens=False).ids
    assert PieceCounts(BYTES).count([text]) == [len(whole)]
    assert WordIds(WORDS).encode([text])[0].tolist() == load_tokenizer(WORDS).encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("aZsSßÉéÿÑ'.,;:!?µ×", min_size=1, max_size=7), max_size=12).map(" ".join))
def test_plain_words_give_the_ids_of_whole_texts(text):
    assert WordIds(WORDS).encode([text])[0].tolist() == load_tokenizer(WORDS).encode(text, add_special_tokens=False).ids


def test_plain_words_skip_the_normalizer(monkeypatch):
    words = WordIds(WORDS)
    whole = words._ids("Some Plänty, plain; words plain?!")
    monkeypatch.setattr(words, "_ids", None)
    words._reset()
    assert words.encode(["Some Plänty,  plain;\nwords plain?!"])[0].tolist() == whole


def test_counts_of_odd_rows(spark):
    docs = [(1, "Hello world"), (1, "Hello world"), (2, None), (3, ""), (None, "x"), (4, "word " * 50_000)]
    got = token_counts.token_counts(spark.createDataFrame(docs, "doc_id long, text string"), BYTES).collect()
    expected = [(i, len((t or "").encode()), len(load_tokenizer(BYTES).encode(t or "").ids)) for i, t in docs]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert token_counts.token_counts(spark.createDataFrame([], "doc_id long, text string"), BYTES).collect() == []


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40), max_size=12))
def test_plan_places_every_piece_once_without_overlap(counts):
    capacity, filled = 30, Counter()
    plan = packing.plan_sequences(counts, capacity)
    spots = []
    for length, n in counts.items():
        runs = plan[plan["length"] == length].sort_values("first").to_numpy()
        for k in range(n):
            _, first, sequence, offset, each = runs[np.searchsorted(runs[:, 1], k, side="right") - 1]
            spots.append((sequence + (k - first) // each, offset + (k - first) % each * length, length))
            filled[spots[-1][0]] += length
    expected = {s: 0 for s in filled}
    for sequence, offset, length in sorted(spots):
        assert offset == expected[sequence]
        expected[sequence] += length
    assert max(filled.values(), default=0) <= capacity
    # Never worse than first-fit decreasing's guarantee of 11/9 of the least number, plus one.
    assert 9 * len(filled) <= 11 * -(-sum(filled.values()) // capacity) + 9 + 9 * sum(
        n for length, n in counts.items() if 3 * length > capacity)


def test_packed_pieces_restore_every_document(spark):
    rng = random.Random(4)
    docs = [(i, " ".join(rng.choice(["sun", "moon", "stars"]) for _ in range(rng.randrange(60)))) for i in range(200)]
    docs += [(900, None), (901, ""), (None, "sun"), (902, "moon " * 300), (902, "moon " * 300)]
    packed = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), WORDS, 64, with_ids=True)
    rows = packed.collect()
    joined = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    assert all(len(ids) <= 64 for ids in joined.values())
    for r in rows:
        ids = joined[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert ids == r["ids"] and zlib.crc32(np.array(ids, "<u4").tobytes()) == r["ids_crc32"]
    whole = [tuple([*load_tokenizer(WORDS).encode(t or "", add_special_tokens=False).ids, 0]) for _, t in docs]
    assert sum(map(len, whole)) == sum(r["length"] for r in rows)
    starts = Counter((r["doc_id"], r["piece"], tuple(r["ids"])) for r in rows)
    assert starts == Counter((i, p, ids[s:s + 64]) for (i, _), ids in zip(docs, whole)
                             for p, s in enumerate(range(0, len(ids), 64)))


def test_ids_stay_right_when_the_word_memory_overflows(monkeypatch):
    monkeypatch.setattr(token_words, "MAX_KNOWN", 40)
    texts = [" ".join(f"word{i * k % 97} common{i % 3}" for i in range(30)) for k in range(1, 12)]
    words = WordIds(WORDS)
    got = [ids.tolist() for text in texts for ids in words.encode([text])]
    assert got == [words.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
