"""Stretches of words that repeat with a fixed period, from an enhanced suffix array.

A text that says the same words over and over (a stuck generator, a pasted
list) has runs: stretches in which words ``period`` apart are identical.

1. Texts are joined, each closed by a word of its own, and the suffixes that
   share their first ``SHORTEST`` words with another suffix of the same text
   are sorted by prefix doubling.  The ranks of every step are kept and give
   the common prefix lengths of neighbours.
2. Every common prefix length splits its interval of the suffix array in two.
   For each suffix ``i`` of the smaller side, the inverse suffix array tells
   whether ``i + depth`` or ``i - depth`` lies on the other side: then two
   copies of ``depth`` words follow each other and the repetition ends there.
   Intervals come from the array alone; no tree is built.
3. Such a square is the last one of its run.  Rotating it to the left while
   the words agree gives the start; squares of several periods at the same end
   are merged into the run with the smallest.

Squares shorter than ``SHORTEST`` words are not looked up: a run of 12 words
with a period of 1 to 3 also holds squares of 4 or 6 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 4
# Least length of a run in words, whatever its period.
RUN_WORDS = 12
# Texts are joined up to about this many words; a longer text is handled alone.
BATCH_WORDS = 400_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _repeated(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Places whose first ``SHORTEST`` words occur more than once in their text."""
    last = len(words) - SHORTEST + 1
    grams = owner[:last] * _FACTOR
    for k in range(SHORTEST):
        grams = _mixed(grams * _FACTOR + words[k:last + k])
    order = np.argsort(grams)
    same = grams[order][1:] == grams[order][:-1]
    return np.sort(order[np.append(same, False) | np.append(False, same)])


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and size of the group each sorted key belongs to."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(first, len(keys)))
    return np.repeat(first, sizes), np.repeat(sizes, sizes)


def _suffix_array(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that share ``SHORTEST`` words with another, in order, and common prefix lengths of neighbours."""
    active = _repeated(words, owner)
    # What follows a repeated stretch starts at most SHORTEST words after such a place; no other order is needed.
    needed = np.union1d(active, active + SHORTEST)
    keys = [words[needed + k] for k in reversed(range(SHORTEST))] + [owner[needed]]
    order = np.lexsort(keys)
    differs = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    ranks = np.arange(len(words)) + len(needed)
    ranks[needed[order]] = np.maximum.accumulate(np.where(np.append(True, differs)[:len(order)], np.arange(len(order)), 0))
    suffixes, width, levels = active, SHORTEST, []
    while len(active):
        levels.append((width, ranks.astype(np.int32 if len(ranks) < 2**30 else np.int64)))
        keys = ranks[active] * (2 * len(ranks)) + ranks[active + width]
        order = np.argsort(keys, kind="stable")
        active, keys = active[order], keys[order]
        old_first, _ = _groups(ranks[active])
        new_first, sizes = _groups(keys)
        ranks[active] += new_first - old_first
        active, width = active[sizes > 1], 2 * width
    suffixes = suffixes[np.argsort(ranks[suffixes])]
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    for width, level in reversed(levels):
        step = width * (level[a] == level[b])
        a, b = a + step, b + step
    for _ in range(SHORTEST - 1):
        step = words[a] == words[b]
        a, b = a + step, b + step
    return suffixes, a - suffixes[:-1]


def _nearest(depth: np.ndarray, strict: bool) -> np.ndarray:
    """Index of the nearest earlier depth that is smaller (or, if not ``strict``, equal); -1 if none."""
    at = np.arange(len(depth)) - 1
    open_ = np.flatnonzero(at >= 0)
    while len(open_):
        before = depth[at[open_]]
        open_ = open_[before >= depth[open_] if strict else before > depth[open_]]
        at[open_] = at[at[open_]]
        open_ = open_[at[open_] >= 0]
    return at


def _last_squares(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(start, depth)`` of all squares whose repetition ends with them."""
    suffixes, depth = _suffix_array(words, owner)
    # depth[x] lies between the suffixes x and x + 1; its interval reaches from low to high.
    low = _nearest(depth, True) + 1
    high = len(depth) - _nearest(depth[::-1], False)[::-1]
    split = np.flatnonzero(depth >= SHORTEST)
    low, high, depth = low[split], high[split], depth[split]
    split = split + 1
    left = split - low <= high - split
    start = np.where(left, low, split)
    size = np.where(left, split - low, high - split)
    other = np.where(left, split, low), np.where(left, high, split)
    place = np.full(len(words), -1)
    place[suffixes] = np.arange(len(suffixes))
    nodes = np.repeat(np.arange(len(size)), size)
    members = np.arange(len(nodes)) - np.repeat(np.cumsum(size) - size, size) + start[nodes]
    i, d = suffixes[members], depth[nodes]

    def opposite(j: np.ndarray) -> np.ndarray:
        return (place[j] >= other[0][nodes]) & (place[j] < other[1][nodes])

    follows, precedes = opposite(i + d), opposite(np.maximum(i - d, 0))
    return np.append(i[follows], i[precedes] - d[precedes]), np.append(d[follows], d[precedes])


def _rotated(words: np.ndarray, start: int, period: int) -> int:
    """How far to the left a repetition with ``period`` that holds ``start`` reaches."""
    step = 64
    while True:
        low = max(start - step, 0)
        differs = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differs):
            return low + int(differs[-1]) + 1
        start, step = low, 2 * step


def periodic_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Runs ``(start, length, period)`` of each text, given as 64-bit hashes of its words."""
    # Each text is closed by a word that occurs nowhere else; so is the front, where rotation stops.
    closing = _mixed(np.arange(1, len(texts) + SHORTEST + 1, dtype=np.uint64) * _FACTOR)
    parts = [closing[:1]]
    for text, end in zip(texts, closing[1:]):
        parts += [text, np.array([end])]
    words = np.concatenate([*parts, closing[len(texts) + 1:]])
    firsts = np.cumsum([1] + [len(t) + 1 for t in texts])
    owner = np.searchsorted(firsts, np.arange(len(words)), "right").astype(np.uint64)
    starts, depths = _last_squares(words, owner)
    ends = starts + 2 * depths
    order = np.lexsort((depths, ends))
    ends, depths = ends[order], depths[order]
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    cuts = np.flatnonzero(np.append(True, ends[1:] != ends[:-1])) if len(ends) else []
    for a, b in zip(cuts, [*cuts[1:], len(ends)]):
        end, periods = int(ends[a]), depths[a:b]
        while len(periods):
            period = int(periods[0])
            square = words[end - 2 * period:end]
            period = next((q for q in range(1, SHORTEST) if period % q == 0 and (square[q:] == square[:-q]).all()), period)
            start = _rotated(words, end - 2 * period, period)
            if end - start >= RUN_WORDS:
                text = int(owner[start]) - 1
                found[text].append((start - int(firsts[text]), end - start, period))
            # Squares made of several periods belong to the same run.
            periods = periods[(periods % period != 0) | (2 * periods > end - start)]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def _kept(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words but for those that a run repeats, joined by single spaces."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, text)`` for every row of ``docs``.

    Words are runs of anything but ASCII white space.  ``runs`` holds every
    stretch of at least 12 words and two periods that repeats with a smallest
    period and cannot be extended, by start and period, words numbered from 0.
    ``text`` keeps the words that no run repeats, joined by single spaces; a
    null text has no words.  Rows are handled one by one, so repeated rows and
    rows without an id keep their own results.  A task holds its largest text
    with about a hundred bytes a word.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.encode(F.col(text_col).cast("string"), "UTF-8").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def results(ids: pa.Array, texts: list[list[bytes]]) -> pa.RecordBatch:
        hashed = [np.fromiter(map(xxhash.xxh3_64_intdigest, t), np.uint64, len(t)) for t in texts]
        runs = periodic_runs(hashed)
        kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
        as_rows = [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs]
        return pa.RecordBatch.from_arrays(
            [ids, pa.array([len(t) for t in texts], pa.int64()), pa.array(as_rows, kind),
             pa.array([_kept(t, r) for t, r in zip(texts, runs)], pa.binary())], names=["id", "n_words", "runs", "text"])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, words, texts = 0, 0, []
            for row, text in enumerate(batch.column("text")):
                texts.append((text.as_py() or b"").split())
                words += len(texts[-1])
                if words >= BATCH_WORDS or row == batch.num_rows - 1:
                    yield results(batch.column("id").slice(first, len(texts)), texts)
                    first, words, texts = row + 1, 0, []

    found = rows.mapInArrow(collapse, f"id {id_type}, n_words bigint, runs {RUNS_TYPE}, text binary")
    return found.select(F.col("id").alias(id_col), "n_words", "runs", F.col("text").cast("string").alias("text"))


def run_summary(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``collapse_runs``: number of runs, the longest one, digests of all runs and of the text.

    Of runs of equal length the one that starts first counts, then the one
    with the smaller period; without runs its columns are null.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapsed.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
