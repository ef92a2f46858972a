"""Benchmark decontamination by full-text search over the training documents.

Documents are indexed shard by shard.  A shard is a bounded run of text within
a Spark task; its FM-index consists of the Burrows-Wheeler transform of the
word ids in a wavelet matrix and a sample of suffix positions.  Every phrase
(13 consecutive words of a benchmark item, or the whole item if shorter) is
searched backwards, all phrases at once; occurrences are located by walking to
the next sampled suffix, and overlapping ones merge into spans.

Words that no item contains cannot belong to an occurrence.  They split the
text, and only stretches long enough to hold a phrase enter the index, each
distinct stretch once per shard.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

PHRASE_WORDS = 13
# Words indexed at a time within a task.
SHARD_WORDS = 1_000_000
# Benchmark text searched in one pass; a larger benchmark takes several.
BLOCK_BYTES = 32_000_000
# One suffix position in so many is stored.
SAMPLE_EVERY = 8
# A-Z become lower case; every other ASCII character that is not a letter or digit becomes a space.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
               for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters and digits (A-Z lower-cased) and non-ASCII characters."""
    return text.translate(_WORDS).split() if text else []


@dataclass
class Phrases:
    """Distinct phrases of some benchmark items as word ids, grouped by length."""

    ids: dict[bytes, int]
    by_length: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]

    @classmethod
    def of(cls, benchmark: list[tuple[str | None, bytes | None]], size: int) -> Phrases:
        ids: dict[bytes, int] = {}
        found: dict[int, dict[tuple[int, ...], set[str]]] = {}
        for item, text in benchmark:
            words = [ids.setdefault(w, len(ids) + 1) for w in words_of(text)]
            n = min(size, len(words))
            for at in range(len(words) - n + 1 if n else 0):
                found.setdefault(n, {}).setdefault(tuple(words[at:at + n]), set()).update([item] if item else [])
        return cls(ids, {n: np.array(list(p), dtype=np.int64) for n, p in found.items()},
                   {n: [sorted(v) for v in p.values()] for n, p in found.items()})


class FmIndex:
    """Full-text index of a sequence of positive ids, searched for many phrases at once."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)  # the end, smaller than every word
        order = _suffix_order(text)
        bwt = text[order - 1]
        self.size = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # Wavelet matrix: one bit of every id per level, highest first, with the ones counted up to each place.
        self.levels = []
        rows = bwt
        for bit in reversed(range(max(int(text.max()).bit_length(), 1))):
            ones = (rows >> bit) & 1
            rank = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, rank, len(ones) - int(rank[-1])))
            rows = np.concatenate([rows[ones == 0], rows[ones == 1]])
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample_rank = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def rank(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each id occurs in the transform before the row ``ends``."""
        starts = np.zeros_like(ends)
        for bit, ones, zeros in self.levels:
            on = (ids >> bit) & 1 == 1
            starts = np.where(on, zeros + ones[starts], starts - ones[starts])
            ends = np.where(on, zeros + ones[ends], ends - ones[ends])
        return ends - starts

    def id_at(self, rows: np.ndarray) -> np.ndarray:
        """The id in each row of the transform."""
        out = np.zeros_like(rows)
        for bit, ones, zeros in self.levels:
            on = ones[rows + 1] - ones[rows]
            out |= on.astype(out.dtype) << bit
            rows = np.where(on == 1, zeros + ones[rows], rows - ones[rows])
        return out

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: ``(phrase, position)`` of every occurrence of the rows of ``phrases``."""
        phrase = np.flatnonzero((phrases < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(phrase), np.int64), np.full(len(phrase), self.size, np.int64)
        for column in reversed(range(phrases.shape[1])):
            ids = phrases[phrase, column]
            low, high = self.first[ids] + self.rank(ids, low), self.first[ids] + self.rank(ids, high)
            alive = low < high
            phrase, low, high = phrase[alive], low[alive], high[alive]
        counts = high - low
        rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.repeat(phrase, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back until one is sampled."""
        at, steps = rows.copy(), np.zeros_like(rows)
        walking = np.flatnonzero(~self.sampled[at])
        while len(walking):
            ids = self.id_at(at[walking])
            at[walking] = self.first[ids] + self.rank(ids, at[walking])
            steps[walking] += 1
            walking = walking[~self.sampled[at[walking]]]
        return self.samples[self.sample_rank[at]] + steps


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in lexical order, by doubling the compared length until all differ."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    width, n = 1, len(text)
    while True:
        following = np.zeros(n, np.int64)
        following[:n - width] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


def _stretches(known: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Runs of at least ``least`` non-zero ids."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known != 0, [0]])))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist()))


def find_phrases(texts: list[bytes | None], phrases: Phrases) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """For each text: its words, merged spans ``(start, end)`` of words in phrases, and the items found.

    The texts are indexed in shards of about ``SHARD_WORDS`` words; a stretch
    longer than a shard is indexed in parts that overlap by a phrase.
    """
    out: list[tuple[int, list[tuple[int, int]], list[str]]] = []
    longest, least = max(phrases.by_length, default=0), min(phrases.by_length, default=0)
    hits: dict[int, tuple[np.ndarray, set[str]]] = {}
    shard: dict[bytes, list[tuple[int, int]]] = {}
    held = 0

    def search_shard() -> None:
        nonlocal held
        parts = [np.frombuffer(part, dtype=np.int64) for part in shard]
        places = list(shard.values())
        # A word id beyond the vocabulary separates the parts, so no phrase spans two.
        stop = np.array([len(phrases.ids) + 1])
        starts = np.cumsum([0] + [len(p) + 1 for p in parts])
        index = FmIndex(np.concatenate([x for p in parts for x in (p, stop)]))
        for n, rows in phrases.by_length.items():
            phrase, position = index.search(rows)
            part = np.searchsorted(starts, position, side="right") - 1
            for k, p, at in zip(phrase.tolist(), part.tolist(), (position - starts[part]).tolist()):
                for text, start in places[p]:
                    hit, items = hits[text]
                    hit[start + at:start + at + n] = True
                    items.update(phrases.items[n][k])
        shard.clear()
        held = 0

    for number, text in enumerate(texts):
        words = words_of(text)
        out.append((len(words), [], []))
        if not longest or len(words) < least:
            continue
        known = np.fromiter(map(phrases.ids.get, words, repeat(0)), np.int64, len(words))
        for start, end in _stretches(known, least):
            hits.setdefault(number, (np.zeros(len(words), dtype=bool), set()))
            for at in range(start, max(end - longest + 1, start + 1), SHARD_WORDS):
                part = known[at:min(end, at + SHARD_WORDS + longest - 1)]
                places = shard.setdefault(part.tobytes(), [])
                held += 0 if places else len(part)
                places.append((number, at))
                if held >= SHARD_WORDS:
                    search_shard()
    if shard:
        search_shard()
    for number, (hit, items) in hits.items():
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]))).tolist()
        out[number] = (len(hit), list(zip(edges[::2], edges[1::2])), sorted(items))
    return out


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS,
                       id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(id, n_words, spans, items)`` for every row of ``docs``, repeated ids included.

    ``spans`` are word positions ``[start, end)`` to remove, ``items`` the ids
    (as strings, sorted) of the benchmark items that share a phrase.
    ``benchmark`` has ``item_id`` and ``text``; it is searched in blocks of
    about ``block_bytes`` of text, each sent to the tasks in turn, so its size
    is not limited by a machine's memory.  A null or wordless text or item
    matches nothing; an item without an id marks spans but is not listed.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.encode(F.col(text_col).cast("string"), "UTF-8").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    items = benchmark.select(F.col("item_id").cast("string").alias("item"),
                             F.encode(F.col("text").cast("string"), "UTF-8").alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    schema = f"id {id_type}, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"

    def searched(block: int, source: DataFrame) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        phrases = Phrases.of([(r["item"], bytes(r["text"]) if r["text"] is not None else None) for r in own],
                             phrase_words)

        def search(batches):
            for batch in batches:
                found = find_phrases(batch.column("text").to_pylist(), phrases)
                spans = [[{"start": a, "end": b} for a, b in s] for _, s, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array([n for n, _, _ in found], pa.int64()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array([i for _, _, i in found], pa.list_(pa.string()))],
                    names=["id", "n_words", "spans", "items"])

        return source.mapInArrow(search, schema)

    if blocks == 1:
        return searched(0, rows).withColumnRenamed("id", id_col)
    numbered = stored(rows.withColumn("row", F.monotonically_increasing_id()), "documents")
    keyed = numbered.select(F.struct("id", "row").alias("id"), "text")
    id_type = keyed.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_words bigint, spans array<struct<start:int,end:int>>, items array<string>"
    parts = searched(0, keyed)
    for block in range(1, blocks):
        parts = parts.unionByName(searched(block, keyed))
    merged = parts.groupBy("id").agg(F.max("n_words").alias("n_words"),
                                     F.flatten(F.collect_list("spans")).alias("spans"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return merged.select(F.col("id.id").alias(id_col), "n_words", merge_spans(F.col("spans")).alias("spans"), "items")


def merge_spans(spans):
    """Sorted spans without overlaps or gaps of zero words between them."""
    start = "struct<start:int,end:int>"
    return F.aggregate(
        F.array_sort(spans), F.array().cast(f"array<{start}>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(s))))


def contamination(docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS,
                  least_percent: int = 5, id_col: str = "doc_id", text_col: str = "text",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``contaminated_spans`` with ``n_hit`` words in spans and the verdict ``contaminated``.

    A document is contaminated when at least ``least_percent`` of its words
    lie in phrases of the benchmark.
    """
    spans = contaminated_spans(docs, benchmark, phrase_words, id_col, text_col, block_bytes)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (spans.withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0)
                        & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))))


def item_digest(items):
    """SHA-256 (hex) of comma-joined item ids."""
    return F.sha2(F.concat_ws(",", items), 256)
