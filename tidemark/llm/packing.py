"""Best-fit packing of documents into fixed-length training sequences.

Lengths are whole numbers up to the capacity, so the number of pieces of each
length says all that packing needs.  The driver receives that histogram (one
number per length), plans on it and returns a plan whose size depends on the
capacity alone:

1. Large-item matching: at most two pieces above a third of the capacity share
   a sequence; from the longest down, each takes the longest partner that fits.
2. Shorter pieces, longest first, go where the remaining gap is tightest.

Each piece then finds its place from its length and its number among the
pieces of that length, without any group of rows meeting in one task.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.token_words import WordIds

# Characters tokenized at a time within a task.
BATCH_CHARS = 2_000_000


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs``, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns ``(id, piece, start, length, ids_crc32)``, with ``ids`` if asked
    for, and where the row was made: ``task`` and ``number``, its place among
    the task's pieces of the same length.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    schema = (f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, task int, number bigint"
              + ", ids array<int>" * with_ids)

    def pieces(batches):
        words, seen, task = WordIds(tokenizer_path), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            ids, texts = batch.column("id"), [t or "" for t in batch.column("text").to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // BATCH_CHARS
            for part in np.unique(ends):
                first, last = np.searchsorted(ends, [part, part + 1])
                out = defaultdict(list)
                for row, tokens in enumerate(words.encode(texts[first:last]), first):
                    tokens = np.append(tokens, np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(tokens), capacity)):
                        own = tokens[start:start + capacity]
                        values = (row, piece, start, len(own), zlib.crc32(own.tobytes()), task, seen[len(own)])
                        for name, value in zip(("row", "piece", "start", "length", "ids_crc32", "task", "number"),
                                               values):
                            out[name].append(value)
                        if with_ids:
                            out["ids"].append(own.astype(np.int32))
                        seen[len(own)] += 1
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(out["row"])), pa.array(out["piece"], pa.int32()),
                     *(pa.array(out[n], pa.int64()) for n in ("start", "length", "ids_crc32")),
                     pa.array(out["task"], pa.int32()), pa.array(out["number"], pa.int64()),
                     *([pa.array(out["ids"], pa.list_(pa.int32()))] if with_ids else [])],
                    names=["id", "piece", "start", "length", "ids_crc32", "task", "number",
                           *(["ids"] if with_ids else [])])

    return rows.mapInArrow(pieces, schema).withColumnRenamed("id", id_col)


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Plan where ``counts[length]`` pieces of each length go.

    Returns runs ``(length, first, sequence, offset, each)``: of the pieces of
    ``length``, number ``first`` onwards fill consecutive sequences from
    ``sequence``, ``each`` of them side by side in one sequence from
    ``offset``.  A group of sequences with equal contents is planned at once,
    so the work depends on the capacity, not on the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    taken: dict[int, int] = defaultdict(int)
    runs, sequences = [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)
    open_gaps: list[int] = []

    def place(length: int, sequence: int, bins: int, offset: int, each: int) -> None:
        runs.append((length, taken[length], sequence, offset, each))
        taken[length] += bins * each
        left[length] -= bins * each

    def leave(gap: int, sequence: int, bins: int) -> None:
        if gap and bins:
            if gap not in gaps:
                bisect.insort(open_gaps, gap)
            gaps[gap].append((sequence, bins))

    large = sorted(n for n in left if 3 * n > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect.bisect_right(large, min(length, capacity - length)) - 1
            while at >= 0 and not left[large[at]]:
                at -= 1
            partner = large[at] if at >= 0 else None
            if partner is None or partner == length and left[length] == 1:
                # The longest partner that fits is the piece itself: look for a shorter one.
                shorter = [n for n in large[:max(at, 0)] if left[n]] if partner == length else []
                if shorter:
                    place(length, sequences, 1, 0, 1)
                    place(shorter[-1], sequences, 1, length, 1)
                    leave(capacity - length - shorter[-1], sequences, 1)
                    sequences += 1
                    continue
                bins = left[length]
                place(length, sequences, bins, 0, 1)
                leave(capacity - length, sequences, bins)
            elif partner == length:
                bins = left[length] // 2
                place(length, sequences, bins, 0, 2)
                leave(capacity - 2 * length, sequences, bins)
            else:
                bins = min(left[length], left[partner])
                place(length, sequences, bins, 0, 1)
                place(partner, sequences, bins, length, 1)
                leave(capacity - length - partner, sequences, bins)
            sequences += bins
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect.bisect_left(open_gaps, length)
            if at == len(open_gaps):
                gap, sequence = capacity, sequences
                bins = -(-left[length] // (capacity // length))
                sequences += bins
            else:
                gap = open_gaps[at]
                sequence, bins = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], open_gaps[at]
            each = min(gap // length, left[length])
            full = min(bins, left[length] // each)
            place(length, sequence, full, capacity - gap, each)
            leave(gap - each * length, sequence, full)
            if full < bins and 0 < left[length] < each:
                rest = left[length]
                place(length, sequence + full, 1, capacity - gap, rest)
                leave(gap - rest * length, sequence + full, 1)
                full += 1
            leave(gap, sequence + full, bins - full)
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "offset", "each"]).astype("int64")


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (see ``cut_into_pieces``)."""
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task and length: how many pieces of that length earlier tasks hold.
    shifts = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_shift"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity).sort_values(["length", "first"])
    lengths, sizes = np.unique(plan["length"], return_counts=True)
    ends = np.cumsum(sizes)
    by_length = {int(n): plan.iloc[e - s:e].to_numpy() for n, s, e in zip(lengths, sizes, ends)}

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        for n, rows in length.groupby(length).indices.items():
            runs, k = by_length[int(n)], number.to_numpy()[rows]
            run = runs[np.searchsorted(runs[:, 1], k, side="right") - 1]
            nth = k - run[:, 1]
            out[rows, 0] = run[:, 2] + nth // run[:, 4]
            out[rows, 1] = run[:, 3] + nth % run[:, 4] * n
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (pieces.join(shifts, ["task", "length"])
            .withColumn("_place", find(F.col("length"), F.col("number") + F.col("_shift")))
            .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
            .drop("_place", "_shift", "task", "number"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    One row per piece: ``(id, piece, start, length, ids_crc32, sequence_id,
    offset)``, and the token ``ids`` if asked for.  Only documents longer than
    the capacity are cut.  A null or empty text is the end token alone;
    repeated rows are packed as often as they occur; other columns of
    ``docs`` are ignored.
    """
    pieces = stored(cut_into_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids), "pieces")
    return place_pieces(pieces, capacity).select(
        id_col, "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *(["ids"] if with_ids else []))


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)`` from pieces packed with their ids; a group holds one sequence at most."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return (packed.groupBy("sequence_id").agg(ordered.alias("parts"))
            .select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids")))
