"""Jaccard similarity join of documents as sets of word shingles, by PartEnum signatures.

1. Every document becomes its set of word shingles.  The sizes of two similar
   sets tell in how many shingles they differ at most.
2. The space of all shingles is cut into more pieces than that, so two similar
   sets are equal in some piece, whatever their contents.  A set has one
   signature for each of its pieces.  Few numbers of pieces are in use, so most
   sets need only one or two of them for partners of all sizes.  Some pieces
   are to spare, so empty ones need no signature unless a set has many.
3. Sets with a common signature form a list; equal lists count once.  All are compared with one set of
   the list first; the links found connect most groups of copies.
4. Of lists that still hold sets not connected with each other, those sets
   drop out that have too many shingles of their own to resemble any other.
   What remains is compared block by block inside tasks, so that pairs never
   become rows.

Every link is confirmed on full sets; none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.set_groups import comparable, in_blocks, runs, shared_counts, sides, spanning_links, together
from tidemark.llm.shingles import shingle_set
from tidemark.llm.storage import small_side, stored
from tidemark.operators.components import connected_components

# Sets and shingles of a block that is compared in one task.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 2_000_000
_SEED = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(differing: int) -> int:
    """Into how many pieces shingles are cut for sets that differ in up to so many; each number is a third above the last."""
    pieces = 4
    while pieces < differing + differing // 10 + 3:
        pieces = pieces * 4 // 3 + 1
    return pieces


@lru_cache(100_000)
def layouts(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """``(pieces, differing)`` for every number of pieces that a set of ``size`` needs.

    ``differing`` is the most shingles in which it differs from a similar set
    that it meets there.  Both sets of a pair find the same number of pieces,
    as it follows from the sum of their sizes.
    """
    sums = size - (-size * percent // 100), size + size * 100 // percent
    least, most = (total * (100 - percent) // (100 + percent) for total in sums)
    # Sets that differ in nothing are equal and need no signature.
    return tuple({_pieces(differing): differing for differing in range(max(least, 1), most + 1)}.items())


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a sorted set of 64-bit hashes, as signed numbers."""
    total = np.append(np.uint64(0), np.cumsum(_mixed(shingles ^ _SEED)))
    found = []
    for pieces, differing in layouts(len(shingles), percent):
        ends = (np.arange(1, pieces, dtype=np.float64) / pieces * 2.0**64).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(shingles, ends), [len(shingles)]])
        place = np.arange(pieces, dtype=np.uint64) + np.uint64(pieces << 40)
        values = _mixed(total[cuts[1:]] - total[cuts[:-1]] + _mixed(place ^ _SEED))
        filled = cuts[1:] > cuts[:-1]
        # Similar sets are equal in ``pieces - differing`` pieces at least; with fewer empty ones, one of those is filled.
        found.append(values[filled] if (~filled).sum() < pieces - differing else values)
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def _signed_sets(docs: DataFrame, percent: int, width: int, id_col: str, text_col: str) -> DataFrame:
    """``(id, copy, n_shingles, set, signatures)`` for every row; equal sets have equal ``set``."""
    text = F.encode(F.col(text_col).cast("string"), "UTF-8")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column("text")]
            names = np.array([_mixed(s ^ _SEED).sum() for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copy"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names),
                 pa.array([signatures(s, percent) for s in sets], pa.list_(pa.int64()))],
                names=["id", "copy", "n_shingles", "set", "signatures"])

    return rows.mapInArrow(sign, f"id {id_type}, copy bigint, n_shingles bigint, set bigint, signatures array<bigint>")


def _lists(signed: DataFrame) -> DataFrame:
    """``(value, set, n, copies)``: the sets of every signature that several sets share.

    Signatures outnumber documents a hundredfold, so they are shuffled once and never sent around.
    """
    values = signed.select("set", F.col("n_shingles").alias("n"), F.explode("signatures").alias("value"))
    holders = Window.partitionBy("value")
    shared = (values.withColumns({"low": F.min("set").over(holders), "high": F.max("set").over(holders)})
              .where(F.col("low") != F.col("high")))
    return stored(shared.groupBy("value", "set", "n").agg(F.count(F.lit(1)).alias("copies")), "signature-lists")


def _different(lists: DataFrame) -> DataFrame:
    """``lists`` without those that hold the same sets as another.

    Similar sets share many signatures, which often leads to as many equal lists.
    """
    sets = lists.groupBy("value").agg(F.count(F.lit(1)).alias("sets"), F.bit_xor(F.xxhash64("set")).alias("x"),
                                      F.bit_xor(F.xxhash64("set", F.lit(1))).alias("y"))
    kept = stored(sets.groupBy("sets", "x", "y").agg(F.min("value").alias("value")).select("value"), "different-lists")
    return stored(lists.join(small_side(kept, 8), "value", "left_semi"), "signature-lists")


def _links(lists: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """``(a, b)``: similar pairs of the most copied set of each list with all others of it."""
    first = lists.groupBy("value").agg(F.max(F.struct("copies", "set", "n")).alias("hub"))
    fits = (100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")) & (F.col("set") != F.col("hub.set"))
    pairs = stored(lists.join(small_side(stored(first, "hubs"), 32), "value").where(fits)
                   .select(F.least("set", "hub.set").alias("a"), F.greatest("set", "hub.set").alias("b")).distinct(),
                   "signature-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set"), "a", "b")

    @F.pandas_udf("boolean")
    def similar(pairs_: pd.Series) -> pd.Series:
        out = []
        for left, right in pairs_:
            a, b = shingle_set(left, width), shingle_set(right, width)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)

    return (texts.join(small_side(ends, 24), "set").groupBy("a", "b").agg(F.collect_list("text").alias("texts"))
            .where(similar("texts")).select("a", "b"))


def _remaining_links(lists: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """``(a, b)`` that connect all similar sets of ``lists`` which are in different components so far."""
    groups = connected_components(lists, "set", "first")
    members = (lists.select("set", "n", "component").distinct()
               .join(groups.select(F.col("node").alias("set"), F.col("component").alias("value")), "set")
               .select("value", F.col("set").alias("id"), "n", "component")
               .withColumn("weight", F.col("n") + BLOCK_SHINGLES // BLOCK_SETS))
    blocks = stored(in_blocks(members, "weight", BLOCK_SHINGLES).drop("weight"), "set-blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches):
            left, right = sides(group)
            n, component, ids = (group[c].to_numpy() for c in ("n", "component", "id"))
            common = shared_counts([shingle_set(t.as_py(), width) for t in group["text"]], left, right)
            linked = ((100 * common >= percent * (n[left][:, None] + n[right][None, :] - common))
                      & (component[left][:, None] != component[right][None, :]))
            links = spanning_links(linked, left, right)
            yield pa.RecordBatch.from_arrays([pa.array([ids[link[side]] for link in links], pa.int64())
                                              for side in (0, 1)], names=["a", "b"])

    return (together(texts.withColumnRenamed("set", "id").join(small_side(blocks, 48), "id"))
            .mapInArrow(compare, "a bigint, b bigint"))


def linked_documents(docs: DataFrame, percent: int = 85, width: int = 4, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` of their union; ``component_id`` is the smallest id
    reachable by links, its own for a document without any.  A text of fewer
    words is one shingle; a null text, or one without words, has none and is
    linked with nothing.  Rows that repeat an id and its text get the same
    result; a row without an id never names a component.
    """
    signed = stored(_signed_sets(docs, percent, width, id_col, text_col), "signed-sets")
    lists = _different(_lists(signed))
    listed = lists.select("set").distinct()
    chosen = (signed.select("set", "copy").join(small_side(listed, 8), "set", "left_semi")
              .groupBy("set").agg(F.min("copy").alias("copy")))
    text = F.encode(F.col(text_col).cast("string"), "UTF-8")
    texts = stored(docs.select(F.xxhash64(text).alias("copy"), text.alias("text")).join(small_side(chosen, 16), "copy")
                   .groupBy("set").agg(F.first("text").alias("text")), "set-texts")
    near = connected_components(_links(lists, texts, percent, width), "a", "b")
    marked = stored(lists.join(small_side(near.withColumnRenamed("node", "set"), 16), "set", "left")
                    .select("value", "set", "n", F.coalesce("component", "set").alias("component")), "list-members")
    remaining = _remaining_links(comparable(marked, texts, percent, width), texts, percent, width)
    near = connected_components(remaining.unionByName(near.select(F.col("node").alias("a"), F.col("component").alias("b"))),
                                "a", "b")
    firsts = (signed.where(F.col("n_shingles") > 0).groupBy("set").agg(F.min("id").alias("first"))
              .join(near.withColumnRenamed("node", "set"), "set", "left")
              .withColumn("component", F.coalesce("component", "set")))
    # Most sets are alone; only those of a group need its smallest id, and a large group stays spread.
    smallest = stored(firsts.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("sets"))
                      .where(F.col("sets") > 1).drop("sets"), "smallest-ids")
    named = stored(firsts.join(small_side(smallest, 16), "component", "left")
                   .select("set", F.coalesce("component_id", "first").alias("component_id")), "set-components")
    return (signed.select("id", "n_shingles", "set").join(named, "set", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))
