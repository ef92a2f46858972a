"""Exact top-k inner products by MaxScore over vectors as weighted terms.

Each dimension is a term, each vector a document holding it with a weight.
Within a shard of candidates the largest and smallest weight of every term
bound what it can add to a query's score.  Terms are split by those bounds:
as long as the others together could still lift a vector into the top k, a
term is essential and all its postings are traversed; the remaining terms are
looked up only for vectors that can still compete, and fewer of them with
every step.  Shards return their own top k, which are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors in a shard of candidates and in a block of queries, at most (on average).
SHARD_ROWS, BLOCK_ROWS = 100_000, 2_000
# Non-essential terms looked up between two checks of which vectors still compete.
_PROBE = 8


class Shard:
    """Candidate vectors, stored term by term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.terms = ids[by_id], np.ascontiguousarray(vectors[by_id].T)
        self.high, self.low = self.terms.max(axis=1), self.terms.min(axis=1)

    def top(self, own: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own``, among those scoring ``least`` or more."""
        best, worst = (np.where(query >= 0, a, b) * query for a, b in ((self.high, self.low), (self.low, self.high)))
        order = np.argsort(worst - best, kind="stable")  # widest range first
        # What the terms after each place can add at most.
        rest = np.append(np.cumsum(best[order][::-1])[::-1], 0.0)
        rows, scores, at = None, np.zeros(len(self.ids)), 0
        threshold = least
        while at < len(order):
            step = order[at:at + _PROBE]
            if rows is None:
                scores += query[step] @ self.terms[step]
            else:
                scores += query[step] @ self.terms[step][:, rows]
            at += len(step)
            # Guaranteed scores: what a vector has so far and the least that the other terms can add.
            floor = worst[order[at:]].sum()
            if len(scores) > k + 1:
                kth = np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]  # one place for the query itself
                threshold = max(threshold, kth + floor)
            competes = scores + rest[at] >= threshold
            if competes.sum() < 0.7 * len(scores):
                rows = np.flatnonzero(competes) if rows is None else rows[competes]
                scores = scores[competes]
        ids = self.ids if rows is None else self.ids[rows]
        other = (ids != own) & (scores >= least)
        ids, scores = ids[other], scores[other]
        first = np.argsort(-scores, kind="stable")[:k]  # ids ascend, so ties go to the smaller id
        return ids[first], scores[first]


def top_products(vectors: DataFrame, queries: DataFrame, k: int, id_col: str, vector_col: str,
                 shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, <id>, score)``: the ``k`` highest inner products of each query.

    Both tables have an integer id and an array of whole numbers; a query is
    not compared with rows of its own id, ties go to the smaller id, and a
    query with fewer than ``k`` others gets all of them.  Vectors that are
    null, hold nulls or differ in length from the query take no part.  Scores
    are exact while products stay below 2**53.

    Every query must meet every candidate: candidates are dealt into shards,
    queries into blocks, and one task handles one shard with one block.
    """
    whole = F.expr(f"{vector_col} is not null and not exists({vector_col}, x -> x is null)")
    cast = F.col(vector_col).cast("array<double>").alias("v")
    cands = vectors.where(whole & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), cast)
    asked = queries.where(whole & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), cast)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_cands, n_asked = cands.count(), asked.count()
    shards = max(1, -(-n_cands // shard_rows))
    blocks = max(1, -(-n_asked // block_rows), min(-(-cores // shards), -(-n_asked // 100)))

    def dealt(side: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return side.select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other), "id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for width, ids, rows in _matrices(left):
            shard = Shard(ids, rows)
            for other, asked_ids, asked_rows in _matrices(right):
                if other == width and width:
                    for own, query in zip(asked_ids, asked_rows):
                        found, scores = shard.top(own, query, k, -np.inf)
                        out.append((np.full(len(found), own), found, scores))
        columns = [np.concatenate(c) if out else np.array([]) for c in (zip(*out) if out else ((), (), ()))]
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "id", "score"])

    cands = dealt(cands, "shard", shards, "block", blocks)
    asked = dealt(asked, "block", blocks, "shard", shards)
    found = (cands.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInArrow(search, "query_id long, id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _matrices(table: pa.Table):
    """``(width, ids, vectors)`` for each vector length in a table of ``id`` and ``v``."""
    ids = table.column("id").to_numpy()
    column = table.column("v").combine_chunks()
    column = column if isinstance(column, pa.Array) else pa.concat_arrays(column.chunks)
    sizes = np.diff(column.offsets.to_numpy())
    values, starts = column.values.to_numpy(), column.offsets.to_numpy()[:-1]
    for width in np.unique(sizes):
        rows = np.flatnonzero(sizes == width)
        yield int(width), ids[rows], values[starts[rows][:, None] + np.arange(width)]


def quantized(vector_col: str, scale: int = 64):
    """``floor(scale * x)`` for each component as a whole number; null if any is null, NaN or infinite."""
    bad = f"exists({vector_col}, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return F.expr(f"if({bad}, null, transform({vector_col}, x -> floor({scale} * double(x))))")
