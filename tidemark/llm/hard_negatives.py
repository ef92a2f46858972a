"""Hard negatives for contrastive training, from vector blocks in Hilbert-curve order with zone maps.

1. Candidates are stored as Parquet blocks, ordered by label and then along a
   Hilbert curve through their first dimensions, so that a block holds vectors
   that lie close together.  A zone map keeps the smallest and largest value of
   every dimension for each few hundred rows.
2. Interval arithmetic over a zone map bounds the inner products of an anchor
   with all rows of the zone.  Only blocks with a zone whose bounds meet a
   window of scores that the anchor asks for are read; a zone that lies inside
   a window as a whole rules out all that can only score less.
3. One search finds each anchor's positives (best rows of its label), a second
   one the best rows of other labels in a window below each positive.

Anchors travel in batches to the blocks they need; the tasks work on one block
and a bounded number of anchors at a time.  How many blocks are skipped depends
on the vectors: with 64 dimensions and no clusters nearly all must be read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import small_side, stored
from tidemark.session import scratch_path

# Rows in a block and in a zone; anchors in a batch, and batches that meet a block in one task.
BLOCK_ROWS, ZONE_ROWS, BATCH_ROWS, TASK_BATCHES = 8192, 512, 2000, 16
# Blocks whose zones are looked at in one task.
PLAN_BLOCKS = 1024
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
_WINDOWS = "array<struct<key: bigint, low: double, high: double>>"


def hilbert_index(points: np.ndarray, bits: int = CURVE_BITS) -> np.ndarray:
    """Place along a Hilbert curve of each row of whole numbers below ``2**bits`` (Skilling's transform)."""
    x = points.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        low = (1 << bit) - 1
        for row in x:
            swapped = np.where(row >> bit & 1, 0, (x[0] ^ row) & low)
            flipped = np.where(row >> bit & 1, low, 0)
            x[0] ^= swapped ^ flipped
            if row is not x[0]:
                row ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(1, bits):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for row in x:
            index = index << 1 | row >> bit & 1
    return index


def _along_curve(rows: DataFrame) -> Column:
    """Hilbert index of ``v`` by its first dimensions, each scaled to its own range."""
    firsts = [F.get("v", F.lit(i)) for i in range(CURVE_DIMENSIONS)]
    ends = rows.agg(*[f(c) for f in (F.min, F.max) for c in firsts]).first()
    low = np.array([x or 0.0 for x in ends[:CURVE_DIMENSIONS]])
    span = np.array([x or 0.0 for x in ends[CURVE_DIMENSIONS:]]) - low

    @F.pandas_udf("bigint")
    def index(columns: pd.DataFrame) -> pd.Series:
        scaled = (columns.to_numpy(np.float64, na_value=0.0) - low) / np.where(span > 0, span, 1)
        return pd.Series(hilbert_index(np.clip(scaled * 2**CURVE_BITS, 0, 2**CURVE_BITS - 1)))

    return index(F.struct(*[c.alias(f"d{i}") for i, c in enumerate(firsts)]))


def candidate_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (``id, label, v, anchor``) stored in one folder per ``block``, near vectors together."""
    spark, n = rows.sparkSession, rows.count()
    blocks = max(1, -(-n // BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, n // ZONE_ROWS))
    order = ["size", "label", "curve", "id"]
    path = scratch_path(spark, "vector-blocks")
    (rows.withColumn("size", F.size("v")).withColumn("curve", _along_curve(rows)).repartitionByRange(blocks, *order)
     .withColumn("block", F.spark_partition_id()).sortWithinPartitions("block", *order)
     .write.partitionBy("block").parquet(path))
    kept = "id bigint, label bigint, v array<double>, anchor boolean, size int, curve bigint, block int"
    return spark.read.schema(kept).parquet(path)


def zone_maps(blocks: DataFrame) -> DataFrame:
    """``(block, size, n, first_label, last_label, low, high)`` for every few hundred rows of each block."""
    def zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, size, label = (batch.column(c).to_numpy() for c in ("block", "size", "label"))
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (size[1:] != size[:-1])) + 1
            found = []
            for a, b in zip([0, *cuts], [*cuts, len(block)]):
                for start in range(a, b, ZONE_ROWS):
                    end = min(start + ZONE_ROWS, b)
                    rows = _matrix(batch.column("v").slice(start, end - start))
                    found.append((int(block[start]), int(size[start]), end - start, int(label[start:end].min()),
                                  int(label[start:end].max()), rows.min(axis=0), rows.max(axis=0)))
            names = ["block", "size", "n", "first_label", "last_label", "low", "high"]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.float64())] * 2]
            yield pa.RecordBatch.from_arrays([pa.array([z[i] for z in found], k) for i, k in enumerate(kinds)], names)

    return stored(blocks.select("block", "size", "label", "v").mapInArrow(
        zones, "block int, size int, n bigint, first_label bigint, last_label bigint, low array<double>, "
               "high array<double>"), "zone-maps")


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy().reshape(len(flat), -1)


class _Batch:
    """Anchors that travel together, with the windows of scores each asks for."""

    def __init__(self, asked: pa.ListScalar, chosen: np.ndarray | None = None):
        rows = asked.values if chosen is None else asked.values.take(pa.array(chosen))
        self.ids, self.labels = rows.field("id").to_numpy(), rows.field("label").to_numpy()
        self.vectors, windows = _matrix(rows.field("v")), rows.field("windows")
        self.owner = np.repeat(np.arange(len(rows)), windows.value_lengths().to_numpy())
        self.keys, self.low, self.high = (windows.flatten().field(c).to_numpy() for c in ("key", "low", "high"))


def _needed_blocks(batch: _Batch, zones: pa.Table, k: int, same: bool) -> Iterator[tuple[int, np.ndarray]]:
    """``(block, anchors)`` by the bounds of all inner products between anchors and zones."""
    low, high, n = _matrix(zones["low"]), _matrix(zones["high"]), zones["n"].to_numpy()
    above, below = np.maximum(batch.vectors, 0), np.minimum(batch.vectors, 0)
    least, most = (above @ low.T + below @ high.T)[batch.owner], (above @ high.T + below @ low.T)[batch.owner]
    first, last = zones["first_label"].to_numpy(), zones["last_label"].to_numpy()
    label = batch.labels[batch.owner][:, None]
    within, only = (first <= label) & (label <= last), (first == label) & (last == label)
    fits = (within if same else ~only) & (most >= batch.low[:, None]) & (least <= batch.high[:, None])
    # Zones of which every row answers the question; the anchor itself may be one of them.
    sure = (only if same else ~within) & (n > k) & (least >= batch.low[:, None]) & (most <= batch.high[:, None])
    fits &= most >= np.where(sure, least, -np.inf).max(axis=1, keepdims=True)
    block = zones["block"].to_numpy()
    for one in np.unique(block):
        anchors = np.unique(batch.owner[fits[:, block == one].any(axis=1)])
        if len(anchors):
            yield int(one), anchors


def _best_of_block(batch: _Batch, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, k: int,
                   same: bool) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(anchor, key, ids, scores)`` of the best ``k`` rows in each window; rows are in order of their ids."""
    for a in range(len(batch.ids)):
        scores = vectors @ batch.vectors[a]
        asked = ((labels == batch.labels[a]) == same) & (ids != batch.ids[a])
        for w in np.flatnonzero(batch.owner == a):
            rows = np.flatnonzero(asked & (scores >= batch.low[w]) & (scores <= batch.high[w]))
            if len(rows) > k:
                rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
            rows = rows[np.argsort(-scores[rows], kind="stable")][:k]
            yield int(batch.ids[a]), int(batch.keys[w]), ids[rows], scores[rows]


def best_in_windows(blocks: DataFrame, zones: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``(anchor_id, key, rank, id, score)``: the best ``k`` rows in each window of each anchor.

    ``asked`` has ``id, label, v, size, block`` and ``windows``; rows of the
    anchor's label are searched, or else rows of all others.  Ties go to the
    smaller id.
    """
    batches = max(1, -(-asked.count() // BATCH_ROWS))
    packed = stored(asked.repartitionByRange(batches, "block", "id").withColumn("batch", F.spark_partition_id())
                    .groupBy("batch", "size").agg(F.collect_list(F.struct("id", "label", "v", "windows")).alias("asked")),
                    "anchor-batches")

    def plan(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(block, row["batch"].as_py(), row["size"].as_py(), anchors)
               for row in _rows(left) if right.num_rows
               for block, anchors in _needed_blocks(_Batch(row["asked"]), right, k, same_label)]
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
        return pa.table([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)],
                        names=["block", "batch", "size", "anchors"])

    chunks = zones.agg(F.max("block")).first()[0] or 0
    chunks = chunks // PLAN_BLOCKS + 1
    copies = packed.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    maps = (zones.withColumn("chunk", F.floor(F.col("block") / PLAN_BLOCKS).cast("int"))
            .withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1)))))
    key = ["batch", "size", "chunk"]
    needed = stored(copies.groupBy(*key).cogroup(maps.groupBy(*key)).applyInArrow(
        plan, "block int, batch int, size int, anchors array<bigint>"), "needed-blocks")
    needed = needed.withColumn("part", F.floor(F.col("batch") / TASK_BATCHES).cast("int"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            left = left.sort_by("id")
            ids, labels, vectors = left["id"].to_numpy(), left["label"].to_numpy(), _matrix(left["v"])
            for row in _rows(right):
                batch = _Batch(row["asked"], np.array(row["anchors"].as_py()))
                out += [(np.full(len(found), anchor), np.full(len(found), key_), found, scores) for anchor, key_, found, scores
                        in _best_of_block(batch, ids, labels, vectors, k, same_label)]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(columns, names=["anchor_id", "key", "id", "score"])

    key = ["block", "size", "part"]
    wanted = needed.where(F.size("anchors") > 0).select("block", "size", F.col("part").alias("part")).distinct()
    # Joined on the folder column, so that folders of blocks nobody needs are not read.
    read = (blocks.select("id", "label", "v", "size", "block")
            .join(small_side(wanted, 24), ["block", "size"]))
    found = (read.groupBy(*key).cogroup(needed.join(packed, ["batch", "size"]).groupBy(*key))
             .applyInArrow(search, "anchor_id bigint, key bigint, id bigint, score bigint"))
    best = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _rows(table: pa.Table) -> Iterator[dict[str, pa.Scalar]]:
    for i in range(table.num_rows):
        yield {c: table[c][i] for c in table.column_names}


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "vector") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Anchors are the rows for which the condition ``anchors`` holds.  Their
    positives are the best ``positives`` other rows of the same label by inner
    product; for each, the best ``negatives`` rows of other labels are returned
    that score between the two ``percent`` of the positive's score.  Ties go to
    the smaller id.

    Ids are integers, vectors arrays of whole numbers whose inner products stay
    below 2**53.  Rows without an id or label, and vectors that are null, empty
    or hold nulls take no part; vectors of different lengths don't meet.  Of
    rows that share an id, the one with the smallest vector counts.
    """
    whole = F.expr(f"size({vector_col}) > 0 and not exists({vector_col}, x -> x is null)")
    rows = (vectors.where(whole & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
                    F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
            .groupBy("id").agg(F.min(F.struct("v", "label", "anchor")).alias("r")).select("id", "r.*"))
    blocks = candidate_blocks(stored(rows, "vectors"))
    zones = zone_maps(blocks)
    asked = blocks.where("anchor").select("id", "label", "v", "size", "block")
    everything = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(float("-inf")).alias("low"),
                                  F.lit(float("inf")).alias("high")))
    best = stored(best_in_windows(blocks, zones, asked.withColumn("windows", everything), positives, True)
                  .select(F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), "score"), "positives")
    window = F.struct(F.col("positive_id").alias("key"), F.ceil(percent[0] * F.col("score") / 100).cast("double").alias("low"),
                      F.floor(percent[1] * F.col("score") / 100).cast("double").alias("high"))
    windows = best.groupBy("id").agg(F.collect_list(window).cast(_WINDOWS).alias("windows"))
    found = best_in_windows(blocks, zones, asked.join(windows, "id"), negatives, False)
    return (found.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
            .join(best.select(F.col("id").alias("anchor_id"), "positive_id", F.col("score").alias("positive_score")),
                  ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
