"""Comparison of many sets inside one task, without a row per pair."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shingles import shingle_set
from tidemark.llm.storage import small_side, stored

# Columns of the incidence matrix that are filled at a time.
WIDTH = 2048


def _open(lists: DataFrame) -> DataFrame:
    """Those rows of lists (``value, set, n, component``) that hold sets of several components.

    Each has the ``smallest`` size and the ``first`` set of its list.  What is known of each list is sent to
    the rows while it is small: dealt by list, the rows of a long one would all go to one task.
    """
    mixed = (lists.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                        F.min("n").alias("smallest"), F.min("set").alias("first"))
             .where(F.col("low") != F.col("high")).select("value", "smallest", "first"))
    return lists.select("value", "set", "n", "component").join(small_side(stored(mixed, "mixed-lists"), 24), "value")


def comparable(lists: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """``lists`` without sets that resemble no other set of their lists, as ``_open`` gives them.

    Two sets of ``n`` and ``m`` shingles must share ``percent / (100 + percent)``
    of ``n + m``.  Shingles that no other set here holds can't be shared, and
    ``m`` is at least the smallest size in the lists.  Each set that goes leaves
    others with more shingles of their own, so this is repeated while it helps.
    """
    lists = stored(_open(lists), "open-lists")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch.column("set"), batch.column("text")):
                values = shingle_set(text.as_py(), width).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), name.as_py())), pa.array(values)],
                                                 names=["set", "shingle"])

    held = stored(texts.join(small_side(lists.select("set").distinct(), 8), "set").select("set", "text")
                  .mapInArrow(spread, "set bigint, shingle bigint"), "open-shingles")
    count = lists.select("set").distinct().count()
    while count:
        own = (held.groupBy("shingle").agg(F.min("set").alias("set"), F.count(F.lit(1)).alias("holders"))
               .where(F.col("holders") == 1).groupBy("set").agg(F.count(F.lit(1)).alias("own")))
        sizes = (lists.groupBy("set", "n").agg(F.min("smallest").alias("smallest"))
                 .withColumn("m", F.greatest("smallest", F.ceil(percent * F.col("n") / 100))))
        shared = F.col("n") - F.coalesce("own", F.lit(0))
        kept = stored(sizes.join(own, "set", "left").where((100 + percent) * shared >= percent * (F.col("n") + F.col("m")))
                      .select("set"), "comparable-sets")
        lists = stored(_open(lists.join(small_side(kept, 8), "set")), "open-lists")
        before, count = count, lists.select("set").distinct().count()
        if count > 0.9 * before:
            break
        held = held.join(small_side(lists.select("set").distinct(), 8), "set", "left_semi")
    return lists


def in_blocks(members: DataFrame, weight: str, most: int) -> DataFrame:
    """``members`` (``value``, ``id``, ...) once for each pair of blocks of their list that they take part in.

    A list is cut into blocks by id so that the column ``weight`` adds up to
    about ``most`` in each.  Every two members meet in exactly one pair of
    blocks, ``(low, high)``; ``block`` tells on which side a member stands.
    """
    # Only the few long lists have several blocks; the others need no entry.
    several = (members.groupBy("value").agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"))
               .where(F.col("blocks") > 1))
    return (members.join(small_side(several, 16), "value", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("blocks", "other"))


def together(blocks: DataFrame) -> DataFrame:
    """Bring the rows of each pair of blocks next to each other."""
    return blocks.repartition("value", "low", "high").sortWithinPartitions("value", "low", "high")


def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each pair of blocks, from batches in which they follow each other."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("value", "low", "high")], axis=1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(keys)]):
            if start == end:
                continue
            if held and (keys[start] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the two blocks of a group; a block paired with itself is on both sides."""
    block = group["block"].to_numpy()
    return np.flatnonzero(block == group["low"][0].as_py()), np.flatnonzero(block == group["high"][0].as_py())


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each of ``sets[left]`` has in common with each of ``sets[right]``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = held > 1
    useful = several[column]
    owner, column = owner[useful], (np.cumsum(several) - 1)[column[useful]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    columns = int(several.sum())
    counts = np.zeros((len(left), len(right)))
    for start in range(0, columns, WIDTH):
        a, b = np.searchsorted(column, [start, start + WIDTH])
        part = np.zeros((len(sets), min(WIDTH, columns - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        counts += part[left] @ part[right].T
    return counts


def spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows as all of ``linked``, at most one per row."""
    root: dict[int, int] = {}

    def find(i: int) -> int:
        while root.setdefault(i, i) != i:
            root[i] = i = root[root[i]]
        return i

    out = []
    for a, b in zip(*np.nonzero(linked)):
        a, b = find(int(left[a])), find(int(right[b]))
        if a != b:
            root[a] = b
            out.append((a, b))
    return out
