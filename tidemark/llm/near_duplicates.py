"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

1. Every document becomes its set of word shingles.  Equal sets are one class.
2. A sketch keeps the ``SKETCH`` smallest hashes of a set, all from one hash
   function: a uniform sample, the same for everyone.
3. Inverted lists of the retained values tell which classes may be similar.
   Two sets with Jaccard similarity 0.75 share so many retained values that one
   of them is among the rarer ones of both (see ``_listed_values``), so the
   longest lists (common lines, licences) need no comparison.
4. Within a list, everyone is compared with one member first.  The union of
   two sketches estimates their similarity; only clearly dissimilar pairs are
   dropped.  The rest are confirmed on their full sets.
5. Of lists that still hold classes not connected to each other, those classes
   drop out that have too many shingles of their own to resemble any other.
   The rest are compared in full, by the same two steps, in blocks inside tasks.
   The pairs never become rows: a block gives the members that need the full
   sets, then the links that connect them.

Only ids, values and sketches are shuffled, and the texts of classes that pass
the estimate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.set_groups import comparable, in_blocks, runs, shared_counts, sides, spanning_links, together
from tidemark.llm.shingles import SHINGLE_WORDS, set_digest, shingle_set
from tidemark.llm.storage import small_side, stored
from tidemark.operators.components import connected_components

SKETCH = 64
# Of 64 retained values, sets with similarity 0.75 share 48 on average; they share fewer than 30, or the
# estimate from the union falls below 0.47, in less than one of a million pairs.
LEAST_SHARED, LEAST_ESTIMATE = 30, 0.47
# Up to this size a set and everything similar to it are kept whole in their sketches.
WHOLE = 48
# Members of a block that is compared in one task, and shingles in their full sets.
BLOCK_MEMBERS, BLOCK_SHINGLES = 512, 4_000_000


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest hashes, without their last bit so that they keep their order as signed numbers."""
    return (shingles[:SKETCH] >> np.uint64(1)).view(np.int64)


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, copy, n_shingles, digest, sketch)`` for every row; ``copy`` is a hash of the text."""
    text = F.encode(F.col(text_col).cast("string"), "UTF-8")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def sketch(batches):
        for batch in batches:
            sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copy"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_digest(s) for s in sets], pa.binary()),
                 pa.array([_sketch(s) for s in sets], pa.list_(pa.int64()))],
                names=["id", "copy", "n_shingles", "digest", "sketch"])

    return rows.mapInArrow(sketch, f"id {id_type}, copy bigint, n_shingles bigint, digest binary, "
                                   "sketch array<bigint>")


def _listed_values(classes: DataFrame) -> DataFrame:
    """``(value, id, n)``: the inverted lists in which a class takes part.

    Values are ordered from rare to common.  If two classes of ``k`` retained
    values share at least ``c`` of them, the rarest shared one is among the
    first ``k - c + 1`` of each, so only those are listed.
    """
    values = classes.select("id", "n", F.explode("sketch").alias("value"))
    shared = stored(values.groupBy("value").agg(F.count(F.lit(1)).alias("held"))
                    .where(F.col("held") > 1), "shared-values")
    k = F.least("n", F.lit(SKETCH))
    first = F.when(F.col("n") <= WHOLE, F.col("n") - F.ceil(0.75 * F.col("n")) + 1).otherwise(k - LEAST_SHARED + 1)
    # Values that no other class has are the rarest; they use up places but need no list.
    own = (values.join(small_side(shared, 16), "value").groupBy("id", "n")
           .agg(F.array_sort(F.collect_list(F.struct("held", "value"))).alias("common")))
    places = F.greatest(first - (k - F.size("common")), F.lit(0)).cast("int")
    return own.select("id", "n", F.explode(F.slice("common", F.lit(1), places)).alias("v")).select(
        F.col("v.value").alias("value"), "id", "n")


def _both_sides(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """``(a, b, sides)`` with the two values of each pair; one shuffle of as many rows as two per pair."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id"), "a", "b")
    return table.join(small_side(ends, 24), "id").groupBy("a", "b").agg(F.collect_list(value).alias("sides"))


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those ``(a, b)`` whose full shingle sets are similar enough."""
    left, right = F.col("sides")[0], F.col("sides")[1]
    union = F.slice(F.array_sort(F.array_union(left, right)), 1, SKETCH)
    estimate = F.size(F.array_intersect(union, F.array_intersect(left, right))) / F.size(union)
    likely = stored(_both_sides(pairs, classes, "sketch").where(estimate >= LEAST_ESTIMATE).select("a", "b"),
                    "likely-pairs")

    @F.pandas_udf("boolean")
    def similar(sides: pd.Series) -> pd.Series:
        out = []
        for left, right in sides:
            a, b = shingle_set(left), shingle_set(right)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)

    return _both_sides(likely, texts, "text").where(similar("sides")).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when their shingle sets share at least ``percent``
    (75 or more) of their union; ``component_id`` is the smallest id
    reachable, and its document is the one ``kept``.  A text without words is
    linked with nothing and kept.  Rows that repeat an id and its text get the
    same result; a row without an id never names a component.
    """
    if percent < 75:
        raise ValueError("sketches are laid out for similarities of 75 percent or more")
    prints = stored(sketches(docs, id_col, text_col), "sketches")
    # Rows of a class have equal sets; the smallest text hash among them names it from here on.
    classes = stored(prints.where(F.col("n_shingles") > 0).groupBy("digest")
                     .agg(F.min("copy").alias("id"), F.min("id").alias("first"), F.first("n_shingles").alias("n"),
                          F.first("sketch").alias("sketch")), "classes")
    listed = stored(_listed_values(classes), "inverted-lists")
    text = F.encode(F.col(text_col).cast("string"), "UTF-8")
    texts = stored(docs.select(F.xxhash64(text).alias("id"), text.alias("text"))
                   .join(small_side(listed.select("id").distinct(), 8), "id", "left_semi")
                   .groupBy("id").agg(F.first("text").alias("text")), "texts")
    near = connected_components(_links(_candidates(listed, percent), classes, texts, percent), "a", "b")
    remaining = _remaining_links(listed, near, classes, texts, percent)
    known = near.select(F.col("node").alias("a"), F.col("component").alias("b"))
    near = connected_components(remaining.unionByName(known), "a", "b")
    grouped = (classes.select("digest", "id", "first").join(near.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    by_digest = stored(grouped.join(smallest, "component").select("digest", "component_id"), "components")
    return (prints.drop("sketch", "copy").join(by_digest, "digest", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))


def _candidates(listed: DataFrame, percent: int) -> DataFrame:
    """Distinct ``(a, b)``, ``a < b``, of compatible sizes: the smallest id of each list with all others of it."""
    chosen = (listed.groupBy("value").agg(F.min(F.struct("id", "n")).alias("p"))
              .select("value", F.col("p.id").alias("a"), F.col("p.n").alias("n_2")))
    fits = (100 * F.least("n", "n_2") >= percent * F.greatest("n", "n_2")) & (F.col("id") != F.col("a"))
    return listed.join(chosen, "value").where(fits).select("a", F.col("id").alias("b")).distinct()


def _remaining_links(listed: DataFrame, near: DataFrame, classes: DataFrame, texts: DataFrame,
                     percent: int) -> DataFrame:
    """``(a, b)`` that connect all classes which share a list, are similar and not yet connected."""
    listed = stored(listed.join(near.withColumnRenamed("node", "id"), "id", "left")
                    .withColumn("component", F.coalesce("component", "id")), "list-members")
    # Heavily edited copies share lists with everyone; most have too many shingles of their own to resemble anyone.
    listed = comparable(listed.withColumnRenamed("id", "set"), texts.withColumnRenamed("id", "set"), percent,
                        SHINGLE_WORDS).withColumnRenamed("set", "id")
    # Lists with the same members need one look; lists within one component need none.
    open_lists = (listed.groupBy("value").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("members"),
        F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
        .where(F.col("low") != F.col("high")).groupBy("members", "x", "y").agg(F.min("value").alias("value")))
    members = (listed.join(open_lists.select("value"), "value").groupBy("id", "n", "component")
               .agg(F.array_sort(F.collect_list("value")).alias("lists")))
    members = stored(members.join(classes.select("id", "sketch"), "id"), "open-members")

    def fitting(group: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Pairs of compatible sizes that are not yet connected."""
        n, component = group["n"].to_numpy(), group["component"].to_numpy()
        a, b = n[left][:, None], n[right][None, :]
        return ((100 * np.minimum(a, b) >= percent * np.maximum(a, b))
                & (component[left][:, None] != component[right][None, :]))

    def likely(batches):
        for group in runs(batches):
            left, right = sides(group)
            fits = fitting(group, left, right)
            if not fits.any():
                continue
            own = [s.values.to_numpy() for s in group["sketch"]]
            # Below the smaller of their ends, two sketches hold all that their sets hold.
            ends = np.array([s[-1] if len(s) == SKETCH else np.iinfo(np.int64).max for s in own])
            known = np.stack([np.searchsorted(s, ends, "right") for s in own])
            common = shared_counts(own, left, right)
            union = known[np.ix_(left, right)] + known[np.ix_(right, left)].T - common
            fits &= common >= LEAST_ESTIMATE * union
            # A pair is looked at in the first list that it shares.
            value = group["value"][0].as_py()
            earlier = [s[:np.searchsorted(s, value)] for s in (v.values.to_numpy() for v in group["lists"])]
            fits &= shared_counts(earlier, left, right) == 0
            rows = np.union1d(left[fits.any(axis=1)], right[fits.any(axis=0)])
            yield pa.RecordBatch.from_arrays(
                [group[c].combine_chunks().take(pa.array(rows)) for c in ("value", "id", "n", "component")],
                names=["value", "id", "n", "component"])

    def similar(batches):
        for group in runs(batches):
            left, right = sides(group)
            full = [shingle_set(t.as_py()) for t in group["text"]]
            common = shared_counts(full, left, right)
            n = group["n"].to_numpy()
            linked = 100 * common >= percent * (n[left][:, None] + n[right][None, :] - common)
            links = spanning_links(linked & fitting(group, left, right), left, right)
            ids = group["id"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([ids[link[side]] for link in links], pa.int64())
                                              for side in (0, 1)], names=["a", "b"])

    each = members.withColumn("value", F.explode("lists")).withColumn("weight", F.lit(1))
    marked = stored(together(in_blocks(each, "weight", BLOCK_MEMBERS))
                    .mapInArrow(likely, "value bigint, id bigint, n bigint, component bigint").distinct(), "likely-members")
    weighed = marked.withColumn("weight", F.col("n") + BLOCK_SHINGLES // BLOCK_MEMBERS)
    blocks = stored(in_blocks(weighed, "weight", BLOCK_SHINGLES).drop("weight"), "likely-blocks")
    return together(texts.join(small_side(blocks, 48), "id")).mapInArrow(similar, "a bigint, b bigint")
