"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node on an edge between different nodes.

    ``component`` is the smallest node id reachable.  Each round links the
    larger neighbours of a node to its smallest neighbour, then does the same
    among what each node is linked to; depth shrinks by a constant factor, so
    long chains take a logarithmic number of rounds whatever their numbering.
    Rounds run until the links no longer change.  Only ids are shuffled, and
    every round is checkpointed: a lost executor costs one round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
             .where(F.col("node") != F.col("to")).distinct().checkpoint())
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("low"))
        wide = (both.join(lowest, "node").where(F.col("to") > F.col("node"))
                .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct())
        below = wide.groupBy("node").agg(F.min("to").alias("low"))
        near = (wide.join(below, "node").where(F.col("to") != F.col("low"))
                .select(F.col("to").alias("node"), F.col("low").alias("to")))
        links = near.unionByName(below.select("node", F.col("low").alias("to"))).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            return _with_roots(links)


def _state(links: DataFrame) -> tuple:
    """Number of links and a checksum: equal for equal link tables."""
    total = F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))
    return tuple(links.agg(F.count(F.lit(1)), total).first())


def _with_roots(links: DataFrame) -> DataFrame:
    """Links of settled components, with a row for each smallest node itself."""
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(roots)
