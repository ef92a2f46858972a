"""Intermediate tables in the cluster's shared folder, and state kept by Python workers."""

from __future__ import annotations

import sys
import types
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path

# A table of fixed-width rows up to this many bytes is sent to every executor.
BROADCAST_BYTES = 64_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Cuts lineage: a lost executor costs the tasks that read the table, not
    the work that made it.  Every use of the result sees the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(side: DataFrame, row_bytes: int) -> DataFrame:
    """Mark ``side`` (rows of known width) for broadcast if it was counted to be small."""
    most = BROADCAST_BYTES // row_bytes
    return F.broadcast(side) if side.limit(most + 1).count() <= most else side


def worker_state(name: str) -> dict[Any, Any]:
    """A dictionary that lives as long as the Python worker process.

    Spark reuses workers between tasks, but functions serialised by value get
    fresh module globals with each task; costly read-only state (a loaded
    tokenizer, ids of words seen before) is kept here instead.
    """
    home = sys.modules.setdefault("_tidemark_worker_state", types.ModuleType("_tidemark_worker_state"))
    return home.__dict__.setdefault(name, {})
