"""JDBC writers: batched appends and sharded loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
           batch_size: int = 1000) -> None:
    """Insert every row, in JDBC batches of ``batch_size``; the last short batch is written too."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode="append", properties=props)


def append_sharded(df: DataFrame, shard_col: str, urls: Sequence[str], table: str,
                   properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Write each shard's rows to its own URL; shard ``i`` goes to ``urls[i]``."""
    for shard, url in enumerate(urls):
        append(df.where(F.col(shard_col) == shard).drop(shard_col), url, table, properties, batch_size)
