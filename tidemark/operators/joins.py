"""Join helpers with explicit, checked broadcast decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of its rows as JSON, that is ever shipped whole to every executor.
BROADCAST_BYTES = 128_000_000


def json_bytes(side: DataFrame) -> int:
    """Size of all rows written as JSON, whatever they nest; an upper guide to their size in memory."""
    # The constant stands for what each row costs besides its values.
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in side.columns]))) + 32
    return side.agg(F.sum(size.cast("long"))).first()[0] or 0


def broadcast_if_small(side: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``side`` for broadcast only after measuring it.

    Beyond ``max_bytes`` the side is returned unmarked and Spark plans a
    shuffle join (or converts it adaptively when run-time sizes allow).
    """
    if side.isStreaming:
        return side
    return F.broadcast(side) if json_bytes(side) <= max_bytes else side
