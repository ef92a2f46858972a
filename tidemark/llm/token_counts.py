"""Token counts per document, computed in Arrow batches that return lengths only."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.token_words import PieceCounts

# Text encoded at a time, in bytes: a batch of many short texts and one with a few long ones cost alike.
BATCH_BYTES = 4_000_000


def count_tokens(texts: pa.Array, tokenizer_path: str) -> tuple[list[int], list[int]]:
    """UTF-8 bytes and tokens of every text; null counts as empty."""
    sizes = [0 if n is None else n for n in pc.binary_length(texts).to_pylist()]
    counts, start, held = [], 0, 0
    counter = PieceCounts(tokenizer_path)
    for i, size in enumerate(sizes):
        held += size
        if held >= BATCH_BYTES or i == len(sizes) - 1:
            counts += counter.count([t or "" for t in texts.slice(start, i + 1 - start).to_pylist()])
            start, held = i + 1, 0
    return sizes, counts


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row of ``docs``, repeated ids included.

    Special tokens are neither added nor is a text cut short; a special
    token's string inside a text counts as the tokenizer's default has it.
    A null text is empty: 0 bytes, 0 tokens.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def lengths(batches):
        for batch in batches:
            n_bytes, n_tokens = count_tokens(batch.column("text"), tokenizer_path)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    return (rows.mapInArrow(lengths, f"id {id_type}, n_bytes bigint, n_tokens bigint")
            .withColumnRenamed("id", id_col))
