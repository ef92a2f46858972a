"""Corpus preparation in stages: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns documents
again; the last one returns where each piece lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, line_dedup, near_duplicates, packing, queries, toxicity
from tidemark.llm.storage import stored
from tidemark.sources.tables import read_table


def without_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but those whose ``doc_id`` is in ``rejected``; rows without an id stay.

    The ids are stored first, so that Spark knows their size before it
    decides whether the documents themselves must be shuffled.
    """
    ids = stored(rejected.select("doc_id").where(F.col("doc_id").isNotNull()).distinct(), "rejected")
    small = ids.limit(4_000_001).count() <= 4_000_000  # 32 MB of ids
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier rejects go."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, docs, sf_dir))
    return without_ids(docs, scored.where(F.col("predicted") == 1))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Runs of lines that occurred before go, and documents of which nothing is left."""
    cleaned = line_dedup.without_repeated_lines(docs)
    emptied = (F.size("removed_lines") > 0) & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    return (cleaned.where(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", F.when(F.size("removed_lines") > 0, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars")))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return without_ids(docs, near_duplicates.near_duplicates(docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat benchmark items go."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return without_ids(docs, found.where(F.col("contaminated")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, queries.tokenizer(queries.PACK_TOKENIZER), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
