"""Training-data jobs over a folder of tables, one function per job: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (decontamination, line_dedup, main_text, near_duplicates, packing, set_join, token_counts,
                          toxicity, url_filter, vector_search, warc)
from tidemark.llm.url_filter import ALLOW, BLOCK, UrlRule
from tidemark.sources.tables import read_table

URL_RULES = (UrlRule("org", "/", ALLOW), UrlRule("example.org", "/es/", BLOCK), UrlRule("example.org", "/en/1", BLOCK),
             UrlRule("com", "/fr/", ALLOW), UrlRule("com", "/de/", BLOCK))
COUNT_TOKENIZER, PACK_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"
CONTEXT_TOKENS, SEQUENCE_TOKENS = 1024, 2048
# Labels of one document in so many are kept for measuring, never for learning.
FOLDS = 5


def tokenizer(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page address, by rule or by character language models."""
    judged = url_filter.judge_urls(read_table(spark, base_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, base_dir, "pages", spread=True)
    return main_text.with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats phrases of the benchmark, and which items."""
    found = decontamination.contamination(read_table(spark, base_dir, "documents", spread=True),
                                          read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        decontamination.item_digest(F.col("items")).alias("items_sha256"), "contaminated", "spans")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    counted = token_counts.token_counts(read_table(spark, base_dir, "documents", spread=True),
                                        tokenizer(COUNT_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, base_dir, "documents", spread=True), tokenizer(PACK_TOKENIZER),
                                  SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        "vec_id", vector_search.quantized("embedding").alias("vector"))
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20, "vec_id", "vector")


def held_out(id_col: str = "doc_id"):
    """Whether a document's label is kept from learning; a row without an id is."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % FOLDS == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.ToxicityModel:
    """A classifier learnt from ``docs`` and the labels that are not held out."""
    labels = read_table(spark, base_dir, "labels").where(~held_out())
    return toxicity.train(*toxicity.labelled_sample(docs, labels))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document by compression distance."""
    docs = read_table(spark, base_dir, "documents", spread=True)
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without runs of lines that occurred before."""
    docs = read_table(spark, base_dir, "documents", spread=True)
    return line_dedup.without_repeated_lines(docs).select("doc_id", "text", "removed_lines")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates every document belongs to, and the one of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents", spread=True))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and read every record back."""
    records = warc.archive_pages(read_table(spark, base_dir, "pages", spread=True))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85% of their four-word shingles."""
    return set_join.linked_documents(read_table(spark, base_dir, "documents", spread=True))
