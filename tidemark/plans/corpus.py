"""Jobs over the tree of job scripts and configs (``source_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.charsets import enable_legacy_charsets
from tidemark.operators import corpus
from tidemark.sinks.files import write_tree
from tidemark.sources.files import file_tree
from tidemark.sources.tables import read_table

# Literal replacements, applied in this order.
LITERAL_REWRITES = (
    ("hadoop fs -put", "hdfs dfs -put"),
    ("INSERT INTO ods_", "INSERT INTO ${ods}.ods_"),
    ("FROM src_", "FROM ${src}.src_"),
)

# Regex replacements (Java syntax), applied in this order after the literals.
REGEX_REWRITES = (
    (r"/warehouse/[$][{][a-z]+[}]/", "/warehouse/${bizdate}/"),
    (r"mapred[.]job[.]name = '[^']*'", "mapred.job.name = '${job}'"),
)

# Values substituted for ${name} placeholders.
PLACEHOLDER_VALUES = {
    "dt": "20261005", "db": "ods", "table": "t_order", "hour": "00",
    "env": "prod", "owner": "etl", "topic": "ods_binlog", "bucket": "b01",
}


def script_files(spark: SparkSession, base_dir: str) -> DataFrame:
    enable_legacy_charsets(spark)
    return read_table(spark, base_dir, "source_files", spread=True)


def corpus_charsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Charset, BOM, line-end style and final newline of every script file."""
    return corpus.charset_report(script_files(spark, base_dir))


def corpus_charset_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files not in UTF-8, converted to UTF-8 text with LF line ends."""
    return corpus.repair_to_utf8(script_files(spark, base_dir))


def corpus_batch_rewrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file after the ordered literal and regex rewrites."""
    files = corpus.normalized(script_files(spark, base_dir))
    return files.select("path", corpus.rewrite(F.col("text"), LITERAL_REWRITES, REGEX_REWRITES).alias("text"))


def corpus_placeholders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brace placeholders of every file in order of appearance."""
    files = corpus.normalized(script_files(spark, base_dir))
    tokens = corpus.placeholder_tokens(F.col("text"))
    return files.select("path", tokens.alias("tokens"), F.size(tokens).alias("n_tokens"))


def placeholder_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every file with known ``${name}`` placeholders substituted."""
    files = corpus.normalized(script_files(spark, base_dir))
    filled = files.select("path", corpus.fill_placeholders(F.col("text"), PLACEHOLDER_VALUES).alias("text"))
    return filled.select("path", "text", corpus.unresolved_count(F.col("text")).alias("unresolved"))


def repair_file_tree(spark: SparkSession, root: str, out_root: str, suffixes=(".sql", ".sh", ".properties",
                                                                             ".conf", ".txt")) -> None:
    """Scan ``root`` recursively and write every file not in UTF-8 to ``out_root`` as UTF-8 with LF ends.

    Relative paths are kept, so the output mirrors the input tree.
    """
    enable_legacy_charsets(spark)
    write_tree(corpus.repair_to_utf8(file_tree(spark, root, suffixes)), out_root)


def rewrite_file_tree(spark: SparkSession, root: str, out_root: str, suffixes=(".sql", ".sh", ".properties",
                                                                              ".conf", ".txt")) -> None:
    """Apply the configured rewrites to every file under ``root``; write UTF-8 copies under ``out_root``."""
    enable_legacy_charsets(spark)
    files = corpus.normalized(file_tree(spark, root, suffixes))
    write_tree(files.select("path", corpus.rewrite(F.col("text"), LITERAL_REWRITES, REGEX_REWRITES).alias("text")),
               out_root)
