"""Charset detection and decoding of binary file content, in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Byte-order marks, as hex of the leading bytes, with the charset they announce.
BOMS = (("FFFE", "UTF-16LE"), ("FEFF", "UTF-16BE"), ("EFBBBF", "UTF-8"))

# Charset assumed for content that has no BOM and is not valid UTF-8.
FALLBACK_CHARSET = "GBK"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Let ``decode`` use the JVM's full charset list (needed for GBK)."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def bom_length(content: Column) -> Column:
    """Length in bytes of a leading byte-order mark, 0 when there is none."""
    expr = F.lit(0)
    for hex_bom, _ in reversed(BOMS):
        expr = F.when(F.hex(F.substring(content, 1, len(hex_bom) // 2)) == hex_bom,
                      F.lit(len(hex_bom) // 2)).otherwise(expr)
    return expr


def detect_charset(content: Column) -> Column:
    """BOM first; then UTF-8 when the bytes are valid UTF-8 (ASCII and empty too); else GBK."""
    expr = F.when(F.is_valid_utf8(content.cast("string")), F.lit("UTF-8")).otherwise(F.lit(FALLBACK_CHARSET))
    for hex_bom, charset in reversed(BOMS):
        expr = F.when(F.hex(F.substring(content, 1, len(hex_bom) // 2)) == hex_bom, F.lit(charset)).otherwise(expr)
    return expr


def decode_content(content: Column, charset: Column) -> Column:
    """Content decoded in ``charset`` with any BOM removed.

    Each charset has its own branch, so a decoder only ever sees content
    labelled for it.
    """
    skip = bom_length(content)
    body = F.substring(content, skip + 1, F.length(content))
    expr = F.lit(None).cast("string")
    for name in ("UTF-8", "UTF-16LE", "UTF-16BE", FALLBACK_CHARSET):
        expr = F.when(charset == name, F.decode(body, name)).otherwise(expr)
    return expr


def normalize_newlines(text: Column) -> Column:
    """Split at LF, CRLF or a lone CR and end every line, the last too, with one LF."""
    unified = F.regexp_replace(text, "\r\n|\r", "\n")
    return F.when((unified == "") | unified.endswith("\n"), unified).otherwise(F.concat(unified, F.lit("\n")))


def count_of(text: Column, needle: str) -> Column:
    """Non-overlapping occurrences of a literal in ``text``."""
    return ((F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)).cast("int")
