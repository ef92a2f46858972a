"""Script-file corpus jobs: charset labels, repair to UTF-8, rewrites, placeholders.

Files are rows ``(path, content)`` with ``path`` relative to the tree's root,
so results keep the directory structure and names never collide.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.charsets import (bom_length, count_of, decode_content, detect_charset,
                                         normalize_newlines)

BRACE_TOKEN = r"\{[^}]*\}"
DOLLAR_TOKEN = r"\$\{[^}]*\}"


def decoded(files: DataFrame) -> DataFrame:
    """Add ``charset``, ``bom`` and the BOM-less decoded ``raw_text``."""
    charset = detect_charset(F.col("content"))
    with_cs = files.withColumn("charset", charset)
    return with_cs.select("*", (bom_length(F.col("content")) > 0).alias("bom"),
                          decode_content(F.col("content"), F.col("charset")).alias("raw_text"))


def normalized(files: DataFrame) -> DataFrame:
    """Decoded files with line ends normalised to LF, in ``text``."""
    return decoded(files).withColumn("text", normalize_newlines(F.col("raw_text")))


def charset_report(files: DataFrame) -> DataFrame:
    """Charset, BOM, line-end style and final newline of every file."""
    d = decoded(files)
    t = F.col("raw_text")
    crlf = count_of(t, "\r\n")
    lf = count_of(t, "\n") - crlf
    cr = count_of(t, "\r") - crlf
    kinds = (F.when(crlf > 0, 1).otherwise(0) + F.when(lf > 0, 1).otherwise(0) + F.when(cr > 0, 1).otherwise(0))
    style = (F.when(kinds == 0, F.lit("none")).when(kinds > 1, F.lit("mixed"))
             .when(crlf > 0, F.lit("crlf")).when(lf > 0, F.lit("lf")).otherwise(F.lit("cr")))
    final = t.endswith("\n") | t.endswith("\r")
    return d.select("path", "charset", "bom", style.alias("style"), final.alias("final_newline"),
                    F.col("length").alias("bytes"))


def repair_to_utf8(files: DataFrame) -> DataFrame:
    """Every file not already UTF-8, decoded and line-normalised, ready to write as UTF-8."""
    return normalized(files).where(F.col("charset") != "UTF-8").select("path", "charset", "text")


def quote_replacement(text: str) -> str:
    """Make a regex replacement literal: ``$`` and ``\\`` lose their special meaning."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def rewrite(text: Column, literals: Sequence[tuple[str, str]], regexes: Sequence[tuple[str, str]]) -> Column:
    """All literal replacements in order, then all regex replacements in order.

    Each replacement applies to every non-overlapping match, left to right;
    regex replacement text is taken literally.
    """
    for old, new in literals:
        text = F.replace(text, F.lit(old), F.lit(new))
    for pattern, new in regexes:
        text = F.regexp_replace(text, pattern, quote_replacement(new))
    return text


def placeholder_tokens(text: Column) -> Column:
    """Brace tokens, braces kept, in order of appearance; repeats kept."""
    return F.regexp_extract_all(text, F.lit(BRACE_TOKEN), 0)


def fill_placeholders(text: Column, values: Mapping[str, str]) -> Column:
    """Replace ``${name}`` for each known name; other placeholders stay as written.

    Values are inserted literally and never scanned again: a value holding
    ``${`` is refused, since a later name could then match inside it.
    """
    for name, value in values.items():
        if "${" in value:
            raise ValueError(f"placeholder value for {name!r} may not contain '${{'")
    for name, value in values.items():
        text = F.replace(text, F.lit("${" + name + "}"), F.lit(value))
    return text


def unresolved_count(text: Column) -> Column:
    """Number of ``${...}`` placeholders left in ``text``."""
    return F.size(F.regexp_extract_all(text, F.lit(DOLLAR_TOKEN), 0))


