"""Removal of runs of lines that already occurred, found by winnowing.

Every line is hashed.  One window starts at each line and reaches forward as
far as ``min_words`` words need, another ends there and reaches back as far;
the smallest line hash in a window is its fingerprint.  Two documents that
share a run of lines with that many words share the windows inside it, and so
are guaranteed to share a fingerprint.  Windows whose fingerprint occurs in
more than one place are compared by their full contents.  Windows that reach
forward cover a repeated run up to its last ``min_words`` words, the one that
ends with the run covers the rest; of each repeated run only the first
occurrence stays.

Everything is expressed in Spark's built-in functions.  No pairs of documents
are formed: a passage in a million documents costs a million rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.llm.storage import small_side, stored
from tidemark.operators.joins import broadcast_if_small

MIN_WORDS = 50


def line_windows(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, copy, line, last, content, print, print_line)`` for each window, from ``line`` to ``last``.

    ``copy`` is a hash of the text: it tells rows with one id but different
    texts apart.  Blank lines are skipped; white space around a line does not
    count.  ``content`` is a 128-bit hash of all lines in the window.  A
    window that is found from both of its ends is given once.
    """
    text = F.col(text_col).cast("string")
    words = F.transform(F.split(F.translate(text, "\t\r", "  "), "\n"), lambda line: F.trim(line))
    hashed = F.transform(words, lambda line: F.struct(
        F.xxhash64(line).alias("hash"),
        F.when(line != "", F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1).alias("n")))
    # One row per document before its lines become rows, however often it was delivered.
    lines = (docs.where(text.isNotNull())
             .select(F.col(id_col).alias("id"), F.xxhash64(text).alias("copy"), hashed.alias("lines"))
             .groupBy("id", "copy").agg(F.any_value("lines").alias("lines"))
             .select("id", "copy", F.posexplode("lines").alias("line", "of"))
             .select("id", "copy", "line", "of.*").where(F.col("n").isNotNull()))
    document = Window.partitionBy("id", "copy")
    placed = (lines.withColumn("end", F.sum("n").over(
        document.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("end") - F.col("n")))

    def reaching(window: WindowSpec, full: Callable[[Column], Column]) -> Column:
        """The window as a struct, null unless ``full`` holds for its number of words."""
        hashes = F.collect_list("hash").over(window)
        least = F.min(F.struct("hash", "line")).over(window)
        return F.when(full(F.sum("n").over(window)), F.struct(
            F.min("line").over(window).alias("line"), F.max("line").over(window).alias("last"),
            F.struct(F.xxhash64(hashes).alias("a"), F.xxhash64(F.lit(1), hashes).alias("b")).alias("content"),
            least["hash"].alias("print"), least["line"].alias("print_line")))

    forward = reaching(document.orderBy("start").rangeBetween(0, min_words - 1), lambda held: held >= min_words)
    # Full without its last line too: else the window forward from its first line is the same.
    back = reaching(document.orderBy("end").rangeBetween(1 - min_words, 0),
                    lambda held: held - F.col("n") >= min_words)
    return (placed.select("id", "copy", forward.alias("forward"), back.alias("back"))
            .select("id", "copy", F.explode(F.array_compact(F.array("forward", "back"))).alias("window"))
            .select("id", "copy", "window.*"))


def _repeated(rows: DataFrame, key: str, place) -> DataFrame:
    """Keys found in more than one place, with the first; one combinable aggregate."""
    found = rows.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("final"))
    return found.where(F.col("first") != F.col("final")).drop("final")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, copy, removed)``: positions of lines in runs that occurred before, for documents that have any.

    Order is by id, then place in the text.
    """
    windows = stored(line_windows(docs, min_words, id_col, text_col), "line-windows")
    # The tables of repeated keys are stored so that both sides of each join are
    # shuffled on their own and a very common key can be split at run time.
    prints = stored(_repeated(windows, "print", F.struct("id", "copy", "print_line")).select("print"), "line-prints")
    # Stored as well: it is read twice, and far smaller than the windows that the join may have to shuffle.
    matched = stored(windows.join(small_side(prints, 16), "print", "left_semi").drop("print", "print_line"), "matched-windows")
    firsts = stored(_repeated(matched, "content", F.struct("id", "copy", "line")), "line-firsts")
    later = matched.join(firsts, "content").where(F.struct("id", "copy", "line") != F.col("first"))
    runs = later.groupBy("id", "copy").agg(F.array_sort(F.collect_list(F.struct("line", "last"))).alias("runs"))

    # A window that starts later never ends earlier, so each adds the lines after the end of the one before.
    def added(run: Column, i: Column) -> Column:
        start = F.greatest(run["line"], F.get("runs", i - 1)["last"] + 1)
        return F.when(start <= run["last"], F.sequence(start, run["last"])).otherwise(F.array().cast("array<int>"))

    return runs.select("id", "copy", F.flatten(F.transform("runs", added)).alias("removed"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` without lines that repeat an earlier run of at least ``min_words`` words.

    All columns stay; ``removed_lines`` (line positions, sorted; empty if
    none) is added or replaced.  Rows equal in id and text are one document
    delivered twice and get the same result.  A null text stays null.  Within
    a line repeated over and over, the first run stays.
    """
    # Names longer than any column's can't clash with one.
    own_id, own_copy, own_lines = [name + "_" * max(map(len, docs.columns)) for name in ("id", "copy", "lines")]
    # Stored first, so that texts are only shuffled if what is to be removed from them is too large to send around.
    removed = broadcast_if_small(stored(repeated_lines(docs, min_words, id_col, text_col), "removed-lines")).toDF(
        own_id, own_copy, own_lines)
    text = F.col(text_col).cast("string")
    lines = F.split(text, "\n")
    kept = F.transform(F.array(lines), lambda all_lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col(own_lines)),
                    lambda i: F.get(all_lines, i)), "\n"))[0]
    same = F.col(id_col).eqNullSafe(F.col(own_id)) & (F.xxhash64(text) == F.col(own_copy))
    return docs.drop("removed_lines").join(removed, same, "left").withColumns({
        text_col: F.when(F.col(own_lines).isNull(), text).otherwise(kept),
        "removed_lines": F.coalesce(F.array_sort(own_lines), F.array().cast("array<int>")),
    }).drop(own_id, own_copy, own_lines)
