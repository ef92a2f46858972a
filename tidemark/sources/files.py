"""File trees as tables of ``(path, content)`` rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_tree(spark: SparkSession, root: str, suffixes: Sequence[str] | None = None) -> DataFrame:
    """Every file under ``root`` (recursively) whose name ends with one of ``suffixes``.

    ``path`` is relative to ``root``, so results written back keep the tree's
    structure and files in different folders never collide.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if suffixes:
        reader = reader.option("pathGlobFilter", "*.{" + ",".join(s.lstrip(".") for s in suffixes) + "}")
    files = reader.load(root)
    prefix = root.rstrip("/") + "/"
    rel = F.regexp_replace(F.regexp_replace("path", "^file:", ""), "^.*?" + _quote(prefix.replace("file:", "")), "")
    return files.select(rel.alias("path"), F.col("modificationTime").alias("modification_time"),
                        "length", "content")


def _quote(text: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in text)
