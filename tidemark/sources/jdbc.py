"""JDBC readers for rule tables and dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_rules(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The whole rule table.  Left uncached, so a stream joined to it re-reads it every micro-batch."""
    return spark.read.jdbc(url, table, properties=properties or {})


def read_dimension(spark: SparkSession, url: str, table: str, columns: Sequence[str],
                   partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                   partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """Chosen columns of a dimension table, read in parallel ranges when a numeric column is given."""
    props = properties or {}
    if partition_column is not None:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*[F.col(c) for c in columns])
