"""Loading untyped staging rows into a typed warehouse table.

The target's column types are discovered from the target and checked before
any row moves; values bind to target columns by position.  A value that is
null, empty or the text ``null`` takes the column's zero default (or stays
null with ``keep_nulls``); any other value must cast exactly, or the row is
quarantined with the first column that failed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UINT64_MAX = 2 ** 64 - 1

_INT_RANGES = {
    "UInt8": (0, 2 ** 8 - 1), "UInt16": (0, 2 ** 16 - 1), "UInt32": (0, 2 ** 32 - 1),
    "UInt64": (0, UINT64_MAX),
    "Int8": (-2 ** 7, 2 ** 7 - 1), "Int16": (-2 ** 15, 2 ** 15 - 1),
    "Int32": (-2 ** 31, 2 ** 31 - 1), "Int64": (-2 ** 63, 2 ** 63 - 1),
}

_SPARK_TYPES = {
    "UInt8": T.IntegerType(), "UInt16": T.IntegerType(), "UInt32": T.LongType(),
    "UInt64": T.DecimalType(20, 0), "Int8": T.IntegerType(), "Int16": T.IntegerType(),
    "Int32": T.IntegerType(), "Int64": T.LongType(), "Float32": T.FloatType(),
    "Float64": T.DoubleType(), "String": T.StringType(), "Date": T.DateType(),
    "DateTime": T.TimestampType(),
}

MISSING_TEXT = ("", "null")


@dataclass(frozen=True)
class TargetColumn:
    name: str
    type_name: str

    @property
    def base_type(self) -> str:
        match = re.fullmatch(r"Nullable\((.+)\)", self.type_name)
        return match.group(1) if match else self.type_name

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.base_type]


def check_target(columns: Sequence[TargetColumn]) -> list[TargetColumn]:
    """Refuse a target with a type the loader cannot coerce, before any work starts."""
    unknown = [f"{c.name} {c.type_name}" for c in columns if c.base_type not in _SPARK_TYPES]
    if unknown:
        raise ValueError(f"unsupported target column types: {', '.join(unknown)}")
    return list(columns)


def target_from_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> list[TargetColumn]:
    """Discover the target's columns from its JDBC metadata (no rows are read)."""
    df = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=properties or {})
    return target_from_schema(df.schema)


def target_from_schema(schema: T.StructType) -> list[TargetColumn]:
    """Target columns from a JDBC table's schema, whose metadata names each type as the database does."""
    return check_target([TargetColumn(f.name, f.metadata.get("jdbcClientType", f.dataType.simpleString()))
                         for f in schema])


def _missing(raw: Column) -> Column:
    return raw.isNull() | raw.isin(*MISSING_TEXT)


def _cast(raw: Column, col: TargetColumn) -> Column:
    """The strict cast of a present value; null means the cast failed."""
    base = col.base_type
    if base in _INT_RANGES:
        low, high = _INT_RANGES[base]
        as_dec = F.when(raw.rlike(r"^-?[0-9]{1,20}$"), raw.try_cast(T.DecimalType(21, 0)))
        in_range = as_dec.between(F.lit(str(low)).cast(T.DecimalType(21, 0)), F.lit(str(high)).cast(T.DecimalType(21, 0)))
        return F.when(in_range, as_dec.cast(col.spark_type))
    if base in ("Float32", "Float64"):
        return raw.try_cast(col.spark_type)
    if base == "String":
        return raw
    if base == "Date":
        return F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(raw, "yyyy-MM-dd"))
    if base == "DateTime":
        return F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
                      F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss")))
    raise ValueError(f"unsupported target type {col.type_name}")


def _default(col: TargetColumn) -> Column:
    base = col.base_type
    if base == "String":
        return F.lit("null")
    if base == "Date":
        return F.lit("1970-01-01").cast(T.DateType())
    if base == "DateTime":
        return F.timestamp_seconds(F.lit(0))
    return F.lit(0).cast(col.spark_type)


def coerce(staged: DataFrame, sources: Sequence[str], target: Sequence[TargetColumn],
           keep_nulls: bool = False) -> DataFrame:
    """Bind ``sources`` to ``target`` by position and cast; adds ``bad_column``.

    Typed values land in columns named like the target; ``bad_column`` names
    the first target column whose value failed its cast (null when the row
    loads).
    """
    check_target(target)
    if len(sources) != len(target):
        raise ValueError("source and target column counts differ")
    typed, failures = [], []
    for src, col in zip(sources, target):
        raw = F.col(src)
        cast = _cast(raw, col)
        fallback = F.lit(None).cast(col.spark_type) if keep_nulls else _default(col)
        typed.append(F.when(_missing(raw), fallback).otherwise(cast).alias(f"_t_{col.name}"))
        failures.append(F.when(~_missing(raw) & cast.isNull(), F.lit(col.name)))
    return staged.select("*", *typed, F.coalesce(*failures).alias("bad_column"))


def loaded(coerced: DataFrame, target: Sequence[TargetColumn], keep: Sequence[str] = ()) -> DataFrame:
    """Rows that cast cleanly, with typed target columns."""
    ok = coerced.where(F.col("bad_column").isNull())
    return ok.select(*keep, *[F.col(f"_t_{c.name}").alias(c.name) for c in target])


def quarantined(coerced: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Rows that failed a cast, with raw values unchanged and the failing column."""
    return coerced.where(F.col("bad_column").isNotNull()).select(*raw_columns, "bad_column")


def shard_of(key: Column, shards: int) -> Column:
    """A shard number in ``0..shards-1`` that is the same for equal keys.

    A hash (not a random pick) keeps a retried batch on the same shard.
    """
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def replacing_final(rows: DataFrame, key: Sequence[str], version: Sequence[str],
                    columns: Sequence[str]) -> DataFrame:
    """A replacing table as read after merges: the highest version per key.

    One grouping by key with ``max`` of a struct led by the version columns;
    it is combined on the map side, so a key with many versions is cheap.
    """
    best = F.max(F.struct(*[F.col(v) for v in version], *[F.col(c) for c in columns if c not in version]))
    grouped = rows.groupBy(*key).agg(best.alias("_w"))
    return grouped.select(*key, *[F.col(f"_w.{c}").alias(c) for c in columns])
