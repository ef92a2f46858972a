"""Parquet table access by name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import pin_utc


# Inputs read by fewer tasks than this may be spread over the cluster.
NARROW = 8


def spread_narrow_input(df: DataFrame) -> DataFrame:
    """Spread an input read by fewer tasks than the session has cores.

    A Parquet file is split only at row-group boundaries, so a small table
    stored as one row group is read by a single task and every per-row step
    after it (JSON parsing, decoding) runs on one core.  Such an input is
    redistributed round-robin.  An input with ``NARROW`` partitions or more is
    returned unchanged, so no more than that many times
    ``spark.sql.files.maxPartitionBytes`` is ever moved, however large the
    cluster.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < min(cores, NARROW) else df


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; the scan prunes columns and pushes filters.

    With ``spread``, a narrow input is redistributed first (see
    ``spread_narrow_input``); use it for tables whose rows need heavy per-row
    work such as parsing.
    """
    pin_utc(spark)
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spread_narrow_input(df) if spread else df
