"""Rows of a relational table by key, fetched by the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema


def rows_by_key(keys: DataFrame, connect: Callable[[], Any], table: str, key: str, schema: str,
                columns: Sequence[str], placeholder: str = "%s", group_size: int = 500) -> DataFrame:
    """``columns`` (laid out as ``schema``) of all rows of ``table`` whose ``key`` is in ``keys``.

    ``keys`` has one column; null and repeated keys are not asked for.  Tasks
    ask for ``group_size`` keys at a time through DB-API connections made by
    ``connect``, so the table is never read as a whole.
    """
    name = keys.columns[0]
    layout = to_arrow_schema(keys.sparkSession.createDataFrame([], schema).schema)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = connect()
        try:
            for batch in batches:
                wanted = batch.column(0).to_pylist()
                for start in range(0, len(wanted), group_size):
                    group = wanted[start:start + group_size]
                    cursor = connection.cursor()
                    cursor.execute(f"SELECT {', '.join(columns)} FROM {table} WHERE {key} IN "
                                   f"({', '.join([placeholder] * len(group))})", group)
                    found = [dict(zip(layout.names, row)) for row in cursor.fetchall()]
                    yield pa.RecordBatch.from_pylist(found, layout)
        finally:
            connection.close()

    return keys.where(F.col(name).isNotNull()).distinct().mapInArrow(fetch, schema)
