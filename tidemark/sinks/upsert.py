"""Keyed upserts into a relational table, written by the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame

MYSQL, STANDARD = "mysql", "standard"


def upsert_statement(table: str, columns: Sequence[str], key: Sequence[str], dialect: str = MYSQL,
                     placeholder: str = "%s") -> str:
    """An INSERT that replaces the other columns of a row whose ``key`` exists.

    ``standard`` is the ``ON CONFLICT`` form that PostgreSQL and others know.
    """
    rest = [c for c in columns if c not in key]
    insert = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({', '.join([placeholder] * len(columns))})"
    if dialect == MYSQL:
        return f"{insert} ON DUPLICATE KEY UPDATE " + ", ".join(f"{c} = VALUES({c})" for c in rest or key)
    if not rest:
        return f"{insert} ON CONFLICT ({', '.join(key)}) DO NOTHING"
    return f"{insert} ON CONFLICT ({', '.join(key)}) DO UPDATE SET " + ", ".join(f"{c} = excluded.{c}" for c in rest)


def upsert(df: DataFrame, connect: Callable[[], Any], table: str, key: Sequence[str], dialect: str = MYSQL,
           placeholder: str = "%s", batch_size: int = 1000) -> None:
    """Write every row of ``df`` (unique by ``key``) through connections that the executors open.

    ``connect`` returns a DB-API connection.  Rows hold absolute values, so a
    task or batch that runs again leaves the table as it is.  Each task
    commits group by group; its rows are sorted by key, so that concurrent
    jobs lock them in one order.
    """
    statement = upsert_statement(table, df.columns, key, dialect, placeholder)

    def write(rows):
        connection = connect()
        try:
            values = map(tuple, rows)
            while group := list(islice(values, batch_size)):
                connection.cursor().executemany(statement, group)
                connection.commit()
        finally:
            connection.close()

    df.sortWithinPartitions(*key).foreachPartition(write)
