"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from tidemark.catalog import JOBS
from tidemark.plans.oracles import all_oracles, oracle

NAMES = sorted(name for name in all_oracles() if name in JOBS)


def _duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (Decimal, int)) and not isinstance(v, bool):
        return float(v)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def _normalized(records):
    return sorted((tuple(_cell(v) for v in r) for r in records), key=repr)


def _compare(spark_df, duck_rel):
    got = _normalized(spark_df.collect())
    want = _normalized(duck_rel.fetchall())
    assert list(spark_df.columns) == [c for c in duck_rel.columns]
    assert len(got) == len(want)
    assert got == want


@pytest.fixture(scope="module")
def scales(data_dir):
    dirs = [os.path.join(data_dir, "sf0.01")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        dirs.append(odd)
    return dirs


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, scales, name):
    for base in scales:
        _compare(JOBS[name](spark, base), _duck(base).sql(oracle(name)))
