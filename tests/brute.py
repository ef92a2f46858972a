"""Plain-Python versions of the jobs, written independently of Spark, for comparison."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq

INT_RE = re.compile(r"-?[0-9]+")


def table(base, name, columns=None):
    return pq.read_table(os.path.join(base, f"{name}.parquet"), columns=columns).to_pylist()


def _reject_constant(name):
    raise ValueError(name)


def json_object(text):
    """The parsed object, or None when ``text`` is not exactly one JSON object."""
    if text is None or text == "":
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def scalar_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def as_bigint(v):
    t = scalar_text(v)
    if t is None or not INT_RE.fullmatch(t):
        return None
    n = int(t)
    return n if -2 ** 63 <= n < 2 ** 63 else None


def envelopes(base):
    """Distinct parsed change records as dicts with typed envelope fields."""
    seen, out = set(), []
    for r in table(base, "binlog_raw"):
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if key in seen:
            continue
        seen.add(key)
        obj = json_object(r["value"])
        if obj is None:
            continue
        flag = scalar_text(obj.get("isDdl"))
        data = obj.get("data")
        if not isinstance(data, list) or not all(e is None or isinstance(e, dict) for e in data):
            data = None
        rows = None if data is None else [None if e is None else {k: scalar_text(v) for k, v in e.items()}
                                           for e in data]
        out.append({**r, "id": as_bigint(obj.get("id")), "database": scalar_text(obj.get("database")),
                    "table": scalar_text(obj.get("table")), "es": as_bigint(obj.get("es")),
                    "ts": as_bigint(obj.get("ts")), "type": scalar_text(obj.get("type")),
                    "is_ddl": {"true": True, "false": False}.get(flag), "data": rows})
    return out


def change_rows(envs):
    for e in envs:
        for pos, row in enumerate(e["data"] or []):
            if row is not None:
                yield {**e, "pos": pos, "row": row}
