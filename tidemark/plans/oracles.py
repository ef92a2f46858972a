"""Reference SQL for DuckDB, one file per job in ``sql/``, used to test the jobs.

Each file states in plain SQL over the source tables what its job returns;
tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def all_oracles() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
