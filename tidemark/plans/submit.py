"""Run a SQL script of SET, CREATE and INSERT INTO statements as one job.

The script declares its own sources (views over files or tables) and sinks
(tables at a location), then moves data with ``INSERT INTO ... SELECT``;
Spark SQL plans every statement.  Values such as paths are filled in from
``$name`` parameters before the script runs.
"""

from __future__ import annotations

import uuid
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import pin_utc, scratch_path

SCRIPT_DIR = Path(__file__).with_name("scripts")


def split_statements(script: str) -> list[str]:
    """Split at semicolons outside quotes, dropping ``--`` comments and blanks."""
    statements, current, quote, i = [], [], None, 0
    while i < len(script):
        ch = script[i]
        if quote:
            current.append(ch)
            if ch == "\\" and i + 1 < len(script):
                current.append(script[i + 1])
                i += 1
            elif ch == quote:
                quote = None
        elif ch in ("'", '"', "`"):
            quote = ch
            current.append(ch)
        elif ch == "-" and script.startswith("--", i):
            while i < len(script) and script[i] != "\n":
                i += 1
            continue
        elif ch == ";":
            statements.append("".join(current))
            current = []
        else:
            current.append(ch)
        i += 1
    statements.append("".join(current))
    return [s.strip() for s in statements if s.strip()]


def run_script(spark: SparkSession, script: str, params: dict[str, str] | None = None) -> None:
    """Execute every statement of ``script`` in order within one session.

    ``$name`` parameters are filled in first; a ``$`` not followed by a known
    name (as in a regex) is left as written.
    """
    text = Template(script).safe_substitute(params or {})
    for statement in split_statements(text):
        spark.sql(statement)


def sql_script_submit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly traffic computed by the bundled SQL script, read back from its sink table."""
    pin_utc(spark)
    tag = uuid.uuid4().hex[:12]
    params = {"source": f"{base_dir.rstrip('/')}/behavior_log.parquet",
              "sink": scratch_path(spark, "pvuv_sink"), "tag": tag}
    run_script(spark, (SCRIPT_DIR / "hourly_traffic_job.sql").read_text(encoding="utf-8"), params)
    schema = spark.table(f"pvuv_sink_{tag}").schema
    # The script's names go; its result stays in the sink's folder.
    spark.sql(f"DROP TABLE pvuv_sink_{tag}")
    spark.catalog.dropTempView(f"user_log_{tag}")
    return spark.read.schema(schema).parquet(params["sink"])
