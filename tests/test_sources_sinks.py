"""File trees, generated rows and tables written by position; file contents are made up."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidemark.sinks.files import write_tree
from tidemark.sources.files import file_tree


def test_file_tree_round_trip(spark, workdir):
    src = os.path.join(workdir, "src")
    for rel, body in [("a/x.sql", "select 1;\n"), ("b/c/y.sh", "echo ${dt}\n"), ("b/z.txt", "skip\n")]:
        os.makedirs(os.path.join(src, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(src, rel), "w", encoding="utf-8") as fh:
            fh.write(body)
    tree = file_tree(spark, src, [".sql", ".sh"])
    got = {r.path: bytes(r.content).decode() for r in tree.collect()}
    assert got == {"a/x.sql": "select 1;\n", "b/c/y.sh": "echo ${dt}\n"}
    out = os.path.join(workdir, "out")
    write_tree(tree.select("path", F.upper(F.decode("content", "UTF-8")).alias("text")), out)
    with open(os.path.join(out, "b/c/y.sh"), encoding="utf-8") as fh:
        assert fh.read() == "ECHO ${DT}\n"
