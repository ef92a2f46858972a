"""Charset labels, repair to UTF-8, rewrites and placeholders on built files.

The file contents are made up for the tests.
"""

from __future__ import annotations

from tidemark.functions.charsets import enable_legacy_charsets
from tidemark.operators import corpus
from tidemark.plans.corpus import LITERAL_REWRITES, PLACEHOLDER_VALUES, REGEX_REWRITES

TEXT = "第一行 ${dt}\r\nsecond {name}\rthird ${owner}\nlast"
NORMAL = "第一行 ${dt}\nsecond {name}\nthird ${owner}\nlast\n"


def _files(spark, items):
    enable_legacy_charsets(spark)
    rows = [(p, bytearray(b), len(b)) for p, b in items]
    return spark.createDataFrame(rows, "path string, content binary, length bigint")


def _encodings():
    return [("le.sql", b"\xff\xfe" + TEXT.encode("utf-16-le")), ("be.sql", b"\xfe\xff" + TEXT.encode("utf-16-be")),
            ("bom.sql", b"\xef\xbb\xbf" + TEXT.encode("utf-8")), ("plain.sql", TEXT.encode("utf-8")),
            ("gbk.sql", TEXT.encode("gbk")), ("ascii.txt", b"a=1\n"), ("empty.conf", b""),
            ("latin.txt", "café\n".encode("utf-8"))]


def test_charset_labels_and_styles(spark):
    got = {r.path: (r.charset, r.bom, r.style, r.final_newline, r.bytes)
           for r in corpus.charset_report(_files(spark, _encodings())).collect()}
    assert got["le.sql"][:3] == ("UTF-16LE", True, "mixed")
    assert got["be.sql"][:2] == ("UTF-16BE", True)
    assert got["bom.sql"][:2] == ("UTF-8", True)
    assert got["plain.sql"][:2] == ("UTF-8", False)
    assert got["gbk.sql"][:2] == ("GBK", False)
    assert got["ascii.txt"] == ("UTF-8", False, "lf", True, 4)
    assert got["empty.conf"] == ("UTF-8", False, "none", False, 0)
    assert got["latin.txt"][0] == "UTF-8"


def test_repair_decodes_back_to_the_original(spark):
    out = {r.path: (r.charset, r.text) for r in corpus.repair_to_utf8(_files(spark, _encodings())).collect()}
    assert set(out) == {"le.sql", "be.sql", "gbk.sql"}
    assert all(text == NORMAL for _, text in out.values())


def test_rewrites_placeholders_and_fill(spark):
    files = corpus.normalized(_files(spark, [("a.sql", (
        "hadoop fs -put x /warehouse/${env}/\nINSERT INTO ods_t SELECT * FROM src_t;\n"
        "set mapred.job.name = 'old';\n${dt} ${unknown} {bare} ${db}").encode())]))
    from pyspark.sql import functions as F
    row = files.select(corpus.rewrite(F.col("text"), LITERAL_REWRITES, REGEX_REWRITES).alias("t"),
                       corpus.placeholder_tokens(F.col("text")).alias("tok"),
                       corpus.fill_placeholders(F.col("text"), PLACEHOLDER_VALUES).alias("f")).collect()[0]
    assert row.t.splitlines()[:3] == ["hdfs dfs -put x /warehouse/${bizdate}/",
                                      "INSERT INTO ${ods}.ods_t SELECT * FROM ${src}.src_t;",
                                      "set mapred.job.name = '${job}';"]
    assert row.tok == ["{env}", "{dt}", "{unknown}", "{bare}", "{db}"]
    assert row.f.endswith("20261005 ${unknown} {bare} ods\n")


def test_repair_file_tree_keeps_relative_paths(spark, workdir):
    import os

    from tidemark.plans.corpus import repair_file_tree
    src, out = os.path.join(workdir, "src"), os.path.join(workdir, "out")
    for rel, data in [("a/le.sql", b"\xff\xfe" + TEXT.encode("utf-16-le")), ("b/gbk.sh", TEXT.encode("gbk")),
                      ("b/ok.txt", b"fine\n")]:
        os.makedirs(os.path.join(src, os.path.dirname(rel)), exist_ok=True)
        with open(os.path.join(src, rel), "wb") as fh:
            fh.write(data)
    repair_file_tree(spark, src, out)
    written = sorted(os.path.relpath(os.path.join(d, f), out) for d, _, fs in os.walk(out) for f in fs)
    assert written == ["a/le.sql", "b/gbk.sh"]
    with open(os.path.join(out, "b/gbk.sh"), encoding="utf-8") as fh:
        assert fh.read() == NORMAL
