"""Web pages, addresses, archives and vector search."""

from __future__ import annotations

import gzip
import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import plain
from tidemark.llm import main_text, url_filter, vector_search, warc
from tidemark.llm.url_filter import ALLOW, BLOCK, UrlRule

PAGE = """<html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<header><p>Site name, a long line that reads like a sentence.</p></header>
<div class="main-menu"><a href="/">Home</a> <a href='/a'>About</a></div>
<div id="cookieNotice"><p>We use cookies to improve this site. Please accept them all.</p></div>
<div class=story><h1>Title</h1><p>First <b>par</b>agraph &amp; more,<br>with a second line.<p>Short.
<div class="ad-slot"><p>Buy now! The best offer you will ever see in your life.</p></div>
<ul><li>one</li><li>two</li></ul></div>
<form><p>Your address, please, so that we can write to you.</p><input></form>
<section class="comments"><p>Great article! I enjoyed every word of it, thank you.</p></section>
<footer>&copy; Someone. All rights reserved.</footer></body></html>"""


def test_article_without_what_surrounds_it():
    assert main_text.main_text(PAGE) == "Title First paragraph & more, with a second line. Short. one two"


@pytest.mark.parametrize("wrapped", [
    '<div class="content-sidebar-wrap"><main>{}</main>{}</div>', '<div class="page has-sidebar"><p>{}</p>{}</div>',
    '<div id="header-and-page"><article>{}</article><article>More.</article>{}</div>',
    '<div class="main"><p>Motto.</p><div class="related-wrap"><article>{}</article>{}</div></div>',
    '<div class="withComments"><div class="post">{}</div>{}</div>',
    '<div class="layout-sidebar"><div class="post">{}</div>{}</div>'])
def test_article_in_a_wrapper_named_after_other_parts(wrapped):
    comments = '<div class="comments"><article><p>Great article! I enjoyed every word of it.</p></article></div>'
    page = wrapped.format("<h1>Title</h1><p>The first paragraph of the article.</p>" + "<p>A further one, as long.</p>" * 9,
                          comments)
    text = main_text.main_text(page + '<div class="cookie-box"><p>We use cookies to improve this site.</p></div>')
    assert "Title The first paragraph of the article." in text
    assert "Great" not in text and "cookies" not in text


STORY = "<h1>A bridge reopens</h1>" + "<p>The old bridge was closed for repairs last spring, and traffic went round.</p>" * 4
STORY_TEXT = "A bridge reopens" + " The old bridge was closed for repairs last spring, and traffic went round." * 4


@pytest.mark.parametrize("page, text", [
    (f'<svg class="icon" /><article>{STORY}</article>', STORY_TEXT),
    (f'<form action="/"><nav>Menu</nav><article>{STORY}</article></form>', STORY_TEXT),
    (f'<form><div>{STORY}</div></form>', STORY_TEXT),
    ("<header><h1>The Daily</h1></header><article><header>" + STORY.replace("</h1>", "</h1></header>") + "</article>",
     STORY_TEXT),
    (f'<article>{STORY}<p><a title="x <b>bold</b> y" href="#">More</a> was said, and done, by all.</p></article>',
     STORY_TEXT + " More was said, and done, by all."),
    (f"<article data-note='a > b' class=wide>{STORY}</article>", STORY_TEXT)])
def test_markup_that_hides_or_wraps_an_article(page, text):
    assert main_text.main_text(page) == text


def test_article_without_telling_names():
    page = ("<div><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li></ul></div>"
            "<div>Buy two tyres and get a third one free.</div>"
            f"<div>{STORY}<p>Nobody minded.</p></div><div>&copy; The Daily. Printed on paper since the beginning.</div>")
    assert main_text.main_text(page) == STORY_TEXT + " Nobody minded."


def test_neighbours_decide_where_a_block_alone_would_be_labelled_wrongly():
    credit = "<p>&copy; Ann Lee</p>"
    page = f"<div>{STORY}{credit}<p>It opened again on a Sunday, to the sound of a brass band.</p></div><div>{credit}</div>"
    blocks = main_text.blocks_of(page)
    odds = [main_text.content_cost(b) for b in blocks]
    labels = main_text.minimum_cut(odds, main_text.neighbour_edges(blocks))
    credits = [i for i, b in enumerate(blocks) if b.text == "© Ann Lee"]
    assert [odds[i] < 0 for i in credits] == [True, True] and [labels[i] for i in credits] == [True, False]


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain words", "plain words"), ("a < b", "a < b"), ("<p>Open <i>tags", "Open tags"),
    ("<p>x &lt;b&gt;&nbsp; y</p>", "x <b> y"), ("<script>never closed <p>text</p>", ""), ("<!-- <p>gone</p>", "")])
def test_odd_pages(spark, page, text):
    assert main_text.main_text(page) == text


def test_main_text_column(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>Word. " * 20_000)], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in main_text.with_main_text(pages).collect()}
    assert got[2] == "" and got[1].startswith("Title") and got[3].count("Word.") == 20_000


@settings(max_examples=200, deadline=None)
@given(st.lists(st.floats(-4, 4), min_size=1, max_size=9), st.data())
def test_cut_is_the_cheapest_labelling(odds, data):
    n = len(odds)
    edge = st.tuples(st.integers(0, n - 1), st.integers(0, n - 1), st.floats(0, 3)).filter(lambda e: e[0] != e[1])
    edges = data.draw(st.lists(edge, max_size=12))

    def cost(labels):
        return (sum(max(o, 0) if not keep else max(-o, 0) for o, keep in zip(odds, labels))
                + sum(c for a, b, c in edges if labels[a] != labels[b]))

    best = min(cost([bool(bits >> i & 1) for i in range(n)]) for bits in range(2 ** n))
    assert cost(main_text.minimum_cut(odds, edges)) == pytest.approx(best, abs=1e-6)


RULES = (UrlRule("org", "/", ALLOW), UrlRule("bad.org", "/x/", BLOCK), UrlRule("com", "/", BLOCK))


def test_rules_and_models_judge_addresses(spark):
    rng = random.Random(1)
    rows = [(i, f"https://{'quiet' if i % 2 else 'casino'}{rng.randrange(99)}.{'org' if i % 2 else 'com'}/p{i}")
            for i in range(400)]
    rows += [(900, "http://A.Bad.ORG/x/1?q#f"), (901, "http://bad.org/y"), (902, None), (903, "no scheme"),
             (904, "https://quiet7.net/p3"), (905, "https://casino7.net/p4"), (906, "http://notbad.orgs/"),
             (907, "http://org?/x"), (904, "https://quiet7.net/p3")]
    pages = spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, score string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert tuple(got[900][c] for c in ("host", "path", "rule", "verdict")) == ("a.bad.org", "/x/1", "bad.org/x/", BLOCK)
    assert (got[901]["rule"], got[901]["verdict"]) == ("org/", ALLOW)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in (902, 903, 907)] == [
        ("", "", None), ("", "", None), ("org", "", None)]
    assert (got[904]["verdict"], got[905]["verdict"], got[906]["rule"]) == (ALLOW, BLOCK, None)
    assert all(r["verdict"] in (ALLOW, BLOCK) for r in got.values())


def test_rare_strings_count_among_many_addresses(spark):
    rng = random.Random(2)
    urls = [f"https://{rng.randrange(10**9)}-{rng.randrange(10**9)}.{('org', 'com')[i % 2]}/page/{i}" for i in range(4000)]
    asked = ["https://" + urls[i][8:27] + ".net/é" for i in range(20)] + [""]
    pages = spark.createDataFrame([(u,) for u in urls + asked], "url string")
    held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    learnt = [(r["url"], ".org/" in r["url"]) for r in pages.where(~held).collect() if r["url"] not in asked]
    got = {r["url"]: r["score"] for r in url_filter.judge_urls(pages, RULES).collect()}
    assert [got[u] for u in asked] == pytest.approx(plain.address_scores(asked, learnt), abs=1e-6)


def test_addresses_without_any_rule_or_row(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    assert [(r["verdict"], r["score"]) for r in url_filter.judge_urls(pages, RULES).collect()] == [(ALLOW, 0.0)]
    assert url_filter.judge_urls(pages.limit(0), RULES).collect() == []


def test_archives_return_what_was_written(spark, workdir):
    long = "<p>" + "äö" * 200_000
    rows = [(5, "http://a/\n b", long), (3, None, long), (9, "u", long), (1, "u", None), (2, "u", ""), (4, "u", "short"),
            (6, "u", "short"), (None, "u", long), (7, "u", "x" * 100), (8, "u", "x" * 100), (8, "u", "x" * 100)]
    pages = spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, html string, digest string")
    got = warc.archive_pages(pages.repartition(3), workdir).collect()
    expected = []
    for page, _, html in rows:
        data = (html or "").encode()
        first = {long: 3, "x" * 100: 7}.get(html)
        revisit = page is not None and first not in (None, page)
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response",
                         first if revisit else None))
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                   for r in got), key=str) == sorted(expected, key=str)
    assert warc.archive_pages(pages.limit(0), workdir + "/none").collect() == []


def test_normaliser_makes_each_record_readable_alone(spark, workdir):
    records = [warc.record("response", str(i), "http://a/", b"x" * i, "d", i, None) for i in range(50)]
    sources = {"one.warc.gz": gzip.compress(b"".join(records)), "plain.warc": b"".join(records),
               "many.warc.gz": b"".join(map(gzip.compress, records)), "empty.warc.gz": gzip.compress(b"")}
    for name, data in sources.items():
        with open(f"{workdir}/{name}", "wb") as file:
            file.write(data)
    files = spark.createDataFrame([(f"{workdir}/{name}",) for name in sources], "file string")
    index = warc.normalise_archives(files, f"{workdir}/out").collect()
    assert len(index) == 150
    for row in index:
        with open(row["file"], "rb") as file:
            file.seek(row["offset"])
            assert gzip.decompress(file.read(row["length"])) in records
    with open(f"{workdir}/out/one.warc.gz.idx") as file:
        assert len(file.readlines()) == 50


def test_truncated_archive_is_refused():
    with pytest.raises(ValueError):
        list(warc.split_records([warc.record("response", "1", "u", b"abc", "d", 3, None)[:-6]]))


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.integers(-9, 9, 24).astype(float).tolist()) for i in range(700)]
    vectors += [(700 + i, vectors[40][1]) for i in range(30)]
    odd = [(800, None), (820, [1.0, None] * 12), (840, [float("nan")] * 24), (None, vectors[0][1]), (860, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").select(
        "vec_id", vector_search.quantized("embedding", 1).alias("v"))
    got = vector_search.top_products(table, table.where(F.col("vec_id") % 20 == 0), 20, "vec_id", "v",
                                     shard_rows=200, block_rows=15).collect()
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    expected = set()
    for i, v in vectors:
        if i % 20 == 0:
            scores = matrix @ np.array(v)
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:20]
            expected |= {(i, k, int(ids[j]), int(scores[j])) for k, j in enumerate(order, 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_fewer_candidates_than_asked_for(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, v array<double>")
    got = vector_search.top_products(few, few.where("vec_id = 0"), 20, "vec_id", "v").collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert vector_search.top_products(few.limit(0), few.limit(0), 20, "vec_id", "v").collect() == []
