"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text at its block-level elements.  A small
classifier turns what is known of each block (length, punctuation, share of
links, how much text lies beside it under the same element, and the names
of the elements around it, if they say anything) into two costs: labelling
it content, or boilerplate.  Costs become capacities to the terminals of a
flow network; blocks that follow each other, and neighbours under the same
parent, are joined by edges that make different labels costly.  The minimum
cut is the labelling of least total cost.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Attributes up to the end of a tag; a quoted value may hold any markup.
_ATTRS = r"(?:[^>=]|=\s*+\"[^\"]*\"|=\s*+'[^']*'|=)*+"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{_ATTRS}(?<=/)>"
    rf"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|title)\b{_ATTRS}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>{_ATTRS})>"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attrs2>[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)", re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))",
                    re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr img".split())
# Elements that never hold the article's own text.
_ASIDE = frozenset("nav footer header aside head button select option dialog menu fieldset".split())
_ARTICLE = frozenset("article main".split())
# An opening tag ends an open element of these kinds (not across a list or table).
_CLOSES = {"li": {"li", "p"}, "p": {"p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
           "tr": {"td", "th", "tr", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav "
                    "ol pre section table ul".split())
_SCOPES = frozenset("ul ol table dl div section article main body".split())
# Words in class names, ids and roles of page parts around an article.
_ASIDE_NAMES = frozenset(
    "ad ads adsense adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs cc comment comments "
    "consent contentinfo cookie cookies copyright disclaimer discussion disqus footer form gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice notification notifications pager pagination popup privacy "
    "promo promoted promotion recommended related replies reply respond search share sharing sidebar signup skip "
    "social sponsor sponsored subscribe subscription tagcloud teaser toolbar topbar widget widgets".split())
# Class names that say what an element has beside or below it, not what it is: has-sidebar, no-comments.
_STATE = re.compile(r"(?<!\S)(?:has|with|without|no)(?=[-_A-Z])\S+")
_ARTICLE_NAMES = frozenset("article story post entry content body main text".split())
_RIGHTS = re.compile(r"^\W*(?:©|\(c\)|copyright\b)|\ball rights reserved\b", re.IGNORECASE)
_SENTENCE = re.compile(r"[.!?;:。！？](?:[\"'»”)]*)(?:\s|$)")


@dataclass
class Block:
    """Text between two block-level tags, with what surrounds it."""

    text: str
    linked: int
    parent: int
    tag: str
    aside: bool
    article: bool
    # Numbers of the elements around it that are named like a part beside the article, outermost first.
    named: tuple[int, ...] = ()
    # Number of the article within the innermost of those: a main or article element, or negative if only named so.
    holder: int = 0
    # Number of the outermost form around it.
    form: int = 0
    # Text under the same parent, as a share of the most that any parent has.
    company: float = 1.0
    # Whether it comes before the page's main heading, under another element.
    early: bool = False


def blocks_of(page: str) -> list[Block]:
    """The blocks of text of a page in order; markup, scripts, styles and comments are gone."""
    out: list[Block] = []
    # Open elements: (tag, number, aside, article, link, named, holder, form)
    stack: list[tuple[str, int, bool, bool, bool, tuple[int, ...], int, int]] = [("", 0, False, False, False, (), 0, 0)]
    text: list[str] = []
    linked = number = 0

    def flush() -> None:
        nonlocal linked
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            own = next((e for e in reversed(stack) if e[0] not in _INLINE), stack[0])
            above = next((e for e in reversed(stack[:-1]) if e[0] not in _INLINE and e is not own), stack[0])
            out.append(Block(words, linked, above[1], own[0], stack[-1][2], stack[-1][3], *stack[-1][5:]))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        kind = token.lastgroup
        if kind == "text":
            piece = token["text"]
            text.append(piece)
            if stack[-1][4]:
                linked += len(piece.strip())
            continue
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        if tag == "br" or tag == "hr":
            text.append(" ")
        if tag not in _INLINE and tag != "br":
            flush()
        if token["end"] or token["end2"]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
                if tag in _INLINE and stack[i][0] not in _INLINE:
                    break  # a stray inline end tag closes no block
            continue
        if tag in _VOID:
            continue
        ends = _CLOSES.get(tag, {"p"} if tag in _ENDS_P else ())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in ends:
                del stack[i:]
                if tag not in ("tr", "td", "th", "li", "dt", "dd"):
                    break
            elif i < len(stack) and stack[i][0] in _SCOPES:
                break
        attrs = token["attrs"] or token["attrs2"] or ""
        names: set[str] = set()
        hidden = False
        if attrs:
            for found in _NAMED.findall(attrs):
                names.update(w.lower() for w in _WORD.findall(_STATE.sub(" ", " ".join(found))))
            hidden = _HIDDEN.search(attrs) is not None
        above = stack[-1]
        number += 1
        article = above[3] or tag in _ARTICLE or bool(names & _ARTICLE_NAMES) and tag not in _INLINE
        beside = bool(names & _ASIDE_NAMES)
        named, holder, form = above[5:]
        if beside and tag not in ("body", "html", "article", "main"):
            named, holder = (*named, number), 0
        elif (tag == "main" or tag == "article" and not beside) and holder <= 0:
            holder = number
        elif names & _ARTICLE_NAMES and not beside and tag not in _INLINE and not holder:
            holder = -number
        # An article's own header holds its headline.
        aside = above[2] or hidden or tag in _ASIDE and not (tag == "header" and holder)
        stack.append((tag, number, aside, article, above[4] or tag == "a", named, holder,
                      form or (number if tag == "form" else 0)))
    flush()
    # A form with an article or a main heading in it is wrapped around the page, as some site builders do.
    page_forms = {block.form for block in out if block.holder > 0 or block.tag == "h1"}
    for block in out:
        block.aside = block.aside or bool(block.form) and block.form not in page_forms
    wrappers = article_wrappers(out)
    sizes: dict[int, int] = {}
    for block in out:
        block.aside = block.aside or not wrappers.issuperset(block.named)
        sizes[block.parent] = sizes.get(block.parent, 0) + (0 if block.aside else len(block.text) - block.linked)
    most = max(sizes.values(), default=0)
    headline = next((i for i, block in enumerate(out) if block.tag == "h1" and not block.aside), 0)
    for i, block in enumerate(out):
        block.company = max(0.0, sizes[block.parent] / most) if most > 0 else 1.0
        block.early = i < headline and block.parent != out[headline].parent
    return out


def article_wrappers(blocks: list[Block]) -> frozenset[int]:
    """Elements named like a part beside the article that in fact hold it, such as ``content-sidebar-wrap``.

    The largest article inside such elements is compared with all text outside
    of them.  If it is larger it must be the page's own, and the elements
    around it are wrappers; comments and teasers are articles too, but short
    ones.  An article that is only named so counts for a quarter of its length.
    """
    sizes: dict[tuple[tuple[int, ...], int], float] = {}
    for block in blocks:
        if not block.aside and (block.holder or not block.named):
            place = (block.named, block.holder if block.named else 0)
            size = len(block.text) - block.linked
            sizes[place] = sizes.get(place, 0) + (size / 4 if place[1] < 0 else size)
    return frozenset(max(sizes, key=sizes.__getitem__)[0]) if sizes else frozenset()


def content_cost(block: Block) -> float:
    """Cost of calling a block boilerplate minus that of calling it content (log odds of content)."""
    words = block.text.count(" ") + 1
    odds = min(words, 40) / 10 - 5.0 * min(1.0, block.linked / max(len(block.text), 1))
    odds += 0.8 if _SENTENCE.search(block.text) else 0.0
    odds += {"p": 0.7, "h1": 1.5, "h2": 1.0, "h3": 1.0, "blockquote": 0.7, "pre": 0.7, "div": -1.0}.get(block.tag, 0.0)
    # Paragraphs of an article stand together; notices and adverts stand alone.
    odds += 4.0 * block.company ** 0.5 - 3.0
    odds -= 2.5 if block.early else 0.0
    odds -= 4.0 if _RIGHTS.search(block.text) else 0.0
    if block.aside:
        return odds - 8.0
    return odds + (4.0 if block.article else 0.0)


def neighbour_edges(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Smoothness edges: between blocks in sequence, stronger under one parent, and to the last one of that parent."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 2.0 if blocks[i - 1].parent == block.parent else 0.3))
            if last.get(block.parent, i - 1) != i - 1:
                edges.append((last[block.parent], i, 0.5))
        last[block.parent] = i
    return edges


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when terminal and edge capacities are cut at least cost.

    ``odds`` above zero is capacity from the source, below zero to the sink.
    A node whose own capacity exceeds all its edges is settled at once, and
    its edges become terminal capacity of its neighbours; maximum flow along
    shortest augmenting paths decides the rest.
    """
    n = len(odds)
    odds = list(odds)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for a, b, c in edges:
        near[a][b] = near[a].get(b, 0.0) + c
        near[b][a] = near[b].get(a, 0.0) + c
    settled: dict[int, bool] = {}
    queue = deque(range(n))
    while queue:
        i = queue.popleft()
        if i in settled or abs(odds[i]) < sum(near[i].values()):
            continue
        settled[i] = odds[i] > 0
        for j, c in near[i].items():
            odds[j] += c if settled[i] else -c
            del near[j][i]
            queue.append(j)
        near[i] = {}
    # The rest, by breadth-first augmenting paths from nodes with source capacity left.
    flow_in = {i: odds[i] for i in range(n) if i not in settled}
    while True:
        came: dict[int, int] = {i: -1 for i, c in flow_in.items() if c > 1e-9}
        queue = deque(came)
        end = None
        while queue and end is None:
            i = queue.popleft()
            for j, c in near[i].items():
                if c > 1e-9 and j not in came:
                    came[j] = i
                    if flow_in[j] < -1e-9:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            return [settled[i] if i in settled else i in came for i in range(n)]
        path = [end]
        while came[path[-1]] != -1:
            path.append(came[path[-1]])
        amount = min(-flow_in[end], flow_in[path[-1]], *(near[b][a] for a, b in zip(path, path[1:])))
        flow_in[end] += amount
        flow_in[path[-1]] -= amount
        for a, b in zip(path, path[1:]):
            near[b][a] -= amount
            near[a][b] += amount


def main_text(page: str | None) -> str:
    """The article of a page: its content blocks in order, joined by spaces."""
    blocks = blocks_of(page or "")
    content = minimum_cut([content_cost(b) for b in blocks], neighbour_edges(blocks))
    return " ".join(b.text for b, keep in zip(blocks, content) if keep)


def extract_main_text(page: Column) -> Column:
    """``main_text`` of a column of pages; null or an empty page gives an empty text."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(page)


def with_main_text(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """Add (or replace) column ``out`` with the main text of every page."""
    return pages.withColumn(out, extract_main_text(F.col(html_col).cast("string")))
