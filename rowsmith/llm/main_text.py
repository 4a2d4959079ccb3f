"""The main text of web pages, found by composite text density.

A node's density is its characters per tag, lowered the more of its characters and tags are links. The node
whose children have the largest sum of densities holds the article. The least dense node on the way to it from
the body gives the page's threshold: beside the article, subtrees at least as dense are text as well. Short blocks
may be less dense; those that aren't mostly links are text if an <article> or <main> holds them too, and so are titles
and paragraphs right beside the chosen node. Elements
that never hold an article's text (menus, forms, scripts, comments, adverts, ...) are left out before, except forms and
elements with a telling name that are wrapped around the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("script style template noscript head title svg math iframe object embed applet audio video canvas map".split())
AROUND = frozenset("nav aside footer form menu dialog button select textarea fieldset input label datalist".split())
WRAPS = frozenset("form fieldset".split())  # of those, the ones that may be around a whole page
# Words in class, id or role that name something other than the article.
NOT_TEXT = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies copyright disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promotion recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget complementary alert search".split())
# Of these, words that may as well say what a single paragraph of an article is about.
TOPICS = frozenset("alert banner login menu notice notices promotion recommended related search share sharing social toolbar widget".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote".split())
# Whole names of comment sections, which may be longer than the article.
COMMENTS = frozenset("comment comments disqus disqus_thread replies respond".split())
HEADERS = frozenset("header masthead".split())
KEPT = frozenset("html body main".split())
# An opening tag ends an open element of these kinds first.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_NAMES = re.compile(r"[a-z]+")
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


class _Page(HTMLParser):
    """The element tree as lists (parents come before children) and the texts in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tag, self.parent, self.out = ["html"], [-1], [False]
        self.doubtful: dict[int, set[str]] = {}  # elements to leave out unless they hold the article, and their whole names
        self.open = [0]
        self.open_tags = Counter(["html"])
        self.texts: list[tuple[int, str | None]] = []  # node and text; None where a block begins or ends

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" and self.open_tags["body"]:
            return
        if tag not in INLINE:
            self._close_before(tag)
            self.texts.append((self.open[-1], None))
        elif tag == "br":
            self.texts.append((self.open[-1], " "))
        self.tag.append(tag)
        self.parent.append(self.open[-1])
        self.out.append(self.out[self.open[-1]] or self._is_around(tag, attrs))
        if tag not in VOID:
            self.open.append(len(self.tag) - 1)
            self.open_tags[tag] += 1

    def _close_from(self, depth: int) -> None:
        self.open_tags.subtract(self.tag[k] for k in self.open[depth:])
        del self.open[depth:]

    def _close_before(self, tag: str) -> None:
        ends = CLOSES.get(tag, set()) | {"p"}
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.tag[self.open[depth]]
            if name in ends:
                self._close_from(depth)
                return
            if name not in INLINE:
                return

    def _is_around(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in HIDDEN or tag in AROUND - WRAPS:
            return True
        names: set[str] = set()
        whole: set[str] = set()
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names.update(_NAMES.findall(value.lower()))
                whole.update(value.lower().split())
            elif name == "hidden" or name == "aria-hidden" and value == "true":
                return tag not in KEPT
        if tag in KEPT:
            return False
        in_article = self.open_tags["article"] + self.open_tags["main"] > 0
        if in_article and tag in PROSE:
            names -= TOPICS
        if tag in WRAPS or names & NOT_TEXT or not in_article and (tag == "header" or names & HEADERS):
            self.doubtful[len(self.tag) - 1] = whole & (NOT_TEXT | COMMENTS)
        return False

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag] and tag != "html":
            self._close_from(next(depth for depth in range(len(self.open) - 1, 0, -1) if self.tag[self.open[depth]] == tag))
        if tag not in INLINE:
            self.texts.append((self.open[-1], None))

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))


def _leave_out(page: _Page) -> None:
    """Leave out the doubtful elements, except those with most of the page's text or with the article.

    Links don't count as text. The article is the longest <article>, or <main> if there is none, outside of comments;
    it counts if it is longer than all that would be left without it. Beside it, an advert stays out however long it is.
    """
    if not page.doubtful:
        return
    n = len(page.tag)
    own, in_link, in_comments = [0] * n, [False] * n, [False] * n
    for k in range(1, n):
        up = page.parent[k]
        in_link[k] = page.tag[k] == "a" or in_link[up]
        in_comments[k] = bool(page.doubtful.get(k, set()) & COMMENTS) or in_comments[up]
    for node, text in page.texts:
        if text and not page.out[node] and not in_link[node]:
            own[node] += len(_SPACE.sub(" ", text).strip())
    chars = own.copy()
    for k in range(n - 1, 0, -1):
        chars[page.parent[k]] += chars[k]
    articles = [k for k in range(1, n) if page.tag[k] in ("article", "main") and not in_comments[k]]
    article = max(articles, key=lambda k: (page.tag[k] == "article", chars[k]), default=0)
    around = {0}
    k = article
    while k > 0:
        around.add(k)
        k = page.parent[k]
    inside = [k == article for k in range(n)]
    for k in range(1, n):
        inside[k] = inside[k] or inside[page.parent[k]]
    dropped = {k for k, names in page.doubtful.items()
               if 2 * chars[k] <= chars[0] or names & COMMENTS or names and not inside[k] and k not in around}

    def spread() -> list[bool]:
        out = page.out.copy()
        for k in range(1, n):
            out[k] = out[k] or k in dropped or out[page.parent[k]]
        return out

    out = spread()
    if out[article] and chars[article] > sum(own[k] for k in range(n) if not out[k]):
        dropped -= around
        out = spread()
    page.out = out


def _densities(page: _Page) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Composite density of every node, the sum of its children's densities, and whether it is mostly links."""
    n = len(page.tag)
    chars, link_chars, tags, link_tags = (np.zeros(n) for _ in range(4))
    for node, text in page.texts:
        if text and not page.out[node]:
            chars[node] += len(_SPACE.sub(" ", text).strip())
    in_link = np.zeros(n, dtype=bool)
    for k in range(1, n):
        in_link[k] = page.tag[k] == "a" or in_link[page.parent[k]]
    link_chars[in_link] = chars[in_link]
    for k in range(n - 1, 0, -1):
        if not page.out[k]:
            up = page.parent[k]
            chars[up] += chars[k]
            link_chars[up] += link_chars[k]
            tags[up] += tags[k] + 1
            link_tags[up] += link_tags[k] + (page.tag[k] == "a")
    plain = np.maximum(chars - link_chars, 1)
    body_links = link_chars[0] / max(chars[0], 1)
    base = np.log(chars / plain * link_chars + body_links * chars + np.e)
    links = np.maximum(chars, 1) / np.maximum(link_chars, 1) * np.maximum(tags, 1) / np.maximum(link_tags, 1)
    density = np.where(chars > 0, chars / np.maximum(tags, 1) * np.log(np.maximum(links, 1)) / base, 0)
    sums = np.zeros(n)
    np.add.at(sums, np.array(page.parent[1:], dtype=np.int64), density[1:])
    return density, np.where(sums > 0, sums, density), in_link | (2 * link_chars > chars)


def _chosen(page: _Page) -> list[bool]:
    """Which nodes belong to the main text."""
    density, sums, linked = _densities(page)
    best = int(np.argmax(sums))
    path = [best]
    while path[-1] > 0:
        path.append(page.parent[path[-1]])
    threshold = min(density[k] for k in path)
    on_path = set(path)
    declared = [at for at, k in enumerate(path) if page.tag[k] in ("article", "main")]
    in_article = set(path[: declared[-1] + 1]) if declared else set()
    chosen = [best == 0]
    for k in range(1, len(page.tag)):
        up = page.parent[k]
        if k in on_path:
            chosen.append(k == best)
            continue
        near = up in in_article or up == page.parent[best] and page.tag[k] in PROSE
        beside = up in on_path and (density[k] >= threshold or near and not linked[k] or up in in_article and page.tag[k] in INLINE)
        chosen.append(not page.out[k] and (chosen[up] or beside))
    for k in in_article:  # text that stands there by itself
        chosen[k] = not page.out[k]
    return chosen


def extract_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, one per line."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    _leave_out(page)
    chosen = _chosen(page)
    blocks, block = [], []
    for node, text in [*page.texts, (0, None)]:
        if text is None:
            blocks.append(_SPACE.sub(" ", "".join(block)).strip(" "))
            block = []
        elif chosen[node]:
            block.append(text)
    return "\n".join(filter(None, blocks))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html, other columns).

    A null, empty or textless page has an empty text. White space is what HTML calls so; non-breaking spaces stay. Markup may be broken: elements left open end with the
    one around them, and stray end tags are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[extract_text(html) for html in batch["html"]])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).mapInPandas(
        extract, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
