"""Main text of pages made up for the test."""

from __future__ import annotations

import os
import re
import time
from html import unescape

import pytest

from rowsmith.llm.main_text import extract_pages, extract_text

LONG = "This sentence is part of the story and goes on for a while, with a comma or two. " * 4
ADS = "Buy two lamps and get a third one free of charge, only this week in all of our shops. " * 3

PAGES = {
    "plain": (f"<body><nav><a href=/>Home</a></nav><div><h1>Title</h1><p>{LONG}</p><p>A <b>bold</b>\n end&amp;</p></div><footer>(c)</footer>",
              f"Title\n{LONG.strip()}\nA bold end&"),
    "noise": (f"<body><header>Site</header><div class='cookie-notice'>{ADS}</div><main><article><header><h1>T</h1></header><p>{LONG}<p>Short."
              f"<aside>{ADS}</aside><form>Mail <input></form></article><section id=comments><p>{ADS}</p></section></main><div class=sidebar>{ADS}</div>",
              f"T\n{LONG.strip()}\nShort."),
    "parts": (f"<div class=site><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div><script>if (a<b) '</p>'</script></div>",
              "\n".join([LONG.strip()] * 3)),
    "text only": ("just text &lt;3", "just text <3"),
    "empty": ("", ""), "null": (None, ""), "no text": ("<html><body><br></body></html>", ""), "broken": ("<p>a</b></i><p>b<", "a\nb<"),
}


STORY = f"<h1>T</h1><p>{LONG}</p><p>{LONG}</p>"
WRAPPERS = {
    "class": f"<div class='content has-sidebar'>{STORY}</div><div class=sidebar>{ADS}</div>",
    "form": f"<form action=/page.aspx><input type=hidden><nav>Menu</nav><div>{STORY}</div><div class=ad>{ADS}</div></form>",
    "article": f"<article class='post comments-open'>{STORY}</article><div id=comments><p>{ADS * 9}</p></div>",
    "long comments": f"<div class='comments-open'><article>{STORY}</article><div id=comments><article>{ADS * 9}</article></div></div>",
    "main": f"<main><div class='has-sidebar'>{STORY}</div><div class=related>{ADS}</div></main>",
}


@pytest.mark.parametrize("tag", ["main", "article"])
def test_links_and_teasers_beside_the_story(tag):
    links = "".join(f"<li><a href=/{k}>Another story {k}</a></li>" for k in range(12))
    teasers = "".join(f"<div><h3><a href=/{k}>Read story {k}</a></h3><p>In short.</p></div>" for k in range(6))
    html = f"<body><{tag}><h1>T</h1><div>{STORY}</div><ul>{links}</ul><div>{teasers}</div><p>End.</p></{tag}></body>"
    assert extract_text(html) == "\n".join(["T", "T", LONG.strip(), LONG.strip(), "End."])


PARAGRAPHS = "\n".join([LONG.strip()] * 2)
BODY = f"<div><p>{LONG}</p><p>{LONG}</p></div>"
# Articles that aren't flat, with short blocks, links and paragraphs named for their topic.
PARTS = {
    "closing link": (f"<article>{BODY}<p>Read the <a href=/r>full report</a> here.</p></article>", f"{PARAGRAPHS}\nRead the full report here."),
    "sections": (f"<article><section>{BODY}</section><section><h2>After</h2><p>More <a href=/m>soon</a>, we hope.</p></section></article>",
                 f"{PARAGRAPHS}\nAfter\nMore soon, we hope."),
    "no article": (f"<body><h1>Title</h1>{BODY}<p>The end.</p></body>", f"Title\n{PARAGRAPHS}\nThe end."),
    "topics": (f"<article>{BODY}<p class=social>People met.</p><p id=search>They looked for it.</p></article>",
               f"{PARAGRAPHS}\nPeople met.\nThey looked for it."),
}


@pytest.mark.parametrize("name", PARTS)
def test_nothing_of_an_article_is_lost(name):
    html, text = PARTS[name]
    assert extract_text(html) == text


def test_text_directly_in_the_article():
    html = f"<article>By a <a href=/x>friend</a> of ours.<div>{STORY}</div></article>"
    assert extract_text(html) == "\n".join(["By a friend of ours.", "T", LONG.strip(), LONG.strip()])


@pytest.mark.parametrize("name", WRAPPERS)
def test_named_wrappers_keep_the_article(name):
    assert extract_text(f"<body>{WRAPPERS[name]}</body>") == "\n".join(["T", LONG.strip(), LONG.strip()])


@pytest.mark.parametrize("name", PAGES)
def test_made_up_pages(name):
    html, text = PAGES[name]
    assert extract_text(html) == text


def test_given_pages(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extract_pages(pages.withColumnRenamed("html", "html").selectExpr("*", "1 AS text")).collect():
        article = re.search(r"<article>(.*?)</article>", html[r.page_id] or "", re.S)
        want = [re.sub(r"\s+", " ", unescape(re.sub(r"<[^>]*>", "", x.replace("<br>", " ")))).strip() for x in re.split(r"</?(?:p|h1)>", article[1])]
        assert r.text == "\n".join(x for x in want if x) and r.n_chars == len(r.text)


def test_deep_and_long_pages():
    begin = time.monotonic()
    assert extract_text("<div class=x>" * 100_000 + LONG + "</b>" * 100_000) == LONG.strip()
    assert time.monotonic() - begin < 30
    assert extract_text("<div>" * 5_000 + LONG) == LONG.strip()
    assert len(extract_text("<p>" + "word " * 400_000)) == 5 * 400_000 - 1
