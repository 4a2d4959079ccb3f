"""Phrase search against a direct scan of the words."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from rowsmith.llm.decontaminate import FmIndex, find_contamination


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(text, items):
    words = _words(text)
    hit, found = set(), set()
    for name, item in items:
        phrase = _words(item)
        n = min(13, len(phrase))
        windows = {tuple(phrase[i : i + n]) for i in range(len(phrase) - n + 1)} if phrase else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found |= {str(name)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    for _ in range(30):
        symbols = rng.integers(0, 4, size=300)
        symbols[100:140] = symbols[:40]
        index = FmIndex(symbols, 4)
        words = rng.integers(1, 4, size=40)
        starts, lengths = np.arange(30), rng.integers(1, 9, size=30)
        got = sorted(zip(*(x.tolist() for x in index.search(words, starts, lengths))))
        want = [(k, i) for k in range(30) for i in range(300 - lengths[k] + 1)
                if (symbols[i : i + lengths[k]] == words[k : k + lengths[k]]).all()]
        assert got == want


@pytest.mark.parametrize("part_words", [1_000_000, 60])
def test_matches_direct_scan(spark, documents, part_words):
    rng = random.Random(5)
    vocabulary = ["the", "a", "of", "Été", "übung", "x1", "data", "spark", "lake", "rain"]
    draw = lambda n: [rng.choice(vocabulary) + rng.choice(["", "", "ing"]) for _ in range(n)]
    items = [(k, " ".join(draw(rng.choice([2, 12, 13, 14, 50])))) for k in range(1, 12)] + [(50, None), (51, "..."), (None, "the"), (None, "rain data lake")]
    rows = [(0, None), (1, ""), (2, "..."), (3, "The the THE")]
    for k in range(4, 60):
        words = draw(rng.choice([5, 40, 400]))
        if k % 2:
            source = rng.choice(items[:11])[1].upper().split()
            at = rng.randrange(len(words))
            words[at:at] = source[rng.randrange(3) :]
        rows.append((k, " - ".join(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(documents(rows), benchmark, part_words=part_words).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        want = _brute_force(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r["items"]) == want, r.doc_id
        assert sum(len(_words(texts[r.doc_id][a:b])) for a, b in r.spans) == r.n_hit


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(documents([]), none).count() == 0
    assert [r.contaminated for r in find_contamination(documents([(1, "a b")]), none).collect()] == [False]
