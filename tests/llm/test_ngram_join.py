"""The n-gram join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from rowsmith.llm.ngram_join import choose_bands, near_duplicates


def _windows(text, n=5):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _brute_force(rows):
    sets = [_windows(t) for _, t in rows]
    links, label = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    first = {g: min(rows[i][0] for i in range(len(rows)) if label[i] == g) for g in set(label)}
    return {rows[i][0]: (first[label[i]], links[i], label.count(label[i])) for i in range(len(rows))}


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abdeiklmnorst") for _ in range(rng.randint(2, 8)))
    rows = []
    for group in range(12):
        base = [word() for _ in range(rng.choice([3, 6, 60, 200]))]
        for _ in range(rng.choice([1, 2, 5, 25])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += [rows[0], rows[1].upper(), None, "", "", "!?", "é", "É", "short text", "short  text!"]
    return list(enumerate(rows, 10))


@pytest.mark.parametrize("block_windows", [500_000, 1_000])
def test_matches_brute_force(documents, corpus, block_windows):
    got = near_duplicates(documents(corpus).withColumnRenamed("lang", "node"), block_windows=block_windows).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.class_size) for r in got} == _brute_force(corpus)


def test_odd_rows(documents):
    assert near_duplicates(documents([])).count() == 0
    rows = [(1, "one two three four five six"), (1, "one two three four five six"), (None, "one two three four five six"),
            (None, None), (2, "x " * 50_000)]
    got = sorted((tuple(r) for r in near_duplicates(documents(rows)).collect()), key=str)
    assert got == sorted([(1, 1, 2, 3), (1, 1, 2, 3), (None, 1, 2, 3), (None, None, 0, 1), (2, 2, 0, 1)], key=str)


def test_bands_reach_the_recall():
    bands = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**5) ** bands >= 0.999 > 1 - (1 - 0.8**5) ** (bands - 1)
