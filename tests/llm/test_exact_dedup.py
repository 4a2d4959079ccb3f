"""Exact deduplication against a dictionary of texts."""

from __future__ import annotations

import hashlib
import random
import re

from rowsmith.llm.exact_dedup import drop_exact_duplicates, exact_duplicates


def _expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[ \t-\r]", "", t or ""), []).append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}


def test_matches_grouping_by_text(documents):
    rng = random.Random(2)
    texts = ["", None, " \n", "a b", "ab", "a\tb ", "a b", "é", "é", "x" * 100_000, "\x0b\x0cA"]
    rows = [(k, rng.choice(texts)) for k in rng.sample(range(1000), 300)]
    docs = documents(rows).repartition(40)
    got = exact_duplicates(docs, fan_in=3).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == _expected(rows)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in got if r.kept)


def test_repeated_rows_and_missing_ids(documents):
    docs = documents([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (1, "c")])
    rows = exact_duplicates(docs.withColumn("digest", docs["text"])).collect()
    assert len(rows) == 6 and sum(r.kept for r in rows) == 3
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {(1, 1, 3), (None, 1, 3), (None, None, 2), (1, 1, 1)}
    assert sorted(r.text for r in drop_exact_duplicates(docs).collect()) == ["a", "b", "c"]
    assert exact_duplicates(documents([])).count() == 0
