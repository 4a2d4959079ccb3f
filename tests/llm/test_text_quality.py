"""The quality model: equal to a direct computation of its definition, and able to tell labelled junk from prose."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from rowsmith.llm import quality


def _discounts(counts):
    n = [sum(c == k for c in counts) for k in range(5)]
    base = n[1] / (n[1] + 2 * n[2]) if n[1] + n[2] else None
    cut = lambda k: 0.5 * k if base is None or not n[k] else k - (k + 1) * base * n[k + 1] / n[k]
    return [max(0.1, min(k, cut(k))) for k in (1, 2, 3)]


def _direct(trusted, text):
    """Perplexity of ``text`` by the textbook recursion over ever shorter n-grams."""
    order = quality.ORDER
    grams = lambda t: [(bytes(order - 1) + t.encode())[k : k + order] for k in range(len(t.encode()))]
    levels = {order: Counter(g for t in trusted for g in grams(t))}
    for size in range(order - 1, 0, -1):
        levels[size] = Counter(g[1:] for g in levels[size + 1])
    cuts = {size: _discounts(counts.values()) for size, counts in levels.items()}

    def p(gram):
        if not gram:
            return 1 / 256
        counts, cut = levels[len(gram)], lambda n: cuts[len(gram)][min(n, 3) - 1]
        after = [n for g, n in counts.items() if g[:-1] == gram[:-1]]
        if not after:
            return p(gram[1:])
        seen = counts[gram] - cut(counts[gram]) if gram in counts else 0
        return (seen + sum(map(cut, after)) * p(gram[1:])) / sum(after)

    return math.exp(-sum(math.log(p(g)) for g in grams(text)) / len(grams(text)))


@pytest.mark.parametrize("frequent", [20, 1 << 20])
def test_equals_the_direct_formula(spark, documents, frequent):
    words = "the a dog cat sees hears old tree, runs. Then".split()
    texts = [" ".join(words[(k * k + j * (k % 7 + 1) + j // 3) % 10] for j in range(4 + k % 9)) for k in range(60)]
    texts += ["NEW!! words the dog", "the the the the"]
    docs = documents(list(enumerate(texts)))
    halves = {r.doc_id: r.half for r in docs.select("doc_id", quality._half(quality._tag()).alias("half")).collect()}
    got = quality.score_quality(docs, docs.where("doc_id < 60"), frequent_entries=frequent, filter_bits=1 << 10).collect()
    assert len(got) == len(texts)
    for row in got:
        trusted = [t for k, t in enumerate(texts[:60]) if halves[k] != halves[row.doc_id]]
        assert row.perplexity == pytest.approx(_direct(trusted, texts[row.doc_id]), rel=1e-6)


def test_separates_labelled_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels.where("quality = 1")).join(labels, "doc_id")
    share = {r.quality: r.share for r in scored.groupBy("quality").agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    print(share)
    assert share[1] < 0.02 and share[0] > 0.7


def test_language_without_trusted_documents(documents):
    english = [(k, f"The {a} sees the {b} near the old tree.") for k, (a, b) in enumerate(product(["dog", "cat", "owl", "fox"], ["cow", "hen", "ram"]))]
    russian = [(100, "Старый дом стоит у реки, и дети играют в саду."), (101, "")]
    docs = documents(english + russian).withColumn("lang", F.when(F.col("doc_id") < 100, "en").otherwise("ru"))
    got = {r.doc_id: r for r in quality.score_quality(docs, docs.where("doc_id < 100")).collect()}
    assert got[100].perplexity > got[0].threshold and got[100].threshold is None
    assert not got[100].rejected and got[101].rejected


def test_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (3, "Fine text. " * 20_000), (None, "Fine text."), (3, "Fine text."), (4, "%%% $$$ ### " * 9)]
    docs = documents(rows).withColumn("half", F.lit("x")).withColumn("lang", F.when(F.col("doc_id") == 3, "en"))
    none = spark.createDataFrame([], "doc_id long")
    assert [r.rejected for r in quality.score_quality(docs, none).orderBy("perplexity").collect()] == [True] * 2 + [False] * 4
    trusted = spark.createDataFrame([(3,), (3,), (None,), (99,)], "doc_id long")
    got = quality.score_quality(docs, trusted).collect()
    assert len(got) == 6 and {r.doc_id for r in got if r.rejected} >= {1, 2}
    assert quality.score_quality(documents([]), none).count() == 0
    kept = quality.drop_low_quality(docs, none)
    assert kept.columns == docs.columns and kept.count() == 4
