"""The factorization machine against its formula, and scores of documents with every odd kind of row."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pytest

from rowsmith.llm.toxicity import FactorizationMachine, score_toxicity


def test_score_equals_the_sum_over_pairs():
    machine = FactorizationMachine(np.arange(10), factors=3)
    machine.weights[1:] = np.random.default_rng(2).normal(size=(10, 4))
    machine.bias = -0.3
    documents = [[0, 3, 7], [1], [], [2, 4, 5, 6, 99]]  # the machine has no weights for term 99
    got = machine.score(np.array(sum(documents, []), dtype=np.int32), np.array([len(d) for d in documents]))
    for score, terms in zip(got, documents):
        rows = [machine.weights[t + 1] for t in terms if t < 10]
        raw = -0.3 + sum(r[0] for r in rows) + sum(a[1:] @ b[1:] for a, b in combinations(rows, 2))
        assert score == pytest.approx(1 / (1 + np.exp(-raw)))


def test_learns_a_pair_that_single_weights_miss():
    """Label 1 where exactly one of two terms occurs: no sum of single weights separates these."""
    kinds = [([0, 1, 2], 0), ([0, 1], 1), ([0, 2], 1), ([0], 0)]
    documents = kinds * 50
    machine = FactorizationMachine(np.arange(3))
    machine.fit(np.array(sum([d for d, _ in documents], []), dtype=np.int32), np.array([len(d) for d, _ in documents]),
                np.array([float(y) for _, y in documents]), epochs=200, penalty=0.0, toxic_weight=1.0)
    scores = machine.score(np.array(sum([d for d, _ in kinds], []), dtype=np.int32), np.array([len(d) for d, _ in kinds]))
    assert [int(s > 0.5) for s in scores] == [y for _, y in kinds]


@pytest.fixture(scope="module")
def rows():
    # Made up: mild words stand for insults.
    plain, rude = "the cat sat on the mat near tree {}", "you silly goose sat on the mat near tree {}"
    return [(k, (rude if k % 4 == 0 else plain).format(k % 11)) for k in range(400)]


def test_scores_follow_labels_of_rows_that_are_not_held_out(spark, documents, rows):
    odd = [(1000, None), (1001, ""), (1002, "silly goose " * 200_000), (4, rows[4][1]), (None, "silly goose")]
    held = lambda k: zlib.crc32(b"" if k is None else str(k).encode()) % 5 == 0
    # Labels of held-out rows are wrong on purpose: they must not matter.
    labels = spark.createDataFrame([(k, int((k % 4 == 0) != held(k))) for k in range(400)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    table = documents(rows + odd).selectExpr("*", "1 AS score", "'x' AS toxic")
    got = score_toxicity(table, labels).collect()
    assert len(got) == 405 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) and bool(r.held_out) == held(r.doc_id) for r in got)
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in got if r.doc_id is not None and r.doc_id < 400)
    score = {r.doc_id: r.score for r in got}
    assert score[1000] == score[1001] < 0.5 < score[1002]


def test_no_labels_and_no_rows(spark, documents, rows):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.predicted for r in score_toxicity(documents(rows[:9]), none).collect()} == {0}
    assert score_toxicity(documents([]), none).count() == 0
