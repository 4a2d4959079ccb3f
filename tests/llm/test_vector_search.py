"""Top-k search and hard negatives against a comparison with every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from rowsmith.llm.hard_negatives import mine_hard_negatives
from rowsmith.llm.sliced_search import add_slices, build_index, search, top_rows

DDL = "vec_id long, embedding array<float>, label int"


def _rows(seed, count):
    """Vectors of few different values, so that many scores are equal, and rows that can't be scored."""
    draw = random.Random(seed)
    near = [[draw.choice([-0.5, -0.1, 0.0, 0.25, 0.3]) for _ in range(6)] for _ in range(5)]
    rows = [(3 * k, [x + draw.choice([0, 0, 0.05]) for x in draw.choice(near)], draw.randrange(3)) for k in range(count)]
    rows += [(1, None, 0), (2, [0.1, None], 1), (4, [math.nan] * 6, 1), (5, [math.inf] * 6, 1), (None, [0.1] * 6, 1),
             (7, [1e30] * 6, 2), (8, [], 0), (10, [0.3, 0.3], 1), (11, [2.5] * 6, None), rows[5], rows[5]]
    draw.shuffle(rows)
    return rows


def _usable(rows, scale):
    whole = lambda x: math.floor(scale * float(np.float32(x)))
    ok = lambda v: v is not None and all(x is not None and abs(x) < 1e6 for x in v)
    return {i: ([whole(x) for x in v], label) for i, v, label in rows if i is not None and ok(v)}


def _score(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("pack", [40, 1000])
def test_search_equals_comparison_with_all_rows(spark, pack):
    rows = _rows(1, 150)
    table = spark.createDataFrame(rows, DDL).selectExpr("*", "vec_id as pack", "'x' as score")
    usable = _usable(rows, 64)
    index = build_index(table, rows_per_pack=pack)
    got = search(index, table.where("vec_id % 2 = 0"), 7, queries_per_pack=30).collect()
    want = []
    for q, (vector, _) in usable.items():
        if q % 2 == 0:
            scores = sorted((-_score(vector, v), i) for i, (v, _) in usable.items() if i != q)[:7]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_with_few_or_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, -1.0], 0), (2, [0.5, 0.5], 0)], DDL)
    assert sorted(map(tuple, search(build_index(rows), rows, 20).collect())) == [(1, 1, 2, 0), (2, 1, 1, 0)]
    assert search(build_index(rows.limit(0)), rows, 20).count() == 0
    assert search(build_index(rows), rows.limit(0), 20).count() == 0


def test_sums_and_choice_of_slices():
    draw = np.random.default_rng(3)
    bits = [draw.integers(0, 1 << 63, (n, 2)).astype(np.uint64) for n in (5, 0, 9, 1)]
    number = lambda slices, at: sum((int(s[at // 64]) >> at % 64 & 1) << w for w, s in enumerate(slices))
    want = [sum(sum(int(row[at // 64]) >> at % 64 & 1 for row in level) << w for w, level in enumerate(bits)) for at in range(128)]
    total = add_slices([b.copy() for b in bits])
    assert [number(total, at) for at in range(128)] == want
    everything = np.full(2, 0xFFFFFFFFFFFFFFFF, np.uint64)
    assert sorted(top_rows(total, everything, 10)) == sorted(sorted(range(128), key=lambda at: (-want[at], at))[:10])


@pytest.mark.parametrize("pack", [40, 1000])
def test_hard_negatives_equal_comparison_with_all_rows(spark, pack):
    rows = _rows(2, 200)
    table = spark.createDataFrame(rows, DDL).selectExpr("*", "vec_id as anchor_id", "'x' as vector")
    usable = {i: row for i, row in _usable(rows, 256).items() if row[1] is not None}
    want = []
    for anchor, (vector, label) in usable.items():
        if anchor % 5 == 0:
            scores = sorted((-_score(vector, v), i, other) for i, (v, other) in usable.items() if i != anchor)
            for p, positive, _ in [s for s in scores if s[2] == label][:5]:
                window = [s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
                want += [(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(window, 1)]
    got = mine_hard_negatives(table, table.where("vec_id % 5 = 0"), rows_per_pack=pack, anchors_per_pack=15).collect()
    assert len(want) > 100
    assert sorted(map(tuple, got)) == sorted(want)
    assert mine_hard_negatives(table.limit(0), table.limit(0)).count() == 0
