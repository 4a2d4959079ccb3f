"""Each query against an independent DuckDB statement of its result, on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from helpers import bag, duck, duck_rows
from rowsmith.plans import employees, jobs

NAMES = sorted(
    name[: -len("_SQL")].lower() for name in dir(jobs) if name.endswith("_SQL") and name[0] != "_"
    and isinstance(getattr(jobs, name), str)
)


def _sql(name: str) -> str:
    if name == "clean_employees":
        return employees.CLEAN_EMPLOYEES_SQL
    return getattr(jobs, name.upper() + "_SQL")


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", ["clean_employees"] + NAMES)
def test_matches_duckdb_statement(spark, sf001, con, name):
    got = getattr(jobs, name)(spark, sf001)
    expected = duck_rows(con, _sql(name))
    rows = got.collect()
    assert len(rows) == len(expected)
    assert bag(rows) == bag(expected)


@pytest.mark.parametrize("name", ["clean_employees", "dedup_keep_first", "duplicate_key_conflicts",
                                  "exact_duplicate_rows", "master_diff", "headcount_by_month"])
def test_matches_duckdb_statement_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    got = getattr(jobs, name)(spark, odd).collect()
    assert bag(got) == bag(duck_rows(duck(odd), _sql(name)))


def test_ordered_reports_come_in_time_order(spark, sf001):
    for name, col in (("monthly_hires", "month"), ("yearly_hires", "year"), ("monthly_exits", "month")):
        keys = [r[col] for r in getattr(jobs, name)(spark, sf001).collect()]
        assert keys == sorted(keys)
