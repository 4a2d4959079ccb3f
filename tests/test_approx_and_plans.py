"""Approximate reports within their error bounds, and physical plans free of Python and single-task windows."""

from __future__ import annotations

import math

import pytest

from rowsmith.plans import jobs


def _rank_ok(sorted_values, value, target_rank, slack):
    """``value`` occurs at some 1-based position within ``slack`` of ``target_rank``."""
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target_rank) <= slack for p in positions)


def test_approx_department_median_within_bound(spark, sf001):
    clean = jobs.clean(spark, sf001).select("department", "annual_salary").collect()
    by_dept = {}
    for r in clean:
        by_dept.setdefault(r["department"], []).append(r["annual_salary"])
    for r in jobs.approx_department_median_salary(spark, sf001).collect():
        values = sorted(v for v in by_dept[r["department"]] if v is not None)
        assert r["employees"] == len(by_dept[r["department"]])
        n = len(values)
        assert _rank_ok(values, r["approx_median_salary"], math.ceil(n / 2), math.ceil(0.01 * n))


def test_approx_salary_quantiles_within_bound(spark, sf001):
    values = sorted(r[0] for r in jobs.clean(spark, sf001).select("annual_salary").collect() if r[0] is not None)
    n = len(values)
    got = {r["q"]: r["salary"] for r in jobs.approx_salary_quantiles(spark, sf001).collect()}
    assert sorted(got) == [0.1, 0.25, 0.5, 0.75, 0.9]
    for q, salary in got.items():
        assert _rank_ok(values, salary, math.ceil(q * n), math.ceil(0.005 * n))


def test_approx_distinct_within_two_percent(spark, sf001):
    rows = jobs.staged(spark, sf001).select("exported_at", "employee_id").collect()
    exact = {}
    for r in rows:
        if r["employee_id"] is not None:
            ts = r["exported_at"]
            exact.setdefault((ts.year, ts.month), set()).add(r["employee_id"])
    got = jobs.approx_distinct_employees(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        truth = len(exact[(r["month"].year, r["month"].month)])
        assert abs(r["distinct_ids"] - truth) <= 0.02 * truth


PLANNED = ["clean_employees", "department_stats", "dedup_keep_first", "duplicate_key_conflicts",
           "latest_snapshot_per_employee", "headcount_by_month", "quarantine_bad_lines", "verify_staging"]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_dedup_and_snapshots_aggregate_partially(spark, sf0001):
    for name in ("dedup_keep_first", "latest_snapshot_per_employee", "duplicate_key_conflicts"):
        plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan, name


def test_staged_scan_reads_only_needed_columns(spark, sf0001):
    plan = jobs.age_outliers(spark, sf0001).select("employee_id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<employee_id:string,age:int>" in plan
    assert "PushedFilters" in plan


def test_verify_staging_one_pass_equals_report_tables(spark, sf0001, tmp_path):
    from rowsmith.operators.quality import verify_staging
    rows = jobs.staged(spark, sf0001)
    one_pass = sorted(verify_staging(rows).collect())
    with_reports = sorted(verify_staging(rows, report_dir=str(tmp_path / "reports")).collect())
    assert one_pass == with_reports and len(one_pass) == 18
    assert spark.read.parquet(str(tmp_path / "reports" / "age_outliers")).count() == \
        jobs.age_outliers(spark, sf0001).count()


def test_approx_quantiles_without_salaries_are_null(spark):
    from rowsmith.operators.reports import approx_department_median_salary, approx_salary_quantiles
    empty = spark.createDataFrame([("It", None), ("It", None)], "department string, annual_salary int")
    got = approx_salary_quantiles(empty).collect()
    assert [r["q"] for r in got] == [0.1, 0.25, 0.5, 0.75, 0.9] and all(r["salary"] is None for r in got)
    med = approx_department_median_salary(empty).collect()
    assert [(r["department"], r["employees"], r["approx_median_salary"]) for r in med] == [("It", 2, None)]
