"""Cleaning operators on small made-up rows, and their laws on the real tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import STAGED_DDL, bag
from rowsmith import schemas
from rowsmith.operators import cleaning as C
from rowsmith.operators.ordering import rank_rows, with_row_order
from rowsmith.plans import jobs


def staged(spark, rows):
    """Rows given as dicts of a few record columns; the rest are null."""
    full = []
    for i, r in enumerate(rows):
        full.append(tuple([r.get("source_file", "f.csv"), r.get("line_no", i + 2)]
                          + [r.get(c) for c in schemas.RECORD_COLUMNS]))
    return spark.createDataFrame(full, STAGED_DDL)


def test_fill_missing_ids_numbers_after_the_largest(spark):
    df = staged(spark, [{"employee_id": "E00007"}, {"line_no": 9}, {"employee_id": "E00003"}, {"line_no": 5}])
    got = {r["line_no"]: r["employee_id"] for r in C.fill_missing_ids(df).collect()}
    assert got == {2: "E00007", 5: "E00008", 9: "E00009", 4: "E00003"}


def test_fill_missing_ids_when_all_missing_and_past_five_digits(spark):
    df = staged(spark, [{}, {}, {}])
    assert sorted(r["employee_id"] for r in C.fill_missing_ids(df).collect()) == ["E00001", "E00002", "E00003"]
    df = staged(spark, [{"employee_id": "E99999"}, {}])
    assert sorted(r["employee_id"] for r in C.fill_missing_ids(df).collect()) == ["E100000", "E99999"]


def test_fill_missing_ids_fails_on_bad_suffix(spark):
    df = staged(spark, [{"employee_id": "EX1"}, {}])
    with pytest.raises(Exception):
        C.fill_missing_ids(df).collect()


def test_fill_missing_ids_follows_file_order_across_partitions(spark):
    rows = [{"source_file": f"f{i % 7}.csv", "line_no": i} for i in range(400)]
    df = staged(spark, rows).repartition(13)
    got = C.fill_missing_ids(df).select("source_file", "line_no", "employee_id").collect()
    ordered = sorted(got, key=lambda r: (r["source_file"].encode(), r["line_no"]))
    assert [r["employee_id"] for r in ordered] == [f"E{n:05d}" for n in range(1, 401)]


def test_rank_rows_is_gapless_and_independent_of_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id").alias("v"))
    for parts in (1, 5, 23):
        ranked = rank_rows(base.repartition(parts), ["k", "v"], "r", num_partitions=parts).collect()
        ranks = sorted(r["r"] for r in ranked)
        assert ranks == list(range(1, 5001))
        by_key = sorted(ranked, key=lambda r: (r["k"], r["v"]))
        assert [r["r"] for r in by_key] == list(range(1, 5001))


def test_with_row_order_on_table(spark, sf0001):
    rows = with_row_order(jobs.staged(spark, sf0001).select("source_file", "line_no")).collect()
    ordered = sorted(rows, key=lambda r: (r["source_file"].encode(), r["line_no"]))
    assert [r["row_rank"] for r in ordered] == list(range(1, len(rows) + 1))


def test_fill_defaults_keeps_blanks(spark):
    df = staged(spark, [{"full_name": None, "city": "   ", "gender": ""}])
    r = C.fill_defaults(df).collect()[0]
    assert (r["full_name"], r["city"], r["gender"], r["job_title"]) == ("Unknown", "   ", "", "Not Specified")


def test_impute_median_rounds_half_to_even(spark):
    df = staged(spark, [{"age": 30}, {"age": 35}, {"age": None}, {"annual_salary": "7"}, {"annual_salary": "8"},
                        {}])
    out = C.impute_median(C.extract_digits(df)).collect()
    assert sorted(r["age"] for r in out) == [30, 32, 32, 32, 32, 35]
    assert sorted(r["annual_salary"] for r in out) == [7, 8, 8, 8, 8, 8]
    assert all(r["bonus_percent"] is None for r in out)


def test_dedup_keeps_first_row_and_all_null_keys(spark):
    df = staged(spark, [{"employee_id": "E1", "line_no": 5, "full_name": "late"},
                        {"employee_id": "E1", "line_no": 3, "full_name": "early"},
                        {"employee_id": "e1", "line_no": 4, "full_name": "other case"},
                        {"line_no": 6}, {"line_no": 7}])
    out = C.dedup_keep_first(df).collect()
    assert sorted((r["employee_id"] or "-", r["full_name"] or "-") for r in out) == [
        ("-", "-"), ("-", "-"), ("E1", "early"), ("e1", "other case")]
    again = C.dedup_keep_first(C.dedup_keep_first(df))
    assert bag(again.collect()) == bag(out)


def test_dedup_is_partial_before_the_shuffle(spark, sf0001):
    plan = C.dedup_keep_first(jobs.staged(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_standardize_text_is_idempotent_on_table(spark, sf0001):
    once = C.standardize_text(jobs.records(spark, sf0001))
    assert bag(C.standardize_text(once).collect()) == bag(once.collect())


def test_truncate_counts_code_points(spark):
    df = staged(spark, [{"gender": "Not Specified", "city": "é" * 60}])
    r = C.truncate_to_width(df, {"gender": 10, "city": 50}).collect()[0]
    assert (r["gender"], r["city"]) == ("Not Specif", "é" * 50)


def test_median_date_is_upper_median(spark):
    dates = ["2016-04-08", "4/25/2016", "2019-11-02", "1/1/2020", None]
    df = staged(spark, [{"hire_date": d} for d in dates])
    out = C.impute_median_date(C.parse_dates(df)).collect()
    assert sorted(r["hire_date"] for r in out).count(dt.date(2019, 11, 2)) == 2


def test_median_date_text_uses_byte_order(spark):
    df = staged(spark, [{"hire_date": d} for d in ["9/1/2020", "10/1/2020", "2016-01-01", None, None]])
    out = [r["hire_date"] for r in C.impute_median_date_text(df).collect()]
    # Byte order: "10/1/2020" < "2016-01-01" < "9/1/2020"; position floor(3/2) = 1.
    assert sorted(out) == ["10/1/2020", "2016-01-01", "2016-01-01", "2016-01-01", "9/1/2020"]


def test_empty_columns_stay_null(spark):
    df = staged(spark, [{"employee_id": "E1"}, {"employee_id": "E2"}])
    out = C.impute_median_date(C.parse_dates(C.impute_median(C.extract_digits(df)))).collect()
    assert len(out) == 2 and all(r["age"] is None and r["hire_date"] is None for r in out)


def test_replace_outliers_uses_median_with_outliers(spark):
    df = staged(spark, [{"age": a} for a in (17, 18, 65, 66, 40, None)])
    out = sorted((r["age"] if r["age"] is not None else -1) for r in C.replace_outliers(C.extract_digits(df)).collect())
    assert out == [-1, 18, 40, 40, 40, 65]


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    staged_rows = jobs.staged(spark, sf0001)
    from rowsmith.plans.employees import clean_employees
    a = clean_employees(staged_rows.repartition(1)).collect()
    b = clean_employees(staged_rows.repartition(17)).collect()
    assert bag(a) == bag(b)
    ids = [r["employee_id"] for r in a]
    assert len(ids) == len(set(ids)) and None not in ids


def test_distinct_on_drops_null_keys(spark):
    df = staged(spark, [{"employee_id": "E1", "line_no": 4, "full_name": "b"},
                        {"employee_id": "E1", "line_no": 3, "full_name": "a"}, {"line_no": 5}])
    assert [r["full_name"] for r in C.distinct_on(df).collect()] in (["a"], ["b"])
    assert [r["full_name"] for r in C.distinct_on(df, order_by=["source_file", "line_no"]).collect()] == ["a"]


def test_clean_employees_fails_on_unreadable_values(spark):
    from rowsmith.plans.employees import clean_employees
    good = {"employee_id": "E1", "annual_salary": "$1,000", "hire_date": "1/1/2020"}
    for bad in ({"annual_salary": "N/A"}, {"hire_date": "2/30/2016"}, {"employee_id": "EX1"},
                {"employee_id": "E12345678901"}, {"bonus_percent": "99999999999"}):
        rows = staged(spark, [good, {**good, "employee_id": "E2", **bad}])
        with pytest.raises(Exception):
            clean_employees(rows).collect()
    assert len(clean_employees(staged(spark, [good])).collect()) == 1
