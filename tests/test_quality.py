"""Checks on made-up rows where the given tables have nothing to find."""

from __future__ import annotations

from rowsmith import schemas
from rowsmith.operators import quality as V
from rowsmith.plans import jobs
from test_cleaning import staged


def test_describe_schema_reports_declared_widths(spark, sf0001):
    got = {(r["table_name"], r["column_name"]): (r["ordinal"], r["data_type"], r["character_maximum_length"])
           for r in jobs.describe_schema(spark, sf0001).collect()}
    assert len(got) == 28
    assert got[("staging", "employee_id")] == (1, "string", 20)
    assert got[("staging", "age")] == (8, "int", None)
    assert got[("staging", "hire_date")] == (9, "string", 20)
    assert got[("staging", "bonus_percent")] == (11, "string", 20)
    assert got[("production", "employee_id")] == (1, "string", 10)
    assert got[("production", "gender")] == (6, "string", 20)
    assert got[("production", "hire_date")] == (9, "date", None)
    assert got[("production", "annual_salary")] == (10, "int", None)
    assert got[("production", "city")] == (13, "string", 50)


def test_unparseable_values_names_each_bad_cell(spark):
    df = staged(spark, [
        {"line_no": 2, "annual_salary": "N/A", "hire_date": "2/30/2016", "exit_date": "4/8/16"},
        {"line_no": 3, "bonus_percent": "99999999999", "employee_id": "E123456789012"},
        {"line_no": 4, "annual_salary": "$1", "hire_date": "2016-04-08", "exit_date": "12/31/2020"},
        {"line_no": 2, "annual_salary": "N/A", "hire_date": "2/30/2016", "exit_date": "4/8/16"},
    ])
    got = sorted((r["line_no"], r["column_name"], r["value"]) for r in V.unparseable_values(df).collect())
    assert got == [(2, "annual_salary", "N/A"), (2, "exit_date", "4/8/16"), (2, "hire_date", "2/30/2016"),
                   (3, "bonus_percent", "99999999999"), (3, "employee_id", "E123456789012")]


def test_bad_id_suffixes(spark):
    df = staged(spark, [{"employee_id": e} for e in ["E00001", "EX1", "EX1", "E", "E 12", "e00002", None]])
    got = sorted((r["employee_id"], r["rows"]) for r in V.bad_id_suffixes(df).collect())
    assert got == [("E", 1), ("E 12", 1), ("EX1", 2)]


def test_null_profile_of_empty_input_is_zeros(spark):
    empty = spark.createDataFrame([], schemas.STAGING_SCHEMA)
    row = V.null_profile(empty).collect()
    assert len(row) == 1 and all(v == 0 for v in row[0])


def test_check_constraints_counts_each_rule(spark):
    new = spark.createDataFrame(
        [("E1", "a"), ("E1", "b"), (None, "c"), ("E2", "x" * 101), ("E12345678901", "d"), ("E9", "e")],
        "employee_id string, full_name string")
    existing = spark.createDataFrame([("E9",), ("E7",)], "employee_id string")
    got = {r["check"]: r["violations"] for r in V.check_constraints(
        new, existing, widths={"employee_id": 10, "full_name": 100}).collect()}
    assert got == {"null_key": 1, "duplicate_key": 1, "existing_key": 1, "too_long": 2}


def test_late_files_threshold_is_strict(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    rows = [("on_time.csv", t0, t0 + dt.timedelta(days=7)), ("late.csv", t0, t0 + dt.timedelta(days=7, seconds=1)),
            ("late.csv", t0, t0 + dt.timedelta(days=7, seconds=1))]
    df = spark.createDataFrame(rows, "source_file string, exported_at timestamp, received_at timestamp")
    got = [(r["source_file"], r["delay_seconds"], r["rows"]) for r in V.late_files(df).collect()]
    assert got == [("late.csv", 604801, 2)]


def test_headcount_by_month_edge_cases_match_direct_count(spark):
    import calendar
    import datetime as dt
    from rowsmith.operators.reports import headcount_by_month
    d = dt.date
    # Made-up employment spells: before the period, inside it, exit before hire, missing dates.
    spells = [(d(2020, 1, 1), None), (d(2020, 1, 1), d(2025, 3, 31)), (d(2025, 2, 10), d(2025, 2, 20)),
              (d(2025, 6, 1), d(2025, 5, 15)), (d(2025, 12, 31), None), (d(2026, 12, 31), d(2027, 1, 5)),
              (None, d(2025, 4, 1)), (d(2024, 5, 5), d(2024, 6, 6)), (d(2025, 1, 31), d(2025, 1, 31))]
    df = spark.createDataFrame(spells, "hire_date date, exit_date date")
    got = {r["month"]: (r["headcount"], r["hires"], r["exits"])
           for r in headcount_by_month(df, d(2025, 1, 1), d(2026, 12, 1)).collect()}
    assert len(got) == 24
    for y in (2025, 2026):
        for m in range(1, 13):
            end = d(y, m, calendar.monthrange(y, m)[1])
            head = sum(1 for h, x in spells if h is not None and h <= end and (x is None or x > end))
            hires = sum(1 for h, _ in spells if h is not None and (h.year, h.month) == (y, m))
            exits = sum(1 for _, x in spells if x is not None and (x.year, x.month) == (y, m))
            assert got[d(y, m, 1)] == (head, hires, exits), (y, m)


def test_retype_columns(spark):
    from rowsmith.operators.cleaning import retype_columns
    df = spark.createDataFrame([("12", 5), ("x", None)], "a string, b int")
    got = retype_columns(df, {"a": "int", "b": "string"}, on_error="null").collect()
    assert [(r["a"], r["b"]) for r in got] == [(12, "5"), (None, None)]
