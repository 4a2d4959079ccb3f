"""Reports from a folder of CSV files, whatever splits the files are read in."""

from __future__ import annotations

import pytest
from helpers import bag
from pyspark.sql import functions as F

from rowsmith.operators.cleaning import retype_columns
from rowsmith.plans.refresh import csv_to_reports, refresh_reports
from rowsmith.sources.csv_files import read_csv, read_lines
from rowsmith.sources.export_lines import parse_export_files

HEADER = b"employee_id,full_name,job_title,department,business_unit,gender,ethnicity,age,hire_date,annual_salary,bonus_percent,country,city,exit_date"


def record(k: int, title: bytes = b"Clerk", age: bytes = b"30") -> bytes:
    return b"E%05d,Ann Lee,%s,Sales,Corporate,Female,Asian,%s,1/2/2020,\"$50,000\",5%%,Italy,S\xe3o Paulo," % (k, title, age)


@pytest.fixture
def folder(tmp_path):
    """Two files: a large one in which every fifth record has a quoted line break, and a small one with a bad record."""
    lines = [HEADER] + [record(k, b'"Night\nClerk"' if k % 5 == 0 else b"Clerk") for k in range(1, 400)]
    sub = tmp_path / "csv" / "bu=north+east" / "a b"
    sub.mkdir(parents=True)
    (sub / "large.csv").write_bytes(b"\n".join(lines) + b"\n")
    (tmp_path / "csv" / "small.csv").write_bytes(b"\r\n".join([HEADER, record(900), record(901, age=b"x"), record(902)]))
    return tmp_path / "csv"


@pytest.mark.parametrize("split_bytes", ["997", "128m"])
def test_line_numbers_and_open_quotes_across_splits(spark, folder, split_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        lines = read_lines(spark, str(folder))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = sorted((r.source_file, r.line_no, bytes(r.raw_line)) for r in lines.collect())
    want = [(name, n, line) for name in ("bu=north+east/a b/large.csv", "small.csv")
            for n, line in enumerate((folder / name).read_bytes().removesuffix(b"\n").split(b"\n"), start=1)]
    assert got == want
    records = parse_export_files(lines)
    assert records.count() == 399 + 2
    assert records.where(F.col("job_title") == "Night\nClerk").count() == 79


def test_using_the_lines_does_not_count_them_again(spark, folder):
    plan = read_lines(spark, str(folder))._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Window" not in plan


def test_reports_from_files_equal_those_from_lines(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    first = bag(csv_to_reports(spark, str(folder), out, "2026-12-31").collect())
    assert len(first) == 401
    assert bag(csv_to_reports(spark, str(folder), out, "2026-12-31").collect()) == first
    stats = refresh_reports(read_lines(spark, str(folder)), str(tmp_path / "other"), "2026-12-31")
    assert bag(stats.collect()) == bag(spark.read.parquet(f"{out}/department_stats").collect())
    assert spark.read.parquet(f"{out}/records").where("outcome = 'quarantine'").count() == 1


def test_no_good_records_give_empty_tables(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_bytes(HEADER + b"\n")
    out = str(tmp_path / "out")
    assert csv_to_reports(spark, str(tmp_path / "csv"), out).count() == 0
    assert [spark.read.parquet(f"{out}/{name}").count() for name in ("department_stats", "monthly_hires", "yearly_hires")] == [0, 0, 0]


def test_strict_reading_fails_before_it_returns_a_row(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\n".join([HEADER, record(1), record(2), record(3, age=b"x")]))
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "a.csv")).limit(1).collect()


def test_retyping_fails_on_bad_text(spark):
    rows = spark.createDataFrame([("1",), ("x",), (None,)], "n string")
    assert [r.n for r in retype_columns(rows, {"n": "int"}, on_error="null").collect()] == [1, None, None]
    with pytest.raises(Exception, match="n is no int: x"):
        retype_columns(rows, {"n": "int"}).collect()
