"""The employee cleaning pipeline: staged export rows to one clean, typed row per employee.

Steps, in order: fill missing ids, fill text defaults, read salary and bonus
digits, impute numeric medians, keep the first row per id, standardise text,
parse dates, impute the median hire date, replace outliers, cut to width.

Statistics are shared where the steps allow: the largest id and the three
numeric medians come from one pass over the staged rows, and the median hire
date and the two outlier medians from one pass over the deduplicated rows. Each
set is a single row, fetched once and folded into the later projections as
constants. The deduplicated rows (one per employee, far fewer than staged rows)
are written once to the shared folder so that the later statistics and the
final projection do not re-run the deduplication.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith import schemas
from rowsmith.functions.numbers import round_half_even
from rowsmith.operators import cleaning as C
from rowsmith.operators.features import employee_features
from rowsmith.operators.stats import middle_values
from rowsmith.workdir import materialize

ROW_ORDER = ("source_file", "line_no")


def _one_row(stats: DataFrame) -> dict:
    """Compute a one-row statistics frame now and return its values.

    Only that single row reaches the driver; the rows it summarises stay on the
    executors. As constants, later steps need neither a broadcast nor a rescan.
    """
    return stats.first().asDict()


def clean_employees(staged: DataFrame, order_by: Sequence[str] = ROW_ORDER, checkpoint: bool = True) -> DataFrame:
    """Staged rows (14 record columns plus ``order_by``) to production rows, one per employee id.

    Fails without output on a value it cannot read: salary or bonus without
    digits or beyond ``int``, a date in neither format or not in the calendar, an
    id whose suffix is not digits, or an id longer than 10 characters.
    """
    df = staged.select(*order_by, *schemas.RECORD_COLUMNS)

    digits = C.extract_digits(df)
    first_stats = _one_row(
        digits.agg(C.max_id_number(digits).alias("max_id_number"))
        .crossJoin(C.median_stats(digits, schemas.MEDIAN_COLUMNS)))

    df = C.fill_missing_ids(df, order_by=order_by, stats=first_stats)
    df = C.fill_defaults(df)
    df = C.extract_digits(df)
    df = C.impute_median(df, stats=first_stats)
    df = C.dedup_keep_first(df, order_by=order_by)
    df = C.standardize_text(df)
    df = C.parse_dates(df)
    # Before the write, which needs every column: a report on other columns can't skip the check.
    df = C.check_width(df, "employee_id", schemas.PRODUCTION_WIDTHS["employee_id"])
    if checkpoint:
        df = materialize(df)

    ranges = {"age": schemas.AGE_RANGE, "annual_salary": schemas.SALARY_RANGE}
    # Outlier medians and the upper median hire date from one counted pass.
    middles = middle_values(df.withColumn("_hire_days", F.unix_date("hire_date")), [*ranges, "_hire_days"])
    second_stats = _one_row(middles.select(
        *[round_half_even(F.col(c + "_median")).alias(c + "_outlier_median") for c in ranges],
        F.date_from_unix_date(F.col("_hire_days_upper").cast("int")).alias("hire_date_upper_median")))
    df = C.impute_median_date(df, stats=second_stats)
    df = C.replace_outliers(df, ranges, stats=second_stats)
    # Salary and bonus are non-negative ints here; cutting their digits to 20 and 10 never changes them.
    df = C.truncate_to_width(df, {c: w for c, w in schemas.TRUNCATE_WIDTHS.items() if c not in schemas.NUMERIC_TEXT_COLUMNS})
    return df.select(*schemas.RECORD_COLUMNS)


def featured_employees(staged: DataFrame, as_of: dt.date | str | Column | None = None,
                       order_by: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Clean rows plus tenure, age group and salary band."""
    return employee_features(clean_employees(staged, order_by), as_of)


def _title_case_sql(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all(trim({c}), '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
            f"lambda w: upper(w[1]) || lower(w[2:])), '')")


def _parse_date_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(strptime({c}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(strptime({c}, '%m/%d/%Y') AS DATE) END")


_REST = ", ".join(c for c in schemas.RECORD_COLUMNS if c != "employee_id")

# DuckDB SQL over the staff_export view computing the same clean rows, as an
# independent statement of the pipeline for tests.
CLEAN_EMPLOYEES_SQL = f"""
WITH s AS (
  SELECT source_file, line_no, {", ".join(schemas.RECORD_COLUMNS)} FROM staff_export
), mx AS (
  SELECT coalesce(max(CAST(substr(employee_id, 2) AS DECIMAL(38,0))), 0) AS m FROM s WHERE employee_id IS NOT NULL
), numbered AS (
  SELECT s.*, CAST(m + row_number() OVER (ORDER BY source_file, line_no) AS DECIMAL(38,0)) AS n
  FROM s, mx WHERE employee_id IS NULL
), filled AS (
  SELECT * FROM s WHERE employee_id IS NOT NULL
  UNION ALL
  SELECT source_file, line_no,
         'E' || CASE WHEN length(CAST(n AS VARCHAR)) < 5 THEN lpad(CAST(n AS VARCHAR), 5, '0') ELSE CAST(n AS VARCHAR) END,
         {_REST}
  FROM numbered
), d AS (
  SELECT source_file, line_no, employee_id,
         coalesce(full_name, 'Unknown') AS full_name,
         coalesce(job_title, 'Not Specified') AS job_title,
         coalesce(department, 'Not Specified') AS department,
         coalesce(business_unit, 'Not Specified') AS business_unit,
         coalesce(gender, 'Not Specified') AS gender,
         coalesce(ethnicity, 'Not Specified') AS ethnicity,
         age, hire_date,
         CAST(regexp_replace(annual_salary, '[^0-9]', '', 'g') AS INTEGER) AS annual_salary,
         CAST(regexp_replace(bonus_percent, '[^0-9]', '', 'g') AS INTEGER) AS bonus_percent,
         coalesce(country, 'Not Specified') AS country,
         coalesce(city, 'Not Specified') AS city,
         exit_date
  FROM filled
), med AS (
  SELECT CAST(round_even(quantile_cont(CAST(age AS DOUBLE), 0.5), 0) AS INTEGER) AS a,
         CAST(round_even(quantile_cont(CAST(annual_salary AS DOUBLE), 0.5), 0) AS INTEGER) AS sal,
         CAST(round_even(quantile_cont(CAST(bonus_percent AS DOUBLE), 0.5), 0) AS INTEGER) AS b
  FROM d
), imp AS (
  SELECT d.* REPLACE (coalesce(age, a) AS age, coalesce(annual_salary, sal) AS annual_salary,
                      coalesce(bonus_percent, b) AS bonus_percent)
  FROM d, med
), dd AS (
  SELECT * FROM imp QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY source_file, line_no) = 1
), t AS (
  SELECT employee_id,
         {_title_case_sql("full_name")} AS full_name,
         {_title_case_sql("job_title")} AS job_title,
         {_title_case_sql("department")} AS department,
         {_title_case_sql("business_unit")} AS business_unit,
         {_title_case_sql("gender")} AS gender,
         {_title_case_sql("ethnicity")} AS ethnicity,
         age, {_parse_date_sql("hire_date")} AS hire_date, annual_salary, bonus_percent,
         {_title_case_sql("country")} AS country,
         {_title_case_sql("city")} AS city,
         {_parse_date_sql("exit_date")} AS exit_date
  FROM dd
), hd AS (
  SELECT hire_date AS h FROM (
    SELECT hire_date, row_number() OVER (ORDER BY hire_date) - 1 AS i, count(*) OVER () AS n
    FROM t WHERE hire_date IS NOT NULL) WHERE i = n // 2
), t2 AS (
  SELECT t.* REPLACE (coalesce(hire_date, (SELECT h FROM hd)) AS hire_date) FROM t
), om AS (
  SELECT CAST(round_even(quantile_cont(CAST(age AS DOUBLE), 0.5), 0) AS INTEGER) AS a,
         CAST(round_even(quantile_cont(CAST(annual_salary AS DOUBLE), 0.5), 0) AS INTEGER) AS sal
  FROM t2
)
SELECT employee_id,
       substr(full_name, 1, 100) AS full_name, substr(job_title, 1, 100) AS job_title,
       substr(department, 1, 50) AS department, substr(business_unit, 1, 100) AS business_unit,
       substr(gender, 1, 20) AS gender, substr(ethnicity, 1, 50) AS ethnicity,
       CASE WHEN age < 18 OR age > 65 THEN om.a ELSE age END AS age,
       hire_date,
       CASE WHEN annual_salary < 20000 OR annual_salary > 200000 THEN om.sal ELSE annual_salary END AS annual_salary,
       bonus_percent,
       substr(country, 1, 50) AS country, substr(city, 1, 50) AS city,
       exit_date
FROM t2, om
"""
