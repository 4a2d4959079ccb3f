"""One job per report or step, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the ``staff_export``, ``staff_master`` and
``export_lines`` Parquet tables, and ``joiner_export`` and ``joiner_lines`` of
companies taken over. Reports on length of service take the reporting day as
``as_of``. Every job reads whole tables and returns a
DataFrame; jobs that also write tables put them under the session's shared
checkpoint folder (see ``rowsmith.workdir``).
"""

from __future__ import annotations

import datetime as dt
import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith import schemas
from rowsmith.operators import cleaning as C
from rowsmith.operators import clusters as K
from rowsmith.operators import exit_risk as E
from rowsmith.operators import features as D
from rowsmith.operators import history as H
from rowsmith.operators import identity as I
from rowsmith.operators import model as M
from rowsmith.operators import quality as V
from rowsmith.operators import reports as R
from rowsmith.operators.ordering import with_row_order as _with_row_order
from rowsmith.plans import changed_reports, refresh
from rowsmith.plans import loads as L
from rowsmith.plans.employees import CLEAN_EMPLOYEES_SQL
from rowsmith.plans.employees import clean_employees as _clean_employees
from rowsmith.sources import export_lines as X
from rowsmith.sources import tables as T
from rowsmith.sources.staged import read_master, read_staged, staged_records
from rowsmith.streaming import jobs as S
from rowsmith.workdir import job_dir, scratch_dir

# Reporting day for tenure: the last day of the export period the tables cover.
AS_OF = dt.date(2026, 12, 31)
# First and last month of the export period.
PERIOD = (dt.date(2025, 1, 1), dt.date(2026, 12, 1))
# Exits learned from are those that exports tell of from this day on.
EXITS_SINCE = dt.date(2026, 1, 1)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _folder_key(data_dir: str) -> str:
    """What tells the job folders of one data folder from another's; a URI is the same from every working folder."""
    return data_dir if "://" in data_dir else os.path.abspath(data_dir)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staged(spark, table_path(data_dir, "staff_export"))


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_master(spark, table_path(data_dir, "staff_master"))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14 staged record columns, without position."""
    return staged_records(staged(spark, data_dir), with_position=False)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_employees(staged(spark, data_dir))


def featured(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return D.employee_features(clean(spark, data_dir), as_of)


# --- verification checks on staged rows -------------------------------------------------

def null_profile(spark, data_dir):
    return V.null_profile(staged(spark, data_dir))


def null_profile_by_file(spark, data_dir):
    return V.null_profile_by(staged(spark, data_dir), "source_file")


def duplicate_keys(spark, data_dir):
    return V.duplicate_keys(staged(spark, data_dir))


def age_outliers(spark, data_dir):
    return V.age_outliers(staged(spark, data_dir))


def salary_outliers(spark, data_dir):
    rows = staged(spark, data_dir).select(*schemas.POSITION_COLUMNS, *schemas.RECORD_COLUMNS)
    return V.salary_outliers(rows)


def invalid_date_formats(spark, data_dir):
    return V.invalid_date_formats(staged(spark, data_dir))


def describe_schema(spark, data_dir):
    staging = records(spark, data_dir)
    production = staging.select(*[F.lit(None).cast(f.dataType).alias(f.name, metadata=f.metadata)
                                  for f in schemas.PRODUCTION_SCHEMA.fields])
    return V.describe_schema(spark, {"staging": staging, "production": production})


def bad_id_suffixes(spark, data_dir):
    return V.bad_id_suffixes(staged(spark, data_dir))


def unparseable_values(spark, data_dir):
    return V.unparseable_values(staged(spark, data_dir))


def exact_duplicate_rows(spark, data_dir):
    return V.exact_duplicate_rows(staged(spark, data_dir))


def duplicate_key_conflicts(spark, data_dir):
    return V.duplicate_key_conflicts(records(spark, data_dir))


def late_files(spark, data_dir):
    return V.late_files(staged(spark, data_dir))


def verify_staging(spark, data_dir):
    """Counts per check; the detail rows of every check are kept as report tables."""
    reports = job_dir(spark, "verify_staging", _folder_key(data_dir))
    return V.verify_staging(staged(spark, data_dir), report_dir=reports)


def check_constraints(spark, data_dir):
    return V.check_constraints(clean(spark, data_dir), master(spark, data_dir).select("employee_id"))


# --- single cleaning steps on staged rows -------------------------------------------------

def fill_missing_ids(spark, data_dir):
    rows = staged(spark, data_dir).select(*schemas.POSITION_COLUMNS, *schemas.RECORD_COLUMNS)
    return C.fill_missing_ids(rows).select(*schemas.RECORD_COLUMNS)


def fill_defaults(spark, data_dir):
    return C.fill_defaults(records(spark, data_dir))


def extract_digits(spark, data_dir):
    return C.extract_digits(records(spark, data_dir))


def impute_median(spark, data_dir):
    return C.impute_median(C.extract_digits(records(spark, data_dir)))


def dedup_keep_first(spark, data_dir):
    rows = staged(spark, data_dir).select(*schemas.POSITION_COLUMNS, *schemas.RECORD_COLUMNS)
    return C.dedup_keep_first(rows).select(*schemas.RECORD_COLUMNS)


def standardize_text(spark, data_dir):
    return C.standardize_text(records(spark, data_dir))


def normalize_date_text(spark, data_dir):
    return C.normalize_date_text(records(spark, data_dir))


def parse_dates(spark, data_dir):
    return C.parse_dates(records(spark, data_dir))


def impute_median_date(spark, data_dir):
    return C.impute_median_date(C.parse_dates(records(spark, data_dir)))


def impute_median_date_text(spark, data_dir):
    return C.impute_median_date_text(records(spark, data_dir))


def replace_outliers(spark, data_dir):
    return C.replace_outliers(C.extract_digits(records(spark, data_dir)))


def truncate_to_width(spark, data_dir):
    return C.truncate_to_width(records(spark, data_dir))


def distinct_on(spark, data_dir):
    return C.distinct_on(records(spark, data_dir))


def with_row_order(spark, data_dir):
    rows = staged(spark, data_dir).select(*schemas.POSITION_COLUMNS)
    return _with_row_order(rows)


def retype_leftovers(spark, data_dir):
    return C.retype_leftovers(clean(spark, data_dir))


# --- the pipeline and its features ----------------------------------------------------------

def clean_employees(spark, data_dir):
    return clean(spark, data_dir)


def employee_features(spark, data_dir, as_of=AS_OF):
    return featured(spark, data_dir, as_of)


def add_tenure(spark, data_dir, as_of=AS_OF):
    return D.add_tenure(master(spark, data_dir), as_of=as_of).select("employee_id", "tenure")


def add_age_group(spark, data_dir):
    return D.add_age_group(master(spark, data_dir)).select("employee_id", "age_group")


def add_salary_band(spark, data_dir):
    return D.add_salary_band(master(spark, data_dir)).select("employee_id", "salary_band")


def preview_rows(spark, data_dir):
    return T.preview(master(spark, data_dir), 10)


# --- reports -----------------------------------------------------------------------------------------

def department_stats(spark, data_dir, as_of=AS_OF):
    return R.department_stats(featured(spark, data_dir, as_of))


def department_stats_rollup(spark, data_dir, as_of=AS_OF):
    return R.department_stats_rollup(featured(spark, data_dir, as_of))


def monthly_hires(spark, data_dir):
    return R.monthly_hires(clean(spark, data_dir))


def yearly_hires(spark, data_dir):
    return R.yearly_hires(clean(spark, data_dir))


def monthly_exits(spark, data_dir):
    return R.monthly_exits(clean(spark, data_dir))


def hires_by_unit_year(spark, data_dir):
    return R.hires_by_unit_year(clean(spark, data_dir))


def attrition_by_department(spark, data_dir):
    return R.attrition_by_department(clean(spark, data_dir))


def tenure_by_department(spark, data_dir, as_of=AS_OF):
    return R.tenure_by_department(featured(spark, data_dir, as_of))


def salary_band_by_department(spark, data_dir):
    return R.salary_band_by_department(featured(spark, data_dir))


def age_group_counts(spark, data_dir):
    return R.age_group_counts(featured(spark, data_dir))


def headcount_by_month(spark, data_dir):
    return R.headcount_by_month(clean(spark, data_dir), *PERIOD)


def headcount_by_department_month(spark, data_dir):
    return R.headcount_by_department_month(clean(spark, data_dir), *PERIOD)


def retention_by_hire_year(spark, data_dir, as_of=AS_OF):
    return R.retention_by_hire_year(clean(spark, data_dir), as_of)


def pay_gap_by_job_title(spark, data_dir):
    return R.pay_gap_by_job_title(clean(spark, data_dir))


def net_change_by_year(spark, data_dir):
    return R.net_change_by_year(clean(spark, data_dir))


def approx_department_median_salary(spark, data_dir):
    return R.approx_department_median_salary(clean(spark, data_dir))


def approx_salary_quantiles(spark, data_dir):
    return R.approx_salary_quantiles(clean(spark, data_dir))


def approx_distinct_employees(spark, data_dir):
    return R.approx_distinct_employees(staged(spark, data_dir))


# --- history and production table ---------------------------------------------------------------

def latest_snapshot_per_employee(spark, data_dir):
    return H.latest_snapshot_per_employee(staged(spark, data_dir))


def employee_history_changes(spark, data_dir):
    return H.employee_history_changes(staged(spark, data_dir))


def salary_changes_by_department(spark, data_dir):
    return H.salary_changes_by_department(staged(spark, data_dir))


def department_stats_by_month(spark, data_dir):
    """Department figures at each month's end; the staff tables that they come from are kept."""
    out = job_dir(spark, "department_stats_by_month", _folder_key(data_dir))
    # Spread by month, with a large month in several tasks: one task would have to sort all its rows.
    H.staff_by_month(staged(spark, data_dir), *PERIOD).hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(out)
    staff = "employee_id string, department string, annual_salary int, age int, hire_date date, exit_date date, month date"
    return H.department_stats_by_month(spark.read.schema(staff).parquet(out))


def staff_as_of(spark, data_dir, as_of=AS_OF):
    return H.staff_as_of(staged(spark, data_dir), as_of)


def employee_versions(spark, data_dir):
    return H.employee_versions(staged(spark, data_dir))


def salary_changes_by_year(spark, data_dir):
    return H.salary_changes_by_year(H.employee_history_changes(staged(spark, data_dir)))


def master_diff(spark, data_dir):
    return H.master_diff(clean(spark, data_dir), master(spark, data_dir))


# --- landed files, loads and the end-to-end refresh ----------------------------------------------

def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "export_lines"))


def parse_export_files(spark, data_dir):
    """Stage the landed files: writes staged rows and the quarantine, returns the staged rows."""
    out = job_dir(spark, "parse_export_files", _folder_key(data_dir))
    X.export_records(export_lines(spark, data_dir)).write.mode("overwrite").partitionBy("outcome").parquet(out)
    return X.staged_part(spark.read.schema(X.RECORDS_SCHEMA).parquet(out))


def quarantine_bad_lines(spark, data_dir):
    return X.quarantine_bad_lines(export_lines(spark, data_dir))


def read_strict_csv(spark, data_dir):
    return X.read_strict_csv(spark.read.parquet(table_path(data_dir, "joiner_lines")))


def misencoded_lines(spark, data_dir):
    return X.misencoded_lines(export_lines(spark, data_dir))


def quarantine_summary(spark, data_dir):
    return X.quarantine_summary(export_lines(spark, data_dir))


def load_employees(spark, data_dir):
    target = posixpath.join(job_dir(spark, "load_employees", _folder_key(data_dir)), "employees")
    return T.load_employees(clean(spark, data_dir), target)


def upsert_into_master(spark, data_dir):
    root = posixpath.join(job_dir(spark, "upsert_into_master", _folder_key(data_dir)), "employees")
    return T.upsert_into_master(clean(spark, data_dir), root, initial=table_path(data_dir, "staff_master"))


def refresh_reports(spark, data_dir, as_of=AS_OF):
    out = job_dir(spark, "refresh_reports", _folder_key(data_dir))
    return refresh.refresh_reports(export_lines(spark, data_dir), out, as_of)


def csv_to_reports(spark, data_dir, as_of=None):
    """Clean and report on the CSV files in the folder ``data_dir`` and below; the reporting day is today by default."""
    out = job_dir(spark, "csv_to_reports", _folder_key(data_dir))
    return refresh.csv_to_reports(spark, data_dir, out, as_of)


def append_to_master(spark, data_dir):
    """Add the staff of companies taken over to a version of the production table of its own."""
    joiners = _clean_employees(read_staged(spark, table_path(data_dir, "joiner_export")))
    return T.append_to_master(joiners, posixpath.join(scratch_dir(spark), "staff_master"), table_path(data_dir, "staff_master"))


def monthly_master_loads(spark, data_dir):
    """Load all exports into a version of the production table of its own."""
    root = posixpath.join(scratch_dir(spark), "staff_master")
    return L.monthly_master_loads(staged(spark, data_dir), root, table_path(data_dir, "staff_master"))


def refresh_changed_reports(spark, data_dir, as_of=AS_OF):
    """Merge the clean employees into a version of the production table, then update the stored reports on it."""
    root = scratch_dir(spark)
    new = T.upsert_into_master(clean(spark, data_dir), posixpath.join(root, "staff_master"), initial=table_path(data_dir, "staff_master"))
    return changed_reports.refresh_changed_reports(master(spark, data_dir), new, posixpath.join(root, "reports"), as_of)


def load_balance_by_file(spark, data_dir):
    return X.load_balance_by_file(export_lines(spark, data_dir))


def recover_missing_ids(spark, data_dir):
    return I.recover_missing_ids(staged(spark, data_dir), master(spark, data_dir))


def person_clusters(spark, data_dir):
    return K.person_clusters(staged(spark, data_dir))


def salary_imputation_model(spark, data_dir):
    rows = staged(spark, data_dir).select(*schemas.POSITION_COLUMNS, *schemas.RECORD_COLUMNS)
    return M.salary_imputation_model(C.extract_digits(rows).where(C.all_readable()))


def exit_risk_model(spark, data_dir, since=EXITS_SINCE):
    """Chances for past staff, beside what they did; those of today's staff are written to the job's folder."""
    return E.exit_risk_model(staged(spark, data_dir), since, job_dir(spark, "exit_risk_model", _folder_key(data_dir)))


# --- streams -----------------------------------------------------------------------------------------------

EXPORT_LINES_SCHEMA = "source_file string, line_no bigint, raw_line binary, received_at timestamp"


def _stream_dirs(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    root = job_dir(spark, name, _folder_key(data_dir))
    return posixpath.join(root, "out"), posixpath.join(root, "checkpoint")


def _staged_stream(spark, data_dir):
    return S.table_stream(spark, table_path(data_dir, "staff_export"), schemas.STAGED_TABLE_SCHEMA)


def streaming_first_seen(spark, data_dir):
    return S.first_seen(_staged_stream(spark, data_dir), *_stream_dirs(spark, "streaming_first_seen", data_dir))


def streaming_monthly_hires(spark, data_dir):
    return S.monthly_new_hires(_staged_stream(spark, data_dir),
                               *_stream_dirs(spark, "streaming_monthly_hires", data_dir))


def streaming_quality_counts(spark, data_dir):
    return S.quality_counts(_staged_stream(spark, data_dir), *_stream_dirs(spark, "streaming_quality_counts", data_dir))


def streaming_medians(spark, data_dir):
    return S.running_medians(_staged_stream(spark, data_dir), *_stream_dirs(spark, "streaming_medians", data_dir))


def streaming_master_update(spark, data_dir):
    return S.master_update(_staged_stream(spark, data_dir), *_stream_dirs(spark, "streaming_master_update", data_dir),
                           initial=table_path(data_dir, "staff_master"))


def incremental_export_load(spark, data_dir):
    lines = S.table_stream(spark, table_path(data_dir, "export_lines"), EXPORT_LINES_SCHEMA)
    return S.incremental_export_load(lines, *_stream_dirs(spark, "incremental_export_load", data_dir))


# --- DuckDB statements of the results, over views named after the tables, used by tests ---------------

_REC = ", ".join(schemas.RECORD_COLUMNS)
_NULLS = ", ".join(f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}_nulls" for c in schemas.RECORD_COLUMNS)
_DIGITS = "CAST(regexp_replace({c}, '[^0-9]', '', 'g') AS INTEGER)"

NULL_PROFILE_SQL = f"SELECT {_NULLS} FROM staff_export"

NULL_PROFILE_BY_FILE_SQL = f"SELECT source_file, CAST(count(*) AS BIGINT) AS rows, {_NULLS} FROM staff_export GROUP BY source_file"

DUPLICATE_KEYS_SQL = ("SELECT employee_id, CAST(count(*) AS BIGINT) AS count FROM staff_export "
                      "GROUP BY employee_id HAVING count(*) > 1")

AGE_OUTLIERS_SQL = "SELECT * FROM staff_export WHERE age < 18 OR age > 65"

SALARY_OUTLIERS_SQL = f"""
SELECT source_file, line_no, employee_id, full_name, job_title, department, business_unit, gender, ethnicity, age,
       hire_date, {_DIGITS.format(c="annual_salary")} AS annual_salary, {_DIGITS.format(c="bonus_percent")} AS bonus_percent,
       country, city, exit_date
FROM staff_export
WHERE {_DIGITS.format(c="annual_salary")} < 20000 OR {_DIGITS.format(c="annual_salary")} > 200000
"""

INVALID_DATE_FORMATS_SQL = """
SELECT employee_id, full_name, hire_date, exit_date FROM staff_export
WHERE (hire_date IS NOT NULL AND NOT regexp_full_match(hire_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))
   OR (exit_date IS NOT NULL AND NOT regexp_full_match(exit_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}'))
"""

BAD_ID_SUFFIXES_SQL = """
SELECT employee_id, CAST(count(*) AS BIGINT) AS rows FROM staff_export
WHERE employee_id IS NOT NULL AND NOT regexp_full_match(substr(employee_id, 2), '[0-9]+')
GROUP BY employee_id
"""

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT source_file, line_no, CAST(count(*) AS BIGINT) AS copies FROM staff_export
GROUP BY source_file, line_no, {_REC}, exported_at, received_at HAVING count(*) > 1
"""

LATE_FILES_SQL = """
SELECT source_file, min(exported_at) AS exported_at, min(received_at) AS received_at,
       CAST(floor((epoch_us(min(received_at)) - epoch_us(min(exported_at))) / 1000000) AS BIGINT) AS delay_seconds,
       CAST(count(*) AS BIGINT) AS rows
FROM staff_export GROUP BY source_file
HAVING epoch_us(min(received_at)) - epoch_us(min(exported_at)) > 604800000000
"""

FILL_DEFAULTS_SQL = f"""
SELECT employee_id, coalesce(full_name, 'Unknown') AS full_name,
       coalesce(job_title, 'Not Specified') AS job_title, coalesce(department, 'Not Specified') AS department,
       coalesce(business_unit, 'Not Specified') AS business_unit, coalesce(gender, 'Not Specified') AS gender,
       coalesce(ethnicity, 'Not Specified') AS ethnicity, age, hire_date, annual_salary, bonus_percent,
       coalesce(country, 'Not Specified') AS country, coalesce(city, 'Not Specified') AS city, exit_date
FROM staff_export
"""

_DIGITS_ROWS = f"""
SELECT employee_id, full_name, job_title, department, business_unit, gender, ethnicity, age, hire_date,
       {_DIGITS.format(c="annual_salary")} AS annual_salary, {_DIGITS.format(c="bonus_percent")} AS bonus_percent,
       country, city, exit_date
FROM staff_export
"""

EXTRACT_DIGITS_SQL = _DIGITS_ROWS

_MED = "CAST(round_even(quantile_cont(CAST({c} AS DOUBLE), 0.5), 0) AS INTEGER)"

IMPUTE_MEDIAN_SQL = f"""
WITH d AS ({_DIGITS_ROWS}),
m AS (SELECT {_MED.format(c="age")} AS a, {_MED.format(c="annual_salary")} AS s, {_MED.format(c="bonus_percent")} AS b FROM d)
SELECT d.* REPLACE (coalesce(age, a) AS age, coalesce(annual_salary, s) AS annual_salary,
                    coalesce(bonus_percent, b) AS bonus_percent)
FROM d, m
"""

REPLACE_OUTLIERS_SQL = f"""
WITH d AS ({_DIGITS_ROWS}),
m AS (SELECT {_MED.format(c="age")} AS a, {_MED.format(c="annual_salary")} AS s FROM d)
SELECT d.* REPLACE (CASE WHEN age < 18 OR age > 65 THEN a ELSE age END AS age,
                    CASE WHEN annual_salary < 20000 OR annual_salary > 200000 THEN s ELSE annual_salary END AS annual_salary)
FROM d, m
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT {_REC} FROM staff_export WHERE employee_id IS NULL
UNION ALL
SELECT {_REC} FROM staff_export WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY source_file, line_no) = 1
"""

_ISO = "regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"

NORMALIZE_DATE_TEXT_SQL = f"""
SELECT staff_export.* EXCLUDE (source_file, line_no, exported_at, received_at) REPLACE (
  CASE WHEN {_ISO.format(c="hire_date")} THEN strftime(CAST(hire_date AS DATE), '%m/%d/%Y') ELSE hire_date END AS hire_date,
  CASE WHEN {_ISO.format(c="exit_date")} THEN strftime(CAST(exit_date AS DATE), '%m/%d/%Y') ELSE exit_date END AS exit_date)
FROM staff_export
"""

_PARSE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(strptime({c}, '%Y-%m-%d') AS DATE) "
          "WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(strptime({c}, '%m/%d/%Y') AS DATE) END")

PARSE_DATES_SQL = f"""
SELECT staff_export.* EXCLUDE (source_file, line_no, exported_at, received_at) REPLACE (
  {_PARSE.format(c="hire_date")} AS hire_date, {_PARSE.format(c="exit_date")} AS exit_date)
FROM staff_export
"""

IMPUTE_MEDIAN_DATE_SQL = f"""
WITH p AS ({PARSE_DATES_SQL}),
h AS (SELECT hire_date AS h FROM (SELECT hire_date, row_number() OVER (ORDER BY hire_date) - 1 AS i,
                                          count(*) OVER () AS n FROM p WHERE hire_date IS NOT NULL) WHERE i = n // 2)
SELECT p.* REPLACE (coalesce(hire_date, (SELECT h FROM h)) AS hire_date) FROM p
"""

IMPUTE_MEDIAN_DATE_TEXT_SQL = f"""
WITH h AS (SELECT hire_date AS h FROM (SELECT hire_date, row_number() OVER (ORDER BY hire_date) - 1 AS i,
                                              count(*) OVER () AS n FROM staff_export WHERE hire_date IS NOT NULL)
           WHERE i = n // 2)
SELECT {_REC.replace("hire_date", "coalesce(hire_date, (SELECT h FROM h)) AS hire_date")} FROM staff_export
"""

TRUNCATE_TO_WIDTH_SQL = """
SELECT employee_id, substr(full_name, 1, 100) AS full_name, substr(job_title, 1, 100) AS job_title,
       substr(department, 1, 50) AS department, substr(business_unit, 1, 100) AS business_unit,
       substr(gender, 1, 20) AS gender, substr(ethnicity, 1, 50) AS ethnicity, age, hire_date,
       substr(annual_salary, 1, 20) AS annual_salary, substr(bonus_percent, 1, 10) AS bonus_percent,
       substr(country, 1, 50) AS country, substr(city, 1, 50) AS city, exit_date
FROM staff_export
"""

WITH_ROW_ORDER_SQL = """
SELECT source_file, line_no, row_number() OVER (ORDER BY source_file, line_no) AS row_rank FROM staff_export
"""

_TENURE = ("CAST(trunc((CAST(strftime({e}, '%Y%m%d') AS INTEGER) - CAST(strftime({h}, '%Y%m%d') AS INTEGER)) / 10000) "
           "AS INTEGER)")
_AS_OF = "DATE '2026-12-31'"
_AGE_GROUP = ("CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35' "
              "WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55' "
              "WHEN age BETWEEN 56 AND 65 THEN '56-65' ELSE '65+' END")
_SALARY_BAND = ("CASE WHEN annual_salary < 50000 THEN '<50K' WHEN annual_salary BETWEEN 50000 AND 100000 THEN '50K-100K' "
                "WHEN annual_salary BETWEEN 100001 AND 150000 THEN '100K-150K' ELSE '>150K' END")

ADD_TENURE_SQL = (f"SELECT employee_id, {_TENURE.format(e=f'coalesce(exit_date, {_AS_OF})', h='hire_date')} AS tenure "
                  "FROM staff_master")
ADD_AGE_GROUP_SQL = f"SELECT employee_id, {_AGE_GROUP} AS age_group FROM staff_master"
ADD_SALARY_BAND_SQL = f"SELECT employee_id, {_SALARY_BAND} AS salary_band FROM staff_master"

_CLEAN = f"({CLEAN_EMPLOYEES_SQL})"

EMPLOYEE_FEATURES_SQL = f"""
SELECT c.*, {_TENURE.format(e=f'coalesce(exit_date, {_AS_OF})', h='hire_date')} AS tenure,
       {_AGE_GROUP} AS age_group, {_SALARY_BAND} AS salary_band
FROM {_CLEAN} AS c
"""
_FEATURED = f"({EMPLOYEE_FEATURES_SQL})"

RETYPE_LEFTOVERS_SQL = f"""
SELECT c.* REPLACE (CAST(bonus_percent AS VARCHAR) AS bonus_percent, strftime(hire_date, '%Y-%m-%d') AS hire_date,
                    strftime(exit_date, '%Y-%m-%d') AS exit_date)
FROM {_CLEAN} AS c
"""

_STATS = """CAST(count(*) AS BIGINT) AS employee_count, avg(annual_salary) AS avg_salary,
       quantile_cont(CAST(age AS DOUBLE), 0.5) AS median_age, avg(tenure) AS avg_tenure"""

DEPARTMENT_STATS_SQL = f"SELECT department, {_STATS} FROM {_FEATURED} GROUP BY department"

DEPARTMENT_STATS_ROLLUP_SQL = f"""
SELECT CASE grouping(country, department) WHEN 0 THEN 'department' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, department, {_STATS}
FROM {_FEATURED} GROUP BY ROLLUP (country, department)
"""

MONTHLY_HIRES_SQL = (f"SELECT CAST(date_trunc('month', hire_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS hires "
                     f"FROM {_CLEAN} WHERE hire_date IS NOT NULL GROUP BY 1 ORDER BY 1")
YEARLY_HIRES_SQL = (f"SELECT CAST(date_trunc('year', hire_date) AS DATE) AS year, CAST(count(*) AS BIGINT) AS hires "
                    f"FROM {_CLEAN} WHERE hire_date IS NOT NULL GROUP BY 1 ORDER BY 1")
MONTHLY_EXITS_SQL = (f"SELECT CAST(date_trunc('month', exit_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS exits "
                     f"FROM {_CLEAN} WHERE exit_date IS NOT NULL GROUP BY 1 ORDER BY 1")
HIRES_BY_UNIT_YEAR_SQL = (f"SELECT business_unit, CAST(year(hire_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) "
                          f"AS hires FROM {_CLEAN} WHERE hire_date IS NOT NULL GROUP BY 1, 2")
ATTRITION_BY_DEPARTMENT_SQL = f"""
SELECT department, CAST(count(*) AS BIGINT) AS employees, CAST(count(exit_date) AS BIGINT) AS leavers,
       count(exit_date) / count(*) AS attrition_rate
FROM {_CLEAN} GROUP BY department
"""
TENURE_BY_DEPARTMENT_SQL = (f"SELECT department, tenure, CAST(count(*) AS BIGINT) AS employees FROM {_FEATURED} "
                            "GROUP BY department, tenure")
SALARY_BAND_BY_DEPARTMENT_SQL = (f"SELECT department, salary_band, CAST(count(*) AS BIGINT) AS employees "
                                 f"FROM {_FEATURED} GROUP BY department, salary_band")
NET_CHANGE_BY_YEAR_SQL = f"""
WITH c AS {_CLEAN}, e AS (
  SELECT CAST(year(hire_date) AS INTEGER) AS year, 1 AS h, 0 AS x FROM c WHERE hire_date IS NOT NULL
  UNION ALL SELECT CAST(year(exit_date) AS INTEGER), 0, 1 FROM c WHERE exit_date IS NOT NULL
)
SELECT year, CAST(sum(h) AS BIGINT) AS hires, CAST(sum(x) AS BIGINT) AS exits,
       CAST(sum(h) - sum(x) AS BIGINT) AS net_change
FROM e GROUP BY year
"""

AGE_GROUP_COUNTS_SQL = (f"SELECT age_group, CAST(count(*) AS BIGINT) AS employees, "
                        f"CAST(count_if(exit_date IS NULL) AS BIGINT) AS current FROM {_FEATURED} GROUP BY age_group")

HEADCOUNT_BY_MONTH_SQL = f"""
WITH c AS {_CLEAN},
m AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT m.month,
       (SELECT CAST(count(*) AS BIGINT) FROM c WHERE hire_date <= last_day(m.month)
          AND (exit_date IS NULL OR exit_date > last_day(m.month))) AS headcount,
       (SELECT CAST(count(*) AS BIGINT) FROM c WHERE date_trunc('month', hire_date) = m.month) AS hires,
       (SELECT CAST(count(*) AS BIGINT) FROM c WHERE date_trunc('month', exit_date) = m.month) AS exits
FROM m
"""

HEADCOUNT_BY_DEPARTMENT_MONTH_SQL = f"""
WITH c AS {_CLEAN},
m AS (SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT department, month, CAST(count_if(coalesce(hire_date <= last_day(month), false)
         AND (exit_date IS NULL OR exit_date > last_day(month))) AS BIGINT) AS headcount
FROM c, m GROUP BY department, month
"""

RETENTION_BY_HIRE_YEAR_SQL = f"""
WITH c AS (SELECT *, CAST(year(hire_date) AS INTEGER) AS hire_year, {_TENURE.format(e="exit_date", h="hire_date")} AS served
           FROM {_CLEAN} WHERE hire_date IS NOT NULL)
SELECT hire_year, CAST(y.years AS INTEGER) AS years, CAST(count(*) AS BIGINT) AS hired,
       CAST(count_if(exit_date IS NULL OR served >= y.years) AS BIGINT) AS stayed,
       count_if(exit_date IS NULL OR served >= y.years) / count(*) AS retention
FROM c JOIN (SELECT unnest(range(1, 200)) AS years) AS y ON y.years <= 2026 - hire_year
GROUP BY hire_year, y.years
"""

PAY_GAP_BY_JOB_TITLE_SQL = f"""
WITH c AS {_CLEAN},
t AS (SELECT job_title, median(CAST(annual_salary AS DOUBLE)) AS title_median FROM c GROUP BY job_title)
SELECT job_title, gender, CAST(count(*) AS BIGINT) AS employees, median(CAST(annual_salary AS DOUBLE)) AS median_salary,
       median(CAST(annual_salary AS DOUBLE)) / any_value(title_median) AS ratio_to_title
FROM c JOIN t USING (job_title) GROUP BY job_title, gender
"""

LATEST_SNAPSHOT_PER_EMPLOYEE_SQL = f"""
SELECT {_REC}, exported_at FROM staff_export WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY exported_at DESC, source_file DESC, line_no DESC) = 1
"""

EMPLOYEE_HISTORY_CHANGES_SQL = f"""
WITH s AS (
  SELECT employee_id, exported_at, {_DIGITS.format(c="annual_salary")} AS salary FROM staff_export
  WHERE employee_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id, exported_at ORDER BY source_file DESC, line_no DESC) = 1
), l AS (
  SELECT employee_id, exported_at, lag(salary) OVER w AS old_salary, salary AS new_salary,
         row_number() OVER w AS k
  FROM s WINDOW w AS (PARTITION BY employee_id ORDER BY exported_at)
)
SELECT employee_id, exported_at, old_salary, new_salary FROM l
WHERE k > 1 AND old_salary IS DISTINCT FROM new_salary
"""

SALARY_CHANGES_BY_YEAR_SQL = f"""
WITH ch AS ({EMPLOYEE_HISTORY_CHANGES_SQL})
SELECT CAST(year(timezone('UTC', exported_at)) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS changes,
       CAST(count(DISTINCT employee_id) AS BIGINT) AS employees,
       quantile_cont(CAST(new_salary - old_salary AS DOUBLE), 0.5) AS median_change
FROM ch GROUP BY 1
"""

_OTHERS = [c for c in schemas.RECORD_COLUMNS if c != "employee_id"]
MASTER_DIFF_SQL = f"""
WITH c AS {_CLEAN}
SELECT coalesce(c.employee_id, m.employee_id) AS employee_id,
       CASE WHEN m.employee_id IS NULL THEN 'new' WHEN c.employee_id IS NULL THEN 'gone'
            WHEN len(list_filter([{", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM m.{x} THEN '{x}' END" for x in _OTHERS)}],
                                 lambda x: x IS NOT NULL)) > 0 THEN 'changed' ELSE 'same' END AS status,
       CASE WHEN c.employee_id IS NULL OR m.employee_id IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([{", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM m.{x} THEN '{x}' END" for x in _OTHERS)}],
                             lambda x: x IS NOT NULL) END AS changed_columns
FROM c FULL OUTER JOIN staff_master AS m ON c.employee_id = m.employee_id
"""

DUPLICATE_KEY_CONFLICTS_SQL = f"""
SELECT employee_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT ({_REC})) AS BIGINT) AS versions,
       list_filter([{", ".join(f"CASE WHEN count(DISTINCT coalesce({x}::VARCHAR, chr(1))) > 1 THEN '{x}' END" for x in _OTHERS)}],
                   lambda x: x IS NOT NULL) AS differing_columns
FROM staff_export WHERE employee_id IS NOT NULL
GROUP BY employee_id HAVING count(*) > 1
"""

CHECK_CONSTRAINTS_SQL = f"""
WITH c AS {_CLEAN}
SELECT 'null_key' AS "check", CAST(count_if(employee_id IS NULL) AS BIGINT) AS violations FROM c
UNION ALL SELECT 'duplicate_key', CAST(count(employee_id) - count(DISTINCT employee_id) AS BIGINT) FROM c
UNION ALL SELECT 'existing_key', CAST(count(*) AS BIGINT) FROM c WHERE employee_id IN (SELECT employee_id FROM staff_master)
UNION ALL SELECT 'too_long', CAST(count_if(coalesce(length(employee_id) > 10 OR length(full_name) > 100
  OR length(job_title) > 100 OR length(business_unit) > 100 OR length(department) > 50 OR length(ethnicity) > 50
  OR length(country) > 50 OR length(city) > 50 OR length(gender) > 20, false)) AS BIGINT) FROM c
"""

VERIFY_STAGING_SQL = f"""
WITH n AS ({NULL_PROFILE_SQL})
{" UNION ALL ".join(f"SELECT '{c}_nulls' AS " + '"check"' + f", {c}_nulls AS violations FROM n" for c in schemas.RECORD_COLUMNS)}
UNION ALL SELECT 'duplicate_keys', CAST(count(*) AS BIGINT) FROM ({DUPLICATE_KEYS_SQL})
UNION ALL SELECT 'age_outliers', CAST(count(*) AS BIGINT) FROM ({AGE_OUTLIERS_SQL})
UNION ALL SELECT 'salary_outliers', CAST(count(*) AS BIGINT) FROM ({SALARY_OUTLIERS_SQL})
UNION ALL SELECT 'invalid_date_formats', CAST(count(*) AS BIGINT) FROM ({INVALID_DATE_FORMATS_SQL})
"""

_FIRST_ROWS = """
SELECT * FROM staff_export WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY received_at, source_file, line_no) = 1
"""

STREAMING_FIRST_SEEN_SQL = f"SELECT employee_id, source_file, line_no, received_at FROM ({_FIRST_ROWS})"

STREAMING_MONTHLY_HIRES_SQL = f"""
SELECT CAST(date_trunc('month', {_PARSE.format(c="hire_date")}) AS DATE) AS month, CAST(count(*) AS BIGINT) AS new_hires
FROM ({_FIRST_ROWS}) WHERE hire_date IS NOT NULL GROUP BY 1
"""

STREAMING_QUALITY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if(employee_id IS NULL) AS BIGINT) AS null_ids,
       CAST(count_if(age < 18 OR age > 65) AS BIGINT) AS age_outliers,
       CAST(count_if(annual_salary IS NULL) AS BIGINT) AS null_salaries
FROM staff_export GROUP BY 1
"""

_MIDDLE = "CAST(round_even(median(s.{c}), 0) AS INTEGER)"

STREAMING_MEDIANS_SQL = f"""
WITH s AS (SELECT received_at AS t, age, {_DIGITS.format(c="annual_salary")} AS salary,
                  {_DIGITS.format(c="bonus_percent")} AS bonus, {_PARSE.format(c="hire_date")} AS hired FROM staff_export)
SELECT a.t, count(*) AS rows_so_far, {_MIDDLE.format(c="age")} AS age_median, {_MIDDLE.format(c="salary")} AS salary_median,
       {_MIDDLE.format(c="bonus")} AS bonus_median,
       CAST(list_sort(list(s.hired) FILTER (s.hired IS NOT NULL))[count(s.hired) // 2 + 1] AS DATE) AS hire_date_median
FROM (SELECT DISTINCT t FROM s) a JOIN s ON s.t <= a.t GROUP BY a.t
"""
