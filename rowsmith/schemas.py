"""Declared schemas and the constants of the employee data model.

Staged rows keep every value as loosely typed text (only ``age`` is an integer),
production rows are fully typed. Text columns carry their declared maximum width
in the field metadata under ``max_length``, because Spark's ``StringType`` has no
width of its own.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 14 record columns, in file order.
RECORD_COLUMNS = [
    "employee_id",
    "full_name",
    "job_title",
    "department",
    "business_unit",
    "gender",
    "ethnicity",
    "age",
    "hire_date",
    "annual_salary",
    "bonus_percent",
    "country",
    "city",
    "exit_date",
]

# Columns that describe where a staged row came from.
POSITION_COLUMNS = ["source_file", "line_no"]

# Declared staging widths (text columns); age is an integer.
STAGING_WIDTHS = {
    "employee_id": 20,
    "full_name": 100,
    "job_title": 100,
    "department": 50,
    "business_unit": 100,
    "gender": 20,
    "ethnicity": 50,
    "hire_date": 20,
    "annual_salary": 20,
    "bonus_percent": 20,
    "country": 50,
    "city": 50,
    "exit_date": 20,
}

# Declared production widths of the text columns.
PRODUCTION_WIDTHS = {
    "employee_id": 10,
    "full_name": 100,
    "job_title": 100,
    "department": 50,
    "business_unit": 100,
    "gender": 20,
    "ethnicity": 50,
    "country": 50,
    "city": 50,
}

# Widths applied when cutting cleaned text to fit production (the key is never cut;
# a too-long key is a constraint violation instead). Salary and bonus digits are
# cut as text, as the original load statement does.
TRUNCATE_WIDTHS = {
    "full_name": 100,
    "job_title": 100,
    "business_unit": 100,
    "department": 50,
    "ethnicity": 50,
    "country": 50,
    "city": 50,
    "gender": 20,
    "annual_salary": 20,
    "bonus_percent": 10,
}

# Text defaults for missing values: a missing name is 'Unknown', other
# descriptive text is 'Not Specified'.
TEXT_DEFAULTS = {
    "full_name": "Unknown",
    "job_title": "Not Specified",
    "department": "Not Specified",
    "business_unit": "Not Specified",
    "gender": "Not Specified",
    "ethnicity": "Not Specified",
    "country": "Not Specified",
    "city": "Not Specified",
}

# The eight descriptive text columns that are trimmed and title-cased.
DESCRIPTIVE_COLUMNS = list(TEXT_DEFAULTS)

NUMERIC_TEXT_COLUMNS = ["annual_salary", "bonus_percent"]
DATE_COLUMNS = ["hire_date", "exit_date"]
MEDIAN_COLUMNS = ["age", "annual_salary", "bonus_percent"]

# Valid ranges, ends included; values outside are outliers.
AGE_RANGE = (18, 65)
SALARY_RANGE = (20000, 200000)

# Age groups: inclusive bounds and their labels; any other age (including
# missing ones) is labelled '65+'.
AGE_GROUPS = [(18, 25, "18-25"), (26, 35, "26-35"), (36, 45, "36-45"), (46, 55, "46-55"), (56, 65, "56-65")]
AGE_GROUP_OTHER = "65+"

# Salary bands: below 50000 is '<50K', 50000..100000 '50K-100K',
# 100001..150000 '100K-150K', anything else (including missing) '>150K'.
SALARY_BANDS = [(None, 49999, "<50K"), (50000, 100000, "50K-100K"), (100001, 150000, "100K-150K")]
SALARY_BAND_OTHER = ">150K"

ID_PREFIX = "E"
ID_MIN_DIGITS = 5


def _text(name: str, width: int | None) -> StructField:
    meta = {"max_length": width} if width is not None else {}
    return StructField(name, StringType(), True, meta)


def _staging_field(name: str) -> StructField:
    if name == "age":
        return StructField("age", IntegerType(), True)
    return _text(name, STAGING_WIDTHS[name])


def _production_field(name: str) -> StructField:
    if name in ("age", "annual_salary", "bonus_percent"):
        return StructField(name, IntegerType(), True)
    if name in DATE_COLUMNS:
        return StructField(name, DateType(), True)
    return _text(name, PRODUCTION_WIDTHS[name])


STAGING_SCHEMA = StructType([_staging_field(c) for c in RECORD_COLUMNS])
PRODUCTION_SCHEMA = StructType([_production_field(c) for c in RECORD_COLUMNS])

# Staged rows as they are kept after loading: position, record, export times.
STAGED_TABLE_SCHEMA = StructType(
    [StructField("source_file", StringType(), False), StructField("line_no", LongType(), False)]
    + list(STAGING_SCHEMA.fields)
    + [StructField("exported_at", TimestampType(), True), StructField("received_at", TimestampType(), True)]
)

# Staged rows as produced by parsing landed files: position plus record.
PARSED_SCHEMA = StructType(
    [StructField("source_file", StringType(), False), StructField("line_no", LongType(), False)]
    + list(STAGING_SCHEMA.fields)
)

MASTER_SCHEMA = StructType(list(PRODUCTION_SCHEMA.fields) + [StructField("loaded_at", TimestampType(), True)])

FEATURE_COLUMNS = ["tenure", "age_group", "salary_band"]
