"""End-to-end runs: landed export lines, or a folder of CSV files, to staged, clean and featured tables and the reports.

Each stage writes its table under ``out_root`` and the next stage reads it back,
so every stage starts from a short, already materialised input, and a run that
stops midway can simply be started again: every output is overwritten whole,
never appended, so no row is ever doubled.

Outputs under ``out_root``: ``records`` (partitions ``outcome=staged`` and
``outcome=quarantine``), ``employees``, ``features``, ``department_stats``,
``monthly_hires`` and ``yearly_hires``.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession

from rowsmith import schemas
from rowsmith.operators.features import employee_features
from rowsmith.operators.reports import department_stats, monthly_hires, yearly_hires
from rowsmith.plans.employees import clean_employees
from rowsmith.sources.csv_files import read_lines
from rowsmith.sources.export_lines import RECORDS_SCHEMA, export_records, staged_part
from rowsmith.sources.tables import load_employees, write_table
from rowsmith.workdir import scratch_tables


def refresh_reports(lines: DataFrame, out_root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Run the whole job from export lines; returns the department statistics as written."""
    write_reports(lines, out_root, as_of)
    return lines.sparkSession.read.parquet(posixpath.join(out_root, "department_stats"))


def csv_to_reports(spark: SparkSession, folder: str, out_root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Run the whole job from the CSV files in ``folder``; returns the employees with their features as written.

    ``as_of`` is the reporting day, today by default. Only the tables under ``out_root`` stay.
    """
    with scratch_tables(spark):
        write_reports(read_lines(spark, folder), out_root, as_of)
    return spark.read.parquet(posixpath.join(out_root, "features"))


def write_reports(lines: DataFrame, out_root: str, as_of: dt.date | str | None = None) -> None:
    """Write all tables and reports made from ``lines``."""
    spark = lines.sparkSession

    def path(name: str) -> str:
        return posixpath.join(out_root, name)

    # One pass over the lines writes staged rows and quarantined records as two partitions.
    export_records(lines).write.mode("overwrite").partitionBy("outcome").parquet(path("records"))
    records = spark.read.schema(RECORDS_SCHEMA).parquet(path("records"))
    staged = staged_part(records)
    with scratch_tables(spark):
        load_employees(clean_employees(staged), path("employees"))

    employees = spark.read.schema(schemas.PRODUCTION_SCHEMA).parquet(path("employees"))
    write_table(employee_features(employees, as_of), path("features"))

    features = spark.read.parquet(path("features"))
    write_table(department_stats(features), path("department_stats"), key=None)
    # The trend tables have one row per month or year: one ordered file each.
    write_table(monthly_hires(features).coalesce(1), path("monthly_hires"), key=None)
    write_table(yearly_hires(features).coalesce(1), path("yearly_hires"), key=None)
