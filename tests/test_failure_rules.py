"""Unreadable values must stop the jobs that cover them, whatever columns a report needs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from rowsmith.operators.quality import salary_outliers, verify_staging
from rowsmith.operators.reports import monthly_hires, yearly_hires
from rowsmith.plans.employees import clean_employees


@pytest.fixture()
def staged(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/staff_export.parquet")


def _with_first(staged, column, value):
    return staged.withColumn(column, F.when(F.col("line_no") == staged.agg(F.min("line_no")).first()[0], value).otherwise(F.col(column)))


@pytest.mark.parametrize("report", [monthly_hires, yearly_hires])
def test_reports_fail_on_an_id_that_is_too_long(staged, report):
    with pytest.raises(Exception, match="employee_id"):
        report(clean_employees(_with_first(staged, "employee_id", "E1234567890"))).collect()
