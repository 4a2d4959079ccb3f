"""Derived columns on clean employee rows: tenure, age group and salary band."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.binning import age_group, salary_band
from rowsmith.functions.dates import whole_years


def _as_of_col(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, str) else as_of.isoformat()).cast("date")


def add_tenure(df: DataFrame, start: str = "hire_date", end: str = "exit_date",
               as_of: dt.date | str | Column | None = None, name: str = "tenure") -> DataFrame:
    """Whole years of service from ``start`` to ``end``, or to ``as_of`` (default today) when ``end`` is null.

    Never clamped: an exit before the hire gives a negative tenure. A null start gives null.
    """
    return df.withColumn(name, whole_years(F.col(start), F.coalesce(F.col(end), _as_of_col(as_of))))


def add_age_group(df: DataFrame, col: str = "age", name: str = "age_group") -> DataFrame:
    """'18-25' ... '56-65' for ages in range (ends included), '65+' for anything else, null included."""
    return df.withColumn(name, age_group(F.col(col)))


def add_salary_band(df: DataFrame, col: str = "annual_salary", name: str = "salary_band") -> DataFrame:
    """'<50K', '50K-100K', '100K-150K', and '>150K' for anything above or missing."""
    return df.withColumn(name, salary_band(F.col(col)))


def employee_features(df: DataFrame, as_of: dt.date | str | Column | None = None) -> DataFrame:
    """Add tenure, age group and salary band in one projection."""
    return df.withColumns({
        "tenure": whole_years(F.col("hire_date"), F.coalesce(F.col("exit_date"), _as_of_col(as_of))),
        "age_group": age_group(F.col("age")),
        "salary_band": salary_band(F.col("annual_salary")),
    })
