"""Binning numbers into labelled ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith import schemas


def bucketize(c: Column, bins: Sequence[tuple[int | None, int | None, str]], default: str) -> Column:
    """Label ``c`` by the first ``(low, high, label)`` range holding it, ends included.

    A ``None`` bound is open. Values in no range, and nulls, get ``default``.
    """
    expr = None
    for low, high, label in bins:
        if low is None:
            cond = c <= high
        elif high is None:
            cond = c >= low
        else:
            cond = c.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def age_group(age: Column) -> Column:
    return bucketize(age, schemas.AGE_GROUPS, schemas.AGE_GROUP_OTHER)


def salary_band(salary: Column) -> Column:
    return bucketize(salary, schemas.SALARY_BANDS, schemas.SALARY_BAND_OTHER)
