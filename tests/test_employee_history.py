"""Dated versions of employees and recovered ids, against rows written by hand and a direct search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from helpers import RECORD_DDL
from rowsmith import schemas
from rowsmith.operators.identity import recover_missing_ids

DDL = f"source_file string, line_no bigint, {RECORD_DDL}, exported_at timestamp"


def month(k: int) -> dt.datetime:
    return dt.datetime(2025, k, 1)


def staged(spark, rows):
    """Staged rows from (employee_id, month, {column: value}) in file order; the rest is null."""
    full = [("f", n, *[{"employee_id": i, **values}.get(c) for c in schemas.RECORD_COLUMNS], month(at))
            for n, (i, at, values) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, DDL)


def test_recovers_only_ids_that_one_person_can_have(spark):
    person = lambda name, hired: {"full_name": name, "hire_date": hired}
    rows = staged(spark, [
        ("E1", 1, person("ann lee", "1/2/2020")), ("E1", 2, person("ANN LEE ", "2020-01-02")),
        ("E2", 1, person("Bo Ek", "2020-01-02")), ("E3", 1, person("Bo Ek", "2020-01-02")),
        ("E4", 1, person("Unknown", "2020-01-02")), ("E5", 1, person(None, "2020-01-02")), ("E6", 1, person("Al Mo", None)),
        (None, 1, person(" Ann Lee", "01/02/2020")), (None, 1, person("Bo ek", "2020-01-02")), (None, 1, person("Cy Fox", "2019-05-05")),
        (None, 1, person("unknown", "2020-01-02")), (None, 1, person(None, "2020-01-02")), (None, 1, person("Al Mo", None)),
        (None, 1, person("No One", "2020-01-02")), (None, 1, person("", "2020-01-02"))])
    master = spark.createDataFrame(
        [("E1", "Ann Lee", dt.date(2020, 1, 2)), ("E9", "CY FOX", dt.date(2019, 5, 5)), ("E8", "", dt.date(2020, 1, 2))],
        "employee_id string, full_name string, hire_date date")
    got = {r.line_no: (r.employee_id, r.candidates) for r in recover_missing_ids(rows.unionByName(rows), master).collect()}
    assert got == {8: ("E1", 1), 9: (None, 2), 10: ("E9", 1), 11: (None, 0), 12: (None, 0), 13: (None, 0), 14: (None, 0), 15: (None, 0)}
