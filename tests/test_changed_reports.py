"""Reports brought up to date group by group against full runs."""

from __future__ import annotations

import datetime as dt
import random

from helpers import bag
from rowsmith import schemas
from rowsmith.operators.features import add_tenure
from rowsmith.operators.reports import department_stats, monthly_hires, yearly_hires
from rowsmith.plans.changed_reports import read_reports, refresh_changed_reports


def _full(table):
    rows = add_tenure(table, as_of="2026-12-31")
    found = {("department_stats", r[0]): tuple(r)[1:] for r in department_stats(rows).collect()}
    for name, report in (("monthly_hires", monthly_hires), ("yearly_hires", yearly_hires)):
        found |= {(name, str(r[0])): (r[1], None, None, None) for r in report(rows).collect()}
    return found


def test_changed_groups_only_and_the_same_reports(spark, tmp_path):
    draw = random.Random(6)
    person = lambda: {"department": draw.choice(["A", "B", "C", "", None]), "age": draw.choice([None, 30, 40]), "annual_salary": draw.choice([None, 100, 300]),
                      "hire_date": draw.choice([None, dt.date(2020, 1, 5), dt.date(2020, 2, 5), dt.date(2021, 1, 5)])}
    people = {f"E{k}": person() for k in range(40)} | {"E40": {"department": "Gone"}, "E41": {"department": "Same", "age": 50}}
    table = lambda rows: spark.createDataFrame([tuple({"employee_id": i, **row}.get(c) for c in schemas.RECORD_COLUMNS) for i, row in rows.items()], schemas.PRODUCTION_SCHEMA)
    root, old = str(tmp_path / "reports"), table(people)
    for step in range(3):
        people |= {f"E{draw.randrange(45)}": person() for _ in range(2)} | ({"E40": {"department": "New"}} if step == 0 else {})
        new = table(people)
        before, after = _full(old), _full(new)
        got = {(r.report, r.group_value): r for r in refresh_changed_reports(old, new, root, "2026-12-31").collect()}
        assert got.keys() == {k for k in before.keys() | after.keys() if before.get(k) != after.get(k)} and len(got) < len(after)
        for k, r in got.items():
            assert r.status == ("new" if k not in before else "gone" if k not in after else "changed")
            assert (r.old_count, r.new_count) == (before.get(k, (0,))[0], after.get(k, (0,))[0])
            assert (r.avg_salary, r.median_age, r.avg_tenure) == after.get(k, (None,) * 4)[1:]
        assert bag(read_reports(spark, root).collect()) == bag([k + v for k, v in after.items()])
        old = new
