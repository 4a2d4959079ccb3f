"""Keeping stored department and hiring reports up to date when the production table changes.

The rows that differ between two versions of the table name the groups that can have changed. Only these are computed
again, and only those whose figures differ are written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith.operators.features import add_tenure
from rowsmith.operators.sizing import broadcast_if_small
from rowsmith.sources.tables import KEY
from rowsmith.sources.versions import current_version_path, merge_version, read_version
from rowsmith.workdir import materialize, release

DEPARTMENTS, MONTHS, YEARS = "department_stats", "monthly_hires", "yearly_hires"

_TOTALS = ["salary_sum", "salaries", "tenure_sum", "tenures"]
# Sums are stored beside the means, since only they tell whether a mean is still exactly the same.
GROUPS_SCHEMA = T.StructType([T.StructField("group_key", T.StringType()), T.StructField("report", T.StringType()), T.StructField("group_value", T.StringType()),
                              T.StructField("count", T.LongType()), T.StructField("median_age", T.DoubleType())]
                             + [T.StructField(name, T.LongType()) for name in _TOTALS])
# Most changed groups that are broadcast; more are joined by a shuffle.
GROUP_BROADCAST_ROWS = 100_000


def _groups_of_row() -> Column:
    """The groups that an employee counts in: the department and, with a hire date, the month and the year."""
    group = lambda report, value: F.struct(F.lit(report).alias("report"), value.alias("group_value"))
    hired = lambda report, unit: F.when(F.col("hire_date").isNotNull(), group(report, F.trunc("hire_date", unit).cast("string")))
    return F.array_compact(F.array(group(DEPARTMENTS, F.col("department")), hired(MONTHS, "month"), hired(YEARS, "year")))


def _by_group(employees: DataFrame) -> DataFrame:
    rows = employees.select("age", "annual_salary", "tenure", F.explode(_groups_of_row()).alias("_g")).select("*", "_g.*").drop("_g")
    # JSON leaves a missing department out, so its key differs from that of an empty one.
    return rows.withColumn("group_key", F.to_json(F.struct("report", "group_value")))


def _figures(rows: DataFrame) -> DataFrame:
    of_department = lambda column: F.when(F.col("report") == DEPARTMENTS, F.col(column)).cast("long")
    return rows.groupBy("group_key", "report", "group_value").agg(
        F.count("*").alias("count"), F.median(of_department("age")).cast("double").alias("median_age"),
        *[f(of_department(c)).alias(name) for name, f, c in zip(_TOTALS, (F.sum, F.count) * 2, ("annual_salary",) * 2 + ("tenure",) * 2)])


def _replace_groups(old: DataFrame, changes: DataFrame) -> DataFrame:
    names = GROUPS_SCHEMA.fieldNames()
    return old.join(changes.select("group_key"), "group_key", "left_anti").unionByName(changes.where("status != 'gone'").select(*names))


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(count))


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stored reports: report, group_value, count and, for departments, avg_salary, median_age and avg_tenure."""
    return read_version(spark, root, GROUPS_SCHEMA).select(
        "report", "group_value", "count", _mean("salary_sum", "salaries").alias("avg_salary"), "median_age", _mean("tenure_sum", "tenures").alias("avg_tenure"))


def refresh_changed_reports(old: DataFrame, new: DataFrame, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Bring the reports under ``root`` from the table ``old`` to ``new``; returns a row per group that changed.

    If nothing is stored yet, the reports of ``old`` are stored first. Both tables have one row per employee_id and are
    reported on as they are, with ``as_of`` (today by default) as the reporting day. ``status`` is 'new', 'gone' or
    'changed'; means are compared by their sums and counts, without rounding.
    """
    spark = old.sparkSession
    old, new = add_tenure(old, as_of=as_of), add_tenure(new, as_of=as_of)
    if current_version_path(spark, root) is None:
        first = materialize(_figures(_by_group(old)).withColumn("status", F.lit("new")))
        merge_version(first, root, GROUPS_SCHEMA, "group_key", _replace_groups)
        release(first)

    reported = F.struct("department", "hire_date", "annual_salary", "age", "tenure")
    both = old.select(KEY, reported.alias("a")).join(new.select(KEY, reported.alias("b")), KEY, "full").where(~F.col("a").eqNullSafe(F.col("b")))
    sides = [both.where(f"{side} is not null").select(f"{side}.*") for side in "ab"]
    touched = materialize(_by_group(sides[0].unionByName(sides[1])).select("group_key").distinct())
    few = broadcast_if_small(touched, GROUP_BROADCAST_ROWS)

    before = read_version(spark, root, GROUPS_SCHEMA).join(few, "group_key", "left_semi")
    after = _figures(_by_group(new).join(few, "group_key", "left_semi"))
    pairs = before.select("group_key", F.struct(*before.columns).alias("a")).join(after.select("group_key", F.struct(*after.columns).alias("b")), "group_key", "full")
    same_mean = lambda total, count: (F.col(f"a.{count}") == 0) & (F.col(f"b.{count}") == 0) | (
        F.col(f"a.{total}").cast("decimal(38,0)") * F.col(f"b.{count}") == F.col(f"b.{total}").cast("decimal(38,0)") * F.col(f"a.{count}")) & (F.col(f"a.{count}") > 0) & (F.col(f"b.{count}") > 0)
    same = ((F.col("a.count") == F.col("b.count")) & F.col("a.median_age").eqNullSafe(F.col("b.median_age"))
            & F.coalesce(same_mean("salary_sum", "salaries") & same_mean("tenure_sum", "tenures"), F.lit(False)))
    status = F.when(F.col("a").isNull(), "new").when(F.col("b").isNull(), "gone").when(~same, "changed")
    changes = materialize(pairs.select(
        "group_key", *[F.coalesce(f"b.{c}", f"a.{c}").alias(c) for c in ("report", "group_value")],
        *[F.col(f"b.{c}").alias(c) for c in ("count", "median_age", *_TOTALS)], status.alias("status"), F.col("a.count").alias("old_count")).where("status is not null"))
    release(touched)
    merge_version(changes, root, GROUPS_SCHEMA, "group_key", _replace_groups)
    return changes.select(
        "report", "group_value", "status", *[F.coalesce(c, F.lit(0)).alias(n) for c, n in (("old_count", "old_count"), ("count", "new_count"))],
        _mean("salary_sum", "salaries").alias("avg_salary"), "median_age", _mean("tenure_sum", "tenures").alias("avg_tenure"))
