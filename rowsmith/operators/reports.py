"""Reports over clean (and featured) employee rows.

All reports are grouped aggregates with partial aggregation before the shuffle,
so their cost is one pass over the rows plus a shuffle of per-task partial
results. Exact medians keep one count per distinct value (ages, whole-dollar
salaries) per group; approximate quantiles use Spark's bounded-error sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.binning import age_group, salary_band
from rowsmith.functions.dates import utc_date, whole_years


def department_stats(df: DataFrame, by: str = "department") -> DataFrame:
    """Headcount, mean salary, median age and mean tenure per department, former staff included."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.avg("annual_salary").cast("double").alias("avg_salary"),
        F.median("age").cast("double").alias("median_age"),
        F.avg("tenure").cast("double").alias("avg_tenure"),
    )


def department_stats_rollup(df: DataFrame) -> DataFrame:
    """Department statistics per (country, department), per country, and overall, in one aggregate.

    ``rollup`` expands each row three times before the partial aggregate, so the
    shuffle still carries only per-task partial results.
    """
    stats = df.rollup("country", "department").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("employee_count"),
        F.avg("annual_salary").cast("double").alias("avg_salary"),
        F.median("age").cast("double").alias("median_age"),
        F.avg("tenure").cast("double").alias("avg_tenure"),
    )
    level = F.when(F.col("_gid") == 0, "department").when(F.col("_gid") == 1, "country").otherwise("all")
    return stats.select(level.alias("level"), "country", "department", "employee_count", "avg_salary",
                        "median_age", "avg_tenure")


def _counts_by_period(df: DataFrame, col: str, unit: str, name: str, count_name: str) -> DataFrame:
    # The result has one row per calendar period, so after the parallel aggregate it
    # is sorted in a single partition: no sampling job for a range-partitioned sort.
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.trunc(col, unit).alias(name))
            .agg(F.count(F.lit(1)).alias(count_name))
            .repartition(1)
            .sortWithinPartitions(name))


def monthly_hires(df: DataFrame, col: str = "hire_date") -> DataFrame:
    """Hires per calendar month (first day of the month), ascending; empty months absent."""
    return _counts_by_period(df, col, "month", "month", "hires")


def yearly_hires(df: DataFrame, col: str = "hire_date") -> DataFrame:
    """Hires per calendar year (1 January as a date), ascending; empty years absent."""
    return _counts_by_period(df, col, "year", "year", "hires")


def monthly_exits(df: DataFrame, col: str = "exit_date") -> DataFrame:
    """Exits per calendar month, ascending; rows still employed are not counted."""
    return _counts_by_period(df, col, "month", "month", "exits")


def hires_by_unit_year(df: DataFrame) -> DataFrame:
    """Hires per business unit and calendar year (an int)."""
    return (df.where(F.col("hire_date").isNotNull())
            .groupBy("business_unit", F.year("hire_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("hires")))


def attrition_by_department(df: DataFrame) -> DataFrame:
    """Employees, leavers (an exit date is set) and their share per department."""
    return (df.groupBy("department")
            .agg(F.count(F.lit(1)).alias("employees"), F.count("exit_date").alias("leavers"))
            .withColumn("attrition_rate", F.col("leavers") / F.col("employees")))


def tenure_by_department(df: DataFrame) -> DataFrame:
    """Row counts per (department, whole-year tenure), null tenure as its own value."""
    return df.groupBy("department", "tenure").agg(F.count(F.lit(1)).alias("employees"))


def salary_band_by_department(df: DataFrame) -> DataFrame:
    """Row counts per (department, salary band) pair that occurs."""
    band = F.col("salary_band") if "salary_band" in df.columns else salary_band(F.col("annual_salary"))
    return df.groupBy("department", band.alias("salary_band")).agg(F.count(F.lit(1)).alias("employees"))


def age_group_counts(df: DataFrame) -> DataFrame:
    """Employees and those still employed per age group."""
    group = F.col("age_group") if "age_group" in df.columns else age_group(F.col("age"))
    return (df.groupBy(group.alias("age_group"))
            .agg(F.count(F.lit(1)).alias("employees"), F.count_if(F.col("exit_date").isNull()).alias("current")))


def headcount_by_month(df: DataFrame, first_month: dt.date | str, last_month: dt.date | str) -> DataFrame:
    """Month-end headcount, hires and exits for every month from ``first_month`` to ``last_month``.

    Headcount at month end E counts rows hired on or before E and not gone by E
    (exit null or after E). That equals the running count of hires up to E minus
    the running count of rows whose later of hire and exit date is on or before E,
    so each row is counted once per event month, never once per calendar month:
    the rows are reduced to a few counts per month, and only those are expanded.
    """
    first = F.trunc(F.lit(str(first_month)).cast("date"), "month")
    last = F.trunc(F.lit(str(last_month)).cast("date"), "month")
    hire_m = F.trunc("hire_date", "month")
    exit_m = F.trunc("exit_date", "month")
    gone_m = F.when(F.col("hire_date").isNotNull() & F.col("exit_date").isNotNull(),
                    F.trunc(F.greatest("hire_date", "exit_date"), "month"))

    def clamp(m):
        # Events before the period all land on its first month, so running totals start right.
        return F.when(m < first, first).otherwise(m)

    def event(m, hired_in, left_in, joins, goes):
        return F.struct(m.alias("m"), F.lit(hired_in).alias("hired_in"), F.lit(left_in).alias("left_in"),
                        F.lit(joins).alias("joins"), F.lit(goes).alias("goes"))

    events = (df.select(F.explode(F.array(
        event(hire_m, 1, 0, 0, 0), event(exit_m, 0, 1, 0, 0),
        event(clamp(hire_m), 0, 0, 1, 0), event(clamp(gone_m), 0, 0, 0, 1))).alias("e"))
        .select("e.*").where(F.col("m").isNotNull() & (F.col("m") <= last)))
    per_month = events.groupBy("m").agg(
        F.sum("hired_in").alias("hires"), F.sum("left_in").alias("exits"),
        F.sum("joins").alias("joins"), F.sum("goes").alias("goes"))
    months = df.sparkSession.range(1).select(
        F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    # Event months are clamped into the period, so per_month has at most one row per
    # month of the period: a proven bound for the broadcast. The window runs over the
    # calendar alone.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    joined = months.join(F.broadcast(per_month), months["month"] == per_month["m"], "left")
    return joined.select(
        "month",
        (F.sum(F.coalesce("joins", F.lit(0))).over(running)
         - F.sum(F.coalesce("goes", F.lit(0))).over(running)).cast("long").alias("headcount"),
        F.coalesce("hires", F.lit(0)).cast("long").alias("hires"),
        F.coalesce("exits", F.lit(0)).cast("long").alias("exits"),
    )


def net_change_by_year(df: DataFrame) -> DataFrame:
    """Per calendar year: hires, exits and their difference, for years with either.

    Each row gives at most two events (its hire year and its exit year), reduced
    by a partial aggregate; years without events are absent.
    """
    events = df.select(F.explode(F.array(
        F.struct(F.year("hire_date").alias("year"), F.lit(1).alias("h"), F.lit(0).alias("x")),
        F.struct(F.year("exit_date").alias("year"), F.lit(0).alias("h"), F.lit(1).alias("x")),
    )).alias("e")).select("e.*").where(F.col("year").isNotNull())
    return (events.groupBy("year").agg(F.sum("h").cast("long").alias("hires"), F.sum("x").cast("long").alias("exits"))
            .withColumn("net_change", F.col("hires") - F.col("exits")))


def headcount_by_department_month(df: DataFrame, first_month: dt.date | str, last_month: dt.date | str) -> DataFrame:
    """Month-end headcount of every department for every month of the period, months without staff included.

    Rows are reduced to one change per department and month before the months are laid out, so a
    department's list of changes is never longer than the period.
    """
    first = F.trunc(F.lit(str(first_month)).cast("date"), "month")
    last = F.trunc(F.lit(str(last_month)).cast("date"), "month")
    joins = F.greatest(F.trunc("hire_date", "month"), first)
    goes = F.when(F.col("exit_date").isNotNull(), F.greatest(joins, F.trunc("exit_date", "month")))
    changes = (df.select("department", F.explode(F.array(
        F.struct(F.when(F.col("hire_date").isNotNull(), joins).alias("m"), F.lit(1).alias("n")),
        F.struct(F.when(F.col("hire_date").isNotNull(), goes).alias("m"), F.lit(-1).alias("n")))).alias("e"))
        # Later months and missing dates change nothing, but their departments still count.
        .select("department", F.when(F.col("e.m") <= last, F.col("e.m")).alias("m"), "e.n")
        .groupBy("department", "m").agg(F.sum("n").alias("n")))
    listed = changes.groupBy("department").agg(F.collect_list(F.struct("m", "n")).alias("changes"))
    months = listed.withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    return months.select("department", "month", F.aggregate(
        "changes", F.lit(0).cast("long"),
        lambda total, e: total + F.when(e["m"] <= F.col("month"), e["n"]).otherwise(F.lit(0))).alias("headcount"))


def retention_by_hire_year(df: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Per hiring year, how many people stayed at least 1, 2, ... full years, as far as all of them could have.

    People still employed count as staying. ``as_of`` is the reporting day (default today).
    """
    today = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    served = (df.where(F.col("hire_date").isNotNull())
              .groupBy(F.year("hire_date").alias("hire_year"), whole_years(F.col("hire_date"), F.col("exit_date")).alias("served"))
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("possible", whole_years(F.make_date("hire_year", F.lit(12), F.lit(31)), today)))
    stays = F.col("served").isNull() | (F.col("served") >= F.col("years"))
    return (served.where("possible >= 1").withColumn("years", F.explode(F.sequence(F.lit(1), F.col("possible"))))
            .groupBy("hire_year", "years")
            .agg(F.sum("n").alias("hired"), F.sum(F.when(stays, F.col("n")).otherwise(F.lit(0))).alias("stayed"))
            .withColumn("retention", F.col("stayed") / F.col("hired")))


def pay_gap_by_job_title(df: DataFrame) -> DataFrame:
    """Median salary of each gender within a job title, and its ratio to the median of the whole title."""
    medians = df.rollup("job_title", "gender").agg(
        F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("employees"),
        F.median("annual_salary").cast("double").alias("median_salary"))
    # One row per gender and one for the title: the window sees only these.
    title = F.max(F.when(F.col("_level") == 1, F.col("median_salary"))).over(Window.partitionBy("job_title"))
    return (medians.where("_level < 3").withColumn("_title", title).where("_level = 0")
            .select("job_title", "gender", "employees", "median_salary",
                    F.try_divide("median_salary", "_title").alias("ratio_to_title")))


# --- approximate statistics ------------------------------------------------------------

def approx_department_median_salary(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact headcount and an approximate median salary per department.

    ``percentile_approx`` returns a salary that occurs, within about n/accuracy
    ranks of the true median, from a sketch of bounded size per group.
    """
    return df.groupBy("department").agg(
        F.count(F.lit(1)).alias("employees"),
        F.percentile_approx("annual_salary", 0.5, accuracy).cast("int").alias("approx_median_salary"),
    )


SALARY_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_salary_quantiles(df: DataFrame, quantiles=SALARY_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate salary quantiles (one row per q, null salaries when there are none) from one sketch."""
    values = df.agg(F.percentile_approx("annual_salary", list(quantiles), accuracy).alias("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return values.select(F.posexplode(qs).alias("i", "q"), "v").select(
        "q", F.get(F.col("v"), F.col("i")).cast("int").alias("salary"))


def approx_distinct_employees(staged: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct employee ids per calendar month of the export time (UTC), by HyperLogLog++."""
    month = F.trunc(utc_date(F.col("exported_at")), "month")
    return (staged.groupBy(month.alias("month"))
            .agg(F.approx_count_distinct("employee_id", rsd).cast("double").alias("distinct_ids")))
