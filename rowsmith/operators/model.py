"""Learning missing salaries from job title, department, business unit and country.

The model is a back-off table of group medians: for a row, the prediction is the
median training salary of the most specific group (title, department, unit,
country), then coarser groups, that has at least ``min_support`` training rows,
and finally the overall median. Medians minimise absolute error. Training reads
the rows once, counting each salary per finest group; every level's table is an
aggregate of those counts. Prediction is a handful of joins against per-group
tables (one row per group, which adaptive execution broadcasts when their
measured size is small).

Training rows are those with a salary whose hash of (source_file, line_no) falls
outside a fixed 20% holdout; the holdout measures the model against the plain
median.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.numbers import round_half_even
from rowsmith.operators.cleaning import median_stats
from rowsmith.workdir import materialize
from rowsmith.functions.text import title_case, trim_spaces

FEATURES = ["job_title", "department", "business_unit", "country"]
# Groups from most to least specific; the empty group is the overall median.
LEVELS = [
    ["job_title", "department", "business_unit", "country"],
    ["job_title", "department", "business_unit"],
    ["job_title", "department"],
    ["job_title", "country"],
    ["job_title"],
    ["department"],
    [],
]
HOLDOUT_PERCENT = 20


def in_holdout(position: Sequence[str] = ("source_file", "line_no")) -> Column:
    """True for the fixed 20% of rows, by a hash of their position, kept out of training."""
    return F.pmod(F.xxhash64(*position), F.lit(100)) < HOLDOUT_PERCENT


def _features(df: DataFrame) -> DataFrame:
    return df.withColumns({c: title_case(trim_spaces(F.col(c))) for c in FEATURES})


def fit_salary_model(train: DataFrame, target: str = "annual_salary", min_support: int = 5) -> list[DataFrame]:
    """One table per level: group columns, ``_median_<i>`` and ``_n_<i>`` (groups with enough rows only)."""
    rows = _features(train).where(F.col(target).isNotNull())
    # One pass over the training rows: how often each salary occurs per finest group.
    # Every level below is an aggregate of this (much smaller) table, written once.
    finest = materialize(rows.groupBy(*FEATURES, target).agg(F.count(F.lit(1)).alias("_w")))
    tables = []
    for i, cols in enumerate(LEVELS):
        # Exact group medians over (group, salary) counts: each merge sees distinct salaries only.
        counts = finest.groupBy(*cols, target).agg(F.sum("_w").alias("_w"))
        agg = [F.expr(f"percentile(`{target}`, 0.5, _w)").alias(f"_median_{i}"), F.sum("_w").alias(f"_n_{i}")]
        grouped = counts.groupBy(*cols).agg(*agg) if cols else counts.agg(*agg)
        tables.append(grouped.where(F.col(f"_n_{i}") >= (min_support if cols else 1)))
    return tables


def predict_salary(rows: DataFrame, model: list[DataFrame], name: str = "predicted_salary") -> DataFrame:
    """Add ``name``: the median of the most specific supported group, rounded half-to-even."""
    out = rows.withColumns({f"_f_{c}": title_case(trim_spaces(F.col(c))) for c in FEATURES})
    for i, (cols, table) in enumerate(zip(LEVELS, model)):
        renamed = table.select(*[F.col(c).alias(f"_f_{c}") for c in cols], f"_median_{i}")
        if cols:
            out = out.join(renamed, [f"_f_{c}" for c in cols], "left")
        else:
            out = out.crossJoin(F.broadcast(renamed))
    pick = F.coalesce(*[F.col(f"_median_{i}") for i in range(len(LEVELS))])
    return out.withColumn(name, round_half_even(pick)).drop(
        *[f"_median_{i}" for i in range(len(LEVELS))], *[f"_f_{c}" for c in FEATURES])


def salary_imputation_model(rows: DataFrame, position: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Predicted salaries for rows without one: (position..., predicted_salary), trained outside the holdout."""
    train = rows.where(F.col("annual_salary").isNotNull() & ~in_holdout(position))
    model = fit_salary_model(train)
    missing = rows.where(F.col("annual_salary").isNull())
    return predict_salary(missing, model).select(*position, "predicted_salary")


def evaluate_salary_model(rows: DataFrame, position: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Holdout mean absolute error of the model and of the plain training median (one row)."""
    known = rows.where(F.col("annual_salary").isNotNull())
    train = known.where(~in_holdout(position))
    test = known.where(in_holdout(position))
    predicted = predict_salary(test, fit_salary_model(train))
    baseline = median_stats(train, ["annual_salary"], "_base").withColumnRenamed("annual_salary_base", "_base")
    scored = predicted.crossJoin(F.broadcast(baseline))
    return scored.agg(
        F.avg(F.abs(F.col("predicted_salary") - F.col("annual_salary"))).alias("model_mae"),
        F.avg(F.abs(F.col("_base") - F.col("annual_salary"))).alias("median_mae"),
        F.count(F.lit(1)).alias("holdout_rows"),
    )
