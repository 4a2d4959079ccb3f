"""Exact medians and order statistics that stay distributed at any row count.

Spark's ``median`` keeps, per task, one count per distinct value and merges all
task buffers in a single final task: with many tasks and a column of many
distinct values, that task receives tasks x distinct-values entries. Here values
are first counted per (column, value) with a partial aggregate, and the exact
``percentile`` is then taken over those counts (its frequency argument), so the
final merge for a column sees each distinct value once.

The k-th smallest value (for upper medians) is found from the same counts with
the distributed running totals of ``rank_rows``, never a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.operators.ordering import rank_rows


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(name, value, w): how often each non-null value occurs in each column, values as doubles."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in cols]))
    return (df.select(pairs.alias("_p")).select("_p.*")
            .where(F.col("value").isNotNull())
            .groupBy("name", "value").agg(F.count(F.lit(1)).alias("w")))


def middle_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: per column ``<c>_median`` (exact, the mean of the two middle values when even) and
    ``<c>_upper`` (the value at zero-based position floor(n/2)); nulls when a column has no values.

    The upper median is the smallest value not below the median: for odd counts it
    is the median itself, for even counts the upper of the two middle values. Both
    come from the same per-value counts in one query; the per-column medians
    joined back are one row per column, a proven bound for the broadcast.
    """
    counts = value_counts(df, cols)
    medians = counts.groupBy("name").agg(F.expr("percentile(value, 0.5, w)").alias("m"))
    upper = (counts.join(F.broadcast(medians), "name").where(F.col("value") >= F.col("m"))
             .groupBy("name").agg(F.min("m").alias("m"), F.min("value").alias("u")))
    out = []
    for c in cols:
        out += [F.max(F.when(F.col("name") == c, F.col("m"))).alias(c + "_median"),
                F.max(F.when(F.col("name") == c, F.col("u"))).alias(c + "_upper")]
    return upper.agg(*out)


def exact_medians(df: DataFrame, cols: Sequence[str], suffix: str = "_median") -> DataFrame:
    """One row: each column's exact median (mean of the two middle values when even), null if no values."""
    counts = value_counts(df, cols)
    per_column = counts.groupBy("name").agg(F.expr("percentile(value, 0.5, w)").alias("m"))
    return per_column.agg(*[F.max(F.when(F.col("name") == c, F.col("m"))).alias(c + suffix) for c in cols])


def kth_smallest(df: DataFrame, col: str, position: Column, value_col: str = "value") -> DataFrame:
    """Zero or one row with column ``value_col``: the value at zero-based ``position`` in ascending order.

    ``position`` is an expression over ``n``, the number of non-null values. Values
    are counted per distinct value, the counts get running totals with the
    distributed ranking, and the value whose running total first passes the
    position is picked. Works for any orderable type, text in byte order included.
    """
    freq = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_w"))
    target = freq.agg(F.sum("_w").alias("n")).select(position.cast("long").alias("_k"))
    cum = rank_rows(freq, ["_v"], "_cum", weight="_w")
    hit = cum.crossJoin(F.broadcast(target)).where(
        (F.col("_cum") - F.col("_w") <= F.col("_k")) & (F.col("_k") < F.col("_cum")))
    return hit.select(F.col("_v").alias(value_col))
