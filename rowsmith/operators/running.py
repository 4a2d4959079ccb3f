"""Medians as they stood at many points in time, from one set of value counts.

Sorting all earlier values again for each time would cost times x values. Instead all times are answered together: a
value is four bytes, and each step finds the next byte of every median from running counts per byte. A step shuffles the
counts once, and no task needs more than the counts of one byte value over time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOWEST = -(1 << 31)  # values are ints; counted from here, none is negative


def running_middles(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """(time, name, n, low, high): the middle values of each column over everything up to and including each time.

    ``counts`` (name, time, value, w) says how often an int value came at a time; rows without a time come before all
    others. ``low`` and ``high`` are the two middle values of an even number ``n`` of values, and equal for an odd one.
    Every time has a row for each of ``names``; without values so far ``n`` is 0 and both are null.
    """
    times = counts.where("time is not null").select(F.explode(F.array(*map(F.lit, names))).alias("name"), "time", F.lit(0).alias("w"))
    per_time = counts.select("name", "time", "w").unionByName(times).groupBy("name", "time").agg(F.sum("w").alias("w"))
    sizes = per_time.select("name", "time", F.sum("w").over(Window.partitionBy("name").orderBy("time")).alias("n")).where("time is not null")
    sides = F.posexplode(F.array(F.expr("(n - 1) div 2"), F.expr("n div 2"))).alias("side", "rank")
    found = sizes.where("n > 0").select("name", "time", "n", sides).withColumn("start", F.lit(0).cast("long"))
    placed = counts.withColumn("value", F.col("value").cast("long") - _LOWEST)
    for shift in (24, 16, 8, 0):
        found = _next_byte(placed, found, shift)
    side = lambda k: F.max(F.when(F.col("side") == k, F.col("start") + _LOWEST)).cast("int")
    middles = found.groupBy("time", "name", "n").agg(side(0).alias("low"), side(1).alias("high"))
    return middles.unionByName(sizes.where("n = 0"), allowMissingColumns=True)


def _next_byte(placed: DataFrame, found: DataFrame, shift: int) -> DataFrame:
    """``found`` with one more byte of each value in ``start``, and its rank among the values that start like this."""
    digit = F.shiftright("value", shift)
    parts = placed.groupBy("name", F.shiftright("value", shift + 8).alias("start"), digit.alias("next"), "time").agg(F.sum("w").alias("w"))
    asked = found.join(parts.select("name", "start", "next").distinct(), ["name", "start"])
    # Questions take their place among the counts; a window's default frame holds all rows of the same time.
    both = parts.unionByName(asked.withColumn("w", F.lit(0).cast("long")), allowMissingColumns=True)
    so_far = both.withColumn("w", F.sum("w").over(Window.partitionBy("name", "next").orderBy("time"))).where("side is not null")
    upto = so_far.withColumn("upto", F.sum("w").over(Window.partitionBy("name", "time", "side").orderBy("next")))
    hit = upto.where("upto > rank and upto - w <= rank")
    return hit.select("name", "time", "n", "side", (F.col("rank") - F.col("upto") + F.col("w")).alias("rank"), F.col("next").alias("start"))
