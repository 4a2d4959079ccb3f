"""Global row numbering without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task. Here
rows are range-partitioned on the sort key, numbered inside each partition, and
offset by the sizes of all earlier partitions. Only the per-partition sizes (one
row per partition, bounded by the partition count) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.workdir import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def rank_rows(df: DataFrame, order_by: Sequence[str | Column], rank_col: str = "row_rank",
              num_partitions: int | None = None, weight: str | None = None) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order_by`` order, no gaps.

    Ties get consecutive ranks in an unspecified order. The numbered rows are
    checkpointed once, so the partition layout the numbers depend on is fixed
    even if tasks are retried or executors are lost.

    With ``weight``, ``rank_col`` is instead the running total of that column up to
    and including the row, in the same order.
    """
    keys = _cols(order_by)
    # Without an explicit count the range split uses the session's shuffle partition
    # count (sized for the cluster) and adaptive execution may merge adjacent small
    # ranges, which keeps the ranges in order.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    tagged = (
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_rs_id", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged)
    part = F.shiftright(F.col("_rs_id"), _LOCAL_BITS)
    local = F.col("_rs_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    sizes = tagged.groupBy(part.alias("_rs_part")).agg(size.alias("_rs_n"))
    # One row per partition: a table bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_rs_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_rs_part", F.coalesce(F.sum("_rs_n").over(before), F.lit(0)).alias("_rs_off"))
    ranked = tagged.withColumn("_rs_part", part).join(F.broadcast(offsets), "_rs_part")
    if weight is None:
        position = F.col("_rs_off") + local + 1
    else:
        # Running total inside one range partition; the partitions are balanced by the range split.
        within = Window.partitionBy("_rs_part").orderBy("_rs_id").rowsBetween(Window.unboundedPreceding, 0)
        position = F.col("_rs_off") + F.sum(weight).over(within)
    return ranked.withColumn(rank_col, position).drop("_rs_id", "_rs_part", "_rs_off")


def with_row_order(df: DataFrame, order_by: Sequence[str] = ("source_file", "line_no"),
                   rank_col: str = "row_rank") -> DataFrame:
    """Give each staged row its 1-based position in file order (``source_file`` by bytes, then ``line_no``)."""
    return rank_rows(df, list(order_by), rank_col)
