"""Choosing between a broadcast and a shuffle join by a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when a count proves it has at most ``max_rows`` rows.

    Otherwise ``df`` is returned unmarked and the join shuffles both sides (with
    adaptive execution splitting skewed partitions).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
