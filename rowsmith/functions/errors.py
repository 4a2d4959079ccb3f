"""Raising from inside an expression, independent of the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_ERROR_CHOICES = ("raise", "null")


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR_CHOICES:
        raise ValueError(f"on_error must be one of {ON_ERROR_CHOICES}, got {on_error!r}")


def fail_if(bad: Column, message: Column | str, value: Column) -> Column:
    """``value``, except that the task fails with ``message`` on rows where ``bad`` is true."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(bad, F.raise_error(msg)).otherwise(value)
