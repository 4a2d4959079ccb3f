"""Numeric text handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.functions.errors import check_on_error, fail_if


def digits_to_int(c: Column, on_error: str = "raise", name: str = "value") -> Column:
    """Keep only the ASCII digits of ``c`` and read them as an ``int``.

    ``$85,000`` gives 85000, ``7.5%`` gives 75 and ``-5`` gives 5. A non-null value
    without digits, or with more than fits an ``int``, fails the task (or becomes
    null with ``on_error="null"``).
    """
    check_on_error(on_error)
    digits = F.regexp_replace(c, "[^0-9]", "")
    parsed = digits.try_cast("int")
    if on_error == "null":
        return parsed
    bad = c.isNotNull() & parsed.isNull()
    return fail_if(bad, F.concat(F.lit(f"unreadable {name}: "), c), parsed)


def round_half_even(x: Column) -> Column:
    """Round to a whole ``int``, halves going to the even neighbour (32.5 -> 32, 7.5 -> 8)."""
    return F.bround(x, 0).cast("int")
