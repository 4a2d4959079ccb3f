"""Date text handling and whole-year differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowsmith.functions.errors import check_on_error, fail_if

# Exact shapes accepted for date text; \z also refuses a trailing line break.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# The shape the verification report expects: two digits, two digits, four digits.
PADDED_MDY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _parse(c: Column) -> Column:
    return (
        F.when(c.rlike(ISO_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(MDY_SHAPE), F.try_to_date(c, "M/d/yyyy"))
    )


def is_readable_date(c: Column) -> Column:
    """True when ``c`` is null or a real date as ``YYYY-MM-DD`` or month/day/four-digit year."""
    return c.isNull() | _parse(c).isNotNull()


def parse_date_text(c: Column, on_error: str = "raise", name: str = "date") -> Column:
    """Read ``YYYY-MM-DD`` or ``M/D/YYYY`` (one- or two-digit month and day) as a date.

    Any other text, or one naming no calendar day such as ``2/30/2016``, fails the
    task (or becomes null with ``on_error="null"``).
    """
    check_on_error(on_error)
    parsed = _parse(c)
    if on_error == "null":
        return parsed
    return fail_if(c.isNotNull() & parsed.isNull(), F.concat(F.lit(f"unreadable {name}: "), c), parsed)


def iso_to_mdy(c: Column, on_error: str = "raise") -> Column:
    """Rewrite an exact ``YYYY-MM-DD`` text as ``MM/DD/YYYY``; leave any other text alone."""
    check_on_error(on_error)
    iso = c.rlike(ISO_SHAPE)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    rewritten = F.date_format(parsed, "MM/dd/yyyy")
    if on_error == "raise":
        rewritten = fail_if(parsed.isNull(), F.concat(F.lit("not a calendar date: "), c), rewritten)
    return F.when(iso, rewritten).otherwise(c)


def _ymd(d: Column) -> Column:
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def whole_years(start: Column, end: Column) -> Column:
    """Completed calendar years from ``start`` to ``end``, truncated toward zero.

    2020-02-29 to 2021-02-28 is 0 years; 2021-03-01 back to 2018-06-01 is -2.
    Uses no time zone, unlike ``timestampdiff``.
    """
    diff = _ymd(end) - _ymd(start)
    # Integer division truncating toward zero for negative differences as well.
    return (F.signum(diff) * F.floor(F.abs(diff) / 10000)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
