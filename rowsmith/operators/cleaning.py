"""Cleaning operators: each takes a DataFrame and returns a new one.

Operators that need a table statistic (largest id, medians) compute it as a
one-row aggregate and attach it with a broadcast cross join of that single row.
Callers that already hold the statistic (for example because they computed
several in one pass) can hand it in through ``stats``, as a one-row frame or as
plain values that become constants in the projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rowsmith import schemas
from rowsmith.functions.dates import iso_to_mdy, parse_date_text
from rowsmith.functions.errors import check_on_error, fail_if
from rowsmith.functions.numbers import digits_to_int, round_half_even
from rowsmith.functions.text import title_case, trim_spaces
from rowsmith.operators.ordering import rank_rows
from rowsmith.operators.stats import exact_medians, kth_smallest, middle_values

ROW_ORDER = ("source_file", "line_no")


def attach_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Put the single row of ``stats`` beside every row of ``df`` (a broadcast of one row)."""
    return df.crossJoin(F.broadcast(stats))


def _use_stats(df: DataFrame, stats: DataFrame | Mapping, names: Sequence[str]) -> tuple[DataFrame, dict, list]:
    """(frame, {name: column}, columns to drop afterwards) for statistics given as a frame or as values.

    Values (a mapping, e.g. a collected one-row aggregate) become literals that
    Catalyst folds into the projection; a one-row frame is attached by broadcast.
    """
    if isinstance(stats, Mapping):
        return df, {n: F.lit(stats[n]) for n in names}, []
    return attach_stats(df, stats.select(*names)), {n: F.col(n) for n in names}, list(names)


# --- ids -------------------------------------------------------------------

def id_number(id_col: Column, on_error: str = "raise") -> Column:
    """The number after the first character of an id, as ``decimal(38,0)``.

    Text that is empty or not all ASCII digits fails the task (or is null with
    ``on_error="null"``).
    """
    check_on_error(on_error)
    suffix = F.substring(id_col, 2, 1 << 30)
    number = F.when(suffix.rlike(r"^[0-9]+\z"), suffix.try_cast("decimal(38,0)"))
    if on_error == "null":
        return number
    bad = id_col.isNotNull() & number.isNull()
    return fail_if(bad, F.concat(F.lit("id suffix is not a number: "), id_col), number)


def format_id(number: Column, prefix: str = schemas.ID_PREFIX, width: int = schemas.ID_MIN_DIGITS) -> Column:
    """``prefix`` and the decimal number, left-padded with zeros to at least ``width`` digits (never cut)."""
    digits = number.cast("decimal(38,0)").cast("string")
    padded = F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)
    return F.concat(F.lit(prefix), padded)


def max_id_number(df: DataFrame, col: str = "employee_id") -> Column:
    """Aggregate expression: the largest id number, 0 when there is none."""
    return F.coalesce(F.max(id_number(F.col(col))), F.lit(0).cast("decimal(38,0)"))


def fill_missing_ids(df: DataFrame, col: str = "employee_id", order_by: Sequence[str] = ROW_ORDER,
                     prefix: str = schemas.ID_PREFIX, width: int = schemas.ID_MIN_DIGITS,
                     stats: DataFrame | Mapping | None = None) -> DataFrame:
    """Give rows without an id new ids ``m+1, m+2, ...`` in ``order_by`` order.

    ``m`` is the largest number after the first character of the existing ids (0
    if none). A non-null id whose suffix is not all digits fails the job. Only the
    rows without an id are numbered, with a distributed global rank.
    ``stats`` may supply ``m`` as a one-row frame or mapping with key ``max_id_number``.
    """
    if stats is None:
        stats = df.agg(max_id_number(df, col).alias("max_id_number"))
    present = df.where(F.col(col).isNotNull()).withColumn(col, fail_if(
        id_number(F.col(col), "null").isNull(),
        F.concat(F.lit("id suffix is not a number: "), F.col(col)), F.col(col)))
    missing = rank_rows(df.where(F.col(col).isNull()), list(order_by), "_new_rank")
    joined, stat, extra = _use_stats(missing, stats, ["max_id_number"])
    numbered = joined.withColumn(col, format_id(stat["max_id_number"] + F.col("_new_rank"), prefix, width))
    return present.unionByName(numbered.drop("_new_rank", *extra))


# --- text defaults and digits ----------------------------------------------------

def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = schemas.TEXT_DEFAULTS) -> DataFrame:
    """Replace nulls with per-column defaults; empty and blank strings are not null and stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def extract_digits(df: DataFrame, cols: Sequence[str] = schemas.NUMERIC_TEXT_COLUMNS,
                   on_error: str = "raise") -> DataFrame:
    """Read each column's ASCII digits as an ``int`` ('$85,000.00' -> 8500000, '7.5%' -> 75)."""
    return df.withColumns({c: digits_to_int(F.col(c), on_error, c) for c in cols})


def all_readable(cols: Sequence[str] = schemas.NUMERIC_TEXT_COLUMNS) -> Column:
    """Always true for columns from ``extract_digits``; as a filter it reads them all, so unreadable text fails
    the job even where nothing else needs the column."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(c), F.lit(0)) >= 0 for c in cols])


# --- medians -----------------------------------------------------------------

def median_stats(df: DataFrame, cols: Sequence[str], suffix: str = "_median") -> DataFrame:
    """One row: each column's exact median rounded half-to-even to an ``int`` (null if no values).

    Values are counted per distinct value first, so the exact median is taken over
    distinct values rather than over every task's buffer (see ``rowsmith.operators.stats``).
    """
    medians = exact_medians(df, cols, "_exact")
    return medians.select(*[round_half_even(F.col(c + "_exact")).alias(c + suffix) for c in cols])


def impute_median(df: DataFrame, cols: Sequence[str] = schemas.MEDIAN_COLUMNS,
                  stats: DataFrame | Mapping | None = None) -> DataFrame:
    """Fill nulls in each column with that column's median over all rows, rounded half-to-even."""
    if stats is None:
        stats = median_stats(df, cols)
    joined, stat, extra = _use_stats(df, stats, [c + "_median" for c in cols])
    return joined.withColumns({c: F.coalesce(F.col(c), stat[c + "_median"]) for c in cols}).drop(*extra)


def replace_outliers(df: DataFrame, ranges: Mapping[str, tuple[int, int]] | None = None,
                     stats: DataFrame | Mapping | None = None) -> DataFrame:
    """Replace values outside ``[low, high]`` by the column's median (taken first, outliers included).

    Rows are kept and values are not clamped; nulls stay null.
    """
    if ranges is None:
        ranges = {"age": schemas.AGE_RANGE, "annual_salary": schemas.SALARY_RANGE}
    if stats is None:
        stats = median_stats(df, list(ranges), "_outlier_median")
    joined, stat, extra = _use_stats(df, stats, [c + "_outlier_median" for c in ranges])
    return joined.withColumns({
        c: F.when(~F.col(c).between(lo, hi), stat[c + "_outlier_median"]).otherwise(F.col(c))
        for c, (lo, hi) in ranges.items()
    }).drop(*extra)


def upper_median(df: DataFrame, col: str, name: str) -> DataFrame:
    """Zero or one row with column ``name``: the non-null value at zero-based position floor(n/2).

    Dates and numbers use the counted median (one query); text, ordered by bytes,
    uses the distributed ranking of its distinct values.
    """
    kind = dict(df.dtypes)[col]
    if kind == "string":
        return kth_smallest(df, col, F.floor(F.col("n") / 2), name)
    if kind == "date":
        days = middle_values(df.select(F.unix_date(col).alias("_days")), ["_days"])
        return days.where(F.col("_days_upper").isNotNull()).select(
            F.date_from_unix_date(F.col("_days_upper").cast("int")).alias(name))
    values = middle_values(df.select(F.col(col).alias("_v")), ["_v"])
    return values.where(F.col("_v_upper").isNotNull()).select(F.col("_v_upper").cast(kind).alias(name))


def impute_median_date(df: DataFrame, col: str = "hire_date", stats: DataFrame | Mapping | None = None) -> DataFrame:
    """Fill nulls with the upper median of the known values (never interpolated); nulls stay if none is known.

    Works on dates and on text (byte order) alike.
    """
    name = col + "_upper_median"
    if stats is None:
        # A left join with the zero-or-one-row median keeps every row when no value is known.
        joined = df.join(F.broadcast(upper_median(df, col, name)), F.lit(True), "left")
        return joined.withColumn(col, F.coalesce(F.col(col), F.col(name))).drop(name)
    joined, stat, extra = _use_stats(df, stats, [name])
    return joined.withColumn(col, F.coalesce(F.col(col), stat[name])).drop(*extra)


def impute_median_date_text(df: DataFrame, col: str = "hire_date") -> DataFrame:
    """Fill null date texts with the text at position floor(n/2) in plain byte order, copied unparsed."""
    return impute_median_date(df, col)


# --- duplicates ----------------------------------------------------------------------

def dedup_keep_first(df: DataFrame, key: str = "employee_id", order_by: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Keep the first row (in ``order_by`` order) of every non-null key; keep all null-key rows.

    The first row is found with ``min`` over a struct led by the ordering columns,
    a partial aggregate: a key holding a large share of all rows is reduced on
    each map task before the shuffle, so it never lands whole on one task.
    """
    rest = [c for c in df.columns if c not in order_by and c != key]
    first = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])).alias("_first"))
        .select(key, "_first.*")
        .select(*df.columns)
    )
    return first.unionByName(df.where(F.col(key).isNull()))


def distinct_on(df: DataFrame, key: str = "employee_id", order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per non-null key (the first in ``order_by`` order if given, else any); rows without a key are dropped."""
    present = df.where(F.col(key).isNotNull())
    if order_by:
        return dedup_keep_first(present, key, order_by)
    return present.dropDuplicates([key])


# --- text, dates, widths -------------------------------------------------------------

def standardize_text(df: DataFrame, cols: Sequence[str] = schemas.DESCRIPTIVE_COLUMNS) -> DataFrame:
    """Trim outer spaces and title-case each run of letters and digits."""
    return df.withColumns({c: title_case(trim_spaces(F.col(c))) for c in cols})


def normalize_date_text(df: DataFrame, cols: Sequence[str] = schemas.DATE_COLUMNS,
                        on_error: str = "raise") -> DataFrame:
    """Rewrite exact ISO date texts as ``MM/DD/YYYY``; leave all other texts as they are."""
    return df.withColumns({c: iso_to_mdy(F.col(c), on_error) for c in cols})


def parse_dates(df: DataFrame, cols: Sequence[str] = schemas.DATE_COLUMNS, on_error: str = "raise") -> DataFrame:
    """Retype ``YYYY-MM-DD`` and ``M/D/YYYY`` texts as dates; anything else fails the job."""
    return df.withColumns({c: parse_date_text(F.col(c), on_error, c) for c in cols})


def truncate_to_width(df: DataFrame, widths: Mapping[str, int] = schemas.TRUNCATE_WIDTHS) -> DataFrame:
    """Keep the first N characters (code points) of each listed column; integers are cut as text."""
    types = dict(df.dtypes)
    out = {}
    for c, n in widths.items():
        if c not in types:
            continue
        if types[c] == "string":
            out[c] = F.substring(F.col(c), 1, n)
        else:
            out[c] = F.substring(F.col(c).cast("string"), 1, n).try_cast(types[c])
    return df.withColumns(out)


def typed_records(df: DataFrame) -> DataFrame:
    """Staged records as production values, with nothing filled in: standard text, numbers, dates and production widths."""
    return truncate_to_width(parse_dates(extract_digits(standardize_text(df))))


def check_width(df: DataFrame, col: str, width: int) -> DataFrame:
    """Fail the job on any value of ``col`` longer than ``width`` characters."""
    c = F.col(col)
    return df.withColumn(col, fail_if(F.length(c) > width, F.concat(F.lit(f"{col} longer than {width}: "), c), c))


def retype_columns(df: DataFrame, types: Mapping[str, str], on_error: str = "raise") -> DataFrame:
    """Cast columns to new types; a value that can't be cast fails the job (or becomes null with ``on_error="null"``)."""
    check_on_error(on_error)

    def cast(name: str, kind: str) -> Column:
        value = F.col(name).try_cast(kind)
        if on_error == "null":
            return value
        return fail_if(F.col(name).isNotNull() & value.isNull(), F.concat(F.lit(f"{name} is no {kind}: "), F.col(name).cast("string")), value)

    return df.withColumns({c: cast(c, t) for c, t in types.items()})


def retype_leftovers(df: DataFrame) -> DataFrame:
    """Turn the bonus and both dates of a clean table back into text ('YYYY-MM-DD' for dates)."""
    return df.withColumns({
        "bonus_percent": F.col("bonus_percent").cast(StringType()),
        "hire_date": F.date_format("hire_date", "yyyy-MM-dd"),
        "exit_date": F.date_format("exit_date", "yyyy-MM-dd"),
    })


__all__ = [
    "attach_stats",
    "check_width",
    "dedup_keep_first",
    "distinct_on",
    "extract_digits",
    "fill_defaults",
    "fill_missing_ids",
    "format_id",
    "id_number",
    "impute_median",
    "impute_median_date",
    "impute_median_date_text",
    "max_id_number",
    "median_stats",
    "normalize_date_text",
    "parse_dates",
    "replace_outliers",
    "retype_columns",
    "retype_leftovers",
    "standardize_text",
    "truncate_to_width",
    "typed_records",
    "upper_median",
]
