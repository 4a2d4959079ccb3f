"""Validation and profiling of staged and clean rows.

Each check returns a DataFrame for a person or a dashboard to read; none of them
stops a load except ``check_constraints`` when a loader decides to enforce it.
Row-level checks are single filters or one aggregate; grouped checks use partial
aggregation, so a key that holds a large share of the rows is reduced per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rowsmith import schemas
from rowsmith.functions.dates import PADDED_MDY_SHAPE, is_readable_date
from rowsmith.functions.numbers import digits_to_int
from rowsmith.operators.cleaning import all_readable, extract_digits, id_number


# --- missing values -------------------------------------------------------------------

def null_profile(df: DataFrame, cols: Sequence[str] = schemas.RECORD_COLUMNS) -> DataFrame:
    """One row of ``<column>_nulls`` counts; an empty input gives zeros."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in cols])


def null_profile_by(df: DataFrame, by: str, cols: Sequence[str] = schemas.RECORD_COLUMNS) -> DataFrame:
    """``null_profile`` per value of ``by``, with each group's row count."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"{c}_nulls") for c in cols])


# --- keys ------------------------------------------------------------------------------------

def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("employee_id",)) -> DataFrame:
    """Keys on more than one row with their counts; all null keys form one group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def bad_id_suffixes(df: DataFrame, col: str = "employee_id") -> DataFrame:
    """Distinct ids whose text after the first character is empty or not all ASCII digits, with row counts."""
    suffix = F.substring(F.col(col), 2, 1 << 30)
    return (df.where(F.col(col).isNotNull() & ~suffix.rlike(r"^[0-9]+\z"))
            .groupBy(col).agg(F.count(F.lit(1)).alias("rows")))


def exact_duplicate_rows(df: DataFrame, position: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Rows occurring more than once, identical in every column (nulls equal), with their copy count."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1).select(*position, "copies"))


def duplicate_key_conflicts(df: DataFrame, key: str = "employee_id",
                            cols: Sequence[str] = schemas.RECORD_COLUMNS) -> DataFrame:
    """For each non-null key on several rows: row count, distinct versions, and the columns that disagree.

    Versions are counted over distinct tuples (first aggregation, keyed by the whole
    tuple so a hot key spreads out); a column disagrees when its smallest and largest
    value differ or when it is null on some rows and set on others.
    """
    tuples = df.where(F.col(key).isNotNull()).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    others = [c for c in cols if c != key]
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.max(F.col(c).isNull().cast("int")).alias(f"_null_{c}"),
                 F.max(F.col(c).isNotNull().cast("int")).alias(f"_set_{c}")]
    per_key = tuples.groupBy(key).agg(*aggs).where(F.col("rows") > 1)
    differs = [
        F.when((F.col(f"_min_{c}") != F.col(f"_max_{c}")) | ((F.col(f"_null_{c}") == 1) & (F.col(f"_set_{c}") == 1)),
               F.lit(c))
        for c in others
    ]
    return per_key.select(key, "rows", "versions", F.array_compact(F.array(*differs)).alias("differing_columns"))


# --- ranges and shapes -------------------------------------------------------------------

def out_of_range(df: DataFrame, col: str, low: int, high: int) -> DataFrame:
    """Whole rows whose ``col`` lies outside ``[low, high]``; nulls are not reported."""
    return df.where(~F.col(col).between(low, high))


def age_outliers(df: DataFrame, bounds: tuple[int, int] = schemas.AGE_RANGE) -> DataFrame:
    return out_of_range(df, "age", *bounds)


def salary_outliers(df: DataFrame, bounds: tuple[int, int] = schemas.SALARY_RANGE, on_error: str = "raise") -> DataFrame:
    """Rows whose salary, read as its digits, lies outside the bounds (salary and bonus read as ints).

    An unreadable salary or bonus fails the job, in any row; with ``on_error="null"`` it counts as missing.
    """
    return out_of_range(extract_digits(df, on_error=on_error).where(all_readable()), "annual_salary", *bounds)


def invalid_date_formats(df: DataFrame, cols: Sequence[str] = schemas.DATE_COLUMNS,
                         keep: Sequence[str] = ("employee_id", "full_name", "hire_date", "exit_date"),
                         pattern: str = PADDED_MDY_SHAPE) -> DataFrame:
    """Rows where any non-null date text is not shaped ``NN/NN/NNNN`` (shape only, not calendar)."""
    bad = None
    for c in cols:
        cond = F.col(c).isNotNull() & ~F.col(c).rlike(pattern)
        bad = cond if bad is None else bad | cond
    return df.where(bad).select(*keep)


def unparseable_values(df: DataFrame, position: Sequence[str] = ("source_file", "line_no"),
                       id_width: int = schemas.PRODUCTION_WIDTHS["employee_id"]) -> DataFrame:
    """One row per (position, column) whose non-null value the cleaning job cannot read."""
    checks = []
    for c in schemas.NUMERIC_TEXT_COLUMNS:
        bad = F.col(c).isNotNull() & F.regexp_replace(F.col(c), "[^0-9]", "").try_cast("int").isNull()
        checks.append((c, bad))
    for c in schemas.DATE_COLUMNS:
        checks.append((c, ~is_readable_date(F.col(c))))
    checks.append(("employee_id", F.length("employee_id") > id_width))
    found = F.array_compact(F.array(*[
        F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c, bad in checks]))
    any_bad = None
    for _, bad in checks:
        any_bad = bad if any_bad is None else any_bad | bad
    return (df.where(any_bad)
            .select(*position, F.explode(found).alias("_bad"))
            .select(*position, "_bad.column_name", "_bad.value")
            .dropDuplicates([*position, "column_name"]))


def require_readable(df: DataFrame, cols: Sequence[str] = ("employee_id", *schemas.NUMERIC_TEXT_COLUMNS, *schemas.DATE_COLUMNS)) -> None:
    """Raise if a row of ``df`` holds text in ``cols`` that the cleaning job can't read.

    A pass of its own over these columns alone. Jobs that go on with some of the rows need it, since Spark may skip
    the others before an expression sees them.
    """
    too_long = F.length("employee_id") > schemas.PRODUCTION_WIDTHS["employee_id"]
    tests = {"employee_id": F.col("employee_id").isNotNull() & (id_number(F.col("employee_id"), "null").isNull() | too_long),
             **{c: F.col(c).isNotNull() & digits_to_int(F.col(c), "null").isNull() for c in schemas.NUMERIC_TEXT_COLUMNS},
             **{c: ~is_readable_date(F.col(c)) for c in schemas.DATE_COLUMNS}}
    found = F.coalesce(*[F.when(tests[c], F.concat(F.lit(f"unreadable {c}: "), F.col(c))) for c in cols])
    bad = df.select(found.alias("found")).where("found is not null").first()
    if bad is not None:
        raise ValueError(bad["found"])


# --- schema and constraints -------------------------------------------------------------

_SCHEMA_REPORT = StructType([
    StructField("table_name", StringType()), StructField("column_name", StringType()),
    StructField("ordinal", IntegerType()), StructField("data_type", StringType()),
    StructField("character_maximum_length", IntegerType()),
])


def describe_schema(spark, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Name, position, type and declared maximum text length of every column of each frame.

    Reads only the schemas (no data): widths come from the ``max_length`` field metadata.
    """
    rows = []
    for table, df in tables.items():
        for i, f in enumerate(df.schema.fields, start=1):
            width = f.metadata.get("max_length") if f.dataType.simpleString() == "string" else None
            rows.append((table, f.name, i, f.dataType.simpleString(), width))
    return spark.createDataFrame(rows, _SCHEMA_REPORT)


CONSTRAINT_CHECKS = ["null_key", "duplicate_key", "existing_key", "too_long"]


def check_constraints(new: DataFrame, existing_keys: DataFrame | None = None, key: str = "employee_id",
                      widths: Mapping[str, int] = schemas.PRODUCTION_WIDTHS) -> DataFrame:
    """Violation counts for a load: null keys, repeated keys, keys already loaded, values too wide.

    ``duplicate_key`` is rows with a key minus distinct keys. ``existing_key`` uses a
    left-semi join on the key, so each side is shuffled once by key (or the smaller
    side broadcast when Spark's size estimate allows). Always exactly four rows.
    """
    k = F.col(key)
    too_long = None
    for c, w in widths.items():
        cond = F.coalesce(F.length(F.col(c)) > w, F.lit(False))
        too_long = cond if too_long is None else too_long | cond
    row_checks = new.agg(
        F.count_if(k.isNull()).alias("null_key"),
        (F.count(k) - F.count_distinct(k)).alias("duplicate_key"),
        F.count_if(too_long).alias("too_long"),
    )
    if existing_keys is None:
        existing = row_checks.select(F.lit(0).cast("long").alias("existing_key"))
    else:
        clashes = new.where(k.isNotNull()).select(key).join(existing_keys.select(key).distinct(), key, "left_semi")
        existing = clashes.agg(F.count(F.lit(1)).alias("existing_key"))
    both = row_checks.crossJoin(existing)
    return both.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("violations")) for c in CONSTRAINT_CHECKS
    ])).alias("r")).select("r.*")


def enforce_constraints(violations: DataFrame) -> None:
    """Raise when any constraint count is nonzero (one small action over four rows)."""
    broken = {r["check"]: r["violations"] for r in violations.collect() if r["violations"]}
    if broken:
        raise ValueError(f"constraint violations, nothing written: {broken}")


# --- files -----------------------------------------------------------------------------------

def late_files(df: DataFrame, max_delay_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Files that landed more than ``max_delay_seconds`` after their snapshot, with row counts."""
    per_file = df.groupBy("source_file").agg(
        F.min("exported_at").alias("exported_at"), F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"))
    micros = F.unix_micros("received_at") - F.unix_micros("exported_at")
    return (per_file.where(micros > max_delay_seconds * 1_000_000)
            .withColumn("delay_seconds", F.floor(micros / 1_000_000).cast("long"))
            .select("source_file", "exported_at", "received_at", "delay_seconds", "rows"))


# --- the verification run ------------------------------------------------------------------

VERIFY_CHECKS = [f"{c}_nulls" for c in schemas.RECORD_COLUMNS] + [
    "duplicate_keys", "age_outliers", "salary_outliers", "invalid_date_formats"]


def verification_reports(staged: DataFrame) -> dict[str, DataFrame]:
    """The detail rows of every verification check, by check name."""
    return {
        "null_profile": null_profile(staged),
        "duplicate_keys": duplicate_keys(staged),
        "age_outliers": age_outliers(staged),
        "salary_outliers": salary_outliers(staged, on_error="null"),
        "invalid_date_formats": invalid_date_formats(staged),
    }


def _counts_as_rows(one_row: DataFrame) -> DataFrame:
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("violations")) for c in VERIFY_CHECKS
    ])).alias("r")).select("r.*")


def verify_staging(staged: DataFrame, report_dir: str | None = None) -> DataFrame:
    """One count per verification check (18 rows); never fails on the counts themselves.

    Without ``report_dir``, null counts and the three row-level checks share one
    aggregate over the rows and duplicate keys need one grouped aggregate. With
    ``report_dir``, each check's detail rows are written there as a report table
    (``null_profile``, ``duplicate_keys``, ``age_outliers``, ``salary_outliers``,
    ``invalid_date_formats``) and the counts are taken from those tables.
    """
    if report_dir is not None:
        spark = staged.sparkSession
        for name, report in verification_reports(staged).items():
            report.write.mode("overwrite").parquet(f"{report_dir.rstrip('/')}/{name}")
        written = {name: spark.read.parquet(f"{report_dir.rstrip('/')}/{name}")
                   for name in ("null_profile", "duplicate_keys", "age_outliers", "salary_outliers",
                                "invalid_date_formats")}
        both = written["null_profile"]
        for name in ("duplicate_keys", "age_outliers", "salary_outliers", "invalid_date_formats"):
            both = both.crossJoin(written[name].agg(F.count(F.lit(1)).alias(name)))
        return _counts_as_rows(both)
    bad_date = None
    for c in schemas.DATE_COLUMNS:
        cond = F.col(c).isNotNull() & ~F.col(c).rlike(PADDED_MDY_SHAPE)
        bad_date = cond if bad_date is None else bad_date | cond
    lo_a, hi_a = schemas.AGE_RANGE
    lo_s, hi_s = schemas.SALARY_RANGE
    # Unreadable cells are listed by unparseable_values; here they must not stop the load.
    checked_salary = extract_digits(staged.withColumn("_given", F.struct(*schemas.NUMERIC_TEXT_COLUMNS)), on_error="null")
    row_counts = checked_salary.agg(
        *[F.count_if((F.col(f"_given.{c}") if c in schemas.NUMERIC_TEXT_COLUMNS else F.col(c)).isNull()).alias(f"{c}_nulls")
          for c in schemas.RECORD_COLUMNS],
        F.count_if(~F.col("age").between(lo_a, hi_a)).alias("age_outliers"),
        F.count_if(~F.col("annual_salary").between(lo_s, hi_s)).alias("salary_outliers"),
        F.count_if(F.coalesce(bad_date, F.lit(False))).alias("invalid_date_formats"),
    )
    dup = duplicate_keys(staged).agg(F.count(F.lit(1)).alias("duplicate_keys"))
    return _counts_as_rows(row_counts.crossJoin(dup))
