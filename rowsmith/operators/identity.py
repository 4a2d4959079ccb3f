"""Finding the id of people whose staged rows lack one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.dates import parse_date_text
from rowsmith.functions.text import title_case, trim_spaces
from rowsmith.operators.quality import require_readable


def _with_person(rows: DataFrame, hired: Column, *cols: str) -> DataFrame:
    """``cols`` with ``name`` and ``hired``, which tell people apart; both are null where one of them is missing."""
    name = title_case(trim_spaces(F.col("full_name")))
    usable = hired.isNotNull() & name.isNotNull() & ~name.isin("", "Unknown")
    return rows.select(*cols, F.when(usable, name).alias("name"), F.when(usable, hired).alias("hired"))


def recover_missing_ids(staged: DataFrame, master: DataFrame) -> DataFrame:
    """One row per staged row without an id: how many known ids share its name and hire date, and the id if there is one.

    Known ids are those of ``staged`` and ``master``. Names are compared in standard form. Rows without a usable name or
    hire date have no candidates. Every known person is reduced to one row per id before ids are counted, and counts are
    summed by task first, so that a name that many share is never gathered in one place.
    """
    require_readable(staged, ["hire_date", "exit_date"])
    hired = parse_date_text(F.col("hire_date"), "null")
    known = (_with_person(staged, hired, "employee_id").unionByName(_with_person(master, F.col("hire_date"), "employee_id"))
             .where("employee_id is not null and name is not null").distinct())
    found = known.groupBy("name", "hired").agg(F.count("*").alias("candidates"), F.min("employee_id").alias("_id"))
    missing = _with_person(staged.where("employee_id is null"), hired, "source_file", "line_no").dropDuplicates(["source_file", "line_no"])
    # Rows that can't match stay out of the join, where all of them would meet in one task.
    named = missing.where("name is not null").join(found, ["name", "hired"], "left")
    unnamed = missing.where("name is null").select("*", F.lit(0).cast("long").alias("candidates"), F.lit(None).cast("string").alias("_id"))
    return named.unionByName(unnamed).select(
        "source_file", "line_no", F.when(F.col("candidates") == 1, F.col("_id")).alias("employee_id"),
        F.coalesce("candidates", F.lit(0)).alias("candidates"))
