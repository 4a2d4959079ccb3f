"""Finding employees by names that were typed with an error.

Two names that are one error apart become equal when at most one character is left out of each. So every name is listed
once for each character that can be left out, and once whole, and a join of these short forms finds the pairs. Only names
that share a form ever meet. What is missing then tells the error: characters in the same place mean that one was
replaced, the same character in neighbouring places that two were swapped, and a whole name on one side that a character
was added or left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.text import title_case, trim_spaces


def _without(name: Column, at: Column) -> Column:
    """The name without the character at a place from 1; place 0 leaves it whole."""
    return F.when(at == 0, name).otherwise(F.concat(F.substring(name, F.lit(1), at - 1), F.substring(name, at + 1, F.length(name))))


def _places(table: DataFrame, name: str, at: str) -> DataFrame:
    """(name, at) for the whole name and each character that can be left out; an empty name has no places."""
    # As a filter, this would be moved to the rows that names come from, and work out each of their names several times.
    places = F.when(F.col(name) != "", F.sequence(F.lit(0), F.length(name)))
    return table.select(name).distinct().select(name, F.explode(places).alias(at))


def match_typed_names(typed: DataFrame, staff: DataFrame) -> DataFrame:
    """(typed_name, employee_id, full_name, errors) for every employee whose name equals a typed one or is one error away.

    ``typed`` has the column typed_name, ``staff`` employee_id and full_name, which is brought to standard form. An error
    is a character missing, added or replaced, or two neighbouring ones swapped. Missing and empty names match nothing.
    """
    listed = staff.select("employee_id", title_case(trim_spaces(F.col("full_name"))).alias("full_name")).where("full_name != ''").distinct()
    a, b, typed_name, full_name = F.col("_a"), F.col("_b"), F.col("typed_name"), F.col("full_name")
    swapped = (F.abs(a - b) == 1) & (F.substring(typed_name, a, F.lit(1)) == F.substring(full_name, b, F.lit(1)))
    short, other = _without(typed_name, a), _without(full_name, b)
    # Hashes sort faster than forms. A broadcast would be chosen by the size of the names, and the forms are many times that.
    near = _places(typed, "typed_name", "_a").join(
        _places(listed, "full_name", "_b").hint("merge"),
        (F.xxhash64(short) == F.xxhash64(other)) & (short == other) & ((a == 0) | (b == 0) | (a == b) | swapped))
    pairs = near.select("typed_name", "full_name").distinct()
    return pairs.join(listed, "full_name").select(
        "typed_name", "employee_id", "full_name", F.when(F.col("typed_name") == F.col("full_name"), 0).otherwise(1).alias("errors"))
