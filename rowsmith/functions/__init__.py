"""Column expressions built only from Spark built-ins, so they stay inside whole-stage codegen."""

from rowsmith.functions.binning import age_group, bucketize, salary_band
from rowsmith.functions.dates import iso_to_mdy, parse_date_text, whole_years
from rowsmith.functions.errors import fail_if
from rowsmith.functions.numbers import digits_to_int, round_half_even
from rowsmith.functions.text import title_case, trim_spaces

__all__ = [
    "age_group",
    "bucketize",
    "digits_to_int",
    "fail_if",
    "iso_to_mdy",
    "parse_date_text",
    "round_half_even",
    "salary_band",
    "title_case",
    "trim_spaces",
    "whole_years",
]
