"""Edge cases of the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowsmith.functions import (age_group, digits_to_int, iso_to_mdy, parse_date_text, round_half_even,
                                salary_band, title_case, trim_spaces, whole_years)
from rowsmith.operators.cleaning import format_id


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def apply(spark, values, fn, ddl="v string"):
    return [r[0] for r in one_col(spark, values, ddl).select(fn(F.col("v"))).collect()]


def test_title_case_breaks_words_at_any_non_alphanumeric(spark):
    got = apply(spark, ["o'neil", "r&d", "IT", "3RD floor", "são PAULO", "a_b", "\tfoo", "ana  SMITH-jones", None, ""],
                lambda c: title_case(trim_spaces(c)))
    assert got == ["O'Neil", "R&D", "It", "3rd Floor", "São Paulo", "A_B", "\tFoo", "Ana  Smith-Jones", None, ""]


def test_trim_keeps_tabs_and_empties_blanks(spark):
    assert apply(spark, ["   ", " a ", "\ta\t"], trim_spaces) == ["", "a", "\ta\t"]


def test_title_case_is_idempotent(spark):
    once = apply(spark, ["mcDONALD's o'BRIEN-smith", "ÉCOLE élan"], title_case)
    assert apply(spark, once, title_case) == once


def test_digits_to_int(spark):
    got = apply(spark, ["$85,000", "$85,000.00", "7.5%", "-5", "007", "$1,234.56", "12.5%", None],
                lambda c: digits_to_int(c))
    assert got == [85000, 8500000, 75, 5, 7, 123456, 125, None]


@pytest.mark.parametrize("bad", ["N/A", "99999999999", ""])
def test_digits_to_int_fails_or_nulls_on_unreadable(spark, bad):
    with pytest.raises(Exception):
        apply(spark, [bad], lambda c: digits_to_int(c))
    assert apply(spark, [bad], lambda c: digits_to_int(c, on_error="null")) == [None]


def test_parse_date_text(spark):
    got = apply(spark, ["2016-04-08", "4/8/2016", "04/08/2016", "12/31/1999", None], lambda c: parse_date_text(c))
    assert got == [dt.date(2016, 4, 8), dt.date(2016, 4, 8), dt.date(2016, 4, 8), dt.date(1999, 12, 31), None]


@pytest.mark.parametrize("bad", ["2/30/2016", "4/8/16", "2016/04/08", " 4/8/2016", "4/8/2016\n", "2016-13-01"])
def test_parse_date_text_rejects(spark, bad):
    with pytest.raises(Exception):
        apply(spark, [bad], lambda c: parse_date_text(c))
    assert apply(spark, [bad], lambda c: parse_date_text(c, on_error="null")) == [None]


def test_iso_to_mdy(spark):
    assert apply(spark, ["2016-04-08", "4/8/2016", None, "2016-4-8"], lambda c: iso_to_mdy(c)) == [
        "04/08/2016", "4/8/2016", None, "2016-4-8"]
    with pytest.raises(Exception):
        apply(spark, ["2016-02-30"], lambda c: iso_to_mdy(c))


def test_whole_years(spark):
    rows = [(dt.date(2020, 2, 29), dt.date(2021, 2, 28)), (dt.date(2020, 2, 29), dt.date(2021, 3, 1)),
            (dt.date(2021, 3, 1), dt.date(2018, 6, 1)), (dt.date(2017, 10, 15), dt.date(2018, 10, 15)),
            (None, dt.date(2020, 1, 1))]
    df = spark.createDataFrame(rows, "a date, b date")
    assert [r[0] for r in df.select(whole_years(F.col("a"), F.col("b"))).collect()] == [0, 1, -2, 1, None]


def test_round_half_even(spark):
    assert apply(spark, [32.5, 7.5, 33.5, 2.4], round_half_even, "v double") == [32, 8, 34, 2]


def test_age_groups_and_salary_bands(spark):
    assert apply(spark, [25, 26, 36, 55, 65, 66, 17, None], age_group, "v int") == [
        "18-25", "26-35", "36-45", "46-55", "56-65", "65+", "65+", "65+"]
    assert apply(spark, [49999, 50000, 100000, 100001, 150000, 150001, None], salary_band, "v int") == [
        "<50K", "50K-100K", "50K-100K", "100K-150K", "100K-150K", ">150K", ">150K"]


def test_format_id_pads_but_never_cuts(spark):
    assert apply(spark, [1, 99999, 100000, 1234567], lambda c: format_id(c), "v long") == [
        "E00001", "E99999", "E100000", "E1234567"]
