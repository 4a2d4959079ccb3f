"""A small dirty file through the whole job: landed lines -> staged -> clean -> features -> reports.

The eleven records are made up for the test; expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import bag
from rowsmith.operators.features import employee_features
from rowsmith.operators.reports import department_stats, monthly_hires, yearly_hires
from rowsmith.plans.employees import clean_employees
from rowsmith.sources.export_lines import parse_export_files, quarantine_bad_lines

GOLDEN = """EEID,Name,Title,Dept,Unit,Gender,Ethnicity,Age,Hired,Salary,Bonus,Country,City,Exit
E00002,"  ana o'neil ",sr. analyst,IT,r&d,Female,Latino,30,4/8/2016,"$50,000 ",10% ,Brazil,são paulo,
E00007,BEN SMITH-JONES,director,sales,Corporate,Male,Black,65,2010-12-01,"$200,000",25%,United States,Austin,2020-11-30
,Cy Wu,,IT,Corporate,,Asian,,11/20/2019,"$100,000",0%,China,Beijing,
E00002,Ana Again,Analyst,Sales,Corporate,Female,Latino,45,1/5/2021,"$70,000",5%,Brazil,Manaus,
,,Engineer,,,Male,,17,,,,,,
E00004,Di Rao,VP,Sales,Corporate,Female,Asian,66,2/29/2020,"$200,001",30%,China,Shanghai,2/28/2021
E00005,Ed Kim,Technician, it ,Manufacturing,Male,Asian,18,04/25/2016,"$19,999",0%,China,Chengdu,
E00001,Fay Lee,Manager,Finance,Corporate,Female,Caucasian,25,9/15/2005,"$100,001",15%,United States,Miami,9/15/2015
E00003,Gus Paz,Clerk,Finance,Corporate,Male,Latino,35,2019-11-02,"$20,000",,Brazil,Rio de Janeiro,
E00006,Hal Orr,Manager,Finance,Corporate,Male,Caucasian,,7/1/2012,"$150,000",5%,United States,Seattle,
E00007,Ben Again,Director,Sales,Corporate,Male,Black,,01/06/2021,"$60,000",,United States,Austin,
"""

EXPECTED_FEATURES = """E00001|Fay Lee|Manager|Finance|Corporate|Female|Caucasian|25|2005-09-15|100001|15|United States|Miami|2015-09-15|10|18-25|100K-150K
E00002|Ana O'Neil|Sr. Analyst|It|R&D|Female|Latino|30|2016-04-08|50000|10|Brazil|São Paulo||8|26-35|50K-100K
E00003|Gus Paz|Clerk|Finance|Corporate|Male|Latino|35|2019-11-02|20000|8|Brazil|Rio De Janeiro||4|26-35|<50K
E00004|Di Rao|Vp|Sales|Corporate|Female|Asian|32|2020-02-29|100000|30|China|Shanghai|2021-02-28|0|26-35|50K-100K
E00005|Ed Kim|Technician|It|Manufacturing|Male|Asian|18|2016-04-25|100000|0|China|Chengdu||8|18-25|50K-100K
E00006|Hal Orr|Manager|Finance|Corporate|Male|Caucasian|32|2012-07-01|150000|5|United States|Seattle||11|26-35|100K-150K
E00007|Ben Smith-Jones|Director|Sales|Corporate|Male|Black|65|2010-12-01|200000|25|United States|Austin|2020-11-30|9|56-65|>150K
E00008|Cy Wu|Not Specified|It|Corporate|Not Specified|Asian|32|2019-11-20|100000|0|China|Beijing||4|26-35|50K-100K
E00009|Unknown|Engineer|Not Specified|Not Specified|Male|Not Specified|32|2016-04-25|85000|8|Not Specified|Not Specified||8|26-35|50K-100K"""

AS_OF = dt.date(2024, 6, 30)


def _typed(line: str) -> tuple:
    v = [x if x != "" else None for x in line.split("|")]
    ints = {7, 9, 10, 14}
    dates = {8, 13}
    return tuple(int(x) if i in ints and x is not None else
                 (dt.date.fromisoformat(x) if i in dates and x is not None else x) for i, x in enumerate(v))


def lines_frame(spark, text: str, name: str = "landing/golden.csv"):
    """A landed file as export lines: ISO-8859-1 bytes, one row per physical line."""
    raw = text.encode("iso-8859-1").split(b"\n")
    if raw and raw[-1] == b"":
        raw = raw[:-1]
    at = dt.datetime(2024, 7, 1, 8, 0, 0)
    return spark.createDataFrame([(name, i + 1, bytearray(b), at) for i, b in enumerate(raw)],
                                 "source_file string, line_no bigint, raw_line binary, received_at timestamp")


@pytest.fixture(scope="module")
def featured(spark):
    staged = parse_export_files(lines_frame(spark, GOLDEN))
    return employee_features(clean_employees(staged), AS_OF).cache()


def test_every_golden_record_is_staged(spark):
    lines = lines_frame(spark, GOLDEN)
    assert parse_export_files(lines).count() == 11
    assert quarantine_bad_lines(lines).count() == 0


def test_golden_features(featured):
    expected = [_typed(line) for line in EXPECTED_FEATURES.splitlines()]
    assert bag(featured.collect()) == bag(expected)


def test_golden_department_stats(featured):
    got = {r["department"]: (r["employee_count"], round(r["avg_salary"], 4), r["median_age"], round(r["avg_tenure"], 4))
           for r in department_stats(featured).collect()}
    assert got == {
        "Finance": (3, 90000.3333, 32.0, 8.3333),
        "It": (3, 83333.3333, 30.0, 6.6667),
        "Not Specified": (1, 85000.0, 32.0, 8.0),
        "Sales": (2, 150000.0, 48.5, 4.5),
    }


def test_golden_hiring_trends(featured):
    months = [(r["month"].isoformat(), r["hires"]) for r in monthly_hires(featured).collect()]
    assert months == [("2005-09-01", 1), ("2010-12-01", 1), ("2012-07-01", 1), ("2016-04-01", 3),
                      ("2019-11-01", 2), ("2020-02-01", 1)]
    years = [(r["year"].isoformat(), r["hires"]) for r in yearly_hires(featured).collect()]
    assert years == [("2005-01-01", 1), ("2010-01-01", 1), ("2012-01-01", 1), ("2016-01-01", 3),
                     ("2019-01-01", 2), ("2020-01-01", 1)]
