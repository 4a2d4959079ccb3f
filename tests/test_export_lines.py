"""Reading landed export lines, checked against a direct reading of the rules in plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import re

import duckdb
import pytest

from helpers import bag
from rowsmith.sources.export_lines import misencoded_lines, parse_export_files, quarantine_bad_lines, read_strict_csv

_INT = re.compile(r"[+-]?[0-9]+")


def brute_read(rows):
    """(staged, quarantined) by walking each file line by line."""
    files = collections.defaultdict(dict)
    for source, line_no, raw in rows:
        files[source][line_no] = bytes(raw)
    good, bad = [], []
    for source, lines in files.items():
        text = {n: (b[:-1] if b.endswith(b"\r") else b).decode("iso-8859-1") for n, b in lines.items()}
        header = text.get(1)
        numbers = sorted(n for n in text if n > 1)
        i = 0
        while i < len(numbers):
            start = numbers[i]
            parts = [text[start]]
            while sum(p.count('"') for p in parts) % 2 == 1 and i + 1 < len(numbers):
                i += 1
                parts.append(text[numbers[i]])
            unclosed = sum(p.count('"') for p in parts) % 2 == 1
            i += 1
            record = "\n".join(parts)
            fields, current, quotes = [], "", 0
            for ch in record:
                if ch == "," and quotes % 2 == 0:
                    fields.append(current)
                    current = ""
                else:
                    current += ch
                    quotes += ch == '"'
            fields.append(current)
            values = []
            for f in fields:
                if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
                    values.append(f[1:-1].replace('""', '"'))
                else:
                    values.append(None if f == "" else f)
            age = values[7] if len(values) > 7 else None
            age_ok = age is None or (_INT.fullmatch(age) is not None and -2 ** 31 <= int(age) < 2 ** 31)
            reason = ("header" if record == header else "unclosed_quote" if unclosed
                      else "field_count" if len(values) != 14 else None if age_ok else "age")
            if reason:
                bad.append((source, start, record, reason))
            else:
                good.append((source, start, *values[:7], None if age is None else int(age), *values[8:]))
    return good, bad


HEADER = b"EEID,Full Name,Job Title,Department,Business Unit,Gender,Ethnicity,Age,Hire Date,Annual Salary,Bonus %,Country,City,Exit Date"
# Made-up landed files with every kind of fault the reader must handle.
FILE_A = [
    HEADER + b"\r",
    b'E00001,"Ana ""Bee"" Lee",Analyst,IT,Corporate,Female,Asian,30,4/8/2016,"$50,000",10%,Brazil,S\xe3o Paulo,\r',
    b'E00002,"Wenm\xed',
    b'Karapa",Clerk,Sales,Corporate,Male,White,48,4/3/2013,54000,0%,United States,Chicago,',
    b"",
    b"E00003,too,few,fields,here,,,,,",
    b"E00004,a,b,c,d,e,f,forty,1/1/2020,1,2,g,h,",
    HEADER,
    b'E00005,"",,x,y,z,w,+41,1/1/2020,1,2,g,h,6/20/2003',
    b"E00006,a,b,c,d,e,f,99999999999,1/1/2020,1,2,g,h,",
    b'E00007,"open quote never closed,a,b,c,d,e,40,1/1/2020,1,2,g,h,',
    b"E00008,a,b,c,d,e,f,41,1/1/2020,1,2,g,h,",
]
FILE_B = [HEADER, b"E00009, spaced ,b,c,d,e,f,-3,1/1/2020,1,2,g,h,", b"E00010,a,b,c,d,e,f,,1/1/2020,1,2,g,h,,extra"]


def made_up_lines(spark, twice: bool = True):
    at = dt.datetime(2025, 1, 2, 3, 4, 5)
    rows = [("landing/a.csv", i + 1, bytearray(b), at) for i, b in enumerate(FILE_A)]
    rows += [("landing/b.csv", i + 1, bytearray(b), at) for i, b in enumerate(FILE_B)]
    if twice:
        rows += [("landing/b.csv", i + 1, bytearray(b), at) for i, b in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, raw_line binary, received_at timestamp")


def test_made_up_files_match_direct_reading(spark):
    lines = made_up_lines(spark)
    rows = [(r["source_file"], r["line_no"], r["raw_line"]) for r in lines.collect()]
    good, bad = brute_read(rows)
    assert {b[3] for b in bad} == {"header", "unclosed_quote", "field_count", "age"}
    assert bag(parse_export_files(lines).collect()) == bag(good)
    assert bag(quarantine_bad_lines(lines).collect()) == bag(bad)


def test_quoted_line_break_and_latin1(spark):
    got = {r["employee_id"]: r for r in parse_export_files(made_up_lines(spark)).collect()}
    assert got["E00002"]["full_name"] == "Wenmí\nKarapa" and got["E00002"]["line_no"] == 3
    assert got["E00001"]["full_name"] == 'Ana "Bee" Lee' and got["E00001"]["city"] == "São Paulo"
    assert got["E00005"]["full_name"] == "" and got["E00005"]["job_title"] is None and got["E00005"]["age"] == 41
    assert got["E00009"]["full_name"] == " spaced "


def test_strict_read_fails_on_any_bad_record(spark):
    with pytest.raises(Exception):
        read_strict_csv(made_up_lines(spark)).select("employee_id").collect()
    clean = made_up_lines(spark).where("source_file = 'landing/b.csv' and line_no < 3")
    assert [r["employee_id"] for r in read_strict_csv(clean).collect()] == ["E00009"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_export_lines_match_direct_reading(spark, data_root, folder):
    path = f"{data_root}/{folder}/export_lines.parquet"
    rows = duckdb.connect().execute(f"SELECT source_file, line_no, raw_line FROM '{path}'").fetchall()
    good, bad = brute_read(rows)
    lines = spark.read.parquet(path)
    assert bag(parse_export_files(lines).collect()) == bag(good)
    assert bag(quarantine_bad_lines(lines).collect()) == bag(bad)


def test_quarantine_summary_counts_by_file_and_reason(spark):
    from rowsmith.sources.export_lines import quarantine_summary
    lines = made_up_lines(spark)
    rows = [(r["source_file"], r["line_no"], r["raw_line"]) for r in lines.collect()]
    _, bad = brute_read(rows)
    expected = {}
    for source, line_no, _, reason in bad:
        count, first = expected.get((source, reason), (0, line_no))
        expected[(source, reason)] = (count + 1, min(first, line_no))
    got = {(r["source_file"], r["reason"]): (r["records"], r["first_line_no"])
           for r in quarantine_summary(lines).collect()}
    assert got == expected


def test_many_multiline_records_across_partitions(spark):
    """Made-up files with hundreds of quoted line breaks, so odd-quote lines span many range partitions."""
    import random
    rng = random.Random(11)
    at = dt.datetime(2025, 1, 2, 3, 4, 5)
    rows = []
    for f in range(3):
        name = f"landing/big{f}.csv"
        lines = [HEADER]
        for i in range(600):
            kind = rng.random()
            if kind < 0.3:
                lines += [f'E{i:05d},"first'.encode(), f'second",t,d,u,g,e,{20 + i % 40},1/1/2020,1,2,c,x,'.encode()]
            elif kind < 0.35:
                lines += [f'E{i:05d},"a'.encode(), b"middle", f'c",t,d,u,g,e,30,1/1/2020,1,2,c,x,'.encode()]
            elif kind < 0.4:
                lines.append(f'E{i:05d},"say ""hi""",t,d,u,g,e,31,1/1/2020,1,2,c,x,'.encode())
            else:
                lines.append(f"E{i:05d},n{i},t,d,u,g,e,32,1/1/2020,1,2,c,x,".encode())
        if f == 2:
            lines.append(b'E99999,"never closed,t,d')
            lines.append(b"trailing line")
        rows += [(name, n + 1, bytearray(b), at) for n, b in enumerate(lines)]
    lines_df = spark.createDataFrame(rows, "source_file string, line_no bigint, raw_line binary, received_at timestamp")
    good, bad = brute_read([(r[0], r[1], bytes(r[2])) for r in rows])
    assert sum(1 for g in good if "\n" in (g[3] or "")) > 150
    assert {b[3] for b in bad} == {"unclosed_quote"}
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        assert bag(parse_export_files(lines_df.repartition(5)).collect()) == bag(good)
        assert bag(quarantine_bad_lines(lines_df).collect()) == bag(bad)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_a_stray_quote_in_a_long_file_is_one_bad_record(spark):
    line = "E00001,Ann Lee,Clerk,Ops,Corporate,F,X,30,1/2/2020,50000,5%,US,Austin,"
    rows = [("f.csv", k, bytearray(('"' if k == 2 else "").encode() + line.encode()), None) for k in range(1, 60_001)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, raw_line binary, received_at timestamp")
    assert [(r.line_no, r.reason) for r in quarantine_bad_lines(lines).select("line_no", "reason").collect()] == [(2, "unclosed_quote")]


def test_misencoded_lines_match_a_direct_reading(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    expected = set()
    for row in lines.collect():
        raw = bytes(row.raw_line)
        try:
            meant = raw.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if not raw.isascii():
            expected.add((row.source_file, row.line_no, raw.decode("latin-1").removesuffix("\r"), meant.removesuffix("\r")))
    got = [tuple(r) for r in misencoded_lines(lines).collect()]
    assert expected and len(got) == len(expected) and set(got) == expected
