"""Production table writes: recreate, all-or-nothing append, versioned upsert."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from rowsmith import schemas
from rowsmith.sources.csv_files import read_csv


def production_rows(spark, rows):
    full = [tuple([r.get(c) for c in schemas.RECORD_COLUMNS]) for r in rows]
    return spark.createDataFrame(full, schemas.PRODUCTION_SCHEMA)


def test_read_csv_golden_file(spark, tmp_path):
    from test_golden import GOLDEN
    path = tmp_path / "golden.csv"
    path.write_bytes(GOLDEN.encode("iso-8859-1"))
    rows = read_csv(spark, str(path)).orderBy("line_no").collect()
    assert len(rows) == 11
    assert rows[0]["full_name"] == "  ana o'neil " and rows[0]["city"] == "são paulo"
    assert rows[2]["employee_id"] is None and rows[4]["full_name"] is None
    bad = tmp_path / "bad.csv"
    bad.write_bytes(GOLDEN.encode("iso-8859-1").replace(b",30,", b",thirty,"))
    with pytest.raises(Exception):
        read_csv(spark, str(bad)).select("employee_id").collect()
    assert os.path.exists(path)


def test_read_csv_order_follows_the_file_across_splits(spark, tmp_path):
    from rowsmith.sources.csv_files import CSV_ROW_ORDER
    from rowsmith.operators.ordering import rank_rows
    header = "EEID,Name,Title,Dept,Unit,Gender,Ethnicity,Age,Hired,Salary,Bonus,Country,City,Exit\n"
    # Made-up rows whose name records their line, spread over many small splits.
    body = "".join(f"E{i:05d},name {i},t,d,u,g,e,30,1/1/2020,1,2,c,x,\n" for i in range(1, 20001))
    path = tmp_path / "many.csv"
    path.write_text(header + body, encoding="iso-8859-1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        rows = rank_rows(read_csv(spark, str(path)), list(CSV_ROW_ORDER), "r").select("r", "full_name").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["r"], r["full_name"]) for r in rows) == [(i, f"name {i}") for i in range(1, 20001)]
