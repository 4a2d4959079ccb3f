"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime
import math

import duckdb

from rowsmith import schemas

RECORD_DDL = ", ".join(
    f"{c} {'int' if c == 'age' else 'string'}" for c in schemas.RECORD_COLUMNS
)
STAGED_DDL = "source_file string, line_no bigint, " + RECORD_DDL


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if hasattr(v, "item"):
        return norm_value(v.item())
    return v


def bag(rows) -> list:
    """Rows as a sorted list of tuples with normalised values (order-insensitive comparison)."""
    return sorted((tuple(repr(norm_value(x)) for x in r) for r in rows))


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("staff_export", "staff_master", "export_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def duck_rows(con, sql: str) -> list:
    return con.execute(sql).fetchall()
