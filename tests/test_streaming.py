"""Streaming jobs over made-up landing folders, stopped and restarted between arrivals."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from helpers import bag
from rowsmith import schemas
from rowsmith.sources.export_lines import parse_export_files
from rowsmith.streaming import jobs as S
from test_export_lines import FILE_A, FILE_B

STAGED_ARROW = pa.schema([("source_file", pa.string()), ("line_no", pa.int64())]
                         + [(c, pa.int32() if c == "age" else pa.string()) for c in schemas.RECORD_COLUMNS]
                         + [("exported_at", pa.timestamp("us", tz="UTC")), ("received_at", pa.timestamp("us", tz="UTC"))])


def land(folder, name, rows, schema, when):
    """Write one landed Parquet file, stamped with its arrival time so the stream takes files in order."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    stamp = when.timestamp()
    os.utime(path, (stamp, stamp))


def staged_row(source, line, emp, hire, received, age=40, salary="$50,000"):
    row = {c: None for c in schemas.RECORD_COLUMNS}
    row.update(source_file=source, line_no=line, employee_id=emp, hire_date=hire, age=age, annual_salary=salary,
               exported_at=received - dt.timedelta(days=1), received_at=received)
    return row


# Made-up arrivals: three files on three days; E2 appears in all of them, E3 twice in one file.
DAY = dt.datetime(2025, 3, 1, 8, tzinfo=dt.timezone.utc)
ARRIVALS = [
    ("a.parquet", [staged_row("a.csv", 2, "E1", "1/5/2020", DAY), staged_row("a.csv", 3, "E2", None, DAY),
                   staged_row("a.csv", 4, None, "1/9/2020", DAY, age=12)]),
    ("b.parquet", [staged_row("b.csv", 5, "E3", "2020-02-01", DAY + dt.timedelta(days=1)),
                   staged_row("b.csv", 2, "E3", "3/3/2020", DAY + dt.timedelta(days=1), salary=None),
                   staged_row("b.csv", 3, "E2", "1/1/2021", DAY + dt.timedelta(days=1), age=70)]),
    ("c.parquet", [staged_row("c.csv", 2, "E4", "2/2/2020", DAY + dt.timedelta(days=2)),
                   staged_row("c.csv", 3, "E2", "1/1/2021", DAY + dt.timedelta(days=2))]),
]


def run_in_two_parts(spark, tmp_path, job):
    folder = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, (name, rows) in enumerate(ARRIVALS[:2]):
        land(folder, name, rows, STAGED_ARROW, DAY + dt.timedelta(hours=i))
    job(S.read_staged_stream(spark, folder, max_files_per_trigger=1), out, ckpt)
    name, rows = ARRIVALS[2]
    land(folder, name, rows, STAGED_ARROW, DAY + dt.timedelta(hours=5))
    return job(S.read_staged_stream(spark, folder, max_files_per_trigger=1), out, ckpt)


def test_first_seen_emits_each_id_once_across_restarts(spark, tmp_path):
    got = run_in_two_parts(spark, tmp_path, S.first_seen).collect()
    assert sorted((r["employee_id"], r["source_file"], r["line_no"]) for r in got) == [
        ("E1", "a.csv", 2), ("E2", "a.csv", 3), ("E3", "b.csv", 2), ("E4", "c.csv", 2)]


def test_monthly_new_hires_counts_first_rows_only(spark, tmp_path):
    got = {r["month"].isoformat(): r["new_hires"] for r in run_in_two_parts(spark, tmp_path, S.monthly_new_hires).collect()}
    # E1 January, E2 first row has no hire date, E3's first row (b.csv:2) is March, E4 February.
    assert got == {"2020-01-01": 1, "2020-03-01": 1, "2020-02-01": 1}


def test_quality_counts_per_arrival_day(spark, tmp_path):
    got = {r["day"].isoformat(): (r["rows"], r["null_ids"], r["age_outliers"], r["null_salaries"])
           for r in run_in_two_parts(spark, tmp_path, S.quality_counts).collect()}
    assert got == {"2025-03-01": (3, 1, 1, 0), "2025-03-02": (3, 0, 1, 1), "2025-03-03": (2, 0, 0, 0)}


LINES_ARROW = pa.schema([("source_file", pa.string()), ("line_no", pa.int64()), ("raw_line", pa.binary()),
                         ("received_at", pa.timestamp("us", tz="UTC"))])


def test_incremental_load_equals_batch_parse_and_ignores_relandings(spark, tmp_path):
    folder = str(tmp_path / "lines")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def lines(name, content):
        return [{"source_file": name, "line_no": i + 1, "raw_line": b, "received_at": DAY} for i, b in enumerate(content)]

    land(folder, "1.parquet", lines("landing/a.csv", FILE_A), LINES_ARROW, DAY)
    ddl = "source_file string, line_no bigint, raw_line binary, received_at timestamp"
    first = S.incremental_export_load(
        spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).parquet(folder), out, ckpt).count()
    land(folder, "2.parquet", lines("landing/b.csv", FILE_B), LINES_ARROW, DAY + dt.timedelta(hours=1))
    land(folder, "3.parquet", lines("landing/a.csv", FILE_A), LINES_ARROW, DAY + dt.timedelta(hours=2))
    stream = spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).parquet(folder)
    got = S.incremental_export_load(stream, out, ckpt)
    batch = spark.read.parquet(os.path.join(folder, "1.parquet"), os.path.join(folder, "2.parquet"))
    assert first > 0
    assert bag(got.collect()) == bag(parse_export_files(batch).collect())


def test_incremental_job_on_given_lines_equals_batch_parse(spark, sf0001):
    from rowsmith.plans import jobs
    streamed = jobs.incremental_export_load(spark, sf0001)
    batch = parse_export_files(spark.read.parquet(os.path.join(sf0001, "export_lines.parquet")))
    assert bag(streamed.collect()) == bag(batch.collect())


def test_streams_read_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/staff_export.parquet").repartition(3).write.parquet(str(tmp_path / "staff_export.parquet"))
    from rowsmith.plans import jobs
    one = jobs.streaming_first_seen(spark, sf0001)
    parts = jobs.streaming_first_seen(spark, str(tmp_path))
    assert parts.count() == one.count() > 0 and parts.exceptAll(one).count() == 0


def test_a_file_that_lands_in_two_batches_is_staged_whole(spark, sf0001, tmp_path):
    from rowsmith.sources.export_lines import parse_export_files
    lines = spark.read.parquet(f"{sf0001}/export_lines.parquet")
    landing, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))
    for part in (lines.where("line_no % 2 = 1"), lines.where("line_no % 2 = 0")):
        part.write.mode("append").parquet(landing)
        stream = spark.readStream.schema(lines.schema).parquet(landing)
        got = S.incremental_export_load(stream, out, progress)
    want = parse_export_files(lines)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_production_table_ignores_late_older_snapshots(spark, tmp_path):
    """Snapshots taken on days 1 to 4 land in different orders, one of them twice, with a stop after two files."""
    initial = str(tmp_path / "master")
    known = [("E2", 50), ("E7", 60)]
    spark.createDataFrame([(i, *[age if c == "age" else None for c in schemas.RECORD_COLUMNS[1:]]) for i, age in known],
                          schemas.PRODUCTION_SCHEMA).write.parquet(initial)

    def snapshot(day, ids):
        rows = [staged_row(f"{day}.csv", n, i, "2020-02-01", DAY, age=20 + day, salary="$50,000") for n, i in enumerate(ids)]
        return [row | {"exported_at": DAY + dt.timedelta(days=day), "full_name": " ann LEE"} for row in rows]

    files = {1: snapshot(1, ["E1", "E2", None]), 2: snapshot(2, ["E1"]), 3: snapshot(3, ["E3", "E1"]), 4: snapshot(4, ["E3"])}
    results = []
    for name, order in (("a", [1, 2, 3, 4]), ("b", [4, 3, 2, 3, 1])):
        folder, root, checkpoint = (str(tmp_path / name / part) for part in ("landing", "table", "checkpoint"))
        for part in (order[:2], order[2:]):
            for day in part:
                n = len(os.listdir(folder)) if os.path.exists(folder) else 0
                land(folder, f"{n}.parquet", files[day], STAGED_ARROW, DAY + dt.timedelta(hours=n))
            table = S.master_update(S.read_staged_stream(spark, folder, max_files_per_trigger=1), root, checkpoint, initial)
        results.append({r.employee_id: (r.age, r.full_name, r.annual_salary, r.snapshot_at and r.snapshot_at.day) for r in table.collect()})
    day = lambda k: (DAY + dt.timedelta(days=k)).day
    assert results[0] == results[1] == {
        "E1": (23, "Ann Lee", 50000, day(3)), "E2": (21, "Ann Lee", 50000, day(1)),
        "E3": (24, "Ann Lee", 50000, day(4)), "E7": (60, None, None, None)}


def test_a_batch_reads_the_lines_of_its_own_files_alone(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/export_lines.parquet")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    lines.write.parquet(landing)
    S.incremental_export_load(spark.readStream.schema(lines.schema).parquet(landing), out, str(tmp_path / "progress"))
    one = spark.createDataFrame([(lines.first()["source_file"],)], "source_file string")
    found = S._landed_lines(spark, f"{out}/lines", 0, one)
    assert found.count() == lines.join(one, "source_file", "left_semi").count() > 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.partition("PartitionFilters: [")[2].partition("]")[0]
