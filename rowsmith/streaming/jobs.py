"""Structured Streaming jobs over arriving staged rows and landed export lines.

Every job reads a file stream, keeps its progress in a streaming checkpoint and
writes each micro-batch's output to a folder named after the batch id. A batch
that is replayed after a failure overwrites its own folder, and state tables are
read only from earlier batches, so restarts never lose or double rows.

* ``first_seen``: each employee id once, at its first row in arrival order.
* ``monthly_new_hires``: ids counted once, in the month of their first row's hire date.
* ``quality_counts``: per arrival day, row, missing-id, age-outlier and missing-salary counts
  (a stateful streaming aggregation; only updated days are written per batch).
* ``running_medians``: the medians that cleaning fills in, as of each arrival time.
* ``master_update``: the production table, kept current whatever order snapshots arrive in.
* ``incremental_export_load``: stage landed files as their lines arrive, quarantine bad records.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith import schemas
from rowsmith.functions.dates import is_readable_date, parse_date_text, utc_date
from rowsmith.functions.errors import fail_if
from rowsmith.functions.numbers import digits_to_int, round_half_even
from rowsmith.operators.cleaning import typed_records
from rowsmith.operators.history import latest_snapshot_per_employee
from rowsmith.operators.quality import require_readable
from rowsmith.operators.running import running_middles
from rowsmith.sources.export_lines import RECORDS_SCHEMA, export_records, staged_part
from rowsmith.sources.versions import merge_version, read_version
from rowsmith.workdir import materialize, release

ORDER = ("received_at", "source_file", "line_no")


def _batch_path(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch_id={batch_id}")


def _earlier(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """Rows written by batches before ``batch_id`` (an empty frame before the first batch)."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return spark.createDataFrame([], schema)
    done = spark.read.schema(schema + ", batch_id long").parquet(root)
    return done.where(F.col("batch_id") < batch_id).drop("batch_id")


def _run(stream: DataFrame, handle, checkpoint: str, trigger_once: bool = True) -> None:
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if trigger_once else query
    query.start().awaitTermination()


def table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table as a stream of its files, whether it is one file or a folder of parts."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(schema)
    if found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def read_staged_stream(spark: SparkSession, path: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged rows as a file stream (Parquet files under ``path``, optionally filtered by name)."""
    reader = spark.readStream.schema(schemas.STAGED_TABLE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# --- first row per id -------------------------------------------------------------------------

_FIRST_SCHEMA = "employee_id string, source_file string, line_no bigint, received_at timestamp, hire_date string"


def _first_rows(batch: DataFrame) -> DataFrame:
    """Each id's first row of the batch in (received_at, source_file, line_no) order (partial aggregate)."""
    first = (batch.where(F.col("employee_id").isNotNull())
             .groupBy("employee_id")
             .agg(F.min(F.struct(*ORDER, "hire_date")).alias("_f")))
    return first.select("employee_id", "_f.source_file", "_f.line_no", "_f.received_at", "_f.hire_date")


def first_seen(stream: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Run the stream to its end; returns each id with the position and arrival time of its first row."""
    spark = stream.sparkSession
    seen_root = posixpath.join(out_root, "seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = _earlier(spark, seen_root, batch_id, _FIRST_SCHEMA).select("employee_id")
        new = _first_rows(batch).join(seen, "employee_id", "left_anti")
        new.write.mode("overwrite").parquet(_batch_path(seen_root, batch_id))

    _run(stream, handle, checkpoint)
    return read_first_seen(spark, out_root)


def read_first_seen(spark: SparkSession, out_root: str) -> DataFrame:
    return _earlier(spark, posixpath.join(out_root, "seen"), 1 << 62, _FIRST_SCHEMA).select(
        "employee_id", "source_file", "line_no", "received_at")


def monthly_new_hires(stream: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Run the stream to its end; returns new ids per hire month of their first row (running totals)."""
    spark = stream.sparkSession
    seen_root = posixpath.join(out_root, "seen")
    counts_root = posixpath.join(out_root, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = _earlier(spark, seen_root, batch_id, _FIRST_SCHEMA).select("employee_id")
        new = _first_rows(batch).join(seen, "employee_id", "left_anti")
        new.write.mode("overwrite").parquet(_batch_path(seen_root, batch_id))
        written = spark.read.schema(_FIRST_SCHEMA).parquet(_batch_path(seen_root, batch_id))
        month = F.trunc(parse_date_text(F.col("hire_date"), "raise", "hire_date"), "month")
        (written.where(F.col("hire_date").isNotNull())
         .groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("new_hires"))
         .repartition(1).write.mode("overwrite").parquet(_batch_path(counts_root, batch_id)))

    _run(stream, handle, checkpoint)
    return read_monthly_new_hires(spark, out_root)


def read_monthly_new_hires(spark: SparkSession, out_root: str) -> DataFrame:
    counts = _earlier(spark, posixpath.join(out_root, "counts"), 1 << 62, "month date, new_hires long")
    return counts.groupBy("month").agg(F.sum("new_hires").cast("long").alias("new_hires"))


# --- arrival-day quality counts -------------------------------------------------------------

_QUALITY_SCHEMA = "day date, rows long, null_ids long, age_outliers long, null_salaries long"


def quality_counts(stream: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Run the stream to its end; returns per UTC arrival day the running quality counts."""
    spark = stream.sparkSession
    lo, hi = schemas.AGE_RANGE
    running = stream.groupBy(utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("employee_id").isNull()).alias("null_ids"),
        F.count_if(~F.col("age").between(lo, hi)).alias("age_outliers"),
        F.count_if(F.col("annual_salary").isNull()).alias("null_salaries"),
    )
    root = posixpath.join(out_root, "updates")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(1).write.mode("overwrite").parquet(_batch_path(root, batch_id))

    query = (running.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    query.start().awaitTermination()
    return read_quality_counts(spark, out_root)


def read_quality_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest update of each day (updates hold running totals, so the newest one is current)."""
    updates = spark.read.schema(_QUALITY_SCHEMA + ", batch_id long").parquet(posixpath.join(out_root, "updates"))
    newest = Window.partitionBy("day").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") == 1)
            .select("day", "rows", "null_ids", "age_outliers", "null_salaries"))


# --- medians ----------------------------------------------------------------------------------

_TOTALS_SCHEMA = "name string, value int, w long"
_MEDIANS_SCHEMA = "received_at timestamp, rows_so_far long, age_median int, salary_median int, bonus_median int, hire_date_median date"


def _median_values() -> dict[str, Column]:
    """The values to count, as ints. Every row has one for ``rows``, which also fails on an exit date that can't be read."""
    exit_date = F.col("exit_date")
    return {"rows": fail_if(~is_readable_date(exit_date), F.concat(F.lit("unreadable exit_date: "), exit_date), F.lit(0)),
            "age": F.col("age"), "salary": digits_to_int(F.col("annual_salary"), name="annual_salary"),
            "bonus": digits_to_int(F.col("bonus_percent"), name="bonus_percent"),
            "hire_date": F.unix_date(parse_date_text(F.col("hire_date"), name="hire_date"))}


def running_medians(stream: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Run the stream to its end; returns the medians over all rows up to each arrival time, and the number of rows.

    Each batch counts its values once and adds the totals of the batches before, which have one row for each different
    value, however many rows there were. Rows come in the order of their arrival times; one stamped earlier than a batch
    before counts from the latest time of that batch on.
    """
    spark = stream.sparkSession
    totals_root, medians_root = posixpath.join(out_root, "totals"), posixpath.join(out_root, "medians")
    values = _median_values()

    def handle(batch: DataFrame, batch_id: int) -> None:
        before, latest = spark.createDataFrame([], _TOTALS_SCHEMA), None
        if batch_id:
            before = spark.read.schema(_TOTALS_SCHEMA).parquet(_batch_path(totals_root, batch_id - 1))
            past = spark.read.schema(_MEDIANS_SCHEMA).parquet(_batch_path(medians_root, batch_id - 1))
            latest = past.agg(F.unix_micros(F.max("received_at"))).first()[0]
        time = F.greatest("received_at", F.timestamp_micros(F.lit(latest).cast("long")))
        found = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), value.alias("value")) for name, value in values.items()]))
        counts = materialize(batch.select(time.alias("time"), found.alias("x")).select("time", "x.*").where("value is not null")
                             .groupBy("name", "time", "value").agg(F.count("*").alias("w")))
        every = counts.unionByName(before, allowMissingColumns=True)
        middles = running_middles(every, list(values))
        of = lambda name, value: F.max(F.when(F.col("name") == name, value))
        median = lambda name: of(name, round_half_even((F.col("low").cast("double") + F.col("high")) / 2)).alias(f"{name}_median")
        (middles.groupBy(F.col("time").alias("received_at"))
         .agg(of("rows", F.col("n")).alias("rows_so_far"), *map(median, ("age", "salary", "bonus")),
              F.date_from_unix_date(of("hire_date", F.col("high"))).alias("hire_date_median"))
         .write.mode("overwrite").parquet(_batch_path(medians_root, batch_id)))
        every.groupBy("name", "value").agg(F.sum("w").alias("w")).write.mode("overwrite").parquet(_batch_path(totals_root, batch_id))
        release(counts)

    _run(stream, handle, checkpoint)
    return read_running_medians(spark, out_root)


def read_running_medians(spark: SparkSession, out_root: str) -> DataFrame:
    """One row for each arrival time, from the last batch that brought rows of it."""
    found = spark.read.schema(_MEDIANS_SCHEMA + ", batch_id long").parquet(posixpath.join(out_root, "medians"))
    rest = [c for c in found.columns if c not in ("received_at", "batch_id")]
    return found.groupBy("received_at").agg(F.max(F.struct("batch_id", *rest)).alias("_r")).select("received_at", *[f"_r.{c}" for c in rest])


# --- production table ------------------------------------------------------------------------

# The table remembers where each row came from, so it is also the state that tells newer snapshots from older ones.
_SNAPSHOT = T.StructType([T.StructField("snapshot_at", T.TimestampType()), T.StructField("source_file", T.StringType()),
                          T.StructField("line_no", T.LongType())])
LIVE_SCHEMA = T.StructType([*schemas.PRODUCTION_SCHEMA.fields, *_SNAPSHOT.fields])


def _newest(old: DataFrame, new: DataFrame) -> DataFrame:
    """For each employee the row of the latest snapshot; rows that never came from one are the oldest."""
    rest = [f.name for f in schemas.PRODUCTION_SCHEMA if f.name != "employee_id"]
    newest = old.unionByName(new).groupBy("employee_id").agg(F.max(F.struct(*_SNAPSHOT.fieldNames(), *rest)).alias("_r"))
    return newest.select("employee_id", "_r.*").select(*LIVE_SCHEMA.fieldNames())


def master_update(stream: DataFrame, root: str, checkpoint: str, initial: str | None = None) -> DataFrame:
    """Run the stream of staged rows to its end; returns the production table with the time of each row's snapshot.

    A known employee takes the values of their newest snapshot, even if an older one arrives later. Others keep their
    row of the table ``initial``, without a snapshot time. Each batch merges its newest row per employee into the table's
    buckets and commits a new version. A batch that is repeated after a stop finds its rows in place and changes nothing.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        require_readable(batch)
        latest = latest_snapshot_per_employee(batch, with_position=True).withColumnRenamed("exported_at", "snapshot_at")
        changes = materialize(typed_records(latest).select(*LIVE_SCHEMA.fieldNames()))
        merge_version(changes, root, LIVE_SCHEMA, "employee_id", _newest, initial)
        release(changes)

    _run(stream, handle, checkpoint)
    return read_version(spark, root, LIVE_SCHEMA, initial).drop("source_file", "line_no")


# --- landed files, one at a time ------------------------------------------------------------

_LINES_SCHEMA = "source_file string, line_no long, raw_line binary, received_at timestamp"
_FILES_SCHEMA = "source_file string"
# Folders of each batch's lines, by a hash of the file name; a batch reads those of its own files alone.
LINE_BUCKETS = 32


def _line_bucket() -> Column:
    return F.pmod(F.xxhash64("source_file"), F.lit(LINE_BUCKETS)).cast("int").alias("bucket")


def _landed_lines(spark: SparkSession, lines_root: str, batch_id: int, files: DataFrame) -> DataFrame:
    """All lines of ``files`` that batches up to ``batch_id`` brought."""
    touched = [row[0] for row in files.select(_line_bucket()).distinct().collect()]
    landed = _earlier(spark, lines_root, batch_id + 1, _LINES_SCHEMA + ", bucket int").where(F.col("bucket").isin(touched))
    return landed.drop("bucket").join(files, "source_file", "left_semi")


def incremental_export_load(lines: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Stage landed export lines as they arrive; returns the staged rows after the stream.

    All landed lines are kept, in buckets by file. When a batch brings lines of a file, the file is parsed again from everything
    landed so far and its newer records replace the older ones, so a file may arrive in any number of batches
    and a record may span them. Lines that land twice count once. Each batch writes folders of its own:
    ``lines``, ``files`` (those it parsed) and ``records`` (staged and quarantined).
    """
    spark = lines.sparkSession
    lines_root, files_root, records_root = (posixpath.join(out_root, name) for name in ("lines", "files", "records"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.select("source_file", "line_no", "raw_line", "received_at", _line_bucket())
         .write.mode("overwrite").partitionBy("bucket").parquet(_batch_path(lines_root, batch_id)))
        brought = spark.read.schema(_LINES_SCHEMA).parquet(_batch_path(lines_root, batch_id))
        brought.select("source_file").distinct().repartition(1).write.mode("overwrite").parquet(_batch_path(files_root, batch_id))
        landed = _landed_lines(spark, lines_root, batch_id, spark.read.schema(_FILES_SCHEMA).parquet(_batch_path(files_root, batch_id)))
        export_records(landed).write.mode("overwrite").partitionBy("outcome").parquet(_batch_path(records_root, batch_id))

    _run(lines, handle, checkpoint)
    return read_incremental_staged(spark, out_root)


def read_incremental_staged(spark: SparkSession, out_root: str) -> DataFrame:
    """The staged rows of every file, from the last batch that parsed it."""
    files = spark.read.schema(_FILES_SCHEMA + ", batch_id long").parquet(posixpath.join(out_root, "files"))
    newest = files.groupBy("source_file").agg(F.max("batch_id").alias("batch_id"))
    schema = T.StructType([*RECORDS_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    records = spark.read.schema(schema).parquet(posixpath.join(out_root, "records"))
    return staged_part(records.join(newest, ["source_file", "batch_id"], "left_semi"))
