"""Reading plain CSV files: as typed rows, or line by line.

``read_csv`` takes fields by position and skips the header, never matching it. An
unquoted empty field is null and ``""`` is an empty string. With ``strict`` a
malformed record (wrong field count, a non-integer age) aborts the load: all
records are read in full before any row is handed back.

``read_lines`` numbers the lines of files of any size, which
``rowsmith.sources.export_lines`` turns into records, with bad ones set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowsmith import schemas
from rowsmith.operators.sizing import broadcast_if_small
from rowsmith.workdir import materialize

# Columns that order rows read by ``read_csv`` in file order.
CSV_ROW_ORDER = ("source_file", "block_start", "line_no")

# A null marker that never occurs in data, so that "" stays an empty string.
_NEVER = "\u0001"


def read_csv(spark: SparkSession, path: str, schema: StructType = schemas.STAGING_SCHEMA, sep: str = ",",
             encoding: str = "ISO-8859-1", strict: bool = True, multiline: bool = False) -> DataFrame:
    """Rows of the CSV files at ``path`` with ``schema``, led by ``source_file``, ``block_start`` and ``line_no``.

    (``source_file``, ``block_start``, ``line_no``) orders rows as they stand in their
    files: ``block_start`` is the byte offset of the split a row was read from, and
    ``line_no`` grows with the position inside that split (it is not the physical
    line number). ``multiline`` allows quoted line breaks, at the cost of reading
    each file in one task.
    """
    reader = (spark.read.schema(schema)
              .option("header", True).option("sep", sep).option("encoding", encoding)
              .option("quote", '"').option("escape", '"').option("nullValue", _NEVER)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST" if strict else "PERMISSIVE")
              .option("multiLine", multiline))
    rows = reader.csv(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_no"),
        *schema.fieldNames(),
    )
    if strict:
        # FAILFAST only sees the rows and columns that a query reads, so all of them are read here first.
        rows.agg(F.max(F.xxhash64(*schema.fieldNames()))).first()
    return rows


# Most splits of files whose line numbers are broadcast; more are joined by a shuffle.
SPLIT_BROADCAST_ROWS = 200_000


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, raw_line) for each line of the files in ``folder`` and the folders within.

    ``source_file`` is the path below ``folder``, ``line_no`` the physical line number from 1 and ``raw_line`` the bytes
    without the line feed, which alone ends a line. Large files are read in splits: each split's lines are counted, and
    the counts of the splits before it in the file give its first line number. The lines are written once to the shared
    folder, as their order in a split must not change between the count and its use.
    """
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    # Paths come percent-encoded, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    top = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri().getPath().rstrip("/") + "/"
    lines = materialize(text.select(
        F.substring(path, F.position(F.lit(top), path) + len(top), F.length(path)).alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_id"),
        F.col("value").cast("binary").alias("raw_line")))
    before = Window.partitionBy("source_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    # Written too, one row for each split: whoever reads the lines several times would count all of them each time.
    splits = materialize(lines.groupBy("source_file", "_split").agg(F.min("_id").alias("_first"), F.count("*").alias("_count")).select(
        "source_file", "_split", (F.coalesce(F.sum("_count").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return lines.join(broadcast_if_small(splits, SPLIT_BROADCAST_ROWS), ["source_file", "_split"]).select(
        "source_file", (F.col("_id") + F.col("_shift")).alias("line_no"), "raw_line")
