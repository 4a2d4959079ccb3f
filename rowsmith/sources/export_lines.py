"""Landed CSV export lines to staged employee rows, with bad records set aside.

Input is one row per physical line: ``source_file``, ``line_no`` (from 1),
``raw_line`` (bytes without the line feed) and ``received_at``. Lines decode as
ISO-8859-1 and lose one trailing carriage return. Line 1 of each file is its
header. A record is one line, or several while a double-quoted field is open.

Finding multi-line records needs, for every line, whether an odd number of
quote characters came before it in its file. Only lines with an odd quote count
open or close a record, so only those are ranked (with the distributed global
rank, not a per-file window: one file may hold a large share of all lines). The
spans they delimit are expanded to their member lines and joined back on
``(source_file, line_no)``, a key that is unique per line and so spreads evenly.
Single-line records, nearly all of them, never pass through a grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowsmith import schemas
from rowsmith.operators.ordering import rank_rows
from rowsmith.operators.quality import require_readable
from rowsmith.operators.sizing import broadcast_if_small
from rowsmith.workdir import materialize

FIELD_COUNT = len(schemas.RECORD_COLUMNS)
# One field after its comma: anything but commas, and quoted parts that may hold them. The pattern
# never steps back, so its time grows with the record alone, and a record may have any length.
_FIELD = r'\G,((?:[^",]++|"[^"]*+")*+)'
_QUOTED = r'(?s)^"(.*)"\z'
_INT_TEXT = r"^[+-]?[0-9]+\z"
# Largest header table (one row per file) that is broadcast; beyond it the join shuffles.
HEADER_BROADCAST_ROWS = 200_000

# Schema of ``export_records``; a table of no records can only be read back with it.
RECORDS_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()), *schemas.STAGING_SCHEMA.fields,
    *[T.StructField(name, T.StringType()) for name in ("raw_text", "reason", "outcome")]])

# Columns whose text the cleaning job has to read.
_READ_TO_CLEAN = ["employee_id", *schemas.NUMERIC_TEXT_COLUMNS, *schemas.DATE_COLUMNS]

REASONS = ["header", "unclosed_quote", "field_count", "age"]


def _decoded(lines: DataFrame) -> DataFrame:
    """Decoded text and odd-quote flag of every line row (copies not yet removed)."""
    text = F.regexp_replace(F.decode("raw_line", "ISO-8859-1"), "\r\\z", "")
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    return lines.select("source_file", "line_no", text.alias("text"), (quotes % 2 == 1).alias("odd"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct (source_file, line_no): decoded text and whether its quote count is odd.

    Copies of a line (a file that landed twice) count once. Copies are identical, so a
    plain ``distinct`` over the three columns removes them with a hash aggregate
    (partial on each map task) instead of a sort-based first-value aggregate.
    """
    return _decoded(lines.select("source_file", "line_no", "raw_line").distinct())


def _spans(lines: DataFrame) -> DataFrame:
    """Multi-line record spans: (source_file, start, end, closed) from the odd-quote lines.

    Everything here starts from the raw lines filtered or aggregated before any
    shuffle (odd-quote lines after line 1, the last line number per file), so the
    full set of lines is never shuffled for it.
    """
    odd = (_decoded(lines.where(F.col("line_no") > 1)).where(F.col("odd"))
           .select("source_file", "line_no").distinct())
    ranked = rank_rows(odd, ["source_file", "line_no"], "_r")
    # One row per file with odd lines; broadcast when a count shows it is small, so
    # the odd lines of one large file are not gathered on one task by a shuffle join.
    first = broadcast_if_small(ranked.groupBy("source_file").agg(F.min("_r").alias("_r0")), HEADER_BROADCAST_ROWS)
    indexed = ranked.join(first, "source_file").withColumn("_k", F.col("_r") - F.col("_r0"))
    openers = indexed.where(F.col("_k") % 2 == 0).select("source_file", F.col("line_no").alias("start"), "_r")
    # A closer pairs with the opener just before it in the global rank, always of the same file.
    closers = indexed.where(F.col("_k") % 2 == 1).select(
        "source_file", F.col("line_no").alias("end"), (F.col("_r") - 1).alias("_r"))
    paired = openers.join(closers, ["source_file", "_r"], "left")
    last_line = lines.groupBy("source_file").agg(F.max("line_no").alias("_last"))
    return (paired.join(last_line, "source_file")
            .select("source_file", "start", F.coalesce("end", "_last").alias("end"),
                    F.col("end").isNotNull().alias("closed")))


def assemble_records(lines: DataFrame, decoded: DataFrame) -> DataFrame:
    """Records: (source_file, line_no of the first line, text with inner line feeds, closed).

    ``lines`` are the raw line rows, ``decoded`` their distinct decoded form (after line 1).
    """
    spans = _spans(lines)
    members = spans.select("source_file", F.explode(F.sequence("start", "end")).alias("line_no"), "start", "closed")
    tagged = decoded.join(members, ["source_file", "line_no"], "left")
    single = tagged.where(F.col("start").isNull()).select(
        "source_file", "line_no", "text", F.lit(True).alias("closed"))
    multi = (tagged.where(F.col("start").isNotNull())
             .groupBy("source_file", "start")
             .agg(F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("_parts"),
                  F.first("closed").alias("closed"))
             .select("source_file", F.col("start").alias("line_no"),
                     F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"), "closed"))
    return single.unionByName(multi)


def split_fields(text: Column) -> Column:
    """Fields of a record whose quotes are all closed: split on commas outside quotes, unwrap quoted
    fields, empty unquoted -> null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))

    def field(f: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), '""', '"')
        return F.when(f.rlike(_QUOTED), inner).when(f == "", F.lit(None)).otherwise(f)

    return F.transform(raw, field)


def classify_records(lines: DataFrame) -> DataFrame:
    """Every record after line 1 with its fields and, for bad ones, the first reason that applies."""
    # Headers come straight from the line-1 rows (a pushed-down filter), not from the full dedup.
    headers = broadcast_if_small(
        _decoded(lines.where(F.col("line_no") == 1)).select("source_file", F.col("text").alias("_header")).distinct(),
        HEADER_BROADCAST_ROWS)
    records = assemble_records(lines, decode_lines(lines.where(F.col("line_no") > 1)))
    fields = F.when(F.col("closed"), split_fields(F.col("text")))
    with_header = records.join(headers, "source_file", "left")
    age = F.get(F.col("_fields"), 7)
    age_ok = age.isNull() | (age.rlike(_INT_TEXT) & age.try_cast("int").isNotNull())
    reason = (F.when(F.col("text") == F.col("_header"), "header")
              .when(~F.col("closed"), "unclosed_quote")
              .when(F.size("_fields") != FIELD_COUNT, "field_count")
              .when(~age_ok, "age"))
    return (with_header.withColumn("_fields", fields)
            .withColumn("reason", reason)
            .drop("_header"))


def _staged_columns(classified: DataFrame) -> DataFrame:
    cols = []
    for i, f in enumerate(schemas.STAGING_SCHEMA.fields):
        value = F.get(F.col("_fields"), i)
        cols.append((value.try_cast("int") if f.name == "age" else value).alias(f.name, metadata=f.metadata))
    return classified.select("source_file", "line_no", *cols)


def parse_export_files(lines: DataFrame) -> DataFrame:
    """Good records as staged rows: source_file, line_no of the first line, the 14 fields (age an int)."""
    return _staged_columns(classify_records(lines).where(F.col("reason").isNull()))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Bad records with their text and the first reason: header, unclosed_quote, field_count or age."""
    return (classify_records(lines).where(F.col("reason").isNotNull())
            .select("source_file", "line_no", F.col("text").alias("raw_text"), "reason"))


def export_records(lines: DataFrame) -> DataFrame:
    """Every record once, with ``outcome`` 'staged' or 'quarantine', staged columns, raw text and reason.

    Writing this one frame partitioned by ``outcome`` produces both the staged table
    and the quarantine in a single pass over the lines.
    """
    classified = classify_records(lines)
    outcome = F.when(F.col("reason").isNull(), "staged").otherwise("quarantine")
    cols = []
    for i, f in enumerate(schemas.STAGING_SCHEMA.fields):
        value = F.when(F.col("reason").isNull(), F.get(F.col("_fields"), i))
        cols.append((value.try_cast("int") if f.name == "age" else value).alias(f.name, metadata=f.metadata))
    return classified.select("source_file", "line_no", *cols, F.col("text").alias("raw_text"), "reason",
                             outcome.alias("outcome"))


def staged_part(records: DataFrame) -> DataFrame:
    """The staged rows of ``export_records`` output."""
    return records.where(F.col("outcome") == "staged").select("source_file", "line_no", *schemas.RECORD_COLUMNS)


def quarantine_part(records: DataFrame) -> DataFrame:
    """The quarantined records of ``export_records`` output."""
    return records.where(F.col("outcome") == "quarantine").select("source_file", "line_no", "raw_text", "reason")


def read_strict_csv(lines: DataFrame) -> DataFrame:
    """Like ``parse_export_files``, but any bad record fails the whole read.

    All records are checked before any row is returned, so a caller that takes a
    few rows only fails as well.
    """
    classified = classify_records(lines)
    bad = classified.where(F.col("reason").isNotNull()).select("reason", "source_file", "line_no").first()
    if bad is not None:
        raise ValueError(f"bad record ({bad['reason']}) at {bad['source_file']}:{bad['line_no']}")
    return _staged_columns(classified)


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Per landed file and reason: how many records were set aside and the first such line.

    A short list for whoever repairs and resends files, aggregated partially per task.
    """
    bad = quarantine_bad_lines(lines)
    return bad.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("line_no").alias("first_line_no"))


def misencoded_lines(lines: DataFrame) -> DataFrame:
    """Lines sent as UTF-8 instead of ISO-8859-1, as they would be staged and as they were meant.

    A line is reported, once, when it holds bytes above 127 and all of it is well-formed UTF-8.
    """
    text = F.col("raw_line").cast("string")
    utf8 = lines.where(F.is_valid_utf8(text) & (F.char_length(text) < F.octet_length("raw_line")))
    once = utf8.groupBy("source_file", "line_no").agg(F.min("raw_line").alias("raw_line"))

    def line(decoded: Column) -> Column:
        return F.regexp_replace(decoded, r"\r\z", "")

    return once.select("source_file", "line_no", line(F.decode("raw_line", "ISO-8859-1")).alias("staged_text"),
                       line(text).alias("repaired_text"))


def load_balance_by_file(lines: DataFrame) -> DataFrame:
    """What became of each landed file's records, so that none is lost or doubled unnoticed.

    records = quarantined + staged, and staged = duplicates + loaded. ``numbered`` are staged records without an id; each
    gets a new one and so is loaded. Of those that share an id, the first one in file order is. Records are written once,
    as both counts read them.
    """
    records = materialize(export_records(lines).select("source_file", "line_no", *_READ_TO_CLEAN, "outcome"))
    require_readable(records.where("outcome = 'staged'"))
    staged = F.col("outcome") == "staged"
    counts = records.groupBy("source_file").agg(
        F.count("*").alias("records"), F.count_if(~staged).alias("quarantined"), F.count_if(staged).alias("staged"),
        F.count_if(staged & F.col("employee_id").isNull()).alias("numbered"))
    first = records.where(staged & F.col("employee_id").isNotNull()).groupBy("employee_id").agg(F.min(F.struct("source_file", "line_no")).alias("_first"))
    firsts = first.groupBy("_first.source_file").agg(F.count("*").alias("_firsts"))
    number = lambda c: F.coalesce(c, F.lit(0))
    loaded = number(F.col("numbered")) + number(F.col("_firsts"))
    return (lines.select("source_file").distinct().join(counts, "source_file", "left").join(firsts, "source_file", "left")
            .select("source_file", *[number(F.col(c)).alias(c) for c in ("records", "quarantined", "staged", "numbered")],
                    (number(F.col("staged")) - loaded).alias("duplicates"), loaded.alias("loaded")))
