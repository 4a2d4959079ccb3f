"""WARC archives without repeated payloads.

Pages become WARC 1.1 records. Their headers are shuffled by payload digest to find, for each payload that
several pages share, the original: the page with the smallest id. Its record is a ``response``; the others
become ``revisit`` records that name the original and hold no payload. Archives are plain gzip files written
by Spark, so a failed task leaves no half-written archive behind.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.workdir import materialize

# Shorter payloads are stored again: a revisit record would be no smaller.
MIN_PAYLOAD = 100
RECORDS_PER_FILE = 1_000

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_READ = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def resolve_revisits(pages: DataFrame, min_payload: int = MIN_PAYLOAD) -> DataFrame:
    """``pages`` with payload_digest, payload_bytes and refers_to: the original's page_id, null if it is one.

    Rows that repeat the id of the original are originals too. A missing page_id is never an original
    while an equal payload has an id.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    described = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html")).select(
        "*", F.sha2("html", 256).alias("payload_digest"), F.octet_length("html").cast("long").alias("payload_bytes"))
    originals = materialize(
        described.where(F.col("payload_bytes") >= min_payload).groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("records"))
        .where("records > 1 and original is not null").drop("records"))
    refers = F.when(F.col("page_id").eqNullSafe(F.col("original")), None).otherwise(F.col("original"))
    return described.join(originals, "payload_digest", "left").withColumn("refers_to", refers).drop("original")


def _record(created: str) -> Column:
    """One WARC record as text, without the two line breaks that end it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    headers = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{_ID}"), name, F.lit(">"))),
        line("WARC-Date", F.lit(created)),
        # A line break in an address would end the header, so it is percent-encoded.
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", F.replace(F.replace(
            "url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
                                 line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")))
    return F.concat(headers, F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, created: str, min_payload: int = MIN_PAYLOAD) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files without repeated payloads under ``path``."""
    (resolve_revisits(pages, min_payload).select(_record(created).alias("value")).write
     .option("compression", "gzip").option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _unzipped(data: bytes, piece: int = 1 << 20) -> Iterator[bytes]:
    """The contents of a gzip file of one or more members, in pieces."""
    while data:
        member = zlib.decompressobj(wbits=31)
        rest = data
        while rest and not member.eof:
            yield member.decompress(rest, piece)
            rest = member.unconsumed_tail
        if not member.eof:
            yield member.flush()
            if not member.eof:
                raise ValueError("archive ends within a gzip member")
        data = member.unused_data


class _Reader:
    """Reads lines and counted blocks from pieces of bytes."""

    def __init__(self, pieces: Iterator[bytes]) -> None:
        self.pieces, self.held, self.at = pieces, bytearray(), 0

    def _more(self) -> bool:
        piece = next(self.pieces, None)
        if piece is None:
            return False
        del self.held[: self.at]
        self.at = 0
        self.held += piece
        return True

    def header(self) -> dict[str, str] | None:
        """The named fields up to the next empty line; None at the end of the archive."""
        while (end := self.held.find(b"\r\n\r\n", self.at)) < 0:
            if not self._more():
                if self.held[self.at :].strip():
                    raise ValueError("archive ends within a record")
                return None
        lines = self.held[self.at : end].decode("utf-8", "replace").split("\r\n")
        self.at = end + 4
        return {"": lines[0]} | {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}

    def block(self, length: int) -> bytes:
        while len(self.held) - self.at < length:
            if not self._more():
                raise ValueError("archive ends within a record")
        self.at += length
        return bytes(self.held[self.at - length : self.at])


def _page_id(name: str | None) -> int | None:
    return int(name[len(_ID) + 1 : -1]) if name and name != f"<{_ID}>" else None


def _records(data: bytes) -> Iterator[tuple]:
    reader = _Reader(_unzipped(data))
    while (header := reader.header()) is not None:
        http, _, payload = reader.block(int(header["content-length"])).partition(b"\r\n\r\n")
        reader.block(4)
        digest = header["warc-payload-digest"].removeprefix("sha256:")
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        revisit = header["warc-type"] == "revisit"
        if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
            raise ValueError(f"payload of {header['warc-record-id']} differs from its digest")
        yield (_page_id(header["warc-record-id"]), header.get("warc-target-uri"), header["warc-type"],
               _page_id(header.get("warc-refers-to")), size, digest, None if revisit else payload)


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the archives under ``path``; every stored payload is checked against its digest.

    Columns: page_id, url, record_type (response or revisit), refers_to (the original's page_id, of revisits),
    payload_bytes and payload_digest of the full payload and, with ``payloads``, the stored payload
    (null for revisits). A damaged archive fails the job.
    """
    columns = 7 if payloads else 6

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows, size = [], 0
                for record in _records(data):
                    rows.append(record[:columns])
                    size += payloads and len(record[6] or b"")
                    if len(rows) == 10_000 or size > 1 << 23:
                        yield _frame(rows)
                        rows, size = [], 0
                yield _frame(rows)

    def _frame(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"][:columns])
        return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(read, _READ + (", payload binary" if payloads else ""))


def with_payloads(records: DataFrame) -> DataFrame:
    """Records read with their payloads, in which each revisit has the payload of its original again."""
    originals = records.where("record_type = 'response'").groupBy(F.col("payload_digest").alias("_digest")).agg(
        F.first("payload").alias("_stored"))
    return records.join(originals, F.col("payload_digest") == F.col("_digest"), "left").withColumn(
        "payload", F.coalesce("payload", "_stored")).drop("_digest", "_stored")
