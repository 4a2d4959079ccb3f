"""Archives must read back as the pages they were written from."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest

from rowsmith.llm.warc import read_archives, with_payloads, write_archives

BODY = "<p>Été WARC/1.1\r\n\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>" * 3
PAGES = [(5, "http://a", BODY), (3, "http://b", BODY), (9, None, BODY), (None, "http://n", BODY), (1, "http://c", ""), (2, "http://d", None),
         (4, "http://e\r\nX: 1", "short"), (6, "http://f", "short"), (7, "http://g", "long " * 400_000), (8, "é", BODY + "\r\n\r\n")]


@pytest.fixture()
def archive(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS payload_digest")
    write_archives(pages.drop("payload_digest"), str(tmp_path / "warc"), "2026-01-01T00:00:00Z")
    return tmp_path / "warc"


def test_round_trip(spark, archive):
    rows = {r.page_id: r for r in with_payloads(read_archives(spark, str(archive), payloads=True)).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        raw, r = (html or "").encode(), rows[page_id]
        assert (bytes(r.payload), r.payload_bytes, r.payload_digest) == (raw, len(raw), hashlib.sha256(raw).hexdigest())
        repeated = html == BODY and page_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if repeated else ("response", None))
    assert rows[4].url == "http://e%0D%0AX: 1" and rows[9].url is None


def test_repeated_payloads_are_stored_once(archive):
    text = b"".join(gzip.decompress(Path(p).read_bytes()) for p in archive.glob("*.gz"))
    assert text.count(BODY.encode()) == 2  # the original, and the longer page that starts alike
    assert text.count(b"WARC-Type: revisit\r\n") == 3


def test_damage_and_empty_tables(spark, tmp_path, archive):
    part = max(archive.glob("*.gz"), key=lambda p: p.stat().st_size)
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "a.gz").write_bytes(gzip.compress(gzip.decompress(part.read_bytes())[:-9]))
    with pytest.raises(Exception, match="ends within"):
        read_archives(spark, str(tmp_path / "bad")).collect()
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"), "2026-01-01T00:00:00Z")
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
