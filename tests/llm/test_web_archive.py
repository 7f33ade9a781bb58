"""Archives give every record back and hold each payload once."""

from __future__ import annotations

import gzip
import hashlib
import re
from pathlib import Path

import pytest

from relaywatch.llm import web_archive

LONG = "<p>été</p>\r\n\r\nWARC/1.1\r\n" * 60
PAGES = [
    (1, "http://a.example/", LONG),
    (2, None, None),
    (3, "http://b.example/x y", LONG),
    (4, "http://c.example/\r\nWARC-Type: revisit", "short"),
    (5, "", "short"),
    (6, "http://a.example/", LONG),
    (7, "http://d.example/", "x" * 1000),
    (8, "http://d.example/", "x" * 999),
    (9, "http://d.example/", "x" * 999),
    (-1, "http://d.example/", "x" * 1000),
    (11, "u", ""),
]


def payload(html: str | None) -> bytes:
    return (html or "").encode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive") / "pages")
    pages = spark.createDataFrame([(*page, "clash") for page in PAGES], "page_id long, url string, html string, digest string")
    web_archive.write_archive(pages, folder)
    return folder


def test_records(spark, archive):
    rows = {r.record_id: r for r in web_archive.read_archive(spark, archive).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        same = [other for other, _, text in PAGES if payload(text) == payload(html)]
        revisit = len(payload(html)) >= 1000 and page_id != max(same)
        row = rows[page_id]
        assert bytes(row.payload) == payload(html)
        assert row.sha1 == hashlib.sha1(payload(html)).hexdigest()
        assert (row.record_type, row.refers_to) == (("revisit", max(same)) if revisit else ("response", None))
    assert rows[4].url == "http://c.example/%0D%0AWARC-Type: revisit"


def test_payloads_are_stored_once(spark, archive):
    stored = [bytes(r.payload) for r in spark.read.parquet(f"{archive}/payloads").collect()]
    assert sorted(stored) == sorted({payload(html) for _, _, html in PAGES})


def test_damaged_payload_fails(spark, archive, tmp_path):
    spark.read.parquet(f"{archive}/records").write.parquet(f"{tmp_path}/records")
    payloads = spark.read.parquet(f"{archive}/payloads")
    payloads.selectExpr("digest", "substring(payload, 2) payload").write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        web_archive.read_archive(spark, str(tmp_path)).collect()


def test_warc_files(spark, archive, tmp_path):
    """A reader that follows Content-Length finds every record."""
    web_archive.write_warc(web_archive.read_archive(spark, archive), f"{tmp_path}/warc")
    found = {}
    for path in Path(tmp_path, "warc").glob("*.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, _, data = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            length = int(re.search(rb"Content-Length: (\d+)", head)[1])
            found[int(re.search(rb"Record-ID: <urn:record:(-?\d+)>", head)[1])] = data[:length]
            assert data[length : length + 4] == b"\r\n\r\n"
            data = data[length + 4 :]
    revisits = {1, 3, -1}
    assert found == {page_id: b"" if page_id in revisits else payload(html) for page_id, _, html in PAGES}


def test_no_pages(spark, tmp_path):
    web_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert web_archive.read_archive(spark, f"{tmp_path}/none").collect() == []
