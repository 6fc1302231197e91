"""Web archives come back whole, and the reader leaves out what filters exclude."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from tessella.llm import warc

BODY = "<p>é</p>" * 20
ROWS = [(3, "http://a/\r\n%0A", BODY), (1, None, BODY), (2, "http://b", "short"), (4, "http://b", "short"), (5, "http://c", None), (6, "http://d", BODY + "\r\n\r\nWARC/1.1\r\n"), (7, "x", BODY)]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archives") / "a")
    pages = spark.createDataFrame(ROWS, "id long, target_uri string, payload string").withColumn("payload", warc.F.col("payload").cast("binary"))
    warc.write_archives(warc.with_revisits(pages), path)
    return path


def test_round_trip(spark, archives):
    read = {r.record_id: r for r in warc.read_archives(spark, archives).collect()}
    assert len(read) == len(ROWS)
    for i, url, text in ROWS:
        r, body = read[f"<urn:record:{i}>"], (text or "").encode()
        revisit = i in (3, 7)
        assert (r.target_uri, r.payload_bytes, r.payload_digest) == (url, len(body), "sha256:" + hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", "<urn:record:1>", None) if revisit else ("response", None, body))


def test_filters_and_headers_only(spark, archives):
    read = warc.read_archives(spark, archives, payloads=False)
    assert {r.record_id for r in read.where("record_type = 'revisit'").collect()} == {"<urn:record:3>", "<urn:record:7>"}
    assert [r.payload for r in read.where("target_uri in ('http://b') and payload_bytes = 5").collect()] == [None, None]


def test_compressed_archive(spark, archives, tmp_path):
    plain = b"".join(open(p.path, "rb").read() for p in warc.WarcReader(archives, True).partitions())
    (tmp_path / "x.warc.gz").write_bytes(gzip.compress(plain))
    assert warc.read_archives(spark, str(tmp_path)).where("record_type = 'response'").count() == 5


def test_archive_of_another_writer(spark, tmp_path):
    """Percent signs stay, field names ignore case, and a cut-off HTTP header ends with its record."""
    def record(uri, block):
        return f"WARC/1.0\r\nwarc-type:response\r\nWARC-Record-ID: <{uri}>\r\nWARC-Target-URI: {uri}\r\ncontent-type: application/http\r\ncontent-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    blocks = {"http://h/?q=100%25": b"HTTP/1.1 200 OK\r\ncontent-length: 2\r\n\r\nab", "http://h/cut": b"HTTP/1.1 200 OK\r\nServer: x", "http://h/%0Alast": b"HTTP/1.1 200 OK\r\n\r\nabc"}
    (tmp_path / "x.warc").write_bytes(b"".join(record(*x) for x in blocks.items()))
    read = {r.target_uri: (r.record_type, r.payload_bytes, bytes(r.payload)) for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert read == {"http://h/?q=100%25": ("response", 2, b"ab"), "http://h/cut": ("response", 0, b""), "http://h/%0Alast": ("response", 3, b"abc")}


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "id long, target_uri string, payload binary")
    warc.write_archives(warc.with_revisits(pages), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
