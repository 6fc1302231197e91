"""Read and write WARC web archives as a Spark data source.

Each archive file is a partition.  The reader parses the header of a record first, applies the
filters that Spark pushes down, and steps over the payload of a record that it does not need.
Files are opened with Arrow's file systems, so archives can lie in any store that those reach.
"""

from __future__ import annotations

import datetime
import gzip
import io
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tessella.session import ship_package

SCHEMA = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
          "payload_digest string, payload_bytes bigint, payload binary")
FILE_BYTES = 256 << 20
"""A task begins another archive file when one has reached this size."""
BATCH_BYTES = 4 << 20
SHORTEST_REVISIT = 100
MANIFEST = "_archives"

ESCAPED = "X-Escaped-Fields"
"""Names the fields in which this writer has escaped line breaks."""
_FIELDS = {
    "WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Target-URI": "target_uri", "WARC-Date": "date",
    "WARC-Refers-To": "refers_to", "WARC-Payload-Digest": "payload_digest",
}
_PUSHED = ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")


def _location(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    fields = {name: row[column] for name, column in _FIELDS.items()} | {"WARC-Date": row["date"] or date}
    broken = [k for k, v in fields.items() if v is not None and ("\r" in str(v) or "\n" in str(v))]
    fields |= {k: fields[k].replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A") for k in broken}
    lines = [f"{k}: {v}" for k, v in (fields | {ESCAPED: " ".join(broken) or None}).items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"])
    return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, folder = _location(self.path)
        store.create_dir(folder, recursive=True)
        names, out = [], None
        try:
            for batch in batches:
                for row in range(batch.num_rows):
                    if out is None or out.tell() >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        names.append(f"{uuid.uuid4().hex}.warc")
                        out = store.open_output_stream(f"{folder}/{names[-1]}", buffer_size=1 << 20)
                    out.write(_record({c: batch.column(i)[row].as_py() for i, c in enumerate(batch.schema.names)}, self.date))
        finally:
            if out is not None:
                out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        """List the files of the attempts that count; a reader leaves out all others."""
        store, folder = _location(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{MANIFEST}-{uuid.uuid4().hex}") as out:
            out.write(json.dumps([n for m in messages if m for n in m.names]).encode())


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column in _PUSHED and isinstance(f, EqualTo):
                self.wanted.append((column, frozenset([f.value])))
            elif column in _PUSHED and isinstance(f, In):
                self.wanted.append((column, frozenset(f.value)))
            elif not (column in ("record_id", "record_type") and isinstance(f, IsNotNull)):
                yield f

    def partitions(self) -> list[Archive]:
        """The files that manifests list, or all archives where there is no manifest."""
        store, folder = _location(self.path)
        found = [f.path for f in store.get_file_info(fs.FileSelector(folder))]
        lists = [p for p in found if p.rsplit("/", 1)[-1].startswith(MANIFEST)]
        if lists:
            names = [n for p in lists for n in json.loads(store.open_input_stream(p).read())]
        else:
            names = [p.rsplit("/", 1)[-1] for p in found if p.endswith((".warc", ".warc.gz"))]
        return [Archive(f"{self.path.rstrip('/')}/{n}") for n in sorted(names)]

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        schema = pa.schema([(c.split()[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[c.split()[1]]) for c in SCHEMA.split(", ")])
        store, path = _location(partition.path)
        rows, size = [], 0
        with store.open_input_file(path) as raw, gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 18) as file:
            for row in _records(file, self.wanted, self.payloads):
                rows.append(row)
                size += len(row["payload"] or b"") + 500
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _header(file, buffer: bytearray) -> dict[str, str] | None:
    """Fields by name in small letters, up to an empty line; what was read beyond it stays in ``buffer``."""
    while (end := buffer.find(b"\r\n\r\n")) < 0:
        more = file.read(4096)
        if not more:
            return None
        buffer += more
    lines = bytes(buffer[:end]).decode("utf-8", "replace").split("\r\n")
    del buffer[:end + 4]
    return {name.strip().lower(): value.removeprefix(" ") for name, found, value in (x.partition(":") for x in lines[1:]) if found}


def _records(file, wanted: list[tuple[str, frozenset]], payloads: bool) -> Iterator[dict]:
    buffer = bytearray()

    def skip(n: int) -> None:
        here = min(n, len(buffer))
        del buffer[:here]
        if n > here:
            file.seek(n - here, 1)

    while (head := _header(file, buffer)) is not None:
        left = int(head["content-length"])
        for k in head.get(ESCAPED.lower(), "").lower().split():
            head[k] = head[k].replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
        row = {c: head.get(k.lower()) for k, c in _FIELDS.items()}
        row |= {"payload": None, "payload_bytes": None}
        if any(row[c] not in values for c, values in wanted):
            skip(left + 4)
            continue
        if head.get("content-type", "").lower().startswith("application/http") and left:
            http, size = _http(file, buffer, left)
            stated = http.get("content-length", "").strip()
            row["payload_bytes"] = int(stated) if stated.isdecimal() else left - size
            left -= size
        if payloads and row["record_type"] != "revisit":
            if left > len(buffer):
                buffer += file.read(left - len(buffer))
            row["payload"] = bytes(buffer[:left])
            del buffer[:left]
            left = 0
        skip(left + 4)
        yield row


def _http(file, buffer: bytearray, left: int) -> tuple[dict[str, str], int]:
    """The HTTP header of a record's block of ``left`` bytes, and its size.  A header that is cut off takes the whole block."""
    while (end := buffer.find(b"\r\n\r\n", 0, left)) < 0 and len(buffer) < left:
        more = file.read(min(4096, left - len(buffer)))
        if not more:
            break
        buffer += more
    if end < 0:
        del buffer[:left]
        return {}, left
    return _header(file, buffer), end + 4


class WarcDataSource(DataSource):
    """Options: ``path``, a folder; ``payloads``, whether payloads are read (true by default)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; write to a new one instead")
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def with_revisits(records: DataFrame, shortest: int = SHORTEST_REVISIT) -> DataFrame:
    """Add digest, type and reference to records of ``id`` (bigint), ``target_uri`` and ``payload``.

    Of equal payloads of ``shortest`` bytes or more the smallest id is a response and the
    others revisit it; shorter ones are all responses.  A null payload is an empty one.
    """
    rows = records.withColumn("payload", F.coalesce("payload", F.lit("").cast("binary"))).withColumn("digest", F.sha2("payload", 256))
    first = rows.where(F.octet_length("payload") >= shortest).groupBy("digest").agg(F.min("id").alias("first"))
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    return rows.join(first, "digest", "left").select(
        _uri("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.lit(None).cast("string").alias("date"), F.when(revisit, _uri("first")).alias("refers_to"),
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"), F.octet_length("payload").cast("bigint").alias("payload_bytes"), "payload")


def _uri(column: str):
    return F.concat(F.lit("<urn:record:"), F.col(column).cast("string"), F.lit(">"))


def record_number(column: str):
    """The id in a record's URI."""
    return F.regexp_extract(column, r"^<urn:record:(-?\d+)>$", 1).try_cast("bigint")


def write_archives(records: DataFrame, path: str) -> None:
    register(records.sparkSession)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    register(spark)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)
