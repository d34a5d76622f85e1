"""WARC web archives as a Spark data source.

``spark.read.format("warc").load(folder)`` gives one row per record.  Whole files are packed
into partitions by size.  Conditions on a record's own headers are checked as soon as these
are parsed, and the body of a record that isn't wanted is skipped, as are all payloads
with option ``payload`` set to ``false``.  Each record is compressed on its own and names its
compressed length, so that what is skipped is neither read nor decompressed; archives without
these lengths can be read too.  ``df.write.format("warc").mode("append")`` writes
archives; files appear in the folder only once the whole job has succeeded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, StringStartsWith,
    WriterCommitMessage,
)

from gridlens.session import work_path

SCHEMA = """record_id string, record_type string, url string, refers_to string,
payload_digest string, payload_bytes long, payload binary"""

# The WARC header behind each column that a condition can be pushed down on.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "url": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}
MEMBER = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff"  # start of a gzip member with an extra field
STEP, BUFFER = 4096, 1 << 17  # bytes decompressed and read at a time
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header_text(value: str) -> str:
    """A header value on one line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def format_record(row, date: str) -> bytes:
    """One archive record of a row with the columns of ``SCHEMA`` (digest and size are
    taken from the payload).  A revisit keeps the HTTP headers and leaves out the payload."""
    payload = bytes(row["payload"] or b"")
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", date),
        ("WARC-Target-URI", row["url"]), ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Refers-To", f"<{row['refers_to']}>" if row["refers_to"] is not None else None),
        ("WARC-Profile", IDENTICAL if revisit else None),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {_header_text(value)}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "surrogatepass") + b"\r\n" + block + b"\r\n\r\n"


def _headers(stream) -> dict[str, str]:
    """Header lines up to the blank line, by lower-case name."""
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _column_value(column: str, headers: dict[str, str]) -> str | None:
    value = headers.get(HEADERS[column])
    if value is not None and column in ("record_id", "refers_to"):
        return value.removeprefix("<").removesuffix(">")
    return value.removeprefix("sha1:") if value is not None and column == "payload_digest" else value


def _fits(value: str | None, condition: Filter) -> bool:
    if value is None:
        return False
    if isinstance(condition, EqualTo):
        return value == condition.value
    if isinstance(condition, In):
        return value in condition.value
    return value.startswith(condition.value)


def compressed_record(record: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its own length and that of ``record``."""
    deflate = zlib.compressobj(4, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = deflate.compress(record) + deflate.flush()
    size = 24 + len(body) + 8
    known = (size, len(record)) if max(size, len(record)) < 1 << 32 else (0, 0)
    head = MEMBER + struct.pack("<H2sHII", 12, b"sl", 8, *known)
    return head + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


class Inflated(io.RawIOBase):
    """The content of the gzip member at the position of ``file``, decompressed as it is read."""

    def __init__(self, file):
        self.file, self.inflate, self.at = file, zlib.decompressobj(zlib.MAX_WBITS | 16), 0

    def readable(self):
        return True

    def tell(self):
        return self.at

    def readinto(self, buffer):
        found = b""
        while not found and not self.inflate.eof:
            part = self.inflate.unconsumed_tail or self.file.read(STEP)
            if not part:
                raise EOFError("the archive ends within a record")
            found = self.inflate.decompress(part, len(buffer))
        buffer[: len(found)] = found
        self.at += len(found)
        return len(found)


def read_archive(file, conditions: list[Filter], with_payload: bool) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` from a compressed archive, a file that can seek."""
    at = 0
    while head := file.read(24):
        file.seek(at)
        size = struct.unpack_from("<I", head, 16)[0] if head[:4] == MEMBER[:4] and head[12:16] == b"sl\x08\0" else 0
        if not size:  # no lengths from here on: one stream of all records
            yield from read_records(gzip.GzipFile(fileobj=file), conditions, with_payload)
            return
        yield from read_records(io.BufferedReader(Inflated(file), STEP), conditions, with_payload, alone=True)
        at += size
        file.seek(at)


def read_records(stream, conditions: list[Filter], with_payload: bool, alone: bool = False) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` from an archive stream that can skip forward, or of the single record
    that stands ``alone`` in it."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = _headers(stream)
        left = int(headers["content-length"])
        row = [_column_value(column, headers) for column in HEADERS]
        if all(_fits(row[list(HEADERS).index(c.attribute[0])], c) for c in conditions):
            size, payload = left, None
            if headers.get("content-type", "").startswith("application/http"):
                start = stream.tell()
                http = _headers(stream)
                left -= stream.tell() - start
                size = int(http.get("content-length", left)) if row[1] == "revisit" else left
            if with_payload and row[1] != "revisit":
                payload, left = stream.read(left), 0
            yield (*row, size, payload)
        if alone:
            return
        stream.seek(left, io.SEEK_CUR)


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.partition_bytes = int(options.get("partitionbytes", 128 << 20))
        self.conditions: list[Filter] = []

    def pushFilters(self, filters):
        for condition in filters:
            if isinstance(condition, (EqualTo, In, StringStartsWith)) and condition.attribute[0] in HEADERS:
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self):
        store, folder = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and re.search(r"\.warc(\.gz)?$", f.path))
        parts, room = [ArchiveFiles([])], self.partition_bytes
        for path, size in files:
            if parts[-1].paths and size > room:
                parts.append(ArchiveFiles([]))
                room = self.partition_bytes
            parts[-1].paths.append(path)
            room -= size
        return parts

    def read(self, partition):
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                read = read_archive if path.endswith(".gz") else read_records
                yield from read(io.BufferedReader(raw, BUFFER), self.conditions, self.with_payload)


@dataclass
class WrittenFiles(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceWriter):
    """Each task writes files of its own under a folder of this job; commit moves those of
    the successful attempts into place and drops the rest."""

    def __init__(self, options):
        self.path = options["path"]
        self.date = options.get("date", "1970-01-01T00:00:00Z")
        self.file_bytes = int(options.get("filebytes", 256 << 20))
        self.job = f"_writing-{uuid.uuid4().hex}"

    def write(self, iterator):
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{folder}/{self.job}", recursive=True)
        names, out, room = [], None, 0
        for row in iterator:
            if room <= 0:
                if out:
                    out.close()
                names.append(f"{uuid.uuid4().hex}.warc.gz")
                out, room = store.open_output_stream(f"{folder}/{self.job}/{names[-1]}", compression=None), self.file_bytes
            record = compressed_record(format_record(row, self.date))
            out.write(record)
            room -= len(record)
        if out:
            out.close()
        return WrittenFiles(names)

    def commit(self, messages):
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{folder}/{self.job}", recursive=True)
        for message in messages:
            for name in message.names if message else []:
                store.move(f"{folder}/{self.job}/{name}", f"{folder}/{name}")
        store.delete_dir(f"{folder}/{self.job}")

    def abort(self, messages):
        store, folder = fs.FileSystem.from_uri(self.path)
        if store.get_file_info(f"{folder}/{self.job}").type == fs.FileType.Directory:
            store.delete_dir(f"{folder}/{self.job}")


class WarcDataSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only appended")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Makes the format ``warc`` known to the session and lets conditions reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Writes ``pages`` (page_id, url, html) as archive records under ``path``.

    The payload is the page in UTF-8; null counts as empty.  Of equal payloads of at least
    ``revisit_from`` bytes, the page with the smallest page_id (null last) is a response and
    the others are revisits that refer to it.  Rows that repeat this page_id are responses.
    """
    register_warc(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("_sha1", F.sha1("payload"))
    repeated = (
        rows.where(F.length("payload") >= revisit_from).groupBy("_sha1")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    )
    revisit = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    rows.join(repeated, "_sha1", "left").select(
        name("page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "url",
        F.when(revisit, name("_first")).alias("refers_to"), "payload",
    ).write.format("warc").mode("append").save(path)


def read_archived_pages(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """The records of ``archive_pages`` with their page_id, by default without payloads."""
    register_warc(spark)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?[0-9]+)$", 1).try_cast("long")
    records = spark.read.format("warc").option("payload", str(with_payload).lower()).load(path)
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "url", *["payload"] * with_payload,
    )


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all crawled pages and reads the archives' headers back."""
    path = work_path(spark, "archive")
    archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    return read_archived_pages(spark, path)
