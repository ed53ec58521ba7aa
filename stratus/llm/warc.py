"""Web archives (WARC files) as a Spark data source, and pages archived in them.

``spark.read.format("warc")`` plans partitions from the files' sizes. It parses a
record's headers first; filters on type, id, address or digest are tested on them,
and a payload is kept only if the record passes and the ``payload`` column is in
the schema that the reader was given. Files may be gzipped, as archives usually
are. Paths may be local or in any store that pyarrow knows.
"""

from __future__ import annotations

import base64
import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, WriterCommitMessage)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratus.llm.columns import quoted
from stratus.llm.scratch import Scratch, prepare_workers

SCHEMA = ("record_id string, record_type string, target_uri string, date string, payload_digest string, "
          "payload_bytes long, refers_to string, payload binary")
HEADERS = {"record_id": b"warc-record-id", "record_type": b"warc-type", "target_uri": b"warc-target-uri",
           "date": b"warc-date", "payload_digest": b"warc-payload-digest", "refers_to": b"warc-refers-to"}
UNCOMMITTED = "_uncommitted"
ROWS_PER_BATCH = 256
BATCH_BYTES = 8 << 20
PARTITION_BYTES = 128 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    local = re.match(r"file:/+(.*)", path)
    return fs.FileSystem.from_uri("/" + local[1] if local else path)


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


@dataclass
class ArchiveWritten(WriterCommitMessage):
    name: str


class WarcDataSource(DataSource):
    """Options: ``path``, a file or folder; for writing a folder."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns = path, schema.fieldNames()
        self.schema = to_arrow_schema(schema)
        self.wanted: dict[str, set] = {}
        self.present: set[str] = set()

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) and len(f.attribute) == 1 else None
            if name not in HEADERS:
                yield f
                continue
            if isinstance(f, IsNotNull):
                self.present.add(name)
                continue
            values = {f.value} if isinstance(f, EqualTo) else set(f.value)
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[ArchiveFiles]:
        store, path = locate(self.path)
        if store.get_file_info(path).type == fs.FileType.File:
            return [ArchiveFiles([path])]
        found = [f for f in store.get_file_info(fs.FileSelector(path))
                 if f.type == fs.FileType.File and re.search(r"^[^_.].*\.warc(\.gz)?$", f.base_name)]
        groups: list[list[str]] = []
        room = 0
        for f in sorted(found, key=lambda f: f.path):
            if not groups or f.size > room:
                groups.append([])
                room = PARTITION_BYTES
            groups[-1].append(f.path)
            room -= f.size
        return [ArchiveFiles(g) for g in groups] or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        store, _ = locate(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw, 1 << 18)
                for row in self.records(stream):
                    rows.append(row)
                    held += len(row.get("payload") or b"")
                    if len(rows) == ROWS_PER_BATCH or held > BATCH_BYTES:
                        yield self.batch(rows)
                        rows, held = [], 0
        if rows:
            yield self.batch(rows)

    def batch(self, rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r.get(f.name) for r in rows], f.type) for f in self.schema], schema=self.schema)

    def records(self, stream: io.BufferedReader) -> Iterator[dict]:
        """The records that pass the filters, read one after the other."""
        begun = False
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                if line.strip() and not begun:
                    raise ValueError(f"not a WARC file: {line[:40]!r}")
                continue
            begun = True
            headers = read_headers(stream)
            left = number(headers.get(b"content-length"))
            row = {name: headers[key].decode(errors="replace") for name, key in HEADERS.items() if key in headers}
            if left is None:  # where it ends is unknown: go on at the next line that begins a record
                if self.present <= row.keys() and all(row.get(n) in values for n, values in self.wanted.items()):
                    yield row
                continue
            if self.present <= row.keys() and all(row.get(n) in values for n, values in self.wanted.items()):
                if headers.get(b"content-type", b"").startswith(b"application/http"):
                    counter: list[int] = []
                    inner = read_headers(stream, counter, left)
                    left -= counter[0]
                    declared = number(inner.get(b"content-length"))
                    row["payload_bytes"] = declared if row.get("record_type") == "revisit" else left
                else:
                    row["payload_bytes"] = left
                if "payload" in self.columns and row.get("record_type") != "revisit":
                    row["payload"], left = stream.read(left), 0
                yield row
            while left:
                left -= len(stream.read(min(left, 1 << 18))) or left


def number(value: bytes | None) -> int | None:
    """A header's value as a number; none if it is no plain one."""
    return int(value) if value is not None and value.isdigit() else None


def read_headers(stream: io.BufferedReader, counter: list[int] | None = None, most: int = -1) -> dict[bytes, bytes]:
    """Header lines up to the empty one, or up to ``most`` bytes, by lower-case name;
    ``counter`` gets the number of bytes they took."""
    headers, size = {}, 0
    while line := stream.readline(most - size if most >= 0 else -1):
        size += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, colon, value = line.partition(b":")
        if colon:
            headers[name.strip().lower()] = value.strip()
    if counter is not None:
        counter.append(size)
    return headers


class WarcWriter(DataSourceArrowWriter):
    """Writes one gzipped file per task, one gzip member per record. Files move
    into the folder when the whole job has succeeded."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ArchiveWritten:
        store, path = locate(self.path)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        store.create_dir(f"{path}/{UNCOMMITTED}", recursive=True)
        with store.open_output_stream(f"{path}/{UNCOMMITTED}/{name}", compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(gzip.compress(record_bytes(row), compresslevel=4, mtime=0))
        return ArchiveWritten(name)

    def commit(self, messages: list[ArchiveWritten | None]) -> None:
        store, path = locate(self.path)
        for message in filter(None, messages):
            store.move(f"{path}/{UNCOMMITTED}/{message.name}", f"{path}/{message.name}")

    def abort(self, messages: list[ArchiveWritten | None]) -> None:
        store, path = locate(self.path)
        for message in filter(None, messages):
            store.delete_file(f"{path}/{UNCOMMITTED}/{message.name}")


def record_bytes(row: dict) -> bytes:
    """A response or revisit record; a revisit holds the HTTP headers only."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
    payload = b"" if row["record_type"] == "revisit" else row["payload"] or b""
    headers = [("WARC-Type", row["record_type"]), ("WARC-Record-ID", row["record_id"]), ("WARC-Date", row["date"]),
               ("WARC-Target-URI", re.sub(r"\s", "%20", row["target_uri"] or "")),
               ("WARC-Payload-Digest", base32_digest(row["payload_digest"]))]
    if row["record_type"] == "revisit":
        headers += [("WARC-Refers-To", row["refers_to"]), ("WARC-Profile", SAME_PAYLOAD)]
    headers += [("Content-Type", "application/http; msgtype=response"),
                ("Content-Length", str(len(http) + len(payload)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers if v) + "\r\n"
    return b"".join((head.encode(), http, payload, b"\r\n\r\n"))


def base32_digest(digest: str | None) -> str | None:
    """Digests are written in base32; one given in hex is converted."""
    hex_digest = re.fullmatch(r"sha1:([0-9a-f]{40})", digest or "")
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest[1])).decode() if hex_digest else digest


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session and let it push filters down."""
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def archive_pages(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0,
                  id_col: str = "page_id", uri_col: str = "url", html_col: str = "html") -> None:
    """Write a record per page to a new folder of archives.

    The payload is the page's HTML in UTF-8, empty for null. Of pages with equal
    payloads of at least ``min_revisit_bytes`` the one with the largest id gets a
    response record and the others revisit it. Shorter payloads, and pages
    without an id, are always written in full; so is each of several pages that
    share the largest id. Record ids are ``<urn:page:ID>``.
    """
    scratch = Scratch(pages.sparkSession, "archive")
    register(pages.sparkSession)
    payload = F.encode(F.coalesce(F.col(quoted(html_col)), F.lit("")), "UTF-8")
    rows = pages.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(uri_col)).alias("target_uri"),
                        payload.alias("payload"), F.sha1(payload).alias("sha1"))
    originals = scratch.store(rows.where((F.length("payload") >= min_revisit_bytes) & F.col("id").isNotNull())
                              .groupBy("sha1").agg(F.max("id").alias("last"), F.min("id").alias("first"))
                              .where("first < last").select(F.col("sha1").alias("same"), "last"))
    revisit = F.coalesce(F.col("id") < F.col("last"), F.lit(False)) & (F.length("payload") >= min_revisit_bytes)

    def urn(column: str):
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    (rows.join(originals, F.col("sha1") == F.col("same"), "left")
     .select(urn("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
             "target_uri", F.lit(date).alias("date"), F.concat(F.lit("sha1:"), "sha1").alias("payload_digest"),
             F.length("payload").cast("long").alias("payload_bytes"), F.when(revisit, urn("last")).alias("refers_to"),
             F.when(~revisit, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def page_of(column: str):
    """The page id in a record id that ``archive_pages`` gave."""
    return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
