"""Archives as crawlers leave them, with headers that break the rules."""

from __future__ import annotations

import os
import tempfile

from stratus.llm.warc import register


def test_damaged_headers_give_rows_with_nulls(spark):
    # Made-up records: an empty and a wrong inner length, an address that is no UTF-8, a record without a length.
    def record(kind: bytes, http: bytes, more: bytes = b"") -> bytes:
        return (b"WARC/1.1\r\nWARC-Type: " + kind + b"\r\n" + more + b"Content-Type: application/http\r\nContent-Length: "
                + str(len(http)).encode() + b"\r\n\r\n" + http + b"\r\n\r\n")

    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "crawl.warc")
    with open(path, "wb") as out:
        out.write(record(b"response", b"HTTP/1.1 200 OK\r\nContent-Length:\r\n\r\nhello"))
        out.write(record(b"response", b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\nhello!", b"WARC-Target-URI: \xff\r\n"))
        out.write(b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: x\r\n\r\nlost\r\n\r\n")
        out.write(record(b"revisit", b"HTTP/1.1 200 OK\r\nContent-Length: 7\r\n\r\n"))
    register(spark)
    got = spark.read.format("warc").load(path).collect()
    assert [(r.record_type, r.payload_bytes, r.payload and bytes(r.payload)) for r in got] == [
        ("response", 5, b"hello"), ("response", 6, b"hello!"), ("metadata", None, None), ("revisit", 7, None)]
    assert got[1].target_uri == "�"
