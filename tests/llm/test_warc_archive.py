"""An exact round trip through archives, whatever the splits."""

import base64
import gzip
import hashlib
import os

from pyspark.sql import functions as F

from shelfwise.llm.warc_archive import read_archives, write_archives


def test_round_trip(spark, tmp_path):
    rows = [(i, f"http://a/{i}\r\nX: y", f"<p>é {i % 7}</p>" * (i % 5)) for i in range(60)]
    rows += [(100, None, None), (101, "u", ""), (102, "u", "\x1f\x8b\x08 WARC/1.1\r\n\r\n" * 9), (103, "u", "long " * 400_000), (None, "u", "only here"), (None, "u", rows[4][2])]
    rows += [(104, "u", base64.b64encode(os.urandom(60_000)).decode())]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    archives = spark.createDataFrame(write_archives(pages, str(tmp_path)).collect(), "archive string, records long, bytes long")
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    want = []
    for page_id, _, html in rows:
        other = first.get(html or "", page_id)
        data = (html or "").encode()
        refers = None if other == page_id else str(other)
        want.append((str(page_id or ("" if page_id is None else 0)), "revisit" if refers else "response", base64.b32encode(hashlib.sha1(data).digest()).decode(), refers, len(data), None if refers else data))
    for split_bytes in (97_001, 10**9):
        got = read_archives(spark, archives, split_bytes).collect()
        found = [(r.record_id, r.record_type, r.payload_digest, r.refers_to, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in got]
        assert sorted(found, key=lambda row: str(row[:5])) == sorted(want, key=lambda row: str(row[:5]))
    big = write_archives(pages, str(tmp_path / "b"), revisit_bytes=10**9)
    assert read_archives(spark, spark.createDataFrame(big.collect(), big.schema)).where("record_type = 'revisit'").count() == 0
    assert read_archives(spark, write_archives(pages.limit(0), str(tmp_path / "c"))).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    """All records here are made up for the test."""
    digest = lambda data: base64.b32encode(hashlib.sha1(data).digest()).decode()
    records = [
        (b"WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/warc-fields\r\nContent-Length: 13", b"software: x\r\n",
         ("urn:uuid:1", "warcinfo", None, digest(b"software: x\r\n"), None, 13, b"software: x\r\n")),
        (b"warc-type: request\r\nwarc-record-id: <urn:uuid:2>\r\nWARC-Target-URI: <http://a/>\r\nContent-Type: application/http; msgtype=request\r\ncontent-length: 18",
         b"GET / HTTP/1.1\r\n\r\n", ("urn:uuid:2", "request", "http://a/", digest(b""), None, 0, b"")),
        (b"WARC-Type:response\r\nWARC-Record-ID:<urn:uuid:3>\r\nContent-Type: application/http", b"HTTP/1.1 200 OK\r\nServer: y\r\n\r\nbody\r\n\r\nmore",
         ("urn:uuid:3", "response", None, digest(b"body\r\n\r\nmore"), None, 12, b"body\r\n\r\nmore")),
        (b"WARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:4>\r\nWARC-Refers-To: <urn:uuid:3>\r\nContent-Length: 19", b"HTTP/1.1 200 OK\r\n\r\n",
         ("urn:uuid:4", "revisit", None, None, "urn:uuid:3", None, None)),
        (b"X-Odd: no type or id\r\nContent-Length: 0", b"", (None, None, None, digest(b""), None, 0, b"")),
    ]
    records = [(head.replace(b"Length: 13", b"Length: %d" % len(block)).replace(b"length: 18", b"length: %d" % len(block)), block, want) for head, block, want in records]
    data = b"".join(gzip.compress(b"WARC/1.0\r\n" + head + b"\r\n\r\n" + block + b"\r\n\r\n") for head, block, _ in records)
    (tmp_path / "other.warc.gz").write_bytes(data)
    archives = spark.createDataFrame([(str(tmp_path / "other.warc.gz"), len(data))], "archive string, bytes long")
    got = read_archives(spark, archives, split_bytes=200).withColumn("task", F.spark_partition_id()).orderBy("offset").collect()
    assert [(*row[:6], None if row.payload is None else bytes(row.payload)) for row in got] == [(*want[:5], len(want[6]) if want[6] is not None else None, want[6]) for *_, want in records]
    assert len({row.task for row in got}) > 1
