"""Write WARC archives and read them back in splits.

A WARC file is a row of gzip members, one per record, without an index.  The reader
gives every task a byte range.  The task looks for the gzip magic number, accepts a
place as a member only if it decompresses to a WARC header, and owns the
records that start inside its range; it reads past the end to finish the last one.
Archives of other writers are read as well: all record types, header names in any
case, and records without a payload length or digest.

Archives live in a folder that all executors reach, by any file system that
pyarrow opens (local or shared disk, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Equal payloads of at least so many bytes are written once and referred to afterwards.
REVISIT_BYTES = 0
#: Bytes of archive that one reading task owns.
SPLIT_BYTES = 32_000_000
#: Reading tasks at most; with more splits than that, a task reads several in turn.
MAX_TASKS = 50_000
_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 20
_RECORDS = ("record_id string, record_type string, target_uri string, payload_digest string, refers_to string, "
            "payload_bytes long, payload binary, archive string, offset long")


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def _record(row: dict) -> bytes:
    """One record as a gzip member.  A revisit holds the HTTP header of the full payload, but no payload."""
    html, is_revisit = (row["html"] or "").encode("utf-8", "surrogatepass"), row["refers_to"] is not None
    page = row["page_id"] or ""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode() + (b"" if is_revisit else html)
    fields = [("WARC-Type", "revisit" if is_revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page}>")]
    fields += [("WARC-Target-URI", " ".join(row["url"].split()))] if row["url"] else []
    fields += [("WARC-Payload-Digest", f"sha1:{base64.b32encode(hashlib.sha1(html).digest()).decode()}")]
    fields += [("WARC-Refers-To", f"<urn:page:{row['refers_to']}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")] if is_revisit else []
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return (archive, records, bytes) of the files.

    Among records with equal payloads of ``revisit_bytes`` or more, those with the smallest page_id
    are responses and the others revisits that refer to it.  Null html is an empty payload.  A row without page_id is a
    revisit if a row with an id has its payload, else a response.  Every attempt of a task
    writes a file of its own, and only the files returned here are valid, so a lost executor leaves
    nothing half written among them.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    firsts = keyed.where(F.octet_length(html) >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    rows = keyed.join(firsts, "digest", "left").select(F.col("page_id").cast("string").alias("page_id"), "url", "html", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for start in range(0, batch.num_rows, 100):
                    for row in batch.slice(start, 100).to_pylist():
                        size += out.write(_record(row)) or 0
                        records += 1
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records], "bytes": [size]})

    return rows.mapInArrow(run, "archive string, records long, bytes long")


def _member(file: pa.NativeFile, offset: int) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the record whose gzip member starts at ``offset``; None if none does."""
    file.seek(offset)
    unpacker, parts, start = zlib.decompressobj(31), [], b""
    while not unpacker.eof:
        data = file.read(_CHUNK if parts else 4096)
        if not data:
            return None
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if len(start) < 5:
            start = b"".join(parts)[:5]
            if not b"WARC/".startswith(start):
                return None
    head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
    fields = _fields(head)
    length = fields.get("content-length", "")
    block = rest[:int(length)] if length.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    return fields, block, file.tell() - len(unpacker.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line and lines without a colon are left out."""
    lines = (line.partition(":") for line in head.decode("utf-8", "surrogateescape").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in lines if colon}


def _name(value: str | None) -> str | None:
    return value and value.strip("<>").removeprefix("urn:page:")


def _described(fields: dict[str, str], block: bytes) -> tuple:
    """A record's columns up to its payload.

    An HTTP message's payload is what follows its header, any other block is payload as a whole.
    """
    http, payload = {}, block
    if block.startswith(b"HTTP/") or fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(head)
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest")
    length, full = len(payload), payload
    if kind == "revisit":
        stated = http.get("content-length", "")
        length, full = int(stated) if stated.isdecimal() else None, None
    elif digest is None:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = fields.get("warc-target-uri")
    return (_name(fields.get("warc-record-id")), kind, target and target.strip("<>"), digest and digest.removeprefix("sha1:"),
            _name(fields.get("warc-refers-to")), length, full)


def _records_in(file: pa.NativeFile, start: int, stop: int) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """The records that start in [start, stop)."""
    at = start
    while at < stop:
        if found := _member(file, at):
            yield at, found[0], found[1]
            at = found[2]
            continue
        file.seek(at + 1)
        data = file.read(min(_CHUNK, stop - at) + len(_MAGIC))
        place = data.find(_MAGIC)
        at += 1 + (place if place >= 0 else max(len(data) - len(_MAGIC) + 1, 1))


def read_archives(spark: SparkSession, archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of ``archives`` (archive, bytes), whatever the splits.

    ``payload_bytes`` is the length of the full payload, also for a revisit, whose own ``payload`` is null; it is
    null for a revisit that does not state it.  A missing payload digest is computed, but for revisits.  ``archives``
    is read twice, first for the number of tasks, so it should be a stored table.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    splits = archives.where("bytes > 0").select("archive", "bytes", starts.alias("start"))
    tasks = min(max(splits.count(), 1), MAX_TASKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                system, path = _open(split["archive"])
                rows, held = [], 0
                with system.open_input_file(path) as file:
                    for offset, fields, block in _records_in(file, split["start"], min(split["start"] + split_bytes, split["bytes"])):
                        rows.append((*_described(fields, block), split["archive"], offset))
                        held += len(block)
                        if held > _CHUNK * 8:
                            yield _batch(rows)
                            rows, held = [], 0
                yield _batch(rows)

    return splits.repartition(tasks).mapInArrow(run, _RECORDS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string(), pa.int64()]
    names = [field.split()[0] for field in _RECORDS.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)
