"""Web archives in the WARC format: a deduplicating writer and a splittable reader.

Each record is a gzip member of its own.  A member can start at any byte, so a
reading task searches its byte range for gzip's magic number, accepts a place
only if it decodes to a WARC header, and owns every record that starts inside
the range, to the record's end.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.session import fresh_work_dir, stored
from logsift.sources.tables import read_table

VERSION = b"WARC/1."
MAGIC = b"\x1f\x8b\x08"
GZIP = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 20
ROWS_AT_ONCE = 100
SPLIT_BYTES = 1 << 24
DECODE_BYTES = 1 << 13
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
FILES = "path STRING, bytes BIGINT"
RECORDS = (
    "record_id STRING, record_type STRING, target_uri STRING, refers_to STRING, "
    "payload_bytes BIGINT, payload_sha1 STRING, payload BINARY"
)


def _record(record_id: str, uri: str | None, date: str, payload: bytes, sha1: str, refers_to: str | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to else payload)
    header = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if " " < c < "\x7f" else _percent(c) for c in uri) if uri else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Profile": IDENTICAL if refers_to else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _percent(char: str) -> str:
    return "".join(f"%{b:02X}" for b in char.encode())


def write_archives(
    records: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write archives into ``folder`` and return the finished files as (path, bytes).

    ``records`` has record_id (a URI without white space), target_uri, payload
    (bytes; null counts as empty) and rank.  Of records whose equal payloads
    have at least ``min_revisit_bytes``, those with the largest rank are
    responses and the others revisit the one with the largest record_id among
    them.  All shorter payloads, and records without a rank, are responses.

    ``folder`` is a path or URI that all executors reach through pyarrow's file
    systems.  A file counts only if its task succeeded: what a lost executor
    left behind is not in the result.
    """
    full = records.select("record_id", "target_uri", "rank", F.coalesce("payload", F.lit(b"")).alias("payload"))
    full = full.withColumn("sha1", F.sha1("payload"))
    first = (
        full.where((F.length("payload") >= min_revisit_bytes) & F.col("rank").isNotNull())
        .groupBy("sha1")
        .agg(F.max(F.struct("rank", "record_id")).alias("first"), F.count("*").alias("times"))
        .where("times > 1")
        .select("sha1", "first")
    )
    linked = full.join(first, "sha1", "left").select(
        "record_id", "target_uri", "payload", "sha1",
        F.when(F.col("rank") < F.col("first.rank"), F.col("first.record_id")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)
        part, out, path, size, files = TaskContext.get().partitionId(), None, "", 0, []
        slices = (batch.slice(i, ROWS_AT_ONCE) for batch in batches for i in range(0, len(batch), ROWS_AT_ONCE))
        for rows in slices:
            for row in rows.to_pylist():
                if out is None:
                    name, size = f"part-{part:05d}-{uuid.uuid4().hex}.warc.gz", 0
                    path = f"{folder.rstrip('/')}/{name}"
                    out = target.open_output_stream(f"{root.rstrip('/')}/{name}", compression=None)
                pack = zlib.compressobj(level=4, wbits=GZIP)
                plain = _record(row["record_id"], row["target_uri"], date, row["payload"], row["sha1"], row["refers_to"])
                data = pack.compress(plain) + pack.flush()
                out.write(data)
                size += len(data)
                if size >= max_file_bytes:
                    out.close()
                    files.append((path, size))
                    out = None
        if out is not None:
            out.close()
            files.append((path, size))
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files)], names=["path", "bytes"])

    return stored(linked.mapInArrow(write, FILES), "archive-files")


def members(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decoded WARC records whose gzip member starts in bytes ``start`` to ``end`` of an archive."""
    data, base, at = b"", start, 0  # data holds the archive from base on; at is the place in it
    source.seek(start)
    while True:
        found = data.find(MAGIC, at)
        if found < 0:
            keep = max(at, len(data) - len(MAGIC) + 1)
            if base + keep >= end:
                return
            more = source.read(READ_BYTES)
            if not more:
                return
            data, base, at = data[keep:] + more, base + keep, 0
            continue
        if base + found >= end:
            return
        decoder, parts, place, checked = zlib.decompressobj(GZIP), [], found, False
        try:
            while not decoder.eof:
                if place >= len(data):
                    more = source.read(READ_BYTES)
                    if not more:
                        raise zlib.error("the archive ends inside the member")
                    data, base, place, found = data[found:] + more, base + found, place - found, 0
                chunk = data[place : place + DECODE_BYTES]
                parts.append(decoder.decompress(chunk))
                place += len(chunk)
                if not checked and len(head := b"".join(parts)) >= len(VERSION):
                    checked = True
                    if not head.startswith(VERSION):
                        raise zlib.error("no WARC header")
        except zlib.error:
            at = found + 1
            continue
        at = place - len(decoder.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """The fields of a record; a revisit has no payload, only the size and digest of the one it repeats."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    block = rest[: int(fields.get("content-length", len(rest)))]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
        "payload_sha1": base64.b32decode(digest).hex() if revisit else hashlib.sha1(payload).hexdigest(),
        "payload": None if revisit else payload,
    }


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in header.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def read_archives(files: DataFrame, split_bytes: int, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``files`` (path, bytes), read in ranges of ``split_bytes``.

    One task reads one range or a few, so a single large archive is read by
    many.  A place that only looks like a record is passed over.  A truncated
    last record is not returned.  ``with_payload`` false leaves payloads null
    and spares moving them.
    """
    ranges = files.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start")
    )
    tasks = max(1, ranges.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to")]
            + [("payload_bytes", pa.int64()), ("payload_sha1", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for row in batch.to_pylist():
                source, path = fs.FileSystem.from_uri(row["path"])
                rows, held = [], 0
                with source.open_input_file(path) as archive:
                    for record in members(archive, row["start"], min(row["start"] + split_bytes, row["bytes"])):
                        rows.append(parse_record(record))
                        if not with_payload:
                            rows[-1]["payload"] = None
                        held += len(rows[-1]["payload"] or b"") + 500
                        if held >= 1 << 23:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(tasks).mapInArrow(read, RECORDS)


def _page_id(urn: str) -> Column:
    return F.element_at(F.split(urn, ":"), -1).cast("bigint")


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive every page of the page table and list the records as read back from the archives."""
    pages = read_table(spark, data_dir, "pages").select(
        F.concat(F.lit("urn:page:"), F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.col("html").cast("binary").alias("payload"),
        F.col("page_id").alias("rank"),
    )
    files = write_archives(pages, fresh_work_dir(spark, "archives"))
    return read_archives(files, SPLIT_BYTES, with_payload=False).select(
        _page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.col("payload_sha1").alias("payload_digest"),
        "record_type",
        _page_id("refers_to").alias("refers_to"),
        "target_uri",
    )
