"""WARC archives: write records with revisits, and read archives back even where they are damaged.

Archives are written by Spark's own file writer, so any file system that Spark
writes to will do.  Each record is a gzip member of its own.  The reader checks
every record's length and digest.  After a failed check it searches for the
next gzip member or version line that holds a valid record, carries on there,
and reports the bytes in between.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import map_batches

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# An empty gzip member.  It stands between the records, as the file writer wants a separator.
SEPARATOR = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\x03\x03\x00" + bytes(8)
STEP = 8192
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")

RECORDS = (
    "file string, position long, record_id string, record_type string, refers_to string, "
    "target_uri string, payload_bytes long, payload_digest string, payload binary"
)
GAPS = "file string, position long, length long"


def plan_records(pages: DataFrame, id_col: str, url_col: str, html_col: str, least_bytes: int = 100) -> DataFrame:
    """``(id, url, payload, digest, refers_to)``: which rows are stored and which point to an equal payload.

    Of equal payloads of at least ``least_bytes``, the one with the smallest id
    is stored.  NULL counts as an empty payload.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return rows.join(repeated, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("first_id") != F.col("id"), F.col("first_id")).alias("refers_to")
    )


def record(record_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record.  Revisits carry the HTTP head only, with length and digest of the full payload."""
    block = HTTP_HEAD if refers_to is not None else HTTP_HEAD + payload
    uri = "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Target-URI: {uri or 'urn:page:' + str(record_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head.insert(4, f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.insert(5, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int = 5) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", max_records: int = 5000
) -> None:
    """Write a record for every row of ``pages`` to archives below ``path``, which must not exist yet.

    Every row gives a record, also with a NULL url or html.  No archive holds
    more than ``max_records``.
    """

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "digest", "refers_to")))
        return pa.RecordBatch.from_arrays([pa.array([gzip_member(record(*r)) for r in rows], pa.binary())], names=["value"])

    packed = map_batches(plan_records(pages, id_col, url_col, html_col), pack, "value binary")
    # Text files take the bytes as they are.
    (
        packed.select(F.col("value").cast("string").alias("value"))
        .write.option("lineSep", SEPARATOR.decode("latin-1"))
        .option("encoding", "ISO-8859-1")
        .option("maxRecordsPerFile", max_records)
        .text(path)
    )


def parse_record(data: bytes, start: int) -> tuple[dict, int] | None:
    """The record at ``start`` and the position after it, or None if any check fails."""
    if not START.match(data, start) or (head_end := data.find(b"\r\n\r\n", start)) < 0:
        return None
    fields = {}
    for line in data[start:head_end].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if colon:
            fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    if not fields.get(b"content-length", "").isdecimal():
        return None
    begin = head_end + 4
    end = begin + int(fields[b"content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[begin:end]
    kind, digest = fields.get(b"warc-type"), fields.get(b"warc-payload-digest", "").removeprefix("sha256:")
    payload = block.partition(b"\r\n\r\n")[2] if "http" in fields.get(b"content-type", "") else block
    length = len(payload)
    if kind == "revisit":
        if not fields.get(b"warc-payload-length", "").isdecimal():
            return None
        payload, length = None, int(fields[b"warc-payload-length"])
    elif digest and hashlib.sha256(payload).hexdigest() != digest:
        return None
    name = lambda key: fields[key].strip("<>").removeprefix("urn:page:") if key in fields else None
    found = {
        "record_id": name(b"warc-record-id"),
        "record_type": kind,
        "refers_to": name(b"warc-refers-to"),
        "target_uri": fields.get(b"warc-target-uri"),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload,
    }
    return found, end + 4


def _member(data: bytes, start: int) -> tuple[bytes, int] | None:
    """The gzip member at ``start``, unpacked, and the position after it, or None if it is damaged."""
    unpacker, out, at = zlib.decompressobj(31), [], start
    try:
        while not unpacker.eof:
            if at >= len(data):
                return None
            # In small steps: what follows the member is copied each time.
            out.append(unpacker.decompress(data[at : at + STEP]))
            at += STEP
    except zlib.error:
        return None
    return b"".join(out), min(at, len(data)) - len(unpacker.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """The valid records of one archive in order, and a ``{"position", "length"}`` for every gap between them.

    A gzip member that holds both valid and damaged records gives the valid ones and counts as a gap as well.
    """
    at, bad = 0, None
    while at < len(data):
        found, end, partly = [], None, False
        if data.startswith(b"\x1f\x8b\x08", at):
            if member := _member(data, at):
                inner, end, inside = member[0], member[1], 0
                while inside < len(inner):
                    if one := parse_record(inner, inside):
                        found.append(one[0])
                        inside = one[1]
                    else:
                        partly = True
                        later = VERSION.search(inner, inside + 1)
                        inside = later.start() if later else len(inner)
                if partly and not found:
                    end = None
        elif one := parse_record(data, at):
            found, end = [one[0]], one[1]
        if end is None:
            bad = at if bad is None else bad
            later = START.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if bad is not None:
            yield {"position": bad, "length": at - bad}
            bad = None
        for one in found:
            yield {"position": at, **one}
        if partly:
            yield {"position": at, "length": end - at}
        at = end
    if bad is not None:
        yield {"position": bad, "length": len(data) - bad}


def _read(spark: SparkSession, path: str, wanted: str, schema: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    names = [column.split()[0] for column in schema.split(", ")]

    def parse(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for file, content in zip(batch.column("path"), batch.column("content")):
            rows += [{"file": file.as_py(), **x} for x in salvage(content.as_py()) if wanted in x]
        types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        arrays = [pa.array([r[c.split()[0]] for r in rows], types[c.split()[1]]) for c in schema.split(", ")]
        return pa.RecordBatch.from_arrays(arrays, names=names)

    return map_batches(files, parse, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every valid record below ``path``, whatever is damaged around it; see :data:`RECORDS`."""
    return _read(spark, path, "record_type", RECORDS)


def damaged_ranges(spark: SparkSession, path: str) -> DataFrame:
    """The byte ranges below ``path`` that hold no valid record: ``(file, position, length)``."""
    return _read(spark, path, "length", GAPS)
