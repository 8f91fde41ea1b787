"""Web archives: write pages as WARC records and read archives back, damaged ones too.

A page whose content an earlier page already has becomes a revisit record that
points to it. The reader checks every record: version line, length, end and
payload digest. Where a check fails it looks for the next version line or gzip
member that begins a valid record, goes on from there, and reports the bytes
between as a gap. Of a damaged gzip member it returns all records that can still
be read; the member's bytes are then reported as a gap too.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.steps import job_dir, read_corpus

REVISIT_BYTES = 100
VERSION = b"WARC/1."
GZIP = b"\x1f\x8b\x08"
CHUNK = 1 << 16
RECORD_ID = "urn:page:"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
DATE = "2024-01-01T00:00:00Z"


class Record(NamedTuple):
    """One record, or with ``kind`` gap bytes that hold something else than valid records."""

    start: int
    end: int
    kind: str
    record_id: str | None = None
    refers_to: str | None = None
    digest: str | None = None
    payload: bytes | None = None


def page_records(pages: DataFrame, date: str = DATE) -> DataFrame:
    """``record``: a WARC record per page, without its final line end.

    Of pages with equal content of at least 100 bytes, the one with the
    smallest id holds it and the others refer to it. Null pages are empty; a
    null address is left out.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    keys = pages.where((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    shared = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = keys.join(shared, "digest").where("page_id > refers_to").distinct().drop("n")
    revisit = F.col("refers_to").isNotNull()

    def line(name: str, value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    block = F.when(revisit, HTTP).otherwise(F.concat(F.lit(HTTP), "html"))
    urn = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisit, line("WARC-Refers-To", urn("refers_to"))).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")),
    )
    return pages.join(later, ["page_id", "digest"], "left").select(F.concat(head, F.lit("\r\n"), block, F.lit("\r\n")).alias("record"))


def write_archives(pages: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the pages' records to new archive files in ``path``.

    A compressed file is one gzip member, so damage costs the records after it.
    With ``compression="none"`` files take several times the space, but only
    damaged records are lost.
    """
    page_records(pages).write.option("lineSep", "\r\n").option("compression", compression).text(path)


def _intact(payload: bytes, digest: str) -> bool:
    """Whether the payload has this digest, in hexadecimal or base32; true for unknown algorithms."""
    name, _, value = digest.rpartition(":")
    name = name.lower().replace("-", "") or "sha256"
    if name not in ("md5", "sha1", "sha224", "sha256", "sha384", "sha512"):
        return True
    own = hashlib.new(name, payload).digest()
    return value.lower() == own.hex() or value.upper().rstrip("=") == base64.b32encode(own).decode().rstrip("=")


def _plain(data: bytes, start: int) -> Record | None:
    """The record at ``start`` if it passes every check."""
    if not data.startswith(VERSION, start):
        return None
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        return None
    lines = data[start:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = fields.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        return None
    end = head_end + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    block = data[head_end + 4 : end]
    payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    if kind == "revisit":
        payload = None
    elif digest and not _intact(payload, digest):
        return None
    name = lambda key: fields[key].strip("<>").removeprefix(RECORD_ID) if key in fields else None
    return Record(start, end + 4, kind, name("warc-record-id"), name("warc-refers-to"), digest, payload)


def _unpacked(data: bytes, start: int) -> tuple[bytes, int | None]:
    """The content of the gzip member at ``start`` up to any damage, and the member's end if there is none."""
    unpack, out = zlib.decompressobj(31), []
    for at in range(start, len(data), CHUNK):
        before = unpack.copy()
        try:
            out.append(unpack.decompress(data[at : at + CHUNK]))
        except zlib.error:
            try:
                for i in range(at, at + CHUNK):
                    out.append(before.decompress(data[i : i + 1]))
            except zlib.error:
                break
        if unpack.eof:
            return b"".join(out), min(at + CHUNK, len(data)) - len(unpack.unused_data)
    return b"".join(out), None


def _member(data: bytes, start: int) -> tuple[list[Record], int | None, bool]:
    """The valid records of the gzip member at ``start``, its end if known, and whether they are all it holds."""
    content, end = _unpacked(data, start)
    out, at, whole = [], 0, end is not None
    while 0 <= at < len(content):
        record = _plain(content, at)
        if record:
            out.append(record._replace(start=start, end=end or len(data)))
            at = record.end
        else:
            whole = False
            at = content.find(VERSION, at + 1)
    return out, end, whole


def salvage(data: bytes) -> Iterator[Record]:
    """Every valid record of an archive in order, and the gaps between them."""
    at, gap = 0, None
    while at < len(data):
        plain = _plain(data, at)
        found, end, whole = ([plain], plain.end, True) if plain else ([], None, False)
        if not plain and data.startswith(GZIP, at):
            found, end, whole = _member(data, at)
        if found:
            if gap is not None:
                yield Record(gap, at, "gap")
            yield from found
            gap = None if whole else at
        elif gap is None:
            gap = at
        if found and end is not None:
            at = end
        else:
            after = [x for x in (data.find(VERSION, at + 1), data.find(GZIP, at + 1)) if x > 0]
            at = min(after, default=len(data))
    if gap is not None:
        yield Record(gap, len(data), "gap")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.binary()]
    names = ["path", *Record._fields]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for files in batches:
        for path, content in zip(files.column("path").to_pylist(), files.column("content")):
            rows, held = [], 0
            for record in salvage(content.as_buffer().to_pybytes()):
                rows.append((path, *record))
                held += len(record.payload or b"") + 200
                if held > 4 << 20:
                    yield batch(rows)
                    rows, held = [], 0
            if rows:
                yield batch(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row per record or gap: ``path, start, end, kind, record_id, refers_to, digest, payload``."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _read,
        "path string, start long, end long, kind string, record_id string, refers_to string, digest string, payload binary",
    )


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives say about every page after writing all pages and reading them back.

    Rows that share a ``page_id`` stay rows of their own, equal ones all with their
    content. A page without an id has a record that nothing refers to.
    """
    path = f"{job_dir(spark, 'llm')}/archives"
    write_archives(read_corpus(spark, tables_dir, "pages"), path)
    records = read_archives(spark, path).where("kind != 'gap'")
    rows = records.select(
        F.col("record_id").try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha2("payload", 256), "digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )
    first = rows.where("own_bytes IS NOT NULL").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("own_bytes").alias("bytes")
    )
    return rows.join(first.distinct(), ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("own_bytes", "bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
