"""Web archives: write pages as WARC records and read archives back, damaged ones included.

Every record is a gzip member of its own, so damage to one leaves the others readable.
Tasks compress the records and Spark's text writer stores the bytes.  A page whose
payload equals that of an earlier page becomes a revisit record without payload.

The salvage reader checks each record: version line, content length, end of record
and payload digest, and for compressed archives the checksum of each gzip member.
After a failed check it searches for the next member or version line that passes,
goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.frames import lookup, read_table
from reviewlake.session import work_dir

ARCHIVE_BYTES = 16 << 20
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
_ID = "urn:page:"
_START = re.compile(rb"\x1f\x8b\x08|(?:(?<=\n)|\A)WARC/")
_VERSION = re.compile(rb"WARC/\d\.\d+\r?\n")
_ROWS = 2_000
_CHUNK = 1 << 16


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text in upper-case base 32: five hexadecimal digits make four base-32 digits."""
    digest = F.sha1(text.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, a zero that the writer adds as line separator.

    The last byte is the highest of the record's length; behind a record of 16 MB or
    more an empty member supplies the zero.
    """
    for batch in batches:
        members = []
        for record in batch.column("record"):
            member = gzip.compress(record.as_buffer(), 6, mtime=0)
            members.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], names=["member"])


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to files of gzip members under ``path``.

    A file holds about ``ARCHIVE_BYTES`` of records before compression.
    Null html is an empty payload.  Of equal payloads the smallest ``page_id`` is the
    response, the others refer to it.
    """
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html")))
    shared = (rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    rows = lookup(rows, shared, ["digest"], "page_id").withColumn("again", again)
    block = F.concat(F.lit(_HTTP_HEAD), F.octet_length("html"), F.lit("\r\n\r\n"),
                     F.when(F.col("again"), "").otherwise(F.col("html")))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(F.col("again"), F.concat(F.lit(f"\r\nWARC-Refers-To: <{_ID}"), F.col("first"), F.lit(
            ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit("\r\n\r\n"))
    count, size = pages.agg(F.count(F.lit(1)), F.sum(F.octet_length("html"))).first()
    per_file = max(1, ARCHIVE_BYTES * count // (500 * count + (size or 0) + 1))
    records = rows.withColumn("block", block).select(F.concat(head, F.col("block"), F.lit("\r\n\r\n")).cast("binary").alias("record"))
    (records.mapInArrow(_members, "member binary").select(F.col("member").cast("string").alias("value"))
     .write.option("lineSep", "\0").option("compression", "none").option("maxRecordsPerFile", per_file).text(path))


class Entry(NamedTuple):
    """A record, or a gap (``kind`` is ``gap``) with the reason; ``offset`` and ``length`` are bytes of the file."""

    kind: str
    offset: int
    length: int
    record_id: str | None = None
    refers_to: str | None = None
    uri: str | None = None
    digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    reason: str | None = None


ENTRY_SCHEMA = ("path string, kind string, offset bigint, length bigint, record_id string, refers_to string, uri string, "
                "digest string, payload_bytes bigint, payload binary, reason string")


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in head.splitlines()[1:])
    return {k.strip().lower().decode("latin-1"): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def _record_at(data: bytes, at: int) -> Entry | str:
    """The record whose version line starts at ``at``, or why there is none."""
    if not _VERSION.match(data, at):
        return "no version line"
    end = data.find(b"\r\n\r\n", at)
    fields = _fields(data[at:end]) if end >= 0 else {}
    if not fields.get("content-length", "").isdigit():
        return "no content length"
    stop = end + 4 + int(fields["content-length"])
    if data[stop:stop + 4] != b"\r\n\r\n":
        return "record does not end where its length says"
    block, kind = data[end + 4:stop], fields.get("warc-type", "")
    http = block.startswith(b"HTTP/")
    head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        return "payload digest differs"
    stated = _fields(head).get("content-length", "") if kind == "revisit" else ""
    strip = lambda name: fields[name].strip("<>") if name in fields else None
    return Entry(kind, at, stop + 4 - at, strip("warc-record-id"), strip("warc-refers-to"), fields.get("warc-target-uri"),
                 digest or None, int(stated) if stated.isdigit() else len(payload), payload)


def _member_at(data: bytes, at: int) -> tuple[bytes, int, str]:
    """The content of the gzip member at ``at``, the offset behind it, and what is wrong with it, if anything."""
    inflater, parts, step = zlib.decompressobj(31), [], _CHUNK
    while at < len(data) and not inflater.eof:
        before = inflater.copy()
        try:
            parts.append(inflater.decompress(data[at:at + step]))
            at += step
        except zlib.error as error:
            if step == 1:
                return b"".join(parts), at, f"damaged member: {error}"
            inflater, step = before, step // 16  # again in smaller steps, up to the damage
    end = min(at, len(data)) - len(inflater.unused_data)
    return b"".join(parts), end, "" if inflater.eof else "member is cut off"


def salvage(data: bytes) -> Iterator[Entry]:
    """All readable records of an archive in order, with a gap entry for every run of bytes passed over."""
    at, gap, reason = 0, -1, ""
    while at < len(data):
        found: list[Entry] = []
        if data.startswith(b"\x1f\x8b\x08", at):
            content, after, problem = _member_at(data, at)
            inner = [e._replace(offset=at, length=after - at) for e in salvage(content)]
            if problem:  # of a damaged member only records with a matching digest are sure
                yield from (e for e in inner if e.kind not in ("gap", "revisit") and e.digest)
            elif not content and gap < 0:  # an empty member holds nothing to lose
                at = after
                continue
            elif any(e.kind != "gap" for e in inner):
                found = inner
            else:
                problem = "member holds no record"
        else:
            record = _record_at(data, at)
            if isinstance(record, Entry):
                found, after = [record], at + record.length
            problem = record if isinstance(record, str) else ""
        if found:
            if gap >= 0:
                yield Entry("gap", gap, at - gap, reason=reason)
                gap = -1
            yield from found
            at = after
            continue
        if gap < 0:
            gap, reason = at, problem
        following = _START.search(data, at + 1)
        at = following.start() if following else len(data)
    if gap >= 0:
        yield Entry("gap", gap, len(data) - gap, reason=reason)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of every file under ``path``, plain or gzip-compressed; one task holds one file at a time."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, content in zip(frame["path"], frame["content"]):
                rows: list[tuple] = []
                for entry in salvage(bytes(content)):
                    rows.append((name, *entry))
                    if len(rows) == _ROWS:
                        yield pd.DataFrame(rows, columns=["path", *Entry._fields])
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=["path", *Entry._fields])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInPandas(run, ENTRY_SCHEMA)


def archive_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what each page's record holds."""
    path = work_dir(spark, "archives")
    write_archives(read_table(spark, input_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, rf"^{_ID}(-?\d+)$", 1).try_cast("bigint")
    return read_archives(spark, path).filter("kind <> 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"))
