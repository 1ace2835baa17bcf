"""WARC archives: writing page captures, and putting request, response and metadata together again.

Each page becomes three records that name each other by record id. A payload that several pages
share is stored once, with the page of the smallest id; the others are revisit records that
refer to it. Pages without an id get record ids of their own; a payload that only they have is
stored with each of them.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outreach.llm.storage import new_folder, stored
from outreach.sources.tables import read_table

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Tables of shared payloads up to this many rows (some 60 bytes each) are sent to every executor.
BROADCAST_ROWS = 200_000
RECORDS = ("record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, "
           "captured_at string, payload_digest string, payload_bytes long, payload binary")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1: each 5 hexadecimal digits are 4 digits of base 32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _lines(*fields: tuple[str, Column]) -> Column:
    """`Name: value` lines; a NULL value leaves its line out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit("")) for name, value in fields])


def _record(kind: str | Column, record_id: Column, block: Column, content_type: str, captured_at: str,
            *fields: tuple[str, Column]) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = _lines(("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", F.lit(captured_at)), *fields,
                  ("Content-Type", F.lit(content_type)), ("Content-Length", F.octet_length(block).cast("string")))
    return F.concat(F.lit("WARC/1.1" + CRLF), head, F.lit(CRLF), block)


def mark_revisits(pages: DataFrame, key: str, payload: Column) -> DataFrame:
    """`pages` with `payload_digest` and `first`, the smallest key with the same payload (NULL if none has a key).

    Only payloads that occur more than once are gathered, one row each; pages are not shuffled
    while that table is small.
    """
    digested = pages.withColumn("payload_digest", base32_sha1(payload))
    shared = stored(digested.groupBy(F.col("payload_digest").alias("digest")).agg(
        F.min(key).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "shared-payloads")
    if shared.count() <= BROADCAST_ROWS:
        shared = F.broadcast(shared)
    joined = digested.join(shared, F.col("payload_digest") == F.col("digest"), "left").drop("digest")
    return joined.withColumn("first", F.coalesce("first", key))


def write_archives(pages: DataFrame, folder: str, captured_at: str, key: str = "page_id", url: str = "url",
                   html: str = "html", records_per_file: int = 12_000) -> None:
    """Write three records per page to uncompressed WARC files in `folder`.

    `captured_at` is the capture time in UTC, as the format writes it. A NULL payload is empty;
    a NULL address leaves its header out; control characters and spaces in addresses are
    percent-encoded. Records go through Spark's text writer, with the blank lines between
    records as its separator, so any storage that Spark writes to will do.
    """
    html_text = F.coalesce(F.col(html), F.lit(""))
    marked = mark_revisits(pages.select(key, url, html_text.alias("html")), key, F.col("html").cast("binary"))
    unnumbered = F.concat(F.sha1(F.concat_ws(" ", url, "payload_digest")), F.lit("-"), F.monotonically_increasing_id())
    marked = marked.withColumn("name", F.coalesce(F.col(key).cast("string"), unnumbered))
    capture = F.concat(F.lit("<urn:capture:"), "name", F.lit(">"))
    target = F.regexp_replace(F.regexp_replace(F.col(url), "[\r\n\t\\x00]", "%0A"), " ", "%20")
    is_first = F.col("first").eqNullSafe(F.col(key))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("html").cast("string"), F.lit(CRLF * 2))
    response = _record(
        F.when(is_first, "response").otherwise("revisit"), capture,
        F.concat(http, F.when(is_first, F.col("html")).otherwise("")), "application/http;msgtype=response", captured_at,
        ("WARC-Target-URI", target), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        ("WARC-Profile", F.when(~is_first, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(~is_first, F.concat(F.lit("<urn:capture:"), F.col("first").cast("string"), F.lit(">")))))
    path = F.coalesce(F.regexp_extract(target, "^[a-z]+://[^/]+(/.*)$", 1), F.lit("/"))
    host = F.coalesce(F.regexp_extract(target, "^[a-z]+://([^/]+)", 1), F.lit(""))
    request = _record(
        "request", F.replace(capture, F.lit(">"), F.lit(":request>")),
        F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(f" HTTP/1.1{CRLF}Host: "), host,
                 F.lit(CRLF * 2)),
        "application/http;msgtype=request", captured_at, ("WARC-Target-URI", target), ("WARC-Concurrent-To", capture))
    metadata = _record(
        "metadata", F.replace(capture, F.lit(">"), F.lit(":metadata>")),
        _lines(("page-id", F.col(key).cast("string"))), "application/warc-fields", captured_at,
        ("WARC-Target-URI", target), ("WARC-Concurrent-To", capture))
    (marked.select(F.explode(F.array(request, response, metadata)).alias("value")).write
     .option("lineSep", CRLF * 2).option("maxRecordsPerFile", records_per_file).text(folder))


def parse_records(content: memoryview) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (lower-case names) and block of each record of an archive, by its stated lengths."""
    at = 0
    while at < len(content):
        end = at
        while not (found := re.search(rb"\r\n\r\n", content[end:end + 65536])):
            end += 65000
            if end >= len(content):
                raise ValueError(f"no WARC record at byte {at}")
        end += found.end()
        lines = bytes(content[at:end]).decode("utf-8", "replace").split(CRLF)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:] if x)}
        size = int(headers["content-length"])
        yield headers, content[end:end + size]
        at = end + size + 4


def read_records(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives in `folder`, payloads without their HTTP headers.

    A task holds one archive at a time; the writer keeps archives small. Without payloads only
    their size and digest are returned. A revisit's size is the one its HTTP headers state.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                rows = []
                for headers, block in parse_records(memoryview(value.as_buffer())):
                    rows.append(_row(headers, block, with_payload))
                    if len(rows) == 1000:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInArrow(run, RECORDS)


def _row(headers: dict[str, str], block: memoryview, with_payload: bool) -> tuple:
    kind, payload = headers.get("warc-type"), block
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    size = len(block)
    if headers.get("content-type", "").startswith("application/http"):
        head = re.search(rb"\r\n\r\n", block)
        payload = block[head.end():] if head else block[:0]
        size = len(payload)
        if kind == "revisit":
            stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", bytes(block))
            size = int(stated[1]) if stated else None
    if kind == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (kind, headers.get("warc-record-id"), headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
            headers.get("warc-target-uri"), headers.get("warc-date"), digest, size,
            bytes(payload) if with_payload else None)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string()] * 7 + [pa.int64(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [()] * 9
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      names=[f.split()[0] for f in RECORDS.split(", ")])


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, with the requests and metadata records
    that name it as concurrent.

    A capture without such records has NULL there. Records that name no capture are left out.
    """
    def named(kind: str, *columns: str) -> DataFrame:
        return records.where(F.col("record_type") == kind).groupBy(F.col("concurrent_to").alias(f"{kind}_of")).agg(
            F.collect_list(F.struct("record_id", *columns)).alias(kind))

    captures = records.where(F.col("record_type").isin("response", "revisit")).drop("concurrent_to")
    return (captures.join(named("request", "target_uri", "captured_at"), F.col("record_id") == F.col("request_of"), "left")
            .join(named("metadata", "payload_bytes", "payload"), F.col("record_id") == F.col("metadata_of"), "left")
            .drop("request_of", "metadata_of"))


def page_archives(spark: SparkSession, base: str, captured_at: str = "2026-12-31T00:00:00Z") -> DataFrame:
    """Archive all pages, read the archives back, and return what they say of each page."""
    folder = new_folder(spark, "archives")
    write_archives(read_table(spark, base, "pages"), folder, captured_at)
    captures = assemble_captures(read_records(spark, folder, with_payload=False))

    def page(record_id: str) -> Column:
        return F.nullif(F.regexp_extract(record_id, r"^<urn:capture:(-?\d+)>$", 1), F.lit("")).cast("long")
    return captures.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "target_uri",
        F.size("request").alias("n_requests"), F.size("metadata").alias("n_metadata"))
