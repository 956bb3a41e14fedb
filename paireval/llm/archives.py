"""Deduplicated WARC files: equal payloads are stored once.

Only headers (page, length, digest) are shuffled by digest to find the first
page of every repeated payload. A later page with that payload becomes a revisit
record, which refers to the response record and has no payload of its own.
"""

from __future__ import annotations

import datetime
import re
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paireval.llm.frames import stored

SMALLEST_SHARED = 100  # bytes; below that a revisit record is no shorter than the payload
ARCHIVE_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Pages that repeat a payload, with the smallest page_id that has it: page_id, refers_to.

    `headers` has page_id, payload_bytes and payload_digest. Payloads under 100 bytes aren't shared.
    """
    shared = headers.where(F.col("payload_bytes") >= SMALLEST_SHARED)
    first = (
        shared.groupBy("payload_digest")
        .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
        .where("refers_to < last")
        .drop("last")
    )
    return shared.join(first, "payload_digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes one WARC record per row of `pages` (page_id, url, html) to gzipped files in `folder`.

    Null html counts as empty. Line breaks in a url are left out, so that they
    can't end the header. Files hold 32 MB before compression, if pages are of average length.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    headers = stored(rows.select("page_id", "payload_bytes", "payload_digest"), "page-headers")
    average = headers.agg(F.avg("payload_bytes")).first()[0] or 0
    per_file = int(ARCHIVE_BYTES / (average + 1000)) + 1
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("refers_to").isNotNull()
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        _header("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit("\r\n"),
    )
    block_bytes = F.octet_length("http") + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", record_id(F.col("page_id"))),
        _header("WARC-Date", F.lit(now)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(
            revisit, F.concat(_header("WARC-Refers-To", record_id(F.col("refers_to"))), _header("WARC-Profile", F.lit(PROFILE)))
        ).otherwise(F.lit("")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", block_bytes.cast("string")),
        F.lit("\r\n"),
        F.col("http"),
        F.when(revisit, F.lit("")).otherwise(F.col("payload")),
    )
    joined = rows.join(resolve_revisits(headers), "page_id", "left")
    # The text writer puts the two line breaks that end a record behind each row.
    writer = joined.withColumn("http", http).select(record.alias("value")).write
    writer.options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=per_file).text(folder)


def _records(data: bytes):
    """Header text and block of each record of one uncompressed archive, by Content-Length."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = data[at:end].decode()
        length = int(re.search(r"(?m)^Content-Length: (\d+)\r?$", head)[1])
        yield head, data[end + 4 : end + 4 + length]
        at = end + 4 + length + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files that `write_archives` wrote.

    payload_bytes and payload_digest describe the full payload, for revisits
    too, whose own `payload` is null; refers_to is null for responses.
    """
    number = r"<urn:page:(-?\d+)>"

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for head, block in _records(zlib.decompress(content.as_buffer(), 31)):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    get = lambda name, pattern=r"([^\r\n]*)": re.search(f"(?m)^{name}: {pattern}", head)
                    refers = get("WARC-Refers-To", number)
                    rows.append(
                        {
                            "page_id": int(get("WARC-Record-ID", number)[1]),
                            "url": get("WARC-Target-URI")[1],
                            "record_type": get("WARC-Type")[1],
                            "refers_to": int(refers[1]) if refers else None,
                            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                            "payload_digest": get("WARC-Payload-Digest", r"sha256:(\w+)")[1],
                            "payload": None if refers else payload,
                        }
                    )
                yield from pa.Table.from_pylist(rows, schema=record_schema).to_batches(max_chunksize=1000)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    record_schema = pa.schema([(n, kinds[t]) for n, t in (c.split() for c in RECORD_SCHEMA.split(", "))])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(run, RECORD_SCHEMA)
