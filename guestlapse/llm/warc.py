"""WARC archives: write captures, resolve repeated payloads to revisits, read archives back.

Headers are grouped by payload digest to find the original response of each payload
that occurs more than once; the other captures become revisit records that name it.
Archives are ordinary text output of Spark (gzip, one record after another), so they
reach any file system that Spark writes to.  They are read back as a stream of text, so
a task holds single records and never a whole file.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guestlapse.functions.hashing import uuid_from
from guestlapse.llm.staging import staged
from guestlapse.session import run_dir

RECORDS_PER_FILE = 10_000
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"
BLANK = CRLF * 2  # ends a record, and the headers inside it
INDEX_SCHEMA = (
    "page_id long, record_id string, record_type string, target_uri string, refers_to_id string, "
    "payload_digest string, payload_bytes long"
)
ARCHIVE_SCHEMA = INDEX_SCHEMA + ", payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits are four base32 digits."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def captures(pages: DataFrame) -> DataFrame:
    """Headers and payload of each page (page_id, url, html); a null html is an empty payload.

    A null url becomes ``urn:page:<id>``; white space and control characters in a url
    are percent-encoded as %20, so no value can break out of its header line.
    """
    payload = F.coalesce("html", F.lit(""))
    uri = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none"))))
    return pages.select(
        "page_id", uri.alias("target_uri"), payload.alias("payload"), base32_sha1(payload).alias("payload_digest")
    ).withColumn("record_id", F.concat(F.lit("urn:uuid:"), uuid_from("page_id", "target_uri", "payload_digest")))


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``record_type``, ``refers_to_id`` and ``refers_to_uri`` to captures.

    Of captures with equal payloads of at least ``min_bytes`` bytes, the one with the
    largest page_id stays a response (rows repeating that page_id are the same capture
    and stay too); the others revisit it.  Only headers are shuffled by digest.  The
    table of originals holds repeated payloads alone.
    """
    headers = records.where(F.octet_length("payload") >= min_bytes).select("payload_digest", "page_id", "record_id", "target_uri")
    newest = F.max(F.struct("page_id", "record_id", "target_uri")).alias("o")
    originals = headers.groupBy("payload_digest").agg(newest, F.count(F.lit(1)).alias("n")).where("n > 1")
    originals = staged(originals.select("payload_digest", F.col("o.page_id").alias("_page"), F.col("o.record_id").alias("_id"), F.col("o.target_uri").alias("_uri")), "originals")
    again = F.col("_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_page")) & (F.octet_length("payload") >= min_bytes)
    return (
        records.join(originals, "payload_digest", "left")
        .withColumn("record_type", F.when(again, "revisit").otherwise("response"))
        .withColumn("refers_to_id", F.when(again, F.col("_id")))
        .withColumn("refers_to_uri", F.when(again, F.col("_uri")))
        .drop("_page", "_id", "_uri")
    )


def write_archive(records: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write resolved captures as WARC 1.1 records with fresh headers; revisits carry no payload."""
    revisit = F.col("record_type") == "revisit"
    kept = F.when(revisit, "").otherwise(F.col("payload"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}{CRLF}"), kept)

    def line(name: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(CRLF)), F.lit(""))

    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.col("record_type")),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.col("target_uri")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Profile", F.when(revisit, IDENTICAL_PAYLOAD)),
        line("WARC-Refers-To", F.concat(F.lit("<"), F.col("refers_to_id"), F.lit(">"))),
        line("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        line("Page-ID", F.col("page_id").cast("string")),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length(http).cast("string")),
        F.lit(CRLF),
        http,
    )
    out = records.select(record.alias("value")).write.option("lineSep", BLANK).option("compression", "gzip")
    out.option("maxRecordsPerFile", records_per_file).text(path)


def _records(parts: Iterator[bytes]) -> Iterator[dict]:
    """Records from the pieces of archives that were cut at every blank line."""
    ahead = b""
    while (head := ahead.strip(b"\r\n") or next(parts, None)) is not None:
        version, *lines = head.split(b"\r\n")
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        header = {}
        for line in lines:
            name, _, value = line.partition(b":")
            header[name.decode().lower()] = value.strip().decode()
        # A payload may hold blank lines itself, so its pieces are joined up to the stated length.
        # One that ends in a line break shifts the next cut: the last piece then starts the next record.
        length = int(header["content-length"])
        missing, pieces = length + len(BLANK), []
        while missing > 0:
            pieces.append(next(parts) + BLANK.encode())
            missing -= len(pieces[-1])
        ahead = pieces[-1][missing:] if missing else b""
        block = b"".join(pieces)[:length]
        payload = block.partition(b"\r\n\r\n")[2]
        revisit = header["warc-type"] == "revisit"
        yield {
            "page_id": int(header["page-id"]) if "page-id" in header else None,
            "record_id": header["warc-record-id"].strip("<>"),
            "record_type": header["warc-type"],
            "target_uri": header.get("warc-target-uri"),
            "refers_to_id": header["warc-refers-to"].strip("<>") if revisit else None,
            "payload_digest": header["warc-payload-digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "payload_bytes": None if revisit else len(payload),
            "payload": None if revisit else payload,
        }


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record.  Length and digest of a response are taken from the payload read."""
    schema = ARCHIVE_SCHEMA if payloads else INDEX_SCHEMA
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    arrow = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in _records(part.as_py() for batch in batches for part in batch.column(0)):
            held += len(row["payload"] or b"") if payloads else 0
            rows.append({n: row[n] for n in names})
            if len(rows) == 2000 or held > 8 << 20:
                yield pa.RecordBatch.from_pylist(rows, arrow)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow)

    # Compressed files are never split, so a task sees the pieces of whole files in their order.
    pieces = spark.read.option("lineSep", BLANK).option("pathGlobFilter", "part-*").text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(parse, schema)


def join_originals(index: DataFrame) -> DataFrame:
    """One row per capture, revisits with the length and page of the response they refer to."""
    response = index.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("_bytes")
    )
    wanted = index.where("record_type = 'revisit'").select("refers_to_id").distinct()
    response = staged(response.join(wanted, "refers_to_id").distinct(), "revisited")
    joined = index.join(response, "refers_to_id", "left")
    return joined.withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes")).drop("_bytes")


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads as revisits, and list what the archive holds."""
    path = run_dir(spark, "warc")
    write_archive(resolve_revisits(captures(spark.read.parquet(f"{tables_dir}/pages.parquet"))), path)
    index = staged(read_archive(spark, path, payloads=False), "warc-index")
    return join_originals(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
