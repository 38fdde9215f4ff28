"""Web archives: writing pages as WARC records and reading them back.

Pages become ``response`` records. Of pages with equal payloads one is stored
and the others are ``revisit`` records that point to it. A payload longer than
a segment is split over continuation records; the reader groups those by the
id of the record they continue, orders them by segment number, tests the total
length, and removes the chunked framing of the HTTP transfer.

Spark writes the archives: a record is a row and the two line breaks that end
it are the line separator. They can lie in any store that Spark knows.

Null html counts as empty. Of pages repeated whole, one is the response and
the others revisit it. A null page id loses ties against every other. Pages
with a null url have no target header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txsentry.llm.storage import stored

RECORD_END = "\r\n\r\n"

# Longest block of one record; what is longer continues in further records.
SEGMENT_BYTES = 32 << 10

# Length of an HTTP transfer chunk.
CHUNK_BYTES = 8 << 10

# Records after which a task starts its next archive file.
ARCHIVE_RECORDS = 20_000

RECORD_SCHEMA = pa.schema(
    [
        ("origin_id", pa.string()),
        ("segment", pa.int32()),
        ("total_length", pa.int64()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("refers_to", pa.int64()),
        ("url", pa.string()),
        ("payload_digest", pa.string()),
        ("block", pa.binary()),
    ]
)
RECORD_COLUMNS = (
    "origin_id string, segment int, total_length long, record_type string, page_id long, "
    "refers_to long, url string, payload_digest string, block binary"
)

PAGE_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)
PAGE_COLUMNS = (
    "page_id long, url string, payload binary, payload_bytes long, "
    "payload_digest string, record_type string, refers_to long"
)

# Bytes of record blocks that a task hands over at once.
BATCH_BYTES = 16 << 20


def _base32(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def with_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to`` (null for a response; ``is_revisit`` tells)."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest"))
    # Only payloads that several pages share have a row here.
    first = F.min(F.struct(F.col("page_id").isNull().alias("no_id"), F.col("page_id").alias("id")))
    shared = keyed.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("pages")).filter("pages > 1")
    # Written out, its size is known to the planner, which may then leave the payloads where they are.
    joined = keyed.join(stored(shared.select("digest", "first"), "shared-payloads"), "digest", "left")
    is_first = F.col("first").isNotNull() & F.col("page_id").eqNullSafe(F.col("first.id"))
    # The first page may itself be repeated; then one of its rows is the response.
    copy = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("url").asc_nulls_last()))
    firsts = joined.filter(is_first).withColumn("is_revisit", copy > 1)
    others = joined.filter(~is_first).withColumn("is_revisit", F.col("first").isNotNull())
    return firsts.unionByName(others).select(
        "page_id", "url", "payload", "digest", "is_revisit", F.when(F.col("is_revisit"), F.col("first.id")).alias("refers_to")
    )


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """The payload in HTTP chunked transfer coding."""
    parts = (payload[i : i + size] for i in range(0, len(payload), size))
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding (chunk extensions and trailers are skipped)."""
    parts, at = [], 0
    while True:
        line_end = body.index(b"\r\n", at)
        size = int(body[at:line_end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line_end + 2 : line_end + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("a transfer chunk is cut off")
        at = line_end + 4 + size


def _record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", len(block))] if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, digest: bytes, refers_to: int | None, is_revisit: bool, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    head = [
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else "".join(url.splitlines())),
        ("WARC-Payload-Digest", f"sha1:{_base32(digest)}"),
        ("Page-ID", page_id),
    ]
    if is_revisit:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        own = [("WARC-Type", "revisit"), ("WARC-Record-ID", record_id), ("WARC-Profile", profile), ("Refers-To-Page-ID", refers_to)]
        yield _record([*own, *head], block)
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    segments = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    first = [("WARC-Type", "response"), ("WARC-Record-ID", record_id), *head]
    yield _record([*first, ("WARC-Segment-Number", 1 if len(segments) > 1 else None)], segments[0])
    for n, part in enumerate(segments[1:], 2):
        own = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date)]
        total = len(block) if n == len(segments) else None
        yield _record([*own, ("WARC-Segment-Origin-ID", record_id), ("WARC-Segment-Number", n), ("WARC-Segment-Total-Length", total)], part)


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write every page to gzip-compressed WARC files under ``path``; ``date`` is the capture time (ISO, UTC)."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole: list[bytes] = []
            for page_id, url, payload, digest, again, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                whole += page_records(page_id, url, payload, digest, refers_to, again, date)
            yield pa.RecordBatch.from_arrays([pa.array(whole, type=pa.binary())], names=["record"])

    text = with_revisits(pages).mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    text.write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an archive in order, each with its named headers in lower case and its ``block``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a WARC record does not start where the last one ends")
        record = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            record[name.lower()] = value.strip()
        record["block"] = stream.read(int(record["content-length"]))
        if len(record["block"]) != int(record["content-length"]):
            raise ValueError("a WARC record is cut off")
        yield record


def _row(record: dict) -> dict:
    number = {k: int(record[h]) if h in record else None for k, h in _NUMBERS.items()}
    return number | {
        "origin_id": record.get("warc-segment-origin-id", record["warc-record-id"]),
        "record_type": record["warc-type"],
        "url": record.get("warc-target-uri"),
        "payload_digest": record.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "block": record["block"],
    }


_NUMBERS = {
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
    "page_id": "page-id",
    "refers_to": "refers-to-page-id",
}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``, continuations apart from what they continue."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, total = [], 0
                for record in parse_archive(gzip.open(io.BytesIO(content.as_buffer()))):
                    rows.append(_row(record))
                    total += len(record["block"])
                    if total >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)
                        rows, total = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("content")
    return files.mapInArrow(records, RECORD_COLUMNS)


def reassembled(records: DataFrame) -> DataFrame:
    """The records with the blocks of split ones joined; a record with missing parts fails the job."""
    single = records.filter("segment IS NULL").drop("segment", "total_length")
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    first = [F.first(c, ignorenulls=True).alias(c) for c in ("page_id", "refers_to", "url", "payload_digest")]
    split = (
        records.filter("segment IS NOT NULL")
        .groupBy("origin_id")
        .agg(parts.alias("parts"), F.max("total_length").alias("total_length"), *first)
        .withColumn("block", F.expr("aggregate(parts.block, CAST('' AS BINARY), (a, b) -> a || b)"))
    )
    whole = F.col("total_length").eqNullSafe(F.octet_length("block")) & (F.element_at("parts.segment", -1) == F.size("parts"))
    problem = F.raise_error(F.concat(F.lit("segments are missing of record "), "origin_id")).cast("binary")
    joined = split.select(
        "origin_id", F.lit("response").alias("record_type"), "page_id", "refers_to", "url", "payload_digest",
        F.when(whole, F.col("block")).otherwise(problem).alias("block"),
    )
    return single.unionByName(joined)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page, in the columns of ``PAGE_COLUMNS``.

    ``payload`` is null for a revisit; its length and digest are those of the
    page it points to. The digest of every stored payload is tested.
    """

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.to_pylist():
                head, _, body = record.pop("block").partition(b"\r\n\r\n")
                if record["record_type"] == "revisit":
                    record["payload"], length = None, int(head.rpartition(b"Content-Length:")[2])
                else:
                    record["payload"] = dechunked(body)
                    length = len(record["payload"])
                    if _base32(hashlib.sha1(record["payload"]).digest()) != record["payload_digest"]:
                        raise ValueError(f"the payload of page {record['page_id']} does not match its digest")
                rows.append(record | {"payload_bytes": length})
            yield pa.RecordBatch.from_pylist(rows, schema=PAGE_SCHEMA)

    return reassembled(read_records(spark, path)).mapInArrow(pages, PAGE_COLUMNS)
