"""Web archives (WARC): pages written as records, long ones in segments, and read back.

A record holds an HTTP response whose body is framed in chunks. A record longer
than a segment goes on in continuation records that name the first one as their
origin. The reader finds records by their stated lengths. Short ones are decoded
where they are read; the segments of long ones are grouped by origin, put in
order, checked against the total length and then decoded.

Pages whose content is archived already become revisits, which name the first
page instead of repeating it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiflow.llm.tables import stored
from mobiflow.llm.words import text_slices

SEGMENT_BYTES = 4096
CHUNK_BYTES = 2048
# Records in one archive file, which one task reads whole: at most about 36 MB before compression.
FILE_RECORDS = 8192
BREAK = b"\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = "".join(map(chr, range(33, 127)))
_BATCH_BYTES = 1 << 24

PAGE = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
PART = "origin string, number int, total long, head map<string,string>, block binary"


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``payload`` in HTTP chunks, each led by its length."""
    out = []
    for start in range(0, len(payload), size):
        part = payload[start : start + size]
        out += [b"%x" % len(part), BREAK, part, BREAK]
    return b"".join([*out, b"0", BREAK, BREAK])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    out, at = [], 0
    while (end := body.find(BREAK, at)) >= 0:
        try:
            length = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        if not length:
            return b"".join(out)
        at = end + 2 + length
        out.append(body[end + 2 : at])
        if body[at : at + 2] != BREAK:
            return None
        at += 2
    return None


def _record(fields: dict[str, object], block: bytes) -> bytes:
    lines = [b"WARC/1.1", *(f"{name}: {value}".encode() for name, value in fields.items() if value is not None)]
    return BREAK.join([*lines, b"Content-Length: %d" % len(block), b"", block])


def page_records(page: dict, segment_bytes: int = SEGMENT_BYTES) -> list[bytes]:
    """The records of one page, each without the two line ends that close it."""
    payload = (page["html"] or "").encode()
    named = f"<urn:uuid:{uuid.uuid4()}>"
    fields = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": named,
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe=_PRINTABLE),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "Refers-To-Page-ID": page["refers_to"]}
        return [_record(fields, HTTP_HEAD + b"Content-Length: %d\r\n\r\n" % len(payload))]
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record(fields, block)]
    parts = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    records = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        own = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Segment-Origin-ID": named,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
        }
        records.append(_record(own, part))
    return records


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 100, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to gzipped archives in ``path``.

    Of pages with equal content of at least ``min_revisit_bytes`` bytes, the one
    with the smallest page_id is archived in full and the others refer to it.

    - A null html is an empty page. A null url is left out.
    - Rows without page_id are archived in full, as are all rows that repeat the smallest page_id.
    - An empty table gives archives without records.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    long = rows.where((F.octet_length("html") >= min_revisit_bytes) & F.col("page_id").isNotNull())
    digests = stored(long.select("page_id", F.sha2("html", 256).alias("digest")), "digests")
    firsts = stored(
        digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last"),
        "firsts",
    )
    again = digests.join(firsts, "digest").where("page_id > first").select("page_id", "digest", F.col("first").alias("refers_to")).distinct()
    again = stored(again, "revisits").withColumnsRenamed({"page_id": "__page", "digest": "__digest"})
    known = rows.join(again, (F.col("page_id") == F.col("__page")) & (F.sha2("html", 256) == F.col("__digest")), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch.column("html")):
                records = [r for page in batch.slice(start, stop - start).to_pylist() for r in page_records(page, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    records = known.select("page_id", "url", "html", "refers_to").mapInArrow(write, "record binary")
    # Two line ends close a record, so archives are texts of one record a line.
    records.select(F.col("record").cast("string")).write.options(
        lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=FILE_RECORDS
    ).text(path)


def split_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record."""
    at = 0
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode().split("\r\n")
        fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines[1:])}
        start, at = end + 4, end + 4 + int(fields["content-length"])
        yield fields, archive[start:at]
        at += 4


def _page(fields: dict[str, str], block: bytes | None) -> dict:
    """The page that a whole record holds. A broken one has neither payload nor length."""
    head, _, body = (block or b"").partition(b"\r\n\r\n")
    http = {name.lower(): value.strip() for name, _, value in (line.partition(b":") for line in head.split(BREAK)[1:])}
    page = {
        "page_id": fields.get("page-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": fields.get("refers-to-page-id"),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
        "payload_bytes": None,
        "payload": None,
    }
    if fields["warc-type"] == "revisit":
        return page | {"payload_bytes": int(http[b"content-length"])}
    payload = None
    if block is not None:
        payload = unchunked(body) if http.get(b"transfer-encoding") == b"chunked" else body
    if payload is None or hashlib.sha256(payload).hexdigest() != page["payload_digest"]:
        return page
    return page | {"payload_bytes": len(payload), "payload": payload}


def _batched(rows: Iterator[dict], schema: pa.Schema, blob: str) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[blob] or b"") + 500
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


PAGE_ARROW = pa.schema(
    [(c, pa.string()) for c in ("page_id", "url", "record_type", "refers_to")]
    + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
)
PART_ARROW = pa.schema(
    [("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("head", pa.map_(pa.string(), pa.string())), ("block", pa.binary())]
)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    for batch in batches:
        for content in batch.column("content"):
            yield from split_records(zlib.decompress(content.as_py(), wbits=47))


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = (_page(fields, block) for fields, block in _records(batches) if "warc-segment-number" not in fields)
    yield from _batched(pages, PAGE_ARROW, "payload")


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        {
            "origin": fields.get("warc-segment-origin-id", fields["warc-record-id"]),
            "number": int(fields["warc-segment-number"]),
            "total": int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
            "head": None if "warc-segment-origin-id" in fields else list(fields.items()),
            "block": block,
        }
        for fields, block in _records(batches)
        if "warc-segment-number" in fields
    )
    yield from _batched(parts, PART_ARROW, "block")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pages() -> Iterator[dict]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if row["head"] is None:
                    continue
                parts = row["parts"]
                block = b"".join(part["block"] for part in parts)
                complete = [part["number"] for part in parts] == list(range(1, len(parts) + 1)) and len(block) == row["total"]
                yield _page(dict(row["head"]), block if complete else None)

    yield from _batched(pages(), PAGE_ARROW, "payload")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages archived in ``path``: one row per response or revisit record.

    Returns ``page_id``, ``url`` (blanks and other special characters escaped), ``record_type``,
    ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``payload``, which is
    null for revisits. A record with a missing segment, a wrong total length,
    broken chunks or another digest than stated has neither payload nor length.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    parts = files.mapInArrow(_segments, PART)
    grouped = parts.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"),
        F.max("total").alias("total"),
        F.first("head", ignorenulls=True).alias("head"),
    )
    pages = files.mapInArrow(_whole, PAGE).union(grouped.select("parts", "total", "head").mapInArrow(_joined, PAGE))
    return pages.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})
