"""Web archives: a WARC writer and a reader that salvages damaged files.

Writing.  Every page becomes one record in a gzip member of its own, as web
archives are usually laid out, so a damaged member costs one record and not
the rest of the file.  Pages with equal payloads are stored once: the page with
the smallest id holds the payload in a ``response`` record, the others point to
it with ``revisit`` records.  Spark's own writer puts the files on whatever
file system the output folder names.

Reading.  A record must start at a version line, have a whole header and a
length that fits, and match its payload digest.  Where a check fails, the
reader searches for the next gzip member or version line that holds a valid
record, goes on from there, and reports the skipped bytes as a gap with the
reason.  Plain and compressed records may follow each other in one file.  Within
a gzip member the search goes on in its content, so a bad record costs the other
records of its member nothing; of a member that is cut off or damaged, what
could be decompressed is read.

A null payload counts as empty; a null URL leaves out the target header, and
line breaks and spaces in a URL are percent-encoded.
"""

from __future__ import annotations

import base64
import contextlib
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import job_dir, read_table

CRAWL_DATE = "2026-01-01T00:00:00Z"
PAGE_URN = "urn:page:"
ARCHIVE_RECORDS = 5_000
OUT_ROWS, OUT_BYTES = 1_000, 16 << 20

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = b"\x1f\x8b\x08"
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
CUT_OFF, DAMAGED = "compressed member is cut off", "compressed member is damaged"

RECORDS_SCHEMA = (
    "file string, offset long, end long, problem string, record_type string, record_id string, "
    "refers_to string, url string, payload_bytes long, payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, the customary payload digest of web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int, url: str | None, payload: bytes | None, digest: str, length: int,
                 refers_to: int | None) -> bytes:
    """One record as bytes; a revisit (``refers_to`` given) carries the HTTP header only."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload or b"" if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <{PAGE_URN}{page_id}>",
        f"WARC-Date: {CRAWL_DATE}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <{PAGE_URN}{refers_to}>")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, size = [], 0
        for row in range(batch.num_rows):
            page_id, url, html, digest, length, first = (batch.column(i)[row].as_py() for i in range(6))
            member = gzip.compress(write_record(page_id, url, html, digest, length, first), 6, mtime=0)
            if member[-1]:
                member += EMPTY_MEMBER
            members.append(member[:-1])
            size += len(member)
            if size >= OUT_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])
                members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def base32(hex_digest: Column) -> Column:
    """A 160-bit hexadecimal digest in upper-case base32."""
    alphabet = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    groups = [F.lpad(F.conv(F.substring(hex_digest, 1 + 5 * i, 5), 16, 2), 20, "0") for i in range(8)]
    bits = F.concat(*groups)
    return F.concat(*[
        F.substring(alphabet, F.conv(F.substring(bits, 1 + 5 * i, 5), 2, 10).cast("int") + 1, F.lit(1)) for i in range(32)
    ])


def plan_records(pages: DataFrame) -> DataFrame:
    """Digest every payload and point repeated payloads to the page that keeps them.

    Takes page_id, url and html; returns them with payload as binary, digest,
    length and ``first``: the smallest page_id of an equal payload, null on that
    page itself.  Rows that repeat that page_id are whole responses too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.sha1(payload)
    keepers = (
        pages.groupBy(digest.alias("sha")).agg(F.min("page_id").alias("keeper"), F.count("*").alias("copies"))
        .where("copies > 1").select("sha", "keeper")
    )
    return (
        pages.select("page_id", "url", payload.alias("payload"), digest.alias("sha"))
        .join(keepers, "sha", "left")
        .select(
            "page_id", "url", "payload", base32(F.col("sha")).alias("digest"),
            F.octet_length("payload").cast("long").alias("length"),
            F.when(F.col("keeper") != F.col("page_id"), F.col("keeper")).alias("first"),
        )
    )


def write_archives(pages: DataFrame, out_dir: str, records_per_file: int = ARCHIVE_RECORDS) -> None:
    """Write ``pages`` (page_id, url, html) as compressed archives into the new folder ``out_dir``.

    The text writer ends every row with the separator byte zero.  A gzip member
    under 16 MiB ends in a zero byte, which is left to the separator; a longer
    one is followed by an empty member, which ends in zero too.
    """
    members = plan_records(pages).mapInArrow(_members, "member binary")
    (
        members.select(F.col("member").cast("string"))
        .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(out_dir)
    )


def _inflate(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """One gzip member at ``start``: its content, the offset behind it, and what ended it early."""
    stream, parts, at = zlib.decompressobj(31), [], start
    while not stream.eof:
        if at >= len(data):
            return b"".join(parts), len(data), CUT_OFF
        before, piece = stream.copy() if parts else None, data[at:at + (1 << 16)]
        try:
            parts.append(stream.decompress(piece))
        except zlib.error:
            return b"".join([*parts, *_until_damage(before or zlib.decompressobj(31), piece)]), at + len(piece), DAMAGED
        at += 1 << 16
    return b"".join(parts), min(at, len(data)) - len(stream.unused_data), None


def _until_damage(stream, piece: memoryview) -> Iterator[bytes]:
    """What a damaged piece gives byte by byte; in one go the decompressor would give nothing."""
    with contextlib.suppress(zlib.error):
        for i in range(len(piece)):
            yield stream.decompress(piece[i:i + 1])


def parse_record(data: bytes, start: int = 0) -> tuple[dict, int]:
    """The record whose version line is at ``start`` and the offset behind it.

    Raises ValueError with the reason when any check fails.
    """
    if not VERSION_LINE.match(data, start):
        raise ValueError("no version line")
    split = data.find(b"\r\n\r\n", start)
    if split < 0:
        raise ValueError("header has no end")
    head = {}
    for line in data[start:split].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("header line has no colon")
        head[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not re.fullmatch(r"[0-9]{1,18}", head.get("content-length", "")):
        raise ValueError("content length is missing or no number")
    block_start = split + 4
    block_end = block_start + int(head["content-length"])
    if block_end + 4 > len(data) or data[block_end:block_end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[block_start:block_end]
    kind, length = head.get("warc-type", ""), None
    payload = block
    if head.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        declared = re.search(rb"(?im)^content-length:\s*([0-9]{1,18})\s*$", http)
        length = int(declared[1]) if declared else None
    digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        payload = None
    else:
        length = len(payload)
        found = payload_digest(payload)
        if digest not in (None, found):
            raise ValueError("payload does not match its digest")
        digest = found
    return {
        "record_type": kind,
        "record_id": head.get("warc-record-id", "").strip("<>") or None,
        "refers_to": head.get("warc-refers-to", "").strip("<>") or None,
        "url": head.get("warc-target-uri"),
        "payload_bytes": length,
        "payload_digest": digest,
        "payload": payload,
    }, block_end + 4


def _content_rows(content: bytes) -> Iterator[dict]:
    """Valid records of a member's content in order, and a row with ``problem`` for each gap between them."""
    at, gap, problem = 0, None, None
    while at < len(content):
        try:
            record, end = parse_record(content, at)
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
            following = VERSION_LINE.search(content, at + 1)
            at = following.start() if following else len(content)
            continue
        if gap is not None:
            yield {"problem": f"{problem} (bytes {gap} to {at} of the member's content)"}
            gap = None
        yield record
        at = end
    if gap is not None:
        yield {"problem": f"{problem} (bytes {gap} to {at} of the member's content)"}


def _rows_at(data: bytes, view: memoryview, at: int) -> tuple[list[dict], int, str | None]:
    """Rows of the gzip member, or the plain record, at ``at``; the offset behind it; what ended it early.

    Raises ValueError when it holds no valid record.  Damage that no record's
    own checks show may be anywhere, in a header too, so none is valid then.
    """
    if data[at:at + 3] != GZIP_MAGIC:
        record, end = parse_record(data, at)
        return [record], end, None
    content, end, damage = _inflate(view, at)
    rows = list(_content_rows(content))
    gaps = [r["problem"] for r in rows if "problem" in r]
    if len(gaps) == len(rows) and (rows or damage) or damage == DAMAGED and not gaps:
        raise ValueError(damage or gaps[0])
    return rows, end, damage


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive in order, and a row with ``problem`` for each skipped gap.

    Offsets are those of the file.  A gap within a gzip member has the member's
    offsets, and its problem names the bytes of the content.
    """
    view, at, gap, problem = memoryview(data), 0, None, None
    starts = re.compile(re.escape(GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
    known, known_end = set(), 0
    while at < len(data):
        damage = None
        try:
            rows, end, damage = _rows_at(data, view, at)
        except ValueError as error:
            if gap is None:
                gap, problem = at, str(error)
        else:
            if gap is not None:
                yield {"offset": gap, "end": at, "problem": problem}
                gap = None
            for row in rows:
                # An uncompressed stretch of a damaged member shows its records a second time.
                if at >= known_end or row.get("record_id") not in known:
                    yield row | {"offset": at, "end": end}
            if not damage:
                at = end
                continue
            gap, problem = at, damage
            known, known_end = {r.get("record_id") for r in rows} - {None}, end
        following = starts.search(data, at + 1)
        at = following.start() if following else len(data)
    if gap is not None:
        yield {"offset": gap, "end": len(data), "problem": problem}


def _salvaged(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
            for name, kind in (field.split() for field in RECORDS_SCHEMA.split(", "))
        ])
        for batch in batches:
            for row in range(batch.num_rows):
                path, rows, size = batch.column(0)[row].as_py(), [], 0
                for record in salvage(batch.column(1)[row].as_py()):
                    if not with_payload:
                        record["payload"] = None
                    rows.append(record | {"file": path})
                    size += len(record.get("payload") or b"")
                    if len(rows) >= OUT_ROWS or size >= OUT_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of all archives in ``folder``, one task per file or group of files.

    Rows with a ``problem`` are quarantined byte ranges (offset to end) of a
    file; all others are records that passed every check.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(_salvaged(with_payload), RECORDS_SCHEMA)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's record.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page that holds the payload, for revisits).
    """
    folder = job_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"), folder)
    def page(name: str) -> Column:
        return F.substring_index(name, ":", -1).cast("long")

    return read_archives(spark, folder, with_payload=False).where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
