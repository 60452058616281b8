"""Text members of gzipped tar shards, read in parallel across shards.

Ranking data arrives as ``.tar.gz`` shards.  ``spark.read.text`` would read a
shard's compressed bytes as text, so each shard is opened by a task instead:
the input is one row per shard, ``(archive_id, content)`` -- the layout of
``spark.read.format("binaryFile")`` plus an id -- and a ``mapInArrow`` kernel
decompresses it, walks its tar entries and emits one row per entry or line.  Shards are spread over tasks by a hash repartition on the
id, so a few large shards do not share one task.

An archive counts only when it can be decompressed and read to its end; a
truncated one yields a single ``broken`` entry and no lines.  A first pass
proves that and counts, a second one emits lines in batches, so a task holds
a shard's compressed bytes and a few thousand lines, never a whole member.  Members whose
path is absolute or contains a ``..`` component are reported as unsafe and
never read as data -- nothing is ever written to a local disk.
"""

from __future__ import annotations

import gzip
import io
import tarfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.session import ship_package

ENTRY_SCHEMA = (
    "archive_id long, path string, member string, kind string, size_bytes long, unsafe boolean, "
    "reason string, n_lines long"
)
LINE_SCHEMA = "archive_id long, path string, member string, line_no long, line string"
BATCH_LINES, BATCH_BYTES = 10_000, 4 << 20


def is_unsafe(path: str) -> bool:
    """True when a member path is absolute or has a '..' component."""
    return path.startswith("/") or ".." in path.split("/")


def _members(content: bytes) -> Iterator[tuple[tarfile.TarInfo, Iterator[bytes]]]:
    """The tar entries of a ``.tar.gz`` archive with the lines of regular files, read as a stream.

    Raises an error if the archive can't be read to its end.
    """
    with gzip.GzipFile(fileobj=io.BytesIO(content)) as raw, tarfile.open(fileobj=raw, mode="r|") as tar:
        for member in tar:
            yield member, iter(tar.extractfile(member) if member.isreg() else ())
        while raw.read(1 << 20):  # the checksum comes last
            pass


def archive_entries(archive_id: int, content: bytes, path: str | None = None) -> list[dict]:
    """Every tar entry of one ``.tar.gz`` archive, or one 'broken' entry."""
    try:
        entries = []
        for member, lines in _members(content):
            kind, size, n_lines = "dir" if member.isdir() else "other", 0 if member.isdir() else member.size, None
            if member.isreg():
                kind, n_lines, n_bytes = "file", 0, 0
                for line in lines:
                    n_lines, n_bytes = n_lines + 1, n_bytes + len(line)
                if n_bytes != size:
                    raise tarfile.ReadError(f"member {member.name!r} is cut short")
            unsafe = is_unsafe(member.name)
            entries.append(
                {"archive_id": archive_id, "path": path, "member": member.name, "kind": kind, "size_bytes": size,
                 "unsafe": unsafe, "reason": "unsafe member path" if unsafe else None, "n_lines": n_lines}
            )
        return entries
    except (OSError, EOFError, tarfile.TarError, zlib.error, ValueError) as exc:
        return [{"archive_id": archive_id, "path": path, "member": None, "kind": "broken", "size_bytes": len(content),
                 "unsafe": False, "reason": f"unreadable archive: {type(exc).__name__}: {exc}"[:500],
                 "n_lines": None}]


def archive_lines(content: bytes) -> Iterator[tuple[str, int, str]]:
    """``(member, line_no, line)`` of the safe regular members; none if the archive is broken.

    Lines end at newlines only, carriage returns are kept, and a final line
    without a newline counts.
    """
    if any(entry["kind"] == "broken" for entry in archive_entries(0, content)):
        return
    for member, lines in _members(content):
        if not is_unsafe(member.name):
            for line_no, line in enumerate(lines, 1):
                yield member.name, line_no, line.removesuffix(b"\n").decode("utf-8", errors="replace")


def _entries_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("archive_id", pa.int64()), ("path", pa.string()), ("member", pa.string()), ("kind", pa.string()),
         ("size_bytes", pa.int64()), ("unsafe", pa.bool_()), ("reason", pa.string()), ("n_lines", pa.int64())]
    )
    for archive_id, path, content in _archives(batches):
        yield pa.RecordBatch.from_pylist(archive_entries(archive_id, content, path), schema=schema)


def _lines_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["archive_id", "path", "member", "line_no", "line"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    for archive_id, path, content in _archives(batches):
        rows, size = [], 0
        for member, line_no, line in archive_lines(content):
            rows.append((archive_id, path, member, line_no, line))
            size += len(line)
            if len(rows) == BATCH_LINES or size > BATCH_BYTES:
                yield batch(rows)
                rows, size = [], 0
        if rows:
            yield batch(rows)


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str | None, bytes]]:
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("archive_id", "path", "content"))):
            archive_id, path, content = (value.as_py() for value in row)
            yield archive_id, path, content or b""


def _spread(archives: DataFrame) -> DataFrame:
    ship_package(archives.sparkSession)
    if "path" not in archives.columns:
        archives = archives.withColumn("path", F.lit(None).cast("string"))
    n = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("archive_id", "path", "content").repartition(n, "archive_id")


def read_entries(archives: DataFrame) -> DataFrame:
    """One row per tar entry of each ``(archive_id, path, content)`` row.

    Columns: archive_id, path (of the archive), member (stored path), kind ('file', 'dir', 'other'
    or 'broken'), size_bytes, unsafe, reason (why it is quarantined), n_lines (regular files only).
    """
    return _spread(archives).mapInArrow(_entries_kernel, ENTRY_SCHEMA)


def member_lines(archives: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(archive_id, member, line_no, line)`` of the safe regular members of each archive; line_no from 1.

    ``keep`` may name the archive ``path``.
    """
    return _spread(archives).mapInArrow(_lines_kernel, LINE_SCHEMA).select("archive_id", "member", "line_no", "line", *keep)


def inventory(entries: DataFrame) -> DataFrame:
    """Every entry with its kind, size, line count (regular files) and safety."""
    return entries.select(
        "archive_id",
        "member",
        "kind",
        F.col("size_bytes").cast("long").alias("size_bytes"),
        "n_lines",
        "unsafe",
    )


def quarantine(entries: DataFrame) -> DataFrame:
    """Unsafe members and unreadable archives, with the reason."""
    return entries.where(F.col("unsafe") | (F.col("kind") == "broken")).select(
        "archive_id", "member", "kind", "size_bytes", "reason"
    )
