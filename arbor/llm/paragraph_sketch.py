"""Document fingerprints that tell how much two versions differ.

A text's paragraphs (lines, and within them clauses) and short runs of words are
digested, and the digests go into an invertible Bloom lookup table: each digest falls into three
cells that hold a count and XOR sums.  Subtracting the tables of two versions
cancels what they share; cells with a single digest left give it away, which
clears further cells, until all differing digests are known.  If that stalls,
the difference was too large for the table, and both versions are compared
again through larger ones.  The fingerprint is the table at its first size.

A run ends after each word whose hash says so, every third on average.  The
words alone decide where runs end, so an edit changes the runs it touches and no
others, and texts of any length are digested by the same rule.  A repeated
paragraph or run counts once.  A null text counts as empty, and two empty texts
are alike (1.0).
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import read_table

CELLS = 24
GROWTH = 4
RUN_WORDS = 3
ROWS_PER_RANGE = 4096
BATCH_ROWS, BATCH_CHARS = 512, 4 << 20
PARAGRAPH_END = re.compile(r"\n|(?<=[^\w\s]) ")
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)

RESULT_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def paragraph_digests(text: str) -> np.ndarray:
    """64-bit digests of the distinct paragraphs and word runs of a text, sorted."""
    parts = set(PARAGRAPH_END.split(text))
    parts.discard("")
    paragraphs = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    return np.unique(np.concatenate([paragraphs, run_digests(text.split())]))


def run_digests(words: list[str]) -> np.ndarray:
    """64-bit digests of the runs that ``words`` fall into, in order."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    starts = np.append(0, np.flatnonzero(hashes[:-1] % np.uint64(RUN_WORDS) == 0) + 1)
    inside = np.arange(len(words)) - np.repeat(starts, np.diff(np.append(starts, len(words))))
    return _mixed(np.add.reduceat(_mixed(hashes + inside.astype(np.uint64), 0), starts), 1)


def _mixed(digests: np.ndarray, which: int) -> np.ndarray:
    product = digests * np.uint64(MIX[which])
    return product ^ (product >> np.uint64(29))


def _places(digests: np.ndarray, owners: np.ndarray, cells: int, table: int) -> np.ndarray:
    """Cell of each digest in one third of its owner's table."""
    third = cells // 3
    inside = (_mixed(digests, table) >> np.uint64(20)) % np.uint64(third)
    return owners * cells + table * third + inside.astype(np.int64)


class Sketches:
    """Lookup tables of many texts side by side, ``cells`` cells each."""

    def __init__(self, digests: list[np.ndarray], cells: int):
        self.cells, self.texts = cells, len(digests)
        self.counts = np.zeros(self.texts * cells, np.int32)
        self.keys = np.zeros(self.texts * cells, np.uint64)
        self.checks = np.zeros(self.texts * cells, np.uint64)
        values = np.concatenate([*digests, np.empty(0, np.uint64)])
        self._add(values, np.repeat(np.arange(self.texts), [len(d) for d in digests]), np.int32(1))

    def _add(self, digests: np.ndarray, owners: np.ndarray, counts: np.ndarray | np.int32) -> None:
        for table in range(3):
            at = _places(digests, owners, self.cells, table)
            np.add.at(self.counts, at, counts)
            np.bitwise_xor.at(self.keys, at, digests)
            np.bitwise_xor.at(self.checks, at, _mixed(digests, 3))

    def subtract(self, other: Sketches) -> None:
        self.counts -= other.counts
        self.keys ^= other.keys
        self.checks ^= other.checks

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out all digests that can be told: digests, their texts, and whether each table came out empty."""
        digests, owners, third = [], [], self.cells // 3
        position = np.arange(len(self.counts))
        table_of, owner_of = position % self.cells // third, position // self.cells
        active = True
        while active:
            active = False
            for table in range(3):
                pure = np.flatnonzero((np.abs(self.counts) == 1) & (table_of == table))
                pure = pure[self.checks[pure] == _mixed(self.keys[pure], 3)]
                found, who, signs = self.keys[pure], owner_of[pure], self.counts[pure]
                here = _places(found, who, self.cells, table) == pure
                found, who, signs = found[here], who[here], signs[here]
                if len(found):
                    active = True
                    digests.append(found)
                    owners.append(who)
                    self._add(found, who, -signs)
        left = (self.counts != 0) | (self.keys != 0) | (self.checks != 0)
        empty = ~left.reshape(self.texts, self.cells).any(axis=1)
        return np.concatenate([*digests, np.empty(0, np.uint64)]), np.concatenate([*owners, np.empty(0, np.int64)]), empty

    def fingerprints(self) -> list[str]:
        rows = [a.reshape(self.texts, self.cells) for a in (self.counts.astype("<i4"), self.keys, self.checks)]
        return [base64.b64encode(b"".join(r[i].tobytes() for r in rows)).decode() for i in range(self.texts)]


def differing_digests(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    """For each pair of texts, the digests that only one of them has."""
    result: list[np.ndarray] = [np.empty(0, np.uint64)] * len(left)
    open_pairs, cells = np.arange(len(left)), CELLS
    while len(open_pairs):
        table = Sketches([left[i] for i in open_pairs], cells)
        table.subtract(Sketches([right[i] for i in open_pairs], cells))
        digests, owners, complete = table.peel()
        order = np.argsort(owners, kind="stable")
        parts = np.split(digests[order], np.cumsum(np.bincount(owners, minlength=len(open_pairs)))[:-1])
        for pair, part, done in zip(open_pairs, parts, complete, strict=True):
            if done:
                result[pair] = part
        open_pairs, cells = open_pairs[~complete], cells * GROWTH
    return result


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> list[float]:
    """Share of common paragraphs and runs (0 to 1) of each pair of texts."""
    result = []
    for a, b, changed in zip(left, right, differing_digests(left, right), strict=True):
        together = len(a) + len(b)
        result.append((together - len(changed)) / (together + len(changed)) if together else 1.0)
    return result


def _compare(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
    """Fingerprints and likeness for (doc_id, text, next text)."""
    edited = [text[:len(text) - len(text) // 4] + following[:len(text) // 4] for _, text, following in rows]
    own = [paragraph_digests(text) for _, text, _ in rows]
    changed = [paragraph_digests(text) for text in edited]
    following = own[1:] + [paragraph_digests(rows[-1][2])]
    for i in range(len(rows) - 1):
        if rows[i][2] is not rows[i + 1][1]:
            following[i] = paragraph_digests(rows[i][2])
    return pa.RecordBatch.from_arrays([
        pa.array([r[0] for r in rows], pa.int64()),
        pa.array([len(r[1]) for r in rows], pa.int64()),
        pa.array([hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited]),
        pa.array(Sketches(own, CELLS).fingerprints()),
        pa.array(Sketches(changed, CELLS).fingerprints()),
        pa.array(likeness(own, changed), pa.float64()),
        pa.array(likeness(own, following), pa.float64()),
    ], [field.split()[0] for field in RESULT_SCHEMA.split(", ")])


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each document with the row after it; rows marked as guests only serve as that row."""
    before, rows, size = None, [], 0
    for batch in batches:
        for doc_id, text, guest in zip(*(batch.column(c) for c in ("doc_id", "text", "guest")), strict=True):
            text, guest = text.as_py() or "", guest.as_py()
            if before is not None:
                rows.append((*before, text))
                size += len(before[1])
                if len(rows) >= BATCH_ROWS or size >= BATCH_CHARS:
                    yield _compare(rows)
                    rows, size = [], 0
            before = None if guest else (doc_id.as_py(), text)
    if rows:
        yield _compare(rows)


def with_following(docs: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Lay out doc_id and text so that each document stands before the next one by id.

    Documents are dealt into ranges of ids.  A range starts with an id that
    exists, so the first document of the next range is known by its id alone
    and also goes, as a guest, to the end of the range before it; the first of
    all documents ends the last range.
    """
    count = docs.count()
    ranges = max(1, count // rows_per_range)
    shares = [i / ranges for i in range(ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges), F.min("doc_id")).first()
    starts = np.unique(np.array([*(found[0] or []), found[1] or 0], dtype=np.int64))

    def deal(ids: pa.Array) -> pa.Array:
        values = ids.to_numpy(zero_copy_only=False)
        home = np.searchsorted(starts, values, side="right") - 1
        first = starts[home] == values
        return pa.array([[h, (h - 1) % len(starts)] if f else [h] for h, f in zip(home.tolist(), first, strict=True)],
                        pa.list_(pa.int32()))

    dealt = F.arrow_udf(deal, "array<int>")("doc_id")
    return (
        docs.select("doc_id", "text", F.posexplode(dealt).alias("guest", "range"))
        .withColumn("guest", F.col("guest") > 0)
        .repartition("range").sortWithinPartitions("range", "guest", "doc_id", "text")
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and its edited version, whose last quarter comes from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: the likeness to the edited text and to the next
    document.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_following(docs).select("doc_id", "text", "guest").mapInArrow(_walk, RESULT_SCHEMA)
