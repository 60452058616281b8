"""Near-duplicate documents by ProbMinHash, banding and verification.

Documents are compared by their five-word shingles and belong together from a
similarity (Jaccard) of 0.8 on; a class is everything connected by such links.

1. Exact copies collapse to the one with the smallest id.
2. Each text gets a ProbMinHash signature: every distinct shingle is a Poisson
   process of rate one, arrivals fall into random registers, each register
   keeps its earliest shingle, and a process stops once it is later than all
   registers.  Equal registers estimate the similarity of the shingle sets, so
   texts that differ only in how often a line repeats agree in all of them.
3. Texts that agree in a band of registers share a bucket.  In each bucket the
   member that meets most others over all its bands is compared with the rest,
   which settles most buckets.
4. Buckets that still hold several classes are compared as a whole, block by
   block, so no link is lost, and only links that join classes leave a block.
   All comparisons are made on the shingles themselves.

Words are separated by ASCII white space.  A text of fewer than five words is
one shingle; empty and null texts are copies of each other.  Rows that repeat
an id count as one document with several texts; rows without an id have no class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import read_table, reliable_checkpoint

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS
BLOCK_TEXTS = 256
SHINGLES_AT_ONCE = 1 << 14
CACHED_WORDS = 200_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
ODD = np.random.default_rng(5).integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_WORDS = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all five-word shingles in order, one for shorter texts, none for empty ones."""
    words = (text or "").encode("utf-8").split()
    hashes = np.fromiter(map(_WORDS.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total += hashes[i:len(words) - width + 1 + i] * ODD[i]
    return mixed(total)


def signature(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """ProbMinHash signature of weighted elements: the earliest element of each register."""
    earliest = np.full(registers, np.inf)
    holders = np.zeros(registers, np.uint64)
    active, rates, clock, step = elements, weights.astype(np.float64), np.zeros(len(elements)), 0
    while len(active):
        together = max(1, 2 * registers // len(active))
        steps = np.arange(step + 1, step + 1 + together, dtype=np.uint64) * GOLDEN
        random = mixed(active[:, None] + steps)
        step += together
        waits = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rates[:, None]
        times = clock[:, None] + np.cumsum(waits, axis=1)
        places = (mixed(random ^ GOLDEN) % np.uint64(registers)).astype(np.int64)
        rows, columns = np.nonzero(times < earliest[places])
        order = np.argsort(-times[rows, columns], kind="stable")
        rows, columns = rows[order], columns[order]
        at = places[rows, columns]
        earliest[at] = times[rows, columns]
        holders[at] = active[rows]
        clock = times[:, -1]
        going = clock < earliest.max()
        active, rates, clock = active[going], rates[going], clock[going]
    return holders


def band_keys(holders: np.ndarray) -> np.ndarray:
    """One bucket key per band of a signature."""
    rows = holders.reshape(BANDS, BAND_REGISTERS)
    return mixed((rows * ODD[:BAND_REGISTERS]).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * GOLDEN)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, keys = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            elements = np.unique(shingles(text))
            digests.append(xxhash.xxh3_128_digest(text.encode("utf-8")))
            keys.append(band_keys(signature(elements, np.ones(len(elements)))).view(np.int64) if len(elements) else np.empty(0, np.int64))
        offsets = pa.array(np.cumsum([0] + [len(k) for k in keys]).astype(np.int32))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(digests, pa.binary()),
            pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*keys, np.empty(0, np.int64)]))),
        ], ["doc_id", "digest", "keys"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(shingles(t.as_py()).astype(np.uint32)) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary()),
        ], ["node", "shingles"])


def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Jaccard similarity of sorted shingle sets."""
    result = []
    for a, b in zip(left, right, strict=True):
        a, b = (np.frombuffer(x.as_py(), np.uint32) for x in (a, b))
        common = len(a) + len(b) - len(np.union1d(a, b))
        result.append(common / max(1, len(a) + len(b) - common))
    return pa.array(result, pa.float64())


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for all nodes of ``edges`` (a, b): the smallest node each is connected with.

    Every pass takes the smallest root among neighbours and then follows roots
    of roots, so the number of passes grows with the logarithm of path lengths.
    """
    both = reliable_checkpoint(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    roots = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
    roots = reliable_checkpoint(roots)
    while True:
        near = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, F.col("node") == F.col("a")).select(
            "node", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("node").alias("next"), F.col("root").alias("top"))
        moved = reliable_checkpoint(lower.join(above, "next").select("node", "root", F.least("next", "top").alias("next")))
        roots = moved.select("node", F.col("next").alias("root"))
        if moved.where("next <> root").isEmpty():
            return roots


def _members(signed: DataFrame, kept: DataFrame) -> DataFrame:
    """(bucket, node, turn, size, first) of all buckets that hold more than one text.

    ``turn`` orders the members at random, ``first`` is the turn of the member
    that shares most buckets with others.
    """
    rows = signed.join(kept.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), F.explode("keys").alias("bucket")).distinct()
    turn = F.pmod(F.xxhash64("node"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = reliable_checkpoint(rows.join(sizes, "bucket").withColumn("turn", turn))
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    first = shared.join(met, "node").groupBy("bucket").agg(F.max(F.struct("met", "turn"))["turn"].alias("first"))
    return shared.join(first, "bucket").select("bucket", "node", "turn", "size", "first")


def _all_links(least: float):
    """Compare all texts of a group and return links that span its classes."""
    def run(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, np.uint32) for x in group["shingles"].to_pylist()]
        roots, sizes = group["root"].to_numpy(), np.array([len(x) for x in sets])
        _, places, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owners = np.repeat(np.arange(len(sets)), sizes)
        shared = uses[places] > 1
        _, places = np.unique(places[shared], return_inverse=True)
        order = np.argsort(places, kind="stable")
        places, owners = places[order], owners[shared][order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(places[-1]) + 1 if len(places) else 0, SHINGLES_AT_ONCE):
            low, high = np.searchsorted(places, [start, start + SHINGLES_AT_ONCE])
            holds = np.zeros((len(sets), SHINGLES_AT_ONCE if high < len(places) else int(places[-1]) + 1 - start), np.float32)
            holds[owners[low:high], places[low:high] - start] = 1
            common += holds @ holds.T
        linked = common >= least * (sizes[:, None] + sizes - common) - 1e-3
        linked |= roots[:, None] == roots
        lowest = roots
        while True:
            lower = np.where(linked, lowest, np.iinfo(np.int64).max).min(axis=1)
            if (lower == lowest).all():
                break
            lowest = lower
        joined = lowest != roots
        return pa.table({"a": roots[joined], "b": lowest[joined]})
    return run


def _merge(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` (node, root) after joining the roots that ``links`` (a, b) connect."""
    links = reliable_checkpoint(links.distinct())
    if links.isEmpty():
        return classes
    tops = connected(links).select(F.col("node").alias("root"), F.col("root").alias("top"))
    return reliable_checkpoint(
        classes.join(tops, "root", "left").select("node", F.coalesce("top", "root").alias("root")))


def link_texts(members: DataFrame, sets: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(node, root) of all texts in ``members`` after verifying candidates on ``sets``."""
    similarity = F.arrow_udf(_similarity, "double")
    classes = members.select("node").distinct().withColumn("root", F.col("node"))
    heads = members.where("turn = first").select("bucket", F.col("node").alias("a"))
    pairs = heads.join(members, "bucket").where("a <> node").select("a", F.col("node").alias("b")).distinct()
    links = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
        .where(similarity("of_a", "of_b") >= least).select("a", "b")
    )
    classes = _merge(classes, links)

    placed = members.where("size > 2").join(classes, "node")
    several = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS)
    own = F.floor(F.col("turn") * blocks)
    dealt = (
        placed.join(several.select("bucket"), "bucket")
        .select("bucket", "node", "root", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select("bucket", "node", "root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    rest = dealt.join(sets, "node").groupBy("bucket", "i", "j").applyInArrow(_all_links(least), "a long, b long")
    return _merge(classes, rest)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row (doc_id, class_id) per document id; class_id is the smallest id of its class."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    signed = reliable_checkpoint(docs.mapInArrow(_signed, "doc_id long, digest binary, keys array<long>"))
    kept = signed.groupBy("digest").agg(F.min("doc_id").alias("node"))
    members = reliable_checkpoint(_members(signed, kept))
    sets = reliable_checkpoint(
        docs.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
        .mapInArrow(_shingle_sets, "node long, shingles binary"))
    classes = link_texts(members, sets)
    return (
        signed.select("doc_id", "digest").join(kept, "digest").join(classes, "node", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("root", "node")).alias("class_id"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate class, that of the smallest id; rows without an id all stay."""
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id and class_id."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
