"""Toxicity by nearest labelled examples.

A document is compared with labelled examples by the exact cosine of their
TF-IDF vectors; the labels of its nearest examples vote, weighted by likeness.
The votes are calibrated on the examples themselves, each judged without its
own vote, and the nearest examples are returned as evidence.

The vectors hold every term of the examples.  A term's weight is its TF-IDF,
with document frequencies counted over all documents, times a factor that grows
with how unevenly toxic and other examples use it: a few insults in a long text
would otherwise drown among hundreds of words that say nothing about the label.

Examples are a sample of at most ``MOST_EXAMPLES`` labelled texts, so the index
has a fixed size limit and goes to every task.  Equal texts are one example, with
the label most of them have: a text that was copied often says no more than any
other.  The index keeps, for the terms most examples share, their largest weight
in each block of examples; blocks that cannot reach the nearest found so far are
never looked at.

A text without any of the terms (null and empty ones too) gets the rate of such
examples.  Without labels every document gets a low default score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha1

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import read_table

MOST_EXAMPLES = 4_096
NEIGHBOURS = 50
EVIDENCE = 3
BLOCK = 128
SHARED_TERMS = 128
FIRST_BLOCKS = 8
BINS = 20
CACHED_TEXTS = 10_000

TERM = re.compile(r"[^\W\d_]+")
# The Latin-1 characters that are letters, and blanks for all others.
LATIN_LETTERS = bytes(c if TERM.match(chr(c)) else 32 for c in range(256))
SCORE_TYPE = "struct<score:double,evidence:array<struct<doc_id:bigint,likeness:double,toxic:int>>>"


def terms_of(text: str | None) -> list[str]:
    """Lower-cased words of letters."""
    if not text:
        return []
    text = text.lower()
    try:
        # The same words as the pattern finds, in a fraction of the time.
        return text.encode("latin-1").translate(LATIN_LETTERS).decode("latin-1").split()
    except UnicodeEncodeError:
        return TERM.findall(text)


class ExampleIndex:
    """Block-max inverted index over the TF-IDF vectors of labelled examples."""

    def __init__(self, weights: dict[str, float], examples: list[tuple[int, str | None, int]]):
        spread = Counter(t for _, text, _ in examples for t in set(terms_of(text)))
        # The terms of most examples come first.
        order = sorted(weights, key=lambda t: (-spread[t], t))
        self.places = {term: i for i, term in enumerate(order)}
        self.weights = np.array([weights[term] for term in order])
        vectors = [(self.vector(text), doc_id, toxic) for doc_id, text, toxic in examples]
        self.without = [toxic for (terms, _), _, toxic in vectors if not len(terms)]
        vectors = [v for v in vectors if len(v[0][0])]
        # Examples with the same strongest term share blocks, so few blocks have a high bound.
        vectors.sort(key=lambda v: (int(v[0][0][np.argmax(v[0][1])]), v[1]))
        self.ids = np.array([v[1] for v in vectors], np.int64)
        self.labels = np.array([v[2] for v in vectors], np.int64)
        self._store([v[0] for v in vectors])
        self.steps = np.linspace(0, 1, BINS + 1)
        self.rates = self.steps

    def _store(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Full rows with block maxima for the first terms, lists of examples for all others."""
        blocks = -(-len(vectors) // BLOCK)
        rows = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(t) for t, _ in vectors])
        terms = np.concatenate([np.empty(0, np.int64), *(t for t, _ in vectors)])
        weights = np.concatenate([np.empty(0), *(w for _, w in vectors)])
        shared = terms < SHARED_TERMS
        self.shared = np.zeros((min(SHARED_TERMS, len(self.places)), blocks, BLOCK))
        self.shared[terms[shared], rows[shared] // BLOCK, rows[shared] % BLOCK] = weights[shared]
        self.maxima = self.shared.max(2)
        by_term = np.flatnonzero(~shared)[np.argsort(terms[~shared], kind="stable")]
        self.rows, self.values = rows[by_term], weights[by_term]
        self.starts = np.searchsorted(terms[by_term], np.arange(len(self.places) + 1))

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Term places and weights of a text, of length one."""
        counts = Counter(terms_of(text))
        known = [t for t in counts if t in self.places]
        places = np.array([self.places[t] for t in known], np.int64)
        uses = np.array([counts[t] for t in known], np.int64)
        order = np.argsort(places)
        places, uses = places[order], uses[order]
        weights = self.weights[places] * (1 + np.log(uses))
        return places, weights / np.sqrt((weights**2).sum()) if len(places) else weights

    def nearest(self, places: np.ndarray, weights: np.ndarray, k: int, without: int | None = None) -> tuple:
        """The ``k`` examples of largest cosine, as index places and cosines."""
        cut = int(np.searchsorted(places, SHARED_TERMS))
        likeness = self._listed(places[cut:], weights[cut:])
        if without is not None:
            likeness.reshape(-1)[:len(self.ids)][self.ids == without] = -np.inf
        bounds = likeness.max(1) + weights[:cut] @ self.maxima[places[:cut]]
        order = np.argsort(-bounds, kind="stable")
        first = -(-k // BLOCK) + FIRST_BLOCKS
        at, found = self._best(order[:first], places[:cut], weights[:cut], likeness, k)
        rest = order[first:]
        rest = rest[bounds[rest] > (found[-1] if len(at) == k else 0)]
        if len(rest):
            more, others = self._best(rest, places[:cut], weights[:cut], likeness, k)
            at, found = np.concatenate([at, more]), np.concatenate([found, others])
            best = np.lexsort((at, -found))[:k]
            at, found = at[best], found[best]
        return at, found

    def _listed(self, places: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Likeness by the terms kept as lists, one row per block."""
        starts, sizes = self.starts[places], self.starts[places + 1] - self.starts[places]
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        likeness = np.bincount(self.rows[at], np.repeat(weights, sizes) * self.values[at], self.maxima.shape[1] * BLOCK)
        return likeness.astype(float).reshape(-1, BLOCK)

    def _best(self, blocks: np.ndarray, places: np.ndarray, weights: np.ndarray, likeness: np.ndarray, k: int) -> tuple:
        """The ``k`` nearest examples of some blocks, the shared terms added to ``likeness``."""
        full = likeness[blocks]
        if len(places):
            full = full + (weights @ self.shared[places[:, None], blocks].reshape(len(places), -1)).reshape(-1, BLOCK)
        at, full = (blocks[:, None] * BLOCK + np.arange(BLOCK)).reshape(-1), full.reshape(-1)
        if len(full) > k:
            near = full >= np.partition(full, -k)[-k]
            at, full = at[near], full[near]
        at, full = at[full > 0], full[full > 0]
        best = np.lexsort((at, -full))[:k]
        return at[best], full[best]

    def vote(self, at: np.ndarray, likeness: np.ndarray) -> float:
        return float((likeness * self.labels[at]).sum() / likeness.sum())

    def calibrate(self, votes: list[tuple[int, int, int]]) -> None:
        """Turn (bin of the vote, examples, toxic ones) into a rising curve of toxic rates."""
        merged: list[list[int]] = []
        for bin_, n, toxic in sorted(votes):
            merged.append([bin_, bin_, n, toxic])
            while len(merged) > 1 and merged[-2][3] * merged[-1][2] >= merged[-1][3] * merged[-2][2]:
                _, last, n, toxic = merged.pop()
                merged[-1] = [merged[-1][0], last, merged[-1][2] + n, merged[-1][3] + toxic]
        if merged:
            self.steps = np.array([end / BINS for first, last, _, _ in merged for end in (first, last)])
            self.rates = np.repeat([(toxic + 0.1) / (n + 1) for _, _, n, toxic in merged], 2)

    def score(self, vote: float) -> float:
        """Calibrated vote; a hundredth of the vote itself keeps the order of votes on one step of the curve."""
        return 0.99 * float(np.interp(vote, self.steps, self.rates)) + 0.01 * vote

    def judge(self, text: str | None, known: dict) -> dict:
        """Score and evidence of a text; ``known`` keeps results of equal texts."""
        key = sha1((text or "").encode()).digest()
        result = known.get(key)
        if result is None:
            places, weights = self.vector(text)
            at, likeness = self.nearest(places, weights, NEIGHBOURS) if len(places) else ((), ())
            if len(at):
                score = self.score(self.vote(at, likeness))
            else:
                score = (sum(self.without) + 0.1) / (len(self.without) + 1)
            result = {"score": score, "evidence": [
                {"doc_id": int(self.ids[i]), "likeness": float(s), "toxic": int(self.labels[i])}
                for i, s in zip(at[:EVIDENCE], likeness[:EVIDENCE], strict=True)
            ]}
            if len(known) >= CACHED_TEXTS:
                known.clear()
            known[key] = result
        return result


def _uses_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uses: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text"), batch.column("toxic"), strict=True):
            uses[toxic.as_py()].update(set(terms_of(text.as_py())))
        terms = list(uses[0] | uses[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), *(pa.array([uses[c][t] for t in terms], pa.int64()) for c in (1, 0))],
            ["term", "toxic", "other"])


def _document_uses(terms: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, uses = terms.value, Counter()
        for batch in batches:
            for text in batch.column("text"):
                uses.update(known.intersection(terms_of(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(uses), pa.string()), pa.array(list(uses.values()), pa.int64())], ["term", "documents"])
    return run


def weigh_terms(docs: DataFrame, examples: DataFrame) -> dict[str, float]:
    """Weight of every term of ``examples`` (text, toxic), by its use there and in all ``docs``."""
    uses = (
        examples.select("text", "toxic").mapInArrow(_uses_by_label, "term string, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toPandas().set_index("term")
    )
    known = docs.sparkSession.sparkContext.broadcast(frozenset(uses.index))
    documents = (
        docs.select("text").mapInArrow(_document_uses(known), "term string, documents long")
        .groupBy("term").agg(F.sum("documents").alias("documents")).toPandas().set_index("term")["documents"]
    )
    known.destroy()
    sizes = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    rarity = np.log((1 + docs.count()) / (1 + documents.reindex(uses.index, fill_value=0))) + 1
    all_uses = uses["toxic"] + uses["other"]
    apart = (uses["toxic"] - all_uses * rate).abs() / np.sqrt(all_uses * rate * (1 - rate) + 1)
    return (rarity * (1 + apart)).to_dict()


def choose_examples(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> DataFrame:
    """(doc_id, text, toxic) of at most ``most`` different labelled texts, an arbitrary but fixed choice."""
    digested = docs.select("doc_id", "text", F.sha1(F.coalesce("text", F.lit("")).cast("binary")).alias("digest"))
    labelled = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = (
        digested.select("doc_id", "digest").join(labelled, "doc_id")
        .groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.round(F.avg("toxic")).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "digest").limit(most)
    )
    return (
        digested.join(F.broadcast(chosen), ["doc_id", "digest"]).dropDuplicates(["digest"])
        .select("doc_id", "text", "toxic")
    )


def build_index(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Learn from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text)."""
    examples = choose_examples(docs, labels).persist()
    weights = weigh_terms(docs, examples)
    index = ExampleIndex(weights, sorted(
        (r["doc_id"], r["text"] or "", r["toxic"]) for r in examples.select("doc_id", "text", "toxic").toLocalIterator()))
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def own_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, found = shared.value, []
        for batch in batches:
            for row in batch.to_pylist():
                places, weights = index.vector(row["text"])
                at, likeness = index.nearest(places, weights, NEIGHBOURS, row["doc_id"]) if len(places) else ((), ())
                if len(at):
                    found.append((round(index.vote(at, likeness) * BINS), row["toxic"]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], pa.int32()) for i in (0, 1)], ["bin", "toxic"])

    votes = examples.mapInArrow(own_votes, "bin int, toxic int").groupBy("bin").agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")).collect()
    index.calibrate([(r["bin"], r["n"], r["toxic"]) for r in votes])
    examples.unpersist()
    return index


def score_toxicity(text: Column, index: ExampleIndex, spark: SparkSession) -> Column:
    """struct(score, evidence) of a text column."""
    shared, known = spark.sparkContext.broadcast(index), {}

    def judge(texts: pa.Array) -> pa.Array:
        index = shared.value
        results = [index.judge(t.as_py(), known) for t in texts]
        evidence = pa.struct([("doc_id", pa.int64()), ("likeness", pa.float64()), ("toxic", pa.int32())])
        return pa.array(results, pa.struct([("score", pa.float64()), ("evidence", pa.list_(evidence))]))

    return F.arrow_udf(judge, SCORE_TYPE).asNondeterministic()(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Rows of ``docs`` that score below ``limit``."""
    score = score_toxicity(F.col("text"), build_index(docs, labels), docs.sparkSession)
    return docs.withColumn("_judged", score).where(F.col("_judged.score") < limit).drop("_judged")


def held_out(doc_id: Column) -> Column:
    """One document in five, whose label is never learned."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.

    Returns doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on) and
    evidence: the nearest examples with likeness and label.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    index = build_index(docs, labels)
    judged = docs.select("doc_id", score_toxicity(F.col("text"), index, spark).alias("judged"))
    return judged.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "judged.score",
        (F.col("judged.score") >= 0.5).cast("int").alias("predicted"), "judged.evidence",
    )
