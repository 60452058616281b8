"""Nearest neighbours by inner product over randomly rotated one-bit codes.

Each vector is rotated by a fixed random matrix and kept as one sign bit per
dimension with two numbers: its length, and how well the signs fit its
direction.  From these the inner product with a query is estimated with an
error bound.  The best estimates are computed exactly first; their k-th score
is a threshold, and every vector whose upper bound reaches it is computed
exactly as well.  Scores are therefore exact, and a neighbour is only missed
when its error exceeds the bound, a matter of ``ERROR_WIDTH`` deviations.

Queries meet candidates in blocks: each pair of a query block and a candidate
block is one group of bounded size.  Vectors that are null, zero, or hold a
null or non-finite component take no part, vectors are compared with those of
their own length only, and rows that repeat an id count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.session import read_table

NEIGHBOURS = 20
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096
ERROR_WIDTH = 3.0
ROTATION_SEED = 7
TOGETHER = 256


@lru_cache(maxsize=4)
def rotation(dims: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length as a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def encode_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length and fit of each row."""
    rotated = vectors @ rotation(vectors.shape[1]).T
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    length = np.sqrt(((vectors / largest) ** 2).sum(axis=1)) * largest[:, 0]
    fit = np.abs(rotated).sum(axis=1) / (length * np.sqrt(vectors.shape[1]))
    return np.packbits(rotated > 0, axis=1), length, fit


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, dims = batch.column("embedding"), batch.column("dims").to_numpy()
        for size in np.unique(dims):
            rows = pa.array(np.flatnonzero(dims == size))
            bits, length, fit = encode_vectors(matrix(vectors.take(rows)))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(rows), vectors.take(rows), batch.column("dims").take(rows),
                pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(length), pa.array(fit),
            ], ["vec_id", "embedding", "dims", "bits", "length", "fit"])


def exact_products(columns: np.ndarray, picked: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products summed dimension by dimension, so equal vectors score equally."""
    total = np.zeros(len(picked))
    for values, weight in zip(columns, query, strict=True):
        total += values[picked] * weight
    return total


def _search(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            asked = matrix(queries["embedding"].combine_chunks())
            vectors = matrix(candidates["embedding"].combine_chunks())
            dims = vectors.shape[1]
            ids, own = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            length, fit = candidates["length"].to_numpy(), candidates["fit"].to_numpy()
            packed = np.frombuffer(b"".join(candidates["bits"].to_pylist()), np.uint8).reshape(len(ids), -1)
            signs = np.unpackbits(packed, axis=1, count=dims).astype(np.float64) * 2 - 1
            scale = length / (fit * np.sqrt(dims))
            spread = length * np.sqrt(np.maximum(0, 1 - fit**2)) / fit * (ERROR_WIDTH / np.sqrt(max(1, dims - 1)))
            columns = np.ascontiguousarray(vectors.T)
            for start in range(0, len(own), TOGETHER):
                part = asked[start:start + TOGETHER]
                estimates = (part @ rotation(dims).T @ signs.T) * scale
                for query, vec_id, estimate in zip(part, own[start:start + TOGETHER], estimates, strict=True):
                    others = ids != vec_id
                    estimate[~others] = -np.inf
                    first = np.argpartition(-estimate, min(2 * k, len(ids)) - 1)[:2 * k]
                    first = first[others[first]]
                    if not len(first):
                        continue
                    known = np.sort(exact_products(columns, first, query))
                    least = known[-k] if len(known) >= k else -np.inf
                    size = np.sqrt((query**2).sum())
                    picked = np.flatnonzero((estimate + spread * size * (1 + 1e-9) >= least) & others)
                    picked = np.union1d(picked, first)
                    scores = exact_products(columns, picked, query)
                    best = np.lexsort((ids[picked], -scores))[:k]
                    found["query_id"].append(np.full(len(best), vec_id))
                    found["vec_id"].append(ids[picked][best])
                    found["score"].append(scores[best])
        return pa.table({
            name: pa.array(np.concatenate(parts) if parts else [], pa.float64() if name == "score" else pa.int64())
            for name, parts in found.items()
        })
    return run


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: components present and finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of largest inner product for every row that ``is_query`` marks.

    ``vectors`` has vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, ties in favour of the smaller vec_id.
    """
    clean = (
        vectors.where(usable(F.col("embedding")))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("dims", F.size("embedding"))
    )
    kind = clean.schema["embedding"].dataType.simpleString()
    coded = clean.mapInArrow(
        _coded, f"vec_id long, embedding {kind}, dims int, bits binary, length double, fit double")
    count = clean.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    candidate_blocks = -(-count["rows"] // CANDIDATE_BLOCK)
    query_blocks = -(-count["queries"] // QUERY_BLOCK)

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks)))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)).cast("array<long>"))

    queries = clean.where(is_query).select(
        "vec_id", "embedding", "dims", block(query_blocks).alias("qb"), every(candidate_blocks).alias("cb"))
    candidates = coded.withColumn("cb", block(candidate_blocks)).withColumn("qb", every(query_blocks))
    pairs = (
        queries.groupBy("qb", "cb", "dims").cogroup(candidates.groupBy("qb", "cb", "dims"))
        .applyInArrow(_search(k), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
