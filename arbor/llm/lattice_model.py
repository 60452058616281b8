"""Language model over all segmentations of a text into subwords.

A word can be written as any sequence of pieces of an existing subword
vocabulary; its spelling probability is the sum over all of them, found by a
forward recursion in log space.  Pieces are weighted by the vocabulary's own
scores, which are ranks and read as Zipf's law, and by how often the best
segmentations of training words seen once use them, since new words are spelled
like those.  A word seen in training has one
more path, the word as a whole, weighted by its training count.  Both are mixed
by the share of training words that occurred once, an estimate of how often new
words turn up.

Counts are kept per language of the training documents.  A text's probability
is summed over the languages, so its own language need not be known.

Words are separated by ASCII white space and lower-cased from A to Z; each text
ends with one end token.  A null text counts as empty and has only that token.
Every distinct word is spelled once for the whole corpus.  The most frequent
words, at most ``SHARED_WORDS``, go to every task; all others meet their counts
in a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import job_dir, read_table

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
MOST_GROUPS = 8
SHARED_WORDS = 400_000
COUNTED_TOGETHER = 400_000
GROUP_SHARE = 0.9
LONGEST_PIECE = 16
END = b"\n"
ROWS_OUT = 100_000
PRIOR_PIECES = 100.0
FITTING_PASSES = 2


def read_pieces(path: str) -> dict[str, float]:
    """Log probability of each piece of a sentencepiece model, from its rank; single bytes rank last."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces.sort(key=model.get_score, reverse=True)
    weights = {model.id_to_piece(p): 1 / (rank + 1) for rank, p in enumerate(pieces) if len(model.id_to_piece(p)) <= LONGEST_PIECE}
    single = 1 / (len(pieces) + 1)
    total = sum(weights.values()) + 256 * single
    return {piece: math.log(w / total) for piece, w in weights.items()} | {"": math.log(single / total)}


def spell(word: str, pieces: dict[str, float]) -> float:
    """Log probability of a word, summed over all its segmentations; ``pieces[""]`` is that of one byte."""
    text = "▁" + word
    ways = [0.0]
    for end in range(1, len(text) + 1):
        found = [ways[end - 1] + pieces[""] * len(text[end - 1].encode("utf-8", "replace"))]
        for start in range(max(0, end - LONGEST_PIECE), end):
            weight = pieces.get(text[start:end])
            if weight is not None:
                found.append(ways[start] + weight)
        most = max(found)
        ways.append(most + math.log(sum([math.exp(f - most) for f in found])) if len(found) > 1 else most)
    return ways[-1]


def best_pieces(word: str, pieces: dict[str, float]) -> list[str]:
    """The most probable segmentation of a word; a character spelled by its bytes counts as ``""``."""
    text = "▁" + word
    ways: list[tuple[float, int, str]] = [(0.0, 0, "")]
    for end in range(1, len(text) + 1):
        best = (ways[end - 1][0] + pieces[""] * len(text[end - 1].encode("utf-8", "replace")), end - 1, "")
        for start in range(max(0, end - LONGEST_PIECE), end):
            piece = text[start:end]
            weight = pieces.get(piece)
            if weight is not None and ways[start][0] + weight > best[0]:
                best = (ways[start][0] + weight, start, piece)
        ways.append(best)
    found, at = [], len(text)
    while at:
        found.append(ways[at][2])
        at = ways[at][1]
    return found


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text and its end token."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def _key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def _counted(groups: int):
    """Count words per language group; words of held-out documents appear with no count."""
    def rows(counts: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
        for group, counter in counts.items():
            words = list(counter)
            totals = np.fromiter(counter.values(), np.int64, len(words)) if group >= 0 else np.zeros(len(words), np.int64)
            for start in range(0, len(words), ROWS_OUT):
                part = words[start:start + ROWS_OUT]
                yield pa.RecordBatch.from_arrays([
                    pa.array(part, pa.binary()), pa.array(np.full(len(part), max(group, 0), np.int32)),
                    pa.array(totals[start:start + ROWS_OUT])], ["word", "group", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {g: Counter() for g in range(-1, groups)}
        for batch in batches:
            for text, group in zip(batch.column("text"), batch.column("group").to_pylist(), strict=True):
                counts[group].update(words_of(text.as_py()))
                if sum(map(len, counts.values())) >= COUNTED_TOGETHER:
                    yield from rows(counts)
                    counts = {g: Counter() for g in range(-1, groups)}
        yield from rows(counts)
    return run


def _pieces_used(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: Counter = Counter()
        for batch in batches:
            for word in batch.column("word"):
                used.update(best_pieces(word.as_py().decode("utf-8", "replace"), vocabulary.value))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(used), pa.string()), pa.array(list(used.values()), pa.int64())], ["piece", "n"])
    return run


def fit_pieces(words: DataFrame, pieces: dict[str, float]) -> dict[str, float]:
    """Piece weights after ``FITTING_PASSES`` over ``words``; the given ones count as ``PRIOR_PIECES`` uses."""
    fitted = pieces
    for _ in range(FITTING_PASSES):
        vocabulary = words.sparkSession.sparkContext.broadcast(fitted)
        used = {r["piece"]: r["n"] for r in words.select("word").mapInArrow(
            _pieces_used(vocabulary), "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect()}
        total = sum(used.values()) + PRIOR_PIECES
        used[""] = used.get("", 0) / 256
        fitted = {p: math.log((used.get(p, 0) + PRIOR_PIECES * math.exp(w)) / total) for p, w in pieces.items()}
    return fitted


def _spelled(vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary.value
        for batch in batches:
            words = batch.column("word").to_pylist()
            keys = np.fromiter(map(_key, words), np.uint64, len(words)).view(np.int64)
            spelling = [spell(w.decode("utf-8", "replace"), pieces) for w in words]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), batch.column("counts"), pa.array(spelling, pa.float64())], ["key", "counts", "spelling"])
    return run


def count_words(docs: DataFrame, groups: list[str]) -> DataFrame:
    """(word, counts per group) of every distinct word; ``docs`` has text, lang and learn."""
    spark = docs.sparkSession
    group = F.lit(len(groups))
    for i, lang in enumerate(groups):
        group = F.when(F.col("lang") == lang, i).otherwise(group)
    grouped = docs.select("text", F.when(F.col("learn"), group).otherwise(-1).cast("int").alias("group"))
    counted = grouped.mapInArrow(_counted(len(groups) + 1), "word binary, group int, n long").groupBy("word").agg(
        *[F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)).alias(f"n{g}") for g in range(len(groups) + 1)])
    path = job_dir(spark, "word-counts")
    counts = F.array(*[F.col(f"n{g}") for g in range(len(groups) + 1)]).alias("counts")
    counted.select("word", counts).write.parquet(path)
    return spark.read.parquet(path)


def _shared_from(words: DataFrame, total: Column) -> int:
    """The smallest count from which on there are at most ``SHARED_WORDS`` words."""
    limit, most = 0, 100_000
    sizes = words.groupBy(F.least(total, F.lit(most)).alias("n")).agg(F.count("*").alias("words")).collect()
    for row in sorted(sizes, key=lambda r: -r["n"]):
        limit += row["words"]
        if limit > SHARED_WORDS:
            return row["n"] + 1
    return 1


def _looked_up(shared):
    """Sum up each document's shared words and pass on the others as rows to join.

    The first row of a document carries its sums and a key without weight.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bases, logs = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                columns: dict[str, list] = {"row": [], "key": [], "n": []}
                sums = []
                for row, text in zip(part.column("row").to_pylist(), part.column("text"), strict=True):
                    counter = Counter(words_of(text.as_py()))
                    found = np.fromiter(map(_key, counter), np.uint64, len(counter)).view(np.int64)
                    times = np.fromiter(counter.values(), np.int64, len(counter))
                    at = np.minimum(np.searchsorted(keys, found), max(0, len(keys) - 1))
                    known = keys[at] == found if len(keys) else np.zeros(len(found), bool)
                    at, weight = at[known], times[known]
                    sums.append((int(times.sum()), int(weight.sum()), float(bases[at] @ weight), (weight @ logs[at]).tolist()))
                    columns["row"].append(np.full(1 + (~known).sum(), row))
                    columns["key"].append(np.concatenate([[found[0] ^ row], found[~known]]))
                    columns["n"].append(np.concatenate([[0], times[~known]]))
                lead = np.cumsum([0] + [len(r) for r in columns["row"]])[:-1]
                size = sum(map(len, columns["row"]))
                take = np.full(size, -1)
                take[lead] = np.arange(len(lead))
                indices = pa.array(take, mask=take < 0)
                doc_columns = [
                    part.column("doc_id"), pa.array([s[0] for s in sums], pa.int64()), pa.array([s[1] for s in sums], pa.int64()),
                    pa.array([s[2] for s in sums], pa.float64()), pa.array([s[3] for s in sums], pa.list_(pa.float64())),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c).astype(np.int64)) for c in columns.values()] + [c.take(indices) for c in doc_columns],
                    ["row", "key", "n", "doc_id", "tokens", "known", "base", "logs"])
    return run


def score_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Score all texts of ``docs`` (doc_id, text, lang, learn), learning from those marked ``learn``.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one word frequencies) and score, both log10 probabilities.
    """
    spark = docs.sparkSession
    sizes = docs.where("learn").groupBy("lang").agg(F.count("*").alias("n")).orderBy(
        F.desc("n"), "lang").limit(MOST_GROUPS).collect()
    groups = [r["lang"] for r in sizes if r["lang"] is not None][:MOST_GROUPS - 1]
    width = range(len(groups) + 1)
    words = count_words(docs, groups)
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    facts = words.agg(
        F.coalesce(F.sum(total), F.lit(0)).alias("tokens"), F.count_if(total > 0).alias("words"),
        F.count_if(total == 1).alias("once"), *[F.coalesce(F.sum(F.col("counts")[g]), F.lit(0)).alias(f"n{g}") for g in width],
    ).first()
    ends = {r["lang"]: r["n"] for r in sizes}
    learned = docs.where("learn").count()
    in_groups = [ends[g] for g in groups]
    shares = [(n + 0.5) / (learned + 0.5 * len(width)) for n in [*in_groups, learned - sum(in_groups)]]
    tokens, new = facts["tokens"], min(0.5, (facts["once"] + 1) / (facts["tokens"] + 2))

    def log_probability(g: int) -> Column:
        own = F.col("counts")[g] / F.lit(float(max(1, facts[f"n{g}"])))
        seen = own * GROUP_SHARE + total / F.lit(float(max(1, tokens))) * (1 - GROUP_SHARE)
        spelled = F.col("spelling") / math.log(10) + math.log10(new)
        whole = F.when(seen > 0, F.log10(seen) + math.log10(1 - new))
        most = F.greatest(spelled, whole)
        return most + F.log10(F.pow(F.lit(10.0), spelled - most) + F.coalesce(F.pow(F.lit(10.0), whole - most), F.lit(0.0)))

    vocabulary = spark.sparkContext.broadcast(fit_pieces(words.where(total == 1), read_pieces(vocabulary_path)))

    def weighed(part: Column) -> DataFrame:
        spelled = words.where(part).mapInArrow(_spelled(vocabulary), "key long, counts array<long>, spelling double")
        return spelled.select(
            "key", total.alias("total"), F.log10((total + 1) / F.lit(float(tokens + facts["words"] + 1))).alias("of_base"),
            F.array(*[log_probability(g) for g in width]).alias("of_logs"))

    least = max(1, _shared_from(words, total))
    table = weighed(total >= least).select("key", "of_base", "of_logs").toArrow().combine_chunks()
    order = np.argsort(table["key"].to_numpy())
    logs = table["of_logs"].combine_chunks().flatten().to_numpy().reshape(len(order), len(width))
    shared = spark.sparkContext.broadcast((table["key"].to_numpy()[order], table["of_base"].to_numpy()[order], logs[order]))

    looked_up = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        _looked_up(shared), "row long, key long, n long, doc_id long, tokens long, known long, base double, logs array<double>")
    rare = weighed(total < least)
    joined = looked_up.join(rare, "key", "left")

    def summed(own: Column, other: Column) -> Column:
        return F.sum(F.coalesce(own, F.lit(0)) + F.coalesce(F.col("n") * other, F.lit(0)))

    result = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("tokens").alias("n_tokens"),
        summed(F.col("known"), (F.col("total") > 0).cast("long")).alias("n_known"),
        summed(F.col("base"), F.col("of_base")).alias("base_score"),
        *[summed(F.col("logs")[g], F.col("of_logs")[g]).alias(f"s{g}") for g in width],
    )
    most = F.greatest(*[F.col(f"s{g}") for g in width]) if len(width) > 1 else F.col("s0")
    together = sum((F.pow(F.lit(10.0), F.col(f"s{g}") - most) * share for g, share in zip(width, shares, strict=True)), F.lit(0.0))
    return result.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score",
        (most + F.log10(together)).alias("score"))


def held_out(doc_id: Column) -> Column:
    """One document in seven, never learned from."""
    return F.crc32(doc_id.cast("string")) % 7 == 2


def score_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Log10 probability of every document, learning from those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", (~held_out(F.col("doc_id"))).alias("learn"))
    return score_texts(docs, path).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
