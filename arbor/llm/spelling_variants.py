"""Groups spelling variants: words one edit apart, led to their most frequent form.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near pairs are what is accepted by a composition of automata: the
minimised acceptor of the vocabulary, a transducer that copies letters and edits
one, and the acceptor again.  Before the edit both acceptors are in the same
state; after it they read the same letters, and the composition follows only
letters that both can read.

The vocabulary grows with the corpus, so no task holds all of it.  One edit
leaves the first or the last half of a word as it is.  Words are therefore
brought together by a shared half, and each partition composes the acceptors
of what lies beside that half: the part of the automaton that starts in the
state the half leads to.  A pair that shares both halves counts at the first.

A word's form is its near word of largest count (ties: first by code point) if
that is at least ``LEAD`` times the word's own.  Counts rise along forms, so
following them ends, at the word's root.  Null texts have no words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.session import reliable_checkpoint

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_COUNT = 5, 3
LEAD = 2
WORDS_HELD = 300_000  # counted words a task holds before it passes them on

NEAR_SCHEMA = "word string, n long, n_near long, near_n long, near string"


# --------------------------------------------------------------- automata


class Acceptor:
    """The minimal acceptor of a set of words: states with equal continuations are one."""

    def __init__(self, words: list[str]) -> None:
        self.edges: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False, {}]]  # states of the last word that can still grow: final, edges
        last = ""

        def settle(depth: int) -> None:
            while len(path) > depth + 1:
                final, edges = path.pop()
                state = known.setdefault((final, tuple(edges.items())), len(self.edges))
                if state == len(self.edges):
                    self.edges.append(edges)
                    self.final.append(final)
                path[-1][1][last[len(path) - 1]] = state

        for word in sorted(words):
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            settle(shared)
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0] = True
            last = word
        settle(0)
        self.start = len(self.edges)
        self.edges.append(path[0][1])
        self.final.append(path[0][0])

    def in_both(self, p: int, q: int, but_first: str = "") -> Iterator[str]:
        """Strings that are accepted from both states and don't start with ``but_first``."""
        letters: list[str] = []
        stack = [("", p, q, 0)]
        while stack:
            letter, p, q, depth = stack.pop()
            if depth:
                letters[depth - 1:] = [letter]
            if self.final[p] and self.final[q]:
                yield "".join(letters[:depth])
            at_p, at_q = self.edges[p], self.edges[q]
            for a in at_p if len(at_p) <= len(at_q) else at_q:
                if a in at_p and a in at_q and (depth or a != but_first):
                    stack.append((a, at_p[a], at_q[a], depth + 1))

    def one_edit_pairs(self) -> Iterator[tuple[str, str]]:
        """Accepted pairs that differ by one letter, each once.

        Of equal letters in a row, the last one counts as the one deleted.
        """
        letters: list[str] = []
        stack = [("", self.start, 0)]
        while stack:
            letter, state, depth = stack.pop()
            if depth:
                letters[depth - 1:] = [letter]
            edges = self.edges[state]
            stack += [(a, to, depth + 1) for a, to in edges.items()]
            if len(edges) + self.final[state] < 2:
                continue
            before = "".join(letters[:depth])
            for a, to in edges.items():
                for rest in self.in_both(to, state, but_first=a):
                    yield before + a + rest, before + rest
            for (a, to_a), (b, to_b) in combinations(edges.items(), 2):
                for rest in self.in_both(to_a, to_b):
                    yield before + a + rest, before + b + rest


# -------------------------------------------------------------------- jobs


def count_words(documents: DataFrame, respell: Callable[[int, str], str] | None = None) -> DataFrame:
    """``(word, n)`` of ``(doc_id, text)``, with ASCII capitals made small; a word can have several rows.

    ``respell(doc_id, word)`` may replace a document's words before they are counted.
    """
    pattern = WORD

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                # bytes.lower changes ASCII letters only.
                text = (text.as_py() or "").encode("utf-8", "replace").lower().decode()
                counts = Counter(pattern.findall(text))
                if respell:
                    for word, n in counts.items():
                        total[respell(doc_id, word)] += n
                else:
                    total.update(counts)
                if len(total) > WORDS_HELD:
                    yield _columns(total.items(), "word", "n")
                    total.clear()
        if total:
            yield _columns(total.items(), "word", "n")

    return documents.select("doc_id", "text").mapInArrow(count, "word string, n long")


def _columns(rows, *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=list(names))


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word of a half: how many near ones it meets there, and the most frequent of them."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple] = []
    for (at_end, size, half), group in groupby(rows, key=lambda row: row[:3]):
        # Distinct words that share this half: as many as the vocabulary has, however often they occur.
        counts = {word[:-size] if at_end else word[size:]: (word, n) for *_, word, n in group}
        if len(counts) < 2:
            continue
        near: dict[str, tuple[int, int, str]] = {}
        for pair in Acceptor(list(counts)).one_edit_pairs():
            (a, n_a), (b, n_b) = (counts[rest] for rest in pair)
            if min(len(a), len(b)) > 2 * size + 1 or (at_end and a[:size] == b[:size]):
                continue  # these meet at another half
            for word, other in ((a, (-n_b, b)), (b, (-n_a, a))):
                n, *best = near.get(word, (0, *other))
                near[word] = (n + 1, *min(tuple(best), other))
        out += [(word, 0, n, -less, best) for word, (n, less, best) in near.items()]
        if len(out) > 50_000:
            yield _columns(out, "word", "n", "n_near", "near_n", "near")
            out = []
    if out:
        yield _columns(out, "word", "n", "n_near", "near_n", "near")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, n_near, near_n, near)`` of each distinct ``(word, n)``; near is null without near words.

    A half has ``size`` letters in words of 2 * size to 2 * size + 2, so that
    words whose lengths differ by one meet.
    """
    length = F.length("word")
    sizes = F.when(length % 2 == 0, F.array(F.floor(length / 2), F.floor(length / 2) - 1)).otherwise(F.array(F.floor(length / 2)))
    halves = vocabulary.withColumn("size", F.explode(sizes)).withColumn("at_end", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.when(F.col("at_end"), F.expr("substring(word, -size)")).otherwise(F.expr("substring(word, 1, size)"))
    keys = ["at_end", "size", "half"]
    together = halves.where(F.col("size") > 0).withColumn("size", F.col("size").cast("int")).withColumn("half", half).select(
        *keys, "word", "n").repartition(*keys).sortWithinPartitions(*keys)
    found = together.mapInArrow(_near_words, NEAR_SCHEMA)
    alone = vocabulary.select("word", "n", F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(None).cast("string"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    return alone.toDF("word", "n", "n_near", "near_n", "near").unionAll(found).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")
    ).select("word", "n", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for each ``(word, form)``: every step doubles the length of the chains followed."""
    roots = reliable_checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        stepped = reliable_checkpoint(roots.join(further, F.col("root") == F.col("_word"), "left"))
        roots = stepped.select("word", F.coalesce("_root", "root").alias("root"))
        if stepped.where(F.col("_root").isNotNull()).isEmpty():
            return roots


def group_variants(word_counts: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of all words with enough letters and occurrences.

    ``word_counts`` holds ``(word, n)``; rows of one word add up.
    """
    vocabulary = word_counts.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    leads = F.col("near_n") >= LEAD * F.col("n")
    words = reliable_checkpoint(near_words(reliable_checkpoint(vocabulary)).select(
        "word", F.when(leads, F.col("near")).alias("form"), "n", "n_near", F.when(leads, F.col("near_n")).alias("form_n")))
    roots = _roots(words.where(F.col("form").isNotNull())).withColumnRenamed("word", "_word")
    return words.join(roots, F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
