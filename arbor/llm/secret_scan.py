"""Finds credentials in texts by rules and by learned formats.

Three rules find credentials that give themselves away: a value assigned to a
telling name, an access key, a long hexadecimal number.  What they find is
labelled, so it can teach the formats of credentials: per rule, the values
become a prefix tree with counts, whose states are merged where their
continuations are statistically compatible (Hoeffding's bound, as in ALERGIA).
The result is a small probabilistic automaton.  Another one learns from long
runs of the same characters that no rule names, such as addresses and numbers.

Every such run in every text is then scored: it is a credential too if one of
the formats makes it likelier than the other runs do, each weighted by how many
distinct runs it stands for.  The findings of the rules always stay.

The automata are fitted on at most ``EXAMPLES`` distinct values per kind, those
with the smallest hashes, of up to ``LONGEST_EXAMPLE`` characters; scoring
covers everything.  Null texts count as empty.  Without labelled credentials
nothing is added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import read_table, reliable_checkpoint

KINDS = ("assign", "access", "hex")  # findings of the rules
OTHER = "other"  # runs that no rule names
LEARNED = "format"  # findings of the automata
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
# The least lengths are part of the patterns: a shorter match could not hold a longer one.
ACCESS = re.compile(f"AKIA[A-Z0-9]{{{LEAST_ACCESS - 4},}}")
HEX = re.compile(f"[0-9a-f]{{{LEAST_HEX},}}")
RUN = re.compile("[A-Za-z0-9+/_.=-]{16,}")

EXAMPLES, LONGEST_EXAMPLE = 2000, 256
SIGNIFICANCE = 0.01
UNSEEN = 0.01  # counted for each character that a state has not met

FOUND_SCHEMA = "doc_id long, found array<struct<kind:string,start:int,end:int,value:string>>"


# ---------------------------------------------------------------- automata


class _State:
    __slots__ = ("ends", "counts", "next")

    def __init__(self) -> None:
        self.ends, self.counts, self.next = 0, {}, {}

    def visits(self) -> int:
        return self.ends + sum(self.counts.values())


def _symbols(value: str) -> list[str]:
    """The value's length, which belongs to its format, and then its characters."""
    return [f"#{len(value)}", *value]


def _prefix_tree(values: list[str]) -> _State:
    root = _State()
    for value in values:
        state = root
        for c in _symbols(value):
            state.counts[c] = state.counts.get(c, 0) + 1
            state = state.next.setdefault(c, _State())
        state.ends += 1
    return root


def _compatible(a: _State, b: _State) -> bool:
    """Whether both states, and those that follow in both, continue alike as far as their counts tell."""
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        n, m = a.visits(), b.visits()
        bound = sqrt(0.5 * log(2 / SIGNIFICANCE)) * (1 / sqrt(n) + 1 / sqrt(m))
        if abs(a.ends / n - b.ends / m) > bound:
            return False
        for c in a.counts.keys() | b.counts.keys():
            if abs(a.counts.get(c, 0) / n - b.counts.get(c, 0) / m) > bound:
                return False
            if c in a.next and c in b.next:
                stack.append((a.next[c], b.next[c]))
    return True


def _fold(into: _State, tree: _State) -> None:
    """Add the counts of a tree to the states that its words lead to."""
    stack = [(into, tree)]
    while stack:
        into, tree = stack.pop()
        into.ends += tree.ends
        for c, count in tree.counts.items():
            into.counts[c] = into.counts.get(c, 0) + count
            if c in into.next:
                stack.append((into.next[c], tree.next[c]))
            else:
                into.next[c] = tree.next[c]


class FormatAutomaton:
    """A probabilistic automaton learned from the values of one format."""

    def __init__(self, values: list[str]) -> None:
        kept = [_prefix_tree(values)]
        while True:
            known = set(map(id, kept))
            # The most visited successor of a kept state is merged into a compatible one or kept itself.
            edges = [(s.counts[c], i, c) for i, s in enumerate(kept) for c, to in s.next.items() if id(to) not in known]
            if not edges:
                break
            _, i, c = max(edges)
            tree = kept[i].next[c]
            match = next((state for state in kept if _compatible(state, tree)), None)
            if match is None:
                kept.append(tree)
            else:
                kept[i].next[c] = match
                _fold(match, tree)
        number = {id(state): i for i, state in enumerate(kept)}
        self.steps, self.ends, self.unseen = [], [], []
        for state in kept:
            total = state.visits() + UNSEEN * 66  # 65 characters and the end
            self.steps.append({c: (log((n + UNSEEN) / total), number[id(state.next[c])]) for c, n in state.counts.items()})
            self.ends.append(log((state.ends + UNSEEN) / total))
            self.unseen.append(log(UNSEEN / total))

    def log_likelihood(self, value: str) -> float:
        state, total = 0, 0.0
        for c in _symbols(value):
            step, state = self.steps[state].get(c) or (self.unseen[state], state)
            total += step
        return total + self.ends[state]


# -------------------------------------------------------------------- jobs


def find_runs(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of what the rules find, and of the runs beside it."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    named = [(start, end) for _, start, end, _ in found]
    for run in RUN.finditer(text):
        inside = [(kind, *m.span(), m[0]) for kind, rule in (("access", ACCESS), ("hex", HEX))
                  for m in rule.finditer(text, *run.span())]
        found += inside
        while named and named[0][1] <= run.start():
            named.pop(0)
        if not inside and not (named and named[0][0] < run.end()):
            value = run[0].strip(".-=")  # such as the end of a sentence, or a drawn line
            if value:
                start = text.index(value, run.start())
                found.append((OTHER, start, start + len(value), value))
    return found


def find_candidates(documents: DataFrame) -> DataFrame:
    """``(doc_id, found)`` of ``(doc_id, text)``: every document with its findings and other runs."""
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
    names = [f.name for f in item]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(names, run)) for run in find_runs(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(item))], names=["doc_id", "found"])

    return documents.select("doc_id", "text").mapInArrow(find, FOUND_SCHEMA)


def learn_formats(candidates: DataFrame) -> dict[str, tuple[FormatAutomaton, float]]:
    """Per kind, its automaton and the logarithm of its number of distinct values."""
    values = reliable_checkpoint(
        candidates.select(F.explode("found").alias("run")).select("run.kind", "run.value").distinct())
    sizes = {row["kind"]: row["count"] for row in values.groupBy("kind").count().collect()}
    if not sizes:
        return {}
    short = values.where(F.length("value") <= LONGEST_EXAMPLE)
    examples = [short.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES) for kind in sizes]
    by_kind: dict[str, list[str]] = {}
    for row in reduce(DataFrame.unionAll, examples).collect():  # at most EXAMPLES a kind
        by_kind.setdefault(row["kind"], []).append(row["value"])
    return {kind: (FormatAutomaton(sorted(found)), log(sizes[kind])) for kind, found in by_kind.items()}


def scan_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` of ``(doc_id, text)``.

    ``spans`` lists ``(kind, start, end, score)`` by start, then kind, in code
    points.  The score is the log odds of the likeliest credential format
    against other runs; it is null for the findings of the rules.
    """
    candidates = reliable_checkpoint(find_candidates(documents))
    formats = learn_formats(candidates)
    other = formats.pop(OTHER, None)

    def odds(value: str) -> float:
        likelihoods = [automaton.log_likelihood(value) + weight for automaton, weight in formats.values()]
        return max(likelihoods) - other[0].log_likelihood(value) - other[1] if likelihoods else -1.0

    order = {kind: i for i, kind in enumerate((*KINDS, LEARNED))}
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def score(found: pa.Array) -> pa.Array:
        out = []
        for runs in found.to_pylist():
            spans = [(r["kind"], r["start"], r["end"], None) for r in runs if r["kind"] != OTHER]
            scored = ((r, odds(r["value"])) for r in runs if r["kind"] == OTHER)
            spans += [(LEARNED, r["start"], r["end"], s) for r, s in scored if s > 0]
            out.append([dict(zip(("kind", "start", "end", "score"), s))
                        for s in sorted(spans, key=lambda s: (s[1], order[s[0]]))])
        return pa.array(out, pa.list_(item))

    scan = F.arrow_udf(score, "array<struct<kind:string,start:int,end:int,score:double>>").asNondeterministic()
    return candidates.select("doc_id", scan("found").alias("spans"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def scan_report(documents: DataFrame) -> DataFrame:
    """Findings per document: counts by rule, a digest of the rules' spans, and all spans as text."""
    by_rule = F.filter("spans", lambda s: s["kind"] != LEARNED)
    return scan_documents(documents).select(
        "doc_id",
        *[_count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_joined(by_rule).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``scan_report`` of the table ``documents``."""
    return scan_report(read_table(spark, tables_dir, "documents"))
