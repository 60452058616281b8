"""Cheapest repairs that give conversations a regular structure.

A conversation is regular when an optional system turn is followed by pairs of
a user and an assistant turn, or when it is empty.  Each turn is kept (cost 0,
letter K), given another role (1, R) or deleted (2, D), and turns without text
can be inserted anywhere (5, I).  Blank turns and turns whose role and text came
before are always deleted; keeping a turn that breaks off costs 5 more.  Of the
cheapest repairs, the one whose letters come first in ASCII order is taken.

The costs of all that follows a turn depend only on the roles placed so far,
which are one of four states.  A backward pass computes these four costs for
every turn but stores them at checkpoints only, one in every square root of
the conversation's length.  The forward walk restores them a block at a time
and emits the first letter that is still cheapest.  What a task holds per turn
is a byte or two, as much as the letters it returns.

Long conversations spread out where their texts are compared: repeated turns
are found by digest, and the texts pass through in order without being held.
Turns are ordered by ``turn``, nulls first, and equal ones by a digest of role
and text.  Null roles and texts count as one space.  Roles are told apart by
their first letter; any but s, u and a can only be changed or deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbor.session import reliable_checkpoint

RELABEL, DELETE, INSERT, BROKEN_OFF = 1, 2, 5, 5
SPACE = "[\\x20\\x09-\\x0D]"
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)

# States: nothing placed yet, after a system turn, after a user turn, after an assistant turn.
EXPECTED = ("u", "u", "a", "u")
AFTER = {"s": 1, "u": 2, "a": 3}
AT_END = (0, 2 * INSERT, INSERT, 0)

PLAN_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


# ------------------------------------------------------------------- costs
# A turn is one byte: 4 * (0 for other roles, 1 for s, 2 for u, 3 for a) + its fault.


def _keeps(state: int, turn: int) -> int | None:
    """The state after keeping a turn, or None if its role doesn't fit."""
    role = " sua"[turn // 4]
    return AFTER[role] if role == EXPECTED[state] or (role == "s" and state == 0) else None


def _edits(state: int, turn: int) -> list[tuple[str, int, int, bool]]:
    """Possible edits as (letter, cost, next state, whether the turn is done), in ASCII order."""
    fault, other = turn % 4, AFTER[EXPECTED[state]]
    edits = [("D", DELETE, state, True), ("I", INSERT, other, False)]
    if fault in (SOUND, TRUNCATED):
        more = BROKEN_OFF if fault == TRUNCATED else 0
        kept = _keeps(state, turn)
        if kept is not None:
            edits.append(("K", more, kept, True))
        edits.append(("R", RELABEL + more, other, True))
    return edits


@lru_cache(maxsize=1 << 16)
def costs_before(turn: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs from each state before a turn, given those after it: less their minimum, and the minimum."""
    costs = [min(cost + after[to] for _, cost, to, done in _edits(s, turn) if done) for s in range(4)]
    for _ in range(3):  # insertions lead from state to state
        costs = [min(costs[s], INSERT + costs[AFTER[EXPECTED[s]]]) for s in range(4)]
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(maxsize=1 << 16)
def letters_at(turn: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first cheapest letters that deal with a turn, and the state they lead to."""
    costs, least = costs_before(turn, after)
    letters, done = "", False
    while not done:
        for letter, cost, to, done in _edits(state, turn):
            if cost + (after[to] if done else costs[to] + least) == costs[state] + least:
                letters, state = letters + letter, to
                break
    return letters, state


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of a conversation, one byte per turn."""
    block = isqrt(len(turns)) + 1
    starts = range(0, len(turns), block)
    after, total, checkpoints = AT_END, 0, [AT_END] * len(starts)
    for b in reversed(range(len(starts))):
        checkpoints[b] = after
        for turn in reversed(turns[starts[b]:starts[b] + block]):
            after, least = costs_before(turn, after)
            total += least
    total += after[0]
    state, letters = 0, []
    for start, after in zip(starts, checkpoints):
        inside = turns[start:start + block]
        following = []  # costs after each turn of the block, last turn first
        for turn in reversed(inside):
            following.append(after)
            after = costs_before(turn, after)[0]
        for turn, after in zip(inside, reversed(following)):
            some, state = letters_at(turn, state, after)
            letters.append(some)
    letters.append("I" * (AT_END[state] // INSERT))
    return total, "".join(letters)


_short_repairs = lru_cache(maxsize=1 << 16)(cheapest_edits)  # short conversations have few patterns


# -------------------------------------------------------------------- jobs


def _turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, digest)`` with nulls replaced."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return turns.withColumn("digest", F.array(F.xxhash64("role", "text"), F.xxhash64("text", "role")))


def _role_number() -> Column:
    initial = F.substring("role", 1, 1)
    return F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``(conv_id, turn, role, text)``.

    gaps counts missing turn numbers; blank, duplicate and truncated count turns
    by their first fault; illegal counts neighbours whose roles don't follow each
    other; audit holds the letters of the repair and cost what they cost.
    """
    # Texts stay behind: a turn goes on as its number, digest, role and fault.
    fault = (F.when(~F.col("text").rlike(SPACE.replace("[", "[^")), BLANK)
             .when(~F.col("text").rlike(f"[.!?]{SPACE}*\\z"), TRUNCATED).otherwise(SOUND))
    narrow = _turns(conversations).select("conv_id", "turn", "digest", (_role_number() * 4 + fault).alias("code"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    repeated = earlier & (F.col("code") % 4 != BLANK)
    coded = narrow.withColumn("code", F.when(repeated, F.floor(F.col("code") / 4) * 4 + DUPLICATE).otherwise(F.col("code")))
    ordered = coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "digest", "code")
    return ordered.select("conv_id", "turn", F.col("code").cast("int").alias("code")).mapInArrow(_plan_batches, PLAN_SCHEMA)


def _conversations(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    """``(conv_id, rows)`` of each conversation in a stream sorted by it; rows are read on demand."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ["conv_id", *columns])))
    return groupby(rows, key=lambda row: row[0])


def _plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in PLAN_SCHEMA.split(", ")]
    types = [pa.string() if c == "audit" else pa.int64() for c in names]
    plans = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*plans), types)], names=names)

    size = 0
    for conv_id, rows in _conversations(batches, ["turn", "code"]):
        codes, distinct, first, last = bytearray(), 0, None, None
        for _, turn, code in rows:
            codes.append(code)
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        codes = bytes(codes)
        faults = codes.translate(bytes(i % 4 for i in range(256)))
        roles = codes.translate(bytes(i // 4 for i in range(256)))
        legal = sum(_count_pairs(roles, pair) for pair in (b"\1\2", b"\2\3", b"\3\2"))
        cost, audit = (_short_repairs if len(codes) <= 64 else cheapest_edits)(codes)
        plans.append((
            conv_id, 0 if first is None else last - first + 1 - distinct,
            faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), len(codes) - 1 - legal, cost, audit))
        size += len(audit) + 64
        if size > 1 << 20:
            yield batch()
            plans, size = [], 0
    if plans:
        yield batch()


def _count_pairs(roles: bytes, pair: bytes) -> int:
    """Places where ``pair``, two different bytes, occurs."""
    return roles.count(pair)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations, ``(conv_id, place, edit, role, text)``.

    A conversation's turns are neighbours in one partition, in order; they pass
    through one at a time.
    """
    turns = _turns(conversations).select("conv_id", F.lit(1).alias("part"), "turn", "digest", "role", "text")
    heads = plans.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                         F.lit(None).cast("array<long>").alias("digest"), F.lit(None).cast("string").alias("role"),
                         F.col("audit").alias("text"))
    ordered = heads.unionAll(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "digest")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for conv_id, rows in _conversations(batches, ["role", "text"]):
            audit, state, place = next(rows)[2], 0, 0
            for letter in audit:
                role, text = ("", "") if letter == "I" else next(rows)[1:]
                if letter == "D":
                    continue
                if letter != "K":
                    role = {"u": "user", "a": "assistant"}[EXPECTED[state]]
                state = AFTER[role[0]]
                out.append((conv_id, place, letter, role, text))
                place, size = place + 1, size + len(text) + 64
                if size > 1 << 20:
                    yield _turn_batch(out)
                    out, size = [], 0
        if out:
            yield _turn_batch(out)

    return ordered.select("conv_id", "role", "text").mapInArrow(
        repair, "conv_id long, place long, edit string, role string, text string")


def _turn_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(v, t) for v, t in zip(zip(*rows), types)], names=["conv_id", "place", "edit", "role", "text"])


def digest_turns(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, for turns as ``repaired_turns`` returns them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []
        for conv_id, rows in _conversations(batches, ["role", "text"]):
            sha, separator = hashlib.sha256(), ""
            for _, role, text in rows:
                sha.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
            ids.append(conv_id)
            digests.append(sha.hexdigest())
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests)], names=["conv_id", "sha256"])

    return turns.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, repair and digest of the repaired text for every id in ``conv_ids``.

    Ids without turns have no faults and an empty repair.
    """
    plans = reliable_checkpoint(plan_repairs(conversations))
    digests = digest_turns(repaired_turns(conversations, plans))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = plans.join(digests.withColumnRenamed("conv_id", "_of"), F.col("conv_id").eqNullSafe(F.col("_of")), "left")
    ids = conv_ids.select(F.col("conv_id").alias("_id")).distinct()
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
