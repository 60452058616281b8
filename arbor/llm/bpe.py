"""Byte-level BPE encoding and decoding by monoid tree reduction.

Encoded text forms a monoid: two encoded halves join into the encoding of the
whole.  A piece of text is halved down to short leaves, leaves are merged by
rank, and neighbours join by re-encoding a small window around their seam.
The window grows until its outer neighbours are unaffected, which a local test
proves: a token sequence is the encoding of its bytes exactly if every two
neighbouring tokens encode to themselves when their bytes are joined.  The
cost of a long run without any break therefore grows with its length, not with
its square.  Decoding concatenates token bytes up the same kind of tree.

A null text counts as empty and encodes to no token.  Texts are never cut.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import read_table

# Split pattern that belongs to the rank files: each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

LEAF_BYTES = 32
CACHED_PIECES = 150_000
CACHED_PAIRS = 50_000
NO_RANK = 1 << 60


class TreeTokenizer:
    """Encodes and decodes byte strings with one table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._apart: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Encode a short byte string: merge the pair of lowest rank until none is left."""
        ranks = self.ranks
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [ranks.get(data[i:i + 2], NO_RANK) for i in range(len(data) - 1)]
        while pairs:
            best = min(pairs)
            if best == NO_RANK:
                break
            i = pairs.index(best)
            parts[i] += parts[i + 1]
            del parts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_RANK)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_RANK)
        return [ranks[part] for part in parts]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens remain as they are when their bytes stand side by side."""
        key = (left, right)
        known = self._apart.get(key)
        if known is None:
            if len(self._apart) >= CACHED_PAIRS:
                self._apart.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self._apart[key] = known
        return known

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring byte strings, given the encoding of each."""
        if not left or not right or self.stay_apart(left[-1], right[0]):
            return left + right
        low, high, step = len(left) - 1, 1, 1
        while True:
            window = self.merge(b"".join(self.tokens[t] for t in left[low:] + right[:high]))
            left_holds = low == 0 or self.stay_apart(left[low - 1], window[0])
            right_holds = high == len(right) or self.stay_apart(window[-1], right[high])
            if left_holds and right_holds:
                return left[:low] + window + right[high:]
            if not left_holds:
                low = max(0, low - step)
            if not right_holds:
                high = min(len(right), high + step)
            step *= 2

    def _reduce(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self._reduce(data[:middle]), self._reduce(data[middle:]))

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one match of the split pattern."""
        whole = self.ranks.get(piece)
        return self._reduce(piece) if whole is None else [whole]

    def decode(self, ids: list[int]) -> bytes:
        """Concatenate token bytes, half by half for long sequences."""
        if len(ids) <= 1 << 16:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


class _Pieces(dict):
    """Encoded pieces as little-endian 32-bit ids; repeated words are encoded once."""

    def __init__(self, tokenizer: TreeTokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.tokenizer.encode_piece(piece.encode("utf-8")), dtype="<i4").tobytes()
        if len(piece) <= LEAF_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token ranks from the text of a rank file: base64 token and rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


@lru_cache(maxsize=2)
def _loaded(rank_file: bytes) -> tuple[TreeTokenizer, _Pieces]:
    tokenizer = TreeTokenizer(read_ranks(rank_file))
    return tokenizer, _Pieces(tokenizer)


def load_rank_file(spark: SparkSession, ranks_path: str | None = None):
    """Broadcast a rank file (about a megabyte) read on the driver."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, rank_file) -> Column:
    """Token ids of ``text`` as array<int>; null encodes like the empty text."""

    def encode_batch(texts: pa.Array) -> pa.Array:
        pieces = _loaded(rank_file.value)[1]
        split = regex.compile(SPLIT_PATTERN).findall
        encoded, offsets = bytearray(), [0]
        for text in texts:
            encoded += b"".join(map(pieces.__getitem__, split(text.as_py() or "")))
            offsets.append(len(encoded) // 4)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(encoded, dtype="<i4")))

    # Marked so that Spark runs it once where several columns derive from the ids.
    return F.arrow_udf(encode_batch, "array<int>").asNondeterministic()(text)


def decode(ids: Column, rank_file) -> Column:
    """Bytes of the token sequence ``ids``; null decodes to no bytes."""

    def decode_batch(sequences: pa.Array) -> pa.Array:
        tokenizer = _loaded(rank_file.value)[0]
        return pa.array([tokenizer.decode(s.values.to_numpy(zero_copy_only=False).tolist() if s.is_valid else [])
                         for s in sequences], pa.binary())

    return F.arrow_udf(decode_batch, "binary")(ids)


def encode_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and digest both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded bytes), one row per document.
    """
    rank_file = load_rank_file(spark, ranks_path)
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", encode(F.col("text"), rank_file).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), rank_file), 256).alias("decoded_sha256"),
    )
