"""Size-bounded shards by extendible hashing.

Rows hash by their key, and a directory indexed by the first bits of the hash
says which shard a row belongs to.  All rows start in one bucket; only buckets
above the byte limit split on another bit, so several directory entries share
a shard where data is thin.  A key whose rows alone exceed the limit has their
positions mixed into the hash, so its rows part like those of different keys.

A single row above the limit stands alone in a shard.  Null keys hash like any
other value and null texts have no bytes.  An empty table has no shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import read_table, reliable_checkpoint

SHARD_BYTES = 16 << 20
HASH_BITS = 60
EXTRA_BITS = 3


def _prefix(address: Column, depth: int | Column) -> Column:
    """The first ``depth`` bits of a hash address."""
    return F.call_function("shiftright", address, F.lit(HASH_BITS) - depth)


def _addressed(rows: DataFrame, key: str, size: Column, limit: int) -> DataFrame:
    """Rows with ``_size`` and ``_address``; rows of oversized keys are told apart by position."""
    large = (
        rows.select(F.xxhash64(key).alias("_key"), size.alias("_size"))
        .groupBy("_key").agg(F.sum("_size").alias("_total"), F.count("*").alias("_rows"))
        .where((F.col("_total") > limit) & (F.col("_rows") > 1)).select("_key", F.lit(True).alias("_large"))
    )
    positioned = rows.withColumns({
        "_size": size, "_key": F.xxhash64(key), "_position": F.monotonically_increasing_id(),
    })
    address = F.when(F.col("_large"), F.xxhash64("_key", "_position")).otherwise(F.col("_key"))
    return (
        positioned.join(large, "_key", "left")
        .withColumn("_address", address.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))
        .drop("_key", "_position", "_large")
    )


def build_directory(rows: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The directory of ``rows`` (_address, _size) and the number of bits that index it.

    The directory has one row per used entry: entry, shard, depth, shard_bytes
    and shard_rows.
    """
    total = rows.agg(F.sum("_size")).first()[0] or 0
    bits = min(HASH_BITS, max(1, (total // limit).bit_length() + EXTRA_BITS))
    while True:
        cells = reliable_checkpoint(
            rows.groupBy(_prefix(F.col("_address"), bits).alias("entry"))
            .agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
        )
        if bits == HASH_BITS or cells.where((F.col("bytes") > limit) & (F.col("rows") > 1)).isEmpty():
            break
        bits = min(HASH_BITS, bits + EXTRA_BITS)
    paths = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits)))).withColumn(
        "bucket", F.call_function("shiftright", "entry", F.lit(bits) - F.col("depth")))
    buckets = paths.groupBy("depth", "bucket").agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
    fitting = buckets.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == bits))
    shards = (
        paths.join(fitting, ["depth", "bucket"])
        .groupBy("entry").agg(F.min_by(F.struct("depth", "bucket", "shard_bytes", "shard_rows"), "depth").alias("s"))
    )
    name = F.concat(F.lit("s"), F.when(F.col("s.depth") > 0, F.lpad(F.bin("s.bucket"), F.col("s.depth"), F.lit("0")))
                    .otherwise(F.lit("")))
    return shards.select("entry", name.alias("shard"), "s.depth", "s.shard_bytes", "s.shard_rows"), bits


def assign_shards(rows: DataFrame, key: str, size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """Add shard, depth, shard_bytes and shard_rows to every row of a stored table.

    ``size`` gives a row's bytes.  Columns of those names are replaced.
    """
    rows = rows.drop("shard", "depth", "shard_bytes", "shard_rows")
    addressed = _addressed(rows, key, size, limit)
    directory, bits = build_directory(addressed.select("_address", "_size"), limit)
    return (
        addressed.withColumn("_entry", _prefix(F.col("_address"), bits))
        .join(directory.withColumnRenamed("entry", "_entry"), "_entry").drop("_entry", "_address", "_size")
    )


def write_shards(sharded: DataFrame, out_dir: str) -> None:
    """Write each shard of ``assign_shards`` into a folder of its own under the new folder ``out_dir``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(out_dir)


def shard_documents(spark: SparkSession, tables_dir: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Assign all documents to shards of at most ``limit`` bytes of text.

    Returns doc_id, n_bytes, shard (``s`` and the hash bits it covers), depth,
    shard_bytes and shard_rows.
    """
    sizes = reliable_checkpoint(read_table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")))
    return assign_shards(sizes, "doc_id", F.col("n_bytes"), limit)
