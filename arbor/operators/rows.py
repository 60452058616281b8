"""Row order operators: dense positions, heads, positional splits and appends.

The source data is ordered by file position, but Spark has no global row
order and a plain ``row_number()`` over an unpartitioned window runs on one
task.  Rows that know their file and line are numbered by ``number_file_rows``:
rows are counted per block of lines, the counts before a block give its first
position, and only within a block are rows sorted.  Nothing is stored, columns
that a query does not use are never read, and blocks behind a wanted prefix are
dropped before the sort.

``number_rows`` takes any order and numbers rows the way a distributed sort does:

1. range-partition on the order keys (a unique key breaks ties), so one hot
   file is spread over many partitions;
2. sort inside each partition and tag every row with
   ``monotonically_increasing_id`` (partition index in the high bits, the
   position inside the partition in the low bits);
3. materialise with a reliable checkpoint, so every later use sees the same
   positions even after a lost executor;
4. count rows per (partition, group) -- a table bounded by
   partitions x groups -- turn the counts into offsets, and join them back;
   Spark broadcasts them where they are small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arbor.session import reliable_checkpoint

_POSITION_BITS = 33
BLOCK_LINES = 1 << 16


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "row_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` order
    within its ``partition_by`` group.

    Positions are dense and do not depend on how the input is partitioned as
    long as ``order_by`` is a total order (end it with a unique key).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    keys = _cols([*groups, *order_by])
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_arbor_tag", F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    part = F.shiftright("_arbor_tag", _POSITION_BITS)
    tagged = ranged.withColumn("_arbor_part", part).withColumn(
        "_arbor_pos", F.col("_arbor_tag") - F.shiftleft(F.col("_arbor_part"), _POSITION_BITS)
    )
    counts = tagged.groupBy("_arbor_part", *groups).agg(
        F.count(F.lit(1)).alias("_arbor_n"), F.min("_arbor_pos").alias("_arbor_first")
    )
    before = Window.partitionBy(*groups).orderBy("_arbor_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "_arbor_part",
        *groups,
        "_arbor_first",
        F.coalesce(F.sum("_arbor_n").over(before), F.lit(0)).alias("_arbor_offset"),
    )
    # One row per non-empty (partition, group): bounded by partitions x groups.
    joined = tagged.join(offsets, ["_arbor_part", *groups])
    return joined.withColumn(
        name, F.col("_arbor_offset") + F.col("_arbor_pos") - F.col("_arbor_first")
    ).drop("_arbor_tag", "_arbor_part", "_arbor_pos", "_arbor_first", "_arbor_offset")


def number_file_rows(
    df: DataFrame,
    key: str,
    partition_by: Sequence[str] = (),
    files: Sequence[str] = ("source_file",),
    keep: Callable[[Column], Column] | None = None,
    name: str = "row_id",
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row by file, line and ``key``
    within its ``partition_by`` group.

    ``files`` are the columns that order files, ``line_no`` is the line in the
    file; nulls come first.  ``keep`` maps a position to whether its row is
    wanted and must hold for a prefix of each group.  ``df`` is read twice, so
    it has to give the same rows each time.
    """
    block = [*partition_by, *files, "_block"]
    placed = df.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)))
    before = Window.partitionBy(*partition_by).orderBy(*files, "_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of lines.
    starts = placed.groupBy(*block).agg(F.count(F.lit(1)).alias("_rows")).select(
        *block, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    if keep:
        starts = starts.where(keep(F.col("_start")))
    starts = starts.select("_start", *[F.col(c).alias(f"_of{i}") for i, c in enumerate(block)])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of{i}")) for i, c in enumerate(block)])
    inside = F.row_number().over(Window.partitionBy(*block).orderBy("line_no", key))
    numbered = placed.join(starts, same).withColumn(name, F.col("_start") + inside - 1)
    if keep:
        numbered = numbered.where(keep(F.col(name)))
    return numbered.select(*[c for c in df.columns if c != name], name)


def head_rows(df: DataFrame, n: int, key: str, name: str = "row_id", **numbering) -> DataFrame:
    """The first ``n`` rows by file position, with their positions."""
    return number_file_rows(df, key, keep=lambda position: position < F.lit(n), name=name, **numbering)


def positional_split(df: DataFrame, n_first: int, n_second: int, key: str, name: str = "row_id", **numbering) -> DataFrame:
    """Mark the first ``n_first`` rows 'train' and the next ``n_second`` 'test'; drop the rest."""
    return head_rows(df, n_first + n_second, key, name, **numbering).withColumn(
        "split", F.when(F.col(name) < F.lit(n_first), F.lit("train")).otherwise(F.lit("test"))
    )


def append_rows(first: DataFrame, second: DataFrame, name: str = "row_id") -> DataFrame:
    """Append numbered ``second`` after numbered ``first``, shifting its positions.

    Both inputs already carry ``name`` from 0; the shift is the row count of
    ``first``, one number computed by a count.
    """
    shift = first.count()
    shifted = second.withColumn(name, F.col(name) + F.lit(shift))
    return first.unionByName(shifted)


def concat_tagged(parts: dict[str, DataFrame], tag: str = "split") -> DataFrame:
    """Stack tables by column name with a literal tag, so they can be encoded
    together and separated again by filtering on the tag."""
    out = None
    for value, part in parts.items():
        tagged = part.withColumn(tag, F.lit(value))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    assert out is not None, "concat_tagged needs at least one table"
    return out


def running_total(
    df: DataFrame,
    order_by: Sequence[str | Column],
    value: str,
    partition_by: Sequence[str] = (),
    name: str = "running_total",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the inclusive running sum of ``value`` in ``order_by`` order within
    each ``partition_by`` group.

    Computed like ``number_rows``: range-partition on the keys so a large
    group spreads over many partitions, sum within each partition with a
    window (bounded by the partition), and add the totals of the earlier
    partitions of the group -- a table of partitions x groups rows.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    keys = _cols([*groups, *order_by])
    ranged = reliable_checkpoint(
        df.repartitionByRange(n, *keys).withColumn("_arbor_part", F.spark_partition_id())
    )
    inside = Window.partitionBy("_arbor_part", *groups).orderBy(*_cols(order_by)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_arbor_local", F.sum(value).over(inside))
    totals = ranged.groupBy("_arbor_part", *groups).agg(F.sum(value).alias("_arbor_t"))
    before = Window.partitionBy(*groups).orderBy("_arbor_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_arbor_part", *groups, F.coalesce(F.sum("_arbor_t").over(before), F.lit(0)).alias("_arbor_offset")
    )
    # One row per non-empty (partition, group): bounded by partitions x groups.
    joined = local.join(offsets, ["_arbor_part", *groups])
    return joined.withColumn(name, F.col("_arbor_local") + F.col("_arbor_offset")).drop(
        "_arbor_part", "_arbor_local", "_arbor_offset"
    )
