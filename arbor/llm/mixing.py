"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words from its weight.  A document of a
source is expected target / size times in the mix.  Those expected copies are
summed up over the documents of the source in a fixed order, one random offset
is added, and a document enters the mix once for each whole number its step
crosses.  No document appears more often than its expectation rounded up, and each
appears as often as expected on average.  The order runs through documents by
length, so that every length is taken at the same rate.

The running sums need no sorted pass over a source: documents are counted by
length class and hash cell, classes and cells get their offset from the counts
before them, and only within a cell are documents numbered.

A null text has no words; null is a source of its own, after all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.session import read_table, reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3.0
CELL_BITS = 10
LENGTH_CLASSES = 8


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """Words wanted of each source: (source, source_size, target).

    ``sizes`` has source and size.  Sources in code-point order, null last,
    take the weights in turn and share the total of all sizes.  A target stops
    at ``most`` times its source's size; what is over goes to the others by
    weight.  Sources fill up in the order of the share at which they do.
    """
    everything = Window.orderBy(F.col("source").isNull(), "source")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    place = F.row_number().over(everything) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = totals.withColumn("weight", turn).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    share = (
        (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    )
    shares = weighed.withColumn("share", share).withColumn("full", F.col("share") * F.col("weight") >= F.col("cap"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), "share"))).over(whole)["share"]
    return shares.withColumn("level", level).select(
        "source", "source_size", "source_rows",
        F.when(F.col("full"), F.col("cap")).otherwise(F.col("level") * F.col("weight")).alias("target"),
    )


def take_copies(rows: DataFrame, key: str, size: Column, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
                most: float = MOST_COPIES) -> DataFrame:
    """Add source_size, target and copies to rows that have a source.

    ``size`` gives a row's words, ``copies`` says how often it enters the mix.
    The choice depends on the data and ``seed`` only.  ``key`` tells rows apart;
    rows that repeat it are interchangeable.  Columns of the added names are
    replaced.
    """
    rows = rows.drop("source_size", "target", "copies")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    celled = rows.select(  # the row's own columns are kept apart from those used here
        F.struct(*columns).alias("_row"), "source", F.col(key).alias("_key"), size.alias("_size"),
        F.xxhash64(key, F.lit(seed)).alias("_hash"),
        F.when(F.col("source").isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), "source")).alias("_source"),
    ).withColumns({
        "_class": F.floor(F.log2(F.col("_size") + 1) * LENGTH_CLASSES).cast("int"),
        "_cell": F.pmod("_hash", F.lit(1 << CELL_BITS)).cast("int"),
    })
    cell = ["_source", "_class", "_cell"]
    counts = celled.groupBy("source", *cell).agg(F.count("*").alias("_rows"), F.sum("_size").alias("size"))
    earlier = (Window.unboundedPreceding, -1)
    in_class = Window.partitionBy("_source", "_class").orderBy("_cell").rowsBetween(*earlier)
    in_source = Window.partitionBy("_source").orderBy("_class").rowsBetween(*earlier)
    classes = counts.groupBy("source", "_source", "_class").agg(
        F.sum("_rows").alias("_rows"), F.sum("size").alias("size"))
    targets = source_targets(classes.select("source", "size"), weights, most)
    plan = (
        classes.withColumn("_class_before", F.coalesce(F.sum("_rows").over(in_source), F.lit(0)))
        .select("source", "_source", "_class", "_class_before").alias("c")
        .join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select(
            "_source", "_class", "_class_before", "source_size", "target",
            F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_expected"),
        )
    )
    starts = counts.select(
        *cell, F.coalesce(F.sum("_rows").over(in_class), F.lit(0)).alias("_cell_before")
    ).join(plan, ["_source", "_class"])
    number = F.row_number().over(Window.partitionBy(*cell).orderBy("_hash", "_key"))
    placed = celled.withColumn("_number", number).join(starts, cell).withColumn(
        "_place", F.col("_class_before") + F.col("_cell_before") + F.col("_number"))
    offset = F.pmod(F.xxhash64("_source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))

    reached = [F.floor(row * F.col("_expected") + offset) for row in (F.col("_place"), F.col("_place") - 1)]
    return placed.select("_row.*", "source_size", "target", (reached[0] - reached[1]).cast("int").alias("copies"))


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, text, source, ...), each as often as it is taken."""
    taken = take_copies(docs, "doc_id", word_count(F.col("text")), seed)
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document.

    Returns doc_id, size, source_size, target (its source's) and taken (words,
    repeats counted).
    """
    docs = read_table(spark, tables_dir, "documents")
    sized = reliable_checkpoint(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return take_copies(sized, "doc_id", F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
