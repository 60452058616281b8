"""Readers of the two line formats: headerless numeric CSV and ranking text.

Both take a line table ``(id, source_file, line_no, line)`` -- the form
``spark.read.text`` plus ``_metadata.file_path`` gives, or the stored line
tables -- and split it into parsed rows and quarantined lines.  Every line
lands in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.functions import parsing as P
from arbor.session import reliable_checkpoint


def _checked_dense(lines: DataFrame) -> DataFrame:
    fields = P.dense_fields(F.col("line"))
    return lines.withColumn("_fields", fields).withColumn("reason", P.dense_reason(F.col("_fields")))


def scan_numeric_csv(lines: DataFrame, id_col: str = "line_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid numeric CSV lines as ``(id, label float, features array<float>)``.

    A line is valid with exactly 29 fields, a decimal label, and features
    that are decimals, empty or ``nan``; empty and ``nan`` become null.
    Columns named in ``keep`` are passed through.
    """
    checked = _checked_dense(lines).where(F.col("reason").isNull())
    values = P.dense_values(F.col("_fields"))
    return checked.select(
        id_col,
        *keep,
        F.get(values, 0).alias("label"),
        F.slice(values, 2, P.DENSE_WIDTH - 1).alias("features"),
    )


def scan_numeric_csv_fields(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Valid numeric CSV lines with all 29 values, for callers that pick the label themselves."""
    checked = _checked_dense(lines).where(F.col("reason").isNull())
    return checked.select(id_col, P.dense_values(F.col("_fields")).alias("values"))


def quarantine_numeric_csv(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Invalid numeric CSV lines with the first failing check as ``reason``."""
    return (
        _checked_dense(lines)
        .where(F.col("reason").isNotNull())
        .select(id_col, "source_file", "line_no", "reason")
    )


def _checked_rank(lines: DataFrame, n_features: int = P.RANK_FEATURES) -> DataFrame:
    tokens = P.rank_tokens(F.col("line"))
    return lines.withColumn("_tokens", tokens).withColumn("reason", P.rank_reason(F.col("_tokens"), n_features))


def scan_ranking_text(
    lines: DataFrame, id_col: str = "line_id", keep: tuple[str, ...] = (), n_features: int = P.RANK_FEATURES
) -> DataFrame:
    """Valid ranking lines as ``(id, label int, features array<float>)``.

    Keys are ignored and values placed by position, so the query id is
    feature 0.  Values are read as double, then narrowed to float32.
    """
    checked = _checked_rank(lines, n_features).where(F.col("reason").isNull())
    return checked.select(
        id_col,
        *keep,
        P.rank_label(F.col("_tokens")).alias("label"),
        P.rank_features(F.col("_tokens")).alias("features"),
    )


def quarantine_ranking_text(lines: DataFrame, id_col: str = "line_id", n_features: int = P.RANK_FEATURES) -> DataFrame:
    """Invalid ranking lines with the first failing check as ``reason``."""
    return (
        _checked_rank(lines, n_features)
        .where(F.col("reason").isNotNull())
        .select(id_col, "source_file", "line_no", "reason")
    )


# File blocks whose first line numbers are small enough to send to every task (about 15 MB).
BROADCAST_BLOCKS = 100_000


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(source_file, line_no, line)``, with lines numbered from 1.

    Only newlines end a line; carriage returns stay in it.  The text is neither
    sorted nor stored: lines are counted per file block, and the counts before a
    block give the number of its first line.  A gzip file is one block.  Where
    ``path`` holds folders ``source_file=<name>``, the files in one of them are
    the parts of one file, in the order of their names.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    name = F.col("source_file").cast("string") if "source_file" in raw.columns else F.col("_metadata.file_name")
    lines = raw.select(
        name.alias("source_file"), F.col("_metadata.file_path").alias("_part"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    block = ["source_file", "_part", "_start"]
    before = Window.partitionBy("source_file").orderBy("_part", "_start").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block.
    counts = reliable_checkpoint(lines.groupBy(*block).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")))
    firsts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if counts.count() <= BROADCAST_BLOCKS:
        firsts = F.broadcast(firsts)
    place = F.col("_id") - F.col("_first")
    # Both passes see the same blocks unless the cluster changes its size in between, which moves their bounds.
    moved = F.raise_error(F.lit("file blocks changed while lines were numbered; run the job again")).cast("long")
    line_no = F.when((place >= 0) & (place < F.col("_n")), F.col("_before") + place + 1).otherwise(moved)
    return lines.join(firsts, block, "left").select("source_file", line_no.alias("line_no"), "line")
