"""Preparation jobs: raw line and flight tables to prepared training tables.

A prepared table has one row per kept input row with ``split`` ('train' or
'test'), ``row_id`` (its position within the split, by file order),
``features`` and ``label``.  The pure builders (``dense_rows``,
``ranking_rows``, ``categorical_rows``) only declare the plan; the jobs of the
same name without the suffix also write the outputs a production run keeps:
the quarantine of rejected lines, the prepared table partitioned by split and
the small side tables (class count, vocabulary).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators import encoding as E
from arbor.operators.rows import append_rows, number_file_rows, positional_split
from arbor.session import output_dir, read_table
from arbor.sources import lines as L

DENSE_TRAIN_ROWS = 1_000_000
DENSE_TEST_ROWS = 500_000
CATEGORICAL_TRAIN_ROWS = 1_000_000


# ---------------------------------------------------------------- dense rows


def dense_rows(
    lines: DataFrame, n_train: int = DENSE_TRAIN_ROWS, n_test: int = DENSE_TEST_ROWS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Valid numeric CSV lines numbered in file order and split by position.

    ``row_id < n_train`` is train, the next ``n_test`` rows are test, later
    rows are dropped.  Invalid lines get no row and no position.  ``keep`` may
    name ``source_file`` and ``line_no``.
    """
    parsed = L.scan_numeric_csv(lines, keep=("source_file", "line_no"))
    return positional_split(parsed, n_train, n_test, "line_id").select(
        "line_id", "row_id", "split", "features", F.col("label").cast("double").alias("label"), *keep
    )


def prepared_dense(spark: SparkSession, base_dir: str, **kw) -> DataFrame:
    return dense_rows(read_table(spark, base_dir, "collider_lines"), **kw)


@dataclass
class PreparedOutputs:
    """Where a preparation job wrote its tables."""

    root: str
    prepared: str
    quarantine: str
    side: str


def _outputs(spark: SparkSession, job: str, out_dir: str | None, side: str) -> PreparedOutputs:
    root = output_dir(spark, out_dir, job)
    return PreparedOutputs(root, f"{root}/prepared", f"{root}/quarantine", f"{root}/{side}")


def prepare_dense(
    spark: SparkSession,
    base_dir: str,
    n_train: int = DENSE_TRAIN_ROWS,
    n_test: int = DENSE_TEST_ROWS,
    out_dir: str | None = None,
) -> DataFrame:
    """Prepare the dense numeric data and write its outputs.

    Writes the quarantined lines (file, line number, reason), the prepared
    table partitioned by split and the class count of the train rows, then
    returns the prepared table as written.
    """
    lines = read_table(spark, base_dir, "collider_lines")
    out = _outputs(spark, "prepare_dense", out_dir, "class_count")
    L.quarantine_numeric_csv(lines).write.mode("overwrite").parquet(out.quarantine)
    rows = dense_rows(lines, n_train, n_test)
    rows.write.mode("overwrite").partitionBy("split").parquet(out.prepared)
    prepared = spark.read.schema(rows.schema).parquet(out.prepared)
    (
        prepared.where(F.col("split") == "train")
        .agg(F.count_distinct("label").alias("n_classes"))
        .write.mode("overwrite")
        .parquet(out.side)
    )
    return prepared.select("line_id", "row_id", "split", "features", "label")


# -------------------------------------------------------------- ranking rows


def _rank_kind() -> F.Column:
    name = F.col("source_file")
    return (
        F.when(name.startswith("train-"), F.lit(0))
        .when(name.startswith("vali-"), F.lit(1))
        .when(name.startswith("test-"), F.lit(2))
    )


def ranking_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid ranking lines as a prepared table: train and vali files form 'train',
    test files 'test'; positions by kind (train before vali), file, line."""
    parsed = L.scan_ranking_text(lines, keep=("source_file", "line_no"))
    tagged = parsed.withColumn("_kind", _rank_kind()).where(F.col("_kind").isNotNull())
    tagged = tagged.withColumn(
        "split", F.when(F.col("_kind") < 2, F.lit("train")).otherwise(F.lit("test"))
    )
    numbered = number_file_rows(tagged, "line_id", partition_by=["split"], files=["_kind", "source_file"])
    return numbered.select(
        "line_id",
        "split",
        "row_id",
        "features",
        F.col("label").cast("double").alias("label"),
        F.when(F.col("_kind") == 1, F.lit("vali")).otherwise(F.lit(None)).alias("_part"),
        *keep,
    )


def prepared_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    return ranking_rows(read_table(spark, base_dir, "rank_lines")).drop("_part")


def prepare_ranking(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare the ranking data and write the quarantine and the prepared table."""
    lines = read_table(spark, base_dir, "rank_lines")
    out = _outputs(spark, "prepare_ranking", out_dir, "class_count")
    L.quarantine_ranking_text(lines).write.mode("overwrite").parquet(out.quarantine)
    rows = ranking_rows(lines).drop("_part")
    rows.write.mode("overwrite").partitionBy("split").parquet(out.prepared)
    return spark.read.schema(rows.schema).parquet(out.prepared).select("line_id", "split", "row_id", "features", "label")


def append_validation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train-file rows followed by vali-file rows, numbered on from the last train row."""
    parsed = L.scan_ranking_text(read_table(spark, base_dir, "rank_lines"), keep=("source_file", "line_no"))
    kind = _rank_kind()
    train = number_file_rows(parsed.where(kind == 0), "line_id").withColumn("part", F.lit("train"))
    vali = number_file_rows(parsed.where(kind == 1), "line_id").withColumn("part", F.lit("vali"))
    cols = ["line_id", "part", "row_id"]
    return append_rows(train.select(*cols), vali.select(*cols))


# ---------------------------------------------------------- categorical rows


def kept_flights(flights: DataFrame, n_train: int = CATEGORICAL_TRAIN_ROWS) -> DataFrame:
    """The first ``n_train`` train-file flights by file position and all test-file flights,
    with ``split`` and ``row_id`` (position within the split)."""
    name = F.col("source_file")
    tagged = flights.withColumn(
        "split",
        F.when(name.startswith("train-"), F.lit("train")).when(name.startswith("test-"), F.lit("test")),
    ).where(F.col("split").isNotNull())
    return number_file_rows(
        tagged, "flight_id", partition_by=["split"],
        keep=lambda position: (F.col("split") == "test") | (position < F.lit(n_train)),
    )


@dataclass
class CategoricalTable:
    """A prepared flight table with its vocabulary."""

    rows: DataFrame
    vocabulary: DataFrame
    vocabulary_size: int


def categorical_rows(
    flights: DataFrame, n_train: int = CATEGORICAL_TRAIN_ROWS, keep: tuple[str, ...] = ()
) -> CategoricalTable:
    """One-hot prepared flights: vocabulary over kept train rows plus all test rows."""
    from arbor.session import reliable_checkpoint

    kept = reliable_checkpoint(kept_flights(flights, n_train))
    vocabulary = E.build_vocabulary(kept)
    size = vocabulary.count()
    encoded = E.one_hot_ids(kept, vocabulary)
    rows = encoded.select(
        "flight_id",
        "split",
        "row_id",
        E.binarize_label(F.col("dep_delayed_15min")).alias("label"),
        "dep_time",
        "distance",
        "indicator_ids",
        *keep,
    )
    return CategoricalTable(rows, vocabulary, size)


def prepared_categorical(spark: SparkSession, base_dir: str, n_train: int = CATEGORICAL_TRAIN_ROWS) -> CategoricalTable:
    return categorical_rows(read_table(spark, base_dir, "flights"), n_train)


def prepare_categorical(
    spark: SparkSession, base_dir: str, n_train: int = CATEGORICAL_TRAIN_ROWS, out_dir: str | None = None
) -> DataFrame:
    """Prepare the flight data: write the vocabulary with indicator names and the
    prepared table partitioned by split, and return the prepared table."""
    table = prepared_categorical(spark, base_dir, n_train)
    out = _outputs(spark, "prepare_categorical", out_dir, "vocabulary")
    table.vocabulary.write.mode("overwrite").parquet(out.side)
    table.rows.write.mode("overwrite").partitionBy("split").parquet(out.prepared)
    return spark.read.schema(table.rows.schema).parquet(out.prepared).select(
        "flight_id", "split", "row_id", "label", "dep_time", "distance", "indicator_ids"
    )
