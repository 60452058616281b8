"""Preparation of all training datasets straight from folders of source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.plans import prepare as PR
from arbor.plans.archives import archive_ranking_rows
from arbor.session import output_dir, reliable_checkpoint
from arbor.sources import lines as L
from arbor.sources.csv_files import read_header_csv

PREPARED_SCHEMA = (
    "dataset string, split string, row_id long, source_file string, line_no long, label double, "
    "features array<float>, indicator_ids array<int>"
)


def prepare_from_files(
    spark: SparkSession,
    dense: str | None = None,
    ranking: str | None = None,
    archives: str | None = None,
    flights: str | None = None,
    n_train: int = PR.DENSE_TRAIN_ROWS,
    n_test: int = PR.DENSE_TEST_ROWS,
    n_train_flights: int = PR.CATEGORICAL_TRAIN_ROWS,
    out_dir: str | None = None,
) -> DataFrame:
    """Prepare each dataset whose folder is given and return all prepared rows as written.

    ``dense`` holds numeric CSV, gzipped or not, ``ranking`` and ``archives``
    ranking text, loose and as ``.tar.gz`` shards, ``flights`` CSV with a header.
    Each prepared table is written to ``<out_dir>/<dataset>``, partitioned by
    split; invalid lines, unsafe members and unreadable archives go to
    ``<out_dir>/quarantine_<dataset>`` with the reason.  ``source_file`` is the
    path for archives.  Rows are ordered by file name and line, in whatever
    order the files are found.
    """
    folder = output_dir(spark, out_dir, "prepare_from_files")
    place = ("source_file", "line_no")
    tables: dict[str, DataFrame] = {}
    if dense:
        lines = L.read_line_files(spark, dense).withColumn("line_id", F.col("line_no"))
        L.quarantine_numeric_csv(lines).drop("line_id").write.parquet(f"{folder}/quarantine_dense")
        tables["dense"] = PR.dense_rows(lines, n_train, n_test, keep=place)
    if ranking:
        lines = L.read_line_files(spark, ranking).withColumn("line_id", F.col("line_no"))
        L.quarantine_ranking_text(lines).drop("line_id").write.parquet(f"{folder}/quarantine_ranking")
        tables["ranking"] = PR.ranking_rows(lines, keep=place)
    if archives:
        shards = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(archives).select(
            F.xxhash64("path").alias("archive_id"), "path", "content")
        tables["ranking_archives"] = archive_ranking_rows(shards, f"{folder}/quarantine_ranking_archives").withColumn(
            "source_file", F.col("path"))
    if flights:
        rows = reliable_checkpoint(read_header_csv(spark, flights))
        prepared = PR.categorical_rows(rows.withColumn("flight_id", F.col("line_no")), n_train_flights, keep=place)
        prepared.vocabulary.write.parquet(f"{folder}/vocabulary")
        tables["categorical"] = prepared.rows.withColumn(
            "features", F.array(F.col("dep_time").cast("float"), F.col("distance").cast("float")))
    out = spark.createDataFrame([], PREPARED_SCHEMA)
    for dataset, table in tables.items():
        ids = F.col("indicator_ids") if dataset == "categorical" else F.lit(None)
        columns = [c.split()[0] for c in PREPARED_SCHEMA.split(", ")]
        typed = table.select(
            F.lit(dataset).alias("dataset"), "split", F.col("row_id").cast("long").alias("row_id"), "source_file",
            F.col("line_no").cast("long").alias("line_no"), F.col("label").cast("double").alias("label"), "features",
            ids.cast("array<int>").alias("indicator_ids"))
        typed.write.partitionBy("split").parquet(f"{folder}/{dataset}")
        out = out.unionByName(spark.read.schema(PREPARED_SCHEMA).parquet(f"{folder}/{dataset}").select(*columns))
    return out
