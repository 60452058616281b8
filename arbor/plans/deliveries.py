"""A prepared flight table that grows by deliveries while its indicators keep their numbers.

Each delivery is one source file.  It first adds the category values that the
vocabulary lacks, numbered on from the largest id, and then its encoded rows.
Both are written as pieces that count only once they are complete, and no
piece is changed later: a model trained on an earlier state can score any later
one, and a delivery that was killed is simply made again.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators import encoding as E
from arbor.session import list_written, output_dir, read_table

ROW_SCHEMA = "flight_id long, split string, label int, dep_time int, distance int, indicator_ids array<int>"
VOCABULARY_SCHEMA = "column_name string, value string, indicator_id int, indicator_name string"


def _pieces(spark: SparkSession, folder: str, prefix: str, schema: str) -> DataFrame:
    paths = list_written(spark, folder, prefix)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def delivered_flights(spark: SparkSession, folder: str) -> DataFrame:
    """All rows delivered to ``folder`` so far."""
    return _pieces(spark, folder, "rows-", ROW_SCHEMA)


def delivered_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The category values of all deliveries with their indicator ids."""
    return _pieces(spark, folder, "vocabulary-", VOCABULARY_SCHEMA)


def deliver_flights(spark: SparkSession, flights: DataFrame, name: str, folder: str) -> bool:
    """Add the flights of source file ``name``; False if ``folder`` has them already."""
    rows_piece = f"rows-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    if list_written(spark, folder, rows_piece):
        return False
    known = delivered_vocabulary(spark, folder)
    last = known.agg(F.max("indicator_id")).first()[0]
    values = E.category_values(flights.select(*E.FLIGHT_CATEGORIES)).select("column_name", "value").distinct()
    new = values.join(known, ["column_name", "value"], "left_anti")
    numbered = E.build_vocabulary_ids(new, last=-1 if last is None else last)
    if not numbered.isEmpty():
        numbered.write.parquet(f"{folder}/vocabulary-{uuid.uuid4().hex[:12]}")
    encoded = E.one_hot_ids(flights, delivered_vocabulary(spark, folder))
    encoded.select(
        "flight_id", F.when(F.lit(name).startswith("train-"), "train").otherwise("test").alias("split"),
        E.binarize_label(F.col("dep_delayed_15min")).alias("label"), "dep_time", "distance",
        F.sort_array("indicator_ids").alias("indicator_ids"),
    ).write.parquet(f"{folder}/{rows_piece}-{uuid.uuid4().hex[:12]}")
    return True


def extend_prepared_flights(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deliver the train files and then the test files of ``flights``, each by name, and the first one twice."""
    folder = output_dir(spark, out_dir, "extend_prepared_flights")
    flights = read_table(spark, base_dir, "flights")
    kind = F.when(F.col("source_file").startswith("train-"), 0).when(F.col("source_file").startswith("test-"), 1)
    files = flights.select(kind.alias("kind"), "source_file").where("kind IS NOT NULL").distinct().orderBy("kind", "source_file")
    names = [row["source_file"] for row in files.collect()]  # one name a delivery
    for name in [*names[:1], *names]:
        deliver_flights(spark, flights.where(F.col("source_file") == name), name, folder)
    return delivered_flights(spark, folder)
