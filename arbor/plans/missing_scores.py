"""Keeps a score table complete: scores only the rows that a model has no usable score for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.encoding import binarize_label
from arbor.plans.models import AIRLINE_DATASET, DENSE_DATASET, RANKING_DATASET, ModelTables, clean_models, score_flights, score_with_tables
from arbor.session import output_dir, read_table, reliable_checkpoint
from arbor.sources import lines as L

CLASSIFIERS = ("binary", "multiclass")


def _usable(scores: DataFrame, models: DataFrame) -> DataFrame:
    """``(model_id, row_ref)`` with a complete score; the label doesn't matter."""
    width = F.when(F.col("objective") == "binary", 1).otherwise(F.col("n_classes"))
    complete = (F.size("probs") == width) & F.forall("probs", lambda p: p.isNotNull() & ~F.isnan(p))
    return scores.join(models.select("model_id", "objective", "n_classes"), "model_id").where(
        F.col("probs").isNotNull() & complete).select("model_id", "row_ref")


def missing_scores(spark: SparkSession, base_dir: str, scores: DataFrame) -> DataFrame:
    """``(model_id, row_ref, label, probs)`` for every classifier and row without a usable score in ``scores``.

    The table is joined once per dataset: a row comes with the models that have
    scored it, and rows that all models have scored are never scored again.
    """
    tables = ModelTables.read(spark, base_dir)
    usable = _usable(scores, tables.models)

    def lacking(rows: DataFrame, dataset: str) -> DataFrame:
        ids = [m["model_id"] for m in clean_models(tables, dataset, CLASSIFIERS)]
        scored = usable.where(F.col("model_id").isin(ids)).groupBy("row_ref").agg(F.collect_set("model_id").alias("scored_by"))
        none = F.array().cast("array<bigint>")
        return rows.join(scored, "row_ref", "left").withColumn("scored_by", F.coalesce("scored_by", none)).where(
            F.size("scored_by") < len(ids))

    keep = ("label", "scored_by")
    dense = L.scan_numeric_csv(read_table(spark, base_dir, "collider_lines")).withColumnRenamed("line_id", "row_ref")
    ranking = L.scan_ranking_text(read_table(spark, base_dir, "rank_lines")).withColumnRenamed("line_id", "row_ref")
    flights = read_table(spark, base_dir, "flights").withColumn("row_ref", F.col("flight_id")).withColumn(
        "label", binarize_label(F.col("dep_delayed_15min")))
    parts = [
        score_with_tables(tables, lacking(rows.withColumn("label", F.col("label").cast("int")), dataset), dataset, CLASSIFIERS, keep)
        .withColumnRenamed("scores", "probs") for rows, dataset in ((dense, DENSE_DATASET), (ranking, RANKING_DATASET))]
    airline = [m["model_id"] for m in clean_models(tables, AIRLINE_DATASET, CLASSIFIERS)]
    parts.append(score_flights(tables, lacking(flights, AIRLINE_DATASET), airline, keep).withColumnRenamed(
        "flight_id", "row_ref").withColumn("probs", F.array("probability")))
    columns = ["model_id", "row_ref", "label", "probs"]
    scored = [p.where(~F.array_contains("scored_by", F.col("model_id"))).select(*columns) for p in parts]
    return scored[0].unionByName(scored[1]).unionByName(scored[2])


def append_missing_scores(spark: SparkSession, base_dir: str, scores_path: str) -> DataFrame:
    """Complete the score table at ``scores_path`` and return the appended ``(model_id, row_ref, probs)``.

    Run again, also after a run that was killed, it appends only what is still missing.
    """
    table = spark.read.parquet(scores_path)
    new = reliable_checkpoint(missing_scores(spark, base_dir, table))
    last = table.agg(F.max("score_id")).first()[0]
    rows = new.withColumn("score_id", F.monotonically_increasing_id() + F.lit((-1 if last is None else last) + 1)).withColumn(
        "scored_at", F.current_timestamp().cast(table.schema["scored_at"].dataType))
    rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in table.schema]).write.mode("append").parquet(scores_path)
    return new.select("model_id", "row_ref", "probs")


def score_missing_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete a copy of the table ``scored_rows``, written to ``out_dir``; the appended scores."""
    path = f"{output_dir(spark, out_dir, 'score_missing_rows')}/scored_rows.parquet"
    read_table(spark, base_dir, "scored_rows").write.parquet(path)
    return append_missing_scores(spark, base_dir, path)
