"""Import of model dump files into the model and node tables that scoring reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.session import output_dir
from arbor.sources.model_dumps import read_model_dumps


def import_model_dumps(spark: SparkSession, files: DataFrame, models: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Restore every model of ``files`` and return its nodes as written.

    ``files`` holds ``(model_id, content)``, one dump file per model, and
    ``models`` the rows of the model table that belong to them: a dump tells
    neither the dataset nor the base score.  Both tables are written to
    ``out_dir`` in the layout that the scoring jobs read.
    """
    folder = output_dir(spark, out_dir, "import_model_dumps")
    per_round = F.when(F.col("objective") == "multiclass", F.col("n_classes")).otherwise(1)
    described = files.join(models.select("model_id", per_round.alias("trees_per_round"), F.lit(None).alias("feature_names")), "model_id")
    read_model_dumps(spark, described).write.parquet(f"{folder}/ensemble_nodes.parquet")
    nodes = spark.read.parquet(f"{folder}/ensemble_nodes.parquet")
    n_trees = nodes.groupBy("model_id").agg(F.count_distinct("tree_id").cast("int").alias("n_trees"))
    models.drop("n_trees").join(n_trees, "model_id").select(*models.columns).write.parquet(f"{folder}/ensemble_models.parquet")
    return nodes
