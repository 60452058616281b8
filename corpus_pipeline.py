"""From raw documents to training tokens, in four stages.

1. ``toxicity`` leaves out documents that resemble labelled toxic ones.
2. ``near_duplicates`` keeps one document of each group of near copies.
3. ``mixing`` repeats and thins out documents so that sources reach their weights.
4. ``encoding`` turns texts into byte-level BPE tokens.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last keep the columns of ``documents``.  ``run`` stores what each stage returns,
so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm import bpe, mixing, near_duplicates, toxicity
from arbor.session import job_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids and their number in place of the text."""
    ids = bpe.encode(F.col("text"), bpe.load_rank_file(spark))
    return docs.withColumn("ids", ids).withColumn("n_tokens", F.size("ids").cast("long")).drop("text", "n_chars")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = job_dir(spark, f"pipeline-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
