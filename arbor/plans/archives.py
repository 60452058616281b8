"""Jobs over ranking shards delivered as ``.tar.gz`` archives.

``scan_archive_lines`` turns shards into numbered member lines,
``archive_member_inventory`` lists every tar entry, and
``prepare_ranking_archives`` prepares the ranking data straight from the
shards, as ``prepare_ranking`` does from loose files.  Unsafe member paths
and unreadable archives are quarantined with the reason, never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.rows import number_file_rows
from arbor.session import output_dir, read_table, reliable_checkpoint
from arbor.sources import archives as A
from arbor.sources import lines as L

RANKING_MEMBERS = ("train.txt", "vali.txt", "test.txt")  # kind 0, 1, 2


def scan_archive_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numbered lines of the safe regular members of every readable archive.

    Writes the quarantine (unsafe members, unreadable archives, with the
    reason) under ``out_dir`` and returns ``(archive_id, member, line_no, line)``.
    """
    archives = read_table(spark, base_dir, "rank_archives")
    folder = output_dir(spark, out_dir, "scan_archive_lines")
    A.quarantine(A.read_entries(archives)).write.parquet(f"{folder}/quarantine")
    return A.member_lines(archives)


def archive_member_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry of every archive: kind, stored size, line count and safety;
    an unreadable archive is one 'broken' row with its length."""
    return A.inventory(A.read_entries(read_table(spark, base_dir, "rank_archives")))


def archive_ranking_rows(archives: DataFrame, quarantine_dir: str) -> DataFrame:
    """The ranking lines of ``(archive_id, path, content)`` rows as a prepared table.

    train.txt and vali.txt lines form 'train', test.txt lines 'test'; within
    a split rows are numbered by kind (train before vali), archive path,
    member and line.  Unsafe members, unreadable archives and invalid lines are
    written under ``quarantine_dir`` with the reason.
    """
    A.quarantine(A.read_entries(archives)).write.parquet(f"{quarantine_dir}/quarantine_archives")
    base = F.element_at(F.split(F.col("member"), "/"), -1)
    kind = F.when(base == RANKING_MEMBERS[0], 0).when(base == RANKING_MEMBERS[1], 1).when(base == RANKING_MEMBERS[2], 2)
    lines = A.member_lines(archives, keep=("path",)).withColumn("_kind", kind).where(F.col("_kind").isNotNull())
    lines = reliable_checkpoint(lines.withColumn("source_file", F.col("member")))  # each shard is read once
    L.quarantine_ranking_text(lines, id_col="archive_id").write.parquet(f"{quarantine_dir}/quarantine_lines")
    parsed = L.scan_ranking_text(lines, id_col="archive_id", keep=("member", "line_no", "path", "_kind"))
    split = F.when(F.col("_kind") < 2, F.lit("train")).otherwise(F.lit("test"))
    return number_file_rows(
        parsed.withColumn("split", split), "archive_id", partition_by=["split"], files=["_kind", "path", "member"]
    ).withColumn("label", F.col("label").cast("double"))


def prepare_ranking_archives(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranking prepared table read straight from the shards.

    See ``archive_ranking_rows``; the prepared table is written partitioned by
    split and returned as written.
    """
    folder = output_dir(spark, out_dir, "prepare_ranking_archives")
    columns = ["archive_id", "member", "line_no", "split", "row_id", "features", "label"]
    prepared = archive_ranking_rows(read_table(spark, base_dir, "rank_archives"), folder).select(*columns)
    prepared.write.partitionBy("split").parquet(f"{folder}/prepared")
    return spark.read.schema(prepared.schema).parquet(f"{folder}/prepared").select(*columns)
