"""CSV files with a header line, read in parallel with each row's file and line.

``spark.read.csv`` parses in parallel but forgets where a row came from.
Here the files are read as text lines (``_metadata.file_name`` plus a
distributed line numbering), the header line of every file is dropped, and
each record is parsed with ``from_csv`` under a declared schema -- no type
inference pass, RFC 4180 quoting (a doubled quote escapes a quote), empty
fields as nulls, and leading or trailing spaces kept as data.

A quoted field may hold newlines.  Such a record starts at a line with an odd
number of quotes and ends at the next such line, so only these few lines are
looked at to find it; files without them are parsed line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.operators.rows import number_file_rows
from arbor.session import reliable_checkpoint
from arbor.sources.lines import read_line_files

# The nine data columns of a flight CSV file, in file order.
FLIGHT_CSV_SCHEMA = (
    "month string, day_of_month string, day_of_week string, dep_time int, unique_carrier string, "
    "origin string, dest string, distance int, dep_delayed_15min string"
)

CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
    "multiLine": "true",
}


def _records(lines: DataFrame) -> DataFrame:
    """``(source_file, line_no, line)`` with the lines of each record joined and records numbered from 1."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    odd = reliable_checkpoint(lines.where(quotes % 2 == 1).select("source_file", "line_no"))
    if odd.isEmpty():
        return lines
    ends = number_file_rows(odd, "line_no", partition_by=["source_file"], name="_place")
    spans = ends.groupBy("source_file", F.floor(F.col("_place") / 2).alias("_pair")).agg(
        F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))  # a quote that is never closed spans one line
    inside = spans.select("source_file", "_first", F.explode(F.sequence("_first", "_last")).alias("line_no"))
    marked = lines.join(inside, ["source_file", "line_no"], "left")
    single = marked.where(F.col("_first").isNull()).select("source_file", "line_no", "line")
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))  # the lines of one record
    joined = marked.where(F.col("_first").isNotNull()).groupBy("source_file", F.col("_first").alias("line_no")).agg(
        F.array_join(F.transform(ordered, lambda l: l["line"]), "\n").alias("line"))
    numbered = number_file_rows(single.unionByName(joined), "line_no", partition_by=["source_file"], name="_place")
    return numbered.select("source_file", (F.col("_place") + 1).alias("line_no"), "line")


def read_header_csv(spark: SparkSession, path: str, schema: str = FLIGHT_CSV_SCHEMA) -> DataFrame:
    """Rows of the CSV files under ``path``: ``source_file``, ``line_no`` (1-based record,
    the header not counted) and the columns of ``schema``."""
    data = _records(read_line_files(spark, path)).where(F.col("line_no") > 1)
    parsed = data.select(
        "source_file",
        (F.col("line_no") - 1).cast("long").alias("line_no"),
        F.from_csv(F.col("line"), schema, CSV_OPTIONS).alias("_row"),
    )
    return parsed.select("source_file", "line_no", "_row.*")
