"""Structured Streaming versions of the line, scoring, evaluation and timing jobs.

Every job reads a folder as it fills (``readStream`` over parquet or binary
files), keeps its progress and state in a checkpoint folder, and writes
sinks that a restart from that checkpoint never duplicates:

* ``foreachBatch`` sinks write each micro-batch to a ``batch_id=<n>``
  partition with overwrite, so a batch replayed after a failure replaces its
  own output instead of adding to it; a job with several sinks marks a batch once all
  of them hold it, and readers pass over batches without the mark;
* the scoring stream uses the exactly-once parquet file sink;
* running totals (log loss) live in Spark's checkpointed state store and are
  emitted per batch in update mode; the latest emitted row per key is the
  current total.

Readers: ``read_batches`` drops the batch partition column of a
``foreachBatch`` sink, ``latest_per_key`` takes the newest emitted totals.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arbor.operators.metrics import clipped_log_term, usable_scores
from arbor.session import ship_package
from arbor.sources import archives as A
from arbor.sources import lines as L

DAY_SECONDS = 24 * 3600


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _overwrite_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str, keep_batch: bool = False) -> DataFrame:
    """All rows of a ``foreachBatch`` sink; empty with ``schema`` before the first batch."""
    try:
        rows = spark.read.parquet(folder)
        return rows if keep_batch else rows.drop("batch_id")
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest ``batch_id`` per key: the current value of running totals."""
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return updates.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n", "batch_id")


# ------------------------------------------------------------ numeric lines


PARSED_SCHEMAS = {
    "parsed": "line_id long, label float, features array<float>",
    "quarantine": "line_id long, source_file string, line_no long, reason string",
}


def parse_collider_lines(
    lines: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True,
    after_write: Callable[[str, int], None] | None = None,
) -> StreamingQuery:
    """Parse numeric CSV lines as they arrive: valid lines to ``<sink>/parsed``,
    invalid ones with the reason to ``<sink>/quarantine``; every line lands
    in exactly one sink exactly once.  Read them with ``parsed_lines``.

    ``after_write(sink, batch_id)`` is called when a sink holds a batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for sink, rows in (("parsed", L.scan_numeric_csv(batch)), ("quarantine", L.quarantine_numeric_csv(batch))):
                _overwrite_batch(rows, f"{sink_dir}/{sink}", batch_id)
                if after_write:
                    after_write(sink, batch_id)
            _overwrite_batch(batch.sparkSession.range(1), f"{sink_dir}/complete", batch_id)
        finally:
            batch.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def parsed_lines(spark: SparkSession, sink_dir: str, sink: str = "parsed") -> DataFrame:
    """The rows of ``parsed`` or ``quarantine`` from batches that both sinks hold."""
    complete = read_batches(spark, f"{sink_dir}/complete", "id long, batch_id int", keep_batch=True)
    rows = read_batches(spark, f"{sink_dir}/{sink}", PARSED_SCHEMAS[sink] + ", batch_id int", keep_batch=True)
    return rows.join(F.broadcast(complete.select("batch_id")), "batch_id", "left_semi").drop("batch_id")  # one row a batch


# ----------------------------------------------------------------- scoring


def score_flight_stream(
    flights: DataFrame, tables, model_id: int, sink_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score arriving flights with one imported airline model; the model is
    read and broadcast once, when the query starts.

    The flights of a batch are dealt out first: a file that arrives is often one
    task, and walking the trees takes far longer than reading it.
    """
    from arbor.plans.models import score_flights

    dealt = flights.repartition(flights.sparkSession.sparkContext.defaultParallelism, "flight_id")
    scored = score_flights(tables, dealt, [model_id])
    writer = scored.writeStream.format("parquet").option("path", sink_dir).outputMode("append")
    return _start(writer, checkpoint, available_now)


# ---------------------------------------------------------------- log loss


def running_log_loss(
    scores: DataFrame, models: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running log loss per model: usable rows, rejected rows and the sum of
    ``-ln(p)`` kept in the state store; updated totals are written per batch."""
    joined = usable_scores(scores.join(models.select("model_id", "objective", "n_classes"), "model_id"))
    ok = F.col("reason").isNull()
    totals = joined.groupBy("model_id").agg(
        F.sum(F.when(ok, 1).otherwise(0)).cast("long").alias("n_rows"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("long").alias("n_rejected"),
        F.sum(F.when(ok, clipped_log_term(F.col("p_true")))).alias("sum_loss"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, sink_dir, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now)


def log_loss_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """``(model_id, n_rows, n_rejected, log_loss)`` from the latest running totals."""
    updates = read_batches(
        spark, sink_dir, "model_id long, n_rows long, n_rejected long, sum_loss double, batch_id long", keep_batch=True
    )
    latest = latest_per_key(updates, ["model_id"])
    return latest.select(
        "model_id", "n_rows", "n_rejected",
        F.when(F.col("n_rows") > 0, F.col("sum_loss") / F.col("n_rows")).alias("log_loss"),
    )


# ----------------------------------------------------------- timing windows


def timing_windows(
    runs: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Daily run counts and mean times per script, dataset and phase.

    The log arrives in ``received_at`` order.  Copies of a run (same
    ``run_id``, delivered again at the same time) are dropped by
    ``dropDuplicatesWithinWatermark`` on a watermark over ``received_at``.
    A run received 24 hours or more after it was recorded is late: it is
    counted in ``n_late`` and not in the statistics.  Each batch writes its
    partial sums per (day of ``recorded_at``, script, dataset, phase) to
    ``<sink>/partials``, and to ``<sink>/final`` the windows that became final
    or have new late runs.  Read that table with ``final_windows``.
    """
    # The watermark needs a TIMESTAMP column; the log's times carry no zone.
    arrival = runs.withColumn("_arrival", F.col("received_at").cast("timestamp"))
    deduped = arrival.withWatermark("_arrival", "1 hour").dropDuplicatesWithinWatermark(["run_id"])
    lag = F.timestamp_diff("SECOND", F.col("recorded_at"), F.col("received_at"))
    late = lag >= F.lit(DAY_SECONDS)
    usable = ~late & F.col("seconds").isNotNull() & ~F.isnan("seconds")
    flagged = deduped.select(
        F.window("recorded_at", "1 day")["start"].alias("window_start"),
        "script", "dataset", "phase", late.alias("late"), usable.alias("usable"), "seconds", "received_at",
    )
    spark = runs.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        partial = batch.groupBy("window_start", "script", "dataset", "phase").agg(
            F.sum(F.when(~F.col("late"), 1).otherwise(0)).cast("long").alias("n_runs"),
            F.sum(F.when(F.col("late"), 1).otherwise(0)).cast("long").alias("n_late"),
            F.sum(F.when(F.col("usable"), F.col("seconds"))).alias("sum_seconds"),
            F.sum(F.when(F.col("usable"), 1).otherwise(0)).cast("long").alias("n_seconds"),
        )
        _overwrite_batch(partial, f"{sink_dir}/partials", batch_id)
        _finalise_windows(spark, batch, sink_dir, batch_id)
        batch.unpersist()

    return _start(flagged.writeStream.foreachBatch(write), checkpoint, available_now)


def _finalise_windows(spark: SparkSession, batch: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Write the windows that can no longer receive an on-time run to ``<sink>/final``.

    Arrivals come in ``received_at`` order, so after this batch every on-time
    run is recorded later than (latest arrival - 24 h): windows ending by then
    are final.  Final windows that this batch brought late runs are written again.
    The cut-off of each batch is kept in ``<sink>/progress`` so a
    replayed batch writes the same windows again.
    """
    latest = batch.agg(F.max("received_at")).first()[0]
    if latest is None:
        return
    progress = read_batches(spark, f"{sink_dir}/progress", "cutoff timestamp_ntz, batch_id long", keep_batch=True)
    before = progress.where(F.col("batch_id") < batch_id).agg(F.max("cutoff")).first()[0]
    cutoff = spark.range(1).select(
        (F.lit(latest).cast("timestamp_ntz") - F.expr("INTERVAL 24 HOURS")).alias("cutoff")
    )
    _overwrite_batch(cutoff, f"{sink_dir}/progress", batch_id)
    cut = cutoff.first()[0]
    ends = F.col("window_start") + F.expr("INTERVAL 1 DAY")
    newly = (ends <= F.lit(cut)) & (F.lit(before).isNull() | (ends > F.lit(before)))
    partials = read_batches(
        spark, f"{sink_dir}/partials",
        "window_start timestamp_ntz, script string, dataset string, phase string, n_runs long, "
        "n_late long, sum_seconds double, n_seconds long, batch_id long", keep_batch=True,
    ).where(F.col("batch_id") <= batch_id)
    keys = ["window_start", "script", "dataset", "phase"]
    late = batch.where(F.col("late") & (ends <= F.lit(before))).select(*[F.col(c).alias(f"_{c}") for c in keys]).distinct()
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
    changed = partials.where(newly).unionByName(partials.where(ends <= F.lit(before)).join(late, same, "left_semi"))
    _overwrite_batch(_window_totals(changed), f"{sink_dir}/final", batch_id)


def _window_totals(partials: DataFrame) -> DataFrame:
    totals = partials.groupBy("window_start", "script", "dataset", "phase").agg(
        F.sum("n_runs").cast("long").alias("n_runs"),
        F.sum("n_late").cast("long").alias("n_late"),
        F.sum("sum_seconds").alias("sum_seconds"),
        F.sum("n_seconds").alias("n_seconds"),
    )
    return totals.where(F.col("n_runs") > 0).select(
        "window_start", "script", "dataset", "phase", "n_runs", "n_late",
        F.when(F.col("n_seconds") > 0, F.col("sum_seconds") / F.col("n_seconds")).alias("mean_seconds"),
    )


def timing_window_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The windows with counted runs, from all written partial sums."""
    partials = read_batches(
        spark, f"{sink_dir}/partials",
        "window_start timestamp_ntz, script string, dataset string, phase string, n_runs long, "
        "n_late long, sum_seconds double, n_seconds long",
    )
    return _window_totals(partials)


def final_windows(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Windows that no on-time run can change any more, with all late runs so far."""
    written = read_batches(
        spark, f"{sink_dir}/final",
        "window_start timestamp_ntz, script string, dataset string, phase string, n_runs long, "
        "n_late long, mean_seconds double, batch_id int", keep_batch=True,
    )
    return latest_per_key(written, ["window_start", "script", "dataset", "phase"])


# -------------------------------------------------------- ranking archives


def ingest_rank_archives(
    files: DataFrame, sink_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Member lines of ``.tar.gz`` shards landing in a folder (``binaryFile`` stream).

    ``archive_id`` is the number in the file name (``<id>.tar.gz``).  Lines go
    to ``<sink>/lines`` partitioned by archive with dynamic partition
    overwrite, so a file seen twice rewrites its own lines; unsafe members
    and unreadable archives go to ``<sink>/quarantine``.
    """
    ship_package(files.sparkSession)
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    archives = files.select(
        F.regexp_extract(name, r"^(\d+)", 1).cast("long").alias("archive_id"), "path", "content"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        A.member_lines(batch).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "archive_id"
        ).parquet(f"{sink_dir}/lines")
        A.quarantine(A.read_entries(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "archive_id"
        ).parquet(f"{sink_dir}/quarantine")
    return _start(archives.writeStream.foreachBatch(write), checkpoint, available_now)


BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def delivery_counts(expected: DataFrame, found: DataFrame, key: str) -> tuple[int, int, int, int]:
    """How completely a sink holds the rows of ``expected``: rows expected, found, found twice and missing."""
    n_found, n_keys = found.agg(F.count(F.lit(1)), F.count_distinct(key)).first()
    missing = expected.join(found.select(key), key, "left_anti").count()
    return expected.count(), n_found, n_found - n_keys, missing


def ingested_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sink_dir}/lines").select("archive_id", "member", "line_no", "line")
