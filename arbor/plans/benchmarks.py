"""Reports over the benchmark timing log (``bench_runs``).

One row of the log is one timed repetition of a phase (training, test or
train prediction) in a session (one script invocation).  Rows that repeat a
``run_id`` are copies delivered twice and count once.  A session's time for
a phase is the IQR-filtered mean of its runs; the reports aggregate those
robust session times per script, dataset, phase and machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.metrics import iqr_fences, iqr_filtered_mean as _iqr_mean
from arbor.session import output_dir, read_table

SESSION_KEYS = ["session_id", "phase"]
GROUP_KEYS = ["script", "dataset", "phase", "machine"]


def runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The timing log with repeated deliveries of a run removed."""
    return read_table(spark, base_dir, "bench_runs").dropDuplicates(["run_id"])


def _usable(seconds: str = "seconds"):
    return F.col(seconds).isNotNull() & ~F.isnan(seconds)


def session_times(log: DataFrame) -> DataFrame:
    """``(session_id, phase, n, n_kept, mean_seconds)``: the robust time of each session and phase."""
    return _iqr_mean(log.select(*SESSION_KEYS, "seconds", "run_id"), SESSION_KEYS, "seconds", "run_id")


def iqr_filtered_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the run times inside the 1.5-IQR fences per session and phase."""
    return session_times(runs(spark, base_dir))


def _session_attributes(log: DataFrame) -> DataFrame:
    return log.groupBy(*SESSION_KEYS).agg(
        F.first("script").alias("script"),
        F.first("dataset").alias("dataset"),
        F.first("machine").alias("machine"),
        F.first("host").alias("host"),
    )


def benchmark_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Robust mean time per script, dataset, phase and machine, over sessions."""
    log = runs(spark, base_dir)
    sessions = session_times(log).join(_session_attributes(log), SESSION_KEYS)
    return sessions.groupBy(*GROUP_KEYS).agg(
        F.count("mean_seconds").alias("n_sessions"),
        F.avg("mean_seconds").alias("mean_seconds"),
        F.min("mean_seconds").alias("best_seconds"),
        F.sum("n").cast("long").alias("n_runs"),
    )


def timing_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs on or outside the IQR fences of their session and phase (groups of two or more)."""
    log = runs(spark, base_dir).where(_usable())
    fences = iqr_fences(log.select(*SESSION_KEYS, "seconds", "run_id"), SESSION_KEYS, "seconds", "run_id")
    fences = fences.where(F.col("n") > 1)
    joined = log.join(fences, SESSION_KEYS)
    return joined.where((F.col("seconds") <= F.col("lower")) | (F.col("seconds") >= F.col("upper"))).select(
        "run_id", "session_id", "phase", "run_no", "seconds",
        F.col("lower").alias("lower_fence"), F.col("upper").alias("upper_fence"),
    )


def session_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """What ran where per session and phase, how many runs arrived and when."""
    log = runs(spark, base_dir)
    delay = F.timestamp_diff("MICROSECOND", F.col("recorded_at"), F.col("received_at")) / F.lit(1e6)
    return log.groupBy(*SESSION_KEYS).agg(
        F.first("script").alias("script"),
        F.first("dataset").alias("dataset"),
        F.first("machine").alias("machine"),
        F.first("host").alias("host"),
        F.count_distinct("run_id").alias("n_runs"),
        F.sum(F.when(_usable(), 0).otherwise(1)).cast("long").alias("n_missing"),
        F.min("recorded_at").alias("first_at"),
        F.max("recorded_at").alias("last_at"),
        F.max(delay).cast("double").alias("max_delay_seconds"),
    )


def _build(script) -> F.Column:
    return (
        F.when(script.endswith("_opt"), F.lit("optimised"))
        .when(script.endswith("_conv"), F.lit("converted"))
        .otherwise(F.lit("stock"))
    )


def speedup_by_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock time over optimised or converted time per dataset, phase and machine."""
    log = runs(spark, base_dir)
    sessions = session_times(log).join(_session_attributes(log), SESSION_KEYS).where(
        F.col("mean_seconds").isNotNull()
    )
    keys = ["dataset", "phase", "machine"]
    per_build = sessions.withColumn("build", _build(F.col("script"))).groupBy(*keys, "build").agg(
        F.avg("mean_seconds").alias("mean_seconds")
    )
    stock = per_build.where(F.col("build") == "stock").select(*keys, F.col("mean_seconds").alias("stock_seconds"))
    other = per_build.where(F.col("build") != "stock")
    return other.join(stock, keys).select(
        *keys, "build", "mean_seconds", "stock_seconds",
        F.try_divide("stock_seconds", "mean_seconds").alias("speedup"),
    )


# Price of an hour on each machine, in dollars.
HOURLY_PRICES = {"gen6-4c16g": 0.192, "gen5-4c16g": 0.238}


def cost_by_machine(spark: SparkSession, base_dir: str, prices: dict[str, float] | None = None) -> DataFrame:
    """What a run costs on each machine, and how far that is from the best one for the same work.

    ``time_ratio`` and ``cost_ratio`` divide by the smallest time and cost of all
    machines with the same script, dataset and phase.  A machine without a price
    has no cost but still counts for the times.
    """
    price = F.create_map(*[F.lit(x) for item in (prices or HOURLY_PRICES).items() for x in item])[F.col("machine")]
    costs = benchmark_report(spark, base_dir).select(
        *GROUP_KEYS, "mean_seconds", (price * F.col("mean_seconds") / 3600).alias("run_cost"))
    machines = Window.partitionBy("script", "dataset", "phase")  # one row per machine
    return costs.select(
        "*",
        F.try_divide("mean_seconds", F.min("mean_seconds").over(machines)).alias("time_ratio"),
        F.try_divide("run_cost", F.min("run_cost").over(machines)).alias("cost_ratio"),
    )


def benchmark_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's time against earlier sessions of the same configuration, dataset, machine and phase.

    Sessions are ordered by their first recorded run, whenever it arrived in the
    log; sessions without a time are passed over, and the first of a series gives
    no row.  A ratio above 1 is a slowdown.
    """
    log = runs(spark, base_dir)
    series = ["config_id", "dataset", "machine", "phase"]
    started = log.groupBy(*SESSION_KEYS).agg(
        *[F.first(c).alias(c) for c in series[:3]], F.min("recorded_at").alias("_started"))
    times = session_times(log).where(F.col("mean_seconds").isNotNull()).join(started, SESSION_KEYS)
    order = Window.partitionBy(*series).orderBy("_started", "session_id")
    compared = times.select(
        *SESSION_KEYS, "mean_seconds",
        F.lag("session_id").over(order).alias("previous_session_id"),
        F.lag("mean_seconds").over(order).alias("previous_seconds"),
        F.min("mean_seconds").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("best_seconds"),
    ).where(F.col("previous_session_id").isNotNull())
    return compared.select(
        "*",
        F.try_divide("mean_seconds", "previous_seconds").alias("ratio_to_previous"),
        F.try_divide("mean_seconds", "best_seconds").alias("ratio_to_best"),
    )


def warmup_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much slower the first timed run of a session is than its later runs.

    Per (session, phase) with a usable first run (run_no 1) and at least one
    usable later run: ratio = first seconds / mean of the later runs.  Per
    (script, dataset, phase, machine): n_sessions, mean_first_seconds,
    mean_later_seconds and mean_ratio -- a ratio well above 1 says warm-up
    runs should be left out of the timing.
    """
    log = runs(spark, base_dir).where(_usable())
    per_session = log.groupBy(*SESSION_KEYS, "script", "dataset", "machine").agg(
        F.max(F.when(F.col("run_no") == 1, F.col("seconds"))).alias("first_seconds"),
        F.avg(F.when(F.col("run_no") > 1, F.col("seconds"))).alias("later_seconds"),
    ).where(F.col("first_seconds").isNotNull() & F.col("later_seconds").isNotNull() & (F.col("later_seconds") > 0))
    return per_session.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.avg("first_seconds").alias("mean_first_seconds"),
        F.avg("later_seconds").alias("mean_later_seconds"),
        F.avg(F.col("first_seconds") / F.col("later_seconds")).alias("mean_ratio"),
    )


def approx_timing_quantiles(spark: SparkSession, base_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Approximate quartiles and median of run times per script, dataset, phase and machine.

    One ``percentile_approx`` aggregation: partial sketches are merged after
    the shuffle, so no group is sorted in one task.
    """
    log = runs(spark, base_dir).where(_usable())
    accuracy = int(round(1.0 / rank_error))
    q = F.percentile_approx("seconds", [0.25, 0.5, 0.75], accuracy)
    return log.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *GROUP_KEYS, "n",
        F.get("q", 0).alias("p25"), F.get("q", 1).alias("p50"), F.get("q", 2).alias("p75"),
    )


# ------------------------------------------------------------ running a script

# Trainer field of each applied setting name; names the trainer has no use for
# (verbosity, subsample of 1, tree_method, predictor, n_estimators) are ignored.
SETTING_FIELDS = {
    "learning_rate": "learning_rate",
    "max_depth": "max_depth",
    "max_leaves": "max_leaves",
    "num_leaves": "max_leaves",
    "max_bin": "max_bin",
    "reg_lambda": "reg_lambda",
    "lambda_l2": "reg_lambda",
    "alpha": "reg_alpha",
    "min_child_weight": "min_child_weight",
    "min_split_loss": "min_split_loss",
    "scale_pos_weight": "scale_pos_weight",
    "num_boost_round": "n_rounds",
}
_INT_FIELDS = {"max_depth", "max_leaves", "max_bin", "n_rounds"}


def script_params(spark: SparkSession, base_dir: str, script: str, objective: str, n_classes: int):
    """Trainer settings of ``script``: its growth preset with the applied settings of
    its first configuration (a configuration has a few dozen rows at most)."""
    from dataclasses import replace

    from arbor.operators.boosting import BINARY_PRESET, LEAFWISE_PRESET, MULTICLASS_PRESET
    from arbor.plans.settings import resolve

    settings = resolve(read_table(spark, base_dir, "train_settings").where(F.col("script") == script))
    first = settings.agg(F.min("config_id")).first()[0]
    applied = settings.where((F.col("config_id") == F.lit(first)) & (F.col("status") == "applied")).collect()
    leafwise = script.startswith("leaf")
    base = LEAFWISE_PRESET if leafwise else (MULTICLASS_PRESET if objective == "multiclass" else BINARY_PRESET)
    changes = {}
    for row in applied:
        field = SETTING_FIELDS.get(row["param_name"])
        if field is None:
            continue
        value = float(row["param_value"])
        changes[field] = int(value) if field in _INT_FIELDS else value
    if leafwise:
        changes["max_depth"] = changes.get("max_depth") if changes.get("max_depth", 0) > 0 else None
    params = replace(base, objective=objective, n_classes=n_classes, **changes)
    return first, params


def run_benchmark_script(
    spark: SparkSession,
    base_dir: str,
    script: str = "level_stock",
    dataset: str = "dense",
    n_runs: int = 2,
    n_rounds: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Prepare ``dataset`` ('dense', 'ranking' or 'categorical'), then train and score
    ``n_runs`` times with the settings of ``script``, and append one timing row per
    run and phase to ``<out_dir>/bench_runs`` in the timing-log layout.

    ``n_rounds`` replaces the configured number of rounds.
    """
    import time
    import uuid
    from dataclasses import replace

    from arbor.plans import training as T

    folder = output_dir(spark, out_dir, "run_benchmark_script")
    if dataset == "dense":
        data, objective = T.dense_data(spark, base_dir), "binary"
    elif dataset == "ranking":
        data, objective = T.ranking_data(spark, base_dir), "multiclass"
    elif dataset == "categorical":
        data, objective = T.categorical_data(spark, base_dir), "binary"
    else:
        raise ValueError(f"unknown dataset {dataset!r}")
    n_classes = T._n_classes(data) if objective == "multiclass" else 2
    config_id, params = script_params(spark, base_dir, script, objective, n_classes)
    if n_rounds is not None:
        params = replace(params, n_rounds=n_rounds)
    # Milliseconds since the epoch, with a random tail against parallel starts.
    session_id = int(time.time() * 1000) * 100 + uuid.uuid4().int % 100
    rows = []
    model = None
    for phase in ("training", "predict_test"):
        for run_no in range(1, n_runs + 1):
            t0 = time.perf_counter()
            if phase == "training":
                model = T.fit(data, params)
            else:
                T.score_native(data, data.test(), model).write.mode("overwrite").parquet(f"{folder}/scores")
            rows.append((session_id * 100 + len(rows), phase, run_no, time.perf_counter() - t0))
    log = spark.createDataFrame(rows, "run_id long, phase string, run_no int, seconds double").select(
        "run_id",
        F.lit(session_id).cast("long").alias("session_id"),
        F.lit(config_id).cast("long").alias("config_id"),
        F.lit(script).alias("script"),
        F.lit(dataset).alias("dataset"),
        "phase",
        F.lit("spark").alias("machine"),
        F.lit(spark.sparkContext.master).alias("host"),
        "run_no",
        "seconds",
        F.localtimestamp().alias("recorded_at"),
        F.localtimestamp().alias("received_at"),
    )
    log.coalesce(1).write.mode("append").parquet(f"{folder}/bench_runs")
    return spark.read.parquet(f"{folder}/bench_runs")


# Reference SQL (DuckDB, tables as views) stating what the timing-log queries return.

_SESSION_FENCES_SQL = """
    runs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS copy FROM bench_runs) WHERE copy = 1),
    groups AS (SELECT DISTINCT session_id, phase FROM runs),
    ordered AS (
        SELECT session_id, phase, run_id, seconds,
               row_number() OVER (PARTITION BY session_id, phase ORDER BY seconds) - 1 AS pos,
               count(*) OVER (PARTITION BY session_id, phase) AS n
        FROM runs WHERE seconds IS NOT NULL AND NOT isnan(seconds)
    ),
    quartiles AS (
        SELECT session_id, phase, max(n) AS n,
               max(seconds) FILTER (WHERE pos = floor(0.25 * n)) AS q1,
               max(seconds) FILTER (WHERE pos = floor(0.75 * n)) AS q3
        FROM ordered GROUP BY session_id, phase
    ),
    fences AS (
        SELECT session_id, phase, n, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM quartiles
    )
"""

IQR_FILTERED_MEAN_SQL = f"""
WITH {_SESSION_FENCES_SQL},
kept AS (
    SELECT o.session_id, o.phase, o.seconds
    FROM ordered o JOIN fences f USING (session_id, phase)
    WHERE f.n = 1 OR (o.seconds > f.lower_fence AND o.seconds < f.upper_fence)
)
SELECT g.session_id, g.phase, CAST(coalesce(f.n, 0) AS BIGINT) AS n,
       CAST((SELECT count(*) FROM kept k WHERE k.session_id = g.session_id AND k.phase = g.phase) AS BIGINT) AS n_kept,
       (SELECT avg(k.seconds) FROM kept k WHERE k.session_id = g.session_id AND k.phase = g.phase) AS mean_seconds
FROM groups g LEFT JOIN fences f USING (session_id, phase)
"""

TIMING_OUTLIERS_SQL = f"""
WITH {_SESSION_FENCES_SQL}
SELECT r.run_id, r.session_id, r.phase, r.run_no, r.seconds, f.lower_fence, f.upper_fence
FROM runs r JOIN fences f USING (session_id, phase)
WHERE f.n > 1 AND r.seconds IS NOT NULL AND NOT isnan(r.seconds)
  AND (r.seconds <= f.lower_fence OR r.seconds >= f.upper_fence)
"""

SESSION_SUMMARY_SQL = """
WITH runs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS copy FROM bench_runs) WHERE copy = 1)
SELECT session_id, phase, any_value(script) AS script, any_value(dataset) AS dataset,
       any_value(machine) AS machine, any_value(host) AS host,
       CAST(count(*) AS BIGINT) AS n_runs,
       CAST(count(*) FILTER (WHERE seconds IS NULL OR isnan(seconds)) AS BIGINT) AS n_missing,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at,
       CAST(max(epoch(received_at) - epoch(recorded_at)) AS DOUBLE) AS max_delay_seconds
FROM runs GROUP BY session_id, phase
"""

SPEEDUP_BY_BUILD_SQL = f"""
WITH sessions AS ({IQR_FILTERED_MEAN_SQL}),
attributes AS (
    SELECT session_id, any_value(script) AS script, any_value(dataset) AS dataset, any_value(machine) AS machine
    FROM bench_runs GROUP BY session_id
),
per_build AS (
    SELECT a.dataset, s.phase, a.machine,
           CASE WHEN ends_with(a.script, '_opt') THEN 'optimised'
                WHEN ends_with(a.script, '_conv') THEN 'converted' ELSE 'stock' END AS build,
           avg(s.mean_seconds) AS mean_seconds
    FROM sessions s JOIN attributes a USING (session_id)
    WHERE s.mean_seconds IS NOT NULL
    GROUP BY ALL
)
SELECT o.dataset, o.phase, o.machine, o.build, o.mean_seconds, s.mean_seconds AS stock_seconds,
       s.mean_seconds / o.mean_seconds AS speedup
FROM per_build o JOIN per_build s
  ON s.build = 'stock' AND o.dataset = s.dataset AND o.phase = s.phase AND o.machine = s.machine
WHERE o.build <> 'stock'
"""

WARMUP_EFFECT_SQL = """
WITH runs AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS copy FROM bench_runs)
    WHERE copy = 1 AND seconds IS NOT NULL AND NOT isnan(seconds)
),
per_session AS (
    SELECT session_id, phase, script, dataset, machine,
           max(seconds) FILTER (WHERE run_no = 1) AS first_seconds,
           avg(seconds) FILTER (WHERE run_no > 1) AS later_seconds
    FROM runs GROUP BY session_id, phase, script, dataset, machine
)
SELECT script, dataset, phase, machine, CAST(count(*) AS BIGINT) AS n_sessions,
       avg(first_seconds) AS mean_first_seconds, avg(later_seconds) AS mean_later_seconds,
       avg(first_seconds / later_seconds) AS mean_ratio
FROM per_session
WHERE first_seconds IS NOT NULL AND later_seconds IS NOT NULL AND later_seconds > 0
GROUP BY script, dataset, phase, machine
"""

BENCHMARK_REPORT_SQL = f"""
WITH sessions AS ({IQR_FILTERED_MEAN_SQL}),
attributes AS (
    SELECT session_id, phase, any_value(script) AS script, any_value(dataset) AS dataset,
           any_value(machine) AS machine
    FROM bench_runs GROUP BY session_id, phase
)
SELECT a.script, a.dataset, s.phase, a.machine,
       CAST(count(s.mean_seconds) AS BIGINT) AS n_sessions, avg(s.mean_seconds) AS mean_seconds,
       min(s.mean_seconds) AS best_seconds, CAST(sum(s.n) AS BIGINT) AS n_runs
FROM sessions s JOIN attributes a USING (session_id, phase)
GROUP BY a.script, a.dataset, s.phase, a.machine
"""

BENCHMARK_REGRESSIONS_SQL = f"""
WITH sessions AS ({IQR_FILTERED_MEAN_SQL}),
started AS (
    SELECT session_id, phase, any_value(config_id) AS config_id, any_value(dataset) AS dataset,
           any_value(machine) AS machine, min(recorded_at) AS started
    FROM bench_runs GROUP BY session_id, phase
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY config_id, dataset, machine, phase ORDER BY started, session_id) AS place
    FROM sessions JOIN started USING (session_id, phase) WHERE mean_seconds IS NOT NULL
)
SELECT a.session_id, a.phase, a.mean_seconds, p.session_id AS previous_session_id, p.mean_seconds AS previous_seconds,
       b.best AS best_seconds, a.mean_seconds / nullif(p.mean_seconds, 0) AS ratio_to_previous,
       a.mean_seconds / nullif(b.best, 0) AS ratio_to_best
FROM ordered a
JOIN ordered p ON (p.config_id, p.dataset, p.machine, p.phase, p.place) = (a.config_id, a.dataset, a.machine, a.phase, a.place - 1)
JOIN (SELECT x.session_id, x.phase, min(y.mean_seconds) AS best
      FROM ordered x JOIN ordered y ON (x.config_id, x.dataset, x.machine, x.phase) = (y.config_id, y.dataset, y.machine, y.phase)
      WHERE y.place < x.place GROUP BY x.session_id, x.phase) b ON b.session_id = a.session_id AND b.phase = a.phase
"""

COST_BY_MACHINE_SQL = f"""
WITH report AS ({BENCHMARK_REPORT_SQL}),
prices AS (SELECT * FROM (VALUES ('gen6-4c16g', 0.192), ('gen5-4c16g', 0.238)) AS p(machine, price)),
costs AS (
    SELECT script, dataset, phase, machine, mean_seconds, CAST(price AS DOUBLE) * mean_seconds / 3600 AS run_cost
    FROM report LEFT JOIN prices USING (machine)
)
SELECT c.script, c.dataset, c.phase, c.machine, c.mean_seconds, c.run_cost,
       c.mean_seconds / nullif(m.seconds, 0) AS time_ratio, c.run_cost / nullif(m.cost, 0) AS cost_ratio
FROM costs c JOIN (SELECT script, dataset, phase, min(mean_seconds) AS seconds, min(run_cost) AS cost
                   FROM costs GROUP BY script, dataset, phase) m
  ON m.script IS NOT DISTINCT FROM c.script AND m.dataset IS NOT DISTINCT FROM c.dataset AND m.phase IS NOT DISTINCT FROM c.phase
"""
