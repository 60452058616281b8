"""Quality of written scores (``scored_rows``) per model.

Each score row carries the true label and the probabilities a scoring job
wrote.  Rows that cannot be evaluated -- missing label or probabilities, a
label outside the model's classes, the wrong number of probabilities, NaN --
are counted as rejected and can be written to a quarantine table with the
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.operators.encoding import FLIGHT_CATEGORIES
from arbor.operators.metrics import log_loss_by, predicted_class, usable_scores
from arbor.operators.rows import running_total
from arbor.plans.models import AIRLINE_DATASET, RANKING_DATASET
from arbor.plans.prepare import prepared_ranking
from arbor.session import output_dir, read_table


def scored_with_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score rows with their model's objective and class count.

    The model table is one row per model; Spark broadcasts it only if its
    measured size is under the broadcast threshold.
    """
    scores = read_table(spark, base_dir, "scored_rows")
    models = read_table(spark, base_dir, "ensemble_models").select("model_id", "objective", "n_classes")
    return usable_scores(scores.join(models, "model_id"))


def log_loss(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Mean cross-entropy per model; rejected rows are written with their reason."""
    usable = scored_with_models(spark, base_dir)
    folder = output_dir(spark, quarantine_dir, "log_loss_quarantine")
    usable.where(F.col("reason").isNotNull()).select("score_id", "model_id", "row_ref", "reason").write.mode(
        "overwrite"
    ).parquet(folder)
    return log_loss_by(usable, ["model_id"])


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against true labels per model, from usable score rows."""
    usable = scored_with_models(spark, base_dir).where(F.col("reason").isNull())
    pred = predicted_class(F.col("probs"), F.col("objective") == "binary")
    return usable.groupBy("model_id", F.col("label").alias("true_label"), pred.alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def calibration_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted against observed positive rate in ten probability bins per binary model."""
    usable = scored_with_models(spark, base_dir).where(
        F.col("reason").isNull() & (F.col("objective") == "binary")
    )
    p1 = F.get("probs", 0)
    bin_ = F.least(F.floor(p1 * 10), F.lit(9)).cast("int")
    return usable.groupBy("model_id", bin_.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(p1).alias("mean_probability"),
        F.avg(F.when(F.col("label") == 1, 1.0).otherwise(0.0)).alias("observed_rate"),
    )


def flight_score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the airline models fail: predicted and observed delays, and how well scores separate them.

    One row per model and segment: all scored flights, and each value of each
    category column (null is a value).  ``auc`` is the share of pairs of a late
    and a punctual flight in which the late one has the larger probability,
    equal ones counting one half.  Pairs are never formed: flights are counted
    by probability, and running totals over the probabilities, which spread a
    large segment over many tasks, say how many punctual ones lie below.
    """
    scores = scored_with_models(spark, base_dir).where(F.col("reason").isNull() & (F.col("objective") == "binary"))
    airline = read_table(spark, base_dir, "ensemble_models").where(F.col("dataset") == AIRLINE_DATASET).select("model_id")
    flights = read_table(spark, base_dir, "flights").select(F.col("flight_id").alias("row_ref"), *FLIGHT_CATEGORIES)
    # Adding 0.0 turns -0.0 into 0.0.
    rows = scores.join(airline, "model_id", "left_semi").join(flights, "row_ref").withColumn("p", F.get("probs", 0) + F.lit(0.0))
    parts = [("all", F.lit("all")), *((c, F.col(c).cast("string")) for c in FLIGHT_CATEGORIES)]
    segments = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), value.alias("value")) for name, value in parts]))
    # Null values keep their place in joins by a key of their own.
    key = F.when(F.col("segment.value").isNull(), "-").otherwise(F.concat(F.lit("+"), "segment.value"))
    segment = ["model_id", "column_name", "key"]
    late = F.sum((F.col("label") == 1).cast("long"))
    counts = rows.select("model_id", "label", "p", segments.alias("segment")).groupBy(
        "model_id", F.col("segment.column_name").alias("column_name"), key.alias("key"), "p"
    ).agg(late.alias("late"), (F.count(F.lit(1)) - late).alias("punctual"))
    through = running_total(counts, ["p"], "punctual", partition_by=segment, name="through")
    below = F.col("through") - F.col("punctual") / 2
    pairs = F.sum("late").cast("double") * F.sum("punctual")
    n_rows = F.sum(F.col("late") + F.col("punctual"))
    return through.groupBy(*segment).agg(
        n_rows.alias("n_rows"),
        (F.sum("late") / n_rows).alias("observed_rate"),
        (F.sum(F.col("p") * (F.col("late") + F.col("punctual"))) / n_rows).alias("mean_probability"),
        F.when(pairs > 0, F.try_divide(F.sum(F.col("late") * below), pairs)).alias("auc"),
    ).select(
        "model_id", "column_name", F.when(F.col("key") != "-", F.expr("substring(key, 2)")).alias("value"),
        "n_rows", "observed_rate", "mean_probability", "auc")


GAIN_PLACES = 10  # lines of a query that count for its gain


def ranking_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised discounted cumulative gain over the first ten lines of each query, per ranking model.

    Lines are ordered by expected grade.  Of several scores for one line the
    latest counts.  Only the first ten lines of a query, by prediction and by
    grade, leave the tasks that read them.
    """
    scores = scored_with_models(spark, base_dir).where(F.col("reason").isNull() & (F.col("objective") == "multiclass"))
    ranking = read_table(spark, base_dir, "ensemble_models").where(F.col("dataset") == RANKING_DATASET).select("model_id")
    latest = scores.join(ranking, "model_id", "left_semi").groupBy("model_id", "row_ref").agg(
        F.max_by(F.struct("label", "probs"), F.struct("scored_at", "score_id")).alias("kept"))
    lines = prepared_ranking(spark, base_dir).select(
        F.col("line_id").alias("row_ref"), "split", F.get("features", 0).cast("long").alias("qid"))
    expected = F.aggregate(
        F.transform("kept.probs", lambda p, k: p * k), F.lit(0.0), lambda total, value: total + value)
    query = ["model_id", "split", "qid"]
    scored = latest.join(lines, "row_ref").select(*query, "row_ref", F.col("kept.label").alias("label"), expected.alias("expected"))

    def gain(name: str, *order) -> DataFrame:
        """The discounted gain of each query's first lines in the given order."""
        place = F.row_number().over(Window.partitionBy(*query).orderBy(*order))
        value = (F.pow(F.lit(2.0), "label") - 1) / F.log2(F.col("_place") + 1)
        return scored.withColumn("_place", place).where(F.col("_place") <= GAIN_PLACES).groupBy(*query).agg(F.sum(value).alias(name))

    gains = gain("dcg", F.desc("expected"), "row_ref").join(gain("ideal", F.desc("label")), query)
    ndcg = gains.where(F.col("ideal") > 0).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_queries"), F.avg(F.col("dcg") / F.col("ideal")).alias("ndcg"))
    return scored.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_lines")).join(ndcg, "model_id", "left").select(
        "model_id", "n_lines", F.coalesce("n_queries", F.lit(0)).cast("long").alias("n_queries"), "ndcg")


# Reference SQL (DuckDB, tables as views) stating what the evaluation queries return.

_USABLE_SCORES_SQL = """
    SELECT s.*, m.objective, m.n_classes,
           s.label IS NOT NULL AND s.probs IS NOT NULL
           AND s.label >= 0 AND s.label < m.n_classes
           AND len(s.probs) = CASE WHEN m.objective = 'binary' THEN 1 ELSE m.n_classes END
           AND list_bool_and(list_transform(s.probs, lambda v: v IS NOT NULL AND NOT isnan(v))) AS usable
    FROM scored_rows s JOIN ensemble_models m USING (model_id)
"""

LOG_LOSS_SQL = f"""
WITH u AS ({_USABLE_SCORES_SQL}),
p AS (
    SELECT model_id, usable,
           CASE WHEN usable THEN
               CASE WHEN objective = 'binary'
                    THEN CASE WHEN label = 1 THEN probs[1] ELSE 1 - probs[1] END
                    ELSE probs[label + 1] END
           END AS p_true
    FROM u
)
SELECT model_id,
       CAST(count(*) FILTER (WHERE usable) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT usable) AS BIGINT) AS n_rejected,
       avg(-ln(least(greatest(p_true, 1e-15), 1 - 1e-15))) FILTER (WHERE usable) AS log_loss
FROM p GROUP BY model_id
"""

CONFUSION_COUNTS_SQL = f"""
WITH u AS ({_USABLE_SCORES_SQL})
SELECT model_id, label AS true_label,
       CAST(CASE WHEN objective = 'binary' THEN CASE WHEN probs[1] > 0.5 THEN 1 ELSE 0 END
            ELSE list_position(probs, list_max(probs)) - 1 END AS INTEGER) AS predicted_label,
       CAST(count(*) AS BIGINT) AS n_rows
FROM u WHERE usable
GROUP BY ALL
"""

CALIBRATION_TABLE_SQL = f"""
WITH u AS ({_USABLE_SCORES_SQL})
SELECT model_id, CAST(least(floor(10 * probs[1]), 9) AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS n_rows,
       avg(probs[1]) AS mean_probability,
       avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM u WHERE usable AND objective = 'binary'
GROUP BY ALL
"""

FLIGHT_SCORE_QUALITY_SQL = """
WITH usable AS (
    SELECT s.model_id, s.label, s.probs[1] AS p, f.*
    FROM scored_rows s JOIN ensemble_models m USING (model_id) JOIN flights f ON f.flight_id = s.row_ref
    WHERE m.objective = 'binary' AND m.dataset = 'airline-onehot' AND s.label IN (0, 1)
      AND len(s.probs) = 1 AND s.probs[1] IS NOT NULL AND NOT isnan(s.probs[1])
),
segments AS (
    SELECT model_id, 'all' AS column_name, 'all' AS value, label, p FROM usable
    UNION ALL SELECT model_id, 'month', month, label, p FROM usable
    UNION ALL SELECT model_id, 'day_of_month', day_of_month, label, p FROM usable
    UNION ALL SELECT model_id, 'day_of_week', day_of_week, label, p FROM usable
    UNION ALL SELECT model_id, 'unique_carrier', unique_carrier, label, p FROM usable
    UNION ALL SELECT model_id, 'origin', origin, label, p FROM usable
    UNION ALL SELECT model_id, 'dest', dest, label, p FROM usable
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id, column_name, value ORDER BY p)
              + (count(*) OVER (PARTITION BY model_id, column_name, value, p) - 1) / 2.0 AS place
    FROM segments
)
SELECT model_id, column_name, value, count(*) AS n_rows, avg(label) AS observed_rate, avg(p) AS mean_probability,
       (sum(place) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0)
       / nullif(sum(label) * (count(*) - sum(label)), 0) AS auc
FROM ranked GROUP BY model_id, column_name, value
"""
