"""Validation of the hyperparameter settings the benchmark scripts pass.

Names must match exactly: a hyphenated spelling is an unknown setting that
the trainer would silently ignore, so it is reported instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.functions.parsing import DECIMAL
from arbor.session import read_table

# Numeric hyperparameters the trainer understands, by their exact names.
NUMERIC_SETTINGS = (
    "learning_rate", "max_depth", "max_leaves", "num_leaves", "max_bin", "reg_lambda", "lambda_l2",
    "alpha", "min_child_weight", "min_split_loss", "scale_pos_weight", "subsample", "n_estimators",
    "num_boost_round", "verbosity",
)
# Text settings the trainer understands.
TEXT_SETTINGS = ("tree_method", "predictor")


def resolve(settings: DataFrame) -> DataFrame:
    """Each settings row with ``status``: unknown, invalid, overridden or applied."""
    rows = settings.dropDuplicates(["config_id", "position"])
    name = F.col("param_name")
    later = F.max("position").over(Window.partitionBy("config_id", "param_name"))
    status = (
        F.when(~name.isin(*NUMERIC_SETTINGS, *TEXT_SETTINGS), F.lit("unknown"))
        .when(name.isin(*NUMERIC_SETTINGS) & ~F.col("param_value").rlike(rf"\A(?:{DECIMAL})\z"), F.lit("invalid"))
        .when(later > F.col("position"), F.lit("overridden"))
        .otherwise(F.lit("applied"))
    )
    return rows.select("config_id", "position", "param_name", "param_value", status.alias("status"), "script")


def resolve_train_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and value of every hyperparameter row of every configuration."""
    return resolve(read_table(spark, base_dir, "train_settings")).drop("script")


def settings_rounds_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configurations whose applied ``n_estimators`` differs from the applied ``num_boost_round``."""
    applied = resolve(read_table(spark, base_dir, "train_settings")).where(F.col("status") == "applied")
    value = F.col("param_value").cast("double")
    per_config = applied.groupBy("config_id").agg(
        F.first("script").alias("script"),
        F.max(F.when(F.col("param_name") == "n_estimators", value)).alias("n_est"),
        F.max(F.when(F.col("param_name") == "num_boost_round", value)).alias("n_round"),
    )
    return per_config.where(
        F.col("n_est").isNotNull() & F.col("n_round").isNotNull() & (F.col("n_est") != F.col("n_round"))
    ).select(
        "config_id", "script",
        F.col("n_est").cast("long").alias("n_estimators"),
        F.col("n_round").cast("long").alias("num_boost_round"),
    )


# Reference SQL (DuckDB, tables as views) stating what the settings queries return.

RESOLVE_TRAIN_SETTINGS_SQL = f"""
WITH rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY config_id, position) AS copy FROM train_settings)
    WHERE copy = 1
)
SELECT config_id, position, param_name, param_value,
       CASE WHEN param_name NOT IN ({", ".join(repr(n) for n in (*NUMERIC_SETTINGS, *TEXT_SETTINGS))}) THEN 'unknown'
            WHEN param_name IN ({", ".join(repr(n) for n in NUMERIC_SETTINGS)})
                 AND NOT regexp_full_match(param_value, '{DECIMAL}') THEN 'invalid'
            WHEN max(position) OVER (PARTITION BY config_id, param_name) > position THEN 'overridden'
            ELSE 'applied' END AS status
FROM rows
"""

SETTINGS_ROUNDS_MISMATCH_SQL = f"""
WITH resolved AS ({RESOLVE_TRAIN_SETTINGS_SQL}),
scripts AS (SELECT DISTINCT config_id, script FROM train_settings),
per_config AS (
    SELECT config_id,
           max(TRY_CAST(param_value AS DOUBLE)) FILTER (WHERE param_name = 'n_estimators') AS n_est,
           max(TRY_CAST(param_value AS DOUBLE)) FILTER (WHERE param_name = 'num_boost_round') AS n_round
    FROM resolved WHERE status = 'applied' GROUP BY config_id
)
SELECT config_id, script, CAST(n_est AS BIGINT) AS n_estimators, CAST(n_round AS BIGINT) AS num_boost_round
FROM per_config JOIN scripts USING (config_id)
WHERE n_est IS NOT NULL AND n_round IS NOT NULL AND n_est <> n_round
"""
