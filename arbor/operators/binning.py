"""Quantile bins: per-feature cut points from training rows, and binning by them.

Exact cuts follow sorted positions: with at most ``max_bin`` distinct values
every distinct value but the smallest is a cut; otherwise the cuts are the
distinct values at 0-based sorted positions ``floor(n*k/max_bin)``.  A value's
bin is the number of cuts <= it, so a split at a cut sends ``x < cut`` left;
null and NaN get bin -1.

The exact path sorts the values with the distributed row numbering, so no
feature is ever gathered in one task.  The approximate path is one
``percentile_approx`` aggregation, with map-side sketches and a rank error of
``1/accuracy``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbor.operators.rows import running_total

DEFAULT_MAX_BIN = 256


def feature_values(df: DataFrame, features: str = "features") -> DataFrame:
    """Long form ``(feature, value)`` of the non-null, non-NaN feature values, repeats kept."""
    exploded = df.select(F.posexplode(features).alias("feature", "value"))
    return exploded.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        F.col("feature").cast("int").alias("feature"), F.col("value").cast("double").alias("value")
    )


def exact_cuts(values: DataFrame, max_bin: int = DEFAULT_MAX_BIN) -> DataFrame:
    """``(feature, cut_index, cut)`` from a long ``(feature, value)`` table, by exact sorted positions.

    Values are first counted per distinct value, so the shuffle carries one
    row per distinct value and partition.  A feature with at most ``max_bin``
    distinct values cuts at each of them but the smallest (its own bin per
    value).  Otherwise each distinct value covers sorted positions
    ``[before, before + count)`` -- ``before`` from a distributed running
    total -- and is a cut when that range holds a target ``floor(n k /
    max_bin)``, k = 1 .. max_bin - 1: the smallest such k is
    ``ceil(before max_bin / n)``, the largest ``ceil((last + 1) max_bin / n) - 1``.
    """
    counts = values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_value"))
    stats = counts.groupBy("feature").agg(F.sum("n_value").alias("n"), F.count(F.lit(1)).alias("n_distinct"))
    # stats has one row per feature: a bounded broadcast.
    counts = counts.join(F.broadcast(stats), "feature")
    few = counts.where(F.col("n_distinct") <= max_bin)
    few_order = Window.partitionBy("feature").orderBy("value")
    # At most max_bin values per feature in this window.
    few_cuts = few.withColumn("_rank", F.row_number().over(few_order)).where(F.col("_rank") > 1).select(
        "feature", "value"
    )
    many = counts.where(F.col("n_distinct") > max_bin)
    covered = running_total(many, ["value"], "n_value", partition_by=["feature"], name="_through")
    bounds = covered.select(
        "feature", "value",
        F.expr(f"greatest((((_through - n_value) * {max_bin}) + n - 1) div n, 1)").alias("_k_min"),
        F.expr(f"least(((_through * {max_bin}) + n - 1) div n - 1, {max_bin - 1})").alias("_k_max"),
    )
    many_cuts = bounds.where(F.col("_k_min") <= F.col("_k_max")).select("feature", "value")
    cuts = few_cuts.unionByName(many_cuts)
    # At most max_bin - 1 cuts per feature, so one window partition per feature is small.
    order = Window.partitionBy("feature").orderBy("value")
    return cuts.select(
        "feature",
        (F.row_number().over(order) - 1).cast("int").alias("cut_index"),
        F.col("value").alias("cut"),
    )


def approx_cuts(values: DataFrame, max_bin: int = DEFAULT_MAX_BIN, rank_error: float = 0.001) -> DataFrame:
    """``(feature, cut_index, cut)`` from ``percentile_approx`` at k/max_bin, duplicates merged.

    A percentile can miss rare values and hit the smallest one, which is no cut.
    Features that may have few distinct values therefore get exact cuts: they
    have few values to count.
    """
    distinct = values.groupBy("feature").agg(F.approx_count_distinct("value").alias("_distinct"), F.min("value").alias("_least"))
    values = values.join(F.broadcast(distinct), "feature")  # one row per feature
    few = exact_cuts(values.where(F.col("_distinct") <= 2 * max_bin).select("feature", "value"), max_bin)
    values = values.where(F.col("_distinct") > 2 * max_bin)
    accuracy = int(math.ceil(1.0 / rank_error)) * 10
    probs = F.array(*[F.lit(k / max_bin) for k in range(1, max_bin)])
    per_feature = values.groupBy("feature").agg(
        F.array_sort(F.array_distinct(F.percentile_approx("value", probs, accuracy))).alias("cuts"), F.min("_least").alias("_least"))
    cuts = F.filter("cuts", lambda cut: cut > F.col("_least"))
    return per_feature.select("feature", F.posexplode(cuts).alias("cut_index", "cut")).select(
        "feature", F.col("cut_index").cast("int"), "cut"
    ).unionByName(few)


def collect_cuts(cuts: DataFrame, n_features: int) -> list[list[float]]:
    """Cut lists by feature position; the cut table is bounded by features x max_bin."""
    out: list[list[float]] = [[] for _ in range(n_features)]
    for row in cuts.orderBy("feature", "cut_index").collect():
        if 0 <= row["feature"] < n_features:
            out[row["feature"]].append(float(row["cut"]))
    return out


def bin_array(df: DataFrame, cut_lists: list[list[float]], features: str = "features", out: str = "bins") -> DataFrame:
    """Replace the feature array by bin numbers under ``cut_lists``.

    Uses ``Bucketizer`` (a JVM binary search per value); null and NaN get -1.
    Adding 0.0 turns -0.0 into 0.0, which the search would place below a cut at 0.
    Values below the first cut fall in bin 0, above the last in the last bin.
    """
    n = len(cut_lists)
    tmp_in = [f"_bin_in_{i}" for i in range(n)]
    tmp_out = [f"_bin_out_{i}" for i in range(n)]
    with_cols = df.select(
        "*",
        *[
            F.coalesce(F.get(features, i).cast("double") + F.lit(0.0), F.lit(float("nan"))).alias(tmp_in[i])
            for i in range(n)
        ],
    )
    splits = [[-math.inf, *c, math.inf] if c else [-math.inf, 0.0, math.inf] for c in cut_lists]
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=tmp_in, outputCols=tmp_out, handleInvalid="keep"
    ).transform(with_cols)
    bins = []
    for i, c in enumerate(cut_lists):
        nan_bucket = len(splits[i]) - 1
        value = F.lit(0) if not c else F.col(tmp_out[i]).cast("int")
        bins.append(F.when(F.col(tmp_out[i]) == F.lit(float(nan_bucket)), F.lit(-1)).otherwise(value))
    return bucketed.withColumn(out, F.array(*bins)).drop(*tmp_in, *tmp_out)
