"""Feature encoding: labels, feature arrays and one-hot indicators.

The one-hot encoder never widens the table to one column per value: a wide
select of hundreds of ``when`` columns falls out of whole-stage code
generation.  Each row keeps the sorted ids of its set indicators instead
(``indicator_ids``), a sparse form the trainer and the sparse-vector builder
read directly.  The vocabulary is a small table -- one row per distinct
category value -- joined back with a broadcast only after its size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Category columns of the flight rows, in encoding order.
FLIGHT_CATEGORIES = ("month", "day_of_month", "day_of_week", "unique_carrier", "origin", "dest")
# Data columns of a flight row, in file order.
FLIGHT_COLUMNS = (
    "month",
    "day_of_month",
    "day_of_week",
    "dep_time",
    "unique_carrier",
    "origin",
    "dest",
    "distance",
    "dep_delayed_15min",
)


def binarize_label(value: Column, token: str = "Y") -> Column:
    """1 where ``value`` equals ``token`` exactly (case and spaces matter), else 0; never null."""
    return F.when(value == F.lit(token), F.lit(1)).otherwise(F.lit(0))


def assemble_features(columns: Sequence[str]) -> Column:
    """The chosen columns as one float32 array, in the given order, nulls kept."""
    return F.array(*[F.col(c).cast("float") for c in columns])


def separate_label(values: Column, width: int, label_position: int = 0) -> tuple[Column, Column]:
    """Split a value array into the label at ``label_position`` and the other values in order."""
    label = F.get(values, label_position)
    before = F.slice(values, 1, label_position) if label_position > 0 else F.array().cast("array<float>")
    after = F.slice(values, label_position + 2, width - label_position - 1)
    return label, F.concat(before, after)


def category_values(df: DataFrame, columns: Sequence[str] = FLIGHT_CATEGORIES) -> DataFrame:
    """Long form ``(column_name, value)`` of the non-null category values of each row."""
    stacked = df.select(
        "*",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_cv"),
    )
    return stacked.select("*", "_cv.column_name", "_cv.value").drop("_cv").where(F.col("value").isNotNull())


def build_vocabulary(df: DataFrame, columns: Sequence[str] = FLIGHT_CATEGORIES) -> DataFrame:
    """One row per distinct non-null (column_name, value): ``indicator_id`` and ``indicator_name``.

    Values sort by code point within a column (Spark compares strings by their
    UTF-8 bytes, which is code-point order); ids number the entries from 0,
    column by column in ``columns`` order.  The distinct values are
    pre-aggregated map-side, so the shuffle carries one row per value and
    partition, not one per input row, and the numbering itself is distributed.
    """
    distinct = category_values(df.select(*columns), columns).select("column_name", "value").distinct()
    return build_vocabulary_ids(distinct, columns)


def build_vocabulary_ids(distinct: DataFrame, columns: Sequence[str] = FLIGHT_CATEGORIES, last: int = -1) -> DataFrame:
    """The entries of ``build_vocabulary`` for distinct ``(column_name, value)`` rows, numbered on from ``last``."""
    from arbor.operators.rows import number_rows
    from arbor.session import reliable_checkpoint

    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    ranked = distinct.withColumn("_col_pos", order[F.col("column_name")])
    ids = number_rows(ranked, ["_col_pos", "value"], name="indicator_id")
    # Materialised once: every category column's join reads the same small table.
    return reliable_checkpoint(
        ids.select(
            "column_name",
            "value",
            (F.col("indicator_id") + F.lit(last + 1)).cast("int").alias("indicator_id"),
            F.concat_ws("_", "column_name", "value").alias("indicator_name"),
        )
    )


def one_hot_ids(
    df: DataFrame,
    vocabulary: DataFrame,
    columns: Sequence[str] = FLIGHT_CATEGORIES,
    name: str = "indicator_ids",
) -> DataFrame:
    """Add ``name``: the ascending ids of each row's non-null category values.

    Each category column is looked up with its own join against its slice of
    the vocabulary.  Spark broadcasts a slice that is small enough, so that
    encoding needs no shuffle of the rows, and shuffles otherwise.  Ids of earlier columns are
    smaller, so the array built in column order is already ascending.  A row
    whose categories are all null gets an empty array.
    """
    out = df
    id_cols = []
    for i, c in enumerate(columns):
        slice_ = vocabulary.where(F.col("column_name") == F.lit(c)).select(
            F.col("value").alias(f"_v{i}"), F.col("indicator_id").alias(f"_id{i}")
        )
        out = out.join(slice_, F.col(c).cast("string") == F.col(f"_v{i}"), "left").drop(f"_v{i}")
        id_cols.append(f"_id{i}")
    ids = F.filter(F.array(*[F.col(x) for x in id_cols]), lambda x: x.isNotNull())
    return out.withColumn(name, ids).drop(*id_cols)


def sparse_vectors(df: DataFrame, dense_cols: Sequence[str], vocabulary_size: int) -> DataFrame:
    """Sparse vector parts of rows with ``indicator_ids``: numeric columns first, then indicators.

    ``indices`` are 0..len(dense_cols)-1 followed by ``len(dense_cols) + id``;
    numeric values are float32 with NaN for null, indicators are 1.0.
    """
    d = len(dense_cols)
    numeric = [F.coalesce(F.col(c).cast("float"), F.lit(float("nan")).cast("float")) for c in dense_cols]
    return df.select(
        "*",
        F.lit(d + vocabulary_size).cast("int").alias("size"),
        F.concat(
            F.array(*[F.lit(i) for i in range(d)]),
            F.transform("indicator_ids", lambda i: i + F.lit(d)),
        ).alias("indices"),
        F.concat(
            F.array(*numeric),
            F.transform("indicator_ids", lambda i: F.lit(1.0).cast("float")),
        ).alias("values"),
    )
