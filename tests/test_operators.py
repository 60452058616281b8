"""Row numbering, encoding, parsing and statistics against worked cases and plain Python."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from arbor.operators import encoding as E
from arbor.operators.rows import number_rows
from arbor.sources import lines as L


def test_number_rows_is_dense_and_partitioning_free(spark):
    rows = [(f"f{i % 3}", (i * 7) % 50, i) for i in range(300)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, line_id long")
    want = (
        pd.DataFrame(rows, columns=["source_file", "line_no", "line_id"])
        .sort_values(["source_file", "line_no", "line_id"])
        .assign(row_id=range(300))
        .set_index("line_id")["row_id"]
    )
    for parts in (1, 7):
        got = number_rows(df.repartition(parts), ["source_file", "line_no", "line_id"], num_partitions=5)
        got = got.toPandas().set_index("line_id")["row_id"]
        pd.testing.assert_series_equal(got.sort_index(), want.sort_index(), check_dtype=False)


def test_number_rows_within_groups(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("a", 1), ("a", 2), ("b", 0)], "g string, k long")
    got = number_rows(df, ["k"], partition_by=["g"]).toPandas()
    assert sorted(zip(got.g, got.k, got.row_id)) == [("a", 1, 0), ("a", 2, 1), ("a", 3, 2), ("b", 0, 0), ("b", 1, 1)]


def test_binarize_label_is_exact_and_never_null(spark):
    df = spark.createDataFrame([("Y",), ("N",), ("y",), (None,), (" Y",)], "v string")
    got = [r[0] for r in df.select(E.binarize_label(F.col("v"))).collect()]
    assert got == [1, 0, 0, 0, 0]


def test_one_hot_vocabulary_sorted_by_value_with_test_only_values(spark):
    # A value seen only in test gets an indicator; a null gives none.
    rows = [(1, "c-2"), (2, "c-10"), (3, "c-1"), (4, None)]
    df = spark.createDataFrame(rows, "flight_id long, month string")
    vocab = E.build_vocabulary(df, ["month"]).toPandas().sort_values("indicator_id")
    assert vocab["indicator_name"].tolist() == ["month_c-1", "month_c-10", "month_c-2"]
    ids = E.one_hot_ids(df, E.build_vocabulary(df, ["month"]), ["month"]).toPandas().set_index("flight_id")
    assert list(ids.loc[1, "indicator_ids"]) == [2]
    assert list(ids.loc[2, "indicator_ids"]) == [1]
    assert list(ids.loc[3, "indicator_ids"]) == [0]
    assert list(ids.loc[4, "indicator_ids"]) == []


RANK_WIDTH = 3


@pytest.mark.parametrize(
    "line, label, features",
    [
        ("2 qid:10 1:0.5 2:1e-05", 2, [10.0, 0.5, 1e-05]),
        ("0 qid:7 9:1 3:-.5", 0, [7.0, 1.0, -0.5]),  # keys are ignored; values by position
        ("1 qid:7 1:0.5", None, None),  # wrong width
        ("1.0 qid:7 1:1 2:2", None, None),  # the label is not an integer
    ],
)
def test_ranking_text_cases(spark, line, label, features):
    df = spark.createDataFrame([(1, "f", 1, line)], "line_id long, source_file string, line_no long, line string")
    parsed = L.scan_ranking_text(df, n_features=RANK_WIDTH).collect()
    bad = L.quarantine_ranking_text(df, n_features=RANK_WIDTH).collect()
    if label is None:
        assert parsed == [] and len(bad) == 1
    else:
        assert bad == [] and parsed[0]["label"] == label
        assert parsed[0]["features"] == pytest.approx(features, rel=1e-6)


def test_numeric_csv_keeps_missing_values_as_null(spark):
    fields = ["1.000000000000000000e+00"] + ["2.5e+00"] * 26 + ["", "nan"][:1] + ["nan"]
    good = ",".join(fields)
    short = ",".join(fields[:-1])
    df = spark.createDataFrame([(1, "a", 1, good), (2, "a", 2, short), (3, "a", 3, "junk")],
                               "line_id long, source_file string, line_no long, line string")
    parsed = L.scan_numeric_csv(df).collect()
    assert [r["line_id"] for r in parsed] == [1]
    assert parsed[0]["label"] == 1.0
    assert parsed[0]["features"][-2] is None and parsed[0]["features"][-1] is None
    assert sorted(r["line_id"] for r in L.quarantine_numeric_csv(df).collect()) == [2, 3]


def test_exact_cuts_match_sorted_positions(spark):
    import numpy as np

    from arbor.operators.binning import exact_cuts

    rng = np.random.default_rng(1)
    data = {
        0: rng.integers(0, 1000, 5000).astype(float),  # many distinct values
        1: rng.integers(0, 7, 300).astype(float),  # few distinct values
        2: np.round(rng.normal(size=2000), 2),
    }
    rows = [(f, float(v)) for f, vals in data.items() for v in vals]
    got = exact_cuts(spark.createDataFrame(rows, "feature int, value double"), 256).toPandas()
    for f, vals in data.items():
        s = np.sort(vals)
        n, distinct = len(s), np.unique(s)
        want = list(distinct[1:]) if len(distinct) <= 256 else sorted(set(s[(n * np.arange(1, 256)) // 256]))
        cuts = got[got.feature == f].sort_values("cut_index")
        assert list(cuts.cut_index) == list(range(len(want)))
        assert np.allclose(cuts.cut.to_numpy(), want)


def test_jobs_refuse_a_non_empty_output_folder(spark, scratch):
    import os

    from arbor.session import output_dir

    assert output_dir(spark, scratch, "job") == scratch  # empty: accepted
    with open(os.path.join(scratch, "kept.txt"), "w") as fh:
        fh.write("data that must survive\n")
    with pytest.raises(FileExistsError):
        output_dir(spark, scratch, "job")
    assert os.path.exists(os.path.join(scratch, "kept.txt"))
