"""Values at the edge of the line formats, bins and tree walks; all made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbor.functions import parsing
from arbor.operators import binning


@pytest.mark.parametrize("line, reason", [
    ("1.0,0.5", None),
    ("1.0,0.5\r", None),
    ("1.0,0.5\r\r", "value"),
    ("1.0,0.5\n", "value"),
    ("1.0\n,0.5", "label"),
    ("1.0,0.5\r\n", "value"),
])
def test_numeric_fields_allow_no_line_breaks(spark, line, reason):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(parsing.dense_reason(parsing.dense_fields(F.col("line")), 2)).first()[0] == reason


@pytest.mark.parametrize("line, reason", [
    ("2 qid:10 1:0.5\r\n", None),
    ("2 qid:10\r 1:0.5", "token"),
    ("2\n qid:10 1:0.5", "label"),
])
def test_ranking_tokens_allow_no_line_breaks(spark, line, reason):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(parsing.rank_reason(parsing.rank_tokens(F.col("line")), 2)).first()[0] == reason


def test_negative_zero_counts_as_zero(spark):
    df = spark.createDataFrame([([v],) for v in (-0.0, 0.0, -1.0, None)], "features array<double>")
    assert [r.bins for r in binning.bin_array(df, [[0.0, 2.0]]).collect()] == [[1], [1], [0], [-1]]
