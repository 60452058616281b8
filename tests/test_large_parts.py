"""Few files with many rows: they must not become few tasks, or tasks with many rows."""

import contextlib
import io
import os

from arbor.operators.encoding import FLIGHT_COLUMNS
from arbor.plans import datasets

TEXT = "month day_of_month day_of_week unique_carrier origin dest dep_delayed_15min".split()


def _flights(spark, n: int):
    """Flights made up for the test: each row comes three times in its file."""
    rows = [(i, i, "a.csv", *[str(i // 3) if c in TEXT else i // 3 for c in FLIGHT_COLUMNS]) for i in range(n)]
    kinds = ", ".join(f"{c} {'string' if c in TEXT else 'int'}" for c in FLIGHT_COLUMNS)
    return spark.createDataFrame(rows, f"flight_id long, line_no long, source_file string, {kinds}")


def test_equal_flights_are_grouped_in_parts_of_bounded_size(spark, scratch, monkeypatch):
    _flights(spark, 30).coalesce(1).write.parquet(f"{scratch}/flights.parquet")
    monkeypatch.setattr(datasets, "GROUPED_ROWS", 2)
    found = datasets.redelivered_flights(spark, scratch)
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain()
    assert ", 15), REPARTITION_BY_NUM" in plan.getvalue()
    assert sorted(map(tuple, found.collect())) == [("a.csv", i, 3) for i in range(0, 30, 3)]
