"""Positions and splits by file order, with splits small enough to cut the tables."""

import pandas as pd

from arbor.operators import rows as R
from arbor.plans import benchmarks, datasets, prepare


def _file_rows():
    # Repeated lines, unknown lines and an unknown file, all made up for the test.
    rows = [(f"f{i % 3}", (i * 7) % 50, i) for i in range(300)]
    return rows + [(None, 4, 300), ("f1", None, 301), (None, None, 302), ("f1", None, 303)]


def _in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2]))


def test_file_positions_do_not_depend_on_blocks_or_partitions(spark):
    df = spark.createDataFrame(_file_rows(), "source_file string, line_no long, line_id long")
    want = {r[2]: i for i, r in enumerate(_in_order(_file_rows()))}
    for parts, block in ((1, 1 << 16), (7, 8), (3, 1)):
        got = R.number_file_rows(df.repartition(parts), "line_id", block_lines=block).collect()
        assert {r["line_id"]: r["row_id"] for r in got} == want


def test_split_cuts_inside_a_block(spark):
    df = spark.createDataFrame(_file_rows(), "source_file string, line_no long, line_id long")
    got = R.positional_split(df, 101, 57, "line_id", block_lines=8).toPandas().sort_values("row_id")
    assert got["line_id"].tolist() == [r[2] for r in _in_order(_file_rows())[:158]]
    assert got["split"].tolist() == ["train"] * 101 + ["test"] * 57


def test_blocks_behind_the_cut_are_not_sorted(spark):
    df = spark.range(1000).selectExpr("'f' AS source_file", "id AS line_no", "id AS line_id")
    plan = R.head_rows(df, 10, "line_id", block_lines=100)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("_start") < plan.index("Join")
    assert R.head_rows(df.limit(0), 10, "line_id").count() == 0


def test_dense_splits_and_overlap(spark, small):
    whole = prepare.prepared_dense(spark, small).toPandas().sort_values("row_id").reset_index(drop=True)
    n_train, n_test = len(whole) // 2, len(whole) // 4
    cut = prepare.prepared_dense(spark, small, n_train=n_train, n_test=n_test).toPandas().sort_values("row_id")
    assert cut["line_id"].tolist() == whole["line_id"][:n_train + n_test].tolist()
    assert cut["split"].value_counts().to_dict() == {"train": n_train, "test": n_test}

    content = [(label, *map(str, features)) for label, features in zip(cut["label"], cut["features"])]
    copies = pd.Series(content[:n_train]).value_counts()
    want = {i: copies[c] for i, c in zip(cut["line_id"][n_train:], content[n_train:]) if c in copies}
    got = datasets.train_test_overlap(spark, small, n_train, n_test).collect()
    assert {r["line_id"]: r["n_train_copies"] for r in got} == want
    assert datasets.bin_features(spark, small, n_train=n_train, n_test=n_test).count() == n_train + n_test


def test_flights_behind_the_cut_give_no_category(spark, small):
    table = prepare.prepared_categorical(spark, small, n_train=20)
    splits = table.rows.groupBy("split").count().toPandas().set_index("split")["count"]
    assert splits["train"] == 20
    counts = datasets.category_vocabulary(spark, small, n_train=20).toPandas()
    assert len(counts) == table.vocabulary_size
    assert counts.loc[counts["column_name"] == "month", "n_train"].sum() <= 20
    assert (counts["n_train"] == 0).any()
    assert (counts["n_train"] + counts["n_test"] > 0).all()


def test_benchmark_script_logs_each_run(spark, small, scratch):
    log = benchmarks.run_benchmark_script(spark, small, n_runs=2, n_rounds=2, out_dir=scratch).toPandas()
    assert sorted(zip(log["phase"], log["run_no"])) == [
        ("predict_test", 1), ("predict_test", 2), ("training", 1), ("training", 2)]
    assert (log["seconds"] > 0).all()
