"""Jobs that measure and complete score tables, and the choice of training rounds."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from arbor.plans import benchmarks, evaluation, prepare
from arbor.session import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def plain_ndcg(rows):
    """Mean gain of the queries of one model; rows are (query, row_ref, label, probs)."""
    queries = defaultdict(list)
    for query, ref, label, probs in rows:
        queries[query].append((-sum(k * p for k, p in enumerate(probs)), ref, label))
    values = []
    for lines in queries.values():
        def gain(labels):
            return sum((2**y - 1) / math.log2(i + 2) for i, y in enumerate(labels[:10]))
        ideal = gain(sorted((y for *_, y in lines), reverse=True))
        if ideal > 0:
            values.append(gain([y for *_, y in sorted(lines)]) / ideal)
    return len(rows), len(values), float(np.mean(values)) if values else None


def test_ranking_quality_equals_plain_python(spark, tables, scratch):
    # Equal probabilities, repeated scores, and a query without any gain, on top of the stored scores.
    scores = read_table(spark, tables, "scored_rows")
    lines = prepare.prepared_ranking(spark, tables).select("line_id", "split", F.get("features", 0).alias("qid")).collect()
    model = read_table(spark, tables, "ensemble_models").where("dataset = 'ranking-10k' AND objective = 'multiclass'").first()["model_id"]
    more = [(10**15 + i, model, r["line_id"], i % 3 if r["qid"] != lines[0]["qid"] else 0, [0.2] * 5, datetime(2030, 1, 1) + timedelta(i % 2))
            for i, r in enumerate([*lines, *lines[:50]])]
    scores.unionByName(spark.createDataFrame(more, scores.schema)).write.parquet(f"{scratch}/scored_rows.parquet")
    for name in ("ensemble_models", "rank_lines"):
        read_table(spark, tables, name).write.parquet(f"{scratch}/{name}.parquet")
    found = {r["model_id"]: r for r in evaluation.ranking_quality(spark, scratch).collect()}

    query = {r["line_id"]: (r["split"], r["qid"]) for r in lines}
    kept = defaultdict(dict)
    usable = evaluation.scored_with_models(spark, scratch).where("reason IS NULL AND objective = 'multiclass'").collect()
    for r in sorted(usable, key=lambda r: (r["scored_at"], r["score_id"])):
        if r["row_ref"] in query:
            kept[r["model_id"]][r["row_ref"]] = (query[r["row_ref"]], r["row_ref"], r["label"], r["probs"])
    ranking = {r["model_id"] for r in read_table(spark, tables, "ensemble_models").where("dataset = 'ranking-10k'").collect()}
    expected = {m: plain_ndcg(list(rows.values())) for m, rows in kept.items() if m in ranking}
    assert found.keys() == expected.keys() and model in found
    for m, (n_lines, n_queries, ndcg) in expected.items():
        assert (found[m]["n_lines"], found[m]["n_queries"]) == (n_lines, n_queries)
        assert found[m]["ndcg"] == pytest.approx(ndcg, abs=1e-12)


def test_regressions_ignore_arrival_and_zero_times(spark, scratch):
    day = datetime(2026, 1, 1)
    rows = [  # a session of no time at all, arriving last, and one without a usable time
        (3, 30, 7, "s", "d", "training", "m", "h", 1, 4.0, day + timedelta(3), day + timedelta(3)),
        (2, 20, 7, "s", "d", "training", "m", "h", 1, None, day + timedelta(2), day + timedelta(4)),
        (1, 10, 7, "s", "d", "training", "m", "h", 1, 0.0, day + timedelta(1), day + timedelta(9)),
    ]
    schema = ("run_id long, session_id long, config_id long, script string, dataset string, phase string, machine string, "
              "host string, run_no int, seconds double, recorded_at timestamp_ntz, received_at timestamp_ntz")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/bench_runs.parquet")
    assert [tuple(r) for r in benchmarks.benchmark_regressions(spark, scratch).collect()] == [
        (30, "training", 4.0, 10, 0.0, 0.0, None, None)]
