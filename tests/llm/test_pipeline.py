"""The corpus pipeline on a few odd documents and labels made up for the test."""

import corpus_pipeline


def test_pipeline_of_odd_documents(spark, scratch):
    docs = [(i, f"word{i} " * 9 + f"tail{i}", "en", "a", 60) for i in range(12)]
    docs += [(20, docs[0][1], None, None, None), (21, None, "en", "b", 0), (22, "", None, "b", 0), (21, None, "en", "b", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 1), (99, None)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} <= {*range(12), 21}
    assert all(r.n_tokens == len(r.ids) for r in rows)


def test_pipeline_of_nothing(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
