"""The corpus pipeline from documents to token records."""

import os

import corpus_pipeline


def test_records_keep_the_mixed_order(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = corpus_pipeline.run(spark, tables).orderBy("start").collect()
    ids = [row.doc_id for row in rows]
    docs = {row.doc_id for row in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert set(ids) <= docs and len(ids) > 100
    ends = [0, *(row.start + row.n_tokens for row in rows)]
    assert [row.start for row in rows] == ends[:-1]
    repeats = len(ids) - len(set(ids))
    assert repeats > 10 and sum(a == b for a, b in zip(ids, ids[1:])) < repeats / 4
