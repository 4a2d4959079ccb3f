"""The whole corpus pipeline over a given table."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and left[0] > left[1] > left[2] > left[3] > left[4] > left[0] // 3
    assert corpus_pipeline.run(spark, folder).count() == left[-1]
