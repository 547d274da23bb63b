"""The pipeline's stages on a small stored table with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_encode_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[1] > 0.95 * counts[0] and counts[2] < counts[1] and counts[3] == counts[2]
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "ids", "text"] and result.filter("size(ids) = 0 AND text <> ''").count() == 0
