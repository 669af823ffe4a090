"""The pipeline's stages on real-looking and on odd rows made up for the test."""

from __future__ import annotations

import corpus_pipeline
from rigsight.operators.series import materialize


def test_each_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001))
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] == left[4] > 0.5 * left[0]
    assert docs.where("text like '%[secret]%' and n_chars = length(text)").count() > 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert encoded.join(docs.select("doc_id", docs.text.alias("given")), "doc_id").where("text = given and n_tokens = size(token_ids)").count() == left[4]


def test_odd_rows_pass_every_stage(spark, sf001):
    sentence = "It was a long day and nobody in the whole office had seen the new figures yet."
    rows = [(1, None, None, None, None), (None, sentence, "en", "a", 5), (2, sentence, None, "a", 5), (2, sentence, None, "a", 5), (3, "", "en", None, 0), (4, sentence + " x" * 2, "en", "b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() <= len(rows)
        assert stage(spark, docs.limit(0), sf001).count() == 0
