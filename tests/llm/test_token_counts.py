"""Token counts against the library on whole texts."""

from __future__ import annotations

import os

import pytest
import sentencepiece

from rigsight.llm.token_counts import Counter, count_tokens

ODD = [None, "", " ", "  a  b ", "a\n\nb ▁ c", "<s>a</s> <unk>", "日本語 ｔｅｘｔ　x", "word " * 30_000, "x" * 50_000, "a  b" * 20_000, "é \x00 \x85 y"]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_counts_equal_the_library(spark, sf001, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = spark.createDataFrame([(-i - 1, t) for i, t in enumerate(ODD)] + [(None, "x")], "doc_id long, text string")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").unionByName(odd)
    for given, got in zip(docs.collect(), count_tokens(docs, model).collect(), strict=True):
        text = given.text or ""
        n = len(library.encode(text))
        assert tuple(got) == (given.doc_id, len(text.encode()), n, n > 4096)
    assert count_tokens(docs.limit(0), model).count() == 0


def test_short_pieces_do_not_change_the_count(spark, sf001, model):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()] + [t or "" for t in ODD]
    assert Counter(model, 10).count(texts) == Counter(model, 10**9).count(texts)
