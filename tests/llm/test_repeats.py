"""Repeated passages against a brute-force version, with shards small enough that common anchors are spread."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigsight.llm import repeats
from rigsight.llm.fm_index import FMIndex
from rigsight.llm.groups import whole_keys
from rigsight.llm.repeats import remove_repeats


def plain(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_index_counts_as_plain_search():
    rng = np.random.default_rng(1)
    for size, depth in ((1, 1), (3, 5), (50, 3), (400, 6)):
        sequence = np.append(rng.integers(1, 5, size), 0)
        start = np.arange(size - depth + 1)
        stretches = lambda n: Counter(tuple(sequence[i : i + n]) for i in range(size - n + 1))
        expected = [max((n for n in range(1, depth + 1) if stretches(n)[tuple(sequence[i + depth - n : i + depth])] > 1), default=0) for i in start]
        assert FMIndex(sequence, depth).repeated(start).tolist() == expected


@pytest.mark.parametrize(("window", "shard"), [(35, 20_000), (35, 3), (4, 5), (7, 20_000)])
def test_equal_to_brute_force(spark, window, shard):
    rng = np.random.default_rng(2)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "the", "|"]
    passages = [" ".join(rng.choice(vocabulary, n)) for n in (34, 35, 36, 70, 120)]
    texts = [None, "", " \t\n", "one", "spam " * 300, "a\x85b \x1c c"]
    for _ in range(120):
        parts = [" ".join(rng.choice(vocabulary, int(rng.integers(0, 60)))) for _ in range(3)]
        if rng.random() < 0.5:
            parts.insert(int(rng.integers(4)), passages[int(rng.integers(len(passages)))])
        texts.append("\n ".join(parts))
    texts += texts[10:20]
    ids = [None, 1, 1, *range(3, len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    got = sorted(tuple(r)[1:] for r in remove_repeats(docs, window=window, shard_segments=shard).collect())
    assert got == sorted(plain(texts, window))


def test_no_task_holds_all_copies_of_a_common_passage(spark, monkeypatch):
    def checked(batches, key, rows):
        for table in whole_keys(batches, key, rows):
            assert max(Counter(table[key].to_pylist()).values()) <= rows
            yield table

    monkeypatch.setattr(repeats, "whole_keys", checked)
    passage = " ".join(f"p{i}" for i in range(50))
    texts = [f"{' '.join(f'a{i}.{k}' for k in range(40))} {passage} b{i}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(tuple(r)[1:] for r in remove_repeats(docs, shard_segments=10).collect()) == sorted(plain(texts, 35))


def test_whole_table_and_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    expected = dict(zip((r.doc_id for r in rows), plain([r.text for r in rows], 35)))
    assert {r.doc_id: tuple(r)[1:] for r in remove_repeats(docs).collect()} == expected
    assert remove_repeats(docs.limit(0)).count() == 0


def test_copies_of_a_common_segment_are_split_between_tasks(spark):
    """Limits for skew are low here, so that a few thousand copies count as many."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    rng = np.random.default_rng(3)
    found = spark.createDataFrame([(int(x), i) for i, x in enumerate(rng.integers(0, 40, 4000) * (rng.random(4000) < 0.3))], "anchor long, row int").repartition(8)
    try:
        for k, v in limits.items():
            spark.conf.set(k, v)
        again = repeats.materialize(found.groupBy("anchor").agg(F.collect_set("row").alias("ranges")))
        joined = found.join(again, "anchor")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
