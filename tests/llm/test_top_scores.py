"""Exact search against a plain ranking of all pairs, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigsight.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<double>, score string, rank int"


def plain(rows: list[tuple], k: int, every: int = 50) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, vector in dict((i, v) for i, v in usable if i % every == 0).items():
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in usable if i != query and len(other) == len(vector))
        out += [(query, rank + 1, i, max(min(-score, 2**63 - 1), -(2**63))) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize(("group", "k"), [(200_000, 5), (40, 3), (7, 5)])
def test_equal_to_ranking_all_pairs(spark, group, k):
    rng = np.random.default_rng(1)
    made = [rng.normal(size=20) / 4 for _ in range(150)]
    made += [made[3]] * 40 + [np.round(rng.normal(size=20)) for _ in range(150)]  # copies and many ties
    rows = [(int(i), v.tolist(), "x", 1) for i, v in zip(rng.permutation(len(made)) - 40, made)]
    rows += [(500, None, "x", 1), (550, [1.0, None], "x", 1), (600, [math.nan] * 20, "x", 1), (650, [math.inf] * 20, "x", 1), (None, [1.0] * 20, "x", 1)]
    rows += [(700, [1.0, 2.0], "x", 1), (701, [1.0, -2.0], "x", 1), (750, [], "x", 1), (751, [], "x", 1), (800, [0.0] * 3, "x", 1)]
    rows += [(900, [1e200, 3.0, 1.0, 1.0], "x", 1), (901, [-1e300, 1.0, 1.0, 1.0], "x", 1), (902, [1e7, 1e7, 1e7, 1.0], "x", 1), (903, [0.0, 1e6, 5.0, 1.0], "x", 1), (950, [2e6, 3e7, 1.0, 0.1], "x", 1)]
    got = top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, k=k, group_vectors=group)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, k)


def test_empty_table_and_repeated_rows(spark):
    rows = spark.createDataFrame([(0, [1.0], "", 1), (0, [1.0], "", 1), (1, [1.0], "", 1), (1, [1.0], "", 1)], SCHEMA)
    assert top_scores(rows.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert sorted(tuple(r) for r in top_scores(rows, F.col("vec_id") % 50 == 0).collect()) == [(0, 1, 1, 65536), (0, 2, 1, 65536)]


def test_whole_table(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    got = top_scores(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in got.collect()) == plain([tuple(r)[:2] for r in vectors.select("vec_id", "embedding").collect()], 5)
