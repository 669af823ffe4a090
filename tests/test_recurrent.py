"""Scoring with a network from a file, against a plain loop over single numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from rigsight.operators.recurrent import read_network, score_windows


def made_weights(features: int, widths: tuple[int, ...], classes: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    out, width = {}, features
    for i, n in enumerate(widths):
        out |= {f"W{i}": rng.normal(size=(4 * n, width)), f"U{i}": rng.normal(size=(4 * n, n)), f"b{i}": rng.normal(size=4 * n)}
        width = n
    return out | {"V": rng.normal(size=(classes, width)), "e": rng.normal(size=classes)}


def plain_scores(weights: dict, window: list[list[float]]) -> list[float]:
    layers = sum(name.startswith("W") for name in weights)
    h = [[0.0] * weights[f"U{i}"].shape[1] for i in range(layers)]
    c = [list(x) for x in h]
    dot = lambda row, x: math.fsum(a * b for a, b in zip(row, x))
    logistic = lambda z: 1 / (1 + math.exp(-z)) if z > -700 else 0.0
    for x in window:
        for i in range(layers):
            n = len(h[i])
            z = [dot(weights[f"W{i}"][r], x) + dot(weights[f"U{i}"][r], h[i]) + weights[f"b{i}"][r] for r in range(4 * n)]
            c[i] = [logistic(z[n + j]) * c[i][j] + logistic(z[j]) * math.tanh(z[2 * n + j]) for j in range(n)]
            h[i] = x = [logistic(z[3 * n + j]) * math.tanh(c[i][j]) for j in range(n)]
    return [dot(row, x) + bias for row, bias in zip(weights["V"], weights["e"])]


@pytest.mark.parametrize(("widths", "length"), [((4,), 1), ((5, 3, 4), 7)])
def test_equal_to_plain_loop(spark, tmp_path, widths, length):
    weights = made_weights(3, widths, 4)
    np.savez(tmp_path / "w.npz", **weights)
    windows = np.random.default_rng(2).normal(size=(50, length, 3)) * 3
    table = spark.createDataFrame([(i, w.tolist()) for i, w in enumerate(windows)], "i int, x array<array<double>>")
    codes = [7, 5, 3, 1]
    for row in score_windows(table, (tmp_path / "w.npz").read_bytes(), length, codes).collect():
        scores = plain_scores(weights, row.x)
        assert row.predicted == codes[scores.index(max(scores))]
        assert row.score == pytest.approx(max(scores), rel=1e-12)


def test_weights_that_do_not_fit_are_refused(spark, tmp_path):
    weights = made_weights(3, (4,), 2)
    for name, wrong in (("U0", weights["U0"][:-1]), ("V", weights["V"][:, 1:])):
        np.savez(tmp_path / "w.npz", **{**weights, name: wrong})
        with pytest.raises(ValueError, match="shapes"):
            read_network((tmp_path / "w.npz").read_bytes())
    np.savez(tmp_path / "w.npz", **weights)
    with pytest.raises(ValueError, match="classes"):
        score_windows(spark.range(1).withColumn("x", F.array()), (tmp_path / "w.npz").read_bytes(), 1, [1])
