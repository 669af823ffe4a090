"""Exact distributed quantiles equal NumPy's linear interpolation."""

from __future__ import annotations

import random

import numpy as np

from rigsight.operators.quantiles import exact_quantiles


def test_quantiles_match_numpy(spark):
    rng = random.Random(1)
    rows = []
    for g, n in enumerate([1, 2, 3, 50, 1000, 5000]):
        for _ in range(n):
            rows.append((g, rng.choice([0.0, 1.0, 0.5]) if g == 3 else rng.random() * (g + 1)))
    rows.append((4, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {
        r["g"]: (r["n"], r["q1"], r["med"], r["q3"])
        for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "med", "q3"], buckets=8).collect()
    }
    for g in range(6):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        want = np.quantile(vals, [0.25, 0.5, 0.75], method="linear")
        assert got[g][0] == len(vals)
        assert np.allclose(got[g][1:], want, atol=1e-12)
