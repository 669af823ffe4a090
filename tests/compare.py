"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "rig_samples", "wells", "rig_states", "rig_rules", "annotations", "annotation_edits", "surveys",
    "string_parts", "hole_sections", "load_curves", "signal_messages", "log_lines",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return _norm(float(v))
    except ImportError:
        pass
    return v


def _rounded(v):
    """For sorting alone: the last digits must not decide which rows are compared."""
    if isinstance(v, tuple):
        return tuple(map(_rounded, v))
    return float(f"{v:.9g}") if isinstance(v, float) else v


def _equal(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def _key(row):
    row = _rounded(row)
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(spark_df, root: str, sql: str) -> None:
    cols, ref = duckdb_rows(root, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in got_cols], (cols, got_cols)
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(ref)
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert _equal(g, w), f"first difference: {g} != {w}"
