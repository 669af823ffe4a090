"""Physical plans: labelling and features stay in the JVM; filters reach the scan."""

from __future__ import annotations

import re

import pytest
from rigsight.operators import series
from rigsight.plans import common, labeling, profiles
from rigsight.plans.common import clean

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_runs_without_python(spark, odd):
    plan = _plan(labeling.rule_label_wells(spark, odd))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "Window" in plan


def _columns_read(plan: str) -> set[str]:
    return {c.split(":")[0] for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan) for c in schema.split(",")}


@pytest.mark.parametrize(
    ("report", "channels"),
    [(profiles.rop_histogram, {"rop"}), (profiles.hook_load_histogram, {"hook_load"}), (profiles.block_weight_mode, {"hook_load"})],
)
def test_reports_without_an_order_read_their_column_and_write_nothing(spark, odd, monkeypatch, report, channels):
    def fail(df):
        raise AssertionError("a report wrote an intermediate table")

    monkeypatch.setattr(series, "materialize", fail)
    monkeypatch.setattr(common, "materialize", fail)
    df = report(spark, odd)
    plan = df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert _columns_read(plan) == {"sample_id", "well_id", "ts", "ingested_at", *channels}


def test_ordered_jobs_copy_only_their_columns(spark, odd, monkeypatch):
    written = []
    keep = series.materialize
    monkeypatch.setattr(common, "materialize", lambda df: written.append(set(df.columns)) or keep(df))
    assert common.clean(spark, odd, ["rop"]).columns == ["sample_id", "well_id", "seq", "ts", "rop", "chunk"]
    assert written == [{"sample_id", "well_id", "ts", "rop", "chunk", "_local"}]
