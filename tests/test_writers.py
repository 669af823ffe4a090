"""Every writer produces a readable table with the rows of its job."""

from __future__ import annotations

from pyspark.sql import functions as F
from rigsight.plans import  labeling, profiles
from rigsight.sources.tables import read_table


def test_clean_and_labelled_tables(spark, odd, tmp_path):
    dropped = profiles.write_clean_table(spark, odd, str(tmp_path / "clean"))
    assert spark.read.parquet(str(tmp_path / "clean")).count() == profiles.clean_samples(spark, odd).count()
    raw = read_table(spark, odd, "rig_samples").count()
    kept = profiles.clean_samples(spark, odd).count()
    totals = dropped.agg(F.sum("rows"), F.sum("duplicates_dropped"), F.sum("resends_dropped")).first()
    assert totals[0] == raw and totals[1] + totals[2] == raw - kept
    labeling.write_labeled_table(spark, odd, str(tmp_path / "labels"))
    labelled = spark.read.parquet(str(tmp_path / "labels"))
    assert labelled.count() == kept and "state" in labelled.columns and "hook_load" in labelled.columns
