"""CSV log ingestion and batch merging."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rigsight.operators import cleaning
from rigsight.plans import ingest
from rigsight.sources import csv_logs
from rigsight.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_reference_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(ingest.ingest_csv_logs(spark, root), root, ingest.INGEST_CSV_LOGS_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quarantine_matches_reference_sql(spark, folder, request):
    root = request.getfixturevalue(folder)
    assert_same(ingest.log_line_quarantine(spark, root), root, ingest.LOG_LINE_QUARANTINE_SQL)


def test_columns_bind_by_header_name(spark):
    # Made-up log lines: two layouts, a units line, a repeated header, a blank and a junk line.
    lines = [
        ("7_a_long.csv", 1, "YYYY/MM/DD,HH:MM:SS,Hook Load (klbs),Block Height (feet)"),
        ("7_a_long.csv", 2, ",,klbs,feet"),
        ("7_a_long.csv", 3, "2026/01/02,03:04:05, 80.5 ,12"),
        ("7_a_long.csv", 4, "YYYY/MM/DD,HH:MM:SS,Hook Load (klbs),Block Height (feet)"),
        ("7_a_long.csv", 5, "   "),
        ("7_a_long.csv", 6, "2026/01/02,03:04:06,-999.25,"),
        ("7_a_long.csv", 7, "#### junk ####"),
        ("8_b.csv", 1, "BPOS,TIME,HKLA"),
        ("8_b.csv", 2, "ft,,klb"),
        ("8_b.csv", 3, "10.5,2026-01-02T03:04:05Z,NaN"),
        ("8_b.csv", 4, "10.5,not a time,1"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {(r["file_name"], r["line_no"]): r for r in csv_logs.ingest_log_lines(df).collect()}
    assert set(got) == {("7_a_long.csv", 3), ("7_a_long.csv", 6), ("8_b.csv", 3)}
    r = got[("7_a_long.csv", 3)]
    assert (r["well_id"], r["hook_load"], r["block_pos"], r["rpm"]) == (7, 80.5, 12.0, None)
    assert got[("7_a_long.csv", 6)]["hook_load"] is None and got[("7_a_long.csv", 6)]["block_pos"] is None
    assert (got[("8_b.csv", 3)]["block_pos"], got[("8_b.csv", 3)]["hook_load"]) == (10.5, None)
    bad = {(r["file_name"], r["line_no"]): r["reason"] for r in csv_logs.rejected_log_lines(df).collect()}
    assert bad == {("7_a_long.csv", 7): "field count", ("8_b.csv", 4): "bad time"}


def test_log_files_are_numbered_per_file(spark):
    folder = tempfile.mkdtemp(prefix="rigsight-logs-")
    for name, n in (("1_x.csv", 5), ("2_y.csv", 3)):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(f"{name} line {i}" for i in range(1, n + 1)) + "\n")
    got = {(r["file_name"], r["line_no"]): r["line"] for r in csv_logs.read_log_files(spark, folder).collect()}
    assert got == {(f, i): f"{f} line {i}" for f, n in (("1_x.csv", 5), ("2_y.csv", 3)) for i in range(1, n + 1)}


def test_merge_equals_cleaning_everything(spark, odd):
    assert_same(ingest.merge_sample_batch(spark, odd), odd, ingest.MERGE_SAMPLE_BATCH_SQL)


def test_merge_in_two_batches_and_rerun(spark, odd):
    raw = read_table(spark, odd, "rig_samples")
    codes = cleaning.state_codes(read_table(spark, odd, "rig_states"))
    path = tempfile.mkdtemp(prefix="rigsight-merge-test-") + "/table"
    t1, t2 = F.lit("2026-03-01").cast("timestamp"), F.lit("2026-05-01").cast("timestamp")
    ingest.write_stored_table(raw.where(F.col("ingested_at") < t1), codes, path)
    second = raw.where(F.col("ingested_at") >= t2)
    ingest.merge_into_table(spark, path, raw.where((F.col("ingested_at") >= t1) & (F.col("ingested_at") < t2)), codes)
    ingest.merge_into_table(spark, path, second, codes)
    ingest.merge_into_table(spark, path, second, codes)
    assert_same(ingest.read_stored_table(spark, path).select(*ingest.MERGED_COLUMNS), odd, ingest.MERGE_SAMPLE_BATCH_SQL)


def test_stopped_merge_leaves_the_table_and_a_rerun_completes_it(spark, odd, monkeypatch):
    raw = read_table(spark, odd, "rig_samples")
    codes = cleaning.state_codes(read_table(spark, odd, "rig_states"))
    path = tempfile.mkdtemp(prefix="rigsight-merge-test-") + "/table"
    cut = F.lit(ingest.MERGE_CUTOFF).cast("timestamp")
    ingest.write_stored_table(raw.where(F.col("ingested_at") < cut), codes, path)
    before = sorted(map(tuple, ingest.read_stored_table(spark, path).select("sample_id", "seq").collect()))
    late = raw.where(F.col("ingested_at") >= cut)

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr(ingest.versions, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.merge_into_table(spark, path, late, codes)
    assert sorted(map(tuple, ingest.read_stored_table(spark, path).select("sample_id", "seq").collect())) == before
    monkeypatch.setattr(ingest, "MOST_PARTS", 2)
    for _ in range(3):  # the second run joins all parts into one
        ingest.merge_into_table(spark, path, late, codes)
        assert_same(ingest.read_stored_table(spark, path).select(*ingest.MERGED_COLUMNS), odd, ingest.MERGE_SAMPLE_BATCH_SQL)


def test_only_full_times_are_times(spark):
    """Made-up lines whose time is a clock time, a year, a date, and a full time with and without a zone."""
    times = ["12:30", "2026", "2026-01-02", "2026-01-02T03:04:05.5Z", "2026-01-02 03:04:05+01:00"]
    lines = [("1_a.csv", 1, "TIME,BPOS"), ("1_a.csv", 2, ",ft"), *(("1_a.csv", i, f"{t},1") for i, t in enumerate(times, 3))]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert {r.line_no for r in csv_logs.rejected_log_lines(df).collect()} == {3, 4, 5}
    assert {r.line_no for r in csv_logs.ingest_log_lines(df).collect()} == {6, 7}
