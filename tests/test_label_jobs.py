"""Jobs that compare, review or adopt labels, against reference SQL or a plain computation."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rigsight.plans import ingest, labeling
from rigsight.sources import csv_logs
from rigsight.sources.tables import read_table


def test_every_accepted_log_line_gets_a_state(spark, odd):
    lines = read_table(spark, odd, "log_lines")
    bad = csv_logs.incomplete_log_files(lines, ["rop", "flow_in", "rpm", "block_pos", "hook_load"])
    accepted = ingest.ingest_csv_logs(spark, odd).join(bad, "file_name", "left_anti")
    annotated = ingest.annotate_exported_logs(spark, odd)
    assert annotated.where("state is null or name is null").count() == 0
    assert annotated.select("file_name", "line_no").exceptAll(accepted.select("file_name", "line_no")).count() == 0
    assert annotated.count() == accepted.count()
    ends = annotated.groupBy("file_name").agg(F.min("seq").alias("a"), F.max("seq").alias("b"), F.count("*").alias("n"))
    assert ends.where("a <> 0 or b <> n - 1").count() == 0


def test_own_header_names_and_column_order(spark, tmp_path):
    """Made-up exports: the same samples under known names and under a user's own, and one file without a rate."""
    rows = [("2026-01-01T00:00:0{}Z", 9.0, 50, 60, 30.0 - i, 90) for i in range(4)]
    known = [("1_a.csv", 1, "TIME,ROPA,MFIA,RPMA,BPOS,HKLA"), ("1_a.csv", 2, "")]
    own = [("2_b.csv", 1, "HKLA,My Rate,RPMA,BPOS,MFIA,TIME"), ("2_b.csv", 2, "")]
    for i, (t, rop, flow, rpm, pos, load) in enumerate(rows):
        t = t.format(i)
        known.append(("1_a.csv", i + 3, f"{t},{rop},{flow},{rpm},{pos},{load}"))
        own.append(("2_b.csv", i + 3, f"{load},{rop},{rpm},{pos},{flow},{t}"))
    lines = spark.createDataFrame([*known, *own, ("3_c.csv", 1, "TIME,BPOS")], "file_name string, line_no int, line string")
    weights = spark.createDataFrame([(1, 45.0)], "well_id long, block_weight double")
    rules = labeling.load_rule_set(spark.createDataFrame([(1, [101], [119])], "rule_id int, premises array<int>, conclusions array<int>"),
                                   spark.createDataFrame([(119, True)], "code int, rule_goal boolean"))
    headers = csv_logs.own_headers(renames={"My Rate": "rop"})
    annotated = ingest.annotate_logs(lines, weights, rules, headers)
    ingest.write_annotated_logs(annotated, f"{tmp_path}/logs")
    got = defaultdict(list)
    for r in spark.read.option("header", True).csv(f"{tmp_path}/logs").orderBy("seq").collect():
        got[r.file_name].append((r.rop, r.block_pos, r.state))
    assert got["1_a.csv"] == got["2_b.csv"] == [("9.0", str(30.0 - i), "119") for i in range(4)]
    assert {r.file_name: r.missing for r in csv_logs.incomplete_log_files(lines, ["rop", "block_pos"]).collect()} == {"2_b.csv": ["rop"], "3_c.csv": ["rop"]}
