"""Interval jobs equal their DuckDB reference queries; write-back restores labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rigsight.operators import intervals as ops
from rigsight.plans import intervals
from rigsight.plans.common import clean
from tests.compare import assert_same

CASES = [
    (intervals.manual_label_intervals, intervals.MANUAL_LABEL_INTERVALS_SQL),
    (intervals.resize_intervals, intervals.RESIZE_INTERVALS_SQL),
    (intervals.delete_intervals, intervals.DELETE_INTERVALS_SQL),
    (intervals.insert_intervals, intervals.INSERT_INTERVALS_SQL),
    (intervals.apply_intervals, intervals.APPLY_INTERVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_runs_written_back_restore_labels(spark, odd):
    samples = clean(spark, odd)
    runs = ops.label_runs(samples).withColumn("interval_no", F.col("first_seq"))
    back = ops.apply_intervals(samples, runs)
    got = back.join(samples.select("sample_id", "rig_state"), "sample_id")
    assert got.where(F.col("rig_state").isNotNull() & ~F.col("label").eqNullSafe(F.col("rig_state"))).count() == 0


def test_reviewed_intervals_never_overlap_inserts(spark, odd):
    from rigsight.sources.tables import read_table

    ann = read_table(spark, odd, "annotations")
    edits = read_table(spark, odd, "annotation_edits")
    reviewed = ops.review_annotations(ann, edits)
    added = reviewed.where(F.col("interval_no") < 0).alias("i")
    kept = reviewed.where(F.col("interval_no") >= 0).alias("k")
    overlap = added.join(
        kept,
        (F.col("i.well_id") == F.col("k.well_id"))
        & (F.col("i.start_ts") < F.col("k.end_ts"))
        & (F.col("k.start_ts") < F.col("i.end_ts")),
    )
    assert overlap.count() == 0


def test_review_equals_the_sql_steps_in_order(spark, odd):
    import os

    import duckdb

    from tests.compare import normalized

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("rig_samples", "rig_states", "annotation_edits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(odd, t + '.parquet')}')")
    con.execute(f"CREATE TABLE original AS SELECT * FROM read_parquet('{os.path.join(odd, 'annotations.parquet')}')")
    con.execute("CREATE VIEW annotations AS SELECT * FROM original")
    con.execute("CREATE TABLE resized AS " + intervals.RESIZE_INTERVALS_SQL)
    con.execute("CREATE OR REPLACE VIEW annotations AS SELECT * FROM resized")
    con.execute("CREATE TABLE kept AS " + intervals.DELETE_INTERVALS_SQL)
    con.execute("CREATE OR REPLACE VIEW annotations AS SELECT * FROM kept")
    reviewed_scope = lambda sql: sql.replace("FROM annotations GROUP BY", "FROM original GROUP BY")
    con.execute("CREATE TABLE added AS " + reviewed_scope(intervals.INSERT_INTERVALS_SQL))
    con.execute(
        "CREATE OR REPLACE VIEW annotations AS SELECT * FROM kept UNION ALL "
        "SELECT -edit_no AS interval_no, well_id, start_ts, end_ts, label FROM added"
    )
    want = con.execute(
        "SELECT * FROM (" + reviewed_scope(intervals.APPLY_INTERVALS_SQL) + ") WHERE well_id IN (SELECT well_id FROM original)"
    ).fetchall()
    got = [tuple(r) for r in intervals.apply_annotation_review(spark, odd).collect()]
    assert normalized(got) == normalized(want)


HOUR = "2026-03-01 {:02}:00:00"


@pytest.mark.parametrize(
    ("intervals_of_well", "edits", "expected"),
    [
        # Delete the last interval: its samples lose their label.
        ([(0, 2, 111), (2, 4, 112)], [("delete", 3, None)], [111, 111, None, None, None, 9]),
        # Delete the first.
        ([(0, 2, 111), (2, 4, 112)], [("delete", 0, None)], [None, None, 112, 112, None, 9]),
        # Delete the only one.
        ([(0, 4, 111)], [("delete", 1, None)], [None, None, None, None, None, 9]),
        # Delete the last and put a corrected one in its place.
        ([(0, 2, 111), (2, 4, 112)], [("delete", 3, None), ("insert", 3, 117)], [111, 111, None, 117, None, 9]),
    ],
    ids=["last", "first", "only", "replaced"],
)
def test_deleted_intervals_leave_their_samples_unlabelled(spark, intervals_of_well, edits, expected):
    """One well with hourly samples from 0:00 to 5:00, all labelled 9; reviewed from 0:00 to 4:00."""
    at = lambda c: F.to_timestamp(c)
    annotations = spark.createDataFrame([(i, 1, HOUR.format(a), HOUR.format(b), x) for i, (a, b, x) in enumerate(intervals_of_well)],
                                        "interval_no long, well_id long, s string, e string, label int")
    annotations = annotations.select("interval_no", "well_id", at("s").alias("start_ts"), at("e").alias("end_ts"), "label")
    edits = spark.createDataFrame([(i, 1, k, None, None, HOUR.format(t), x) for i, (k, t, x) in enumerate(edits, 1)],
                                  "edit_no long, well_id long, action string, interval_no long, edge string, t string, label int").withColumn("at_ts", at("t"))
    samples = spark.createDataFrame([(i, 1, i, HOUR.format(i), 9) for i in range(6)], "sample_id long, well_id long, seq long, t string, rig_state int")
    samples = samples.withColumn("ts", at("t"))
    reviewed = ops.review_annotations(annotations, edits)
    labels = ops.apply_intervals(samples, reviewed, scope=ops.review_scope(annotations)).orderBy("seq").collect()
    assert [r.label for r in labels] == expected
