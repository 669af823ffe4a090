"""Jobs on label intervals: manual runs, reviewer edits and write-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.operators import intervals
from rigsight.operators.cleaning import write_partitioned
from rigsight.plans.common import CLEAN_SAMPLES_CTE, clean, table


def manual_label_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Runs of equal manual labels per well as intervals, the table reviewers edit."""
    return intervals.label_runs(clean(spark, root, ["rig_state"]), "rig_state")


def resize_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Annotations after reviewers' edge moves."""
    return intervals.resize_intervals(table(spark, root, "annotations"), table(spark, root, "annotation_edits"))


def delete_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Annotations left after reviewers' deletions."""
    return intervals.delete_intervals(table(spark, root, "annotations"), table(spark, root, "annotation_edits"))


def insert_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Intervals added by reviewers' inserts."""
    return intervals.insert_intervals(table(spark, root, "annotations"), table(spark, root, "annotation_edits"))


def apply_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Sample labels after writing the annotations back."""
    return intervals.apply_intervals(clean(spark, root, ["rig_state"]), table(spark, root, "annotations"))


def apply_annotation_review(spark: SparkSession, root: str) -> DataFrame:
    """Corrected labels of every sample of the reviewed wells after applying all edits.

    Edits are applied as one set (resizes, deletes, inserts) and the corrected
    intervals are written back; samples of wells without annotations are left
    out, since nothing was reviewed there.
    """
    ann = table(spark, root, "annotations")
    reviewed = intervals.review_annotations(ann, table(spark, root, "annotation_edits"))
    samples = clean(spark, root, ["rig_state"]).join(ann.select("well_id").distinct(), "well_id", "left_semi")
    return intervals.apply_intervals(samples, reviewed, scope=intervals.review_scope(ann))


def write_reviewed_labels(spark: SparkSession, root: str, out: str) -> None:
    """Write corrected labels of the reviewed wells partitioned by well."""
    write_partitioned(apply_annotation_review(spark, root), out)


# Reference SQL (DuckDB) of the jobs above, as used by the tests.
MANUAL_LABEL_INTERVALS_SQL = CLEAN_SAMPLES_CTE + """, r AS (
  SELECT *, coalesce(lead(ts) OVER w, ts + INTERVAL 1 MICROSECOND) AS nts,
         CASE WHEN rig_state IS NOT NULL AND (lag(rig_state) OVER w IS DISTINCT FROM rig_state) THEN 1 ELSE 0 END AS nr
  FROM clean WINDOW w AS (PARTITION BY well_id ORDER BY seq)
), g AS (
  SELECT *, sum(nr) OVER (PARTITION BY well_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM r
)
SELECT well_id, min(seq) AS first_seq, max(seq) AS last_seq, min(ts) AS start_ts, max(nts) AS end_ts,
       CAST(any_value(rig_state) AS INTEGER) AS label
FROM g WHERE rig_state IS NOT NULL GROUP BY well_id, run"""

_SCOPE_CTE = """sc AS (SELECT well_id, min(start_ts) AS lo, max(end_ts) AS hi FROM annotations GROUP BY well_id)"""

RESIZE_INTERVALS_SQL = "WITH " + _SCOPE_CTE + """, mv AS (
  SELECT e.interval_no,
         arg_max(e.at_ts, e.edit_no) FILTER (WHERE e.edge = 'start') AS to_start,
         arg_max(e.at_ts, e.edit_no) FILTER (WHERE e.edge = 'end') AS to_end
  FROM annotation_edits e JOIN annotations a ON a.interval_no = e.interval_no AND a.well_id = e.well_id
  WHERE e.action = 'resize' GROUP BY e.interval_no
), s1 AS (
  SELECT a.interval_no, a.well_id, a.start_ts, a.end_ts, a.label, mv.to_start, mv.to_end, sc.lo, sc.hi,
         lead(a.start_ts) OVER (PARTITION BY a.well_id ORDER BY a.start_ts, a.interval_no) AS nxt
  FROM annotations a LEFT JOIN mv USING (interval_no) JOIN sc USING (well_id)
), s2 AS (
  SELECT *, CASE WHEN to_end IS NOT NULL AND least(to_end, coalesce(nxt, hi)) > start_ts
                 THEN least(to_end, coalesce(nxt, hi)) ELSE end_ts END AS end1
  FROM s1
), s3 AS (
  SELECT *, lag(end1) OVER (PARTITION BY well_id ORDER BY start_ts, interval_no) AS pe FROM s2
)
SELECT interval_no, well_id,
       CASE WHEN to_start IS NOT NULL AND greatest(to_start, coalesce(pe, lo)) < end1
            THEN greatest(to_start, coalesce(pe, lo)) ELSE start_ts END AS start_ts,
       end1 AS end_ts, label
FROM s3"""

DELETE_INTERVALS_SQL = """
SELECT a.interval_no, a.well_id, a.start_ts, a.end_ts, a.label FROM annotations a
WHERE NOT EXISTS (SELECT 1 FROM annotation_edits e WHERE e.action = 'delete' AND e.well_id = a.well_id
                  AND a.start_ts <= e.at_ts AND e.at_ts < a.end_ts)"""

INSERT_INTERVALS_SQL = "WITH " + _SCOPE_CTE + """, ins AS (
  SELECT * FROM annotation_edits e WHERE e.action = 'insert' AND NOT EXISTS (
    SELECT 1 FROM annotations a WHERE a.well_id = e.well_id AND a.start_ts <= e.at_ts AND e.at_ts <= a.end_ts)
), x AS (
  SELECT ins.edit_no, ins.well_id, ins.at_ts, ins.label, sc.hi,
         (SELECT min(a.start_ts) FROM annotations a WHERE a.well_id = ins.well_id AND a.start_ts > ins.at_ts) AS ns,
         lead(ins.at_ts) OVER (PARTITION BY ins.well_id ORDER BY ins.at_ts, ins.edit_no) AS ni
  FROM ins JOIN sc USING (well_id)
), y AS (
  SELECT *, least(coalesce(ns, hi), coalesce(ni, hi), hi) AS e FROM x
)
SELECT edit_no, well_id, at_ts AS start_ts, e AS end_ts, CAST(label AS INTEGER) AS label FROM y WHERE e > at_ts"""

APPLY_INTERVALS_SQL = CLEAN_SAMPLES_CTE + ", " + _SCOPE_CTE + """, m AS (
  SELECT c.sample_id, arg_max_null(a.label, a.interval_no) AS lab
  FROM clean c JOIN annotations a ON a.well_id = c.well_id AND a.start_ts <= c.ts AND c.ts < a.end_ts
  GROUP BY c.sample_id
)
SELECT c.sample_id, c.well_id, c.seq,
       CAST(CASE WHEN sc.well_id IS NOT NULL AND c.ts >= sc.lo AND c.ts <= sc.hi THEN m.lab ELSE c.rig_state END AS INTEGER) AS label
FROM clean c LEFT JOIN sc USING (well_id) LEFT JOIN m USING (sample_id)"""
