"""Ingest jobs: raw CSV log lines to typed samples, and merging new sample batches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.operators import cleaning
from rigsight.operators.rules import FILLED_CHANNELS, RuleSet, label_samples, load_rule_set, rig_block_weights
from rigsight.operators.series import add_chunks, materialize, number_rows
from rigsight.plans.common import CLEAN_SAMPLES_CTE, table
from rigsight.session import checkpoint_dir
from rigsight.sources import csv_logs, versions


def ingest_csv_logs(spark: SparkSession, root: str) -> DataFrame:
    """Typed samples with canonical channel names from exported log lines of every layout."""
    return csv_logs.ingest_log_lines(table(spark, root, "log_lines"))


def annotate_logs(lines: DataFrame, block_weights: DataFrame, rule_set: RuleSet, headers: csv_logs.Headers = csv_logs.CHANNEL_HEADERS) -> DataFrame:
    """Label exported logs by the rules, each file as a series of its own.

    Files without the time or a channel that the rules need are left out
    (``csv_logs.incomplete_log_files`` lists them).  ``block_weights`` has one per
    well; others use 45 klb.  Returns the file's columns with ``seq`` and ``state``.
    """
    bad = csv_logs.incomplete_log_files(lines, FILLED_CHANNELS, headers)
    parsed = csv_logs.parse_log_lines(lines, headers).where(F.col("reason").isNull()).join(bad, "file_name", "left_anti")
    samples = materialize(parsed.select(*csv_logs.SAMPLE_COLUMNS))
    # The labelling works per ``well_id``; here that is the file.
    series = samples.withColumnsRenamed({"well_id": "of_well", "file_name": "well_id"})
    files = series.select("well_id", F.col("of_well")).distinct().join(
        block_weights.select(F.col("well_id").alias("of_well"), "block_weight"), "of_well", "left"
    )
    numbered = number_rows(add_chunks(series), order=("ts", "line_no"))
    labelled = label_samples(numbered, files.select("well_id", "block_weight"), rule_set)
    return labelled.drop("chunk", "speed", "block_weight").withColumnsRenamed({"well_id": "file_name", "of_well": "well_id"})


def annotate_exported_logs(spark: SparkSession, root: str, renames: dict[str, str] | None = None, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Exported logs of any layout with a rig state on every line, ready for review."""
    states = table(spark, root, "rig_states")
    headers = csv_logs.own_headers(renames, aliases)
    out = annotate_logs(table(spark, root, "log_lines"), rig_block_weights(table(spark, root, "wells")), load_rule_set(table(spark, root, "rig_rules"), states), headers)
    names = states.select(F.col("code").alias("state"), "name")
    return out.join(names, "state", "left").select("file_name", F.col("line_no").cast("int"), "well_id", "ts", "seq", "state", "name")


def write_annotated_logs(annotated: DataFrame, path: str) -> None:
    """Save annotated logs as CSV with a header, one folder per exported file."""
    annotated.sortWithinPartitions("file_name", "seq").write.option("header", True).partitionBy("file_name").csv(path)


def log_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Exported log lines that did not parse, with the reason."""
    return csv_logs.rejected_log_lines(table(spark, root, "log_lines"))


# Reference SQL (DuckDB) of the jobs above, as used by the tests.
_PARSED_LINES_CTE = """
WITH heads AS (
  SELECT file_name, max(CASE WHEN line_no = 1 THEN trim(line) END) AS header,
         max(CASE WHEN line_no = 2 THEN trim(line) END) AS units
  FROM log_lines WHERE line_no <= 2 GROUP BY file_name
), b AS (
  SELECT l.file_name, l.line_no, l.line, list_transform(string_split(l.line, ','), lambda x: trim(x)) AS f,
         list_transform(string_split(h.header, ','), lambda x: trim(x)) AS h
  FROM log_lines l JOIN heads h USING (file_name)
  WHERE l.line_no > 2 AND trim(l.line) <> '' AND trim(l.line) IS DISTINCT FROM h.header
    AND trim(l.line) IS DISTINCT FROM h.units
), p AS (
  SELECT *, coalesce(list_position(h, 'TIME'), 0) AS p_t, coalesce(list_position(h, 'YYYY/MM/DD'), 0) AS p_d,
         coalesce(list_position(h, 'HH:MM:SS'), 0) AS p_c,
         coalesce(list_position(h, 'BPOS'), list_position(h, 'Block Height (feet)'), 0) AS p_bp,
         coalesce(list_position(h, 'RPMA'), list_position(h, 'Rotary RPM (RPM)'), 0) AS p_rpm,
         coalesce(list_position(h, 'MFIA'), list_position(h, 'Total Pump Output (gal_per_min)'), 0) AS p_fl,
         coalesce(list_position(h, 'HKLA'), list_position(h, 'Hook Load (klbs)'), 0) AS p_hk,
         coalesce(list_position(h, 'Bit Depth (feet)'), 0) AS p_bd,
         coalesce(list_position(h, 'DMEA'), list_position(h, 'Hole Depth (feet)'), 0) AS p_hd,
         coalesce(list_position(h, 'ROPA'), list_position(h, 'Rate Of Penetration (ft_per_hr)'), 0) AS p_rop
  FROM b
), v AS (
  SELECT *, coalesce(CASE WHEN p_t > 0 THEN TRY_CAST(f[p_t] AS TIMESTAMPTZ) END,
                     CASE WHEN p_d > 0 AND p_c > 0 THEN try_strptime(f[p_d] || ' ' || f[p_c], '%Y/%m/%d %H:%M:%S') END) AS ts
  FROM p
)
"""

INGEST_CSV_LOGS_SQL = _PARSED_LINES_CTE + """
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, CAST(regexp_extract(file_name, '^(\\d+)_', 1) AS BIGINT) AS well_id, ts,
""" + ",\n".join(
    f"  CASE WHEN p_{p} > 0 AND f[p_{p}] <> '' AND TRY_CAST(f[p_{p}] AS DOUBLE) <> -999.25 AND NOT isnan(TRY_CAST(f[p_{p}] AS DOUBLE))"
    f" THEN TRY_CAST(f[p_{p}] AS DOUBLE) END AS {c}"
    for p, c in (("bp", "block_pos"), ("rpm", "rpm"), ("fl", "flow_in"), ("hk", "hook_load"), ("bd", "bit_depth"),
                 ("hd", "hole_depth"), ("rop", "rop"))
) + """
FROM v WHERE len(f) = len(h) AND ts IS NOT NULL"""



MERGE_CUTOFF = "2026-04-01T00:00:00Z"
MOST_PARTS = 10
MERGED_COLUMNS = ("sample_id", "well_id", "seq", "ts", "hook_load", "flow_in", "block_pos", "rig_state")


def _write_part(spark: SparkSession, path: str, rows: DataFrame) -> str:
    """Store the complete rows of some wells, and which wells they are."""
    part = versions.new_part(path)
    rows.sortWithinPartitions("well_id").write.partitionBy("well_id").parquet(f"{part}/samples")
    wells = spark.read.parquet(f"{part}/samples").select(F.col("well_id").cast("bigint"))
    wells.distinct().write.parquet(f"{part}/wells")
    return part


def write_stored_table(raw: DataFrame, codes: list[int], path: str) -> None:
    """Write the clean per-well table (with arrival times) partitioned by well; it replaces an older one."""
    spark = raw.sparkSession
    versions.commit(spark, path, [_write_part(spark, path, cleaning.clean_for_storage(raw, codes))])


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean per-well table: of each well, the part that holds it last."""
    out = later = None
    for part in reversed(versions.current_parts(spark, path)):
        rows = spark.read.parquet(f"{part}/samples").withColumn("well_id", F.col("well_id").cast("bigint"))
        wells = spark.read.parquet(f"{part}/wells")
        rows = rows if later is None else rows.join(later, "well_id", "left_anti")
        out = rows if out is None else out.unionByName(rows)
        later = wells if later is None else later.unionByName(wells)
    return out


def merge_into_table(spark: SparkSession, path: str, batch: DataFrame, codes: list[int]) -> None:
    """Merge a raw batch into the clean table at ``path``.

    The touched wells are written anew, and the table switches to them in one
    step; a run that stops before leaves the table as it was.  Merging the same
    batch again gives the same rows.  Once a table has many parts, they are
    joined into one.
    """
    stored = read_stored_table(spark, path)
    merged = materialize(cleaning.merge_batch(stored, batch, codes))
    parts = versions.current_parts(spark, path)
    if len(parts) >= MOST_PARTS:
        merged = merged.unionByName(stored.join(merged.select("well_id").distinct(), "well_id", "left_anti"))
        parts = []
    versions.commit(spark, path, [*parts, _write_part(spark, path, merged)])


def merge_sample_batch(spark: SparkSession, root: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Clean table of samples that arrived before ``cutoff``, merged with those that arrived later.

    The result equals cleaning all samples at once.
    """
    raw = table(spark, root, "rig_samples")
    codes = cleaning.state_codes(table(spark, root, "rig_states"))
    at = F.lit(cutoff).cast("timestamp")
    path = f"{checkpoint_dir(spark).rstrip('/')}/rigsight-merge-{uuid.uuid4().hex}"
    write_stored_table(raw.where(F.col("ingested_at") < at), codes, path)
    merge_into_table(spark, path, raw.where(F.col("ingested_at") >= at), codes)
    return read_stored_table(spark, path).select(*MERGED_COLUMNS)


MERGE_SAMPLE_BATCH_SQL = CLEAN_SAMPLES_CTE + """
SELECT sample_id, well_id, seq, ts, hook_load, flow_in, block_pos, rig_state FROM clean"""

LOG_LINE_QUARANTINE_SQL = _PARSED_LINES_CTE + """
SELECT file_name, line_no, line, CASE WHEN len(f) <> len(h) THEN 'field count' ELSE 'bad time' END AS reason
FROM v WHERE len(f) <> len(h) OR ts IS NULL"""
