"""Cleaning, profiling and paging jobs over the sample table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.functions.columns import CHANNELS
from rigsight.operators import profiles
from rigsight.operators.cleaning import CLEAN_COLUMNS, dedupe_report, keep_latest, state_codes, write_partitioned
from rigsight.operators.series import latest_per_timestamp, materialize, sequence_series
from rigsight.plans.common import CLEAN_SAMPLES_CTE, clean, latest, table

SLICE_START = "2026-03-01T00:00:00Z"
SLICE_END = "2026-03-08T00:00:00Z"
TRAINING_COLUMNS = ("block_pos", "hook_load", "flow_in", "spp", "rpm", "rop", "bit_depth", "rig_state")


def clean_samples(spark: SparkSession, root: str) -> DataFrame:
    """One deduplicated, ordered series per well with sentinels as NULL."""
    return clean(spark, root).select(*CLEAN_COLUMNS)


def write_clean_table(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the clean table partitioned by well; returns the per-well dedupe counts."""
    write_partitioned(clean(spark, root), out)
    return dedupe_report(table(spark, root, "rig_samples"))


def sample_dedupe_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per well: rows read, exact copies dropped and superseded re-sends dropped by cleaning."""
    return dedupe_report(table(spark, root, "rig_samples"))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Samples with every training channel and a valid label present."""
    return profiles.drop_incomplete(clean(spark, root, TRAINING_COLUMNS), TRAINING_COLUMNS).select(
        "sample_id", "well_id", "seq", "rig_state"
    )


def slice_range(spark: SparkSession, root: str) -> DataFrame:
    """Samples in the week starting 2026-03-01 UTC (end excluded).

    Only the week is cleaned; of earlier samples, distinct times are counted.
    """
    raw = table(spark, root, "rig_samples").select("sample_id", "well_id", "ts", "ingested_at", "hook_load")
    week = sequence_series(keep_latest(profiles.slice_range(raw, SLICE_START, SLICE_END), []))
    earlier = raw.where(F.col("ts") < F.lit(SLICE_START).cast("timestamp")).select("well_id", "ts").distinct()
    earlier = materialize(earlier.groupBy("well_id").agg(F.count("ts").alias("_before")))
    seq = (F.col("seq") + F.coalesce("_before", F.lit(0))).alias("seq")
    return week.join(earlier, "well_id", "left").select("sample_id", "well_id", seq, "ts", "hook_load")


def missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per well and channel, flagged over 10 percent."""
    return profiles.missing_report(latest(spark, root, CHANNELS), CHANNELS)


def channel_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and span per well and channel."""
    return profiles.channel_ranges(latest(spark, root, CHANNELS), CHANNELS).select(
        "well_id", "channel", "min", "max", "span"
    )


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct stored label codes per well."""
    return profiles.distinct_labels(table(spark, root, "rig_samples"))


def label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Valid, stray and missing labels per well."""
    latest = latest_per_timestamp(table(spark, root, "rig_samples").select("well_id", "ts", "ingested_at", "sample_id", "rig_state"))
    codes = state_codes(table(spark, root, "rig_states"))
    return profiles.label_coverage(latest, codes).select(
        "well_id", F.col("samples").cast("long"), F.col("labelled").cast("long"),
        F.col("stray").cast("long"), F.col("unlabelled").cast("long"), "coverage",
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Copies, re-sends, late samples and the worst delay per well."""
    return profiles.late_arrival_report(table(spark, root, "rig_samples"))


def hook_load_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Hook-load counts in 100 equal bins per well."""
    return profiles.hook_load_bins(latest(spark, root, ["hook_load"])).select(
        "well_id", F.col("bin").cast("int"), "lo", F.col("n").cast("long")
    )


def block_weight_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Block weight inferred from the fullest low hook-load bin."""
    return profiles.block_weight_histogram(latest(spark, root, ["hook_load"]))


def block_weight_mode(spark: SparkSession, root: str) -> DataFrame:
    """Block weight inferred as the most frequent positive hook load."""
    return profiles.block_weight_mode(latest(spark, root, ["hook_load"]))


def well_block_weights(spark: SparkSession, root: str) -> DataFrame:
    """Supplied block weight per well, else the histogram estimate."""
    inferred = profiles.block_weight_histogram(latest(spark, root, ["hook_load"]))
    return profiles.well_block_weights(table(spark, root, "wells"), inferred)


def rop_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Drilling ROP counts in 10 ft/h bins per well."""
    return profiles.rop_histogram(latest(spark, root, ["rop"]))


def split_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Six-hour page number of every sample, counted from its well's first sample."""
    return profiles.split_by_time(latest(spark, root), 6.0).select("sample_id", "well_id", "segment")


def split_by_rows(spark: SparkSession, root: str) -> DataFrame:
    """Segments of 3,600 consecutive samples per well."""
    return profiles.split_by_rows(clean(spark, root, ()), 3600).select("sample_id", "well_id", "segment")


def sample_excerpts(spark: SparkSession, root: str) -> DataFrame:
    """100 reproducible 30-sample excerpts per well."""
    return profiles.sample_excerpts(clean(spark, root, ()), 100, 30, 0)


# Reference SQL (DuckDB) of the jobs above, as used by the tests.
_CHANNEL_LIST = ", ".join(CHANNELS)

CLEAN_SAMPLES_SQL = CLEAN_SAMPLES_CTE + f"""
SELECT sample_id, well_id, seq, ts, {_CHANNEL_LIST}, rig_state FROM clean"""

DROP_INCOMPLETE_SQL = CLEAN_SAMPLES_CTE + """
SELECT sample_id, well_id, seq, rig_state FROM clean
WHERE block_pos IS NOT NULL AND hook_load IS NOT NULL AND flow_in IS NOT NULL AND spp IS NOT NULL
  AND rpm IS NOT NULL AND rop IS NOT NULL AND bit_depth IS NOT NULL AND rig_state IS NOT NULL"""

SLICE_RANGE_SQL = CLEAN_SAMPLES_CTE + """
SELECT sample_id, well_id, seq, ts, hook_load FROM clean
WHERE ts >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-08 00:00:00+00'"""

MISSING_REPORT_SQL = CLEAN_SAMPLES_CTE + ", per_channel AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT well_id, '{c}' AS channel, {i} AS idx, count(*) - count({c}) AS missing, count(*) AS samples FROM clean GROUP BY well_id"
    for i, c in enumerate(CHANNELS)
) + """
)
SELECT well_id, channel, missing, samples, 100.0 * missing / samples AS pct, 100.0 * missing / samples > 10 AS flagged,
       row_number() OVER (PARTITION BY well_id ORDER BY missing DESC, idx) = 1 AS worst
FROM per_channel"""

CHANNEL_RANGES_SQL = CLEAN_SAMPLES_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT well_id, '{c}' AS channel, min({c}) AS min, max({c}) AS max, max({c}) - min({c}) AS span FROM clean GROUP BY well_id"
    for c in CHANNELS
)

DISTINCT_LABELS_SQL = """
SELECT well_id, list_sort(list(DISTINCT rig_state)) AS labels, CAST(count(DISTINCT rig_state) AS INTEGER) AS n_labels
FROM rig_samples WHERE rig_state IS NOT NULL GROUP BY well_id"""

LABEL_COVERAGE_SQL = CLEAN_SAMPLES_CTE + """
SELECT well_id, count(*) AS samples, count(rig_state) AS labelled,
       count(stored_state) - count(rig_state) AS stray, count(*) - count(stored_state) AS unlabelled,
       count(rig_state) / count(*) AS coverage
FROM clean GROUP BY well_id"""

LATE_ARRIVAL_REPORT_SQL = """
WITH ids AS (
  SELECT well_id, sample_id, count(*) AS copies, any_value(ts) AS ts,
         max(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS delay
  FROM rig_samples GROUP BY well_id, sample_id
), pairs AS (
  SELECT well_id, ts, count(*) AS ids FROM ids GROUP BY well_id, ts
)
SELECT i.well_id, sum(copies) AS rows, sum(copies) - count(*) AS duplicate_rows,
       (SELECT count(*) FROM pairs p WHERE p.well_id = i.well_id AND p.ids > 1) AS resent,
       count(*) FILTER (WHERE delay > 600) AS late, max(delay) AS max_delay_s
FROM ids i GROUP BY i.well_id"""

_HOOK_BINS_CTE = CLEAN_SAMPLES_CTE + """, vals AS (
  SELECT well_id, CASE WHEN hook_load < 0 OR hook_load > 1000 THEN 0.0 ELSE hook_load END AS x
  FROM clean WHERE hook_load IS NOT NULL
), rng AS (
  SELECT well_id, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals GROUP BY well_id
), bins AS (
  SELECT well_id, CAST(least(floor((x - lo) * (100.0 / (hi - lo))), 99) AS INTEGER) AS bin, lo, hi, count(*) AS n
  FROM vals JOIN rng USING (well_id) GROUP BY ALL
)"""

HOOK_LOAD_HISTOGRAM_SQL = _HOOK_BINS_CTE + """
SELECT well_id, bin, lo + bin * ((hi - lo) / 100.0) AS lo, n FROM bins"""

BLOCK_WEIGHT_HISTOGRAM_SQL = _HOOK_BINS_CTE + """, cand AS (
  SELECT well_id, bin, n, lo + bin * ((hi - lo) / 100.0) AS left_edge, (hi - lo) / 100.0 AS width FROM bins
)
SELECT w.well_id, (SELECT left_edge + width / 2 FROM cand c WHERE c.well_id = w.well_id AND c.left_edge < 100
                   ORDER BY n DESC, bin DESC LIMIT 1) AS block_weight
FROM (SELECT DISTINCT well_id FROM bins) w"""

BLOCK_WEIGHT_MODE_SQL = CLEAN_SAMPLES_CTE + """, counts AS (
  SELECT well_id, hook_load, count(*) AS n FROM clean WHERE hook_load > 0 GROUP BY ALL
)
SELECT w.well_id, (SELECT hook_load FROM counts c WHERE c.well_id = w.well_id ORDER BY n DESC, hook_load LIMIT 1) AS block_weight
FROM (SELECT DISTINCT well_id FROM clean) w"""

WELL_BLOCK_WEIGHTS_SQL = "WITH inferred AS (" + BLOCK_WEIGHT_HISTOGRAM_SQL + """)
SELECT w.well_id, coalesce(w.block_weight, i.block_weight) AS block_weight,
       CASE WHEN w.block_weight IS NOT NULL THEN 'supplied' ELSE 'inferred' END AS source
FROM wells w LEFT JOIN inferred i USING (well_id)"""

ROP_HISTOGRAM_SQL = CLEAN_SAMPLES_CTE + """
SELECT well_id, CAST(floor(rop / 10) AS BIGINT) AS bin, 10.0 * floor(rop / 10) AS lo, count(*) AS n
FROM clean WHERE rop > 0.5 GROUP BY ALL"""

SPLIT_BY_TIME_SQL = CLEAN_SAMPLES_CTE + """
SELECT sample_id, well_id,
       CAST(floor((epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY well_id))) / 21600000000.0) AS BIGINT) AS segment
FROM clean"""

SPLIT_BY_ROWS_SQL = CLEAN_SAMPLES_CTE + """
SELECT sample_id, well_id, CAST(floor(seq / 3600) AS BIGINT) AS segment FROM clean"""

SAMPLE_EXCERPTS_SQL = CLEAN_SAMPLES_CTE + """, wells_n AS (
  SELECT well_id, count(*) AS n FROM clean GROUP BY well_id HAVING count(*) >= 30
), ex AS (
  SELECT well_id, i AS excerpt,
         CAST(CAST(('0x' || substr(md5('0|' || well_id || '|' || i), 1, 15)) AS UBIGINT) % CAST(n - 29 AS UBIGINT) AS BIGINT) AS start
  FROM wells_n, range(100) r(i)
)
SELECT ex.well_id, CAST(excerpt AS INTEGER) AS excerpt, CAST(o AS INTEGER) AS "offset", c.sample_id
FROM ex, range(30) q(o) JOIN clean c ON c.well_id = ex.well_id AND c.seq = ex.start + o"""

SAMPLE_DEDUPE_COUNTS_SQL = """
WITH ids AS (
  SELECT well_id, sample_id, count(*) AS copies, any_value(ts) AS ts FROM rig_samples GROUP BY well_id, sample_id
), per_ts AS (
  SELECT well_id, ts, sum(copies) AS rows, count(*) AS ids FROM ids GROUP BY well_id, ts
)
SELECT well_id, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(rows) - sum(ids) AS BIGINT) AS duplicates_dropped,
       CAST(sum(ids) - count(*) AS BIGINT) AS resends_dropped
FROM per_ts GROUP BY well_id"""
