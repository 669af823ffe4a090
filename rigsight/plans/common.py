"""Inputs shared by many jobs: clean samples and labelled samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rigsight.operators.cleaning import CLEAN_COLUMNS, clean_in_chunks, keep_latest, state_codes
from rigsight.operators.series import add_chunk_offsets, materialize
from rigsight.operators.rules import FILLED_CHANNELS, label_samples, load_rule_set, rig_block_weights
from rigsight.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


_IDS = ("sample_id", "well_id", "ts")


def _samples(spark: SparkSession, root: str, columns: Sequence[str] | None) -> tuple[DataFrame, list[int]]:
    """Raw samples with the wanted columns only, and the valid label codes."""
    wanted = [c for c in CLEAN_COLUMNS if c not in (*_IDS, "seq") and (columns is None or c in columns)]
    raw = table(spark, root, "rig_samples").select(*_IDS, "ingested_at", *wanted)
    return raw, state_codes(table(spark, root, "rig_states")) if "rig_state" in wanted else []


def latest(spark: SparkSession, root: str, columns: Sequence[str] = ()) -> DataFrame:
    """Clean samples with the named columns in no order, for reports that need none; nothing is written."""
    return keep_latest(*_samples(spark, root, columns)).drop("ingested_at")


def clean(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean, numbered samples of every well (with ``chunk``) and the named columns, all by default.

    The deduplicated samples are written once with their position inside
    their chunk; sequence numbers are then added map-side from per-chunk
    offsets computed over the written table.
    """
    raw, codes = _samples(spark, root, columns)
    numbered = add_chunk_offsets(materialize(clean_in_chunks(raw, codes).drop("ingested_at")))
    return numbered.select(*[c for c in CLEAN_COLUMNS if c in numbered.columns], "chunk")


def labeled(spark: SparkSession, root: str, columns: Sequence[str] | None = (), keep_facts: bool = False) -> DataFrame:
    """Clean samples with the rule state, using supplied block weights or 45 klb.

    Holds the channels that the rules use and the named ``columns``; None gives all.
    """
    rule_set = load_rule_set(table(spark, root, "rig_rules"), table(spark, root, "rig_states"))
    weights = rig_block_weights(table(spark, root, "wells"))
    samples = clean(spark, root, None if columns is None else (*FILLED_CHANNELS, *columns))
    return label_samples(samples, weights, rule_set, keep_facts=keep_facts)


# Reference SQL (DuckDB) for the clean samples, used as the first CTEs of the
# reference queries of the jobs built on them.
_CLEAN_CHANNELS_SQL = ",\n         ".join(
    f"CASE WHEN isnan({c}) OR {c} = -999.25 THEN NULL ELSE {c} END AS {c}"
    for c in ("block_pos", "hook_load", "flow_in", "spp", "rpm", "rop", "bit_depth", "hole_depth", "wob", "torque")
)
CLEAN_SAMPLES_CTE = f"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY well_id, ts ORDER BY ingested_at DESC, sample_id DESC) AS rn
    FROM rig_samples) WHERE rn = 1
), clean AS (
  SELECT sample_id, well_id,
         CAST(row_number() OVER (PARTITION BY well_id ORDER BY ts) - 1 AS BIGINT) AS seq, ts,
         {_CLEAN_CHANNELS_SQL},
         CASE WHEN rig_state IN (SELECT code FROM rig_states) THEN rig_state END AS rig_state,
         rig_state AS stored_state
  FROM latest
)"""

# Rule state per clean sample (DuckDB), following the reduced default rule table.
LABELED_CTE = CLEAN_SAMPLES_CTE + """, filled AS (
  SELECT c.*, coalesce(w.block_weight, 45.0) AS block_weight,
         coalesce(last_value(rop IGNORE NULLS) OVER so_far, 0) AS f_rop,
         coalesce(last_value(flow_in IGNORE NULLS) OVER so_far, 0) AS f_flow_in,
         coalesce(last_value(rpm IGNORE NULLS) OVER so_far, 0) AS f_rpm,
         coalesce(last_value(block_pos IGNORE NULLS) OVER so_far, 0) AS f_block_pos,
         coalesce(last_value(hook_load IGNORE NULLS) OVER so_far, 0) AS f_hook_load
  FROM clean c LEFT JOIN wells w USING (well_id)
  WINDOW so_far AS (PARTITION BY c.well_id ORDER BY c.seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), facts AS (
  SELECT *, f_rop > 0.5 AS drilling, f_flow_in > 5 AS pumping, f_rpm > 30 AS rotating,
         abs(speed) < 0.2 AS static, NOT (abs(speed) < 0.2) AND speed > 0 AS down,
         f_hook_load - block_weight > 25 AS loaded
  FROM (SELECT *, coalesce(lag(f_block_pos) OVER (PARTITION BY well_id ORDER BY seq), 0) - f_block_pos AS speed
        FROM filled)
), labeled AS (
  SELECT *, CASE
      WHEN drilling THEN CASE WHEN rotating THEN 119 ELSE 120 END
      WHEN NOT (loaded AND NOT static) THEN 118
      WHEN NOT pumping THEN CASE WHEN down THEN 111 ELSE 112 END
      WHEN NOT rotating THEN CASE WHEN down THEN 114 ELSE 115 END
      ELSE CASE WHEN down THEN 116 ELSE 117 END END AS state
  FROM facts
), spans AS (
  SELECT *,
         coalesce(lead(ts) OVER w, ts + INTERVAL 1 MICROSECOND) AS next_ts,
         coalesce(lag(state) OVER w <> state, true) AS new_run
  FROM labeled WINDOW w AS (PARTITION BY well_id ORDER BY seq)
), runs AS (
  SELECT *, sum(CAST(new_run AS BIGINT)) OVER (PARTITION BY well_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS run_id
  FROM spans
)"""


def block_weights(spark: SparkSession, root: str, samples: DataFrame | None = None) -> DataFrame:
    """``(well_id, block_weight)``: the supplied value, else the hook-load histogram estimate.

    ``samples`` is the clean sample table when the caller already has it.
    """
    from pyspark.sql import functions as F

    from rigsight.operators.profiles import block_weight_histogram

    samples = latest(spark, root, ["hook_load"]) if samples is None else samples
    inferred = block_weight_histogram(samples).select("well_id", F.col("block_weight").alias("_i"))
    supplied = table(spark, root, "wells").select("well_id", F.col("block_weight").alias("_s"))
    return materialize(
        inferred.join(supplied, "well_id", "full").select("well_id", F.coalesce("_s", "_i").alias("block_weight"))
    )


# Block weight per well (DuckDB), the supplied value else the histogram estimate.
BLOCK_WEIGHTS_CTE = CLEAN_SAMPLES_CTE + """, bw_vals AS (
  SELECT well_id, CASE WHEN hook_load < 0 OR hook_load > 1000 THEN 0.0 ELSE hook_load END AS x
  FROM clean WHERE hook_load IS NOT NULL
), bw_rng AS (
  SELECT well_id, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM bw_vals GROUP BY well_id
), bw_bins AS (
  SELECT well_id, CAST(least(floor((x - lo) * (100.0 / (hi - lo))), 99) AS INTEGER) AS bin, lo, hi, count(*) AS n
  FROM bw_vals JOIN bw_rng USING (well_id) GROUP BY ALL
), bw_cand AS (
  SELECT well_id, bin, n, lo + bin * ((hi - lo) / 100.0) AS left_edge, (hi - lo) / 100.0 AS width FROM bw_bins
), bw_inferred AS (
  SELECT w.well_id, (SELECT left_edge + width / 2 FROM bw_cand c WHERE c.well_id = w.well_id AND c.left_edge < 100
                     ORDER BY n DESC, bin DESC LIMIT 1) AS block_weight
  FROM (SELECT DISTINCT well_id FROM bw_bins) w
), bw AS (
  SELECT well_id, coalesce(w.block_weight, i.block_weight) AS block_weight
  FROM bw_inferred i FULL JOIN wells w USING (well_id)
)"""
