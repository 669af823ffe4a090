"""Rule labelling jobs and the reports built on the labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigsight.operators import activity
from rigsight.operators.cleaning import write_partitioned
from rigsight.operators.decisions import Fact, Rule, label_by_own_rules
from rigsight.operators.intervals import label_runs
from rigsight.operators.rules import FACT_IDS, RuleSet, hold_last_state, load_rule_set, lookup_state, decision_lookup
from rigsight.plans.common import LABELED_CTE, labeled, table


def rule_label_wells(spark: SparkSession, root: str) -> DataFrame:
    """Rig state of every sample of every well from the facts and the rule table."""
    return labeled(spark, root).select("sample_id", "well_id", "seq", "ts", "state")


#: Facts on weight on bit and pump pressure tell circulating (121) and static (124) off slips, which the standard rules lack.
OWN_FACTS = (Fact(107, "wob", ">", 5), Fact(108, "spp", ">", 500))
OWN_RULES: tuple[Rule, ...] = (
    ((107, 103), (119,)),
    ((107, -103), (120,)),
    ((-101, -107, 105, 106, 102, 108), (121,)),
    ((-101, -107, 105, 106, -102), (124,)),
)
OWN_GOALS = (119, 120, 121, 124)


def label_with_own_facts(spark: SparkSession, root: str, facts: Sequence[Fact] = OWN_FACTS, rules: Sequence[Rule] = OWN_RULES,
                         goals: Sequence[int] = OWN_GOALS) -> DataFrame:
    """Rig state of every sample, with a user's own facts and rules taking precedence over the standard ones."""
    channels = sorted({c for f in facts for c in (f.channel, f.minus) if c} - {"speed", "block_weight"})
    samples = labeled(spark, root, channels, keep_facts=True)
    samples = label_by_own_rules(samples, facts, rules, goals, {number: F.col(name) for name, number in FACT_IDS.items()})
    names = table(spark, root, "rig_states").select(F.col("code").alias("state"), "name")
    return samples.select("sample_id", "well_id", "seq", "state").join(names, "state", "left").select("sample_id", "well_id", "seq", "state", "name")


def write_labeled_table(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> None:
    """Write clean samples with their raw channels and the rule state, partitioned by well."""
    write_partitioned(labeled(spark, root, None).drop("speed"), out, fmt)


def state_time_budget(spark: SparkSession, root: str) -> DataFrame:
    """Samples, runs and hours per well and rule state, with state names."""
    return activity.state_time_budget(labeled(spark, root), table(spark, root, "rig_states"))


def connection_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median and longest connection per well, in minutes."""
    return activity.connection_time_stats(labeled(spark, root))


def trip_speed(spark: SparkSession, root: str) -> DataFrame:
    """Tripping speed per well and direction in feet per hour."""
    return activity.trip_speed(labeled(spark, root, ["bit_depth"])).select(
        "well_id", "state", "runs", "distance_ft", "hours", "ft_per_hour"
    )


def rop_by_depth(spark: SparkSession, root: str) -> DataFrame:
    """Mean ROP and rotary share per well and 100 ft of hole depth."""
    return activity.rop_by_depth(labeled(spark, root, ["hole_depth"]))


def daily_activity_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours per UTC day and rule state for every well."""
    return activity.daily_activity_hours(labeled(spark, root), table(spark, root, "rig_states"))


def rule_fact_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Occurring fact combinations with their sample counts and states."""
    return activity.fact_combinations(labeled(spark, root, keep_facts=True)).select(
        "drilling", "pumping", "rotating", "down", "static", "loaded",
        F.col("samples").cast("long").alias("samples"), F.col("state").cast("int").alias("state"),
    )


PUMPED_STATE = 121  # pumping while the string hangs still


def still_string_rules(spark: SparkSession, root: str) -> RuleSet:
    """A changed rule set: a string that hangs still is no longer in slips, but pumps or keeps its state."""
    current = load_rule_set(table(spark, root, "rig_rules"), table(spark, root, "rig_states"))
    rules = [r for r in current.rules if r[0] != (105,)]
    return RuleSet((*rules, ((-101, 105, 106, 102), (PUMPED_STATE,))), (*current.goals, PUMPED_STATE), current.thresholds)


def relabeled(spark: SparkSession, root: str, changed: RuleSet) -> DataFrame:
    """Every sample with its state under the current and under changed rules.

    ``held`` tells that the changed rules reach no goal, so the well's last new
    state goes on.  The facts are those of the current thresholds.
    """
    now = labeled(spark, root, keep_facts=True).withColumnRenamed("state", "old_state")
    new = now.withColumn("state", lookup_state(decision_lookup(spark, changed)))
    return hold_last_state(new.withColumn("held", F.col("state").isNull())).withColumnRenamed("state", "new_state").select(
        "sample_id", "well_id", "seq", "old_state", "new_state", "held"
    )


def rule_change_impact(spark: SparkSession, root: str, changed: RuleSet | None = None) -> DataFrame:
    """How many samples of each well a changed rule set would move from which state to which."""
    rows = relabeled(spark, root, changed or still_string_rules(spark, root))
    return rows.groupBy("well_id", "old_state", "new_state").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if("held").alias("held")
    )


def label_review_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Stretches without a manual label or with one that the rules contradict, longest first in each well."""
    samples = labeled(spark, root, ["rig_state"])
    # One number per (label, suggested) pair, so that a change of either starts a new stretch.
    pair = F.coalesce("rig_state", F.lit(-1)).cast("long") * F.lit(1 << 32) + F.col("state")
    samples = samples.withColumn("pair", F.when(~F.col("rig_state").eqNullSafe(F.col("state")), pair))
    runs = label_runs(samples, "pair", "long")
    label = F.floor(F.col("label") / F.lit(1 << 32)).cast("int")
    length = F.unix_micros("end_ts") - F.unix_micros("start_ts")
    first_longest = Window.partitionBy("well_id").orderBy(length.desc(), "first_seq")
    return runs.select(
        "well_id", "first_seq", "last_seq", "start_ts", "end_ts", F.when(label >= 0, label).alias("label"),
        (F.col("label") - label.cast("long") * F.lit(1 << 32)).cast("int").alias("suggested"),
        (F.col("last_seq") - F.col("first_seq") + 1).alias("samples"),
        F.row_number().over(first_longest).cast("long").alias("priority"),
    )


# Reference SQL (DuckDB) of the jobs above, as used by the tests.
RULE_LABEL_WELLS_SQL = LABELED_CTE + """
SELECT sample_id, well_id, seq, ts, state FROM labeled"""

STATE_TIME_BUDGET_SQL = LABELED_CTE + """
SELECT well_id, state, s.name, count(*) AS samples, sum(CAST(new_run AS BIGINT)) AS runs,
       sum(epoch_us(next_ts) - epoch_us(ts)) / 3600000000.0 AS hours
FROM spans LEFT JOIN rig_states s ON s.code = spans.state
GROUP BY well_id, state, s.name"""

CONNECTION_TIME_STATS_SQL = LABELED_CTE + """, run_rows AS (
  SELECT well_id, run_id, max(state) AS state, min(ts) AS start_ts, max(next_ts) AS end_ts
  FROM runs GROUP BY well_id, run_id
), conn AS (
  SELECT r.well_id, (epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0 AS m
  FROM run_rows r JOIN (SELECT well_id, max(run_id) AS last FROM run_rows GROUP BY well_id) l USING (well_id)
  WHERE r.state = 118 AND r.run_id > 0 AND r.run_id < l.last
)
SELECT well_id, count(*) AS connections, avg(m) AS mean_min, quantile_cont(m, 0.5) AS median_min, max(m) AS max_min
FROM conn GROUP BY well_id"""

TRIP_SPEED_SQL = LABELED_CTE + """, per_run AS (
  SELECT well_id, state, run_id, count(*) AS n,
         abs(arg_max(bit_depth, seq) - arg_min(bit_depth, seq)) AS dist,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 3600000000.0 AS h
  FROM runs WHERE state IN (111, 112) AND bit_depth IS NOT NULL
  GROUP BY well_id, state, run_id
)
SELECT well_id, state, count(*) AS runs, sum(dist) AS distance_ft, sum(h) AS hours,
       CASE WHEN sum(h) = 0 THEN NULL ELSE sum(dist) / sum(h) END AS ft_per_hour
FROM per_run WHERE n >= 2 GROUP BY well_id, state"""

ROP_BY_DEPTH_SQL = LABELED_CTE + """
SELECT well_id, CAST(floor(hole_depth / 100) AS BIGINT) AS bin, count(*) AS samples, avg(rop) AS mean_rop,
       avg(CASE WHEN state = 119 THEN 1.0 ELSE 0.0 END) AS rotary_share
FROM labeled WHERE state IN (119, 120) AND hole_depth IS NOT NULL AND rop IS NOT NULL
GROUP BY well_id, bin"""

DAILY_ACTIVITY_HOURS_SQL = LABELED_CTE + """, utc AS (
  SELECT well_id, state, timezone('UTC', ts) AS t0, timezone('UTC', next_ts) AS t1 FROM spans
), days AS (
  SELECT well_id, state, t0, t1,
         unnest(generate_series(CAST(CAST(t0 AS DATE) AS TIMESTAMP),
                                CAST(CAST(t1 - INTERVAL 1 MICROSECOND AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS d
  FROM utc
)
SELECT well_id, CAST(d AS DATE) AS day, state, s.name,
       sum(epoch_us(least(t1, d + INTERVAL 1 DAY)) - epoch_us(greatest(t0, d))) / 3600000000.0 AS hours
FROM days LEFT JOIN rig_states s ON s.code = days.state
GROUP BY well_id, day, state, s.name HAVING hours > 0"""

RULE_FACT_COMBINATIONS_SQL = LABELED_CTE + """
SELECT drilling, pumping, rotating, down, static, loaded, count(*) AS samples, max(state) AS state
FROM labeled GROUP BY ALL"""


RULE_CHANGE_IMPACT_SQL = LABELED_CTE + """, changed AS (
  SELECT *, CASE WHEN loaded AND static AND NOT drilling THEN CASE WHEN pumping THEN 121 END ELSE state END AS reached
  FROM labeled
), held AS (
  SELECT *, coalesce(last_value(reached IGNORE NULLS) OVER (PARTITION BY well_id ORDER BY seq), 118) AS new_state FROM changed
)
SELECT well_id, state AS old_state, new_state, count(*) AS samples, count(*) FILTER (WHERE reached IS NULL) AS held
FROM held GROUP BY ALL"""

LABEL_REVIEW_WORKLIST_SQL = LABELED_CTE + """, marked AS (
  SELECT *, coalesce(lead(ts) OVER w, ts + INTERVAL 1 MICROSECOND) AS following, rig_state IS DISTINCT FROM state AS needs
  FROM labeled WINDOW w AS (PARTITION BY well_id ORDER BY seq)
), cut AS (
  SELECT *, CASE WHEN needs AND NOT coalesce(lag(needs) OVER w AND lag(rig_state) OVER w IS NOT DISTINCT FROM rig_state
                                             AND lag(state) OVER w = state, false) THEN 1 ELSE 0 END AS starts
  FROM marked WINDOW w AS (PARTITION BY well_id ORDER BY seq)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY well_id ORDER BY seq) AS stretch FROM cut
), stretches AS (
  SELECT well_id, min(seq) AS first_seq, max(seq) AS last_seq, min(ts) AS start_ts, max(following) AS end_ts,
         any_value(rig_state) AS label, any_value(state) AS suggested, count(*) AS samples
  FROM numbered WHERE needs GROUP BY well_id, stretch
)
SELECT *, row_number() OVER (PARTITION BY well_id ORDER BY end_ts - start_ts DESC, first_seq) AS priority FROM stretches"""

LABEL_WITH_OWN_FACTS_SQL = LABELED_CTE + """, own AS (
  SELECT l.*, coalesce(last_value(wob IGNORE NULLS) OVER so_far, 0) > 5 AS weighted, coalesce(last_value(spp IGNORE NULLS) OVER so_far, 0) > 500 AS pressed
  FROM labeled l WINDOW so_far AS (PARTITION BY well_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), decided AS (
  SELECT sample_id, well_id, seq, CASE
      WHEN weighted THEN CASE WHEN rotating THEN 119 ELSE 120 END
      WHEN NOT drilling AND static AND loaded AND pumping AND pressed THEN 121
      WHEN NOT drilling AND static AND loaded AND NOT pumping THEN 124
      ELSE state END AS state
  FROM own
)
SELECT sample_id, well_id, seq, state, name FROM decided LEFT JOIN rig_states ON code = state"""
