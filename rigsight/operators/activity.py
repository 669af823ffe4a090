"""Time spent per rig state, runs, connections, trips and drilling rate.

All of these start from labelled samples (``state`` per sample).  A sample
holds its state from its own ``ts`` to the next sample's ``ts``; the last
sample of a well holds it for one microsecond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigsight.operators.quantiles import exact_quantiles
from rigsight.operators.series import KEY, runs_in_one_pass

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_DAY = 86_400_000_000
CONNECTION_STATE = 118
TRIP_STATES = (111, 112)
DRILLING_STATES = (119, 120)
ROTARY_STATE = 119


def _value_changes(cur, prev):
    return ~cur.eqNullSafe(prev)


def with_spans(labeled: DataFrame, col: str = "state") -> DataFrame:
    """Add ``next_ts``, ``span_us`` (time until the next sample), ``new_run`` and ``run_id``.

    ``run_id`` is the 0-based number of the run of equal ``col`` within the well.
    """
    d = runs_in_one_pass(labeled, col, _value_changes)
    return d.withColumn("span_us", F.unix_micros("next_ts") - F.unix_micros("ts"))


def state_time_budget(labeled: DataFrame, states: DataFrame) -> DataFrame:
    """Per well and state: samples, runs, hours and the state name."""
    d = with_spans(labeled)
    agg = d.groupBy(KEY, "state").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(F.col("new_run").cast("long")).alias("runs"),
        (F.sum("span_us") / F.lit(MICROS_PER_HOUR)).alias("hours"),
    )
    names = states.select(F.col("code").alias("state"), "name")
    return agg.join(names, "state", "left").select(KEY, "state", "name", "samples", "runs", "hours")


def runs_table(labeled: DataFrame) -> DataFrame:
    """One row per run: ``well_id, run_id, state, start_ts, end_ts, samples`` and ``last_run``."""
    d = with_spans(labeled)
    runs = d.groupBy(KEY, "run_id").agg(
        F.max("state").alias("state"),
        F.min("ts").alias("start_ts"),
        F.max("next_ts").alias("end_ts"),
        F.count(F.lit(1)).alias("samples"),
    )
    last = runs.groupBy(KEY).agg(F.max("run_id").alias("_last"))
    return runs.join(last, KEY).withColumn("last_run", F.col("run_id") == F.col("_last")).drop("_last")


def connection_time_stats(labeled: DataFrame, state: int = CONNECTION_STATE) -> DataFrame:
    """Per well: count, mean, median and longest in-slips run between other runs, in minutes."""
    runs = runs_table(labeled)
    conn = runs.where((F.col("state") == state) & (F.col("run_id") > 0) & ~F.col("last_run"))
    minutes = (F.unix_micros("end_ts") - F.unix_micros("start_ts")) / F.lit(MICROS_PER_MINUTE)
    conn = conn.withColumn("_min", minutes)
    stats = conn.groupBy(KEY).agg(F.avg("_min").alias("mean_min"), F.max("_min").alias("max_min"))
    median = exact_quantiles(conn, [KEY], "_min", [0.5], ["median_min"])
    return median.join(stats, KEY).select(
        KEY, F.col("n").cast("long").alias("connections"), "mean_min", "median_min", "max_min"
    )


def trip_speed(labeled: DataFrame, states: tuple[int, ...] = TRIP_STATES) -> DataFrame:
    """Per well and tripping state: runs, distance, hours and feet per hour.

    A run counts when at least two of its samples have a bit depth; its
    distance is between the first and last of those and its time between them.
    """
    d = with_spans(labeled).where(F.col("state").isin(list(states)))
    has = F.when(F.col("bit_depth").isNotNull(), F.col("seq"))
    runs = d.groupBy(KEY, "state", "run_id").agg(
        F.count("bit_depth").alias("_n"),
        F.min_by("bit_depth", has).alias("_d0"),
        F.max_by("bit_depth", has).alias("_d1"),
        F.min_by("ts", has).alias("_t0"),
        F.max_by("ts", has).alias("_t1"),
    ).where(F.col("_n") >= 2)
    runs = runs.withColumns(
        {
            "_dist": F.abs(F.col("_d1") - F.col("_d0")),
            "_hours": (F.unix_micros("_t1") - F.unix_micros("_t0")) / F.lit(MICROS_PER_HOUR),
        }
    )
    out = runs.groupBy(KEY, "state").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("_dist").alias("distance_ft"),
        F.sum("_hours").alias("hours"),
    )
    return out.withColumn("ft_per_hour", F.try_divide(F.col("distance_ft"), F.col("hours")))


def rop_by_depth(labeled: DataFrame, bin_ft: float = 100.0) -> DataFrame:
    """Per well and hole-depth bin: drilling samples, mean ROP and the rotary share."""
    d = labeled.where(
        F.col("state").isin(list(DRILLING_STATES)) & F.col("hole_depth").isNotNull() & F.col("rop").isNotNull()
    )
    d = d.withColumn("bin", F.floor(F.col("hole_depth") / F.lit(bin_ft)).cast("long"))
    return d.groupBy(KEY, "bin").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("rop").alias("mean_rop"),
        F.avg((F.col("state") == ROTARY_STATE).cast("double")).alias("rotary_share"),
    )


def daily_activity_hours(labeled: DataFrame, states: DataFrame) -> DataFrame:
    """Hours per well, UTC day and state, splitting each sample's span at UTC midnights.

    Days are counted on the epoch microsecond axis, so the result does not
    depend on the session time zone.
    """
    d = with_spans(labeled)
    day_us = F.lit(MICROS_PER_DAY)
    us0, us1 = F.unix_micros("ts"), F.unix_micros("next_ts")
    days = F.sequence(F.floor(us0 / day_us), F.floor((us1 - 1) / day_us))
    d = d.select(KEY, "state", us0.alias("_us0"), us1.alias("_us1"), F.explode(days).alias("_day"))
    start = F.greatest(F.col("_us0"), F.col("_day") * day_us)
    end = F.least(F.col("_us1"), (F.col("_day") + 1) * day_us)
    d = d.withColumn("_us", end - start)
    agg = d.groupBy(KEY, "_day", "state").agg((F.sum("_us") / F.lit(MICROS_PER_HOUR)).alias("hours"))
    agg = agg.withColumn("day", F.date_from_unix_date(F.col("_day").cast("int")))
    names = states.select(F.col("code").alias("state"), "name")
    return agg.where(F.col("hours") > 0).join(names, "state", "left").select(KEY, "day", "state", "name", "hours")


def fact_combinations(labeled_with_facts: DataFrame) -> DataFrame:
    """Occurring combinations of the six facts, their sample count and state."""
    facts = ["drilling", "pumping", "rotating", "down", "static", "loaded"]
    return labeled_with_facts.groupBy(*facts).agg(
        F.count(F.lit(1)).alias("samples"), F.max("state").alias("state")
    )
