"""Results do not depend on how wells are cut into chunks."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from rigsight.operators.series import ROWS_PER_CHUNK_CONF, add_chunks
from rigsight.plans import intervals, labeling, profiles
from tests.compare import assert_same


@pytest.fixture
def tiny_chunks(spark):
    spark.conf.set(ROWS_PER_CHUNK_CONF, "37")
    yield
    spark.conf.unset(ROWS_PER_CHUNK_CONF)


@pytest.mark.parametrize(
    "job,sql",
    [
        (profiles.clean_samples, profiles.CLEAN_SAMPLES_SQL),
        (labeling.rule_label_wells, labeling.RULE_LABEL_WELLS_SQL),
        (labeling.state_time_budget, labeling.STATE_TIME_BUDGET_SQL),
        (labeling.connection_time_stats, labeling.CONNECTION_TIME_STATS_SQL),
        (labeling.trip_speed, labeling.TRIP_SPEED_SQL),
        (labeling.daily_activity_hours, labeling.DAILY_ACTIVITY_HOURS_SQL),
        (intervals.manual_label_intervals, intervals.MANUAL_LABEL_INTERVALS_SQL),
        (intervals.resize_intervals, intervals.RESIZE_INTERVALS_SQL),
        (intervals.insert_intervals, intervals.INSERT_INTERVALS_SQL),
        (intervals.delete_intervals, intervals.DELETE_INTERVALS_SQL),
    ],
    ids=["clean", "labels", "budget", "connections", "trips", "daily", "manual", "resize", "insert", "delete"],
)
def test_small_chunks_give_the_same_rows(spark, odd, tiny_chunks, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_stray_times_and_outages_leave_chunks_even(spark):
    """20,000 one-second samples, one of them from 1970, with a month's outage halfway."""
    second = F.when(F.col("id") == 0, 0).when(F.col("id") < 10_000, F.col("id") + 1_770_000_000).otherwise(F.col("id") + 1_772_600_000)
    samples = spark.range(20_000).select(F.lit(1).alias("well_id"), second.cast("timestamp").alias("ts"))
    chunks = add_chunks(samples, rows=100).groupBy("chunk").agg(F.count("*").alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    rows = chunks.orderBy("chunk").collect()
    assert max(r.n for r in rows) <= 110 and len(rows) <= 220
    assert all(a.hi < b.lo for a, b in zip(rows, rows[1:]))
