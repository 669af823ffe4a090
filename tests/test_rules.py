"""A user's own rules, with fact combinations that reach no goal, in batch and on the stream."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from rigsight.operators.rules import DEFAULT_THRESHOLDS, RuleSet, decision_lookup, label_samples
from rigsight.operators.series import sequence_series
from rigsight.streaming.live import label_well_batch

# Drilling gives 119 and pumping without drilling 117; anything else keeps the last state.
RULES = RuleSet(rules=(((101,), (119,)), ((-101, 102), (201,)), ((201,), (117,))), goals=(117, 119))
T0 = dt.datetime(2026, 3, 1)
# Made-up samples: rate of penetration, flow, and the state worked out by hand.
SAMPLES = [(0.0, 0.0, 118), (0.0, 0.0, 118), (9.0, 0.0, 119), (0.0, 0.0, 119), (None, 0.0, 119), (0.0, 50.0, 117), (0.0, 1.0, 117), (0.0, 0.0, 117), (9.0, 50.0, 119), (0.0, 0.0, 119)]


@pytest.mark.parametrize("rows_per_chunk", [1, 3, 100])
def test_batch_holds_the_last_state_across_chunks(spark, rows_per_chunk):
    rows = [(w, i, T0 + dt.timedelta(seconds=i), rop, flow, 0.0, 0.0, 0.0) for w in (1, 2) for i, (rop, flow, _) in enumerate(SAMPLES)]
    raw = spark.createDataFrame(rows, "well_id long, sample_id long, ts timestamp, rop double, flow_in double, rpm double, block_pos double, hook_load double")
    weights = spark.createDataFrame([(1, 45.0)], "well_id long, block_weight double")
    got = label_samples(sequence_series(raw, rows=rows_per_chunk), weights, RULES).orderBy("well_id", "seq").collect()
    assert [r.state for r in got] == [s for _, _, s in SAMPLES] * 2


@pytest.mark.parametrize("cut", [1, 4, 7])
def test_stream_holds_the_last_state_across_batches(spark, cut):
    table = decision_lookup(spark, RULES)
    assert None in table
    frame = pd.DataFrame([
        {"msg_offset": i, "published_at": T0 + dt.timedelta(seconds=i), "well_id": 1, "ts": T0 + dt.timedelta(seconds=i), "seq": i, "block_weight": 45.0,
         "rop": rop, "flow_in": flow, "rpm": 0.0, "block_pos": 0.0, "hook_load": 0.0}
        for i, (rop, flow, _) in enumerate(SAMPLES)
    ])
    first, state = label_well_batch(frame[:cut], None, table, DEFAULT_THRESHOLDS)
    second, _ = label_well_batch(frame[cut:], state, table, DEFAULT_THRESHOLDS)
    assert [*first["state"], *second["state"]] == [s for _, _, s in SAMPLES]
