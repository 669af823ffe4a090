"""Decoding, encoding and live labelling of broker records."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
import shutil
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from rigsight.operators.rules import  load_rule_set, rig_block_weights
from rigsight.plans.common import clean
from rigsight.sources.tables import read_table
from rigsight.streaming import live

SCHEMA = "msg_offset long, topic string, msg_key string, value string, published_at timestamp"
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

GOOD = ('{"well_id": 7, "ts": "2026-03-01T00:00:01.000Z", "seq": 1, "ROP [fph]": 1.5, "Flow In [gpm]": null, '
        '"Surface Rotation [rpm]": NaN, "Block Position [ft]": -999.25, "Hook Load [klb]": 80.0, "Extra [x]": 3.5}')
PLAIN = ('{"well_id": 7, "ts": "2026-03-01T00:00:02.000Z", "seq": 2, "ROP [fph]": 1.5, "Flow In [gpm]": 2, '
         '"Surface Rotation [rpm]": 3, "Block Position [ft]": 4, "Hook Load [klb]": 80.0, "Crew": "B", "Note": null}')


def _records(spark, rows):
    return spark.createDataFrame([(i, t, k, v, T0) for i, t, k, v in rows], SCHEMA)


def test_late_and_redelivered_records_are_labelled_once(spark, odd, tmp_path):
    """Made-up feed: the second file holds a record published two days before the first, and a copy."""
    def feed(name, rows):
        rows = [(i, "rawrigdata", str(w), GOOD.replace('"well_id": 7', f'"well_id": {w}'), t) for i, w, t in rows]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")

    rule_set = load_rule_set(read_table(spark, odd, "rig_rules"), read_table(spark, odd, "rig_states"))
    args = (rig_block_weights(read_table(spark, odd, "wells")), rule_set, read_table(spark, odd, "rig_states"))
    for rows in ([(1, 7, T0)], [(2, 8, T0 - dt.timedelta(days=2)), (1, 7, T0)]):
        feed("in", rows)
        live.run_live(spark, f"{tmp_path}/in", f"{tmp_path}/out", *args, checkpoint=f"{tmp_path}/ckpt")
    assert sorted(r.msg_offset for r in spark.read.parquet(f"{tmp_path}/out/labels").collect()) == [1, 2]
    topics = spark.read.parquet(f"{tmp_path}/out/topics")
    assert sorted(r.msg_offset for r in topics.collect()) == [1, 1, 1, 2, 2, 2]
    assert all("_spark_metadata" in os.listdir(f"{tmp_path}/out/{name}") for name in ("labels", "topics", "rejected"))


def test_late_records_keep_nan_and_null_as_sent(spark, odd, tmp_path):
    """Made-up feed: the second record is older than the first, and holds a NaN, a null and a sentinel."""
    older = GOOD.replace("2026-03-01", "2026-02-01")
    for key, value in (("ROP [fph]", "NaN"), ("Flow In [gpm]", "null"), ("Hook Load [klb]", "-999.25")):
        older = re.sub(re.escape(f'"{key}": ') + r"[^,}]+", f'"{key}": {value}', older)
    rows = [(1, "rawrigdata", "7", GOOD, T0), (2, "rawrigdata", "7", older, T0 + dt.timedelta(seconds=1))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/in")
    rule_set = load_rule_set(read_table(spark, odd, "rig_rules"), read_table(spark, odd, "rig_states"))
    args = (rig_block_weights(read_table(spark, odd, "wells")), rule_set, read_table(spark, odd, "rig_states"))
    live.run_live(spark, f"{tmp_path}/in", f"{tmp_path}/out", *args, checkpoint=f"{tmp_path}/ckpt")
    late = spark.read.parquet(f"{tmp_path}/out/labels").where("late").select("*", F.isnan("rop").alias("rop_nan")).first()
    assert (late.msg_offset, late.rop_nan, late.flow_in, late.hook_load, late.state) == (2, True, None, -999.25, None)


def test_feed_lands_where_only_workers_get_the_package(tmp_path):
    """The package comes as an archive added to the session, as on a cluster; the record is made up and comes twice."""
    package = shutil.make_archive(f"{tmp_path}/package", "zip", os.path.dirname(os.path.dirname(__file__)), "rigsight")
    code = f"""
import sys
sys.path.insert(0, {package!r})
from rigsight.session import local_session
from rigsight.streaming import live
spark = local_session(2, 2)
spark.sparkContext.addPyFile({package!r})
rows = spark.createDataFrame([(1, "rawrigdata", "7", {GOOD!r})] * 2, "msg_offset long, topic string, msg_key string, value string")
rows.selectExpr("*", "timestamp'2026-03-01' AS published_at").write.parquet("in")
live.land_feed(live.read_feed(spark, "in"), "out", "checkpoint")
assert spark.read.parquet("out/accepted").count() == 1
live.decode_stream(live.read_feed(spark, "in")).writeStream.format("parquet").option("path", "decoded").option("checkpointLocation", "more").trigger(availableNow=True).start().awaitTermination()
assert spark.read.parquet("decoded").count() == 1
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]


def test_feed_may_be_a_folder_of_files(spark, tmp_path):
    """Made-up records in two files of one table."""
    _records(spark, [(i, "rawrigdata", "7", GOOD) for i in range(6)]).repartition(2).write.parquet(f"{tmp_path}/feed.parquet")
    live.land_feed(live.read_feed(spark, str(tmp_path), "feed.parquet"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/out/accepted").count() == 6


def test_stored_feed_has_a_log_of_its_finished_files(spark, tmp_path):
    """Made-up records in two runs; a file left by a run that stopped early isn't in the log, and isn't read."""
    for i in range(2):
        _records(spark, [(i, "rawrigdata", "7", GOOD)]).write.mode("append").parquet(f"{tmp_path}/feed")
        live.land_feed(live.read_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    stored = spark.read.parquet(f"{tmp_path}/out/accepted")
    stored.coalesce(1).write.parquet(f"{tmp_path}/more")
    part = next(name for name in os.listdir(f"{tmp_path}/more") if name.endswith(".parquet"))
    shutil.copy(f"{tmp_path}/more/{part}", f"{tmp_path}/out/accepted/{part}")
    assert sorted(r.msg_offset for r in spark.read.parquet(f"{tmp_path}/out/accepted").collect()) == [0, 1]


def test_state_stores_follow_the_cores(spark, tmp_path):
    """One made-up record in a session with far more shuffle partitions than cores."""
    _records(spark, [(1, "rawrigdata", "7", GOOD)]).write.parquet(f"{tmp_path}/feed")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        live.land_feed(live.read_feed(spark, f"{tmp_path}/feed"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = [name for name in os.listdir(f"{tmp_path}/checkpoint/accepted/state/0") if name.isdigit()]
    assert 0 < len(stores) <= live.STORES_PER_CORE * spark.sparkContext.defaultParallelism


def test_offsets_are_kept_as_ranges():
    ranges, seen = [], set()
    for batch in ([5], [1, 2, 3], [9, 7], [4], [8, 6, 12], []):
        ranges, seen = live.add_offsets(ranges, batch), seen | set(batch)
        assert {x for a, b in ranges for x in range(a, b + 1)} == seen
    assert ranges == [[1, 9], [12, 12]]
    assert live.add_offsets([], range(100_000)) == [[0, 99_999]]
