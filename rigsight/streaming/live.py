"""Live rig state: label a feed of sensor messages per well as they arrive.

The feed is read as a stream.  Records are deduplicated on ``msg_offset``,
decoded, and grouped by well into a
stateful Pandas function.  Per well the state holds the last processed
``(ts, seq)``, the last filled value of each channel and the last state, so
the output equals labelling the well's messages in one pass, however they
are split into micro-batches and across restarts (the state lives in the
checkpoint).

Within a micro-batch a well's messages are handled with vectorised NumPy and
pandas operations (running maxima, forward fills, a 64-entry decision table),
not a per-row loop.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from rigsight.operators.messages import CHANNEL_KEYS, JSON_OPTIONS, MESSAGE_CHANNELS, SIGNAL_TOPIC, decoded_channels, json_members, parse_records
from rigsight.operators.rules import DEFAULT_BLOCK_WEIGHT, DEFAULT_THRESHOLDS, FACTS, HOLD_STATE, RuleSet, decision_lookup
from rigsight.session import checkpoint_dir

SENTINEL = -999.25
FILES_PER_BATCH = 16
OFFSETS_PER_BLOCK = 100_000
STORES_PER_CORE = 2
# Keeps state on disk, as it holds every well's last signals, and bounds the memory of all stores of a machine together.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("well_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("late", T.BooleanType()),
        T.StructField("state", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MESSAGE_CHANNELS]
    + [T.StructField("signals", T.StringType()), T.StructField("nan_channels", T.IntegerType())]
)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("last_ts", T.LongType()),
        T.StructField("last_seq", T.LongType()),
        T.StructField("last_state", T.IntegerType()),
    ]
    + [T.StructField(f"f_{c}", T.DoubleType()) for c in MESSAGE_CHANNELS]
    + [T.StructField("last_numbers", T.StringType())]
)


def _micros(ts):
    import numpy as np
    import pandas as pd

    t = pd.to_datetime(ts)
    if getattr(t.dt, "tz", None) is not None:
        t = t.dt.tz_convert("UTC").dt.tz_localize(None)
    return t.to_numpy(dtype="datetime64[us]").astype(np.int64)


def filtered_signals(value: str, channels: Mapping[str, float], last: dict[str, str]) -> str:
    """A record's JSON object with cleaned numbers, for downstream consumers.

    The five channels take their filled values.  Under any other key NaN and
    -999.25 give way to the last good number in ``last``, which is kept up to
    date, else 0.  Everything else stays as sent.
    """
    out = {}
    for key, text in (json_members(value) or {}).items():
        if key in channels:
            text = repr(float(channels[key]))
        elif text == "NaN" or text[0] in "-0123456789":
            if text == "NaN" or (text != "-Infinity" and float(text) == SENTINEL):
                text = last.get(key, "0")
            else:
                last[key] = text
        out[key] = text
    out["Delta Time"] = "1.0"
    return "{" + ", ".join(f"{json.dumps(k)}: {v}" for k, v in out.items()) + "}"


def label_well_batch(pdf, prior: tuple | None, table: Sequence[int | None], thresholds: Mapping[str, float],
                     hold: int = HOLD_STATE):
    """Label one well's messages of one micro-batch.

    ``pdf`` has ``msg_offset, published_at, well_id, ts, seq, block_weight`` and
    the raw channels, and ``value`` if the filtered signals are wanted.  Returns ``(output frame, new state tuple or None)``.
    """
    import numpy as np
    import pandas as pd

    pdf = pdf.sort_values(["published_at", "msg_offset"], kind="stable").reset_index(drop=True)
    n = len(pdf)
    floor = np.iinfo(np.int64).min
    if prior is None:
        last_ts, last_seq, last_state = floor, floor, None
        last_vals, last_numbers = {c: 0.0 for c in MESSAGE_CHANNELS}, {}
    else:
        last_ts, last_seq, last_state = prior[0], prior[1], prior[2]
        last_vals = {c: prior[3 + i] for i, c in enumerate(MESSAGE_CHANNELS)}
        last_numbers = json.loads(prior[-1])

    ts = np.concatenate([[last_ts], _micros(pdf["ts"])])
    seq = np.concatenate([[last_seq], pdf["seq"].to_numpy(dtype=np.int64)])
    order = np.lexsort((seq, ts))
    step = (np.diff(ts[order]) != 0) | (np.diff(seq[order]) != 0)
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = np.concatenate([[0], np.cumsum(step)])
    before = np.maximum.accumulate(rank)[:-1]
    late = rank[1:] <= before
    ok = ~late

    out = pdf[[c for c in ("msg_offset", "well_id", "ts", "seq", "nan_channels") if c in pdf]].copy()
    out["late"] = late
    raw = pdf[list(MESSAGE_CHANNELS)].astype(float)
    good = raw[ok].where(~(raw[ok].isna() | (raw[ok] == SENTINEL)))
    filled = good.ffill().fillna(value=last_vals)
    chans = raw.copy()
    chans.loc[ok, list(MESSAGE_CHANNELS)] = filled

    signals = pd.Series([None] * n, dtype=object)
    if "value" in pdf:
        by_key = filled.rename(columns={c: k for k, c in CHANNEL_KEYS}).to_dict("records")
        signals[ok] = [filtered_signals(v, row, last_numbers) for v, row in zip(pdf.loc[ok, "value"], by_key, strict=True)]
    state = pd.array([None] * n, dtype="Int32")
    if ok.any():
        bp = filled["block_pos"].to_numpy()
        prev_bp = np.concatenate([[last_vals["block_pos"]], bp[:-1]])
        speed = prev_bp - bp
        t = dict(DEFAULT_THRESHOLDS, **thresholds)
        static = np.abs(speed) < t["static_speed"]
        bw = pdf.loc[ok, "block_weight"].fillna(DEFAULT_BLOCK_WEIGHT).to_numpy(dtype=float)
        facts = {
            "drilling": filled["rop"].to_numpy() > t["rop"],
            "pumping": filled["flow_in"].to_numpy() > t["flow_in"],
            "rotating": filled["rpm"].to_numpy() > t["rpm"],
            "down": ~static & (speed > 0),
            "static": static,
            "loaded": (filled["hook_load"].to_numpy() - bw) > t["overpull"],
        }
        bits = sum(facts[name].astype(np.int64) << i for i, name in enumerate(FACTS))
        decided = pd.Series([table[b] for b in range(64)], dtype="Int32").to_numpy()[bits]
        held = pd.Series(decided, dtype="Int32").ffill().fillna(last_state if last_state is not None else hold)
        state[ok] = held.to_numpy()
        last = np.flatnonzero(ok)[-1]
        new = (int(ts[1 + last]), int(seq[1 + last]), int(held.iloc[-1]),
               *[float(filled[c].iloc[-1]) for c in MESSAGE_CHANNELS], json.dumps(last_numbers))
    else:
        new = prior
    out["state"] = state
    for c in MESSAGE_CHANNELS:
        out[c] = chans[c].to_numpy()
    out["signals"] = signals
    return out, new


def _state_function(table: Sequence[int | None], thresholds: Mapping[str, float]) -> Callable:
    def run(key, pdfs, state):
        import pandas as pd

        frames = list(pdfs)
        pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
        prior = tuple(state.get) if state.exists else None
        out, new = label_well_batch(pdf, prior, table, thresholds)
        if new is not None:
            state.update(new)
        yield out[[f.name for f in OUTPUT_SCHEMA.fields]]

    return run


def add_offsets(ranges: list[list[int]], offsets: Iterable[int]) -> list[list[int]]:
    """Sorted ranges ``[first, last]`` of whole numbers with more numbers added; ranges that touch become one."""
    out: list[list[int]] = []
    for first, last in sorted([*ranges, *([x, x] for x in offsets)]):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def _new_offsets(key, pdfs, state):
    """Passes on the records of a block of offsets that were not seen before."""
    import numpy as np
    import pandas as pd

    pdf = pd.concat(list(pdfs), ignore_index=True).drop_duplicates("msg_offset")
    ranges = json.loads(state.get[0]) if state.exists else []
    offsets = pdf["msg_offset"].to_numpy()
    if ranges:
        first, last = np.array(ranges).T
        at = np.searchsorted(first, offsets, "right") - 1
        pdf = pdf[(at < 0) | (offsets > last[at])]
    state.update((json.dumps(add_offsets(ranges, pdf["msg_offset"].tolist())),))
    yield pdf.drop(columns="block")


def _signals(records: DataFrame) -> DataFrame:
    return records.where(F.col("topic") == SIGNAL_TOPIC).select("msg_offset", "topic", "value", "published_at")


def once(records: DataFrame) -> DataFrame:
    """Signal records of a stream, each offset once, however late or often it is delivered.

    Offsets seen are kept for good as ranges, one per block of offsets once the block is
    complete.  A watermark would bound them too, but also drop records published long
    before the newest one.  No other grouped state may follow in the same stream.
    """
    signals = _signals(records)
    blocks = signals.withColumn("block", F.floor(F.col("msg_offset") / OFFSETS_PER_BLOCK)).groupBy("block")
    return blocks.applyInPandasWithState(_new_offsets, signals.schema, "ranges string", "append", GroupStateTimeout.NoTimeout)


def decode_stream(records: DataFrame) -> DataFrame:
    """Accepted signal records of a stream with raw channels.

    Each offset counts once.  Spark keeps those seen on disk, since the state of the wells,
    which follows, leaves no room for the ranges of :func:`once`.
    ``nan_channels`` has a bit for each channel sent as NaN, since pandas can't tell NaN from null.
    """
    d = parse_records(_signals(records).dropDuplicates(["msg_offset"])).where(F.col("reason").isNull())
    d = d.select("msg_offset", "published_at", "well_id", "ts", "seq", *decoded_channels(raw=True), "value")
    bits = [F.when(F.isnan(c), 1 << i).otherwise(0) for i, c in enumerate(MESSAGE_CHANNELS)]
    return d.withColumn("nan_channels", sum(bits[1:], bits[0]))


def rejected_stream(records: DataFrame) -> DataFrame:
    """Rejected signal records of a stream with their reason."""
    d = parse_records(once(records)).where(F.col("reason").isNotNull())
    return d.select("msg_offset", "topic", "value", "published_at", "reason")


def stream_rig_state(records: DataFrame, block_weights: DataFrame, rule_set: RuleSet, states: DataFrame) -> DataFrame:
    """Label a stream of broker records per well; one output row per accepted record.

    ``block_weights`` is a static ``(well_id, block_weight)`` table (missing
    weights use 45 klb); ``states`` is the state catalog for names.
    """
    spark = records.sparkSession
    table = decision_lookup(spark, rule_set)
    decoded = decode_stream(records)
    bw = block_weights.select("well_id", "block_weight")
    d = decoded.join(bw, "well_id", "left")
    labelled = d.groupBy("well_id").applyInPandasWithState(
        _state_function(table, dict(rule_set.thresholds)),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    as_sent = {c: F.when(F.col("late") & (F.col("nan_channels").bitwiseAND(1 << i) != 0), F.lit(float("nan"))).otherwise(F.col(c)) for i, c in enumerate(MESSAGE_CHANNELS)}
    labelled = labelled.withColumns(as_sent)
    names = states.select(F.col("code").alias("state"), "name")
    return labelled.join(names, "state", "left").select(
        "msg_offset", "well_id", "ts", "seq", "late", "state", "name", *MESSAGE_CHANNELS, "signals"
    )


def state_topics(labelled: DataFrame) -> DataFrame:
    """The three outgoing messages per labelled record: ``msg_offset, well_id, topic, key, value``.

    ``rigstatus`` carries the code and name, ``filteredrigdata`` the filtered
    signals and ``jointrigdata`` the name with the signals.  Late records give none.
    """
    def message(topic: str, key: str, *members: str | F.Column) -> F.Column:
        return F.struct(F.lit(topic).alias("topic"), F.lit(key).alias("key"), F.concat(F.lit("{"), *members, F.lit("}")).alias("value"))

    name = F.coalesce(F.regexp_extract(F.to_json(F.struct("name"), JSON_OPTIONS), r"^\{\"name\":(.*)\}$", 1), F.lit("null"))
    messages = F.array(
        message("rigstatus", "state", F.lit('"state": '), F.col("state").cast("string"), F.lit(', "description": '), name),
        message("filteredrigdata", "data", F.lit('"data": '), F.col("signals")),
        message("jointrigdata", "joint", F.lit('"state": '), name, F.lit(', "data": '), F.col("signals")),
    )
    return labelled.where(F.col("state").isNotNull()).select("msg_offset", "well_id", F.inline(messages))


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for streams started meanwhile; the session then gets its own back.

    A stream has a state store for each shuffle partition, opened and saved in every batch, so
    there are no more partitions than the cluster's cores can use.  A stream that resumes keeps its number.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), STORES_PER_CORE * spark.sparkContext.defaultParallelism)
    settings = STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _store(d: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Start writing a stream to Parquet files; a folder's own log names the files of finished batches, so that each row counts once."""
    sink = d.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    with _state_settings(d.sparkSession):
        return sink.trigger(availableNow=True).start()


def land_feed(records: DataFrame, out: str, checkpoint: str) -> None:
    """Store every accepted and every rejected record of a stream and stop; rerunnable with the same checkpoint."""
    parsed = parse_records(once(records))
    accepted = parsed.where(F.col("reason").isNull()).select("msg_offset", "well_id", "ts", "seq", *decoded_channels())
    rejected = parsed.where(F.col("reason").isNotNull()).select("msg_offset", "topic", "value", "published_at", "reason")
    queries = [_store(d, f"{out}/{name}", f"{checkpoint}/{name}") for name, d in (("accepted", accepted), ("rejected", rejected))]
    for query in queries:
        query.awaitTermination()


def read_feed(spark: SparkSession, source: str, glob: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A folder of broker records as a stream, ``files_per_batch`` files at a time.

    ``glob`` names a table inside ``source``, which may be one file or a folder of files.
    """
    if glob is not None:
        table = spark._jvm.org.apache.hadoop.fs.Path(f"{source.rstrip('/')}/{glob}")
        if table.getFileSystem(spark._jsc.hadoopConfiguration()).isDirectory(table):
            source, glob = table.toString(), None
    schema = spark.read.parquet(source if glob is None else f"{source.rstrip('/')}/{glob}").schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    return (reader if glob is None else reader.option("pathGlobFilter", glob)).parquet(source)


def run_live(spark: SparkSession, source: str, out: str, block_weights: DataFrame, rule_set: RuleSet,
             states: DataFrame, glob: str | None = None, checkpoint: str | None = None,
             files_per_batch: int = FILES_PER_BATCH) -> None:
    """Process everything available in ``source`` and stop; rerunnable with the same checkpoint.

    Writes ``out/labels`` (the labelled records), ``out/topics`` (the three
    outgoing topics) and ``out/rejected`` (quarantined records) as Parquet.
    A backlog is worked off ``files_per_batch`` files at a time.  The topics are
    a stream over the stored labels, so each record is labelled once only.
    """
    ckpt = checkpoint or f"{checkpoint_dir(spark).rstrip('/')}/rigsight-live-{uuid.uuid4().hex}"
    records = read_feed(spark, source, glob, files_per_batch)
    labelled = stream_rig_state(records, block_weights, rule_set, states)
    labels = _store(labelled, f"{out}/labels", f"{ckpt}/labels")
    rejected = _store(rejected_stream(records), f"{out}/rejected", f"{ckpt}/rejected")
    labels.awaitTermination()
    stored = spark.readStream.schema(labelled.schema).parquet(f"{out}/labels")
    _store(state_topics(stored), f"{out}/topics", f"{ckpt}/topics").awaitTermination()
    rejected.awaitTermination()
