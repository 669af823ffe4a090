"""Ordered per-well series that scale past one task per well.

A well can hold a large share of all samples, so nothing here partitions a
window by ``well_id`` alone.  Each well is cut into contiguous *chunks* of
about ``rows_per_chunk`` samples, from running counts per time bucket, so
outages and stray timestamps do not make large chunks.  Work that needs history
beyond a chunk is done as a two-level scan:

1. a per-chunk summary (one row per chunk, partial aggregation),
2. a window over those summaries per well (a few rows per chunk),
3. a join of the carried values back onto the chunk, whose rows are already
   hash-partitioned by ``(well_id, chunk)`` so only the summary moves.

Row-exact windows (rolling statistics, sequences) use :func:`rechunk_by_seq`,
which cuts on ``seq`` and copies the few rows a window needs from the
previous chunk.

Summaries of large tables are stored before they are joined back: Spark then
knows their size in bytes, broadcasts small ones by its own threshold, and reads
them instead of computing them again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigsight.functions.columns import CHANNELS, clean_value
from rigsight.session import checkpoint_dir, delete_at_exit

KEY = "well_id"
DEFAULT_ROWS_PER_CHUNK = 250_000
ROWS_PER_CHUNK_CONF = "rigsight.rowsPerChunk"


def rows_per_chunk(df: DataFrame, value: int | None = None) -> int:
    """Target rows per chunk: the argument, else the session setting, else the default."""
    if value:
        return max(1, int(value))
    return max(1, int(df.sparkSession.conf.get(ROWS_PER_CHUNK_CONF, str(DEFAULT_ROWS_PER_CHUNK))))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Cuts the lineage so that several scans over the same intermediate do not
    each recompute it, and the written copy survives the loss of an executor.
    The folder is ``spark.checkpoint.dir`` as set for the cluster; each call
    writes to a new subfolder, which is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/rigsight-{uuid.uuid4().hex}"
    delete_at_exit(spark, path)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Cleaning and numbering
# ---------------------------------------------------------------------------


def latest_per_timestamp(raw: DataFrame, key: str = KEY, order: str = "ts", extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per (well, ts): the latest ``ingested_at``, then largest ``sample_id``.

    ``extra_keys`` are columns fixed by (well, ts), such as ``chunk``; grouping
    on them too lets an input already hash-partitioned by them keep its
    partitioning.  Without that, exact copies collapse in the map-side partial
    aggregate before the shuffle.
    """
    keys = [key, *extra_keys, order]
    rest = [c for c in raw.columns if c not in keys]
    best = raw.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct("ingested_at", "sample_id")).alias("_r")
    )
    return best.select(*keys, "_r.*")


def null_sentinels(df: DataFrame, channels: Iterable[str] = CHANNELS) -> DataFrame:
    """Turn -999.25 and NaN into NULL in the given channels."""
    present = [c for c in channels if c in df.columns]
    return df.withColumns({c: clean_value(c) for c in present})


def add_chunks(df: DataFrame, key: str = KEY, order: str = "ts", rows: int | None = None) -> DataFrame:
    """Add ``chunk``: contiguous slices of each well with about ``rows`` rows.

    Rows are counted per well and time bucket, and a bucket belongs to the chunk
    in which its well's running count stands.  A bucket spans a tenth of the
    wanted rows in seconds, so samples at most a second apart fill chunks evenly.
    """
    target = rows_per_chunk(df, rows)
    bucket = F.floor(F.unix_micros(F.col(order)) / F.lit(max(1, target // 10) * 1_000_000)).alias("_bucket")
    counts = df.groupBy(key, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    chunk = F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / F.lit(target)).cast("long")
    cuts = materialize(counts.select(key, "_bucket", chunk.alias("chunk")))
    return df.withColumn("_bucket", bucket).join(cuts, [key, "_bucket"]).drop("_bucket")


def number_in_chunks(df: DataFrame, key: str = KEY, order: Sequence[str] = ("ts",)) -> DataFrame:
    """Add ``_local``: the 0-based position in ``order`` within the (well, chunk)."""
    w = Window.partitionBy(key, "chunk").orderBy(*order)
    return df.withColumn("_local", (F.row_number().over(w) - F.lit(1)).cast("long"))


def add_chunk_offsets(df: DataFrame, key: str = KEY) -> DataFrame:
    """Turn ``_local`` into ``seq`` by adding the row count of all earlier chunks of the well.

    Meant for a table that is already written out: the counts are a scan of
    two columns, and the offsets (one row per chunk) join back map-side.
    """
    counts = df.groupBy(key, "chunk").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(key, "chunk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_base"))
    out = df.join(materialize(base), [key, "chunk"])
    return out.withColumn("seq", (F.col("_base") + F.col("_local")).cast("long")).drop("_base", "_local")


def number_rows(df: DataFrame, key: str = KEY, order: Sequence[str] = ("ts",)) -> DataFrame:
    """Add ``seq``: the 0-based position in ``order`` within the well, via chunk offsets."""
    counts = df.groupBy(key, "chunk").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select(key, "chunk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_base"))
    w = Window.partitionBy(key, "chunk").orderBy(*order)
    return (
        df.join(materialize(base), [key, "chunk"])
        .withColumn("seq", (F.col("_base") + F.row_number().over(w) - F.lit(1)).cast("long"))
        .drop("_base")
    )


def sequence_series(df: DataFrame, key: str = KEY, order: str = "ts", rows: int | None = None) -> DataFrame:
    """Add ``chunk`` and ``seq`` to a table with one row per (well, ``order``)."""
    return number_rows(add_chunks(df, key, order, rows), key, (order,))


# ---------------------------------------------------------------------------
# Two-level scans
# ---------------------------------------------------------------------------


def _by_chunk(key: str) -> Window:
    return Window.partitionBy(key).orderBy("chunk")


def chunk_carry(df: DataFrame, last_non_null: Sequence[str] = (), last_value: Sequence[str] = (),
                next_first: Sequence[str] = (), counts: Sequence[str] = (), running_max: Sequence[str] = (),
                later_min: Sequence[str] = (), key: str = KEY, order: str = "seq") -> DataFrame:
    """Per (well, chunk), values carried in from neighbouring chunks.

    * ``_in_<c>`` for ``last_non_null``: last non-NULL value of c in all earlier chunks.
    * ``_prev_<c>`` for ``last_value``: value of c on the last row of the previous chunk.
    * ``_next_<c>`` for ``next_first``: value of c on the first row of the next chunk.
    * ``_before_<c>`` for ``counts``: sum of the integer column c over all earlier chunks.
    * ``_max_<c>`` for ``running_max``: largest c over all earlier chunks.
    * ``_min_<c>`` for ``later_min``: smallest c over all later chunks.
    """
    aggs: list[Column] = []
    for c in last_non_null:
        aggs.append(F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_l_{c}"))
    for c in last_value:
        aggs.append(F.max_by(c, F.col(order)).alias(f"_v_{c}"))
    for c in next_first:
        aggs.append(F.min_by(c, F.col(order)).alias(f"_f_{c}"))
    for c in counts:
        aggs.append(F.sum(c).alias(f"_s_{c}"))
    for c in running_max:
        aggs.append(F.max(c).alias(f"_x_{c}"))
    for c in later_min:
        aggs.append(F.min(c).alias(f"_n_{c}"))
    summary = df.groupBy(key, "chunk").agg(*aggs)
    w = _by_chunk(key)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    out = [F.col(key), F.col("chunk")]
    out += [F.last(f"_l_{c}", ignorenulls=True).over(earlier).alias(f"_in_{c}") for c in last_non_null]
    out += [F.lag(f"_v_{c}").over(w).alias(f"_prev_{c}") for c in last_value]
    out += [F.lead(f"_f_{c}").over(w).alias(f"_next_{c}") for c in next_first]
    out += [F.coalesce(F.sum(f"_s_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in counts]
    later = w.rowsBetween(1, Window.unboundedFollowing)
    out += [F.max(f"_x_{c}").over(earlier).alias(f"_max_{c}") for c in running_max]
    out += [F.min(f"_n_{c}").over(later).alias(f"_min_{c}") for c in later_min]
    return summary.select(*out)


def with_carry(df: DataFrame, **kwargs) -> DataFrame:
    """Join :func:`chunk_carry` onto the rows of each chunk."""
    key = kwargs.get("key", KEY)
    return df.join(chunk_carry(df, **kwargs), [key, "chunk"], "left")


def in_chunk(key: str = KEY, order: str = "seq") -> Window:
    return Window.partitionBy(key, "chunk").orderBy(order)


def filled(c: str, default: float = 0.0, key: str = KEY) -> Column:
    """Last non-NULL value so far in the well (needs ``_in_<c>`` from :func:`with_carry`)."""
    so_far = in_chunk(key).rowsBetween(Window.unboundedPreceding, 0)
    return F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_in_{c}"), F.lit(default))


def previous(c: Column | str, carried: Column, key: str = KEY) -> Column:
    """Value of ``c`` on the previous row of the well; ``carried`` on a chunk's first row."""
    w = in_chunk(key)
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.lag("seq").over(w).isNull(), carried).otherwise(F.lag(c).over(w))


def following(c: str, key: str = KEY) -> Column:
    """Value of ``c`` on the next row of the well (needs ``_next_<c>``)."""
    w = in_chunk(key)
    return F.when(F.lead("seq").over(w).isNull(), F.col(f"_next_{c}")).otherwise(F.lead(c).over(w))


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


# ---------------------------------------------------------------------------
# Row-exact chunks for rolling windows
# ---------------------------------------------------------------------------


def rechunk_by_seq(df: DataFrame, halo: int, rows: int | None = None, key: str = KEY,
                   order: str = "seq") -> DataFrame:
    """Re-cut on ``order`` into chunks of ``rows`` rows, copying ``halo`` rows forward.

    Each row gets ``chunk = order div rows`` and ``_copy = false``; the last
    ``halo`` rows of every chunk are also emitted into the next chunk with
    ``_copy = true``.  A window of up to ``halo + 1`` rows evaluated per
    (well, chunk) is then exact for every original row.
    """
    target = max(rows_per_chunk(df, rows), halo + 1)
    c = F.floor(F.col(order) / F.lit(target)).cast("long")
    base = df.withColumn("chunk", c).withColumn("_copy", F.lit(False))
    if halo <= 0:
        return base
    tail = base.where(F.col(order) % F.lit(target) >= F.lit(target - halo)).withColumn(
        "chunk", F.col("chunk") + F.lit(1)
    ).withColumn("_copy", F.lit(True))
    return base.unionByName(tail)


def runs_in_one_pass(df: DataFrame, col: str, starts, key: str = KEY) -> DataFrame:
    """Add ``next_ts``, ``new_run`` and ``run_id`` (0-based per well) with one per-chunk summary.

    ``starts(current, previous)`` says whether a row opens a new run given its
    value and the previous row's value (NULL before the first row).  Within a
    chunk the previous value is a ``lag``; for a chunk's first row it is the
    last value of the previous chunk, taken from a summary that also counts
    each chunk's run starts, so run numbers need no second pass.
    ``next_ts`` is the next row's ``ts``, or 1 microsecond after the last.
    """
    w = in_chunk(key)
    d = df.withColumns(
        {
            "_first_row": F.lag("seq").over(w).isNull(),
            "_nr_in": starts(F.col(col), F.lag(col).over(w)).cast("long"),
            "_next_in": F.lead("ts").over(w),
        }
    )
    summary = d.groupBy(key, "chunk").agg(
        F.min_by(col, "seq").alias("_first"),
        F.max_by(col, "seq").alias("_last"),
        F.min("ts").alias("_ts0"),
        F.sum(F.when(~F.col("_first_row"), F.col("_nr_in")).otherwise(F.lit(0))).alias("_nri"),
    )
    cw = Window.partitionBy(key).orderBy("chunk")
    summary = summary.withColumns({"_prev_last": F.lag("_last").over(cw), "_next_ts0": F.lead("_ts0").over(cw)})
    summary = summary.withColumn("_fs", starts(F.col("_first"), F.col("_prev_last")).cast("long"))
    earlier = cw.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.coalesce(F.sum(F.col("_nri") + F.col("_fs")).over(earlier), F.lit(0)))
    d = d.join(materialize(summary.select(key, "chunk", "_fs", "_before", "_next_ts0")), [key, "chunk"])
    d = d.withColumn("new_run", F.when(F.col("_first_row"), F.col("_fs") == 1).otherwise(F.col("_nr_in") == 1))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumns(
        {
            "run_id": F.col("_before") + F.sum(F.col("new_run").cast("long")).over(upto) - F.lit(1),
            "next_ts": F.coalesce(
                F.col("_next_in"), F.col("_next_ts0"), F.timestamp_add("MICROSECOND", F.lit(1), F.col("ts"))
            ),
        }
    )
    return d.drop("_first_row", "_nr_in", "_next_in", "_fs", "_before", "_next_ts0")
