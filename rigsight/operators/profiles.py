"""Per-well data profiles: missing values, ranges, labels, histograms, block weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.functions.columns import CHANNELS, md5_prefix_int
from rigsight.operators.series import KEY, materialize

MICROS_PER_SECOND = 1_000_000.0


def _unpivot(df: DataFrame, channels: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Rows per (well, channel) from columns named ``<field>__<channel>``."""
    entries = [
        F.struct(F.lit(c).alias("channel"), *[F.col(f"{f}__{c}").alias(f) for f in fields]) for c in channels
    ]
    return df.select(KEY, F.explode(F.array(*entries)).alias("_e")).select(KEY, "_e.*")


def missing_report(clean: DataFrame, channels: Sequence[str] = CHANNELS, warn_pct: float = 10.0) -> DataFrame:
    """Per well and channel: missing count, share, a flag above ``warn_pct`` and the worst channel."""
    agg = clean.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        *[F.count_if(F.col(c).isNull()).alias(f"missing__{c}") for c in channels],
    )
    ranked = F.array(*[F.struct(F.col(f"missing__{c}").alias("m"), F.lit(-i).alias("o")) for i, c in enumerate(channels)])
    agg = agg.withColumn("_worst", -F.array_max(ranked)["o"])
    agg = agg.withColumns({f"idx__{c}": F.lit(i) for i, c in enumerate(channels)})
    rows = agg.select(KEY, "samples", "_worst", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"missing__{c}").alias("missing"), F.lit(i).alias("_i"))
        for i, c in enumerate(channels)
    ])).alias("_e")).select(KEY, "samples", "_worst", "_e.*")
    pct = F.lit(100.0) * F.col("missing") / F.col("samples")
    return rows.select(
        KEY, "channel", F.col("missing").cast("long").alias("missing"), F.col("samples").cast("long").alias("samples"),
        pct.alias("pct"), (pct > F.lit(warn_pct)).alias("flagged"), (F.col("_i") == F.col("_worst")).alias("worst"),
    )


def channel_ranges(clean: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per well and channel: minimum, maximum and span over non-NULL values."""
    aggs: list[Column] = []
    for c in channels:
        aggs += [F.min(c).alias(f"min__{c}"), F.max(c).alias(f"max__{c}")]
    rows = _unpivot(clean.groupBy(KEY).agg(*aggs), channels, ("min", "max"))
    return rows.withColumn("span", F.col("max") - F.col("min"))


def distinct_labels(raw: DataFrame) -> DataFrame:
    """Per well with any label: its distinct label codes in ascending order and their number."""
    labelled = raw.where(F.col("rig_state").isNotNull()).select(KEY, "rig_state").distinct()
    out = labelled.groupBy(KEY).agg(F.sort_array(F.collect_list("rig_state")).alias("labels"))
    return out.withColumn("n_labels", F.size("labels").cast("int"))


def label_coverage(latest: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Per well: samples, valid, stray and missing labels, and the valid share.

    ``latest`` is one row per (well, ts) with the label as stored.
    """
    valid = F.col("rig_state").isin(list(codes))
    out = latest.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(valid).alias("labelled"),
        F.count_if(F.col("rig_state").isNotNull() & ~valid).alias("stray"),
        F.count_if(F.col("rig_state").isNull()).alias("unlabelled"),
    )
    return out.withColumn("coverage", F.col("labelled") / F.col("samples"))


def late_arrival_report(raw: DataFrame, late_after_s: float = 600.0) -> DataFrame:
    """Per well: rows, exact copies, re-sent timestamps, late samples and the worst delay."""
    delay = (F.unix_micros("ingested_at") - F.unix_micros("ts")) / F.lit(MICROS_PER_SECOND)
    per_id = raw.groupBy(KEY, "sample_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("ts").alias("ts"), F.max(delay).alias("_delay")
    )
    per_ts = per_id.groupBy(KEY, "ts").agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_ids"),
        F.count_if(F.col("_delay") > F.lit(late_after_s)).alias("_late"),
        F.max("_delay").alias("_delay"),
    )
    return per_ts.groupBy(KEY).agg(
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.sum("_ids")).cast("long").alias("duplicate_rows"),
        F.count_if(F.col("_ids") > 1).cast("long").alias("resent"),
        F.sum("_late").cast("long").alias("late"),
        F.max("_delay").alias("max_delay_s"),
    )


# ---------------------------------------------------------------------------
# Hook-load histograms and block weight
# ---------------------------------------------------------------------------


def hook_load_bins(clean: DataFrame, bins: int = 100, valid_max: float = 1000.0) -> DataFrame:
    """Per well and non-empty bin: ``bin, lo, width, n`` over hook loads clipped to 0.

    Values below 0 or above ``valid_max`` count as 0.  Bins split [min, max]
    evenly with the maximum in the last; a constant well uses [v - 0.5, v + 0.5].
    """
    x = F.when((F.col("hook_load") < 0) | (F.col("hook_load") > F.lit(valid_max)), F.lit(0.0)).otherwise(F.col("hook_load"))
    vals = clean.where(F.col("hook_load").isNotNull()).groupBy(KEY, x.alias("x")).agg(F.count(F.lit(1)).alias("_n"))
    rng = vals.groupBy(KEY).agg(F.min("x").alias("_mn"), F.max("x").alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    rng = rng.select(
        KEY,
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    b = F.least(F.floor((F.col("x") - F.col("_lo")) * (F.lit(float(bins)) / (F.col("_hi") - F.col("_lo")))), F.lit(bins - 1))
    d = vals.join(rng, KEY).withColumn("bin", b.cast("int"))
    counts = d.groupBy(KEY, "bin", "_lo", "_hi").agg(F.sum("_n").alias("n"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    return counts.select(KEY, "bin", (F.col("_lo") + F.col("bin") * width).alias("lo"), width.alias("width"), "n")


def block_weight_histogram(clean: DataFrame, bins: int = 100, below: float = 100.0) -> DataFrame:
    """Per well: centre of the fullest hook-load bin whose left edge is under ``below``.

    Ties go to the highest bin; NULL when no bin qualifies.
    """
    h = hook_load_bins(clean, bins)
    cand = F.when(F.col("lo") < F.lit(below), F.struct(F.col("n"), F.col("bin"), (F.col("lo") + F.col("width") / 2).alias("c")))
    out = h.groupBy(KEY).agg(F.max(cand).alias("_best"))
    return out.select(KEY, F.col("_best.c").alias("block_weight"))


def block_weight_mode(clean: DataFrame) -> DataFrame:
    """Per well: the most frequent positive hook load, the smallest on a tie (NULL if none)."""
    wells = clean.select(KEY).distinct()
    pos = clean.where(F.col("hook_load") > 0).groupBy(KEY, "hook_load").agg(F.count(F.lit(1)).alias("n"))
    best = pos.groupBy(KEY).agg(F.min(F.struct((-F.col("n")).alias("k"), F.col("hook_load").alias("v"))).alias("_b"))
    return wells.join(best.select(KEY, F.col("_b.v").alias("block_weight")), KEY, "left")


def well_block_weights(wells: DataFrame, inferred: DataFrame) -> DataFrame:
    """Per well of the wells table: supplied block weight, else the inferred one."""
    d = wells.select(KEY, F.col("block_weight").alias("_s")).join(
        inferred.select(KEY, F.col("block_weight").alias("_i")), KEY, "left"
    )
    return d.select(
        KEY,
        F.coalesce("_s", "_i").alias("block_weight"),
        F.when(F.col("_s").isNotNull(), F.lit("supplied")).otherwise(F.lit("inferred")).alias("source"),
    )


def rop_histogram(clean: DataFrame, width: float = 10.0, min_rop: float = 0.5) -> DataFrame:
    """Per well and fixed-width ROP bin (drilling samples only): ``bin, lo, n``."""
    d = clean.where(F.col("rop") > F.lit(min_rop)).withColumn("bin", F.floor(F.col("rop") / F.lit(width)).cast("long"))
    out = d.groupBy(KEY, "bin").agg(F.count(F.lit(1)).alias("n"))
    return out.select(KEY, "bin", (F.col("bin") * F.lit(width)).alias("lo"), "n")


# ---------------------------------------------------------------------------
# Segments, slices and excerpts
# ---------------------------------------------------------------------------


def split_by_time(clean: DataFrame, hours: float = 6.0) -> DataFrame:
    """Add ``segment``: half-open time segments counted from each well's first sample."""
    first = clean.groupBy(KEY).agg(F.min("ts").alias("_t0"))
    d = clean.join(materialize(first), KEY)
    span = F.lit(int(hours * 3_600_000_000))
    return d.withColumn("segment", F.floor((F.unix_micros("ts") - F.unix_micros("_t0")) / span).cast("long")).drop("_t0")


def split_by_rows(clean: DataFrame, n: int = 3600) -> DataFrame:
    """Add ``segment``: consecutive runs of ``n`` samples per well."""
    return clean.withColumn("segment", F.floor(F.col("seq") / F.lit(n)).cast("long"))


def slice_range(clean: DataFrame, start: str, end: str, on: str = "ts") -> DataFrame:
    """Samples with ``start <= on < end`` (timestamps or positions)."""
    lo, hi = (F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")) if on == "ts" else (F.lit(start), F.lit(end))
    return clean.where((F.col(on) >= lo) & (F.col(on) < hi))


def drop_incomplete(clean: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Samples with no NULL in ``subset``."""
    return clean.dropna(how="any", subset=list(subset))


def sample_excerpts(clean: DataFrame, k: int = 100, length: int = 30, seed: int = 0) -> DataFrame:
    """``k`` reproducible excerpts of ``length`` consecutive samples per well.

    Excerpt i of a well with n samples starts at h mod (n - length + 1), h the
    first 15 hex digits of md5('seed|well_id|i').  Starts may repeat.
    """
    counts = clean.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= length)
    ex = counts.select(KEY, "_n", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("excerpt"))
    h = md5_prefix_int(F.lit(str(seed)), F.col(KEY), F.col("excerpt"))
    ex = ex.withColumn("_start", F.pmod(h, F.col("_n") - F.lit(length - 1)))
    ex = ex.select(KEY, "excerpt", "_start", F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("offset"))
    ex = ex.withColumn("seq", F.col("_start") + F.col("offset"))
    return clean.select(KEY, "seq", "sample_id").join(materialize(ex), [KEY, "seq"]).select(
        KEY, F.col("excerpt").cast("int"), F.col("offset").cast("int"), "sample_id"
    )
