"""Raw samples to one clean, ordered series per well."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.functions.columns import CHANNELS
from rigsight.operators.series import (
    KEY,
    add_chunk_offsets,
    add_chunks,
    latest_per_timestamp,
    null_sentinels,
    number_in_chunks,
    sequence_series,
)

CLEAN_COLUMNS = ("sample_id", "well_id", "seq", "ts", *CHANNELS, "rig_state")


def state_codes(states: DataFrame) -> list[int]:
    """Codes of the state catalog, in code order."""
    return sorted(int(r["code"]) for r in states.select("code").distinct().collect())


def valid_label(col: str, codes: Sequence[int]) -> F.Column:
    """The label when it is a catalog code, else NULL."""
    return F.when(F.col(col).isin(list(codes)), F.col(col))


def clean_samples(raw: DataFrame, codes: Sequence[int], rows_per_chunk: int | None = None) -> DataFrame:
    """Deduplicate, null sentinels, keep catalog labels and number samples per well.

    Returns the columns of :data:`CLEAN_COLUMNS` plus ``chunk``, the contiguous
    slice of the well that later ordered operators work on.
    """
    return _clean_chunked(raw, codes, rows_per_chunk).select(*CLEAN_COLUMNS, "chunk")


def clean_in_chunks(raw: DataFrame, codes: Sequence[int], rows_per_chunk: int | None = None) -> DataFrame:
    """Deduplicated, cleaned samples with ``chunk`` and ``_local`` (position within the chunk).

    One shuffle of the samples: rows are hash-partitioned once by (well, chunk),
    and the dedupe aggregate and the numbering window reuse that partitioning.
    :func:`rigsight.operators.series.add_chunk_offsets` then turns ``_local``
    into ``seq``, best after the result is written out.
    """
    chunked = add_chunks(raw, rows=rows_per_chunk).repartition(KEY, "chunk")
    return number_in_chunks(keep_latest(chunked, codes, extra_keys=("chunk",)), KEY, ("ts",))


def keep_latest(raw: DataFrame, codes: Sequence[int], extra_keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicated, cleaned samples without an order, whatever channels ``raw`` has."""
    best = null_sentinels(latest_per_timestamp(raw, extra_keys=extra_keys))
    return best.withColumn("rig_state", valid_label("rig_state", codes)) if "rig_state" in best.columns else best


def _clean_chunked(raw: DataFrame, codes: Sequence[int], rows_per_chunk: int | None = None) -> DataFrame:
    return add_chunk_offsets(clean_in_chunks(raw, codes, rows_per_chunk))


def dedupe_report(raw: DataFrame) -> DataFrame:
    """Per well: rows read, exact copies dropped and superseded re-sends dropped."""
    distinct = raw.groupBy(KEY, "sample_id").agg(F.count(F.lit(1)).alias("_copies"), F.first("ts").alias("ts"))
    per_ts = distinct.groupBy(KEY, "ts").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_ids")
    )
    return per_ts.groupBy(KEY).agg(
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.sum("_ids")).cast("long").alias("duplicates_dropped"),
        (F.sum("_ids") - F.count(F.lit(1))).cast("long").alias("resends_dropped"),
    )


def write_partitioned(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write a per-well table partitioned by well, one folder per well."""
    (
        df.repartition(KEY, "chunk") if "chunk" in df.columns else df
    ).write.mode(mode).format(fmt).partitionBy(KEY).save(path)


STORED_COLUMNS = (*CLEAN_COLUMNS, "ingested_at")


def clean_for_storage(raw: DataFrame, codes: Sequence[int], rows_per_chunk: int | None = None) -> DataFrame:
    """Clean samples with ``ingested_at`` kept, as stored in a mergeable per-well table."""
    return _clean_chunked(raw, codes, rows_per_chunk).select(*STORED_COLUMNS)


def merge_batch(stored: DataFrame, batch: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Rows of the wells touched by ``batch`` after merging it into ``stored``.

    ``stored`` holds :data:`STORED_COLUMNS`; ``batch`` holds raw samples.  Per
    (well, ts) the row with the latest ``ingested_at`` (then largest
    ``sample_id``) wins, exact copies collapse, and ``seq`` is renumbered for
    the touched wells.  Merging the same batch again gives the same rows.
    """
    touched = batch.select(KEY).distinct()
    old = stored.join(touched, KEY, "left_semi")
    new = null_sentinels(batch.select(*[c for c in raw_columns() if c in batch.columns]))
    new = new.withColumn("rig_state", valid_label("rig_state", codes))
    both = old.drop("seq").unionByName(new.select(*[c for c in STORED_COLUMNS if c != "seq"]))
    best = latest_per_timestamp(both)
    return sequence_series(best, KEY, "ts").select(*STORED_COLUMNS)


def raw_columns() -> tuple[str, ...]:
    return ("sample_id", "well_id", "ts", *CHANNELS, "rig_state", "ingested_at")
