"""Label intervals: runs of manual labels, reviewer edits and write-back.

Reviewed labels live as intervals ``[start_ts, end_ts)`` per well.  The
operators here turn sample labels into intervals, apply reviewers' resize,
delete and insert edits, and write intervals back onto samples.

Nothing is windowed over a whole well.  Ordered work on the interval and edit
tables is cut into contiguous time chunks per well and finished with a
two-level scan (see :mod:`rigsight.operators.series`).  The write-back joins
samples to intervals on ``(well_id, time bucket)``, so a well with most of
the samples is spread over all of its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigsight.operators.series import (
    KEY,
    add_chunks,
    following,
    in_chunk,
    materialize,
    number_rows,
    previous,
    runs_in_one_pass,
    with_carry,
)

ANNOTATION_COLUMNS = ("interval_no", "well_id", "start_ts", "end_ts", "label")
DEFAULT_BUCKET_US = 3_600_000_000  # one hour of samples per join bucket


def _us(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


# ---------------------------------------------------------------------------
# Sample labels to intervals
# ---------------------------------------------------------------------------


def _label_starts(cur: Column, prev: Column) -> Column:
    return cur.isNotNull() & ~cur.eqNullSafe(prev)


def label_runs(clean: DataFrame, col: str = "rig_state", kind: str = "int") -> DataFrame:
    """Runs of equal non-NULL labels per well, as intervals.

    A NULL label ends the run before it and starts none.  A run starts at its
    first sample's ``ts`` and ends at the ``ts`` of the next sample of the well
    (labelled or not), or 1 microsecond after the well's last sample.
    Returns ``well_id, first_seq, last_seq, start_ts, end_ts, label``.
    ``clean`` needs ``well_id, seq, ts, chunk`` and the label column.
    """
    d = runs_in_one_pass(clean.select(KEY, "chunk", "seq", "ts", col), col, _label_starts)
    runs = d.where(F.col(col).isNotNull()).groupBy(KEY, "run_id").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts").alias("start_ts"),
        F.max("next_ts").alias("end_ts"),
        F.first(col).alias("label"),
    )
    return runs.select(
        KEY, "first_seq", "last_seq", "start_ts", "end_ts", F.col("label").cast(kind).alias("label")
    )


# ---------------------------------------------------------------------------
# Interval tables
# ---------------------------------------------------------------------------


def review_scope(annotations: DataFrame) -> DataFrame:
    """Per well: ``scope_lo`` (earliest start) and ``scope_hi`` (latest end) of its intervals."""
    return annotations.groupBy(KEY).agg(
        F.min("start_ts").alias("scope_lo"), F.max("end_ts").alias("scope_hi")
    )


def _ordered(df: DataFrame, order: tuple[str, ...], rows: int | None = None) -> DataFrame:
    """Chunk by the first order column (a timestamp) and number rows in ``order`` as ``seq``."""
    return number_rows(add_chunks(df, KEY, order[0], rows), KEY, order)


def resize_intervals(annotations: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply ``resize`` edits: move interval edges, clamped to neighbours and the scope.

    Per well, intervals are ordered by ``start_ts`` then ``interval_no``; the
    scope is ``[earliest start, latest end]``.  Only edits naming an interval
    of the same well count, and per interval and edge the largest ``edit_no``
    wins.  Ends move first, to at most the next interval's start (or the scope
    end); then starts move, to at least the previous interval's end after the
    first step (or the scope start).  A move that would leave a non-positive
    width is ignored.
    """
    ann = annotations.select(*ANNOTATION_COLUMNS)
    moves = (
        edits.where(F.col("action") == "resize")
        .join(ann.select("interval_no", KEY), ["interval_no", KEY], "left_semi")
        .groupBy("interval_no")
        .agg(
            F.max_by("at_ts", F.when(F.col("edge") == "start", F.col("edit_no"))).alias("_to_start"),
            F.max_by("at_ts", F.when(F.col("edge") == "end", F.col("edit_no"))).alias("_to_end"),
        )
    )
    d = ann.join(moves, "interval_no", "left").join(review_scope(ann), KEY)
    d = _ordered(d, ("start_ts", "interval_no"))
    d = with_carry(d, next_first=["start_ts"])
    limit_end = F.coalesce(following("start_ts"), F.col("scope_hi"))
    cand_end = F.least(F.col("_to_end"), limit_end)
    d = d.withColumn(
        "_end1",
        F.when(F.col("_to_end").isNotNull() & (cand_end > F.col("start_ts")), cand_end).otherwise(F.col("end_ts")),
    ).drop("_next_start_ts")
    d = with_carry(d, last_value=["_end1"])
    limit_start = F.coalesce(previous("_end1", F.col("_prev__end1")), F.col("scope_lo"))
    cand_start = F.greatest(F.col("_to_start"), limit_start)
    d = d.withColumn(
        "_start1",
        F.when(F.col("_to_start").isNotNull() & (cand_start < F.col("_end1")), cand_start).otherwise(F.col("start_ts")),
    )
    return d.select(
        "interval_no", KEY, F.col("_start1").alias("start_ts"), F.col("_end1").alias("end_ts"), "label"
    )


def _events(annotations: DataFrame, points: DataFrame) -> DataFrame:
    """Intervals (``kind`` 0, at their start) and points (``kind`` 1) as one ordered table.

    Columns: ``well_id, t, kind, id, end_ts``, numbered per well by
    ``(t, kind, id)`` so a point sorts after an interval starting at the same
    time.
    """
    a = annotations.select(
        KEY, F.col("start_ts").alias("t"), F.lit(0).alias("kind"), F.col("interval_no").alias("id"), "end_ts"
    )
    p = points.select(
        KEY, F.col("at_ts").alias("t"), F.lit(1).alias("kind"), F.col("edit_no").alias("id"),
        F.lit(None).cast("timestamp").alias("end_ts"),
    )
    return _ordered(a.unionByName(p), ("t", "kind", "id"))


def delete_intervals(annotations: DataFrame, edits: DataFrame) -> DataFrame:
    """Drop every interval with ``start_ts <= at_ts < end_ts`` for a ``delete`` edit of its well."""
    ann = annotations.select(*ANNOTATION_COLUMNS)
    points = edits.where(F.col("action") == "delete").select(KEY, "edit_no", "at_ts")
    ev = _events(ann, points).withColumn("_pt", F.when(F.col("kind") == 1, F.col("t")))
    ev = with_carry(ev, later_min=["_pt"])
    after = in_chunk().rowsBetween(1, Window.unboundedFollowing)
    next_pt = F.coalesce(F.min("_pt").over(after), F.col("_min__pt"))
    hit = ev.withColumn("_hit", next_pt < F.col("end_ts"))
    removed = hit.where((F.col("kind") == 0) & F.col("_hit")).select(F.col("id").alias("interval_no"))
    return ann.join(removed, "interval_no", "left_anti")


def insert_intervals(annotations: DataFrame, edits: DataFrame, scope: DataFrame | None = None) -> DataFrame:
    """Intervals added by ``insert`` edits, within ``scope`` (by default that of ``annotations``).

    An insert is rejected when an interval of its well has
    ``start_ts <= at_ts <= end_ts``.  An accepted one runs from ``at_ts`` to the
    earliest of the next interval start, the next accepted insert of the well
    and the scope end, and is dropped if that leaves no positive width.
    Returns ``edit_no, well_id, start_ts, end_ts, label``.
    """
    ann = annotations.select(*ANNOTATION_COLUMNS)
    ins = edits.where(F.col("action") == "insert").select(KEY, "edit_no", "at_ts", "label")
    ev = _events(ann, ins).withColumns(
        {
            "_end": F.when(F.col("kind") == 0, F.col("end_ts")),
            "_start": F.when(F.col("kind") == 0, F.col("t")),
        }
    )
    ev = with_carry(ev, running_max=["_end"], later_min=["_start"])
    before = in_chunk().rowsBetween(Window.unboundedPreceding, -1)
    after = in_chunk().rowsBetween(1, Window.unboundedFollowing)
    covered = F.greatest(F.max("_end").over(before), F.col("_max__end"))
    next_start = F.least(F.min("_start").over(after), F.col("_min__start"))
    pts = ev.select(
        KEY, "kind", F.col("id").alias("edit_no"), F.col("t").alias("at_ts"),
        covered.alias("_covered"), next_start.alias("_next_start"),
    ).where(F.col("kind") == 1).drop("kind")
    accepted = pts.where(F.col("_covered").isNull() | (F.col("_covered") < F.col("at_ts")))
    accepted = accepted.join(ins.select("edit_no", "label"), "edit_no")
    accepted = accepted.join(review_scope(ann) if scope is None else scope, KEY)
    accepted = _ordered(accepted, ("at_ts", "edit_no"))
    accepted = with_carry(accepted, next_first=["at_ts"])
    end = F.least(F.col("_next_start"), following("at_ts"), F.col("scope_hi"))
    out = accepted.withColumn("end_ts", end).where(F.col("end_ts") > F.col("at_ts"))
    return out.select("edit_no", KEY, F.col("at_ts").alias("start_ts"), "end_ts", F.col("label").cast("int"))


# ---------------------------------------------------------------------------
# Write-back
# ---------------------------------------------------------------------------


def apply_intervals(clean: DataFrame, annotations: DataFrame, label_col: str = "rig_state",
                    bucket_us: int = DEFAULT_BUCKET_US, scope: DataFrame | None = None) -> DataFrame:
    """Labels of samples after writing intervals back.

    ``scope`` is what was reviewed, by default from the first to the last of
    ``annotations``.  Inside a well's scope a sample takes the label of the interval with
    ``start_ts <= ts < end_ts`` (the largest ``interval_no`` if several, NULL if
    none); outside the scope, or in a well without intervals, it keeps
    ``label_col``.  Returns ``clean``'s key columns with ``label``.

    The intervals overlapping each (well, time bucket) travel as one array,
    joined to the samples on that key, and each sample picks its interval with
    array functions.
    """
    ann = annotations.select(*ANNOTATION_COLUMNS).where(F.col("end_ts") > F.col("start_ts"))
    b = F.lit(int(bucket_us))
    per_bucket = ann.select(
        KEY,
        F.explode(F.sequence(F.floor(_us("start_ts") / b), F.floor((_us("end_ts") - 1) / b))).alias("_bucket"),
        F.struct(
            F.col("interval_no").alias("no"), F.col("start_ts").alias("s"), F.col("end_ts").alias("e"),
            F.col("label").alias("l"),
        ).alias("_i"),
    ).groupBy(KEY, "_bucket").agg(F.collect_list("_i").alias("_ivs"))
    s = clean.select("sample_id", KEY, "seq", "ts", F.col(label_col).alias("_own")).withColumn(
        "_bucket", F.floor(_us("ts") / b)
    )
    d = s.join(per_bucket, [KEY, "_bucket"], "left")
    ts = F.col("ts")
    hits = F.filter("_ivs", lambda i: (i["s"] <= ts) & (ts < i["e"]))
    best = F.array_max(F.transform(hits, lambda i: F.struct(i["no"].alias("no"), i["l"].alias("l"))))
    d = d.withColumn("_lab", best["l"])
    d = d.join(review_scope(annotations) if scope is None else scope, KEY, "left")
    inside = (F.col("ts") >= F.col("scope_lo")) & (F.col("ts") <= F.col("scope_hi"))
    label = F.when(inside, F.col("_lab")).otherwise(F.col("_own"))
    return d.select("sample_id", KEY, "seq", label.cast("int").alias("label"))


def review_annotations(annotations: DataFrame, edits: DataFrame) -> DataFrame:
    """Intervals after a set of reviewer edits: resizes, then deletes, then inserts.

    Inserts are placed against the resized and pruned intervals, so they never
    overlap them, but may fill all that was reviewed, whatever edits left of it.
    An inserted interval gets ``interval_no = -edit_no``, which
    keeps it apart from the numbers of existing intervals.
    """
    resized = materialize(resize_intervals(annotations, edits))
    kept = materialize(delete_intervals(resized, edits))
    added = insert_intervals(kept, edits, review_scope(annotations)).select(
        (-F.col("edit_no")).alias("interval_no"), KEY, "start_ts", "end_ts", "label"
    )
    return kept.select(*ANNOTATION_COLUMNS).unionByName(added)
