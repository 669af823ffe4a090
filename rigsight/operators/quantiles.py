"""Exact quantiles with linear interpolation, without gathering a group in one task.

``percentile`` holds every value of a group in memory at once.  Here each
group's values are first split into buckets at approximate quantiles
(``percentile_approx``), counts per bucket locate the two order statistics
each quantile needs, and only the distinct values of those buckets are
ranked.  Ties collapse into one row with a count, so a group made of one
repeated value costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigsight.operators.series import materialize

DEFAULT_BUCKETS = 64


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, qs: Sequence[float],
                    names: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: ``n`` and, for each ``q`` in ``qs``, the linear-interpolation quantile as ``names[i]``.

    The quantile at ``q`` is ``v[lo] + (h - lo) * (v[hi] - v[lo])`` with
    ``h = (n - 1) q``, ``lo = floor(h)``, ``hi = ceil(h)`` and ``v`` the sorted
    non-NULL values, as with ``percentile``.
    """
    group = list(group)
    vals = df.where(F.col(value).isNotNull()).select(*group, F.col(value).cast("double").alias("_v"))
    probes = [i / buckets for i in range(1, buckets)]
    meta = vals.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", probes, 10_000).alias("_cuts")
    )
    meta = materialize(meta)
    binned = vals.join(meta.select(*group, "_cuts"), group).withColumn(
        "_b", F.size(F.filter("_cuts", lambda c: c < F.col("_v")))
    ).drop("_cuts")
    per_value = binned.groupBy(*group, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    per_bucket = per_value.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_start", F.coalesce(F.sum("_bc").over(upto), F.lit(0)))
    ranks = meta.select(
        *group, "n",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q"),
                     F.floor((F.col("n") - 1) * F.lit(float(q))).cast("long").alias("lo"),
                     F.ceil((F.col("n") - 1) * F.lit(float(q))).cast("long").alias("hi"))
            for i, q in enumerate(qs)
        ])).alias("_r"),
    ).select(*group, "n", "_r.*")
    wanted = ranks.select(*group, "qi", "q", "n", F.explode(F.array("lo", "hi")).alias("rank")).distinct()
    located = wanted.join(per_bucket, group).where(
        (F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_start") + F.col("_bc"))
    ).select(*group, "qi", "rank", "_b", "_start")
    need = located.select(*group, "_b", "_start").distinct()
    inside = per_value.join(need, [*group, "_b"])
    w = Window.partitionBy(*group, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_hi_pos", F.col("_start") + F.sum("_c").over(w)).withColumn(
        "_lo_pos", F.col("_hi_pos") - F.col("_c")
    )
    picked = located.join(inside.select(*group, "_b", "_v", "_lo_pos", "_hi_pos"), [*group, "_b"]).where(
        (F.col("rank") >= F.col("_lo_pos")) & (F.col("rank") < F.col("_hi_pos"))
    ).select(*group, "qi", "rank", "_v")
    r = ranks.alias("r")
    lo = picked.select(*group, "qi", F.col("rank").alias("lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(*group, "qi", F.col("rank").alias("hi"), F.col("_v").alias("_vhi"))
    q = r.join(lo, [*group, "qi", "lo"]).join(hi, [*group, "qi", "hi"])
    h = (F.col("n") - 1) * F.col("q")
    q = q.withColumn("_x", F.col("_vlo") + (h - F.col("lo")) * (F.col("_vhi") - F.col("_vlo")))
    wide = q.groupBy(*group, "n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("_x"))).alias(nm) for i, nm in enumerate(names)]
    )
    return wide
