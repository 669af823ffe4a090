"""Working on rows that share a key, and joining linked items into groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.llm.words import cut_lineage
from rigsight.operators.series import materialize


def whole_keys(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables of about ``rows`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut:  # the last key may go on in the next batch
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held = [batch.slice(cut)]
            count = held[0].num_rows
    if held:
        yield pa.Table.from_batches(held)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index that each of ``n`` items reaches over the links ``a[i]`` - ``b[i]``."""
    root = np.arange(n)
    while True:
        new = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def connected(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: one row ``(node, root)`` per linked node.

    Every round hangs each node's larger neighbours on its smallest one, then
    does the same with the smaller neighbours, until every component is a star
    around its smallest node.  What a round aggregates is stored before it is joined,
    so that Spark can split the links of a node with very many between tasks; the number
    of rounds grows with the logarithm of the longest chain.
    """
    edges = cut_lineage(_downward(links))
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = materialize(both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a")))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = _downward(large)
        large = materialize(large)
        low = materialize(large.groupBy("a").agg(F.min("b").alias("low")))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(_downward(small.unionByName(low.select("a", F.col("low").alias("b")))))
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
