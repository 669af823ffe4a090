"""The vectors with the largest inner products, exactly.

The inner product of two vectors is at most the sum over their segments of
``length * (mean * mean + deviation * deviation)``; in terms of distance, that is the
lower bound that segment means and deviations give.  A block of queries meets a block of
vectors at coarse segments first.  Queries and vectors whose bound can't reach the
query's present k-th best score leave the block, the rest go on to finer segments, and
what is left is scored in full.

Vectors are dealt into groups, and each query visits the groups in steps: one group
first, then many more in every step, each time with the k-th best score found so far.
So a step reports few rows, and no task holds more than one group and one batch of
queries.

Components count as ``floor(scale * component)``.  Rows without an id, and vectors that
are null or hold a null or non-finite component, take no part.  Only vectors of equal
length are compared.  Rows with the query's id are no candidates for it; other repeated
rows are candidates each.  A query id that is repeated is searched once.  Scores beyond
the range of a long are held at its ends.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.operators.series import materialize

SEGMENT_LENGTHS = (16, 4)
GROUP_VECTORS = 200_000
STEP_GROWTH = 32
_QUERY_BLOCK = 512
_VECTOR_BLOCK = 4096
_LONG = np.iinfo(np.int64)
_LOWEST = int(_LONG.min)
#: Sums of whole numbers below these sizes are exact in 32-bit and 64-bit floating point.
_FLOAT_EXACT, _DOUBLE_EXACT = 2.0**24, 2.0**53


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Means and deviations of all segments, scaled so that the dot product of two rows bounds that of their vectors."""
    cuts = np.arange(0, vectors.shape[1], length)
    size = np.diff(np.append(cuts, vectors.shape[1]))
    mean = np.add.reduceat(vectors, cuts, axis=1) / size
    spread = np.add.reduceat((vectors - np.repeat(mean, size, axis=1)) ** 2, cuts, axis=1)
    return np.hstack([mean * np.sqrt(size), np.sqrt(spread)])


class VectorBlocks:
    """Whole-numbered vectors in the order of their ids, cut into blocks that know their segment statistics."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, lengths: tuple[int, ...] = SEGMENT_LENGTHS):
        self.lengths = [n for n in lengths if n < vectors.shape[1]]
        self.blocks = []
        for at in range(0, len(vectors), _VECTOR_BLOCK):
            part = vectors[at : at + _VECTOR_BLOCK]
            self.blocks.append((ids[at : at + _VECTOR_BLOCK], part, norms(part).max(initial=0), [segment_statistics(part, n) for n in self.lengths]))

    def best(self, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows (query, id, score) of each query's ``k`` best scores here, of at least ``least``; of equal scores the smallest ids."""
        size = norms(queries)
        statistics = [segment_statistics(queries, n) for n in self.lengths]
        least = least.astype(np.longdouble)
        found = np.full((len(queries), k), -np.inf, np.longdouble)
        where = np.zeros((len(queries), k), np.int64)
        for ids, vectors, norm, levels in self.blocks:
            small = size.max(initial=0) * norm < _FLOAT_EXACT
            kind = np.float32 if small else np.float64
            limit = (least - size * norm * (1e-4 if small else 1e-9) - 1).astype(kind)  # bounds are rounded, scores aren't
            rows, columns = np.arange(len(queries)), np.arange(len(vectors))
            for own, other in zip(statistics, levels):
                reached = ~(own[rows].astype(kind) @ other[columns].astype(kind).T < limit[rows, None])
                rows, columns = rows[reached.any(axis=1)], columns[reached.any(axis=0)]
            if not len(rows):
                continue
            scores = exact_products(queries[rows], vectors[columns])
            scores[query_ids[rows, None] == ids[columns]] = -np.inf
            while len(rows):
                top = scores.argmax(axis=1)  # the first of equal scores has the smallest id
                value = scores[np.arange(len(rows)), top].astype(np.longdouble)
                good = (value >= least[rows]) & (value > found[rows, -1])
                rows, scores, top, value = rows[good], scores[good], top[good], value[good]
                scores[np.arange(len(rows)), top] = -np.inf
                merged = np.hstack([found[rows], value[:, None]])
                order = np.argsort(-merged, axis=1, kind="stable")[:, :k]
                found[rows] = np.take_along_axis(merged, order, 1)
                where[rows] = np.take_along_axis(np.hstack([where[rows], ids[columns[top]][:, None]]), order, 1)
            least = np.maximum(least, found[:, -1])
        query, rank = np.nonzero(found > -np.inf)
        return query, where[query, rank], found[query, rank].astype(np.int64)


def norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors**2).sum(axis=1))


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of whole-numbered vectors without rounding, held within the range of a long."""
    size_a, size_b = norms(a), norms(b)
    if size_a.max() * size_b.max() < _FLOAT_EXACT:
        return a.astype(np.float32) @ b.astype(np.float32).T
    out = (a @ b.T).astype(np.longdouble)
    whole = lambda x: np.frompyfunc(int, 1, 1)(x)
    clipped = lambda x: np.clip(x, _LONG.min, _LONG.max).astype(np.int64)
    wide = ~(size_a * size_b.max() < _DOUBLE_EXACT)
    if wide.any():
        wide_b = ~(size_a.max() * size_b < _DOUBLE_EXACT)
        out[wide] = clipped(whole(a[wide]) @ whole(b).T)
        out[:, wide_b] = clipped(whole(a) @ whole(b[wide_b]).T)
    return out


def top_scores(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256.0, group_vectors: int = GROUP_VECTORS) -> DataFrame:
    """Each query's ``k`` highest scores among all other vectors: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``queries`` is the condition that picks the queries from ``vectors``.  Equal scores are ranked by id.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    pick = [F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("size"), F.col(vector_col).alias("vector")]
    usable = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(vector_col, finite)
    rows = vectors.where(usable)
    asked = materialize(rows.where(queries).select(*pick).dropDuplicates(["id"]))
    rows = rows.select(*pick)
    count = rows.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    groups = max(1, min(4 * cores, count // 1000), -(-count // group_vectors))
    dealt = rows.withColumns({"group": F.pmod(F.xxhash64("id"), F.lit(groups)), "asks": F.lit(False), "least": F.lit(None).cast("long")})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, index = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].cast(pa.int64()).to_numpy(zero_copy_only=False) for c in ("size", "group", "asks")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(keys)]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                ids = part["id"].to_numpy()
                values = np.floor(scale * part["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(part), -1)
                if place != tuple(keys[begin, :2]):
                    place, held, index = tuple(keys[begin, :2]), [], None
                if not keys[begin, 2]:
                    held.append((values, ids))
                    continue
                if held:
                    index, held = VectorBlocks(*map(np.concatenate, zip(*held))), []
                if index is None:
                    continue
                least = part["least"].to_numpy()
                for at in range(0, len(part), _QUERY_BLOCK):
                    block = slice(at, at + _QUERY_BLOCK)
                    query, found, score = index.best(values[block], ids[block], least[block], k)
                    yield pa.record_batch({"query_id": ids[block][query], "vec_id": found, "below": ~score})

    best, done = None, 0
    while done < groups:
        upto = min(groups, max(1, done * STEP_GROWTH))
        now = asked if best is None else asked.join(best.select(F.col("query_id").alias("id"), "best"), "id", "left")
        least = F.lit(None) if best is None else F.when(F.size("best") == k, F.bitwise_not(F.element_at("best", -1)["below"]))
        now = now.select("id", "size", "vector", F.coalesce(least, F.lit(_LOWEST)).cast("long").alias("least"), F.explode(F.sequence(F.lit(done), F.lit(upto - 1))).alias("step"))
        now = now.select("id", "size", "vector", F.pmod(F.xxhash64("id") + F.col("step"), F.lit(groups)).alias("group"), F.lit(True).alias("asks"), "least")
        met = dealt.unionByName(now).repartition("size", "group").sortWithinPartitions("size", "group", "asks", "id")
        hits = met.mapInArrow(search, "query_id long, vec_id long, below long")
        if best is not None:
            hits = hits.unionByName(best.select("query_id", F.explode("best").alias("hit")).select("query_id", "hit.vec_id", "hit.below"))
        ranked = F.slice(F.sort_array(F.collect_list(F.struct("below", "vec_id"))), 1, k)
        best, done = materialize(hits.groupBy("query_id").agg(ranked.alias("best"))), upto
    out = best.select("query_id", F.posexplode("best").alias("rank", "hit"))
    return out.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", F.bitwise_not("hit.below").alias("score"))
