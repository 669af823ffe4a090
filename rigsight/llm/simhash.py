"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits, each the majority over the hashes of the text's
word shingles.  Fingerprints are compared by walking a binary trie against
itself: pairs of nodes are visited together, their differing bits add up, and
a pair is left as soon as it has more than allowed.

To spread the walk over tasks, bits are cut into one more block than may
differ, so any pair to be found agrees on a whole block; rows that agree on a
block meet in one subtree.  Subtrees with too many fingerprints are cut again
by further blocks, however common a block is.

Null and empty texts have fingerprint zero and link like any other.  Repeated
rows and ties fall into one group.  A row without an id takes part, and its
group is named after the smallest id there is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.llm.groups import connected, roots, whole_keys
from rigsight.llm.words import LOWER, SPACE, cut_lineage, map_texts, split_words, text_bytes
from rigsight.operators.series import materialize

SHINGLE_WORDS = 3
MOST_BITS = 2
SUBTREE_ROWS = 20_000
_SEED = 42


def text_fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of every text (unsigned)."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    out = np.zeros(len(texts), np.uint64)
    if not len(words.hash):
        return out
    # Lower-cased words with one space after each; ``moved`` maps old byte positions to new ones.
    inside = ~SPACE[data]
    keep = inside.copy()
    keep[words.end[words.end < len(data)]] = True
    moved = np.concatenate([[0], np.cumsum(keep)])
    line = np.where(inside, LOWER[data], 32)[keep].astype(np.uint8).tobytes()

    per_text = np.where(words.counts > 0, np.maximum(words.counts - shingle + 1, 1), 0)
    at = np.cumsum(per_text) - per_text
    first = np.repeat(words.first[:-1] - at, per_text) + np.arange(int(per_text.sum()))
    last = np.minimum(first + shingle, np.repeat(words.first[1:], per_text)) - 1
    digest = xxhash.xxh64_intdigest
    bounds = zip(moved[words.start[first]].tolist(), moved[words.end[last]].tolist(), strict=True)
    hashes = np.fromiter((digest(line[a:b], _SEED) for a, b in bounds), np.uint64, len(first))

    some = np.flatnonzero(per_text)
    for bit in range(64):
        ones = np.add.reduceat((hashes >> np.uint64(bit)).astype(np.uint8) & 1, at[some], dtype=np.int64)
        out[some] |= (2 * ones > per_text[some]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` per row of ``docs``; ``fp`` holds the 64 bits as a signed long."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"id": part["id"], "fp": text_fingerprints(part["text"], shingle).view(np.int64)})

    return map_texts(texts, "text", run, f"id {texts.schema['id'].dataType.simpleString()}, fp long")


def trie_pairs(fps: np.ndarray, group: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of one group whose fingerprints differ in at most ``most_bits`` bits.

    ``fps`` are unsigned, distinct and sorted within each group.  A trie node is
    a range of rows with equal leading bits; all groups' node pairs go down one
    level at a time.
    """
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
    lo, hi = edges[:-1], edges[1:]
    lo, hi = lo[hi - lo > 1], hi[hi - lo > 1]
    pair = np.stack([lo, hi, lo, hi, np.zeros(len(lo), np.int64)])
    found = []
    for bit in range(63, -1, -1):
        leaf = (pair[1] - pair[0] == 1) & (pair[3] - pair[2] == 1)
        found.append(pair[:, leaf][[0, 2]])
        pair = pair[:, ~leaf]
        if not pair.shape[1]:
            break
        ones = np.concatenate([[0], np.cumsum((fps >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a0, a2, b0, b2, bits = pair
        a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
        other = a0 != b0
        pair = np.concatenate(
            [
                np.stack([a0, a1, b0, b1, bits]),
                np.stack([a1, a2, b1, b2, bits]),
                np.stack([a0, a1, b1, b2, bits + 1]),
                np.stack([a1, a2, b0, b1, bits + 1])[:, other],
            ],
            axis=1,
        )
        alone = (pair[0] == pair[2]) & (pair[1] - pair[0] == 1)
        pair = pair[:, (pair[1] > pair[0]) & (pair[3] > pair[2]) & (pair[4] <= most_bits) & ~alone]
    found.append(pair[[0, 2]])
    a, b = np.concatenate(found, axis=1)
    near = np.bitwise_count(fps[a] ^ fps[b]) <= most_bits
    return a[near], b[near]


def link_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``most_bits`` bits of each other.

    ``distinct`` has each ``fp`` once.  Within a subtree a group of near
    fingerprints is given as a star, so there is at most one link per row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "subtree", subtree_rows):
            fps = table["fp"].to_numpy().view(np.uint64)
            subtree = table["subtree"].to_numpy()
            order = np.lexsort([fps, subtree])
            fps, subtree = fps[order], subtree[order]
            root = roots(len(fps), *trie_pairs(fps, subtree, most_bits))
            linked = np.flatnonzero(root != np.arange(len(fps)))
            yield pa.record_batch({"a": fps[linked].view(np.int64), "b": fps[root[linked]].view(np.int64)})

    links = []
    masks = {0: 0}  # bits on which a subtree's rows agree, by the subtree's number
    rows = distinct.select("fp", F.lit(0).alias("agree"))
    while masks:
        parts, children = {}, {}
        for number, mask in masks.items():
            free = [b for b in range(64) if not mask >> b & 1]
            cuts = np.array_split(free, most_bits + 1)
            parts[number] = [mask | sum(1 << int(b) for b in cut) for cut in cuts]
            children |= {number * (most_bits + 1) + k + 1: m for k, m in enumerate(parts[number])}
        signed = F.create_map(*[F.lit(x) for n, m in children.items() for x in (n, int(np.uint64(m).astype(np.int64)))])
        below = F.explode(F.sequence(F.col("agree") * (most_bits + 1) + 1, (F.col("agree") + 1) * (most_bits + 1))).alias("agree")
        rows = rows.select("fp", below)
        rows = rows.withColumn("subtree", F.xxhash64("agree", F.col("fp").bitwiseAND(signed[F.col("agree")])))
        rows = cut_lineage(rows)
        large = rows.groupBy("subtree").count().where(F.col("count") > subtree_rows).select("subtree")
        last = any(64 - bin(m).count("1") <= 2 * (most_bits + 1) for m in children.values())
        split = [] if last else [r.agree for r in rows.join(large, "subtree", "left_semi").select("agree").distinct().collect()]
        here = rows.join(large, "subtree", "left_anti") if split else rows
        links.append(here.select("subtree", "fp").repartition("subtree").sortWithinPartitions("subtree").mapInArrow(run, "a long, b long"))
        masks = {n: children[n] for n in split}
        if masks:
            rows = rows.join(large, "subtree", "left_semi").select("fp", "agree")
    out = links[0]
    for more in links[1:]:
        out = out.unionByName(more)
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or over others.

    Returns per row of ``docs``: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in its group.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle))
    distinct = marked.groupBy("fp").agg(F.min("id").alias("least"))
    root = connected(link_fingerprints(distinct, most_bits)).withColumnRenamed("node", "fp")
    placed = distinct.join(root, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = placed.join(placed.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id.

    Rows that repeat an id are one document and stay or go together; rows
    without an id stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, most_bits)
    others = materialize(groups.where(F.col(id_col) != F.col("component_id")).select(id_col))
    return docs.join(others, id_col, "left_anti").select(docs.columns)
