"""Grouping words with their most frequent spelling.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  A word that is much rarer than its most frequent near word is taken as a variant
of it, and variants of variants lead to one root.

Near words are found in cells.  Let ``h`` be half the length of the shorter of two near
words: either their first ``h`` characters are equal, or the rest of the shorter one ends
both.  So every word goes to the cells of its beginnings and ends, and near words meet in
one of them.  A cell with very many words is split into pairs of parts.

Tasks index the words of many cells at once by position: for each position and letter, a
bitset of the words that have this letter there.  All words then run through the index in
step.  One set holds the words that agree so far, three more those that differ by one
replaced, inserted or missing character; the latter two read the index one position
further on or back.  Bits are in the order of falling frequency, so the first bit left is
the most frequent near word.

Null and empty words are left out.  Every row counts as one occurrence, repeated rows too.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.llm.groups import whole_keys
from rigsight.operators.series import materialize

CELL_WORDS = 30_000
_TABLE_WORDS = 1024
_STATE_BYTES = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def long_words(text: Column, least: int = 7) -> Column:
    """All words of a text with at least ``least`` letters, A-Z in lower case.  Letters are A-Z, a-z and À to ÿ."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, _UPPER, _LOWER))


class PositionIndex:
    """For each position and letter, the set of words with that letter there; bit ``i`` stands for word ``i``."""

    def __init__(self, words: pa.Array):
        self.size = pa.compute.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        text = "".join(words.to_pylist())
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.alphabet, codes = np.unique(points, return_inverse=True)
        self.codes = codes + 1
        self.start = np.cumsum(self.size) - self.size
        self.width = -(-len(self.size) // 64)

    def bits(self, flags: np.ndarray) -> np.ndarray:
        """Each row of flags, one for each word, as a bitset."""
        padded = np.zeros((len(flags), self.width * 64), bool)
        padded[:, : flags.shape[1]] = flags
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def alike(self, values: np.ndarray) -> np.ndarray:
        """For each word, the set of words with the same value."""
        different, place = np.unique(values, return_inverse=True)
        return self.bits(different[:, None] == values)[place]

    def letters(self, position: int) -> np.ndarray:
        """Each word's letter at a position, 0 behind its end."""
        inside = position < self.size
        return np.where(inside, self.codes[np.where(inside, self.start + position, 0)], 0)

    def table(self, position: int) -> np.ndarray:
        """The bitset of every letter at a position.  No word has letter 0."""
        out = self.bits(np.arange(len(self.alphabet) + 1)[:, None] == self.letters(position))
        out[0] = 0
        return out


def near_words(index: PositionIndex, allowed: np.ndarray, shorter_size: np.ndarray, is_end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words, and bitsets of their near words among those allowed for each.

    Of two near words, at least one has ``shorter_size`` characters and the other no fewer.
    In cells of ends, pairs that also meet in the cell of their beginning are left out.
    """
    sizes = np.unique(index.size)
    by_size = index.bits(sizes[:, None] == index.size)
    by_size = np.vstack([by_size, np.zeros_like(by_size[:1])])  # for sizes that no word has

    def of_size(n: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(sizes, n), len(sizes) - 1)
        return by_size[np.where(sizes[at] == n, at, len(sizes))]

    falling = np.argsort(-index.size, kind="stable")
    step = max(1, _STATE_BYTES // (8 * index.width))
    for at in range(0, len(falling), step):
        rows = falling[at : at + step]
        size = index.size[rows]
        equal = allowed[rows]  # no difference so far
        replaced = np.zeros_like(equal)
        longer = equal.copy()  # one character more than the word so far
        shorter = np.zeros_like(equal)  # one character less
        half = shorter_size[rows] // 2
        begins_alike = np.where((half == 0)[:, None], equal, np.uint64(0))
        before, here, after = np.zeros_like(index.table(0)), index.table(0), index.table(1)
        for position in range(int(size[0])):
            n = int(np.searchsorted(-size, -position, "left"))  # words that reach this position
            letter = index.letters(position)[rows[:n]]
            fits = here[letter]
            shorter[:n] = shorter[:n] & before[letter] | equal[:n]
            replaced[:n] = replaced[:n] & fits | equal[:n] & ~fits
            equal[:n] &= fits
            longer[:n] = longer[:n] & after[letter] | equal[:n]
            whole = np.flatnonzero(half[:n] == position + 1)
            begins_alike[whole] = equal[whole]
            before, here, after = here, after, index.table(position + 2)
        is_short = (size == shorter_size[rows])[:, None]
        found = np.where(is_short, replaced & of_size(size) | longer & of_size(size + 1), shorter & of_size(size - 1))
        yield rows, np.where(is_end[rows, None], found & ~begins_alike, found)


def spelling_variants(words: DataFrame, word_col: str = "word", least_count: int = 2, factor: int = 10, cell_words: int = CELL_WORDS) -> DataFrame:
    """One row per word that occurs ``least_count`` times or more: ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``.

    ``words`` has one row per occurrence.  ``n_near`` counts the near words.  ``form`` is the
    most frequent of them, of equal ones the first in character order, if it is ``factor``
    times as frequent as the word; else it is null.  ``root`` is where the forms lead.
    """
    counts = words.where(F.length(word_col) > 0).groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    counts = materialize(counts.where(F.col("n") >= least_count))

    size = F.length("word")
    part = F.when(F.col("is_end"), F.expr("right(word, short - short div 2)")).otherwise(F.expr("left(word, short div 2)"))
    placed = counts.withColumn("short", F.explode(F.array(size, size - 1))).withColumn("is_end", F.explode(F.array(F.lit(False), F.lit(True))))
    placed = placed.withColumn("cell", F.xxhash64("short", "is_end", part))
    large = materialize(placed.groupBy("cell").count().where(F.col("count") > cell_words).select("cell", F.ceil(F.col("count") / cell_words).alias("parts")))
    own = F.pmod(F.xxhash64("word"), "parts")
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.struct(F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    placed = placed.join(large, "cell", "left").withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    placed = placed.withColumn("own", own).withColumn("pair", F.explode(pairs))
    placed = placed.select("word", "n", "short", "is_end", F.xxhash64("cell", "pair").alias("cell"), F.when(F.col("pair.a") < F.col("pair.b"), F.col("own")).alias("side"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "cell", _TABLE_WORDS):
            cell = table["cell"].to_numpy()
            count = np.unique(cell, return_inverse=True, return_counts=True)
            table = table.filter(pa.array(count[2][count[1]] > 1)).combine_chunks()
            if not len(table):
                continue
            index = PositionIndex(table["word"].combine_chunks())
            allowed = index.alike(table["cell"].to_numpy())
            side = table["side"].fill_null(-1).to_numpy()
            if (side >= 0).any():  # words of one part meet in the cell that pairs it with itself
                allowed &= ~np.where((side >= 0)[:, None], index.alike(side), np.uint64(0))
            for rows, near in near_words(index, allowed, table["short"].to_numpy(), table["is_end"].to_numpy()):
                some = near.any(axis=1)
                rows, near = rows[some], near[some]
                if not len(rows):
                    continue
                block = (near != 0).argmax(axis=1)
                first = near[np.arange(len(near)), block]
                best = block * 64 + np.bitwise_count((first & -first) - np.uint64(1))
                yield pa.record_batch({
                    "word": table["word"].take(pa.array(rows)).combine_chunks(), "n_near": np.bitwise_count(near).sum(axis=1, dtype=np.int64),
                    "form": table["word"].take(pa.array(best)).combine_chunks(), "form_n": table["n"].take(pa.array(best)).combine_chunks(),
                })

    ordered = placed.repartition("cell").sortWithinPartitions("cell", F.desc("n"), "word")
    near = ordered.mapInArrow(search, "word string, n_near long, form string, form_n long")
    every = near.withColumn("n", F.lit(None).cast("long")).unionByName(counts.withColumn("n_near", F.lit(0).cast("long")), allowMissingColumns=True)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("below"), "form")))
    grouped = every.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.below") >= factor * F.col("n")
    grouped = materialize(grouped.select("word", "n", "n_near", F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.below")).alias("form_n")))
    roots = last_forms(grouped.where("form is not null").select("word", F.col("form").alias("root")))
    return grouped.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``root`` from word to word until it is no word of the table any more; every round doubles the steps."""
    while True:
        forms = materialize(forms)
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if forms.join(onward, "root", "left_semi").isEmpty():
            return forms
        forms = forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
