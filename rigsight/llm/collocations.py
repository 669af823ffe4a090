"""Phrases of two and three words that occur more often than their words would by chance.

The corpus is read as a weighted de Bruijn graph: nodes are pairs of words, and a triple is
an edge from its first pair to its last.  Every word starts one edge.  Where its piece of
text ends too early, the missing words are left open; these are the piece-end corrections.

1. Words are counted.  The most frequent ones get short codes, at most ``MOST_CODES``, so that an
   edge between them is one number; the others keep their 64-bit hash.
2. Equal edges are added up.  The flow through a node, which is the sum of its edges and open
   ends, is the count of its pair.
3. A node that one edge alone enters and leaves is folded into the unary path it lies on.
   Such a pair never stands without the longer phrase, so it is no result of its own.
4. Phrases are scored by their weakest cut and spelled out.

The same word counts as another one in each language.  Null texts have no words; a null
language counts as ``und``.  Repeated rows count again.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigsight.llm.groups import connected
from rigsight.llm.words import LOWER, Words, map_texts, mix, split_words, text_bytes
from rigsight.operators.series import materialize

NO_LANGUAGE = "und"
RANKED_TOGETHER = 100_000
CODE_BITS = 21
MOST_CODES = 2**CODE_BITS - 1
_SIGN = np.uint64(1 << 63)
_PIECE_END = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_NO_WORD = _PIECE_END | np.isin(np.arange(256), [0x20, 0x09])


def read_words(part: pa.RecordBatch) -> tuple[np.ndarray, Words, np.ndarray]:
    """The lower-case bytes of the texts, their words, and each word's key, a negative number that also depends on the language."""
    data, offsets = text_bytes(part["text"])
    data = LOWER[data]
    words = split_words(data, offsets, _NO_WORD)
    seed = part["seed"].to_numpy().view(np.uint64)
    return data, words, (mix(words.hash ^ seed[words.text]) | _SIGN).view(np.int64)


def word_list(part: pa.RecordBatch) -> pa.RecordBatch:
    """Every different word of the texts with its number of places."""
    data, words, key = read_words(part)
    different, at, count = np.unique(key, return_index=True, return_counts=True)
    text = data.tobytes()
    spelled = pa.array([text[a:b].decode() for a, b in zip(words.start[at], words.end[at])], pa.string())
    return pa.record_batch({"key": different, "lang": part["lang"].take(pa.array(words.text[at])), "word": spelled, "n": count})


def short_codes(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place of each key in the sorted ``known`` ones, from 1; other keys stay as they are."""
    if not len(known):
        return keys
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at + 1, keys)


def edges(part: pa.RecordBatch, known: np.ndarray) -> pa.RecordBatch:
    """One edge per word: itself and the next two words of its piece, 0 behind the end.

    ``x`` holds the codes side by side.  If only the last word has none, ``z`` holds its key.
    Otherwise ``x`` is negative, and ``x``, ``y`` and ``z`` hold the keys of one word each.
    """
    data, words, key = read_words(part)
    code = short_codes(key, known)
    piece = np.cumsum(_PIECE_END[data])[words.start] if len(words.start) else words.start
    follow = []
    for ahead in (1, 2):
        same = np.zeros(len(key), bool)
        same[:-ahead] = (piece[ahead:] == piece[:-ahead]) & (words.text[ahead:] == words.text[:-ahead])
        follow.append(np.where(same, np.arange(len(key)) + ahead, len(key)))
    code, key = np.append(code, 0), np.append(key, 0)
    a, b, c = code[:-1], code[follow[0]], code[follow[1]]
    short = (a >= 0) & (b >= 0)
    packed = (a << 2 * CODE_BITS) | (b << CODE_BITS) | np.maximum(c, 0)
    return pa.record_batch({"x": np.where(short, packed, key[:-1]), "y": np.where(short, 0, key[follow[0]]), "z": np.where(short, np.minimum(c, 0), key[follow[1]])})


def count_phrases(texts: DataFrame, words: DataFrame, least_count: int) -> tuple[DataFrame, DataFrame]:
    """Pairs ``(a, b, n)`` and triples ``(a, b, c, n)`` that occur ``least_count`` times or more, as keys of ``words``."""
    common = words.where(F.col("n") >= least_count).orderBy(F.desc("n")).select("key").limit(MOST_CODES)
    known = np.sort(common.toArrow()["key"].to_numpy())
    shared = texts.sparkSession.sparkContext.broadcast(known)
    graph = map_texts(texts.select("text", "seed"), "text", lambda part: edges(part, shared.value), "x long, y long, z long")
    graph = graph.groupBy("x", "y", "z").agg(F.count("*").alias("n"))
    # An edge of codes loses its last one by a shift; what is left still tells the pair.
    pair = [F.when(F.col("x") >= 0, F.shiftright("x", CODE_BITS)).otherwise(F.col("x")).alias("x"), "y"]
    flow = graph.select(*pair, "n").groupBy("x", "y").agg(F.sum("n").alias("n"))
    often = F.col("n") >= least_count
    none = F.lit(None).cast("long")
    # Both levels read one shuffle: conditions on words alone would be pushed below it and make two.
    found = materialize(graph.where(often).unionByName(flow.where(often).withColumn("z", none)))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.append(0, shared.value)
        for batch in batches:
            x, y = batch["x"].to_numpy(), batch["y"].to_numpy()
            is_pair = batch["z"].is_null().to_numpy(zero_copy_only=False)
            z = batch["z"].fill_null(0).to_numpy()
            whole = np.where(is_pair, x << CODE_BITS, x)
            word = lambda place: table[np.where(x >= 0, whole >> place * CODE_BITS & (1 << CODE_BITS) - 1, 0)]
            a, b = (np.where(x >= 0, word(place), other) for place, other in ((2, x), (1, y)))
            c = np.where((x >= 0) & (z == 0), word(0), z)
            yield pa.record_batch({"a": a, "b": b, "c": c, "n": batch["n"], "is_pair": is_pair})

    found = found.mapInArrow(keys, "a long, b long, c long, n long, is_pair boolean").where("b <> 0")
    found = materialize(found.where("is_pair or c <> 0"))
    return found.where("is_pair").select("a", "b", "n"), found.where("not is_pair").select("a", "b", "c", "n")


def passages(triples: DataFrame) -> DataFrame:
    """Length in words of each triple's unary path, for paths of several edges.  ``triples`` know the counts of their pairs."""
    edge = F.xxhash64("a", "b", "c")
    enters = triples.where("n = last_pair").select(F.col("b").alias("x"), F.col("c").alias("y"), edge.alias("a"))
    leaves = triples.where("n = first_pair").select(F.col("a").alias("x"), F.col("b").alias("y"), edge.alias("b"))
    member = materialize(connected(enters.join(leaves, ["x", "y"]).select("a", "b")))
    size = materialize(member.groupBy("root").agg((F.count("*") + 2).alias("passage_words")))
    return materialize(member.join(size, "root").select(F.col("node").alias("edge"), "passage_words"))


def cut_score(phrase: str, first: str, rest: str) -> Column:
    """How much more often the phrase occurs than its two parts suggest, in millionths, without rounding errors."""
    exact = lambda c: f"cast({c} as decimal(15,0))"
    return F.expr(f"(1000000 * {exact(phrase)} * {exact(phrase)}) div ({exact(first)} * {exact(rest)})")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``, ``passage_words``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, and ``n`` all words of the
    language.  Phrases inside a longer one that makes up ``inside_percent`` of their count are left out.
    ``passage_words`` is the length of the longest passage that stands wherever the phrase does.
    Ranks go by score, then count, then the phrase's bytes.
    """
    lang = F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("seed"))
    listed = map_texts(texts, "text", word_list, "key long, lang string, word string, n long")
    listed = materialize(listed.groupBy("key").agg(F.any_value("lang").alias("lang"), F.any_value("word").alias("word"), F.sum("n").alias("n")))
    totals = materialize(listed.groupBy("lang").agg(F.sum("n").alias("n")))
    pairs, triples = count_phrases(texts, listed, least_count)
    words = materialize(listed.where(F.col("n") >= least_count).withColumnRenamed("key", "a"))
    word_count = lambda c, name: words.select(F.col("a").alias(c), F.col("n").alias(name))
    pair_count = lambda c, d, name: pairs.select(F.col("a").alias(c), F.col("b").alias(d), F.col("n").alias(name))

    triples = triples.join(pair_count("a", "b", "first_pair"), ["a", "b"]).join(pair_count("b", "c", "last_pair"), ["b", "c"])
    triples = materialize(triples.join(word_count("a", "first"), "a").join(word_count("c", "last"), "c"))
    longer = triples.withColumn("edge", F.xxhash64("a", "b", "c")).join(passages(triples), "edge", "left")
    cut = lambda k, first, rest: F.struct(cut_score("n", first, rest).alias("score"), F.lit(k).alias("k"), F.col(first).alias("l"), F.col(rest).alias("r"))
    longer = longer.select("a", "b", "c", "n", F.least(cut(1, "first", "last_pair"), cut(2, "first_pair", "last")).alias("cut"), F.coalesce("passage_words", F.lit(3)).cast("long").alias("passage_words"))

    mostly = lambda pair: triples.where(100 * F.col("n") >= inside_percent * F.col(pair))
    inside = materialize(mostly("first_pair").select("a", "b").unionByName(mostly("last_pair").select(F.col("b").alias("a"), F.col("c").alias("b"))).distinct())
    shorter = pairs.join(inside, ["a", "b"], "left_anti").join(word_count("a", "first"), "a").join(word_count("b", "last"), "b")
    shorter = shorter.select("a", "b", F.lit(0).cast("long").alias("c"), "n", cut(1, "first", "last").alias("cut"), F.lit(2).cast("long").alias("passage_words"))

    found = materialize(longer.unionByName(shorter))
    for c in "abc":
        word = words.select(F.col("a").alias(c), F.col("word").alias(f"word_{c}"), *(["lang"] if c == "a" else []))
        found = found.join(word, c, "left")
    found = materialize(found.select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score", "passage_words"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    share = F.pmod(F.xxhash64("phrase"), F.lit(1 + found.count() // RANKED_TOGETHER))  # so that no task ranks a whole language
    first = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "passage_words")
