"""Quality rules: document statistics, two fixed limits, and a boosted-tree verdict.

Statistics cover every word and line of every text.  The trees learn from
labelled documents which mixtures of symbols, repetition, capitals and layout
mark a text as junk; symbols and repetition can only lower a score.

Null and empty texts have no words and fail the fixed limits.  Repeated
documents are judged alike, each on its own row.  Without usable labels the
fixed limits alone decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.llm import boosting
from rigsight.llm.words import NEWLINE, SPACE, map_column, map_texts, mix, per_text, split_words, text_bytes, windows

FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
LABELLED_ROWS = 20_000
LEAST_SCORE = 0.5

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, and whether more of it may only lower (-1) the score.
FEATURES = {"symbols": -1, "repeated": -1, "copied_lines": -1, "capitals": -1, "word_length": 0, "log_words": 0, "line_words": 0, "sentence_ends": 0}

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_STOP = np.isin(np.arange(256), np.frombuffer(b".!?", np.uint8))


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the counts named in ``STATISTICS`` and the ratios named in ``FEATURES``."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    n = words.counts
    in_word = ~SPACE[data]
    chars = per_text(in_word & ((data & 0xC0) != 0x80), offsets)
    symbols = per_text(_SYMBOL[data], offsets)

    lines = split_words(data, offsets, NEWLINE)
    filled = np.concatenate([[0], np.cumsum(in_word)])
    filled = filled[lines.end] > filled[lines.start]
    salt = mix(np.arange(len(n), dtype=np.uint64) + np.uint64(1))
    line_text = lines.text[filled]
    _, once = np.unique(lines.hash[filled] ^ salt[line_text], return_index=True)
    n_lines = np.bincount(line_text, minlength=len(n))
    copied = n_lines - np.bincount(line_text[once], minlength=len(n))

    start, window = windows(words, REPEAT_WINDOW)
    _, which, seen = np.unique(window ^ salt[words.text[start]], return_inverse=True, return_counts=True)
    again = start[seen[which] > 1]
    edge = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + REPEAT_WINDOW, -1)
    repeated = per_text(np.cumsum(edge)[:-1] > 0, words.first)

    each, per_line = np.maximum(n, 1), np.maximum(n_lines, 1)
    counts = np.stack([n, chars, symbols, copied, repeated], axis=1)
    capitals, stops = per_text(_CAPITAL[data], offsets), per_text(_STOP[data], offsets)
    ratios = [symbols / each, repeated / each, copied / per_line, capitals / np.maximum(chars, 1), chars / each, np.log1p(n), n / per_line, stops / each]
    return counts, np.stack(ratios, axis=1).astype(float)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_rows: int = LABELLED_ROWS) -> boosting.Trees:
    """Fit the trees on at most ``max_rows`` labelled documents, picked by a hash of their id."""
    picked = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked), "id")

    def features(part: pa.RecordBatch) -> pa.RecordBatch:
        _, x = statistics(part["text"])
        return pa.record_batch({"id": part["id"], "label": part["label"]} | dict(zip(FEATURES, x.T, strict=True)))

    schema = f"id {texts.schema['id'].dataType.simpleString()}, label double, " + ", ".join(f"{f} double" for f in FEATURES)
    rows = map_texts(texts, "text", features, schema).dropDuplicates(["id"]).toPandas().sort_values("id")
    return boosting.fit(rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float), list(FEATURES.values()))


def verdicts(counts: np.ndarray, ratios: np.ndarray, trees: boosting.Trees, least_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: whether the fixed limits reject it, whether it is kept, and its score."""
    failed = (counts[:, 0] < FEWEST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
    score = trees.score(ratios)
    return failed, ~failed & (score >= least_score), score


def quality_rules(docs: DataFrame, trees: boosting.Trees, id_col: str = "doc_id", text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """Judge every document.

    Returns per row of ``docs``: the id, the counts of ``STATISTICS``,
    ``base_failed`` (fewer than 10 words, or over 20 % of the words in repeated
    five-word windows), ``kept``, and ``score``, the trees' probability that
    the text is good.
    """

    def judge(part: pa.RecordBatch) -> pa.RecordBatch:
        counts, ratios = statistics(part["text"])
        failed, kept, score = verdicts(counts, ratios, trees, least_score)
        return pa.record_batch({"id": part["id"]} | dict(zip(STATISTICS, counts.T, strict=True)) | {"base_failed": failed, "kept": kept, "score": score})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in STATISTICS) + ", base_failed boolean, kept boolean, score double"
    return map_texts(texts, "text", judge, schema).withColumnRenamed("id", id_col)


def is_good(text: Column, trees: boosting.Trees, least_score: float = LEAST_SCORE) -> Column:
    """Whether ``quality_rules`` keeps a text, as a condition for a filter."""
    return map_column(text, lambda texts: pa.array(verdicts(*statistics(texts), trees, least_score)[1]), "boolean")
