"""Near words against a comparison of all pairs, on small made-up vocabularies."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigsight.llm.spelling import long_words, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words: list[str], least: int = 2, factor: int = 10) -> dict[str, tuple]:
    count = {w: n for w, n in Counter(words).items() if n >= least and w}
    near = {w: sorted((-count[v], v) for v in count if one_apart(w, v)) for w in count}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= factor * count[w] else None for w in count}
    out = {}
    for word in count:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (count[word], len(near[word]), form[word], count.get(form[word]), root)
    return out


def found(df) -> dict[str, tuple]:
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in df.collect()}


@pytest.mark.parametrize("cell_words", [30_000, 5])
def test_equal_to_comparing_all_pairs(spark, cell_words):
    rng = np.random.default_rng(1)
    base = ["".join(rng.choice(list("abé÷"), int(n))) for n in rng.integers(1, 12, 60)]
    words = [w for w in base for _ in range(int(rng.choice([1, 2, 30, 400])))]
    for word in base * 4:
        letters, at = list(word), int(rng.integers(len(word)))
        letters[at : at + int(rng.integers(2))] = rng.choice(list("abz"), int(rng.integers(2)))
        words += ["".join(letters)] * int(rng.choice([1, 2, 3, 40]))
    words += ["a" * 300, "a" * 301, "a" * 300, "a" * 301, "b" + "a" * 300, "b" + "a" * 300]
    table = spark.createDataFrame([(w, 1, "x") for w in words] + [(None, 1, "x"), ("", 1, "x")], "word string, n int, form string")
    got = found(spelling_variants(table, cell_words=cell_words))
    assert got == plain(words)
    assert sum(f is not None for _, _, f, _, _ in got.values()) > 10


def test_chain_of_forms_ends_at_one_root(spark):
    words = ["colour"] * 1000 + ["colours"] * 90 + ["colourss"] * 8 + ["alone"] * 2
    got = found(spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")))
    assert {w: r[-1] for w, r in got.items()} == {"colour": "colour", "colours": "colour", "colourss": "colour", "alone": "alone"}


def test_words_of_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = docs.select("text", long_words(F.col("text")).alias("words")).collect()
    pattern = re.compile("[A-Za-zÀ-ÿ]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for row in rows:
        assert row.words == (None if row.text is None else [w.translate(lower) for w in pattern.findall(row.text) if len(w) >= 7])


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
