"""Phrases against plain counting of small texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rigsight.llm import collocations as module
from rigsight.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows: list[tuple], least: int, top: int) -> list[tuple]:
    count, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                count[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in count.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(100 * n >= 50 * a for p, n in f.items() if len(p) == 3 and n >= least and phrase in (p[:2], p[1:])):
                continue
            score, _, l, r = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, rank + 1, p.decode(), -a, l, r, total[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("together", "codes"), [(100_000, 2**21 - 1), (7, 4)])
def test_equal_to_plain_counting(spark, monkeypatch, together, codes):
    """Also with fewer codes than words, and with a language ranked in parts."""
    monkeypatch.setattr(module, "RANKED_TOGETHER", together)
    monkeypatch.setattr(module, "MOST_CODES", codes)
    rng = np.random.default_rng(1)
    words = ["The", "thE", "oil", "É", "é", "a\x0cb", "x.", "rig,", "x", "\x85", "pump\n"]
    rows = [(" ".join(rng.choice(words, int(rng.integers(0, 40)))), ["en", "de", None, "und"][int(rng.integers(4))]) for _ in range(300)]
    rows += [("one fixed passage of seven words\there", "en")] * 12 + [(None, "en"), ("", "fr"), ("spam " * 500, "fr")]
    docs = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, phrase string")
    got = collocations(docs, least_count=3, top=20)
    assert sorted(tuple(r)[:-1] for r in got.collect()) == plain(rows, 3, 20)


def test_length_of_fixed_passages(spark):
    rows = [("see one fixed passage here", "en")] * 12 + [("one fixed passage there", "en")] * 3
    got = {r.phrase: r.passage_words for r in collocations(spark.createDataFrame(rows, "text string, lang string")).collect()}
    assert got == {"see one fixed": 3, "one fixed passage": 3, "fixed passage here": 3}
    rows = [("a b c d e f", "en")] * 10
    got = collocations(spark.createDataFrame(rows, "text string, lang string")).collect()
    assert {r.passage_words for r in got} == {6} and len(got) == 4


def test_whole_table_and_empty_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("text", "lang").collect()]
    assert sorted(tuple(r)[:-1] for r in collocations(docs).collect()) == plain(rows, 10, 2000)
    assert collocations(docs.limit(0)).count() == 0
