"""Benchmark leaks: edit distance against a plain table, recall on planted edits, odd rows."""

from __future__ import annotations

import time

import numpy as np

import pyarrow as pa
import pytest

from rigsight.llm.leaks import _search, closest, find_leaks, index_items

WORDS = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 60


def plain_closest(item: list[int], text: list[int]) -> int:
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(rng, words: list[str], edits: int) -> list[str]:
    words = list(words)
    for _ in range(edits):
        at = int(rng.integers(len(words)))
        words[at : at + 1] = [["new"], [], ["new", words[at]]][int(rng.integers(3))]
    return words


def test_distance_equals_a_plain_table():
    rng = np.random.default_rng(1)
    for _ in range(300):
        item, text = rng.integers(0, 4, int(rng.integers(1, 12))).tolist(), rng.integers(0, 4, int(rng.integers(0, 30))).tolist()
        distance, end = closest(item, text)
        assert distance == plain_closest(item, text)
        assert distance == plain_closest(item, text[:end])


def test_recall_and_clean_documents(spark):
    rng = np.random.default_rng(2)
    items = [(i, " ".join(rng.choice(WORDS, int(rng.integers(12, 70))))) for i in range(60)]
    docs, planted = [], set()
    for n in range(600):
        words = rng.choice(WORDS, 150).tolist()
        if n < 300:
            item = items[n % 60][1].split()
            at = int(rng.integers(150))
            words[at:at] = edited(rng, item, int(rng.integers(0, int(0.2 * len(item)) + 1)))
            planted.add((n, n % 60))
        docs.append((n, ", ".join(words).upper()))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert pairs <= planted
    assert len(pairs) >= 0.95 * len(planted)


def test_odd_rows(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    items = spark.createDataFrame([(1, passage), (2, passage), (3, None), (4, ""), (None, "single")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, f"x {passage} y"), (1, f"x {passage} y"), (2, None), (3, ""), (4, "nothing here"), (5, "z " * 200_000 + passage), (None, passage), (7, "a Single one")],
        "doc_id long, text string",
    )
    found = find_leaks(docs, items, block_bytes=40)
    rows = sorted(((r.doc_id or 0, r.item_id or 0, r.distance, r.first_word, r.end_word) for r in found.collect()))
    assert rows == [(0, 1, 0, 0, 10), (0, 2, 0, 0, 10), *[(1, i, 0, 1, 11) for i in (1, 1, 2, 2)], (5, 1, 0, 200_000, 200_010), (5, 2, 0, 200_000, 200_010), (7, 0, 0, 1, 2)]
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("size", [260, 1500, 6000])
def test_long_items_are_found_whole(size):
    rng = np.random.default_rng(size)
    items = [rng.choice(WORDS, size).tolist() for _ in range(12)]
    index = index_items(range(12), [" ".join(i) for i in items])
    texts = [" ".join([*rng.choice(WORDS, 300), *edited(rng, item, int(0.19 * size)), *rng.choice(WORDS, 300)]) for item in items]
    texts.append(" ".join(items[0][: size // 2] + ["other"] * size))  # half an item is no leak
    found = _search(pa.array(texts), index, 0.2)
    assert {(text, item) for text, item, *_ in found} == {(i, i) for i in range(12)}
    assert all(distance <= 0.2 * size and abs(first - 300) <= 0.2 * size for _, _, distance, first, _ in found)


def test_distance_of_items_with_many_different_words():
    rng = np.random.default_rng(5)
    item = rng.integers(0, 900, 4500).tolist()
    text = [*item[:2000], *item[2010:3000], 7, 7, 7, *item[3000:]]
    assert closest(item, [1, 2, *text, 3]) == (13, 2 + len(text))


def test_very_long_and_repetitive_items():
    rng = np.random.default_rng(6)
    long = [f"v{i}" for i in rng.integers(0, 30_000, 200_000)]
    started = time.monotonic()
    index = index_items([1, 2], [" ".join(long), "z " * 20_000])
    assert time.monotonic() - started < 60
    assert _search(pa.array([" ".join(["a", *long, "a"]), "b " + "z " * 25_000]), index, 0.2) == [(0, 0, 0, 1, 200_001), (1, 1, 0, 1, 20_001)]
    part = long[:20_000]
    assert _search(pa.array([" ".join(["a", *part[:7_000], "new", *part[7_001:]])]), index_items([1], [" ".join(part)]), 0.2) == [(0, 0, 1, 1, 20_001)]
