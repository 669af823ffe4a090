"""Fingerprints and groups against a brute-force version on small made-up texts."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from rigsight.llm.groups import connected
from rigsight.llm.simhash import link_fingerprints, near_duplicates, trie_pairs


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()  # bytes: ASCII letters and white space only
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids: list, fps: list[int], most: int) -> dict:
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= most:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {ids[i]: min(ids[j] for j in range(len(ids)) if group[j] == group[i]) for i in range(len(ids))}


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [" ".join(rng.choice(["Ab", "bé", "c,", "dd\t", "E\x85"], 60)) for _ in range(12)]
    texts = [None, "", " \n", "one", "One two", "one  TWO", *base]
    for text in base:
        for _ in range(6):
            words = text.split(" ")
            words[int(rng.integers(60))] = "new"
            texts.append(" ".join(words))
    ids = [int(i) for i in rng.permutation(len(texts)) + 5]
    docs = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs).collect()}
    fps = [plain_fingerprint(t) for t in texts]
    assert [got[i][0] for i in ids] == fps
    assert {i: c for i, (_, c) in got.items()} == plain_groups(ids, fps, 2)


@pytest.mark.parametrize("subtree_rows", [20_000, 8])
def test_links_join_all_near_fingerprints(spark, subtree_rows):
    """Few rows per subtree force the repeated cuts that very common blocks need."""
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**64, 6, dtype=np.uint64)
    fps = sorted({int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (25, 2))})
    rows = spark.createDataFrame([(int(np.uint64(f).astype(np.int64)),) for f in fps], "fp long")
    root = {r.node: r.root for r in connected(link_fingerprints(rows, 2, subtree_rows)).collect()}
    signed = [int(np.uint64(f).astype(np.int64)) for f in fps]
    expected = plain_groups(signed, fps, 2)
    assert {f: root.get(f, f) for f in signed} == expected


def test_trie_finds_every_pair():
    rng = np.random.default_rng(5)
    fps = np.unique(rng.integers(0, 2**12, 300, dtype=np.uint64))
    a, b = trie_pairs(fps, np.zeros(len(fps), np.int64), 2)
    found = {tuple(sorted(p)) for p in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for i in range(len(fps)) for j in range(i + 1, len(fps)) if (int(fps[i]) ^ int(fps[j])).bit_count() <= 2}
    assert len(found) == len(a)


def test_long_chain_and_hub_become_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(0, 1000 + i) for i in range(300)] + [(5000, 5001), (5001, 5000), (7, 7)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(201)}, **{1000 + i: 0 for i in range(300)}, 5000: 5000, 5001: 5000}


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (3, "a b c d")], "doc_id long, text string")
    assert near_duplicates(docs.limit(0)).count() == 0
    assert [r.component_id for r in near_duplicates(docs).collect()] == [1, 1, 1, 1]
