"""Encoding and decoding against the tokenizers library, with real and with tiny merge lists."""

from __future__ import annotations

import itertools
import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from rigsight.llm.bpe import Automaton, Codec, byte_characters, encode_texts

ODD = [None, "", " ", "\n\n  x", "a  b   c\t\td ", "don't I'll 'S", "x<|endoftext|>y <|endoftext|>", "<|endoftex", "É\u0085\u00a0z\x1c\x1fq", "日本語 ١٢٣ ½ ²", "👩‍👩‍👧 e\u0301", "a" * 3000, "=" * 500, "ab" * 700, "\x00\x7f"]


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        return f.read()


def plain_merges(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    parts = [bytes([b]) for b in word]
    while True:
        found = [(merges.index(p), i) for i, p in enumerate(itertools.pairwise(parts)) if p in merges]
        if not found:
            return parts
        _, i = min(found)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def test_automaton_equals_repeated_merging():
    """Random merge lists over two letters hold every kind of overlap."""
    rng = np.random.default_rng(1)
    for _ in range(60):
        tokens, merges = [b"a", b"b"], []
        for _ in range(12):
            u, v = (tokens[int(i)] for i in rng.integers(0, len(tokens), 2))
            if u + v not in tokens:
                merges.append((u, v))
                tokens.append(u + v)
        automaton = Automaton({t: i for i, t in enumerate(tokens)}, merges)
        for n in range(1, 10):
            for word in map(bytes, itertools.product(b"ab", repeat=n)):
                assert [tokens[i] for i in automaton.encode(word)] == plain_merges(word, merges)


def test_every_character_splits_as_in_the_library(vocabulary):
    codec, library = Codec(vocabulary), Tokenizer.from_str(vocabulary.decode())
    points = [c for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{chr(c)} {chr(c)}1{chr(c)}{chr(c)}  {chr(c)}." for c in points]
    wrong = [c for c, t, e in zip(points, texts, library.encode_batch(texts, add_special_tokens=False)) if codec.encode(t) != e.ids]
    assert wrong == []


def test_texts_encode_as_in_the_library_and_come_back(spark, sf001, vocabulary):
    library = Tokenizer.from_str(vocabulary.decode())
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-i - 1, t) for i, t in enumerate(ODD)] + [(None, "x"), (-3, " ")], "doc_id long, text string")
    texts = docs.unionByName(odd)
    for given, got in zip(texts.collect(), encode_texts(texts, vocabulary, decoded=True).collect(), strict=True):
        expected = library.encode(given.text or "", add_special_tokens=False).ids
        assert (got.doc_id, got.token_ids) == (given.doc_id, expected)
        assert got.decoded_text == (given.text or "")
    assert encode_texts(docs.limit(0), vocabulary).count() == 0


def test_broken_utf8_decodes_as_in_the_library(vocabulary):
    codec, library = Codec(vocabulary), Tokenizer.from_str(vocabulary.decode())
    rng = np.random.default_rng(2)
    for _ in range(200):
        ids = rng.integers(0, 400, 12)
        assert codec.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_byte_characters_are_those_of_the_file(vocabulary):
    assert set(byte_characters()) <= set(json.loads(vocabulary)["model"]["vocab"])
