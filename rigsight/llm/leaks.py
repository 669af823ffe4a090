"""Benchmark items that occur in documents, exactly or with small edits.

Texts are compared as sequences of lower-case words.  An item leaks into a
document if some stretch of the document is at most a fifth of the item's words
away from it in edit distance.

Item-sized windows of the documents and the items themselves are embedded by a
random walk over their words: every step notes the word it stands on, and a
random bit of that word decides whether to move on.  Close sequences mostly
stand on the same words at the same steps, so edits become few differing steps.
Hashes of a few sampled steps then bring likely pairs together, and repeated
walks reach the wanted recall.  Each pair found is checked by exact edit
distance.

Long items are embedded in parts.  If an item is close enough to a stretch, so is
at least one of its parts, and the check then takes the whole item.

Null and empty texts and items have no words and never match.  Items with equal
texts are all reported.  Repeated documents each get their own rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rigsight.llm.words import LOWER, NOT_ALNUM, Words, map_column, map_texts, mix, powers, split_words, stretch_hashes, text_bytes

EDIT_SHARE = 0.2
WALKS = 16
TABLES_PER_WALK = 4
SAMPLED_STEPS = 3
BLOCK_BYTES = 8 << 20
PART_WORDS = 256
_PAIR_BITS = 22


class SizeClass(NamedTuple):
    """Items of similar length and the hashes of their embeddings, a sorted array per table."""

    stride: int
    seen_words: int
    least_pairs: int
    steps: np.ndarray  # tables x sampled steps
    hashes: list[np.ndarray]
    owners: list[np.ndarray]  # item and word offset of each hash


class ItemIndex(NamedTuple):
    ids: list
    words: list[np.ndarray]
    reach: np.ndarray  # how far apart places of an item may be to share one check; 1 for items of one part
    pairs: list[frozenset[int]]
    known_pairs: np.ndarray
    classes: list[SizeClass]


def _embed(words: np.ndarray, start: np.ndarray, end: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Table hashes (tables x windows) of the walks that begin at ``start``; past ``end`` a walk stands on nothing."""
    tables = steps.reshape(-1, TABLES_PER_WALK, steps.shape[1])
    out = np.ones((*tables.shape[:2], len(start)), np.uint64)
    factor = powers(2)[1]
    seeds = np.arange(1, len(tables) + 1, dtype=np.uint64)[:, None] * np.uint64(1_000_003)
    at = np.repeat(start[None], len(tables), axis=0)
    for step in range(int(tables.max()) + 1):
        word = np.where(at < end, words[np.minimum(at, len(words) - 1)], np.uint64(0))
        if step % 32 == 0:
            seeds = seeds + np.uint64(1)
        for walk, table in zip(*np.nonzero((tables == step).any(axis=2)), strict=True):
            out[walk, table] = (out[walk, table] ^ word[walk]) * factor
        at += ((((word ^ seeds) * factor) >> np.uint64(step % 32 + 32)) & np.uint64(1)).astype(np.int64)
    return out.reshape(len(steps), len(start))


def _pairs(words: np.ndarray) -> np.ndarray:
    """A short code for every two consecutive words; one word has none."""
    return (mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - _PAIR_BITS)).astype(np.int64)


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return split_words(LOWER[data], offsets, NOT_ALNUM)


def index_items(ids: Sequence, texts: Sequence[str | None], edit_share: float = EDIT_SHARE, walks: int = WALKS) -> ItemIndex:
    """Embed every item from each word offset that a document window may fall on."""
    split = _words(pa.array(texts, pa.string()))
    items = [split.hash[a:b] for a, b in zip(split.first, split.first[1:], strict=False)]
    known = np.zeros(1 << _PAIR_BITS, bool)
    for words in items:
        known[_pairs(words)] = True
    sizes = np.array([len(w) for w in items], np.int64)
    reach = np.where(sizes > PART_WORDS, np.maximum((edit_share * sizes).astype(np.int64), 1), 1)
    parts = []  # item, first word, number of words
    for i, size in enumerate(sizes.tolist()):
        cuts = np.linspace(0, size, math.ceil(size / PART_WORDS) + 1).astype(int).tolist()
        parts += [(i, a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
    parts = np.array(sorted(parts, key=lambda part: part[2]), np.int64).reshape(-1, 3)
    rng = np.random.default_rng(7)
    classes = []
    while len(parts):
        size = int(parts[0, 2])
        count = int(np.searchsorted(parts[:, 2], 1.25 * size, "right"))
        members, parts = parts[:count], parts[count:]
        stride = max(1, size // 4)
        seen = size - stride + 1
        edits = int(edit_share * members[-1, 2])
        length = max(1, int(1.5 * seen))
        steps = np.stack([rng.permutation(length)[:SAMPLED_STEPS] for _ in range(walks * TABLES_PER_WALK)])
        item = np.repeat(members[:, 0], stride)
        offset = np.repeat(members[:, 1], stride) + np.tile(np.arange(stride), count)
        hashes = _embed(split.hash, split.first[item] + offset, split.first[item + 1], steps)
        place = offset // reach[item]
        tables = []
        for h in hashes:
            sort = np.lexsort((place, item, h))
            keys = np.stack([h[sort], item[sort].astype(np.uint64), place[sort].astype(np.uint64)])
            sort = sort[np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])]  # a repetitive item has many equal hashes
            tables.append((h[sort], np.stack([item[sort], offset[sort]], axis=1)))
        classes.append(SizeClass(stride, seen, seen - 1 - 2 * edits, steps, *map(list, zip(*tables, strict=True))))
    return ItemIndex(list(ids), items, reach, [frozenset(_pairs(w).tolist()) for w in items], known, classes)


def _candidates(words: Words, pairs: np.ndarray, index: ItemIndex) -> np.ndarray:
    """Rows (text, item, word where the item would begin) worth an exact check."""
    known = np.concatenate([[0], np.cumsum(index.known_pairs[pairs]), [0]])
    known[-1] = known[-2]
    text = words.text
    end = words.first[1:][text]
    found = [np.zeros((0, 3), np.int64)]
    for c in index.classes:
        start = np.flatnonzero((np.arange(len(text)) - words.first[:-1][text]) % c.stride == 0)
        last = np.minimum(start + c.seen_words, end[start]) - 1
        start = start[known[last] - known[start] >= c.least_pairs]
        if not len(start):
            continue
        hashes = _embed(words.hash, start, end[start], c.steps)
        for mine, theirs, owner in zip(hashes, c.hashes, c.owners, strict=True):
            low, high = np.searchsorted(theirs, mine, "left"), np.searchsorted(theirs, mine, "right")
            hits = high - low
            row = np.repeat(np.arange(len(start)), hits)
            item, offset = owner[np.repeat(low - (np.cumsum(hits) - hits), hits) + np.arange(len(row))].T
            found.append(np.unique(np.stack([text[start[row]], item, start[row] - offset], axis=1), axis=0))
    return np.unique(np.concatenate(found), axis=0)


def closest(item: list[int], text: list[int]) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any stretch of ``text``, and where the first such stretch ends.

    One integer holds a whole column of the distance table as up and down steps.
    """
    places: dict[int, list[int]] = {}
    for k, word in enumerate(item):
        places.setdefault(word, []).append(k)
    bits = lambda word: reduce(lambda mask, k: mask | 1 << k, places.get(word, ()), 0)
    # In long items only frequent words keep their bits, as those of all words would take memory by the square of the length.
    where = {word: bits(word) for word, at in places.items() if len(at) > len(item) // 2000}
    same_places = where.get if len(where) == len(places) else lambda word, _: where.get(word) or bits(word)
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for at, word in enumerate(text, 1):
        same = same_places(word, 0)
        zero = (((same & up) + up) ^ up) | same | down
        rise, fall = (down | ~(zero | up)) & full, zero & up
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = (fall | ~(zero | rise)) & full, zero & rise
        best = min(best, (distance, at))
    return best


def _matches(words: Words, index: ItemIndex, edit_share: float) -> list[tuple[int, int, int, int, int]]:
    """The closest occurrence of each item in each text: text, item, distance, first word, end word."""
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    pairs = _pairs(words.hash)
    found = _candidates(words, pairs, index)
    group = np.column_stack([found[:, :2], found[:, 2] // index.reach[found[:, 1]]])
    cuts = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
    groups = []
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(found)], strict=True) if len(found) else ():
        text, number, begin = found[a].tolist()
        item, low, high = index.words[number], words.first[text], words.first[text + 1]
        equal = [x for x in found[a:b, 2].tolist() if x >= low and np.array_equal(words.hash[x : min(x + len(item), high)], item)]
        groups.append((equal, text, number, begin, int(found[b - 1, 2])))
    for equal, text, number, begin, last in sorted(groups, key=lambda group: not group[0]):  # an exact copy spares the other checks
        item = index.words[number]
        edits = int(edit_share * len(item))
        low, high = words.first[text], words.first[text + 1]
        if best.get((text, number), (edits + 1,))[0] == 0:
            continue
        if equal:
            if index.reach[number] > 1:  # not every place of a repetitive item is a candidate
                start = np.arange(low, equal[0] + 1)
                equal = start[stretch_hashes(words.hash, start, len(item)) == stretch_hashes(item, np.zeros(1, np.int64), len(item))]
            match = (0, equal[0] - low, equal[0] - low + len(item))
        else:
            slack = int(index.reach[number]) - 1
            a = max(low, begin - edits - slack)
            near = words.hash[a : min(high, last + len(item) + 2 * edits + slack)].tolist()
            wanted = item.tolist()
            if sum(map(index.pairs[number].__contains__, pairs[a : a + len(near) - 1].tolist())) < len(item) - 1 - 2 * edits:
                continue  # an edit breaks two of the item's word pairs at most
            distance, end = closest(wanted, near)
            if distance > edits:
                continue
            _, length = closest(wanted[::-1], near[:end][::-1])
            match = (distance, a - low + end - length, a - low + end)
        best[text, number] = min(best.get((text, number), match), match)
    return [(text, number, *map(int, match)) for (text, number), match in best.items()]


def _item_blocks(benchmark: DataFrame, item_col: str, item_text_col: str, edit_share: float, walks: int, block_bytes: int) -> Iterator[Broadcast]:
    """The benchmark's index in blocks of about ``block_bytes`` of text, each sent to all executors."""
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / block_bytes) or 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(index_items([r.item for r in rows], [r.text for r in rows], edit_share, walks))


def _search(texts: pa.Array, index: ItemIndex, edit_share: float) -> list[tuple[int, int, int, int, int]]:
    words = _words(texts)
    return _matches(words, index, edit_share) if len(words.hash) else []


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", edit_share: float = EDIT_SHARE, walks: int = WALKS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every (document, benchmark item) pair where the item occurs in the document.

    Returns the two ids, ``distance`` in words, ``item_words``, and the closest
    stretch of the document as ``first_word`` and ``end_word`` (from 0, end
    exclusive).  A large benchmark is searched for in blocks; every block meets
    all documents.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = texts.schema["id"].dataType, benchmark.schema[item_col].dataType
    schema = f"id {kinds[0].simpleString()}, item {kinds[1].simpleString()}, distance long, item_words long, first_word long, end_word long"

    def search(shared: Broadcast):
        def run(part: pa.RecordBatch) -> pa.RecordBatch | None:
            rows = _search(part["text"], shared.value, edit_share)
            if not rows:
                return None
            text, item, distance, first, end = (pa.array(column, pa.int64()) for column in zip(*rows, strict=True))
            ids, sizes = (pa.array(x, t) for x, t in ((shared.value.ids, to_arrow_type(kinds[1])), ([len(w) for w in shared.value.words], pa.int64())))
            return pa.record_batch({"id": part["id"].take(text), "item": ids.take(item), "distance": distance, "item_words": sizes.take(item), "first_word": first, "end_word": end})

        return run

    blocks = _item_blocks(benchmark, item_col, item_text_col, edit_share, walks, block_bytes)
    found = reduce(DataFrame.unionByName, [map_texts(texts, "text", search(block), schema) for block in blocks])
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", edit_share: float = EDIT_SHARE, walks: int = WALKS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item occurs."""

    def clean(shared: Broadcast):
        def run(texts: pa.Array) -> pa.Array:
            leaky = np.zeros(len(texts), bool)
            leaky[[row[0] for row in _search(texts, shared.value, edit_share)]] = True
            return pa.array(~leaky)

        return run

    for block in _item_blocks(benchmark, item_col, item_text_col, edit_share, walks, block_bytes):
        docs = docs.where(map_column(F.col(text_col), clean(block), "boolean"))
    return docs
