"""Words of whole text columns as flat numpy arrays.

The operators of this package look at every word of every text.  Here an Arrow
string column is read as one byte buffer; word bounds and 64-bit word hashes
come from array operations over that buffer, so no Python object is made per
word.  All work runs inside Spark tasks on slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.session import checkpoint_dir

SLICE_BYTES = 1 << 20

#: Bytes that separate words: ASCII white space.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that are no ASCII letter or digit; UTF-8 bytes of other characters belong to words.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
NEWLINE = np.arange(256) == 0x0A
#: Maps A-Z to a-z and leaves all other bytes alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

_BYTE_CODES = np.random.default_rng(20240117).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts: byte bounds, 64-bit hash, and per text the index of its first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close inputs give unrelated outputs."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that are no separators, never across two texts."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    length = end - start
    at = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(at, length)
    codes = _BYTE_CODES[data[inside]] * powers(int(length.max(initial=0)))[place]
    hashes = mix(np.add.reduceat(codes, at)) if len(at) else np.zeros(0, np.uint64)
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def stretch_hashes(hashes: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """A hash of the ``size`` words from each ``start`` on, whatever stands around them."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes))[: len(hashes)], dtype=np.uint64)])
    back = powers(len(hashes), np.uint64(pow(int(_BASE), -1, 2**64)))  # moves the first word's factor back to 1
    return mix((total[start + size] - total[start]) * back[start])


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``size`` consecutive words of one text."""
    n = max(len(words.hash) - size + 1, 0)
    start = np.flatnonzero(np.arange(n) + size <= np.repeat(words.first[1:], words.counts)[:n])
    return start, stretch_hashes(words.hash, start, size)


def join_words(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    text = words.text[kept]
    last = np.concatenate([text[1:] != text[:-1], np.ones(min(len(text), 1), bool)])
    length = words.end[kept] - words.start[kept] + ~last
    at = np.cumsum(length) - length
    source = np.repeat(words.start[kept] - at, length) + np.arange(int(length.sum()))
    out = data[np.minimum(source, len(data) - 1)] if len(source) else np.zeros(0, np.uint8)
    out[(at + length - 1)[~last]] = 0x20
    size = np.bincount(text, length, minlength=len(words.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(out))


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of a per-position array within each text."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text; one longer text stays whole."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + max_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def map_texts(df: DataFrame, column: str, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``function`` to bounded slices of ``df``; ``column`` is the text that bounds them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, column):
            out = function(part)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def map_column(text: Column, function: Callable[[pa.Array], pa.Array], kind: str) -> Column:
    """A new column from a text column, computed by ``function`` on bounded slices."""

    @F.arrow_udf(kind)
    def run(texts: pa.Array) -> pa.Array:
        parts = [function(part["text"]) for part in slices([pa.record_batch({"text": texts})], "text")]
        return pa.concat_arrays(parts or [function(texts)])

    return run(text)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()
