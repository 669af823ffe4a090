"""Removing long passages that occur more than once in a corpus.

A window of 35 words is repeated if the same words start anywhere else too, in
the same or another document; words covered by a repeated window go.

The corpus is indexed in shards, and a window only has to be searched for in one
of them: every window belongs to the smallest hash among its short word runs, its
anchor, so equal windows always share a shard.  A document is cut into segments
of neighbouring windows with the same anchor.

1. Anchors are counted; segments whose anchor is unique are done.
2. Equal segments are folded into one that carries the number of its copies.
3. Each shard builds an FM-index of its segments and streams them through it.
   Backward search gives how far each window matches elsewhere.
4. Repeated windows go back to the documents that hold the segments.

An anchor with very many different segments, such as a phrase in a passage that
many documents quote, has no shard.  Its windows are cut out one by one, and Spark
adds up the copies of equal ones, so no task has to hold them all.

Null and empty texts have no words.  Repeated rows repeat each other's windows.
Rows are told apart by id and text, so ids may be null or repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.llm.fm_index import FMIndex
from rigsight.llm.groups import whole_keys
from rigsight.llm.words import Words, join_words, map_texts, per_text, split_words, stretch_hashes, text_bytes, windows
from rigsight.operators.series import materialize

WINDOW_WORDS = 35
ANCHOR_WORDS = 6
MOST_WINDOWS = 64
SHARD_SEGMENTS = 20_000
_WORD_BYTES = 6


def segments(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of windows, and anchor of each segment, and how often it holds its anchor."""
    run = min(ANCHOR_WORDS, window)
    start, _ = windows(words, window)
    at, code = windows(words, run)
    if not len(start):
        return start, start, code[:0], start
    low = np.full(len(words.hash), np.iinfo(np.uint64).max, np.uint64)
    low[at] = code
    width, size = window - run + 1, 1
    while 2 * size <= width:
        low[:-size] = np.minimum(low[:-size], low[size:])
        size *= 2
    anchor = np.minimum(low[start], low[start + width - size])
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)])
    begin = np.maximum.accumulate(np.where(new, np.arange(len(start)), 0))
    new |= (np.arange(len(start)) - begin) % MOST_WINDOWS == 0
    first = np.flatnonzero(new)
    count, start, anchor = np.diff(np.append(first, len(start))), start[first], anchor[first]
    runs = np.zeros(len(words.hash), np.uint64)
    runs[at] = code
    size = count + width - 1
    begin = np.cumsum(size) - size
    inside = runs[np.repeat(start - begin, size) + np.arange(int(size.sum()))] == np.repeat(anchor, size)
    return start, count, anchor, np.add.reduceat(inside, begin, dtype=np.int64)


def repeated_windows(hashes: np.ndarray, sizes: np.ndarray, copies: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment and place of every window that occurs again in the segments of a shard.

    The index is built over phrases instead of words, so a search takes few
    steps: a window is a row of phrases, and each segment is read once from every
    word a phrase can start on.
    """
    phrase = max(k for k in range(1, 8) if window % k == 0)
    first = np.concatenate([[0], np.cumsum(sizes)])
    words = Words(hashes, hashes, hashes, first)
    at, code = windows(words, phrase)
    segment = words.text[at]
    place = at - first[segment]
    track = segment * phrase + place % phrase
    order = np.argsort(track, kind="stable")
    track = track[order]
    slot = np.arange(len(at)) + np.cumsum(np.concatenate([[0], track[1:] != track[:-1]]))
    sequence = np.zeros(int(slot[-1]) + 2, np.int64)  # 0 ends each reading
    sequence[slot] = np.unique(code, return_inverse=True)[1][order] + 1
    segment, place = segment[order], place[order]
    whole = place + window <= sizes[segment]
    segment, place, slot = segment[whole], place[whole], slot[whole]
    reached = FMIndex(sequence, window // phrase).repeated(slot)
    again = (reached == window // phrase) | (copies[segment] > 1)
    return segment[again], place[again]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW_WORDS, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """Per row of ``docs``: the id, ``n_words``, ``n_removed``, and ``kept_text``, the other words with single spaces."""
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("tag"), F.col(text_col).alias("text"))
    key = f"id {texts.schema['id'].dataType.simpleString()}, tag int"
    same_row = lambda a, b: a["id"].eqNullSafe(b["row_id"]) & (a["tag"] == b["row_tag"])

    def anchors(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(part["text"])
        _, _, anchor, times = segments(split_words(data, offsets), window)
        return pa.record_batch({"anchor": anchor.view(np.int64), "times": times})

    def light(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(part["text"])
        words = split_words(data, offsets)
        first, count, anchor, _ = segments(words, window)
        row = words.text[first]
        return pa.record_batch({
            "id": part["id"].take(pa.array(row)), "tag": part["tag"].take(pa.array(row)), "anchor": anchor.view(np.int64),
            "content": stretch_hashes(words.hash, first, count + window - 1).view(np.int64), "first": (first - words.first[row]).astype(np.int32), "windows": count.astype(np.int32),
        })

    shared = materialize(map_texts(texts.select("text"), "text", anchors, "anchor long, times long").groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1").select("anchor"))
    found = materialize(map_texts(texts, "text", light, f"{key}, anchor long, content long, first int, windows int").join(shared, "anchor", "left_semi"))

    distinct = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("id", "tag", "first", "windows")).alias("at"))
    common = distinct.groupBy("anchor").count().where(F.col("count") > shard_segments).select("anchor", F.lit(True).alias("common"))
    pick = F.struct("anchor", "content", "copies", F.col("at.first").alias("first"), F.col("at.windows").alias("windows"), F.coalesce("common", F.lit(False)).alias("common"))
    wanted = distinct.join(common, "anchor", "left").groupBy(F.col("at.id").alias("row_id"), F.col("at.tag").alias("row_tag")).agg(F.collect_list(pick).alias("wanted"))
    wanted = materialize(wanted)
    chosen = lambda which: wanted.withColumn("wanted", F.filter("wanted", which)).where(F.size("wanted") > 0)
    indexed, spread = chosen(lambda x: ~x["common"]), materialize(chosen(lambda x: x["common"]))

    def places_of(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, pa.StructArray]:
        """The words of the texts, and the first word and number of windows of each wanted segment."""
        words = split_words(*text_bytes(part["text"]))
        items = part["wanted"].flatten()
        row = np.repeat(np.arange(len(part)), part["wanted"].value_lengths().to_numpy())
        return words, words.first[row] + items.field("first").to_numpy(), items.field("windows").to_numpy(), items

    def spell(part: pa.RecordBatch) -> pa.RecordBatch:
        """The words of the wanted segments."""
        words, start, count, items = places_of(part)
        size = count + window - 1
        ends = np.concatenate([[0], np.cumsum(size)])
        picked = words.hash[np.repeat(start - ends[:-1], size) + np.arange(int(ends[-1]))]
        spelled = np.ascontiguousarray(picked.view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES])
        binary = pa.BinaryArray.from_buffers(pa.binary(), len(items), [None, pa.py_buffer((ends * _WORD_BYTES).astype(np.int32)), pa.py_buffer(spelled)])
        return pa.record_batch({**{f: items.field(f) for f in ("anchor", "content", "copies")}, "words": binary})

    def single(part: pa.RecordBatch) -> pa.RecordBatch:
        """Every window of the wanted segments, with a hash of its words."""
        words, start, count, items = places_of(part)
        item = np.repeat(np.arange(len(items)), count)
        begin = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        code = stretch_hashes(words.hash, start[item] + begin, window).view(np.int64)
        return pa.record_batch({**{f: items.field(f).take(pa.array(item)) for f in ("anchor", "content", "copies")}, "begin": begin.astype(np.int32), "code": code})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, "anchor", shard_segments):
            spelled = table["words"].combine_chunks()
            sizes = np.asarray(pa.compute.binary_length(spelled)) // _WORD_BYTES
            hashes = np.zeros((int(sizes.sum()), 8), np.uint8)
            hashes[:, :_WORD_BYTES] = np.frombuffer(b"".join(spelled.to_pylist()), np.uint8).reshape(-1, _WORD_BYTES)
            segment, place = repeated_windows(hashes.view(np.uint64)[:, 0], sizes, table["copies"].to_numpy(), window)
            order = np.lexsort([place, segment])
            segment, place = segment[order], place[order]
            new = np.flatnonzero(np.concatenate([np.ones(min(len(place), 1), bool), (segment[1:] != segment[:-1]) | (place[1:] != place[:-1] + 1)]))
            of = pa.array(segment[new])
            count = np.diff(np.append(new, len(place)))
            yield pa.record_batch({"anchor": table["anchor"].take(of).combine_chunks(), "content": table["content"].take(of).combine_chunks(), "begin": place[new].astype(np.int32), "count": count.astype(np.int32)})

    texts_with = lambda rows: texts.join(rows, same_row(texts, rows)).select("text", "wanted")
    spelled = map_texts(texts_with(indexed), "text", spell, "anchor long, content long, copies long, words binary")
    again = spelled.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "anchor long, content long, begin int, count int")
    singles = materialize(map_texts(texts_with(spread), "text", single, "anchor long, content long, copies long, begin int, code long"))
    repeated = materialize(singles.groupBy("code").agg(F.sum("copies").alias("copies")).where("copies > 1").select("code"))
    again = again.unionByName(singles.join(repeated, "code", "left_semi").select("anchor", "content", "begin", F.lit(1).alias("count")))
    # Stored first: Spark splits the copies of a common segment between tasks only if nothing is aggregated in the join's stage.
    again = materialize(again.groupBy("anchor", "content").agg(F.collect_set(F.struct("begin", "count")).alias("ranges")))
    places = found.join(again, ["anchor", "content"]).select("id", "tag", F.transform("ranges", lambda r: F.struct((F.col("first") + r["begin"]).alias("first"), r["count"].alias("count"))).alias("ranges"))
    places = materialize(places.groupBy(F.col("id").alias("row_id"), F.col("tag").alias("row_tag")).agg(F.flatten(F.collect_list("ranges")).alias("ranges")))

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = text_bytes(part["text"])
        words = split_words(data, offsets)
        edge = np.zeros(len(words.hash) + 1, np.int64)
        items = part["ranges"].flatten()
        if len(items):
            row = np.repeat(np.arange(len(part)), part["ranges"].fill_null([]).value_lengths().to_numpy())
            first = words.first[row] + items.field("first").to_numpy()
            np.add.at(edge, first, 1)
            np.add.at(edge, first + items.field("count").to_numpy() + window - 1, -1)
        gone = np.cumsum(edge)[:-1] > 0
        return pa.record_batch({"id": part["id"], "n_words": words.counts, "n_removed": per_text(gone, words.first), "kept_text": join_words(data, words, np.flatnonzero(~gone))})

    joined = texts.join(places, same_row(texts, places), "left").select("id", "text", "ranges")
    return map_texts(joined, "text", cut, key.replace(", tag int", "") + ", n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
