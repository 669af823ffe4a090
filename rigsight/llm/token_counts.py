"""How many tokens texts have under a SentencePiece model.

Texts go to the tokenizer in batches of about equal size in bytes, and only the
lengths come back.  Long texts are cut where no token can reach across: at a
single space between two other characters.  The tokenizer puts a space in front
of every piece it is given, which stands for the one cut out.  Models with
tokens that continue after a space get their texts whole.

Null and empty texts have no tokens.  Repeated rows are counted alike.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from rigsight.llm.words import map_texts

PIECE_CHARS = 20_000
MOST_TOKENS = 4096
_SPACE_MARK = "▁"
_SAFE = re.compile(rf"(?<=[^\s{_SPACE_MARK}]) (?=[^\s{_SPACE_MARK}])")


class Counter:
    """Counts tokens as ``encode`` of the library would, without keeping them."""

    def __init__(self, model: bytes, piece_chars: int = PIECE_CHARS):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.piece_chars = piece_chars if splits_at_spaces(model) else None

    def pieces(self, text: str) -> list[str]:
        """The text cut at safe spaces, the first one after every ``piece_chars`` characters."""
        out, at = [], 0
        while self.piece_chars and len(text) - at > self.piece_chars and (cut := _SAFE.search(text, at + self.piece_chars)):
            out.append(text[at : cut.start()])
            at = cut.end()
        return [*out, text[at:]]

    def count(self, texts: list[str]) -> list[int]:
        pieces = [self.pieces(text) for text in texts]
        sizes = map(len, self.tokenizer.encode([p for parts in pieces for p in parts], num_threads=1))
        return [sum(next(sizes) for _ in parts) for parts in pieces]


def splits_at_spaces(model: bytes) -> bool:
    """Whether texts can be cut at single spaces without changing the number of tokens."""
    spec = sentencepiece_model_pb2.ModelProto()
    spec.ParseFromString(model)
    plain = spec.normalizer_spec.add_dummy_prefix and not spec.normalizer_spec.precompiled_charsmap
    return plain and not any(_SPACE_MARK in p.piece.lstrip(_SPACE_MARK) for p in spec.pieces)


@lru_cache(maxsize=2)
def load_counter(model: bytes) -> Counter:
    return Counter(model)


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text", most_tokens: int = MOST_TOKENS) -> DataFrame:
    """Per row of ``docs``: the id, ``n_bytes`` of UTF-8, ``n_tokens``, and whether they are over ``most_tokens``."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        text = pc.fill_null(part["text"], "")
        tokens = pa.array(load_counter(shared.value).count(text.to_pylist()), pa.int64())
        return pa.record_batch({"id": part["id"], "n_bytes": pc.binary_length(text).cast(pa.int64()), "n_tokens": tokens, "over_limit": pc.greater(tokens, most_tokens)})

    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return map_texts(texts, "text", run, schema).withColumnRenamed("id", id_col)
