"""Byte-pair encoding as a walk through an automaton, and back.

The automaton reads tokens.  It starts out with one arc per byte, and each merge
``u v`` of the vocabulary, in order of rank, rewires it: behind every ``u`` the
arc ``v`` is cut, and an arc ``uv`` is laid over the two.  After the last merge,
exactly one path spells any given word: its encoding.  What may follow depends
on the last token alone, so tokens are the states.

A vocabulary of 50,000 merges leaves billions of arcs.  Compiling therefore
keeps what each merge cut and laid; whether an arc is left is worked out when it
is first read, and kept in the transition table from then on.

Encoding follows the arcs through each pre-split word, longest label first, and
steps back where none fits.  Only one path leads to any place in a word, so no
place is left twice.  Decoding emits the arcs' labels.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.llm.words import map_texts

#: Contractions, then runs of letters, digits or other signs with at most one space before, then white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
KEPT_WORDS = 300_000


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a vocabulary file: printable ones for themselves, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """States and arcs of a merge list; ``arcs`` fills up while words are read."""

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        self.tokens = {t: i for t, i in ids.items() if len(t) == 1}
        self.cut: dict[tuple[int, int], int] = {}  # merge that cuts the second token's arc behind the first
        self.laid: dict[int, tuple[int, int, int]] = {}  # merge that lays a token's arcs, and the two tokens it spans
        for rank, (u, v) in enumerate(merges):
            pair = self.tokens.get(u), self.tokens.get(v)
            if None in pair or pair in self.cut or not self._left(*pair, rank):
                continue
            self.cut[pair] = rank
            self.tokens.setdefault(u + v, ids[u + v])
            self.laid.setdefault(ids[u + v], (rank, *pair))
        self.merges = len(merges)
        self.longest = max(map(len, self.tokens), default=0)
        self.arcs: dict[tuple[int, int], bool] = {}

    def _left(self, u: int, v: int, before: int) -> bool:
        """Whether an arc ``v`` leaves state ``u`` when the merges of lower rank than ``before`` are in place.

        Merges are undone, latest first, until two bytes meet; on the way, no
        earlier merge may have cut the arc between the parts.
        """
        byte = (-1, 0, 0)
        while True:
            if self.cut.get((u, v), before) < before:
                return False
            (of_u, _, u_end), (of_v, v_start, _) = self.laid.get(u, byte), self.laid.get(v, byte)
            if of_u == of_v == -1:
                return True
            if of_u > of_v:
                before, u = of_u, u_end
            elif of_v > of_u:
                before, v = of_v + 1, v_start  # where two pairs overlap, the left one merges first
            else:
                before, u, v = of_u, u_end, v_start

    def encode(self, word: bytes) -> tuple[int, ...]:
        """The tokens on the one path that spells ``word``."""
        tokens, arcs = self.tokens, self.arcs
        if word in tokens:
            return (tokens[word],)
        path: list[int] = []
        ends = [0]
        dead = set()  # places from which no path leads to the end of the word
        while ends[-1] < len(word):
            begin = ends[-1]
            for end in range(min(len(word), begin + self.longest), begin, -1):
                token = tokens.get(word[begin:end])
                if token is None or end in dead:
                    continue
                if path:
                    arc = path[-1], token
                    if arc not in arcs:
                        arcs[arc] = self._left(*arc, self.merges)
                    if not arcs[arc]:
                        continue
                path.append(token)
                ends.append(end)
                break
            else:
                dead.add(begin)
                path.pop()
                ends.pop()
        return tuple(path)


class _Encoded(dict):
    """Encodings of words seen before; a new word is looked up in the automaton."""

    def __init__(self, automaton: Automaton):
        self.automaton = automaton

    def __missing__(self, word: str) -> tuple[int, ...]:
        tokens = self[word] = self.automaton.encode(word.encode())
        return tokens


class Codec:
    """Encoder and decoder for a byte-level vocabulary file (JSON)."""

    def __init__(self, file: bytes):
        spec = json.loads(file)
        code = byte_characters()
        to_bytes = lambda text: bytes(code[c] for c in text)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else m for m in spec["model"]["merges"]]
        vocabulary = {to_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.words = _Encoded(Automaton(vocabulary, [(to_bytes(u), to_bytes(v)) for u, v in merges]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("|".join(f"({regex.escape(t)})" for t in self.special)) if self.special else None
        labels = {i: t for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        size = np.array([len(labels.get(i, b"")) for i in range(max(labels) + 1)])
        self.label_size, self.label_start = size, np.cumsum(size) - size
        self.labels = np.frombuffer(b"".join(labels.get(i, b"") for i in range(len(size))), np.uint8)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the vocabulary's special strings become their own ids."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        parts = [text] if self.special_split is None else [p for p in self.special_split.split(text) if p]
        known = self.words.__getitem__
        found = (((self.special[p],),) if p in self.special else map(known, SPLIT.findall(p)) for p in parts)
        return list(chain.from_iterable(chain.from_iterable(found)))

    def decode(self, ids: np.ndarray) -> str:
        """The text that the tokens spell; bytes that are no UTF-8 become U+FFFD."""
        size = self.label_size[ids]
        at = np.cumsum(size) - size
        return self.labels[np.repeat(self.label_start[ids] - at, size) + np.arange(int(size.sum()))].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(file: bytes) -> Codec:
    return Codec(file)


def encode_texts(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Encode every text with a vocabulary file's content.

    Returns the id and ``token_ids``, and with ``decoded`` the text that
    ``decoded_text`` spells from them.  Null and empty texts have no tokens;
    repeated rows are encoded alike.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        codec = load_codec(shared.value)
        ids = [np.array(codec.encode(text or ""), np.int32) for text in part["text"].to_pylist()]
        ends = np.cumsum([0, *map(len, ids)])
        out = {"id": part["id"], "token_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))}
        if decoded:
            out["decoded_text"] = pa.array([codec.decode(x) for x in ids], pa.string())
        return pa.record_batch(out)

    schema = f"id {texts.schema['id'].dataType.simpleString()}, token_ids array<int>" + ", decoded_text string" * decoded
    return map_texts(texts, "text", run, schema).withColumnRenamed("id", id_col)
