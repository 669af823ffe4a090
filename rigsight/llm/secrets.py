"""Secrets in texts: known formats, and literals assigned to names that sound secret.

Beside three fixed patterns, the scan reads source and configuration syntax.  At
every ``=`` and ``:`` it takes the name before and the value behind: quoted
literals, bare configuration values, constants assigned earlier in the same
text, and sums of these.  A literal is judged by the name it finally reaches,
so ``k = "..."`` followed by ``password = k`` points at the first line.

Null and empty texts have no secrets.  Repeated rows are scanned alike.  Whole
texts are scanned, however long.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigsight.llm.words import map_column, map_texts

KINDS = ("assign", "access", "hex", "literal")
LEAST_SCORE = 0.6
#: Whether a value looks like a secret is judged by its first characters; all its literals are reported.
JUDGED = 4096
MASK = "[secret]"

_ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_OPERATOR = re.compile(r":=|=>|[=:](?![=:/])")
#: The name before an operator, and perhaps its type, read backwards from the operator.
_NAME_BACKWARDS = re.compile(r"""[ \t]*(?:[\w\[\].]*[A-Za-z][ \t]*:)?\]?["']?([\w$.-]*[A-Za-z_$])""")
_QUOTED = re.compile(r""""((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|`([^`\n]*)`""")
_IDENTIFIER = re.compile(r"[A-Za-z_$][\w$.]*(?![\w$(\[-])")
_BARE = re.compile(r"""([^\s"'`,;#(){}\[\]<>]+)[ \t]*(?=[;#\n]|$)""")
_BLANK = re.compile(r"[ \t]*")
_PLUS = re.compile(r"[ \t]*[+.][ \t]*(?=[\w\"'`$])")
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+")

#: How much a name's words suggest a secret; the highest counts.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "secrets": 1.0, "token": 1.0,
    "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "api key": 1.0, "access key": 1.0, "private key": 1.0,
    "secret key": 1.0, "encryption key": 1.0, "signing key": 1.0, "auth key": 1.0, "auth": 0.7, "bearer": 0.8,
}
#: Last words of names that describe a secret but don't hold it.
HARMLESS_ENDINGS = {"url", "uri", "path", "file", "name", "type", "id", "length", "size", "count", "hint", "label", "field", "policy", "expiry", "limit", "limits"}
#: Placeholders start with one of the first words and hold nothing but such words, the second ones and separators.
_PLACEHOLDER_WORDS = "change|replace|insert|your|my|example|sample|dummy|test|todo|none|null|true|false|undefined|default"
_FILLER_WORDS = "me|this|with|here|the|real|own|value|string|password|passwd|passphrase|secret|token|api|access|private|key|user|name"
_PLACEHOLDER = re.compile(rf"(?i)^(?:{_PLACEHOLDER_WORDS})(?:[ _.!-]*(?:{_PLACEHOLDER_WORDS}|{_FILLER_WORDS}))*[ _.!-]*$")
#: Values that stand for another one, such as ``${NAME}``, and values already made unreadable.
_REFERENCE = re.compile(r"^(?:\$?\{.*\}|\$\(.*\)|\$\w+(?:(?:\.|->|::)\w+)*|<.*>|%\w+%|%\(\w+\)s)$|^(.)\1*$|\*{3}|\.{3}|x{4}", re.I | re.S)


class Secret(NamedTuple):
    """Code points of the whole match, and of the part to hide."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int
    score: float


def name_score(name: str) -> float:
    """How likely a value with this name is a secret, 0 to 1."""
    words = [w.lower() for w in _NAME_WORDS.findall(name)]
    if not words or words[-1] in HARMLESS_ENDINGS:
        return 0.0
    return max(SENSITIVE.get(w, 0.0) for w in [*words, *map(" ".join, zip(words, words[1:], strict=False))])


def value_score(value: str) -> float:
    """How much a value looks like a secret rather than a placeholder, word or sentence."""
    if len(value) < 8 or len(set(value)) < 5 or _PLACEHOLDER.search(value) or _REFERENCE.search(value):
        return 0.0
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    return (0.3, 0.5, 0.8, 1.0, 1.0)[kinds] * (0.5 if " " in value else 1.0)


class Value:
    """A value put together from literals (spans) and earlier values, which it shares and doesn't copy."""

    __slots__ = ("parts", "start", "reported")

    def __init__(self, parts: list[tuple[int, int] | Value], start: str):
        self.parts, self.start, self.reported = parts, start[:JUDGED], 0.0

    def report(self, score: float, found: dict[tuple[int, int], float]) -> None:
        """Note the score of all literals in the value; what is noted with this score already is not visited again."""
        waiting = [self]
        while waiting:
            value = waiting.pop()
            if value.reported >= score:
                continue
            value.reported = score
            for part in value.parts:
                if isinstance(part, Value):
                    waiting.append(part)
                else:
                    found[part] = max(score, found.get(part, 0.0))


def _value(text: str, at: int, constants: dict[str, Value]) -> Value | None:
    """The value at ``at``."""
    parts: list[tuple[int, int] | Value] = []
    start = ""
    while True:
        at = _BLANK.match(text, at).end()
        if found := _QUOTED.match(text, at):
            parts.append(found.span(found.lastindex))
        elif (found := _IDENTIFIER.match(text, at)) and found[0] in constants:
            parts.append(constants[found[0]])
        elif not parts and (found := _BARE.match(text, at)):
            return Value([found.span(1)], found[1])
        else:
            break
        if len(start) < JUDGED:
            start += parts[-1].start if isinstance(parts[-1], Value) else text[slice(*parts[-1])]
        more = _PLUS.match(text, found.end())
        if not more:
            break
        at = more.end()
    return Value(parts, start) if parts else None


def assigned_literals(text: str) -> list[Secret]:
    """Literals that reach a sensitive name, by place."""
    constants: dict[str, Value] = {}
    found: dict[tuple[int, int], float] = {}
    before = last = 0  # ends of the two operators before; a name with its type holds one at most
    for operator in _OPERATOR.finditer(text):
        ahead = text[max(before, text.rfind("\n", before, operator.start()) + 1) : operator.start()]
        before, last = last, operator.end()
        name = _NAME_BACKWARDS.match(ahead[::-1])
        value = _value(text, operator.end(), constants) if name else None
        if not value:
            continue
        name = name[1][::-1]
        constants[name] = value
        score = name_score(name)
        if score and (score := score * value_score(value.start)) >= LEAST_SCORE:
            value.report(score, found)
    return [Secret("literal", a, b, a, b, s) for (a, b), s in found.items()]


def secrets_in(text: str) -> list[Secret]:
    """All secrets of a text by start; a literal that lies wholly in the value of a fixed pattern is not repeated."""
    found = [Secret("assign", *m.span(), *m.span(1), 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [Secret("access", *m.span(), *m.span(), 1.0) for m in _ACCESS.finditer(text)]
    found += [Secret("hex", *m.span(), *m.span(), 1.0) for m in _HEX.finditer(text)]
    starts, reach = [], []  # of the fixed values by start, and the furthest end so far
    for start, end in sorted((x.value_start, x.value_end) for x in found):
        starts.append(start)
        reach.append(max(end, reach[-1] if reach else end))
    covered = lambda x: (i := bisect_right(starts, x.start)) and reach[i - 1] >= x.end
    found += [x for x in assigned_literals(text) if not covered(x)]
    return sorted(found, key=lambda x: (x.start, KINDS.index(x.kind)))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id and ``secrets``, an array of ``Secret`` in order."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item = pa.struct([("kind", pa.string()), *((f, pa.int32()) for f in Secret._fields[1:5]), ("score", pa.float64())])

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        found = [[x._asdict() for x in secrets_in(text or "")] for text in part["text"].to_pylist()]
        return pa.record_batch({"id": part["id"], "secrets": pa.array(found, pa.list_(item))})

    fields = "kind string, start int, end int, value_start int, value_end int, score double"
    return map_texts(texts, "text", run, f"id {texts.schema['id'].dataType.simpleString()}, secrets array<struct<{fields}>>").withColumnRenamed("id", id_col)


def span_list(secrets: Column | str, *kinds: str) -> Column:
    """``kind:start:end`` of the secrets of these kinds, comma-joined."""
    chosen = F.filter(secrets, lambda x: x["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def masked(text: str) -> str:
    """The text with every secret value replaced by a mark; values that overlap share one."""
    out, at = [], 0
    for start, end in sorted((x.value_start, x.value_end) for x in secrets_in(text)):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_secrets(text: Column) -> Column:
    """A text column without its secrets; null stays null."""
    return map_column(text, lambda texts: pa.array([None if t is None else masked(t) for t in texts.to_pylist()], pa.string()), "string")
