"""Web archives (WARC): writing pages without storing a payload twice, and reading damaged archives.

Each record is a gzip member of its own.  Spark's text writer puts them into
files on any storage it knows; the separator it needs after each row is an empty
gzip member, which readers skip.

The reader checks every record: that it unpacks, that its lengths agree, and that
its payload has the digest it names.  After a failed check it searches for the
next member or version line that passes, so later records are recovered, and
reports the bytes between as a gap.  Archives from elsewhere may hold many records
in one gzip member: there the search goes on in the unpacked content.  What a
damaged member gave before its damage is kept and marked.

A file is read by one task.  Written files are bounded by bytes for that reason.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm.words import map_texts
from rigsight.operators.series import materialize

SLICES_PER_FILE = 256  # a slice is about 1 MB of payloads, or one longer payload
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_CHUNK = 1 << 16
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_ID = "urn:x-page:"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, original: object, date: str) -> bytes:
    """One record; with an ``original`` it names that page instead of repeating its payload."""
    head = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if original is not None:
        head |= {"WARC-Refers-To": f"<{_ID}{original}>", "WARC-Profile": _REVISIT}
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (payload if original is None else b"")
    lines = "".join(f"{k}: {v}\r\n" for k, v in (head | {"Content-Length": len(block)}).items())
    return f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0, date: str | None = None) -> None:
    """Write a record per row of ``pages`` into a new folder.

    Of the pages whose payloads are equal and have at least ``least_bytes``
    bytes, the one with the largest id keeps the payload and the others refer to
    it.  A null payload is empty; rows that repeat an id each get a record.
    """
    given = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    given = given.withColumn("digest", F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256)))
    copies = given.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1 and digest is not null")
    joined = given.join(materialize(copies.drop("n")), "digest", "left")
    joined = joined.select("id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))
    written = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(*(part[c].to_pylist() for c in ("id", "url", "payload", "original")), strict=True)
        members = [gzip.compress(record(i, url, payload.encode(), original, written), 1, mtime=0) for i, url, payload, original in rows]
        return pa.record_batch({"members": pa.array([b"".join(members)], pa.binary())})

    members = map_texts(joined, "payload", run, "members binary").select(F.col("members").cast("string"))
    members.write.options(encoding="ISO-8859-1", lineSep=_EMPTY_MEMBER.decode("latin-1"), maxRecordsPerFile=SLICES_PER_FILE).text(path)


class Damaged(Exception):
    """A record or member that fails a check."""


class Entry(NamedTuple):
    """A record or a gap, and its bytes in the file.

    A gap has a ``problem`` and no payload.  A record with a ``problem`` comes from
    a damaged member: its payload passed its own check, its headers have none.
    ``inner`` is the place in the unpacked content, if that holds more than this.
    """

    start: int
    end: int
    problem: str | None
    headers: dict[str, str] | None
    payload: bytes | None
    inner: tuple[int, int] | None = None


_NOTHING = [Entry(0, 0, None, None, None)]


def _unpack(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at ``start`` up to its end or damage, where that is, and what is wrong."""
    unpacker, out, at = zlib.decompressobj(31), [], start
    while not unpacker.eof:
        if at >= len(data):
            return b"".join(out), at, "member is cut off"
        try:
            out.append(unpacker.decompress(data[at : at + _CHUNK]))
        except zlib.error:
            return b"".join(out) + _before_damage(data, start, at), at, "member does not unpack"
        at = min(at + _CHUNK, len(data))
    return b"".join(out), at - len(unpacker.unused_data), None


def _before_damage(data: memoryview, start: int, at: int) -> bytes:
    """What the chunk at ``at`` gives byte by byte until it fails."""
    unpacker, out = zlib.decompressobj(31), []
    for chunk in range(start, at, _CHUNK):
        unpacker.decompress(data[chunk : chunk + _CHUNK])
    with suppress(zlib.error):
        for byte in range(at, min(at + _CHUNK, len(data))):
            out.append(unpacker.decompress(data[byte : byte + 1]))
    return b"".join(out)


def _read(data: bytes | memoryview, start: int) -> tuple[dict[str, str], bytes, int]:
    """Headers and payload of the plain record at ``start``, and where it ends."""
    head = _HEADER.match(data, start)
    if not head:
        raise Damaged("no record header")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head[1].decode("utf-8", "replace").split("\r\n"))}
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise Damaged("no content length")
    begin = head.end()
    end = begin + int(length)
    if bytes(data[end : end + 4]) != b"\r\n\r\n":
        raise Damaged("record does not end where it says")
    payload = bytes(data[begin:end])
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    named = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and named.startswith("sha1:") and named[5:] != payload_digest(payload):
        raise Damaged("payload does not have its digest")
    return headers, payload, end + 4


def _records(plain: bytes) -> Iterator[Entry]:
    """Sound records of unpacked content in order, and the gaps between them."""
    at, gap = 0, None
    while at < len(plain):
        try:
            headers, payload, end = _read(plain, at)
        except Damaged as problem:
            gap = gap or (at, str(problem))
            following = _VERSION.search(plain, at + 1)
            at = following.start() if following else len(plain)
            continue
        if gap:
            yield Entry(gap[0], at, gap[1], None, None)
            gap = None
        yield Entry(at, end, None, headers, payload)
        at = end
    if gap:
        yield Entry(gap[0], at, gap[1], None, None)


def _in_file(found: list[Entry], start: int, end: int, problem: str | None) -> Iterator[Entry]:
    """Entries of a member's content with the member's bytes in the file."""
    for e in found:
        yield Entry(start, end, problem or e.problem, e.headers, e.payload, (e.start, e.end) if len(found) > 1 else None)


def salvage(content: bytes) -> Iterator[Entry]:
    """All records of an archive file that can be recovered, in order, and the gaps between them."""
    data = memoryview(content)
    at = 0
    gap: tuple[int, str] | None = None
    partial: list[Entry] = []  # what damaged members in the gap held
    while True:
        found, problem = [], None
        if at < len(data):
            try:
                if data[at : at + 3] == b"\x1f\x8b\x08":
                    plain, end, problem = _unpack(data, at)
                    found = list(_records(plain))
                    if not problem and plain and all(e.problem for e in found):
                        problem = found[0].problem
                else:
                    headers, payload, end = _read(data, at)
                    found = [Entry(at, end, None, headers, payload)]
            except Damaged as damage:
                problem = str(damage)
        if problem:
            if any(e.payload is not None for e in found):
                if gap:
                    yield from _in_file(partial or _NOTHING, gap[0], at, gap[1])
                gap, partial = (at, problem), found
            gap = gap or (at, problem)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap:
            yield from _in_file(partial or _NOTHING, gap[0], at, gap[1])
            gap, partial = None, []
        if at >= len(data):
            return
        yield from _in_file(found, at, end, None)
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archive files in a folder.

    Columns: ``file``, ``start`` and ``end`` in bytes, ``problem`` (null for a
    sound record), ``headers`` with lower-case names, ``payload``, and
    ``inner_start`` and ``inner_end``, the place in the unpacked member if that
    holds several records.  A gap has no payload; a record with a problem comes
    from a damaged member, and only its payload was checked.
    """
    kind = pa.map_(pa.string(), pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"], strict=True):
                held, size = [], 0
                for entry in salvage(content.as_py()):
                    held.append(entry)
                    size += len(entry.payload or b"")
                    if size > 1 << 22:
                        yield table(file.as_py(), held)
                        held, size = [], 0
                if held:
                    yield table(file.as_py(), held)

    def table(file: str, entries: list[Entry]) -> pa.RecordBatch:
        start, end, problem, headers, payload, inner = zip(*entries, strict=True)
        return pa.record_batch({
            "file": pa.array([file] * len(entries), pa.string()), "start": pa.array(start, pa.int64()), "end": pa.array(end, pa.int64()), "problem": pa.array(problem, pa.string()),
            "headers": pa.array([None if h is None else list(h.items()) for h in headers], kind), "payload": pa.array(payload, pa.binary()),
            "inner_start": pa.array([i and i[0] for i in inner], pa.int64()), "inner_end": pa.array([i and i[1] for i in inner], pa.int64()),
        })

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, "file string, start long, end long, problem string, headers map<string,string>, payload binary, inner_start long, inner_end long")


def page_records(archives: DataFrame) -> DataFrame:
    """The pages that ``write_archives`` stored: id, payload size and digest, record type, and the page referred to."""
    page = lambda name: F.regexp_extract(F.col("headers")[name], f"^<{_ID}(.+)>$", 1).try_cast("long")
    return archives.where("problem is null").select(
        page("warc-record-id").alias("page_id"),
        F.col("headers")["payload-length"].cast("long").alias("payload_bytes"),
        F.regexp_replace(F.col("headers")["warc-payload-digest"], "^sha1:", "").alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
