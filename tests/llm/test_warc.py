"""Archives: round trip of pages, and recovery of records from deliberately damaged bytes."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest

from rigsight.llm.warc import page_records, read_archives, record, salvage, write_archives

DATE = "2026-01-01T00:00:00Z"


def test_pages_come_back(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, "a\r\n\r\nWARC/1.0\r\n\r\n", "<p>é</p>", "\x1f\x8b"]
    rows = [(i, f"http://a/{i} é\r\nX: y" if i % 2 else None, h, "x") for i, h in enumerate(html)] + [(2, "u", "<p>é</p>", "x"), (None, "u", "lone", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archives(pages, f"{tmp_path}/w")
    got = sorted((tuple(r) for r in page_records(read_archives(spark, f"{tmp_path}/w")).collect()), key=str)
    expected = []
    for i, _, h, _ in rows:
        payload = (h or "").encode()
        largest = max((j for j, _, g, _ in rows if (g or "") == (h or "") and j is not None), default=None)
        expected.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *(("response", None) if i == largest or largest is None else ("revisit", largest))))
    assert got == sorted(expected, key=str)


def test_empty_table_and_least_size(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    write_archives(pages.limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
    write_archives(pages, f"{tmp_path}/some", least_bytes=3)
    assert {r.page_id: r.refers_to for r in page_records(read_archives(spark, f"{tmp_path}/some")).collect()} == {1: None, 2: None, 3: 4, 4: None}


@pytest.mark.parametrize("pack", [lambda x: x, lambda x: gzip.compress(x, mtime=0)])
def test_records_after_damage_are_recovered(pack):
    rng = random.Random(1)
    parts = [pack(record(i, "http://a", f"page {i} {rng.random()}".encode() * 20, None, DATE)) for i in range(12)]
    whole = b"".join(parts)
    assert [e.headers["warc-record-id"] for e in salvage(whole)] == [f"<urn:x-page:{i}>" for i in range(12)]
    for _ in range(300):
        hit = rng.randrange(12)
        begin = sum(map(len, parts[:hit]))
        data = bytearray(whole)
        at = begin + rng.randrange(len(parts[hit]) - 8)
        if rng.random() < 0.5:
            data[at] ^= 1 << rng.randrange(8)
        else:
            del data[at : at + rng.randint(1, 5)]
        entries = list(salvage(bytes(data)))
        sound = [e.headers.get("warc-record-id") for e in entries if not e.problem]
        assert [f"<urn:x-page:{i}>" for i in range(12) if i != hit] == [x for x in sound if x in {f"<urn:x-page:{i}>" for i in range(12)} and x != f"<urn:x-page:{hit}>"]
        gaps = [(e.start, e.end) for e in entries if e.problem]
        assert len(gaps) <= 1 and all(begin <= a and b <= begin + len(parts[hit]) for a, b in gaps)
        assert [e.start for e in entries] == [0, *(e.end for e in entries)][: len(entries)]


def test_cut_off_file_and_junk():
    part = gzip.compress(record(1, None, b"x", None, DATE), mtime=0)
    assert [(e.start, e.end, e.problem is None) for e in salvage(b"junk" + part + part[:-5])] == [(0, 4, False), (4, 4 + len(part), True), (4 + len(part), 4 + 2 * len(part) - 5, False)]
    assert list(salvage(b"")) == []


def test_one_member_with_many_records():
    parts = [record(i, "http://a", f"page {i}".encode() * 50, None, DATE) for i in range(8)]
    ids = [f"<urn:x-page:{i}>" for i in range(8)]
    starts = [sum(map(len, parts[:i])) for i in range(9)]
    bad = bytearray(b"".join(parts))
    bad[starts[4] - 20] ^= 1  # damaged on purpose: the payload of page 3
    packed = gzip.compress(bytes(bad), mtime=0)
    tail = gzip.compress(record(9, None, b"x", None, DATE), mtime=0)
    entries = list(salvage(packed + tail))
    assert [e.headers["warc-record-id"] for e in entries if not e.problem] == [*ids[:3], *ids[4:], "<urn:x-page:9>"]
    assert [(e.start, e.end, e.inner, e.payload) for e in entries if e.problem] == [(0, len(packed), (starts[3], starts[4]), None)]
    assert entries[-1].start == len(packed) and entries[-1].inner is None


def test_records_before_the_damage_of_a_member_are_kept():
    rng = random.Random(2)
    parts = [record(i, "http://a", rng.randbytes(30_000), None, DATE) for i in range(10)]
    packed = bytearray(gzip.compress(b"".join(parts), mtime=0))
    tail = gzip.compress(record(10, None, b"x", None, DATE), mtime=0)
    cut = list(salvage(bytes(packed[: len(packed) * 3 // 4]) + tail))
    ids = [e.headers["warc-record-id"] for e in cut if e.headers]
    assert ids == [*(f"<urn:x-page:{i}>" for i in range(7)), "<urn:x-page:10>"]
    assert all(e.problem for e in cut[:-1]) and cut[-1].problem is None
    assert sum(e.payload is None for e in cut) == 1


def test_files_are_bounded_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rigsight.llm.warc.SLICES_PER_FILE", 1)
    pages = spark.range(6).selectExpr("id AS page_id", "'u' AS url", "repeat(char(65 + id), 3000000) AS html").coalesce(1)
    write_archives(pages, f"{tmp_path}/w")
    found = read_archives(spark, f"{tmp_path}/w")
    assert found.select("file").distinct().count() > 1
    assert sorted(r.page_id for r in page_records(found).collect()) == list(range(6))
