"""Archives read back as written, and transactions put together from loose records."""

import gzip
import hashlib
from collections import Counter

import pytest

from courtside.llm.warc import assemble_captures, parse_records, read_archives, run_page_archives, write_archives

LONG = "<p>é 1\r\n\r\nWARC/1.1\r\n</p>" * 60
PAGES = [(1, "http://a/", LONG), (2, "http://b/", LONG), (9, "http://c/\r\nX: y", LONG), (3, "http://d/", "short"),
         (4, "http://e/", "short"), (5, None, None), (6, "http://f/", ""), (7, "http://g/", "z" * 3_000_000),
         (8, "http://h/", LONG + "!")]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, type string")
    write_archives(pages.repartition(3), f"{tmp_path}/out", "page_id", "url", "html")
    records = read_archives(spark, f"{tmp_path}/out")
    captures = {r.capture_id: r for r in assemble_captures(records).collect()}
    assert len(captures) == len(PAGES)
    for number, _, html in PAGES:
        capture = captures[f"<urn:capture:{number}:response>"]
        body = (html or "").encode()
        assert len(capture.requests) == len(capture.metadata) == 1
        assert capture.response.payload_digest == hashlib.sha1(body).hexdigest()
        if number in (1, 2):
            assert capture.response.type == "revisit" and capture.response.payload == b""
            assert capture.response.refers_to == "<urn:capture:9:response>"
        else:
            assert capture.response.type == "response" and bytes(capture.response.payload) == body


def test_rows_that_repeat_an_id_are_captures_of_their_own(spark, tmp_path):
    rows = [(1, "http://a/", LONG), (1, "http://a/", LONG + "changed"), (2, "http://b/", LONG), (3, "http://c/", "short"),
            (3, "http://c/", "short"), (4, "http://d/", LONG + "4"), (4, "http://d/", LONG + "4"), (None, "http://e/", LONG),
            (None, "http://e/", LONG + "null"), (None, None, None), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    digest = lambda html: hashlib.sha1((html or "").encode()).hexdigest()
    got = run_page_archives(spark, str(tmp_path)).collect()
    assert Counter((r.page_id, r.payload_digest) for r in got) == Counter((i, digest(html)) for i, _, html in rows)
    assert {(r.n_requests, r.n_metadata) for r in got} == {(1, 1)}
    write_archives(pages, f"{tmp_path}/out", "page_id", "url", "html")
    records = read_archives(spark, f"{tmp_path}/out").where("type in ('response', 'revisit')").collect()
    written = {r.record_id: bytes(r.payload).decode() for r in records if r.type == "response"}
    assert Counter(p for p in written.values() if len(p) > 1000) == Counter({html for _, _, html in rows if html and len(html) > 1000})
    assert all(digest(written[r.refers_to]) == r.payload_digest for r in records if r.type == "revisit")


def test_records_in_any_packing():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nContent-Length: 4\r\n\r\n\r\nxy\r\n\r\n"
    for data in (record * 3, gzip.compress(record * 3), b"".join(gzip.compress(record) for _ in range(3))):
        assert [r["payload"] for r in parse_records(data)] == [b"\r\nxy"] * 3
    assert list(parse_records(b"")) == []
    for damaged in (record[:-8], b"junk" + record):
        with pytest.raises(ValueError, match="file-1"):
            list(parse_records(damaged, "file-1"))


def test_loose_records(spark):
    rows = [("q1", "request", "r1"), ("r1", "response", None), ("r1", "response", None), ("m1", "metadata", "r1"),
            ("m2", "metadata", "r1"), ("q2", "request", "gone"), ("w", "warcinfo", None), ("q3", "request", None)]
    records = spark.createDataFrame(rows, "record_id string, type string, concurrent_to string")
    got = {r.capture_id: (r.response is not None, len(r.requests), len(r.metadata)) for r in assemble_captures(records).collect()}
    assert got == {"r1": (True, 1, 2), "gone": (False, 1, 0), "q3": (False, 1, 0)}


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/none", "page_id", "url", "html")
    assert assemble_captures(read_archives(spark, f"{tmp_path}/none")).count() == 0
