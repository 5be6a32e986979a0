"""Archives round trip, and damaged archives are noticed."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from thali.llm import warc
from thali.session import new_work_path

SCHEMA = "page_id long, url string, html string, payload string, first string"


def test_pages_survive_the_round_trip(spark):
    big = "x\r\n\r\nWARC/1.1\r\n" * 100_000
    html = {1: "<p>é</p>", 2: None, 3: "", 4: "<p>é</p>", 5: big, 6: "<p>é</p>", 7: "\r\n\r\n", 8: big}
    rows = [(i, None if i == 1 else f"http://a/{i}\r\nX: y", t, "p", "f") for i, t in html.items()]
    pages = spark.createDataFrame(rows + [rows[0], (None, None, "<p>é</p>", "", "")], SCHEMA)
    files = warc.write_archives(pages, new_work_path(spark, "archives"))
    found = warc.read_archives(files).collect()
    assert len(found) == len(rows) + 2 == sum(r["records"] for r in files.collect())
    first = {4: 1, 6: 1, None: 1, 3: 2, 8: 5}
    for r in found:
        payload = (html.get(r["page_id"], "<p>é</p>") or "").encode()
        assert r["refers_to"] == first.get(r["page_id"])
        assert r["record_type"] == ("revisit" if r["page_id"] in first else "response")
        assert r["payload_bytes"] == len(payload) and r["intact"]
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r["payload"] == (None if r["page_id"] in first else payload)
    none = warc.write_archives(pages.limit(0), new_work_path(spark, "archives"))
    assert warc.read_archives(none).count() == 0


def test_small_payloads_are_always_stored(spark):
    pages = spark.createDataFrame([(i, "u", t, "", "") for i, t in enumerate(["ab", "ab", "abcd", "abcd"])], SCHEMA)
    found = warc.read_archives(warc.write_archives(pages, new_work_path(spark, "archives"), min_bytes=3)).collect()
    assert {r["page_id"]: r["refers_to"] for r in found} == {0: None, 1: None, 2: None, 3: 2}


def test_damage_is_noticed():
    record = gzip.decompress(warc.record_bytes(3, "u", b"payload", None))
    # deliberately corrupted for the test: one letter of the payload changed
    changed = gzip.compress(record.replace(b"payload", b"paylord"))
    good = warc.record_bytes(4, "u", b"next", None)
    assert [(r[1], r[8]) for r in warc.read_records(io.BytesIO(changed + good))] == [(3, False), (4, True)]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(good[:-9])))


def _member(head, block):
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.0\r\n{lines}\r\n".encode() + block + b"\r\n\r\n")


def test_archives_of_other_tools_are_read():
    # records made up in the manner of common crawlers
    page, http = b"<p>hello</p>", b"HTTP/1.1 200 OK\r\nContent-Length: 12\r\n\r\n"
    ids = [f"<urn:uuid:00000000-0000-4000-8000-00000000000{i}>" for i in range(6)]
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    message = {"Content-Type": "application/http; msgtype=response", "Content-Length": len(http + page)}
    archive = (
        _member({"WARC-Type": "warcinfo", "WARC-Record-ID": ids[0], "Content-Type": "application/warc-fields",
                 "Content-Length": 9}, b"format: 1")
        + _member({"WARC-Type": "request", "WARC-Record-ID": ids[1], "Content-Type": "application/http; msgtype=request",
                   "Content-Length": 18}, b"GET / HTTP/1.1\r\n\r\n")
        + _member({"WARC-Type": "response", "WARC-Record-ID": ids[2], "WARC-Payload-Digest": sha1, **message}, http + page)
        + _member({"WARC-Type": "metadata", "WARC-Record-ID": ids[3], "WARC-Payload-Digest":
                   "sha256:" + hashlib.sha256(b"a: b").hexdigest(), "Content-Length": 4}, b"a: b")
        + _member({"WARC-Type": "revisit", "WARC-Record-ID": ids[4], "WARC-Refers-To": ids[2], "WARC-Payload-Digest": sha1,
                   **message, "Content-Length": len(http)}, http)
        # cut short for the test: the header states more than there is
        + _member({"WARC-Type": "response", "WARC-Record-ID": ids[5], **message, "Content-Length": 999}, http + page))
    rows = list(warc.read_records(io.BytesIO(archive)))
    assert [r[0] for r in rows] == ids and all(r[1] is r[5] is None for r in rows)
    assert [r[3] for r in rows] == ["warcinfo", "request", "response", "metadata", "revisit", "response"]
    assert [r[8] for r in rows] == [None, None, True, True, True, False]
    assert [r[9] for r in rows][:5] == [b"format: 1", b"", page, b"a: b", None]
    assert rows[4][4] == ids[2] and rows[4][6] == len(page) and rows[4][7] == sha1[5:]
    with pytest.raises(ValueError, match="no WARC record"):
        list(warc.read_records(io.BytesIO(gzip.compress(b"<html>\r\n\r\n"))))


def test_many_archives_are_read_by_many_tasks(spark):
    pages = spark.createDataFrame([(i, "u", f"page {i}", "", "") for i in range(64)], SCHEMA).repartition(32, "page_id")
    files = warc.write_archives(pages, new_work_path(spark, "archives"))
    assert files.count() > 16
    tasks = warc.read_archives(files).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 8
