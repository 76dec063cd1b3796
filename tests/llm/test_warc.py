"""Archives hold every page and can be read record by record or as one stream."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from sluice.llm import warc


def test_round_trip(spark, tmp_path, monkeypatch):
    # Pages made up for the test: copies, nulls, a URL that would end a header line, a page larger than a frame.
    big = "é" * (3 << 20)
    rows = [(1, "http://a/", "same", "x"), (2, None, "same", "x"), (3, "http://a/\r\nX: y", None, "x"), (4, "u", "", "x"),
            (5, "u", big, "x"), (6, "u", "\r\n\r\nWARC/1.1\r\n", "x"), (7, "u", "same", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(2)
    index = warc.write_bundles(pages, str(tmp_path)).checkpoint()
    found = {r["page_id"]: r for r in warc.read_records(index).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 7), 2: ("revisit", 7), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None),
        6: ("response", None), 7: ("response", None)}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(payload)
        assert found[page_id]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[page_id]["payload"] == (payload if found[page_id]["refers_to"] is None else None)
    stream = b""
    for path in tmp_path.glob("*.warc.zst"):
        stream += zstandard.ZstdDecompressor().stream_reader(path.open("rb"), read_across_frames=True).read()
    assert stream.count(b"WARC-Record-ID: ") == len(rows)


def test_short_payloads_are_stored_each_time(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    index = warc.write_bundles(pages, str(tmp_path), least_revisit=3).checkpoint()
    assert {(r["page_id"], r["record_type"]) for r in warc.read_records(index).collect()} == {
        (1, "response"), (2, "response"), (3, "revisit"), (4, "response")}
    assert warc.read_records(warc.write_bundles(pages.limit(0), str(tmp_path)).checkpoint()).count() == 0
