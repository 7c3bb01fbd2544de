"""Archives are read back as they were written, and damaged ones are told apart."""

from __future__ import annotations

import gzip
import hashlib
import os

from tillroll.llm import warc

DATE = "2026-01-01T00:00:00Z"


def test_pages_come_back_from_the_archives(spark, tmp_path):
    long = "é€\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 1500
    texts = [long, "short", "", None, "x" * 999, "y" * 1000, "y" * 1000, "y" * 1000, long, "\r\n\r\n", "0\r\n\r\n" * 400]
    rows = [(i, f"urn:x:{i}", f"http://a.example/{i} é\n" if i else None, text, "p") for i, text in enumerate(texts)]
    rows += [rows[1], rows[10]]  # repeated rows
    pages = spark.createDataFrame(rows, "sequence long, record_id string, url string, payload string, digest string").repartition(3)
    warc.write_warc(warc.refer_to_copies(pages), str(tmp_path / "a"), DATE)
    got = warc.read_warc(spark, str(tmp_path / "a")).collect()
    assert len(got) == len(rows) and all(r["whole"] for r in got)
    targets = {0: 8, 5: 7, 6: 7}
    for r in got:
        i = int(r["record_id"].split(":")[-1])
        payload = (texts[i] or "").encode()
        assert r["record_type"] == ("revisit" if i in targets else "response")
        assert r["refers_to"] == (f"urn:x:{targets[i]}" if i in targets else None)
        assert r["payload"] == (None if i in targets else payload)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["url"] == (f"http://a.example/{i}%20é%0A" if i else None)


def test_segments_in_any_order_and_damaged_records(spark, tmp_path):
    # Archives made up for this test, some with missing or altered parts.
    parts = {name: warc.page_records(f"urn:{name}", None, name.encode() * 9000, None, DATE) for name in ("good", "gap", "last", "digest")}
    assert all(len(records) == 3 or name != "good" for name, records in parts.items())
    parts["gap"].pop(1)
    parts["last"].pop()
    parts["digest"][0] = parts["digest"][0].replace(b"digestd", b"digesTd", 1)
    info = b"WARC/1.1\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi"
    records = [info, *(r for records in parts.values() for r in records)]
    for k in range(2):  # continuation records lie in other archives than what they continue
        with gzip.open(os.path.join(tmp_path, f"{k}.warc.gz"), "wb") as out:
            out.write(b"".join(r + warc.RECORD_END for r in reversed(records[k::2])))
    got = {r["record_id"]: (r["whole"], r["payload"]) for r in warc.read_warc(spark, str(tmp_path)).collect()}
    assert got["urn:good"] == (True, b"good" * 9000)
    assert got["urn:gap"] == got["urn:last"] == (False, None)
    assert not got["urn:digest"][0] and len(got) == 4


def test_chunked_framing():
    assert warc.unchunked(warc.chunked(b"abc" * 5000)) == b"abc" * 5000
    assert warc.unchunked(b"3;ext=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert [warc.unchunked(b) for b in (b"", b"5\r\nabc", b"zz\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n")] == [None] * 4


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "sequence long, record_id string, url string, payload string")
    warc.write_warc(warc.refer_to_copies(pages), str(tmp_path / "a"), DATE)
    assert warc.read_warc(spark, str(tmp_path / "a")).count() == 0
