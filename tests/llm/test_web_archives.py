"""Web archives: pages come back as they were, whatever their payloads hold."""

import base64
import gzip
import hashlib
import os
import tempfile

from indicata.llm import warc


def _sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(kind, name, body, version="1.1", extra=""):
    head = f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{name}>\r\n{extra}Content-Length: {len(body)}\r\n\r\n"
    return head.encode() + body + b"\r\n\r\n"


def _read(spark, path):
    return {r.record_id: r for r in warc.read_archives(spark, path).collect()}


def test_pages_come_back_with_repeats_as_revisits(spark):
    # Made-up pages: the payloads of 4 to 6 hold version lines and a whole record.
    inner = _record("response", "urn:page:1", b"inner").decode()
    html = {1: "<p>a</p>", 2: "", 3: None, 4: "x" + inner * 3 + "y", 5: "WARC/1.1\r\n", 6: "é WARC/1.\r\n\r\n", 7: "<p>a</p>", 9: "\r\n" * 3, 8: "<p>a</p>"}
    pages = spark.createDataFrame([(k, f"http://h/{k}\r\n", v, "extra") for k, v in html.items()], "page_id long, url string, html string, head string")
    path = os.path.join(tempfile.mkdtemp(), "out")
    warc.write_archives(pages.repartition(2), path)
    got = _read(spark, path)
    payloads = {k: (v or "").encode() for k, v in html.items()}
    assert len(got) == len(html)
    for page, payload in payloads.items():
        first = min(k for k, v in payloads.items() if v == payload)
        row = got[f"urn:page:{page}"]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), _sha1(payload))
        assert row.record_type == ("response" if page == first else "revisit")
        assert row.refers_to == (None if page == first else f"urn:page:{first}")
        assert row.payload == (payload if page == first else None)


def test_archives_from_elsewhere(spark):
    folder = tempfile.mkdtemp()
    http = b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n"
    is_http = "Content-Type: application/http; msgtype=response\r\n"
    embedded = b"".join(_record("response", f"in-{k}", b"z" * k) for k in range(40))
    records = [_record("warcinfo", "info", b"software: s\r\n", "1.0")]
    records += [_record("response", f"r-{k}", http + b"page %d" % k + embedded * (k % 50 == 7), "1.0", is_http) for k in range(300)]
    with open(os.path.join(folder, "plain.warc"), "wb") as file:
        file.write(b"".join(records))
    with open(os.path.join(folder, "packed.warc.gz"), "wb") as file:
        file.write(b"".join(gzip.compress(r.replace(b"<r-", b"<g-").replace(b"<info", b"<ginfo")) for r in records))
    # Small splits, so that records lie across many of them.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = _read(spark, folder)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 602
    assert got["info"].record_type == "warcinfo" and got["info"].payload == b"software: s\r\n"
    for k in range(300):
        for kind in "rg":
            assert got[f"{kind}-{k}"].payload == b"page %d" % k + embedded * (k % 50 == 7)


def test_a_broken_length_ends_the_archive_and_no_pages_give_no_records(spark):
    folder = tempfile.mkdtemp()
    good, last = _record("resource", "a", b"1"), _record("resource", "c", b"3")
    with open(os.path.join(folder, "broken.warc"), "wb") as file:
        file.write(good + _record("resource", "b", b"2").replace(b"Length: 1", b"Length: 2") + last)
    assert sorted(_read(spark, folder)) == ["a", "b"]
    path = os.path.join(folder, "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert _read(spark, path) == {}
