"""Round trips of web archives, and damaged ones."""

import hashlib

import pytest

from vaultsight.llm.web_archives import parse_record, read_archives, write_archives


def test_round_trip(spark):
    long = "<p>é" + "x" * 200_000
    rows = [(7, "http://a", "same " * 30), (3, "http://b", "same " * 30), (9, None, "same " * 30), (4, "u\nv", "short"),
            (5, "u", "short"), (6, "u", None), (8, "u", ""), (10, "u", long), (11, "u", "a\r\n\r\nb")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    got = {int(r.record_id.split(":")[-1]): r for r in read_archives(write_archives(pages.repartition(3))).collect()}
    for key, _, html in rows:
        payload, r = (html or "").encode(), got[key]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if key in (7, 9):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:3", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
    assert read_archives(write_archives(pages.limit(0))).count() == 0


def test_many_repeated_pages(spark):
    rows = [(k if k % 9 else None, f"page {k % 40} " * 20) for k in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'http://a' AS url").repartition(3)
    page = lambda name: int(name.split(":")[-1]) if name else None
    got = [(page(r.record_id), r.record_type, page(r.refers_to), r.payload_bytes, r.payload_digest)
           for r in read_archives(write_archives(pages)).collect()]
    first = {}
    for key, html in rows:
        first[html] = min(first.get(html, 999), -2**63 if key is None else key)
    expected = []
    for key, html in rows:
        key = -2**63 if key is None else key
        again = key != first[html]
        expected.append((key, "revisit" if again else "response", first[html] if again else None, len(html),
                         hashlib.sha256(html.encode()).hexdigest()))
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_damaged_archives_are_reported(spark, tmp_path):
    pages = spark.createDataFrame([(k, "u", f"page {k} " * 50) for k in range(20)], "page_id long, url string, html string")
    path = write_archives(pages.coalesce(1)).first().path
    data = open(path, "rb").read()
    for name, part in (("cut", data[:-5]), ("headless", data[8:])):
        (tmp_path / name).write_bytes(part)
        with pytest.raises(Exception, match="cut short|dictionary frame"):
            read_archives(spark.createDataFrame([(str(tmp_path / name),)], "path string")).count()
    with pytest.raises(ValueError, match="header"):
        parse_record(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n")
