"""Archives written and read back in small blocks, with records inside payloads; all pages are made up."""

import base64
import hashlib
import random

import numpy as np
import pytest

from riverbed.llm.warc import read_archives, trees, write_archives

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: %d\r\n\r\n"


def made_up():
    rng = random.Random(2)
    filler = lambda n: "".join(rng.choice("aé<> \r\n.W") for _ in range(n))
    html = [filler(rng.randint(0, 900)) for _ in range(120)]
    html += [FAKE % 5 + filler(300), filler(40) + FAKE % 0 + "\r\n\r\n" + FAKE % 7, "WARC/1." * 400, "WARC/1.", "\r\n\r\n", FAKE % 10**9]
    html += [filler(30_000), None, "", None, html[3], html[3], html[3]]
    return [(i, None if i % 7 == 0 else f"http://a.example/{i}\n", h) for i, h in enumerate(html)]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("block", ["3k", "128m"])
def test_round_trip(spark, scratch, block):
    pages = made_up()
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, start int")
    write_archives(frame.repartition(3), f"{scratch}/archives")
    first = {}
    for i, _, html in pages:
        first.setdefault(html or "", i)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        spark.conf.set("spark.sql.files.openCostInBytes", "1k")
        rows = read_archives(spark, f"{scratch}/archives").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(rows) == len(pages)
    found = {int(r.record_id.removeprefix("urn:page:")): r for r in rows}
    for i, url, html in pages:
        r, again = found[i], first[html or ""] < i
        assert r.record_type == ("revisit" if again else "response")
        assert r.refers_to == (f"urn:page:{first[html or '']}" if again else None)
        assert r.payload == (None if again else (html or "").encode())
        assert r.payload_digest == f"sha1:{digest(html)}"
        assert r.target_uri == (url and url.replace("\n", "%0A"))


def test_small_payloads_rows_without_id_and_empty_tables(spark, scratch):
    rows = [(5, None, "same"), (3, None, "same"), (3, None, "same"), (None, None, "same"), (7, None, "x"), (8, None, "x")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/some", revisit_from=2)
    found = sorted((r.record_id, r.record_type, r.refers_to) for r in read_archives(spark, f"{scratch}/some").collect())
    page = "urn:page:{}".format
    assert found == [
        (page(""), "response", None),
        *[(page(3), "response", None)] * 2,
        (page(5), "revisit", page(3)),
        (page(7), "response", None),
        (page(8), "response", None),
    ]
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_other_records_and_damaged_files(spark, scratch):
    info = "WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 4\r\n\r\na: b\r\n\r\n"
    cut = "WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 50\r\n\r\nonly this"
    with open(f"{scratch}/a.warc", "w", newline="") as f:
        f.write(info + cut)
    with open(f"{scratch}/b.warc", "w", newline="") as f:
        f.write("no archive " + info)
    found = sorted((r.record_type, r.payload) for r in read_archives(spark, scratch).collect())
    assert found == [("resource", b"only this"), ("warcinfo", b"a: b")]


def test_trees_tell_what_is_on_the_way():
    rng = np.random.default_rng(4)
    to = np.array([rng.integers(k + 1, 40) if rng.random() < 0.8 and k < 39 else -1 for k in range(40)])
    number, size = trees(to)
    for a in range(40):
        way, at = set(), a
        while at >= 0:
            way.add(at)
            at = to[at]
        assert way == {b for b in range(40) if number[b] <= number[a] < number[b] + size[b]}
