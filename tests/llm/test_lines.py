"""Line de-duplication: exact results, reversibility and the cuckoo filter, on made-up lines."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from riverbed.llm.lines import CuckooFilter, drop_blocked_lines, empty_ledger, line_key, reported_lines, without_lines

SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def brute(docs, least):
    key = lambda line: lower(line.strip(SPACE))
    holders = defaultdict(int)
    for _, text in docs:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k] += 1
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or holders[key(x)] < least]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def made_up():
    rng = random.Random(5)
    common = ["All rights kept", "  é common ", "Next >", "ÉCOLE", "\tTab", "x"]
    docs = []
    for i in range(60):
        lines = [rng.choice(common) if rng.random() < 0.4 else f"own line {i} {k}" for k in range(rng.randint(0, 8))]
        docs.append((i, "\n".join(x.upper() if rng.random() < 0.2 else x + " " * rng.randint(0, 2) for x in lines)))
    return docs + [(100, None), (101, ""), (102, "\n\n"), (None, "all rights kept\r\nmine"), (5, "Next >"), (5, "Next >")]


def result(frame):
    return sorted([(r.row.doc_id, r.n_lines, r.n_dropped, r.kept) for r in frame.collect()], key=repr)


def test_equals_brute_force_and_undoes_deletions(spark):
    docs = made_up()
    make = lambda rows: spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int").repartition(3)
    every, first = make(docs), make(docs[:40])
    ledger = empty_ledger(spark, 5).insert(first)
    assert result(drop_blocked_lines(first, ledger)) == brute(docs[:40], 5)
    more = ledger.insert(make(docs[40:]))
    assert result(drop_blocked_lines(every, more)) == brute(docs, 5)
    back = more.delete(make(docs[40:]))
    assert result(drop_blocked_lines(first, back)) == brute(docs[:40], 5)
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, ledger.counts.collect()))
    assert result(drop_blocked_lines(make([]), more)) == []


def test_blank_lines_have_no_key():
    assert line_key(b" \t\r") is None
    assert line_key(b" Ab\r") == line_key(b"aB") != line_key(" ab".encode())


def test_cuckoo_filter_takes_keys_out_again():
    keys = np.frombuffer(b"".join(hashlib.md5(str(k).encode()).digest() for k in range(3000)), np.uint8).reshape(-1, 16)
    part = lambda a, b: np.ascontiguousarray(keys[a:b]).reshape(-1)
    held = CuckooFilter(expected=2000)
    assert held.insert(keys[:2000])
    assert held.contains(part(0, 2000)).all()
    assert held.contains(part(2000, 3000)).mean() < 0.01
    held.delete(keys[:1000])
    again = CuckooFilter.load(held.dump())
    assert again.contains(part(1000, 2000)).all()
    assert again.contains(part(0, 1000)).mean() < 0.01
    assert not CuckooFilter(expected=1).insert(keys[:100])


def test_texts_come_back_in_small_batches():
    """What a task holds beside its input does not follow the size of a batch."""
    n = 2500
    batch = pa.record_batch({"row": pa.array(range(n)), "text": pa.array(["a\nb"] * n), "blocked": pa.array([[line_key(b"b")]] * n)})
    kept = list(without_lines([batch]))
    assert [b.num_rows for b in kept] == [1000, 1000, 500]
    assert [x for b in kept for x in b.column("row").to_pylist()] == list(range(n))
    assert {x for b in kept for x in b.column("kept").to_pylist()} == {"a"}
    assert [(b.num_rows, len(found)) for b, found in reported_lines([batch], None, 1)] == [(1000, 1000), (1000, 1000), (500, 500)]
