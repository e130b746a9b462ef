"""Repeated-substring removal against a brute-force scan over made-up texts."""

import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from riverbed.llm import substrings
from riverbed.llm.common import text_buckets
from riverbed.llm.substrings import remove_repeats


def brute(docs, n=50):
    """docs: (id, text). The kept bytes of each row, by testing every window."""
    first = {}
    for i, text in docs:
        data = (text or "").encode()
        for p in range(len(data) - n + 1):
            if i is not None:
                first[data[p : p + n]] = min(i, first.get(data[p : p + n], i))
    out = []
    for i, text in docs:
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - n + 1):
            if i is not None and first[data[p : p + n]] < i:
                gone[p : p + n] = [True] * n
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), sum(gone), spans, kept))
    return sorted(out, key=repr)


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(1, 9)))
    shared = ["".join(word() for _ in range(rng.randint(8, 60))) for _ in range(6)]
    docs = []
    for i in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            s = rng.choice(shared)
            a = rng.randint(0, len(s) // 2)
            parts.append(s[a : a + rng.randint(10, 200)] if rng.random() < 0.7 else "".join(word() for _ in range(20)))
        docs.append((i * 3 % 101 + 1000 * (i % 2), "".join(parts)))
    docs += [(5000, docs[3][1]), (5001, docs[3][1] + "!"), (5002, "ab" * 400), (5003, "x" + "ab" * 90), (4999, "ba" * 60)]
    docs += [(None, docs[3][1]), (6000, None), (6001, ""), (6002, "short"), (5000, docs[3][1]), (5001, "ab" * 70 + "other text")]
    docs += [(7000 + k, shared[0] * 2 + str(k)) for k in range(12)]
    return docs


def test_equals_brute_force(spark):
    for seed in range(3):
        docs = made_up(seed)
        frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, span string").repartition(5)
        found = sorted([tuple(r)[:4] + (bytes(r.kept),) for r in remove_repeats(frame).collect()], key=repr)
        assert found == brute(docs)


def test_other_lengths_and_empty_table(spark):
    docs = made_up(9)[:60]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = sorted([tuple(r)[:4] + (bytes(r.kept),) for r in remove_repeats(frame, 30).collect()], key=repr)
    assert found == brute(docs, 30)
    assert remove_repeats(frame.where("doc_id < -1")).count() == 0


def test_long_text_is_whole(spark):
    text = " ".join(hashlib.md5(str(k).encode()).hexdigest() for k in range(9000))
    rows = {r.doc_id: r for r in remove_repeats(spark.createDataFrame([(1, text), (2, text + "tail")], "doc_id long, text string")).collect()}
    assert rows[1].n_removed == 0
    assert (rows[2].n_removed, rows[2].n_spans, bytes(rows[2].kept)) == (len(text), 1, b"tail")


def test_memory_of_a_bucket_does_not_follow_its_text(spark):
    lengths = np.full(160_000, 100)
    text = np.random.default_rng(1).integers(97, 123, lengths.sum(), dtype=np.uint8)
    tracemalloc.start()
    found = substrings.fragment_hashes(text, lengths)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(text)
    ends = np.cumsum(lengths[:100])
    assert (found[:100] == substrings.PieceHash()(text[:10_000], ends - 100, ends)).all()
    texts = spark.range(40).selectExpr("id AS doc_id", "repeat('made up ', 1000) AS text")
    assert text_buckets(texts, bucket_bytes=100) == 3200


def test_sorting_by_blocks_finds_the_same(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SORT_SUFFIXES", 50)
    anchors = np.repeat(np.arange(30), 4)
    blocks = substrings.anchor_blocks(anchors, np.full(120, 20))
    assert len(blocks) > 10 and blocks[0][0] == 0 and blocks[-1][1] == 120
    assert all(a[1] == b[0] and anchors[b[0] - 1] != anchors[b[0]] for a, b in zip(blocks, blocks[1:]))


def test_cutting_out_repeats_holds_little_besides_the_text():
    """Made-up texts that all repeat each other's passages."""
    rng = np.random.default_rng(4)
    passages = ["".join(map(chr, rng.integers(97, 123, 2000))) for _ in range(300)]
    texts = ["".join(passages[k] for k in rng.permutation(300)[:5]) for _ in range(600)]
    anchors = [np.unique(substrings.anchor_runs(np.frombuffer(t.encode(), np.uint8), 50)[0]).view(np.int64) for t in texts]
    columns = {"doc_id": pa.array(range(600), pa.int64()), "tie": pa.array([0] * 600, pa.int32())}
    batch = pa.record_batch(columns | {"text": texts, "anchors": pa.array(anchors, pa.list_(pa.int64()))})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in substrings._fragments(iter([batch]), 50, 64))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 15 * sum(map(len, texts))
