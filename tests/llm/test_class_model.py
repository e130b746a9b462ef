"""Word-class scores: the base score against plain Python, and better probabilities on held-out text."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from riverbed.llm import class_model
from riverbed.llm.class_model import exchange, score


def test_scores_and_gain_on_held_out_text(spark, sf_small, scratch, monkeypatch):
    monkeypatch.setattr(class_model, "FREQUENT", 600)  # so that many words take the join
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-5, None), (-6, ""), (-7, "A\x0bb a \x85 é É")], "doc_id long, text string")
    both = docs.unionByName(odd).selectExpr("*", "1 as word", "2 as row")
    text = {r.doc_id: r.text or "" for r in both.collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", t.translate(lower)), None] for i, t in text.items()}
    out = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in text}
    count = Counter(w for i, ws in tokens.items() if not out[i] for w in ws)
    n = sum(count.values())
    rows = score(both, f"{scratch}/model").collect()

    known = {r.word: (r.n, r["class"]) for r in spark.read.parquet(f"{scratch}/model/classes").collect()}
    read = class_model.Tokens()
    name = {w: int(read(np.frombuffer(w.encode(), np.uint8))[0][0]) if w else class_model.END for ws in tokens.values() for w in ws}
    assert {name[w]: c for w, c in count.items()} == {w: n for w, (n, _) in known.items()}
    sizes, kinds = Counter(), Counter(k for _, k in known.values())
    for c, k in known.values():
        sizes[k] += c
    unknown = min(kinds, key=lambda k: (-kinds[k], k))
    classed = {i: [known.get(name[w], (0, unknown))[1] for w in ws] for i, ws in tokens.items()}
    pairs = Counter(p for i, ks in classed.items() if not out[i] for p in zip([ks[-1], *ks], ks))
    before = Counter()
    for (a, _), c in pairs.items():
        before[a] += c

    def probability(a, b, word):
        within = (count[word] + 0.1) / (sizes[b] + 0.1 * (kinds[b] + 1))
        return within * (pairs[a, b] + 0.1) / (before[a] + 0.1 * class_model.CLASSES)

    assert len(rows) == len(text)
    for r in rows:
        mine = tokens[r.doc_id]
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (len(count) + 1))) for w in mine)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (out[r.doc_id], len(mine), n)
        assert r.n_known == sum(count[w] > 0 for w in mine) and abs(r.base_score - base) < 1e-6 * max(1, abs(base))
        mine = sum(math.log10(probability(a, b, w)) for a, b, w in zip([classed[r.doc_id][-1], *classed[r.doc_id]], classed[r.doc_id], mine))
        assert abs(r.score - mine) < 1e-6 * max(1, abs(mine))
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_exchange_finds_alternating_classes():
    rng = np.random.default_rng(3)
    kind = rng.integers(0, 2, 40)
    pairs = rng.poisson(np.where(kind[:, None] != kind, 20, 1)).astype(float)
    found = exchange(pairs, 2)
    assert len({(a, b) for a, b in zip(kind.tolist(), found.tolist())}) == 2


def test_empty_table(spark):
    assert score(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_word_has_a_class_of_its_neighbours(spark, scratch, monkeypatch):
    """Made-up texts in which two kinds of words alternate; the clustering holds only a few of them."""
    monkeypatch.setattr(class_model, "FREQUENT", 20)
    monkeypatch.setattr(class_model, "CLUSTERED", 10)
    rng = np.random.default_rng(5)
    text = lambda: " ".join(f"{'ab'[k % 2]}{min(int(rng.zipf(1.5)), 60)}x" for k in range(40))
    score(spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string"), f"{scratch}/model").count()
    of = {r.word: r["class"] for r in spark.read.parquet(f"{scratch}/model/classes").collect()}
    read = class_model.Tokens()
    kinds = [{of[w] for k in range(1, 61) if (w := int(read(np.frombuffer(f"{x}{k}x".encode(), np.uint8))[0][0])) in of} for x in "ab"]
    assert len(of) > 100 and not kinds[0] & kinds[1]


def test_neighbours_of_frequent_words_travel_as_counts():
    rng = np.random.default_rng(6)
    codes = [class_model.pack(rng.integers(0, 600, 5000).astype(np.int32)) for _ in range(100)]
    batch = pa.record_batch({"codes": codes, "rare": pa.array([[]] * 100, pa.list_(pa.int64()))})
    kinds = rng.integers(0, class_model.CLASSES, 600)
    sent = list(class_model._neighbours(iter([batch, batch]), 600, kinds, True, 8))
    assert sum(b.num_rows for b in sent) == 5 and sum(b.nbytes for b in sent) < 100_000
