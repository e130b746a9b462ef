"""The Jaccard join against brute force over all pairs of made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riverbed.llm import near_documents
from riverbed.llm.near_documents import bands_for, near_duplicates

SPACE = " \t\n\x0b\x0c\r"


def words(text):
    for c in SPACE:
        text = text.replace(c, " ")
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]


def brute(docs, least=0.8):
    """Sorted (id, class, links)."""
    sets = []
    for _, text in docs:
        w = words(text or "")
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    n = len(docs)
    links = [[j for j in range(n) if j != i and sets[i] and len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j])] for i in range(n)]
    root = list(range(n))
    for _ in range(n):
        root = [min([root[i], *(root[j] for j in links[i])], key=lambda k: (docs[k][0], k)) for i in range(n)]
    return sorted((docs[i][0], docs[root[i]][0], len(links[i])) for i in range(n))


def made_up():
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghé") for _ in range(rng.randint(1, 7)))
    docs = []
    for base in range(12):
        text = [word() for _ in range(rng.choice((3, 9, 80, 300)))]
        for _ in range(rng.choice((1, 2, 5, 14))):
            copy = [word() if rng.random() < rng.choice((0, 0.005, 0.02, 0.1)) else w for w in text]
            docs.append((len(docs) * 7 % 997, rng.choice((" ", "  ", "\n")).join(copy)))
    docs += [(2000, None), (2001, ""), (2002, " \n"), (2003, docs[0][1].upper()), (2004, "one"), (2005, "ONE"), (2006, "two")]
    return docs + [(2007, "one"), (2007, "one")]


@pytest.mark.parametrize("block", [512, 4])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_documents, "BLOCK", block)
    docs = made_up()
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, component int").repartition(4)
    assert sorted(map(tuple, near_duplicates(frame).collect())) == brute(docs)


def test_empty_table_and_rows_without_id(spark):
    frame = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "other text")], "doc_id long, text string")
    found = near_duplicates(frame).collect()
    assert sorted(r.n_links for r in found) == [0, 1, 1] and len({r.class_id for r in found if r.n_links}) == 1
    assert near_duplicates(frame.where("doc_id > 9")).count() == 0


def test_bands_meet_the_recall():
    assert bands_for(0.8, 6, 0.999) == 23
    assert 1 - (1 - np.float64(0.8) ** 6) ** 23 >= 0.999


def test_signatures_leave_in_small_batches():
    batch = pa.record_batch({"row": pa.array(range(2500), pa.int64()), "text": [f"word {k}" for k in range(2500)]})
    found = list(near_documents._signatures(iter([batch]), 4))
    assert max(b.num_rows for b in found) <= 1000
    assert [k for b in found for k in b.column("row").to_pylist()] == list(range(2500))
