"""Weak labels: labeller accuracies on made-up votes, and agreement with held-out reviews."""

import numpy as np

from riverbed.llm.quality_model import ABUSIVE, CLEAN, SYMBOLIC, estimate, fit, posterior, score


def test_estimates_labellers_without_the_truth():
    rng = np.random.default_rng(2)
    truth = rng.choice(4, 20000, p=[0.8, 0.08, 0.07, 0.05])
    speaks = [{1: 2}, {2: 2}, {2: 2}, {3: 3}, {1: 2, 2: 2, 3: 3}]
    votes = np.stack([np.array([s.get(t, 1) for t in truth]) for s in speaks], 1)
    votes = np.where(rng.random(votes.shape) < 0.05, rng.integers(0, 3, votes.shape), votes)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    share, tables = estimate(patterns, counts)
    assert abs(share[CLEAN] - 0.8) < 0.03 and tables[0, SYMBOLIC, 2] > 0.9 and tables[4, ABUSIVE, 3] > 0.9
    assert ((posterior(votes, share, tables)[:, CLEAN] > 0.5) == (truth == CLEAN)).mean() > 0.97


def test_held_out_reviews(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (None, " \n")], "doc_id long, text string")
    every = docs.select("doc_id", "text").unionByName(odd).selectExpr("*", "0 as votes", "0 as bad")
    model = fit(every, labels.where("doc_id % 4 > 0"))
    rows = score(every, model).select("row.doc_id", "bad").collect()
    assert len(rows) == docs.count() + 3
    bad = {r.doc_id: r.bad > 0.5 for r in rows}
    held = labels.where("doc_id % 4 = 0").collect()
    clean = [bad[r.doc_id] for r in held if r.quality == 1 and r.toxic == 0]
    noisy = [bad[r.doc_id] for r in held if r.quality == 0]
    assert np.mean(clean) < 0.03 and np.mean(noisy) > 0.8
    assert score(every.limit(0), fit(every.limit(0), labels.limit(0))).count() == 0


def test_insults_of_any_language_are_learned_from_reviews(spark):
    # Made-up words stand for insults; no reviewed document of the scorer's small sample has to hold each of them.
    rng = np.random.default_rng(5)
    insults = [f"gr{a}{b}x" for a in "aeiou" for b in "lmnr"]
    rows = []
    for i in range(3000):
        words = [f"w{k}" for k in rng.integers(0, 300, 30)]
        if i % 10 == 0:
            words[3] = insults[i // 10 % len(insults)] + "!"
        rows.append((i, " ".join(words), 1, int(i % 10 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    held_out = "doc_id >= 2500"
    model = fit(table.select("doc_id", "text"), table.where(f"not {held_out}").select("doc_id", "quality", "toxic"), sample=300)
    assert len(model.insults) == len(insults)
    found = score(table.where(held_out), model).select("row.toxic", "bad").collect()
    assert all((r.bad > 0.5) == (r.toxic == 1) for r in found)
