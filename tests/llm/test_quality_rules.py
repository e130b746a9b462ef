"""The rule ledger against plain Python over documents and made-up odd texts."""

import re
from collections import Counter

from riverbed.llm.quality_rules import POLICIES, ablation, decide, ledger, mask

ODD = [None, "", " \n\t", "a", "a b c d e a b c d e", "x " * 40, "l one\nl one\n\nl one", "é É ß | <b>", "a a a a a a", "A b\x0bC\x0cd\re " * 3]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    count = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measurements_equal_plain_python(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    both = docs.unionByName(odd).selectExpr("*", "1 as failed", "'x' as words")
    text = {r.doc_id: r.text for r in both.collect()}
    rows = decide(ledger(both)).collect()
    assert len(rows) == len(text)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(text[r.doc_id]), text[r.doc_id]
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_policies_agree_with_labels(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    rows = decide(ledger(docs)).join(labels, "doc_id").where("not base_failed").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.98 and sum(bad) / len(bad) < 0.1


def test_ablation_counts_from_bits(spark):
    names = POLICIES[2]
    rows = [(mask(names[:2]),), (mask(names[:1]),), (mask(names[2:3]),), (0,), (mask(names[2:3]),)]
    found = {r.rule: (r.n_failed, r.n_alone) for r in ablation(spark.createDataFrame(rows, "failed int")).collect()}
    assert found == {names[0]: (2, 1), names[1]: (1, 0), names[2]: (2, 2)}
