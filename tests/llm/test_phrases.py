"""Collocations against a count by hand, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from riverbed.llm import phrases
from riverbed.llm.common import unpack, unsqueeze


def brute(docs, least, top):
    total, f = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang = "und" if lang is None else lang
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            f[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in f.items():
        candidates = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in candidates.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up(n=300):
    rng = random.Random(3)
    vocabulary = ["New", "new", "york", "city", "of", "the", "é", "ÉT", "a b", "x" * 40, "-", "deep", "sea"]
    ends = [" ", " ", " ", "\t", "  ", ".", ", ", "\n", "!?", "\r\n"]
    fixed = ["new york city", "of the deep blue sea", "é é é é é é"]
    docs = []
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary) for _ in range(rng.randint(0, 60))]
        docs.append((rng.choice(["en", "en", "fr", None]), "".join(p + rng.choice(ends) for p in parts)))
    return docs + [("en", None), ("en", ""), ("de", " .. "), (None, "ends here"), ("en", "new york " * 3000), ("en", "deep sea"), ("en", "deep sea")]


def collected(spark, docs, least, top):
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, words int").repartition(5)
    return sorted(map(tuple, phrases.collocations(frame, least, top).collect()))


def test_equals_brute_force(spark, monkeypatch):
    docs = made_up()
    expected = brute(docs, 30, 25)
    assert len({r[0] for r in expected}) == 3
    assert collected(spark, docs, 30, 25) == expected
    assert collected(spark, docs, 400, 2000) == brute(docs, 400, 2000)
    assert collected(spark, [], 30, 25) == []


def test_trie_bursts_and_spills_without_losing_counts():
    rng = np.random.default_rng(1)
    trie, expected, found = phrases.PhraseTrie(burst=20), Counter(), Counter()
    for _ in range(30):
        rows = rng.integers(0, 6, (200, 4)).astype(np.uint64)
        n = rng.integers(1, 9, 200)
        trie.add(rows, n)
        for row, k in zip(rows.tolist(), n.tolist()):
            expected[tuple(row)] += k
        out, counts = trie.spill(300)
        assert trie.size <= 300 and out.tolist() == sorted(out.tolist())
        found.update({tuple(r): c for r, c in zip(out.tolist(), counts.tolist())})
    out, counts = trie.spill(0)
    found.update({tuple(r): c for r, c in zip(out.tolist(), counts.tolist())})
    assert found == expected and not trie.roots


def test_slices_end_with_a_piece(spark, monkeypatch):
    docs = made_up(40)
    batch = pa.record_batch({"lang": pa.array([x or "und" for x, _ in docs]), "text": pa.array([t for _, t in docs])})
    whole = [w for part in phrases.words_of(batch, phrases.PieceHash()) for w in zip(part.hashed.tolist(), part.goes_on.tolist(), part.lang.tolist())]
    monkeypatch.setattr(phrases, "SLICE", 50)
    cut = [w for part in phrases.words_of(batch, phrases.PieceHash()) for w in zip(part.hashed.tolist(), part.goes_on.tolist(), part.lang.tolist())]
    assert cut == whole


def test_runs_hold_every_sequence_and_spell_only_words_of_phrases(monkeypatch):
    docs = [d for d in made_up(40) if d[0] == "en"] + [("en", "alone. " * 50), ("en", "sea alone")]
    batch = pa.record_batch({"lang": pa.array([x for x, _ in docs]), "text": pa.array([t for _, t in docs])})
    everything = [np.full(1 << phrases.SLOT_BITS - 3, 255, np.uint8)] * 2

    def counted(rows):
        total, spelled = Counter(), []
        for row in (r for b in rows for r in b.to_pylist()):
            if row["sequences"]:
                found = np.frombuffer(unsqueeze(row["sequences"]), np.uint64).reshape(phrases.LONGEST, -1).T
                for sequence, n in zip(found.tolist(), unpack(row["n"], np.int64).tolist()):
                    total[tuple(sequence)] += n
            else:
                spelled += row["spelling"].split(b"\n")
        return total, sorted(spelled)

    total, spelled = counted(phrases._runs(iter([batch]), everything, 7))
    assert sum(total.values()) == sum(len(re.findall(r"[^ \t.,;:!?\x0A-\x0D]+", t or "")) for _, t in docs)
    assert b"alone" in spelled and len(set(spelled)) == len(spelled)
    for name, value in (("SLICE", 200), ("WAITING", 60), ("HELD", 100)):
        monkeypatch.setattr(phrases, name, value)
    assert counted(phrases._runs(iter([batch]), everything, 7)) == (total, spelled)

    apart = pa.record_batch({"lang": ["en", "en"], "text": ["alone. " * 50, "deep sea"]})
    assert counted(phrases._runs(iter([apart]), everything, 7))[1] == [b"deep", b"sea"]
