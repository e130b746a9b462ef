"""Byte-level BPE against the tiktoken library, and exact round trips."""

import base64
import os

import numpy as np
import pytest
import tiktoken

from riverbed.llm.byte_bpe import SPLIT, ByteBpe, decode, encode, rank_path, token_digests

TEXTS = [
    None, "", " ", "\n\n  x", "don't we'll I'M", "a  b   c\t\td \r\n", "naïve café ½ ٣٤ 漢字かな 🙂👩‍👩‍👧", "<|endoftext|> x",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40, " 　 z", "0123456789" * 9, "\x00\x01\x7f", "word " * 3000 + "é" * 999, "!!!'s ''ll",
]


@pytest.fixture(scope="module")
def reference():
    with open(rank_path(None), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_offsets_and_text_come_back(spark, reference):
    frame = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids array<int>")
    tokens = encode(frame, os.environ["TOKENIZER_DIR"], with_offsets=True)
    for row in tokens.collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == reference.encode_ordinary(text)
        if text:
            assert row.starts[0] == 0 and row.ends[-1] == len(text)
            assert all(a < b for a, b in zip(row.starts, row.ends)) and row.starts == sorted(row.starts)
    assert {r.doc_id: r.text for r in decode(tokens).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_documents_equal_tiktoken(spark, sf_small, reference):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    from hashlib import sha256

    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in token_digests(docs).collect():
        ids = reference.encode_ordinary(text[row.doc_id])
        assert row.n_tokens == len(ids) and row.ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha256(text[row.doc_id].encode()).hexdigest()


def test_long_text_in_parts(reference):
    text = "one two  three\n" * 60_000
    bpe = ByteBpe(rank_path(None))
    assert np.frombuffer(bpe.encode(["x", text, "y"])[1], "<u4").tolist() == reference.encode_ordinary(text)


def test_forgetting_matches_changes_nothing(reference, monkeypatch):
    monkeypatch.setattr("riverbed.llm.byte_bpe.REMEMBERED", 50)
    bpe = ByteBpe(rank_path(None))
    texts = [" ".join(str(k * j) for j in range(30)) for k in range(9)]
    assert [np.frombuffer(bpe.encode([t])[0], "<u4").tolist() for t in texts] == [reference.encode_ordinary(t) for t in texts]
