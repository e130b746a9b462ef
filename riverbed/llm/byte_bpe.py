"""Byte-level BPE over Arrow batches, with offsets, and back to text.

The vocabulary is a rank file: one base64 byte string and its id per line. A
text is cut by a split pattern; every match is encoded by itself, so each
distinct match is encoded once per task and looked up afterwards. The
``tokenizers`` library works on characters, so bytes map to 256 printable
characters and back.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from riverbed.llm.common import read_table

#: Contractions, letters, numbers, other signs with one leading space, and white space.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Distinct matches that a task remembers before it starts afresh, and matches looked up at once.
REMEMBERED = 1_000_000
AT_ONCE = 200_000


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it has one, else those from 256 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class ByteBpe:
    """Encodes and decodes by the ranks of one file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        self.token = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token[rank] = token
        self.sizes = np.array([len(t) for t in self.token])
        self.characters = dict(enumerate(byte_characters()))
        shown = {t: t.decode("latin-1").translate(self.characters) for t in ranks}
        # Two neighbours merge whenever their joined bytes are a token, the lowest rank first.
        merges = [
            (shown[t[:k]], shown[t[k:]])
            for t in self.token
            for k in range(1, len(t))
            if t[:k] in ranks and t[k:] in ranks
        ]
        self.model = Tokenizer(models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges))
        self.known: dict[str, bytes] = {}

    def _learn(self, matches: Iterable[str]) -> None:
        distinct = set(matches)
        new = [m for m in distinct if m not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(distinct)
        for at in range(0, len(new), 4096):
            part = new[at : at + 4096]
            mapped = [m.encode().decode("latin-1").translate(self.characters) for m in part]
            found = self.model.encode(mapped, is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            cuts = np.searchsorted(np.array(found.word_ids), np.arange(len(part) + 1)) * 4
            self.known.update((m, ids[a:b]) for m, a, b in zip(part, cuts[:-1].tolist(), cuts[1:].tolist()))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        held: list[list[str]] = []
        size = 0

        def look_up() -> None:
            self._learn(m for ms in held for m in ms)
            out.extend(b"".join(map(self.known.__getitem__, ms)) for ms in held)

        for text in texts:
            if len(text) > 4 * AT_ONCE:
                look_up()
                held, size, parts, rest = [], 0, [], (m[0] for m in SPLIT.finditer(text))
                while matches := list(islice(rest, AT_ONCE)):
                    self._learn(matches)
                    parts.append(b"".join(map(self.known.__getitem__, matches)))
                out.append(b"".join(parts))
                continue
            held.append(SPLIT.findall(text))
            size += len(held[-1])
            if size >= AT_ONCE:
                look_up()
                held, size = [], 0
        look_up()
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes of packed ids; characters that were split over tokens are whole again in the joined bytes."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character and end of each token; tokens that share a split character both count it."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        return character[starts], character[ends - 1] + 1


@lru_cache(maxsize=1)
def loaded(path: str) -> ByteBpe:
    """One per worker process, so later tasks find the matches that earlier ones have encoded."""
    return ByteBpe(path)


def rank_path(path: str | None) -> str:
    """A rank file from a path to it or to its folder; by default the folder that TOKENIZER_DIR names."""
    path = path or os.environ["TOKENIZER_DIR"]
    return path if path.endswith(".tiktoken") else os.path.join(path, RANK_FILE)


def encode(docs: DataFrame, path: str | None = None, with_offsets: bool = False) -> DataFrame:
    """Each document's tokens: doc_id, ids (array), and with offsets also starts and ends in characters.

    A null text counts as empty and has no tokens. No special tokens are added;
    their spellings in a text are ordinary text.
    """
    path = rank_path(path)
    kinds = [("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))]
    kinds += [(n, pa.list_(pa.int32())) for n in ("starts", "ends")] * with_offsets

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                ids = bpe.encode(texts)
                columns = [part.column("doc_id"), pa.array([np.frombuffer(i, "<i4") for i in ids], kinds[1][1])]
                if with_offsets:
                    spans = [bpe.offsets(t, i) for t, i in zip(texts, ids)]
                    columns += [pa.array([s[k].astype(np.int32) for s in spans], kinds[1][1]) for k in (0, 1)]
                yield pa.record_batch(columns, schema=pa.schema(kinds))

    schema = "doc_id long, ids array<int>" + ", starts array<int>, ends array<int>" * with_offsets
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def decode(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """Texts from (doc_id, ids): doc_id, text. Bytes that are no UTF-8 become U+FFFD; null ids give an empty text."""
    path = rank_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(path)
        for batch in batches:
            texts = [bpe.decode(np.array(i or [], "<u4").tobytes()).decode("utf-8", "replace") for i in batch.column("ids").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return tokens.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encodes and decodes each text: doc_id, n_tokens, ids_sha256 and decoded_sha256 (lowercase hex)."""
    from hashlib import sha256

    path = rank_path(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = loaded(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = bpe.encode([t or "" for t in part.column("text").to_pylist()])
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                        "ids_sha256": pa.array([sha256(i).hexdigest() for i in ids], pa.string()),
                        "decoded_sha256": pa.array([sha256(bpe.decode(i)).hexdigest() for i in ids], pa.string()),
                    }
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and hashes of all documents, with a hash of the text decoded from the ids."""
    return token_digests(read_table(spark, folder, "documents"))
