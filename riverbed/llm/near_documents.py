"""Near-duplicate documents: a Jaccard join on sets of five-word shingles.

Documents with equal sets count as copies and are joined as one. MinHash
signatures are cut into bands; documents that agree on a band meet in a shuffle
on the band's hash and form candidate groups. Within a group, all pairs are
verified on the full shingle sets, block by block.

With six rows a band, 23 bands find a pair of similarity 0.8 with probability
1 - (1 - 0.8^6)^23 = 0.9991.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import MIX, groups, in_parts, ints, read_table, row_key, shuffle_buckets, utf8
from riverbed.llm.components import components, in_blocks
from riverbed.llm.substrings import PieceHash

WORDS, SIMILARITY, RECALL, ROWS = 5, 0.8, 0.999, 6
BLOCK = 512
#: Shingles of a pair of blocks that are compared at a time.
COLUMNS = 4096

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """Bands that find a pair of this similarity with at least this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def shingles(text: np.ndarray, piece_hash: PieceHash, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one shingle, one without words has none."""
    space = np.concatenate(([True], IS_SPACE[text], [True]))
    edge = np.flatnonzero(space[1:] != space[:-1])
    if not len(edge):
        return np.empty(0, np.uint64)
    word = piece_hash(LOWER[text], edge[::2], edge[1::2])
    n = max(1, len(word) - words + 1)
    found = np.zeros(n, np.uint64)
    for k in range(min(words, len(word))):
        found = (found + word[k : k + n]) * MIX
        found ^= found >> np.uint64(31)
    return np.unique(found)


class MinHash:
    def __init__(self, bands: int, rows: int = ROWS):
        self.bands, self.rows = bands, rows
        rng = np.random.default_rng(7)
        self.factor = rng.integers(1, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
        self.shift = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def __call__(self, found: np.ndarray) -> np.ndarray:
        """One hash for each band."""
        least = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        low = (found >> np.uint64(32)).astype(np.uint32) ^ found.astype(np.uint32)
        for at in range(0, len(low), 512):
            mixed = low[at : at + 512, None] * self.factor
            mixed ^= mixed >> np.uint32(15)
            mixed += self.shift
            mixed *= np.uint32(0x85EBCA6B)
            least = np.minimum(least, mixed.min(0))
        band = np.arange(self.bands, dtype=np.uint64)
        for k in range(self.rows):
            band = (band + least[k :: self.rows]) * MIX
            band ^= band >> np.uint64(29)
        return band


def _signatures(batches: Iterator[pa.RecordBatch], bands: int) -> Iterator[pa.RecordBatch]:
    piece_hash, min_hash = PieceHash(), MinHash(bands)
    for batch in in_parts(batches):
        data, at = utf8(batch.column("text"))
        sets, band = [], []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            found = shingles(data[a:b], piece_hash)
            sets.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            band.append(min_hash(found).view(np.int64) if len(found) else None)
        yield pa.record_batch(
            {"row": batch.column("row"), "shingle_set": pa.array(sets, pa.binary()), "bands": pa.array(band, pa.list_(pa.int64()))}
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece_hash = PieceHash()
    for batch in in_parts(batches):
        data, at = utf8(batch.column("text"))
        found = [shingles(data[a:b], piece_hash).tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        wanted = batch.column("row").field("shingle_set").to_pylist()
        # Another text with the same id has another set.
        found = [f if blake2b(f, digest_size=16).digest() == w else None for f, w in zip(found, wanted)]
        yield pa.record_batch({"row": batch.column("row"), "shingles": pa.array(found, pa.binary())})


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n members the smallest position that links (a, b) connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the pairwise intersections."""
    size = [len(s) for s in sets]
    value, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, (at, at + COLUMNS))
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        common += part @ part.T
    return common


def _verified(table: pa.Table, similarity: float) -> pa.Table:
    """Of one bucket of block pairs: links per document, counted with copies, and a document it is linked with."""
    table = table.sort_by([("component", "ascending"), ("left", "ascending"), ("right", "ascending"), ("id", "ascending")])
    # Repeated rows bring their text twice; copies are counted already.
    place = [ints(table[n]) for n in ("id", "left", "right")]
    table = table.filter(pa.array(np.concatenate(([True], np.any([x[1:] != x[:-1] for x in place], 0)))))
    ids, copies, own = (ints(table[n]) for n in ("id", "copies", "own"))
    left, right = ints(table["left"]), ints(table["right"])
    part = ints(table["component"]) * 1_000_003 + left * 1009 + right
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    out: list[tuple] = []
    cut = groups(part)
    for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
        size = np.array([len(s) for s in sets[a:b]], np.float64)
        common = overlaps(sets[a:b]).astype(np.float64)
        linked = common >= similarity * (size[:, None] + size - common) - 1e-6
        np.fill_diagonal(linked, False)
        if left[a] != right[a]:
            linked &= own[a:b, None] != own[a:b]
        one, other = np.nonzero(linked)
        out.append((ids[a:b], linked @ copies[a:b], ids[a:b][local_roots(b - a, one, other)]))
    found = [np.concatenate(x) for x in zip(*out)]
    return pa.table({"id": found[0], "n": found[1].astype(np.int64), "root": found[2]})


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, n_links.

    ``n_links`` counts the other rows whose shingle sets have at least this
    Jaccard similarity; ``class_id`` is the smallest id that links lead to. Texts
    without words link with nothing. Rows without an id take a hash of their
    text as id. Words are split at ASCII white space, with A-Z lowered.
    """
    bands = bands_for(similarity, ROWS, recall)
    buckets = shuffle_buckets(docs.sparkSession)
    texts = docs.select(row_key("doc_id").alias("row"), "text")
    signed = texts.mapInArrow(lambda it: _signatures(it, bands), "row long, shingle_set binary, bands array<long>").checkpoint()
    # Rows that share an id but not a text are told apart by their sets; the set's first row stands for it.
    sets = (
        signed.where("shingle_set is not null")
        .groupBy("shingle_set")
        .agg(F.min("row").alias("first_row"), F.count("*").alias("copies"), F.first("bands").alias("bands"))
        .withColumn("id", F.xxhash64("shingle_set"))
        .checkpoint()
    )
    banded = sets.select("id", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    candidates = components(banded.join(met, "band").select(F.col("id").alias("a"), F.col("least").alias("b")))
    size = candidates.groupBy("component").agg(F.count("*").alias("size"))
    chosen = candidates.join(size, "component").join(sets.select("id", "copies", "first_row", "shingle_set"), "id")
    with_text = texts.withColumnRenamed("row", "first_row").join(chosen, "first_row")
    members = with_text.select(F.struct("id", "component", "size", "copies", "shingle_set").alias("row"), "text")
    kind = members.schema["row"].dataType.simpleString()
    members = (
        members.mapInArrow(_sets, f"row {kind}, shingles binary")
        .select("row.*", "shingles")
        .where("shingles is not null")
    )
    pairs = in_blocks(members.drop("shingle_set"), "component", "id", "size", BLOCK)
    verified = (
        pairs.withColumn("bucket", F.pmod(F.xxhash64("component", "left", "right"), F.lit(buckets)).cast("int"))
        .groupBy("bucket")
        .applyInArrow(lambda t: _verified(t, similarity), "id long, n long, root long")
        .checkpoint()
    )
    links = verified.groupBy("id").agg(F.sum("n").alias("n"))
    classes = components(verified.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = sets.join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = named.groupBy("component").agg(F.min("first_row").alias("class_id"))
    by_set = named.join(least, "component").join(links, "id", "left").select(
        "shingle_set", "class_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")
    )
    return signed.join(by_set, "shingle_set", "left").select(
        F.col("row").alias("doc_id"), F.coalesce("class_id", "row").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their near-duplicate class and number of links at similarity 0.8."""
    return near_duplicates(read_table(spark, folder, "documents"))
