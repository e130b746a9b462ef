"""Document quality from weak labels.

Simple labellers vote on every document, and so do reviewers where the table
``labels`` has a row. The words that one labeller takes for insults are those
that go with abusive documents among all reviewed ones. Expectation-maximisation over the counts of vote patterns
estimates how often each labeller gives each vote for clean, noisy and abusive
documents, without taking any of them as the truth. The posterior labels of a
bounded sample of reviewed documents then train a linear scorer on hashed words
and word beginnings, which scores every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import in_parts, ints, pack, read_table, unpack, utf8
from riverbed.llm.near_documents import IS_SPACE, LOWER, shingles
from riverbed.llm.substrings import PieceHash

#: Reviewed documents that the scorer is trained on, at most.
SAMPLE = 12_000
HASH_BITS = 20
#: Hashed features come after 16 places for votes.
FEATURES = (1 << HASH_BITS) + 16
BEGINNINGS = (3, 4, 5, 6)
#: The kinds of document that votes are explained by; noise has two kinds, as different labellers see them.
CLEAN, SYMBOLIC, REPETITIVE, ABUSIVE = range(4)
#: Votes: 0 none, 1 clean, 2 noisy, 3 abusive. Each labeller with the kinds that it should speak up for.
LABELLERS = {
    "symbols": {SYMBOLIC: 2},
    "capitals": {REPETITIVE: 2},
    "repetition": {REPETITIVE: 2},
    "insults": {ABUSIVE: 3},
    "reviewers": {SYMBOLIC: 2, REPETITIVE: 2, ABUSIVE: 3},
}
#: Words count as insults if at least this share of the reviewed documents with them is abusive, and if their
#: log-likelihood ratio against the share among all reviewed documents is so high (by chance, one word in 20 million).
INSULT_SHARE, INSULT_EVIDENCE = 0.8, 30
#: Words that are in the most abusive documents, of which the insults are chosen, at most.
CANDIDATES = 200_000
#: Tasks know the documents that matter by hashes of their ids, with so many bits; one bit for each hash takes 2 MB.
ID_BITS = 24
#: Words whose counts a task gathers before it hands them on.
HELD_WORDS = 1_000_000
SYMBOL_BYTES = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


class Reader:
    """Votes and hashed features of one text after the other; ``insults`` are sorted word hashes."""

    def __init__(self, insults: np.ndarray) -> None:
        self.piece_hash = PieceHash()
        self.insults = insults

    def words(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The text with A-Z lowered, the words' starts, ends and last letters, and their hashes."""
        space = np.concatenate(([True], IS_SPACE[text], [True]))
        edge = np.flatnonzero(space[1:] != space[:-1])
        start, end = edge[::2], edge[1::2]
        low = LOWER[text]
        if not len(start):
            return low, start, end, end, np.empty(0, np.uint64)
        letters = (low >= 97) & (low <= 122) | (low >= 128)
        # Words end at their last letter, so that punctuation does not make another word.
        last = np.maximum.accumulate(np.where(letters, np.arange(1, len(text) + 1), 0))
        stop = np.maximum(last[end - 1], start + 1)
        return low, start, end, stop, self.piece_hash(low, start, stop)

    def __call__(self, text: np.ndarray, with_features: bool = True) -> tuple[list[int], np.ndarray]:
        low, start, end, stop, word = self.words(text)
        n = len(start)
        if not n:
            return [0] * 4, np.empty(0, np.int64)
        symbols = int(SYMBOL_BYTES[text].sum()) / n
        capitals = int(((text >= 65) & (text <= 90)).sum()) / int((end - start).sum())
        runs = max(1, n - 4)
        fresh = len(shingles(text, self.piece_hash)) / runs
        near = np.searchsorted(self.insults, word)
        insulting = len(self.insults) and (self.insults[np.minimum(near, len(self.insults) - 1)] == word).any()
        votes = [
            2 if symbols > 0.15 else 1 if symbols < 0.05 else 0,
            2 if capitals > 0.35 else 1 if capitals < 0.15 else 0,
            0 if runs < 10 else 2 if fresh < 0.7 else 1 if fresh > 0.9 else 0,
            3 if insulting else 0,
        ]
        if not with_features:
            return votes, np.empty(0, np.int64)
        found = [word]
        for size in BEGINNINGS:
            longer = stop - start > size
            found.append(self.piece_hash(low, start[longer], start[longer] + size) + np.uint64(size))
        hashed = np.concatenate(found) >> np.uint64(64 - HASH_BITS)
        # The votes are features too, below the hashed ones.
        return votes, np.concatenate((hashed.astype(np.int64) + 16, [4 * k + v for k, v in enumerate(votes)]))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Class shares and each labeller's P(vote | class), from counts of vote patterns, by expectation-maximisation."""
    share = np.array([0.79, 0.07, 0.07, 0.07])
    tables = np.full((len(LABELLERS), 4, 4), 0.1)
    tables[:, :, 0] = 0.3
    for k, speaks in enumerate(LABELLERS.values()):
        for kind in range(4):
            tables[k, kind, speaks.get(kind, 1)] = 0.6
    tables /= tables.sum(2, keepdims=True)
    for _ in range(rounds):
        weight = posterior(patterns, share, tables) * counts[:, None]
        share = (weight.sum(0) + 1) / (weight.sum() + 4)
        for k in range(len(tables)):
            votes = np.stack([weight[patterns[:, k] == v].sum(0) for v in range(4)], 1) + 0.01
            tables[k] = votes / votes.sum(1, keepdims=True)
    return share, tables


def posterior(patterns: np.ndarray, share: np.ndarray, tables: np.ndarray) -> np.ndarray:
    score = np.log(share) + sum(np.log(tables[k][:, patterns[:, k]]).T for k in range(len(tables)))
    score = np.exp(score - score.max(1, keepdims=True))
    return score / score.sum(1, keepdims=True)


def train(features: list[np.ndarray], bad: np.ndarray, rounds: int = 300) -> tuple[np.ndarray, np.ndarray, float]:
    """(features, weights, bias) of a logistic model on features that clearly go with bad documents.

    A document names each of its features once. Only the chosen features of all documents are held together.
    """
    n, b = np.zeros(FEATURES), np.zeros(FEATURES)
    for found, y in zip(features, bad.tolist()):
        n[found] += 1
        b[found] += y
    rate = min(max(bad.mean(), 1e-6), 1 - 1e-6) if len(bad) else 0.5
    part = np.clip(b / np.maximum(n, 1), 1e-9, 1 - 1e-9)
    evidence = 2 * n * (part * np.log(part / rate) + (1 - part) * np.log((1 - part) / (1 - rate)))
    # By chance alone, about one of all features would pass.
    chosen = np.flatnonzero((evidence > 2 * np.log(np.count_nonzero(n) + 1)) & (part > max(0.5, 2 * rate)))
    number = np.full(FEATURES, -1)
    number[chosen] = np.arange(len(chosen))
    kept = [found[found >= 0] for found in (number[f] for f in features)]
    row = np.repeat(np.arange(len(kept)), [len(f) for f in kept])
    column = np.concatenate(kept) if kept else np.empty(0, np.int64)
    weights, bias = np.zeros(len(chosen)), float(np.log(rate / (1 - rate)))
    size = np.maximum(np.bincount(column, minlength=len(chosen)), 1)
    for _ in range(rounds):
        z = bias + np.bincount(row, weights[column], len(features))
        error = bad - 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        weights = np.maximum(0, weights + (np.bincount(column, error[row], len(chosen)) - 0.02 * weights) / (0.5 * size + 1))
        bias += error.mean() if len(bad) else 0
    return chosen, weights, bias


@dataclass(frozen=True)
class Model:
    features: np.ndarray
    weights: np.ndarray
    bias: float
    share: np.ndarray
    tables: np.ndarray
    insults: np.ndarray


def id_bits(ids: DataFrame) -> np.ndarray:
    """One bit for each hash of a ``doc_id``, set if one of ``ids`` has it."""
    place = _id_place() + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros((1 << ID_BITS) // 8, np.uint8)
    for row in parts.collect():
        found[(row.part - 1) * len(row.bits) :][: len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return found


def _id_place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS))


def _document_words(batches: Iterator[pa.RecordBatch], bits: np.ndarray, among: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Distinct words of the documents whose bit is set: their hashes, or their places in the sorted hashes ``among``."""
    read = Reader(np.empty(0, np.uint64))
    for batch in in_parts(batches):
        place = ints(batch.column("place"))
        mine = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
        data, at = utf8(batch.column("text"))
        found = []
        for k in mine.tolist():
            words = np.unique(read.words(data[at[k] : at[k + 1]])[-1])
            if among is not None:
                near = np.minimum(np.searchsorted(among, words), max(len(among) - 1, 0))
                words = near[among[near] == words] if len(among) else near[:0]
            found.append(pack(words.astype(np.int64)))
        yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(mine)), "words": pa.array(found, pa.binary())})


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and abusive ones, each word is."""
    words, abusive, held = [], [], 0

    def rows() -> pa.RecordBatch:
        word, at = np.unique(np.concatenate(words), return_inverse=True)
        n, bad = np.bincount(at), np.bincount(at, np.concatenate(abusive))
        return pa.record_batch({"word": word, "n": n.astype(np.int64), "bad": bad.astype(np.int64)})

    for batch in batches:
        for found, bad in zip(batch.column("words").to_pylist(), batch.column("abusive").to_pylist()):
            words.append(unpack(found, np.int64))
            abusive.append(np.full(len(words[-1]), bad))
            held += len(words[-1])
            if held >= HELD_WORDS:
                yield rows()
                words, abusive, held = [], [], 0
    if held:
        yield rows()


def _counted_words(texts: DataFrame, reviewed: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """(word, n, bad) over the documents in ``reviewed``; only packed words of about these documents are shuffled."""
    shipped = texts.sparkSession.sparkContext.broadcast((id_bits(reviewed), among))
    found = texts.select("doc_id", _id_place().alias("place"), "text").mapInArrow(
        lambda it: _document_words(it, *shipped.value), "doc_id long, words binary"
    )
    both = found.join(reviewed, "doc_id").select("words", (F.col("review") == 3).alias("abusive"))
    return both.mapInArrow(_word_counts, "word long, n long, bad long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))


def insulting_words(texts: DataFrame, reviewed: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that clearly go with abusive documents, from all reviewed ones, in any language.

    Words that are in enough abusive documents are candidates; all reviewed documents are then searched for these.
    """
    rate = min(max(reviewed.agg(F.avg((F.col("review") == 3).cast("double"))).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    abusive = _counted_words(texts, reviewed.where("review = 3"))
    enough = abusive.where(2 * F.col("bad") * -math.log(rate) > INSULT_EVIDENCE).orderBy(F.desc("bad"), "word").limit(CANDIDATES)
    candidates = np.sort(ints(enough.select("word").toArrow()["word"]).astype(np.int64).view(np.uint64))
    part = F.least(F.col("bad") / F.col("n"), F.lit(1 - 1e-9))
    evidence = 2 * F.col("n") * (part * F.log(part / rate) + (1 - part) * F.log((1 - part) / (1 - rate)))
    counted = _counted_words(texts, reviewed, candidates)
    found = counted.where((part >= max(INSULT_SHARE, rate)) & (evidence > INSULT_EVIDENCE)).select("word").toArrow()
    return np.sort(candidates[ints(found["word"]).astype(np.int64)])


def _read(batches: Iterator[pa.RecordBatch], insults: np.ndarray, with_features: bool) -> Iterator[pa.RecordBatch]:
    read = Reader(insults)
    for batch in in_parts(batches):
        data, at = utf8(batch.column("text"))
        found = [read(data[a:b], with_features) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "votes": pa.array([sum(v << 2 * k for k, v in enumerate(votes)) for votes, _ in found], pa.int32()),
                "features": pa.array([np.unique(f).astype(np.int32).tobytes() for _, f in found], pa.binary()),
            }
        )


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Estimates the labellers from all documents and trains the scorer on at most about ``sample`` reviewed ones."""
    reviewed = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("toxic") == 1, 3).when(F.col("quality") == 0, 2).when(F.col("quality") == 1, 1).otherwise(0)).alias("review")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    insults = insulting_words(texts, reviewed)
    schema = "doc_id long, votes int, features binary"
    votes = texts.mapInArrow(lambda it: _read(it, insults, False), schema).select("doc_id", "votes")
    pattern = F.col("votes") + F.coalesce("review", F.lit(0)) * 256
    counted = votes.join(reviewed, "doc_id", "left").groupBy(pattern.alias("p")).count().collect()
    packed = np.array([r["p"] for r in counted], np.int64)
    split = lambda p: np.stack([(p >> 2 * k) & 3 for k in range(len(LABELLERS))], 1)
    share, tables = estimate(split(packed), np.array([r["count"] for r in counted], np.float64))
    total = max(1, reviewed.count())
    chosen = reviewed.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < sample)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text").mapInArrow(lambda it: _read(it, insults, True), schema)
    rows = rows.join(F.broadcast(chosen), "doc_id").select((F.col("votes") + F.col("review") * 256).alias("p"), "features").toArrow()
    if not rows.num_rows:
        return Model(np.empty(0, np.int64), np.empty(0), -3.0, share, tables, insults)
    bad = 1 - posterior(split(ints(rows["p"]).astype(np.int64)), share, tables)[:, CLEAN]
    return Model(*train([np.frombuffer(f, np.int32) for f in rows["features"].to_pylist()], bad), share, tables, insults)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The columns of ``docs`` as struct ``row``, the text, and ``bad``, the probability that the document is noisy or abusive.

    A text without words scores as an average document does.
    """
    weights = np.zeros(FEATURES, np.float32)
    weights[model.features] = model.weights
    shipped = docs.sparkSession.sparkContext.broadcast(weights)
    bias, insults = model.bias, model.insults

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, known = Reader(insults), shipped.value
        for batch in in_parts(batches):
            data, at = utf8(batch.column("text"))
            z = []
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                found = read(data[a:b])[1]
                z.append(bias + float(known[np.unique(found[known[found] > 0])].sum()))
            bad = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pa.record_batch({"row": batch.column("row"), "text": batch.column("text"), "bad": pa.array(bad, pa.float64())})

    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*others).alias("row"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, bad double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the probability of being noisy or abusive, and whether they are kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, fit(docs, read_table(spark, folder, "labels")))
    return scored.select("row.doc_id", "bad", (F.col("bad") < 0.5).alias("kept"))
