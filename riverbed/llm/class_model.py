"""Language-model scores from word classes.

Words are counted over all training documents. The most frequent words, and the
others grouped by their last two bytes, are clustered by exchange: a unit moves
to the class that gains most likelihood, until none moves. From these first
classes on, every training word moves by itself: Spark counts the classes that
each word stands next to, and all words move at once to the class that fits
these neighbours best. A text's score is the sum of the logarithms of class
transitions and of words within their class, both smoothed.

The counts and classes of the most frequent words travel to every task; rarer
words are looked up by a join, so no vocabulary has to fit into a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import (
    bucket_of,
    groups,
    ints,
    pack,
    read_table,
    shuffle_buckets,
    squeeze,
    unpack,
    unpack_all,
    unsqueeze,
    utf8,
)
from riverbed.llm.near_documents import IS_SPACE, LOWER
from riverbed.llm.substrings import PieceHash
from riverbed.session import scratch_path

#: Words that every task holds, words and groups of other words in the first clustering, classes.
FREQUENT, CLUSTERED, ENDINGS, CLASSES = 100_000, 512, 64, 32
#: How often the words move after the first clustering, and the unit in which their gains are summed.
ROUNDS, GAIN_UNIT = 2, 1e-4
#: Added to every count.
ADDED = 0.1
#: The token after each text's words.
END = 0
HELD_WORDS, HELD_NEIGHBOURS = 4_000_000, 1_000_000
#: Frequent words whose neighbours travel in one row, and words of text for each bucket of rare ones.
BLOCK, BUCKET_WORDS = 128, 500_000


class Tokens:
    """Hashes of a text's words and the group of their ending, closed by the end token."""

    def __init__(self) -> None:
        self.piece_hash = PieceHash()

    def __call__(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        space = np.concatenate(([True], IS_SPACE[text], [True]))
        edge = np.flatnonzero(space[1:] != space[:-1])
        start, end = edge[::2], edge[1::2]
        low = LOWER[text]
        words = self.piece_hash(low, start, end).view(np.int64) if len(start) else np.empty(0, np.int64)
        last = low[end - 1].astype(np.int64) + 31 * low[np.maximum(end - 2, start)] if len(start) else words
        return np.append(words, END), np.append(last % ENDINGS, 0)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    read, words, groups_, held = Tokens(), [], [], 0

    def rows() -> pa.RecordBatch:
        word, at, n = np.unique(np.concatenate(words), return_index=True, return_counts=True)
        return pa.record_batch({"word": word, "ending": np.concatenate(groups_)[at], "n": n.astype(np.int64)})

    for batch in batches:
        data, at = utf8(batch.column("text"))
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            word, ending = read(data[a:b])
            words.append(word)
            groups_.append(ending)
            held += len(word)
            if held >= HELD_WORDS:
                yield rows()
                words, groups_, held = [], [], 0
    if held:
        yield rows()


def lookup(words: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words in a sorted table, and whether they are there."""
    at = np.minimum(np.searchsorted(table, words), max(len(table) - 1, 0))
    return at, table[at] == words if len(table) else np.zeros(len(words), bool)


def _codes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Texts as places of their words among the frequent ones; a rare word is -1 less the group of its ending."""
    read = Tokens()
    for batch in batches:
        data, at = utf8(batch.column("text"))
        codes, rare = [], []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            word, ending = read(data[a:b])
            place, known = lookup(word, frequent)
            codes.append(pack(np.where(known, place, -1 - ending).astype(np.int32)))
            rare.append(word[~known])
        columns = {"codes": pa.array(codes, pa.binary()), "rare": pa.array(rare, pa.list_(pa.int64()))}
        yield pa.record_batch({n: batch.column(n) for n in ("row", "doc_id", "held_out")} | columns)


def _pairs(batches: Iterator[pa.RecordBatch], kinds: np.ndarray, size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size * size, np.int64)
    for batch in batches:
        found = [kinds[unpack(codes, np.int32)] for codes in batch.column("codes").to_pylist()]
        if found:
            total += np.bincount(np.concatenate([np.roll(k, 1) * size + k for k in found]), minlength=size * size)
    met = np.flatnonzero(total)
    yield pa.record_batch({"pair": met, "n": total[met]})


def follows(coded: DataFrame, kinds: np.ndarray, size: int) -> np.ndarray:
    """How often one kind of word follows another, from ``codes``; the end token also stands before a text's first word.

    ``kinds`` holds the kind of each code, those of the endings of rare words from its end on.
    """
    counts = coded.select("codes").mapInArrow(lambda it: _pairs(it, kinds, size), "pair long, n long")
    counts = counts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size * size)
    total[ints(counts["pair"])] = ints(counts["n"])
    return total.reshape(size, size)


def lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The rows of a list column; null rows are empty."""
    values, at = ints(column.values), ints(column.offsets).tolist()
    return (values[a:b] for a, b in zip(at[:-1], at[1:]))


def _neighbours(batches: Iterator[pa.RecordBatch], frequent: int, kinds: np.ndarray, every: bool, buckets: int) -> Iterator[pa.RecordBatch]:
    """The classes next to each word: 0 to CLASSES - 1 for the word before, from CLASSES on for the word after.

    A task counts them for the frequent words, and sends a row for each ``BLOCK`` of these, numbered
    from -1 down. Rare words are dealt over ``buckets``, each with the two classes of every place.
    """
    blocks = -(-frequent // BLOCK)
    total = np.zeros(blocks * BLOCK * 2 * CLASSES, np.int32)
    words, near, held = [], [], 0

    def rows() -> pa.RecordBatch:
        word, around = np.concatenate(words), np.concatenate(near, axis=1)
        bucket = bucket_of(word.view(np.uint64), buckets)
        order = np.lexsort((word, bucket))
        word, around, bucket = word[order], around[:, order], bucket[order]
        cut = groups(bucket)
        parts = list(zip(cut[:-1], cut[1:]))
        return packed(bucket[cut[:-1]], [pack(word[a:b]) for a, b in parts], [around[:, a:b].tobytes() for a, b in parts])

    def packed(bucket: np.ndarray, words: list[bytes], near: list[bytes]) -> pa.RecordBatch:
        columns = {"words": pa.array(words, pa.binary()), "near": pa.array(near, pa.binary())}
        return pa.record_batch({"bucket": pa.array(bucket, pa.int32())} | columns)

    for batch in batches:
        for codes, rare in zip(batch.column("codes"), lists(batch.column("rare"))):
            place = unpack(codes.as_py(), np.int32).astype(np.int64)
            kind = kinds[place]
            around = np.stack((np.roll(kind, 1), np.roll(kind, -1) + CLASSES))
            known = place >= 0
            np.add.at(total, (place * 2 * CLASSES + around)[:, known].ravel(), 1)
            if every and len(rare):
                words.append(rare)
                near.append(around[:, ~known].astype(np.uint8))
                held += len(rare)
                if held >= HELD_NEIGHBOURS:
                    yield rows()
                    words, near, held = [], [], 0
    if held:
        yield rows()
    total = total.reshape(blocks, -1)
    met = np.flatnonzero(total.any(1))
    if len(met):
        yield packed(-1 - met, [b""] * len(met), [squeeze(pack(total[k])) for k in met])


def _best(table: pa.Table, frequent: np.ndarray, gains: np.ndarray) -> pa.Table:
    """Of one block or bucket of words: the class of most gain for each."""
    bucket, near = table["bucket"][0].as_py(), table["near"].to_pylist()
    if bucket < 0:
        word = frequent[(-1 - bucket) * BLOCK :][:BLOCK]
        counts = np.zeros(BLOCK * 2 * CLASSES, np.int64)
        for x in near:
            counts += unpack(unsqueeze(x), np.int32)
        counts = counts.reshape(BLOCK, -1)[: len(word)]
        met = counts.any(1)
        word, gain = word[met], counts[met] @ gains
    else:
        word, at = np.unique(unpack_all(table["words"].to_pylist(), np.int64), return_inverse=True)
        before, after = np.concatenate([np.frombuffer(x, np.uint8).reshape(2, -1) for x in near], axis=1)
        gain = np.stack([np.bincount(at, of[before] + of[after]) for of in gains.T], axis=1)
    return pa.table({"word": word, "class": gain.argmax(1).astype(np.int32)})


def class_gains(between: np.ndarray) -> np.ndarray:
    """What each neighbour of a word (row) adds to the likelihood of each class (column).

    ``between`` counts how often one class follows another. Gains are whole
    numbers, so that the order in which they are summed doesn't matter.
    """
    logs = np.log(between + ADDED)
    before = logs - np.log(between.sum(0) + ADDED * len(between))
    after = logs.T - np.log(between.sum(1) + ADDED * len(between))
    return np.rint(np.concatenate((before, after)) / GAIN_UNIT).astype(np.int64)


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = 20) -> np.ndarray:
    """A class for each unit, from a matrix of how often one unit follows another."""
    f = lambda x: x * np.log(np.maximum(x, 1e-300))
    size = len(pairs)
    before, after = pairs.sum(1).astype(float), pairs.sum(0).astype(float)
    of = np.empty(size, np.int64)
    of[np.argsort(-before, kind="stable")] = np.arange(size) % classes
    member = np.eye(classes)[of]
    between = member.T @ pairs @ member
    left, right = member.T @ before, member.T @ after
    every = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for u in range(size):
            alone = float(pairs[u, u])
            row, column = pairs[u] @ member, pairs[:, u] @ member
            own = of[u]
            row[own] -= alone
            column[own] -= alone
            between[own] -= row
            between[:, own] -= column
            between[own, own] -= alone
            left[own] -= before[u]
            right[own] -= after[u]
            gain = (f(between + row) - f(between)).sum(1) + (f(between.T + column) - f(between.T)).sum(1)
            both = between[every, every]
            gain += f(both + row + column + alone) - f(both + row) - f(both + column) + f(both)
            gain -= f(left + before[u]) - f(left) + f(right + after[u]) - f(right)
            best = int(gain.argmax()) if gain.max() > gain[own] + 1e-9 else own
            between[best] += row
            between[:, best] += column
            between[best, best] += alone
            left[best] += before[u]
            right[best] += after[u]
            if best != own:
                member[u, own], member[u, best], of[u] = 0, 1, best
                moved += 1
        if not moved:
            break
    return of


def _classed(batches: Iterator[pa.RecordBatch], model: dict[str, np.ndarray], unknown: int) -> Iterator[pa.RecordBatch]:
    """Texts as the classes of their words, with the logarithms of the words' counts summed."""
    for batch in batches:
        out: dict[str, list] = {n: [] for n in ("n_tokens", "n_known", "words", "codes")}
        rows = [lists(batch.column(n)) for n in ("rare", "word", "n", "class")]
        for codes, rare, word, n, of in zip(batch.column("codes").to_pylist(), *rows):
            place = unpack(codes, np.int32)
            kind, count = model["classes"][place], model["counts"][place]
            order = np.argsort(word)
            at, known = lookup(rare, word[order])
            if len(rare):
                kind[place < 0], count[place < 0] = unknown, 0
            if known.any():
                met = np.flatnonzero(place < 0)[known]
                kind[met], count[met] = of[order][at[known]], n[order][at[known]]
            out["n_tokens"].append(len(place))
            out["n_known"].append(int((count > 0).sum()))
            out["words"].append(float(np.log10(count + ADDED).sum()))
            out["codes"].append(pack(kind.astype(np.int32)))
        kinds = {"words": pa.float64(), "codes": pa.binary()}
        yield pa.record_batch({n: batch.column(n) for n in ("doc_id", "held_out")} | {n: pa.array(v, kinds.get(n, pa.int64())) for n, v in out.items()})


def _scores(batches: Iterator[pa.RecordBatch], transition: np.ndarray, size: np.ndarray) -> Iterator[pa.RecordBatch]:
    names = ("doc_id", "held_out", "n_tokens", "n_known", "words")
    for batch in batches:
        kinds = [unpack(codes, np.int32) for codes in batch.column("codes").to_pylist()]
        found = [float(transition[np.roll(k, 1), k].sum() - size[k].sum()) for k in kinds]
        yield pa.record_batch({n: batch.column(n) for n in names} | {"classes": pa.array(found, pa.float64())})


def score(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score for every row of ``docs``.

    Documents whose crc32 of the id modulo 10 is 0 are held out of training.
    ``base_score`` is the log10 probability by smoothed word counts alone,
    ``score`` by the class model. A null text has the end token only; rows
    without an id are trained on. A word not met in training counts as one of
    the class with most different words. The words with their counts and
    classes are left in ``<path>/classes``.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    path = path or scratch_path(spark, "class-model")
    counted = rows.where("not held_out").select("text").mapInArrow(_counts, "word long, ending long, n long").groupBy("word")
    counted.agg(F.sum("n").alias("n"), F.min("ending").alias("ending")).write.parquet(f"{path}/words")
    words = spark.read.schema("word long, n long, ending long").parquet(f"{path}/words")

    first = [F.col("word") != END, F.desc("n"), F.col("word")]
    top = words.orderBy(*first).limit(FREQUENT).toArrow()
    frequent, counts, endings = (ints(top[n]) if len(top) else np.zeros(1, np.int64) for n in ("word", "n", "ending"))
    order = np.argsort(frequent)
    rank = np.arange(len(frequent))
    own = min(len(frequent), CLUSTERED)
    units = np.append(np.where(rank < own, rank, own + endings)[order], own + np.arange(ENDINGS)[::-1])
    frequent = frequent[order]
    words_sent = spark.sparkContext.broadcast(frequent)
    rows.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        lambda it: _codes(it, words_sent.value), "row long, doc_id long, held_out boolean, codes binary, rare array<long>"
    ).write.parquet(f"{path}/codes")
    coded = spark.read.parquet(f"{path}/codes")
    training = coded.where("not held_out")

    pairs = follows(training, units, own + ENDINGS)
    class_of = exchange(pairs)
    member = np.eye(CLASSES)[class_of]
    between, classes = member.T @ pairs @ member, class_of[units]
    buckets = max(shuffle_buckets(spark), int(pairs.sum()) // BUCKET_WORDS)
    for left in reversed(range(ROUNDS)):
        near = training.select("codes", "rare").mapInArrow(
            lambda it, classes=classes, every=not left: _neighbours(it, len(frequent), classes, every, buckets),
            "bucket int, words binary, near binary",
        )
        gains = class_gains(between)
        moved = near.groupBy("bucket").applyInArrow(lambda t: _best(t, words_sent.value, gains), "word long, class int")
        if left:
            found = moved.toArrow()
            classes = classes.copy()
            classes[lookup(ints(found["word"]), frequent)[0]] = ints(found["class"])
            between = follows(training, classes, CLASSES)
    words.join(moved, "word").select("word", "n", "class").write.parquet(f"{path}/classes")
    words = spark.read.schema("word long, n long, class int").parquet(f"{path}/classes")

    top = words.orderBy(*first).limit(FREQUENT).toArrow()
    at = lookup(ints(top["word"]), frequent)[0]
    model = {"classes": classes.copy(), "counts": np.zeros(len(classes))}
    model["classes"][at], model["counts"][at] = ints(top["class"]), ints(top["n"])
    per_class = np.zeros((CLASSES, 2))
    for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        per_class[r["class"]] = r.n, r.v
    train_tokens, distinct = map(int, per_class.sum(0))
    unknown = int(per_class[:, 1].argmax())

    rare = coded.select("row", F.explode(F.array_distinct("rare")).alias("word")).join(words, "word")
    found = rare.groupBy("row").agg(F.collect_list(F.struct("word", "n", "class")).alias("found"))
    looked_up = coded.join(found, "row", "left").select("doc_id", "held_out", "codes", "rare", "found.word", "found.n", "found.class")
    model_sent = spark.sparkContext.broadcast(model)
    looked_up.mapInArrow(
        lambda it: _classed(it, model_sent.value, unknown),
        "doc_id long, held_out boolean, n_tokens long, n_known long, words double, codes binary",
    ).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    between = follows(texts.where("not held_out"), np.arange(CLASSES), CLASSES) + ADDED
    transition = np.log10(between / between.sum(1, keepdims=True))
    size = np.log10(per_class[:, 0] + ADDED * (per_class[:, 1] + 1))
    base = float(np.log10(train_tokens + ADDED * (distinct + 1)))
    scored = texts.mapInArrow(
        lambda it: _scores(it, transition, size), "doc_id long, held_out boolean, n_tokens long, n_known long, words double, classes double"
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("words") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("words") + F.col("classes")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score(read_table(spark, folder, "documents"))
