"""Collocations: phrases of two to four words that occur together far more often than their parts.

From every word on, up to four words of its piece of text are counted as one
sequence, so the counts of all shorter phrases are sums over a common beginning.
A task keeps the sequences in a shallow trie of word hashes: those with the same
first word share one hash container, which bursts into a container for each
second word when it grows. When a task holds too many, whole subtrees leave it
as sorted runs. Runs are dealt by the hash of their first three words, so a word
or a pair that starts a large part of all sequences is spread over all tasks,
and each task merges the runs of its prefixes.

A phrase can only be frequent if all phrases in it are. Two passes over the texts
therefore add up hashed counts in tables of fixed size, of which one bit a slot
goes to all tasks: first of words and pairs, then of the phrases of three and four
words whose pairs are not rare. A sequence ends where its slot is rare. This saves
work and changes no result, as a slot never counts less than any of its phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.common import MIX, bucket_of, groups, pack, read_table, shuffle_buckets, squeeze, unpack_all, unsqueeze, utf8
from riverbed.llm.near_documents import LOWER
from riverbed.llm.substrings import PieceHash
from riverbed.session import scratch_path

MIN_COUNT, TOP, LONGEST = 30, 2000, 4
#: A phrase goes if a longer one that holds it has at least this percentage of its occurrences.
COVERED = 80
#: Slots of the table of hashed counts; the tasks get one bit for each (8 MB a filter).
SLOT_BITS = 26
#: Slots that are added up together.
PART_BITS = 16
#: Bytes of text that are cut into words at a time.
SLICE = 1 << 20
#: Sequences in a container before it bursts, and in all containers of a task before some are handed on.
BURST, HELD = 4096, 500_000
#: Sequences of several slices that are added up before they go to the containers.
WAITING = 200_000

ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
IS_GAP = ENDS_PIECE | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))


class Words(NamedTuple):
    """Words of a slice of text, in order."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashed: np.ndarray
    #: Whether the next word is in the same piece.
    goes_on: np.ndarray
    lang: np.ndarray


def words_of(batch: pa.RecordBatch, piece_hash: PieceHash) -> Iterator[Words]:
    """The batch's words, slice by slice; slices end with a piece, so that no phrase is cut."""
    data, at = utf8(batch.column("text"))
    lang = batch.column("lang").to_pylist()
    salt = {x: int.from_bytes(blake2b(x.encode(), digest_size=4).digest(), "little") for x in set(lang)}
    salts = np.array([salt[x] for x in lang], np.int64)
    ends = np.union1d(at, np.flatnonzero(ENDS_PIECE[data[at[0] : at[-1]]]) + at[0] + 1)
    a = int(at[0])
    while a < at[-1]:
        k = int(np.searchsorted(ends, a + SLICE, "right")) - 1
        b = int(ends[k] if ends[k] > a else ends[k + 1])
        text = LOWER[data[a:b]]
        first = np.zeros(b - a + 1, bool)
        inside = at[(at >= a) & (at < b)]
        first[inside - a] = first[-1] = True
        gap = IS_GAP[text]
        begin = np.flatnonzero(~gap & (np.concatenate(([True], gap[:-1])) | first[:-1]))
        end = np.flatnonzero(~gap & (np.concatenate((gap[1:], [True])) | first[1:])) + 1
        piece = np.cumsum(ENDS_PIECE[text] | first[:-1])[begin]
        doc = np.searchsorted(at, begin + a, "right") - 1
        goes_on = np.concatenate((piece[1:] == piece[:-1], [False])) if len(begin) else np.empty(0, bool)
        yield Words(text, begin, end, piece_hash(text, begin, end), goes_on, salts[doc])
        a = b


def possible(words: Words, filters: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For one to four words from each word on: whether they may be a frequent phrase, and their slot.

    The first filter knows words and pairs, the second the phrases of three and four words.
    """
    own = words.hashed + words.lang.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    mixed, held, found = own, np.ones(len(own), bool), []
    for k in range(LONGEST):
        if k:
            mixed = mixed * np.uint64(0xA0761D6478BD642F) + np.concatenate((own[k:], own[:k]))
            held = held & np.concatenate((held[1:], [False]))[: len(own)] & (words.goes_on if k == 1 else True)
        slot = (mixed ^ (mixed >> np.uint64(29))) * MIX >> np.uint64(64 - SLOT_BITS)
        if k // 2 < len(filters):
            held = held & (filters[k // 2][slot >> np.uint64(3)] << (slot & np.uint64(7)).astype(np.uint8) & 128 > 0)
        found.append((held, slot))
    return found


def _slot_counts(batches: Iterator[pa.RecordBatch], filters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts for the filter after ``filters``. One row for each part of the table that the task has counts for; a count stops at 255."""
    piece_hash, table = PieceHash(), np.zeros(1 << SLOT_BITS, np.uint8)
    for batch in batches:
        for words in words_of(batch, piece_hash):
            shorter, longer = possible(words, filters)[2 * len(filters) :][:2]
            slot, n = np.unique(np.concatenate([slot[held] for held, slot in (shorter, longer)]), return_counts=True)
            table[slot] = np.minimum(table[slot] + n, 255)
    used = np.flatnonzero(table)
    cut = groups(used >> PART_BITS)
    for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
        yield pa.record_batch(
            {
                "part": pa.array([used[a] >> PART_BITS], pa.int32()),
                "slots": pa.array([pack((used[a:b] & ((1 << PART_BITS) - 1)).astype(np.uint16))], pa.binary()),
                "n": pa.array([table[used[a:b]].tobytes()], pa.binary()),
            }
        )


def frequent_slots(texts: DataFrame, min_count: int, filters: list[np.ndarray]) -> np.ndarray:
    """The next filter: for each slot whether its phrases occur often enough together."""
    least = min(min_count, 255)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, slot, n in zip(*(batch.column(c).to_pylist() for c in ("part", "slots", "n"))):
                held = total.setdefault(part, np.zeros(1 << PART_BITS, np.uint16))
                slot = unpack_all([slot], np.uint16)
                held[slot] = np.minimum(held[slot] + np.frombuffer(n, np.uint8), least)
        bits = [np.packbits(x >= least).tobytes() for x in total.values()]
        yield pa.record_batch({"part": pa.array(list(total), pa.int32()), "bits": pa.array(bits, pa.binary())})

    known = texts.sparkSession.sparkContext.broadcast(filters)
    counted = texts.mapInArrow(lambda it: _slot_counts(it, known.value), "part int, slots binary, n binary")
    found = np.zeros((1 << SLOT_BITS - PART_BITS, (1 << PART_BITS) // 8), np.uint8)
    for row in counted.repartition("part").mapInArrow(add_up, "part int, bits binary").collect():
        found[row.part] = np.frombuffer(row.bits, np.uint8)
    return found.reshape(-1)


class Branch(dict):
    """Containers by the second word."""


class PhraseTrie:
    """How often each sequence of word hashes came, zeros filling up short ones."""

    def __init__(self, burst: int = BURST) -> None:
        self.roots: dict[int, dict] = {}
        self.burst, self.size = burst, 0

    def add(self, sequences: np.ndarray, counts: np.ndarray) -> None:
        rest = np.ascontiguousarray(sequences[:, 1:]).tobytes()
        width = 8 * (sequences.shape[1] - 1)
        for k, (first, n) in enumerate(zip(sequences[:, 0].tolist(), counts.tolist())):
            tail = rest[k * width : k * width + width]
            held = self.roots.get(first)
            if held is None:
                held = self.roots[first] = {}
            if type(held) is Branch:
                held = held.setdefault(tail[:8], {})
                tail = tail[8:]
            if tail in held:
                held[tail] += n
            else:
                held[tail] = n
                self.size += 1
                if len(held) > self.burst and len(tail) == width:
                    self.roots[first] = branch = Branch()
                    for key, count in held.items():
                        branch.setdefault(key[:8], {})[key[8:]] = count

    def spill(self, left: int) -> tuple[np.ndarray, np.ndarray]:
        """Takes the largest subtrees out until at most ``left`` sequences remain; they come in order."""
        size = {w: sum(map(len, x.values())) if type(x) is Branch else len(x) for w, x in self.roots.items()}
        heads, counts, tails = [], [], []
        for word in sorted(size, key=size.get, reverse=True):
            if self.size <= left:
                break
            held = self.roots.pop(word)
            if type(held) is Branch:
                held = {second + tail: n for second, under in held.items() for tail, n in under.items()}
            heads.append(word)
            tails += held
            counts += held.values()
            self.size -= size[word]
        if not tails:
            return np.empty((0, LONGEST), np.uint64), np.empty(0, np.int64)
        first = np.repeat(np.array(heads, np.uint64), [size[w] for w in heads])
        found = np.column_stack((first, np.frombuffer(b"".join(tails), np.uint64).reshape(len(first), -1)))
        order = np.lexsort(found.T[::-1])
        return found[order], np.array(counts, np.int64)[order]


def sequences(words: Words, filters: list[np.ndarray]) -> np.ndarray:
    """For each word the hashes from it on, up to four, as far as they may be a frequent phrase; then zeros."""
    found = np.zeros((len(words.hashed), LONGEST), np.uint64)
    for k, (held, _) in enumerate(possible(words, filters)):
        at = np.flatnonzero(held)
        found[at, k] = words.hashed[at + k]
    return found


def distinct(found: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different sequence once, with its counts added up."""
    mixed = found[:, 0]
    for k in range(1, LONGEST):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * MIX + found[:, k]
    order = np.argsort(mixed)
    start = groups(mixed[order])[:-1]
    return found[order[start]], np.add.reduceat(n[order], start)


def _runs(batches: Iterator[pa.RecordBatch], filters: list[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of sequences, and the spelling of the words that may be in a phrase, by language and bucket."""
    piece_hash, tries, waiting, names, seen = PieceHash(), {}, {}, {}, {}

    def packed(lang: str, key: np.ndarray, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        bucket = bucket_of(key, buckets)
        order = np.argsort(bucket, kind="stable")
        cut = groups(bucket[order])
        for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
            mine, row = order[a:b], {"sequences": None, "n": None, "hashes": None, "spelling": None}
            for name, values in columns.items():
                if name == "spelling":
                    row[name] = b"\n".join(values[mine].tolist())
                else:
                    row[name] = squeeze(values[mine].T.tobytes()) if name == "sequences" else pack(values[mine])
            yield pa.record_batch(
                {"lang": pa.array([lang]), "bucket": pa.array([bucket[mine[0]]], pa.int32())}
                | {name: pa.array([x], pa.binary()) for name, x in row.items()}
            )

    def handed_on(left: int) -> Iterator[pa.RecordBatch]:
        for lang, trie in tries.items():
            found, n = trie.spill(left // len(tries))
            if len(found):
                yield from packed(names[lang], (found[:, 0] * MIX + found[:, 1]) * MIX + found[:, 2], sequences=found, n=n)

    def count(least: int) -> None:
        """Adds the waiting sequences to the tries once there are ``least`` of them."""
        if sum(len(n) for parts in waiting.values() for _, n in parts) >= least:
            for lang, parts in waiting.items():
                tries.setdefault(lang, PhraseTrie()).add(*distinct(*map(np.concatenate, zip(*parts))))
            waiting.clear()

    for batch in batches:
        for x in set(batch.column("lang").to_pylist()):
            names[int.from_bytes(blake2b(x.encode(), digest_size=4).digest(), "little")] = x
        for words in words_of(batch, piece_hash):
            found = sequences(words, filters)
            starts_pair = found[:, 1] != 0
            in_phrase = starts_pair | np.concatenate(([False], starts_pair))[: len(found)]
            for lang in np.unique(words.lang).tolist():
                mine = words.lang == lang
                waiting.setdefault(lang, []).append(distinct(found[mine], np.ones(np.count_nonzero(mine), np.int64)))
                mine = np.flatnonzero(mine & in_phrase)
                hashed, at = np.unique(words.hashed[mine], return_index=True)
                known = seen.setdefault(lang, set())
                new = [(h, mine[i]) for h, i in zip(hashed.tolist(), at.tolist()) if h not in known]
                if new:
                    known.update(h for h, _ in new)
                    text = words.text.tobytes()
                    spelling = np.array([text[words.begin[i] : words.end[i]] for _, i in new] + [None], object)[:-1]
                    hashes = np.array([h for h, _ in new], np.uint64)
                    yield from packed(names[lang], hashes, hashes=hashes, spelling=spelling)
            count(WAITING)
            if sum(t.size for t in tries.values()) > HELD:
                yield from handed_on(HELD // 2)
    count(0)
    yield from handed_on(0)


def _merged(table: pa.Table, min_count: int) -> pa.Table:
    """Counts of all beginnings of a bucket's sequences, and the spelling of its words.

    Sequences that agree in three words are all here, so longer phrases that are too rare
    can go; shorter ones have a part of their count in each bucket.
    """
    lang, words, counts, spelled = table["lang"][0], [], [], []
    runs = [x for x in table["sequences"].to_pylist() if x]
    if runs:
        found = np.concatenate([np.frombuffer(unsqueeze(x), np.uint64).reshape(LONGEST, -1).T for x in runs])
        n = unpack_all([x for x in table["n"].to_pylist() if x], np.int64)
        order = np.lexsort(found.T[::-1])
        found, n = found[order], n[order]
        fresh = np.zeros(len(found), bool)
        fresh[0] = True
        for k in range(LONGEST + 1):
            if k:
                fresh[1:] |= found[1:, k - 1] != found[:-1, k - 1]
            start = np.flatnonzero(fresh)
            total = np.add.reduceat(n, start)
            keep = (found[start, k - 1] != 0) if k else np.ones(len(start), bool)
            if k > 2:
                keep &= total >= min_count
            values = found[start[keep], :k].view(np.int64)
            words.append(pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * k, pa.array(values.reshape(-1))))
            counts.append(total[keep])
    spelling = {}
    for hashes, texts in zip(table["hashes"].to_pylist(), table["spelling"].to_pylist()):
        if hashes:
            spelling.update(zip(unpack_all([hashes], np.int64).tolist(), texts.split(b"\n")))
    words.append(pa.array([[h] for h in spelling], pa.list_(pa.int64())))
    spelled = [None] * sum(map(len, counts)) + [x.decode() for x in spelling.values()]
    counts.append(np.zeros(len(spelling), np.int64))
    return pa.table(
        {
            "lang": pa.array([lang.as_py()] * len(spelled), pa.string()),
            "words": pa.concat_arrays(words),
            "n": pa.array(np.concatenate(counts), pa.int64()),
            "spelling": pa.array(spelled, pa.string()),
        }
    )


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, words, n) of all phrases of up to four words found often enough, and (lang, word, spelling) of their words.

    ``words`` holds word hashes; the phrase without words has the number of all words of its language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    filters: list[np.ndarray] = []
    for _ in range(2):
        filters.append(frequent_slots(texts, min_count, filters))
    known = spark.sparkContext.broadcast(filters)
    buckets = shuffle_buckets(spark, 1)
    runs = texts.mapInArrow(
        lambda it: _runs(it, known.value, buckets),
        "lang string, bucket int, sequences binary, n binary, hashes binary, spelling binary",
    )
    merged = runs.groupBy("lang", "bucket").applyInArrow(
        lambda t: _merged(t, min_count), "lang string, words array<long>, n long, spelling string"
    )
    path = scratch_path(spark, "phrases")
    merged.write.parquet(f"{path}/parts")
    parts = spark.read.schema(merged.schema).parquet(f"{path}/parts")
    counts = parts.where("spelling is null").groupBy("lang", "words").agg(F.sum("n").alias("n"))
    counts.where((F.col("n") >= min_count) | (F.size("words") == 0)).write.parquet(f"{path}/counts")
    spelled = parts.where("spelling is not null").select("lang", F.get("words", F.lit(0)).alias("word"), "spelling")
    return spark.read.schema(counts.schema).parquet(f"{path}/counts"), spelled.dropDuplicates(["lang", "word"])


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts
    do at the cut where the score, 2,000,000 * a / (l + r) rounded down, is least;
    ``n`` counts the words of the language. Phrases that mostly occur inside a
    longer one are left out. Ties go to the phrase that occurs more often, then to
    the first in byte order.

    Words are what stands between blanks and punctuation, with A-Z lowered. A null
    text has no words; documents without a language share ``und``; repeated rows
    count each time; other columns are ignored.
    """
    counts, spelled = phrase_counts(docs, min_count)
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("n", "a")
    part = lambda name, n: counts.select("lang", F.col("words").alias(name), F.col("n").alias(n))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumn("left", F.slice("words", 1, F.col("k"))).withColumn("right", F.slice("words", F.col("k") + 1, LONGEST))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("whole", wide("a") * 2_000_000).withColumn("parts", wide("l") + wide("r")).withColumn("score", F.expr("whole div parts"))
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("words") > 2).withColumn("size", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)))
    inner = inner.groupBy("lang", F.slice("words", F.col("at"), F.col("size")).alias("words")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (wide("longer") * 100 < wide("a") * COVERED)
    )

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    kept = kept.select("lang", "words", "a", "cut.score", "cut.l", "cut.r").withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    named = kept.select("*", F.posexplode("words").alias("at", "word")).join(spelled, ["lang", "word"])
    named = named.groupBy("lang", "words", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "spelling"))).alias("spelled"))
    named = named.withColumn("phrase", F.array_join("spelled.spelling", " "))
    total = counts.where(F.size("words") == 0).select("lang", "n")
    ranked = named.join(total, "lang").withColumn("rank", F.row_number().over(best.orderBy(F.desc("score"), F.desc("a"), "phrase")))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in all documents."""
    return collocations(read_table(spark, folder, "documents").select("lang", "text"))
