"""Line de-duplication that can be undone, from reference counts and cuckoo filters.

A ledger counts for every line key the documents that hold it. Keys found in
enough documents are blocked. Blocked keys also live in sharded cuckoo filters,
which take single keys in and out: when documents come or go, only keys that
cross the limit change a filter. A line is looked up in the filters first; what
they report is checked against the exact counts, so a false report changes
nothing.

A key is the line without ASCII white space at its ends and with A-Z lowered.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import MIX, in_parts, read_table, row_key, shuffle_buckets
from riverbed.session import scratch_path

MIN_DOCS = 10
#: The filters go to every task only up to this size (about 25 million keys); beyond it every line is checked exactly.
FILTER_BYTES = 64_000_000
SLOTS = 4
#: Keys whose counts a task gathers before it hands them on.
HELD_KEYS = 500_000


def line_key(line: bytes) -> bytes | None:
    """16 bytes that stand for the line's key; none for a blank line."""
    line = line.strip(b" \t\n\x0b\x0c\r").lower()
    return hashlib.blake2b(line, digest_size=16).digest() if line else None


class CuckooFilter:
    """A set of 16-byte keys as 16-bit fingerprints in buckets of four; keys can be deleted again.

    Every fingerprint has two buckets, each found from the other, so a full
    bucket can hand one of its fingerprints on.
    """

    def __init__(self, table: np.ndarray | None = None, expected: int = 0):
        size = 1 << max(2, int(expected / SLOTS / 0.85).bit_length())
        self.table = np.zeros((size, SLOTS), np.uint16) if table is None else table.copy()

    @classmethod
    def load(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS))

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        halves = keys.view(np.uint64).reshape(-1, 2)
        mark = (halves[:, 1] % np.uint64(65535) + np.uint64(1)).astype(np.uint16)
        first = (halves[:, 0] & np.uint64(len(self.table) - 1)).astype(np.int64)
        return mark, first, first ^ self._step(mark)

    def _step(self, mark: np.ndarray) -> np.ndarray:
        return (((mark.astype(np.uint64) * MIX) >> np.uint64(20)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(keys)
        return (self.table[first] == mark[:, None]).any(1) | (self.table[second] == mark[:, None]).any(1)

    def insert(self, keys: np.ndarray) -> bool:
        """False if the table is too full; it must then be built anew, larger."""
        turn = 0
        for mark, *places in zip(*(x.tolist() for x in self._places(keys))):
            for place in places:
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = mark
                    break
            else:
                place = places[1]
                for _ in range(500):
                    turn = (turn + 1) % SLOTS
                    mark, self.table[place, turn] = int(self.table[place, turn]), mark
                    place ^= int(self._step(np.array([mark], np.uint16))[0])
                    free = np.flatnonzero(self.table[place] == 0)
                    if len(free):
                        self.table[place, free[0]] = mark
                        break
                else:
                    return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Removes keys that were inserted before."""
        for mark, *places in zip(*(x.tolist() for x in self._places(keys))):
            for place in places:
                held = np.flatnonzero(self.table[place] == mark)
                if len(held):
                    self.table[place, held[0]] = 0
                    break


def as_keys(column: pa.ChunkedArray | list[bytes]) -> np.ndarray:
    values = column if isinstance(column, list) else column.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8)


def reported_keys(filters: dict[int, CuckooFilter], keys: np.ndarray, shards: int) -> np.ndarray:
    """Which keys the filter of their shard reports; the first four bytes give the shard."""
    shard = np.ascontiguousarray(keys[:, :4]).view(">u4").ravel() % shards
    hit = np.zeros(len(keys), bool)
    for s in np.unique(shard).tolist():
        if s in filters:
            mine = np.flatnonzero(shard == s)
            hit[mine] = filters[s].contains(np.ascontiguousarray(keys[mine]).reshape(-1))
    return hit


def changed_filter(table: pa.Table) -> pa.Table:
    """Of one shard: its filter after the keys with change 1 came in and those with -1 went.

    Rows with change 0 hold the keys that stay; they are needed only when the
    filter is built or must grow.
    """
    old = [x for x in table["filter"].to_pylist() if x]
    change = table["change"].to_numpy()
    keys = as_keys(table["key"].fill_null(b"")).reshape(-1, 16)
    change = change[np.array([len(k) > 0 for k in table["key"].fill_null(b"").to_pylist()], bool)]
    held = CuckooFilter.load(old[0]) if old else CuckooFilter(expected=len(keys))
    if old:
        held.delete(keys[change < 0])
    fits = held.insert(keys[change > 0] if old else keys[change >= 0])
    expected = 2 * max(len(keys), held.table.size)
    while not fits:
        held = CuckooFilter(expected=expected)
        fits, expected = held.insert(keys[change >= 0]), 2 * expected
    return pa.table({"shard": table["shard"][:1], "filter": pa.array([held.dump()], pa.binary())})


def line_counts(docs: DataFrame) -> DataFrame:
    """key, n_docs: in how many rows of ``docs`` each line key occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch({"key": pa.array(list(held), pa.binary()), "n": pa.array(list(held.values()), pa.int64())})

        for batch in in_parts(batches):
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                held.update({k for k in map(line_key, (text or b"").split(b"\n")) if k})
                if len(held) >= HELD_KEYS:
                    yield rows()
                    held.clear()
        if held:
            yield rows()

    return docs.select("text").mapInArrow(run, "key binary, n long").groupBy("key").agg(F.sum("n").alias("n_docs"))


@dataclass(frozen=True)
class Ledger:
    """``counts`` (key, n_docs) and ``filters`` (shard, filter), both tables in the session's shared folder."""

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shards: int

    def insert(self, docs: DataFrame) -> Ledger:
        """The ledger after new documents."""
        return self._changed(docs, 1)

    def delete(self, docs: DataFrame) -> Ledger:
        """The ledger after documents that it counted have gone, as if they had never come."""
        return self._changed(docs, -1)

    def _changed(self, docs: DataFrame, sign: int) -> Ledger:
        spark = docs.sparkSession
        change = line_counts(docs).select("key", F.lit(0).cast("long").alias("old"), (sign * F.col("n_docs")).alias("new"))
        both = (
            self.counts.select("key", F.col("n_docs").alias("old"), F.col("n_docs").alias("new"))
            .unionByName(change)
            .groupBy("key")
            .agg(F.sum("old").alias("old"), F.sum("new").alias("n_docs"))
            .where("n_docs > 0 or old > 0")
        )
        path = scratch_path(spark, "line-ledger")
        both.write.parquet(f"{path}/counts")
        kept = spark.read.schema(both.schema).parquet(f"{path}/counts")
        was, now = F.col("old") >= self.min_docs, F.col("n_docs") >= self.min_docs
        keys = kept.where(was | now).select(
            (F.conv(F.hex(F.substring("key", 1, 4)), 16, 10).cast("long") % self.shards).cast("int").alias("shard"),
            F.lit(None).cast("binary").alias("filter"),
            "key",
            (now.cast("int") - was.cast("int")).alias("change"),
        )
        old = self.filters.select("shard", "filter", F.lit(None).cast("binary").alias("key"), F.lit(0).alias("change"))
        filters = old.unionByName(keys).groupBy("shard").applyInArrow(changed_filter, "shard int, filter binary")
        filters.write.parquet(f"{path}/filters")
        counts = kept.where("n_docs > 0").select("key", "n_docs")
        return Ledger(counts, spark.read.schema(filters.schema).parquet(f"{path}/filters"), self.min_docs, self.shards)

    def shipped(self, spark: SparkSession) -> Broadcast | None:
        """The filters for all tasks, unless they are too large."""
        size = self.filters.agg(F.sum(F.length("filter"))).first()[0] or 0
        return spark.sparkContext.broadcast({r.shard: bytes(r.filter) for r in self.filters.collect()}) if size <= FILTER_BYTES else None


def reported_lines(batches: Iterator[pa.RecordBatch], shipped: Broadcast | None, shards: int) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Each batch, and for each of its texts the line keys that the filters report as blocked, false reports included."""
    filters = {s: CuckooFilter.load(f) for s, f in shipped.value.items()} if shipped else None
    for batch in in_parts(batches):
        found = [list({k for k in map(line_key, (text or b"").split(b"\n")) if k}) for text in batch.column("text").cast(pa.binary()).to_pylist()]
        keys = [k for mine in found for k in mine]
        if filters is not None and keys:
            hit = iter(reported_keys(filters, as_keys(keys).reshape(-1, 16), shards).tolist())
            found = [[k for k in mine if next(hit)] for mine in found]
        yield batch, found


def empty_ledger(spark: SparkSession, min_docs: int = MIN_DOCS, shards: int | None = None) -> Ledger:
    """A ledger without documents; by default with a filter shard for each shuffle partition."""
    counts = spark.createDataFrame([], "key binary, n_docs long")
    filters = spark.createDataFrame([], "shard int, filter binary")
    return Ledger(counts, filters, min_docs, shards or shuffle_buckets(spark, 1))


def without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        out: dict[str, list] = {"n_lines": [], "n_dropped": [], "kept": []}
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for text, blocked in zip(texts, batch.column("blocked").to_pylist()):
            lines = (text or b"").split(b"\n")
            gone = set(blocked or ())
            kept = [x for x in lines if line_key(x) not in gone] if gone else lines
            out["n_lines"].append(len(lines))
            out["n_dropped"].append(len(lines) - len(kept))
            out["kept"].append(b"\n".join(kept))
        yield pa.record_batch(
            {
                "row": batch.column("row"),
                "n_lines": pa.array(out["n_lines"], pa.int64()),
                "n_dropped": pa.array(out["n_dropped"], pa.int64()),
                "kept": pa.array(out["kept"], pa.binary()).cast(pa.string()),
            }
        )


def drop_blocked_lines(docs: DataFrame, ledger: Ledger, keep_first: bool = False) -> DataFrame:
    """``docs`` as column ``row`` (a struct), with n_lines, n_dropped and the text ``kept``.

    Every line whose key is blocked goes, in all documents; the others stay,
    joined by line feeds. With ``keep_first`` the document with the smallest id
    among those that hold a blocked line keeps it. A null text counts as one
    empty line. Blank lines have no key and always stay.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    texts = docs.select(row_key("doc_id").alias("row_key"), row.alias("row"), "text")
    shipped, shards = ledger.shipped(docs.sparkSession), ledger.shards
    kind = texts.schema["row"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in reported_lines(batches, shipped, shards):
            rows = [r for r, mine in zip(batch.column("row_key").to_pylist(), found) for _ in mine]
            yield pa.record_batch({"row_key": pa.array(rows, pa.int64()), "key": pa.array([k for mine in found for k in mine], pa.binary())})

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in reported_lines(batches, shipped, shards):
            yield batch.filter(pa.array([bool(mine) for mine in found], pa.bool_()))

    def untouched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in reported_lines(batches, shipped, shards):
            batch = batch.filter(pa.array([not mine for mine in found], pa.bool_()))
            nothing = pa.nulls(batch.num_rows, pa.list_(pa.binary()))
            yield from without_lines([pa.record_batch({"row": batch.column("row"), "text": batch.column("text"), "blocked": nothing})])

    exact = ledger.counts.where(F.col("n_docs") >= ledger.min_docs).select("key")
    held = texts.select("row_key", "text").mapInArrow(keys, "row_key long, key binary").join(exact, "key")
    if keep_first:
        path = scratch_path(docs.sparkSession, "blocked-lines")
        held.write.parquet(path)
        held = docs.sparkSession.read.schema(held.schema).parquet(path)
        held = held.join(held.groupBy("key").agg(F.min("row_key").alias("first")), "key").where("row_key > first")
    blocked = held.groupBy("row_key").agg(F.collect_set("key").alias("blocked"))
    # Only texts with a reported line are shuffled; the others have nothing to lose.
    out = f"row {kind}, n_lines long, n_dropped long, kept string"
    joined = texts.mapInArrow(touched, f"row_key long, row {kind}, text string").join(blocked, "row_key", "left")
    return joined.select("row", "text", "blocked").mapInArrow(without_lines, out).union(texts.mapInArrow(untouched, out))


def frequent_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more of them hold, as counts and a hash of what is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_blocked_lines(docs, empty_ledger(spark).insert(docs)).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
