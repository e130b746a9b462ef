"""Exact removal of repeated substrings with a distributed suffix array.

A byte goes when it lies in a string of ``min_bytes`` bytes that also starts in
a document with a smaller id. Sorting every suffix of a corpus would multiply
it by the string length, so the suffixes are first thinned, without loss:

1. Every window of ``min_bytes`` bytes has an anchor, its 16-byte string of
   least hash. Equal windows have equal anchors, so only windows whose anchor
   occurs in two documents can repeat. Anchors are exchanged as packed hashes.
2. The windows that share a repeated anchor form a short fragment of text.
   Fragments meet by anchor.
3. In each bucket of anchors, the suffixes of the distinct fragments are sorted
   into a suffix array with common-prefix lengths. A stack scan over it visits
   the tree of common-prefix intervals; an interval whose occurrences are
   preceded by different bytes is a maximal repeat, and all its occurrences
   outside its first document are removed.

A task replaces occurrences that it sees repeatedly itself by their first one,
so a passage that a third of all documents share sends one row per task, not
per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.common import (
    MIX,
    bucket_of,
    groups,
    in_parts,
    ints,
    pack,
    ranges,
    read_table,
    row_key,
    squeeze,
    text_buckets,
    unpack_all,
    unsqueeze,
    utf8,
)

#: Bytes of an anchor.
ANCHOR = 16
#: A fragment's length is kept in so many bits beside its start.
LENGTH_BITS = 16
#: Anchors that a task gathers before it hands them on.
FLUSH_ANCHORS = 1_500_000
#: Bytes of text that are hashed, and suffixes that are sorted, at once.
HASH_BYTES, SORT_SUFFIXES = 1 << 20, 1 << 18

REMOVED = pa.schema(
    [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
)


def anchor_runs(text: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each run of windows with one anchor: the anchor's hash and the run's first window.

    A last entry holds the number of windows.
    """
    windows = len(text) - min_bytes + 1
    if windows < 1:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    words = np.lib.stride_tricks.as_strided(text, (len(text) - 7, 8), (1, 1))
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    half = ANCHOR // 2
    hashes = words[:-half] * MIX
    hashes ^= hashes >> np.uint64(29)
    hashes += words[half:]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    width, span, least = min_bytes - ANCHOR + 1, 1, hashes
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: -(width - span)], least[width - span :])
    # A run ends where the least value changes or its first place leaves the window.
    new = least[1:] != least[:-1]
    new |= hashes[: windows - 1] == least[:-1]
    first = np.concatenate(([0], np.flatnonzero(new) + 1, [windows]))
    return least[first[:-1]], first


def _anchors(batches: Iterator[pa.RecordBatch], min_bytes: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed (anchor, document) pairs by bucket; ``shared`` marks anchors seen in two documents here."""
    keys: list[np.ndarray] = []
    docs: list[np.ndarray] = []
    held = 0

    def flush() -> pa.RecordBatch:
        key, doc = np.concatenate(keys), np.concatenate(docs)
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        at = groups(key)
        size = np.diff(at)
        shared = doc[at[1:] - 1] != doc[at[:-1]]
        # Anchors of many documents: the first stands for all, the others are known to repeat.
        many = shared & (size >= 8)
        single = np.ones(len(key), bool)
        single[ranges(at[:-1][many] + 1, size[many] - 1)] = False
        flag = np.zeros(len(key), np.uint8)
        flag[at[:-1][many]] = 1
        bucket = bucket_of(key, buckets)
        bucket[~single] = -1 - (doc[~single] % buckets).astype(np.int32)
        order = np.lexsort((doc, bucket))
        key, doc, flag, bucket = key[order], doc[order], flag[order], bucket[order]
        cut = groups(bucket)
        parts = list(zip(cut[:-1], cut[1:]))
        return pa.record_batch(
            {
                "bucket": pa.array(bucket[cut[:-1]]),
                "anchors": pa.array([pack(key[a:b]) for a, b in parts], pa.binary()),
                "docs": pa.array([pack(doc[a:b]) for a, b in parts], pa.binary()),
                "shared": pa.array([flag[a:b].tobytes() for a, b in parts], pa.binary()),
            }
        )

    for batch in batches:
        data, at = utf8(batch.column("text"))
        for doc, start, end in zip(batch.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
            if doc is None or end - start < min_bytes:
                continue
            found = np.unique(anchor_runs(data[start:end], min_bytes)[0])
            keys.append(found)
            docs.append(np.full(len(found), doc, np.int64))
            held += len(found)
            if held >= FLUSH_ANCHORS:
                yield flush()
                keys, docs, held = [], [], 0
    if held:
        yield flush()


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """Of one bucket: the (document, anchor) pairs whose anchor occurs in two documents."""
    key = unpack_all(table["anchors"].to_pylist(), np.uint64)
    doc = unpack_all(table["docs"].to_pylist(), np.int64)
    if table["bucket"][0].as_py() >= 0:
        flag = np.frombuffer(b"".join(table["shared"].to_pylist()), np.uint8)
        order = np.lexsort((doc, key))
        key, doc, flag = key[order], doc[order], flag[order]
        at = groups(key)
        size = np.diff(at)
        repeated = (doc[at[1:] - 1] != doc[at[:-1]]) | (np.maximum.reduceat(flag, at[:-1]) > 0)
        keep = np.repeat(repeated, size)
        key, doc = key[keep], doc[keep]
    return pa.table({"doc_id": doc, "anchor": key.view(np.int64)})


class PieceHash:
    """Hashes of many slices of one byte array, from running sums of its bytes times powers of an odd number."""

    BASE, INVERSE = np.uint64(0x2545F4914F6CDD1D), np.uint64(pow(0x2545F4914F6CDD1D, -1, 1 << 64))

    def __init__(self) -> None:
        self.power = self.inverse = np.ones(1, np.uint64)

    def __call__(self, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.power) <= len(text):
            steps = np.full(2 * len(text) + 1, self.BASE)
            steps[0] = 1
            self.power = np.cumprod(steps)
            steps[1:] = self.INVERSE
            self.inverse = np.cumprod(steps)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text + np.uint64(1)) * self.power[: len(text)], out=sums[1:])
        found = (sums[end] - sums[start]) * self.inverse[start]
        return (found ^ (found >> np.uint64(32))) * MIX


def _hand_on(data: np.ndarray, found: dict[str, np.ndarray], buckets: int) -> pa.RecordBatch:
    """Fragments of one batch by bucket, each distinct one once, for its first document.

    The same fragments of later documents are known to go; they travel as spans
    under a negative bucket, dealt by document.
    """
    order = np.lexsort((found["doc"], found["piece"]))
    found = {n: v[order] for n, v in found.items()}
    at = groups(found["piece"])
    size = np.diff(at)
    own = found["doc"] == np.repeat(found["doc"][at[:-1]], size)
    entry = at[:-1]
    counts = np.add.reduceat(own.astype(np.int32), entry).astype(np.int32)
    bucket = bucket_of(found["anchor"][entry], buckets)
    order = np.argsort(bucket, kind="stable")
    entry, counts, bucket = entry[order], counts[order], bucket[order]
    begin, lengths = found["begin"][entry], found["length"][entry]
    places = ranges(entry, counts)
    place_end = np.concatenate(([0], np.cumsum(counts)))
    cut = groups(bucket)
    out: dict[str, list] = {n: [] for n in ("bucket", "text", "lengths", "anchors", "docs", "counts", "starts", "ties")}
    for a, b in zip(cut[:-1], cut[1:]):
        mine, here = entry[a:b], places[place_end[a] : place_end[b]]
        out["bucket"].append(int(bucket[a]))
        out["text"].append(squeeze(data[ranges(begin[a:b], lengths[a:b])].tobytes()))
        out["lengths"].append(pack(lengths[a:b].astype(np.int32)))
        out["anchors"].append(pack(found["anchor"][mine].astype(np.uint32)))
        out["docs"].append(pack(found["doc"][mine]))
        out["counts"].append(pack(counts[a:b]))
        out["starts"].append(pack(found["start"][here]))
        out["ties"].append(pack(found["tie"][here]))
    later = np.flatnonzero(~own)
    later = later[np.lexsort((found["start"][later], found["tie"][later], found["doc"][later]))]
    doc, tie = found["doc"][later], found["tie"][later]
    spans = found["length"][later] | found["start"][later] << LENGTH_BITS
    cut = np.union1d(groups(doc), groups(tie)) if len(later) else np.zeros(1, np.int64)
    known: dict[int, list] = {}
    for a, b in zip(cut[:-1].tolist(), cut[1:].tolist()):
        known.setdefault(-1 - int(doc[a]) % buckets, []).append((int(doc[a]), int(tie[a]), merged(spans[a:b])))
    for place, items in known.items():
        sizes = [len(x) for _, _, x in items]
        out["bucket"].append(place)
        out["docs"].append(pack(np.repeat(np.array([d for d, _, _ in items], np.int64), sizes)))
        out["ties"].append(pack(np.repeat(np.array([t for _, t, _ in items], np.int32), sizes)))
        out["starts"].append(pack(np.concatenate([x for _, _, x in items])))
        for name in ("text", "lengths", "anchors", "counts"):
            out[name].append(b"")
    return pa.record_batch({n: pa.array(v, pa.int32() if n == "bucket" else pa.binary()) for n, v in out.items()})


def merged(spans: np.ndarray) -> np.ndarray:
    """Spans of one document as few as possible, each short enough for its length bits."""
    begin, end = span_runs(spans)
    most = (1 << LENGTH_BITS) - 1
    length = end - begin
    pieces = -(-length // most)
    part = ranges(np.zeros(len(begin), np.int64), pieces)
    start = np.repeat(begin, pieces) + part * most
    return np.minimum(np.repeat(end, pieces) - start, most) | start << LENGTH_BITS


def span_runs(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of packed spans as disjoint, not touching runs: their begins and ends."""
    spans = np.sort(spans)
    begin, length = spans >> LENGTH_BITS, spans & ((1 << LENGTH_BITS) - 1)
    reach = np.maximum.accumulate(begin + length)
    new = np.concatenate(([True], begin[1:] > reach[:-1]))
    last = np.concatenate((np.flatnonzero(new)[1:] - 1, [len(spans) - 1]))
    return begin[new], reach[last]


def _fragments(batches: Iterator[pa.RecordBatch], min_bytes: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Per bucket, the fragments whose anchor is among the document's repeated ones."""
    piece_hash = PieceHash()
    for batch in batches:
        data, at = utf8(batch.column("text"))
        docs, ties = ints(batch.column("doc_id")), ints(batch.column("tie"))
        wanted = batch.column("anchors")
        repeated, of = ints(wanted.flatten()).view(np.uint64), ints(wanted.offsets) - wanted.offsets[0].as_py()
        found: dict[str, list] = {n: [] for n in ("anchor", "start", "length", "piece", "row")}
        for i in range(len(docs)):
            text = data[at[i] : at[i + 1]]
            anchors, first = anchor_runs(text, min_bytes)
            mine = np.flatnonzero(np.isin(anchors, repeated[of[i] : of[i + 1]]))
            if len(mine):
                start, stop = first[mine], first[mine + 1] + min_bytes - 1
                found["anchor"].append(anchors[mine])
                found["start"].append(start)
                found["length"].append(stop - start)
                found["piece"].append(piece_hash(text, start, stop))
                found["row"].append(np.full(len(mine), i))
        if found["row"]:
            got = {n: np.concatenate(v) for n, v in found.items()}
            row = got.pop("row")
            got |= {"doc": docs[row], "tie": ties[row], "begin": at[row] + got["start"]}
            yield _hand_on(data, got, buckets)


def suffix_array(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, opening: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Order of the given suffixes and each one's common prefix with the one before it.

    ``lengths`` are the bytes up to the end of each suffix's fragment; ``text``
    is padded so that the longest suffix can be read from any start. Only
    prefixes of ``min_bytes`` bytes or more matter, so suffixes are ordered by a
    hash of so many bytes first, and by the bytes that follow.
    """
    width = min_bytes + -(-max(int(lengths.max()) - min_bytes, 1) // 8) * 8
    rows = np.lib.stride_tricks.as_strided(text, (len(text) - width + 1, width), (1, 1))[starts]
    rest = np.ascontiguousarray(rows[:, min_bytes:])
    rest[np.arange(min_bytes, width) >= lengths[:, None]] = 0
    words = rest.view(">u8")
    order = np.lexsort((lengths, *(words[:, k].astype(np.uint64) for k in range(words.shape[1] - 1, -1, -1)), opening))
    rows, lengths = rows[order], lengths[order]
    differ = rows[1:] != rows[:-1]
    prefix = np.where(differ.any(1), differ.argmax(1), width)
    return order, np.concatenate(([0], np.minimum(prefix, np.minimum(lengths[1:], lengths[:-1]))))


def prefix_intervals(prefix: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals (depth, first, last) of a suffix array whose members share ``depth`` >= ``least`` bytes.

    A stack scan yields the tree of common-prefix intervals from the leaves up.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*prefix.tolist(), 0]):
        first = i - 1
        while stack and stack[-1][0] > depth:
            shared, first = stack.pop()
            yield shared, first, i - 1
        if depth >= least and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def window_hashes(text: np.ndarray, min_bytes: int) -> np.ndarray:
    """A hash of the ``min_bytes`` bytes from each place of a text that is padded by as many."""
    words = np.lib.stride_tricks.as_strided(text, (len(text) - 7, 8), (1, 1))
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    n = len(text) - min_bytes
    found = np.zeros(n, np.uint64)
    for at in (*range(0, min_bytes - 8, 8), min_bytes - 8):
        found += words[at : at + n]
        found *= MIX
        found ^= found >> np.uint64(29)
    return found


def removable(text: np.ndarray, lengths: np.ndarray, docs: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of distinct fragments with one document each: (fragment, offset, bytes) that an earlier document holds."""
    none = np.empty(0, np.int64)
    ends = np.cumsum(lengths)
    per = lengths - min_bytes + 1
    owner = np.repeat(np.arange(len(lengths)), per)
    offset = ranges(np.zeros(len(lengths), np.int64), per)
    start = (ends - lengths)[owner] + offset
    padded = np.concatenate((text, np.zeros(int(lengths.max()) + min_bytes + 8, np.uint8)))
    # A suffix whose first min_bytes bytes are unique has no place in the tree of intervals.
    opening = window_hashes(padded, min_bytes)[start]
    order = np.argsort(opening)
    at = groups(opening[order])
    size = np.diff(at)
    order = order[np.repeat(size > 1, size)]
    if not len(order):
        return none, none, none
    owner, offset, start = owner[order], offset[order], start[order]
    left = np.where(offset > 0, text[start - 1].astype(np.int16), -1)
    order, prefix = suffix_array(padded, start, lengths[owner] - offset, opening[order], min_bytes)
    owner, offset, left = owner[order], offset[order], left[order]
    doc = docs[owner]
    # Changes of the byte before each suffix; a fragment's first byte differs from any.
    change = np.cumsum(np.concatenate(([False], (left[1:] != left[:-1]) | (left[1:] < 0))))
    gone = np.zeros(len(order), np.int64)
    for depth, first, last in prefix_intervals(prefix, min_bytes):
        if change[last] == change[first]:
            continue  # preceded by one byte throughout: part of a longer repeat
        own = doc[first : last + 1]
        part = gone[first : last + 1]
        np.maximum(part, np.where(own > own.min(), depth, 0), out=part)
    hit = np.flatnonzero(gone)
    return owner[hit], offset[hit], gone[hit]


def fragment_hashes(text: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each of the fragments that make up ``text``, by blocks, since hashing takes many times the text's memory."""
    piece_hash, ends = PieceHash(), np.cumsum(lengths)
    starts, cut = ends - lengths, groups(ends // HASH_BYTES)
    blocks = [(a, b, starts[a]) for a, b in zip(cut[:-1], cut[1:])]
    return np.concatenate([piece_hash(text[first : ends[b - 1]], starts[a:b] - first, ends[a:b] - first) for a, b, first in blocks])


def anchor_blocks(anchors: np.ndarray, suffixes: np.ndarray) -> list[tuple[int, int]]:
    """Sorted fragments cut into ranges of about ``SORT_SUFFIXES`` suffixes; those of one anchor stay together.

    Equal windows have equal anchors, so no repeat lies across two ranges.
    """
    at = groups(anchors)
    cut = at[groups(np.cumsum(suffixes)[at[1:] - 1] // SORT_SUFFIXES)]
    return list(zip(cut[:-1].tolist(), cut[1:].tolist()))


def _repeats(table: pa.Table, min_bytes: int) -> pa.Table:
    """Of one bucket of anchors: the spans that earlier documents hold too."""
    docs = unpack_all(table["docs"].to_pylist(), np.int64)
    starts = unpack_all(table["starts"].to_pylist(), np.int64)
    ties = unpack_all(table["ties"].to_pylist(), np.int32)
    if table["bucket"][0].as_py() < 0:
        return pa.table({"doc_id": docs, "tie": ties, "span": starts})
    text = np.frombuffer(b"".join(map(unsqueeze, table["text"].to_pylist())), np.uint8)
    lengths = unpack_all(table["lengths"].to_pylist(), np.int32).astype(np.int64)
    anchors = unpack_all(table["anchors"].to_pylist(), np.uint32)
    counts = unpack_all(table["counts"].to_pylist(), np.int32).astype(np.int64)
    ends, places = np.cumsum(lengths), np.cumsum(counts)
    same = np.unique(fragment_hashes(text, lengths), return_inverse=True)[1]
    distinct = int(same.max()) + 1
    first = np.full(distinct, np.iinfo(np.int64).max)
    np.minimum.at(first, same, docs)
    out_entry, out_offset, out_length = [], [], []
    later = np.flatnonzero(docs > first[same])
    out_entry.append(later)
    out_offset.append(np.zeros(len(later), np.int64))
    out_length.append(lengths[later])
    # Each distinct fragment in its first document; only those that share an anchor with another can hold more.
    open_entries = np.flatnonzero(docs == first[same])
    one = open_entries[np.unique(same[open_entries], return_index=True)[1]]
    one = one[np.argsort(anchors[one], kind="stable")]
    at = groups(anchors[one])
    size = np.diff(at)
    one = one[np.repeat(size > 1, size)]
    if len(one):
        found = []
        for a, b in anchor_blocks(anchors[one], lengths[one] - min_bytes + 1):
            own = one[a:b]
            part = text[ranges(ends[own] - lengths[own], lengths[own])]
            fragment, offset, length = removable(part, lengths[own], docs[own], min_bytes)
            found.append((fragment + a, offset, length))
        fragment, offset, length = map(np.concatenate, zip(*found))
        # The same fragment may have come from several tasks for one document.
        slot = np.full(distinct, -1, np.int64)
        order = np.argsort(same[open_entries], kind="stable")
        members = open_entries[order]
        cut = groups(same[members])
        slot[same[members[cut[:-1]]]] = np.arange(len(cut) - 1)
        group = slot[same[one[fragment]]]
        size = np.diff(cut)[group]
        out_entry.append(members[ranges(cut[:-1][group], size)])
        out_offset.append(np.repeat(offset, size))
        out_length.append(np.repeat(length, size))
    entry, offset, length = map(np.concatenate, (out_entry, out_offset, out_length))
    size = counts[entry]
    place = ranges(places[entry] - size, size)
    span = np.repeat(length, size) | (starts[place] + np.repeat(offset, size)) << LENGTH_BITS
    return pa.table({"doc_id": np.repeat(docs[entry], size), "tie": ties[place], "span": span})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        data, at = utf8(batch.column("text"))
        own, spans = batch.column("tie").to_pylist(), batch.column("spans").to_pylist()
        out: dict[str, list] = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for i, found in enumerate(spans):
            text = data[at[i] : at[i + 1]]
            mine = np.array([s["span"] for s in found or () if s["tie"] == own[i]], np.int64)
            removed = runs = 0
            if len(mine):
                begin, end = span_runs(mine)
                keep = np.ones(len(text), bool)
                keep[ranges(begin, end - begin)] = False
                removed, runs = int((end - begin).sum()), len(begin)
                text = text[keep]
            out["n_bytes"].append(int(at[i + 1] - at[i]))
            out["n_removed"].append(removed)
            out["n_spans"].append(runs)
            out["kept"].append(text.tobytes())
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(out[f.name], f.type) for f in REMOVED if f.name != "doc_id")], schema=REMOVED)


def repeated_spans(docs: DataFrame, min_bytes: int = 50, with_row: bool = False) -> tuple[DataFrame, DataFrame]:
    """The texts dealt by document, on demand with the other columns as struct ``row``, and the removable spans (doc_id, tie, span) found in them.

    ``span`` holds the first byte times 2^16 plus the length. ``tie`` tells
    rows with one id but different texts apart.
    """
    buckets = text_buckets(docs)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        row_key("doc_id").alias("row_key"),
        F.hash("text").alias("tie"),
        *[F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")] * with_row,
    ).repartition("row_key")
    anchors = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda it: _anchors(it, min_bytes, buckets), "bucket int, anchors binary, docs binary, shared binary"
    )
    repeated = (
        anchors.groupBy("bucket")
        .applyInArrow(_repeated_anchors, "doc_id long, anchor long")
        .groupBy(F.col("doc_id").alias("row_key"))
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    fragments = (
        texts.join(repeated, "row_key")
        .select("doc_id", "tie", "text", "anchors")
        .mapInArrow(
            lambda it: _fragments(it, min_bytes, buckets),
            "bucket int, text binary, lengths binary, anchors binary, docs binary, counts binary, starts binary, ties binary",
        )
    )
    spans = fragments.groupBy("bucket").applyInArrow(lambda t: _repeats(t, min_bytes), "doc_id long, tie int, span long")
    return texts, spans


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the bytes ``kept``.

    Texts count as UTF-8 bytes, null as empty. Of a string of ``min_bytes``
    bytes that several documents hold, the one with the smallest id keeps its
    bytes; within one document, and between rows with the same id, nothing is
    removed. A row without an id keeps its text and removes none from others.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts, spans = repeated_spans(docs, min_bytes)
    by_doc = spans.groupBy(F.col("doc_id").alias("row_key")).agg(F.collect_list(F.struct("tie", "span")).alias("spans"))
    return (
        texts.join(by_doc, "row_key", "left")
        .select("doc_id", "tie", "text", "spans")
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def _cut_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans, which are narrowed to whole characters."""
    for batch in in_parts(batches):
        data, at = utf8(batch.column("text"))
        own, spans = batch.column("tie").to_pylist(), batch.column("spans").to_pylist()
        removed, kept = [], []
        for i, found in enumerate(spans):
            text = data[at[i] : at[i + 1]]
            mine = np.array([s["span"] for s in found or () if s["tie"] == own[i]], np.int64)
            size = len(text)
            if len(mine):
                begin, end = span_runs(mine)
                first = np.append(np.flatnonzero((text & 0xC0) != 0x80), size)
                begin = first[np.searchsorted(first, begin)]
                end = first[np.searchsorted(first, end, "right") - 1]
                keep = np.ones(size, bool)
                keep[ranges(begin, np.maximum(end - begin, 0))] = False
                text = text[keep]
            removed.append(size - len(text))
            kept.append(text.tobytes())
        text = pa.array(kept, pa.binary()).cast(pa.string())
        yield pa.record_batch({"row": batch.column("row"), "text": text, "n_removed": pa.array(removed, pa.int64())})


def without_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text`` as :func:`remove_repeats` does it, and ``n_removed`` bytes.

    Characters that a passage holds only in part stay. ``n_chars`` follows the text.
    """
    texts, spans = repeated_spans(docs, min_bytes, with_row=True)
    by_doc = spans.groupBy(F.col("doc_id").alias("row_key")).agg(F.collect_list(F.struct("tie", "span")).alias("spans"))
    rows = texts.join(by_doc, "row_key", "left").select("row", "tie", "text", "spans")
    cut = rows.mapInArrow(_cut_characters, f"row {rows.schema['row'].dataType.simpleString()}, text string, n_removed long")
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("long")
    return cut.select(*[columns[c].alias(c) for c in docs.columns], "n_removed")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 50-byte strings that earlier documents hold, as counts and a hash of what is kept."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
