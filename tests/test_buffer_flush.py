"""The keyed window buffer releases each window once, at its deadline."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from riverbed.sources.tables import SCHEMAS
from riverbed.streaming.buffer_flush import start_buffer_flush

def _brute(views, upto_ms):
    """Windows (60 min every 5 min) whose deadline end + 1 ms the watermark passed."""
    out = {}
    for item, t in views:
        first = (t // 300_000 + 1) * 300_000
        for end in range(first, first + 3_600_000, 300_000):
            out.setdefault(end, []).append(item)
    released = {}
    for end, items in out.items():
        if end + 1 <= upto_ms:
            counts = {}
            for i in items:
                counts[i] = counts.get(i, 0) + 1
            top = [i for i, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]]
            released[end] = (len(counts), len(items), top)
    return released


def test_windows_released_once_at_deadline(spark, scratch):
    t0 = 1_799_999_700  # made-up epoch seconds on a 5-minute boundary
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    os.makedirs(feed)

    def write(name, rows):
        pq.write_table(pa.table({
            "seq": pa.array([r[0] for r in rows], pa.int64()), "user_id": pa.array([1] * len(rows), pa.int64()),
            "item_id": pa.array([r[1] for r in rows], pa.int64()), "category_id": pa.array([1] * len(rows), pa.int32()),
            "behavior": pa.array([r[3] for r in rows]), "ts_s": pa.array([t0 + r[2] for r in rows], pa.int64()),
        }), os.path.join(feed, name))

    first = [(0, 5, 10, "pv"), (1, 5, 20, "pv"), (2, 7, 30, "pv"), (3, 8, 35, "buy"), (4, 9, 400, "pv"), (5, 6, 401, "pv"), (6, 6, 402, "pv")]
    second = [(7, 9, 4000, "pv")]

    def run():
        start_buffer_flush(spark.readStream.schema(SCHEMAS["user_behavior"]).parquet(feed), root).awaitTermination()
        rows = spark.read.parquet(os.path.join(root, "released")).collect()
        ends = [r["window_end_ms"] for r in rows]
        assert len(ends) == len(set(ends)), "a window was released twice"
        return {r["window_end_ms"]: (r["n_items"], r["total_views"], list(r["top_items"])) for r in rows}

    write("a.parquet", first)
    views = [(i, (t0 + t) * 1000) for _, i, t, b in first if b == "pv"]
    assert run() == _brute(views, (t0 + 402) * 1000 - 1)
    write("b.parquet", second)
    views += [(i, (t0 + t) * 1000) for _, i, t, b in second]
    assert run() == _brute(views, (t0 + 4000) * 1000 - 1)


def test_stream_release_matches_table_counts(spark, sf_small):
    """On the whole log (one micro-batch) every released window equals the table form."""
    from riverbed.plans import behavior
    from riverbed.streaming.buffer_flush import keyed_buffer_flush_stream

    got = {r["window_end_ms"]: (r["n_items"], r["total_views"], list(r["top_items"])) for r in keyed_buffer_flush_stream(spark, sf_small).collect()}
    table = {r["window_end_ms"]: (r["n_items"], r["total_views"], list(r["top_items"])) for r in behavior.keyed_buffer_flush(spark, sf_small).collect()}
    assert got and set(got) <= set(table)
    assert len(table) - len(got) <= 12
    for end, v in got.items():
        assert table[end] == v


def test_buffer_is_not_kept_row_by_row(spark, sf_small, scratch):
    """A row of streaming state per window and item made the job many times slower than its input grew."""
    from riverbed.sources.tables import read_table_stream

    query = start_buffer_flush(read_table_stream(spark, sf_small, "user_behavior"), os.path.join(scratch, "out"))
    query.awaitTermination()
    assert query.exception() is None and query.lastProgress["stateOperators"] == []


def test_views_after_a_release_count_only_in_open_windows(spark, scratch):
    from riverbed.streaming.buffer_flush import hold_and_release
    from riverbed.streaming.ordered import BatchSnapshots

    snaps = BatchSnapshots(spark, os.path.join(scratch, "out"))
    handle, t0 = hold_and_release(snaps), 1_799_999_700
    batches = [[(0, 5, 10), (1, 6, 4_000)], [(2, 5, 20), (3, 7, 3_900), (4, 7, 20_000)]]
    for number, rows in enumerate(batches):
        log = [(seq, 1, item, 1, "pv", t0 + t) for seq, item, t in rows]
        handle(spark.createDataFrame(log, SCHEMAS["user_behavior"]), number)
    got = {(r.window_end_ms // 1000 - t0): (r.n_items, r.total_views, list(r.top_items)) for r in snaps.read_all("released").collect()}
    late = {end: (1, 1, [5]) for end in range(300, 3_601, 300)}
    # The view at 20 s came after all its windows; that at 3,900 s is in time for all of its own.
    assert got == late | {end: (2, 2, [6, 7]) for end in range(4_200, 7_501, 300)}
