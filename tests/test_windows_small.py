"""Window jobs on small made-up feeds where every rule fires."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from riverbed.plans import events


def _event_lines(folder, lines):
    """Made-up sensor lines: (seq, line)."""
    os.makedirs(folder, exist_ok=True)
    t = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    pq.write_table(pa.table({
        "seq": pa.array([s for s, _ in lines], pa.int64()),
        "arrival_ts": pa.array([t] * len(lines), pa.timestamp("us", tz="UTC")),
        "line": pa.array([l for _, l in lines]),
    }), os.path.join(folder, "event_lines.parquet"))


def _brute_early(rows, every, mode):
    out = {}
    groups = {}
    for seq, key, ts in sorted(rows):
        groups.setdefault((key, ts // 60000 * 60000), []).append(ts)
    for (key, ws), tss in groups.items():
        for k in range(every, len(tss) + 1, every):
            part = tss[:k] if mode == "accumulate" else tss[k - every:k]
            out[(key, ws, k // every)] = (k if mode == "accumulate" else every, max(part))
    return out


def test_window_early_results_both_modes(spark, scratch):
    base = 1_793_577_600_000
    rows = [(i, "a" if i % 3 else "b", base + (i * 7919) % 50_000) for i in range(1, 64)]
    rows += [(100 + i, "a", base + 60_000 + i) for i in range(12)]
    _event_lines(scratch, [(s, f"{k},{t}") for s, k, t in rows])
    for mode in ("accumulate", "purge"):
        got = {(r["key"], r["window_start_ms"], r["fire_index"]): (r["n"], r["max_ms"])
               for r in events.window_early_results(spark, scratch, mode=mode).collect()}
        assert got == _brute_early(rows, 10, mode)


def test_count_windows_against_brute_force(spark, scratch):
    base = 1_793_577_600_000
    rows = [(i, "k%d" % (i % 2), base + (i * 104729) % 900_000) for i in range(1, 331)]
    _event_lines(scratch, [(s, f"{k},{t}") for s, k, t in rows] + [(1000, ""), (1001, "key,timestamp")])
    per_key = {}
    for seq, key, ts in sorted(rows):
        per_key.setdefault(key, []).append((seq, ts))
    tumbling = {}
    sliding = {}
    for key, rs in per_key.items():
        for g in range(len(rs) // 100):
            chunk = rs[g * 100:(g + 1) * 100]
            tumbling[(key, g)] = (chunk[0][0], chunk[-1][0], min(t for _, t in chunk), max(t for _, t in chunk))
        for k in range(5, len(rs) + 1, 5):
            last = rs[max(0, k - 100):k]
            sliding[(key, k)] = (len(last), min(t for _, t in last), max(t for _, t in last))
    got_t = {(r["key"], r["window_index"]): (r["first_seq"], r["last_seq"], r["min_ms"], r["max_ms"])
             for r in events.count_window_tumbling(spark, scratch).collect()}
    got_s = {(r["key"], r["k"]): (r["n"], r["min_ms"], r["max_ms"]) for r in events.count_window_sliding(spark, scratch).collect()}
    assert got_t == tumbling
    assert got_s == sliding


def test_arrival_stamp_default_clock_is_read_time(spark, sf_tiny):
    before = dt.datetime.now(dt.timezone.utc)
    rows = events.arrival_time_stamp(spark, sf_tiny).collect()
    after = dt.datetime.now(dt.timezone.utc)
    stamps = {r["stamp_ts"] for r in rows}
    assert len(stamps) == 1
    (stamp,) = stamps
    stamp = stamp.replace(tzinfo=dt.timezone.utc) if stamp.tzinfo is None else stamp
    assert before - dt.timedelta(seconds=1) <= stamp <= after + dt.timedelta(seconds=1)


def test_early_results_stream_both_modes(spark, scratch):
    """The stream form, fed in two micro-batches, equals brute force in both modes."""
    from riverbed.streaming.ordered import run_to_end
    from riverbed.streaming.running import early_results_stream, start_early_results

    base = 1_793_577_600_000
    rows = [(i, "a" if i % 3 else "b", base + (i * 7919) % 50_000) for i in range(1, 64)]
    rows += [(100 + i, "a", base + 60_000 + i) for i in range(12)]
    feed = os.path.join(scratch, "feed")
    t = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    os.makedirs(feed)
    half = len(rows) // 2
    for n, part in enumerate((rows[:half], rows[half:])):
        pq.write_table(pa.table({
            "seq": pa.array([s for s, _, _ in part], pa.int64()),
            "arrival_ts": pa.array([t] * len(part), pa.timestamp("us", tz="UTC")),
            "line": pa.array([f"{k},{ts}" for _, k, ts in part]),
        }), os.path.join(feed, f"part-{n}.parquet"))
        os.utime(os.path.join(feed, f"part-{n}.parquet"), (1_700_000_000 + n, 1_700_000_000 + n))
    from riverbed.sources.tables import SCHEMAS

    root = os.path.join(scratch, "out")
    run_to_end(start_early_results(spark.readStream.schema(SCHEMAS["event_lines"]).option("maxFilesPerTrigger", 1).parquet(feed), root))
    for mode in ("accumulate", "purge"):
        got = {(r["key"], r["window_start_ms"], r["fire_index"]): (r["n"], r["max_ms"])
               for r in early_results_stream(spark, root, mode=mode).collect()}
        assert got == _brute_early(rows, 10, mode)


def test_tasks_of_word_windows_follow_the_lines(spark, monkeypatch):
    """More rows mean more tasks, not larger ones."""
    from riverbed.plans import text

    monkeypatch.setattr(text, "LINES_PER_TASK", 10)
    lines = spark.range(300).selectExpr("id AS seq", "timestamp_seconds(id) AS arrival_ts", "concat('made up ', id) AS line")
    counts = text.sliding_word_counts(lines, "words")
    assert counts.rdd.getNumPartitions() == 30
    assert counts.where("word = 'up'").count() == 304 and counts.agg({"count": "sum"}).first()[0] == 5 * 900
