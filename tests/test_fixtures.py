"""Small hand-made inputs (student records, events, word lines, key-value changes) with known results."""

from __future__ import annotations

import datetime as dt
import json
import os
import string

import pyarrow as pa
import pyarrow.parquet as pq

from riverbed.plans import check_ins, events, kv, students, text
from riverbed.streaming import events as event_streams

UTC = dt.timezone.utc
T0 = dt.datetime(2019, 12, 1, tzinfo=UTC)


def _write(base, name, columns: dict):
    os.makedirs(base, exist_ok=True)
    pq.write_table(pa.table(columns), os.path.join(base, f"{name}.parquet"))


def _student_lines(base, lines):
    _write(base, "student_lines", {"seq": pa.array(range(len(lines)), pa.int64()), "line": pa.array(lines)})


def _records_fixture():
    ages = list(range(21, 26)) * 2 + list(range(26, 31))
    return [f"{(n - 1) % 5 + 1} name{n} {ages[n - 1]} {string.ascii_lowercase[n - 1]}" for n in range(1, 16)]


def test_records_rolling_reduce_and_union(spark, scratch):
    _student_lines(scratch, _records_fixture())
    reduced = students.rolling_reduce(spark, scratch).collect()
    assert len(reduced) == 15
    last = {}
    for r in sorted(reduced, key=lambda r: r["seq"]):
        last[r["key"]] = (r["id_sum"], r["age"])
    assert [last[k] for k in range(1, 6)] == [(3, 68), (6, 71), (9, 74), (12, 77), (15, 80)]
    union = students.union_rolling_reduce(spark, scratch).collect()
    assert len(union) == 30
    final = {}
    for r in sorted(union, key=lambda r: (r["seq"], r["copy"])):
        final[r["id"]] = r["age"]
    assert [final[k] for k in range(1, 6)] == [136, 142, 148, 154, 160]
    assert students.filter_predicate(spark, scratch).count() == 6
    routes = students.select_routes(spark, scratch, out_path=os.path.join(scratch, "routes")).collect()
    assert sorted(r["route"] for r in routes).count("odd") == 9 and len(routes) == 15


def test_records_tokens(spark, scratch):
    _write(scratch, "text_lines", {
        "seq": pa.array(range(15), pa.int64()),
        "arrival_ts": pa.array([T0] * 15, pa.timestamp("us", tz="UTC")),
        "line": pa.array(_records_fixture()),
    })
    assert text.flatmap_tokens(spark, scratch).count() == 60


def test_min_against_min_by(spark, scratch):
    ages = [21] * 19
    ages[10], ages[18] = 20, 10
    lines = [f"1 name{20 - n} {ages[n - 1]} {string.ascii_lowercase[n - 1]}" for n in range(1, 20)]
    _student_lines(scratch, lines)
    by = [(r["name"], r["age"], r["address"]) for r in sorted(students.rolling_min_by_job(spark, scratch).collect(), key=lambda r: r["seq"])]
    plain = [(r["name"], r["age"], r["address"]) for r in sorted(students.rolling_min_job(spark, scratch).collect(), key=lambda r: r["seq"])]
    assert by == [("name19", 21, "a")] * 10 + [("name9", 20, "k")] * 8 + [("name1", 10, "s")]
    assert plain == [("name19", 21, "a")] * 10 + [("name19", 20, "a")] * 8 + [("name19", 10, "a")]


def test_out_of_order_events(spark, scratch):
    arrivals = [2, 3, 1, 7, 3, 5, 9, 6, 12, 17, 10, 16, 19, 11, 18]
    base_ms = 1575129600000
    lines = ["key,timestamp"] + [f"001,{base_ms + 1000 * s}" for s in arrivals]
    _write(scratch, "event_lines", {
        "seq": pa.array(range(len(lines)), pa.int64()),
        "arrival_ts": pa.array([T0] * len(lines), pa.timestamp("us", tz="UTC")),
        "line": pa.array(lines),
    })
    late = sorted((r["seq"], (r["ts_ms"] - base_ms) // 1000) for r in events.late_rows_side_output(spark, scratch, os.path.join(scratch, "late")).collect())
    assert [s for _, s in late] == [3, 10, 11] and late[0][0] == 5
    windows = {(r["window_start_ms"] - base_ms) // 1000: [(m - base_ms) // 1000 for m in r["members"]]
               for r in event_streams.out_of_order_windows(spark, scratch, root=os.path.join(scratch, "out")).collect()}
    assert windows == {0: [2, 3, 1], 4: [7, 5, 6], 8: [9], 12: [12], 16: [17, 16, 19, 18]}


def test_millisecond_sliding_windows(spark, scratch):
    values, keys, offsets = [], [], []
    t = 1569640890000
    for b in (384, 400, 417):
        for i in range(1, 18):
            values.append(json.dumps({"address": "x", "age": 20, "checkInTime": t + b + i, "id": i, "name": f"n{i}",
                                      "successTimeStamp": t + b + i}).encode())
    n = len(values)
    _write(scratch, "check_in_messages", {
        "key": pa.array([None] * n, pa.binary()), "value": pa.array(values, pa.binary()),
        "topic": pa.array(["student_check_in"] * n), "partition": pa.array([0] * n, pa.int32()),
        "offset": pa.array(range(n), pa.int64()), "timestamp": pa.array([T0] * n, pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * n, pa.int32()),
    })
    rows = check_ins.keyed_sliding_counts(spark, scratch).collect()
    assert len(rows) == 227 and sum(r["view_count"] for r in rows) == 510
    id1 = [r["view_count"] for r in sorted((r for r in rows if r["id"] == 1), key=lambda r: r["window_end_ms"])]
    ends = [r["window_end_ms"] - t for r in sorted((r for r in rows if r["id"] == 1), key=lambda r: r["window_end_ms"])]
    assert ends == list(range(390, 511, 10))
    assert id1 == [1, 1, 2, 3, 3, 3, 3, 3, 3, 3, 2, 2, 1]


def test_word_count_recorded(spark, scratch):
    lines = ["hello world", "test world", "test hello", "hello my world"]
    _write(scratch, "text_lines", {
        "seq": pa.array(range(4), pa.int64()), "arrival_ts": pa.array([T0] * 4, pa.timestamp("us", tz="UTC")),
        "line": pa.array(lines),
    })
    got = [(r["word"], r["count"]) for r in sorted(text.word_count_running_table(spark, scratch).collect(), key=lambda r: (r["seq"], r["pos"]))]
    assert got == [("hello", 1), ("world", 1), ("test", 1), ("world", 2), ("test", 2), ("hello", 2), ("hello", 3), ("my", 1), ("world", 3)]


def test_kv_sampling(spark, scratch):
    # Made-up change times: maxNumber set four times, one blank value, another key around it.
    sets = [(0, "other", 0, "x"), (1, "maxNumber", 2, "100"), (2, "maxNumber", 4, "200"), (3, "maxNumber", 5, " "),
            (4, "maxNumber", 7, "300"), (5, "maxNumber", 7, "400"), (6, "other", 9, None)]
    _write(scratch, "kv_changes", {
        "seq": pa.array([s for s, *_ in sets], pa.int64()), "key": pa.array([k for _, k, _, _ in sets]),
        "ts": pa.array([T0 + dt.timedelta(seconds=o, milliseconds=500 if o == 2 else 0) for _, _, o, _ in sets], pa.timestamp("us", tz="UTC")),
        "value": pa.array([v for *_, v in sets]),
    })
    got = [r["value"] for r in sorted(kv.kv_snapshot_sample(spark, scratch).collect(), key=lambda r: r["tick_ts"])]
    assert got == ["0", "0", "0", "100", "200", "0", "0", "400", "400", "400"]


def _brute_hot_items(rows, n=3):
    """Brute force: sliding hour windows every 5 minutes over valid 'pv' rows."""
    counts = {}
    for user, item, behavior, ts in rows:
        if None in (user, item, behavior, ts) or ts >= 100_000_000_000 or behavior != "pv":
            continue
        t = ts * 1000
        for end in range((t // 300_000 + 1) * 300_000, t + 3_600_000 + 1, 300_000):
            if end - 3_600_000 <= t < end:
                counts.setdefault(end, {}).setdefault(item, 0)
                counts[end][item] += 1
    out = set()
    for end, items in counts.items():
        ranked = sorted(items.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        out |= {(end, r, item, c) for r, (item, c) in enumerate(ranked)}
    return out


def test_hot_items_fixture(spark, scratch):
    from riverbed.plans import behavior

    base = 1_793_577_600  # made-up times: 2026-11-02 00:00 UTC, on every window boundary
    rows = [
        (1, 10, "pv", base), (2, 10, "pv", base + 1), (3, 20, "pv", base + 2), (4, 20, "pv", base + 3),
        (5, 30, "pv", base + 4), (6, 40, "pv", base + 5),            # tie at third place: 30 and 40 once each
        (7, 50, "buy", base + 6), (8, 50, "PV", base + 7), (9, 50, " pv", base + 8),  # not views
        (10, 60, "pv", base + 300),                                 # exactly on a 5-minute boundary
        (11, 70, "pv", None), (12, None, "pv", base + 9), (13, 80, "pv", base * 1000),  # invalid rows
        (14, 90, "cart", base + 3 * 3600),                          # a long stretch without views
        (15, 91, "pv", base + 5 * 3600),                            # a window with one viewed item
    ]
    _write(scratch, "user_behavior", {
        "seq": pa.array(range(len(rows)), pa.int64()), "user_id": pa.array([r[0] for r in rows], pa.int64()),
        "item_id": pa.array([r[1] for r in rows], pa.int64()), "category_id": pa.array([1] * len(rows), pa.int32()),
        "behavior": pa.array([r[2] for r in rows]), "ts_s": pa.array([r[3] for r in rows], pa.int64()),
    })
    got = {(r["window_end_ms"], r["rank"], r["item_id"], r["view_count"]) for r in behavior.hot_items(spark, scratch).collect()}
    expect = _brute_hot_items(rows)
    assert got == expect
    first = sorted(x for x in got if x[0] == (base + 300) * 1000)
    assert [x[2] for x in first] == [10, 20, 30]
    assert any(item == 91 for _, _, item, _ in got)
