"""Re-sent actions on the running stream, over several batches and a restart."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from riverbed.streaming.replays import DEDUP_REPLAYED_EVENTS_STREAM_SQL, dedup_replayed_events_stream
from tests.oracle import assert_same
from tests.streams import land, split_by_order

T0 = 1_800_000_000  # made-up epoch seconds
MILLIS = 1_800_000_000_000


def rows(*found):
    seq, item, ts = zip(*found)
    n = len(found)
    return pa.table({
        "seq": pa.array(seq, pa.int64()), "user_id": pa.array([None] * n, pa.int64()), "item_id": pa.array(item, pa.int64()),
        "category_id": pa.array([1] * n, pa.int32()), "behavior": pa.array(["pv"] * n), "ts_s": pa.array(ts, pa.int64()),
    })


def test_copies_go_across_batches_and_late_rows_apart(spark, scratch):
    base, root = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.makedirs(f"{base}/user_behavior.parquet")
    feeds = [
        rows((0, 1, T0), (1, 1, T0), (2, 2, None), (3, 3, MILLIS)),
        rows((4, 1, T0), (5, 2, None), (6, 4, T0 + 10_800), (7, 1, T0), (8, 5, T0 - 1)),
        rows((9, 4, T0 + 10_801), (10, 1, T0), (11, 3, MILLIS), (12, 2, None), (13, 4, T0 + 10_800)),
    ]
    for k, feed in enumerate(feeds):  # one run per file: each is a restart
        pq.write_table(feed, f"{base}/user_behavior.parquet/{k}.parquet")
        got = dedup_replayed_events_stream(spark, base, root)
    assert sorted(r.seq for r in got.collect()) == [0, 2, 3, 6, 9]
    late = spark.read.parquet(f"{root}/late")
    assert sorted(r.seq for r in late.collect()) == [8, 10]


def test_batches_change_nothing(spark, sf_tiny, odd_dir, scratch):
    for k, folder in enumerate((sf_tiny, odd_dir)):
        base = os.path.join(scratch, str(k))
        land(split_by_order(f"{folder}/user_behavior.parquet", f"{base}/staged", 3), f"{base}/user_behavior.parquet")
        assert assert_same(dedup_replayed_events_stream(spark, base, max_files_per_trigger=1), DEDUP_REPLAYED_EVENTS_STREAM_SQL, folder) > 0


def test_tasks_of_a_log_with_replays_follow_its_rows(spark):
    """More rows mean more tasks, not larger ones."""
    from riverbed.plans import behavior

    log = spark.range(600_000).selectExpr("id AS seq", "id % 50 AS user_id", "id AS item_id", "int(id % 3) AS category_id", "string(id % 2) AS behavior", "id AS ts_s")
    assert behavior.drop_replays(log).rdd.getNumPartitions() == 3
