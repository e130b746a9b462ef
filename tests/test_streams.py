"""Stream jobs equal their table forms, also when stopped and restarted."""

from __future__ import annotations

import os

from riverbed.streaming import hot_items as hot_stream
from tests.oracle import assert_same
from tests.streams import land, split_by_order


def test_hot_items_stream_one_batch_matches_sql(spark, sf_small, scratch):
    df = hot_stream.hot_items_stream(spark, sf_small, root=os.path.join(scratch, "out"))
    assert assert_same(df, hot_stream.HOT_ITEMS_STREAM_SQL, sf_small) > 0


def test_hot_items_stream_restart(spark, sf_small, scratch):
    staged = split_by_order(os.path.join(sf_small, "user_behavior.parquet"), os.path.join(scratch, "staged"), 6)
    base = os.path.join(scratch, "feed")
    watched = os.path.join(base, "user_behavior.parquet")
    root = os.path.join(scratch, "out")
    land(staged[:3], watched)
    q = hot_stream.start_hot_items_stream(
        spark.readStream.schema("seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts_s bigint")
        .option("maxFilesPerTrigger", 1).parquet(watched),
        root,
    )
    q.awaitTermination()
    land(staged[3:], watched)
    df = hot_stream.hot_items_stream(spark, base, root=root, max_files_per_trigger=1)
    assert assert_same(df, hot_stream.HOT_ITEMS_STREAM_SQL, sf_small) > 0


def _restart_run(spark, sf_dir, scratch, table, start, finish, pieces=5):
    staged = split_by_order(os.path.join(sf_dir, f"{table}.parquet"), os.path.join(scratch, "staged"), pieces)
    base = os.path.join(scratch, "feed")
    watched = os.path.join(base, f"{table}.parquet")
    root = os.path.join(scratch, "out")
    land(staged[:2], watched)
    from riverbed.sources.tables import SCHEMAS

    first = start(spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(watched), root)
    for q in first if isinstance(first, tuple) else (first,):
        q.awaitTermination()
    land(staged[2:], watched)
    return finish(spark, base, root=root, max_files_per_trigger=1)


def test_out_of_order_windows_stream_restart(spark, sf_small, scratch):
    from riverbed.plans import events
    from riverbed.streaming import events as ev_stream

    df = _restart_run(spark, sf_small, scratch, "event_lines", ev_stream.start_out_of_order_windows, ev_stream.out_of_order_windows)
    assert assert_same(df, events.OUT_OF_ORDER_WINDOWS_SQL, sf_small) > 0
    late = ev_stream.late_rows_side_output_stream(spark, os.path.join(scratch, "out"))
    assert assert_same(late, events.LATE_ROWS_SIDE_OUTPUT_SQL, sf_small) > 0


def test_event_log_ingest_restart(spark, sf_small, scratch):
    from riverbed.streaming import events as ev_stream

    df = _restart_run(spark, sf_small, scratch, "event_lines", ev_stream.start_event_log_ingest, ev_stream.event_log_ingest)
    assert assert_same(df, ev_stream.EVENT_LOG_INGEST_SQL, sf_small) > 0


def test_hot_items_stream_survives_a_crash_inside_a_batch(spark, sf_small, scratch, monkeypatch):
    """Fail a micro-batch after it wrote part of its snapshots; the restarted
    query retries that batch from the checkpoint without losing or doubling."""
    from riverbed.streaming import ordered

    staged = split_by_order(os.path.join(sf_small, "user_behavior.parquet"), os.path.join(scratch, "staged"), 4)
    base = os.path.join(scratch, "feed")
    watched = os.path.join(base, "user_behavior.parquet")
    root = os.path.join(scratch, "out")
    land(staged, watched)
    real_write = ordered.BatchSnapshots.write
    crashed = []

    def failing_write(self, name, batch_id, df):
        real_write(self, name, batch_id, df)
        if name == "emitted" and batch_id == 2 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("simulated loss in the middle of a batch")

    monkeypatch.setattr(ordered.BatchSnapshots, "write", failing_write)
    q = hot_stream.start_hot_items_stream(
        spark.readStream.schema("seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, ts_s bigint")
        .option("maxFilesPerTrigger", 1).parquet(watched),
        root,
    )
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert crashed == [2]
    monkeypatch.setattr(ordered.BatchSnapshots, "write", real_write)
    df = hot_stream.hot_items_stream(spark, base, root=root, max_files_per_trigger=1)
    assert assert_same(df, hot_stream.HOT_ITEMS_STREAM_SQL, sf_small) > 0


def test_tasks_of_a_batch_follow_its_rows(spark, sf_small):
    """More rows mean more tasks, not larger ones."""
    from riverbed.sources.tables import read_table

    log = read_table(spark, sf_small, "user_behavior")
    spans, _ = hot_stream.on_time_spans(log, None, 5_000_000)
    assert hot_stream.in_chunks(log, 5_000_000).rdd.getNumPartitions() == 20
    assert hot_stream.with_open(spans, None, 5_000_000).rdd.getNumPartitions() == 20
