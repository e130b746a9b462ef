"""Upsert, text and topic streams equal their table forms, also across a restart."""

from __future__ import annotations

import json
import os
from collections import Counter

import duckdb

from riverbed.plans import check_ins, kv, text
from riverbed.sources.tables import SCHEMAS
from riverbed.streaming import messages, text as text_streams, upserts
from tests.oracle import assert_same
from tests.streams import land, split_by_order


def restart_run(spark, sf_dir, scratch, table, start, finish, order="seq", pieces=5):
    staged = split_by_order(os.path.join(sf_dir, f"{table}.parquet"), os.path.join(scratch, "staged"), pieces, order)
    base = os.path.join(scratch, "feed")
    watched = os.path.join(base, f"{table}.parquet")
    root = os.path.join(scratch, "out")
    land(staged[:2], watched)
    start(spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(watched), root).awaitTermination()
    land(staged[2:], watched)
    return finish(spark, base, root=root, max_files_per_trigger=1)


def test_kv_current_state_stream(spark, sf_small, scratch):
    df = restart_run(spark, sf_small, scratch, "kv_changes", upserts.start_kv_current_state, upserts.kv_current_state)
    assert assert_same(df, kv.KV_CURRENT_STATE_SQL, sf_small) > 0


def test_kv_current_state_any_batch_order(spark, sf_small, scratch):
    """Feeding the log newest first ends in the same table."""
    df = restart_run(
        spark, sf_small, scratch, "kv_changes", upserts.start_kv_current_state, upserts.kv_current_state, order="ts"
    )
    assert assert_same(df, kv.KV_CURRENT_STATE_SQL, sf_small) > 0


def test_student_latest_upsert_stream(spark, sf_small, scratch):
    df = restart_run(
        spark, sf_small, scratch, "check_in_messages", upserts.start_student_latest, upserts.student_latest_upsert, order="offset"
    )
    assert assert_same(df, check_ins.STUDENT_LATEST_UPSERT_SQL, sf_small) > 0


def test_word_count_running_stream(spark, sf_small, scratch):
    df = restart_run(spark, sf_small, scratch, "text_lines", text_streams.start_word_count_running, text_streams.word_count_running)
    assert assert_same(df, text.WORD_COUNT_RUNNING_SQL, sf_small) > 0


def test_sliding_window_arrival_stream(spark, sf_small, scratch):
    df = restart_run(spark, sf_small, scratch, "text_lines", text_streams.start_sliding_window_arrival, text_streams.sliding_window_arrival)
    assert assert_same(df, text.SLIDING_WINDOW_ARRIVAL_SQL, sf_small) > 0


def test_word_count_sliding_stream(spark, sf_small, scratch):
    df = restart_run(spark, sf_small, scratch, "text_lines", text_streams.start_word_count_sliding, text_streams.word_count_sliding)
    assert assert_same(df, text.WORD_COUNT_SLIDING_SQL, sf_small) > 0


def test_messages_to_database_stream(spark, sf_small, scratch):
    df = restart_run(
        spark, sf_small, scratch, "check_in_messages", messages.start_messages_to_database, messages.messages_to_database, order="offset"
    )
    assert assert_same(df, messages.MESSAGES_TO_DATABASE_SQL, sf_small) > 0
    ids = [r["row_id"] for r in df.collect()]
    assert len(ids) == len(set(ids))


def test_source_topic_stream(spark, sf_small, scratch):
    df = restart_run(spark, sf_small, scratch, "check_in_messages", messages.start_topic_landing, messages.source_topic, order="offset")
    got = {(r["partition"], r["offset"]): (r["value_text"], r["key_text"]) for r in df.collect()}
    src = duckdb.sql(f'''SELECT "partition", "offset", value, key FROM '{sf_small}/check_in_messages.parquet' ''').fetchall()
    assert len(got) == len(src) == df.count()
    for p, o, value, key in src:
        want_v = None if value is None else bytes(value).decode("utf-8", "replace")
        want_k = None if key is None else bytes(key).decode("utf-8", "replace")
        assert got[(p, o)] == (want_v, want_k)


def test_sink_jdbc_batch_loads_every_record(spark, sf_small, scratch):
    df = messages.sink_jdbc_batch(spark, sf_small, root=os.path.join(scratch, "t"))
    assert assert_same(df, messages.SINK_JDBC_BATCH_SQL, sf_small) > 0


def test_sink_text_lines_round_trip(spark, sf_small, scratch):
    df = text_streams.sink_text_lines(spark, sf_small, os.path.join(scratch, "lines"))
    got = Counter(r["line"] for r in df.collect())
    rows = duckdb.sql(f"SELECT word, count FROM ({text.WORD_COUNT_RUNNING_SQL.replace('text_lines', chr(39) + sf_small + '/text_lines.parquet' + chr(39))})").fetchall()
    assert got == Counter(f"{w} : {c}" for w, c in rows)


def test_sink_topic_json_round_trip(spark, sf_small, scratch):
    from riverbed.plans import behavior

    df = behavior.sink_topic_json(spark, sf_small, folder=os.path.join(scratch, "topics"))
    got = Counter()
    for r in df.collect():
        assert r["key"] is None
        obj = json.loads(r["value"])
        assert list(obj) == [k for k in ("userId", "itemId", "categoryId", "behavior", "timestamp") if k in obj]
        got[tuple(obj.get(k) for k in ("userId", "itemId", "categoryId", "behavior", "timestamp"))] += 1
    src = duckdb.sql(f"SELECT user_id, item_id, category_id, behavior, ts_s FROM '{sf_small}/user_behavior.parquet'").fetchall()
    assert got == Counter(tuple(r) for r in src)


def test_multi_input_windows_wait_for_slower_feed(spark, scratch):
    """A far-ahead sensor feed cannot close a window the lagging behaviour feed still holds open."""
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from riverbed.streaming.multi_input import start_multi_input_windows

    t0 = 1_800_000_000  # made-up epoch seconds, on a minute boundary
    sensor_dir, behavior_dir, root = (os.path.join(scratch, n) for n in ("sensor", "behavior", "out"))
    os.makedirs(sensor_dir)
    os.makedirs(behavior_dir)
    utc = dt.timezone.utc

    def sensor(name, rows):
        pq.write_table(pa.table({
            "seq": pa.array([s for s, _ in rows], pa.int64()),
            "arrival_ts": pa.array([dt.datetime.fromtimestamp(t0, utc)] * len(rows), pa.timestamp("us", tz="UTC")),
            "line": pa.array([f"s1,{(t0 + off) * 1000}" for _, off in rows]),
        }), os.path.join(sensor_dir, name))

    def behavior(name, rows):
        pq.write_table(pa.table({
            "seq": pa.array([s for s, _ in rows], pa.int64()), "user_id": pa.array([1] * len(rows), pa.int64()),
            "item_id": pa.array([2] * len(rows), pa.int64()), "category_id": pa.array([3] * len(rows), pa.int32()),
            "behavior": pa.array(["pv"] * len(rows)), "ts_s": pa.array([t0 + off for _, off in rows], pa.int64()),
        }), os.path.join(behavior_dir, name))

    def run():
        s = spark.readStream.schema(SCHEMAS["event_lines"]).parquet(sensor_dir)
        b = spark.readStream.schema(SCHEMAS["user_behavior"]).parquet(behavior_dir)
        start_multi_input_windows(s, b, root).awaitTermination()
        path = os.path.join(root, "windows")
        if not os.path.exists(path):
            return set()
        return {(r["feed"], int(r["window_start"].timestamp()), r["n"]) for r in spark.read.parquet(path).collect()}

    sensor("a.parquet", [(0, 10), (1, 1800)])
    behavior("a.parquet", [(0, 20)])
    assert run() == set()
    # After a restart every feed must report again before the watermark moves.
    sensor("b.parquet", [(2, 1900)])
    behavior("b.parquet", [(1, 600)])
    assert run() == {("sensor", t0, 1), ("behavior", t0, 1)}


def test_session_stream_emits_table_sessions(spark, sf_small, scratch):
    """Every session the stream closed equals a table session, and every table
    session that ended before the final watermark was closed."""
    from riverbed.plans import behavior
    from riverbed.streaming.sessions import start_sessions

    staged = split_by_order(os.path.join(sf_small, "user_behavior.parquet"), os.path.join(scratch, "staged"), 4)
    watched = os.path.join(scratch, "feed")
    root = os.path.join(scratch, "out")
    land(staged, watched)
    stream = spark.readStream.schema(SCHEMAS["user_behavior"]).option("maxFilesPerTrigger", 1).parquet(watched)
    q = start_sessions(stream, root)
    q.awaitTermination()
    watermark = q.lastProgress["eventTime"]["watermark"]
    import datetime as dt

    wm_ms = int(dt.datetime.fromisoformat(watermark.replace("Z", "+00:00")).timestamp() * 1000)
    got = {(r["user_id"], r["session_start_ms"]): (r["session_end_ms"], r["n"]) for r in spark.read.parquet(os.path.join(root, "sessions")).collect()}
    table = {(r["user_id"], r["session_start_ms"]): (r["session_end_ms"], r["n"]) for r in behavior.session_window(spark, sf_small).collect()}
    assert got
    for k, v in got.items():
        assert table[k] == v
    for k, (end, _) in table.items():
        if end < wm_ms:
            assert k in got


def test_sinks_match_sql(spark, sf_small, scratch):
    from riverbed.plans import behavior

    assert assert_same(text_streams.sink_text_lines(spark, sf_small, os.path.join(scratch, "l")), text_streams.SINK_TEXT_LINES_SQL, sf_small) > 0
    df = behavior.sink_topic_json(spark, sf_small, folder=os.path.join(scratch, "t"))
    assert assert_same(df, behavior.SINK_TOPIC_JSON_SQL, sf_small) > 0


def test_rolling_streams_equal_tables(spark, sf_small, scratch):
    """Running sum and running min-by per id, fed in micro-batches with a restart."""
    from pyspark.sql import functions as F

    from riverbed.operators.running import Running
    from riverbed.plans import students
    from riverbed.streaming.running import running_stream_rows, start_running_stream

    def prepare(batch):
        return students.parse_students(batch).where(F.col("id").isNotNull() & F.col("age").isNotNull())

    specs = [
        Running("age_sum", "sum", F.col("age").cast("bigint")),
        Running("best", "min", F.struct("age", "seq", "name", "address")),
    ]

    def start(stream, root):
        return start_running_stream(stream, root, specs, ["seq"], ["id"], prepare)

    def finish(spark, base, root, max_files_per_trigger):
        from riverbed.sources.tables import read_table_stream
        from riverbed.streaming.ordered import run_to_end

        run_to_end(start(read_table_stream(spark, base, "student_lines", max_files_per_trigger), root))
        return running_stream_rows(spark, root)

    rows = restart_run(spark, sf_small, scratch, "student_lines", start, finish)
    sums = rows.select("seq", "id", "age", "age_sum")
    assert assert_same(sums, students.ROLLING_SUM_SQL, sf_small) > 0
    best = rows.select("seq", "id", F.col("best.seq").alias("from_seq"), F.col("best.name").alias("name"),
                       F.col("best.age").alias("age"), F.col("best.address").alias("address"))
    assert assert_same(best, students.ROLLING_MIN_BY_SQL, sf_small) > 0


def test_count_window_streams_equal_tables(spark, sf_small, scratch):
    from pyspark.sql import functions as F

    from riverbed.plans import events
    from riverbed.sources.tables import read_table_stream
    from riverbed.streaming.ordered import run_to_end
    from riverbed.streaming.running import emitted_count_windows, start_count_windows

    for size, slide, sql, cols in (
        (100, 100, events.COUNT_WINDOW_TUMBLING_SQL,
         [F.col("key"), F.col("fire").alias("window_index"), "first_seq", "last_seq", "min_ms", "max_ms"]),
        (100, 5, events.COUNT_WINDOW_SLIDING_SQL, [F.col("key"), F.col("fire").alias("k"), "n", "min_ms", "max_ms"]),
    ):
        sub = os.path.join(scratch, f"w{slide}")

        def start(stream, root):
            return start_count_windows(stream, root, size, slide, events.decode_events)

        def finish(spark, base, root, max_files_per_trigger):
            run_to_end(start(read_table_stream(spark, base, "event_lines", max_files_per_trigger), root))
            return emitted_count_windows(spark, root)

        got = restart_run(spark, sf_small, sub, "event_lines", start, finish).select(*cols)
        assert assert_same(got, sql, sf_small) > 0


def test_collect_list_window_streams_equal_tables(spark, sf_small, scratch):
    """Every window the streams closed equals the table form; only windows
    still open at the end of the input are missing."""
    from riverbed.plans import check_ins, events
    from riverbed.sources.tables import read_table_stream
    from riverbed.streaming.windows import start_append, window_all_rows_stream, window_keep_last_stream

    for name, fn, table, batch_fn, key in (
        ("rows", window_all_rows_stream, "check_in_messages", check_ins.window_all_rows, ("partition", "offset")),
        ("keep", window_keep_last_stream, "event_lines", events.window_keep_last, ("key", "window_start_ms")),
    ):
        start_append(fn(read_table_stream(spark, sf_small, table, 1)), scratch, name).awaitTermination()
        got = {tuple(r[k] for k in key): tuple(r) for r in spark.read.parquet(os.path.join(scratch, name)).collect()}
        want = {tuple(r[k] for k in key): tuple(r) for r in batch_fn(spark, sf_small).collect()}
        assert got and len(got) >= 0.95 * len(want)
        for k, v in got.items():
            assert want[k] == v


def test_shared_control_state_stream_equals_table(spark, sf_small, scratch):
    """Every behaviour row the two-stream join answered has the table's control
    value; rows within the watermark delay of the end may still be waiting."""
    from riverbed.plans import behavior
    from riverbed.sources.tables import read_table_stream
    from riverbed.streaming.shared_state import shared_control_values
    from riverbed.streaming.windows import start_append

    joined = shared_control_values(read_table_stream(spark, sf_small, "user_behavior", 1), read_table_stream(spark, sf_small, "kv_changes", 1))
    start_append(joined, scratch, "joined").awaitTermination()
    got = {r["seq"]: (r["category_id"], r["control_value"]) for r in spark.read.parquet(os.path.join(scratch, "joined")).collect()}
    want = {r["seq"]: (r["category_id"], r["control_value"]) for r in behavior.connect_shared_state(spark, sf_small).collect()}
    assert len(got) >= 0.9 * len(want)
    assert any(v[1] is not None for v in got.values())
    for seq, v in got.items():
        assert want[seq] == v


def test_assigned_windows_stream_equals_table(spark, sf_small, scratch):
    """Every day and peak window the stream closed equals the table form."""
    from riverbed.plans import behavior
    from riverbed.sources.tables import read_table_stream
    from riverbed.streaming.windows import assigned_window_buys, start_append

    start_append(assigned_window_buys(read_table_stream(spark, sf_small, "user_behavior", 1)), scratch, "aw").awaitTermination()
    got = {(r["window_name"], r["window_start_ms"]): (r["buys"], r["buyers"]) for r in spark.read.parquet(os.path.join(scratch, "aw")).collect()}
    want = {(r["window_name"], int(r["window_start"].timestamp() * 1000)): (r["buys"], r["buyers"])
            for r in behavior.custom_window_assign(spark, sf_small).collect()}
    assert got and len(got) >= len(want) - 2
    for k, v in got.items():
        assert want[k] == v


def test_grace_stream_keeps_everything_within_one_batch(spark, sf_small, scratch):
    """Spark's watermark moves only between micro-batches: in one batch no row
    is late, so every window counts all its decoded rows."""
    from riverbed.plans import events
    from riverbed.sources.tables import read_table_stream
    from riverbed.streaming.upserts import current_table, start_upsert
    from riverbed.streaming.windows import late_rows_allowed_stream

    start_upsert(late_rows_allowed_stream(read_table_stream(spark, sf_small, "event_lines")), scratch, "table", ["key", "window_start_ms"]).awaitTermination()
    got = {(r["key"], r["window_start_ms"]): r["n"] for r in current_table(spark, scratch, "table").collect()}
    want = {(r["key"], r["window_start_ms"]): r["n"] for r in events.tumbling_window(spark, sf_small).collect()}
    assert got == want


def test_kv_sampler_stream_equals_table(spark, sf_small, scratch):
    from riverbed.plans import kv
    from riverbed.sources.tables import read_table_stream
    from riverbed.streaming.kv_sampler import sampled_ticks, start_kv_sampler
    from riverbed.streaming.ordered import run_to_end

    def finish(spark, base, root, max_files_per_trigger):
        run_to_end(start_kv_sampler(read_table_stream(spark, base, "kv_changes", max_files_per_trigger), root))
        return sampled_ticks(spark, root)

    df = restart_run(spark, sf_small, scratch, "kv_changes", start_kv_sampler, finish)
    ticks = [r["tick_ts"] for r in df.collect()]
    assert len(ticks) == len(set(ticks))
    assert assert_same(df, kv.KV_SNAPSHOT_SAMPLE_SQL, sf_small) > 0


def test_watermarked_window_streams_equal_tables(spark, sf_small, scratch):
    """Every window these streams closed equals the table form's row."""
    from riverbed.plans import events, text
    from riverbed.sources.tables import read_table_stream
    from riverbed.streaming import windows as w

    cases = (
        ("aggs", w.window_builtin_aggs_stream, "event_lines", events.window_builtin_aggs, ("key", "window_start")),
        ("fold", w.window_fold_stream, "event_lines", events.window_fold, ("key", "window_start")),
        ("sorted", w.window_sorted_events_stream, "event_lines", events.window_sorted_events, ("key", "window_start_ms")),
        ("reduce", w.window_reduce_stream, "text_lines", text.window_reduce, ("word", "window_start")),
    )
    for name, fn, table, batch_fn, key in cases:
        w.start_append(fn(read_table_stream(spark, sf_small, table, 1)), scratch, name).awaitTermination()
        got = {tuple(r[k] for k in key): tuple(r) for r in spark.read.parquet(os.path.join(scratch, name)).collect()}
        want = {tuple(r[k] for k in key): tuple(r) for r in batch_fn(spark, sf_small).collect()}
        assert len(got) >= 0.9 * len(want), name
        for k, v in got.items():
            assert want[k] == v, name


def test_tasks_of_landed_words_follow_the_lines(spark, sf_small, scratch, monkeypatch):
    """More lines mean more tasks, not larger ones."""
    import glob

    from riverbed.sources.tables import read_table_stream
    from riverbed.streaming import text as text_streams

    monkeypatch.setattr(text_streams, "LINES_PER_TASK", 100)
    query = text_streams.start_word_count_sliding(read_table_stream(spark, sf_small, "text_lines"), f"{scratch}/out")
    query.awaitTermination()
    assert query.exception() is None and len(glob.glob(f"{scratch}/out/seconds/batch=0/part-*")) > 20
