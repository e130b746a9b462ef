"""Single odd rows must neither abort a job nor land in a wrong window. All rows are made up for the test."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riverbed.functions.records import check_in_columns, event_line_columns
from riverbed.functions.timing import floor_to, render_ms, slot_of, utc_date
from riverbed.plans import behavior, events, shopping
from riverbed.sources.csv import read_csv_typed
from riverbed.sources.tables import SCHEMAS
from riverbed.streaming import text
from riverbed.streaming.ordered import BatchSnapshots


def test_line_ends_are_no_digits(spark):
    rows = spark.createDataFrame([("a,123",), ("a,123\r",), ("a,123\n",), ("a,-5",)], "line string")
    assert [r.ts_ms for r in rows.select(*event_line_columns()).collect()] == [123, None, None, -5]


def test_check_in_times_out_of_range(spark):
    payloads = ['{"id":"12\\n","checkInTime":1793603491000000000}', '{"id":"12","checkInTime":9223372036854775807}']
    rows = spark.createDataFrame([(p.encode(),) for p in payloads], "value binary").select(*check_in_columns()).collect()
    assert [(r.valid, r.id) for r in rows] == [(True, 0), (True, 12)] and rows[1].check_in_time is None


def test_windows_of_large_and_negative_times(spark):
    times = [1793603491000003999, -1, 3999, 4000]
    ms = F.col("ms")
    rows = spark.createDataFrame([(t,) for t in times], "ms bigint").select(floor_to(ms, 4000), slot_of(ms, 4000), utc_date(ms), render_ms(ms)).collect()
    assert [r[0] for r in rows] == [t - t % 4000 for t in times]
    assert [r[1] for r in rows] == [t // 4000 for t in times]
    assert rows[0][2] is None and str(rows[1][2]) == "1969-12-31" and rows[3][3] == "1970-01-01 00:00:04.000"


def test_csv_lines_are_good_or_rejected(spark, scratch):
    lines = ["1,2,3,pv,4", "", "1,2,3, pv ,", "1,x,3,pv,4", " 1,2,3,pv,4", "1,2", ""]
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    good = read_csv_typed(spark, f"{scratch}/in", quarantine_path=f"{scratch}/bad").collect()
    assert [tuple(r) for r in good] == [(1, 2, 3, "pv", 4), (1, 2, 3, " pv ", None)]
    assert spark.read.text(f"{scratch}/bad").count() == len(lines) - len(good)


def test_a_batch_cut_off_before_its_marker_is_replaced(spark, scratch):
    snaps = BatchSnapshots(spark, scratch)
    rows = spark.range(10)
    snaps.write("part", 0, rows)
    rows.write.parquet(snaps.path("part", 1))
    os.remove(f"{snaps.path('part', 1)}/_SUCCESS")
    assert snaps.read_all("part").count() == 10
    snaps.write("part", 1, rows)
    assert snaps.read_all("part").count() == 20


def _odd_actions(spark, folder):
    times = [1793577600, 1793577601, 1793577600 * 10**9, 1793577600 * 1000, -(10**16), -(2**63), 2**63 - 1, None]
    rows = [(k, 1 + k % 2, 7, 3, b, t) for k, (b, t) in enumerate((b, t) for b in ("pv", "cart", "buy") for t in times)]
    spark.createDataFrame(rows, SCHEMAS["user_behavior"]).write.parquet(f"{folder}/user_behavior.parquet")
    changes = [(0, "category:3", datetime(2026, 11, 1), "on")]
    spark.createDataFrame(changes, "seq bigint, key string, ts timestamp, value string").write.parquet(f"{folder}/kv_changes.parquet")


@pytest.mark.parametrize(
    "job",
    [getattr(behavior, name) for name in (
        "hot_items hot_items_report keyed_buffer_flush window_count window_top_n sliding_window category_hot_items session_window "
        "session_window_dynamic user_session_summary behavior_funnel_windows custom_window_assign window_join_job window_cogroup_job "
        "event_time_ascending connect_shared_state behavior_log_ingest distinct_users_per_item_approx heavy_hitter_items_approx"
    ).split()] + [shopping.next_viewed_items, shopping.cart_outcomes, shopping.user_retention_cohorts, shopping.view_drop_alerts],
    ids=lambda job: job.__name__,
)
def test_a_damaged_time_stops_no_behaviour_job(spark, scratch, job):
    _odd_actions(spark, scratch)
    job(spark, scratch).write.format("noop").mode("overwrite").save()


def test_order_is_checked_with_times_beyond_timestamps(spark, scratch):
    rows = [(0, 5), (1, 1793577600 * 10**9), (2, 9), (3, -(10**16))]
    log = spark.createDataFrame([(s, 1, 1, 1, "pv", t) for s, t in rows], SCHEMAS["user_behavior"])
    log.write.parquet(f"{scratch}/user_behavior.parquet")
    got = behavior.event_time_ascending(spark, scratch).orderBy("seq").collect()
    assert [r.violation for r in got] == [False, False, True, True]
    assert [r.max_before_ms for r in got] == [None, 5000, None, None] and got[1].event_ts is None


def test_event_windows_of_nanosecond_times(spark, scratch):
    nanos = 1793577600 * 10**9
    lines = [(k, datetime(2026, 11, 2), f"s1,{nanos + k}") for k in range(8)] + [(9, datetime(2026, 11, 2), "s1,1793577600123")]
    spark.createDataFrame(lines, SCHEMAS["event_lines"]).write.parquet(f"{scratch}/event_lines.parquet")
    built_in = {r.n: r for r in events.window_builtin_aggs(spark, scratch).collect()}
    assert built_in[8].sum_ms is None and built_in[8].max_ms == nanos + 7 and built_in[1].sum_ms == 1793577600123
    folded = {r.acc for r in events.window_fold(spark, scratch).collect()}
    assert folded == {"1793577600123;", "".join(f"{nanos + k};" for k in range(8))}


def test_check_in_ids_out_of_range_belong_to_nobody(spark):
    payloads = ['{"id":99999999999}', '{"id":"99999999999"}', '{"id":12}', '{"id":"12"}', '{"id":1.5}', "{}"]
    rows = spark.createDataFrame([(p.encode(),) for p in payloads], "value binary").select(*check_in_columns()).collect()
    assert [r.has_id for r in rows] == [False, False, True, True, False, False]


def test_lines_count_however_late_they_are(spark, scratch):
    start = datetime(2026, 11, 2, 12)
    for k, late in enumerate((0, 1, 2, 600, 3)):
        row = [(k, start + timedelta(seconds=k - late), "word")]
        spark.createDataFrame(row, SCHEMAS["text_lines"]).coalesce(1).write.mode("append").parquet(f"{scratch}/text_lines.parquet")
    words = text.word_count_sliding(spark, scratch, max_files_per_trigger=1)
    assert words.agg(F.sum("count")).first()[0] == 25
    assert text.sliding_window_arrival(spark, scratch, max_files_per_trigger=1).agg(F.sum("lines")).first()[0] == 25


def test_csv_lines_are_cut_once(spark, scratch):
    """Filters and columns use the fields of a line without cutting it again for each use."""
    spark.createDataFrame([("1,2,3,pv,4",), ("1,x,3,pv,4",)], "value string").write.text(f"{scratch}/in")
    df = read_csv_typed(spark, f"{scratch}/in")
    assert [tuple(r) for r in df.collect()] == [(1, 2, 3, "pv", 4)]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert sum("split(" in line for line in plan.splitlines() if "Filter" in line) == 0
