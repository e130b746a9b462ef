"""Every job with a SQL statement of its result, checked on two data sets:
the regular sf0.01 tables and the small copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from riverbed.plans import attendance, behavior, check_ins, events, kv, shopping, students, text
from tests.oracle import assert_same

CASES = [
    ("hot_items", behavior.hot_items, behavior.HOT_ITEMS_SQL),
    ("hot_items_report", behavior.hot_items_report, behavior.HOT_ITEMS_REPORT_SQL),
    ("map_parse_records", students.map_parse_records, students.MAP_PARSE_RECORDS_SQL),
    ("map_mask_column", students.map_mask_column, students.MAP_MASK_COLUMN_SQL),
    ("flatmap_parse_lenient", students.flatmap_parse_lenient, students.FLATMAP_PARSE_LENIENT_SQL),
    ("filter_predicate", students.filter_predicate, students.FILTER_PREDICATE_SQL),
    ("key_by", students.key_by, students.KEY_BY_SQL),
    ("split_tag", students.split_tag, students.SPLIT_TAG_SQL),
    ("select_routes", students.select_routes, students.SELECT_ROUTES_SQL),
    ("union_all", students.union_all, students.UNION_ALL_SQL),
    ("rolling_sum", students.rolling_sum_job, students.ROLLING_SUM_SQL),
    ("rolling_reduce", students.rolling_reduce, students.ROLLING_REDUCE_SQL),
    ("rolling_fold", students.rolling_fold, students.ROLLING_FOLD_SQL),
    ("rolling_min_by", students.rolling_min_by_job, students.ROLLING_MIN_BY_SQL),
    ("rolling_max_by", students.rolling_max_by_job, students.ROLLING_MAX_BY_SQL),
    ("rolling_min", students.rolling_min_job, students.ROLLING_MIN_SQL),
    ("rolling_max", students.rolling_max_job, students.ROLLING_MAX_SQL),
    ("union_rolling_reduce", students.union_rolling_reduce, students.UNION_ROLLING_REDUCE_SQL),
    ("decode_event_log", events.decode_event_log, events.DECODE_EVENT_LOG_SQL),
    ("tumbling_window", events.tumbling_window, events.TUMBLING_WINDOW_SQL),
    ("window_summary", events.window_summary, events.WINDOW_SUMMARY_SQL),
    ("window_sorted_events", events.window_sorted_events, events.WINDOW_SORTED_EVENTS_SQL),
    ("window_report", events.window_report, events.WINDOW_REPORT_SQL),
    ("window_builtin_aggs", events.window_builtin_aggs, events.WINDOW_BUILTIN_AGGS_SQL),
    ("window_fold", events.window_fold, events.WINDOW_FOLD_SQL),
    ("count_window_tumbling", events.count_window_tumbling, events.COUNT_WINDOW_TUMBLING_SQL),
    ("count_window_sliding", events.count_window_sliding, events.COUNT_WINDOW_SLIDING_SQL),
    ("window_early_results", events.window_early_results, events.WINDOW_EARLY_RESULTS_SQL),
    ("window_keep_last", events.window_keep_last, events.WINDOW_KEEP_LAST_SQL),
    ("late_rows_drop", events.late_rows_drop, events.LATE_ROWS_DROP_SQL),
    ("late_rows_side_output", events.late_rows_side_output, events.LATE_ROWS_SIDE_OUTPUT_SQL),
    ("late_rows_allowed", events.late_rows_allowed, events.LATE_ROWS_ALLOWED_SQL),
    ("late_rows_per_window_report", events.late_rows_per_window_report, events.LATE_ROWS_PER_WINDOW_REPORT_SQL),
    ("out_of_order_windows_table", events.out_of_order_windows_table, events.OUT_OF_ORDER_WINDOWS_SQL),
    ("event_time_bounded_disorder", events.event_time_bounded_disorder, events.EVENT_TIME_BOUNDED_DISORDER_SQL),
    ("arrival_time_stamp", events.arrival_time_stamp_clocked, events.ARRIVAL_TIME_STAMP_SQL),
    ("window_count", behavior.window_count, behavior.WINDOW_COUNT_SQL),
    ("window_top_n", behavior.window_top_n, behavior.WINDOW_TOP_N_SQL),
    ("sliding_window", behavior.sliding_window, behavior.SLIDING_WINDOW_SQL),
    ("category_hot_items", behavior.category_hot_items, behavior.CATEGORY_HOT_ITEMS_SQL),
    ("session_window", behavior.session_window, behavior.SESSION_WINDOW_SQL),
    ("session_window_dynamic", behavior.session_window_dynamic, behavior.SESSION_WINDOW_DYNAMIC_SQL),
    ("user_session_summary", behavior.user_session_summary, behavior.USER_SESSION_SUMMARY_SQL),
    ("behavior_funnel_windows", behavior.behavior_funnel_windows, behavior.BEHAVIOR_FUNNEL_WINDOWS_SQL),
    ("custom_window_assign", behavior.custom_window_assign, behavior.CUSTOM_WINDOW_ASSIGN_SQL),
    ("window_join", behavior.window_join_job, behavior.WINDOW_JOIN_SQL),
    ("window_cogroup", behavior.window_cogroup_job, behavior.WINDOW_COGROUP_SQL),
    ("dedup_replayed_events", behavior.dedup_replayed_events, behavior.DEDUP_REPLAYED_EVENTS_SQL),
    ("event_time_ascending", behavior.event_time_ascending, behavior.EVENT_TIME_ASCENDING_SQL),
    ("project_positions", behavior.project_positions, behavior.PROJECT_POSITIONS_SQL),
    ("connect_shared_state", behavior.connect_shared_state, behavior.CONNECT_SHARED_STATE_SQL),
    ("behavior_log_ingest", behavior.behavior_log_ingest, behavior.BEHAVIOR_LOG_INGEST_SQL),
    ("keyed_buffer_flush", behavior.keyed_buffer_flush, behavior.KEYED_BUFFER_FLUSH_SQL),
    ("decode_json_messages", check_ins.decode_json_messages, check_ins.DECODE_JSON_MESSAGES_SQL),
    ("keyed_sliding_counts", check_ins.keyed_sliding_counts, check_ins.KEYED_SLIDING_COUNTS_SQL),
    ("window_all_rows", check_ins.window_all_rows, check_ins.WINDOW_ALL_ROWS_SQL),
    ("window_all_batches", check_ins.window_all_batches, check_ins.WINDOW_ALL_BATCHES_SQL),
    ("check_in_delivery_lag", check_ins.check_in_delivery_lag, check_ins.CHECK_IN_DELIVERY_LAG_SQL),
    ("student_latest_table", check_ins.student_latest_table, check_ins.STUDENT_LATEST_UPSERT_SQL),
    ("connect_flatmap", check_ins.connect_flatmap, check_ins.CONNECT_FLATMAP_SQL),
    ("kv_current_table", kv.kv_current_table, kv.KV_CURRENT_STATE_SQL),
    ("kv_snapshot_sample", kv.kv_snapshot_sample, kv.KV_SNAPSHOT_SAMPLE_SQL),
    ("flatmap_tokens", text.flatmap_tokens, text.FLATMAP_TOKENS_SQL),
    ("word_count_running_table", text.word_count_running_table, text.WORD_COUNT_RUNNING_SQL),
    ("word_count_running_raw", text.word_count_running_raw, text.WORD_COUNT_RUNNING_RAW_SQL),
    ("word_count_sliding_table", text.word_count_sliding_table, text.WORD_COUNT_SLIDING_SQL),
    ("window_reduce", text.window_reduce, text.WINDOW_REDUCE_SQL),
    ("word_count_sliding_top", text.word_count_sliding_top, text.WORD_COUNT_SLIDING_TOP_SQL),
    ("next_viewed_items", shopping.next_viewed_items, shopping.NEXT_VIEWED_ITEMS_SQL),
    ("cart_outcomes", shopping.cart_outcomes, shopping.CART_OUTCOMES_SQL),
    ("user_retention_cohorts", shopping.user_retention_cohorts, shopping.USER_RETENTION_COHORTS_SQL),
    ("view_drop_alerts", shopping.view_drop_alerts, shopping.VIEW_DROP_ALERTS_SQL),
    ("student_attendance", attendance.student_attendance, attendance.STUDENT_ATTENDANCE_SQL),
    ("sliding_window_arrival_table", text.sliding_window_arrival_table, text.SLIDING_WINDOW_ARRIVAL_SQL),
]


#: Results that are empty on the small tables: no key reaches 10 rows in a minute.
MAY_BE_EMPTY = {"window_early_results"}


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_regular(spark, sf_small, name, job, sql):
    n = assert_same(job(spark, sf_small), sql, sf_small)
    assert n > 0 or name in MAY_BE_EMPTY


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


ZONE_SENSITIVE = [c for c in CASES if c[0] in {
    "hot_items_report", "window_report", "behavior_log_ingest", "behavior_funnel_windows", "custom_window_assign",
    "window_builtin_aggs", "decode_event_log", "event_time_ascending",
}]


@pytest.mark.parametrize("name,job,sql", ZONE_SENSITIVE, ids=[c[0] for c in ZONE_SENSITIVE])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf_small, name, job, sql):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert assert_same(job(spark, sf_small), sql, sf_small) > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
