"""Jobs that watch the feeds, count corrections and the change log source. Small inputs are made up."""

from __future__ import annotations

import bisect
from datetime import datetime, timedelta

import duckdb
import pytest
from riverbed.sources import change_log
from riverbed.sources.tables import SCHEMAS
from riverbed.streaming import count_corrections
from riverbed.streaming.ordered import BatchSnapshots
from tests.oracle import assert_same
from tests.test_streams_more import restart_run

START = datetime(2026, 11, 2)


def test_count_corrections_across_a_restart(spark, sf_small, scratch):
    df = restart_run(spark, sf_small, scratch, "user_behavior", count_corrections.start_count_corrections, count_corrections.hourly_count_corrections)
    assert assert_same(df, count_corrections.HOURLY_COUNT_CORRECTIONS_SQL, sf_small) > 0


@pytest.mark.parametrize("cuts", [[], [2, 5], [1, 2, 3, 4, 5, 6, 7, 8, 9]])
def test_late_actions_replace_a_count(spark, scratch, cuts):
    hour = 3600
    times = [("pv", 10), ("pv", 20), ("pv", hour), ("pv", 30), ("buy", 40), ("buy", 50), ("pv", 3 * hour - 1), ("pv", 60), ("pv", 3 * hour), ("pv", 70)]
    rows = [(i, 1, 1, 0, behavior, t) for i, (behavior, t) in enumerate(times)]
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[a:b], SCHEMAS["user_behavior"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in/user_behavior.parquet")
        found = count_corrections.hourly_count_corrections(spark, f"{scratch}/in", root=f"{scratch}/out")
    got = sorted((int((r.hour_start - datetime(1970, 1, 1)).total_seconds()) // hour, *r[1:5], r.cause_seq) for r in found.collect() if r.cause_seq is not None)
    assert got == sorted([
        (0, "pv", 0, "give", 2, 2), (0, "pv", 1, "withdraw", 2, 3), (0, "pv", 1, "give", 3, 3),
        (0, "buy", 0, "give", 1, 4), (0, "buy", 1, "withdraw", 1, 5), (0, "buy", 1, "give", 2, 5),
        (0, "pv", 2, "withdraw", 3, 7), (0, "pv", 2, "give", 4, 7),
        (1, "pv", 0, "give", 1, 6), (2, "pv", 0, "give", 1, 8),
    ])
    assert [r.seq for r in spark.read.parquet(f"{scratch}/out/refused").collect()] == [9]


def test_a_batch_is_read_once(spark, scratch):
    """Made-up actions: disordered, some twice, some with nulls, corrected for an hour and a half."""
    read = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    times = [600 * (i + (-1) ** i * (i * 7 % 23)) for i in range(120)]
    rows = [(i, None if i % 17 == 3 else 1, 1, None, None if i % 19 == 5 else "pv", None if i % 29 == 7 else t) for i, t in enumerate(times)]
    rows = [r for r in rows for _ in range(1 + (r[0] % 5 == 0))]
    handle = count_corrections.correct_counts(BatchSnapshots(spark, scratch), corrected_for_s=5400)
    for n, part in enumerate((rows[:70], rows[70:])):
        handle(spark.createDataFrame(part, SCHEMAS["user_behavior"]).mapInArrow(watched, SCHEMAS["user_behavior"]), n)
    assert read.value == len(rows)

    valid = [r for r in rows if r[1] and r[4] and r[5] is not None and r[5] >= 0]
    newest = lambda r: max((x[5] for x in valid if x[0] < r[0]), default=-1)
    refused = [r for r in valid if newest(r) - (r[5] // 3600 + 1) * 3600 >= 5400]
    assert refused and sorted(r.seq for r in spark.read.parquet(f"{scratch}/refused").collect()) == [r[0] for r in refused]


def test_change_log_goes_on_where_it_stopped(spark, sf_small, scratch):
    assert assert_same(change_log.source_kv_changes(spark, sf_small), change_log.SOURCE_KV_CHANGES_SQL, sf_small) > 0
    rows = [(i, f"k{i % 3}", START, [None, "", " x "][i % 3]) for i in range(9)]
    for a, b in ((0, 4), (4, 4), (4, 9)):
        if a < b:
            spark.createDataFrame(rows[a:b], SCHEMAS["kv_changes"]).repartition(2).write.mode("append").parquet(f"{scratch}/in/kv_changes.parquet")
        got = change_log.source_kv_changes(spark, f"{scratch}/in", root=f"{scratch}/out").collect()
        assert sorted(map(tuple, got)) == rows[:b]
