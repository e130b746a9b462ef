"""Value history, purchases with their views, and cart scores, also across restarts and late rows. Small inputs are made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from riverbed.plans import cart_scores, shopping
from riverbed.sources.tables import SCHEMAS
from riverbed.streaming import kv_history, messages, purchase_views
from tests.oracle import assert_same
from tests.test_streams_more import restart_run

START = datetime(2026, 11, 2)


@pytest.mark.parametrize("order", ["seq", "ts", "value"])
def test_value_history_in_any_order_and_after_a_restart(spark, sf_small, scratch, order):
    df = restart_run(spark, sf_small, scratch, "kv_changes", kv_history.start_value_history, kv_history.kv_value_history, order=order)
    assert assert_same(df, kv_history.KV_VALUE_HISTORY_SQL, sf_small) > 0


def test_a_late_change_splits_an_interval(spark, scratch):
    at = lambda minutes: START + timedelta(minutes=minutes)
    batches = [
        [(1, "a", at(0), "x"), (2, "a", at(200), "x"), (3, "b", at(5), None)],
        [(4, "a", at(100), "y"), (5, "b", at(9), ""), (6, "b", at(9), " ")],
        [(7, "a", at(300), None), (8, "a", at(100), "z"), (1, "a", at(0), "x")],
    ]
    expected = [
        {("a", "x", at(0), None)},
        {("a", "x", at(0), at(100)), ("a", "y", at(100), at(200)), ("a", "x", at(200), None), ("b", " ", at(9), None)},
        {("a", "x", at(0), at(100)), ("a", "z", at(100), at(200)), ("a", "x", at(200), at(300)), ("b", " ", at(9), None)},
    ]
    for rows, then in zip(batches, expected):
        spark.createDataFrame(rows, SCHEMAS["kv_changes"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in/kv_changes.parquet")
        got = kv_history.kv_value_history(spark, f"{scratch}/in", root=f"{scratch}/out").collect()
        assert {tuple(r) for r in got} == then and len(got) == len(then)


def test_purchases_find_their_views_across_a_restart(spark, sf_small, scratch):
    df = restart_run(spark, sf_small, scratch, "user_behavior", purchase_views.start_sorting, purchase_views.views_before_purchase_stream)
    assert assert_same(df, purchase_views.VIEWS_BEFORE_PURCHASE_STREAM_SQL, sf_small) > 0


def test_matching_goes_on_and_forgets_old_rows(spark, scratch):
    t = 1_793_577_600
    parts = [
        [(1, 5, 1, 0, "pv", t), (2, 5, 2, 0, "buy", t + 3600), (3, 6, 2, 0, "buy", t)],
        [(4, 5, 3, 0, "pv", t + 3600), (5, 6, 3, 0, "pv", t + 1), (6, 9, 9, 0, "pv", t + 90_000), (7, 9, 9, 0, "buy", t + 90_000)],
        [(8, 5, 4, 0, "pv", t + 3600), (9, 9, 8, 0, "pv", t + 90_000 - 10_800), (10, 9, 7, 0, "buy", t + 90_001)],
    ]
    for rows in parts:
        spark.createDataFrame(rows, SCHEMAS["user_behavior"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in/user_behavior.parquet")
        got = purchase_views.views_before_purchase_stream(spark, f"{scratch}/in", root=f"{scratch}/out")
    assert {(r.buy_seq, r.view_seq, r.seconds_before) for r in got.collect()} == {(2, 1, 3600), (2, 4, 0), (3, None, None), (7, 6, 0), (10, 6, 1)}
    assert [r.seq for r in spark.read.parquet(f"{scratch}/out/late").collect()] == [8]
    answered = spark.read.parquet(f"{scratch}/out/pairs").where("buy_seq = 3").count()
    assert answered == 1


def test_only_rows_that_can_still_match_are_carried_on(spark, scratch):
    t = 1_793_577_600
    rows = [(1, 5, 1, 0, "pv", t), (2, 5, 2, 0, "buy", t), (3, 6, 2, 0, "buy", t), (4, 5, 1, 0, "pv", t + 50_000), (5, 5, 2, 0, "buy", t + 50_000)]
    spark.createDataFrame(rows, SCHEMAS["user_behavior"]).coalesce(1).write.parquet(f"{scratch}/in/user_behavior.parquet")
    got = purchase_views.views_before_purchase_stream(spark, f"{scratch}/in", root=f"{scratch}/out").collect()
    assert {(r.buy_seq, r.view_seq) for r in got} == {(2, 1), (3, None), (5, 4)} and len(got) == 3
    carried = lambda name: {r.seq for r in spark.read.parquet(f"{scratch}/out/{name}").collect()}
    # Purchase 3 is still to be answered.
    assert carried("open_views") == {4} and carried("waiting") == {3, 5}


def test_cart_scores_rank_bought_carts_first(spark, sf_small, scratch):
    scores = cart_scores.cart_purchase_scores(spark, sf_small, f"{scratch}/report").cache()
    quality = spark.read.parquet(f"{scratch}/report").first()
    assert quality.bought >= 50 and quality.quality >= 0.6
    carts = shopping.cart_outcomes(spark, sf_small)
    day = carts.agg(F.date_trunc("day", F.max("cart_ts"))).first()[0]
    assert scores.count() == carts.where(F.col("cart_ts") >= day).count()
    assert scores.where("score is null or score < 0 or score > 1").count() == 0


def test_quality_is_the_share_of_pairs_in_order(spark):
    rows = [(0.1, "bought"), (0.1, "abandoned"), (0.4, "abandoned"), (0.4, "open"), (0.9, "bought"), (0.9, "bought")]
    got = cart_scores.ranking_quality(spark.createDataFrame(rows, "score double, outcome string")).first()
    assert (got.bought, got.abandoned) == (3, 2) and got.quality == pytest.approx(4.5 / 6)
    assert cart_scores.ranking_quality(spark.createDataFrame([], "score double, outcome string")).first().quality is None


@pytest.mark.parametrize(
    "start, first",
    [
        ("earliest", {(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)}),
        ("latest", set()),
        ({0: 1, 1: 5}, {(0, 1), (0, 2)}),
        (START.replace(tzinfo=timezone.utc) + timedelta(minutes=5), {(0, 1), (0, 2)}),
    ],
    ids=["earliest", "latest", "offsets", "time"],
)
def test_topic_is_read_from_a_position_on(spark, scratch, start, first):
    def add(*rows):
        records = [(None, b"{}", "student_check_in", p, o, START + timedelta(minutes=m), 0) for p, o, m in rows]
        spark.createDataFrame(records, SCHEMAS["check_in_messages"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in/check_in_messages.parquet")

    read = lambda at: sorted((r.partition, r.offset) for r in messages.source_topic_from_time(spark, f"{scratch}/in", at, root=f"{scratch}/out").collect())
    # The third record of partition 0 is older than the second; partition 1 has none at or after the time.
    add((0, 0, 1), (0, 1, 5), (0, 2, 2), (1, 0, 1), (1, 1, 2))
    assert read(start) == sorted(first)
    add((0, 3, 0), (1, 5, 0), (2, 0, 0))
    assert read("earliest") == sorted(first | {(0, 3), (1, 5), (2, 0)})
