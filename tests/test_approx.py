"""Approximate jobs stay inside their stated error bounds against exact counts."""

from __future__ import annotations

import bisect

import duckdb

from riverbed.plans import behavior, events


def test_distinct_users_per_item_within_bounds(spark, sf_small):
    got = {(r["item_id"], int(r["window_start"].timestamp())): (r["views"], r["approx_users"])
           for r in behavior.distinct_users_per_item_approx(spark, sf_small).collect()}
    exact = duckdb.sql(f"""
        SELECT item_id, (floor(ts_s / 3600) * 3600)::BIGINT AS h, count(*) AS views, count(DISTINCT user_id) AS d
        FROM '{sf_small}/user_behavior.parquet'
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_s IS NOT NULL AND ts_s < 100000000000
        GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    close = 0
    for item, h, views, d in exact:
        g_views, approx = got[(item, h)]
        assert g_views == views
        assert abs(approx - d) <= 0.15 * d + 1
        close += abs(approx - d) <= 0.05 * d + 1
    assert close >= 0.95 * len(exact)


def test_heavy_hitters_within_bounds(spark, sf_small):
    got = {(r["day"].isoformat(), r["item_id"]): r["est_views"] for r in behavior.heavy_hitter_items_approx(spark, sf_small).collect()}
    rows = duckdb.sql(f"""
        SELECT (DATE '1970-01-01' + (floor(ts_s / 86400))::INT)::VARCHAR AS day, item_id, count(*) AS c,
               sum(count(*)) OVER (PARTITION BY day) AS n
        FROM '{sf_small}/user_behavior.parquet'
        WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL AND ts_s < 100000000000 GROUP BY 1, 2""").fetchall()
    assert got
    for day, item, c, n in rows:
        if c > 0.01 * n:
            assert (day, item) in got
        if c < 0.005 * n:
            assert (day, item) not in got
        if (day, item) in got:
            assert c - 0.005 * n <= got[(day, item)] <= c


def test_arrival_lag_quantiles_within_rank_error(spark, sf_small):
    got = events.arrival_lag_quantiles_approx(spark, sf_small).collect()
    lags = {}
    for hour, lag in duckdb.sql(f"""
        SELECT (floor(epoch_us(arrival_ts) / 3600000000) * 3600)::BIGINT, floor(epoch_us(arrival_ts) / 1000)::BIGINT - ts_ms
        FROM ({events.DECODED_EVENTS_SQL.replace('event_lines', chr(39) + sf_small + '/event_lines.parquet' + chr(39))})""").fetchall():
        lags.setdefault(hour, []).append(lag)
    assert len(got) == len(lags)
    for r in got:
        values = sorted(lags[int(r["hour_start"].timestamp())])
        n = len(values)
        assert r["n"] == n
        for q, v in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v)
            assert lo < hi, "a quantile must be one of the group's values"
            assert lo - 1 <= q * n + 0.01 * n and hi + 1 >= q * n - 0.01 * n
