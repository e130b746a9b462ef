"""Jobs over the shop's user-behaviour log.

The log is read with a fixed schema and validated first: a row counts only
with user, item, behavior and time present and a time in seconds (values at
or above 1e11 are milliseconds written by mistake and are set aside).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.records import millis_to_ts
from riverbed.functions.timing import DAY_MS, HOUR_MS, floor_to, in_seconds, render_ms, slot_of, utc_date
from riverbed.operators import records as rec
from riverbed.operators.combine import as_of_lookup, window_cogroup, window_join
from riverbed.operators.ranking import top_n
from riverbed.operators.running import Running, materialize, running
from riverbed.operators.sessions import session_buckets, sessions
from riverbed.operators.sketches import heavy_hitters
from riverbed.operators.windows import sliding_counts, tasks_for, tumbling_counts
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table

HOT_WINDOW_MS = 60 * 60_000
HOT_SLIDE_MS = 5 * 60_000
HOT_TOP_N = 3


def valid_actions(log: DataFrame) -> DataFrame:
    """Rows with user, item, behavior and a time in seconds."""
    return log.where(
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("behavior").isNotNull()
        & F.col("ts_s").isNotNull()
        & in_seconds("ts_s")
    )


def invalid_actions(log: DataFrame, extra=None) -> DataFrame:
    """The complement of :func:`valid_actions`, with the first failed rule as
    ``reason``; ``extra`` is one more ``(condition, reason)`` rule."""
    reason = (
        F.when(F.col("user_id").isNull(), "missing user_id")
        .when(F.col("item_id").isNull(), "missing item_id")
        .when(F.col("behavior").isNull(), "missing behavior")
        .when(F.col("ts_s").isNull(), "missing ts_s")
        .when(~in_seconds("ts_s"), "ts_s not in seconds")
    )
    if extra is not None:
        reason = reason.when(extra[0], extra[1])
    return log.withColumn("reason", reason).where(F.col("reason").isNotNull())


def page_views(log: DataFrame) -> DataFrame:
    """Valid rows whose behavior is exactly ``pv`` (``PV`` or `` pv`` are not)."""
    return valid_actions(log).where(F.col("behavior") == "pv")


def item_view_counts(
    log: DataFrame, size_ms: int = HOT_WINDOW_MS, slide_ms: int = HOT_SLIDE_MS
) -> DataFrame:
    """``item_id, window_end_ms, view_count`` over sliding windows of views."""
    views = page_views(log).select("item_id", (F.col("ts_s") * 1000).alias("ts_ms"))
    return sliding_counts(views, ["item_id"], F.col("ts_ms"), size_ms, slide_ms, "view_count")


def rank_hot_items(counts: DataFrame, n: int = HOT_TOP_N) -> DataFrame:
    """Top ``n`` items per window by views, lower item id first on ties."""
    ranked = top_n(
        counts, ["window_end_ms"], [F.col("view_count").desc(), F.col("item_id").asc()], n
    )
    return ranked.select("window_end_ms", "rank", "item_id", "view_count")


def hot_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every 5 minutes, the 3 most viewed items of the last hour."""
    log = read_table(spark, base_dir, "user_behavior")
    return rank_hot_items(item_view_counts(log))


def render_hot_items_report(ranked: DataFrame) -> DataFrame:
    """One text report per window: a time line, then ``No<rank>`` lines."""
    line = F.format_string("No%d item=%d views=%d", "rank", "item_id", "view_count")
    grouped = ranked.groupBy("window_end_ms").agg(
        F.sort_array(F.collect_list(F.struct("rank", line.alias("text")))).alias("lines")
    )
    return grouped.select(
        "window_end_ms",
        F.size("lines").cast("int").alias("n_items"),
        F.concat_ws(
            "\n",
            F.concat(F.lit("time: "), render_ms(F.col("window_end_ms"))),
            F.array_join(F.transform("lines", lambda s: s["text"]), "\n"),
        ).alias("report"),
    )


def hot_items_report(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The hot items as one printed report per window.

    The reports land once as a table under ``<out_path>/table``; their text,
    one group of lines per window, is written from that table to
    ``<out_path>/text``. Returns the landed table.
    """
    from riverbed.sinks.text import write_lines

    root = out_path or scratch_path(spark, "hot_items_report")
    render_hot_items_report(hot_items(spark, base_dir)).write.mode("errorifexists").parquet(f"{root}/table")
    landed = spark.read.parquet(f"{root}/table").select("window_end_ms", "n_items", "report")
    write_lines(landed.orderBy("window_end_ms").select(F.col("report").alias("line")), f"{root}/text")
    return landed



def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior")


def _timed(df: DataFrame) -> DataFrame:
    """Rows with a time in seconds; adds ``t`` in milliseconds."""
    return df.where(in_seconds("ts_s")).withColumn(
        "t", F.col("ts_s") * 1000
    )


def window_count(spark: SparkSession, base_dir: str, size_ms: int = HOUR_MS) -> DataFrame:
    """Rows per item and tumbling window, labelled with the window end in ms."""
    rows = _timed(_log(spark, base_dir).where(F.col("item_id").isNotNull()))
    counts = tumbling_counts(rows, ["item_id"], F.col("t"), size_ms, "view_count")
    return counts.select("item_id", "window_end_ms", "view_count")


def window_top_n(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` items per hourly window by row count; ranks from 0."""
    return rank_hot_items(window_count(spark, base_dir), n)


def sliding_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per category in 60-minute windows every 5 minutes."""
    views = _timed(_log(spark, base_dir).where((F.col("behavior") == "pv") & F.col("category_id").isNotNull()))
    return sliding_counts(views, ["category_id"], F.col("t"), HOT_WINDOW_MS, HOT_SLIDE_MS, "views")


def category_hot_items(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per category and hour, the ``n`` most viewed items."""
    views = _timed(
        _log(spark, base_dir).where(
            (F.col("behavior") == "pv") & F.col("item_id").isNotNull() & F.col("category_id").isNotNull()
        )
    )
    counts = tumbling_counts(views, ["category_id", "item_id"], F.col("t"), HOUR_MS, "view_count")
    ranked = top_n(
        counts, ["category_id", "window_end_ms"], [F.col("view_count").desc(), F.col("item_id").asc()], n
    )
    return ranked.select("category_id", "window_end_ms", "rank", "item_id", "view_count")


SESSION_GAP_MS = 10 * 60_000


def _session_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    log = _log(spark, base_dir).select("seq", "user_id", "item_id", "behavior", "ts_s")
    return _timed(log.where(F.col("user_id").isNotNull()))


def session_window(spark: SparkSession, base_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per-user sessions closing after ``gap_ms`` without an action."""
    out = sessions(session_buckets(_session_rows(spark, base_dir), "user_id", "t", F.lit(gap_ms), gap_ms), "user_id")
    return out.select("user_id", "session_start_ms", "session_end_ms", "n")


def behavior_gap_ms(pv_gap_ms: int = 10 * 60_000, other_gap_ms: int = 30 * 60_000):
    """Per-row gap: short after a page view, longer after any other action."""
    return F.when(F.col("behavior") == "pv", F.lit(pv_gap_ms)).otherwise(F.lit(other_gap_ms))


def session_window_dynamic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user sessions whose inactivity gap comes from each row's behavior."""
    out = sessions(session_buckets(_session_rows(spark, base_dir), "user_id", "t", behavior_gap_ms(), SESSION_GAP_MS), "user_id")
    return out.select("user_id", "session_start_ms", "session_end_ms", "n")


BEHAVIORS = ("pv", "cart", "fav", "buy")


def user_session_summary(spark: SparkSession, base_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions with counts per behavior, distinct items and conversion.

    Items are reduced to one row per user, bucket and item before they meet
    the session of their bucket.
    """
    b = F.col("behavior")
    counts = [F.count(F.when(b == name, True)).alias(f"n_{name}") for name in BEHAVIORS]
    other = F.count(F.when(b.isNull() | ~b.isin(*BEHAVIORS), True)).alias("n_other")
    rows = _session_rows(spark, base_dir)
    buckets = session_buckets(rows, "user_id", "t", F.lit(gap_ms), gap_ms, [*counts, other])
    items = rows.select("user_id", slot_of(F.col("t"), gap_ms).alias("bucket"), "item_id").distinct()
    n_items = (
        buckets.select("user_id", "bucket", "session_start_ms")
        .join(items, ["user_id", "bucket"])
        .groupBy("user_id", "session_start_ms")
        .agg(F.count_distinct("item_id").alias("n_items"))
    )
    totals = sessions(buckets, "user_id", [*[f"n_{name}" for name in BEHAVIORS], "n_other"])
    out = totals.join(n_items, ["user_id", "session_start_ms"])
    return out.select(
        "user_id", "session_start_ms", "session_end_ms", "n_pv", "n_cart", "n_fav", "n_buy", "n_other",
        "n_items", (F.col("n_buy") > 0).alias("converted"),
    )


def behavior_funnel_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly funnel: counts per behavior, distinct viewers and buyers, buyer share.

    Rows are first reduced to one row per (hour, user), so the distinct
    counts need no second pass over the raw rows and a busy user collapses
    map-side.
    """
    rows = _session_rows(spark, base_dir).withColumn("__h", floor_to(F.col("t"), HOUR_MS))
    b = F.col("behavior")
    per_user = rows.groupBy("__h", "user_id").agg(
        *[F.count(F.when(b == name, True)).alias(name) for name in BEHAVIORS]
    )
    hourly = per_user.groupBy("__h").agg(
        *[F.sum(name).alias(name) for name in BEHAVIORS],
        F.count(F.when(F.col("pv") > 0, True)).alias("viewers"),
        F.count(F.when(F.col("buy") > 0, True)).alias("buyers"),
    )
    return hourly.select(
        F.timestamp_millis("__h").alias("window_start"),
        *[F.col(name).cast("bigint").alias(name) for name in BEHAVIORS],
        "viewers",
        "buyers",
        F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers")).alias("buyer_share"),
    )


def day_and_peak(t_ms: str = "t", peak_start_h: int = 9, peak_end_h: int = 18):
    """Windows of a row: its UTC day, and that day's peak hours if inside them."""
    day = floor_to(F.col(t_ms), DAY_MS)
    lo, hi = day + F.lit(peak_start_h * HOUR_MS), day + F.lit(peak_end_h * HOUR_MS)
    in_peak = (F.col(t_ms) >= lo) & (F.col(t_ms) < hi)
    win = lambda name, s, e: F.struct(F.lit(name).alias("name"), s.alias("s"), e.alias("e"))
    return F.array_compact(F.array(win("day", day, day + F.lit(DAY_MS)), F.when(in_peak, win("peak", lo, hi))))


def custom_window_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buys and distinct buyers per UTC day and per day's 09:00-18:00 peak;
    a row in a peak counts in its day too."""
    buys = _session_rows(spark, base_dir).where(F.col("behavior") == "buy")
    assigned = buys.select("user_id", F.explode(day_and_peak()).alias("w"))
    per_user = assigned.groupBy("w", "user_id").agg(F.count(F.lit(1)).alias("__n"))
    out = per_user.groupBy("w").agg(F.sum("__n").cast("bigint").alias("buys"), F.count(F.lit(1)).alias("buyers"))
    return out.select(
        F.col("w.name").alias("window_name"),
        F.timestamp_millis("w.s").alias("window_start"),
        F.timestamp_millis("w.e").alias("window_end"),
        "buys",
        "buyers",
    )


def _pairs_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return _timed(valid_user_item(_log(spark, base_dir)))


def valid_user_item(log: DataFrame) -> DataFrame:
    return log.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


JOIN_WINDOW_MS = 3_000


def window_join_job(spark: SparkSession, base_dir: str, size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Every (cart, buy) pair of one user inside the same tumbling window."""
    rows = _pairs_input(spark, base_dir).withColumn("window_start_ms", floor_to(F.col("t"), size_ms))
    carts = rows.where(F.col("behavior") == "cart").select(
        "user_id", "window_start_ms", F.col("seq").alias("cart_seq"), F.col("item_id").alias("cart_item_id")
    )
    buys = rows.where(F.col("behavior") == "buy").select(
        "user_id", "window_start_ms", F.col("seq").alias("buy_seq"), F.col("item_id").alias("buy_item_id")
    )
    return window_join(carts, buys, ["user_id"]).select(
        "window_start_ms", "user_id", "cart_seq", "buy_seq", "cart_item_id", "buy_item_id"
    )


def window_cogroup_job(spark: SparkSession, base_dir: str, size_ms: int = 1_000) -> DataFrame:
    """Per item and 1 s window, the seqs of its carts and of its buys."""
    rows = _pairs_input(spark, base_dir).withColumn("window_start_ms", floor_to(F.col("t"), size_ms))
    sides = {
        "cart_seqs": rows.where(F.col("behavior") == "cart"),
        "buy_seqs": rows.where(F.col("behavior") == "buy"),
    }
    return window_cogroup(sides, ["item_id", "window_start_ms"], "seq").select(
        "item_id", "window_start_ms", "cart_seqs", "buy_seqs"
    )


ACTION_FIELDS = ("user_id", "item_id", "category_id", "behavior", "ts_s")


def drop_replays(log: DataFrame) -> DataFrame:
    """One row per set of copies (all fields equal, nulls equal), the first
    arrival kept. Copies meet in one task, which keeps one row of them; few
    rows have any, so the number of tasks follows that of rows."""
    log = log.repartition(tasks_for(log.count()), *ACTION_FIELDS)
    return log.groupBy(*ACTION_FIELDS).agg(F.min("seq").alias("seq")).select("seq", *ACTION_FIELDS)


def dedup_replayed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour log without re-sent copies, first arrival kept."""
    return drop_replays(_log(spark, base_dir))


def event_time_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time of an assumed-ascending feed, flagging rows that break the order.

    A time too far off for a timestamp, as in nanoseconds, is null but counts in the order.
    """
    rows = _log(spark, base_dir).where(F.col("ts_s").isNotNull())
    out = running(rows, [Running("__before", "max", F.col("ts_s"))], ["seq"], inclusive=False)
    in_ms = lambda c: F.try_multiply(F.col(c), F.lit(1000))
    return out.select(
        "seq",
        millis_to_ts(in_ms("ts_s")).alias("event_ts"),
        in_ms("__before").alias("max_before_ms"),
        F.coalesce(F.col("ts_s") < F.col("__before"), F.lit(False)).alias("violation"),
    )


def project_positions(spark: SparkSession, base_dir: str, positions=(1, 3)) -> DataFrame:
    """``seq`` and the log's columns at the given 0-based positions."""
    return rec.project_positions(_log(spark, base_dir), positions, keep=["seq"])


#: Sketches start as short lists and grow with the viewers, up to 2^12 registers (a standard error of about 1.6 %).
DISTINCT_LOG2_SIZE = 12


def distinct_users_per_item_approx(spark: SparkSession, base_dir: str, log2_size: int = DISTINCT_LOG2_SIZE) -> DataFrame:
    """Per item and hour: exact views and a HyperLogLog estimate of distinct viewers."""
    views = _timed(page_views(_log(spark, base_dir)))
    out = views.groupBy("item_id", floor_to(F.col("t"), HOUR_MS).alias("__h")).agg(
        F.count(F.lit(1)).alias("views"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_size)).alias("approx_users")
    )
    return out.select("item_id", F.timestamp_millis("__h").alias("window_start"), "views", "approx_users")


def heavy_hitter_items_approx(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Per UTC day, the items holding more than ``share`` of the day's views."""
    views = _log(spark, base_dir).where(
        (F.col("behavior") == "pv") & F.col("item_id").isNotNull() & in_seconds("ts_s")
    )
    days = views.select(F.floor(F.col("ts_s") / 86_400).cast("bigint").alias("day"), "item_id")
    hh = heavy_hitters(days, "day", "item_id", share)
    return hh.select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "item_id", F.col("est").alias("est_views"))


def connect_shared_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each behaviour row with the control value its category had at the
    row's time, from the key-value change log (``category:<id>`` keys)."""
    data = _log(spark, base_dir).where(
        F.col("category_id").isNotNull() & in_seconds("ts_s")
    )
    data = data.select(
        "seq", "category_id",
        F.concat(F.lit("category:"), F.col("category_id").cast("string")).alias("ckey"),
        (F.col("ts_s") * 1_000_000).alias("t_us"),
    )
    kv = read_table(spark, base_dir, "kv_changes").where(F.col("key").startswith("category:"))
    control = kv.select(F.col("key").alias("ckey"), F.unix_micros("ts").alias("t_us"), "seq", "value")
    looked = as_of_lookup(data, control, "ckey", "t_us", ["t_us", "seq"], "value", "control_value", keep=["category_id"])
    return looked.select("seq", "category_id", "control_value")


def behavior_log_ingest(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Land valid actions in a table partitioned by event date; invalid rows
    go to a quarantine table with a reason. Returns the landed table."""
    log = _log(spark, base_dir)
    b = F.col("behavior")
    quarantine = invalid_actions(log, extra=(~b.isin(*BEHAVIORS), "unknown behavior"))
    good = valid_actions(log).where(b.isin(*BEHAVIORS)).select(
        "seq", "user_id", "item_id", "category_id", "behavior",
        F.timestamp_seconds("ts_s").alias("event_ts"),
        utc_date(F.col("ts_s") * 1000).alias("event_date"),
    )
    root = out_path or scratch_path(spark, "behavior_log")
    good.write.mode("errorifexists").partitionBy("event_date").parquet(f"{root}/actions")
    quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine")
    landed = spark.read.schema(good.schema).parquet(f"{root}/actions")
    return landed.select("seq", "user_id", "item_id", "category_id", "behavior", "event_ts", "event_date")


def release_windows(counts: DataFrame, n: int = HOT_TOP_N) -> DataFrame:
    """Per window: number of items, total views and the top ``n`` item ids.

    The counts are read twice: for a partially aggregated total per window,
    and for a group-limited ranking that moves at most ``n`` rows per window
    and task through the shuffle, so no window's full item list is sorted or
    gathered in one place.
    """
    totals = counts.groupBy("window_end_ms").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("view_count").cast("bigint").alias("total_views")
    )
    best = rank_hot_items(counts, n).groupBy("window_end_ms").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("__top")
    )
    return totals.join(best, "window_end_ms").select(
        "window_end_ms", "n_items", "total_views", F.transform("__top", lambda r: r["item_id"]).alias("top_items")
    )


def buffered_window_release(counts: DataFrame, n: int = HOT_TOP_N) -> DataFrame:
    """:func:`release_windows` of counts that are checkpointed first, as they are costly to compute twice."""
    return release_windows(materialize(counts), n)


def keyed_buffer_flush(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-window item counts of the hot items job, released per window."""
    return buffered_window_release(item_view_counts(_log(spark, base_dir)))


#: JSON field names of a published action, in message order, and their columns.
ACTION_JSON_FIELDS = {"userId": "user_id", "itemId": "item_id", "categoryId": "category_id", "behavior": "behavior", "timestamp": "ts_s"}


def sink_topic_json(spark: SparkSession, base_dir: str, topic: str = "user_behavior", folder: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish every action as a JSON message with a null key, then read the
    topic back (from the topic folder; a broker is read with the topic source)."""
    from riverbed.sinks import topic as topic_sink

    folder = folder or scratch_path(spark, "topics")
    messages = topic_sink.json_messages(_log(spark, base_dir), ACTION_JSON_FIELDS)
    topic_sink.publish(messages, topic, bootstrap_servers=bootstrap_servers, folder=folder)
    return topic_sink.read_topic_folder(spark, folder, topic)

HOT_ITEMS_SQL = """
WITH views AS (
  SELECT item_id, ts_s * 1000 AS t FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IS NOT NULL
    AND ts_s IS NOT NULL AND ts_s < 100000000000 AND behavior = 'pv'),
c AS (
  SELECT (floor(t / 300000)::BIGINT + i) * 300000 AS window_end_ms, item_id, count(*) AS view_count
  FROM views, range(1, 13) r(i) GROUP BY 1, 2),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) - 1 AS rk
  FROM c)
SELECT window_end_ms::BIGINT AS window_end_ms, rk::INT AS rank, item_id::BIGINT AS item_id,
       view_count::BIGINT AS view_count
FROM r WHERE rk < 3
"""

HOT_ITEMS_REPORT_SQL = f"""
WITH h AS ({HOT_ITEMS_SQL})
SELECT window_end_ms, count(*)::INT AS n_items,
  'time: ' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10) ||
  string_agg('No' || rank || ' item=' || item_id || ' views=' || view_count, chr(10) ORDER BY rank) AS report
FROM h GROUP BY window_end_ms
"""

VALID_TIME_SQL = "ts_s IS NOT NULL AND ts_s < 100000000000"

WINDOW_COUNT_SQL = f"""
SELECT item_id, (floor(ts_s * 1000 / 3600000) * 3600000 + 3600000)::BIGINT AS window_end_ms, count(*) AS view_count
FROM user_behavior WHERE item_id IS NOT NULL AND {VALID_TIME_SQL} GROUP BY 1, 2
"""

WINDOW_TOP_N_SQL = f"""
SELECT window_end_ms, (rn - 1)::INT AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rn
  FROM ({WINDOW_COUNT_SQL})) WHERE rn <= 3
"""

SLIDING_WINDOW_SQL = f"""
SELECT category_id, ((floor(ts_s * 1000 / 300000) + i) * 300000)::BIGINT AS window_end_ms, count(*) AS views
FROM user_behavior, range(1, 13) r(i)
WHERE behavior = 'pv' AND category_id IS NOT NULL AND {VALID_TIME_SQL} GROUP BY 1, 2
"""

CATEGORY_HOT_ITEMS_SQL = f"""
SELECT category_id, window_end_ms, (rn - 1)::INT AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id, window_end_ms ORDER BY view_count DESC, item_id) AS rn FROM (
    SELECT category_id, item_id, (floor(ts_s * 1000 / 3600000) * 3600000 + 3600000)::BIGINT AS window_end_ms,
      count(*) AS view_count
    FROM user_behavior
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL AND {VALID_TIME_SQL} GROUP BY 1, 2, 3))
WHERE rn <= 3
"""


def _sessions_sql(gap: str, extra: str = "") -> str:
    return f"""
WITH r AS (
  SELECT *, ts_s * 1000 AS t, ts_s * 1000 + {gap} AS e FROM user_behavior
  WHERE user_id IS NOT NULL AND {VALID_TIME_SQL}),
f AS (
  SELECT *, CASE WHEN t > coalesce(max(e) OVER (PARTITION BY user_id ORDER BY t, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -9e18) THEN 1 ELSE 0 END AS opens FROM r),
s AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(t) AS session_start_ms, max(e) AS session_end_ms, count(*) AS n {extra}
FROM s GROUP BY user_id, sid
"""


SESSION_WINDOW_SQL = _sessions_sql("600000")
SESSION_WINDOW_DYNAMIC_SQL = _sessions_sql("CASE WHEN behavior = 'pv' THEN 600000 ELSE 1800000 END")

USER_SESSION_SUMMARY_SQL = f"""
SELECT user_id, session_start_ms, session_end_ms, n_pv, n_cart, n_fav, n_buy, n_other, n_items, n_buy > 0 AS converted
FROM ({_sessions_sql("600000", ''', count(*) FILTER (WHERE behavior = 'pv') AS n_pv,
  count(*) FILTER (WHERE behavior = 'cart') AS n_cart, count(*) FILTER (WHERE behavior = 'fav') AS n_fav,
  count(*) FILTER (WHERE behavior = 'buy') AS n_buy,
  count(*) FILTER (WHERE behavior IS NULL OR behavior NOT IN ('pv', 'cart', 'fav', 'buy')) AS n_other,
  count(DISTINCT item_id) AS n_items''')})
"""


def _ts_sql(ms: str) -> str:
    return f"(to_timestamp(0) + to_microseconds(({ms}) * 1000))"


BEHAVIOR_FUNNEL_WINDOWS_SQL = f"""
SELECT {_ts_sql('h')} AS window_start, pv, cart, fav, buy, viewers, buyers,
  CASE WHEN viewers > 0 THEN buyers / viewers END AS buyer_share FROM (
  SELECT (floor(ts_s * 1000 / 3600000) * 3600000)::BIGINT AS h,
    count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
    count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
    count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
    count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
  FROM user_behavior WHERE user_id IS NOT NULL AND {VALID_TIME_SQL} GROUP BY 1)
"""

CUSTOM_WINDOW_ASSIGN_SQL = f"""
WITH b AS (
  SELECT user_id, ts_s * 1000 AS t, (floor(ts_s * 1000 / 86400000) * 86400000)::BIGINT AS d FROM user_behavior
  WHERE behavior = 'buy' AND user_id IS NOT NULL AND {VALID_TIME_SQL}),
w AS (
  SELECT 'day' AS window_name, d AS s, d + 86400000 AS e, user_id FROM b
  UNION ALL
  SELECT 'peak', d + 32400000, d + 64800000, user_id FROM b WHERE t >= d + 32400000 AND t < d + 64800000)
SELECT window_name, {_ts_sql('s')} AS window_start, {_ts_sql('e')} AS window_end, count(*) AS buys,
  count(DISTINCT user_id) AS buyers FROM w GROUP BY window_name, s, e
"""

WINDOW_JOIN_SQL = f"""
WITH v AS (
  SELECT *, (floor(ts_s * 1000 / 3000) * 3000)::BIGINT AS w FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND {VALID_TIME_SQL})
SELECT a.w AS window_start_ms, a.user_id, a.seq AS cart_seq, b.seq AS buy_seq, a.item_id AS cart_item_id,
  b.item_id AS buy_item_id
FROM v a JOIN v b ON a.user_id = b.user_id AND a.w = b.w WHERE a.behavior = 'cart' AND b.behavior = 'buy'
"""

WINDOW_COGROUP_SQL = f"""
SELECT item_id, ts_s * 1000 AS window_start_ms,
  coalesce(list(seq ORDER BY seq) FILTER (WHERE behavior = 'cart'), []) AS cart_seqs,
  coalesce(list(seq ORDER BY seq) FILTER (WHERE behavior = 'buy'), []) AS buy_seqs
FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND {VALID_TIME_SQL} AND behavior IN ('cart', 'buy')
GROUP BY 1, 2
"""

DEDUP_REPLAYED_EVENTS_SQL = """
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, ts_s FROM user_behavior
GROUP BY user_id, item_id, category_id, behavior, ts_s
"""

EVENT_TIME_ASCENDING_SQL = f"""
SELECT seq, {_ts_sql('ts_s * 1000')} AS event_ts, max_before_ms, coalesce(ts_s * 1000 < max_before_ms, false) AS violation
FROM (SELECT *, max(ts_s * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before_ms
      FROM user_behavior WHERE ts_s IS NOT NULL)
"""

PROJECT_POSITIONS_SQL = "SELECT seq, user_id, category_id FROM user_behavior"

CONNECT_SHARED_STATE_SQL = f"""
WITH d AS (
  SELECT seq, category_id, 'category:' || category_id::VARCHAR AS k, ts_s * 1000000 AS t FROM user_behavior
  WHERE category_id IS NOT NULL AND {VALID_TIME_SQL}),
m AS (
  SELECT d.seq, max(struct_pack(t := epoch_us(c.ts), s := c.seq, v := c.value)) AS best
  FROM d JOIN kv_changes c ON c.key = d.k AND epoch_us(c.ts) <= d.t GROUP BY d.seq)
SELECT d.seq, d.category_id, m.best.v AS control_value FROM d LEFT JOIN m ON d.seq = m.seq
"""

BEHAVIOR_LOG_INGEST_SQL = f"""
SELECT seq, user_id, item_id, category_id, behavior, {_ts_sql('ts_s * 1000')} AS event_ts,
  (DATE '1970-01-01' + (floor(ts_s / 86400))::INT) AS event_date
FROM user_behavior
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy') AND {VALID_TIME_SQL}
"""

KEYED_BUFFER_FLUSH_SQL = f"""
WITH c AS (
  SELECT (floor(ts_s * 1000 / 300000)::BIGINT + i) * 300000 AS window_end_ms, item_id, count(*) AS view_count
  FROM user_behavior, range(1, 13) r(i)
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND behavior = 'pv' AND {VALID_TIME_SQL} GROUP BY 1, 2)
SELECT window_end_ms::BIGINT AS window_end_ms, count(*) AS n_items, sum(view_count)::BIGINT AS total_views,
  list(item_id ORDER BY view_count DESC, item_id)[1:3] AS top_items
FROM c GROUP BY 1
"""

SINK_TOPIC_JSON_SQL = """
SELECT NULL::VARCHAR AS key, '{' || concat_ws(',',
    CASE WHEN user_id IS NOT NULL THEN '"userId":' || user_id END,
    CASE WHEN item_id IS NOT NULL THEN '"itemId":' || item_id END,
    CASE WHEN category_id IS NOT NULL THEN '"categoryId":' || category_id END,
    CASE WHEN behavior IS NOT NULL THEN '"behavior":' || to_json(behavior) END,
    CASE WHEN ts_s IS NOT NULL THEN '"timestamp":' || ts_s END) || '}' AS value
FROM user_behavior
"""
