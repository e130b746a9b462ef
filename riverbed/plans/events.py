"""Jobs over the sensor feed: ``key,epoch_ms`` lines as received on a socket.

Lines are decoded once (:func:`decode_events`); unparsable lines go to a
quarantine output. Event-time windows are aligned to the epoch on the
millisecond value; arrival order is ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.records import event_line_columns, millis_to_ts
from riverbed.functions.timing import MINUTE_MS, floor_to, render_ms
from riverbed.operators.lateness import classify_late, with_running_max
from riverbed.operators.ranking import top_n
from riverbed.operators.running import Running, running
from riverbed.operators.windows import count_windows, sliding_extremes
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table

#: Window size and allowed disorder of the out-of-order demo feed.
DISORDER_WINDOW_MS = 4_000
DISORDER_DELAY_MS = 3_000
DEFAULT_GRACE_MS = 10_000


def decode_events(lines: DataFrame) -> DataFrame:
    """``seq, key, ts_ms, ts, arrival_ts`` of every line that parses."""
    parsed = lines.select("seq", "arrival_ts", *event_line_columns("line"))
    return parsed.where("parsed").select(
        "seq", "key", "ts_ms", millis_to_ts(F.col("ts_ms")).alias("ts"), "arrival_ts"
    )


def event_rejects(lines: DataFrame) -> DataFrame:
    """``seq, line`` of every line that does not parse."""
    flag = event_line_columns("line")[2]
    return lines.where(~flag).select("seq", "line")


def decoded_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_events(read_table(spark, base_dir, "event_lines"))


def decode_event_log(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Decoded events; rejected lines are written with their seq to
    ``quarantine_path`` (a fresh folder under the checkpoint root by default)."""
    lines = read_table(spark, base_dir, "event_lines")
    path = quarantine_path or scratch_path(spark, "event_rejects")
    event_rejects(lines).write.mode("errorifexists").parquet(path)
    return decode_events(lines)


def _window4(df: DataFrame) -> DataFrame:
    start = floor_to(F.col("ts_ms"), DISORDER_WINDOW_MS)
    return df.withColumn("window_start_ms", start)


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per key in fixed 4-second windows."""
    ev = _window4(decoded_events(spark, base_dir))
    return ev.groupBy("key", "window_start_ms").agg(F.count(F.lit(1)).alias("n")).select(
        "key", "window_start_ms", (F.col("window_start_ms") + DISORDER_WINDOW_MS).alias("window_end_ms"), "n"
    )


def summarize_windows(ev: DataFrame) -> DataFrame:
    """Per key and 4 s window: count, first and last time, members by seq."""
    return ev.groupBy("key", "window_start_ms").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.sort_array(F.collect_list(F.struct("seq", "ts_ms"))).alias("__m"),
    ).select(
        "key",
        "window_start_ms",
        (F.col("window_start_ms") + DISORDER_WINDOW_MS).alias("window_end_ms"),
        "row_count",
        "first_ms",
        "last_ms",
        F.transform("__m", lambda m: m["ts_ms"]).alias("members"),
    )


def window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and 4-second window: count, first/last time, members in arrival order."""
    return summarize_windows(_window4(decoded_events(spark, base_dir)))


def window_sorted_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and 4-second window, the event times in ascending order."""
    ev = _window4(decoded_events(spark, base_dir))
    return ev.groupBy("key", "window_start_ms").agg(F.sort_array(F.collect_list("ts_ms")).alias("sorted_ms"))


def render_window_report(summary: DataFrame) -> DataFrame:
    """One printable report per window summary."""
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("key: "), F.col("key")),
        F.concat(F.lit("count: "), F.col("row_count").cast("string")),
        F.concat(F.lit("members: "), F.array_join(F.transform("members", lambda m: m.cast("string")), ",")),
        F.concat(F.lit("first: "), render_ms(F.col("first_ms"))),
        F.concat(F.lit("last: "), render_ms(F.col("last_ms"))),
        F.concat(F.lit("window: "), render_ms(F.col("window_start_ms")), F.lit(" - "), render_ms(F.col("window_end_ms"))),
    )
    return summary.select("key", "window_start_ms", report.alias("report"))


def window_report(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Window summaries as readable text: landed once as a table under
    ``<out_path>/table`` and written as text lines to ``<out_path>/text``."""
    from riverbed.sinks.text import write_lines

    root = out_path or scratch_path(spark, "window_report")
    render_window_report(window_summary(spark, base_dir)).write.mode("errorifexists").parquet(f"{root}/table")
    landed = spark.read.parquet(f"{root}/table").select("key", "window_start_ms", "report")
    write_lines(landed.select(F.col("report").alias("line")), f"{root}/text")
    return landed


def _minute(df: DataFrame) -> DataFrame:
    return df.withColumn("__wms", floor_to(F.col("ts_ms"), MINUTE_MS))


def window_builtin_aggs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and minute: n, sum, min, max and the seqs holding min and max; a sum or start beyond its type is null."""
    ev = _minute(decoded_events(spark, base_dir))
    agg = ev.groupBy("key", "__wms").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_sum("ts_ms").alias("sum_ms"),
        F.min("ts_ms").alias("min_ms"),
        F.max("ts_ms").alias("max_ms"),
        F.min(F.struct("ts_ms", "seq")).alias("__lo"),
        F.max(F.struct(F.col("ts_ms"), (-F.col("seq")).alias("neg_seq"))).alias("__hi"),
    )
    return agg.select(
        "key",
        millis_to_ts(F.col("__wms")).alias("window_start"),
        "n",
        "sum_ms",
        "min_ms",
        "max_ms",
        F.col("__lo.seq").alias("min_by_seq"),
        (-F.col("__hi.neg_seq")).alias("max_by_seq"),
    )


def window_fold(spark: SparkSession, base_dir: str, seed: str = "") -> DataFrame:
    """Per key and minute, the rows folded in seq order into ``ts_ms;`` text."""
    ev = _minute(decoded_events(spark, base_dir))
    agg = ev.groupBy("key", "__wms").agg(F.sort_array(F.collect_list(F.struct("seq", "ts_ms"))).alias("__rows"))
    acc = F.aggregate("__rows", F.lit(seed), lambda acc, r: F.concat(acc, r["ts_ms"].cast("string"), F.lit(";")))
    return agg.select("key", millis_to_ts(F.col("__wms")).alias("window_start"), acc.alias("acc"))


def _numbered(ev: DataFrame, by: list[str], name: str = "k") -> DataFrame:
    return running(ev, [Running(name, "count")], ["seq"], by)


def count_window_tumbling(spark: SparkSession, base_dir: str, size: int = 100) -> DataFrame:
    """Per key, one result for every ``size`` rows; an unfilled tail gives nothing."""
    ev = _numbered(decoded_events(spark, base_dir), ["key"])
    return count_windows(
        ev, ["key"], "k", size,
        [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.min("ts_ms").alias("min_ms"), F.max("ts_ms").alias("max_ms")],
    ).select("key", "window_index", "first_seq", "last_seq", "min_ms", "max_ms")


def count_window_sliding(spark: SparkSession, base_dir: str, size: int = 100, slide: int = 5) -> DataFrame:
    """Per key, every ``slide`` rows, aggregates of the last ``size`` rows."""
    ev = _numbered(decoded_events(spark, base_dir), ["key"])
    return sliding_extremes(ev, ["key"], "k", size, slide, "ts_ms").select(
        "key", "k", "n", F.col("low").alias("min_ms"), F.col("high").alias("max_ms")
    )


def window_early_results(spark: SparkSession, base_dir: str, every: int = 10, mode: str = "accumulate") -> DataFrame:
    """Interim results every ``every`` rows of a key's minute window.

    ``accumulate`` reports all rows so far; ``purge`` only the rows since the
    previous firing. Rows after the last firing give nothing.
    """
    if mode not in ("accumulate", "purge"):
        raise ValueError("mode is 'accumulate' or 'purge'")
    ev = decoded_events(spark, base_dir).withColumn("window_start_ms", floor_to(F.col("ts_ms"), MINUTE_MS))
    ev = _numbered(ev, ["key", "window_start_ms"])
    firings = count_windows(ev, ["key", "window_start_ms"], "k", every, [F.max("ts_ms").alias("max_ms")])
    firings = firings.withColumn("fire_index", F.col("window_index") + 1)
    if mode == "purge":
        return firings.select("key", "window_start_ms", "fire_index", F.lit(every).cast("bigint").alias("n"), "max_ms")
    cum = running(firings, [Running("cum_max", "max", F.col("max_ms"))], ["fire_index"], ["key", "window_start_ms"])
    return cum.select(
        "key", "window_start_ms", "fire_index", (F.col("fire_index") * every).cast("bigint").alias("n"),
        F.col("cum_max").alias("max_ms"),
    )


def window_keep_last(spark: SparkSession, base_dir: str, keep: int = 10) -> DataFrame:
    """Per key and minute, aggregates over the ``keep`` most recently arrived rows."""
    ev = decoded_events(spark, base_dir).withColumn("window_start_ms", floor_to(F.col("ts_ms"), MINUTE_MS))
    kept = top_n(ev, ["key", "window_start_ms"], [F.col("seq").desc()], keep, "__r")
    return kept.groupBy("key", "window_start_ms").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts_ms").alias("min_ms"), F.max("ts_ms").alias("max_ms"),
        F.min("seq").alias("first_kept_seq"),
    )


def _classified(spark: SparkSession, base_dir: str, grace_ms: int = 0) -> DataFrame:
    return classify_late(decoded_events(spark, base_dir), "ts_ms", DISORDER_WINDOW_MS, DISORDER_DELAY_MS, grace_ms)


def late_rows_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows kept after dropping those whose 4 s window had closed (3 s delay)."""
    return _classified(spark, base_dir).where("accepted").select("seq", "key", "ts_ms", "window_end_ms")


def late_rows_side_output(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The rows :func:`late_rows_drop` rejects, with the watermark they saw,
    written to their own table (a fresh folder by default) and read back."""
    late = _classified(spark, base_dir).where(~F.col("accepted")).select(
        "seq", "key", "ts_ms", "window_end_ms", "watermark_before_ms"
    )
    path = out_path or scratch_path(spark, "late_rows")
    late.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("seq", "key", "ts_ms", "window_end_ms", "watermark_before_ms")


def late_rows_allowed(spark: SparkSession, base_dir: str, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Per key and window, rows accepted within ``grace_ms`` after the window
    closed, and how many times the window's result was fired."""
    acc = _classified(spark, base_dir, grace_ms).where("accepted")
    revises = F.col("watermark_before_ms") >= F.col("window_end_ms") - 1
    return acc.groupBy("key", "window_start_ms").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(1) + F.count(F.when(revises, True))).cast("bigint").alias("fires"),
    )


def late_rows_per_window_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and window, kept rows, late rows and how late the latest was."""
    c = _classified(spark, base_dir)
    late_by = F.when(~F.col("accepted"), F.col("watermark_before_ms") - (F.col("window_end_ms") - 1))
    return c.groupBy("key", "window_start_ms").agg(
        F.count(F.when(F.col("accepted"), True)).alias("kept"),
        F.count(F.when(~F.col("accepted"), True)).alias("late"),
        F.max(late_by).alias("max_late_by_ms"),
    )


def out_of_order_summaries(events: DataFrame) -> DataFrame:
    """Window summaries of the rows that are not late (4 s windows, 3 s delay)."""
    c = classify_late(events, "ts_ms", DISORDER_WINDOW_MS, DISORDER_DELAY_MS)
    return summarize_windows(c.where("accepted").select("seq", "key", "ts_ms", "window_start_ms"))


def out_of_order_windows_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The out-of-order window summaries computed on the whole table at once."""
    return out_of_order_summaries(decoded_events(spark, base_dir))


def event_time_bounded_disorder(spark: SparkSession, base_dir: str, delay_ms: int = DISORDER_DELAY_MS) -> DataFrame:
    """Per row: event time, the maximum so far, the watermark and how far behind."""
    ev = with_running_max(decoded_events(spark, base_dir), "ts_ms")
    return ev.select(
        "seq", "key", "ts_ms", "max_ms", (F.col("max_ms") - delay_ms).alias("watermark_ms"),
        (F.col("max_ms") - F.col("ts_ms")).alias("behind_ms"),
    )


def arrival_time_stamp(spark: SparkSession, base_dir: str, clock=None) -> DataFrame:
    """Each line stamped with the time it arrived: ``clock`` (a column name or
    Column), by default the current time at read."""
    lines = read_table(spark, base_dir, "event_lines")
    if clock is None:
        stamp = F.current_timestamp()
    elif isinstance(clock, str):
        stamp = F.col(clock)
    else:
        stamp = clock
    return lines.select("seq", "line", stamp.alias("stamp_ts"))


def arrival_time_stamp_clocked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival stamps taken from the receive time recorded with each line."""
    return arrival_time_stamp(spark, base_dir, clock="arrival_ts")


def arrival_lag_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per hour of arrival: exact count and approximate p50, p90, p99 of how
    far events trail their arrival. ``accuracy`` bounds the rank error to
    ``n / accuracy`` with bounded memory per group."""
    ev = decoded_events(spark, base_dir)
    lag = F.unix_millis("arrival_ts") - F.col("ts_ms")
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    hour = F.timestamp_millis(floor_to(F.unix_millis("arrival_ts"), 3_600_000))
    agg = ev.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q")
    )
    return agg.select("hour_start", "n", F.col("__q")[0].alias("p50_ms"), F.col("__q")[1].alias("p90_ms"), F.col("__q")[2].alias("p99_ms"))


# DuckDB statements of the same results, used as independent checks.
def ts_sql(ms: str) -> str:
    """DuckDB expression: epoch milliseconds to an instant."""
    return f"(to_timestamp(0) + to_microseconds(({ms}) * 1000))"


DECODED_EVENTS_SQL = f"""
SELECT seq, key, ts_ms, {ts_sql('ts_ms')} AS ts, arrival_ts FROM (
  SELECT seq, arrival_ts, f[1] AS key,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_ms, len(f) AS nf
  FROM (SELECT seq, arrival_ts, string_split(line, ',') AS f FROM event_lines))
WHERE nf >= 2 AND key <> '' AND ts_ms IS NOT NULL
"""

DECODE_EVENT_LOG_SQL = DECODED_EVENTS_SQL

TUMBLING_WINDOW_SQL = f"""
SELECT key, (floor(ts_ms / 4000) * 4000)::BIGINT AS window_start_ms, (floor(ts_ms / 4000) * 4000 + 4000)::BIGINT AS window_end_ms,
  count(*) AS n FROM ({DECODED_EVENTS_SQL}) GROUP BY 1, 2, 3
"""

WINDOW_SUMMARY_SQL = f"""
SELECT key, (floor(ts_ms / 4000) * 4000)::BIGINT AS window_start_ms, (floor(ts_ms / 4000) * 4000 + 4000)::BIGINT AS window_end_ms,
  count(*) AS row_count, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms, list(ts_ms ORDER BY seq) AS members
FROM ({DECODED_EVENTS_SQL}) GROUP BY 1, 2, 3
"""

WINDOW_SORTED_EVENTS_SQL = f"""
SELECT key, (floor(ts_ms / 4000) * 4000)::BIGINT AS window_start_ms, list(ts_ms ORDER BY ts_ms) AS sorted_ms
FROM ({DECODED_EVENTS_SQL}) GROUP BY 1, 2
"""


def _fmt_sql(ms: str) -> str:
    return f"strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%d %H:%M:%S.%g')"


WINDOW_REPORT_SQL = f"""
SELECT key, window_start_ms,
  'key: ' || key || chr(10) || 'count: ' || row_count || chr(10) || 'members: ' || array_to_string(members, ',') || chr(10)
  || 'first: ' || {_fmt_sql('first_ms')} || chr(10) || 'last: ' || {_fmt_sql('last_ms')} || chr(10)
  || 'window: ' || {_fmt_sql('window_start_ms')} || ' - ' || {_fmt_sql('window_end_ms')} AS report
FROM ({WINDOW_SUMMARY_SQL})
"""

WINDOW_BUILTIN_AGGS_SQL = f"""
SELECT key, {ts_sql('(floor(ts_ms / 60000) * 60000)::BIGINT')} AS window_start, count(*) AS n, sum(ts_ms)::BIGINT AS sum_ms,
  min(ts_ms) AS min_ms, max(ts_ms) AS max_ms, arg_min(seq, (ts_ms, seq)) AS min_by_seq, arg_max(seq, (ts_ms, -seq)) AS max_by_seq
FROM ({DECODED_EVENTS_SQL}) GROUP BY key, floor(ts_ms / 60000)
"""

WINDOW_FOLD_SQL = f"""
SELECT key, {ts_sql('(floor(ts_ms / 60000) * 60000)::BIGINT')} AS window_start,
  string_agg(ts_ms::VARCHAR || ';', '' ORDER BY seq) AS acc
FROM ({DECODED_EVENTS_SQL}) GROUP BY key, floor(ts_ms / 60000)
"""

NUMBERED_EVENTS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS k FROM ({DECODED_EVENTS_SQL})
"""

COUNT_WINDOW_TUMBLING_SQL = f"""
SELECT key, ((k - 1) // 100)::BIGINT AS window_index, min(seq) AS first_seq, max(seq) AS last_seq,
  min(ts_ms) AS min_ms, max(ts_ms) AS max_ms
FROM ({NUMBERED_EVENTS_SQL}) GROUP BY 1, 2 HAVING count(*) = 100
"""

COUNT_WINDOW_SLIDING_SQL = f"""
SELECT key, k::BIGINT AS k, count(*) OVER w AS n, min(ts_ms) OVER w AS min_ms, max(ts_ms) OVER w AS max_ms
FROM ({NUMBERED_EVENTS_SQL})
WINDOW w AS (PARTITION BY key ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
QUALIFY k % 5 = 0
"""

WINDOW_EARLY_RESULTS_SQL = f"""
WITH n AS (
  SELECT *, (floor(ts_ms / 60000) * 60000)::BIGINT AS window_start_ms,
    row_number() OVER (PARTITION BY key, floor(ts_ms / 60000) ORDER BY seq) AS k,
    max(ts_ms) OVER (PARTITION BY key, floor(ts_ms / 60000) ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run_max
  FROM ({DECODED_EVENTS_SQL}))
SELECT key, window_start_ms, (k // 10)::BIGINT AS fire_index, k::BIGINT AS n, run_max AS max_ms FROM n WHERE k % 10 = 0
"""

WINDOW_KEEP_LAST_SQL = f"""
SELECT key, window_start_ms, count(*) AS n, min(ts_ms) AS min_ms, max(ts_ms) AS max_ms, min(seq) AS first_kept_seq
FROM (SELECT *, (floor(ts_ms / 60000) * 60000)::BIGINT AS window_start_ms,
        row_number() OVER (PARTITION BY key, floor(ts_ms / 60000) ORDER BY seq DESC) AS r
      FROM ({DECODED_EVENTS_SQL})) WHERE r <= 10 GROUP BY 1, 2
"""

CLASSIFIED_EVENTS_SQL = f"""
SELECT *, (floor(ts_ms / 4000) * 4000)::BIGINT AS window_start_ms, (floor(ts_ms / 4000) * 4000 + 4000)::BIGINT AS window_end_ms,
  max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_before_ms
FROM ({DECODED_EVENTS_SQL})
"""

LATE_ROWS_DROP_SQL = f"""
SELECT seq, key, ts_ms, window_end_ms FROM ({CLASSIFIED_EVENTS_SQL})
WHERE watermark_before_ms IS NULL OR window_end_ms - 1 > watermark_before_ms
"""

LATE_ROWS_SIDE_OUTPUT_SQL = f"""
SELECT seq, key, ts_ms, window_end_ms, watermark_before_ms FROM ({CLASSIFIED_EVENTS_SQL})
WHERE NOT (watermark_before_ms IS NULL OR window_end_ms - 1 > watermark_before_ms)
"""

LATE_ROWS_ALLOWED_SQL = f"""
SELECT key, window_start_ms, count(*) AS n,
  (1 + count(*) FILTER (WHERE watermark_before_ms >= window_end_ms - 1))::BIGINT AS fires
FROM ({CLASSIFIED_EVENTS_SQL})
WHERE watermark_before_ms IS NULL OR window_end_ms - 1 + 10000 > watermark_before_ms GROUP BY 1, 2
"""

LATE_ROWS_PER_WINDOW_REPORT_SQL = f"""
SELECT key, window_start_ms,
  count(*) FILTER (WHERE watermark_before_ms IS NULL OR window_end_ms - 1 > watermark_before_ms) AS kept,
  count(*) FILTER (WHERE NOT (watermark_before_ms IS NULL OR window_end_ms - 1 > watermark_before_ms)) AS late,
  max(watermark_before_ms - (window_end_ms - 1)) FILTER (WHERE NOT (watermark_before_ms IS NULL OR window_end_ms - 1 > watermark_before_ms)) AS max_late_by_ms
FROM ({CLASSIFIED_EVENTS_SQL}) GROUP BY 1, 2
"""

OUT_OF_ORDER_WINDOWS_SQL = f"""
SELECT key, window_start_ms, window_end_ms, count(*) AS row_count, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
  list(ts_ms ORDER BY seq) AS members
FROM ({CLASSIFIED_EVENTS_SQL})
WHERE watermark_before_ms IS NULL OR window_end_ms - 1 > watermark_before_ms GROUP BY 1, 2, 3
"""

EVENT_TIME_BOUNDED_DISORDER_SQL = f"""
SELECT seq, key, ts_ms, max_ms, max_ms - 3000 AS watermark_ms, max_ms - ts_ms AS behind_ms FROM (
  SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_ms FROM ({DECODED_EVENTS_SQL}))
"""

ARRIVAL_TIME_STAMP_SQL = "SELECT seq, line, arrival_ts AS stamp_ts FROM event_lines"
