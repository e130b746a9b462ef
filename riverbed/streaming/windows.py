"""Window operators on streams that keep a window's rows until it closes.

Both use a watermarked aggregation in append mode: a window's rows are
gathered with ``collect_list`` in Spark's state store and its result is
emitted once the watermark passes the window's end. The lists are bounded by
the window: one millisecond of check-ins, or one minute of one sensor key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.plans.check_ins import decode_check_ins
from riverbed.plans.events import decode_events

CHECK_IN_DELAY = "1 minute"
SENSOR_DELAY = "30 minutes"


def window_all_rows_stream(messages: DataFrame, delay: str = CHECK_IN_DELAY) -> DataFrame:
    """Unkeyed 1 ms windows of check-in time: every check-in re-emitted with
    the number of check-ins in its millisecond, once that millisecond closed."""
    d = decode_check_ins(messages).where(F.col("valid") & F.col("check_in_time").isNotNull())
    windows = (
        d.withWatermark("check_in_time", delay)
        .groupBy(F.window("check_in_time", "1 millisecond").alias("w"))
        .agg(F.collect_list(F.struct("topic", "partition", "offset", "id", "check_in_time")).alias("rows"))
    )
    return windows.select(F.size("rows").cast("bigint").alias("window_count"), F.explode("rows").alias("r")).select(
        "r.topic", "r.partition", "r.offset", "r.id", "r.check_in_time", "window_count"
    )


def window_keep_last_stream(lines: DataFrame, keep: int = 10, delay: str = SENSOR_DELAY) -> DataFrame:
    """Per key and minute of event time, aggregates over the ``keep`` most
    recently arrived rows, emitted once the minute closed."""
    ev = decode_events(lines)
    windows = (
        ev.withWatermark("ts", delay)
        .groupBy("key", F.window("ts", "1 minute").alias("w"))
        .agg(F.collect_list(F.struct((-F.col("seq")).alias("neg_seq"), "seq", "ts_ms")).alias("rows"))
    )
    kept = windows.select("key", "w", F.slice(F.sort_array("rows"), 1, keep).alias("kept"))
    return kept.select(
        "key",
        F.unix_millis("w.start").alias("window_start_ms"),
        F.size("kept").cast("bigint").alias("n"),
        F.array_min(F.transform("kept", lambda r: r["ts_ms"])).alias("min_ms"),
        F.array_max(F.transform("kept", lambda r: r["ts_ms"])).alias("max_ms"),
        F.array_min(F.transform("kept", lambda r: r["seq"])).alias("first_kept_seq"),
    )


def start_append(df: DataFrame, root: str, name: str, trigger: dict | None = None):
    """Append a stream's results to ``<root>/<name>`` with the exactly-once file sink."""
    return (
        df.writeStream.outputMode("append").format("parquet")
        .option("path", f"{root}/{name}").option("checkpointLocation", f"{root}/_checkpoint_{name}")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def late_rows_allowed_stream(lines: DataFrame, delay_ms: int = 3_000, grace_ms: int = 10_000) -> DataFrame:
    """Rows per key and 4 s event-time window, accepting rows until the
    watermark (delay plus grace behind the newest time) passes the window;
    in update mode every accepted late row revises its window's count."""
    ev = decode_events(lines)
    return (
        ev.withWatermark("ts", f"{delay_ms + grace_ms} milliseconds")
        .groupBy("key", F.window("ts", "4 seconds").alias("w"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("key", F.unix_millis("w.start").alias("window_start_ms"), "n")
    )


def _assigned_window_step(key, batches, state):
    """State per assigned window: buys so far and the distinct buyers."""
    import pandas as pd

    name, start_ms, end_ms = key
    if state.hasTimedOut:
        buys, users = state.get
        state.remove()
        yield pd.DataFrame({
            "window_name": [name], "window_start_ms": [int(start_ms)], "window_end_ms": [int(end_ms)],
            "buys": [int(buys)], "buyers": [len(users)],
        })
        return
    if int(end_ms) <= state.getCurrentWatermarkMs():
        return
    rows = pd.concat(list(batches), ignore_index=True)
    buys, users = state.get if state.exists else (0, [])
    merged = set(int(u) for u in users) | set(int(u) for u in rows["user_id"].unique())
    state.update((int(buys) + len(rows), sorted(merged)))
    state.setTimeoutTimestamp(int(end_ms))


def assigned_window_buys(log_stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Buys and distinct buyers per caller-defined window (each UTC day and
    its 09:00-18:00 peak); a window is emitted once the watermark passes its
    end. Rows fall in several windows at once."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    from riverbed.functions.timing import in_seconds
    from riverbed.plans.behavior import day_and_peak

    buys = log_stream.where(
        (F.col("behavior") == "buy") & F.col("user_id").isNotNull() & in_seconds("ts_s")
    ).select("user_id", F.timestamp_seconds("ts_s").alias("ts"), (F.col("ts_s") * 1000).alias("t"))
    assigned = buys.withWatermark("ts", delay).select("user_id", "ts", F.explode(day_and_peak("t")).alias("w")).select(
        "user_id", "ts", F.col("w.name").alias("window_name"), F.col("w.s").alias("window_start_ms"),
        F.col("w.e").alias("window_end_ms"),
    )
    return assigned.groupBy("window_name", "window_start_ms", "window_end_ms").applyInPandasWithState(
        _assigned_window_step,
        "window_name string, window_start_ms bigint, window_end_ms bigint, buys bigint, buyers bigint",
        "buys bigint, users array<bigint>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _minute_windows(lines: DataFrame, delay: str):
    ev = decode_events(lines)
    return ev.withWatermark("ts", delay).groupBy("key", F.window("ts", "1 minute").alias("w"))


def window_builtin_aggs_stream(lines: DataFrame, delay: str = SENSOR_DELAY) -> DataFrame:
    """Per key and minute: n, sum, min, max and the seqs holding the min and
    max (earliest on ties), emitted once the minute closed."""
    agg = _minute_windows(lines, delay).agg(
        F.count(F.lit(1)).alias("n"), F.sum("ts_ms").alias("sum_ms"), F.min("ts_ms").alias("min_ms"),
        F.max("ts_ms").alias("max_ms"), F.min(F.struct("ts_ms", "seq")).alias("lo"),
        F.max(F.struct(F.col("ts_ms"), (-F.col("seq")).alias("neg_seq"))).alias("hi"),
    )
    return agg.select(
        "key", F.col("w.start").alias("window_start"), "n", "sum_ms", "min_ms", "max_ms",
        F.col("lo.seq").alias("min_by_seq"), (-F.col("hi.neg_seq")).alias("max_by_seq"),
    )


def window_fold_stream(lines: DataFrame, seed: str = "", delay: str = SENSOR_DELAY) -> DataFrame:
    """Per key and minute, the rows folded in seq order into ``ts_ms;`` text."""
    agg = _minute_windows(lines, delay).agg(F.collect_list(F.struct("seq", "ts_ms")).alias("rows"))
    acc = F.aggregate(F.sort_array("rows"), F.lit(seed), lambda a, r: F.concat(a, r["ts_ms"].cast("string"), F.lit(";")))
    return agg.select("key", F.col("w.start").alias("window_start"), acc.alias("acc"))


def window_sorted_events_stream(lines: DataFrame, delay: str = SENSOR_DELAY) -> DataFrame:
    """Per key and 4 s window, its event times in ascending order."""
    ev = decode_events(lines)
    agg = ev.withWatermark("ts", delay).groupBy("key", F.window("ts", "4 seconds").alias("w")).agg(
        F.sort_array(F.collect_list("ts_ms")).alias("sorted_ms")
    )
    return agg.select("key", F.unix_millis("w.start").alias("window_start_ms"), "sorted_ms")


def window_reduce_stream(lines: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Per word and 5 s tumbling window of arrival time, the merged count."""
    from riverbed.plans.text import explode_tokens

    tok = explode_tokens(lines, "words", "word", keep=("arrival_ts",))
    agg = tok.withWatermark("arrival_ts", delay).groupBy("word", F.window("arrival_ts", "5 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return agg.select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
