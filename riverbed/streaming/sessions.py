"""Activity sessions on a stream with Spark's own ``session_window``.

Rows carry their event time and a watermark whose delay covers the feed's
disorder; a session is appended once the watermark passes its end (last
action plus the gap), so late actions within the delay still extend or merge
sessions before they are emitted. The gap may be a column (a per-row gap).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.timing import in_seconds

#: Disorder the behaviour feed is allowed before a row is dropped as late.
SESSION_DELAY = "3 hours"


def session_counts(log_stream: DataFrame, gap: str | Column = "10 minutes", delay: str = SESSION_DELAY) -> DataFrame:
    """``user_id, session_start_ms, session_end_ms, n`` per closed session."""
    rows = log_stream.where(
        F.col("user_id").isNotNull() & in_seconds("ts_s")
    ).select("user_id", "behavior", F.timestamp_seconds("ts_s").alias("ts"))
    sessions = (
        rows.withWatermark("ts", delay)
        .groupBy("user_id", F.session_window("ts", gap).alias("s"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return sessions.select(
        "user_id", F.unix_millis("s.start").alias("session_start_ms"), F.unix_millis("s.end").alias("session_end_ms"), "n"
    )


def start_sessions(log_stream: DataFrame, root: str, gap: str | Column = "10 minutes", delay: str = SESSION_DELAY, trigger: dict | None = None):
    """Append closed sessions to ``<root>/sessions`` (file sink, exactly once)."""
    return (
        session_counts(log_stream, gap, delay).writeStream.outputMode("append").format("parquet")
        .option("path", f"{root}/sessions").option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def session_window_stream(spark, base_dir: str, root: str | None = None):
    """Run the session stream over the behaviour log to the end of the
    available input; returns the sessions closed by then."""
    from riverbed.session import scratch_path
    from riverbed.sources.tables import read_table_stream
    from riverbed.streaming.ordered import run_to_end

    root = root or scratch_path(spark, "session_window_stream")
    run_to_end(start_sessions(read_table_stream(spark, base_dir, "user_behavior"), root))
    return spark.read.schema(
        "user_id bigint, session_start_ms bigint, session_end_ms bigint, n bigint"
    ).parquet(f"{root}/sessions")
