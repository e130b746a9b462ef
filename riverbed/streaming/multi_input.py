"""Windows over two feeds that close at the pace of the slower feed.

Each feed gets its own event-time watermark; after the union, Spark keeps the
minimum of the input watermarks (``spark.sql.streaming.multipleWatermarkPolicy``
= ``min``), so a window is appended only once *both* feeds have moved past
its end. A fast feed cannot close a window on a slow one, and after a
restart the watermark stays put until every feed has delivered rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.plans.behavior import valid_actions
from riverbed.plans.events import decode_events
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table_stream
from riverbed.streaming.ordered import run_to_end

WINDOW = "1 minute"
SENSOR_DELAY = "3 seconds"
BEHAVIOR_DELAY = "1 minute"


def feed_window_counts(
    sensor_lines: DataFrame,
    behavior_log: DataFrame,
    window: str = WINDOW,
    sensor_delay: str = SENSOR_DELAY,
    behavior_delay: str = BEHAVIOR_DELAY,
) -> DataFrame:
    """Rows per feed and tumbling event-time window, over both feeds."""
    sensor = decode_events(sensor_lines).select(F.lit("sensor").alias("feed"), "ts").withWatermark("ts", sensor_delay)
    actions = valid_actions(behavior_log).select(
        F.lit("behavior").alias("feed"), F.timestamp_seconds("ts_s").alias("ts")
    ).withWatermark("ts", behavior_delay)
    both = sensor.unionByName(actions)
    return both.groupBy("feed", F.window("ts", window).alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
        "feed", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"
    )


def start_multi_input_windows(sensor_lines: DataFrame, behavior_log: DataFrame, root: str, trigger: dict | None = None, **kw):
    """Append each closed (feed, window) count to ``<root>/windows``."""
    counts = feed_window_counts(sensor_lines, behavior_log, **kw)
    return (
        counts.writeStream.outputMode("append").format("parquet")
        .option("path", f"{root}/windows").option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def multi_input_windows(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Per-feed window counts emitted as the slower feed's watermark allows."""
    root = root or scratch_path(spark, "multi_input_windows")
    q = start_multi_input_windows(
        read_table_stream(spark, base_dir, "event_lines"), read_table_stream(spark, base_dir, "user_behavior"), root
    )
    run_to_end(q)
    return spark.read.schema("feed string, window_start timestamp, window_end timestamp, n bigint").parquet(f"{root}/windows")
