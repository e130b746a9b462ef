"""Stream jobs over the sensor socket feed (``key,epoch_ms`` lines).

``out_of_order_windows`` decides lateness row by row in arrival order (see
:mod:`riverbed.streaming.ordered`), keeps per-window summaries of the
still-open windows between micro-batches and emits a window's summary once
the watermark passes its last instant. ``event_log_ingest`` lands decoded
lines in a date-partitioned table with Spark's file sink, whose commit log
makes the landing exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.lateness import accepted
from riverbed.operators.running import Running, running
from riverbed.plans.events import DISORDER_DELAY_MS, DISORDER_WINDOW_MS, decode_events, event_rejects
from riverbed.functions.timing import floor_to, utc_date
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table_stream
from riverbed.streaming.ordered import BatchSnapshots, run_to_end

SUMMARY_COLS = ["key", "window_start_ms", "window_end_ms", "row_count", "first_ms", "last_ms", "members"]


def _classify(events: DataFrame, carry_max: int | None) -> DataFrame:
    ranked = running(events, [Running("__prev", "max", F.col("ts_ms"))], ["seq"], inclusive=False)
    wm = F.greatest(F.col("__prev"), F.lit(carry_max).cast("bigint")) - F.lit(DISORDER_DELAY_MS)
    start = floor_to(F.col("ts_ms"), DISORDER_WINDOW_MS)
    out = ranked.withColumn("watermark_before_ms", wm).withColumn("window_start_ms", start).withColumn(
        "window_end_ms", start + F.lit(DISORDER_WINDOW_MS)
    )
    return out.withColumn("accepted", accepted(F.col("watermark_before_ms"), F.col("window_end_ms")))


def _partials(kept: DataFrame) -> DataFrame:
    return kept.groupBy("key", "window_start_ms").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("ts_ms").alias("first_ms"),
        F.max("ts_ms").alias("last_ms"),
        F.collect_list(F.struct("seq", "ts_ms")).alias("rows"),
    )


def _merge(parts: DataFrame) -> DataFrame:
    return parts.groupBy("key", "window_start_ms").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.flatten(F.collect_list("rows")).alias("rows"),
    )


def _emit(windows: DataFrame) -> DataFrame:
    return windows.select(
        "key", "window_start_ms", (F.col("window_start_ms") + DISORDER_WINDOW_MS).alias("window_end_ms"),
        "row_count", "first_ms", "last_ms",
        F.transform(F.sort_array("rows"), lambda r: r["ts_ms"]).alias("members"),
    )


def _process(snaps: BatchSnapshots):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            snaps.write("rejects", batch_id, event_rejects(batch))
            events = decode_events(batch).persist()
            carry = snaps.read_carry(batch_id - 1)
            batch_max = events.agg(F.max("ts_ms")).first()[0]
            known = [v for v in (carry, batch_max) if v is not None]
            new_max = max(known) if known else None
            c = _classify(events, carry).persist()
            snaps.write("late", batch_id, c.where(~F.col("accepted")).select("seq", "key", "ts_ms", "window_end_ms", "watermark_before_ms"))
            parts = _partials(c.where("accepted"))
            prev_open = snaps.read("open", batch_id - 1)
            merged = _merge(parts if prev_open is None else parts.unionByName(prev_open.select(*parts.columns))).persist()
            if new_max is None:
                closed, still_open = merged.limit(0), merged
            else:
                wm = new_max - DISORDER_DELAY_MS
                ends = F.col("window_start_ms") + DISORDER_WINDOW_MS
                closed = merged.where(ends - 1 <= wm)
                still_open = merged.where(ends - 1 > wm)
            snaps.write("emitted", batch_id, _emit(closed))
            snaps.write("open", batch_id, still_open)
            snaps.write_carry(batch_id, new_max)
            merged.unpersist()
            c.unpersist()
            events.unpersist()
        finally:
            batch.unpersist()

    return handle


def start_out_of_order_windows(stream: DataFrame, root: str, trigger: dict | None = None):
    """Start the streaming query over raw event lines; state under ``root``."""
    snaps = BatchSnapshots(stream.sparkSession, root)
    return (
        stream.writeStream.foreachBatch(_process(snaps))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def out_of_order_windows_result(spark: SparkSession, root: str) -> DataFrame:
    """Summaries emitted so far plus the windows open at the end of input."""
    snaps = BatchSnapshots(spark, root)
    last = snaps.last_batch("open")
    if last is None:
        return spark.createDataFrame(
            [], "key string, window_start_ms bigint, window_end_ms bigint, row_count bigint, first_ms bigint, last_ms bigint, members array<bigint>"
        )
    final_path = f"{root}/final/after={last}"
    if not snaps.exists(final_path):
        _emit(snaps.read("open", last)).write.mode("overwrite").parquet(final_path)
    final = spark.read.parquet(final_path).select(*SUMMARY_COLS)
    if snaps.last_batch("emitted") is None:
        return final
    return snaps.read_all("emitted").select(*SUMMARY_COLS).unionByName(final)


def out_of_order_windows(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-key 4 s window summaries over the disordered feed, late rows dropped."""
    root = root or scratch_path(spark, "out_of_order_windows")
    stream = read_table_stream(spark, base_dir, "event_lines", max_files_per_trigger)
    run_to_end(start_out_of_order_windows(stream, root))
    return out_of_order_windows_result(spark, root)


def late_rows_side_output_stream(spark: SparkSession, root: str) -> DataFrame:
    """The late rows the out-of-order stream set aside, over all batches."""
    snaps = BatchSnapshots(spark, root)
    return snaps.read_all("late").select("seq", "key", "ts_ms", "window_end_ms", "watermark_before_ms")


def start_event_log_ingest(stream: DataFrame, root: str, trigger: dict | None = None):
    """Two file-sink queries over the same feed: decoded rows partitioned by
    event date, and rejected lines in quarantine. Returns both queries."""
    trig = trigger or {"availableNow": True}
    decoded = decode_events(stream).select(
        "seq", "key", "ts_ms", "arrival_ts", utc_date(F.col("ts_ms")).alias("event_date")
    )
    landed = (
        decoded.writeStream.format("parquet").partitionBy("event_date")
        .option("path", f"{root}/events").option("checkpointLocation", f"{root}/_checkpoint_events")
        .trigger(**trig).start()
    )
    rejected = (
        event_rejects(stream).writeStream.format("parquet")
        .option("path", f"{root}/quarantine").option("checkpointLocation", f"{root}/_checkpoint_quarantine")
        .trigger(**trig).start()
    )
    return landed, rejected


def event_log_ingest(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the sensor feed as a date-partitioned table, quarantining bad lines."""
    root = root or scratch_path(spark, "event_log_ingest")
    stream = read_table_stream(spark, base_dir, "event_lines", max_files_per_trigger)
    for q in start_event_log_ingest(stream, root):
        run_to_end(q)
    return spark.read.parquet(f"{root}/events").select("seq", "key", "ts_ms", "arrival_ts", "event_date")


EVENT_LOG_INGEST_SQL = """
SELECT seq, key, ts_ms, arrival_ts, (DATE '1970-01-01' + (floor(ts_ms / 86400000))::INT) AS event_date FROM (
  SELECT seq, arrival_ts, f[1] AS key,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts_ms, len(f) AS nf
  FROM (SELECT seq, arrival_ts, string_split(line, ',') AS f FROM event_lines))
WHERE nf >= 2 AND key <> '' AND ts_ms IS NOT NULL
"""
