"""Hold per-window item counts until the window's event-time deadline, then
release them at once and clear them (a keyed buffer with a timer).

The watermark is the greatest view time so far less ``delay_ms``. Each
micro-batch adds its counts to the buffer of the one before it, writes the
windows that end by the watermark under its batch id, and hands on the rest.
Rows for a window that was already released are late and are dropped. A view
is counted once for all its windows until an item's counts are in one task;
only there are they spread over the windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.windows import window_spans
from riverbed.plans.behavior import HOT_SLIDE_MS, HOT_TOP_N, HOT_WINDOW_MS, page_views, release_windows
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table_stream
from riverbed.streaming.hot_items import in_chunks, split_at, with_open
from riverbed.streaming.ordered import BatchSnapshots, run_to_end

RELEASE_SCHEMA = "window_end_ms bigint, n_items bigint, total_views bigint, top_items array<bigint>"


def hold_and_release(snaps: BatchSnapshots, delay_ms: int = 1, top_n: int = HOT_TOP_N):
    """``foreachBatch`` handler: writes the windows that are due and the buffer of those that are not."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        views = page_views(batch).select("seq", "item_id", (F.col("ts_s") * 1000).alias("t")).persist()
        spans = None
        try:
            rows, newest = views.agg(F.count(F.lit(1)), F.max("t")).first()
            released = snaps.read_carry(batch_id - 1)
            due = max((v for v in (released, None if newest is None else newest - delay_ms) if v is not None), default=None)
            closed = F.lit(released).cast("bigint")
            spans = window_spans(in_chunks(views, rows), ["chunk", "item_id"], F.col("t"), HOT_WINDOW_MS, HOT_SLIDE_MS, closed)
            spans = with_open(spans, snaps.read("open", batch_id - 1), rows).persist()
            ended, still_open = split_at(spans, due)
            snaps.write("released", batch_id, release_windows(ended, top_n))
            snaps.write("open", batch_id, still_open)
            snaps.write_carry(batch_id, due)
        finally:
            views.unpersist()
            if spans is not None:
                spans.unpersist()

    return handle


def start_buffer_flush(log_stream: DataFrame, root: str, trigger: dict | None = None, **kw):
    """Append each released window to ``<root>/released``, exactly once."""
    return (
        log_stream.writeStream.foreachBatch(hold_and_release(BatchSnapshots(log_stream.sparkSession, root), **kw))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def keyed_buffer_flush_stream(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Run the keyed window buffer over the behaviour log to the end of the
    available input; returns the windows released by then (a window is
    released once the watermark reaches its end)."""
    root = root or scratch_path(spark, "keyed_buffer_flush_stream")
    run_to_end(start_buffer_flush(read_table_stream(spark, base_dir, "user_behavior"), root))
    snaps = BatchSnapshots(spark, root)
    if not snaps.batches("released"):
        return spark.createDataFrame([], RELEASE_SCHEMA)
    return snaps.read_all("released").select("window_end_ms", "n_items", "total_views", "top_items")
