"""The hot items job as an unbounded stream over the behaviour log.

Event time is assumed ascending: the watermark a row sees is the greatest
valid time among earlier rows (any behavior) less 1 ms. A view counts in a
window only while that window is still open at the view's watermark; the same
view may still count in later windows. A window's ranking is emitted once its
end has passed, and whatever is open at the end of input is emitted then.

Each micro-batch (in ``foreachBatch``):

0. sets its invalid rows aside under its batch id,
1. reads the greatest time carried out of the previous batch,
2. computes every row's watermark (a chunked running maximum in ``seq``
   order, combined with the carry) and keeps the on-time (view, window) pairs,
3. adds their counts to the still-open window counts of the previous batch;
   they stay grouped by the run of windows that a view falls in until an item's
   counts are in one task, and tasks get the same number of rows in any batch,
4. ranks the windows that closed and writes them under its batch id, and
   writes the remaining open counts and the new carry.

All writes are per batch id; a retried batch keeps what an earlier attempt
committed (the content is the same), so retries and restarts from the
checkpoint neither lose nor double a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.running import DEFAULT_CHUNK_ROWS, Running, running
from riverbed.operators.windows import span_counts, tasks_for, window_spans
from riverbed.plans.behavior import HOT_SLIDE_MS, HOT_WINDOW_MS, invalid_actions, rank_hot_items, valid_actions
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table_stream
from riverbed.streaming.ordered import BatchSnapshots, run_to_end

#: Ascending feed: the watermark trails the greatest time by 1 ms.
ASCENDING_DELAY_MS = 1


def on_time_spans(batch: DataFrame, carry_max: int | None, rows: int) -> tuple[DataFrame, DataFrame]:
    """(on-time views counted by item and run of windows, valid rows with ``t``) of a batch of so many ``rows``."""
    valid = valid_actions(batch).select("seq", "item_id", "behavior", (F.col("ts_s") * 1000).alias("t"))
    chunked = in_chunks(valid, rows)
    ranked = running(chunked, [Running("__prev", "max", F.col("t"))], ["seq"], inclusive=False, chunk="chunk")
    # A window is open while its end less 1 ms is past the watermark.
    wm = F.greatest(F.col("__prev"), F.lit(carry_max).cast("bigint")) - F.lit(ASCENDING_DELAY_MS)
    views = ranked.where(F.col("behavior") == "pv")
    return window_spans(views, ["chunk", "item_id"], F.col("t"), HOT_WINDOW_MS, HOT_SLIDE_MS, wm + 1), valid


def in_chunks(log: DataFrame, rows: int) -> DataFrame:
    """The log dealt by ranges of ``seq``, numbered in ``chunk``, over as many tasks as its ``rows`` need."""
    return log.withColumn("chunk", F.floor(F.col("seq") / DEFAULT_CHUNK_ROWS)).repartition(tasks_for(rows), "chunk")


def with_open(spans: DataFrame, still_open: DataFrame | None, rows: int) -> DataFrame:
    """A batch's spans and the window counts that the previous batch left open, all of an item in one task."""
    spans = spans.select("item_id", "first", "last", "n")
    if still_open is not None:
        end = F.col("window_end_ms")
        spans = spans.union(still_open.select("item_id", end, end, "view_count"))
    return spans.repartition(tasks_for(rows), "item_id")


def item_counts(spans: DataFrame) -> DataFrame:
    return span_counts(spans, ["item_id"], HOT_SLIDE_MS, "view_count").select("window_end_ms", "item_id", "view_count")


def split_at(spans: DataFrame, now_ms: int | None) -> tuple[DataFrame, DataFrame]:
    """Item counts of the windows that end by ``now_ms`` (null: none do), and of the others."""
    if now_ms is None:
        return item_counts(spans.limit(0)), item_counts(spans)
    # The first window end after now.
    later = (now_ms // HOT_SLIDE_MS + 1) * HOT_SLIDE_MS
    closed = spans.where(F.col("first") < later).withColumn("last", F.least("last", F.lit(later - HOT_SLIDE_MS)))
    still_open = spans.where(F.col("last") >= later).withColumn("first", F.greatest("first", F.lit(later)))
    return item_counts(closed), item_counts(still_open)


def _process(snaps: BatchSnapshots):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        spans = None
        try:
            rows = batch.count()
            snaps.write("invalid", batch_id, invalid_actions(batch))
            carry = snaps.read_carry(batch_id - 1)
            spans, valid = on_time_spans(batch, carry, rows)
            batch_max = valid.agg(F.max("t")).first()[0]
            new_max = max((v for v in (carry, batch_max) if v is not None), default=None)
            spans = with_open(spans, snaps.read("open", batch_id - 1), rows).persist()
            closed, still_open = split_at(spans, new_max)
            snaps.write("emitted", batch_id, rank_hot_items(closed))
            snaps.write("open", batch_id, still_open)
            snaps.write_carry(batch_id, new_max)
        finally:
            batch.unpersist()
            if spans is not None:
                spans.unpersist()

    return handle


def start_hot_items_stream(stream: DataFrame, root: str, trigger: dict | None = None):
    """Start the streaming query; results and state live under ``root``."""
    snaps = BatchSnapshots(stream.sparkSession, root)
    writer = (
        stream.writeStream.foreachBatch(_process(snaps))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def hot_items_stream_result(spark: SparkSession, root: str) -> DataFrame:
    """Rankings emitted so far plus the windows still open at the end of
    input, written to ``<root>/final`` and read back."""
    snaps = BatchSnapshots(spark, root)
    cols = ["window_end_ms", "rank", "item_id", "view_count"]
    last = snaps.last_batch("open")
    if last is None:
        return spark.createDataFrame([], "window_end_ms bigint, rank int, item_id bigint, view_count bigint")
    final_path = f"{root}/final/after={last}"
    if not snaps.exists(final_path):
        rank_hot_items(snaps.read("open", last)).write.mode("overwrite").parquet(final_path)
    final = spark.read.parquet(final_path).select(*cols)
    emitted = snaps.read_all("emitted").select(*cols) if snaps.last_batch("emitted") is not None else None
    return final if emitted is None else emitted.unionByName(final)


def hot_items_stream(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the hot items stream over the behaviour log to the end of the
    available input, then return every emitted ranking."""
    root = root or scratch_path(spark, "hot_items_stream")
    stream = read_table_stream(spark, base_dir, "user_behavior", max_files_per_trigger)
    run_to_end(start_hot_items_stream(stream, root))
    return hot_items_stream_result(spark, root)


HOT_ITEMS_STREAM_SQL = """
WITH v AS (
  SELECT seq, item_id, behavior, ts_s * 1000 AS t FROM user_behavior
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IS NOT NULL AND ts_s IS NOT NULL AND ts_s < 100000000000),
w AS (SELECT *, max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm FROM v),
c AS (
  SELECT ((floor(t / 300000) + i) * 300000)::BIGINT AS window_end_ms, item_id, count(*) AS view_count
  FROM w, range(1, 13) r(i)
  WHERE behavior = 'pv' AND (wm IS NULL OR (floor(t / 300000) + i) * 300000 - 1 > wm) GROUP BY 1, 2)
SELECT window_end_ms, (rn - 1)::INT AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rn FROM c)
WHERE rn <= 3
"""
