"""The history of every key of a change log, kept as changes stream in.

The history table is cut by key and hour of change time. A micro-batch writes
anew only the hours that it brings changes for, however late they are; each hour
keeps one change per instant. Intervals follow from neighbouring changes, found
hour by hour with only each hour's last and first change carried over, so a key
with very many changes is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.running import Running, running
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table_stream
from riverbed.streaming.ordered import BatchSnapshots, run_to_end

HOUR_US = 3_600_000_000
SLICE = ["key", "hour"]
EMPTY = "key string, ts_us bigint, change struct<seq: bigint, value: string>, hour bigint"


def current_slices(versions: DataFrame) -> DataFrame:
    """Of each key and hour the rows of the latest batch that wrote it."""
    latest = versions.groupBy(*SLICE).agg(F.max("batch").alias("batch"))
    return versions.join(latest, [*SLICE, "batch"]).drop("batch")


def merge_changes(snaps: BatchSnapshots):
    """``foreachBatch`` handler: the touched hours with the new changes merged in."""

    def handle(changes: DataFrame, batch_id: int) -> None:
        new = changes.select("key", F.unix_micros("ts").alias("ts_us"), F.struct("seq", "value").alias("change"))
        new = new.withColumn("hour", F.floor(F.col("ts_us") / HOUR_US))
        earlier = [n for n in snaps.batches("history") if n < batch_id]
        if earlier:
            versions = snaps.read_all("history").where(F.col("batch") < batch_id).join(new.select(*SLICE).distinct(), SLICE, "left_semi")
            new = new.unionByName(current_slices(versions))
        snaps.write("history", batch_id, new.groupBy("key", "ts_us", "hour").agg(F.max("change").alias("change")))

    return handle


def start_value_history(changes: DataFrame, root: str, trigger: dict | None = None):
    stream = changes.writeStream.foreachBatch(merge_changes(BatchSnapshots(changes.sparkSession, root)))
    return stream.option("checkpointLocation", f"{root}/_checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def value_intervals(changes: DataFrame) -> DataFrame:
    """``key, value, valid_from, valid_to`` from one change per key and instant (``ts_us``, ``change``, ``hour``).

    A change to the value already in force starts nothing; after a null value no
    interval holds until the next change. The interval in force has no ``valid_to``.
    """
    before = Running("before", "max", F.struct("ts_us", F.col("change.value").alias("value")))
    starts = running(changes, [before], ["ts_us"], ["key"], inclusive=False, chunk=F.col("hour"))
    starts = starts.where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("change.value")))
    # From late to early, the least time so far is that of the next change.
    starts = starts.select("key", F.col("change.value").alias("value"), "ts_us", (-F.col("ts_us")).alias("back"), "hour")
    ended = running(starts, [Running("next_us", "min", F.col("ts_us"))], ["back"], ["key"], inclusive=False, chunk=-F.col("hour"))
    return ended.where(F.col("value").isNotNull()).select(
        "key", "value", F.timestamp_micros("ts_us").alias("valid_from"), F.timestamp_micros("next_us").alias("valid_to")
    )


def value_history(spark: SparkSession, root: str) -> DataFrame:
    """All intervals as the running query has left them."""
    snaps = BatchSnapshots(spark, root)
    return value_intervals(current_slices(snaps.read_all("history")) if snaps.batches("history") else spark.createDataFrame([], EMPTY))


def kv_value_history(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every value each key has had and from when to when, corrected by late changes."""
    root = root or scratch_path(spark, "kv_value_history")
    run_to_end(start_value_history(read_table_stream(spark, base_dir, "kv_changes", max_files_per_trigger), root))
    return value_history(spark, root)


KV_VALUE_HISTORY_SQL = """
WITH c AS (SELECT key, ts, value FROM kv_changes QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY seq DESC) = 1),
p AS (SELECT *, row_number() OVER w AS n, lag(value) OVER w AS before FROM c WINDOW w AS (PARTITION BY key ORDER BY ts)),
s AS (SELECT key, value, ts AS valid_from, lead(ts) OVER (PARTITION BY key ORDER BY ts) AS valid_to
  FROM p WHERE n = 1 OR value IS DISTINCT FROM before)
SELECT * FROM s WHERE value IS NOT NULL
"""
