"""Remove re-sent user actions from the running stream.

An action is remembered only until a copy of it would be too late: more than
three hours behind the greatest event time of the rows before it. Each
micro-batch reads what the one before remembered and writes what it remembers
itself, so what is kept between batches covers three hours of the log. Rows
without a usable time are never late; their first copies are remembered for
good, in one small table per batch that is never written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.timing import in_seconds
from riverbed.operators.running import Running, running
from riverbed.session import scratch_path
from riverbed.sources.tables import SCHEMAS, read_table_stream
from riverbed.streaming.ordered import BatchSnapshots, run_to_end

#: Seconds that a row may lie behind the greatest time before it.
ALLOWED_LAG_S = 10_800
FIELDS = ("user_id", "item_id", "category_id", "behavior", "ts_s")


def is_timed():
    return F.coalesce(in_seconds("ts_s"), F.lit(False))


def unseen(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows without an equal action in ``known``; nulls equal nulls."""
    same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(known[c]) for c in FIELDS])
    return rows.join(known, same, "left_anti")


def drop_replays(snaps: BatchSnapshots, lag_s: int = ALLOWED_LAG_S):
    """``foreachBatch`` handler that writes ``kept`` and ``late`` rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        newest = snaps.read_carry(batch_id - 1)
        time = F.when(is_timed(), F.col("ts_s"))
        before = running(batch, [Running("before", "max", time)], ["seq"], inclusive=False)
        limit = F.greatest("before", F.lit(newest).cast("bigint")) - lag_s
        judged = before.withColumn("is_late", F.coalesce(time < limit, F.lit(False))).drop("before")
        snaps.write("late", batch_id, judged.where("is_late").drop("is_late"))

        fresh = judged.where("not is_late").groupBy(*FIELDS).agg(F.min("seq").alias("seq")).select("seq", *FIELDS)
        recent = snaps.read("recent", batch_id - 1)
        if recent is not None:
            untimed = snaps.read_before("untimed", batch_id)
            fresh = unseen(fresh.where(is_timed()), recent).unionByName(unseen(fresh.where(~is_timed()), untimed))
        snaps.write("kept", batch_id, fresh)

        kept = snaps.read("kept", batch_id)
        known = [t for t in (newest, batch.agg(F.max(time)).first()[0]) if t is not None]
        newest = max(known, default=None)
        snaps.write("untimed", batch_id, kept.where(~is_timed()).select(*FIELDS))
        remembered = kept.where(is_timed()).select(*FIELDS)
        if recent is not None:
            remembered = remembered.unionByName(recent)
        if newest is not None:
            remembered = remembered.where(F.col("ts_s") >= newest - lag_s)
        snaps.write("recent", batch_id, remembered)
        snaps.write_carry(batch_id, newest)

    return handle


def start_drop_replays(log_stream: DataFrame, root: str, trigger: dict | None = None):
    """Write first copies to ``<root>/kept`` and rows that come too late to ``<root>/late``."""
    return (
        log_stream.writeStream.foreachBatch(drop_replays(BatchSnapshots(log_stream.sparkSession, root)))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def dedup_replayed_events_stream(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The first copy of every action that did not come too late, from the log as a stream in ``seq`` order."""
    root = root or scratch_path(spark, "dedup_replayed_events_stream")
    run_to_end(start_drop_replays(read_table_stream(spark, base_dir, "user_behavior", max_files_per_trigger), root))
    snaps = BatchSnapshots(spark, root)
    if not snaps.batches("kept"):
        return spark.createDataFrame([], SCHEMAS["user_behavior"])
    return snaps.read_all("kept").select("seq", *FIELDS)


DEDUP_REPLAYED_EVENTS_STREAM_SQL = """
WITH t AS (SELECT *, CASE WHEN ts_s < 100000000000 THEN ts_s END AS timed FROM user_behavior),
b AS (SELECT *, max(timed) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM t)
SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, ts_s
FROM b WHERE NOT coalesce(timed < newest - 10800, false)
GROUP BY user_id, item_id, category_id, behavior, ts_s
"""
