"""Keyed tables kept current by a stream: an update-mode aggregation whose
changed keys are merged into the table after every micro-batch.

The aggregation state lives in Spark's state store (checkpointed), so a
restart neither loses nor double-counts a change. The table is stored as one
snapshot per batch id: batch ``n`` merges its changed keys into the latest
snapshot before it and writes its own; a retried batch keeps the snapshot an
earlier attempt committed, which keeps retries idempotent.
(A table format with ``MERGE INTO`` can take the snapshot's place; the merge
logic is the same.)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.plans.check_ins import decode_check_ins
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table_stream
from riverbed.streaming.ordered import BatchSnapshots, run_to_end


def latest_snapshot_before(snaps: BatchSnapshots, name: str, batch_id: int) -> DataFrame | None:
    for b in range(batch_id - 1, -1, -1):
        df = snaps.read(name, b)
        if df is not None:
            return df
    return None


def merge_into_snapshot(snaps: BatchSnapshots, name: str, keys: Sequence[str]):
    """``foreachBatch`` handler: upsert changed rows by ``keys``."""

    def handle(changes: DataFrame, batch_id: int) -> None:
        prev = latest_snapshot_before(snaps, name, batch_id)
        merged = changes if prev is None else prev.join(changes.select(*keys), list(keys), "left_anti").unionByName(changes)
        snaps.write(name, batch_id, merged)

    return handle


def start_upsert(aggregated: DataFrame, root: str, name: str, keys: Sequence[str], trigger: dict | None = None):
    snaps = BatchSnapshots(aggregated.sparkSession, root)
    return (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(merge_into_snapshot(snaps, name, keys))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    snaps = BatchSnapshots(spark, root)
    last = snaps.last_batch(name)
    return None if last is None else snaps.read(name, last)


def kv_changes_aggregate(changes: DataFrame) -> DataFrame:
    """Per key the latest change by ``(ts, seq)``, tombstones kept so a late
    older change cannot bring a deleted key back."""
    return changes.groupBy("key").agg(F.max(F.struct("ts", "seq", "value")).alias("latest"))


def start_kv_current_state(stream: DataFrame, root: str, trigger: dict | None = None):
    return start_upsert(kv_changes_aggregate(stream), root, "table", ["key"], trigger)


def kv_current_state_result(spark: SparkSession, root: str) -> DataFrame:
    t = current_table(spark, root, "table")
    if t is None:
        return spark.createDataFrame([], "key string, value string, ts timestamp, seq bigint")
    return t.where(F.col("latest.value").isNotNull()).select(
        "key", F.col("latest.value").alias("value"), F.col("latest.ts").alias("ts"), F.col("latest.seq").alias("seq")
    )


def kv_current_state(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The live keys of the change log, upserted as changes stream in."""
    root = root or scratch_path(spark, "kv_current_state")
    stream = read_table_stream(spark, base_dir, "kv_changes", max_files_per_trigger)
    run_to_end(start_kv_current_state(stream, root))
    return kv_current_state_result(spark, root)


def student_latest_aggregate(messages: DataFrame) -> DataFrame:
    d = decode_check_ins(messages).where(F.col("valid") & F.col("has_id") & F.col("check_in_time").isNotNull())
    return d.groupBy("id").agg(
        F.max(F.struct("check_in_time", "partition", "offset", "name", "age", "address")).alias("latest"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def start_student_latest(stream: DataFrame, root: str, trigger: dict | None = None):
    return start_upsert(student_latest_aggregate(stream), root, "table", ["id"], trigger)


def student_latest_result(spark: SparkSession, root: str) -> DataFrame:
    t = current_table(spark, root, "table")
    if t is None:
        return spark.createDataFrame([], "id int, name string, age int, address string, check_in_time timestamp, n_messages bigint")
    return t.select(
        "id", F.col("latest.name").alias("name"), F.col("latest.age").alias("age"), F.col("latest.address").alias("address"),
        F.col("latest.check_in_time").alias("check_in_time"), "n_messages",
    )


def student_latest_upsert(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per student with its latest check-in, upserted per micro-batch."""
    root = root or scratch_path(spark, "student_latest_upsert")
    stream = read_table_stream(spark, base_dir, "check_in_messages", max_files_per_trigger)
    run_to_end(start_student_latest(stream, root))
    return student_latest_result(spark, root)
