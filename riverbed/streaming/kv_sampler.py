"""Sample chosen keys of a key-value change stream once per tick.

Each micro-batch advances a clock carried from batch to batch (the first
tick, the last tick emitted, the greatest change time seen). Ticks at or
before the greatest time less the allowed delay are final: no change at or
before them can still arrive. The batch emits every requested key's value
at those ticks, and carries per key only the change in force at the last
emitted tick plus the changes after it. At the end of the input the
remaining ticks up to the last change are emitted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riverbed.plans.kv import DEFAULT_KEYS, TICK_US, first_tick_at_or_after, tick_values
from riverbed.streaming.ordered import BatchSnapshots

#: How late a change may arrive after its own time.
SAMPLER_DELAY_US = 15 * 60 * 1_000_000
_CLOCK = StructType([StructField(n, LongType()) for n in ("origin", "last", "max_t")])
_CHANGES = "key string, seq bigint, t bigint, value string"


def _emit(ticks: DataFrame) -> DataFrame:
    return ticks.select("key", F.timestamp_micros("__tick").alias("tick_ts"), "value")


def _carry_forward(changes: DataFrame, upto: int) -> DataFrame:
    """Per key the change in force at ``upto``, plus every later change."""
    in_force = changes.where(F.col("t") <= upto).groupBy("key").agg(F.max(F.struct("t", "seq", "value")).alias("l")).select(
        "key", F.col("l.seq").alias("seq"), F.col("l.t").alias("t"), F.col("l.value").alias("value")
    )
    return in_force.unionByName(changes.where(F.col("t") > upto))


def _step(snaps: BatchSnapshots, keys: Sequence[str], tick_us: int, delay_us: int):
    spark = snaps.spark

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bounds = batch.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
            prev = snaps.read("clock", batch_id - 1)
            prev = prev.first() if prev is not None else None
            if prev is None and bounds["lo"] is None:
                return
            origin = prev["origin"] if prev is not None else first_tick_at_or_after(bounds["lo"], tick_us)
            max_t = max(v for v in (prev["max_t"] if prev is not None else None, bounds["hi"]) if v is not None)
            last = prev["last"] if prev is not None else origin - tick_us
            fresh = batch.where(F.col("key").isin(*keys)).select("key", "seq", F.unix_micros("ts").alias("t"), "value")
            pending = snaps.read("pending", batch_id - 1)
            changes = fresh if pending is None else fresh.unionByName(pending.select("key", "seq", "t", "value"))
            changes = changes.persist()
            safe = ((max_t - delay_us) // tick_us) * tick_us
            if safe > last:
                snaps.write("ticks", batch_id, _emit(tick_values(changes, keys, tick_us, last + tick_us, safe)))
                snaps.write("pending", batch_id, _carry_forward(changes, safe))
                last = safe
            else:
                snaps.write("pending", batch_id, changes)
            snaps.write("clock", batch_id, spark.createDataFrame([(origin, last, max_t)], _CLOCK).coalesce(1))
            changes.unpersist()
        finally:
            batch.unpersist()

    return handle


def start_kv_sampler(
    changes_stream: DataFrame,
    root: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    tick_us: int = TICK_US,
    delay_us: int = SAMPLER_DELAY_US,
    trigger: dict | None = None,
):
    """Start sampling ``keys`` of a change stream every ``tick_us``."""
    snaps = BatchSnapshots(changes_stream.sparkSession, root)
    return (
        changes_stream.writeStream.foreachBatch(_step(snaps, list(keys), tick_us, delay_us))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def sampled_ticks(spark: SparkSession, root: str, keys: Sequence[str] = DEFAULT_KEYS, tick_us: int = TICK_US) -> DataFrame:
    """Ticks emitted so far plus, once, the ticks after the last emitted one
    up to the greatest change time (the end of the input)."""
    snaps = BatchSnapshots(spark, root)
    last_batch = snaps.last_batch("clock")
    if last_batch is None:
        return spark.createDataFrame([], "key string, tick_ts timestamp, value string")
    clock = snaps.read("clock", last_batch).first()
    final_path = f"{root}/final/after={last_batch}"
    end = (clock["max_t"] // tick_us) * tick_us
    if not snaps.exists(final_path):
        pending = snaps.read("pending", last_batch)
        pending = pending if pending is not None else spark.createDataFrame([], _CHANGES)
        if end > clock["last"]:
            tail = _emit(tick_values(pending.select("key", "seq", "t", "value"), list(keys), tick_us, clock["last"] + tick_us, end))
        else:
            tail = spark.createDataFrame([], "key string, tick_ts timestamp, value string")
        tail.write.mode("overwrite").parquet(final_path)
    final = spark.read.schema("key string, tick_ts timestamp, value string").parquet(final_path)
    if snaps.last_batch("ticks") is None:
        return final
    return snaps.read_all("ticks").select("key", "tick_ts", "value").unionByName(final)
