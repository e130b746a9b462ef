"""Jobs over a key-value store's change log (one SET per row; a null value
deletes the key). The order of changes is ``(ts, seq)``; rows may arrive late
and repeat, so nothing relies on arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.running import Running, running
from riverbed.sources.tables import read_table

#: The key sampled by default, and the value reported for an unset, deleted or blank key.
DEFAULT_KEYS = ("maxNumber",)
UNSET_VALUE = "0"
TICK_US = 1_000_000
#: Width of the time chunks the per-key suffix step is cut into (10 s, which
#: bounds a chunk to what one key changes in that time).
CHUNK_US = 10_000_000


def current_state(changes: DataFrame) -> DataFrame:
    """Per key the change with the greatest ``(ts, seq)``, tombstones included
    (``deleted``). Repeats and arrival order change nothing."""
    latest = changes.groupBy("key").agg(F.max(F.struct("ts", "seq", "value")).alias("__l"))
    return latest.select(
        "key", F.col("__l.value").alias("value"), F.col("__l.ts").alias("ts"), F.col("__l.seq").alias("seq"),
        F.col("__l.value").isNull().alias("deleted"),
    )


def live_keys(state: DataFrame) -> DataFrame:
    """The current table: keys whose latest change is not a deletion."""
    return state.where(~F.col("deleted")).select("key", "value", "ts", "seq")


def kv_current_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current value of every live key, computed over the whole log."""
    return live_keys(current_state(read_table(spark, base_dir, "kv_changes")))


def reported(value) -> F.Column:
    """The value as sampled: ``'0'`` when unset, deleted, empty or blank."""
    return F.when(value.isNull() | value.rlike("^\\s*$"), F.lit(UNSET_VALUE)).otherwise(value)


def tick_values(changes: DataFrame, keys: Sequence[str], tick_us: int, first_tick: int, last_tick: int) -> DataFrame:
    """``key, __tick, value`` for every requested key and tick in
    ``[first_tick, last_tick]`` (epoch microseconds, multiples of ``tick_us``).

    ``changes`` holds ``key, seq, t`` (microseconds) and ``value``. A change
    holds from its own time until the next change of its key by
    ``(t, seq)``; the next change time is a running minimum in reverse order,
    chunked by time, so a hot key stays parallel. Each change then expands to
    the ticks it covers; ticks before a key's first change report ``'0'``.
    """
    spark = changes.sparkSession
    wanted = changes.where(F.col("key").isin(*keys))
    rev = running(
        wanted.withColumn("__nt", -F.col("t")).withColumn("__ns", -F.col("seq")),
        [Running("__next", "min", F.col("t"))],
        ["__nt", "__ns"],
        ["key"],
        inclusive=False,
        chunk=-F.floor(F.col("t") / F.lit(CHUNK_US)).cast("bigint"),
    )
    lo = F.greatest(F.lit(first_tick), -F.floor(-F.col("t") / F.lit(tick_us)).cast("bigint") * F.lit(tick_us))
    hi = F.least(F.lit(last_tick), F.coalesce(F.col("__next") - 1, F.lit(last_tick)))
    hi = F.floor(hi / F.lit(tick_us)).cast("bigint") * F.lit(tick_us)
    covered = rev.where(lo <= hi).select(
        "key", F.explode(F.sequence(lo, hi, F.lit(tick_us).cast("bigint"))).alias("__tick"), reported(F.col("value")).alias("value")
    )
    firsts = wanted.groupBy("key").agg(F.min("t").alias("__first"))
    requested = spark.createDataFrame([(k,) for k in keys], "key string")
    before = requested.join(firsts, "key", "left").select(
        "key",
        F.lit(first_tick).alias("__lo"),
        F.coalesce(F.col("__first") - 1, F.lit(last_tick)).alias("__hi"),
    )
    before_hi = F.floor(F.least(F.col("__hi"), F.lit(last_tick)) / F.lit(tick_us)).cast("bigint") * F.lit(tick_us)
    unset = before.where(F.col("__lo") <= before_hi).select(
        "key", F.explode(F.sequence(F.col("__lo"), before_hi, F.lit(tick_us).cast("bigint"))).alias("__tick"),
        F.lit(UNSET_VALUE).alias("value"),
    )
    return covered.unionByName(unset)


def first_tick_at_or_after(t_us: int, tick_us: int) -> int:
    return -((-t_us) // tick_us) * tick_us


def sample_ticks(changes: DataFrame, keys: Sequence[str], tick_us: int = TICK_US) -> DataFrame:
    """``key, tick_ts, value``: each requested key's value at every tick.

    Ticks are the multiples of ``tick_us`` between the log's first and last
    change (two scalars, the only values brought to the driver).
    """
    spark = changes.sparkSession
    bounds = changes.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "key string, tick_ts timestamp, value string")
    first_tick = first_tick_at_or_after(bounds["lo"], tick_us)
    last_tick = (bounds["hi"] // tick_us) * tick_us
    ticks = tick_values(
        changes.select("key", "seq", F.unix_micros("ts").alias("t"), "value"), keys, tick_us, first_tick, last_tick
    )
    return ticks.select("key", F.timestamp_micros("__tick").alias("tick_ts"), "value")


def kv_snapshot_sample(spark: SparkSession, base_dir: str, keys: Sequence[str] = DEFAULT_KEYS, tick_us: int = TICK_US) -> DataFrame:
    """Each requested key sampled once per tick: its value, or '0'."""
    return sample_ticks(read_table(spark, base_dir, "kv_changes"), list(keys), tick_us)


KV_CURRENT_STATE_SQL = """
SELECT key, l.v AS value, l.ts AS ts, l.seq AS seq FROM (
  SELECT key, max(struct_pack(ts := ts, seq := seq, v := value)) AS l FROM kv_changes GROUP BY key)
WHERE l.v IS NOT NULL
"""

KV_SNAPSHOT_SAMPLE_SQL = """
WITH b AS (
  SELECT (ceil(min(epoch_us(ts)) / 1000000) * 1000000)::BIGINT AS lo, (floor(max(epoch_us(ts)) / 1000000) * 1000000)::BIGINT AS hi
  FROM kv_changes),
t AS (SELECT 'maxNumber' AS key, unnest(range(b.lo, b.hi + 1, 1000000)) AS tick FROM b),
c AS (SELECT key, epoch_us(ts) AS t, seq, value FROM kv_changes WHERE key = 'maxNumber'),
m AS (
  SELECT t.key, t.tick, max(struct_pack(t := c.t, s := c.seq, v := c.value)) AS l
  FROM t LEFT JOIN c ON c.key = t.key AND c.t <= t.tick GROUP BY t.key, t.tick)
SELECT key, to_timestamp(0) + to_microseconds(tick) AS tick_ts,
  CASE WHEN l.v IS NULL OR regexp_full_match(l.v, '[ \\t\\n\\x0B\\f\\r]*') THEN '0' ELSE l.v END AS value
FROM m
"""
