"""Activity sessions per key, with a fixed or per-row inactivity gap.

Each row covers ``[t, t + gap]``; rows whose intervals overlap or touch,
directly or through others, form one session. Two rows of a key that lie less
than the smallest gap apart always share a session, so the rows are first
reduced to one row per key and bucket of that width. Only these few rows are
put in order: a key with a large share of all rows (a crawler) has one row for
every ten minutes, not one for every action.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.timing import slot_of


def session_buckets(df: DataFrame, key: str, t_ms: str, gap_ms: Column, least_gap_ms: int, aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``key`` and ``bucket`` that holds rows, with
    ``session_start_ms`` of its session, its own ``end_ms``, ``n`` and ``aggs``.

    ``least_gap_ms`` must not exceed any row's ``gap_ms``.
    """
    buckets = df.groupBy(key, slot_of(F.col(t_ms), least_gap_ms).alias("bucket")).agg(
        F.min(t_ms).alias("__start"), F.max(F.col(t_ms) + gap_ms).alias("end_ms"), F.count(F.lit(1)).alias("n"), *aggs
    )
    in_order = Window.partitionBy(key).orderBy("bucket")
    last_end = F.max("end_ms").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = buckets.withColumn("__opens", F.when(last_end.isNull() | (F.col("__start") > last_end), F.col("__start")))
    started = F.max("__opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return opened.withColumn("session_start_ms", started).drop("__start", "__opens")


def sessions(buckets: DataFrame, key: str, sums: Sequence[str] = ()) -> DataFrame:
    """One row per session: ``key, session_start_ms, session_end_ms, n`` and
    the totals of the buckets' columns ``sums``."""
    return buckets.groupBy(key, "session_start_ms").agg(
        F.max("end_ms").alias("session_end_ms"), *[F.sum(c).alias(c) for c in ("n", *sums)]
    )
