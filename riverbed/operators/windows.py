"""Time windows on epoch milliseconds: tumbling and sliding counts.

Sliding windows are counted in two steps: rows are first counted per key and
slide-sized slot (map-side partial aggregation collapses hot keys), then each
slot's count fans out to the ``size / slide`` windows that hold it and is
summed. The fan-out thus multiplies distinct ``(key, slot)`` pairs rather
than raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.timing import floor_to, sliding_ends, slot_of


def tumbling_counts(
    df: DataFrame,
    keys: Sequence[str],
    ms: Column,
    size_ms: int,
    count_col: str = "n",
) -> DataFrame:
    """Rows per key and ``[start, start + size)`` window; ``window_start_ms``
    and ``window_end_ms`` label the window."""
    return (
        df.select(*keys, floor_to(ms, size_ms).alias("window_start_ms"))
        .groupBy(*keys, "window_start_ms")
        .agg(F.count(F.lit(1)).alias(count_col))
        .withColumn("window_end_ms", F.col("window_start_ms") + F.lit(size_ms))
    )


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    ms: Column,
    size_ms: int,
    slide_ms: int,
    count_col: str = "n",
) -> DataFrame:
    """Rows per key and sliding window ``[end - size, end)``, ``end`` a
    multiple of ``slide_ms``; one row per ``(keys, window_end_ms)`` with a
    positive count."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    per_slot = (
        df.select(*keys, slot_of(ms, slide_ms).alias("__slot"))
        .groupBy(*keys, "__slot")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    fanned = per_slot.select(
        *keys,
        F.explode(sliding_ends(F.col("__slot") * F.lit(slide_ms), size_ms, slide_ms)).alias(
            "window_end_ms"
        ),
        "__n",
    )
    return fanned.groupBy(*keys, "window_end_ms").agg(F.sum("__n").cast("bigint").alias(count_col))


#: Rows that one task holds, whatever the size of the input.
ROWS_PER_TASK = 250_000


def tasks_for(rows: int, per_task: int = ROWS_PER_TASK) -> int:
    """Number of partitions that gives each task about ``per_task`` of ``rows``."""
    return max(1, -(-rows // per_task))


def window_spans(df: DataFrame, keys: Sequence[str], ms: Column, size_ms: int, slide_ms: int, closed_ms: Column) -> DataFrame:
    """Rows counted (``n``) per ``keys`` and run of sliding windows that hold them, given by the ends ``first`` to ``last``.

    Windows that end at or before ``closed_ms`` (null: none) no longer take rows.
    """
    slot = slot_of(ms, slide_ms)
    first = F.greatest(slot + 1, slot_of(closed_ms, slide_ms) + 1) * F.lit(slide_ms)
    spans = df.select(*keys, first.alias("first"), (slot * F.lit(slide_ms) + F.lit(size_ms)).alias("last"))
    return spans.where("first <= last").groupBy(*keys, "first", "last").agg(F.count(F.lit(1)).alias("n"))


def span_counts(spans: DataFrame, keys: Sequence[str], slide_ms: int, count_col: str = "n") -> DataFrame:
    """The sums of :func:`window_spans` per key and ``window_end_ms``; no rows move if ``spans`` are partitioned by ``keys``."""
    ends = F.sequence("first", "last", F.lit(slide_ms).cast("bigint"))
    return spans.select(*keys, F.explode(ends).alias("window_end_ms"), "n").groupBy(*keys, "window_end_ms").agg(F.sum("n").alias(count_col))


def count_windows(
    df: DataFrame, keys: Sequence[str], position: str, size: int, aggs: Sequence[Column]
) -> DataFrame:
    """Tumbling count windows: per key, rows ``size*g + 1 .. size*(g + 1)`` of
    the 1-based ``position``; only full windows are kept. ``window_index`` is ``g``."""
    grouped = (
        df.withColumn("window_index", F.floor((F.col(position) - 1) / F.lit(size)).cast("bigint"))
        .groupBy(*keys, "window_index")
        .agg(F.count(F.lit(1)).alias("__n"), *aggs)
    )
    return grouped.where(F.col("__n") == size).drop("__n")


def sliding_extremes(df: DataFrame, by: Sequence[str], position: str, size: int, slide: int, value: str) -> DataFrame:
    """Per key, at every ``slide``-th row: ``n``, the least (``low``) and greatest (``high``) ``value`` of the last ``size`` rows.

    ``position`` numbers a key's rows from 1. The rows are cut into blocks of ``size``, so the last ``size`` rows
    are the end of one block and the beginning of the next. Extremes run through each block from both of its ends;
    a result needs one value of each, not all its rows.
    """
    at = F.col(position)
    rows = df.select(*by, at.alias("k"), value, F.floor((at - 1) / size).alias("__block"))
    ends = {True: Window.partitionBy(*by, "__block").orderBy("k"), False: Window.partitionBy(*by, "__block").orderBy(F.desc("k"))}
    for last, order in ends.items():
        rows = rows.withColumn(f"low_{last}", F.min(value).over(order)).withColumn(f"high_{last}", F.max(value).over(order))
    # The end of a block counts for the row ``size - 1`` later.
    parts = [
        F.struct((F.col("k") + (0 if last else size - 1)).alias("k"), F.col(f"low_{last}").alias("low"), F.col(f"high_{last}").alias("high"), F.lit(last).alias("last"))
        for last in ends
    ]
    both = rows.select(*by, F.explode(F.array(*parts)).alias("__part")).select(*by, "__part.*")
    found = both.where(F.col("k") % slide == 0).groupBy(*by, "k").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("last").alias("last"))
    return found.where("last").select(*by, F.col("k").alias(position), F.least("k", F.lit(size)).cast("bigint").alias("n"), "low", "high")
