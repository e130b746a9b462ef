"""Bounded-memory summaries for dashboards over large logs.

Heavy hitters use the Misra-Gries summary with ``k`` counters, which is
mergeable: summaries built per partition and merged per group keep the
guarantee ``true - N / (k + 1) <= estimate <= true`` for every item, where N
is the group's row count. Each task holds at most ``k`` counters per group
while it reads, and the shuffle carries at most ``k`` rows per group and
task, whatever the number of distinct items.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

DEFAULT_COUNTERS = 400
#: Parts that a group's task summaries are merged in before the last merge.
MERGE_PARTS = 1024


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count and
    drop counters that fall to zero (the Misra-Gries merge step)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts[counts > cut] - cut
    return kept


def _partial_summaries(group_col: str, item_col: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[int, pd.Series] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf.groupby([group_col, item_col]).size()
            for g, part in counts.groupby(level=0):
                s = part.droplevel(0)
                prev = summaries.get(g)
                merged = s if prev is None else prev.add(s, fill_value=0)
                summaries[g] = _prune(merged, k)
        for g, s in summaries.items():
            if len(s):
                yield pd.DataFrame(
                    {group_col: g, item_col: s.index.astype("int64"), "count": s.values.astype("int64")}
                )

    return run


def _merge(group_col: str, item_col: str, k: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        s = _prune(pdf.groupby(item_col)["count"].sum(), k)
        return pd.DataFrame(
            {group_col: pdf[group_col].iloc[0], item_col: s.index.astype("int64"), "count": s.values.astype("int64")}
        )

    return run


def heavy_hitters(
    df: DataFrame, group_col: str, item_col: str, share: float, k: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Per group, items whose estimated count exceeds ``share / 2`` of the
    group's rows, with the estimate as ``est``.

    With ``k + 1 >= 2 / share`` every item above ``share`` is reported and no
    item below ``share / 2`` is. ``group_col`` and ``item_col`` are BIGINT.
    """
    if (k + 1) * share < 2:
        raise ValueError("k too small for the requested share")
    schema = StructType(
        [StructField(group_col, LongType()), StructField(item_col, LongType()), StructField("count", LongType())]
    )
    pairs = df.select(F.col(group_col).cast("bigint"), F.col(item_col).cast("bigint"))
    partial = pairs.mapInPandas(_partial_summaries(group_col, item_col, k), schema)
    # Summaries of many tasks are merged in parts first, so that a group's last merge reads at most k rows per part.
    merge = _merge(group_col, item_col, k)
    in_parts = partial.groupBy(group_col, F.pmod(F.spark_partition_id(), F.lit(MERGE_PARTS))).applyInPandas(merge, schema)
    merged = in_parts.groupBy(group_col).applyInPandas(merge, schema)
    totals = pairs.groupBy(group_col).agg(F.count(F.lit(1)).alias("__total"))
    return (
        merged.join(totals, group_col)
        .where(F.col("count") > F.col("__total") * F.lit(share / 2))
        .select(group_col, item_col, F.col("count").alias("est"))
    )
