"""Top-N per group.

``row_number`` filtered by a constant lets Catalyst plan a ``WindowGroupLimit``:
each task keeps only its best N rows per group before the shuffle, so the
exchange carries at most N rows per group and task, whatever a group's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int = 3,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows per ``group`` in ``order``; ``rank`` from 0.

    ``order`` must end in a unique tie-break so ranks are deterministic.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn("__rn", F.row_number().over(w))
        .where(F.col("__rn") <= n)
        .withColumn(rank_col, (F.col("__rn") - 1).cast("int"))
        .drop("__rn")
    )
