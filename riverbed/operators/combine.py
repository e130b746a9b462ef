"""Two-input operators: window joins, co-groups, connected streams and
as-of lookups of a control feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.operators.running import Running, running


def window_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], window_col: str = "window_start_ms"
) -> DataFrame:
    """Inner equi-join of rows with equal keys in the same window.

    Both inputs carry their window column; the join is an ordinary equi-join
    on ``keys + [window]``, so Catalyst picks the strategy and adaptive
    execution splits skewed keys.
    """
    return left.join(right, [*keys, window_col], "inner")


def window_cogroup(
    sides: dict[str, DataFrame], keys: Sequence[str], value: str
) -> DataFrame:
    """Per key and window, each side's ``value`` list in ascending order;
    ``[]`` for a side with no rows. Sides are tagged and unioned, so one
    shuffle serves all of them."""
    tagged = None
    for name, df in sides.items():
        part = df.select(*keys, F.lit(name).alias("__side"), F.col(value).alias("__v"))
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = [
        F.sort_array(F.collect_list(F.when(F.col("__side") == name, F.col("__v")))).alias(name)
        for name in sides
    ]
    return tagged.groupBy(*keys).agg(*aggs)


def as_of_lookup(
    data: DataFrame,
    control: DataFrame,
    key: str,
    time_us: str,
    control_order: Sequence[str],
    value: str,
    out: str,
    chunk_us: int = 10_000_000,
    keep: Sequence[str] = (),
) -> DataFrame:
    """For each data row, ``value`` of the latest control row (greatest
    ``control_order``) of the same key whose time is at or before the row's.

    Both inputs are tagged and unioned; a running maximum of the control
    rows' ``(order..., value)`` struct along time carries the latest value to
    every data row. Controls sort before data rows at the same instant. The
    running step is chunked by time, so a hot key stays parallel.
    Data rows need ``seq``; control rows need ``key``, ``time_us`` and
    ``control_order``. ``keep`` data columns ride along to the output.
    """
    ctl_struct = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(control_order)], F.col(value).alias("v"))
    null_struct = F.lit(None).cast(control.select(ctl_struct.alias("s")).schema["s"].dataType)
    kept = [F.col(k) for k in keep]
    d = data.select(F.col(key), F.col(time_us).alias("__t"), F.lit(1).alias("__side"), F.col("seq").alias("__o"), null_struct.alias("__c"), F.col("seq"), *kept)
    c = control.select(
        F.col(key), F.col(time_us).alias("__t"), F.lit(0).alias("__side"), F.col(control_order[-1]).alias("__o"),
        ctl_struct.alias("__c"), F.lit(None).cast("bigint").alias("seq"),
        *[F.lit(None).cast(data.schema[k].dataType).alias(k) for k in keep],
    )
    both = d.unionByName(c)
    chunk = F.floor(F.col("__t") / F.lit(chunk_us)).cast("bigint")
    carried = running(both, [Running("__latest", "max", F.col("__c"))], ["__t", "__side", "__o"], [key], chunk=chunk)
    return carried.where(F.col("__side") == 1).select("seq", key, *keep, F.col("__latest.v").alias(out))
