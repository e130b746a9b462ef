"""Rolling (running) aggregates per key: one output row per input row.

Numeric, min-by and max-by aggregates go through
:func:`riverbed.operators.running.running`, which stays parallel on hot keys.
The string-accumulating ones (merged names, folds) grow with every row of a
key, so their output is quadratic in the key's size whatever the plan;
:func:`running_concat` still spreads that work over chunks of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.running import AGGREGATES, COMBINERS, DEFAULT_CHUNK_ROWS, Running, running

#: Rows of a key up to which one task joins all its texts.
WHOLE_ROWS = 4096


def rolling_sum(df: DataFrame, key: str, value: str, order: Sequence[str], out: str) -> DataFrame:
    """Running BIGINT sum of ``value`` per ``key``."""
    return running(df, [Running(out, "sum", F.col(value).cast("bigint"))], order, [key])


def rolling_min_by(
    df: DataFrame, key: str, value: str, order: Sequence[str], carry: Sequence[str], prefix: str = "best_", largest: bool = False
) -> DataFrame:
    """The row with the least (or greatest) ``value`` so far per ``key``;
    the earliest row in ``order`` wins ties. ``carry`` columns of the chosen
    row are added as ``prefix + name``."""
    order_key = [F.col(c) if not largest else -F.col(c) for c in order]
    fields = [F.col(value).alias("v")] + [o.alias(f"o{i}") for i, o in enumerate(order_key)]
    fields += [F.col(c).alias(c) for c in carry]
    spec = Running("__best", "max" if largest else "min", F.struct(*fields))
    out = running(df, [spec], order, [key])
    return out.select(*df.columns, *[F.col("__best")[c].alias(prefix + c) for c in carry]).drop("__best")


def rolling_extreme_keep_first(df: DataFrame, key: str, value: str, order: Sequence[str], keep: Sequence[str], largest: bool = False) -> DataFrame:
    """Running min (or max) of ``value``; ``keep`` columns stay those of the
    key's first row in ``order``."""
    first = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c) for c in keep])
    specs = [Running("__extreme", "max" if largest else "min", F.col(value)), Running("__first", "min", first)]
    out = running(df, specs, order, [key])
    cols = []
    for c in df.columns:
        if c == value:
            cols.append(F.col("__extreme").alias(c))
        elif c in keep:
            cols.append(F.col("__first")[c].alias(c))
        else:
            cols.append(F.col(c))
    return out.select(*cols)


def running_concat(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    text,
    sep: str,
    out: str,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    specs: Sequence[Running] = (),
) -> DataFrame:
    """Add ``out``: the ``text`` of the key's rows so far in ``order``,
    joined by ``sep``; also ``__first``, true on a key's first row, and one
    column per numeric running aggregate in ``specs`` (same pass, same carry).

    The output grows with every row of a key (quadratic in the key's size),
    but the work is spread: a key of more than ``WHOLE_ROWS`` (or
    ``chunk_rows``) rows is cut into chunks, each ``(key, chunk)`` joins its own
    prefix, and the joined text of the key's earlier chunks is carried in by a
    join. Smaller keys stay whole, so their rows are shuffled only once. The
    large keys are broadcast: each stands for millions of characters of output.
    """
    by = list(by)
    large = df.groupBy(*by).agg(F.count("*").alias("__rows")).where(F.col("__rows") > min(chunk_rows, WHOLE_ROWS))
    base = df.join(F.broadcast(large), by, "left").withColumn("__txt", text)
    base = base.withColumn("__chunk", F.when(F.col("__rows").isNotNull(), F.floor(F.col(order[0]) / F.lit(chunk_rows)).cast("bigint")))
    for i, s in enumerate(specs):
        base = base.withColumn(f"__m{i}", s.measure())
    in_chunk = Window.partitionBy(*by, "__chunk").orderBy(*order)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    whole = F.listagg("__txt", F.lit(sep)).over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    length = F.sum(F.octet_length("__txt") + len(sep.encode())).over(upto) - len(sep.encode())
    inner = base.withColumn("__pre", F.substring(whole.cast("binary"), F.lit(1), length.cast("int")).cast("string"))
    inner = inner.withColumn("__pre", F.coalesce("__pre", F.lit(""))).withColumn("__rn", F.row_number().over(in_chunk))
    for i, s in enumerate(specs):
        inner = inner.withColumn(f"__r{i}", AGGREGATES[s.kind](f"__m{i}").over(upto))
    per_chunk = base.where(F.col("__rows").isNotNull()).groupBy(*by, "__chunk").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], F.col("__txt").alias("t")))), lambda r: r["t"]),
            sep,
        ).alias("__ct"),
        *[AGGREGATES[s.kind](f"__m{i}").alias(f"__t{i}") for i, s in enumerate(specs)],
    )
    earlier = Window.partitionBy(*by).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.collect_list("__ct").over(earlier)
    carry = per_chunk.select(
        *[F.col(c).alias(f"__k_{c}") for c in by], F.col("__chunk").alias("__k_chunk"),
        F.when(F.size(prior) > 0, F.array_join(prior, sep)).alias("__carry"),
        *[AGGREGATES[s.kind](f"__t{i}").over(earlier).alias(f"__c{i}") for i, s in enumerate(specs)],
    )
    cond = [inner[c] == carry[f"__k_{c}"] for c in by] + [inner["__chunk"] == carry["__k_chunk"]]
    joined = inner.join(carry, cond, "left")
    extra = []
    for i, s in enumerate(specs):
        value = COMBINERS[s.kind](F.col(f"__r{i}"), F.col(f"__c{i}"))
        extra.append((value.cast("bigint") if s.kind in ("sum", "count") else value).alias(s.name))
    return joined.select(
        *[inner[c] for c in df.columns],
        F.concat_ws(sep, F.col("__carry"), F.col("__pre")).alias(out),
        (F.col("__carry").isNull() & (F.col("__rn") == 1)).alias("__first"),
        *extra,
    )
