"""Running (prefix) aggregates in arrival order that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` sorts every row of a key in
one task, so a key holding a third of the rows becomes one straggler task,
and an unkeyed prefix (a global running maximum) runs in a single task.

Here the order is cut into chunks (by default ``seq`` ranges of
``chunk_rows``). Each ``(key, chunk)`` runs its own window in parallel; the
per-chunk totals (one row per key and chunk, a much smaller table) get an
exclusive prefix over the chunks of their key; that carry is joined back and
combined with the in-chunk value. Only associative aggregates qualify:
sum, count, min and max (also of structs, which gives min-by and max-by).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default rows per chunk when chunking by a unique arrival position.
DEFAULT_CHUNK_ROWS = 1 << 16

#: The aggregate of each kind, and how a carried value combines with a later one.
AGGREGATES = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
COMBINERS = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "count": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "min": F.least,
    "max": F.greatest,
}


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name``, ``kind`` and measured ``expr``.

    ``kind`` is ``sum``, ``count`` (``expr`` ignored), ``min`` or ``max``.
    """

    name: str
    kind: str
    expr: Column | None = None

    def measure(self) -> Column:
        if self.kind == "count":
            return F.lit(1).cast("bigint")
        if self.expr is None:
            raise ValueError(f"{self.name}: {self.kind} needs an expression")
        return self.expr


def running(
    df: DataFrame,
    specs: Sequence[Running],
    order: Sequence[str],
    by: Sequence[str] = (),
    *,
    inclusive: bool = True,
    chunk: Column | str | None = None,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    null_keys: bool = False,
) -> DataFrame:
    """Add one column per spec: its aggregate over the rows of the same
    ``by`` key that come at or before (``inclusive``) or strictly before each
    row in ``order``.

    ``order`` must be unique within a key. ``chunk`` is a column that never
    decreases along ``order`` within a key; it defaults to
    ``floor(order[0] / chunk_rows)``, which bounds a chunk to ``chunk_rows``
    rows when ``order[0]`` is unique. Passing the *name* of a chunk column
    already in ``df`` reuses it (and the ``(key, chunk)`` partitioning an
    earlier pass left), so chained passes shuffle the rows only once.
    Keys must not be null unless ``null_keys`` is set, which compares them
    null-safe at the price of one more exchange of the rows (Spark cannot
    match a null-safe join key to the window's hash partitioning). An
    exclusive aggregate is null for a key's first row (0 for sum/count).
    """
    if not specs:
        return df
    for s in specs:
        if s.kind not in AGGREGATES:
            raise ValueError(f"{s.name}: unsupported running aggregate {s.kind!r}")
    by = list(by)
    if isinstance(chunk, str):
        chunk_col, base = chunk, df
    else:
        chunk_col = "__chunk"
        if chunk is None:
            chunk = F.floor(F.col(order[0]) / F.lit(chunk_rows)).cast("bigint")
        base = df.withColumn(chunk_col, chunk)
    for i, s in enumerate(specs):
        base = base.withColumn(f"__m{i}", s.measure())

    frame_end = Window.currentRow if inclusive else -1
    in_chunk = (
        Window.partitionBy(*by, chunk_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    inner = base
    for i, s in enumerate(specs):
        inner = inner.withColumn(f"__r{i}", AGGREGATES[s.kind](f"__m{i}").over(in_chunk))

    totals = base.groupBy(*by, chunk_col).agg(
        *[AGGREGATES[s.kind](f"__m{i}").alias(f"__t{i}") for i, s in enumerate(specs)]
    )
    earlier = Window.partitionBy(*by).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *[F.col(c).alias(f"__k_{c}") for c in by],
        F.col(chunk_col).alias("__k_chunk"),
        *[AGGREGATES[s.kind](f"__t{i}").over(earlier).alias(f"__c{i}") for i, s in enumerate(specs)],
    )
    same = (lambda a, b: a.eqNullSafe(b)) if null_keys else (lambda a, b: a == b)
    cond = [same(inner[c], carry[f"__k_{c}"]) for c in by] + [
        inner[chunk_col] == carry["__k_chunk"]
    ]
    joined = inner.join(carry, cond, "left")
    out_cols = [inner[c] for c in df.columns]
    for i, s in enumerate(specs):
        value = COMBINERS[s.kind](F.col(f"__r{i}"), F.col(f"__c{i}"))
        if s.kind in ("sum", "count"):
            value = value.cast("bigint")
        out_cols.append(value.alias(s.name))
    return joined.select(*out_cols)


def row_number_in_order(
    df: DataFrame, name: str, order: Sequence[str], by: Sequence[str] = (), **kw
) -> DataFrame:
    """1-based position of each row within its key in ``order``; a running
    count, so it stays parallel on hot keys."""
    return running(df, [Running(name, "count")], order, by, **kw)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result that later steps read more
    than once: ``checkpoint()`` writes it to the shared checkpoint folder, so
    it is computed once and survives the loss of an executor.

    When the session names ``spark.checkpoint.dir`` only as a runtime
    setting, that folder is handed to the Spark context first.
    """
    from riverbed.session import checkpoint_root

    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
