"""Running aggregates per key on a stream: one output row per input row.

Each micro-batch computes its in-batch running values with
:func:`riverbed.operators.running.running` (parallel on hot keys) and
combines them with the per-key totals carried out of the previous batch;
the new totals are written as that batch's snapshot. Rows must arrive in
``order`` across batches (each batch after the previous one). Outputs and
totals are written per batch id, so retries and restarts neither lose nor
double a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.running import AGGREGATES, COMBINERS, Running, running
from riverbed.streaming.ordered import BatchSnapshots
from riverbed.streaming.upserts import latest_snapshot_before


def _step(snaps: BatchSnapshots, specs: Sequence[Running], order: Sequence[str], by: Sequence[str], prepare: Callable[[DataFrame], DataFrame]):
    by = list(by)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).persist()
        try:
            inner = running(rows, specs, order, by)
            prev = latest_snapshot_before(snaps, "totals", batch_id)
            if prev is not None:
                inner = inner.join(prev, by, "left")
                cols = [F.col(c) for c in rows.columns]
                for i, s in enumerate(specs):
                    value = COMBINERS[s.kind](F.col(s.name), F.col(f"__total{i}"))
                    cols.append((value.cast("bigint") if s.kind in ("sum", "count") else value).alias(s.name))
                inner = inner.select(*cols)
            snaps.write("rows", batch_id, inner)
            batch_totals = rows.groupBy(*by).agg(
                *[AGGREGATES[s.kind](s.measure()).alias(f"__total{i}") for i, s in enumerate(specs)]
            )
            if prev is not None:
                both = batch_totals.unionByName(prev)
                batch_totals = both.groupBy(*by).agg(
                    *[AGGREGATES[s.kind](f"__total{i}").alias(f"__total{i}") for i, s in enumerate(specs)]
                )
            snaps.write("totals", batch_id, batch_totals)
        finally:
            rows.unpersist()

    return handle


def start_running_stream(
    stream: DataFrame,
    root: str,
    specs: Sequence[Running],
    order: Sequence[str],
    by: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    trigger: dict | None = None,
):
    """Start the stream; ``prepare`` turns a micro-batch into the rows to aggregate."""
    snaps = BatchSnapshots(stream.sparkSession, root)
    return (
        stream.writeStream.foreachBatch(_step(snaps, specs, order, by, prepare))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def running_stream_rows(spark: SparkSession, root: str) -> DataFrame | None:
    """Every output row written so far (``None`` before the first batch)."""
    snaps = BatchSnapshots(spark, root)
    if snaps.last_batch("rows") is None:
        return None
    return snaps.read_all("rows").drop("batch")


def _count_window_step(snaps: BatchSnapshots, size: int, slide: int, keys: Sequence[str], prepare: Callable[[DataFrame], DataFrame]):
    keys = list(keys)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).select(*keys, "seq", "ts_ms").persist()
        try:
            numbered = running(rows, [Running("k", "count")], ["seq"], keys)
            prev_totals = latest_snapshot_before(snaps, "totals", batch_id)
            if prev_totals is not None:
                numbered = numbered.join(prev_totals.drop("cum_max"), keys, "left").withColumn(
                    "k", F.col("k") + F.coalesce("rows_so_far", F.lit(0))
                ).drop("rows_so_far")
            k = F.col("k")
            if slide == size:
                fire = F.array(F.floor((k - 1) / F.lit(size)).cast("bigint"))
            else:
                first = F.ceil(k / F.lit(slide)).cast("bigint") * F.lit(slide)
                fire = F.sequence(first, first + F.lit(size - slide), F.lit(slide).cast("bigint"))
            parts = numbered.select(*keys, "seq", "ts_ms", "k", F.explode(fire).alias("fire")).groupBy(*keys, "fire").agg(
                F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                F.min("ts_ms").alias("min_ms"), F.max("ts_ms").alias("max_ms"), F.max("k").alias("last_k"),
            )
            prev_open = latest_snapshot_before(snaps, "open", batch_id)
            if prev_open is not None:
                parts = parts.unionByName(prev_open).groupBy(*keys, "fire").agg(
                    F.sum("n").cast("bigint").alias("n"), F.min("first_seq").alias("first_seq"),
                    F.max("last_seq").alias("last_seq"), F.min("min_ms").alias("min_ms"),
                    F.max("max_ms").alias("max_ms"), F.max("last_k").alias("last_k"),
                )
            parts = parts.persist()
            done = (F.col("n") == size) if slide == size else (F.col("last_k") == F.col("fire"))
            fired = parts.where(done)
            # The greatest time over all of a key's rows up to each firing.
            fired = running(fired, [Running("cum_max", "max", F.col("max_ms"))], ["fire"], keys)
            if prev_totals is not None:
                fired = fired.join(prev_totals.select(*keys, F.col("cum_max").alias("__prev_cum")), keys, "left").withColumn(
                    "cum_max", F.greatest("cum_max", "__prev_cum")
                ).drop("__prev_cum")
            fired = fired.persist()
            snaps.write("emitted", batch_id, fired)
            snaps.write("open", batch_id, parts.where(~done))
            totals = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_so_far")).join(
                fired.groupBy(*keys).agg(F.max("cum_max").alias("cum_max")), keys, "left"
            )
            if prev_totals is not None:
                totals = totals.unionByName(prev_totals).groupBy(*keys).agg(
                    F.sum("rows_so_far").cast("bigint").alias("rows_so_far"), F.max("cum_max").alias("cum_max")
                )
            snaps.write("totals", batch_id, totals)
            fired.unpersist()
            parts.unpersist()
        finally:
            rows.unpersist()

    return handle


def start_count_windows(
    stream: DataFrame,
    root: str,
    size: int,
    slide: int | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    trigger: dict | None = None,
    keys: Sequence[str] = ("key",),
):
    """Count windows per ``keys`` on a stream of ``keys, seq, ts_ms`` rows.

    Tumbling (``slide`` = ``size``): one result per ``size`` rows of a key;
    sliding: every ``slide`` rows, the last ``size`` rows. A key's row
    numbers continue across micro-batches, and the partial aggregates of
    firings still waiting for rows are carried to the next batch. Each
    firing also reports ``cum_max``, the greatest ``ts_ms`` of all the key's
    rows up to it.
    """
    slide = slide or size
    if size % slide:
        raise ValueError("count window size must be a multiple of the slide")
    snaps = BatchSnapshots(stream.sparkSession, root)
    return (
        stream.writeStream.foreachBatch(_count_window_step(snaps, size, slide, keys, prepare))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def emitted_count_windows(spark: SparkSession, root: str) -> DataFrame | None:
    """Every firing so far: the keys, ``fire`` (the window index when
    tumbling, the row number when sliding), ``n``, ``first_seq``,
    ``last_seq``, ``min_ms``, ``max_ms`` and ``cum_max``."""
    snaps = BatchSnapshots(spark, root)
    if snaps.last_batch("emitted") is None:
        return None
    return snaps.read_all("emitted").drop("batch", "last_k")


def early_results_stream(spark: SparkSession, root: str, every: int = 10, mode: str = "accumulate") -> DataFrame | None:
    """Interim results every ``every`` rows of a key's minute window, from a
    :func:`start_early_results` query: cumulative or reset after each firing."""
    fired = emitted_count_windows(spark, root)
    if fired is None:
        return None
    index = (F.col("fire") + 1).alias("fire_index")
    if mode == "purge":
        return fired.select("key", "window_start_ms", index, F.lit(every).cast("bigint").alias("n"), "max_ms")
    return fired.select(
        "key", "window_start_ms", index, ((F.col("fire") + 1) * every).cast("bigint").alias("n"), F.col("cum_max").alias("max_ms")
    )


def start_early_results(lines: DataFrame, root: str, every: int = 10, trigger: dict | None = None):
    """Count ``every`` rows per key and minute window of event time on a stream
    of sensor lines; each firing is kept with both its own and its
    cumulative maximum, so either mode can be read."""
    from riverbed.functions.timing import MINUTE_MS, floor_to
    from riverbed.plans.events import decode_events

    def prepare(batch: DataFrame) -> DataFrame:
        return decode_events(batch).withColumn("window_start_ms", floor_to(F.col("ts_ms"), MINUTE_MS))

    return start_count_windows(lines, root, every, every, prepare, trigger, keys=("key", "window_start_ms"))
