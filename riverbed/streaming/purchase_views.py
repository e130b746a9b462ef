"""Purchases matched with what their user viewed in the hour before, while both still stream in.

Each micro-batch reads the log in arrival order and sets rows aside that are more
than three hours behind the newest row of their kind. The views and purchases that
are left land in a table each. New purchases are then matched with new and earlier
views, and earlier purchases with new views. Only rows that can still match are
carried on to the next batch: a purchase waits until no view can come for it, and is
then answered without one if it found none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.timing import SECONDS_LIMIT
from riverbed.operators.running import Running, running
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table_stream
from riverbed.streaming.ordered import BatchSnapshots, run_to_end

DELAY_S, BEFORE_S = 10_800, 3_600
KINDS = {"pv": "views", "buy": "purchases"}
PAIR = "buy_seq bigint, view_seq bigint, user_id bigint, buy_item_id bigint, view_item_id bigint, seconds_before bigint"


def sort_and_match(snaps: BatchSnapshots, delay_s: int = DELAY_S):
    """``foreachBatch`` handler: lands views, purchases, too late rows and pairs; carries the newest time of each kind on."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts_s").between(0, SECONDS_LIMIT - 1)
        rows = batch.where(F.col("behavior").isin(*KINDS) & known).select("seq", "user_id", "item_id", "ts_s", "behavior")
        carried = snaps.read("newest", batch_id - 1)
        newest = {r.behavior: r.ts_s for r in carried.collect()} if carried else {}
        before = F.lit(None).cast("bigint")
        for kind, ts_s in newest.items():
            before = F.when(F.col("behavior") == kind, ts_s).otherwise(before)
        rows = running(rows, [Running("earlier", "max", F.col("ts_s"))], ["seq"], ["behavior"], inclusive=False)
        rows = rows.withColumn("late", F.coalesce(F.col("ts_s") < F.greatest("earlier", before) - delay_s, F.lit(False))).persist()
        try:
            snaps.write("late", batch_id, rows.where("late").select("seq", "user_id", "item_id", "ts_s", "behavior"))
            for kind, name in KINDS.items():
                kept = rows.where((F.col("behavior") == kind) & ~F.col("late"))
                snaps.write(name, batch_id, kept.select("seq", "user_id", "item_id", "ts_s"))
            seen = rows.groupBy("behavior").agg(F.max("ts_s").alias("ts_s")).collect()
        finally:
            rows.unpersist()
        before_batch = dict(newest)
        for r in seen:
            newest[r.behavior] = max(r.ts_s, newest.get(r.behavior, r.ts_s))
        match(snaps, batch_id, before_batch, newest, delay_s)
        snaps.write("newest", batch_id, snaps.spark.createDataFrame(list(newest.items()), "behavior string, ts_s bigint").coalesce(1))

    return handle


def pairs_of(purchases: DataFrame, views: DataFrame, before_s: int = BEFORE_S) -> DataFrame:
    """Each purchase with each view of its user in the ``before_s`` seconds before it.

    They meet by user and slot of ``before_s`` seconds, so that a busy user is not one task.
    """
    slot = F.floor(F.col("ts_s") / before_s)
    b = purchases.withColumn("slot", F.explode(F.array(slot - 1, slot))).alias("b")
    v = views.withColumn("slot", slot).alias("v")
    near = F.col("v.ts_s").between(F.col("b.ts_s") - before_s, F.col("b.ts_s"))
    return b.join(v, (F.col("b.user_id") == F.col("v.user_id")) & (F.col("b.slot") == F.col("v.slot")) & near).select(
        F.col("b.seq").alias("buy_seq"),
        F.col("v.seq").alias("view_seq"),
        F.col("b.user_id").alias("user_id"),
        F.col("b.item_id").alias("buy_item_id"),
        F.col("v.item_id").alias("view_item_id"),
        (F.col("b.ts_s") - F.col("v.ts_s")).alias("seconds_before"),
    )


def without_view(purchases: DataFrame) -> DataFrame:
    """The answer to those of the carried ``purchases`` that found no view."""
    nothing = F.lit(None).cast("bigint")
    return purchases.where("not found").select(
        F.col("seq").alias("buy_seq"), nothing.alias("view_seq"), "user_id", F.col("item_id").alias("buy_item_id"),
        nothing.alias("view_item_id"), nothing.alias("seconds_before"),
    )


def match(snaps: BatchSnapshots, batch_id: int, before: dict[str, int], newest: dict[str, int], delay_s: int) -> None:
    """Writes the batch's ``pairs``, and the views and purchases that rows of later batches can still match.

    ``before`` and ``newest`` hold the newest time of each kind before and after the batch. Rows that
    come later are at most ``delay_s`` older than that.
    """
    views, purchases = snaps.read("views", batch_id), snaps.read("purchases", batch_id)
    open_views, waiting = snaps.read("open_views", batch_id - 1), snaps.read("waiting", batch_id - 1)
    known = views if open_views is None else views.unionByName(open_views)
    pairs = pairs_of(purchases, known)
    asked = purchases.withColumn("found", F.lit(False))
    if waiting is not None:
        # No view of this batch or a later one is old enough for these.
        over = F.col("ts_s") < F.lit(before.get("pv")).cast("bigint") - delay_s
        over = F.coalesce(over, F.lit(False))
        pairs = pairs.unionByName(pairs_of(waiting.where(~over), views)).unionByName(without_view(waiting.where(over)))
        asked = asked.unionByName(waiting.where(~over))
    snaps.write("pairs", batch_id, pairs)

    answered = snaps.read("pairs", batch_id).select(F.col("buy_seq").alias("seq"), F.lit(True).alias("now")).distinct()
    asked = asked.join(answered, "seq", "left").withColumn("found", F.col("found") | F.col("now").isNotNull()).drop("now")
    if "pv" in newest:
        asked = asked.where(~F.col("found") | (F.col("ts_s") >= newest["pv"] - delay_s))
    snaps.write("waiting", batch_id, asked)
    if "buy" in newest:
        known = known.where(F.col("ts_s") >= newest["buy"] - delay_s - BEFORE_S)
    snaps.write("open_views", batch_id, known)


def start_sorting(log: DataFrame, root: str, trigger: dict | None = None):
    """Sorts the log's rows by lateness and matches them; ``<root>/pairs`` holds what was found, ``<root>/late`` what came too late."""
    stream = log.writeStream.foreachBatch(sort_and_match(BatchSnapshots(log.sparkSession, root)))
    return stream.option("checkpointLocation", f"{root}/_sorting").trigger(**(trigger or {"availableNow": True})).start()


def views_before_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The pairs found so far; purchases that still wait for a view are answered without one."""
    snaps = BatchSnapshots(spark, root)
    last = snaps.last_batch("newest")
    if last is None:
        return spark.createDataFrame([], PAIR)
    return snaps.read_all("pairs").drop("batch").unionByName(without_view(snaps.read("waiting", last)))


def views_before_purchase_stream(spark: SparkSession, base_dir: str, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every purchase with each view of the same user in the hour before it, from two running streams."""
    root = root or scratch_path(spark, "purchase_views")
    run_to_end(start_sorting(read_table_stream(spark, base_dir, "user_behavior", max_files_per_trigger), root))
    return views_before_purchases(spark, root)


VIEWS_BEFORE_PURCHASE_STREAM_SQL = f"""
WITH a AS (SELECT *, max(ts_s) OVER (PARTITION BY behavior ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM user_behavior WHERE behavior IN ('pv', 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_s >= 0 AND ts_s < {SECONDS_LIMIT}),
k AS (SELECT * FROM a WHERE newest IS NULL OR ts_s >= newest - {DELAY_S})
SELECT b.seq AS buy_seq, v.seq AS view_seq, b.user_id, b.item_id AS buy_item_id, v.item_id AS view_item_id, b.ts_s - v.ts_s AS seconds_before
FROM (SELECT * FROM k WHERE behavior = 'buy') b LEFT JOIN (SELECT * FROM k WHERE behavior = 'pv') v
  ON v.user_id = b.user_id AND v.ts_s BETWEEN b.ts_s - {BEFORE_S} AND b.ts_s
"""
