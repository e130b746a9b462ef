"""What shoppers do next: item sequences, carts, returning users and drops in traffic.

All jobs read the user-behaviour log once or twice with few columns and first
reduce it to distinct actions or counts. Where one user's actions must be put in
order, they are cut into hours, each with the part of its neighbour that it
needs, so a very active user is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.timing import in_seconds, utc_date
from riverbed.operators.ranking import top_n
from riverbed.plans.behavior import page_views, valid_actions
from riverbed.sources.tables import read_table

HOUR_S = 3600
SLOT_S = 300
SLOTS_PER_HOUR = HOUR_S // SLOT_S


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_behavior")


def hour_of(seconds: str):
    return F.floor(F.col(seconds) / F.lit(HOUR_S)).cast("bigint")


def next_viewed_items(spark: SparkSession, base_dir: str, within_s: int = 600, n: int = 3) -> DataFrame:
    """Per item, the ``n`` items that users most often open next, at most ``within_s`` seconds later.

    A view is ordered within its user and hour; views early in an hour also
    stand at the end of the hour before, as possible next views only.
    """
    views = page_views(_log(spark, base_dir)).groupBy("user_id", "item_id", "ts_s").agg(F.min("seq").alias("seq"))
    hour = hour_of("ts_s")
    early = F.col("ts_s") - hour * HOUR_S < within_s
    placed = views.withColumn("hour", F.explode(F.when(early, F.array(hour, hour - 1)).otherwise(F.array(hour))))
    following = F.lead(F.struct("ts_s", "item_id")).over(Window.partitionBy("user_id", "hour").orderBy("ts_s", "seq"))
    steps = (
        placed.withColumn("next", following)
        .where((F.col("hour") == hour) & (F.col("next.item_id") != F.col("item_id")) & (F.col("next.ts_s") - F.col("ts_s") <= within_s))
        .groupBy("item_id", F.col("next.item_id").alias("next_item_id"))
        .agg(F.count(F.lit(1)).alias("steps"))
    )
    totals = steps.groupBy("item_id").agg(F.sum("steps").alias("total"))
    best = top_n(steps, ["item_id"], [F.desc("steps"), F.asc("next_item_id")], n)
    return best.join(totals, "item_id").select(
        "item_id", "rank", "next_item_id", "steps", (F.col("steps") / F.col("total")).alias("share")
    )


def cart_outcomes(spark: SparkSession, base_dir: str, within_s: int = HOUR_S) -> DataFrame:
    """Every item put in a cart, as bought within the hour, abandoned, or still open.

    Buys stand in their own hour and in the one before, so every cart finds
    the first buy after it among the rows of its hour.
    """
    if within_s > HOUR_S:
        raise ValueError("carts are followed for an hour at most")
    log = valid_actions(_log(spark, base_dir))
    actions = log.where(F.col("behavior").isin("cart", "buy")).select(
        "user_id", "item_id", "ts_s", (F.col("behavior") == "buy").alias("buy")
    ).distinct()
    hour = hour_of("ts_s")
    placed = actions.withColumn("hour", F.explode(F.when(F.col("buy"), F.array(hour, hour - 1)).otherwise(F.array(hour))))
    # From late to early, buys in the cart's own second included.
    later = Window.partitionBy("user_id", "item_id", "hour").orderBy(F.desc("ts_s"))
    carts = placed.withColumn("next_buy", F.min(F.when(F.col("buy"), F.col("ts_s"))).over(later)).where(~F.col("buy"))
    buy = F.when(F.col("next_buy") <= F.col("ts_s") + within_s, F.col("next_buy"))
    newest = log.agg(F.max("ts_s")).scalar()
    return carts.withColumn("bought", buy).select(
        "user_id",
        "item_id",
        F.timestamp_seconds("ts_s").alias("cart_ts"),
        F.when(F.col("bought").isNotNull(), "bought").when(F.col("ts_s") + within_s < newest, "abandoned").otherwise("open").alias("outcome"),
        F.timestamp_seconds("bought").alias("buy_ts"),
    )


def user_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are active on each later day."""
    log = _log(spark, base_dir).where(F.col("user_id").isNotNull() & in_seconds("ts_s"))
    active = log.select("user_id", utc_date(F.col("ts_s") * 1000).alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    users = (
        active.withColumn("cohort_date", first)
        .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
    size = F.max(F.when(F.col("day_offset") == 0, F.col("users"))).over(Window.partitionBy("cohort_date"))
    return users.withColumn("cohort_size", size).withColumn("share", F.col("users") / F.col("cohort_size"))


def view_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ended 5 minutes with less than half the views of the last hour's pace.

    Each slot's count goes to the slot itself and to the 12 after it, so slots
    without any row are checked as long as the hour before them holds a view.
    """
    log = _log(spark, base_dir)
    slot = F.floor(F.col("ts_s") / F.lit(SLOT_S)).cast("bigint")
    counts = page_views(log).groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    spread = counts.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(SLOTS_PER_HOUR))).alias("after"))
    checked = spread.groupBy((F.col("slot") + F.col("after")).alias("slot")).agg(
        F.sum(F.when(F.col("after") == 0, F.col("n")).otherwise(0)).alias("views"),
        (F.sum(F.when(F.col("after") > 0, F.col("n")).otherwise(0)) / SLOTS_PER_HOUR).alias("expected"),
    )
    newest = valid_actions(log).agg(F.max("ts_s")).scalar()
    return checked.where((F.col("views") < F.col("expected") / 2) & ((F.col("slot") + 1) * SLOT_S <= newest)).select(
        F.timestamp_seconds(F.col("slot") * SLOT_S).alias("slot_start"), "views", "expected"
    )


VALID_SQL = "user_id IS NOT NULL AND item_id IS NOT NULL AND behavior IS NOT NULL AND ts_s IS NOT NULL AND ts_s < 100000000000"

NEXT_VIEWED_ITEMS_SQL = f"""
WITH v AS (SELECT user_id, item_id, ts_s, min(seq) AS seq FROM user_behavior WHERE {VALID_SQL} AND behavior = 'pv' GROUP BY ALL),
s AS (SELECT item_id, ts_s, lead(item_id) OVER w AS next_item_id, lead(ts_s) OVER w AS next_ts
  FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts_s, seq)),
c AS (SELECT item_id, next_item_id, count(*) AS steps FROM s
  WHERE next_item_id <> item_id AND next_ts - ts_s <= 600 GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY steps DESC, next_item_id) - 1)::INT AS rank, next_item_id, steps,
  steps / sum(steps) OVER (PARTITION BY item_id) AS share
FROM c QUALIFY rank < 3
"""

CART_OUTCOMES_SQL = f"""
WITH v AS (SELECT * FROM user_behavior WHERE {VALID_SQL}),
c AS (SELECT DISTINCT user_id, item_id, ts_s FROM v WHERE behavior = 'cart'),
b AS (SELECT c.user_id, c.item_id, c.ts_s, min(v.ts_s) AS buy_s FROM c LEFT JOIN v
  ON v.user_id = c.user_id AND v.item_id = c.item_id AND v.behavior = 'buy' AND v.ts_s BETWEEN c.ts_s AND c.ts_s + 3600 GROUP BY ALL)
SELECT user_id, item_id, to_timestamp(ts_s) AS cart_ts,
  CASE WHEN buy_s IS NOT NULL THEN 'bought' WHEN ts_s + 3600 < (SELECT max(ts_s) FROM v) THEN 'abandoned' ELSE 'open' END AS outcome,
  to_timestamp(buy_s) AS buy_ts
FROM b
"""

USER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, make_timestamp(ts_s * 1000000)::DATE AS day FROM user_behavior
  WHERE user_id IS NOT NULL AND ts_s < 100000000000),
f AS (SELECT user_id, min(day) AS cohort_date FROM a GROUP BY 1),
s AS (SELECT cohort_date, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_date, (day - cohort_date)::INT AS day_offset, count(*) AS users, cohort_size, count(*) / cohort_size AS share
FROM a JOIN f USING (user_id) JOIN s USING (cohort_date) GROUP BY cohort_date, day, cohort_size
"""

VIEW_DROP_ALERTS_SQL = f"""
WITH v AS (SELECT ts_s, behavior, floor(ts_s / 300)::BIGINT AS slot FROM user_behavior WHERE {VALID_SQL}),
c AS (SELECT slot, count(*) AS n FROM v WHERE behavior = 'pv' GROUP BY 1),
t AS (SELECT DISTINCT slot + i AS slot FROM c, range(0, 13) r(i)),
e AS (SELECT t.slot, coalesce(sum(n) FILTER (WHERE c.slot = t.slot), 0)::BIGINT AS views,
  coalesce(sum(n) FILTER (WHERE c.slot < t.slot), 0) / 12 AS expected
  FROM t JOIN c ON c.slot BETWEEN t.slot - 12 AND t.slot GROUP BY 1)
SELECT to_timestamp(slot * 300) AS slot_start, views, expected FROM e
WHERE views < expected / 2 AND slot * 300 + 300 <= (SELECT max(ts_s) FROM v)
"""
