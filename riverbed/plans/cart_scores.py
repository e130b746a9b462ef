"""How likely a cart is bought within the hour, learned from the days before.

A cart is described by how often its user viewed the item in the hour before, and
how long ago last. A logistic regression over these, trained by Spark on all carts
whose hour had ended before the last day, scores that day's carts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.running import materialize
from riverbed.plans.behavior import page_views, valid_actions
from riverbed.plans.shopping import HOUR_S, cart_outcomes, hour_of
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table

DAY_S = 86_400
#: Views of the item counted one by one; more are one case.
VIEWS = 4
#: The last view was less than so many seconds ago.
RECENCY_S = (10, 60, 600, 3_600)


def with_views_before(carts: DataFrame, views: DataFrame) -> DataFrame:
    """``carts`` (user_id, item_id, ts_s, ...) with ``features`` from strictly earlier views of the hour before.

    Views stand in their own hour and in the next one, so every cart finds its own among the rows of its hour.
    """
    both = carts.withColumn("hour", hour_of("ts_s")).withColumn("view", F.lit(False)).unionByName(
        views.select("user_id", "item_id", "ts_s", F.explode(F.array(hour_of("ts_s"), hour_of("ts_s") + 1)).alias("hour"), F.lit(True).alias("view")),
        allowMissingColumns=True,
    )
    earlier = Window.partitionBy("user_id", "item_id", "hour").orderBy("ts_s").rangeBetween(-HOUR_S, -1)
    seen = both.withColumn("n", F.count(F.when(F.col("view"), 1)).over(earlier)).withColumn(
        "ago", F.col("ts_s") - F.max(F.when(F.col("view"), F.col("ts_s"))).over(earlier)
    )
    cases = [F.col("n") == k for k in range(1, VIEWS)] + [F.col("n") >= VIEWS]
    cases += [F.coalesce((F.col("ago") >= low) & (F.col("ago") < high), F.lit(False)) for low, high in zip((0, *RECENCY_S), RECENCY_S)]
    features = array_to_vector(F.array(*[c.cast("double") for c in cases]))
    return seen.where(~F.col("view")).withColumn("features", features).select(*carts.columns, "features")


def ranking_quality(scored: DataFrame) -> DataFrame:
    """``bought, abandoned, quality``: in which share of all pairs of a bought and an abandoned cart the
    bought one has the higher score, equal scores counting half; null without such pairs."""
    counts = scored.groupBy("score").agg(
        F.count(F.when(F.col("outcome") == "bought", 1)).alias("bought"), F.count(F.when(F.col("outcome") == "abandoned", 1)).alias("abandoned")
    )
    # One row for each different score, of which there are no more than cases of a cart.
    below = F.coalesce(F.sum("abandoned").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = counts.withColumn("won", F.col("bought") * (below + F.col("abandoned") / 2))
    total = won.agg(F.sum("bought").alias("bought"), F.sum("abandoned").alias("abandoned"), F.sum("won").alias("won"))
    return total.select("bought", "abandoned", F.try_divide("won", F.col("bought") * F.col("abandoned")).alias("quality"))


def cart_purchase_scores(spark: SparkSession, base_dir: str, report_path: str | None = None) -> DataFrame:
    """The carts of the last day with their chance of being bought within the hour.

    The quality reached on that day is written to ``report_path`` (a fresh folder under the
    checkpoint root by default). Without earlier carts of both outcomes all scores are 0.5.
    """
    log = read_table(spark, base_dir, "user_behavior")
    outcomes = cart_outcomes(spark, base_dir).withColumn("ts_s", F.unix_seconds("cart_ts"))
    carts = materialize(with_views_before(outcomes.select("user_id", "item_id", "ts_s", "outcome"), page_views(log)))
    newest = valid_actions(log).agg(F.max("ts_s")).first()[0] or 0
    last_day = newest - newest % DAY_S
    known = carts.where(F.col("ts_s") + HOUR_S < last_day).withColumn("label", (F.col("outcome") == "bought").cast("double"))
    # Carts of the same case count together, so the training data has a few rows at any size.
    cases = known.groupBy("features", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    today = carts.where(F.col("ts_s") >= last_day)
    if cases.select("label").distinct().count() == 2:
        model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(cases)
        scored = model.transform(today).withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    else:
        scored = today.withColumn("score", F.lit(0.5))
    ranking_quality(scored).write.parquet(report_path or scratch_path(spark, "cart_score_quality"))
    return scored.select("user_id", "item_id", F.timestamp_seconds("ts_s").alias("cart_ts"), "score")
