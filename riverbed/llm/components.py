"""Connected components of links between integer ids, and groups cut into blocks.

Components come from alternating large-star and small-star steps, which need
few rounds and no task that holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 60


def _least(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component's name is its smallest id."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    for _ in range(ROUNDS):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Large star: larger neighbours move to the smallest neighbour.
        large = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        # Small star: smaller neighbours and the node itself move to the smallest neighbour.
        least = _least(large)
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
        edges = small.where("a <> b").distinct().checkpoint()
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {ROUNDS} rounds")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def in_blocks(members: DataFrame, key: str, member: str, size: str, block: int) -> DataFrame:
    """``members`` once for each pair of blocks of its group that it takes part in.

    A group of ``size`` members is cut into blocks of about ``block``; the new
    columns ``left``, ``right`` name a pair of blocks and ``own`` the member's
    block, so a large group becomes many tasks of bounded size.
    """
    blocks = F.ceil(F.col(size) / block).cast("int")
    dealt = members.withColumn("own", F.pmod(F.xxhash64(member, key), blocks).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other")).drop("other")
