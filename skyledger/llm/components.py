"""Groups of linked items: the smallest id reachable from each item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root


def _to_smallest(links: DataFrame) -> DataFrame:
    """``a`` and every ``b`` it links to, all pointed at the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return (links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b"))).where("a > b").distinct())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` for every item in ``links`` (``a``, ``b``).

    Rounds of two steps: every item points its larger neighbours to its
    smallest neighbour, then its smaller ones. Long chains halve each round, and
    the links end as stars around each group's smallest item. Minima are taken
    partially before each shuffle, so an item with very many links does not
    meet them all in one task.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        raised = (links.select(F.col("b").alias("u"), F.col("a").alias("v")).join(low, F.col("u") == low["a"])
                  .select(F.col("v").alias("a"), F.col("low").alias("b")).distinct())
        links = _to_smallest(raised).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
