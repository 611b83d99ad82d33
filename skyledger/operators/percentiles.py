"""Exact nearest-rank percentiles that stay distributed under skew.

The q-percentile of a multiset of n values is the smallest value v with at
least ceil(q * n) values at or below it. Values are first counted per
(group, value) with a map-side partial aggregation, so a group holding a
third of all rows reduces to one row per distinct value before any window
runs; the cumulative counts are then a window over those distinct values.
For integer measures such as delay minutes the distinct values per group are
bounded by the measure's range, not by the row count.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _rank_target(q: float, n: Column) -> Column:
    """ceil(q * n) in exact integer arithmetic."""
    frac = Fraction(str(q))
    num, den = frac.numerator, frac.denominator
    return (n * F.lit(num) + F.lit(den - 1)).cast("long") / F.lit(den)


def nearest_rank_percentiles(df: DataFrame, groups: list[str], value: str,
                             quantiles: dict[str, float], count_name: str = "n") -> DataFrame:
    """Per group: the count of non-null values and each named nearest-rank percentile."""
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c")))
    w_cum = (Window.partitionBy(*groups).orderBy(value)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(*groups)
    ranked = (counted.withColumn("_cum", F.sum("_c").over(w_cum))
              .withColumn("_n", F.sum("_c").over(w_all)))
    aggs = [F.first("_n").alias(count_name)]
    for name, q in quantiles.items():
        target = F.floor(_rank_target(q, F.col("_n")))
        aggs.append(F.min(F.when(F.col("_cum") >= target, F.col(value))).alias(name))
    return ranked.groupBy(*groups).agg(*aggs)


def bucketed_nearest_rank(df: DataFrame, groups: list[str], value: str,
                          quantiles: dict[str, float], bucket_width: int) -> DataFrame:
    """Exact nearest-rank percentiles of an integer measure with a wide range.

    Two passes keep every window bounded by the measure's range rather than by
    the number of rows, even when one group holds a third of the table:
    first the counts per (group, bucket of ``bucket_width``) locate the
    bucket holding each target rank, then only the rows of those few buckets
    are counted per exact value to find the value at the remaining rank.
    Returns the groups, ``n`` and one column per quantile.
    """
    rows = df.where(F.col(value).isNotNull()).select(*groups, value)
    bucket = F.floor(F.col(value) / F.lit(bucket_width)).cast("long")
    buckets = rows.groupBy(*groups, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_c"))
    w_cum = (Window.partitionBy(*groups).orderBy("_b")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = (buckets.withColumn("_cum", F.sum("_c").over(w_cum))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy(*groups))))
    targets = None
    for name, q in quantiles.items():
        target = F.floor(_rank_target(q, F.col("_n")))
        hit = (cum.where((F.col("_cum") >= target) & (F.col("_cum") - F.col("_c") < target))
               .select(*groups, "_n", F.lit(name).alias("_q"), "_b",
                       (target - (F.col("_cum") - F.col("_c"))).alias("_r")))
        targets = hit if targets is None else targets.unionByName(hit)
    in_target = rows.withColumn("_b", bucket).join(
        targets.select(*groups, "_b").distinct(), [*groups, "_b"], "left_semi")
    values = in_target.groupBy(*groups, "_b", value).agg(F.count(F.lit(1)).alias("_vc"))
    w_val = (Window.partitionBy(*groups, "_b").orderBy(value)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    values = values.withColumn("_vcum", F.sum("_vc").over(w_val))
    picked = (targets.join(values, [*groups, "_b"])
              .where(F.col("_vcum") >= F.col("_r"))
              .groupBy(*groups, "_n", "_q").agg(F.min(value).alias("_v")))
    wide = picked.groupBy(*groups, "_n").pivot("_q", list(quantiles)).agg(F.first("_v"))
    return wide.withColumnRenamed("_n", "n")
