"""Running values along an order, for keys that may hold any share of the rows.

A window over a key sorts all its rows in one task. Here the rows are first
dealt by range along (key, order), so a large key spans many slices. Each slice
computes its own running values, and what the earlier slices of the same key
add up to is joined to it. Only the first key of a slice can have begun before
it, so that table has at most one row for each slice and is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import checkpoint_root

SLICE = "_slice"


def ordered_slices(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` with its slice number, rising along ``keys`` and ``order`` (ascending, nulls first).

    The result is a checkpoint: slice numbers must not change when a lost
    task runs again.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*keys, *order).withColumn(SLICE, F.spark_partition_id()).checkpoint()


def with_running(sliced: DataFrame, keys: list[str], order: list[str], column: str,
                 aggregate: Callable[[Column], Column], value: Column,
                 combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``column``: ``aggregate`` of ``value`` over the key's rows up to and including each row.

    ``sliced`` comes from ``ordered_slices`` with the same keys, and with an
    order that this one refines. ``combine`` joins two results of the
    aggregate, as ``+`` does for sums; a null result stands for no rows.
    """
    window = (Window.partitionBy(SLICE, *keys).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*keys).orderBy(SLICE)
    valued = sliced.withColumn("_value", value)
    totals = valued.groupBy(SLICE, *keys).agg(aggregate(F.col("_value")).alias("_total"))
    before = (totals.withColumn("_place", F.row_number().over(earlier))
              .withColumn("_before", aggregate(F.col("_total")).over(
                  earlier.rowsBetween(Window.unboundedPreceding, -1)))
              .where("_place > 1")
              .select(F.col(SLICE).alias("_s"), *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_before"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    own = valued.withColumn("_own", aggregate(F.col("_value")).over(window))
    joined = own.join(F.broadcast(before), (F.col(SLICE) == F.col("_s")) & same, "left")
    return joined.select(*[c for c in sliced.columns if c != column],
                         F.coalesce(combine(F.col("_before"), F.col("_own")), "_own", "_before").alias(column))


def with_position(sliced: DataFrame, keys: list[str], order: list[str], column: str = "position") -> DataFrame:
    """Add each row's place in the order of its key, from 1."""
    return with_running(sliced, keys, order, column, F.sum, F.lit(1).cast("long"), lambda a, b: a + b)
