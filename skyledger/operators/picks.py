"""Picking one row per group without sorting whole groups.

A window with ``row_number`` sorts every row of a partition in one task, so a
hot key (one route or airport holding a third of the data) lands on one
executor. Taking the minimum of a struct is an ordinary aggregate with a
map-side partial step, so each task reduces its own rows first and only one
candidate per group and task is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERS_PER_BLOCK = 10_000


def first_per_group(df: DataFrame, keys: list[Column | str], order: list[str],
                    output: list[str], descending: bool = False) -> DataFrame:
    """One row per ``keys``: the row first by ``order`` ascending, nulls first.

    Struct comparison orders field by field with nulls first, which is the
    ascending ``NULLS FIRST`` order. ``descending`` takes the last row instead
    (nulls last). ``order`` must make rows unique within a group for a fixed
    result; ``output`` columns are read from the chosen row.
    """
    fields = list(dict.fromkeys(order + output))
    picked = F.struct(*[F.col(c) for c in fields])
    agg = F.max(picked) if descending else F.min(picked)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    grouped = df.groupBy(*key_cols).agg(agg.alias("_pick"))
    return grouped.select(*[c for c in grouped.columns if c != "_pick"],
                          *[F.col("_pick")[c].alias(c) for c in output])


def row_number_by(df: DataFrame, keys: list[str], order: list[str], name: str = "rn") -> DataFrame:
    """Number rows within each group by ``order`` ascending, nulls first.

    Returns ``keys``, ``order`` and the number. Equal rows are counted first and
    only distinct ones are sorted; each count is then spread into its numbers
    in blocks, so neither step puts all rows of a hot group on one task.
    """
    counted = df.groupBy(*keys, *order).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(*(F.col(c).asc_nulls_first() for c in order))
    blocks = (counted.withColumn("_last", F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_from", F.explode(F.expr(f"sequence(_last - _n + 1, _last, {NUMBERS_PER_BLOCK}L)")))
              .repartition(*keys, "_from"))
    return blocks.select(*keys, *order, F.explode(F.sequence(
        "_from", F.least("_last", F.col("_from") + F.lit(NUMBERS_PER_BLOCK - 1)))).alias(name))
