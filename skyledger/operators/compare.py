"""Comparing tables as multisets: which rows occur how often on each side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(columns: dict[str, str]) -> Column:
    """128 bits that tell rows apart by the given columns, each cast to its type; null differs from any value."""
    values = [F.col(c).cast(kind) for c, kind in columns.items()]
    # The hash passes over nulls, so their places are hashed as well.
    places = [F.isnull(c) for c in columns]
    return F.struct(F.xxhash64(*values, *places).alias("a"), F.xxhash64(F.lit(1), *values, *places).alias("b"))


def changed_rows(before: DataFrame, after: DataFrame, unchanged: bool = False) -> DataFrame:
    """Each distinct row with ``copies_before`` and ``copies_after``, if they differ or ``unchanged`` is set.

    Rows are equal when all columns of ``before`` are equal, null equal to
    null. Repeats are counted on each side before the shuffle, so a row that
    makes up much of a table does no harm.
    """
    columns = before.columns
    sides = (before.select("*", F.lit(1).alias("_before"), F.lit(0).alias("_after"))
             .unionByName(after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after"))))
    counted = sides.groupBy(*columns).agg(F.sum("_before").alias("copies_before"), F.sum("_after").alias("copies_after"))
    return counted if unchanged else counted.where("copies_before <> copies_after")
