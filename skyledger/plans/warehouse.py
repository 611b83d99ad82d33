"""Copying tables into a warehouse and proving that the copies are complete."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.compare import changed_rows
from skyledger.session import new_work_folder
from skyledger.sources.sinks import Target, load_raw_tables
from skyledger.sources.tables import FlightTables


def compare_copy(source: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """One row: rows of the input and of its copy, and how many are on one side only.

    Both tables are read once more, and one grouping gives all three numbers.
    Columns are matched by name; a copy that lacks one fails the comparison.
    """
    every = changed_rows(source, stored, unchanged=True)

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    return every.agg(total(F.col("copies_before")).alias("source_rows"), total(F.col("copies_after")).alias("stored_rows"),
                     total(F.abs(F.col("copies_before") - F.col("copies_after"))).alias("differing_rows")).select(
        F.lit(name).alias("table_name"), "source_rows", "stored_rows", "differing_rows")


def warehouse_table_copy(spark: SparkSession, tables: dict[str, DataFrame], target: Target) -> DataFrame:
    """Replace each named table of the target by its input, read it back and compare.

    A complete copy has as many stored rows as its input and no differing row.
    """
    load_raw_tables(target, tables)
    return reduce(DataFrame.unionByName,
                  [compare_copy(df, target.read(spark, name), name) for name, df in tables.items()])


def run_warehouse_table_copy(spark: SparkSession, folder: str, target: Target | None = None,
                             airlines: str = "airlines", airports: str = "airports", flights: str = "flights"
                             ) -> DataFrame:
    """Copy the raw tables of ``folder`` under the given names.

    Without a target they go to a new database of the session's catalog.
    """
    if target is None:
        database = f"warehouse_copy_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{new_work_folder(spark, database)}'")
        target = Target(database=database)
    t = FlightTables(spark, folder)
    return warehouse_table_copy(spark, {airlines: t.airlines, airports: t.airports, flights: t.flights}, target)
