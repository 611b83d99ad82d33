"""The whole flight job: CSV inputs to raw tables and six published report tables.

The CSV text is parsed once, when the raw copies are stored; with a columnar
target the six reports then read those stored copies, so each report scans
only the columns it needs. Each of the nine writes replaces its table, so a rerun after a
finished or failed run leaves exactly the nine current tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.core_reports import published_reports
from skyledger.schema import FLIGHT_COLUMN_NAMES, SEVEN_DELAYS
from skyledger.sources.csv import read_dimension_csv, read_flights_csv, with_flight_types
from skyledger.sources.sinks import Target, load_raw_tables, write_tables

RAW_TABLES = ["airlines", "airports", "flights"]

# Target formats whose stored copy the reports read instead of the CSV text.
COLUMNAR_FORMATS = {"parquet", "orc"}

# Flights columns the six reports read; the job requires these and keeps any others.
REPORT_COLUMNS = ["YEAR", "MONTH", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLED",
                  "CANCELLATION_REASON", *SEVEN_DELAYS]


def stored_row_counts(spark: SparkSession, target: Target, names: list[str]) -> DataFrame:
    """One row per stored table: its name and its stored row count."""
    counts = [target.read(spark, name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in names]
    return reduce(DataFrame.unionByName, counts)


def run_pipeline(spark: SparkSession, airlines_path: str, airports_path: str, flights_path: str,
                 target: Target) -> DataFrame:
    """Read the three CSV inputs, store them raw, publish the six reports; return row counts."""
    airlines = read_dimension_csv(spark, airlines_path)
    airports = read_dimension_csv(spark, airports_path)
    flights = read_flights_csv(spark, flights_path, REPORT_COLUMNS)
    load_raw_tables(target, {"airlines": airlines, "airports": airports, "flights": flights})
    if target.format in COLUMNAR_FORMATS:
        # The CSV text is parsed once, by the raw load; the reports read the
        # stored columnar copy, with column pruning and pushed-down filters.
        airlines, airports, flights = (target.read(spark, name) for name in RAW_TABLES)
    reports = published_reports(flights, airlines, airports)
    write_tables(target, reports)
    return stored_row_counts(spark, target, RAW_TABLES + list(reports))


def raw_table_load(spark: SparkSession, flights_path: str, target: Target) -> DataFrame:
    """Store a flights CSV delivery unchanged as the raw flights table; return its 31 columns.

    Extra columns in the files are stored too but are not part of the result.
    """
    load_raw_tables(target, {"flights": read_flights_csv(spark, flights_path)})
    return with_flight_types(target.read(spark, "flights")).select(*FLIGHT_COLUMN_NAMES)
