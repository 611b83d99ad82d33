"""Loading delivered files into the flights table.

``flight_csv_ingest`` parses raw lines by header name and splits them into
typed rows and quarantined lines. ``flights_upsert_from_files`` merges
parsed rows into the flights table by flight key, the latest delivery
winning. ``flights_partitioned_store`` keeps flights partitioned by year and
month, replacing only the partitions a load touches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.picks import first_per_group
from skyledger.schema import FLIGHT_COLUMN_NAMES
from skyledger.session import new_work_folder
from skyledger.sources.delivery import good_rows, parse_lines, quarantined_lines
from skyledger.sources.tables import FlightTables

# Columns that identify one flight when merging deliveries into the flights table.
FLIGHT_KEY = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT"]


def flight_csv_ingest(flight_files: DataFrame) -> DataFrame:
    """Good delivered lines as typed rows: FILE_NAME, LINE_NO and the 31 flights columns."""
    return good_rows(parse_lines(flight_files))


def ingest_delivered_lines(flight_files: DataFrame, flights_path: str, quarantine_path: str
                           ) -> tuple[DataFrame, DataFrame]:
    """Append good rows to the flights table and bad lines to the quarantine table.

    The parse runs once: its result is staged as a Parquet table in a fresh
    folder under the session's shared checkpoint root, and both appends read
    that staged table.
    """
    spark = flight_files.sparkSession
    staging = new_work_folder(spark, "parsed_lines")
    parse_lines(flight_files).write.parquet(staging)
    parsed = spark.read.parquet(staging)
    good_rows(parsed).select(*FLIGHT_COLUMN_NAMES).write.mode("append").parquet(flights_path)
    quarantined_lines(parsed).write.mode("append").parquet(quarantine_path)
    return good_rows(parsed), quarantined_lines(parsed)


def _key_match(left: DataFrame, right: DataFrame) -> Column:
    """Null-safe equality of the flight key (null equals null)."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in FLIGHT_KEY])


def delivered_winners(good: DataFrame) -> DataFrame:
    """One good delivered row per flight key (nulls equal): that of the greatest (FILE_NAME, LINE_NO)."""
    return first_per_group(good, FLIGHT_KEY, order=["FILE_NAME", "LINE_NO"],
                           output=[c for c in FLIGHT_COLUMN_NAMES if c not in FLIGHT_KEY],
                           descending=True).select(*FLIGHT_COLUMN_NAMES)


def replace_flights(flights: DataFrame, winners: DataFrame, columns: list[str] = FLIGHT_COLUMN_NAMES) -> DataFrame:
    """``flights`` with every row that shares a winner's key replaced by that winner.

    All other rows stay with their repeats. The replacement is a null-safe anti join.
    Both tables need the key and ``columns``, which are returned.
    """
    keys = winners.select(*FLIGHT_KEY)
    kept = flights.select(*{*FLIGHT_KEY, *columns}).join(keys, _key_match(flights, keys), "left_anti")
    return kept.select(*columns).unionByName(winners.select(*columns))


def flights_upsert_from_files(flights: DataFrame, flight_files: DataFrame) -> DataFrame:
    """The flights table after merging parsed delivery rows by flight key, the latest delivery winning."""
    return replace_flights(flights, delivered_winners(flight_csv_ingest(flight_files)))


def store_partitioned(flights: DataFrame, path: str) -> DataFrame:
    """Write flights partitioned by YEAR and MONTH, replacing only the partitions written.

    Returns one row per partition of this input with the rows stored in it.
    """
    (flights.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("YEAR", "MONTH").parquet(path))
    stored = flights.sparkSession.read.parquet(path)
    written = flights.select("YEAR", "MONTH").distinct()
    return (stored.join(written, ["YEAR", "MONTH"], "left_semi")
            .groupBy(F.col("YEAR").cast("int").alias("YEAR"), F.col("MONTH").cast("int").alias("MONTH"))
            .agg(F.count(F.lit(1)).alias("rows")))


def run_flight_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the delivered lines to a flights and a quarantine table; return the good rows."""
    work = new_work_folder(spark, "flight_csv_ingest")
    good, _ = ingest_delivered_lines(FlightTables(spark, folder).flight_files, f"{work}/flights", f"{work}/quarantine")
    return good


def run_flights_partitioned_store(spark: SparkSession, folder: str) -> DataFrame:
    return store_partitioned(FlightTables(spark, folder).flights,
                             new_work_folder(spark, "flights_by_month"))
