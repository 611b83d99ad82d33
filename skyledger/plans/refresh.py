"""The daily refresh: take in new delivery files, merge them into flights, publish the reports.

All tables live in one versioned store, the ledger of files taken in among
them. A run either moves every table to the next state or leaves all as they
were, so a failed run is simply repeated. Flights are kept in one part for each
month, and only months that a delivery touches are written again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.plans.core_reports import published_reports
from skyledger.plans.ingest import delivered_winners, replace_flights
from skyledger.schema import FLIGHTS_SCHEMA
from skyledger.session import new_work_folder
from skyledger.sources.delivery import good_rows, parse_lines, quarantined_lines
from skyledger.sources.sinks import Target, write_tables
from skyledger.sources.tables import FlightTables
from skyledger.sources.versions import Version, VersionedTables

LEDGER_SCHEMA = T.StructType([T.StructField("FILE_NAME", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("FILE_NAME", T.StringType()), T.StructField("LINE_NO", T.IntegerType()),
    T.StructField("LINE", T.StringType()), T.StructField("reason", T.StringType())])
MONTH = "_month"


def _month() -> Column:
    """The part of the flights table that a row belongs to, such as ``2015-7``."""
    return F.concat_ws("-", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ("YEAR", "MONTH")])


def write_months(tables: VersionedTables, flights: DataFrame) -> dict[str, str]:
    """Write flights with one folder for each month; return these folders by month.

    Rebalancing gives each month as many files as its size asks for, instead
    of one from every task.
    """
    folder = tables.new_folder("flights")
    (flights.withColumn(MONTH, _month()).hint("rebalance", F.col(MONTH))
     .write.partitionBy(MONTH).parquet(folder))
    return tables.folders_in(folder, MONTH)


def merge_deliveries(tables: VersionedTables, version: Version, winners: DataFrame) -> dict[str, str]:
    """The folders of the flights table after ``winners`` replaced the flights with their keys.

    The key holds year and month, so only the winners' months can change.
    """
    touched = [r[0] for r in winners.select(_month().alias(MONTH)).distinct().collect()]
    if not touched:
        return version.tables["flights"]
    current = tables.read(version, "flights", FLIGHTS_SCHEMA, touched)
    return version.tables["flights"] | write_months(tables, replace_flights(current, winners))


def store_flights(tables: VersionedTables, flights: DataFrame) -> Version:
    """Begin a store with a flights table, unless it has one already."""
    start = tables.current()
    if "flights" in start.tables:
        return start
    return tables.commit(start, start.tables | {"flights": write_months(tables, flights)})


def _staged(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def refresh(tables: VersionedTables, flight_files: DataFrame, airlines: DataFrame, airports: DataFrame) -> Version:
    """Take in the delivery files that the store's ledger lacks, and move all tables to the next version.

    Good lines are merged by flight key, the latest delivery winning; bad lines
    join the quarantine with file, line number and reason; the six reports are
    computed anew. Without new files nothing changes. The store must hold flights.
    """
    spark, start = tables.spark, tables.current()
    ledger = tables.new_folder("ledger")
    arrived = _staged(flight_files.select("FILE_NAME").distinct().join(
        tables.read(start, "ledger", LEDGER_SCHEMA), "FILE_NAME", "left_anti"), ledger)
    if "ledger" in start.tables and arrived.isEmpty():
        return start
    parsed = _staged(parse_lines(flight_files.join(arrived, "FILE_NAME", "left_semi")),
                     new_work_folder(spark, "parsed_lines"))
    quarantine = tables.new_folder("quarantine")
    quarantined_lines(parsed).write.parquet(quarantine)
    winners = _staged(delivered_winners(good_rows(parsed)), new_work_folder(spark, "delivered_winners"))
    # Parts of the growing tables are named by the version that adds them.
    label = str(start.number + 1)
    after = start.tables | {
        "ledger": start.tables.get("ledger", {}) | {label: ledger},
        "quarantine": start.tables.get("quarantine", {}) | {label: quarantine},
        "flights": merge_deliveries(tables, start, winners)}
    flights = tables.read(Version(start.number + 1, after), "flights", FLIGHTS_SCHEMA)
    reports, folder = published_reports(flights, airlines, airports), tables.new_folder("reports")
    write_tables(Target(location=folder), reports)
    return tables.commit(start, after | {name: {"all": f"{folder}/{name}"} for name in reports})


def stored_counts(tables: VersionedTables, version: Version) -> DataFrame:
    """``table_name`` and ``row_count`` of each stored table but the ledger."""
    counts = [tables.spark.read.parquet(*parts.values()).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, parts in version.tables.items() if name != "ledger" and parts]
    return reduce(DataFrame.unionByName, counts)


def run_daily_delivery_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh the store at ``root`` (a new one by default) from the tables of ``folder``; count its rows."""
    tables = VersionedTables(spark, root or new_work_folder(spark, "flight_store"))
    t = FlightTables(spark, folder)
    store_flights(tables, t.flights)
    return stored_counts(tables, refresh(tables, t.flight_files, t.airlines, t.airports))


def run_flights_upsert_from_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the delivered files into the stored flights table and return that table."""
    tables = VersionedTables(spark, root or new_work_folder(spark, "flight_store"))
    t = FlightTables(spark, folder)
    start = store_flights(tables, t.flights)
    winners = _staged(delivered_winners(good_rows(parse_lines(t.flight_files))),
                      new_work_folder(spark, "delivered_winners"))
    merged = tables.commit(start, start.tables | {"flights": merge_deliveries(tables, start, winners)})
    return tables.read(merged, "flights", FLIGHTS_SCHEMA)
