"""Flights stored for analysis: a cleaned flights table and a star schema with checked keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.models import with_letter_codes
from skyledger.schema import FLIGHT_COLUMN_NAMES
from skyledger.session import new_work_folder
from skyledger.sources.sinks import Target, write_tables
from skyledger.sources.tables import FlightTables

DATE = ["YEAR", "MONTH", "DAY"]
CODES = ["AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "CANCELLATION_REASON"]
# Key column of the fact table: its dimension, and the flights columns that the key stands for.
REFERENCES = {
    "date_key": ("dim_date", DATE),
    "airline_key": ("dim_airline", ["AIRLINE"]),
    "origin_key": ("dim_airport", ["ORIGIN_AIRPORT"]),
    "destination_key": ("dim_airport", ["DESTINATION_AIRPORT"]),
}


def clean_flights(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Distinct flights with tidy codes.

    Codes lose outer spaces and become upper case, and empty ones null. Numeric
    airport codes become letter codes; one that matches no airport stays. Rows
    that are equal after this are one flight.
    """
    tidy = flights.select(*[F.nullif(F.upper(F.trim(c)), F.lit("")).alias(c) if c in CODES else c
                            for c in FLIGHT_COLUMN_NAMES])
    return with_letter_codes(tidy, airports).distinct()


def flights_clean_table(flights: DataFrame, airports: DataFrame, target: Target, name: str = "flights_clean") -> DataFrame:
    """Replace table ``name`` of the target by the cleaned flights and return what is stored."""
    target.write(clean_flights(flights, airports), name)
    return target.read(flights.sparkSession, name)


def _with_key(rows: DataFrame, key: str) -> DataFrame:
    """Number rows inside each task. The numbers hold once the table is written."""
    return rows.select((F.monotonically_increasing_id() + 1).alias(key), *rows.columns)


def _dimension(known: DataFrame, used: DataFrame, key: str) -> DataFrame:
    """One row for each code that ``known`` lists or ``used`` holds, null included.

    A code listed more than once takes all its attributes from one of its rows;
    a code that is only used has none.
    """
    attributes = [c for c in known.columns if c != "IATA_CODE"]
    listed = known.select("IATA_CODE", F.struct(*attributes).alias("_about"))
    codes = listed.unionByName(used.select("IATA_CODE"), allowMissingColumns=True)
    return _with_key(codes.groupBy("IATA_CODE").agg(F.min("_about").alias("_about"))
                     .select("IATA_CODE", *[F.col(f"_about.{a}").alias(a) for a in attributes]), key)


def dimensions(airlines: DataFrame, airports: DataFrame, flights: DataFrame) -> dict[str, DataFrame]:
    """The date, airline and airport tables, which cover every value that flights hold."""
    ends = flights.select(F.explode(F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")).alias("IATA_CODE"))
    return {
        "dim_date": _with_key(flights.select(*DATE).distinct(), "date_key"),
        "dim_airline": _dimension(airlines, flights.select(F.col("AIRLINE").alias("IATA_CODE")), "airline_key"),
        "dim_airport": _dimension(airports, ends, "airport_key"),
    }


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def fact_flights(flights: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Distinct flights with the keys of their dimension rows in place of the values.

    The joins match null with null. They are left joins, so a value without a
    dimension row would show as a null key and not as a lost flight.
    """
    fact = flights.select(*FLIGHT_COLUMN_NAMES).distinct()
    for key, (name, columns) in REFERENCES.items():
        own, *values = [c for c in stored[name].columns if c.endswith("_key") or c in [*DATE, "IATA_CODE"]]
        dimension = stored[name].select(F.col(own).alias(key), *[F.col(v).alias(f"_{v}") for v in values])
        match = _all([F.col(c).eqNullSafe(F.col(f"_{v}")) for c, v in zip(columns, values)])
        fact = fact.join(dimension, match, "left").drop(*[f"_{v}" for v in values])
    replaced = {c for _, columns in REFERENCES.values() for c in columns}
    return fact.select(*REFERENCES, *[c for c in FLIGHT_COLUMN_NAMES if c not in replaced])


def broken_references(fact: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Keys of the fact table that do not find exactly one dimension row: column, key and rows found."""
    def broken(key: str, name: str) -> DataFrame:
        own = stored[name].columns[0]
        rows = stored[name].groupBy(F.col(own).alias("key")).agg(F.count(F.lit(1)).alias("found"))
        return (fact.select(F.col(key).alias("key")).distinct().join(rows, "key", "left")
                .select(F.lit(key).alias("column"), "key", F.coalesce("found", F.lit(0)).alias("found"))
                .where("found <> 1"))

    return reduce(DataFrame.unionByName, [broken(key, name) for key, (name, _) in REFERENCES.items()])


def flights_star_schema(airlines: DataFrame, airports: DataFrame, flights: DataFrame, target: Target) -> DataFrame:
    """Replace the star schema's four tables in the target; return each table's name and stored rows.

    Raises ``ValueError`` if a key of the stored fact table does not find
    exactly one dimension row.
    """
    spark = flights.sparkSession
    made = dimensions(airlines, airports, flights)
    write_tables(target, made)
    stored = {name: target.read(spark, name) for name in made}
    target.write(fact_flights(flights, stored), "fact_flights")
    stored["fact_flights"] = target.read(spark, "fact_flights")
    wrong = broken_references(stored["fact_flights"], stored).first()
    if wrong:
        raise ValueError(f"{wrong.column} {wrong.key} finds {wrong.found} dimension rows")
    return reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, table in stored.items()])


def run_flights_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return flights_clean_table(t.flights, t.airports, Target(location=new_work_folder(spark, "flights_clean")))


def run_flights_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return flights_star_schema(t.airlines, t.airports, t.flights, Target(location=new_work_folder(spark, "star_schema")))


FLIGHTS_STAR_SCHEMA_SQL = """
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT YEAR, MONTH, DAY FROM flights)
UNION ALL
SELECT 'dim_airline', count(*) FROM (SELECT IATA_CODE FROM airlines UNION SELECT AIRLINE FROM flights)
UNION ALL
SELECT 'dim_airport', count(*) FROM (SELECT IATA_CODE FROM airports UNION SELECT ORIGIN_AIRPORT FROM flights
                                     UNION SELECT DESTINATION_AIRPORT FROM flights)
UNION ALL
SELECT 'fact_flights', count(*) FROM (SELECT DISTINCT * FROM flights)
"""
