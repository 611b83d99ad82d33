import pytest
from pyspark.sql import functions as F

from skyledger.plans.star_schema import (broken_references, clean_flights, dimensions, fact_flights,
                                         flights_star_schema, run_flights_clean_table)
from skyledger.schema import FLIGHT_COLUMN_NAMES
from skyledger.sources.sinks import Target
from skyledger.sources.tables import FlightTables
from tests.support import assert_same_rows, data_dir, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_joining_the_dimensions_gives_the_distinct_flights(spark, scratch_dir, scale):
    t, target = FlightTables(spark, data_dir(scale)), Target(location=scratch_dir)
    for _ in range(2):  # a rerun replaces the tables
        counts = {r.table_name: r.row_count for r in
                  flights_star_schema(t.airlines, t.airports, t.flights, target).collect()}
    dates, airlines, airports = (target.read(spark, n) for n in ("dim_date", "dim_airline", "dim_airport"))
    joined = (target.read(spark, "fact_flights").join(dates, "date_key")
              .join(airlines.select("airline_key", F.col("IATA_CODE").alias("AIRLINE")), "airline_key"))
    for key, column in (("origin_key", "ORIGIN_AIRPORT"), ("destination_key", "DESTINATION_AIRPORT")):
        joined = joined.join(airports.select(F.col("airport_key").alias(key), F.col("IATA_CODE").alias(column)), key)
    assert_same_rows(spark_rows(joined.select(*FLIGHT_COLUMN_NAMES)),
                     spark_rows(t.flights.select(*FLIGHT_COLUMN_NAMES).distinct()))
    assert counts["dim_airport"] == airports.select("airport_key").distinct().count()
    named = airlines.where("AIRLINE IS NOT NULL").select("IATA_CODE", "AIRLINE")
    assert named.exceptAll(t.airlines.select("IATA_CODE", "AIRLINE").distinct()).count() == 0


def test_missing_and_repeated_dimension_rows_are_found(spark, scratch_dir):
    t, target = FlightTables(spark, data_dir("sf0.001")), Target(location=scratch_dir)
    for name, table in dimensions(t.airlines, t.airports, t.flights).items():
        target.write(table, name)
    stored = {n: target.read(spark, n) for n in ("dim_date", "dim_airline", "dim_airport")}
    fact = fact_flights(t.flights, stored)
    assert broken_references(fact, stored).count() == 0
    used = fact.select("airline_key").first().airline_key
    gone = stored | {"dim_airline": stored["dim_airline"].where(F.col("airline_key") != used)}
    twice = stored | {"dim_airline": stored["dim_airline"].union(stored["dim_airline"])}
    assert [(r.column, r.key, r.found) for r in broken_references(fact, gone).collect()] == [("airline_key", used, 0)]
    assert {r.found for r in broken_references(fact, twice).collect()} == {2}


def test_clean_flights(spark):
    t = FlightTables(spark, data_dir("sf0.01"))
    stored = run_flights_clean_table(spark, data_dir("sf0.01"))
    assert stored.columns == FLIGHT_COLUMN_NAMES
    assert stored.count() == stored.distinct().count()
    numeric = F.col("ORIGIN_AIRPORT").rlike("^[0-9]+$")
    assert stored.where(numeric).count() < 0.02 * t.flights.where(numeric).count()
    # The same flight in three spellings.
    one = t.flights.where("MONTH = 3 AND ORIGIN_AIRPORT IS NOT NULL").limit(1)
    spelled = one.unionByName(one.withColumn("ORIGIN_AIRPORT", F.lower("ORIGIN_AIRPORT"))).unionByName(
        one.withColumn("AIRLINE", F.concat(F.lit(" "), "AIRLINE")))
    assert clean_flights(spelled, t.airports).count() == 1
