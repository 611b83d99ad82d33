"""Reports that answer the titles of the core reports.

The core on-time, delay, delay-reason and unique-route reports compute
something other than their titles say; these versions compute what the titles
ask for. Airline and airport rows repeated exactly count once here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.delays import any_real_delay
from skyledger.functions.routes import undirected_pair
from skyledger.operators.joins import AIRLINE_NAME, AIRPORT_NAME, join_airline, join_origin_airport
from skyledger.schema import CAUSE_DELAYS, SEVEN_DELAYS
from skyledger.sources.tables import FlightTables


def on_time_rate(flights: DataFrame, airlines: DataFrame, year: int = 2015,
                 tolerance: int = 0) -> DataFrame:
    """Per airline name, the share of ``year``'s operated flights arriving within ``tolerance``.

    Operated means not cancelled and with a known arrival delay; early
    flights are on time, so the rate never exceeds 100.
    """
    operated = (flights.select("AIRLINE", "YEAR", "CANCELLED", "ARRIVAL_DELAY")
                .where((F.col("YEAR") == year) & (F.col("CANCELLED") == 0)
                       & F.col("ARRIVAL_DELAY").isNotNull()))
    counts = (join_airline(operated, airlines, distinct=True)
              .groupBy(F.col(AIRLINE_NAME).alias("AIRLINE"))
              .agg(F.count_if(F.col("ARRIVAL_DELAY") <= tolerance).alias("on_time"),
                   F.count(F.lit(1)).alias("flights")))
    return counts.select("AIRLINE", "on_time", "flights",
                         (F.lit(100.0) * F.col("on_time") / F.col("flights")).alias("on_time_rate"))


def delayed_flight_counts(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline name, flights with any of the seven delays above 0, largest first."""
    delayed = flights.select("AIRLINE", *SEVEN_DELAYS).where(any_real_delay())
    return (join_airline(delayed, airlines, distinct=True)
            .groupBy(F.col(AIRLINE_NAME).alias("AIRLINE"))
            .agg(F.count(F.lit(1)).alias("delayed_flights"))
            .orderBy(F.col("delayed_flights").desc()))


def delay_cause_counts(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin airport name and cause, the flights where that cause added minutes.

    The five cause counts are taken in one aggregation per airport and only
    then unpivoted, so the fact is never multiplied by five.
    """
    joined = join_origin_airport(flights.select("ORIGIN_AIRPORT", *CAUSE_DELAYS), airports,
                                 distinct=True)
    wide = (joined.groupBy(F.col(AIRPORT_NAME).alias("AIRPORT"))
            .agg(*[F.count_if(F.col(c) > 0).alias(c) for c in CAUSE_DELAYS]))
    long = wide.unpivot(["AIRPORT"], CAUSE_DELAYS, "cause", "flights")
    return long.where(F.col("flights") > 0)


def most_unique_routes(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """The airline name or names serving the most distinct undirected routes; ties all kept."""
    lo, hi = undirected_pair()
    ends = (flights.where(F.col("ORIGIN_AIRPORT").isNotNull()
                          & F.col("DESTINATION_AIRPORT").isNotNull())
            .select("AIRLINE", lo.alias("ORIGIN_AIRPORT"), hi.alias("DESTINATION_AIRPORT"))
            .distinct())
    lo, hi = F.col("ORIGIN_AIRPORT"), F.col("DESTINATION_AIRPORT")
    routes = (join_airline(ends, airlines, distinct=True)
              .select(F.col(AIRLINE_NAME).alias("AIRLINE"), lo.alias("lo"), hi.alias("hi"))
              .distinct()
              .groupBy("AIRLINE").agg(F.count(F.lit(1)).alias("routes")))
    best = routes.agg(F.max("routes").alias("routes"))
    return routes.join(best, "routes", "left_semi").select("AIRLINE", "routes")


def run_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return on_time_rate(t.flights, t.airlines)


def run_delayed_flight_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return delayed_flight_counts(t.flights, t.airlines)


def run_delay_cause_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return delay_cause_counts(t.flights, t.airports)


def run_most_unique_routes(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return most_unique_routes(t.flights, t.airlines)


ON_TIME_RATE_SQL = """
WITH names AS (SELECT DISTINCT IATA_CODE, AIRLINE FROM airlines)
SELECT n.AIRLINE,
       count(*) FILTER (WHERE f.ARRIVAL_DELAY <= 0) AS on_time,
       count(*) AS flights,
       100.0 * count(*) FILTER (WHERE f.ARRIVAL_DELAY <= 0) / count(*) AS on_time_rate
FROM flights f JOIN names n ON f.AIRLINE = n.IATA_CODE
WHERE f.YEAR = 2015 AND f.CANCELLED = 0 AND f.ARRIVAL_DELAY IS NOT NULL
GROUP BY n.AIRLINE
"""

DELAYED_FLIGHT_COUNTS_SQL = """
WITH names AS (SELECT DISTINCT IATA_CODE, AIRLINE FROM airlines)
SELECT n.AIRLINE, count(*) AS delayed_flights
FROM flights f JOIN names n ON f.AIRLINE = n.IATA_CODE
WHERE f.ARRIVAL_DELAY > 0 OR f.DEPARTURE_DELAY > 0 OR f.AIR_SYSTEM_DELAY > 0
   OR f.SECURITY_DELAY > 0 OR f.AIRLINE_DELAY > 0 OR f.LATE_AIRCRAFT_DELAY > 0
   OR f.WEATHER_DELAY > 0
GROUP BY n.AIRLINE
ORDER BY delayed_flights DESC
"""

DELAY_CAUSE_COUNTS_SQL = """
WITH names AS (SELECT DISTINCT IATA_CODE, AIRPORT FROM airports),
causes AS (
  SELECT ORIGIN_AIRPORT, 'AIR_SYSTEM_DELAY' AS cause FROM flights WHERE AIR_SYSTEM_DELAY > 0
  UNION ALL SELECT ORIGIN_AIRPORT, 'SECURITY_DELAY' FROM flights WHERE SECURITY_DELAY > 0
  UNION ALL SELECT ORIGIN_AIRPORT, 'AIRLINE_DELAY' FROM flights WHERE AIRLINE_DELAY > 0
  UNION ALL SELECT ORIGIN_AIRPORT, 'LATE_AIRCRAFT_DELAY' FROM flights WHERE LATE_AIRCRAFT_DELAY > 0
  UNION ALL SELECT ORIGIN_AIRPORT, 'WEATHER_DELAY' FROM flights WHERE WEATHER_DELAY > 0
)
SELECT n.AIRPORT, c.cause, count(*) AS flights
FROM causes c JOIN names n ON c.ORIGIN_AIRPORT = n.IATA_CODE
GROUP BY n.AIRPORT, c.cause
"""

MOST_UNIQUE_ROUTES_SQL = """
WITH names AS (SELECT DISTINCT IATA_CODE, AIRLINE FROM airlines),
routes AS (
  SELECT n.AIRLINE, count(DISTINCT (least(f.ORIGIN_AIRPORT, f.DESTINATION_AIRPORT),
                                    greatest(f.ORIGIN_AIRPORT, f.DESTINATION_AIRPORT))) AS routes
  FROM flights f JOIN names n ON f.AIRLINE = n.IATA_CODE
  WHERE f.ORIGIN_AIRPORT IS NOT NULL AND f.DESTINATION_AIRPORT IS NOT NULL
  GROUP BY n.AIRLINE
)
SELECT AIRLINE, routes FROM routes WHERE routes = (SELECT max(routes) FROM routes)
"""
