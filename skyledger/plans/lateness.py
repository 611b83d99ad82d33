"""Lateness in context: carriers compared under equal conditions, and what was known before a departure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_date, hhmm_to_minutes
from skyledger.schema import FLIGHT_COLUMN_NAMES
from skyledger.session import new_work_folder
from skyledger.sources.sinks import Target
from skyledger.sources.tables import FlightTables

LATE_MINUTES = 15
# Features are known this long before the scheduled time and look back this far from there.
NOTICE_MINUTES, LOOK_BACK_MINUTES = 60, 360
FEATURE_COLUMNS = ["YEAR", "MONTH", "DAY", "AIRLINE", "FLIGHT_NUMBER", "TAIL_NUMBER", "ORIGIN_AIRPORT",
                   "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE", "DEPARTURE_DELAY"]


def carrier_lateness_adjusted(flights: DataFrame) -> DataFrame:
    """Per carrier, its late arrivals and how many to expect from where and when it flies.

    The expected lateness of a flight is the share of late arrivals among all
    carriers' flights from its airport in its month. Flights are counted per
    carrier, airport and month first, so only these counts are compared.
    """
    conditions = ["ORIGIN_AIRPORT", "YEAR", "MONTH"]
    counts = (flights.select(*FLIGHT_COLUMN_NAMES).where("ORIGIN_AIRPORT IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL")
              .distinct().groupBy("AIRLINE", *conditions)
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("ARRIVAL_DELAY") >= LATE_MINUTES).alias("_late")))
    everyone = Window.partitionBy(*conditions)
    share = F.sum("_late").over(everyone) / F.sum("_n").over(everyone)
    late, expected = F.col("late_flights"), F.col("expected_late_flights")
    return (counts.withColumn("_expected", F.col("_n") * share).groupBy("AIRLINE")
            .agg(F.sum("_n").alias("flights"), F.sum("_late").alias("late_flights"),
                 F.sum("_expected").alias("expected_late_flights"))
            .withColumn("late_ratio", F.when(expected > 0, late / expected)))


def departure_delay_features(flights: DataFrame) -> DataFrame:
    """Each distinct flight with the recent delays of its airport and aircraft, as known an hour before.

    Recent are other flights that left in the six hours up to that moment.
    Departures of an airport are added up per minute before they are ordered,
    so that a hub's window holds minutes and not flights. An aircraft makes few
    departures in six hours; these are listed.
    """
    minute = F.unix_date(flight_date()).cast("long") * 1440 + hhmm_to_minutes("SCHEDULED_DEPARTURE")
    rows = (flights.select(*FLIGHT_COLUMN_NAMES).distinct().where("ORIGIN_AIRPORT IS NOT NULL")
            .select(*FEATURE_COLUMNS, minute.alias("_minute")).where("_minute IS NOT NULL")
            .withColumn("_left", F.col("_minute") + F.col("DEPARTURE_DELAY")))
    first, last = 1 - NOTICE_MINUTES - LOOK_BACK_MINUTES, -NOTICE_MINUTES

    left = (rows.where("_left IS NOT NULL").groupBy("ORIGIN_AIRPORT", F.col("_left").alias("_minute"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("DEPARTURE_DELAY").alias("_sum")))
    asked = rows.select("ORIGIN_AIRPORT", "_minute").distinct().withColumn("_asked", F.lit(True))
    recent = Window.partitionBy("ORIGIN_AIRPORT").orderBy("_minute").rangeBetween(first, last)
    airport = (left.unionByName(asked, allowMissingColumns=True)
               .select("ORIGIN_AIRPORT", "_minute", "_asked", F.coalesce(F.sum("_n").over(recent), F.lit(0)).alias("_n"),
                       F.coalesce(F.sum("_sum").over(recent), F.lit(0)).alias("_sum"))
               .where("_asked").drop("_asked"))

    known = rows.where("TAIL_NUMBER IS NOT NULL")
    departure = F.struct(F.col("_left").alias("left"), F.col("DEPARTURE_DELAY").alias("delay"))
    events = known.where("_left IS NOT NULL").select("TAIL_NUMBER", F.col("_left").alias("_minute"),
                                                     departure.alias("_departure"))
    flown = Window.partitionBy("TAIL_NUMBER").orderBy("_minute").rangeBetween(first, last)
    aircraft = (known.withColumn("_flight", F.lit(True)).unionByName(events, allowMissingColumns=True)
                .withColumn("_recent", F.collect_list("_departure").over(flown)).where("_flight")
                .drop("_flight", "_departure"))
    every = aircraft.unionByName(rows.where("TAIL_NUMBER IS NULL"), allowMissingColumns=True)

    # A flight that left over an hour early is among the recent ones itself; one such entry is taken out.
    itself = F.coalesce(F.col("DEPARTURE_DELAY").between(first, last), F.lit(False))
    others = F.filter("_recent", lambda d: d != departure)
    others = F.when(itself & (F.size("_recent") - F.size(others) == 1), others).otherwise(F.col("_recent"))
    n = F.col("_n") - itself.cast("int")
    total = F.col("_sum") - F.when(itself, F.col("DEPARTURE_DELAY")).otherwise(0)
    return every.join(airport, ["ORIGIN_AIRPORT", "_minute"]).select(
        *FEATURE_COLUMNS, n.alias("airport_departures"), F.when(n > 0, total / n).alias("airport_mean_delay"),
        F.array_max(others)["delay"].alias("aircraft_last_delay"))


def run_carrier_lateness_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    return carrier_lateness_adjusted(FlightTables(spark, folder).flights)


def run_departure_delay_features(spark: SparkSession, folder: str) -> DataFrame:
    """Store the features as a table for model training and return it."""
    target = Target(location=new_work_folder(spark, "delay_features"))
    target.write(departure_delay_features(FlightTables(spark, folder).flights), "departure_delay_features")
    return target.read(spark, "departure_delay_features")


CARRIER_LATENESS_ADJUSTED_SQL = """
WITH f AS (
  SELECT AIRLINE, CAST(ARRIVAL_DELAY >= 15 AS INTEGER) AS late,
         avg(CAST(ARRIVAL_DELAY >= 15 AS INTEGER)) OVER (PARTITION BY ORIGIN_AIRPORT, YEAR, MONTH) AS expected
  FROM (SELECT DISTINCT * FROM flights) WHERE ORIGIN_AIRPORT IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL
)
SELECT AIRLINE, count(*) AS flights, CAST(sum(late) AS BIGINT) AS late_flights, sum(expected) AS expected_late_flights,
       CASE WHEN sum(expected) > 0 THEN sum(late) / sum(expected) END AS late_ratio
FROM f GROUP BY 1
"""

# Every flight is compared with all others of its airport and of its aircraft.
DEPARTURE_DELAY_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL),
f AS (
  SELECT *, row_number() OVER () AS id,
         epoch(try_cast(format('{:04d}-{:02d}-{:02d}', YEAR, MONTH, DAY) AS DATE)) // 60
           + SCHEDULED_DEPARTURE // 100 * 60 + SCHEDULED_DEPARTURE % 100 AS due
  FROM d
), e AS (SELECT id, ORIGIN_AIRPORT, TAIL_NUMBER, DEPARTURE_DELAY AS delay, due + DEPARTURE_DELAY AS off FROM f),
a AS (
  SELECT f.id, count(*) AS n, avg(e.delay) AS mean FROM f JOIN e ON e.ORIGIN_AIRPORT = f.ORIGIN_AIRPORT
    AND e.id <> f.id AND e.off <= f.due - 60 AND e.off > f.due - 420 GROUP BY 1
), t AS (
  SELECT f.id, e.delay FROM f JOIN e ON e.TAIL_NUMBER = f.TAIL_NUMBER
    AND e.id <> f.id AND e.off <= f.due - 60 AND e.off > f.due - 420
  QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY e.off DESC, e.delay DESC) = 1
)
SELECT YEAR, MONTH, DAY, AIRLINE, FLIGHT_NUMBER, TAIL_NUMBER, ORIGIN_AIRPORT, DESTINATION_AIRPORT, SCHEDULED_DEPARTURE,
       DEPARTURE_DELAY, coalesce(a.n, 0) AS airport_departures, a.mean AS airport_mean_delay,
       t.delay AS aircraft_last_delay
FROM f LEFT JOIN a USING (id) LEFT JOIN t USING (id) WHERE f.due IS NOT NULL
"""
