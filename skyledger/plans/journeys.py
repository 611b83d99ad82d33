"""Journeys of passengers: connections over a day's timetable, and the wait after a cancellation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_date, hhmm_to_minutes
from skyledger.operators.running import ordered_slices, with_running
from skyledger.plans.network import busiest_origin
from skyledger.schema import FLIGHT_COLUMN_NAMES
from skyledger.sources.tables import FlightTables

DATE = ["YEAR", "MONTH", "DAY"]
TRANSFER_MINUTES = 45


def earliest_arrival_from_hub(flights: DataFrame, transfer_minutes: int = TRANSFER_MINUTES) -> DataFrame:
    """For each date and airport, the earliest scheduled arrival of any chain of flights from the busiest origin.

    All dates are searched at once, one flight further in each round. A round
    only looks at flights out of airports that the last one reached earlier than
    before, so it ends when no flight brings anyone anywhere sooner. The table of
    best arrivals has at most one row for each airport and date.
    """
    first = busiest_origin(flights).first()
    hub = first[0] if first else None
    departure, arrival = hhmm_to_minutes("SCHEDULED_DEPARTURE"), hhmm_to_minutes("SCHEDULED_ARRIVAL")
    legs = (flights.where("CANCELLED = 0 AND DIVERTED = 0 AND ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL")
            .where(arrival >= departure).where(F.col("DESTINATION_AIRPORT") != F.lit(hub))
            .groupBy(*DATE, "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", departure.alias("leaves"))
            .agg(F.min(arrival).alias("arrives")).checkpoint())

    def soonest(reached: DataFrame) -> DataFrame:
        return reached.groupBy(*DATE, "airport").agg(F.min("arrives").alias("arrives"))

    best = soonest(legs.where(F.col("ORIGIN_AIRPORT") == F.lit(hub)).select(
        *DATE, F.col("DESTINATION_AIRPORT").alias("airport"), "arrives")).checkpoint()
    fresh = best
    while not fresh.isEmpty():
        from_here = fresh.select(*DATE, F.col("airport").alias("ORIGIN_AIRPORT"), F.col("arrives").alias("_here"))
        onward = soonest(legs.join(from_here, [*DATE, "ORIGIN_AIRPORT"])
                         .where(F.col("leaves") >= F.col("_here") + transfer_minutes)
                         .select(*DATE, F.col("DESTINATION_AIRPORT").alias("airport"), "arrives"))
        known = best.select(*DATE, "airport", F.col("arrives").alias("_before"))
        merged = (known.join(onward, [*DATE, "airport"], "full")
                  .withColumn("_sooner", F.col("_before").isNull() | F.coalesce(F.col("arrives") < F.col("_before"), F.lit(False)))
                  .withColumn("arrives", F.least("arrives", "_before")).drop("_before").checkpoint())
        best, fresh = merged.drop("_sooner"), merged.where("_sooner").drop("_sooner")
    return best.select(*DATE, "airport", F.col("arrives").cast("int").alias("arrival_minutes"))


def next_flight_after_cancellation(flights: DataFrame) -> DataFrame:
    """Each cancelled flight with the minutes until the next operated flight on its route, by any carrier.

    The times of each route run backwards, carrying along the soonest operated
    flight seen. Busy routes are split by time, so no task sorts a whole route.
    """
    usable = (flights.where("ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL")
              .withColumn("_date", flight_date()).where("_date IS NOT NULL")
              .withColumn("_minute", F.datediff("_date", F.lit("1970-01-01")).cast("long") * 1440
                          + hhmm_to_minutes("SCHEDULED_DEPARTURE")))
    own = [*DATE, "AIRLINE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "SCHEDULED_DEPARTURE"]
    route = ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
    cancelled = usable.where("CANCELLED = 1").dropDuplicates(FLIGHT_COLUMN_NAMES).select(
        *own, "_minute", F.lit(None).cast("long").alias("_operated"))
    operated = usable.where("CANCELLED = 0").select(*route, "_minute", F.col("_minute").alias("_operated")).distinct()
    # Going back in time, a cancelled flight comes before operated ones of its own minute.
    times = (cancelled.unionByName(operated, allowMissingColumns=True)
             .withColumn("_back", -F.col("_minute") * 2 + F.col("_operated").isNotNull().cast("long")))
    following = with_running(ordered_slices(times, route, ["_back"]), route, ["_back"], "_next", F.min,
                             F.col("_operated"), F.least)
    return following.where("_operated IS NULL").select(*own, (F.col("_next") - F.col("_minute")).alias("wait_minutes"))


def run_earliest_arrival_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    return earliest_arrival_from_hub(FlightTables(spark, folder).flights)


def run_next_flight_after_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return next_flight_after_cancellation(FlightTables(spark, folder).flights)


# For each cancelled flight, the soonest of all later operated flights on its route.
NEXT_FLIGHT_AFTER_CANCELLATION_SQL = """
WITH timed AS (
    SELECT DISTINCT *, try_cast(format('{:04d}-{:02d}-{:02d}', YEAR, MONTH, DAY) AS DATE)::TIMESTAMP
        + to_minutes((SCHEDULED_DEPARTURE // 100) * 60 + SCHEDULED_DEPARTURE % 100) AS at
    FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL)
SELECT c.YEAR, c.MONTH, c.DAY, c.AIRLINE, c.FLIGHT_NUMBER, c.ORIGIN_AIRPORT, c.DESTINATION_AIRPORT, c.SCHEDULED_DEPARTURE,
    date_diff('minute', c.at, (SELECT min(o.at) FROM timed o
        WHERE o.CANCELLED = 0 AND o.ORIGIN_AIRPORT = c.ORIGIN_AIRPORT
          AND o.DESTINATION_AIRPORT = c.DESTINATION_AIRPORT AND o.at > c.at)) AS wait_minutes
FROM timed c WHERE c.CANCELLED = 1 AND c.at IS NOT NULL
"""
