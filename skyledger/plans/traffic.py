"""Traffic volumes by carrier code, airport code, state, calendar and day.

These queries group by codes exactly as stored, with no dimension join unless
they resolve a state, so unknown codes and null codes keep their own groups.
Every aggregate has a map-side partial step, so a hub or carrier holding a
large share of the rows does not land whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_date
from skyledger.sources.tables import FlightTables


def carrier_airport_monthly_counts(flights: DataFrame) -> DataFrame:
    """Flights, cancellations and diversions per carrier code, origin code, year and month."""
    return (flights.groupBy("AIRLINE", "ORIGIN_AIRPORT", "YEAR", "MONTH")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
                 F.count_if(F.col("DIVERTED") == 1).alias("diverted")))


def airport_monthly_traffic(flights: DataFrame) -> DataFrame:
    """Scheduled and operated departures and arrivals per airport code and month.

    Each flight is read once and contributes an origin and a destination
    entry, so both sides come out of one aggregation rather than two scans
    and a join. A self-loop counts on both sides.
    """
    sides = flights.select(
        "YEAR", "MONTH",
        F.explode(F.array(
            F.struct(F.col("ORIGIN_AIRPORT").alias("airport"), F.lit(True).alias("is_origin"),
                     (F.col("CANCELLED") == 0).alias("operated")),
            F.struct(F.col("DESTINATION_AIRPORT").alias("airport"), F.lit(False).alias("is_origin"),
                     ((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)).alias("operated")),
        )).alias("side"))
    sides = sides.select("YEAR", "MONTH", "side.*").where(F.col("airport").isNotNull())
    return (sides.groupBy("airport", "YEAR", "MONTH")
            .agg(F.count_if(F.col("is_origin")).alias("scheduled_departures"),
                 F.count_if(F.col("is_origin") & F.col("operated")).alias("departures"),
                 F.count_if(~F.col("is_origin")).alias("scheduled_arrivals"),
                 F.count_if(~F.col("is_origin") & F.col("operated")).alias("arrivals")))


def state_monthly_traffic(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures and cancellations per origin state and month.

    Codes resolve through distinct (code, state) pairs with a known state; a
    code with two states counts under each, and flights whose origin is null,
    unknown or has no known state fall into state null.
    """
    states = (airports.select(F.col("IATA_CODE").alias("_code"), "STATE")
              .where(F.col("STATE").isNotNull()).distinct())
    joined = flights.select("ORIGIN_AIRPORT", "YEAR", "MONTH", "CANCELLED").join(
        states, F.col("ORIGIN_AIRPORT") == F.col("_code"), "left")
    return (joined.groupBy("STATE", "YEAR", "MONTH")
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.count_if(F.col("CANCELLED") == 1).alias("cancelled")))


def cumulative_monthly_traffic(flights: DataFrame, year: int = 2015) -> DataFrame:
    """Per carrier code, flights per month of ``year`` and the running year-to-date total.

    The running sum is a window over the per-month counts, at most twelve
    rows per carrier, so the window never sees raw flights.
    """
    monthly = (flights.where(F.col("YEAR") == year).groupBy("AIRLINE", "MONTH")
               .agg(F.count(F.lit(1)).alias("flights")))
    w = (Window.partitionBy("AIRLINE").orderBy("MONTH")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("ytd_flights", F.sum("flights").over(w))


def traffic_rollup(flights: DataFrame, year: int = 2015) -> DataFrame:
    """Flight counts of ``year`` by carrier, origin and month with three subtotal levels.

    ``level`` is the number of rolled-up columns, which tells a subtotal's
    null apart from a null code in the data.
    """
    rolled = (flights.where(F.col("YEAR") == year)
              .rollup("AIRLINE", "ORIGIN_AIRPORT", "MONTH")
              .agg(F.count(F.lit(1)).alias("flights"),
                   (F.grouping("AIRLINE") + F.grouping("ORIGIN_AIRPORT") + F.grouping("MONTH"))
                   .alias("level")))
    return rolled.select(F.col("level").cast("int").alias("level"), "AIRLINE", "ORIGIN_AIRPORT",
                         "MONTH", "flights")


def day_of_week_profile(flights: DataFrame, year: int = 2015) -> DataFrame:
    """Volume, cancellations and departure delay of ``year``'s flights by day of week."""
    return (flights.where(F.col("YEAR") == year).groupBy("DAY_OF_WEEK")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
                 F.count_if(F.col("DEPARTURE_DELAY") >= 15).alias("delayed_departures"),
                 F.avg("DEPARTURE_DELAY").alias("avg_departure_delay")))


def departure_hour_profile(flights: DataFrame) -> DataFrame:
    """Departure delay by carrier code and scheduled hour (HHMM div 100)."""
    hour = (F.col("SCHEDULED_DEPARTURE") / 100).cast("int")
    return (flights.where(F.col("DEPARTURE_DELAY").isNotNull())
            .groupBy("AIRLINE", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("departures"),
                 F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"),
                 (F.count_if(F.col("DEPARTURE_DELAY") >= 15) / F.count(F.lit(1)))
                 .alias("delayed_share")))


def daily_traffic_anomalies(flights: DataFrame, year: int = 2015, threshold: float = 3.0
                            ) -> DataFrame:
    """Airport-days whose departure count is ``threshold`` or more deviations from the mean.

    Mean and population deviation are over the days on which the airport has
    flights. Both are taken on the per-day counts, one row per airport and
    day, so the per-airport window holds at most a year of days.
    """
    daily = (flights.where((F.col("YEAR") == year) & F.col("ORIGIN_AIRPORT").isNotNull())
             .groupBy(F.col("ORIGIN_AIRPORT").alias("airport"), flight_date().alias("date"))
             .agg(F.count(F.lit(1)).alias("flights")))
    w = Window.partitionBy("airport")
    exact = "decimal(38,0)"
    stats = (daily.withColumn("_n", F.count(F.lit(1)).over(w).cast(exact))
             .withColumn("_s", F.sum("flights").over(w).cast(exact))
             .withColumn("_q", F.sum(F.col("flights") * F.col("flights")).over(w).cast(exact))
             .withColumn("mean", F.avg("flights").over(w))
             .withColumn("stddev", F.stddev_pop("flights").over(w)))
    # |z| >= t and stddev > 0, decided exactly on integers: with n days, sum S
    # and sum of squares Q, (n*f - S)^2 >= t^2 * (n*Q - S^2) and n*Q > S^2.
    f = F.col("flights").cast(exact)
    spread = F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")
    offset = F.col("_n") * f - F.col("_s")
    t2 = F.lit(threshold * threshold).cast("decimal(38,10)")
    flagged = stats.where((spread > 0) & (offset * offset >= t2 * spread))
    return flagged.select("airport", "date", "flights", "mean", "stddev",
                          ((F.col("flights") - F.col("mean")) / F.col("stddev")).alias("z"))


def run_carrier_airport_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return carrier_airport_monthly_counts(FlightTables(spark, folder).flights)


def run_airport_monthly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return airport_monthly_traffic(FlightTables(spark, folder).flights)


def run_state_monthly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return state_monthly_traffic(t.flights, t.airports)


def run_cumulative_monthly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return cumulative_monthly_traffic(FlightTables(spark, folder).flights)


def run_traffic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_rollup(FlightTables(spark, folder).flights)


def run_day_of_week_profile(spark: SparkSession, folder: str) -> DataFrame:
    return day_of_week_profile(FlightTables(spark, folder).flights)


def run_departure_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return departure_hour_profile(FlightTables(spark, folder).flights)


def run_daily_traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return daily_traffic_anomalies(FlightTables(spark, folder).flights)


CARRIER_AIRPORT_MONTHLY_COUNTS_SQL = """
SELECT AIRLINE, ORIGIN_AIRPORT, YEAR, MONTH, count(*) AS flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE DIVERTED = 1) AS diverted
FROM flights GROUP BY AIRLINE, ORIGIN_AIRPORT, YEAR, MONTH
"""

AIRPORT_MONTHLY_TRAFFIC_SQL = """
WITH dep AS (
  SELECT ORIGIN_AIRPORT AS airport, YEAR, MONTH, count(*) AS scheduled_departures,
         count(*) FILTER (WHERE CANCELLED = 0) AS departures
  FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY 1, 2, 3
), arr AS (
  SELECT DESTINATION_AIRPORT AS airport, YEAR, MONTH, count(*) AS scheduled_arrivals,
         count(*) FILTER (WHERE CANCELLED = 0 AND DIVERTED = 0) AS arrivals
  FROM flights WHERE DESTINATION_AIRPORT IS NOT NULL GROUP BY 1, 2, 3
)
SELECT coalesce(d.airport, a.airport) AS airport, coalesce(d.YEAR, a.YEAR) AS YEAR,
       coalesce(d.MONTH, a.MONTH) AS MONTH,
       coalesce(d.scheduled_departures, 0) AS scheduled_departures,
       coalesce(d.departures, 0) AS departures,
       coalesce(a.scheduled_arrivals, 0) AS scheduled_arrivals,
       coalesce(a.arrivals, 0) AS arrivals
FROM dep d FULL OUTER JOIN arr a
  ON d.airport = a.airport AND d.YEAR = a.YEAR AND d.MONTH = a.MONTH
"""

STATE_MONTHLY_TRAFFIC_SQL = """
WITH states AS (SELECT DISTINCT IATA_CODE, STATE FROM airports WHERE STATE IS NOT NULL)
SELECT s.STATE, f.YEAR, f.MONTH, count(*) AS departures,
       count(*) FILTER (WHERE f.CANCELLED = 1) AS cancelled
FROM flights f LEFT JOIN states s ON f.ORIGIN_AIRPORT = s.IATA_CODE
GROUP BY s.STATE, f.YEAR, f.MONTH
"""

CUMULATIVE_MONTHLY_TRAFFIC_SQL = """
WITH m AS (SELECT AIRLINE, MONTH, count(*) AS flights FROM flights WHERE YEAR = 2015
           GROUP BY AIRLINE, MONTH)
SELECT AIRLINE, MONTH, flights,
       CAST(sum(flights) OVER (PARTITION BY AIRLINE ORDER BY MONTH) AS BIGINT) AS ytd_flights
FROM m
"""

TRAFFIC_ROLLUP_SQL = """
WITH f AS (SELECT * FROM flights WHERE YEAR = 2015)
SELECT 0 AS level, AIRLINE, ORIGIN_AIRPORT, MONTH, count(*) AS flights FROM f GROUP BY 2, 3, 4
UNION ALL
SELECT 1, AIRLINE, ORIGIN_AIRPORT, NULL, count(*) FROM f GROUP BY 2, 3
UNION ALL
SELECT 2, AIRLINE, NULL, NULL, count(*) FROM f GROUP BY 2
UNION ALL
SELECT 3, NULL, NULL, NULL, count(*) FROM f
"""

DAY_OF_WEEK_PROFILE_SQL = """
SELECT DAY_OF_WEEK, count(*) AS flights, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE DEPARTURE_DELAY >= 15) AS delayed_departures,
       avg(DEPARTURE_DELAY) AS avg_departure_delay
FROM flights WHERE YEAR = 2015 GROUP BY DAY_OF_WEEK
"""

DEPARTURE_HOUR_PROFILE_SQL = """
SELECT AIRLINE, CAST(SCHEDULED_DEPARTURE // 100 AS INTEGER) AS hour, count(*) AS departures,
       avg(DEPARTURE_DELAY) AS avg_departure_delay,
       count(*) FILTER (WHERE DEPARTURE_DELAY >= 15) / count(*) AS delayed_share
FROM flights WHERE DEPARTURE_DELAY IS NOT NULL GROUP BY 1, 2
"""

DAILY_TRAFFIC_ANOMALIES_SQL = """
WITH d AS (
  SELECT ORIGIN_AIRPORT AS airport, make_date(YEAR, MONTH, DAY) AS date, count(*) AS flights
  FROM flights WHERE YEAR = 2015 AND ORIGIN_AIRPORT IS NOT NULL GROUP BY 1, 2
), s AS (
  SELECT *, avg(flights) OVER (PARTITION BY airport) AS mean,
         stddev_pop(flights) OVER (PARTITION BY airport) AS stddev,
         CAST(count(*) OVER (PARTITION BY airport) AS HUGEINT) AS n,
         CAST(sum(flights) OVER (PARTITION BY airport) AS HUGEINT) AS s1,
         CAST(sum(flights * flights) OVER (PARTITION BY airport) AS HUGEINT) AS s2
  FROM d
)
SELECT airport, date, flights, mean, stddev, (flights - mean) / stddev AS z
FROM s
WHERE n * s2 - s1 * s1 > 0
  AND (n * flights - s1) * (n * flights - s1) >= 9 * (n * s2 - s1 * s1)
"""
