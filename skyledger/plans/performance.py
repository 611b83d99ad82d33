"""Punctuality and delay measures per carrier, airport, route and calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_date
from skyledger.functions.delays import any_cause_present
from skyledger.operators.percentiles import nearest_rank_percentiles
from skyledger.sources.tables import FlightTables

# Arrivals under this many minutes late count as on time (the industry threshold).
ON_TIME_MINUTES = 15


def airline_monthly_performance(flights: DataFrame) -> DataFrame:
    """Monthly scorecard per carrier code: volume, cancellations, diversions, punctuality."""
    return (flights.groupBy("AIRLINE", "YEAR", "MONTH")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("CANCELLED") == 1).alias("cancelled"),
                 F.count_if(F.col("DIVERTED") == 1).alias("diverted"),
                 F.count_if(F.col("ARRIVAL_DELAY") < ON_TIME_MINUTES).alias("on_time_arrivals"),
                 F.avg("ARRIVAL_DELAY").alias("avg_arrival_delay"),
                 F.avg("DEPARTURE_DELAY").alias("avg_departure_delay")))


def airline_monthly_rank(flights: DataFrame) -> DataFrame:
    """Dense rank of carrier codes within each month by their on-time arrival share."""
    monthly = (flights.where(F.col("ARRIVAL_DELAY").isNotNull())
               .groupBy("YEAR", "MONTH", "AIRLINE")
               .agg(F.count(F.lit(1)).alias("arrived"),
                    F.count_if(F.col("ARRIVAL_DELAY") < ON_TIME_MINUTES).alias("on_time")))
    shared = monthly.withColumn("on_time_share", F.col("on_time") / F.col("arrived"))
    w = Window.partitionBy("YEAR", "MONTH").orderBy(F.col("on_time_share").desc())
    return shared.withColumn("rank", F.dense_rank().over(w).cast("int"))


def rolling_on_time_rate(flights: DataFrame, days: int = 7) -> DataFrame:
    """Per carrier code and day, the on-time arrival rate over a trailing calendar window.

    The window is the day and the ``days - 1`` calendar days before it, over
    per-day counts, so it spans month and year ends and empty days alike.
    """
    daily = (flights.groupBy("AIRLINE", flight_date().alias("date"))
             .agg(F.count("ARRIVAL_DELAY").alias("_arrived"),
                  F.count_if(F.col("ARRIVAL_DELAY") < ON_TIME_MINUTES).alias("_on_time")))
    w = (Window.partitionBy("AIRLINE").orderBy(F.unix_date(F.col("date")))
         .rangeBetween(-(days - 1), 0))
    rolled = (daily.withColumn("arrived", F.sum("_arrived").over(w))
              .withColumn("on_time", F.sum("_on_time").over(w)))
    return rolled.select("AIRLINE", "date", "arrived", "on_time",
                         F.try_divide(F.lit(100.0) * F.col("on_time"), F.col("arrived"))
                         .alias("on_time_rate"))


def arrival_delay_histogram(flights: DataFrame, width: int = 15) -> DataFrame:
    """Arrival delays per carrier code in ``width``-minute buckets (lower bound of each)."""
    bucket = (F.floor(F.col("ARRIVAL_DELAY") / width) * width).cast("int")
    return (flights.where(F.col("ARRIVAL_DELAY").isNotNull())
            .groupBy("AIRLINE", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("flights")))


def delay_cause_minutes(flights: DataFrame, year: int = 2015) -> DataFrame:
    """Minutes attributed to each delay cause per carrier code and month of ``year``."""
    names = [("air_system", "AIR_SYSTEM_DELAY"), ("security", "SECURITY_DELAY"),
             ("carrier", "AIRLINE_DELAY"), ("late_aircraft", "LATE_AIRCRAFT_DELAY"),
             ("weather", "WEATHER_DELAY")]
    sums = (flights.where((F.col("YEAR") == year) & any_cause_present())
            .groupBy("AIRLINE", "MONTH")
            .agg(*[F.coalesce(F.sum(col), F.lit(0)).cast("long").alias(name)
                   for name, col in names]))
    total = sum((F.col(name) for name, _ in names[1:]), F.col(names[0][0]))
    return sums.withColumn("total", total)


def delay_percentiles_by_airport(flights: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile arrival delay per origin code."""
    pct = nearest_rank_percentiles(
        flights.where(F.col("ORIGIN_AIRPORT").isNotNull()), ["ORIGIN_AIRPORT"], "ARRIVAL_DELAY",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return pct.select("ORIGIN_AIRPORT", F.col("n").cast("long").alias("n"),
                      *[F.col(c).cast("int").alias(c) for c in ["p50", "p90", "p99"]])


def taxi_time_by_airport(flights: DataFrame) -> DataFrame:
    """Mean taxi-out at each origin code and mean taxi-in at each destination code.

    Each flight contributes one origin entry and one destination entry to a
    single aggregation instead of two scans joined afterwards.
    """
    sides = flights.select(F.explode(F.array(
        F.struct(F.col("ORIGIN_AIRPORT").alias("airport"), F.col("TAXI_OUT").alias("taxi_out"),
                 F.lit(None).cast("int").alias("taxi_in")),
        F.struct(F.col("DESTINATION_AIRPORT").alias("airport"),
                 F.lit(None).cast("int").alias("taxi_out"), F.col("TAXI_IN").alias("taxi_in")),
    )).alias("s")).select("s.*").where(F.col("airport").isNotNull())
    agg = (sides.groupBy("airport")
           .agg(F.count("taxi_out").alias("taxi_out_n"), F.avg("taxi_out").alias("avg_taxi_out"),
                F.count("taxi_in").alias("taxi_in_n"), F.avg("taxi_in").alias("avg_taxi_in")))
    return agg.where((F.col("taxi_out_n") > 0) | (F.col("taxi_in_n") > 0))


def schedule_padding(flights: DataFrame) -> DataFrame:
    """Scheduled block time against actual elapsed time per directed route."""
    rows = flights.where(F.col("ORIGIN_AIRPORT").isNotNull()
                         & F.col("DESTINATION_AIRPORT").isNotNull()
                         & F.col("SCHEDULED_TIME").isNotNull() & F.col("ELAPSED_TIME").isNotNull())
    agg = (rows.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
           .agg(F.count(F.lit(1)).alias("flights"),
                F.avg("SCHEDULED_TIME").alias("avg_scheduled"),
                F.avg("ELAPSED_TIME").alias("avg_elapsed")))
    return agg.withColumn("avg_padding", F.col("avg_scheduled") - F.col("avg_elapsed"))


def run_airline_monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return airline_monthly_performance(FlightTables(spark, folder).flights)


def run_airline_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    return airline_monthly_rank(FlightTables(spark, folder).flights)


def run_rolling_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_on_time_rate(FlightTables(spark, folder).flights)


def run_arrival_delay_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_delay_histogram(FlightTables(spark, folder).flights)


def run_delay_cause_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return delay_cause_minutes(FlightTables(spark, folder).flights)


def run_delay_percentiles_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return delay_percentiles_by_airport(FlightTables(spark, folder).flights)


def run_taxi_time_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return taxi_time_by_airport(FlightTables(spark, folder).flights)


def run_schedule_padding(spark: SparkSession, folder: str) -> DataFrame:
    return schedule_padding(FlightTables(spark, folder).flights)


AIRLINE_MONTHLY_PERFORMANCE_SQL = """
SELECT AIRLINE, YEAR, MONTH, count(*) AS flights,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE DIVERTED = 1) AS diverted,
       count(*) FILTER (WHERE ARRIVAL_DELAY < 15) AS on_time_arrivals,
       avg(ARRIVAL_DELAY) AS avg_arrival_delay, avg(DEPARTURE_DELAY) AS avg_departure_delay
FROM flights GROUP BY AIRLINE, YEAR, MONTH
"""

AIRLINE_MONTHLY_RANK_SQL = """
WITH m AS (
  SELECT YEAR, MONTH, AIRLINE, count(*) AS arrived,
         count(*) FILTER (WHERE ARRIVAL_DELAY < 15) AS on_time
  FROM flights WHERE ARRIVAL_DELAY IS NOT NULL GROUP BY 1, 2, 3
)
SELECT YEAR, MONTH, AIRLINE, arrived, on_time, on_time / arrived AS on_time_share,
       CAST(dense_rank() OVER (PARTITION BY YEAR, MONTH ORDER BY on_time / arrived DESC) AS INTEGER)
         AS rank
FROM m
"""

ROLLING_ON_TIME_RATE_SQL = """
WITH d AS (
  SELECT AIRLINE, make_date(YEAR, MONTH, DAY) AS date, count(ARRIVAL_DELAY) AS a,
         count(*) FILTER (WHERE ARRIVAL_DELAY < 15) AS o
  FROM flights GROUP BY 1, 2
)
SELECT x.AIRLINE, x.date, CAST(sum(y.a) AS BIGINT) AS arrived, CAST(sum(y.o) AS BIGINT) AS on_time,
       CASE WHEN sum(y.a) = 0 THEN NULL ELSE 100.0 * sum(y.o) / sum(y.a) END AS on_time_rate
FROM d x JOIN d y ON x.AIRLINE = y.AIRLINE AND y.date BETWEEN x.date - INTERVAL 6 DAY AND x.date
GROUP BY x.AIRLINE, x.date
"""

ARRIVAL_DELAY_HISTOGRAM_SQL = """
SELECT AIRLINE, CAST(floor(ARRIVAL_DELAY / 15) * 15 AS INTEGER) AS bucket, count(*) AS flights
FROM flights WHERE ARRIVAL_DELAY IS NOT NULL GROUP BY 1, 2
"""

DELAY_CAUSE_MINUTES_SQL = """
SELECT AIRLINE, MONTH,
  CAST(coalesce(sum(AIR_SYSTEM_DELAY), 0) AS BIGINT) AS air_system,
  CAST(coalesce(sum(SECURITY_DELAY), 0) AS BIGINT) AS security,
  CAST(coalesce(sum(AIRLINE_DELAY), 0) AS BIGINT) AS carrier,
  CAST(coalesce(sum(LATE_AIRCRAFT_DELAY), 0) AS BIGINT) AS late_aircraft,
  CAST(coalesce(sum(WEATHER_DELAY), 0) AS BIGINT) AS weather,
  CAST(coalesce(sum(AIR_SYSTEM_DELAY), 0) + coalesce(sum(SECURITY_DELAY), 0)
     + coalesce(sum(AIRLINE_DELAY), 0) + coalesce(sum(LATE_AIRCRAFT_DELAY), 0)
     + coalesce(sum(WEATHER_DELAY), 0) AS BIGINT) AS total
FROM flights
WHERE YEAR = 2015 AND (AIR_SYSTEM_DELAY IS NOT NULL OR SECURITY_DELAY IS NOT NULL
  OR AIRLINE_DELAY IS NOT NULL OR LATE_AIRCRAFT_DELAY IS NOT NULL OR WEATHER_DELAY IS NOT NULL)
GROUP BY AIRLINE, MONTH
"""

DELAY_PERCENTILES_BY_AIRPORT_SQL = """
WITH r AS (
  SELECT ORIGIN_AIRPORT, ARRIVAL_DELAY AS v,
         row_number() OVER (PARTITION BY ORIGIN_AIRPORT ORDER BY ARRIVAL_DELAY) AS rn,
         count(*) OVER (PARTITION BY ORIGIN_AIRPORT) AS n
  FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL AND ARRIVAL_DELAY IS NOT NULL
)
SELECT ORIGIN_AIRPORT, any_value(n) AS n,
       CAST(min(v) FILTER (WHERE rn >= (n * 1 + 1) // 2) AS INTEGER) AS p50,
       CAST(min(v) FILTER (WHERE rn >= (n * 9 + 9) // 10) AS INTEGER) AS p90,
       CAST(min(v) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS INTEGER) AS p99
FROM r GROUP BY ORIGIN_AIRPORT
"""

TAXI_TIME_BY_AIRPORT_SQL = """
WITH o AS (
  SELECT ORIGIN_AIRPORT AS airport, count(TAXI_OUT) AS taxi_out_n, avg(TAXI_OUT) AS avg_taxi_out
  FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY 1
), i AS (
  SELECT DESTINATION_AIRPORT AS airport, count(TAXI_IN) AS taxi_in_n, avg(TAXI_IN) AS avg_taxi_in
  FROM flights WHERE DESTINATION_AIRPORT IS NOT NULL GROUP BY 1
)
SELECT coalesce(o.airport, i.airport) AS airport, coalesce(o.taxi_out_n, 0) AS taxi_out_n,
       o.avg_taxi_out, coalesce(i.taxi_in_n, 0) AS taxi_in_n, i.avg_taxi_in
FROM o FULL OUTER JOIN i ON o.airport = i.airport
WHERE coalesce(o.taxi_out_n, 0) > 0 OR coalesce(i.taxi_in_n, 0) > 0
"""

SCHEDULE_PADDING_SQL = """
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS flights,
       avg(SCHEDULED_TIME) AS avg_scheduled, avg(ELAPSED_TIME) AS avg_elapsed,
       avg(SCHEDULED_TIME) - avg(ELAPSED_TIME) AS avg_padding
FROM flights
WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
  AND SCHEDULED_TIME IS NOT NULL AND ELAPSED_TIME IS NOT NULL
GROUP BY 1, 2
"""
