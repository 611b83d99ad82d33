"""Cancellation rates, reasons and storm days."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_date
from skyledger.operators.picks import first_per_group
from skyledger.sources.tables import FlightTables

# Cancellation reason codes of the on-time data: carrier, weather, air system, security.
REASON_CODES = ["A", "B", "C", "D"]


def cancellation_rates_by_airport(flights: DataFrame) -> DataFrame:
    """Per origin code: flights, cancellations, cancellation rate and counts per reason code."""
    cancelled = F.col("CANCELLED") == 1
    reason = F.col("CANCELLATION_REASON")
    agg = (flights.where(F.col("ORIGIN_AIRPORT").isNotNull()).groupBy("ORIGIN_AIRPORT")
           .agg(F.count(F.lit(1)).alias("flights"), F.count_if(cancelled).alias("cancelled"),
                *[F.count_if(cancelled & (reason == code)).alias(f"reason_{code.lower()}")
                  for code in REASON_CODES]))
    return agg.select("ORIGIN_AIRPORT", "flights", "cancelled",
                      (F.lit(100.0) * F.col("cancelled") / F.col("flights")).alias("cancel_rate"),
                      *[f"reason_{code.lower()}" for code in REASON_CODES])


def cancellation_reason_month_pivot(flights: DataFrame, year: int = 2015) -> DataFrame:
    """Cancelled flights of ``year`` per reason as stored, one count column per month."""
    rows = flights.where((F.col("YEAR") == year) & (F.col("CANCELLED") == 1))
    return rows.groupBy("CANCELLATION_REASON").agg(
        *[F.count_if(F.col("MONTH") == m).alias(f"m{m:02d}") for m in range(1, 13)])


def cancellation_spike_days(flights: DataFrame, min_flights: int = 20,
                            min_share: float = 0.2) -> DataFrame:
    """Origin-days with at least ``min_flights`` flights and ``min_share`` of them cancelled.

    ``top_reason`` is the most frequent reason among the day's cancelled
    flights, ties to the smallest value. Reason counts are aggregated per
    (airport, day, reason) and the pick is an aggregate too, so no group is
    ever sorted whole.
    """
    share = Fraction(str(min_share))
    dated = flights.where(F.col("ORIGIN_AIRPORT").isNotNull()).select(
        F.col("ORIGIN_AIRPORT").alias("airport"), flight_date().alias("date"), "CANCELLED",
        "CANCELLATION_REASON")
    days = (dated.groupBy("airport", "date")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.count_if(F.col("CANCELLED") == 1).alias("cancelled"))
            .withColumn("cancel_share", F.col("cancelled") / F.col("flights"))
            .where((F.col("flights") >= min_flights)
                   & (F.col("cancelled") * F.lit(share.denominator)
                      >= F.col("flights") * F.lit(share.numerator))))
    reasons = (dated.where((F.col("CANCELLED") == 1) & F.col("CANCELLATION_REASON").isNotNull())
               .join(days.select("airport", "date"), ["airport", "date"], "left_semi")
               .groupBy("airport", "date", "CANCELLATION_REASON")
               .agg((-F.count(F.lit(1))).alias("_neg")))
    top = first_per_group(reasons, ["airport", "date"], order=["_neg", "CANCELLATION_REASON"],
                          output=["CANCELLATION_REASON"])
    return (days.join(top, ["airport", "date"], "left")
            .select("airport", "date", "flights", "cancelled", "cancel_share",
                    F.col("CANCELLATION_REASON").alias("top_reason")))


def run_cancellation_rates_by_airport(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_rates_by_airport(FlightTables(spark, folder).flights)


def run_cancellation_reason_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_reason_month_pivot(FlightTables(spark, folder).flights)


def run_cancellation_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_spike_days(FlightTables(spark, folder).flights)


CANCELLATION_RATES_BY_AIRPORT_SQL = """
SELECT ORIGIN_AIRPORT, count(*) AS flights, count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       100.0 * count(*) FILTER (WHERE CANCELLED = 1) / count(*) AS cancel_rate,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_REASON = 'A') AS reason_a,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_REASON = 'B') AS reason_b,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_REASON = 'C') AS reason_c,
       count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_REASON = 'D') AS reason_d
FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY ORIGIN_AIRPORT
"""

CANCELLATION_REASON_MONTH_PIVOT_SQL = "SELECT CANCELLATION_REASON, " + ", ".join(
    f"count(*) FILTER (WHERE MONTH = {m}) AS m{m:02d}" for m in range(1, 13)) + """
FROM flights WHERE YEAR = 2015 AND CANCELLED = 1 GROUP BY CANCELLATION_REASON
"""

CANCELLATION_SPIKE_DAYS_SQL = """
WITH d AS (
  SELECT ORIGIN_AIRPORT AS airport, make_date(YEAR, MONTH, DAY) AS date, count(*) AS flights,
         count(*) FILTER (WHERE CANCELLED = 1) AS cancelled
  FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT ORIGIN_AIRPORT AS airport, make_date(YEAR, MONTH, DAY) AS date, CANCELLATION_REASON,
         count(*) AS c
  FROM flights
  WHERE ORIGIN_AIRPORT IS NOT NULL AND CANCELLED = 1 AND CANCELLATION_REASON IS NOT NULL
  GROUP BY 1, 2, 3
), t AS (
  SELECT airport, date, CANCELLATION_REASON,
         row_number() OVER (PARTITION BY airport, date ORDER BY c DESC, CANCELLATION_REASON) AS rn
  FROM r
)
SELECT d.airport, d.date, d.flights, d.cancelled, d.cancelled / d.flights AS cancel_share,
       t.CANCELLATION_REASON AS top_reason
FROM d LEFT JOIN t ON d.airport = t.airport AND d.date = t.date AND t.rn = 1
WHERE d.flights >= 20 AND d.cancelled / d.flights >= 0.2
"""
