"""Finding the true flight behind movement events with a wrong flight number or date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_date, hhmm_to_minutes
from skyledger.functions.status import normalized_status
from skyledger.schema import STATUS_FLIGHT_KEY
from skyledger.session import new_work_folder
from skyledger.sources.sinks import Target
from skyledger.sources.tables import FlightTables

FEED_KEY = ["AIRLINE", "feed_flight_number", "feed_flight_date", "feed_origin_airport"]
MICROS_PER_MINUTE = 60_000_000


def _named_by_feed(events: DataFrame) -> DataFrame:
    """The feed's own values of a flight under names that set them apart from those of flights."""
    return events.withColumnsRenamed({c: f"feed_{c.lower()}" for c in STATUS_FLIGHT_KEY if c != "AIRLINE"})


def mislabelled_flight_repair(movements: DataFrame, flights: DataFrame) -> DataFrame:
    """Pairs of a flight that only the feed has and one that only ``flights`` has, where each fits only the other.

    They fit if carrier, route and scheduled departure agree. The feed's
    scheduled departure is the time of its last departure event less the delay.
    """
    rows = flights.select(*[c for c in STATUS_FLIGHT_KEY if c != "FLIGHT_DATE"], flight_date().alias("FLIGHT_DATE"),
                          F.upper("ORIGIN_AIRPORT").alias("_from"), F.upper("DESTINATION_AIRPORT").alias("_to"),
                          (F.unix_date(flight_date()).cast("long") * 1440 + hhmm_to_minutes("SCHEDULED_DEPARTURE"))
                          .alias("_minute")).distinct()
    departure = F.struct("EVENT_TIME", "EVENT_ID", "DELAY_MINUTES", "DESTINATION_AIRPORT")
    left = (movements.where((normalized_status() == "DEPARTED") & F.col("DELAY_MINUTES").isNotNull())
            .groupBy(*STATUS_FLIGHT_KEY).agg(F.max(departure).alias("_d")))
    due = F.unix_micros("_d.EVENT_TIME") - F.col("_d.DELAY_MINUTES").cast("long") * MICROS_PER_MINUTE
    feed = left.join(rows.select(*STATUS_FLIGHT_KEY), STATUS_FLIGHT_KEY, "left_anti").select(
        *STATUS_FLIGHT_KEY, F.upper("ORIGIN_AIRPORT").alias("_from"),
        F.upper("_d.DESTINATION_AIRPORT").alias("_to"), due.alias("_due"))
    unsettled = (rows.join(movements.select(*STATUS_FLIGHT_KEY).distinct(), STATUS_FLIGHT_KEY, "left_anti")
                 .withColumn("_due", F.col("_minute") * MICROS_PER_MINUTE).drop("_minute"))
    pairs = (_named_by_feed(feed).join(unsettled, ["AIRLINE", "_from", "_to", "_due"])
             .select(*FEED_KEY, *[c for c in STATUS_FLIGHT_KEY if c != "AIRLINE"]).distinct())
    alone = [F.count(F.lit(1)).over(Window.partitionBy(*key)) for key in (FEED_KEY, STATUS_FLIGHT_KEY)]
    return (pairs.withColumns({"_feed": alone[0], "_flight": alone[1]}).where("_feed = 1 AND _flight = 1")
            .select(*FEED_KEY, "FLIGHT_NUMBER", "FLIGHT_DATE", "ORIGIN_AIRPORT"))


def repair_events(movements: DataFrame, flights: DataFrame, target: Target) -> DataFrame:
    """Store the repairs, the events they put right, and the events that still match no flight.

    The tables are ``flight_repairs``, ``repaired_movements`` and
    ``unmatched_movements``. Returns the stored repairs.
    """
    spark = movements.sparkSession
    target.write(mislabelled_flight_repair(movements, flights), "flight_repairs")
    repairs = target.read(spark, "flight_repairs")
    events = movements.dropDuplicates(["EVENT_ID"])
    put_right = _named_by_feed(events).join(repairs, FEED_KEY).select(*movements.columns)
    target.write(put_right, "repaired_movements")
    known = flights.select(*[c for c in STATUS_FLIGHT_KEY if c != "FLIGHT_DATE"], flight_date().alias("FLIGHT_DATE"))
    lost = _named_by_feed(events.join(known, STATUS_FLIGHT_KEY, "left_anti")).join(repairs, FEED_KEY, "left_anti")
    target.write(lost.withColumnsRenamed({f"feed_{c.lower()}": c for c in STATUS_FLIGHT_KEY}).select(*movements.columns),
                 "unmatched_movements")
    return repairs


def run_mislabelled_flight_repair(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return repair_events(t.table("flight_movements"), t.flights, Target(location=new_work_folder(spark, "flight_repair")))


MISLABELLED_FLIGHT_REPAIR_SQL = """
WITH f AS (
  SELECT DISTINCT AIRLINE, FLIGHT_NUMBER, make_date(YEAR, MONTH, DAY) AS FLIGHT_DATE, ORIGIN_AIRPORT,
         upper(DESTINATION_AIRPORT) AS dest, SCHEDULED_DEPARTURE // 100 * 60 + SCHEDULED_DEPARTURE % 100 AS due
  FROM flights
), m AS (
  SELECT * FROM flight_movements v WHERE upper(trim(STATUS, ' ')) = 'DEPARTED' AND DELAY_MINUTES IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM f WHERE f.AIRLINE = v.AIRLINE AND f.FLIGHT_NUMBER = v.FLIGHT_NUMBER
                    AND f.FLIGHT_DATE = v.FLIGHT_DATE AND f.ORIGIN_AIRPORT = v.ORIGIN_AIRPORT)
  QUALIFY row_number() OVER (PARTITION BY AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT
                             ORDER BY EVENT_TIME DESC, EVENT_ID DESC) = 1
), p AS (
  SELECT DISTINCT m.AIRLINE, m.FLIGHT_NUMBER AS feed_flight_number, m.FLIGHT_DATE AS feed_flight_date,
         m.ORIGIN_AIRPORT AS feed_origin_airport, f.FLIGHT_NUMBER, f.FLIGHT_DATE, f.ORIGIN_AIRPORT
  FROM m JOIN f ON f.AIRLINE = m.AIRLINE AND upper(f.ORIGIN_AIRPORT) = upper(m.ORIGIN_AIRPORT)
    AND f.dest = upper(m.DESTINATION_AIRPORT)
    AND epoch_us(m.EVENT_TIME) - m.DELAY_MINUTES * 60000000::BIGINT
      = epoch_us(f.FLIGHT_DATE) + f.due * 60000000::BIGINT
  WHERE NOT EXISTS (SELECT 1 FROM flight_movements v WHERE f.AIRLINE = v.AIRLINE AND f.FLIGHT_NUMBER = v.FLIGHT_NUMBER
                    AND f.FLIGHT_DATE = v.FLIGHT_DATE AND f.ORIGIN_AIRPORT = v.ORIGIN_AIRPORT)
)
SELECT * FROM p QUALIFY count(*) OVER (PARTITION BY AIRLINE, feed_flight_number, feed_flight_date, feed_origin_airport) = 1
  AND count(*) OVER (PARTITION BY AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT) = 1
"""
