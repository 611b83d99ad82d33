"""Load validation: unresolved codes, dimension conflicts, duplicates, rule checks, nulls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_date
from skyledger.schema import CAUSE_DELAYS, FLIGHT_COLUMN_NAMES
from skyledger.sources.tables import FlightTables


def orphan_flight_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame
                        ) -> DataFrame:
    """Carrier and airport codes of flights that the dimension tables cannot resolve.

    Codes are counted per (role, code) in one pass over the fact; only those
    counts meet the dimension codes, through anti joins.
    """
    uses = flights.select(F.explode(F.array(
        F.struct(F.lit("airline").alias("role"), F.col("AIRLINE").alias("code")),
        F.struct(F.lit("origin").alias("role"), F.col("ORIGIN_AIRPORT").alias("code")),
        F.struct(F.lit("destination").alias("role"), F.col("DESTINATION_AIRPORT").alias("code")),
    )).alias("u")).select("u.*")
    counts = uses.groupBy("role", "code").agg(F.count(F.lit(1)).alias("flights"))
    known = (airlines.select(F.lit("airline").alias("role"), F.col("IATA_CODE").alias("code"))
             .unionByName(airports.select(F.explode(F.array(F.lit("origin"), F.lit("destination")))
                                          .alias("role"), F.col("IATA_CODE").alias("code")))
             .where(F.col("code").isNotNull()).distinct())
    return counts.join(known, ["role", "code"], "left_anti")


def dimension_code_conflicts(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes listed more than once in airlines or airports, with their distinct names."""
    def conflicts(df: DataFrame, table: str, name: str) -> DataFrame:
        return (df.groupBy(F.col("IATA_CODE").alias("code"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col(name)).alias("names"))
                .where(F.col("rows") > 1)
                .select(F.lit(table).alias("table_name"), "code", "rows", "names"))
    return conflicts(airlines, "airlines", "AIRLINE").unionByName(
        conflicts(airports, "airports", "AIRPORT"))


def flight_duplicates(flights: DataFrame) -> DataFrame:
    """Flight rows occurring more than once (all 31 columns equal, nulls equal), with copies."""
    return (flights.groupBy(*FLIGHT_COLUMN_NAMES).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _bad_clock(column: str):
    c = F.col(column)
    return (c < 0) | (c > 2400) | (c % 100 > 59)


# Record-consistency rules of the on-time data, by name; a null input breaks no rule.
def record_rules() -> dict[str, object]:
    cancelled = F.col("CANCELLED")
    reason = F.col("CANCELLATION_REASON")
    causes = [F.col(c) for c in CAUSE_DELAYS]
    date = flight_date()
    return {
        "reason_mismatch": ((cancelled == 1) & reason.isNull()) | ((cancelled == 0) & reason.isNotNull()),
        "arrival_arithmetic": F.col("ARRIVAL_DELAY") != (
            F.col("DEPARTURE_DELAY") + F.col("ELAPSED_TIME") - F.col("SCHEDULED_TIME")),
        "elapsed_parts": F.col("ELAPSED_TIME") != (
            F.col("TAXI_OUT") + F.col("AIR_TIME") + F.col("TAXI_IN")),
        "cause_sum": reduce(lambda a, b: a & b, [c.isNotNull() for c in causes])
        & (reduce(lambda a, b: a + b, causes) != F.col("ARRIVAL_DELAY")),
        "bad_date": date.isNull() | (((F.dayofweek(date) + 5) % 7 + 1) != F.col("DAY_OF_WEEK")),
        "bad_clock": reduce(lambda a, b: a | b, [_bad_clock(c) for c in [
            "SCHEDULED_DEPARTURE", "DEPARTURE_TIME", "WHEELS_OFF", "WHEELS_ON",
            "SCHEDULED_ARRIVAL", "ARRIVAL_TIME"]]),
        "missing_endpoint": F.col("ORIGIN_AIRPORT").isNull() | F.col("DESTINATION_AIRPORT").isNull(),
    }


def flight_record_checks(flights: DataFrame) -> DataFrame:
    """Rows breaking each record-consistency rule: one aggregation, then one row per rule."""
    rules = record_rules()
    wide = flights.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                         for name, cond in rules.items()])
    return wide.unpivot([], list(rules), "rule", "flights")


def column_null_profile(flights: DataFrame) -> DataFrame:
    """Per flights column: null count and the table's row count, from one aggregation."""
    wide = flights.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.count_if(F.col(c).isNull()).alias(c) for c in FLIGHT_COLUMN_NAMES])
    long = wide.unpivot(["_rows"], FLIGHT_COLUMN_NAMES, "column_name", "null_count")
    return long.select("column_name", "null_count", F.col("_rows").alias("row_count"))


def run_orphan_flight_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return orphan_flight_codes(t.flights, t.airlines, t.airports)


def run_dimension_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return dimension_code_conflicts(t.airlines, t.airports)


def run_flight_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return flight_duplicates(FlightTables(spark, folder).flights)


def run_flight_record_checks(spark: SparkSession, folder: str) -> DataFrame:
    return flight_record_checks(FlightTables(spark, folder).flights)


def run_column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_null_profile(FlightTables(spark, folder).flights)


ORPHAN_FLIGHT_CODES_SQL = """
SELECT 'airline' AS role, AIRLINE AS code, count(*) AS flights FROM flights
WHERE AIRLINE IS NULL OR AIRLINE NOT IN (SELECT IATA_CODE FROM airlines WHERE IATA_CODE IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'origin', ORIGIN_AIRPORT, count(*) FROM flights
WHERE ORIGIN_AIRPORT IS NULL
   OR ORIGIN_AIRPORT NOT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'destination', DESTINATION_AIRPORT, count(*) FROM flights
WHERE DESTINATION_AIRPORT IS NULL
   OR DESTINATION_AIRPORT NOT IN (SELECT IATA_CODE FROM airports WHERE IATA_CODE IS NOT NULL)
GROUP BY 2
"""

DIMENSION_CODE_CONFLICTS_SQL = """
SELECT 'airlines' AS table_name, IATA_CODE AS code, count(*) AS rows,
       count(DISTINCT AIRLINE) AS names
FROM airlines GROUP BY IATA_CODE HAVING count(*) > 1
UNION ALL
SELECT 'airports', IATA_CODE, count(*), count(DISTINCT AIRPORT)
FROM airports GROUP BY IATA_CODE HAVING count(*) > 1
"""

FLIGHT_DUPLICATES_SQL = "SELECT " + ", ".join(FLIGHT_COLUMN_NAMES) + """, count(*) AS copies
FROM flights GROUP BY ALL HAVING count(*) > 1
"""

FLIGHT_RECORD_CHECKS_SQL = """
WITH c AS (
  SELECT
    count(*) FILTER (WHERE (CANCELLED = 1 AND CANCELLATION_REASON IS NULL)
                        OR (CANCELLED = 0 AND CANCELLATION_REASON IS NOT NULL)) AS reason_mismatch,
    count(*) FILTER (WHERE ARRIVAL_DELAY <> DEPARTURE_DELAY + ELAPSED_TIME - SCHEDULED_TIME)
      AS arrival_arithmetic,
    count(*) FILTER (WHERE ELAPSED_TIME <> TAXI_OUT + AIR_TIME + TAXI_IN) AS elapsed_parts,
    count(*) FILTER (WHERE AIR_SYSTEM_DELAY IS NOT NULL AND SECURITY_DELAY IS NOT NULL
      AND AIRLINE_DELAY IS NOT NULL AND LATE_AIRCRAFT_DELAY IS NOT NULL AND WEATHER_DELAY IS NOT NULL
      AND AIR_SYSTEM_DELAY + SECURITY_DELAY + AIRLINE_DELAY + LATE_AIRCRAFT_DELAY + WEATHER_DELAY
          <> ARRIVAL_DELAY) AS cause_sum,
    count(*) FILTER (WHERE try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE) IS NULL
      OR isodow(try_cast(printf('%04d-%02d-%02d', YEAR, MONTH, DAY) AS DATE)) <> DAY_OF_WEEK)
      AS bad_date,
    count(*) FILTER (WHERE
         SCHEDULED_DEPARTURE NOT BETWEEN 0 AND 2400 OR SCHEDULED_DEPARTURE % 100 > 59
      OR DEPARTURE_TIME NOT BETWEEN 0 AND 2400 OR DEPARTURE_TIME % 100 > 59
      OR WHEELS_OFF NOT BETWEEN 0 AND 2400 OR WHEELS_OFF % 100 > 59
      OR WHEELS_ON NOT BETWEEN 0 AND 2400 OR WHEELS_ON % 100 > 59
      OR SCHEDULED_ARRIVAL NOT BETWEEN 0 AND 2400 OR SCHEDULED_ARRIVAL % 100 > 59
      OR ARRIVAL_TIME NOT BETWEEN 0 AND 2400 OR ARRIVAL_TIME % 100 > 59) AS bad_clock,
    count(*) FILTER (WHERE ORIGIN_AIRPORT IS NULL OR DESTINATION_AIRPORT IS NULL)
      AS missing_endpoint
  FROM flights
)
UNPIVOT c ON reason_mismatch, arrival_arithmetic, elapsed_parts, cause_sum, bad_date, bad_clock,
  missing_endpoint INTO NAME rule VALUE flights
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) AS row_count FROM flights" for c in FLIGHT_COLUMN_NAMES)
