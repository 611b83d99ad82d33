"""Aircraft-level views: daily rotations, utilization, streaks and carrier conflicts.

A tail number flies at most a few dozen legs a day, so windows partitioned by
tail number (and day) hold bounded groups whatever the table's size. Rows
delivered twice are one flight, so these jobs first reduce to distinct rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import hhmm_to_minutes
from skyledger.operators.picks import first_per_group
from skyledger.schema import FLIGHT_COLUMN_NAMES
from skyledger.sources.tables import FlightTables

# Arrivals under this many minutes late count as on time.
ON_TIME_MINUTES = 15


def distinct_tail_rows(flights: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct flights rows with a tail number, hash-partitioned by ``keys``.

    ``keys`` start with the tail and are the grouping of the step that
    follows (an aircraft's day, or the aircraft). Partitioning by them first
    means the distinct (keyed on all columns, which include them) and that
    step reuse one shuffle, and no partition holds more than one key's rows
    beyond what the step itself needs.
    """
    return flights.where(F.col("TAIL_NUMBER").isNotNull()).repartition(*keys).distinct()


def aircraft_rotation_legs(flights: DataFrame) -> DataFrame:
    """Number each aircraft's legs within a day and attach the previous leg's end."""
    day = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]
    rows = distinct_tail_rows(flights, day)
    w = Window.partitionBy(*day).orderBy(
        F.col("SCHEDULED_DEPARTURE").asc_nulls_first(), F.col("FLIGHT_NUMBER").asc_nulls_first(),
        F.col("ORIGIN_AIRPORT").asc_nulls_first(), F.col("DESTINATION_AIRPORT").asc_nulls_first())
    legs = (rows.withColumn("leg", F.row_number().over(w).cast("int"))
            .withColumn("prev_destination", F.lag("DESTINATION_AIRPORT").over(w))
            .withColumn("prev_arrival_delay", F.lag("ARRIVAL_DELAY").over(w)))
    chain_break = (F.col("leg") > 1) & ~F.col("prev_destination").eqNullSafe(F.col("ORIGIN_AIRPORT"))
    return legs.select(*day, "leg", "SCHEDULED_DEPARTURE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT",
                       "prev_destination", "prev_arrival_delay", chain_break.alias("chain_break"))


def aircraft_daily_utilization(flights: DataFrame) -> DataFrame:
    """Per aircraft and day: scheduled and flown legs, airborne minutes and miles flown."""
    flown = F.col("CANCELLED") == 0
    return (distinct_tail_rows(flights, ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"])
            .groupBy("TAIL_NUMBER", "YEAR", "MONTH", "DAY")
            .agg(F.count(F.lit(1)).alias("legs"), F.count_if(flown).alias("flown_legs"),
                 F.coalesce(F.sum("AIR_TIME"), F.lit(0)).cast("long").alias("air_minutes"),
                 F.coalesce(F.sum(F.when(flown, F.col("DISTANCE"))), F.lit(0)).cast("long")
                 .alias("miles")))


def on_time_streaks(flights: DataFrame) -> DataFrame:
    """Per aircraft, the longest run of consecutive flights arriving under 15 minutes late.

    A run id is the number of not-on-time flights before a row; on-time rows
    sharing a run id are one run (gaps and islands).
    """
    rows = distinct_tail_rows(flights, ["TAIL_NUMBER"])
    on_time = F.col("ARRIVAL_DELAY").isNotNull() & (F.col("ARRIVAL_DELAY") < ON_TIME_MINUTES)
    order = [F.col(c).asc_nulls_first() for c in
             ["YEAR", "MONTH", "DAY", "SCHEDULED_DEPARTURE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT",
              "DESTINATION_AIRPORT"]]
    w = (Window.partitionBy("TAIL_NUMBER").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (rows.withColumn("_on", on_time)
            .withColumn("_run", F.sum(F.when(F.col("_on"), 0).otherwise(1)).over(w)))
    per_run = (runs.groupBy("TAIL_NUMBER", "_run")
               .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("_on")).alias("_streak")))
    return (per_run.groupBy("TAIL_NUMBER")
            .agg(F.sum("_rows").cast("long").alias("flights"),
                 F.max("_streak").cast("long").alias("longest_streak")))


def tail_carrier_conflicts(flights: DataFrame) -> DataFrame:
    """Tail numbers flown under more than one carrier code, with their main carrier."""
    per = (flights.where(F.col("TAIL_NUMBER").isNotNull() & F.col("AIRLINE").isNotNull())
           .groupBy("TAIL_NUMBER", "AIRLINE").agg(F.count(F.lit(1)).alias("_c")))
    totals = (per.groupBy("TAIL_NUMBER")
              .agg(F.count(F.lit(1)).alias("carriers"), F.sum("_c").cast("long").alias("flights"))
              .where(F.col("carriers") > 1))
    main = first_per_group(per.withColumn("_neg", -F.col("_c")), ["TAIL_NUMBER"],
                           order=["_neg", "AIRLINE"], output=["AIRLINE"])
    return (totals.join(main, "TAIL_NUMBER")
            .select("TAIL_NUMBER", "carriers", "flights", F.col("AIRLINE").alias("main_carrier")))


# Leg order within an aircraft's day: schedule first, then every other column,
# which makes the order total over distinct rows.
TURN_ORDER = ["SCHEDULED_DEPARTURE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"] + [
    c for c in FLIGHT_COLUMN_NAMES if c not in
    {"SCHEDULED_DEPARTURE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
     "TAIL_NUMBER", "YEAR", "MONTH", "DAY"}]


def turnaround_times(flights: DataFrame, tight_minutes: int = 30) -> DataFrame:
    """Ground time between an aircraft's consecutive legs, per airport and carrier code.

    A turn is a pair of consecutive legs of one tail on one day (ordered as in
    the rotation legs) where the first leg's destination is the second's
    origin, the first leg arrived (not cancelled or diverted) and the second
    departed. Scheduled turn: the second leg's scheduled departure minus the
    first's scheduled arrival; actual turn: departure time minus arrival
    time, both as minutes after midnight; turns crossing midnight (negative)
    are left out. ``tight_turns`` counts scheduled turns under
    ``tight_minutes``; ``late_out_after_late_in`` counts turns where a late
    arrival (15 or more minutes) was followed by a late departure.
    """
    day = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]
    rows = distinct_tail_rows(flights, day)
    w = Window.partitionBy(*day).orderBy(*[F.col(c).asc_nulls_first() for c in TURN_ORDER])
    prev = {c: F.lag(c).over(w) for c in ["DESTINATION_AIRPORT", "SCHEDULED_ARRIVAL", "ARRIVAL_TIME",
                                          "ARRIVAL_DELAY", "CANCELLED", "DIVERTED", "AIRLINE"]}
    legs = rows.select("AIRLINE", "ORIGIN_AIRPORT", "SCHEDULED_DEPARTURE", "DEPARTURE_TIME",
                       "DEPARTURE_DELAY", "CANCELLED",
                       *[v.alias(f"_prev_{k}") for k, v in prev.items()])
    turns = legs.where((F.col("_prev_DESTINATION_AIRPORT") == F.col("ORIGIN_AIRPORT"))
                       & (F.col("_prev_CANCELLED") == 0) & (F.col("_prev_DIVERTED") == 0)
                       & (F.col("CANCELLED") == 0))
    sched = hhmm_to_minutes("SCHEDULED_DEPARTURE") - hhmm_to_minutes("_prev_SCHEDULED_ARRIVAL")
    actual = hhmm_to_minutes("DEPARTURE_TIME") - hhmm_to_minutes("_prev_ARRIVAL_TIME")
    turns = (turns.withColumn("_sched", sched).withColumn("_actual", actual)
             .where((F.col("_sched") >= 0) & (F.col("_actual") >= 0)))
    return (turns.groupBy(F.col("ORIGIN_AIRPORT").alias("airport"), "AIRLINE")
            .agg(F.count(F.lit(1)).alias("turns"),
                 F.avg("_sched").alias("avg_scheduled_turn"),
                 F.avg("_actual").alias("avg_actual_turn"),
                 F.count_if(F.col("_sched") < tight_minutes).alias("tight_turns"),
                 F.count_if((F.col("_prev_ARRIVAL_DELAY") >= 15) & (F.col("DEPARTURE_DELAY") >= 15))
                 .alias("late_out_after_late_in")))


PROPAGATION_ORDER = ["SCHEDULED_DEPARTURE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
                     "ARRIVAL_DELAY", "DEPARTURE_DELAY"]


def delay_root_airports(flights: DataFrame) -> DataFrame:
    """Late-aircraft minutes by the airport where each chain of late legs began.

    A leg with late-aircraft minutes inherits from the leg before it if the
    aircraft came in on that leg. Going along an aircraft's day, the latest leg
    that inherits from none is the root of those that follow.
    """
    legs = distinct_tail_rows(flights, ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"])
    day = Window.partitionBy("TAIL_NUMBER", "YEAR", "MONTH", "DAY").orderBy(
        "SCHEDULED_DEPARTURE", "FLIGHT_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "LATE_AIRCRAFT_DELAY")
    late = F.coalesce(F.col("LATE_AIRCRAFT_DELAY") > 0, F.lit(False))
    inherits = late & F.coalesce(F.col("ORIGIN_AIRPORT") == F.lag("DESTINATION_AIRPORT").over(day), F.lit(False))
    own_root = F.when(~F.col("_inherits"), F.struct("ORIGIN_AIRPORT"))
    root = F.last(own_root, ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (legs.withColumn("_inherits", inherits).withColumn("_root", root).where(late)
            .groupBy(F.col("_root.ORIGIN_AIRPORT").alias("root_airport"))
            .agg(F.count(F.lit(1)).alias("late_legs"), F.sum("LATE_AIRCRAFT_DELAY").alias("late_aircraft_minutes")))


def late_aircraft_propagation(flights: DataFrame) -> DataFrame:
    """How much arrival delay each leg passes on to the aircraft's next leg of the day.

    A leg hands over to the next one if that starts where it ended and both
    delays are known. The smaller of the two delays was passed on, and the rest
    of the arrival delay was absorbed on the ground. Early flights pass on nothing.
    """
    keys = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]
    day = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in PROPAGATION_ORDER])
    pairs = distinct_tail_rows(flights, keys).select(
        *keys, F.row_number().over(day).alias("leg"), F.col("DESTINATION_AIRPORT").alias("airport"),
        F.lead("ORIGIN_AIRPORT").over(day).alias("_next_origin"), F.col("ARRIVAL_DELAY").alias("arrival_delay"),
        F.lead("DEPARTURE_DELAY").over(day).alias("next_departure_delay"))
    late = F.greatest("arrival_delay", F.lit(0))
    passed = F.greatest(F.least("arrival_delay", "next_departure_delay"), F.lit(0))
    return (pairs.where("airport = _next_origin AND arrival_delay IS NOT NULL AND next_departure_delay IS NOT NULL")
            .select(*keys, "leg", "airport", "arrival_delay", "next_departure_delay",
                    passed.alias("passed_minutes"), (late - passed).alias("absorbed_minutes")))


def run_late_aircraft_propagation(spark: SparkSession, folder: str) -> DataFrame:
    return late_aircraft_propagation(FlightTables(spark, folder).flights)


def run_turnaround_times(spark: SparkSession, folder: str) -> DataFrame:
    return turnaround_times(FlightTables(spark, folder).flights)


def run_delay_root_airports(spark: SparkSession, folder: str) -> DataFrame:
    return delay_root_airports(FlightTables(spark, folder).flights)


def run_aircraft_rotation_legs(spark: SparkSession, folder: str) -> DataFrame:
    return aircraft_rotation_legs(FlightTables(spark, folder).flights)


def run_aircraft_daily_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return aircraft_daily_utilization(FlightTables(spark, folder).flights)


def run_on_time_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return on_time_streaks(FlightTables(spark, folder).flights)


def run_tail_carrier_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return tail_carrier_conflicts(FlightTables(spark, folder).flights)


AIRCRAFT_DAILY_UTILIZATION_SQL = """
SELECT TAIL_NUMBER, YEAR, MONTH, DAY, count(*) AS legs,
       count(*) FILTER (WHERE CANCELLED = 0) AS flown_legs,
       CAST(coalesce(sum(AIR_TIME), 0) AS BIGINT) AS air_minutes,
       CAST(coalesce(sum(DISTANCE) FILTER (WHERE CANCELLED = 0), 0) AS BIGINT) AS miles
FROM (SELECT DISTINCT * FROM flights) WHERE TAIL_NUMBER IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

TAIL_CARRIER_CONFLICTS_SQL = """
WITH c AS (
  SELECT TAIL_NUMBER, AIRLINE, count(*) AS n FROM flights
  WHERE TAIL_NUMBER IS NOT NULL AND AIRLINE IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY TAIL_NUMBER ORDER BY n DESC, AIRLINE) AS rn,
         count(*) OVER (PARTITION BY TAIL_NUMBER) AS carriers,
         sum(n) OVER (PARTITION BY TAIL_NUMBER) AS flights
  FROM c
)
SELECT TAIL_NUMBER, carriers, CAST(flights AS BIGINT) AS flights, AIRLINE AS main_carrier
FROM r WHERE rn = 1 AND carriers > 1
"""

ON_TIME_STREAKS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights WHERE TAIL_NUMBER IS NOT NULL),
o AS (
  SELECT TAIL_NUMBER, (ARRIVAL_DELAY IS NOT NULL AND ARRIVAL_DELAY < 15) AS ok,
    sum(CASE WHEN ARRIVAL_DELAY IS NOT NULL AND ARRIVAL_DELAY < 15 THEN 0 ELSE 1 END) OVER (
      PARTITION BY TAIL_NUMBER
      ORDER BY YEAR NULLS FIRST, MONTH NULLS FIRST, DAY NULLS FIRST,
               SCHEDULED_DEPARTURE NULLS FIRST, FLIGHT_NUMBER NULLS FIRST,
               ORIGIN_AIRPORT NULLS FIRST, DESTINATION_AIRPORT NULLS FIRST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f
), r AS (SELECT TAIL_NUMBER, run, count(*) AS n, count(*) FILTER (WHERE ok) AS s FROM o GROUP BY 1, 2)
SELECT TAIL_NUMBER, CAST(sum(n) AS BIGINT) AS flights, CAST(max(s) AS BIGINT) AS longest_streak
FROM r GROUP BY 1
"""

TURNAROUND_TIMES_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights WHERE TAIL_NUMBER IS NOT NULL),
l AS (
  SELECT AIRLINE, ORIGIN_AIRPORT, SCHEDULED_DEPARTURE, DEPARTURE_TIME, DEPARTURE_DELAY, CANCELLED,
    lag(DESTINATION_AIRPORT) OVER w AS p_dest, lag(SCHEDULED_ARRIVAL) OVER w AS p_sched_arr,
    lag(ARRIVAL_TIME) OVER w AS p_arr, lag(ARRIVAL_DELAY) OVER w AS p_delay,
    lag(CANCELLED) OVER w AS p_cancelled, lag(DIVERTED) OVER w AS p_diverted
  FROM f
  WINDOW w AS (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY ORDER BY """ + ", ".join(
    f"{c} NULLS FIRST" for c in TURN_ORDER) + """)
), t AS (
  SELECT *,
    (SCHEDULED_DEPARTURE // 100) * 60 + SCHEDULED_DEPARTURE % 100
      - ((p_sched_arr // 100) * 60 + p_sched_arr % 100) AS sched,
    (DEPARTURE_TIME // 100) * 60 + DEPARTURE_TIME % 100 - ((p_arr // 100) * 60 + p_arr % 100) AS actual
  FROM l
  WHERE p_dest = ORIGIN_AIRPORT AND p_cancelled = 0 AND p_diverted = 0 AND CANCELLED = 0
)
SELECT ORIGIN_AIRPORT AS airport, AIRLINE, count(*) AS turns, avg(sched) AS avg_scheduled_turn,
       avg(actual) AS avg_actual_turn, count(*) FILTER (WHERE sched < 30) AS tight_turns,
       count(*) FILTER (WHERE p_delay >= 15 AND DEPARTURE_DELAY >= 15) AS late_out_after_late_in
FROM t WHERE sched >= 0 AND actual >= 0
GROUP BY 1, 2
"""

LATE_AIRCRAFT_PROPAGATION_SQL = """
WITH l AS (
  SELECT TAIL_NUMBER, YEAR, MONTH, DAY, CAST(row_number() OVER w AS INTEGER) AS leg, DESTINATION_AIRPORT AS airport,
         lead(ORIGIN_AIRPORT) OVER w AS next_origin, ARRIVAL_DELAY AS arrival_delay,
         lead(DEPARTURE_DELAY) OVER w AS next_departure_delay
  FROM (SELECT DISTINCT * FROM flights WHERE TAIL_NUMBER IS NOT NULL)
  WINDOW w AS (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY ORDER BY """ + ", ".join(
    f"{c} NULLS FIRST" for c in PROPAGATION_ORDER) + """)
)
SELECT TAIL_NUMBER, YEAR, MONTH, DAY, leg, airport, arrival_delay, next_departure_delay,
       greatest(0, least(arrival_delay, next_departure_delay)) AS passed_minutes,
       greatest(0, arrival_delay) - greatest(0, least(arrival_delay, next_departure_delay)) AS absorbed_minutes
FROM l WHERE airport = next_origin AND arrival_delay IS NOT NULL AND next_departure_delay IS NOT NULL
"""
