"""Overdue arrivals: flights that departed and were not heard of for twelve hours.

The stream keeps each flight's latest departure and its arrivals as aggregates.
Every micro-batch then looks at the flights it touched and at those still
waiting: an alert is raised once any event of the feed is more than twelve hours
past the departure. An arrival that comes in late, or a later departure,
withdraws it. Changes are logged, and the alerts in force are the newest entry
of each flight. No event is too late to count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.status import normalized_status
from skyledger.schema import STATUS_FLIGHT_KEY
from skyledger.session import new_work_folder
from skyledger.streaming.sinks import BATCH_COLUMN, await_completion, read_latest
from skyledger.streaming.status import status_stream

WAIT = dt.timedelta(hours=12)

ALERT_COLUMNS = [*STATUS_FLIGHT_KEY, "departed_time"]
LOG_SCHEMA = T.StructType([
    T.StructField("AIRLINE", T.StringType()), T.StructField("FLIGHT_NUMBER", T.IntegerType()),
    T.StructField("FLIGHT_DATE", T.DateType()), T.StructField("ORIGIN_AIRPORT", T.StringType()),
    T.StructField("departed_time", T.TimestampType()), T.StructField("overdue", T.BooleanType()),
    T.StructField(BATCH_COLUMN, T.LongType())])


def unanswered_departures(stream: DataFrame) -> DataFrame:
    """Each flight with its latest departure, null if an arrival followed in time, and its newest event time."""
    status, departed = normalized_status(), F.col("_departed")
    flights = stream.groupBy(*STATUS_FLIGHT_KEY).agg(
        F.max(F.when(status == "DEPARTED", F.col("EVENT_TIME"))).alias("_departed"),
        F.collect_set(F.when(status.isin("ARRIVED", "DIVERTED"), F.col("EVENT_TIME"))).alias("_arrivals"),
        F.max("EVENT_TIME").alias("newest"))
    answered = F.exists("_arrivals", lambda t: t.between(departed, departed + WAIT))
    return flights.select(*STATUS_FLIGHT_KEY, F.when(~answered, departed).alias("departed_time"), "newest")


def alert_changes(touched: DataFrame, waiting: DataFrame, alerts: DataFrame, clock: DataFrame
                  ) -> tuple[DataFrame, DataFrame]:
    """The alerts to raise, move or withdraw at the time of ``clock``, and the flights that go on waiting.

    ``alerts`` is the log so far. What is known of a flight is brought together
    by grouping, which treats null as equal to null.
    """
    state, alert = "struct<touched:boolean,departed:timestamp>", f"struct<{BATCH_COLUMN}:bigint,departed:timestamp>"

    def known(flights: DataFrame, is_touched: bool) -> DataFrame:
        return flights.select(*STATUS_FLIGHT_KEY, F.struct(F.lit(is_touched), "departed_time").cast(state).alias("state"),
                              F.lit(None).cast(alert).alias("alert"))

    logged = alerts.select(*STATUS_FLIGHT_KEY, F.lit(None).cast(state).alias("state"), F.struct(
        BATCH_COLUMN, F.when(F.col("overdue"), F.col("departed_time"))).cast(alert).alias("alert"))
    flights = (known(touched, True).unionByName(known(waiting, False)).unionByName(logged)
               .groupBy(*STATUS_FLIGHT_KEY).agg(F.max("state").alias("state"), F.max("alert").alias("alert"))
               .where("state IS NOT NULL").crossJoin(F.broadcast(clock)))
    departed, reported = F.col("state.departed"), F.col("alert.departed")
    due = departed + WAIT < F.col("clock")
    overdue = F.when(due, departed)
    changes = flights.where(~overdue.eqNullSafe(reported)).select(
        *STATUS_FLIGHT_KEY, F.coalesce(overdue, reported).alias("departed_time"), overdue.isNotNull().alias("overdue"))
    return changes, flights.where(~due).select(*STATUS_FLIGHT_KEY, departed.alias("departed_time"))


def alert_writer(work: str) -> Callable[[DataFrame, int], None]:
    """Logs the changed alerts of each micro-batch under ``work``; a batch that runs again replaces its own entries."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def stored(table: DataFrame, name: str) -> DataFrame:
            folder = f"{work}/{name}/{BATCH_COLUMN}={batch_id}"
            table.write.mode("overwrite").parquet(folder)
            return spark.read.schema(table.schema).parquet(folder)

        def before(name: str, like: DataFrame) -> DataFrame:
            if not batch_id:
                return like.limit(0)
            return spark.read.schema(like.schema).parquet(f"{work}/{name}/{BATCH_COLUMN}={batch_id - 1}")

        touched = stored(batch, "touched")
        newest = touched.select(F.col("newest").alias("clock"))
        clock = stored(newest.unionByName(before("clock", newest)).agg(F.max("clock").alias("clock")), "clock")
        alerts = (spark.read.schema(LOG_SCHEMA).option("basePath", f"{work}/alerts")
                  .parquet(f"{work}/alerts/{BATCH_COLUMN}=*").where(F.col(BATCH_COLUMN) < batch_id)
                  if batch_id else spark.createDataFrame([], LOG_SCHEMA))
        changes, waiting = alert_changes(touched, before("waiting", touched.select(*ALERT_COLUMNS)), alerts, clock)
        stored(waiting, "waiting")
        stored(changes.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")), "alerts")

    return write_batch


def alerts_in_force(spark: SparkSession, log: str) -> DataFrame:
    """The flights that are overdue by the newest entry of the log."""
    latest = read_latest(spark, log, STATUS_FLIGHT_KEY, [*ALERT_COLUMNS, "overdue"], LOG_SCHEMA)
    return latest.where("overdue").select(*ALERT_COLUMNS)


def run_overdue_arrivals(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Watch the status feed of ``folder`` and return the flights that are overdue at its end.

    A run on the same ``work`` folder goes on where the last one stopped.
    """
    work = work or new_work_folder(spark, "overdue_arrivals")
    await_completion(unanswered_departures(status_stream(spark, folder)).writeStream.outputMode("update")
                     .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(alert_writer(work))
                     .trigger(availableNow=True).start())
    return alerts_in_force(spark, f"{work}/alerts")


# The same flights from the whole feed at once.
OVERDUE_ARRIVALS_SQL = """
WITH events AS (
    SELECT DISTINCT AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT, upper(trim(STATUS)) AS status, EVENT_TIME
    FROM flight_status),
departed AS (
    SELECT AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT, max(EVENT_TIME) AS departed_time
    FROM events WHERE status = 'DEPARTED' GROUP BY ALL)
SELECT d.* FROM departed d
WHERE (SELECT max(EVENT_TIME) FROM flight_status) > d.departed_time + INTERVAL 12 HOUR
  AND NOT EXISTS (
    SELECT 1 FROM events e
    WHERE e.status IN ('ARRIVED', 'DIVERTED') AND e.AIRLINE = d.AIRLINE AND e.FLIGHT_NUMBER = d.FLIGHT_NUMBER
      AND e.FLIGHT_DATE = d.FLIGHT_DATE AND e.ORIGIN_AIRPORT = d.ORIGIN_AIRPORT
      AND e.EVENT_TIME BETWEEN d.departed_time AND d.departed_time + INTERVAL 12 HOUR)
"""
