"""Streaming jobs over the flight-status feed.

The feed re-sends whole messages, so rows sharing an EVENT_ID are one event.
Deduplication keeps every EVENT_ID seen in the state store and never drops an
event for arriving late or out of order. Window jobs place events in UTC
hours of EVENT_TIME; an event is late when it arrived more than two hours
after it happened, and late events go to the quarantine instead of the
windows. A two-hour watermark on EVENT_TIME closes windows and bounds their
state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.status import is_late, latency_micros, normalized_status
from skyledger.schema import STATUS_COLUMN_NAMES, STATUS_FLIGHT_KEY, STATUS_SCHEMA
from skyledger.session import new_work_folder
from skyledger.sources.tables import read_table_stream
from skyledger.streaming.sinks import append_to_files, await_completion, read_latest, update_log

WINDOW = "1 hour"


def status_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The flight_status table of ``folder`` as a stream."""
    return read_table_stream(spark, folder, "flight_status", STATUS_SCHEMA)


def deduplicated_events(stream: DataFrame) -> DataFrame:
    """Each EVENT_ID once, all columns unchanged; re-sent copies are dropped."""
    return stream.dropDuplicates(["EVENT_ID"])


def late_events(stream: DataFrame) -> DataFrame:
    """Distinct events received more than two hours after they happened, with the lateness."""
    late = deduplicated_events(stream).where(is_late())
    return late.select(*STATUS_COLUMN_NAMES,
                       F.floor(latency_micros() / F.lit(60_000_000)).cast("long")
                       .alias("lateness_minutes"))


def _timely(stream: DataFrame) -> DataFrame:
    """Events that are not late.

    An event's own two times decide, not a watermark: files can arrive in any
    order, and an on-time event in a later file still corrects its hour.
    """
    return stream.where(~is_late())


def departure_delay_windows(stream: DataFrame) -> DataFrame:
    """Per origin and UTC hour: distinct DEPARTED events and their mean delay."""
    departed = (_timely(stream).where(normalized_status() == "DEPARTED")
                .dropDuplicates(["EVENT_ID"]))
    agg = (departed.groupBy("ORIGIN_AIRPORT", F.window("EVENT_TIME", WINDOW).alias("w"))
           .agg(F.count(F.lit(1)).alias("departures"), F.avg("DELAY_MINUTES").alias("avg_delay")))
    return agg.select("ORIGIN_AIRPORT", F.col("w.start").alias("window_start"), "departures",
                      "avg_delay")


def cancellation_windows(stream: DataFrame) -> DataFrame:
    """Per origin and UTC hour: the number of distinct flights with a CANCELLED event."""
    cancelled = (_timely(stream).where(normalized_status() == "CANCELLED")
                 .withColumn("window_start", F.window("EVENT_TIME", WINDOW).start))
    flights = cancelled.dropDuplicates([*STATUS_FLIGHT_KEY, "window_start"])
    return (flights.groupBy("ORIGIN_AIRPORT", "window_start")
            .agg(F.count(F.lit(1)).alias("cancelled_flights")))


def current_status(stream: DataFrame) -> DataFrame:
    """One row per flight: the newest event's status, newest known delay and event count.

    Newest is the greatest (EVENT_TIME, EVENT_ID); as a max over structs it is
    order-independent, so an older event arriving later never wins.
    """
    events = deduplicated_events(stream).withColumn("_status", normalized_status())
    latest = F.max(F.struct("EVENT_TIME", "EVENT_ID", "_status"))
    latest_delay = F.max(F.when(F.col("DELAY_MINUTES").isNotNull(),
                                F.struct("EVENT_TIME", "EVENT_ID", "DELAY_MINUTES")))
    agg = (events.groupBy(*STATUS_FLIGHT_KEY)
           .agg(latest.alias("_latest"), latest_delay.alias("_delay"),
                F.count(F.lit(1)).alias("events")))
    return agg.select(*STATUS_FLIGHT_KEY, F.col("_latest._status").alias("status"),
                      F.col("_latest.EVENT_TIME").alias("last_event_time"),
                      F.col("_delay.DELAY_MINUTES").alias("last_delay_minutes"), "events")


CURRENT_STATUS_COLUMNS = [*STATUS_FLIGHT_KEY, "status", "last_event_time", "last_delay_minutes",
                          "events"]
CURRENT_STATUS_SCHEMA = T.StructType([
    T.StructField("AIRLINE", T.StringType()), T.StructField("FLIGHT_NUMBER", T.IntegerType()),
    T.StructField("FLIGHT_DATE", T.DateType()), T.StructField("ORIGIN_AIRPORT", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("last_event_time", T.TimestampType()),
    T.StructField("last_delay_minutes", T.IntegerType()), T.StructField("events", T.LongType()),
    T.StructField("_batch", T.LongType()),
])
DEPARTURE_WINDOW_SCHEMA = T.StructType([
    T.StructField("ORIGIN_AIRPORT", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("departures", T.LongType()), T.StructField("avg_delay", T.DoubleType()),
    T.StructField("_batch", T.LongType()),
])
CANCELLATION_WINDOW_SCHEMA = T.StructType([
    T.StructField("ORIGIN_AIRPORT", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("cancelled_flights", T.LongType()), T.StructField("_batch", T.LongType()),
])


def run_status_event_dedup(spark: SparkSession, folder: str, work: str | None = None
                           ) -> DataFrame:
    """Stream the feed into a deduplicated events table and return that table."""
    work = work or new_work_folder(spark, "status_event_dedup")
    query = append_to_files(deduplicated_events(status_stream(spark, folder)), f"{work}/events",
                            f"{work}/checkpoint")
    await_completion(query)
    return spark.read.schema(STATUS_SCHEMA).parquet(f"{work}/events")


def run_late_event_quarantine(spark: SparkSession, folder: str, work: str | None = None
                              ) -> DataFrame:
    """Stream late events into the quarantine table and return it."""
    work = work or new_work_folder(spark, "late_event_quarantine")
    query = append_to_files(late_events(status_stream(spark, folder)), f"{work}/quarantine",
                            f"{work}/checkpoint")
    await_completion(query)
    schema = T.StructType(STATUS_SCHEMA.fields + [T.StructField("lateness_minutes", T.LongType())])
    return spark.read.schema(schema).parquet(f"{work}/quarantine")


def run_flight_current_status(spark: SparkSession, folder: str, work: str | None = None
                              ) -> DataFrame:
    """Maintain the current-status table from the feed and return its current rows."""
    work = work or new_work_folder(spark, "flight_current_status")
    query = update_log(current_status(status_stream(spark, folder)), f"{work}/status",
                       f"{work}/checkpoint")
    await_completion(query)
    return read_latest(spark, f"{work}/status", STATUS_FLIGHT_KEY, CURRENT_STATUS_COLUMNS,
                       CURRENT_STATUS_SCHEMA)


def run_windowed_departure_delays(spark: SparkSession, folder: str, work: str | None = None
                                  ) -> DataFrame:
    """Hourly departures and mean departure delay per origin from the feed."""
    work = work or new_work_folder(spark, "windowed_departure_delays")
    query = update_log(departure_delay_windows(status_stream(spark, folder)), f"{work}/windows",
                       f"{work}/checkpoint")
    await_completion(query)
    return read_latest(spark, f"{work}/windows", ["ORIGIN_AIRPORT", "window_start"],
                       ["ORIGIN_AIRPORT", "window_start", "departures", "avg_delay"],
                       DEPARTURE_WINDOW_SCHEMA)


def run_cancellation_alerts(spark: SparkSession, folder: str, work: str | None = None,
                            min_cancelled: int = 3) -> DataFrame:
    """Origin-hours with at least ``min_cancelled`` cancelled flights, from the feed."""
    work = work or new_work_folder(spark, "cancellation_alerts")
    query = update_log(cancellation_windows(status_stream(spark, folder)), f"{work}/windows",
                       f"{work}/checkpoint")
    await_completion(query)
    counts = read_latest(spark, f"{work}/windows", ["ORIGIN_AIRPORT", "window_start"],
                         ["ORIGIN_AIRPORT", "window_start", "cancelled_flights"],
                         CANCELLATION_WINDOW_SCHEMA)
    return counts.where(F.col("cancelled_flights") >= min_cancelled)
