"""Batch views of the flight-status feed: delivery latency, event sessions and the match with flights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import flight_date
from skyledger.functions.status import LATE_AFTER_SECONDS, latency_micros, normalized_status
from skyledger.operators.percentiles import bucketed_nearest_rank
from skyledger.schema import STATUS_FLIGHT_KEY
from skyledger.sources.tables import FlightTables

# Silence longer than this many seconds between two events of a flight ends a session.
SESSION_GAP_SECONDS = 6 * 60 * 60


def feed_latency_stats(status: DataFrame) -> DataFrame:
    """Per feed: distinct events, nearest-rank p50 and p99 latency, maximum and late count.

    A feed holds a third of the events, so the exact percentiles use the
    two-pass bucketed method over microsecond latencies (one-second buckets).
    """
    events = status.dropDuplicates(["EVENT_ID"]).select("FEED", latency_micros().alias("_lat"))
    pct = bucketed_nearest_rank(events, ["FEED"], "_lat", {"p50": 0.5, "p99": 0.99},
                                bucket_width=1_000_000)
    totals = (events.groupBy("FEED")
              .agg(F.count(F.lit(1)).alias("events"), F.max("_lat").alias("_max"),
                   F.count_if(F.col("_lat") > LATE_AFTER_SECONDS * 1_000_000)
                   .alias("late_events")))
    micros = F.lit(1_000_000.0)
    return (totals.join(pct.drop("n"), "FEED", "left")
            .select("FEED", "events", (F.col("p50") / micros).alias("p50"),
                    (F.col("p99") / micros).alias("p99"), (F.col("_max") / micros).alias("max_latency"),
                    "late_events"))


def flight_event_sessions(status: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each flight's distinct events split into sessions at gaps over ``gap_seconds``.

    A flight has a handful of events, so the window per flight is small; the
    session id is the running count of gaps.
    """
    events = status.dropDuplicates(["EVENT_ID"]).withColumn("_status", normalized_status())
    order = Window.partitionBy(*STATUS_FLIGHT_KEY).orderBy("EVENT_TIME", "EVENT_ID")
    gap = (F.unix_micros(F.col("EVENT_TIME"))
           - F.unix_micros(F.lag("EVENT_TIME").over(order))) > F.lit(gap_seconds * 1_000_000)
    marked = events.withColumn("_new", F.coalesce(gap, F.lit(True)).cast("int"))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sessions = marked.withColumn("_session", F.sum("_new").over(running))
    first = F.min(F.struct("EVENT_TIME", "EVENT_ID", "_status"))
    last = F.max(F.struct("EVENT_TIME", "EVENT_ID", "_status"))
    agg = (sessions.groupBy(*STATUS_FLIGHT_KEY, "_session")
           .agg(first.alias("_first"), last.alias("_last"), F.count(F.lit(1)).alias("events")))
    return agg.select(*STATUS_FLIGHT_KEY, F.col("_first.EVENT_TIME").alias("session_start"),
                      F.col("_last.EVENT_TIME").alias("session_end"), "events",
                      F.col("_first._status").alias("first_status"),
                      F.col("_last._status").alias("last_status"))


def status_flight_reconciliation(flights: DataFrame, *feeds: DataFrame) -> DataFrame:
    """Every flight of the flights table or the status feeds, with its rows and events on either side.

    Both sides are counted first and then added up by flight. Grouping treats
    null as equal to null, so no flight is lost for a missing part of its key.
    Wide rows are dealt out by flight before repeats are dropped, so that no
    task gathers all distinct rows of a large file in memory.
    """
    none = F.lit(0).cast("long")
    rows = (flights.withColumn("FLIGHT_DATE", flight_date()).repartition(*STATUS_FLIGHT_KEY).distinct()
            .groupBy(*STATUS_FLIGHT_KEY)
            .agg(F.count(F.lit(1)).alias("flights")).withColumn("events", none))
    events = reduce(DataFrame.unionByName, [f.select(*STATUS_FLIGHT_KEY, "EVENT_ID") for f in feeds])
    seen = (events.distinct().groupBy(*STATUS_FLIGHT_KEY).agg(F.count("EVENT_ID").alias("events"))
            .withColumn("flights", none))
    both = rows.unionByName(seen).groupBy(*STATUS_FLIGHT_KEY).agg(
        F.sum("flights").alias("flights"), F.sum("events").alias("events"))
    return both.withColumn("match", F.when(F.col("events") == 0, "flight_only")
                           .when(F.col("flights") == 0, "events_only").otherwise("both"))


def run_status_flight_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return status_flight_reconciliation(t.flights, t.flight_status, t.table("flight_movements"))


def delay_notice_accuracy(status: DataFrame) -> DataFrame:
    """Per carrier and whole hours of notice, how far announced delays were from the actual ones.

    A flight's outcome is its last departure event. Notices that came at or
    after it, and flights without a known departure delay, are left out. The
    error is positive where the announced delay was too small.
    """
    events = (status.where(normalized_status().isin("DELAYED", "DEPARTED")).dropDuplicates(["EVENT_ID"])
              .select(*STATUS_FLIGHT_KEY, normalized_status().alias("_status"), "EVENT_ID",
                      F.unix_micros("EVENT_TIME").alias("_time"), "DELAY_MINUTES"))
    outcome = (events.where("_status = 'DEPARTED'").groupBy(*STATUS_FLIGHT_KEY)
               .agg(F.max(F.struct("_time", "EVENT_ID", F.col("DELAY_MINUTES").alias("delay"))).alias("_outcome")))
    notices = events.where("_status = 'DELAYED' AND DELAY_MINUTES IS NOT NULL")
    error = F.col("_outcome.delay") - F.col("DELAY_MINUTES")
    hours = F.floor((F.col("_outcome._time") - F.col("_time")) / (3600 * 1_000_000))
    return (notices.join(outcome, STATUS_FLIGHT_KEY)
            .where("_time < _outcome._time AND _outcome.delay IS NOT NULL")
            .groupBy("AIRLINE", hours.alias("notice_hours"))
            .agg(F.count(F.lit(1)).alias("notices"), F.avg(error).alias("mean_error"),
                 F.avg(F.abs(error)).alias("mean_absolute_error")))


def run_delay_notice_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return delay_notice_accuracy(FlightTables(spark, folder).flight_status)


def run_feed_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return feed_latency_stats(FlightTables(spark, folder).flight_status)


def run_flight_event_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return flight_event_sessions(FlightTables(spark, folder).flight_status)


_DISTINCT_EVENTS = "(SELECT DISTINCT ON (EVENT_ID) * FROM flight_status ORDER BY EVENT_ID)"

FEED_LATENCY_STATS_SQL = f"""
WITH e AS (
  SELECT FEED, epoch_us(RECEIVED_TIME) - epoch_us(EVENT_TIME) AS lat FROM {_DISTINCT_EVENTS}
), r AS (
  SELECT FEED, lat, row_number() OVER (PARTITION BY FEED ORDER BY lat) AS rn,
         count(*) OVER (PARTITION BY FEED) AS n FROM e
)
SELECT FEED, any_value(n) AS events,
       min(lat) FILTER (WHERE rn >= (n + 1) // 2) / 1000000.0 AS p50,
       min(lat) FILTER (WHERE rn >= (n * 99 + 99) // 100) / 1000000.0 AS p99,
       max(lat) / 1000000.0 AS max_latency,
       count(*) FILTER (WHERE lat > 7200000000) AS late_events
FROM r GROUP BY FEED
"""

FLIGHT_EVENT_SESSIONS_SQL = f"""
WITH e AS (SELECT *, upper(trim(STATUS)) AS st FROM {_DISTINCT_EVENTS}),
g AS (
  SELECT *, CASE WHEN lag(EVENT_TIME) OVER w IS NULL
                   OR epoch_us(EVENT_TIME) - epoch_us(lag(EVENT_TIME) OVER w) > 21600000000
                 THEN 1 ELSE 0 END AS new_session
  FROM e WINDOW w AS (PARTITION BY AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT
                      ORDER BY EVENT_TIME, EVENT_ID)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT
                                   ORDER BY EVENT_TIME, EVENT_ID
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT, min(EVENT_TIME) AS session_start,
       max(EVENT_TIME) AS session_end, count(*) AS events,
       arg_min(st, (EVENT_TIME, EVENT_ID)) AS first_status,
       arg_max(st, (EVENT_TIME, EVENT_ID)) AS last_status
FROM s GROUP BY AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT, sid
"""

STATUS_EVENT_DEDUP_SQL = f"SELECT * FROM {_DISTINCT_EVENTS}"

LATE_EVENT_QUARANTINE_SQL = f"""
SELECT *, CAST(floor((epoch_us(RECEIVED_TIME) - epoch_us(EVENT_TIME)) / 60000000) AS BIGINT)
         AS lateness_minutes
FROM {_DISTINCT_EVENTS}
WHERE epoch_us(RECEIVED_TIME) - epoch_us(EVENT_TIME) > 7200000000
"""

_TIMELY = f"""(SELECT *, upper(trim(STATUS)) AS st FROM {_DISTINCT_EVENTS}
  WHERE epoch_us(RECEIVED_TIME) - epoch_us(EVENT_TIME) <= 7200000000)"""

WINDOWED_DEPARTURE_DELAYS_SQL = f"""
SELECT ORIGIN_AIRPORT, time_bucket(INTERVAL 1 HOUR, EVENT_TIME) AS window_start,
       count(*) AS departures, avg(DELAY_MINUTES) AS avg_delay
FROM {_TIMELY} WHERE st = 'DEPARTED' GROUP BY 1, 2
"""

CANCELLATION_ALERTS_SQL = f"""
SELECT ORIGIN_AIRPORT, window_start, count(*) AS cancelled_flights FROM (
  SELECT DISTINCT AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT,
         time_bucket(INTERVAL 1 HOUR, EVENT_TIME) AS window_start
  FROM {_TIMELY} WHERE st = 'CANCELLED'
) GROUP BY 1, 2 HAVING count(*) >= 3
"""

FLIGHT_CURRENT_STATUS_SQL = f"""
SELECT AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT,
       arg_max(upper(trim(STATUS)), (EVENT_TIME, EVENT_ID)) AS status,
       max(EVENT_TIME) AS last_event_time,
       arg_max(DELAY_MINUTES, (EVENT_TIME, EVENT_ID)) FILTER (WHERE DELAY_MINUTES IS NOT NULL)
         AS last_delay_minutes,
       count(*) AS events
FROM {_DISTINCT_EVENTS}
GROUP BY AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT
"""

# Both sides of each flight, matched by a full join in which null equals null.
STATUS_FLIGHT_RECONCILIATION_SQL = """
WITH f AS (
    SELECT AIRLINE, FLIGHT_NUMBER, try_cast(format('{:04d}-{:02d}-{:02d}', YEAR, MONTH, DAY) AS DATE) AS FLIGHT_DATE,
        ORIGIN_AIRPORT, count(*) AS n
    FROM (SELECT DISTINCT * FROM flights) GROUP BY ALL),
feeds AS (
    SELECT AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT, EVENT_ID FROM flight_status
    UNION SELECT AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT, EVENT_ID FROM flight_movements),
e AS (SELECT AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT, count(*) AS n FROM feeds GROUP BY ALL)
SELECT coalesce(f.AIRLINE, e.AIRLINE) AS AIRLINE, coalesce(f.FLIGHT_NUMBER, e.FLIGHT_NUMBER) AS FLIGHT_NUMBER,
    coalesce(f.FLIGHT_DATE, e.FLIGHT_DATE) AS FLIGHT_DATE, coalesce(f.ORIGIN_AIRPORT, e.ORIGIN_AIRPORT) AS ORIGIN_AIRPORT,
    coalesce(f.n, 0) AS flights, coalesce(e.n, 0) AS events,
    CASE WHEN e.n IS NULL THEN 'flight_only' WHEN f.n IS NULL THEN 'events_only' ELSE 'both' END AS match
FROM f FULL JOIN e ON f.AIRLINE IS NOT DISTINCT FROM e.AIRLINE AND f.FLIGHT_NUMBER IS NOT DISTINCT FROM e.FLIGHT_NUMBER
    AND f.FLIGHT_DATE IS NOT DISTINCT FROM e.FLIGHT_DATE AND f.ORIGIN_AIRPORT IS NOT DISTINCT FROM e.ORIGIN_AIRPORT
"""

DELAY_NOTICE_ACCURACY_SQL = """
WITH e AS (
  SELECT DISTINCT ON (EVENT_ID) EVENT_ID, AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT, EVENT_TIME,
         DELAY_MINUTES, upper(trim(STATUS, ' ')) AS status
  FROM flight_status
), o AS (
  SELECT * FROM e WHERE status = 'DEPARTED' QUALIFY row_number() OVER (
    PARTITION BY AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT ORDER BY EVENT_TIME DESC, EVENT_ID DESC) = 1
)
SELECT n.AIRLINE, (epoch_us(o.EVENT_TIME) - epoch_us(n.EVENT_TIME)) // 3600000000 AS notice_hours, count(*) AS notices,
       avg(o.DELAY_MINUTES - n.DELAY_MINUTES) AS mean_error,
       avg(abs(o.DELAY_MINUTES - n.DELAY_MINUTES)) AS mean_absolute_error
FROM e n JOIN o USING (AIRLINE, FLIGHT_NUMBER, FLIGHT_DATE, ORIGIN_AIRPORT)
WHERE n.status = 'DELAYED' AND n.DELAY_MINUTES IS NOT NULL AND o.DELAY_MINUTES IS NOT NULL
  AND n.EVENT_TIME < o.EVENT_TIME
GROUP BY 1, 2
"""
