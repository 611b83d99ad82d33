"""Overdue arrivals: alerts raised and withdrawn while the stream runs. The events are made up for the tests."""

import datetime as dt
import os

from skyledger.schema import STATUS_SCHEMA
from skyledger.streaming.overdue import OVERDUE_ARRIVALS_SQL, run_overdue_arrivals
from tests.support import assert_matches_sql, data_dir

START = dt.datetime(2015, 3, 1)


def test_alerts_come_and_go_over_restarts(spark, scratch_dir):
    feed, work, sent = os.path.join(scratch_dir, "flight_status.parquet"), os.path.join(scratch_dir, "work"), []

    def deliver(*events):
        rows = []
        for number, status, hour in events:
            sent.append(number)
            time = START + dt.timedelta(hours=hour)
            rows.append((len(sent), START.date(), "AA", number, "JFK", "LAX", status, time, time, None, None, None, None, "ops"))
        spark.createDataFrame(rows, STATUS_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        return {r.FLIGHT_NUMBER: (r.departed_time - START).total_seconds() / 3600
                for r in run_overdue_arrivals(spark, scratch_dir, work).collect()}

    assert deliver((1, "DEPARTED", 1), (2, " departed", 2), (3, "DEPARTED", 3), (3, "Arrived", 5), (9, "DELAYED", 13)) == {}
    # The feed reaches 14:30: flights 1 and 2 are overdue. An arrival after exactly twelve hours is in time.
    assert deliver((9, "DELAYED", 14.5)) == {1: 1, 2: 2}
    assert deliver((1, "ARRIVED", 13)) == {2: 2}
    # A later departure starts the wait anew, and a very late message still counts.
    assert deliver((2, "DEPARTED", 10), (4, "DEPARTED", 0)) == {4: 0}
    assert deliver((9, "DELAYED", 40), (4, "DIVERTED", 12.5)) == {2: 10, 4: 0}
    assert deliver((3, "DEPARTED", 4)) == {2: 10, 4: 0}


def test_alerts_are_exact_to_the_microsecond_and_logged_once(spark, scratch_dir):
    feed, work = os.path.join(scratch_dir, "flight_status.parquet"), os.path.join(scratch_dir, "work")

    def deliver(event_id, number, status, time):
        spark.createDataFrame([(event_id, START.date(), "AA", number, "JFK", "LAX", status, time, time, None, None, None, None, "ops")],
                              STATUS_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        return [r.FLIGHT_NUMBER for r in run_overdue_arrivals(spark, scratch_dir, work).collect()]

    end = START + dt.timedelta(hours=12)
    assert deliver(1, 1, "DEPARTED", START) == deliver(2, 2, "DELAYED", end) == []
    assert deliver(3, 2, "DELAYED", end + dt.timedelta(microseconds=1)) == [1]
    # A message sent again changes no alert, so it adds no entry.
    assert deliver(1, 1, "DEPARTED", START) == [1]
    assert spark.read.parquet(f"{work}/alerts").count() == 1


def test_matches_the_whole_feed_at_once(spark):
    assert_matches_sql(run_overdue_arrivals(spark, data_dir("sf0.001")), OVERDUE_ARRIVALS_SQL, data_dir("sf0.001"))
