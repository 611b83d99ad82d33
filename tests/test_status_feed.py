"""Status-feed jobs, batch and streaming, against SQL; plus multi-batch and restart runs."""

import os

import pyarrow.parquet as pq
import pytest

from skyledger.plans import status_feed
from skyledger.streaming import status
from tests.support import assert_matches_sql, data_dir, spark_rows

CASES = [
    ("feed_latency_stats", status_feed.run_feed_latency_stats, status_feed.FEED_LATENCY_STATS_SQL),
    ("flight_event_sessions", status_feed.run_flight_event_sessions,
     status_feed.FLIGHT_EVENT_SESSIONS_SQL),
    ("status_event_dedup", status.run_status_event_dedup, status_feed.STATUS_EVENT_DEDUP_SQL),
    ("late_event_quarantine", status.run_late_event_quarantine,
     status_feed.LATE_EVENT_QUARANTINE_SQL),
    ("windowed_departure_delays", status.run_windowed_departure_delays,
     status_feed.WINDOWED_DEPARTURE_DELAYS_SQL),
    ("cancellation_alerts", status.run_cancellation_alerts, status_feed.CANCELLATION_ALERTS_SQL),
    ("flight_current_status", status.run_flight_current_status,
     status_feed.FLIGHT_CURRENT_STATUS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_status_query_matches_sql(spark, scale, name, run, sql):
    folder = data_dir(scale)
    assert_matches_sql(run(spark, folder), sql, folder, name)


def _split_feed(source_folder: str, target_folder: str, parts: int, only: range) -> None:
    """Write files ``only`` of the feed cut into ``parts`` deliveries in row order."""
    table = pq.read_table(os.path.join(source_folder, "flight_status.parquet"))
    feed = os.path.join(target_folder, "flight_status.parquet")
    os.makedirs(feed, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in only:
        pq.write_table(table.slice(i * step, step), os.path.join(feed, f"part-{i:03d}.parquet"))


@pytest.mark.parametrize("name,run,sql", [c for c in CASES if c[0] in
                                          {"status_event_dedup", "flight_current_status",
                                           "late_event_quarantine",
                                           "windowed_departure_delays"}],
                         ids=lambda x: x if isinstance(x, str) and " " not in x else "")
def test_status_stream_in_batches_and_restart(spark, scratch_dir, name, run, sql):
    source = data_dir("odd")
    feed_folder = os.path.join(scratch_dir, "feed")
    work = os.path.join(scratch_dir, "work")
    _split_feed(source, feed_folder, 4, range(0, 2))
    run(spark, feed_folder, work=work).count()
    _split_feed(source, feed_folder, 4, range(2, 4))
    resumed = run(spark, feed_folder, work=work)
    assert_matches_sql(resumed, sql, source, name)
    again = run(spark, feed_folder, work=work)
    assert spark_rows(again) == spark_rows(resumed)
