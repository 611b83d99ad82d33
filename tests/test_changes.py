"""Changes that a delivery makes, and the match of flights with their events."""
from skyledger.plans.changes import  is_merged
from skyledger.plans.status_feed import STATUS_FLIGHT_RECONCILIATION_SQL, run_status_flight_reconciliation
from skyledger.schema import FLIGHT_COLUMN_NAMES, FLIGHTS_SCHEMA
from tests.support import assert_matches_sql, data_dir


def test_an_updated_copy_is_proved_by_digests(spark):
    def flights(*rows):
        # Made-up flights: number, minutes of system delay, minutes of security delay.
        wanted = [{"YEAR": 2015, "FLIGHT_NUMBER": n, "AIR_SYSTEM_DELAY": a, "SECURITY_DELAY": b} for n, a, b in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in FLIGHT_COLUMN_NAMES) for r in wanted], FLIGHTS_SCHEMA)

    before, winners = flights((1, 5, None), (1, 5, None), (2, 3, 4)), flights((2, 9, None))
    assert is_merged(flights((2, 9, None), (1, 5, None), (1, 5, None)), before, winners)
    assert not is_merged(flights((2, 9, None), (1, 5, None)), before, winners)
    assert not is_merged(flights((2, None, 9), (1, 5, None), (1, 5, None)), before, winners)
    assert not is_merged(before, before, winners)


def test_wide_rows_are_dealt_out_before_repeats_are_dropped(spark, capsys):
    run_status_flight_reconciliation(spark, data_dir("sf0.001")).explain()
    above_flights = capsys.readouterr().out.split("FileScan")[0].splitlines()[::-1]
    assert "Exchange" in next(line for line in above_flights if "Exchange" in line or "Aggregate" in line)


def test_every_flight_of_either_side_is_matched(spark):
    for scale in ("sf0.001", "odd"):
        assert_matches_sql(run_status_flight_reconciliation(spark, data_dir(scale)),
                           STATUS_FLIGHT_RECONCILIATION_SQL, data_dir(scale))
