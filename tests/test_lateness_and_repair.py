from pyspark.sql import functions as F

from skyledger.plans.lateness import departure_delay_features
from skyledger.plans.repair import repair_events
from skyledger.schema import FLIGHTS_SCHEMA
from skyledger.sources.sinks import Target
from skyledger.sources.tables import FlightTables
from tests.support import data_dir


def test_a_very_early_flight_is_not_its_own_predecessor(spark):
    """Flights made up for the test; the first left 70 minutes early."""
    def flight(number, due, delay):
        row = dict(YEAR=2015, MONTH=5, DAY=1, AIRLINE="AA", FLIGHT_NUMBER=number, TAIL_NUMBER="N1",
                   ORIGIN_AIRPORT="ABC", SCHEDULED_DEPARTURE=due, DEPARTURE_DELAY=delay)
        return tuple(row.get(c) for c in FLIGHTS_SCHEMA.names)

    rows = [flight(1, 1200, -70), flight(2, 900, 5), flight(3, 1300, None), flight(4, 1550, 0)]
    found = {r.FLIGHT_NUMBER: tuple(r)[-3:] for r in
             departure_delay_features(spark.createDataFrame(rows, FLIGHTS_SCHEMA)).collect()}
    assert found == {1: (1, 5.0, 5), 2: (0, None, None), 3: (2, -32.5, -70), 4: (2, -32.5, -70)}


def test_repaired_events_match_flights_and_none_is_lost(spark, scratch_dir):
    t, target = FlightTables(spark, data_dir("sf0.01")), Target(location=scratch_dir)
    movements = t.table("flight_movements")
    repairs = repair_events(movements, t.flights, target)
    assert repairs.count() > 0
    put_right, lost = target.read(spark, "repaired_movements"), target.read(spark, "unmatched_movements")
    key = ["AIRLINE", "FLIGHT_NUMBER", "FLIGHT_DATE", "ORIGIN_AIRPORT"]
    flights = t.flights.withColumn("FLIGHT_DATE", F.make_date("YEAR", "MONTH", "DAY")).select(*key)
    assert put_right.join(flights, key, "left_anti").count() == 0
    before = movements.dropDuplicates(["EVENT_ID"]).join(flights, key, "left_anti")
    assert put_right.count() + lost.count() == before.count()
    assert put_right.columns == lost.columns == movements.columns
