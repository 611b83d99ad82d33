"""Journeys and delay chains against plain loops over the rows."""

from collections import Counter, defaultdict

import pytest

from skyledger.plans.aircraft import delay_root_airports
from skyledger.plans.journeys import (NEXT_FLIGHT_AFTER_CANCELLATION_SQL, earliest_arrival_from_hub,
                                      next_flight_after_cancellation)
from skyledger.sources.tables import FlightTables
from tests.support import assert_matches_sql, data_dir


def minutes(hhmm):
    return hhmm // 100 * 60 + hhmm % 100


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_earliest_arrival(spark, folder):
    flights = FlightTables(spark, folder).flights
    rows = flights.collect()
    starts = Counter(r.ORIGIN_AIRPORT for r in rows if r.ORIGIN_AIRPORT is not None)
    hub = min(starts, key=lambda code: (-starts[code], code))
    days = defaultdict(list)
    for r in rows:
        leaves, arrives = minutes(r.SCHEDULED_DEPARTURE), minutes(r.SCHEDULED_ARRIVAL)
        if not r.CANCELLED and not r.DIVERTED and r.ORIGIN_AIRPORT and r.DESTINATION_AIRPORT and arrives >= leaves:
            days[r.YEAR, r.MONTH, r.DAY].append((leaves, arrives, r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT))
    expected = {}
    for day, legs in days.items():
        best, changed = {hub: -45}, True
        while changed:
            changed = False
            for leaves, arrives, origin, destination in legs:
                if best.get(origin, 9999) + 45 <= leaves and arrives < best.get(destination, 9999):
                    best[destination], changed = arrives, True
        expected |= {(*day, airport): time for airport, time in best.items() if airport != hub}
    found = earliest_arrival_from_hub(flights).collect()
    assert {tuple(r[:4]): r[4] for r in found} == expected and len(found) == len(expected)


def test_journeys_of_several_flights(spark):
    legs = [("H", "A", 600, 700), ("H", "A", 630, 700), ("A", "B", 744, 800), ("A", "B", 745, 900), ("B", "C", 945, 1000),
            ("C", "H", 1100, 1200), ("H", "C", 2300, 2359), ("X", "Y", 100, 200), ("H", "D", 2300, 100)]
    rows = [(2015, 1, 1, o, d, leaves, arrives, 0, 0) for o, d, leaves, arrives in legs]
    flights = spark.createDataFrame(rows, "YEAR int, MONTH int, DAY int, ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, "
                                          "SCHEDULED_DEPARTURE int, SCHEDULED_ARRIVAL int, CANCELLED int, DIVERTED int")
    found = {r.airport: r.arrival_minutes for r in earliest_arrival_from_hub(flights).collect()}
    assert found == {"A": 420, "B": 540, "C": 600}
    assert earliest_arrival_from_hub(flights.limit(0)).count() == 0


def test_next_flight(spark, folder):
    assert_matches_sql(next_flight_after_cancellation(FlightTables(spark, folder).flights),
                       NEXT_FLIGHT_AFTER_CANCELLATION_SQL, folder)


def test_delay_roots(spark, folder):
    flights = FlightTables(spark, folder).flights
    days, expected = defaultdict(list), defaultdict(lambda: [0, 0])
    for r in flights.distinct().where("TAIL_NUMBER IS NOT NULL").collect():
        days[r.TAIL_NUMBER, r.YEAR, r.MONTH, r.DAY].append(r)

    def place(r):
        return [(v is not None, v if v is not None else 0 if i in (0, 1, 4) else "") for i, v in enumerate(
            (r.SCHEDULED_DEPARTURE, r.FLIGHT_NUMBER, r.ORIGIN_AIRPORT, r.DESTINATION_AIRPORT, r.LATE_AIRCRAFT_DELAY))]

    for legs in days.values():
        root = before = None
        for r in sorted(legs, key=place):
            late = (r.LATE_AIRCRAFT_DELAY or 0) > 0
            if not (late and before is not None and r.ORIGIN_AIRPORT == before.DESTINATION_AIRPORT is not None):
                root = r.ORIGIN_AIRPORT
            if late:
                expected[root][0] += 1
                expected[root][1] += r.LATE_AIRCRAFT_DELAY
            before = r
    assert {r[0]: list(r[1:]) for r in delay_root_airports(flights).collect()} == expected
