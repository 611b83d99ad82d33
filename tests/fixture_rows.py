"""A small star schema built by the tests (made up for the test).

Rows exercise the reports' edge cases: two codes sharing a name, an unknown
airline and unknown airports, null route ends, a self-loop, early and
cancelled flights, and the one row shape the delay test rejects.
"""

from pyspark.sql import types as T

AIRLINES = [("A1", "Alder Air"), ("B1", "Birch Air"), ("B2", "Birch Air"),
            ("C1", "Cedar Air"), ("D1", "Dogwood Air"), ("E1", "Elm Air")]
AIRPORTS = [("AAA", "Amber Field"), ("BBB", "Brook Field"), ("CCC", "Cliff Field"),
            ("DDD", "Dune Field"), ("EEE", "Ember Field")]
FLIGHT_FIELDS = ["YEAR", "MONTH", "AIRLINE", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT",
                 "CANCELLED", "CANCELLATION_REASON", "ARRIVAL_DELAY", "DEPARTURE_DELAY",
                 "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY",
                 "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY"]
N = None
FLIGHTS = [
    (2015, 1, "A1", "AAA", "BBB", 0, N, 0, 0, N, N, N, N, N),
    (2015, 1, "A1", "AAA", "BBB", 1, "B", N, N, N, N, N, N, N),
    (2015, 1, "A1", "AAA", "CCC", 1, "B", N, N, N, N, N, N, N),
    (2015, 2, "A1", "BBB", "AAA", 0, N, -5, -3, N, N, N, N, N),
    (2015, 1, "B1", "AAA", "BBB", 0, N, 40, 35, 5, 0, 20, 15, 0),
    (2014, 1, "B2", "AAA", "DDD", 0, N, 0, 0, N, N, N, N, N),
    (2015, 3, "B1", "CCC", "AAA", 0, N, 0, 0, N, N, N, N, N),
    (2015, 3, "B2", "BBB", "CCC", 0, N, N, N, N, N, N, 0, N),
    (2015, 4, "C1", "BBB", "DDD", 0, N, 20, 10, N, N, N, N, N),
    (2015, 4, "D1", "EEE", "DDD", 1, "A", N, N, N, N, N, N, N),
    (2015, 10, "C1", "10001", "10002", 0, N, 7, 0, N, N, N, N, N),
    (2015, 5, "Z9", "BBB", "AAA", 1, "C", N, N, N, N, N, N, N),
    (2015, 6, "C1", "AAA", N, 0, N, 3, 3, N, N, N, N, N),
    (2015, 6, "C1", "BBB", N, 0, N, 3, 3, N, N, N, N, N),
    (2015, 6, "C1", N, "DDD", 0, N, 1, 1, N, N, N, N, N),
    (2015, 6, "C1", "DDD", "DDD", 0, N, 2, 2, N, N, N, N, N),
]
_INT = {"YEAR", "MONTH", "CANCELLED", "ARRIVAL_DELAY", "DEPARTURE_DELAY", "AIR_SYSTEM_DELAY",
        "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY"}
FLIGHT_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c in _INT else T.StringType(), True)
    for c in FLIGHT_FIELDS])


def frames(spark):
    airlines = spark.createDataFrame(AIRLINES, "IATA_CODE string, AIRLINE string")
    airports = spark.createDataFrame(AIRPORTS, "IATA_CODE string, AIRPORT string")
    flights = spark.createDataFrame(FLIGHTS, FLIGHT_SCHEMA)
    return flights, airlines, airports
