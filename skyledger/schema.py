"""Column names and types of the flight tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 columns of a flights row, in delivery order, with their types.
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("YEAR", "int"), ("MONTH", "int"), ("DAY", "int"), ("DAY_OF_WEEK", "int"),
    ("AIRLINE", "string"), ("FLIGHT_NUMBER", "int"), ("TAIL_NUMBER", "string"),
    ("ORIGIN_AIRPORT", "string"), ("DESTINATION_AIRPORT", "string"),
    ("SCHEDULED_DEPARTURE", "int"), ("DEPARTURE_TIME", "int"), ("DEPARTURE_DELAY", "int"),
    ("TAXI_OUT", "int"), ("WHEELS_OFF", "int"), ("SCHEDULED_TIME", "int"),
    ("ELAPSED_TIME", "int"), ("AIR_TIME", "int"), ("DISTANCE", "int"), ("WHEELS_ON", "int"),
    ("TAXI_IN", "int"), ("SCHEDULED_ARRIVAL", "int"), ("ARRIVAL_TIME", "int"),
    ("ARRIVAL_DELAY", "int"), ("DIVERTED", "int"), ("CANCELLED", "int"),
    ("CANCELLATION_REASON", "string"), ("AIR_SYSTEM_DELAY", "int"), ("SECURITY_DELAY", "int"),
    ("AIRLINE_DELAY", "int"), ("LATE_AIRCRAFT_DELAY", "int"), ("WEATHER_DELAY", "int"),
]
FLIGHT_COLUMN_NAMES: list[str] = [name for name, _ in FLIGHT_COLUMNS]
INTEGER_FLIGHT_COLUMNS: list[str] = [name for name, kind in FLIGHT_COLUMNS if kind == "int"]

FLIGHTS_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if kind == "int" else T.StringType(), True)
    for name, kind in FLIGHT_COLUMNS
])

# The seven delay columns in the order the delay reports list them.
SEVEN_DELAYS: list[str] = [
    "ARRIVAL_DELAY", "DEPARTURE_DELAY", "AIR_SYSTEM_DELAY", "SECURITY_DELAY",
    "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]

# The five cause columns that split an arrival delay of 15 minutes or more.
CAUSE_DELAYS: list[str] = [
    "AIR_SYSTEM_DELAY", "SECURITY_DELAY", "AIRLINE_DELAY", "LATE_AIRCRAFT_DELAY", "WEATHER_DELAY",
]

# Columns that identify one flight in the status feed.
STATUS_FLIGHT_KEY: list[str] = ["AIRLINE", "FLIGHT_NUMBER", "FLIGHT_DATE", "ORIGIN_AIRPORT"]

STATUS_SCHEMA = T.StructType([
    T.StructField("EVENT_ID", T.LongType(), True),
    T.StructField("FLIGHT_DATE", T.DateType(), True),
    T.StructField("AIRLINE", T.StringType(), True),
    T.StructField("FLIGHT_NUMBER", T.IntegerType(), True),
    T.StructField("ORIGIN_AIRPORT", T.StringType(), True),
    T.StructField("DESTINATION_AIRPORT", T.StringType(), True),
    T.StructField("STATUS", T.StringType(), True),
    T.StructField("EVENT_TIME", T.TimestampType(), True),
    T.StructField("RECEIVED_TIME", T.TimestampType(), True),
    T.StructField("DELAY_MINUTES", T.IntegerType(), True),
    T.StructField("CANCELLATION_REASON", T.StringType(), True),
    T.StructField("GATE", T.StringType(), True),
    T.StructField("REMARK", T.StringType(), True),
    T.StructField("FEED", T.StringType(), True),
])
STATUS_COLUMN_NAMES: list[str] = [f.name for f in STATUS_SCHEMA.fields]

FLIGHT_FILES_SCHEMA = T.StructType([
    T.StructField("FILE_NAME", T.StringType(), True),
    T.StructField("LINE_NO", T.IntegerType(), True),
    T.StructField("LINE", T.StringType(), True),
])
