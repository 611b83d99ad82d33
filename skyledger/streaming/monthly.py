"""Report 1 kept current while flights arrive as a stream.

Flights stream in; the airline and airport tables are static and joined to
each micro-batch. The running counts live in the state store, so a restart
on the same checkpoint continues without double counting, and each batch
logs the rows whose counts changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skyledger.plans.core_reports import monthly_flight_counts
from skyledger.schema import FLIGHTS_SCHEMA
from skyledger.session import new_work_folder
from skyledger.sources.tables import FlightTables, read_table_stream
from skyledger.streaming.sinks import await_completion, read_latest, update_log

KEYS = ["AIRLINE", "Airport", "month"]
COUNTS_SCHEMA = T.StructType([
    T.StructField("AIRLINE", T.StringType()), T.StructField("Airport", T.StringType()),
    T.StructField("month", T.IntegerType()), T.StructField("number_of_flights", T.LongType()),
    T.StructField("_batch", T.LongType()),
])


def run_streaming_monthly_flights(spark: SparkSession, folder: str, work: str | None = None
                                  ) -> DataFrame:
    """Stream the flights of ``folder`` into the monthly report and return its current rows."""
    work = work or new_work_folder(spark, "streaming_monthly_flights")
    tables = FlightTables(spark, folder)
    stream = read_table_stream(spark, folder, "flights", FLIGHTS_SCHEMA)
    counts = monthly_flight_counts(stream, tables.airlines, tables.airports)
    await_completion(update_log(counts, f"{work}/report", f"{work}/checkpoint"))
    return read_latest(spark, f"{work}/report", KEYS, [*KEYS, "number_of_flights"], COUNTS_SCHEMA)
