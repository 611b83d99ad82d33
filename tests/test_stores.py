"""Stored-table jobs: partition-only replacement, in-place merge, appended ingest."""

import os

from pyspark.sql import functions as F

from skyledger.plans.ingest import (flight_csv_ingest, flights_upsert_from_files,
                                    ingest_delivered_lines, store_partitioned)
from skyledger.plans.refresh import run_flights_upsert_from_files
from skyledger.sources.tables import FlightTables
from tests.support import data_dir, spark_rows


def test_partitioned_store_replaces_only_written_partitions(spark, scratch_dir):
    flights = FlightTables(spark, data_dir("odd")).flights
    path = os.path.join(scratch_dir, "by_month")
    first = {(r.YEAR, r.MONTH): r.rows for r in store_partitioned(flights, path).collect()}
    expected = {(r.YEAR, r.MONTH): r["count"] for r in flights.groupBy("YEAR", "MONTH").count().collect()}
    assert first == expected
    march = flights.where((F.col("YEAR") == 2015) & (F.col("MONTH") == 3)).limit(5)
    second = store_partitioned(march, path).collect()
    assert [(r.YEAR, r.MONTH, r.rows) for r in second] == [(2015, 3, 5)]
    stored = spark.read.parquet(path)
    others = flights.where(~((F.col("YEAR") == 2015) & (F.col("MONTH") == 3)))
    assert stored.where(~((F.col("YEAR") == 2015) & (F.col("MONTH") == 3))).count() == others.count()
    assert stored.where((F.col("YEAR") == 2015) & (F.col("MONTH") == 3)).count() == 5


def test_merge_in_place_is_idempotent(spark, scratch_dir):
    t = FlightTables(spark, data_dir("odd"))
    expected = spark_rows(flights_upsert_from_files(t.flights, t.flight_files))
    for _ in range(2):
        assert spark_rows(run_flights_upsert_from_files(spark, data_dir("odd"), scratch_dir)) == expected


def test_ingest_appends_good_rows_and_quarantines_bad(spark, scratch_dir):
    t = FlightTables(spark, data_dir("odd"))
    flights_path = os.path.join(scratch_dir, "flights")
    quarantine_path = os.path.join(scratch_dir, "quarantine")
    ingest_delivered_lines(t.flight_files, flights_path, quarantine_path)
    good = spark.read.parquet(flights_path)
    bad = spark.read.parquet(quarantine_path)
    non_header = t.flight_files.where(F.col("LINE_NO") != 1).count()
    assert good.count() + bad.count() == non_header
    assert spark_rows(good) == spark_rows(flight_csv_ingest(t.flight_files).drop("FILE_NAME", "LINE_NO"))
    assert bad.where(F.col("reason").isNull()).count() == 0
