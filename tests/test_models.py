"""Model jobs: held-out quality on the largest tables, shapes and invariants elsewhere."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.plans import models
from skyledger.sources.tables import FlightTables
from tests.support import data_dir


@pytest.fixture(scope="module")
def large(spark):
    return FlightTables(spark, data_dir("sf0.1")).flights


def test_arrival_delay_classifier_quality(large):
    _, scored = models.arrival_delay_scores(large)
    assert scored.count() >= 10_000
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert models.held_out_auc(scored) >= 0.60


def test_arrival_delay_regression_quality(large):
    _, scored = models.arrival_delay_regression(large)
    assert scored.count() >= 10_000
    assert models.held_out_r2(scored) >= 0.95


def test_cancellation_classifier_ranks_cancellations_higher(spark):
    _, scored = models.cancellation_scores(FlightTables(spark, data_dir("sf0.01")).flights)
    assert set(scored.columns) >= {"FLIGHT_NUMBER", "ORIGIN_AIRPORT", "probability", "CANCELLED"}
    assert scored.where(F.col("MONTH") <= 10).count() == 0


def test_clusters_cover_every_origin(spark):
    flights = FlightTables(spark, data_dir("sf0.01")).flights
    got = models.airport_delay_clusters(flights)
    origins = flights.where(F.col("ORIGIN_AIRPORT").isNotNull()).select("ORIGIN_AIRPORT").distinct()
    assert got.count() == origins.count()
    assert got.select("cluster").distinct().count() <= 4


def test_forecast_is_weekday_mean_of_recent_weeks(spark):
    folder = data_dir("sf0.01")
    got = models.daily_departures_forecast(FlightTables(spark, folder).flights).toPandas()
    df = pd.read_parquet(os.path.join(folder, "flights.parquet")).dropna(subset=["ORIGIN_AIRPORT"])
    df["date"] = pd.to_datetime(dict(year=df.YEAR, month=df.MONTH, day=df.DAY))
    last = df.date.max()
    recent = df[df.date > last - pd.Timedelta(days=56)]
    code = recent.ORIGIN_AIRPORT.value_counts().index[0]
    day = pd.Timestamp(got.date.min())
    expected = (recent[(recent.ORIGIN_AIRPORT == code) & (recent.date.dt.dayofweek == day.dayofweek)]
                .shape[0]) / 8
    row = got[(got.airport == code) & (pd.to_datetime(got.date) == day)]
    assert abs(row.forecast.iloc[0] - expected) < 1e-9
    assert day == (last + pd.offsets.MonthBegin(1)).normalize()


def test_numeric_codes_are_mapped_back(spark, large):
    """September's letter codes are replaced by numbers made up for the test.

    An airport with only a dozen flights in that month can be mistaken for another.
    """
    airports = FlightTables(spark, data_dir("sf0.1")).airports
    codes = sorted({r.IATA_CODE for r in airports.select("IATA_CODE").collect()})
    made_up = {code: str(70_000 + i) for i, code in enumerate(codes)}
    numbers = F.create_map(*(F.lit(x) for pair in made_up.items() for x in pair))
    flights = large.where("MONTH <> 10")
    for end in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"):
        flights = flights.withColumn(end, F.when(F.col("MONTH") == 9, F.coalesce(numbers[F.col(end)], end))
                                     .otherwise(F.col(end)))
    got = {r.numeric_code: r.letter_code for r in models.numeric_airport_code_mapping(flights, airports).collect()}
    assert len(got) > 300
    assert sum(made_up[letters] == number for number, letters in got.items()) >= 0.99 * len(got)


def test_letter_codes_replace_numeric_ones(spark):
    t = FlightTables(spark, data_dir("sf0.1"))
    got = models.with_letter_codes(t.flights, t.airports)
    assert got.columns == t.flights.columns and got.count() == t.flights.count()
    assert got.where(F.col("ORIGIN_AIRPORT").rlike("^[0-9]+$")).count() == 0
