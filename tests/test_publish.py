"""The CSV-to-tables job: nine tables, reruns replace them, flat sinks get JSON lists."""

import os

from skyledger.plans.publish import run_pipeline
from skyledger.sources.sinks import Target
from tests.fixture_rows import frames


def _write_inputs(spark, folder):
    flights, airlines, airports = frames(spark)
    paths = {}
    for name, df, files in [("airlines", airlines, 1), ("airports", airports, 1),
                            ("flights", flights, 3)]:
        path = os.path.join(folder, name)
        df.repartition(files).write.option("header", True).csv(path)
        paths[name] = path
    return paths


def test_nine_tables_and_rerun(spark, scratch_dir):
    paths = _write_inputs(spark, os.path.join(scratch_dir, "in"))
    target = Target(format="parquet", location=os.path.join(scratch_dir, "out"))
    first = {r.table_name: r.row_count for r in
             run_pipeline(spark, paths["airlines"], paths["airports"], paths["flights"], target)
             .collect()}
    assert first == {"airlines": 6, "airports": 5, "flights": 16, "Total_Flights_Monthly": 10,
                     "On_time_airline_percentage": 2, "Airlines_largest_number_delays": 4,
                     "Cancellation_reasons": 3, "Delay_reasons": 5,
                     "Airline_most_unique_routes": 9}
    again = {r.table_name: r.row_count for r in
             run_pipeline(spark, paths["airlines"], paths["airports"], paths["flights"], target)
             .collect()}
    assert again == first
    codes = {r.ORIGIN_AIRPORT for r in target.read(spark, "flights").collect()}
    assert "10001" in codes


def test_flat_sink_gets_json_lists(spark, scratch_dir):
    paths = _write_inputs(spark, os.path.join(scratch_dir, "in"))
    target = Target(format="csv", location=os.path.join(scratch_dir, "csv_out"))
    run_pipeline(spark, paths["airlines"], paths["airports"], paths["flights"], target).collect()
    rows = {r.AIRPORT: r.Delay_reasons for r in target.read(spark, "Delay_reasons").collect()}
    assert rows["Ember Field"] == "[]"
    assert rows["Brook Field"] == '["ARRIVAL_DELAY","DEPARTURE_DELAY"]'
