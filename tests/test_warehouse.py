"""Targets addressed by table name, and the comparison of copies."""

import json
import os

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from skyledger.operators.compare import changed_rows
from skyledger.plans.warehouse import compare_copy, run_warehouse_table_copy
from skyledger.sources.sinks import Target
from skyledger.sources.tables import FlightTables
from tests import named_tables
from tests.support import data_dir, spark_rows


@pytest.fixture(scope="module")
def connector(spark):
    cloudpickle.register_pickle_by_value(named_tables)
    spark.dataSource.register(named_tables.NamedTables)
    return "named_tables"


def test_a_connector_gets_names_and_options_unchanged(spark, connector, scratch_dir):
    target = Target(connector, options={"vault": scratch_dir, "Warehouse": "Ops WH", "schema_name": "raw"})
    folder = data_dir("odd")
    expected = {(name, df.count(), df.count(), 0) for name, df in
                [("carriers", FlightTables(spark, folder).airlines), ("airports", FlightTables(spark, folder).airports),
                 ("raw_flights", FlightTables(spark, folder).flights)]}
    for _ in range(2):
        found = run_warehouse_table_copy(spark, folder, target, airlines="carriers", flights="raw_flights")
        assert {tuple(r) for r in found.collect()} == expected
    with open(os.path.join(scratch_dir, "raw_flights.json")) as about:
        options = {k.lower(): v for k, v in json.load(about)["options"].items()}
    assert options == {"vault": scratch_dir, "warehouse": "Ops WH", "schema_name": "raw", "dbtable": "raw_flights"}


def test_copy_in_the_catalog(spark):
    rows = run_warehouse_table_copy(spark, data_dir("odd")).collect()
    assert [r.table_name for r in rows] == ["airlines", "airports", "flights"]
    assert all(r.source_rows == r.stored_rows > 0 == r.differing_rows for r in rows)


def test_damaged_copies_are_found(spark):
    one = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a"), (3, "b ")], "i int, s string")
    two = spark.createDataFrame([("b", 3), ("a", 2), (None, 1)], "s string, i int")
    assert tuple(compare_copy(one, two, "t").first()) == ("t", 5, 3, 4)
    assert {tuple(r) for r in changed_rows(one, two).collect()} == {(1, None, 3, 1), (3, "b ", 1, 0), (3, "b", 0, 1)}
    assert tuple(compare_copy(one.limit(0), two.limit(0), "t").first()) == ("t", 0, 0, 0)


def test_csv_keeps_quotes_and_spaces(spark, scratch_dir):
    names = spark.createDataFrame([('a "b", c',), (" d\\",)], "name string")
    target = Target("csv", location=scratch_dir)
    target.write(names.select(F.col("name")), "names")
    assert spark_rows(target.read(spark, "names")) == spark_rows(names)
