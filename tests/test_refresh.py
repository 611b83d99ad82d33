"""The daily refresh: each file once, all tables together, and repeatable after any failure."""

import pytest

from skyledger.plans import refresh as job
from skyledger.schema import FLIGHTS_SCHEMA
from skyledger.sources.tables import FlightTables
from skyledger.sources.versions import VersionedTables
from tests.support import data_dir, spark_rows


@pytest.fixture(scope="module")
def inputs(spark):
    return FlightTables(spark, data_dir("odd"))


def contents(tables):
    """All rows of all stored tables."""
    version = tables.current()
    return {name: spark_rows(tables.spark.read.parquet(*parts.values())) for name, parts in version.tables.items()}


def test_only_one_of_two_runs_stores_a_version(spark, inputs, scratch_dir):
    tables = VersionedTables(spark, scratch_dir)
    start = job.store_flights(tables, inputs.flights)
    first = tables.commit(start, start.tables | {"other": {}})
    with pytest.raises(RuntimeError):
        tables.commit(start, start.tables)
    assert tables.current() == first
    assert tables.read(first, "missing", FLIGHTS_SCHEMA).count() == 0


def test_untouched_months_keep_their_files(spark, inputs, scratch_dir):
    tables = VersionedTables(spark, scratch_dir)
    start = job.store_flights(tables, inputs.flights)
    march = inputs.flights.where("YEAR = 2015 AND MONTH = 3").limit(1)
    after = job.merge_deliveries(tables, start, march)
    assert {m for m in after if after[m] != start.tables["flights"].get(m)} == {"2015-3"}
    assert job.merge_deliveries(tables, start, march.limit(0)) == start.tables["flights"]
