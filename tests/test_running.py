"""Running values over keys that span several slices."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from skyledger.operators.running import ordered_slices, with_position, with_running


@pytest.fixture()
def many_slices(spark):
    """Small partitions stay apart, so that even few rows span several slices."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_running_values_match_a_plain_loop(spark, many_slices):
    pick = random.Random(1)
    rows = [(pick.choice(["hot"] * 8 + ["a", None]), i, pick.choice([None, 1, 5, 9])) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, i long, v long").repartition(4)
    sliced = ordered_slices(df, ["k"], ["i"])
    assert sliced.where("k = 'hot'").select("_slice").distinct().count() > 1
    counted = with_position(sliced, ["k"], ["i"])
    found = with_running(counted, ["k"], ["i"], "high", F.max, F.col("v"), F.greatest).drop("_slice")
    expected = set()
    for key in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == key]
        highs = itertools.accumulate((r[2] for r in own), lambda a, b: max((x for x in (a, b) if x is not None), default=None))
        expected |= {(*r, n, high) for n, (r, high) in enumerate(zip(own, highs), 1)}
    assert {tuple(r) for r in found.collect()} == expected


def test_empty_table(spark):
    df = spark.createDataFrame([], "k string, i long")
    assert with_position(ordered_slices(df, ["k"], ["i"]), ["k"], ["i"]).count() == 0
