"""The delay predicates over every combination of null, zero, negative and positive."""

import itertools

from pyspark.sql import types as T

from skyledger.functions.delays import any_real_delay, delay_recorded, zero_delay
from skyledger.schema import SEVEN_DELAYS

VALUES = [None, 0, -5, 7]


def _or3(a, b):
    if a is True or b is True:
        return True
    if a is None or b is None:
        return None
    return False


def unreduced_delay_test(row):
    """``x IS NOT NULL OR x != 0`` for six delays, ``IS NULL OR != 0`` for late aircraft."""
    result = False
    for name, v in zip(SEVEN_DELAYS, row):
        ne = None if v is None else v != 0
        term = _or3((v is None) if name == "LATE_AIRCRAFT_DELAY" else (v is not None), ne)
        result = _or3(result, term)
    return result is True


def test_truth_tables(spark):
    combos = list(itertools.product(VALUES, repeat=len(SEVEN_DELAYS)))
    schema = T.StructType([T.StructField(c, T.IntegerType(), True) for c in SEVEN_DELAYS])
    df = spark.createDataFrame(combos, schema)
    got = df.select(*SEVEN_DELAYS, zero_delay().alias("z"), delay_recorded().alias("r"),
                    any_real_delay().alias("d")).collect()
    assert len(got) == 4 ** 7
    for row in got:
        values = tuple(row[c] for c in SEVEN_DELAYS)
        assert row.z == all(v in (None, 0) for v in values)
        assert row.r == unreduced_delay_test(values)
        assert row.d == any(v is not None and v > 0 for v in values)
