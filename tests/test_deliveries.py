"""Quality of delivered files, on lines and batches made up for the test."""

import datetime as dt

from skyledger.plans.deliveries import delivery_file_quality, delivery_header_drift, run_delivery_file_quality
from skyledger.schema import FLIGHT_COLUMN_NAMES, INTEGER_FLIGHT_COLUMNS
from tests.support import data_dir

HEADER = ",".join(FLIGHT_COLUMN_NAMES)
GOOD = ",".join("1" if c in INTEGER_FLIGHT_COLUMNS else "AA" for c in FLIGHT_COLUMN_NAMES)
LINES = "FILE_NAME string, LINE_NO int, LINE string"
BATCHES = "FILE_NAME string, FIRST_LINE int, LAST_LINE int, DELIVERED_TIME timestamp"


def at(day, hour=12):
    return dt.datetime(2015, 3, day, hour, tzinfo=dt.timezone.utc)


def test_bad_lines_by_reason_and_day(spark):
    a = [HEADER + "\r", GOOD, "  \r", HEADER, GOOD + ",1", "x" + GOOD, GOOD, GOOD]
    b = ["YEAR,MONTH", GOOD, ""]
    lines = [(name, i, line) for name, some in (("a", a), ("b", b)) for i, line in enumerate(some, 1)]
    lines.append(("c", 2, GOOD))  # a file that came without its header
    # Lines 2 to 4 of a come again later, and line 8 is in no logged batch.
    batches = [("a", 1, 4, at(2, 23)), ("a", 5, 7, at(3, 0)), ("a", 2, 4, at(9)), ("b", 1, 3, at(5)), ("d", 1, 3, at(5))]
    found = delivery_file_quality(spark.createDataFrame(lines, LINES), spark.createDataFrame(batches, BATCHES))
    day = {n: dt.date(2015, 3, n) for n in range(1, 10)}
    third = 1 / 3
    assert {tuple(r) for r in found.collect()} == {
        ("a", day[2], 3, 0, third, third, 0, 0), ("a", day[3], 3, 0, 0, 0, third, third), ("a", None, 1, 0, 0, 0, 0, 0),
        ("b", day[5], 2, 1, 0, 0, 0, 0), ("c", None, 1, 1, 0, 0, 0, 0)}


def test_every_data_line_is_counted_once(spark):
    found = run_delivery_file_quality(spark, data_dir("sf0.01")).toPandas()
    files = spark.read.parquet(data_dir("sf0.01") + "/flight_files.parquet")
    assert found["lines"].sum() == files.where("LINE_NO > 1").count()
    assert not found.duplicated(["FILE_NAME", "delivery_date"]).any()


def test_header_drift(spark):
    swapped = ["MONTH", " year ", *FLIGHT_COLUMN_NAMES[2:], "NOTE", "NOTE"]
    lines = [("same", 1, HEADER.lower() + "\r"), ("swapped", 1, ",".join(swapped)), ("none", 2, HEADER)]
    found = {tuple(r) for r in delivery_header_drift(spark.createDataFrame(lines, LINES)).collect()}
    assert found == {("swapped", "YEAR", 1, 2), ("swapped", "MONTH", 2, 1), ("swapped", "NOTE", None, 32),
                     *(("none", c, i, None) for i, c in enumerate(FLIGHT_COLUMN_NAMES, 1))}
