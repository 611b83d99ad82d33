"""Watching the feed of delivered files: bad lines by day of delivery, and headers that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schema import FLIGHT_COLUMN_NAMES
from skyledger.sources.delivery import parse_lines, strip_cr
from skyledger.sources.tables import FlightTables

REASONS = ["header", "blank", "repeated_header", "field_count", "bad_integer"]
MICROS_PER_DAY = 86_400_000_000


def delivery_file_quality(flight_files: DataFrame, file_batches: DataFrame) -> DataFrame:
    """Per file and UTC day of delivery: data lines, and the share of them that is bad for each reason.

    A line arrived with the earliest batch of its file that holds it, so a
    batch that is sent again changes nothing; lines of batches that nobody
    logged have no day. A file's few batches are joined to its lines as one
    list, so no line is multiplied.
    """
    header = flight_files.where("LINE_NO = 1").select("FILE_NAME", strip_cr(F.col("LINE")).alias("_header"))
    batches = file_batches.groupBy("FILE_NAME").agg(
        F.collect_set(F.struct("FIRST_LINE", "LAST_LINE", "DELIVERED_TIME")).alias("_batches"))
    files = header.join(batches, "FILE_NAME", "full")
    lines = parse_lines(flight_files).select("FILE_NAME", "LINE_NO", "LINE", "reason").join(files, "FILE_NAME", "left")
    held = F.filter("_batches", lambda b: F.col("LINE_NO").between(b["FIRST_LINE"], b["LAST_LINE"]))
    arrived = F.array_min(F.transform(held, lambda b: F.unix_micros(b["DELIVERED_TIME"])))
    reason = F.col("reason")
    kind = (F.when(reason.isNull(), None)
            .when(reason.startswith("header"), "header")
            .when(reason.startswith("blank"), "blank")
            .when(strip_cr(F.col("LINE")) == F.col("_header"), "repeated_header")
            .when(reason.startswith("expected"), "field_count")
            .otherwise("bad_integer"))
    day = F.date_from_unix_date(F.floor(arrived / MICROS_PER_DAY).cast("int"))
    return (lines.select("FILE_NAME", day.alias("delivery_date"), kind.alias("_kind"))
            .groupBy("FILE_NAME", "delivery_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 *[(F.count_if(F.col("_kind") == r) / F.count(F.lit(1))).alias(f"{r}_rate") for r in REASONS]))


def delivery_header_drift(flight_files: DataFrame) -> DataFrame:
    """Per file, the columns that its header lacks, adds or has in another place than the flights table.

    Names are compared without case and outer spaces. A file without a first
    line lacks all columns, and one missing column moves all after it.
    """
    header = F.max(F.when(F.col("LINE_NO") == 1, strip_cr(F.col("LINE"))))
    files = flight_files.groupBy("FILE_NAME").agg(header.alias("_line")).select(
        "FILE_NAME", F.coalesce(F.transform(F.split("_line", ",", -1), lambda name: F.upper(F.trim(name))),
                                F.array().cast("array<string>")).alias("_found"))
    expected = F.array(*map(F.lit, FLIGHT_COLUMN_NAMES))

    def position(names):
        return F.nullif(F.array_position(names, F.col("column_name")), F.lit(0)).cast("int")

    return (files.select("FILE_NAME", "_found", F.explode(F.array_union(expected, "_found")).alias("column_name"))
            .select("FILE_NAME", "column_name", position(expected).alias("expected_position"),
                    position(F.col("_found")).alias("found_position"))
            .where(~F.col("expected_position").eqNullSafe(F.col("found_position"))))


def run_delivery_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return delivery_file_quality(t.flight_files, t.table("file_batches"))


def run_delivery_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_header_drift(FlightTables(spark, folder).flight_files)


DELIVERY_HEADER_DRIFT_SQL = f"""
WITH expected AS (
  SELECT unnest({FLIGHT_COLUMN_NAMES}) AS column_name, unnest(range(1, {len(FLIGHT_COLUMN_NAMES) + 1})) AS position
), names AS (
  SELECT FILE_NAME, unnest(string_split(regexp_replace(LINE, '\\r$', ''), ',')) AS name,
         generate_subscripts(string_split(LINE, ','), 1) AS position
  FROM flight_files WHERE LINE_NO = 1
), found AS (
  SELECT FILE_NAME, upper(trim(name, ' ')) AS column_name, min(position) AS position FROM names GROUP BY 1, 2
), wanted AS (
  SELECT * FROM (SELECT DISTINCT FILE_NAME FROM flight_files), expected
)
SELECT coalesce(w.FILE_NAME, f.FILE_NAME) AS FILE_NAME, coalesce(w.column_name, f.column_name) AS column_name,
       CAST(w.position AS INTEGER) AS expected_position, CAST(f.position AS INTEGER) AS found_position
FROM wanted w FULL JOIN found f ON w.FILE_NAME = f.FILE_NAME AND w.column_name = f.column_name
WHERE w.position IS DISTINCT FROM f.position
"""
