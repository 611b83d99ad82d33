"""What a delivery changes: the flights rows it adds, replaces or removes, and the report rows it restates.

Only flights that share a key with a delivered row can change, so both jobs
compare these rows and leave the rest of the flights table alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.compare import changed_rows, row_digest
from skyledger.plans.core_reports import monthly_flight_counts
from skyledger.plans.ingest import FLIGHT_KEY, delivered_winners, replace_flights
from skyledger.schema import FLIGHT_COLUMN_NAMES, FLIGHT_COLUMNS
from skyledger.session import new_work_folder
from skyledger.sources.delivery import good_rows, parse_lines
from skyledger.sources.tables import FlightTables

REPORT_KEY = ["AIRLINE", "Airport", "month"]


def _same(left: DataFrame, right: DataFrame, columns: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def flights_change_feed(flights: DataFrame, winners: DataFrame) -> DataFrame:
    """Each flights row whose number of copies changes when ``winners`` replace the flights with their keys."""
    keys = winners.select(*FLIGHT_KEY)
    replaced = flights.select(*FLIGHT_COLUMN_NAMES).join(keys, _same(flights, keys, FLIGHT_KEY), "left_semi")
    return changed_rows(replaced, winners)


def apply_changes(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of the flights table brought up to date; applying the same changes again changes nothing."""
    kept = copy.join(changes, _same(copy, changes, FLIGHT_COLUMN_NAMES), "left_anti")
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("copies_after").cast("int")))
    return kept.unionByName(changes.select(*FLIGHT_COLUMN_NAMES, repeats.alias("_copy")).drop("_copy"))


def report_restatements(flights: DataFrame, changes: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """The monthly flight counts that ``changes`` to the flights table alter, before and after."""
    def signed(side: str, sign: int) -> DataFrame:
        repeats = F.explode(F.array_repeat(F.lit(sign), F.col(side).cast("int")))
        rows = monthly_flight_counts(changes.select(*FLIGHT_COLUMN_NAMES, repeats.alias("_sign")), airlines, airports)
        return rows.select(*REPORT_KEY, (F.col("number_of_flights") * sign).alias("change"))

    change = (signed("copies_before", -1).unionByName(signed("copies_after", 1))
              .groupBy(*REPORT_KEY).agg(F.sum("change").alias("change")).where("change <> 0"))
    before = monthly_flight_counts(flights, airlines, airports).withColumnRenamed("number_of_flights", "_before")
    known = F.coalesce(F.col("_before"), F.lit(0).cast("long"))
    renamed = before.select(*[F.col(c).alias(f"_{c}") for c in REPORT_KEY], "_before")
    same = reduce(lambda a, b: a & b, [change[c].eqNullSafe(renamed[f"_{c}"]) for c in REPORT_KEY])
    return change.join(renamed, same, "left").select(
        *REPORT_KEY, known.alias("flights_before"), (known + F.col("change")).alias("flights_after"), "change")


def store_changes(flights: DataFrame, flight_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The winning delivered rows and the changes they make, each stored as a table in a new folder."""
    spark, work = flights.sparkSession, new_work_folder(flights.sparkSession, "flight_changes")
    delivered_winners(good_rows(parse_lines(flight_files))).write.parquet(f"{work}/winners")
    winners = spark.read.parquet(f"{work}/winners")
    flights_change_feed(flights, winners).write.parquet(f"{work}/changes")
    return winners, spark.read.parquet(f"{work}/changes")


def is_merged(updated: DataFrame, flights: DataFrame, winners: DataFrame) -> bool:
    """Whether ``updated`` holds each row as often as ``flights`` merged with ``winners``.

    Rows are compared by digests, so that whole rows need not be sorted or shuffled.
    """
    def digests(rows: DataFrame) -> DataFrame:
        return rows.select(*FLIGHT_KEY, row_digest(dict(FLIGHT_COLUMNS)).alias("digest"))

    merged = replace_flights(digests(flights), digests(winners), ["digest"])
    return changed_rows(merged, digests(updated).select("digest")).isEmpty()


def run_flights_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the changes that the delivered files make, and prove them on a copy of the flights table."""
    t = FlightTables(spark, folder)
    winners, changes = store_changes(t.flights, t.flight_files)
    copy = f"{new_work_folder(spark, 'flights_copy')}/updated"
    apply_changes(t.flights, changes).write.parquet(copy)
    if not is_merged(spark.read.parquet(copy), t.flights, winners):
        raise RuntimeError("the updated copy differs from the merged flights")
    return changes


def run_report_restatements(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    _, changes = store_changes(t.flights, t.flight_files)
    return report_restatements(t.flights, changes, t.airlines, t.airports)
