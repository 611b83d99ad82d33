"""Approximate answers in bounded memory: percentiles, distinct counts, heavy hitters, samples.

Every estimator here is a mergeable sketch or a per-row coin flip, so it runs
with map-side partial aggregation and never gathers a group's values: a
carrier or airport holding a third of the flights costs one sketch per task.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.routes import undirected_pair
from skyledger.sources.tables import FlightTables

# percentile_approx accuracy: the rank error is at most 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation asked of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Estimates below this are recounted exactly, so small counts are exact.
EXACT_BELOW = 200
SAMPLE_SEED = 20150101


def approx_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Per origin code: exact count and approximate p50, p90, p99 of arrival delay.

    ``percentile_approx`` returns members of the multiset with rank error at
    most n / PERCENTILE_ACCURACY.
    """
    rows = flights.where(F.col("ORIGIN_AIRPORT").isNotNull() & F.col("ARRIVAL_DELAY").isNotNull())
    agg = rows.groupBy("ORIGIN_AIRPORT").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ARRIVAL_DELAY", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("_p"))
    return agg.select("ORIGIN_AIRPORT", "n", *[F.col("_p")[i].cast("int").alias(name)
                                               for i, name in enumerate(["p50", "p90", "p99"])])


def approx_distinct(df: DataFrame, groups: list[str], value, name: str) -> DataFrame:
    """Per group, an approximate distinct count of ``value`` that is exact when small.

    HyperLogLog++ estimates every group; groups whose estimate is below
    EXACT_BELOW are then counted exactly, over only their own rows (a semi
    join), so the exact pass is bounded by EXACT_BELOW values per group.
    """
    keyed = df.select(*groups, value.alias("_v"))
    est = keyed.groupBy(*groups).agg(F.approx_count_distinct("_v", DISTINCT_RSD).alias("_est"))
    small = est.where(F.col("_est") < EXACT_BELOW).select(*groups)
    exact = (keyed.join(small, [keyed[g].eqNullSafe(small[g]) for g in groups], "left_semi")
             .distinct().groupBy(*groups).agg(F.count(F.lit(1)).alias("_exact")))
    joined = est.join(exact, [est[g].eqNullSafe(exact[g]) for g in groups], "left")
    return joined.select(*[est[g] for g in groups],
                         F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias(name))


def approx_distinct_routes(flights: DataFrame) -> DataFrame:
    """Per carrier code, the approximate number of distinct undirected routes it flies."""
    rows = flights.where(F.col("AIRLINE").isNotNull() & F.col("ORIGIN_AIRPORT").isNotNull()
                         & F.col("DESTINATION_AIRPORT").isNotNull())
    lo, hi = undirected_pair()
    return approx_distinct(rows, ["AIRLINE"], F.concat_ws("\u0000", lo, hi), "routes")


def approx_distinct_aircraft(flights: DataFrame) -> DataFrame:
    """Per carrier code, year and month, the approximate number of distinct tail numbers."""
    rows = flights.where(F.col("TAIL_NUMBER").isNotNull())
    return approx_distinct(rows, ["AIRLINE", "YEAR", "MONTH"], F.col("TAIL_NUMBER"), "aircraft")


def heavy_hitter_routes(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Directed routes carrying at least ``share`` of all flights, with their counts.

    Route counts are a hash aggregate with map-side combining (memory per
    task is bounded by spilling), so the reported counts are exact; the total
    is a single scalar aggregate.
    """
    total = flights.agg(F.count(F.lit(1)).alias("_n"))
    routes = (flights.where(F.col("ORIGIN_AIRPORT").isNotNull()
                            & F.col("DESTINATION_AIRPORT").isNotNull())
              .groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
              .agg(F.count(F.lit(1)).alias("flights")))
    n = total.first()["_n"]
    frac = Fraction(str(share))
    return routes.where(F.col("flights") * F.lit(frac.denominator) >= F.lit(n * frac.numerator))


def sampled_on_time_share(flights: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED
                          ) -> DataFrame:
    """Per carrier code, the on-time arrival share estimated from a Bernoulli sample.

    Each row with a known arrival delay is kept independently with
    probability ``fraction``.
    """
    sample = (flights.where(F.col("ARRIVAL_DELAY").isNotNull())
              .sample(withReplacement=False, fraction=fraction, seed=seed))
    return (sample.groupBy("AIRLINE")
            .agg(F.count(F.lit(1)).alias("sampled"),
                 (F.count_if(F.col("ARRIVAL_DELAY") < 15) / F.count(F.lit(1))).alias("on_time_share")))


def run_approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_delay_percentiles(FlightTables(spark, folder).flights)


def run_approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_routes(FlightTables(spark, folder).flights)


def run_approx_distinct_aircraft(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_aircraft(FlightTables(spark, folder).flights)


def run_heavy_hitter_routes(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_routes(FlightTables(spark, folder).flights)


def run_sampled_on_time_share(spark: SparkSession, folder: str) -> DataFrame:
    return sampled_on_time_share(FlightTables(spark, folder).flights)
