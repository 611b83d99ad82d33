"""Route-level analyses: traffic, delay, competition, diversions, hubs and distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import hhmm_to_minutes
from skyledger.functions.geo import great_circle_miles
from skyledger.functions.routes import undirected_pair
from skyledger.operators.picks import first_per_group
from skyledger.operators.spatial import nearest_neighbors
from skyledger.sources.tables import FlightTables


def _both_ends(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("ORIGIN_AIRPORT").isNotNull()
                         & F.col("DESTINATION_AIRPORT").isNotNull())


def _ranked_top(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged on the
    driver side of the stage (TakeOrderedAndProject), so only k rows per task
    move; the rank window then runs over those k rows alone.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_routes_by_traffic(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest undirected routes by number of flights."""
    lo, hi = undirected_pair()
    counts = (_both_ends(flights).groupBy(lo.alias("lo"), hi.alias("hi"))
              .agg(F.count(F.lit(1)).alias("flights")))
    ranked = _ranked_top(counts, [F.col("flights").desc(), F.col("lo"), F.col("hi")], k)
    return ranked.select("rank", "lo", "hi", "flights")


def worst_routes_by_delay(flights: DataFrame, min_flights: int = 30, k: int = 20) -> DataFrame:
    """The ``k`` directed routes with the highest mean arrival delay among busy enough routes."""
    routes = (_both_ends(flights).where(F.col("ARRIVAL_DELAY").isNotNull())
              .groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.avg("ARRIVAL_DELAY").alias("avg_arrival_delay"))
              .where(F.col("flights") >= min_flights))
    ranked = _ranked_top(routes, [F.col("avg_arrival_delay").desc(), F.col("ORIGIN_AIRPORT"),
                                  F.col("DESTINATION_AIRPORT")], k)
    return ranked.select("rank", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "flights",
                         "avg_arrival_delay")


def route_competition(flights: DataFrame) -> DataFrame:
    """Per undirected route: flights, distinct carriers and the carriers' HHI concentration."""
    lo, hi = undirected_pair()
    per_carrier = (_both_ends(flights).groupBy(lo.alias("lo"), hi.alias("hi"), "AIRLINE")
                   .agg(F.count(F.lit(1)).alias("_c")))
    known = F.col("AIRLINE").isNotNull()
    route = (per_carrier.groupBy("lo", "hi")
             .agg(F.sum("_c").alias("flights"),
                  F.count("AIRLINE").alias("carriers"),
                  F.sum(F.when(known, F.col("_c"))).alias("_known"),
                  F.sum(F.when(known, F.col("_c") * F.col("_c"))).alias("_sq")))
    return route.select("lo", "hi", F.col("flights").cast("long").alias("flights"), "carriers",
                        F.try_divide(F.col("_sq").cast("double"),
                                     (F.col("_known") * F.col("_known")).cast("double"))
                        .alias("hhi"))


def diverted_flights_by_route(flights: DataFrame) -> DataFrame:
    """Directed routes with at least one diversion, with diversion count and share."""
    routes = (_both_ends(flights).groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
              .agg(F.count(F.lit(1)).alias("flights"),
                   F.count_if(F.col("DIVERTED") == 1).alias("diverted")))
    return (routes.where(F.col("diverted") >= 1)
            .withColumn("diverted_share", F.col("diverted") / F.col("flights")))


def hub_concentration(flights: DataFrame) -> DataFrame:
    """Per carrier code: departures, busiest origin (ties to smallest code) and its share."""
    per_origin = (flights.where(F.col("ORIGIN_AIRPORT").isNotNull())
                  .groupBy("AIRLINE", "ORIGIN_AIRPORT").agg(F.count(F.lit(1)).alias("_c")))
    totals = per_origin.groupBy("AIRLINE").agg(F.sum("_c").cast("long").alias("departures"))
    hubs = first_per_group(per_origin.withColumn("_neg", -F.col("_c")), ["AIRLINE"],
                           order=["_neg", "ORIGIN_AIRPORT"], output=["ORIGIN_AIRPORT", "_c"])
    return (totals.join(hubs, "AIRLINE")
            .select("AIRLINE", "departures", F.col("ORIGIN_AIRPORT").alias("hub"),
                    F.col("_c").alias("hub_departures"),
                    (F.col("_c") / F.col("departures")).alias("hub_share")))


def airport_coordinates(airports: DataFrame) -> DataFrame:
    """(code, lat, lon) for codes whose rows with coordinates all agree on one pair."""
    pairs = (airports.where(F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull())
             .select("IATA_CODE", "LATITUDE", "LONGITUDE").distinct())
    return (pairs.groupBy("IATA_CODE")
            .agg(F.count(F.lit(1)).alias("_pairs"), F.first("LATITUDE").alias("lat"),
                 F.first("LONGITUDE").alias("lon"))
            .where(F.col("_pairs") == 1).drop("_pairs"))


def distance_vs_great_circle(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Each route's stated distance against the great-circle distance of its airports.

    Flights are counted per (origin, destination, distance) before the
    coordinate joins, so the joins see one row per triple.
    """
    triples = (_both_ends(flights).where(F.col("DISTANCE").isNotNull())
               .groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE")
               .agg(F.count(F.lit(1)).alias("flights")))
    coords = airport_coordinates(airports)
    o = coords.select(F.col("IATA_CODE").alias("_o"), F.col("lat").alias("_olat"),
                      F.col("lon").alias("_olon"))
    d = coords.select(F.col("IATA_CODE").alias("_d"), F.col("lat").alias("_dlat"),
                      F.col("lon").alias("_dlon"))
    joined = (triples.join(o, F.col("ORIGIN_AIRPORT") == F.col("_o"))
              .join(d, F.col("DESTINATION_AIRPORT") == F.col("_d")))
    miles = great_circle_miles(F.col("_olat"), F.col("_olon"), F.col("_dlat"), F.col("_dlon"))
    out = joined.withColumn("great_circle_miles", miles)
    return out.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE", "flights",
                      "great_circle_miles",
                      F.when(F.col("great_circle_miles") != 0,
                             F.col("DISTANCE") / F.col("great_circle_miles") - 1)
                      .alias("deviation"))


def nearest_airports(airports: DataFrame, k: int = 3) -> DataFrame:
    """For each airport code with one known coordinate pair, its ``k`` nearest other codes."""
    coords = airport_coordinates(airports).select(F.col("IATA_CODE").alias("id"), "lat", "lon")
    near = nearest_neighbors(coords, k)
    return near.select(F.col("id").alias("IATA_CODE"), "rank", "neighbor", "miles")


def same_airline_connections(flights: DataFrame, min_gap: int = 45, max_gap: int = 180,
                             buffer: int = 30) -> DataFrame:
    """Same-carrier connections at each airport and how many the inbound delay would break.

    Inbound A connects to outbound B at airport X on the same carrier and
    day when B leaves ``min_gap`` to ``max_gap`` scheduled minutes after A
    arrives; it is missed when A's arrival delay exceeds the gap less
    ``buffer``. No pairs of flights are listed: departures are counted per
    minute, so a carrier's day at an airport holds at most 1,440 counts, and
    arrivals of the same minute and delay add up the counts in their band once.
    """
    distinct_rows = flights.distinct()
    place = ["AIRLINE", "YEAR", "MONTH", "DAY", "airport"]
    # Beyond these bounds, a longer or shorter delay misses the same connections.
    delay = F.greatest(F.least(F.coalesce("ARRIVAL_DELAY", F.lit(min_gap - buffer)), F.lit(max_gap - buffer + 1)),
                       F.lit(min_gap - buffer))
    inbound = (distinct_rows
               .where((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0)
                      & F.col("DESTINATION_AIRPORT").isNotNull()
                      & (F.col("SCHEDULED_ARRIVAL") >= F.col("SCHEDULED_DEPARTURE")))
               .withColumn("airport", F.col("DESTINATION_AIRPORT"))
               .groupBy(*place, hhmm_to_minutes("SCHEDULED_ARRIVAL").alias("_arr"), delay.alias("_delay"))
               .agg(F.count(F.lit(1)).alias("_arrivals")))
    outbound = (distinct_rows
                .where((F.col("CANCELLED") == 0) & F.col("ORIGIN_AIRPORT").isNotNull())
                .withColumn("airport", F.col("ORIGIN_AIRPORT"))
                .groupBy(*place, hhmm_to_minutes("SCHEDULED_DEPARTURE").alias("minute"))
                .agg(F.count(F.lit(1)).alias("n"))
                .groupBy(*place).agg(F.collect_list(F.struct("minute", "n")).alias("_departures")))

    def departures(last_gap: Column) -> Column:
        in_band = F.filter("_departures", lambda d: (d["minute"] - F.col("_arr")).between(F.lit(min_gap), last_gap))
        return F.aggregate(in_band, F.lit(0).cast("long"), lambda total, d: total + d["n"])

    missed_until = F.least(F.col("_delay") + F.lit(buffer - 1), F.lit(max_gap))
    return (inbound.join(outbound, place)
            .groupBy("airport", "AIRLINE")
            .agg(F.sum(F.col("_arrivals") * departures(F.lit(max_gap))).alias("connections"),
                 F.sum(F.col("_arrivals") * departures(missed_until)).alias("missed"))
            .where("connections > 0"))


def run_top_routes_by_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return top_routes_by_traffic(FlightTables(spark, folder).flights)


def run_worst_routes_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    return worst_routes_by_delay(FlightTables(spark, folder).flights)


def run_route_competition(spark: SparkSession, folder: str) -> DataFrame:
    return route_competition(FlightTables(spark, folder).flights)


def run_diverted_flights_by_route(spark: SparkSession, folder: str) -> DataFrame:
    return diverted_flights_by_route(FlightTables(spark, folder).flights)


def run_hub_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return hub_concentration(FlightTables(spark, folder).flights)


def run_distance_vs_great_circle(spark: SparkSession, folder: str) -> DataFrame:
    t = FlightTables(spark, folder)
    return distance_vs_great_circle(t.flights, t.airports)


def run_nearest_airports(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_airports(FlightTables(spark, folder).airports)


def run_same_airline_connections(spark: SparkSession, folder: str) -> DataFrame:
    return same_airline_connections(FlightTables(spark, folder).flights)


TOP_ROUTES_BY_TRAFFIC_SQL = """
WITH r AS (
  SELECT least(ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS lo,
         greatest(ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS hi, count(*) AS flights
  FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, lo, hi) AS INTEGER) AS rank, lo, hi, flights
FROM r ORDER BY flights DESC, lo, hi LIMIT 10
"""

WORST_ROUTES_BY_DELAY_SQL = """
WITH r AS (
  SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS flights,
         avg(ARRIVAL_DELAY) AS avg_arrival_delay
  FROM flights
  WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
    AND ARRIVAL_DELAY IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 30
)
SELECT CAST(row_number() OVER (ORDER BY avg_arrival_delay DESC, ORIGIN_AIRPORT,
                                DESTINATION_AIRPORT) AS INTEGER) AS rank,
       ORIGIN_AIRPORT, DESTINATION_AIRPORT, flights, avg_arrival_delay
FROM r ORDER BY avg_arrival_delay DESC, ORIGIN_AIRPORT, DESTINATION_AIRPORT LIMIT 20
"""

ROUTE_COMPETITION_SQL = """
WITH f AS (
  SELECT least(ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS lo,
         greatest(ORIGIN_AIRPORT, DESTINATION_AIRPORT) AS hi, AIRLINE
  FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
), c AS (SELECT lo, hi, AIRLINE, count(*) AS n FROM f GROUP BY 1, 2, 3),
t AS (SELECT lo, hi, sum(n) FILTER (WHERE AIRLINE IS NOT NULL) AS known FROM c GROUP BY 1, 2)
SELECT c.lo, c.hi, CAST(sum(c.n) AS BIGINT) AS flights, count(c.AIRLINE) AS carriers,
       sum(CASE WHEN c.AIRLINE IS NOT NULL THEN (c.n / t.known) * (c.n / t.known) END) AS hhi
FROM c JOIN t ON c.lo = t.lo AND c.hi = t.hi
GROUP BY c.lo, c.hi
"""

DIVERTED_FLIGHTS_BY_ROUTE_SQL = """
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS flights,
       count(*) FILTER (WHERE DIVERTED = 1) AS diverted,
       count(*) FILTER (WHERE DIVERTED = 1) / count(*) AS diverted_share
FROM flights WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE DIVERTED = 1) >= 1
"""

HUB_CONCENTRATION_SQL = """
WITH c AS (
  SELECT AIRLINE, ORIGIN_AIRPORT, count(*) AS n FROM flights
  WHERE ORIGIN_AIRPORT IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY AIRLINE ORDER BY n DESC, ORIGIN_AIRPORT) AS rn,
         sum(n) OVER (PARTITION BY AIRLINE) AS total FROM c
)
SELECT AIRLINE, CAST(total AS BIGINT) AS departures, ORIGIN_AIRPORT AS hub, n AS hub_departures,
       n / total AS hub_share
FROM r WHERE rn = 1
"""

DISTANCE_VS_GREAT_CIRCLE_SQL = """
WITH p AS (
  SELECT DISTINCT IATA_CODE, LATITUDE, LONGITUDE FROM airports
  WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
), c AS (
  SELECT IATA_CODE, any_value(LATITUDE) AS lat, any_value(LONGITUDE) AS lon FROM p
  GROUP BY IATA_CODE HAVING count(*) = 1
), t AS (
  SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, DISTANCE, count(*) AS flights FROM flights
  WHERE ORIGIN_AIRPORT IS NOT NULL AND DESTINATION_AIRPORT IS NOT NULL AND DISTANCE IS NOT NULL
  GROUP BY 1, 2, 3
), g AS (
  SELECT t.*, 2 * 3958.8 * asin(sqrt(
      pow(sin(radians(d.lat - o.lat) / 2), 2)
      + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2)))
      AS great_circle_miles
  FROM t JOIN c o ON t.ORIGIN_AIRPORT = o.IATA_CODE JOIN c d ON t.DESTINATION_AIRPORT = d.IATA_CODE
)
SELECT *, CASE WHEN great_circle_miles <> 0 THEN DISTANCE / great_circle_miles - 1 END AS deviation
FROM g
"""

SAME_AIRLINE_CONNECTIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights),
a AS (
  SELECT AIRLINE, YEAR, MONTH, DAY, DESTINATION_AIRPORT AS airport, ARRIVAL_DELAY AS delay,
         (SCHEDULED_ARRIVAL // 100) * 60 + SCHEDULED_ARRIVAL % 100 AS arr
  FROM f WHERE CANCELLED = 0 AND DIVERTED = 0 AND DESTINATION_AIRPORT IS NOT NULL
    AND SCHEDULED_ARRIVAL >= SCHEDULED_DEPARTURE
), b AS (
  SELECT AIRLINE, YEAR, MONTH, DAY, ORIGIN_AIRPORT AS airport,
         (SCHEDULED_DEPARTURE // 100) * 60 + SCHEDULED_DEPARTURE % 100 AS dep
  FROM f WHERE CANCELLED = 0 AND ORIGIN_AIRPORT IS NOT NULL
)
SELECT a.airport, a.AIRLINE, count(*) AS connections,
       count(*) FILTER (WHERE a.delay > (b.dep - a.arr) - 30) AS missed
FROM a JOIN b ON a.AIRLINE = b.AIRLINE AND a.YEAR = b.YEAR AND a.MONTH = b.MONTH
  AND a.DAY = b.DAY AND a.airport = b.airport
WHERE b.dep - a.arr BETWEEN 45 AND 180
GROUP BY a.airport, a.AIRLINE
"""
