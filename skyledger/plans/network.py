"""The route network: connected groups, PageRank, and distances from the busiest hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.graph import connected_components, hop_distances, pagerank, shortest_paths
from skyledger.operators.picks import first_per_group
from skyledger.sources.tables import FlightTables


def _ends_known(flights: DataFrame) -> DataFrame:
    return flights.where(F.col("ORIGIN_AIRPORT").isNotNull()
                         & F.col("DESTINATION_AIRPORT").isNotNull())


def busiest_origin(flights: DataFrame) -> DataFrame:
    """One row, column ``id``: the origin code with most rows, ties to the smallest code."""
    counts = (flights.where(F.col("ORIGIN_AIRPORT").isNotNull()).groupBy("ORIGIN_AIRPORT")
              .agg((-F.count(F.lit(1))).alias("_neg")).withColumn("_all", F.lit(1)))
    hub = first_per_group(counts, ["_all"], order=["_neg", "ORIGIN_AIRPORT"],
                          output=["ORIGIN_AIRPORT"])
    return hub.select(F.col("ORIGIN_AIRPORT").alias("id"))


def route_network_components(flights: DataFrame) -> DataFrame:
    """Each airport code with the smallest code of its connected group and the group's size."""
    codes = (flights.select(F.col("ORIGIN_AIRPORT").alias("id"))
             .unionByName(flights.select(F.col("DESTINATION_AIRPORT").alias("id")))
             .where(F.col("id").isNotNull()).distinct())
    links = (_ends_known(flights)
             .select(F.col("ORIGIN_AIRPORT").alias("src"), F.col("DESTINATION_AIRPORT").alias("dst"))
             .distinct())
    labels = connected_components(codes, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("id").alias("airport"), "component",
                                                  "component_size")


def airport_pagerank(flights: DataFrame) -> DataFrame:
    """Weighted PageRank of airport codes over flights between different airports."""
    edges = (_ends_known(flights).where(F.col("ORIGIN_AIRPORT") != F.col("DESTINATION_AIRPORT"))
             .groupBy(F.col("ORIGIN_AIRPORT").alias("src"), F.col("DESTINATION_AIRPORT").alias("dst"))
             .agg(F.count(F.lit(1)).alias("weight")))
    return pagerank(edges).select(F.col("id").alias("airport"), "rank")


def _operated_edges(flights: DataFrame) -> DataFrame:
    return _ends_known(flights).where(F.col("CANCELLED") == 0)


def hub_hop_distance(flights: DataFrame) -> DataFrame:
    """Fewest operated legs from the busiest origin to each reachable code."""
    hub = busiest_origin(flights)
    edges = _operated_edges(flights).select(F.col("ORIGIN_AIRPORT").alias("src"),
                                            F.col("DESTINATION_AIRPORT").alias("dst")).distinct()
    hops = hop_distances(hub, edges)
    hub_code = hub.first()
    return hops.select(F.lit(hub_code[0] if hub_code else None).cast("string").alias("hub"),
                       F.col("id").alias("airport"), F.col("hops").cast("int").alias("hops"))


def shortest_miles_from_hub(flights: DataFrame) -> DataFrame:
    """Least flown miles from the busiest origin to each reachable code, and the legs taken."""
    hub = busiest_origin(flights)
    edges = (_operated_edges(flights).where(F.col("DISTANCE").isNotNull())
             .select(F.col("ORIGIN_AIRPORT").alias("src"), F.col("DESTINATION_AIRPORT").alias("dst"),
                     F.col("DISTANCE").alias("weight")))
    paths = shortest_paths(hub, edges)
    return paths.select(F.col("id").alias("airport"), F.col("miles").cast("long").alias("miles"),
                        F.col("legs").cast("int").alias("legs"))


def run_route_network_components(spark: SparkSession, folder: str) -> DataFrame:
    return route_network_components(FlightTables(spark, folder).flights)


def run_airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return airport_pagerank(FlightTables(spark, folder).flights)


def run_hub_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    return hub_hop_distance(FlightTables(spark, folder).flights)


def run_shortest_miles_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    return shortest_miles_from_hub(FlightTables(spark, folder).flights)
