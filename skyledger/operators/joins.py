"""Joins of the flights fact to its two dimensions.

The dimensions are reference tables that do not grow with the fact (tens to
hundreds of rows). The joins carry no hint: Spark's planner checks the
dimension's size against ``spark.sql.autoBroadcastJoinThreshold`` and
broadcasts it when it is small, which keeps the fact from shuffling; AQE
repeats the check on runtime sizes. A dimension past the threshold is joined
by sort-merge instead, so nothing unbounded is ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AIRLINE_NAME = "_airline_name"
AIRLINE_CODE = "_airline_code"
AIRPORT_NAME = "_airport_name"
AIRPORT_CODE = "_airport_code"


def airline_names(airlines: DataFrame, distinct: bool = False) -> DataFrame:
    """(code, name) rows of airlines; ``distinct`` counts repeated rows once."""
    names = airlines.select(F.col("IATA_CODE").alias(AIRLINE_CODE),
                            F.col("AIRLINE").alias(AIRLINE_NAME))
    return names.distinct() if distinct else names


def airport_names(airports: DataFrame, distinct: bool = False) -> DataFrame:
    """(code, name) rows of airports; ``distinct`` counts repeated pairs once."""
    names = airports.select(F.col("IATA_CODE").alias(AIRPORT_CODE),
                            F.col("AIRPORT").alias(AIRPORT_NAME))
    return names.distinct() if distinct else names


def join_airline(flights: DataFrame, airlines: DataFrame, distinct: bool = False) -> DataFrame:
    """Inner join on ``flights.AIRLINE = airlines.IATA_CODE``, adding ``_airline_name``.

    Codes compare exactly, a null code never matches and a code listed twice
    matches twice (unless ``distinct``), multiplying the flight.
    """
    names = airline_names(airlines, distinct)
    return (flights.join(names, flights["AIRLINE"] == names[AIRLINE_CODE], "inner")
            .drop(AIRLINE_CODE))


def join_origin_airport(flights: DataFrame, airports: DataFrame, distinct: bool = False
                        ) -> DataFrame:
    """Inner join on ``flights.ORIGIN_AIRPORT = airports.IATA_CODE``, adding ``_airport_name``."""
    names = airport_names(airports, distinct)
    return (flights.join(names, flights["ORIGIN_AIRPORT"] == names[AIRPORT_CODE], "inner")
            .drop(AIRPORT_CODE))


def join_star(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """The fact joined to both dimensions; a flight must match both."""
    return join_origin_airport(join_airline(flights, airlines), airports)


def join_aggregates(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner equi-join of two aggregates that share a key column."""
    return left.join(right, key, "inner")
