"""Entry points for network queries over exports or an environment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.network import accounts, journeys, routes
from skyledger.schema.calendar import AS_OF
from skyledger.sources.tables import read_table


def route_shortest_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shortest distance between each pair of connected cities."""
    return routes.compute_shortest_distances(read_table(spark, folder, "flight_route"))


def route_round_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group mutually reachable cities to reveal dead ends and isolated regions."""
    return routes.find_round_trip_groups(read_table(spark, folder, "flight_route"))


def earliest_arrivals(
    spark: SparkSession, folder: str, start: datetime = AS_OF
) -> DataFrame:
    """Return the earliest arrival at each city from the busiest one, with any number of stops."""
    flights = read_table(spark, folder, "flight")
    return journeys.find_earliest_arrivals(
        flights, journeys.find_busiest_city(flights), start
    )


def onward_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of bookable onward connections for each flight, and the cheapest one."""
    return journeys.onward_connections(read_table(spark, folder, "flight"))


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each customer to a group of accounts that appear to belong to the same person."""
    return accounts.find_duplicate_groups(read_table(spark, folder, "customer_account"))
