"""Connectivity and distances between cities in the route network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graphs import shortest_paths, strong_components, add_roots
from skyledger.sources.scratch import materialize

CITY_PAIR = ["departure_city", "arrival_city"]


def get_direct_distances(routes: DataFrame) -> DataFrame:
    """Return the minimum positive `distance` for each city pair."""
    valid_routes = routes.where(F.col("distance") > 0)
    return valid_routes.groupBy(CITY_PAIR).agg(F.min("distance").alias("distance"))


def compute_shortest_distances(routes: DataFrame) -> DataFrame:
    """Return the shortest `total_distance` per connected city pair and its lowest `leg_count`."""
    paths = shortest_paths(get_direct_distances(routes).toDF("src", "dst", "length"))
    return paths.toDF(*CITY_PAIR, "total_distance", "leg_count")


def find_round_trip_groups(routes: DataFrame) -> DataFrame:
    """Group cities into strongly connected components, within which round trips are possible.

    Returns each `city` with its component's first city by name and the component's size.
    """
    cities = routes.select(F.explode(F.array(*CITY_PAIR)).alias("city")).distinct()
    roots = strong_components(routes.select(CITY_PAIR).toDF("src", "dst"))
    # A root is not listed among the nodes of its own component.
    member_stats = roots.groupBy("root").agg(
        F.min("node").alias("first"), F.count("*").alias("others")
    )
    components = add_roots(cities, "city", roots).join(
        materialize(member_stats), "root", "left"
    )
    return components.select(
        "city",
        F.least("root", "first").alias("group_city"),
        (F.zeroifnull("others") + 1).alias("group_size"),
    )
