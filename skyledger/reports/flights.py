"""Reports on flights, routes and airlines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.bookings import is_active
from skyledger.functions.money import money_or_zero
from skyledger.network.routes import CITY_PAIR, get_direct_distances
from skyledger.operators.constraints import violates_check
from skyledger.operators.merge import union_all
from skyledger.operators.running import running_max, add_running_aggregates
from skyledger.operators.sketches import approx_distinct
from skyledger.operators.slicing import SliceSpec
from skyledger.schema.tables import RATING_RANGE
from skyledger.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Accuracy for `percentile_approx`: the rank error is at most the value count divided by this.
QUANTILE_ACCURACY = 2_000


def load_factors(flights: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each flight's load factor: tickets sold / (tickets sold + available seats)."""
    tickets_sold = (
        orders.where(is_active() & (F.col("ticket_quantity") > 0))
        .groupBy("flight_id")
        .agg(F.sum("ticket_quantity").alias("tickets_sold"))
    )
    capacity = F.col("tickets_sold") + F.col("available_seats")
    return (
        flights.select("flight_id", "airline", "available_seats")
        .join(tickets_sold, "flight_id", "left")
        .fillna(0, ["tickets_sold"])
        .withColumn("capacity", capacity)
        .withColumn(
            "load_factor", F.when(capacity > 0, F.col("tickets_sold") / capacity)
        )
    )


def open_maintenance(
    flights: DataFrame, maintenance: DataFrame, orders: DataFrame
) -> DataFrame:
    """Filter `flights` to those with open maintenance and add their order and ticket counts."""
    open_entry_stats = (
        maintenance.where(~F.col("maintenance_status").eqNullSafe("completed"))
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("open_entries"),
            F.min("maintenance_date").alias("oldest_open"),
        )
    )
    order_stats = orders.groupBy("flight_id").agg(
        F.count("*").alias("order_count"), F.sum("ticket_quantity").alias("tickets")
    )
    return (
        flights.select("flight_id", "airline", "departure_time")
        .join(open_entry_stats, "flight_id")
        .join(order_stats, "flight_id", "left")
        .fillna(0, ["order_count", "tickets"])
    )


def monthly_route_revenue(
    orders: DataFrame, flights: DataFrame, routes: DataFrame
) -> DataFrame:
    """Return active order totals and route distance per city pair and departure month."""
    flight_totals = (
        orders.where(is_active())
        .groupBy("flight_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("ticket_quantity").alias("tickets"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    return (
        flight_totals.join(flights, "flight_id")
        .groupBy(
            *CITY_PAIR, F.trunc("departure_time", "month").alias("departure_month")
        )
        .agg(
            F.sum("order_count").alias("order_count"),
            F.zeroifnull(F.sum("tickets")).alias("tickets"),
            money_or_zero(F.sum("revenue")).alias("revenue"),
        )
        .join(get_direct_distances(routes), CITY_PAIR, "left")
    )


def airline_ratings(
    feedback: DataFrame, orders: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return review counts and the average rating per airline.

    An as-of join attributes each review to the customer's latest arrival at or before it: arrivals
    and reviews are unioned into one timeline per customer, and arrivals are forward-filled.
    """
    # Invert the id so that the running max breaks arrival time ties by the lowest flight id.
    arrival = F.struct(
        "arrival_time", F.bitwise_not("flight_id").alias("inverse_id"), "airline"
    )
    arrivals = (
        orders.where(is_active())
        .select("customer_id", "flight_id")
        .distinct()
        .join(flights, "flight_id")
        .select(
            "customer_id",
            F.unix_micros("arrival_time").alias("instant"),
            F.lit(0).alias("is_review"),
            F.col("flight_id").alias("id"),
            arrival.alias("landing"),
        )
    )
    reviews = feedback.select(
        "customer_id",
        F.unix_micros("feedback_date").alias("instant"),
        F.lit(1).alias("is_review"),
        F.col("feedback_id").alias("id"),
        F.when(~violates_check(RATING_RANGE), F.col("rating")).alias("rating"),
    )
    timeline = materialize(
        union_all([arrivals, reviews]).dropna(subset=["customer_id", "instant"])
    )
    slice_spec = SliceSpec.sample(
        timeline, ["customer_id"], ["instant", "is_review", "id"]
    )
    return (
        add_running_aggregates(
            timeline, slice_spec, latest=running_max(F.col("landing"))
        )
        .where((F.col("is_review") == 1) & F.col("latest").isNotNull())
        .groupBy(F.col("latest.airline").alias("airline"))
        .agg(
            F.count("*").alias("feedback_count"),
            F.count("rating").alias("rated_count"),
            F.avg("rating").alias("average_rating"),
        )
    )


def route_customers(orders: DataFrame, flights: DataFrame) -> DataFrame:
    """Count orders and approximate distinct customers per city pair, skipping null customer ids."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .join(flights, "flight_id")
        .groupBy(CITY_PAIR)
        .agg(
            F.count("*").alias("order_count"),
            approx_distinct(F.col("customer_id")).alias("approx_customers"),
        )
    )


def order_quantiles(orders: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the approximate median and upper quantiles of order totals per airline."""
    approx_quantiles = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        orders.where(F.col("total_amount").isNotNull())
        .join(flights, "flight_id")
        .groupBy("airline")
        .agg(
            F.count("*").alias("order_count"),
            *(approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
