"""Join promotions to the flights and orders within their date ranges.

Date ranges are exploded into one row per day, which turns a range join into an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.money import apply_percent_discount
from skyledger.sources.scratch import materialize


def flights_per_promotion(promotions: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the departure count, available seats and lowest bookable price per promotion."""
    has_seats = F.col("available_seats") > 0
    flights_with_day = flights.withColumn("day", F.to_date("departure_time"))
    daily_stats = flights_with_day.groupBy("day").agg(
        F.count("*").alias("flights"),
        F.sum(F.when(has_seats, F.col("available_seats"))).alias("seats"),
        F.min(F.when(has_seats, F.col("price"))).alias("price"),
    )
    return (
        _explode_active_days(promotions, daily_stats)
        .join(daily_stats, "day", "left")
        .groupBy("promotion_id", "name")
        .agg(
            F.zeroifnull(F.sum("flights")).alias("flight_count"),
            F.zeroifnull(F.sum("seats")).alias("open_seats"),
            F.min("price").alias("lowest_price"),
        )
    )


def best_per_order(promotions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the highest-percentage promotion on each order's date, and the discounted total."""
    percentage = F.col("discount_percentage")
    orders_with_day = orders.withColumn("day", F.to_date("order_date"))
    # At most one row per calendar day. Materialize it so Spark has an accurate size estimate.
    best_by_day = materialize(
        _explode_active_days(promotions.where(percentage > 0), orders_with_day)
        .groupBy("day")
        .agg(
            F.min_by("promotion_id", F.struct(-percentage, "promotion_id")).alias(
                "promotion_id"
            ),
            F.max(percentage).alias("discount_percentage"),
        )
    )
    discounted_amount = apply_percent_discount(
        F.col("total_amount"), F.zeroifnull(percentage)
    )
    return orders_with_day.join(best_by_day, "day", "left").select(
        "order_id",
        "promotion_id",
        percentage,
        discounted_amount.alias("promoted_amount"),
    )


def _explode_active_days(promotions: DataFrame, facts: DataFrame) -> DataFrame:
    """Explode promotions into one row per active `day`, clipped to the date range of `facts`.

    A promotion with no days in that range produces one row with a null `day`.
    """
    date_bounds = facts.agg(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    first_day = F.greatest("start_date", "span.first")
    last_day = F.least("end_date", "span.last")
    active_days = F.when(
        F.col("span.first").isNotNull() & (first_day <= last_day),
        F.sequence(first_day, last_day),
    )
    return (
        promotions.withColumn("span", date_bounds)
        .withColumn("day", F.explode_outer(active_days))
        .drop("span")
    )
