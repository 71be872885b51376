"""Customer reports with one row per customer or per customer order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.bookings import is_active
from skyledger.functions.money import money_or_zero
from skyledger.functions.times import nulls_last
from skyledger.operators.running import add_row_numbers, add_running_aggregates, total
from skyledger.operators.slicing import SliceSpec
from skyledger.sources.scratch import materialize

# Minimum qualifying spend for each loyalty program.
PROGRAM_THRESHOLDS = {"Silver": 0, "Gold": 2_500, "Platinum": 10_000}

HISTORY_COLUMNS = (
    "order_id",
    "airline",
    "departure_city",
    "arrival_city",
    "order_date",
    "status",
    "total_amount",
)


def history_sort_order() -> list[Column]:
    """Return the order history sort keys: order date (nulls last), then order id."""
    return [nulls_last("order_date"), F.col("order_id")]


def with_sort_position(orders: DataFrame) -> DataFrame:
    """Add `sort_position`, a 1-based row number across all orders, oldest first."""
    return add_row_numbers(
        orders, SliceSpec.sample(orders, [], history_sort_order()), "sort_position"
    )


def flight_history(
    orders: DataFrame, flights: DataFrame, customer_id: int | None
) -> DataFrame:
    """Return one customer's orders and flights, numbered oldest first in `history_position`."""
    customer_orders = orders.where(F.col("customer_id") == F.lit(customer_id))
    # Materialize the join so that orders and flights are scanned only once.
    bookings = materialize(
        customer_orders.join(flights, "flight_id").select(*HISTORY_COLUMNS)
    )
    return add_row_numbers(
        bookings,
        SliceSpec.sample(bookings, [], history_sort_order()),
        "history_position",
    )


def flight_histories(
    customers: DataFrame, orders: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return each customer's orders and flights, numbered oldest first in `history_position`."""
    bookings = orders.join(flights, "flight_id").join(
        customers, "customer_id", "left_semi"
    )
    slice_spec = SliceSpec.sample(orders, ["customer_id"], history_sort_order())
    numbered = add_row_numbers(bookings, slice_spec, "history_position")
    return numbered.select("customer_id", "history_position", *HISTORY_COLUMNS)


def overview(customers: DataFrame, orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Summarize orders, spend and reviews per customer, pre-aggregating to avoid join fan-out."""
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.sum("ticket_quantity").alias("tickets"),
        F.sum("total_amount").alias("total_spent"),
        F.max("order_date").alias("last_order_date"),
    )
    feedback_stats = feedback.groupBy("customer_id").agg(
        F.count("*").alias("feedback_count"), F.avg("rating").alias("average_rating")
    )
    return (
        customers.select("customer_id", "first_name", "last_name")
        .join(order_stats, "customer_id", "left")
        .join(feedback_stats, "customer_id", "left")
        .fillna(0, ["order_count", "tickets", "feedback_count"])
        .withColumn("total_spent", money_or_zero(F.col("total_spent")))
    )


def top_spenders(
    customers: DataFrame, orders: DataFrame, flights: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` customers per airline, ranked by spend on active orders."""
    spend = (
        orders.where(is_active() & F.col("total_amount").isNotNull())
        .join(flights, "flight_id")
        .groupBy("airline", "customer_id")
        .agg(
            F.sum("total_amount").alias("total_spent"),
            F.count("*").alias("order_count"),
        )
        .join(customers, "customer_id")
    )
    # Spark applies the top-N limit within each task before shuffling by airline.
    spend_window = Window.partitionBy("airline").orderBy(
        F.desc("total_spent"), "customer_id"
    )
    return spend.select(
        "airline",
        F.row_number().over(spend_window).alias("spend_rank"),
        "customer_id",
        "first_name",
        "last_name",
        "total_spent",
        "order_count",
    ).where(F.col("spend_rank") <= top_n)


def overlapping_bookings(orders: DataFrame, flights: DataFrame) -> DataFrame:
    """The live orders whose customer is in the air on another order at the same time.

    No pairs are formed. An order overlaps those that depart before it lands, less those that land
    by the time it departs, and both are running counts along the customer's timeline.
    """
    booking_keys = ["customer_id", "flight_id"]
    active_orders = orders.where(is_active() & F.col("customer_id").isNotNull())
    valid_flights = flights.where(F.col("arrival_time") > F.col("departure_time"))
    # `departs` is 0 for arrivals, so they sort before departures with the same timestamp.
    event_columns = F.posexplode(F.array("arrival_time", "departure_time")).alias(
        "departs", "instant"
    )
    events = materialize(
        active_orders.groupBy(booking_keys)
        .count()
        .join(valid_flights, "flight_id")
        .select(*booking_keys, "count", event_columns)
    )

    is_departure = F.col("departs") == 1
    order_count = F.col("count")
    sort_keys = [F.unix_micros("instant"), "departs", "flight_id"]
    running_counts = add_running_aggregates(
        events,
        SliceSpec.sample(events, ["customer_id"], sort_keys),
        departed=total(F.when(is_departure, order_count)),
        landed=total(F.when(~is_departure, order_count)),
    )
    signed_count = F.when(is_departure, -F.col("landed")).otherwise(F.col("departed"))
    overlap_counts = running_counts.groupBy(booking_keys).agg(
        (F.sum(signed_count) - 1).alias("overlapping_orders"),
        (F.max(order_count) - 1).alias("same_flight_orders"),
    )
    overlapping = materialize(overlap_counts.where(F.col("overlapping_orders") > 0))
    return active_orders.join(overlapping, booking_keys).select(
        "order_id", *overlapping.columns
    )


def loyalty_points(
    customers: DataFrame, orders: DataFrame, programs: DataFrame
) -> DataFrame:
    """Return each customer's loyalty program and points.

    Each active order with a positive total earns `floor(total_amount)` base points. The sum of
    those totals determines the program. Points are base points times its multiplier, rounded down.
    """
    qualifying_totals = (
        orders.where(is_active() & (F.col("total_amount") > 0))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("qualifying_orders"),
            F.sum("total_amount").alias("qualifying_spend"),
            F.sum(F.floor("total_amount").cast("bigint")).alias("base_points"),
        )
    )
    spend = money_or_zero(F.col("qualifying_spend"))
    programs_desc = sorted(PROGRAM_THRESHOLDS, key=PROGRAM_THRESHOLDS.get, reverse=True)
    program = F.coalesce(
        *(F.when(spend >= PROGRAM_THRESHOLDS[p], p) for p in programs_desc)
    )
    points = F.floor(F.col("base_points") * F.col("points_multiplier")).cast("bigint")
    return (
        customers.join(qualifying_totals, "customer_id", "left")
        .fillna(0, ["qualifying_orders", "base_points"])
        .withColumn("program_name", program)
        .join(programs, "program_name", "left")
        .select(
            "customer_id",
            "program_name",
            "points_multiplier",
            "qualifying_orders",
            spend.alias("qualifying_spend"),
            "base_points",
            points.alias("points"),
        )
    )
