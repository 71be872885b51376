"""Basic listings and aggregates, each a single scan, filter, join or group-by over the exports.

They demonstrate the SQL semantics that the views and procedures rely on, especially null handling.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.bookings import format_discount_note, is_unexpired
from skyledger.functions.conversion import convert
from skyledger.functions.money import apply_percent_discount
from skyledger.functions.times import fixed_now
from skyledger.operators.merge import skew_safe_left_join
from skyledger.schema.calendar import AS_OF, SCORED_FROM
from skyledger.schema.tables import FLIGHT_ORDER, RATING_RANGE
from skyledger.sources.exports import Exports
from skyledger.sources.tables import read_table, read_tables
from skyledger.writes.procedures import (
    APPLY_DISCOUNT,
    UPDATE_AVAILABLE_SEATS,
    is_call_to_any,
)
from skyledger.writes.seeds import build_discount_codes


def stored_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read all orders using the declared schema."""
    return read_table(spark, folder, "flight_order")


def timetable(spark: SparkSession, folder: str) -> DataFrame:
    """Return all flights, with columns selected and renamed for a departure board."""
    flights = read_table(spark, folder, "flight")
    return flights.select(
        "flight_id",
        F.col("departure_time").alias("departs_at"),
        F.col("departure_city").alias("origin"),
        F.col("arrival_city").alias("destination"),
        F.col("airline").alias("operated_by"),
    )


def orders_with_status(
    spark: SparkSession, folder: str, status: str | None = "Pending"
) -> DataFrame:
    """Filter orders by exact status. A null `status` matches no rows, including null statuses."""
    return read_table(spark, folder, "flight_order").where(
        F.col("status") == F.lit(status)
    )


def rated_reviews_between(
    spark: SparkSession,
    folder: str,
    start: datetime = SCORED_FROM,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return reviews within the date range and the valid rating range, both inclusive."""
    feedback = read_table(spark, folder, "customer_feedback")
    has_valid_rating = F.col("rating").between(RATING_RANGE.low, RATING_RANGE.high)
    return feedback.where(F.col("feedback_date").between(start, end) & has_valid_rating)


def orders_with_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join orders to flights, dropping orders with a null or unmatched `flight_id`."""
    orders, flights = read_tables(spark, folder, "flight_order", "flight")
    return orders.join(flights, "flight_id").select(
        "order_id", "flight_id", "airline", "departure_time", "price", "total_amount"
    )


def customers_with_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Left join customers to reviews. Customers without reviews appear once, with nulls."""
    customers, feedback = read_tables(
        spark, folder, "customer_account", "customer_feedback"
    )
    joined = skew_safe_left_join(customers, feedback, "customer_id")
    return joined.select("customer_id", "last_name", "feedback_id", "rating")


def flights_per_service(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights per airline and city pair."""
    flights = read_table(spark, folder, "flight")
    by_service = flights.groupBy("airline", "departure_city", "arrival_city")
    return by_service.agg(F.count("*").alias("flight_count"))


def audit_entries_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Count each order's audit rows and those with a non-null date, defaulting to 0."""
    orders, audit_log = read_tables(spark, folder, "flight_order", "order_audit_log")
    counts = audit_log.groupBy("order_id").agg(
        F.count("audit_id").alias("entries"),
        F.count("change_date").alias("dated_entries"),
    )
    return orders.select("order_id").join(counts, "order_id", "left").fillna(0)


def monthly_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average stored rating per month, ignoring nulls, or null if there are none."""
    feedback = read_table(spark, folder, "customer_feedback")
    by_month = feedback.groupBy(
        F.trunc("feedback_date", "month").alias("feedback_month")
    )
    return by_month.agg(F.avg("rating").alias("average_rating"))


def monthly_completed_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Count each month's maintenance entries and those whose status is exactly 'completed'."""
    entries = read_table(spark, folder, "maintenance_log")
    completed_flag = F.when(F.col("maintenance_status") == "completed", 1).otherwise(0)
    by_month = entries.groupBy(
        F.trunc("maintenance_date", "month").alias("maintenance_month")
    )
    return by_month.agg(
        F.count("*").alias("entries"), F.sum(completed_flag).alias("completed")
    )


def maintenance_states(spark: SparkSession, folder: str) -> DataFrame:
    """Label maintenance entries 'done' if exactly 'completed', else 'open' (including nulls)."""
    state = F.when(F.col("maintenance_status") == "completed", "done").otherwise("open")
    entries = read_table(spark, folder, "maintenance_log")
    return entries.select("log_id", "maintenance_status", state.alias("work_state"))


def drifted_values_as_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Cast schema-drifted orders' dates and totals to the declared types, and IDs to strings."""
    drifted_orders = Exports(spark, folder).read_as_found("drifted_orders")
    source_types = dict(drifted_orders.dtypes)
    cast_columns = (
        convert(F.col(name), source_types[name], FLIGHT_ORDER.column(name)).value.alias(
            name
        )
        for name in ("order_date", "total_amount")
    )
    return drifted_orders.select(
        "row_no", F.col("order_id").cast("string").alias("order_label"), *cast_columns
    )


def seat_change_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the available seats after each seat change in isolation, or null on overflow."""
    call_log, flights = read_tables(spark, folder, "procedure_calls", "flight")
    changes = call_log.where(is_call_to_any(UPDATE_AVAILABLE_SEATS)).select(
        "seq", "flight_id", "seat_change"
    )
    seats_after = F.try_add("available_seats", "seat_change").alias("seats_after")
    return (
        changes.distinct()
        .join(flights, "flight_id")
        .select(*changes.columns, seats_after)
    )


def discount_calls_with_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich discount calls with the code's ID, percentage and expiry, or nulls if unmatched."""
    call_log, codes = read_tables(spark, folder, "procedure_calls", "discount_code")
    calls = call_log.where(is_call_to_any(APPLY_DISCOUNT)).select(
        "seq", "called_at", "order_id", "code"
    )
    discount_columns = ("discount_id", "discount_percentage", "expiry_date")
    return (
        calls.distinct()
        .join(codes, "code", "left")
        .select(*calls.columns, *discount_columns)
    )


def valid_discount_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Return discount calls whose code exists and had not expired at call time."""
    calls = discount_calls_with_terms(spark, folder)
    return calls.where(is_unexpired(F.col("expiry_date"), F.col("called_at")))


def discount_previews(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the order total after applying each valid discount call in isolation."""
    orders = read_table(spark, folder, "flight_order")
    discounted_amount = apply_percent_discount(
        F.col("total_amount"), F.col("discount_percentage")
    )
    calls_with_orders = valid_discount_calls(spark, folder).join(orders, "order_id")
    return calls_with_orders.select(
        "seq",
        "order_id",
        "total_amount",
        "discount_percentage",
        discounted_amount.alias("reduced_amount"),
    )


def discount_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Format the audit message for each valid discount call. A null percentage renders as empty."""
    note = format_discount_note(F.col("code"), F.col("discount_percentage"))
    return valid_discount_calls(spark, folder).select(
        "seq", note.alias("change_description")
    )


def standing_code_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best seeded discount code valid on each order's date, and the discounted total."""
    code_struct = F.struct("discount_percentage", "code", "expiry_date")
    seed_codes = build_discount_codes(spark).agg(F.collect_list(code_struct)).scalar()
    valid_codes = F.filter(
        "standing", lambda code: is_unexpired(code.expiry_date, F.col("order_date"))
    )
    orders = read_table(spark, folder, "flight_order").withColumn(
        "standing", seed_codes
    )
    discounted_amount = apply_percent_discount(
        F.col("total_amount"), F.col("best.discount_percentage")
    )
    return orders.withColumn("best", F.array_max(valid_codes)).select(
        "order_id",
        "best.code",
        "best.expiry_date",
        discounted_amount.alias("reduced_amount"),
    )


def order_ages(
    spark: SparkSession, folder: str, as_of: datetime | None = AS_OF
) -> DataFrame:
    """Return each order's age in days at `as_of`, or at a fixed current timestamp if it is None."""
    reference_time = fixed_now(as_of)
    orders = read_table(spark, folder, "flight_order")
    return orders.select(
        "order_id",
        reference_time.alias("as_of"),
        F.date_diff(reference_time, "order_date").alias("age_days"),
    )
