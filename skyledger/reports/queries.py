"""Query entry points for the views, table functions and reports, over exports or an environment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.merge import latest_per_key, union_all
from skyledger.operators.slicing import MIN_BIGINT
from skyledger.reports import customers, flights, orders, promotions
from skyledger.schema import views
from skyledger.schema.calendar import AS_OF, UPCOMING_UNTIL
from skyledger.schema.spec import Definition
from skyledger.sources.catalog import register_in_session
from skyledger.sources.tables import open_tables, read_table, read_tables
from skyledger.writes.seeds import build_loyalty_programs


def customer_orders_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that have a matching customer, with the customer's name."""
    return _register_and_read_view(spark, folder, views.CUSTOMER_ORDERS)


def customer_orders_with_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the customer orders view with the revision adding `ticket_quantity`, and read it."""
    return _register_and_read_view(
        spark, folder, views.CUSTOMER_ORDERS, views.CUSTOMER_ORDERS_WITH_TICKETS
    )


def customer_feedback_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average rating and review count for each customer."""
    return _register_and_read_view(spark, folder, views.CUSTOMER_FEEDBACK_SUMMARY)


def flight_maintenance_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and completed maintenance entries for each flight."""
    return _register_and_read_view(spark, folder, views.FLIGHT_MAINTENANCE_STATUS)


def get_customer_flight_history(
    spark: SparkSession, folder: str, customer_id: int | None = 7
) -> DataFrame:
    """Return one customer's orders with flight details, numbered oldest first.

    The SQL table function of the same name returns the same rows, sorted instead of numbered.
    """
    register_in_session(open_tables(spark, folder), views.CUSTOMER_FLIGHT_HISTORY)
    return customers.flight_history(
        spark.table("flight_order"), spark.table("flight"), customer_id
    )


def get_upcoming_flights(
    spark: SparkSession,
    folder: str,
    start: datetime | None = AS_OF,
    end: datetime | None = UPCOMING_UNTIL,
) -> DataFrame:
    """Return flights departing between `start` and `end`, inclusive."""
    register_in_session(open_tables(spark, folder), views.UPCOMING_FLIGHTS)
    return spark.sql("SELECT * FROM get_upcoming_flights(?, ?)", [start, end])


def orders_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's position when sorted by order date, nulls last."""
    numbered_orders = customers.with_sort_position(
        read_table(spark, folder, "flight_order")
    )
    return numbered_orders.select(
        "order_id", "customer_id", "order_date", "sort_position"
    )


def flight_history_all_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the numbered flight history of every customer."""
    tables = read_tables(spark, folder, "customer_account", "flight_order", "flight")
    return customers.flight_histories(*tables)


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One line per customer on orders, spend and feedback."""
    tables = read_tables(
        spark, folder, "customer_account", "flight_order", "customer_feedback"
    )
    return customers.overview(*tables)


def top_customers_per_airline(
    spark: SparkSession, folder: str, top_n: int = 10
) -> DataFrame:
    """Return each airline's highest-spending customers."""
    tables = read_tables(spark, folder, "customer_account", "flight_order", "flight")
    return customers.top_spenders(*tables, top_n)


def overlapping_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose flight times overlap another booking by the same customer."""
    tables = read_tables(spark, folder, "flight_order", "flight")
    return customers.overlapping_bookings(*tables)


def loyalty_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's spend-based loyalty program and points.

    Uses each program's latest stored multiplier, falling back to seed data for missing programs.
    """
    source = open_tables(spark, folder)
    programs = build_loyalty_programs(spark).withColumn("rank", F.lit(MIN_BIGINT))
    if source.has("loyalty_program"):
        stored_programs = source.read("loyalty_program").withColumnRenamed(
            "program_id", "rank"
        )
        programs = latest_per_key(
            union_all([programs, stored_programs]), ["program_name"], "rank"
        )
    return customers.loyalty_points(
        *source.read_all("customer_account", "flight_order"), programs
    )


def flight_load_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each flight's load factor from tickets sold and remaining seats."""
    return flights.load_factors(*read_tables(spark, folder, "flight", "flight_order"))


def upcoming_flights_open_maintenance(
    spark: SparkSession,
    folder: str,
    start: datetime = AS_OF,
    end: datetime = UPCOMING_UNTIL,
) -> DataFrame:
    """Return upcoming flights with open maintenance, and the bookings affected."""
    tables = read_tables(spark, folder, "maintenance_log", "flight_order")
    return flights.open_maintenance(
        get_upcoming_flights(spark, folder, start, end), *tables
    )


def route_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and tickets by city pair and departure month."""
    tables = read_tables(spark, folder, "flight_order", "flight", "flight_route")
    return flights.monthly_route_revenue(*tables)


def airline_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute airline ratings from post-flight reviews."""
    tables = read_tables(spark, folder, "customer_feedback", "flight_order", "flight")
    return flights.airline_ratings(*tables)


def approx_route_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct customer count per city pair."""
    return flights.route_customers(
        *read_tables(spark, folder, "flight_order", "flight")
    )


def approx_order_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper quantiles of order totals per airline."""
    return flights.order_quantiles(
        *read_tables(spark, folder, "flight_order", "flight")
    )


def upcoming_flights_per_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the departure count, available seats and lowest bookable price per promotion."""
    return promotions.flights_per_promotion(
        *read_tables(spark, folder, "promotions", "flight")
    )


def best_promotion_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best promotion active on each order's date, and the discounted total."""
    return promotions.best_per_order(
        *read_tables(spark, folder, "promotions", "flight_order")
    )


def discount_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage and reuse counts per discount code, parsed from the audit log."""
    tables = read_tables(spark, folder, "order_audit_log", "discount_code")
    return orders.discount_usage(*tables)


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose total does not reconcile with fare, quantity and audited discounts."""
    tables = read_tables(spark, folder, "flight_order", "flight", "order_audit_log")
    return orders.unreconciled_totals(*tables)


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status history, with a validity interval per status."""
    tables = read_tables(spark, folder, "flight_order", "procedure_calls")
    return orders.status_history(*tables)


def _register_and_read_view(
    spark: SparkSession, folder: str, *revisions: Definition
) -> DataFrame:
    register_in_session(open_tables(spark, folder), *revisions)
    return spark.table(revisions[-1].name)
