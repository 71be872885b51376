"""Model queries over exports or an environment. Each query trains a model and then scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.models.abuse import compute_abuse_scores
from skyledger.models.cancellations import score_cancellations
from skyledger.models.demand import forecast_month
from skyledger.models.fares import expected_fares
from skyledger.models.ratings import ratings_from_text
from skyledger.models.segments import segment
from skyledger.schema.calendar import AS_OF, FORECAST_FROM, SCORED_FROM
from skyledger.sources.tables import read_table, read_tables


def predict_cancellations(
    spark: SparkSession, folder: str, cutoff: datetime = SCORED_FROM
) -> DataFrame:
    """Predict the cancellation probability of each order dated on or after `cutoff`."""
    return score_cancellations(
        *read_tables(spark, folder, "flight_order", "flight"), cutoff
    )


def predict_fares(
    spark: SparkSession, folder: str, cutoff: datetime = AS_OF
) -> DataFrame:
    """Predict the price of each flight departing on or after `cutoff`."""
    return expected_fares(*read_tables(spark, folder, "flight", "flight_route"), cutoff)


def predict_ratings(
    spark: SparkSession, folder: str, cutoff: datetime = SCORED_FROM
) -> DataFrame:
    """Predict a rating from the text of each review dated on or after `cutoff`."""
    return ratings_from_text(read_table(spark, folder, "customer_feedback"), cutoff)


def forecast_daily_orders(
    spark: SparkSession, folder: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Return each airline's forecast and actual orders for every day of a month."""
    return forecast_month(
        *read_tables(spark, folder, "flight_order", "flight"), start.date()
    )


def segment_customers(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, num_segments: int = 5
) -> DataFrame:
    """Segment customers by booking recency, order count and spend (RFM)."""
    tables = read_tables(spark, folder, "customer_account", "flight_order")
    return segment(*tables, as_of.date(), num_segments)


def detect_discount_abuse(spark: SparkSession, folder: str) -> DataFrame:
    """Score customers for discount code guessing and stacking."""
    table_names = (
        "procedure_calls",
        "order_audit_log",
        "flight_order",
        "discount_code",
    )
    return compute_abuse_scores(*read_tables(spark, folder, *table_names))
