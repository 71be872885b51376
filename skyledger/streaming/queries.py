"""Streaming jobs exposed as queries. Each processes a folder's full log in a trial environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schema.tables import LINKED_TABLES
from skyledger.sources.exports import Exports
from skyledger.sources.trial import create_trial_environment
from skyledger.streaming import cancellations, sessions, summaries, tables, traffic
from skyledger.streaming.follow import StreamJob, process_new_files

FILES_PER_BATCH_SETTING = "spark.skyledger.filesPerBatch"


def stream_ingest_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and return deduplicated calls to known procedures, partitioned by call day."""
    return _run_stream_job(spark, folder, traffic.CALL_INGEST)


def stream_call_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count deliveries, distinct calls and late calls per hour and procedure."""
    return _run_stream_job(spark, folder, traffic.CALL_RATES)


def stream_procedure_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streamed calls to all five procedures together and return each call's outcome."""
    return _run_stream_job(spark, folder, tables.ALL_CALLS, *LINKED_TABLES)


def stream_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status after the streamed status calls, and the call that set it."""
    return _run_stream_job(spark, folder, tables.ORDER_STATUS, "flight_order")


def stream_available_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's seats after the streamed changes, enforcing the check constraint."""
    return _run_stream_job(spark, folder, tables.AVAILABLE_SEATS, "flight")


def stream_apply_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals of the orders discounted by streamed calls."""
    return _run_stream_job(
        spark, folder, tables.DISCOUNTS, "flight_order", "discount_code"
    )


def stream_insert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders added by streamed inserts, each with its statement's `seq`."""
    table_names = ("flight_order", "customer_account", "flight")
    return _run_stream_job(spark, folder, tables.ORDER_INSERTS, *table_names)


def stream_feedback_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's review count and average rating, including streamed reviews."""
    table_names = ("customer_account", "customer_feedback")
    return _run_stream_job(spark, folder, summaries.FEEDBACK_SUMMARY, *table_names)


def stream_maintenance_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's maintenance counts and latest date, including streamed entries."""
    return _run_stream_job(
        spark, folder, summaries.MAINTENANCE_STATUS, "flight", "maintenance_log"
    )


def stream_booking_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each customer's orders with a maximum inactivity gap of 30 minutes."""
    return _run_stream_job(spark, folder, sessions.BOOKING_SESSIONS)


def stream_discount_then_cancel(spark: SparkSession, folder: str) -> DataFrame:
    """Return cancellations made within a day after a discount attempt on the same order."""
    return _run_stream_job(spark, folder, cancellations.DISCOUNT_THEN_CANCEL)


def _run_stream_job(
    spark: SparkSession, folder: str, job: StreamJob, *table_names: str
) -> DataFrame:
    exports = Exports(spark, folder)
    env = create_trial_environment(exports, *table_names)
    files_per_batch = int(spark.conf.get(FILES_PER_BATCH_SETTING, "0"))
    return process_new_files(job, env, exports.path(job.source.name), files_per_batch)
