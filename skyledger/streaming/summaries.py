"""Streaming jobs that append reviews and maintenance entries and summarize them incrementally."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.schema.tables import PROCEDURE_CALLS
from skyledger.sources.environment import Draft, Snapshot
from skyledger.streaming.follow import StreamJob
from skyledger.streaming.tallies import IncrementalAggregate
from skyledger.writes.calls import apply_calls
from skyledger.writes.procedures import ADD_MAINTENANCE_LOG, RECORD_FEEDBACK, Procedure

FEEDBACK_AGGREGATE = IncrementalAggregate(
    TableSpec(
        "feedback_tally",
        "operations",
        (
            ColumnSpec("customer_id", "bigint", required=True),
            ColumnSpec("feedback_count", "bigint"),
            ColumnSpec("rated_count", "bigint"),
            ColumnSpec("rating_sum", "bigint"),
        ),
    ),
    {"feedback_count": F.sum, "rated_count": F.sum, "rating_sum": F.sum},
)

MAINTENANCE_AGGREGATE = IncrementalAggregate(
    TableSpec(
        "maintenance_tally",
        "operations",
        (
            ColumnSpec("flight_id", "bigint", required=True),
            ColumnSpec("maintenance_count", "bigint"),
            ColumnSpec("completed_maintenance", "bigint"),
            ColumnSpec("last_maintenance", "timestamp"),
        ),
    ),
    {
        "maintenance_count": F.sum,
        "completed_maintenance": F.sum,
        "last_maintenance": F.max,
    },
)


def _build_summary_job(
    name: str,
    procedure: Procedure,
    aggregate: IncrementalAggregate,
    to_contributions: Callable[[DataFrame], DataFrame],
    read_result: Callable[[Snapshot], DataFrame],
) -> StreamJob:
    """Build a job that applies a procedure's calls and incrementally aggregates the appended rows.

    Rows appended by other jobs are included. If the table is rewritten, the aggregate is rebuilt.
    """
    table = procedure.appends_to
    bookmark_key = f"read for {aggregate.spec.name}"

    def aggregate_new_rows(draft: Draft) -> None:
        marks = draft.manifest.marks
        if bookmark_key in marks and marks[bookmark_key] == draft.bookmark(table):
            return
        rows = draft.appended_since(table, marks.get(bookmark_key))
        if rows is None:
            rows = draft.read(table)
            draft.drop(aggregate.spec.name)
        aggregate.add(draft, to_contributions(rows))
        marks[bookmark_key] = draft.bookmark(table)

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        apply_calls(draft, batch, only=[procedure])
        aggregate_new_rows(draft)

    return StreamJob(
        name, PROCEDURE_CALLS, apply_batch, read_result, prepare=aggregate_new_rows
    )


def _review_contributions(feedback: DataFrame) -> DataFrame:
    return feedback.select(
        "customer_id",
        F.lit(1).alias("feedback_count"),
        F.col("rating").isNotNull().cast("int").alias("rated_count"),
        F.col("rating").alias("rating_sum"),
    )


def _feedback_summary(stored: Snapshot) -> DataFrame:
    customers = stored.read("customer_account")
    feedback_totals = stored.read(FEEDBACK_AGGREGATE.spec.name)
    return customers.join(feedback_totals, "customer_id", "left").select(
        "customer_id",
        F.zeroifnull("feedback_count").alias("feedback_count"),
        F.try_divide("rating_sum", "rated_count").alias("average_rating"),
    )


def _maintenance_contributions(entries: DataFrame) -> DataFrame:
    is_completed = F.col("maintenance_status").eqNullSafe("completed")
    return entries.select(
        "flight_id",
        F.lit(1).alias("maintenance_count"),
        is_completed.cast("int").alias("completed_maintenance"),
        F.col("maintenance_date").alias("last_maintenance"),
    )


def _maintenance_status(stored: Snapshot) -> DataFrame:
    flights = stored.read("flight").select("flight_id")
    return flights.join(
        stored.read(MAINTENANCE_AGGREGATE.spec.name), "flight_id", "left"
    ).fillna(0)


FEEDBACK_SUMMARY = _build_summary_job(
    "feedback_summary",
    RECORD_FEEDBACK,
    FEEDBACK_AGGREGATE,
    _review_contributions,
    _feedback_summary,
)
MAINTENANCE_STATUS = _build_summary_job(
    "maintenance_status",
    ADD_MAINTENANCE_LOG,
    MAINTENANCE_AGGREGATE,
    _maintenance_contributions,
    _maintenance_status,
)
