"""Streaming jobs that apply writes to the booking tables using the same code as the batch jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schema.tables import DECLARED, INSERT_STATEMENTS, PROCEDURE_CALLS
from skyledger.sources.environment import Draft, Snapshot
from skyledger.streaming.follow import StreamJob
from skyledger.writes.calls import apply_calls, with_call_counts
from skyledger.writes.inserts import run_inserts, statements_with_rows
from skyledger.writes.journal import CALL_JOURNAL, STATEMENT_JOURNAL
from skyledger.writes.procedures import (
    APPLY_DISCOUNT,
    UPDATE_AVAILABLE_SEATS,
    UPDATE_ORDER_STATUS,
    Procedure,
)


def _build_update_job(
    name: str, procedure: Procedure, select_result: Callable[[DataFrame], DataFrame]
) -> StreamJob:
    """Build a job that applies one procedure's calls and reports its table with call counts."""

    def prepare(draft: Draft) -> None:
        draft.create(CALL_JOURNAL)
        if procedure.appends_to:
            draft.create(DECLARED[procedure.appends_to])

    return StreamJob(
        name,
        PROCEDURE_CALLS,
        apply=partial(apply_calls, only=[procedure]),
        result=lambda stored: select_result(with_call_counts(stored, procedure)),
        prepare=prepare,
    )


def _statuses(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "status", "last_seq")


def _seat_balances(flights: DataFrame) -> DataFrame:
    return flights.select(
        "flight_id", "available_seats", "applied_calls", "rejected_calls"
    )


def _discounted_totals(orders: DataFrame) -> DataFrame:
    applied_count = F.col("applied_calls")
    discounted = orders.where(applied_count > 0)
    return discounted.select(
        "order_id", "total_amount", applied_count.alias("discounts_applied")
    )


def _inserted_orders(stored: Snapshot) -> DataFrame:
    statements = statements_with_rows(stored, "flight_order")
    return statements.where(F.col("reason").isNull()).drop("reason")


def _call_outcomes(stored: Snapshot) -> DataFrame:
    return stored.read(CALL_JOURNAL.name).select("seq", "procedure_name", "outcome")


ALL_CALLS = StreamJob(
    "procedure_calls",
    PROCEDURE_CALLS,
    apply=apply_calls,
    result=_call_outcomes,
    prepare=lambda draft: draft.create(CALL_JOURNAL),
)
ORDER_STATUS = _build_update_job("order_status", UPDATE_ORDER_STATUS, _statuses)
AVAILABLE_SEATS = _build_update_job(
    "available_seats", UPDATE_AVAILABLE_SEATS, _seat_balances
)
DISCOUNTS = _build_update_job("discounts", APPLY_DISCOUNT, _discounted_totals)

# IDs follow `seq` order within a batch and arrival order across batches, so they never change.
ORDER_INSERTS = StreamJob(
    "order_inserts",
    INSERT_STATEMENTS,
    apply=partial(run_inserts, only=["flight_order"]),
    result=_inserted_orders,
    prepare=lambda draft: draft.create(STATEMENT_JOURNAL),
)
