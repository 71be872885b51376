"""Flag cancellations that follow a discount attempt on the same order within a day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import to_micros
from skyledger.operators.running import count_where, running_max, add_running_aggregates
from skyledger.operators.slicing import SliceSpec
from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.schema.tables import PROCEDURE_CALLS
from skyledger.sources.environment import Draft
from skyledger.sources.scratch import materialize
from skyledger.streaming.follow import StreamJob
from skyledger.writes.journal import get_unprocessed_writes
from skyledger.writes.procedures import (
    APPLY_DISCOUNT,
    UPDATE_ORDER_STATUS,
    is_call_to_any,
)

LOOKBACK_WINDOW = timedelta(hours=24)

_CALL = tuple(map(PROCEDURE_CALLS.column, ("seq", "order_id", "called_at")))
DISCOUNT_AND_CANCEL_CALLS = TableSpec(
    "discount_and_cancel_calls",
    "operations",
    (*_CALL, ColumnSpec("is_attempt", "boolean")),
)
FLAGGED_CANCELLATIONS = TableSpec(
    "flagged_cancellations",
    "operations",
    (
        *_CALL,
        ColumnSpec("discount_attempts", "bigint"),
        ColumnSpec("last_attempt_at", "timestamp"),
    ),
)

# Tie-break order for events with the same timestamp, which makes both lookback bounds inclusive.
_WINDOW_OPENS, _ATTEMPT, _WINDOW_CLOSES = -1, 0, 1


def flag_cancellations(calls: DataFrame) -> DataFrame:
    """Return the cancellations that have discount attempts in their lookback window.

    Each row includes the attempt count and the latest attempt time. The count is the difference
    between the order's running attempt counts at the end and start of the window, which avoids a
    self-join that would explode on orders with many calls.
    """
    edge = F.col("edge")
    called_at = F.col("called_at")
    edges = F.when(F.col("is_attempt"), F.lit([_ATTEMPT]))
    events = calls.withColumn(
        "edge", F.explode(edges.otherwise(F.lit([_WINDOW_OPENS, _WINDOW_CLOSES])))
    )
    offset = F.when(edge == _WINDOW_OPENS, to_micros(LOOKBACK_WINDOW)).otherwise(0)
    running_totals = add_running_aggregates(
        events,
        SliceSpec.sample(
            events, ["order_id"], [F.unix_micros(called_at) - offset, edge, "seq"]
        ),
        attempts=count_where(F.col("is_attempt")),
        latest=running_max(F.when(F.col("is_attempt"), called_at)),
    )
    return (
        running_totals.where(~F.col("is_attempt"))
        .groupBy("seq", "order_id", "called_at")
        .agg(
            F.sum(edge * F.col("attempts")).alias("discount_attempts"),
            F.max("latest").alias("last_attempt_at"),
        )
        .where(F.col("discount_attempts") > 0)
    )


def _process_batch(draft: Draft, batch: DataFrame) -> None:
    """Append the batch's attempts and cancellations, and recompute the affected cancellations."""
    is_attempt = is_call_to_any(APPLY_DISCOUNT)
    is_cancellation = is_call_to_any(UPDATE_ORDER_STATUS) & (
        F.col("new_status") == "Cancelled"
    )
    relevant_calls = batch.where(
        (is_attempt | is_cancellation) & F.col("order_id").isNotNull()
    )
    snapshot = draft.snapshot()
    new_calls = get_unprocessed_writes(
        relevant_calls.withColumn("is_attempt", is_attempt).select(
            DISCOUNT_AND_CANCEL_CALLS.names
        ),
        snapshot,
        DISCOUNT_AND_CANCEL_CALLS,
    )
    draft.append(DISCOUNT_AND_CANCEL_CALLS, new_calls)
    if not snapshot.has_files(DISCOUNT_AND_CANCEL_CALLS.name):
        draft.replace(FLAGGED_CANCELLATIONS, flag_cancellations(new_calls))
        return

    # A new call affects cancellations up to a day later, and each of those needs a day of history.
    called_at = F.col("called_at")
    first = F.col("first")
    last = F.col("last")
    time_ranges = materialize(
        new_calls.groupBy("order_id").agg(
            F.min(called_at).alias("first"), F.max(called_at).alias("last")
        )
    )
    history = materialize(
        snapshot.read(DISCOUNT_AND_CANCEL_CALLS.name)
        .where(called_at >= time_ranges.select(F.min(first) - LOOKBACK_WINDOW).scalar())
        .join(time_ranges, "order_id")
        .where(called_at.between(first - LOOKBACK_WINDOW, last + LOOKBACK_WINDOW))
        .select(DISCOUNT_AND_CANCEL_CALLS.names)
    )
    recomputed = flag_cancellations(new_calls.unionByName(history)).join(
        time_ranges, "order_id"
    )
    draft.upsert(FLAGGED_CANCELLATIONS, recomputed.where(called_at >= first))


DISCOUNT_THEN_CANCEL = StreamJob(
    "discount_then_cancel",
    PROCEDURE_CALLS,
    _process_batch,
    result=lambda snapshot: snapshot.read(FLAGGED_CANCELLATIONS.name),
    prepare=lambda draft: draft.create(FLAGGED_CANCELLATIONS),
)
