"""Streaming jobs that ingest deduplicated procedure calls and track call volume."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import union_all
from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.schema.tables import PROCEDURE_CALLS
from skyledger.sources.environment import Draft, Snapshot
from skyledger.streaming.follow import StreamJob
from skyledger.streaming.tallies import IncrementalAggregate
from skyledger.writes.journal import get_unprocessed_writes
from skyledger.writes.procedures import PROCEDURES, is_call_to_any

LATENESS_THRESHOLD = timedelta(hours=1)

LANDED_CALLS = TableSpec(
    "landed_calls",
    "operations",
    (
        *PROCEDURE_CALLS.columns,
        ColumnSpec("is_late", "boolean"),
        ColumnSpec("call_day", "date"),
    ),
    partitioned_by="call_day",
)
UNKNOWN_CALLS = replace(PROCEDURE_CALLS, name="unknown_calls")

COUNTED_CALLS = TableSpec(
    "counted_calls", "operations", (PROCEDURE_CALLS.column("seq"),)
)
HOURLY_CALLS = IncrementalAggregate(
    TableSpec(
        "hourly_calls",
        "operations",
        (
            ColumnSpec("hour_start", "timestamp", required=True),
            ColumnSpec("procedure_name", "string", required=True),
            ColumnSpec("deliveries", "bigint"),
            ColumnSpec("call_count", "bigint"),
            ColumnSpec("late_calls", "bigint"),
        ),
        key_size=2,
    ),
    {"deliveries": F.sum, "call_count": F.sum, "late_calls": F.sum},
)


def _is_late() -> Column:
    return F.col("received_at") > F.col("called_at") + LATENESS_THRESHOLD


def _ingest_batch(draft: Draft, batch: DataFrame) -> None:
    calls = get_unprocessed_writes(batch, draft.snapshot(), LANDED_CALLS, UNKNOWN_CALLS)
    is_known = is_call_to_any(*PROCEDURES)
    known_calls = calls.where(is_known).withColumns(
        {"is_late": _is_late(), "call_day": F.to_date("called_at")}
    )
    # Rebalance so a low-volume day is written to one file and a skewed day can span many tasks.
    draft.append(LANDED_CALLS, known_calls.hint("rebalance", "call_day"))
    draft.append(UNKNOWN_CALLS, calls.where(~is_known))


def _read_landed_calls(stored: Snapshot) -> DataFrame:
    landed_calls = stored.read(LANDED_CALLS.name)
    return landed_calls.select(
        "seq", "procedure_name", "called_at", "call_day", "is_late"
    )


def _update_call_counts(draft: Draft, batch: DataFrame) -> None:
    deliveries = batch.select(
        "seq",
        F.date_trunc("hour", "called_at").alias("hour_start"),
        "procedure_name",
        _is_late().cast("int").alias("is_late"),
    )
    calls = get_unprocessed_writes(deliveries, draft.snapshot(), COUNTED_CALLS)
    one, zero = F.lit(1), F.lit(0)
    contributions = [
        deliveries.withColumns(
            {"deliveries": one, "call_count": zero, "late_calls": zero}
        ),
        calls.withColumns(
            {"deliveries": zero, "call_count": one, "late_calls": F.col("is_late")}
        ),
    ]
    HOURLY_CALLS.add(draft, union_all(contributions))
    draft.append(COUNTED_CALLS, calls)


CALL_INGEST = StreamJob(
    "call_ingest",
    PROCEDURE_CALLS,
    _ingest_batch,
    _read_landed_calls,
    lambda draft: draft.create(LANDED_CALLS),
)
CALL_RATES = StreamJob(
    "call_rates",
    PROCEDURE_CALLS,
    _update_call_counts,
    result=lambda stored: stored.read(HOURLY_CALLS.spec.name),
    prepare=lambda draft: draft.create(HOURLY_CALLS.spec),
)
