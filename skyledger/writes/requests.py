"""Call a procedure directly, with a DataFrame of its arguments instead of a log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import fixed_now
from skyledger.schema.tables import PROCEDURE_CALLS
from skyledger.sources.environment import Draft
from skyledger.writes.calls import apply_calls
from skyledger.writes.journal import CALL_JOURNAL, REJECTED
from skyledger.writes.procedures import Procedure


class CallRejectedError(RuntimeError):
    """Raised when a call is rejected in strict mode."""


def call_procedure(
    draft: Draft,
    procedure: Procedure,
    requests: DataFrame,
    as_of: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Call the procedure once per row of `requests`, with the timestamp `as_of` (default: now).

    Besides the arguments, each row has a `seq` that orders and identifies the call across the
    environment. Returns each call's `seq`, `outcome` and `reason`. If `strict` is set, a rejected
    call raises `CallRejectedError` instead, so the draft is not published.
    """
    now = fixed_now(as_of)
    values = {name: F.col(name) for name in ("seq", *procedure.arguments)}
    values |= {
        "procedure_name": F.lit(procedure.name),
        "called_at": now,
        "received_at": now,
    }
    call_log = requests.select(
        [
            values.get(column.name, F.lit(None))
            .cast(column.spark_type)
            .alias(column.name)
            for column in PROCEDURE_CALLS.columns
        ]
    )
    apply_calls(draft, call_log, only=[procedure])

    journal_entries = draft.read(CALL_JOURNAL.name).join(call_log, "seq", "left_semi")
    outcomes = journal_entries.select("seq", "outcome", "reason")
    if strict and (
        first_rejected := outcomes.where(F.col("outcome") == REJECTED)
        .orderBy("seq")
        .first()
    ):
        raise CallRejectedError(
            f"{procedure.name} call {first_rejected.seq} was rejected: {first_rejected.reason}"
        )
    return outcomes
