"""Journals that record the outcome of every write, making replay idempotent.

Journal and quarantine tables belong to the environment and are published atomically with the
changes they describe. After an interruption, a write is either journaled and applied, or neither.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.schema.tables import INSERT_STATEMENTS, PROCEDURE_CALLS
from skyledger.sources.environment import Snapshot
from skyledger.sources.scratch import materialize

APPLIED = "applied"
IGNORED = "ignored"
REJECTED = "rejected"

REASON = ColumnSpec("reason", "string")
NEW_ID = ColumnSpec("new_id", "bigint")

# `balance_before` is the seat count or total in cents before the call. It is stored so that the
# calls that follow a late-arriving call can be replayed.
CALL_JOURNAL = TableSpec(
    "call_journal",
    "operations",
    (
        *PROCEDURE_CALLS.without_columns("comments", "description").columns,
        ColumnSpec("outcome", "string", required=True),
        REASON,
        ColumnSpec("balance_before", "bigint"),
        NEW_ID,
    ),
)

STATEMENT_JOURNAL = TableSpec(
    "statement_journal",
    "operations",
    (
        *INSERT_STATEMENTS.without_columns("column_names", "column_values").columns,
        REASON,
        NEW_ID,
    ),
)

REJECTED_CALLS = replace(PROCEDURE_CALLS.with_column(REASON), name="rejected_calls")
REJECTED_STATEMENTS = replace(
    INSERT_STATEMENTS.with_column(REASON), name="rejected_statements"
)


def get_unprocessed_writes(
    log: DataFrame,
    snapshot: Snapshot,
    *journal_specs: TableSpec,
    picked_by: str | None = None,
) -> DataFrame:
    """Return the deduplicated writes whose `seq` is not in any of the given tables.

    Journals are written roughly in `seq` order, so filtering them to the batch's range lets Parquet
    skip all but their recent files. Likewise, the result is sorted within partitions by
    `picked_by`, the column that callers will filter on.
    """
    writes = log.distinct()
    journals = [
        snapshot.read(spec.name)
        for spec in journal_specs
        if snapshot.has_files(spec.name)
    ]
    if journals:
        in_range = F.col("seq").between(*log.agg(F.min("seq"), F.max("seq")).first())
        for journal in journals:
            writes = writes.join(
                journal.where(in_range).select("seq"), "seq", "left_anti"
            )
    return materialize(writes.sortWithinPartitions(picked_by) if picked_by else writes)
