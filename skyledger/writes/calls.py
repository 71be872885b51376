"""Apply a log of procedure calls to an environment in one or more batches.

The result is equivalent to executing each call exactly once, in `seq` order and in its own
transaction, regardless of which batch it arrives in. A late-arriving call rolls back its flight's
seat count or its order's total and replays the subsequent calls.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.conversion import OVERFLOW
from skyledger.operators.merge import union_all
from skyledger.session import map_in_parallel
from skyledger.sources.environment import Draft, Snapshot
from skyledger.sources.scratch import materialize, materialize_and_check_any
from skyledger.writes.journal import (
    APPLIED,
    CALL_JOURNAL,
    REJECTED,
    REJECTED_CALLS,
    get_unprocessed_writes,
)
from skyledger.writes.procedures import PROCEDURES, Procedure, is_call_to_any
from skyledger.writes.screening import VisibleRows, build_new_rows, assign_new_ids

DecisionsByProcedure = Mapping[Procedure, DataFrame]


def apply_calls(draft: Draft, log: DataFrame, only: Sequence[Procedure] = ()) -> None:
    """Apply unprocessed calls from the log, optionally limited to the procedures in `only`.

    Updates the tables, quarantines rejected calls and records every call in the journal.
    """
    stored = draft.snapshot()
    calls = get_unprocessed_calls(
        log.where(is_call_to_any(*only)) if only else log, stored
    )
    if stored.has(CALL_JOURNAL.name) and calls.isEmpty():
        return
    procedures = only or PROCEDURES
    visible = get_visible_tables(stored, calls, procedures)

    def decide_and_assign_ids(procedure: Procedure) -> DataFrame:
        decisions = decide_calls(calls, procedure, visible)
        if procedure.appends_to:
            return assign_new_ids(decisions, stored, procedure.appends_to)
        return decisions

    decisions_by_procedure = dict(
        zip(
            procedures, map_in_parallel(stored.spark, decide_and_assign_ids, procedures)
        )
    )
    record_calls(draft, calls, decisions_by_procedure, visible)


def get_unprocessed_calls(log: DataFrame, stored: Snapshot) -> DataFrame:
    return get_unprocessed_writes(log, stored, CALL_JOURNAL, picked_by="procedure_name")


def get_visible_tables(
    stored: Snapshot, calls: DataFrame, procedures: Iterable[Procedure]
) -> VisibleRows:
    """Return the stored tables, with update targets filtered to the rows the calls reference."""
    visible = VisibleRows(stored)
    map_in_parallel(
        stored.spark,
        lambda table: visible.narrow(table, calls),
        _updated_table_names(procedures),
    )
    return visible


def decide_calls(
    calls: DataFrame, procedure: Procedure, visible: VisibleRows
) -> DataFrame:
    """Determine the outcomes of a procedure's new calls.

    Journaled calls affected by a late-arriving call are replayed and flagged as `revisited`.
    """
    procedure_calls = calls.where(is_call_to_any(procedure)).withColumns(
        {"revisited": F.lit(False), "earlier_id": F.lit(None).cast("bigint")}
    )
    calls_to_replay = _find_calls_to_replay(procedure_calls, procedure, visible.stored)
    if calls_to_replay is None:
        procedure_calls = procedure_calls.withColumn(
            "rewound", F.lit(None).cast("struct<balance_before: bigint>")
        )
    else:
        key = visible.stored.spec(procedure.updates.table).key
        earliest_balance = F.min_by(F.struct("balance_before"), "seq").alias("rewound")
        starting_balances = materialize(
            calls_to_replay.groupBy(key).agg(earliest_balance)
        )
        procedure_calls = union_all(
            [procedure_calls, calls_to_replay.drop("balance_before")]
        ).join(starting_balances, key, "left")

    decisions = procedure.decide(procedure_calls, visible).drop("rewound")
    # A replayed call that is still applied keeps the row it originally appended.
    earlier_id = F.col("earlier_id")
    decisions = decisions.withColumn(
        "new_id", F.when(F.col("outcome") == APPLIED, earlier_id)
    )
    if procedure.appends_to:
        decisions = decisions.withColumn(
            "new_row", F.when(earlier_id.isNull(), F.col("new_row"))
        )
    return materialize(decisions)


def _find_calls_to_replay(
    new_calls: DataFrame, procedure: Procedure, stored: Snapshot
) -> DataFrame | None:
    """Return journaled calls whose effect depends on a new call with a lower `seq`, or None."""
    if procedure.overwrites or not (
        procedure.updates and stored.has_files(CALL_JOURNAL.name)
    ):
        return None
    key = stored.spec(procedure.updates.table).key
    min_seq_by_key = new_calls.groupBy(key).agg(F.min("seq").alias("_earliest"))
    is_sequence_dependent = (F.col("outcome") == APPLIED) | F.col("reason").isin(
        OVERFLOW, "check"
    )
    calls_to_replay, has_rows = materialize_and_check_any(
        _journaled_after(new_calls, procedure, stored)
        .where(is_sequence_dependent)
        .join(min_seq_by_key, key)
        .where(F.col("seq") > F.col("_earliest"))
        .drop("_earliest", "outcome", "reason")
        .withColumnRenamed("new_id", "earlier_id")
        .withColumn("revisited", F.lit(True))
    )
    return calls_to_replay if has_rows else None


def _journaled_after(
    new_calls: DataFrame, procedure: Procedure, stored: Snapshot
) -> DataFrame:
    """Read the procedure's journaled calls after the lowest new `seq`, pruning older files."""
    (min_seq,) = new_calls.agg(F.min("seq")).first()
    return stored.read(CALL_JOURNAL.name).where(
        is_call_to_any(procedure) & (F.col("seq") > min_seq)
    )


def _drop_superseded_calls(
    calls: DataFrame, procedure: Procedure, stored: Snapshot
) -> DataFrame:
    """Drop late-arriving calls superseded by an applied journaled call with a higher `seq`."""
    if not (procedure.overwrites and stored.has_files(CALL_JOURNAL.name)):
        return calls
    key = stored.spec(procedure.updates.table).key
    applied_calls = _journaled_after(calls, procedure, stored).where(
        F.col("outcome") == APPLIED
    )
    max_seq_by_key = (
        applied_calls.groupBy(key).agg(F.max("seq")).toDF("_key", "_latest")
    )
    return calls.join(
        max_seq_by_key, F.expr(f"{key} = _key AND seq < _latest"), "left_anti"
    )


def record_calls(
    draft: Draft,
    calls: DataFrame,
    decisions_by_procedure: DecisionsByProcedure,
    visible: VisibleRows,
) -> None:
    """Write call decisions with assigned IDs to the target, journal and quarantine tables."""
    for table in _updated_table_names(decisions_by_procedure):
        draft.upsert(
            draft.spec(table), _updated_rows(table, decisions_by_procedure, visible)
        )
    for procedure, decisions in decisions_by_procedure.items():
        if procedure.appends_to:
            spec = draft.spec(procedure.appends_to)
            draft.append(spec, build_new_rows(decisions, spec))

    unknown_calls = calls.where(~is_call_to_any(*decisions_by_procedure)).withColumns(
        {
            "outcome": F.lit(REJECTED),
            "reason": F.lit("unknown_procedure"),
            "balance_before": F.lit(None).cast("bigint"),
            "revisited": F.lit(False),
        }
    )
    outcomes = union_all(
        [
            *(
                decisions.drop("new_row", "new_value")
                for decisions in decisions_by_procedure.values()
            ),
            unknown_calls,
        ]
    )
    new_calls = outcomes.where(~F.col("revisited"))
    draft.append(CALL_JOURNAL, new_calls)
    draft.append(REJECTED_CALLS, new_calls.where(F.col("outcome") == REJECTED))

    replayed_calls = outcomes.where("revisited")
    if visible.stored.has_files(CALL_JOURNAL.name) and not replayed_calls.isEmpty():
        _correct_replayed_calls(draft, replayed_calls, list(decisions_by_procedure))


def _correct_replayed_calls(
    draft: Draft, replayed_calls: DataFrame, procedures: Sequence[Procedure]
) -> None:
    """Update the records of replayed calls and delete rows appended by calls no longer applied."""
    draft.upsert(CALL_JOURNAL, replayed_calls)
    draft.upsert(REJECTED_CALLS, replayed_calls, deleted=F.col("outcome") != REJECTED)
    reverted_calls = replayed_calls.where(
        F.col("earlier_id").isNotNull() & F.col("new_id").isNull()
    )
    for procedure in procedures:
        if procedure.updates and procedure.appends_to:
            spec = draft.spec(procedure.appends_to)
            ids = reverted_calls.where(is_call_to_any(procedure)).select(
                F.col("earlier_id").alias(spec.key)
            )
            draft.delete(spec, ids)


def _updated_table_names(procedures: Iterable[Procedure]) -> list[str]:
    return sorted(
        {procedure.updates.table for procedure in procedures if procedure.updates}
    )


def _updated_rows(
    table: str, decisions_by_procedure: DecisionsByProcedure, visible: VisibleRows
) -> DataFrame:
    """Return a table's updated rows, taking each column's value from the last call to set it."""
    key = visible.stored.spec(table).key
    # Include replayed calls even if they are now rejected, since their effect must be reverted.
    affects_row = (F.col("outcome") == APPLIED) | F.col("revisited")
    last_values, updated_columns = [], {}
    for procedure, decisions in decisions_by_procedure.items():
        if procedure.updates and procedure.updates.table == table:
            column = procedure.updates.column
            last_value_column = f"_last_{procedure.name}"
            # Wrap the value in a struct to distinguish "set to null" from "not set".
            last_value = F.max_by(F.struct("new_value"), "seq").alias(last_value_column)
            current_calls = _drop_superseded_calls(decisions, procedure, visible.stored)
            last_values.append(
                current_calls.where(affects_row).groupBy(key).agg(last_value)
            )
            was_set = F.col(last_value_column).isNotNull()
            updated_columns[column] = F.when(
                was_set, F.col(last_value_column)["new_value"]
            ).otherwise(F.col(column))
    changes = reduce(
        lambda left, right: left.join(right, key, "full_outer"), last_values
    )
    return visible.rows(table).join(changes, key).withColumns(updated_columns)


def with_call_counts(stored: Snapshot, procedure: Procedure) -> DataFrame:
    """Return a procedure's target table with `applied_calls`, `rejected_calls` and `last_seq`."""
    table = procedure.updates.table
    key = stored.spec(table).key
    is_applied = F.col("outcome") == APPLIED
    counts = (
        stored.read(CALL_JOURNAL.name)
        .where(is_call_to_any(procedure))
        .groupBy(key)
        .agg(
            F.count_if(is_applied).alias("applied_calls"),
            F.count_if(F.col("outcome") == REJECTED).alias("rejected_calls"),
            F.max(F.when(is_applied, F.col("seq"))).alias("last_seq"),
        )
    )
    with_counts = stored.read(table).join(counts, key, "left")
    return with_counts.fillna(0, ["applied_calls", "rejected_calls"])
