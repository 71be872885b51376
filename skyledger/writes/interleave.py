"""Replay the insert log and the call log as a single timeline.

Each log is ordered by its own `seq`, which only roughly follows its timestamps. A write's effective
time is therefore the running maximum timestamp of its log. On ties, inserts come before calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.merge import union_all
from skyledger.operators.running import running_max, add_running_aggregates, total
from skyledger.operators.slicing import SliceSpec
from skyledger.session import map_in_parallel, run_in_parallel
from skyledger.sources.environment import Draft, Snapshot
from skyledger.sources.scratch import materialize
from skyledger.writes.calls import (
    decide_calls,
    record_calls,
    get_unprocessed_calls,
    get_visible_tables,
)
from skyledger.writes.inserts import (
    decide_statements,
    insertable_tables,
    record_statements,
    get_unprocessed_statements,
)
from skyledger.writes.journal import APPLIED, CALL_JOURNAL, REJECTED, STATEMENT_JOURNAL
from skyledger.writes.procedures import PROCEDURES
from skyledger.writes.screening import assign_new_ids

# `seq` comes first because Spark sorts on the first key and fetches full rows to break ties.
_WRITE_KEY = ["seq", "is_call"]


def merge_timelines(statements: DataFrame, calls: DataFrame) -> DataFrame:
    """Merge the deduplicated writes of both logs into one ordered timeline.

    Returns `is_call`, `seq`, `effective_at`, the write's 1-based `position`, and `after_call`, the
    `seq` of the latest call at or before that position.
    """
    event_times = union_all(
        log.select(
            F.lit(is_call).alias("is_call"), "seq", F.col(time_col).alias("clock")
        )
        for log, time_col, is_call in (
            (statements, "sent_at", False),
            (calls, "called_at", True),
        )
    )
    log_slices = SliceSpec.sample(event_times, ["is_call"], ["seq"])
    effective_times = materialize(
        add_running_aggregates(
            event_times, log_slices, effective_at=running_max(F.col("clock"))
        )
    )

    is_call = F.col("is_call")
    sort_keys = [F.unix_micros("effective_at"), is_call.cast("int"), "seq"]
    global_slices = SliceSpec.sample(effective_times, [], sort_keys)
    latest_call = running_max(F.when(is_call, F.col("seq")))
    return add_running_aggregates(
        effective_times, global_slices, position=total(F.lit(1)), after_call=latest_call
    ).drop("clock")


def apply_both_logs(
    draft: Draft, statement_log: DataFrame, call_log: DataFrame
) -> DataFrame:
    """Apply the unprocessed writes of both logs and return their timeline.

    Orders, flights, customers and codes inserted before a call are visible to it. Inserts never
    depend on calls, so they are validated first. Tables that both logs append to get ids last.
    """
    spark, snapshot = draft.spark, draft.snapshot()
    specs = insertable_tables(snapshot)
    statements, calls = run_in_parallel(
        spark,
        lambda: get_unprocessed_statements(statement_log, specs, snapshot),
        lambda: get_unprocessed_calls(call_log, snapshot),
    )
    has_journals = snapshot.has(STATEMENT_JOURNAL.name) and snapshot.has(
        CALL_JOURNAL.name
    )
    if has_journals and statements.isEmpty() and calls.isEmpty():
        return merge_timelines(statements, calls)

    shared_tables = {
        procedure.appends_to: procedure
        for procedure in PROCEDURES
        if procedure.appends_to
    }
    timeline, inserts, visible = run_in_parallel(
        spark,
        lambda: materialize(merge_timelines(statements, calls)),
        lambda: decide_statements(
            statements, specs, snapshot, unnumbered=shared_tables
        ),
        lambda: get_visible_tables(snapshot, calls, PROCEDURES),
    )
    insert_positions = timeline.where(~F.col("is_call")).select("seq", "after_call")
    for spec in (spec for spec in specs if spec.name not in shared_tables):
        visible.add(
            spec,
            inserts[spec.name].join(insert_positions, "seq"),
            visible_after="after_call",
        )
    outcomes = map_in_parallel(
        spark, lambda procedure: decide_calls(calls, procedure, visible), PROCEDURES
    )
    call_results = dict(zip(PROCEDURES, outcomes))

    def assign_table_ids(table: str) -> tuple[DataFrame, DataFrame]:
        return _assign_shared_ids(
            inserts[table],
            call_results[shared_tables[table]],
            timeline,
            snapshot,
            table,
        )

    for table, with_ids in zip(
        shared_tables, map_in_parallel(spark, assign_table_ids, shared_tables)
    ):
        inserts[table], call_results[shared_tables[table]] = with_ids
    record_statements(draft, statements, inserts)
    record_calls(draft, calls, call_results, visible)
    return timeline


def _assign_shared_ids(
    inserts: DataFrame,
    calls: DataFrame,
    timeline: DataFrame,
    snapshot: Snapshot,
    table: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign ids from one sequence, in timeline order, to the rows both logs add to a table."""
    writes = union_all(
        [
            inserts.withColumn("is_call", F.lit(False)),
            calls.withColumn("is_call", F.lit(True)),
        ]
    )
    with_positions = materialize(
        writes.join(timeline.select(*_WRITE_KEY, "position"), _WRITE_KEY)
    )
    with_ids = assign_new_ids(with_positions, snapshot, table, order="position")
    return (
        with_ids.where(~F.col("is_call")).select(*inserts.columns, "new_id"),
        with_ids.where("is_call").select(calls.columns),
    )


def timeline_with_outcomes(snapshot: Snapshot, timeline: DataFrame) -> DataFrame:
    """Return each write in the timeline with its target, outcome, reason and inserted row id."""
    inserts = snapshot.read(STATEMENT_JOURNAL.name).withColumns(
        {
            "is_call": F.lit(False),
            "target": F.col("table_name"),
            "outcome": F.when(F.col("reason").isNull(), APPLIED).otherwise(REJECTED),
        }
    )
    calls = snapshot.read(CALL_JOURNAL.name).withColumns(
        {"is_call": F.lit(True), "target": F.col("procedure_name")}
    )
    log_name = F.when(F.col("is_call"), "procedure_calls").otherwise(
        "insert_statements"
    )
    return timeline.join(union_all([inserts, calls]), _WRITE_KEY).select(
        F.col("position").alias("write_no"),
        log_name.alias("log_name"),
        "seq",
        "effective_at",
        "target",
        "outcome",
        "reason",
        "new_id",
    )
