"""Insert rows, enforcing all declared constraints, applying defaults and generating IDs."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import fixed_now
from skyledger.operators.conform import convert_columns
from skyledger.operators.merge import union_all
from skyledger.schema.spec import TableSpec, group_by_dependency_level
from skyledger.schema.tables import BUSINESS_NAMESPACES
from skyledger.session import map_in_parallel
from skyledger.sources.environment import Draft, Snapshot
from skyledger.sources.scratch import materialize
from skyledger.writes.journal import (
    REJECTED_STATEMENTS,
    STATEMENT_JOURNAL,
    get_unprocessed_writes,
)
from skyledger.writes.screening import (
    VisibleRows,
    build_new_rows,
    assign_new_ids,
    validate_writes,
)
from skyledger.writes.statements import (
    parse_insert_values,
    resolve_names,
    targets_any_table,
)


def insert_rows(
    draft: Draft, table: str, df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Insert a DataFrame that has a unique `seq` and a subset of the table's columns.

    Missing columns get their defaults, with `as_of` as the current time. Returns each row's `seq`
    with its `reason` if rejected, or its `new_id` if accepted.
    """
    stored = draft.snapshot()
    spec = stored.spec(table)
    writable_spec = spec.without_columns(spec.key)
    if unexpected_columns := sorted(set(df.columns) - {"seq", *writable_spec.names}):
        raise ValueError(f"{table} takes no values for {', '.join(unexpected_columns)}")

    values = convert_columns(df, writable_spec, fixed_now(as_of))
    decisions = validate_writes(df, spec, values, VisibleRows(stored)).select(
        "seq", "reason", "new_row"
    )
    with_ids = assign_new_ids(materialize(decisions), stored, table)
    draft.append(spec, build_new_rows(with_ids, spec))
    return with_ids.select("seq", "reason", "new_id")


def run_inserts(draft: Draft, log: DataFrame, only: Sequence[str] = ()) -> None:
    """Run unprocessed inserts from the log, optionally limited to the tables in `only`.

    Appends accepted rows, quarantines rejected statements and records both in the journal.
    """
    stored = draft.snapshot()
    specs = (
        [stored.spec(table) for table in only] if only else insertable_tables(stored)
    )
    if only:
        log = log.where(targets_any_table(specs))
    statements = get_unprocessed_statements(log, specs, stored)
    if stored.has(STATEMENT_JOURNAL.name) and statements.isEmpty():
        return
    record_statements(draft, statements, decide_statements(statements, specs, stored))


def insertable_tables(stored: Snapshot) -> list[TableSpec]:
    """Return the tables that a logged insert may target, excluding journals and summaries."""
    specs = (table.spec for table in stored.manifest.tables.values())
    return [spec for spec in specs if spec.namespace in BUSINESS_NAMESPACES]


def get_unprocessed_statements(
    log: DataFrame, specs: Sequence[TableSpec], stored: Snapshot
) -> DataFrame:
    return get_unprocessed_writes(
        resolve_names(log, specs), stored, STATEMENT_JOURNAL, picked_by="target"
    )


def decide_statements(
    statements: DataFrame,
    specs: Sequence[TableSpec],
    stored: Snapshot,
    unnumbered: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Validate each table's resolved statements, assigning IDs unless the table is in `unnumbered`.

    A statement depends only on its target table and that table's parents, so tables are processed
    by dependency level, parents first, instead of replaying the log sequentially.
    """
    visible = VisibleRows(stored)

    def decide_for_table(spec: TableSpec) -> DataFrame:
        table_statements = statements.where(F.col("target") == spec.name)
        validated = validate_writes(
            table_statements,
            spec,
            parse_insert_values(spec),
            visible,
            ~F.col("well_formed"),
        )
        decisions = materialize(
            validated.select("seq", "sent_at", "target", "reason", "new_row")
        )
        return (
            decisions
            if spec.name in unnumbered
            else assign_new_ids(decisions, stored, spec.name)
        )

    decisions_by_table = {}
    for level in group_by_dependency_level(specs):
        for spec, decisions in zip(
            level, map_in_parallel(stored.spark, decide_for_table, level)
        ):
            decisions_by_table[spec.name] = decisions
            if spec.name not in unnumbered:
                visible.add(spec, decisions)
    return decisions_by_table


def record_statements(
    draft: Draft, statements: DataFrame, decisions_by_table: Mapping[str, DataFrame]
) -> None:
    """Write statement decisions with assigned IDs to the target, journal and quarantine tables."""
    for table, decisions in decisions_by_table.items():
        draft.append(draft.spec(table), build_new_rows(decisions, draft.spec(table)))

    unmatched_statements = statements.where(
        ~F.col("target").isin(*decisions_by_table)
    ).select("seq", "sent_at", "target", F.lit("malformed").alias("reason"))
    outcomes = union_all(
        [
            *(decisions.drop("new_row") for decisions in decisions_by_table.values()),
            unmatched_statements,
        ]
    )
    draft.append(STATEMENT_JOURNAL, outcomes.withColumnRenamed("target", "table_name"))
    rejected = outcomes.where(F.col("reason").isNotNull()).select("seq", "reason")
    draft.append(REJECTED_STATEMENTS, statements.join(rejected, "seq"))


def statements_with_rows(stored: Snapshot, table: str) -> DataFrame:
    """Return a table's journaled statements: `seq`, `reason` and the row as currently stored."""
    key = F.col(stored.spec(table).key)
    journal = stored.read(STATEMENT_JOURNAL.name).where(F.col("table_name") == table)
    # Generated IDs are greater than all pre-existing IDs, so this filter prunes older files.
    recent_rows = stored.read(table).where(
        key >= journal.select(F.min("new_id")).scalar()
    )
    accepted = journal.join(recent_rows, F.col("new_id") == key).select(
        "seq", "reason", *recent_rows.columns
    )
    return union_all(
        [accepted, journal.where(F.col("reason").isNotNull()).select("seq", "reason")]
    )
