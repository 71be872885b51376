"""Write jobs exposed as queries. Each runs in a trial environment built from an export folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.merge import union_all
from skyledger.schema.spec import TableSpec
from skyledger.schema.tables import (
    BASELINE,
    DECLARED,
    LINKED_TABLES,
    PERCENTAGE,
    STORED_TABLES,
)
from skyledger.sources.environment import Environment
from skyledger.sources.exports import Exports
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.trial import create_trial_environment
from skyledger.writes import procedures
from skyledger.writes.calls import apply_calls, with_call_counts
from skyledger.writes.inserts import run_inserts, statements_with_rows
from skyledger.writes.interleave import apply_both_logs, timeline_with_outcomes
from skyledger.writes.journal import CALL_JOURNAL, REJECTED_CALLS, STATEMENT_JOURNAL
from skyledger.writes.seeds import seed_lookups
from skyledger.writes.stored_view import refresh_customer_orders, store_customer_orders


def replay_procedure_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full call log and return each call's outcome: applied, ignored or rejected."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports, *LINKED_TABLES)
    with scratch_scope(spark), env.change("apply calls") as draft:
        apply_calls(draft, exports.read("procedure_calls"))
    return env.read(CALL_JOURNAL.name).select("seq", "procedure_name", "outcome")


def update_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders after applying the latest valid status call for each order."""
    env = _replay_calls(spark, folder, procedures.UPDATE_ORDER_STATUS, "flight_order")
    return env.read("flight_order")


def update_available_seats(spark: SparkSession, folder: str) -> DataFrame:
    """Return seat balances after the logged changes. The baseline schema allows overselling."""
    return _get_seat_balances(spark, folder, BASELINE)


def update_available_seats_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Return seat balances after the logged changes, rejecting any that would leave no seats."""
    return _get_seat_balances(spark, folder, DECLARED)


def apply_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Return order totals after compounding the logged discounts, rounded to cents at each step."""
    env = _replay_discount_calls(spark, folder, "order_audit_log")
    return with_call_counts(env, procedures.APPLY_DISCOUNT).select(
        "order_id", "total_amount", F.col("applied_calls").alias("discounts_applied")
    )


def apply_discount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log with one new row per accepted discount call."""
    return _replay_discount_calls(spark, folder, "order_audit_log").read(
        "order_audit_log"
    )


def apply_discount_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected discount calls with their rejection reasons."""
    env = _replay_discount_calls(spark, folder)
    return env.read(REJECTED_CALLS.name).select("seq", "order_id", "code", "reason")


def add_maintenance_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maintenance log with one new pending entry per accepted call."""
    env = _replay_calls(
        spark, folder, procedures.ADD_MAINTENANCE_LOG, "flight", "maintenance_log"
    )
    return env.read("maintenance_log")


def record_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feedback table with one new review per accepted call."""
    tables = ("customer_account", "customer_feedback")
    env = _replay_calls(spark, folder, procedures.RECORD_FEEDBACK, *tables)
    return env.read("customer_feedback")


def refresh_customer_orders_view(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the customer orders view, refresh it from status calls and return the changes."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports, "customer_account", "flight_order")
    with env.change("store the customer orders view") as draft:
        store_customer_orders(draft)
    with env.change("refresh the customer orders view") as draft:
        status_changes = refresh_customer_orders(draft, exports.read("procedure_calls"))
    return status_changes.select(
        "order_id", "customer_id", "first_name", "last_name", "old_status", "new_status"
    )


def run_insert_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the full insert log and return each statement's new id or rejection reason."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports, *STORED_TABLES)
    with scratch_scope(spark), env.change("run inserts") as draft:
        run_inserts(draft, exports.read("insert_statements"))
    return env.read(STATEMENT_JOURNAL.name).select(
        "seq", "table_name", "reason", "new_id"
    )


def insert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged order insert with its inserted row or rejection reason."""
    return _inserted(spark, folder, "flight_order", "customer_account", "flight")


def insert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged customer insert with its inserted row or rejection reason."""
    return _inserted(spark, folder, "customer_account")


def insert_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return each logged flight insert with its inserted row or rejection reason."""
    return _inserted(spark, folder, "flight")


def replay_write_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay both logs interleaved by time and return each write with its position and outcome."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports, *STORED_TABLES)
    with env.change("apply both logs") as draft:
        timeline = apply_both_logs(
            draft, *exports.read_all("insert_statements", "procedure_calls")
        )
    return timeline_with_outcomes(env, timeline)


def seed_lookup_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loyalty programs and discount codes after inserting the seed rows."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports)
    with scratch_scope(spark), env.change("load and seed lookup tables") as draft:
        draft.replace(DECLARED["discount_code"], exports.read("discount_code"))
        seed_lookups(draft)

    def read_lookup_table(
        table: str, label_col: str, amount_col: str, *extra_cols: str
    ) -> DataFrame:
        return env.read(table).select(
            F.lit(table).alias("table_name"),
            F.col(env.spec(table).key).alias("row_id"),
            F.col(label_col).alias("label"),
            F.col(amount_col).cast(PERCENTAGE).alias("amount"),
            *extra_cols,
        )

    return union_all(
        [
            read_lookup_table(
                "discount_code", "code", "discount_percentage", "expiry_date"
            ),
            read_lookup_table("loyalty_program", "program_name", "points_multiplier"),
        ]
    )


def _replay_calls(
    spark: SparkSession,
    folder: str,
    procedure: procedures.Procedure,
    *tables: str,
    schema: Mapping[str, TableSpec] = DECLARED,
) -> Environment:
    exports = Exports(spark, folder)
    env = create_trial_environment(exports, *tables, schema=schema)
    with scratch_scope(spark), env.change(f"apply {procedure.name} calls") as draft:
        if procedure.appends_to:
            draft.create(schema[procedure.appends_to])
        apply_calls(draft, exports.read("procedure_calls"), only=[procedure])
    return env


def _replay_discount_calls(
    spark: SparkSession, folder: str, *extra_tables: str
) -> Environment:
    tables = ("flight_order", "discount_code", *extra_tables)
    return _replay_calls(spark, folder, procedures.APPLY_DISCOUNT, *tables)


def _get_seat_balances(
    spark: SparkSession, folder: str, schema: Mapping[str, TableSpec]
) -> DataFrame:
    procedure = procedures.UPDATE_AVAILABLE_SEATS
    env = _replay_calls(spark, folder, procedure, "flight", schema=schema)
    return with_call_counts(env, procedure).select(
        "flight_id", "available_seats", "applied_calls", "rejected_calls"
    )


def _inserted(
    spark: SparkSession, folder: str, table: str, *parent_tables: str
) -> DataFrame:
    exports = Exports(spark, folder)
    env = create_trial_environment(exports, table, *parent_tables)
    with scratch_scope(spark), env.change(f"insert into {table}") as draft:
        run_inserts(draft, exports.read("insert_statements"), only=[table])
    return statements_with_rows(env, table)
