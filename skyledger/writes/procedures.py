"""The five stored procedures, each of which evaluates its calls as one batch.

Evaluation adds `outcome` and `reason`. A procedure that updates a column also adds `new_value`, the
column's value after each call. A procedure that appends rows adds `new_row`.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.bookings import format_discount_note, is_unexpired
from skyledger.functions.conversion import OVERFLOW, convert, default_value
from skyledger.functions.money import MAX_CENTS, from_cents, to_hundredths
from skyledger.operators.balances import (
    BalanceRule,
    plan_balance_slices,
    less_percentage,
    compute_running_balances,
)
from skyledger.operators.constraints import first_violated_rule
from skyledger.schema.spec import TableSpec
from skyledger.writes.journal import APPLIED, IGNORED, REJECTED
from skyledger.writes.screening import VisibleRows, validate_writes, is_visible

SMALLEST_INT, LARGEST_INT = -(2**31), 2**31 - 1


class UpdateTarget(NamedTuple):
    table: str
    column: str


@dataclass(frozen=True)
class Procedure:
    """A stored procedure's arguments, evaluation function and write targets.

    If `overwrites` is set, each call is independent of earlier ones and the highest `seq` wins.
    """

    name: str
    arguments: tuple[str, ...]
    decide: Callable[[DataFrame, VisibleRows], DataFrame]
    updates: UpdateTarget | None = None
    appends_to: str | None = None
    overwrites: bool = False


def _decide_statuses(calls: DataFrame, visible: VisibleRows) -> DataFrame:
    """Accept any status that fits the column type, including null. Ignore unknown orders."""
    status_spec = visible.stored.spec("flight_order").column("status")
    status = convert(F.col("new_status"), "string", status_spec)
    with_orders = visible.lookup(calls, "flight_order", F.col("order_id"), "order")
    reason = F.when(status.problem.isNotNull(), "type")
    return with_orders.select(
        *calls.columns,
        *_outcome_columns(reason, ~is_visible(F.col("order"))),
        status.value.alias("new_value"),
    )


def _decide_seat_changes(calls: DataFrame, visible: VisibleRows) -> DataFrame:
    """Reject a seat change if the new balance is null, overflows or violates a check constraint."""
    spec = visible.stored.spec("flight")
    low, high = _allowed_range(spec, "available_seats", SMALLEST_INT, LARGEST_INT)
    flight = F.col("flight")
    proposed = F.col("proposed")
    balances = compute_running_balances(
        visible.lookup(
            calls, "flight", F.col("flight_id"), "flight", ["available_seats"]
        ),
        plan_balance_slices(calls, "flight_id", "seq"),
        BalanceRule(operator.add, low, high, allows_null=False),
        opening=_opening_balance(flight["available_seats"]),
        amount=F.col("seat_change"),
        active=is_visible(flight),
    )
    reason = first_violated_rule(
        {
            "not_null": proposed.isNull(),
            OVERFLOW: ~proposed.between(SMALLEST_INT, LARGEST_INT),
            "check": ~F.col("accepted"),
        }
    )
    return balances.select(
        *calls.columns,
        *_outcome_columns(reason, ~is_visible(flight)),
        "balance_before",
        F.col("balance_after").cast("int").alias("new_value"),
    )


def _decide_discounts(calls: DataFrame, visible: VisibleRows) -> DataFrame:
    """Apply valid codes to the running total. Audit accepted calls, even with a null `order_id`."""
    spec = visible.stored.spec("flight_order")
    low, high = _allowed_range(spec, "total_amount", -MAX_CENTS, MAX_CENTS, unit=100)
    discount = F.col("terms")
    order = F.col("order")
    has_order_id = F.col("order_id").isNotNull()
    discount_columns = ["discount_percentage", "expiry_date"]
    with_discounts = visible.lookup(
        calls, "discount_code", F.col("code"), "terms", discount_columns, by="code"
    )
    is_valid = is_visible(discount) & is_unexpired(
        discount["expiry_date"], F.col("called_at")
    )
    balances = compute_running_balances(
        visible.lookup(
            with_discounts, "flight_order", F.col("order_id"), "order", ["total_amount"]
        ),
        plan_balance_slices(calls, "order_id", "seq"),
        BalanceRule(less_percentage, low, high, allows_null=True),
        opening=_opening_balance(to_hundredths(order["total_amount"])),
        amount=to_hundredths(discount["discount_percentage"]),
        active=is_valid & is_visible(order),
    )
    reason = first_violated_rule(
        {
            "invalid_code": ~is_visible(discount),
            "expired_code": ~is_valid,
            "unknown_order": has_order_id & ~is_visible(order),
            OVERFLOW: has_order_id & ~F.col("accepted"),
        }
    )
    audit_values = _values_with_defaults(
        visible.stored.spec("order_audit_log"),
        order_id=F.col("order_id"),
        change_description=format_discount_note(
            F.col("code"), discount["discount_percentage"]
        ),
    )
    audit_row = F.struct(*(value.alias(name) for name, value in audit_values.items()))
    return balances.select(
        *calls.columns,
        *_outcome_columns(reason),
        "balance_before",
        from_cents(F.col("balance_after")).alias("new_value"),
        F.when(reason.isNull(), audit_row).alias("new_row"),
    )


def _decide_maintenance(calls: DataFrame, visible: VisibleRows) -> DataFrame:
    """Validate new maintenance entries. Status is lowercase 'pending', unlike the column default."""
    return _decide_appends(
        calls,
        visible,
        "maintenance_log",
        flight_id=F.col("flight_id"),
        description=F.col("description"),
        maintenance_status=F.lit("pending"),
    )


def _decide_feedback(calls: DataFrame, visible: VisibleRows) -> DataFrame:
    return _decide_appends(
        calls,
        visible,
        "customer_feedback",
        customer_id=F.col("customer_id"),
        rating=F.col("rating"),
        comments=F.col("comments"),
    )


def _decide_appends(
    calls: DataFrame, visible: VisibleRows, table: str, **column_values: Column
) -> DataFrame:
    """Validate each call as an insert of the given column values."""
    spec = visible.stored.spec(table)
    converted_values = {
        name: convert(value, spec.column(name).spark_type, spec.column(name))
        for name, value in _values_with_defaults(spec, **column_values).items()
    }
    validated = validate_writes(calls, spec, converted_values, visible)
    return validated.select(
        *calls.columns, *_outcome_columns(F.col("reason")), "new_row"
    )


def _values_with_defaults(
    spec: TableSpec, **column_values: Column
) -> Mapping[str, Column]:
    called_at = F.col("called_at")
    return {
        c.name: column_values.get(c.name, default_value(c, called_at))
        for c in spec.value_columns
    }


def _outcome_columns(
    reason: Column, is_ignored: Column | bool = False
) -> tuple[Column, Column]:
    """Build the `outcome` and `reason` columns. `reason` is always null for an ignored call."""
    is_ignored = F.lit(is_ignored)
    outcome = (
        F.when(is_ignored, IGNORED)
        .when(reason.isNotNull(), REJECTED)
        .otherwise(APPLIED)
    )
    return outcome.alias("outcome"), F.when(~is_ignored, reason).alias("reason")


def _opening_balance(stored_balance: Column) -> Column:
    """Return the stored balance or, if a call arrived late, the one before the replayed calls."""
    rewound = F.col("rewound")
    return F.when(rewound.isNotNull(), rewound["balance_before"]).otherwise(
        stored_balance
    )


def _allowed_range(
    spec: TableSpec, column: str, low: int, high: int, unit: int = 1
) -> tuple[int, int]:
    """Return the range of the column's type, narrowed by its check constraints."""
    checks = [check for check in spec.checks if check.column == column]
    lower_bounds = [check.low * unit for check in checks if check.low is not None]
    upper_bounds = [check.high * unit for check in checks if check.high is not None]
    return max([low, *lower_bounds]), min([high, *upper_bounds])


UPDATE_ORDER_STATUS = Procedure(
    "update_order_status",
    ("order_id", "new_status"),
    _decide_statuses,
    updates=UpdateTarget("flight_order", "status"),
    overwrites=True,
)
UPDATE_AVAILABLE_SEATS = Procedure(
    "update_available_seats",
    ("flight_id", "seat_change"),
    _decide_seat_changes,
    updates=UpdateTarget("flight", "available_seats"),
)
APPLY_DISCOUNT = Procedure(
    "apply_discount",
    ("order_id", "code"),
    _decide_discounts,
    updates=UpdateTarget("flight_order", "total_amount"),
    appends_to="order_audit_log",
)
ADD_MAINTENANCE_LOG = Procedure(
    "add_maintenance_log",
    ("flight_id", "description"),
    _decide_maintenance,
    appends_to="maintenance_log",
)
RECORD_FEEDBACK = Procedure(
    "record_feedback",
    ("customer_id", "rating", "comments"),
    _decide_feedback,
    appends_to="customer_feedback",
)

PROCEDURES = (
    UPDATE_ORDER_STATUS,
    UPDATE_AVAILABLE_SEATS,
    APPLY_DISCOUNT,
    ADD_MAINTENANCE_LOG,
    RECORD_FEEDBACK,
)


def is_call_to_any(*procedures: Procedure) -> Column:
    """Return whether a logged call invokes one of the given procedures."""
    return F.col("procedure_name").isin([procedure.name for procedure in procedures])
