"""Reports that reconstruct order history from the audit log and the procedure call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.bookings import (
    DISCOUNT_NOTE_PATTERN,
    extract_discount_code,
    extract_discount_percentage,
)
from skyledger.functions.conversion import convert
from skyledger.functions.money import MAX_CENTS, from_cents, to_hundredths
from skyledger.operators.balances import (
    BalanceRule,
    plan_balance_slices,
    less_percentage,
    compute_running_balances,
)
from skyledger.operators.merge import union_all
from skyledger.operators.running import (
    WindowSpan,
    running_max,
    running_min,
    add_running_aggregates,
    total,
)
from skyledger.operators.slicing import SliceSpec
from skyledger.schema.tables import FLIGHT_ORDER, MONEY
from skyledger.sources.scratch import materialize
from skyledger.writes.procedures import UPDATE_ORDER_STATUS, is_call_to_any


def discount_entries(audit_log: DataFrame) -> DataFrame:
    """Return discount audit rows, with `code` and `percentage` parsed from the description."""
    description = F.col("change_description")
    return audit_log.where(description.rlike(DISCOUNT_NOTE_PATTERN)).select(
        "audit_id",
        "order_id",
        "change_date",
        extract_discount_code(description).alias("code"),
        extract_discount_percentage(description).alias("percentage"),
    )


def discount_usage(audit_log: DataFrame, codes: DataFrame) -> DataFrame:
    """Count uses, distinct orders and repeat-use orders for each stored or audited code."""
    usage_by_order = (
        discount_entries(audit_log)
        .groupBy("code", "order_id")
        .agg(F.count("*").alias("uses"), F.max("change_date").alias("last_used"))
    )
    usage_by_code = usage_by_order.groupBy("code").agg(
        F.sum("uses").alias("use_count"),
        F.count("order_id").alias("order_count"),
        F.count_if(F.col("order_id").isNotNull() & (F.col("uses") > 1)).alias(
            "reused_orders"
        ),
        F.max("last_used").alias("last_used"),
    )
    usage = codes.select("code", "discount_id").join(
        usage_by_code, "code", "full_outer"
    )
    return usage.fillna(0, ["use_count", "order_count", "reused_orders"])


def unreconciled_totals(
    orders: DataFrame, flights: DataFrame, audit_log: DataFrame
) -> DataFrame:
    """Return orders whose total differs from fare * quantity after replaying audited discounts."""
    list_price = (F.col("price") * F.col("ticket_quantity")).try_cast(MONEY)
    # Used twice with the same columns and filters, so Spark can reuse its shuffle.
    priced_orders = (
        orders.where(
            F.col("ticket_quantity").isNotNull() & F.col("order_id").isNotNull()
        )
        .join(flights, "flight_id")
        .select("order_id", "total_amount", list_price.alias("list_price"))
    )
    discounts = discount_entries(audit_log).select("order_id", "audit_id", "percentage")
    running_balances = compute_running_balances(
        discounts.join(priced_orders, "order_id"),
        plan_balance_slices(
            audit_log.where(F.col("order_id").isNotNull()), "order_id", "audit_id"
        ),
        BalanceRule(less_percentage, -MAX_CENTS, MAX_CENTS, allows_null=True),
        opening=to_hundredths(F.col("list_price")),
        amount=to_hundredths(F.col("percentage")),
    )
    # An overflow at any step makes the expected total null, regardless of later discounts.
    final_cents = F.when(F.bool_and("accepted"), F.max_by("balance_after", "audit_id"))
    discounted_totals = running_balances.groupBy("order_id").agg(
        from_cents(final_cents).alias("discounted"), F.count("*").alias("entries")
    )
    expected_amount = F.when(F.col("entries").isNull(), F.col("list_price")).otherwise(
        F.col("discounted")
    )
    return (
        priced_orders.join(discounted_totals, "order_id", "left")
        .where(~F.col("total_amount").eqNullSafe(expected_amount))
        .select(
            "order_id",
            "total_amount",
            expected_amount.alias("expected_amount"),
            F.zeroifnull("entries").alias("discount_entries"),
        )
    )


def status_history(orders: DataFrame, call_log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 order status history, with each version valid until the next change."""
    status, conversion_error = convert(
        F.col("new_status"), "string", FLIGHT_ORDER.column("status")
    )
    calls = (
        call_log.where(is_call_to_any(UPDATE_ORDER_STATUS) & conversion_error.isNull())
        .select(
            "order_id",
            "seq",
            status.alias("status"),
            F.col("called_at").alias("valid_from"),
        )
        .distinct()
    )
    calls = materialize(
        calls.join(
            orders.select("order_id", F.col("status").alias("stored")), "order_id"
        )
    )
    slice_spec = SliceSpec.sample(calls, ["order_id"], ["seq"])
    previous_call = F.col("previous")
    previous_status = F.when(previous_call.isNull(), F.col("stored")).otherwise(
        previous_call["status"]
    )
    changes = materialize(
        add_running_aggregates(
            calls,
            slice_spec,
            previous=running_max(F.struct("seq", "status"), WindowSpan.BEFORE),
        )
        .where(~F.col("status").eqNullSafe(previous_status))
        .drop("previous", "stored")
    )

    version_start = F.struct("seq", "valid_from")
    later_versions = add_running_aggregates(
        changes,
        slice_spec,
        changes=total(F.lit(1)),
        next=running_min(version_start, WindowSpan.AFTER),
    )
    initial_versions = orders.select(
        "order_id", "status", F.col("order_date").alias("valid_from")
    ).join(
        changes.groupBy("order_id").agg(F.min(version_start).alias("next")),
        "order_id",
        "left",
    )
    return union_all([initial_versions, later_versions]).select(
        "order_id",
        (F.zeroifnull("changes") + 1).alias("version_no"),
        "status",
        "seq",
        "valid_from",
        F.col("next.valid_from").alias("valid_to"),
    )
