"""Materialize the customer orders view and refresh it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schema.spec import TableSpec
from skyledger.schema.tables import CUSTOMER_ACCOUNT, FLIGHT_ORDER
from skyledger.schema.views import CUSTOMER_ORDERS
from skyledger.sources.environment import Draft
from skyledger.sources.scratch import materialize
from skyledger.writes.calls import apply_calls
from skyledger.writes.procedures import UPDATE_ORDER_STATUS

CUSTOMER_ORDERS_COPY = TableSpec(
    "customer_orders_copy",
    "operations",
    (
        FLIGHT_ORDER.column("order_id"),
        *map(CUSTOMER_ACCOUNT.column, ("customer_id", "first_name", "last_name")),
        *map(FLIGHT_ORDER.column, ("order_date", "status", "total_amount")),
    ),
)

_WATERMARK_KEY = f"read for {CUSTOMER_ORDERS_COPY.name}"


def store_customer_orders(draft: Draft) -> None:
    """Materialize the view as a table."""
    draft.replace(CUSTOMER_ORDERS_COPY, draft.evaluate(CUSTOMER_ORDERS))
    _update_watermark(draft)


def refresh_customer_orders(draft: Draft, call_log: DataFrame) -> DataFrame:
    """Apply status calls to the orders, then merge the changed rows into the materialized view.

    Also picks up changes written by other jobs since the last refresh. Returns the rows whose
    status changed, with their `old_status` and `new_status`.
    """
    apply_calls(draft, call_log, only=[UPDATE_ORDER_STATUS])
    versions = [draft.read(CUSTOMER_ORDERS_COPY.name), draft.evaluate(CUSTOMER_ORDERS)]
    if (changed_ids := _get_changed_order_ids(draft)) is not None:
        versions = [df.join(changed_ids, "order_id", "left_semi") for df in versions]
    values = F.struct(*(column.name for column in CUSTOMER_ORDERS_COPY.value_columns))
    old_rows, new_rows = (df.select("order_id", values) for df in versions)
    joined = old_rows.toDF("order_id", "old").join(
        new_rows.toDF("order_id", "new"), "order_id", "full_outer"
    )
    changes = materialize(joined.where("NOT old <=> new")).select("*", "new.*")
    draft.upsert(CUSTOMER_ORDERS_COPY, changes, deleted=F.col("new").isNull())
    _update_watermark(draft)

    status_changes = changes.where(
        "old IS NOT NULL AND new IS NOT NULL AND NOT old.status <=> status"
    )
    status_columns = {"old_status": F.col("old.status"), "new_status": F.col("status")}
    return status_changes.withColumns(status_columns).drop("old", "new", "status")


def _update_watermark(draft: Draft) -> None:
    draft.manifest.marks[_WATERMARK_KEY] = {
        name: draft.parts(name) for name in CUSTOMER_ORDERS.tables
    }


def _get_changed_order_ids(draft: Draft) -> DataFrame | None:
    """Return the ids of orders whose materialized rows may be stale, or None if all may be."""
    watermark = draft.manifest.marks.get(_WATERMARK_KEY, {})
    if watermark.get(CUSTOMER_ACCOUNT.name) != draft.parts(CUSTOMER_ACCOUNT.name):
        return None
    return draft.keys_written_since(FLIGHT_ORDER.name, watermark[FLIGHT_ORDER.name])
