"""Group each customer's streamed orders into booking sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.money import money_or_zero
from skyledger.functions.times import to_micros
from skyledger.operators.merge import union_all
from skyledger.operators.running import (
    WindowSpan,
    count_where,
    running_max,
    add_running_aggregates,
)
from skyledger.operators.slicing import SliceSpec
from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.schema.tables import FLIGHT_ORDER, MONEY_SUM
from skyledger.sources.environment import Draft
from skyledger.sources.scratch import materialize
from skyledger.streaming.follow import StreamJob

# Maximum gap between consecutive orders in the same session.
SESSION_GAP = timedelta(minutes=30)

SESSIONS = TableSpec(
    "booking_sessions",
    "operations",
    (
        ColumnSpec("customer_id", "bigint", required=True),
        ColumnSpec("session_start", "timestamp", required=True),
        ColumnSpec("session_end", "timestamp", required=True),
        ColumnSpec("order_count", "bigint", required=True),
        ColumnSpec("total_spent", MONEY_SUM, required=True),
    ),
    key_size=2,
)


def add_orders(draft: Draft, orders: DataFrame) -> None:
    """Merge new orders into adjacent stored sessions. A backdated order can merge two sessions."""
    partial_sessions = materialize(_build_partial_sessions(orders))
    if not draft.has_files(SESSIONS.name):
        draft.replace(SESSIONS, _merge_sessions(partial_sessions))
        return

    low = F.min("session_start") - SESSION_GAP
    high = F.max("session_end") + SESSION_GAP
    time_bounds = materialize(
        partial_sessions.groupBy("customer_id").agg(
            low.alias("low"), high.alias("high")
        )
    )
    candidate_sessions = materialize(
        draft.read(SESSIONS.name)
        .where(F.col("session_end") >= time_bounds.select(F.min("low")).scalar())
        .join(time_bounds, "customer_id")
        .where(
            (F.col("session_end") >= F.col("low"))
            & (F.col("session_start") <= F.col("high"))
        )
        .select(*SESSIONS.names, F.lit(0).alias("is_new"))
    )
    sessions = materialize(
        _merge_sessions(partial_sessions.unionByName(candidate_sessions))
    )
    obsolete_keys = candidate_sessions.select(SESSIONS.keys).join(
        sessions, SESSIONS.keys, "left_anti"
    )
    draft.upsert(
        SESSIONS,
        union_all([sessions, obsolete_keys]),
        deleted=F.col("order_count").isNull(),
    )


def _build_partial_sessions(orders: DataFrame) -> DataFrame:
    """Pre-aggregate each customer's orders into tumbling windows of length `SESSION_GAP`.

    Orders in the same window always belong to the same session.
    """
    order_micros = F.unix_micros("order_date")
    single_order_sessions = orders.dropna(subset=["customer_id", "order_date"]).select(
        "customer_id",
        (order_micros - F.pmod(order_micros, F.lit(to_micros(SESSION_GAP)))).alias(
            "stretch"
        ),
        F.col("order_date").alias("session_start"),
        F.col("order_date").alias("session_end"),
        F.lit(1).alias("order_count"),
        F.col("total_amount").alias("total_spent"),
    )
    aggregated = single_order_sessions.groupBy("customer_id", "stretch").agg(
        *_session_measures()
    )
    return aggregated.drop("stretch").withColumn("is_new", F.lit(1))


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each customer's partial sessions that are at most `SESSION_GAP` apart."""
    start = F.col("session_start")
    slice_spec = SliceSpec.sample(
        partial_sessions, ["customer_id"], [F.unix_micros(start), "is_new"]
    )
    with_previous_end = add_running_aggregates(
        partial_sessions,
        slice_spec,
        reach=running_max(F.col("session_end"), WindowSpan.BEFORE),
    )
    with_session_index = add_running_aggregates(
        with_previous_end,
        slice_spec,
        pauses=count_where(start > F.col("reach") + SESSION_GAP),
    )
    return (
        with_session_index.groupBy("customer_id", "pauses")
        .agg(*_session_measures())
        .drop("pauses")
    )


def _session_measures() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("order_count").alias("order_count"),
        money_or_zero(F.sum("total_spent")).alias("total_spent"),
    ]


BOOKING_SESSIONS = StreamJob(
    "booking_sessions",
    FLIGHT_ORDER,
    add_orders,
    result=lambda stored: stored.read(SESSIONS.name),
    prepare=lambda draft: draft.create(SESSIONS),
)
