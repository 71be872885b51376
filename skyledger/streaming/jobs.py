"""Registry of all streaming jobs, keyed by name."""

from __future__ import annotations

from skyledger.streaming import cancellations, sessions, summaries, tables, traffic

STREAM_JOBS = {
    job.name: job
    for job in (
        tables.ALL_CALLS,
        tables.ORDER_STATUS,
        tables.AVAILABLE_SEATS,
        tables.DISCOUNTS,
        tables.ORDER_INSERTS,
        summaries.FEEDBACK_SUMMARY,
        summaries.MAINTENANCE_STATUS,
        traffic.CALL_INGEST,
        traffic.CALL_RATES,
        sessions.BOOKING_SESSIONS,
        cancellations.DISCOUNT_THEN_CANCEL,
    )
}
