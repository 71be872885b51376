"""DuckDB test queries giving each stream's expected output after it has processed its full log."""

from __future__ import annotations

from skyledger.schema.expected import calls
from skyledger.writes import expected as batch

_IS_LATE = "received_at > called_at + INTERVAL 1 HOUR"

STREAM_INGEST_CALLS = f"""
SELECT DISTINCT seq, procedure_name, called_at, called_at::DATE AS call_day, {_IS_LATE} AS is_late
FROM procedure_calls
WHERE procedure_name IN ('update_order_status', 'update_available_seats', 'apply_discount',
                         'add_maintenance_log', 'record_feedback')
"""

STREAM_CALL_RATES = f"""
SELECT date_trunc('hour', called_at) AS hour_start, procedure_name, count(*) AS deliveries,
       count(DISTINCT seq) AS call_count, count(DISTINCT seq) FILTER ({_IS_LATE}) AS late_calls
FROM procedure_calls GROUP BY ALL
"""

STREAM_PROCEDURE_CALLS = batch.REPLAY_PROCEDURE_CALLS

STREAM_ORDER_STATUS = f"""
SELECT order_id, if(seq IS NULL, status, new_status) AS status, seq AS last_seq
FROM flight_order LEFT JOIN {batch.LAST_STATUS_CALLS} USING (order_id)
"""

STREAM_AVAILABLE_SEATS = batch.UPDATE_AVAILABLE_SEATS_CHECKED

STREAM_APPLY_DISCOUNT = (
    f"SELECT * FROM ({batch.APPLY_DISCOUNT}) WHERE discounts_applied > 0"
)

# The expected IDs assume the log is processed in a single batch.
STREAM_INSERT_ORDERS = f"""
SELECT * EXCLUDE (reason) FROM ({batch.INSERT_ORDERS}) WHERE reason IS NULL
"""

STREAM_FEEDBACK_SUMMARY = f"""
SELECT customer_id, count(feedback_id) AS feedback_count, avg(rating) AS average_rating
FROM customer_account LEFT JOIN ({batch.RECORD_FEEDBACK}) USING (customer_id) GROUP BY customer_id
"""

STREAM_MAINTENANCE_STATUS = f"""
SELECT flight_id, count(log_id) AS maintenance_count,
       count(*) FILTER (maintenance_status = 'completed') AS completed_maintenance,
       max(maintenance_date) AS last_maintenance
FROM flight LEFT JOIN ({batch.ADD_MAINTENANCE_LOG}) USING (flight_id) GROUP BY flight_id
"""

STREAM_BOOKING_SESSIONS = """
WITH paused AS (
    SELECT *, order_date > lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                           + INTERVAL 30 MINUTE AS follows_pause
    FROM flight_order WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY customer_id ORDER BY order_date)
              AS pauses
    FROM paused
)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end,
       count(*) AS order_count, coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS total_spent
FROM numbered GROUP BY customer_id, pauses
"""

STREAM_DISCOUNT_THEN_CANCEL = f"""
SELECT c.seq, order_id, c.called_at, count(*) AS discount_attempts,
       max(d.called_at) AS last_attempt_at
FROM {calls("update_order_status")} c JOIN {calls("apply_discount")} d USING (order_id)
WHERE c.new_status = 'Cancelled'
  AND d.called_at BETWEEN c.called_at - INTERVAL 24 HOUR AND c.called_at
GROUP BY ALL
"""
