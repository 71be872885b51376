"""DuckDB reference queries that produce the expected results for listing tests."""

from __future__ import annotations

from skyledger.plans.expected import CONVERTED_DRIFTED_ORDERS
from skyledger.schema.expected import calls, discounted_amount_sql

STORED_ORDERS = "SELECT * FROM flight_order"

TIMETABLE = """
SELECT flight_id, departure_time AS departs_at, departure_city AS origin,
       arrival_city AS destination, airline AS operated_by
FROM flight
"""

ORDERS_WITH_STATUS = "SELECT * FROM flight_order WHERE status = 'Pending'"

RATED_REVIEWS_BETWEEN = """
SELECT * FROM customer_feedback
WHERE feedback_date BETWEEN '2023-11-01' AND '2024-02-01' AND rating BETWEEN 1 AND 5
"""

ORDERS_WITH_FLIGHTS = """
SELECT order_id, flight_id, airline, departure_time, price, total_amount
FROM flight_order JOIN flight USING (flight_id)
"""

CUSTOMERS_WITH_REVIEWS = """
SELECT customer_id, last_name, feedback_id, rating
FROM customer_account LEFT JOIN customer_feedback USING (customer_id)
"""

FLIGHTS_PER_SERVICE = """
SELECT airline, departure_city, arrival_city, count(*) AS flight_count FROM flight GROUP BY ALL
"""

AUDIT_ENTRIES_PER_ORDER = """
SELECT order_id, count(audit_id) AS entries, count(change_date) AS dated_entries
FROM flight_order LEFT JOIN order_audit_log USING (order_id) GROUP BY order_id
"""

MONTHLY_RATINGS = """
SELECT date_trunc('month', feedback_date)::DATE AS feedback_month, avg(rating) AS average_rating
FROM customer_feedback GROUP BY ALL
"""

MONTHLY_COMPLETED_MAINTENANCE = """
SELECT date_trunc('month', maintenance_date)::DATE AS maintenance_month, count(*) AS entries,
       count(*) FILTER (maintenance_status = 'completed') AS completed
FROM maintenance_log GROUP BY ALL
"""

MAINTENANCE_STATES = """
SELECT log_id, maintenance_status,
       if(maintenance_status IS DISTINCT FROM 'completed', 'open', 'done') AS work_state
FROM maintenance_log
"""

DRIFTED_VALUES_AS_DECLARED = f"""
SELECT row_no, order_id::VARCHAR AS order_label, order_date, total_amount
FROM {CONVERTED_DRIFTED_ORDERS}
"""

SEAT_CHANGE_PREVIEWS = f"""
SELECT seq, flight_id, seat_change,
       try_cast(available_seats::BIGINT + seat_change AS INT) AS seats_after
FROM {calls("update_available_seats")} JOIN flight USING (flight_id)
"""

DISCOUNT_CALLS_WITH_TERMS = f"""
SELECT seq, called_at, order_id, code, discount_id, discount_percentage, expiry_date
FROM {calls("apply_discount")} LEFT JOIN discount_code USING (code)
"""

VALID_DISCOUNT_CALLS = (
    f"SELECT * FROM ({DISCOUNT_CALLS_WITH_TERMS}) WHERE expiry_date >= called_at"
)

_REDUCED = f"try_cast({discounted_amount_sql('total_amount', 'discount_percentage')} AS DECIMAL(10,2))"

DISCOUNT_PREVIEWS = f"""
SELECT seq, order_id, total_amount, discount_percentage, {_REDUCED} AS reduced_amount
FROM ({VALID_DISCOUNT_CALLS}) JOIN flight_order USING (order_id)
"""

DISCOUNT_NOTES = f"""
SELECT seq, format('Discount {{}} applied with {{}}% off.', code,
                   coalesce(discount_percentage::VARCHAR, '')) AS change_description
FROM ({VALID_DISCOUNT_CALLS})
"""

STANDING_CODE_OFFERS = f"""
WITH standing(code, discount_percentage, expiry_date) AS (
    VALUES ('FLY20', 20.00, TIMESTAMPTZ '2024-12-31'), ('NEWYEAR', 10.00, TIMESTAMPTZ '2025-01-04')
)
SELECT order_id, code, expiry_date, {_REDUCED} AS reduced_amount
FROM flight_order LEFT JOIN standing ON expiry_date >= order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY discount_percentage DESC) = 1
"""

ORDER_AGES = """
SELECT order_id, TIMESTAMPTZ '2024-02-01' AS as_of,
       (DATE '2024-02-01' - order_date::DATE)::INT AS age_days
FROM flight_order
"""
