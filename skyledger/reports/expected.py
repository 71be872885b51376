"""DuckDB reference queries that produce the expected results for view and report tests."""

from __future__ import annotations

from skyledger.schema.expected import IS_LIVE, calls, discounted_amount_sql

CUSTOMER_ORDERS_WITH_TICKETS = """
SELECT customer_id, first_name, last_name, order_id, order_date, status, total_amount,
       ticket_quantity
FROM flight_order JOIN customer_account USING (customer_id)
"""

CUSTOMER_ORDERS_VIEW = (
    f"SELECT * EXCLUDE (ticket_quantity) FROM ({CUSTOMER_ORDERS_WITH_TICKETS})"
)

CUSTOMER_FEEDBACK_SUMMARY = """
SELECT customer_id, first_name, last_name,
       (SELECT avg(rating) FROM customer_feedback WHERE customer_id = c.customer_id)
       AS average_rating,
       (SELECT count(*) FROM customer_feedback WHERE customer_id = c.customer_id) AS feedback_count
FROM customer_account c
"""

FLIGHT_MAINTENANCE_STATUS = """
SELECT flight_id, airline, departure_city, arrival_city, count(log_id) AS maintenance_count,
       count(*) FILTER (maintenance_status = 'completed') AS completed_maintenance
FROM flight LEFT JOIN maintenance_log USING (flight_id) GROUP BY ALL
"""

_HISTORIES = """(
    SELECT customer_id, order_id, airline, departure_city, arrival_city, order_date, status,
           total_amount,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
           AS history_position
    FROM flight_order JOIN flight USING (flight_id)
)"""

GET_CUSTOMER_FLIGHT_HISTORY = f"""
SELECT * EXCLUDE (customer_id) FROM {_HISTORIES} WHERE customer_id = 7
"""

FLIGHT_HISTORY_ALL_CUSTOMERS = f"""
SELECT customer_id, history_position, * EXCLUDE (customer_id, history_position)
FROM {_HISTORIES} SEMI JOIN customer_account USING (customer_id)
"""

GET_UPCOMING_FLIGHTS = """
SELECT * FROM flight WHERE departure_time >= '2024-02-01' AND departure_time <= '2024-03-01'
"""

ORDERS_BY_DATE = """
SELECT order_id, customer_id, order_date,
       row_number() OVER (ORDER BY order_date NULLS LAST, order_id) AS sort_position
FROM flight_order
"""

CUSTOMER_OVERVIEW = f"""
SELECT customer_id, first_name, last_name, count(order_id) AS order_count,
       coalesce(sum(ticket_quantity), 0)::BIGINT AS tickets,
       coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS total_spent,
       max(order_date) AS last_order_date, feedback_count, average_rating
FROM ({CUSTOMER_FEEDBACK_SUMMARY}) LEFT JOIN flight_order USING (customer_id) GROUP BY ALL
"""

_LIVE_BOOKINGS = f"(FROM flight_order JOIN flight USING (flight_id) WHERE {IS_LIVE})"

TOP_CUSTOMERS_PER_AIRLINE = f"""
SELECT airline,
       row_number() OVER (PARTITION BY airline ORDER BY total_spent DESC, customer_id)::INT
       AS spend_rank,
       customer_id, first_name, last_name, total_spent, order_count
FROM (SELECT airline, customer_id, sum(total_amount)::DECIMAL(20,2) AS total_spent,
             count(*) AS order_count
      FROM {_LIVE_BOOKINGS} WHERE total_amount IS NOT NULL GROUP BY ALL)
JOIN customer_account USING (customer_id)
QUALIFY spend_rank <= 10
"""

OVERLAPPING_BOOKINGS = f"""
WITH timed AS (FROM {_LIVE_BOOKINGS} WHERE arrival_time > departure_time)
SELECT a.order_id, a.customer_id, a.flight_id, count(*) AS overlapping_orders,
       count(*) FILTER (a.flight_id = b.flight_id) AS same_flight_orders
FROM timed a JOIN timed b
  ON a.customer_id = b.customer_id AND a.order_id <> b.order_id
 AND a.departure_time < b.arrival_time AND b.departure_time < a.arrival_time
GROUP BY ALL
"""

LOYALTY_POINTS = f"""
WITH earned AS (
    SELECT customer_id, count(order_id) AS qualifying_orders,
           coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS qualifying_spend,
           coalesce(sum(floor(total_amount)), 0)::BIGINT AS base_points
    FROM customer_account
    LEFT JOIN (FROM flight_order WHERE {IS_LIVE} AND total_amount > 0) USING (customer_id)
    GROUP BY customer_id
), programs(program_name, points_multiplier, threshold) AS (
    VALUES ('Silver', 1.00, 0), ('Gold', 1.50, 2500), ('Platinum', 2.00, 10000)
)
SELECT customer_id, program_name, points_multiplier, qualifying_orders, qualifying_spend,
       base_points, floor(base_points * points_multiplier)::BIGINT AS points
FROM earned ASOF JOIN programs ON qualifying_spend >= threshold
"""

FLIGHT_LOAD_FACTOR = f"""
SELECT *, tickets_sold + available_seats AS capacity,
       if(capacity > 0, tickets_sold / capacity, NULL) AS load_factor
FROM (
    SELECT flight_id, airline, available_seats,
           coalesce(sum(ticket_quantity) FILTER ({IS_LIVE} AND ticket_quantity > 0), 0)::BIGINT
           AS tickets_sold
    FROM flight LEFT JOIN flight_order USING (flight_id) GROUP BY ALL
)
"""

UPCOMING_FLIGHTS_OPEN_MAINTENANCE = f"""
SELECT flight_id, airline, departure_time, open_entries, oldest_open,
       count(order_id) AS order_count, coalesce(sum(ticket_quantity), 0)::BIGINT AS tickets
FROM (
    SELECT flight_id, airline, departure_time, count(*) AS open_entries,
           min(maintenance_date) AS oldest_open
    FROM ({GET_UPCOMING_FLIGHTS}) JOIN maintenance_log USING (flight_id)
    WHERE maintenance_status IS DISTINCT FROM 'completed' GROUP BY ALL
) LEFT JOIN flight_order USING (flight_id) GROUP BY ALL
"""

ROUTE_REVENUE_BY_MONTH = f"""
SELECT *, (SELECT min(distance) FROM flight_route r
           WHERE distance > 0 AND r.departure_city = m.departure_city
             AND r.arrival_city = m.arrival_city) AS distance
FROM (
    SELECT departure_city, arrival_city,
           date_trunc('month', departure_time)::DATE AS departure_month, count(*) AS order_count,
           coalesce(sum(ticket_quantity), 0)::BIGINT AS tickets,
           coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS revenue
    FROM {_LIVE_BOOKINGS} GROUP BY ALL
) m
"""

AIRLINE_RATINGS = f"""
SELECT airline, count(*) AS feedback_count,
       count(*) FILTER (rating BETWEEN 1 AND 5) AS rated_count,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS average_rating
FROM (
    SELECT feedback_id, rating, arg_max(airline, (arrival_time, -flight_id::HUGEINT)) AS airline
    FROM customer_feedback JOIN {_LIVE_BOOKINGS} USING (customer_id)
    WHERE arrival_time <= feedback_date GROUP BY ALL
) GROUP BY airline
"""

UPCOMING_FLIGHTS_PER_PROMOTION = """
SELECT promotion_id, name, count(flight_id) AS flight_count,
       coalesce(sum(available_seats) FILTER (available_seats > 0), 0)::BIGINT AS open_seats,
       min(price) FILTER (available_seats > 0) AS lowest_price
FROM promotions LEFT JOIN flight ON departure_time::DATE BETWEEN start_date AND end_date
GROUP BY ALL
"""

BEST_PROMOTION_PER_ORDER = f"""
SELECT order_id, promotion_id, discount_percentage,
       if(promotion_id IS NULL, total_amount, {discounted_amount_sql("total_amount", "discount_percentage")})
       ::DECIMAL(10,2) AS promoted_amount
FROM flight_order LEFT JOIN (FROM promotions WHERE discount_percentage > 0)
  ON order_date::DATE BETWEEN start_date AND end_date
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY discount_percentage DESC, promotion_id) = 1
"""

_NOTE = r"(?s)^Discount (.{1,20}) applied with (-?\d\d?\.\d\d|)% off\.$"
_DISCOUNT_ENTRIES = f"""(
    SELECT *, regexp_extract(change_description, '{_NOTE}', 1) AS code,
           try_cast(regexp_extract(change_description, '{_NOTE}', 2) AS DECIMAL(4,2)) AS percentage
    FROM order_audit_log WHERE regexp_full_match(change_description, '{_NOTE}')
)"""

DISCOUNT_USAGE = f"""
SELECT code, discount_id, count(audit_id) AS use_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (uses > 1) AS reused_orders, max(change_date) AS last_used
FROM discount_code FULL JOIN (
    SELECT *, count(*) OVER (PARTITION BY code, order_id) AS uses FROM {_DISCOUNT_ENTRIES}
) USING (code) GROUP BY ALL
"""

RECONCILE_ORDER_TOTALS = f"""
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT order_id, percentage, row_number() OVER (PARTITION BY order_id ORDER BY audit_id) AS step
    FROM {_DISCOUNT_ENTRIES}
), walk(order_id, total_amount, expected_amount, discount_entries) AS (
    SELECT order_id, total_amount,
           try_cast(price::DECIMAL(24,2) * ticket_quantity AS DECIMAL(10,2)), 0::BIGINT
    FROM flight_order JOIN flight USING (flight_id) WHERE ticket_quantity IS NOT NULL
    UNION ALL
    SELECT w.order_id, total_amount,
           try_cast({discounted_amount_sql("expected_amount", "percentage")} AS DECIMAL(10,2)), step
    FROM walk w JOIN entries e ON e.order_id = w.order_id AND step = discount_entries + 1
)
FROM (FROM walk QUALIFY discount_entries = max(discount_entries) OVER (PARTITION BY order_id))
WHERE total_amount IS DISTINCT FROM expected_amount
"""

ORDER_STATUS_HISTORY = f"""
WITH settings AS (
    SELECT order_id, status, NULL::BIGINT AS seq, order_date AS valid_from FROM flight_order
    UNION ALL
    SELECT order_id, left(new_status, 20), seq, called_at
    FROM {calls("update_order_status")} SEMI JOIN flight_order USING (order_id)
    WHERE coalesce(length(rtrim(new_status, ' ')), 0) <= 20
), changes AS (
    FROM settings QUALIFY seq IS NULL
      OR status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY seq NULLS FIRST)
)
SELECT order_id, row_number() OVER in_turn AS version_no, status, seq, valid_from,
       lead(valid_from) OVER in_turn AS valid_to
FROM changes WINDOW in_turn AS (PARTITION BY order_id ORDER BY seq NULLS FIRST)
"""
