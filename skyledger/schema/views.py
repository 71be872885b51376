"""The views and table functions of the booking database, in Spark SQL.

Summary views pre-aggregate the child table before joining, so a skewed customer or flight key
shuffles only one row per task. Parameters are prefixed with `p_` because a column of the same name
would shadow them.
"""

from __future__ import annotations

from skyledger.schema.spec import Definition

CUSTOMER_ORDERS = Definition(
    "customer_orders_view",
    "sales",
    "order_id",
    """
    SELECT customer_id, first_name, last_name, order_id, order_date, status, total_amount
    FROM {flight_order} JOIN {customer_account} USING (customer_id)
    """,
)

CUSTOMER_ORDERS_WITH_TICKETS = Definition(
    "customer_orders_view",
    "sales",
    "order_id",
    """
    SELECT customer_id, first_name, last_name, order_id, order_date, status, total_amount,
           ticket_quantity
    FROM {flight_order} JOIN {customer_account} USING (customer_id)
    """,
)

CUSTOMER_FEEDBACK_SUMMARY = Definition(
    "customer_feedback_summary",
    "customers",
    "customer_id",
    """
    WITH reviews AS (
        SELECT customer_id, avg(rating) AS average_rating, count(feedback_id) AS entries
        FROM {customer_feedback}
        GROUP BY customer_id
    )
    SELECT customer_id, first_name, last_name, average_rating,
           coalesce(entries, 0) AS feedback_count
    FROM {customer_account} LEFT JOIN reviews USING (customer_id)
    """,
)

FLIGHT_MAINTENANCE_STATUS = Definition(
    "flight_maintenance_status",
    "inventory",
    "flight_id",
    """
    WITH work AS (
        SELECT flight_id, count(log_id) AS entries,
               count_if(maintenance_status = 'completed') AS completed
        FROM {maintenance_log}
        GROUP BY flight_id
    )
    SELECT flight_id, airline, departure_city, arrival_city,
           coalesce(entries, 0) AS maintenance_count,
           coalesce(completed, 0) AS completed_maintenance
    FROM {flight} LEFT JOIN work USING (flight_id)
    """,
)

# Orders are bucketed by day (or by ID range if the date is null), numbered within each bucket, and
# offset by the cumulative count of earlier buckets. This avoids sending all orders of a skewed
# customer, such as a travel agency, to a single task.
CUSTOMER_FLIGHT_HISTORY = Definition(
    "get_customer_flight_history",
    "sales",
    "order_id",
    """
    WITH booked AS (
        SELECT *, coalesce(unix_date(date(order_date)), 2147483647) AS order_day,
               if(order_date IS NULL, shiftright(order_id, 20), 0) AS id_range
        FROM {flight_order} JOIN {flight} USING (flight_id)
        WHERE customer_id = p_customer_id
    ),
    buckets AS (
        SELECT order_day, id_range,
               sum(count(*)) OVER (PARTITION BY customer_id ORDER BY order_day, id_range)
                   - count(*) AS earlier
        FROM booked
        GROUP BY customer_id, order_day, id_range
    )
    SELECT order_id, airline, departure_city, arrival_city, order_date, status, total_amount,
           earlier + row_number() OVER (
               PARTITION BY order_day, id_range ORDER BY order_date, order_id
           ) AS history_position
    FROM booked JOIN buckets USING (order_day, id_range)
    ORDER BY history_position
    """,
    parameters="p_customer_id BIGINT",
)

UPCOMING_FLIGHTS = Definition(
    "get_upcoming_flights",
    "inventory",
    "flight_id",
    """
    SELECT flight_id, airline, departure_city, arrival_city, departure_time, arrival_time, price,
           available_seats
    FROM {flight}
    WHERE departure_time >= p_start AND departure_time <= p_end
    """,
    parameters="p_start TIMESTAMP, p_end TIMESTAMP",
)

BASELINE_DEFINITIONS = (
    CUSTOMER_ORDERS,
    CUSTOMER_FEEDBACK_SUMMARY,
    FLIGHT_MAINTENANCE_STATUS,
    CUSTOMER_FLIGHT_HISTORY,
)
