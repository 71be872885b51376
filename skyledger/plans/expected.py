"""Expected results of the release and repair queries, as DuckDB SQL for use in tests."""

from __future__ import annotations

from skyledger.schema.expected import lower, try_cast_sql, union
from skyledger.schema.tables import EXPORTED, STORED_TABLES
from skyledger.writes import expected as writes

# The drifted orders cast to the declared types, with a flag for each failed cast.
CONVERTED_DRIFTED_ORDERS = f"""(
    SELECT row_no, order_id, customer_id, flight_id,
           new_date AS order_date, new_status AS status, new_total AS total_amount,
           d.order_date IS NOT NULL AND new_date IS NULL AS bad_date,
           d.status IS NOT NULL AND new_status IS NULL AS bad_status,
           d.total_amount IS NOT NULL AND new_total IS NULL AS bad_total,
           NOT (bad_date OR bad_status OR bad_total) AS fits,
           (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customer_account))
           AND (flight_id IS NULL OR flight_id IN (SELECT flight_id FROM flight)) AS has_parents
    FROM (
        SELECT *, {try_cast_sql("order_date", "timestamp")} AS new_date,
               {try_cast_sql("status", "varchar(20)")} AS new_status,
               try_cast(round(total_amount::DECIMAL(24,4), 2) AS DECIMAL(10,2)) AS new_total
        FROM drifted_orders
    ) d
)"""


def _count(rows: str) -> str:
    return f"(SELECT count(*) FROM {rows})"


def _count_invalid(flag: str) -> str:
    return _count(f"{CONVERTED_DRIFTED_ORDERS} WHERE {flag}")


def _is_orphan(column: str, parent: str) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent}))"


_NO_CUSTOMER = _is_orphan("customer_id", "customer_account")
_NO_FLIGHT = _is_orphan("flight_id", "flight")
_NO_ORDER = _is_orphan("order_id", "flight_order")

_VIEW_ROWS = _count("flight_order JOIN customer_account USING (customer_id)")
_BAD_RATINGS = _count("customer_feedback WHERE rating NOT BETWEEN 1 AND 5")
_BAD_DISCOUNTS = _count("discount_code WHERE discount_percentage NOT BETWEEN 0 AND 100")
_BAD_SEATS = _count("flight WHERE available_seats <= 0")

DEPLOY_BASELINE = f"""
FROM (VALUES
    ('customers', 'customer_account', 'table', {_count("customer_account")}),
    ('customers', 'customer_feedback', 'table', {_count("customer_feedback")}),
    ('customers', 'loyalty_program', 'table', 0),
    ('customers', 'customer_feedback_summary', 'view', {_count("customer_account")}),
    ('inventory', 'flight', 'table', {_count("flight")}),
    ('inventory', 'flight_route', 'table', {_count("flight_route")}),
    ('inventory', 'maintenance_log', 'table', {_count("maintenance_log")}),
    ('inventory', 'flight_maintenance_status', 'view', {_count("flight")}),
    ('sales', 'flight_order', 'table', {_count("flight_order")}),
    ('sales', 'order_audit_log', 'table', {_count("order_audit_log")}),
    ('sales', 'discount_code', 'table', {_count("discount_code")}),
    ('sales', 'customer_orders_view', 'view', {_VIEW_ROWS})
) AS stock(namespace_name, object_name, object_kind, row_count)
"""

CREATE_TABLES = union(
    [
        f"""
        SELECT '{EXPORTED[table].namespace}' AS namespace_name, '{table}' AS table_name,
               '{column.name}' AS column_name, '{column.spark_type}' AS data_type,
               {_count(f"{table} WHERE {column.name} IS NOT NULL") if table in STORED_TABLES else 0}
               AS value_count
        """
        for table in (*STORED_TABLES, "loyalty_program")
        for column in EXPORTED[table].columns
    ]
)

CREATE_PROMOTIONS_TABLE = f"""
FROM promotions UNION ALL
SELECT * EXCLUDE (seq, reason) FROM ({writes.INSERT_PROMOTIONS}) WHERE reason IS NULL
"""

ADD_JOIN_DATE_COLUMN = "SELECT *, NULL::DATE AS join_date FROM customer_account"

ADD_SEATS_CHECK = """
SELECT flight_id, available_seats, 'chk_available_seats_positive' AS rule_name
FROM flight WHERE available_seats <= 0
"""

BUILD_AND_UNDO_RELEASE = f"""
SELECT unnest(stages) AS stage, object_name, column_count, row_count
FROM (VALUES
    (['loaded', 'undone'], 'customer_account', 7, {_count("customer_account")}),
    (['migrated'], 'customer_account', 8, {_count("customer_account")}),
    (['loaded', 'migrated', 'undone'], 'flight_order', 7, {_count("flight_order")}),
    (['loaded', 'undone'], 'customer_orders_view', 7, {_VIEW_ROWS}),
    (['migrated'], 'customer_orders_view', 8, {_VIEW_ROWS}),
    (['migrated'], 'promotions', 5, 0)
) AS stock(stages, object_name, column_count, row_count)
"""

DEPLOY_RELEASE = f"""
FROM (VALUES
    ('001', 'baseline', NULL, 0),
    ('002', 'applied', NULL, 0),
    ('003', 'applied', 0, 0),
    ('004', 'applied', {_count("customer_account")}, 0),
    ('005', 'applied', {_VIEW_ROWS}, 0),
    ('006', if({_BAD_SEATS} > 0, 'failed', 'applied'), {_count("flight")}, {_BAD_SEATS}),
    ('007', if({_BAD_SEATS} > 0, 'pending', 'applied'), NULL, 0)
) AS states(version_no, state, row_count, bad_rows)
"""

UNDO_RELEASE = f"""
SELECT * REPLACE (if(state = 'applied' AND version_no >= '004', 'undone', state) AS state)
FROM ({DEPLOY_RELEASE})
"""

_STORED_IDS = "SELECT order_id FROM flight_order"
_DRIFTED_IDS = "SELECT order_id FROM drifted_orders WHERE order_id IS NOT NULL"

RELEASE_CHECK_REPORT = f"""
FROM (VALUES
    ('changes', 'added', {_count(f"({_DRIFTED_IDS} EXCEPT {_STORED_IDS})")}),
    ('changes', 'removed', {_count(f"({_STORED_IDS} EXCEPT {_DRIFTED_IDS})")}),
    ('changes', 'kept', {_count(f"({_STORED_IDS} INTERSECT {_DRIFTED_IDS})")}),
    ('drift', 'ticket_quantity', {_count("drifted_orders")}),
    ('drift', 'booking_channel', {_count("drifted_orders WHERE booking_channel IS NOT NULL")}),
    ('drift', 'order_date', {_count_invalid("bad_date")}),
    ('drift', 'status', {_count_invalid("bad_status")}),
    ('drift', 'total_amount', {_count_invalid("bad_total")}),
    ('dry_run', 'rating_range', {_BAD_RATINGS}),
    ('dry_run', 'discount_range', {_BAD_DISCOUNTS}),
    ('dry_run', 'seats_positive', {_BAD_SEATS})
) AS report(section, item, row_count)
"""

DRY_RUN_REPORT = f"""
FROM (VALUES
    ('customer_feedback', 'rating_range', {_BAD_RATINGS}),
    ('discount_code', 'discount_range', {_BAD_DISCOUNTS}),
    ('flight', 'seats_positive', {_BAD_SEATS}),
    ('flight_order', 'customer_fk', {_count(f"flight_order WHERE {_NO_CUSTOMER}")}),
    ('customer_feedback', 'customer_fk', {_count(f"customer_feedback WHERE {_NO_CUSTOMER}")}),
    ('drifted_orders', 'customer_fk', {_count(f"drifted_orders WHERE {_NO_CUSTOMER}")}),
    ('flight_order', 'flight_fk', {_count(f"flight_order WHERE {_NO_FLIGHT}")}),
    ('maintenance_log', 'flight_fk', {_count(f"maintenance_log WHERE {_NO_FLIGHT}")}),
    ('drifted_orders', 'flight_fk', {_count(f"drifted_orders WHERE {_NO_FLIGHT}")}),
    ('order_audit_log', 'order_fk', {_count(f"order_audit_log WHERE {_NO_ORDER}")}),
    ('drifted_orders', 'primary_key',
     (SELECT count(*) - count(DISTINCT order_id) FROM drifted_orders))
) AS report(table_name, rule_name, bad_rows)
"""

DRIFT_REPORT = f"""
FROM (VALUES
    ('order_id', 'same', {_count("drifted_orders WHERE order_id IS NULL")}),
    ('customer_id', 'same', 0),
    ('flight_id', 'same', 0),
    ('order_date', 'retyped', {_count_invalid("bad_date")}),
    ('status', 'same', {_count_invalid("bad_status")}),
    ('total_amount', 'retyped', {_count_invalid("bad_total")}),
    ('ticket_quantity', 'missing', NULL),
    ('booking_channel', 'extra', NULL)
) AS report(column_name, drift_kind, bad_rows)
"""

CHANGE_REPORT = f"""
WITH newest AS (
    SELECT *, {try_cast_sql("order_date", "timestamp")} AS instant
    FROM drifted_orders WHERE order_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
), compared AS (
    SELECT order_id, concat_ws(',',
        if(b.customer_id IS DISTINCT FROM a.customer_id, 'customer_id', NULL),
        if(b.flight_id IS DISTINCT FROM a.flight_id, 'flight_id', NULL),
        if(b.order_date IS DISTINCT FROM instant OR (instant IS NULL AND a.order_date IS NOT NULL),
           'order_date', NULL),
        if(b.status IS DISTINCT FROM a.status, 'status', NULL),
        if(b.total_amount IS DISTINCT FROM a.total_amount, 'total_amount', NULL)) AS changed_columns
    FROM flight_order b JOIN newest a USING (order_id)
)
SELECT order_id, 'changed' AS change_kind, changed_columns FROM compared WHERE changed_columns <> ''
UNION ALL SELECT order_id, 'added', NULL FROM newest ANTI JOIN flight_order USING (order_id)
UNION ALL SELECT order_id, 'removed', NULL FROM flight_order ANTI JOIN newest USING (order_id)
"""

MIGRATE_TABLE = f"""
SELECT row_no, order_id, customer_id, flight_id, order_date, status, total_amount,
       NULL::INT AS ticket_quantity
FROM {CONVERTED_DRIFTED_ORDERS} WHERE fits
"""

MERGE_DRIFTED_ORDERS = f"""
WITH winners AS (
    SELECT order_id, customer_id, flight_id, order_date, status, total_amount
    FROM {CONVERTED_DRIFTED_ORDERS} WHERE fits AND has_parents AND order_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY order_id)
)
SELECT w.*, ticket_quantity FROM winners w LEFT JOIN flight_order o ON o.order_id = w.order_id
UNION ALL FROM flight_order ANTI JOIN winners USING (order_id)
"""

ORDERS_LOST_BY_UNDO = """
SELECT order_id, total_amount,
       try_cast(round(total_amount::DECIMAL(12,2)) AS DECIMAL(10,2)) AS restored_amount,
       concat_ws(',', if(restored_amount IS DISTINCT FROM total_amount, 'total_amount', NULL),
                 if(ticket_quantity IS NOT NULL, 'ticket_quantity', NULL)) AS lost_columns
FROM flight_order WHERE lost_columns <> ''
"""

QUARANTINE_BROKEN_ROWS = f"""
WITH bad_flights AS (
    SELECT flight_id FROM flight WHERE available_seats <= 0
), decided_orders AS (
    SELECT order_id, CASE WHEN {_NO_CUSTOMER} OR {_NO_FLIGHT} THEN 'orphan'
                          WHEN flight_id IN (FROM bad_flights) THEN 'parent_removed' END AS reason
    FROM flight_order
), decided(table_name, row_id, reason) AS (
    SELECT 'flight', flight_id, 'check' FROM bad_flights
    UNION ALL SELECT 'flight_order', * FROM decided_orders
    UNION ALL SELECT 'discount_code', discount_id, 'check'
    FROM discount_code WHERE discount_percentage NOT BETWEEN 0 AND 100
    UNION ALL SELECT 'customer_feedback', feedback_id,
        CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'check' WHEN {_NO_CUSTOMER} THEN 'orphan' END
    FROM customer_feedback
    UNION ALL SELECT 'maintenance_log', log_id,
        CASE WHEN {_NO_FLIGHT} THEN 'orphan'
             WHEN flight_id IN (FROM bad_flights) THEN 'parent_removed' END
    FROM maintenance_log
    UNION ALL SELECT 'order_audit_log', audit_id,
        CASE WHEN {_NO_ORDER} THEN 'orphan'
             WHEN order_id IN (SELECT order_id FROM decided_orders WHERE reason IS NOT NULL)
             THEN 'parent_removed' END
    FROM order_audit_log
)
FROM decided WHERE reason IS NOT NULL
"""

BACKFILL_JOIN_DATE = """
SELECT *, (SELECT min(order_date)::DATE FROM flight_order o WHERE o.customer_id = c.customer_id)
          AS join_date
FROM customer_account c
"""

_BARE_STATUS = lower("trim(maintenance_status, ' ')")

NORMALIZE_MAINTENANCE_STATUS = f"""
SELECT log_id, flight_id, maintenance_status AS old_status,
       if({_BARE_STATUS} IN ('completed', 'pending'), {_BARE_STATUS}, maintenance_status)
       AS maintenance_status
FROM maintenance_log
"""

REKEY_ORDERS = """
WITH numbered AS (SELECT order_id, row_number() OVER (ORDER BY order_id) AS n FROM flight_order)
SELECT 'flight_order' AS table_name, order_id AS old_id, n AS new_id, n AS new_order_id
FROM numbered
UNION ALL
SELECT 'order_audit_log', audit_id, row_number() OVER (ORDER BY audit_id), n
FROM order_audit_log LEFT JOIN numbered USING (order_id)
"""

COPY_ORDERS_THROUGH_DATABASE = "SELECT * FROM flight_order"

_MOVED_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {EXPORTED[table].key} AS row_id,
               customer_id AS old_customer_id, survivor AS new_customer_id
        FROM {table} JOIN removed USING (customer_id)"""
    for table in (
        "customer_account",
        "flight_order",
        "customer_feedback",
        "loyalty_membership",
    )
)

MERGE_DUPLICATE_CUSTOMERS = f"""
WITH removed AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY {lower("trim(email, ' ')")}) AS survivor
    FROM customer_account WHERE trim(email, ' ') != '' QUALIFY customer_id != survivor
) {_MOVED_ROWS}
"""

VIEWS_FOLLOW_WRITES = f"""
SELECT 'customer_orders_view' AS view_name, order_id AS row_id, status, totals.total_amount
FROM ({writes.UPDATE_ORDER_STATUS}) JOIN customer_account USING (customer_id)
JOIN ({writes.APPLY_DISCOUNT}) totals USING (order_id)
UNION ALL BY NAME
SELECT 'customer_feedback_summary' AS view_name, customer_id AS row_id,
       avg(rating) AS average_rating, count(feedback_id) AS feedback_count
FROM customer_account LEFT JOIN ({writes.RECORD_FEEDBACK}) USING (customer_id) GROUP BY ALL
UNION ALL BY NAME
SELECT 'flight_maintenance_status' AS view_name, flight_id AS row_id,
       count(log_id) AS maintenance_count,
       count(*) FILTER (maintenance_status = 'completed') AS completed_maintenance
FROM flight LEFT JOIN ({writes.ADD_MAINTENANCE_LOG}) USING (flight_id) GROUP BY ALL
"""
