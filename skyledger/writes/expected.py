"""DuckDB reference SQL that computes the expected result of each write query for the tests."""

from __future__ import annotations

from skyledger.schema.expected import (
    MAX_AMOUNT,
    calls,
    statement_literal,
    discounted_amount_sql,
    lower,
    try_cast_sql,
    statements,
    union,
)
from skyledger.schema.spec import NOW
from skyledger.schema.tables import DECLARED, STORED_TABLES

ACCEPTED_STATUS_CALLS = f"""(
    SELECT order_id, seq, called_at, left(new_status, 20) AS new_status
    FROM {calls("update_order_status")}
    WHERE coalesce(length(rtrim(new_status, ' ')), 0) <= 20
)"""

LAST_STATUS_CALLS = f"""(
    FROM {ACCEPTED_STATUS_CALLS} QUALIFY seq = max(seq) OVER (PARTITION BY order_id)
)"""

UPDATE_ORDER_STATUS = f"""
SELECT o.* REPLACE (if(c.seq IS NULL, status, new_status) AS status)
FROM flight_order o LEFT JOIN {LAST_STATUS_CALLS} c ON c.order_id = o.order_id
"""

REFRESH_CUSTOMER_ORDERS_VIEW = f"""
SELECT order_id, customer_id, first_name, last_name, status AS old_status, new_status
FROM flight_order JOIN customer_account USING (customer_id)
JOIN {LAST_STATUS_CALLS} USING (order_id)
WHERE status IS DISTINCT FROM new_status
"""


def _running_seat_balances(min_seats: int) -> str:
    """Return SQL for each flight's stored seat balance (step 0) and its balance after each call."""
    in_range = (
        f"coalesce(seats + seat_change BETWEEN {min_seats} AND 2147483647, false)"
    )
    return f"""(
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY seq) AS step
            FROM {calls("update_available_seats")}
        ), walk(flight_id, step, seq, seats, accepted) AS (
            SELECT flight_id, 0::BIGINT, NULL::BIGINT, available_seats::BIGINT, NULL::BOOLEAN
            FROM flight
            UNION ALL
            SELECT w.flight_id, c.step, c.seq, if({in_range}, seats + seat_change, seats), {in_range}
            FROM walk w JOIN numbered c ON c.flight_id = w.flight_id AND c.step = w.step + 1
        ) FROM walk
    )"""


def _seat_balances(min_seats: int) -> str:
    return f"""
    SELECT flight_id, arg_max(seats, step)::INT AS available_seats,
           count(*) FILTER (accepted) AS applied_calls,
           count(*) FILTER (NOT accepted) AS rejected_calls
    FROM {_running_seat_balances(min_seats)} GROUP BY flight_id
    """


UPDATE_AVAILABLE_SEATS = _seat_balances(-2147483648)
UPDATE_AVAILABLE_SEATS_CHECKED = _seat_balances(1)

_REDUCED = discounted_amount_sql("total", "discount_percentage")
_OVERFLOWS = f"coalesce(abs({_REDUCED}) > {MAX_AMOUNT}, false)"

# Every discount call with its rejection reason, if any, and the resulting order total.
_DECIDED_DISCOUNTS = f"""(
    WITH RECURSIVE looked_up AS MATERIALIZED (
        SELECT seq, called_at, order_id, code, discount_percentage, total_amount,
               CASE WHEN discount_id IS NULL THEN 'invalid_code'
                    WHEN expiry_date IS NULL OR expiry_date < called_at THEN 'expired_code'
                    WHEN c.order_id IS NOT NULL AND o.order_id IS NULL THEN 'unknown_order'
               END AS reason
        FROM {calls("apply_discount")} c
        LEFT JOIN discount_code USING (code) LEFT JOIN flight_order o USING (order_id)
    ), numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq) AS step
        FROM looked_up WHERE reason IS NULL
    ), walk(order_id, step, seq, total, overflowed) AS (
        SELECT order_id, 0::BIGINT, NULL::BIGINT, total_amount::DECIMAL(24,2), false
        FROM numbered WHERE step = 1
        UNION ALL
        SELECT w.order_id, c.step, c.seq, if({_OVERFLOWS}, total, {_REDUCED}), {_OVERFLOWS}
        FROM walk w JOIN numbered c ON c.order_id = w.order_id AND c.step = w.step + 1
    )
    SELECT c.* REPLACE (if(overflowed, 'overflow', reason) AS reason), total
    FROM looked_up c LEFT JOIN walk w ON w.seq = c.seq
)"""

APPLY_DISCOUNT = f"""
SELECT order_id, if(applied IS NULL, total_amount, total)::DECIMAL(10,2) AS total_amount,
       coalesce(applied, 0) AS discounts_applied
FROM flight_order LEFT JOIN (
    SELECT order_id, count(*) AS applied, last(total ORDER BY seq) AS total
    FROM {_DECIDED_DISCOUNTS} WHERE reason IS NULL GROUP BY order_id
) USING (order_id)
"""

APPLY_DISCOUNT_REJECTS = f"""
SELECT seq, order_id, code, reason FROM {_DECIDED_DISCOUNTS} WHERE reason IS NOT NULL
"""


def _max_id(table: str) -> str:
    return f"(SELECT coalesce(max({DECLARED[table].key}), 0) FROM {table})"


def _appended(table: str, values: str, source: str) -> str:
    return f"""
    FROM {table} UNION ALL
    SELECT {_max_id(table)} + row_number() OVER (ORDER BY seq), {values} FROM {source}
    """


APPLY_DISCOUNT_AUDIT = _appended(
    "order_audit_log",
    "order_id, called_at, "
    "concat('Discount ', code, ' applied with ', discount_percentage, '% off.')",
    f"{_DECIDED_DISCOUNTS} WHERE reason IS NULL",
)

_ACCEPTED_MAINTENANCE = f"""
    {calls("add_maintenance_log")}
    WHERE coalesce(length(rtrim(description, ' ')), 0) <= 500
      AND (flight_id IS NULL OR flight_id IN (SELECT flight_id FROM flight))
"""

ADD_MAINTENANCE_LOG = _appended(
    "maintenance_log",
    "flight_id, called_at, left(description, 500), 'pending'",
    _ACCEPTED_MAINTENANCE,
)

_ACCEPTED_FEEDBACK = f"""
    {calls("record_feedback")}
    WHERE coalesce(length(rtrim(comments, ' ')), 0) <= 500
      AND (rating IS NULL OR rating BETWEEN 1 AND 5)
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customer_account))
"""

RECORD_FEEDBACK = _appended(
    "customer_feedback",
    "customer_id, called_at, rating, left(comments, 500)",
    _ACCEPTED_FEEDBACK,
)

REPLAY_PROCEDURE_CALLS = f"""
WITH applied AS (
    SELECT seq FROM {ACCEPTED_STATUS_CALLS}
    UNION ALL SELECT seq FROM {_running_seat_balances(1)} WHERE accepted
    UNION ALL SELECT seq FROM {_DECIDED_DISCOUNTS} WHERE reason IS NULL
    UNION ALL SELECT seq FROM {_ACCEPTED_MAINTENANCE}
    UNION ALL SELECT seq FROM {_ACCEPTED_FEEDBACK}
)
SELECT DISTINCT seq, procedure_name,
       CASE WHEN procedure_name = 'update_order_status' AND o.order_id IS NULL THEN 'ignored'
            WHEN procedure_name = 'update_available_seats' AND f.flight_id IS NULL THEN 'ignored'
            WHEN seq IN (FROM applied) THEN 'applied'
            ELSE 'rejected' END AS outcome
FROM procedure_calls c
LEFT JOIN flight_order o ON o.order_id = c.order_id
LEFT JOIN flight f ON f.flight_id = c.flight_id
"""


def _decided_inserts(table: str, include_new_parents: bool = False) -> str:
    """Return SQL for a table's inserts: `seq`, rejection `reason`, and the row if accepted."""
    spec = DECLARED[table]
    values = []
    type_violations = []
    null_violations = ["false"]
    fk_violations = ["false"]
    for column in spec.value_columns:
        name = column.name
        value = try_cast_sql(statement_literal(column.name), column.type)
        default = {None: "NULL", NOW: "sent_at"}.get(
            column.default, f"'{column.default}'"
        )
        values.append(
            f"if(list_contains(names, '{name}'), {value}, {default}) AS {name}"
        )
        type_violations.append(
            f"({statement_literal(name)} IS NOT NULL AND s.{name} IS NULL)"
        )
        if column.required:
            null_violations.append(f"s.{name} IS NULL")
        if column.parent:
            stored_ids = f"SELECT {name} FROM {column.parent}"
            parent_missing = f"s.{name} IS NOT NULL AND s.{name} NOT IN ({stored_ids})"
            if include_new_parents:
                earlier_parent_inserts = f"FROM new_{column.parent} p WHERE p.{name} = s.{name} AND p.seq < s.seq"
                parent_missing += f" AND NOT EXISTS ({earlier_parent_inserts})"
            fk_violations.append(f"({parent_missing})")
    check_violations = [
        f"s.{c.column} < {c.low} OR s.{c.column} > {c.high or 'NULL'}"
        for c in spec.checks
    ]
    is_duplicate = "false"
    if spec.unique:
        is_duplicate = f"""{spec.unique} IN (SELECT {spec.unique} FROM {table})
            OR seq > min(seq) OVER (PARTITION BY reason, {spec.unique})"""
    output_columns = ", ".join(
        f"if(reason IS NULL, {n}, NULL) AS {n}" for n in spec.names
    )
    return f"""
    WITH typed AS (
        SELECT *, {", ".join(values)} FROM {statements(table)}
    ), screened AS (
        SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                       WHEN {" OR ".join(type_violations)} THEN 'type'
                       WHEN {" OR ".join(null_violations)} THEN 'not_null'
                       WHEN {" OR ".join(["false", *check_violations])} THEN 'check'
                       WHEN {" OR ".join(fk_violations)} THEN 'foreign_key' END AS reason
        FROM typed s
    ), decided AS (
        SELECT * REPLACE (coalesce(reason, if({is_duplicate}, 'unique', NULL)) AS reason) FROM screened
    ), numbered AS (
        SELECT *, {_max_id(table)}
                  + count(*) FILTER (reason IS NULL) OVER (ORDER BY seq) AS {spec.key}
        FROM decided
    )
    SELECT seq, reason, {output_columns} FROM numbered
    """


INSERT_ORDERS = _decided_inserts("flight_order")
INSERT_CUSTOMERS = _decided_inserts("customer_account")
INSERT_FLIGHTS = _decided_inserts("flight")
INSERT_PROMOTIONS = _decided_inserts("promotions")

_NEW_ROWS = [
    f"new_{t} AS MATERIALIZED ({_decided_inserts(t, True)})" for t in STORED_TABLES
]
_FATES = [
    f"SELECT seq, reason, {DECLARED[t].key} AS new_id FROM new_{t}"
    for t in STORED_TABLES
]

RUN_INSERT_STATEMENTS = f"""
WITH {", ".join(_NEW_ROWS)}, fates AS ({union(_FATES)})
SELECT DISTINCT s.seq, {lower("table_name")} AS table_name,
       if(f.seq IS NULL, 'malformed', reason) AS reason, new_id
FROM insert_statements s LEFT JOIN fates f ON f.seq = s.seq
"""

SEED_LOOKUP_TABLES = f"""
SELECT 'discount_code' AS table_name, discount_id AS row_id, code AS label,
       discount_percentage AS amount, expiry_date
FROM discount_code
UNION ALL
SELECT 'discount_code', {_max_id("discount_code")} + row_number() OVER (ORDER BY seq),
       code, percentage, expiry::TIMESTAMPTZ
FROM (VALUES (1, 'FLY20', 20.00, '2024-12-31'), (2, 'NEWYEAR', 10.00, '2025-01-04'))
     AS seeds(seq, code, percentage, expiry)
ANTI JOIN discount_code USING (code)
UNION ALL
SELECT 'loyalty_program', *, NULL
FROM (VALUES (1, 'Silver', 1.00), (2, 'Gold', 1.50), (3, 'Platinum', 2.00))
"""
