"""DuckDB reference queries that give the expected result of each integrity check in tests."""

from __future__ import annotations

from skyledger.schema.expected import (
    statement_literal,
    matches_type_pattern,
    try_cast_sql,
    statements,
    union,
)
from skyledger.schema.spec import ColumnSpec
from skyledger.schema.tables import DECLARED, STORED_TABLES

_COLUMNS = [
    (table, column)
    for table in STORED_TABLES
    for column in DECLARED[table].value_columns
]

CHECK_NOT_NULL = union([f"""
        SELECT seq, '{table}' AS table_name, '{column.name}' AS column_name,
               if(list_contains(names, '{column.name}'), 'explicit_null', 'omitted') AS cause
        FROM {statements(table)} WHERE well_formed AND {statement_literal(column.name)} IS NULL
        """ for table, column in _COLUMNS if column.required])


def _conversion_error_sql(column: ColumnSpec) -> str:
    if column.max_length:
        return "'too_long'"
    if column.type in ("date", "timestamp"):
        return "'unreadable'"
    return f"if({matches_type_pattern(statement_literal(column.name), column.type)}, 'overflow', 'unreadable')"


CHECK_TYPE_BOUNDS = union([f"""
        SELECT seq, '{table}' AS table_name, '{column.name}' AS column_name,
               {_conversion_error_sql(column)} AS problem
        FROM {statements(table)}
        WHERE well_formed AND {statement_literal(column.name)} IS NOT NULL
          AND {try_cast_sql(statement_literal(column.name), column.type)} IS NULL
        """ for table, column in _COLUMNS])


def _defaults_sql(table: str, time: str, status: str | None = None) -> str:
    omits_time = f"NOT list_contains(names, '{time}')"
    omits_status = f"NOT list_contains(names, '{status}')" if status else "false"
    return f"""
    SELECT seq, '{table}' AS table_name,
           if({omits_time}, sent_at, {try_cast_sql(statement_literal(time), "timestamp")}) AS row_time,
           if({omits_status}, 'Pending', {statement_literal(status) if status else "NULL"}) AS row_status,
           ({omits_time})::INT + ({omits_status})::INT AS defaults_used
    FROM {statements(table)} WHERE well_formed
    """


APPLY_DEFAULTS = union(
    [
        _defaults_sql("flight_order", "order_date", "status"),
        _defaults_sql("maintenance_log", "maintenance_date", "maintenance_status"),
        _defaults_sql("customer_feedback", "feedback_date"),
        _defaults_sql("order_audit_log", "change_date"),
    ]
)

CHECK_UNIQUE = union(
    [
        f"""
        FROM (
            SELECT '{table}' AS table_name, clashing_value,
                   (SELECT count(*) FROM {table} WHERE {column} = clashing_value) AS stored_rows,
                   count(*) AS incoming_rows, min(seq) AS first_seq
            FROM (SELECT seq, {try_cast_sql(statement_literal(column), data_type)} AS clashing_value
                  FROM {statements(table)} WHERE well_formed)
            WHERE clashing_value IS NOT NULL GROUP BY clashing_value
        ) WHERE stored_rows + incoming_rows > 1
        """
        for table, column, data_type in [
            ("customer_account", "email", "varchar(100)"),
            ("discount_code", "code", "varchar(20)"),
        ]
    ]
)

CHECK_PRIMARY_KEY = """
SELECT order_id, if(order_id IS NULL, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM drifted_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
"""

CHECK_FOREIGN_KEY = union([f"""
        SELECT '{table}' AS table_name, '{column.name}' AS column_name,
               {DECLARED[table].key} AS row_id, {column.name} AS missing_id
        FROM {table} ANTI JOIN {column.parent} USING ({column.name})
        WHERE {column.name} IS NOT NULL
        """ for table, column in _COLUMNS if column.parent])

CHECK_RATING_RANGE = """
SELECT feedback_id, customer_id, rating, 'rating_range' AS rule_name
FROM customer_feedback WHERE rating NOT BETWEEN 1 AND 5
"""

CHECK_DISCOUNT_RANGE = f"""
SELECT 'stored' AS origin, discount_id AS row_id, code, 'discount_range' AS problem
FROM discount_code WHERE discount_percentage NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'incoming', seq, code, if(percentage IS NULL, 'type', 'discount_range')
FROM (
    SELECT seq, {statement_literal("code")} AS code,
           {try_cast_sql(statement_literal("discount_percentage"), "decimal(4,2)")} AS percentage
    FROM {statements("discount_code")}
    WHERE well_formed AND {statement_literal("discount_percentage")} IS NOT NULL
) WHERE percentage IS NULL OR percentage NOT BETWEEN 0 AND 100
"""
