"""The declared schema rules as DuckDB SQL, shared by each package's `expected` module.

Those modules are reference implementations written for clarity rather than scale. The tests
compare the Spark jobs' results against them.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from skyledger.schema.spec import ColumnSpec
from skyledger.schema.tables import DECLARED

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "decimal": r"[+-]?\d+(\.\d+)?",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?",
}


def lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def matches_type_pattern(expr: str, sql_type: str) -> str:
    return f"regexp_full_match(trim({expr}, ' '), '{_TYPE_PATTERNS[sql_type.partition('(')[0]]}')"


def try_cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts a string expression to `sql_type`, yielding null for invalid values."""
    if max_length := ColumnSpec("", sql_type).max_length:
        return f"CASE WHEN length(rtrim({expr}, ' ')) <= {max_length} THEN left({expr}, {max_length}) END"
    cast_expr = (
        f"try_cast(trim({expr}, ' ') AS {sql_type.replace('timestamp', 'timestamptz')})"
    )
    has_valid_year = f"NOT starts_with(trim({expr}, ' '), '0000-')"
    return f"CASE WHEN {matches_type_pattern(expr, sql_type)} AND {has_valid_year} THEN {cast_expr} END"


def statement_literal(column: str) -> str:
    """Build SQL that extracts a column's literal value from a row of `statements`."""
    return f"column_values[list_position(names, '{column}')]"


def statements(table: str) -> str:
    """Build a subquery of a table's deduplicated logged inserts.

    Adds the lowercased column names as `names`, and a `well_formed` flag.
    """
    writable_columns = [column.name for column in DECLARED[table].value_columns]
    return f"""(
        SELECT *, coalesce(
            len(names) = len(column_values)
            AND len(list_distinct(names)) = len(names)
            AND list_has_all({writable_columns}, names), false) AS well_formed
        FROM (SELECT DISTINCT *, list_transform(column_names, lambda n: {lower("n")}) AS names
              FROM insert_statements WHERE {lower("table_name")} = '{table}')
    )"""


def calls(procedure: str) -> str:
    """Build a subquery of a procedure's deduplicated logged calls."""
    return (
        f"(SELECT DISTINCT * FROM procedure_calls WHERE procedure_name = '{procedure}')"
    )


def discounted_amount_sql(amount: str, percentage: str) -> str:
    """Build SQL for the discounted amount, rounded to cents and widened to detect overflow."""
    return f"round({amount}::DECIMAL(24,2) * (100 - {percentage}) * 0.01, 2)::DECIMAL(24,2)"


def union(queries: list[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


MAX_AMOUNT = "99999999.99"
_NORMALIZED_STATUS = lower("trim(status, ' ')")
IS_LIVE = f"({_NORMALIZED_STATUS} IS DISTINCT FROM 'cancelled')"
