"""Schemas for the booking tables (baseline and current release) and the two write logs."""

from __future__ import annotations

from skyledger.schema.spec import NOW, ColumnSpec, RangeCheck, TableSpec

# Journals, quarantine tables and materialized summaries use the separate "operations" namespace.
BUSINESS_NAMESPACES = ("customers", "inventory", "sales")

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"
PERCENTAGE = "decimal(4,2)"

RATING_RANGE = RangeCheck("rating_range", "rating", low=1, high=5)
DISCOUNT_RANGE = RangeCheck("discount_range", "discount_percentage", low=0, high=100)
SEATS_POSITIVE = RangeCheck("chk_available_seats_positive", "available_seats", low=1)

JOIN_DATE = ColumnSpec("join_date", "date")

CUSTOMER_ACCOUNT = TableSpec(
    "customer_account",
    "customers",
    (
        ColumnSpec("customer_id", "bigint", required=True),
        ColumnSpec("first_name", "varchar(50)", required=True),
        ColumnSpec("last_name", "varchar(50)", required=True),
        ColumnSpec("email", "varchar(100)", required=True),
        ColumnSpec("date_of_birth", "date"),
        ColumnSpec("phone", "varchar(20)"),
        ColumnSpec("address", "varchar(200)"),
    ),
    unique="email",
)

CUSTOMER_FEEDBACK = TableSpec(
    "customer_feedback",
    "customers",
    (
        ColumnSpec("feedback_id", "bigint", required=True),
        ColumnSpec("customer_id", "bigint", parent="customer_account"),
        ColumnSpec("feedback_date", "timestamp", default=NOW),
        ColumnSpec("rating", "int"),
        ColumnSpec("comments", "varchar(500)"),
    ),
    checks=(RATING_RANGE,),
)

LOYALTY_PROGRAM = TableSpec(
    "loyalty_program",
    "customers",
    (
        ColumnSpec("program_id", "bigint", required=True),
        ColumnSpec("program_name", "varchar(50)", required=True),
        ColumnSpec("points_multiplier", "decimal(3,2)", default="1.0"),
    ),
)

FLIGHT = TableSpec(
    "flight",
    "inventory",
    (
        ColumnSpec("flight_id", "bigint", required=True),
        ColumnSpec("airline", "varchar(50)", required=True),
        ColumnSpec("departure_city", "varchar(50)", required=True),
        ColumnSpec("arrival_city", "varchar(50)", required=True),
        ColumnSpec("departure_time", "timestamp", required=True),
        ColumnSpec("arrival_time", "timestamp", required=True),
        ColumnSpec("price", MONEY, required=True),
        ColumnSpec("available_seats", "int", required=True),
    ),
)

FLIGHT_ROUTE = TableSpec(
    "flight_route",
    "inventory",
    (
        ColumnSpec("routeid", "bigint", required=True),
        ColumnSpec("departure_city", "varchar(50)", required=True),
        ColumnSpec("arrival_city", "varchar(50)", required=True),
        ColumnSpec("distance", "int", required=True),
    ),
)

MAINTENANCE_LOG = TableSpec(
    "maintenance_log",
    "inventory",
    (
        ColumnSpec("log_id", "bigint", required=True),
        ColumnSpec("flight_id", "bigint", parent="flight"),
        ColumnSpec("maintenance_date", "timestamp", default=NOW),
        ColumnSpec("description", "varchar(500)"),
        ColumnSpec("maintenance_status", "varchar(20)", default="Pending"),
    ),
)

FLIGHT_ORDER = TableSpec(
    "flight_order",
    "sales",
    (
        ColumnSpec("order_id", "bigint", required=True),
        ColumnSpec("customer_id", "bigint", parent="customer_account"),
        ColumnSpec("flight_id", "bigint", parent="flight"),
        ColumnSpec("order_date", "timestamp", default=NOW),
        ColumnSpec("status", "varchar(20)", default="Pending"),
        ColumnSpec("total_amount", MONEY),
        ColumnSpec("ticket_quantity", "int"),
    ),
)

ORDER_AUDIT_LOG = TableSpec(
    "order_audit_log",
    "sales",
    (
        ColumnSpec("audit_id", "bigint", required=True),
        ColumnSpec("order_id", "bigint", parent="flight_order"),
        ColumnSpec("change_date", "timestamp", default=NOW),
        ColumnSpec("change_description", "varchar(500)"),
    ),
)

DISCOUNT_CODE = TableSpec(
    "discount_code",
    "sales",
    (
        ColumnSpec("discount_id", "bigint", required=True),
        ColumnSpec("code", "varchar(20)", required=True),
        ColumnSpec("discount_percentage", PERCENTAGE),
        ColumnSpec("expiry_date", "timestamp"),
    ),
    checks=(DISCOUNT_RANGE,),
    unique="code",
)

PROMOTIONS = TableSpec(
    "promotions",
    "sales",
    (
        ColumnSpec("promotion_id", "bigint", required=True),
        ColumnSpec("name", "varchar(50)", required=True),
        ColumnSpec("start_date", "date", required=True),
        ColumnSpec("end_date", "date", required=True),
        ColumnSpec("discount_percentage", PERCENTAGE),
    ),
)

# Maintained outside the database, so its constraints do not apply here.
LOYALTY_MEMBERSHIP = TableSpec(
    "loyalty_membership",
    "operations",
    (
        ColumnSpec("membership_id", "bigint", required=True),
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("program_name", "string"),
        ColumnSpec("valid_from", "date", required=True),
    ),
)

# In both logs, writes are applied in `seq` order, and rows with the same `seq` are duplicates.
PROCEDURE_CALLS = TableSpec(
    "procedure_calls",
    "operations",
    (
        ColumnSpec("seq", "bigint", required=True),
        ColumnSpec("called_at", "timestamp", required=True),
        ColumnSpec("received_at", "timestamp", required=True),
        ColumnSpec("procedure_name", "string", required=True),
        ColumnSpec("order_id", "bigint"),
        ColumnSpec("flight_id", "bigint"),
        ColumnSpec("customer_id", "bigint"),
        ColumnSpec("new_status", "string"),
        ColumnSpec("code", "string"),
        ColumnSpec("seat_change", "int"),
        ColumnSpec("rating", "int"),
        ColumnSpec("comments", "string"),
        ColumnSpec("description", "string"),
    ),
)

INSERT_STATEMENTS = TableSpec(
    "insert_statements",
    "operations",
    (
        ColumnSpec("seq", "bigint", required=True),
        ColumnSpec("sent_at", "timestamp", required=True),
        ColumnSpec("table_name", "string", required=True),
        ColumnSpec("column_names", "array<string>"),
        ColumnSpec("column_values", "array<string>"),
    ),
)


def _by_name(*specs: TableSpec) -> dict[str, TableSpec]:
    return {spec.name: spec for spec in specs}


# The initial schema of a new environment.
BASELINE = _by_name(
    CUSTOMER_ACCOUNT,
    CUSTOMER_FEEDBACK,
    LOYALTY_PROGRAM,
    FLIGHT,
    FLIGHT_ROUTE,
    MAINTENANCE_LOG,
    FLIGHT_ORDER,
    ORDER_AUDIT_LOG,
    DISCOUNT_CODE,
)

# The schema after all of the release's migrations are applied.
DECLARED = BASELINE | _by_name(
    PROMOTIONS,
    CUSTOMER_ACCOUNT.with_column(JOIN_DATE),
    FLIGHT.with_check(SEATS_POSITIVE),
)

# All tables that an export folder can contain.
EXPORTED = BASELINE | _by_name(
    PROMOTIONS, LOYALTY_MEMBERSHIP, PROCEDURE_CALLS, INSERT_STATEMENTS
)

# Declared tables that are loaded from exports. Loyalty programs are seeded instead.
STORED_TABLES = tuple(name for name in DECLARED if name != LOYALTY_PROGRAM.name)

# Stored tables involved in check constraints, foreign keys or procedures.
LINKED_TABLES = tuple(
    name for name in STORED_TABLES if name not in (FLIGHT_ROUTE.name, PROMOTIONS.name)
)
