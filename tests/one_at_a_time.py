"""Pure-Python reference database that applies writes sequentially to validate the batch jobs."""

from __future__ import annotations

import re
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate

from skyledger.schema.spec import NOW, ColumnSpec
from skyledger.schema.tables import DECLARED, STORED_TABLES
from tests.building import Row

WriteOutcome = tuple[str, str | None, int | None]


class WriteRejectedError(Exception):
    """Raised when a write violates the rule named in the message."""


def lower(text: str | None) -> str | None:
    return text and text.encode().lower().decode()


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def parse(text: str | None, column: ColumnSpec) -> object:
    if text is None:
        return None
    trimmed = text.strip(" ")
    if column.max_length and len(text.rstrip(" ")) <= column.max_length:
        return text[: column.max_length]
    if column.type in ("int", "bigint") and re.fullmatch(r"[+-]?[0-9]+", trimmed):
        bits = 31 if column.type == "int" else 63
        if -(2**bits) <= int(trimmed) < 2**bits:
            return int(trimmed)
    if column.type.startswith("decimal") and re.fullmatch(
        r"[+-]?[0-9]+(\.[0-9]+)?", trimmed
    ):
        integer_digits = int(re.search(r"\d+", column.type)[0]) - 2
        if abs(round_to_cents(Decimal(trimmed))) < 10**integer_digits:
            return round_to_cents(Decimal(trimmed))
    digit_mask = re.sub("[0-9]", "9", trimmed)
    try:
        if column.type == "date" and digit_mask == "9999-99-99":
            return date.fromisoformat(trimmed)
        if column.type == "timestamp" and re.fullmatch(
            "9999-99-99( 99:99(:99)?)?", digit_mask
        ):
            fields = map(int, re.findall("[0-9]+", trimmed))
            return datetime(*fields, tzinfo=timezone.utc)
    except ValueError as error:
        raise WriteRejectedError("type") from error
    raise WriteRejectedError("type")


def deduplicate_and_sort(log: list[Row]) -> list[Row]:
    return [
        write for _, write in sorted({write["seq"]: write for write in log}.items())
    ]


def interleave_logs(statements: list[Row], calls: list[Row]) -> list[Row]:
    """Merge the logs by each log's running maximum timestamp, with inserts first on ties."""
    timeline = []
    for priority, (log, time_column) in enumerate(
        [(statements, "sent_at"), (calls, "called_at")]
    ):
        writes = deduplicate_and_sort(log)
        running_max = accumulate((write[time_column] for write in writes), max)
        timeline += [
            (time, priority, write["seq"], write)
            for time, write in zip(running_max, writes)
        ]
    return [write for *_, write in sorted(timeline)]


class ReferenceDatabase:
    def __init__(self, tables: dict[str, list[Row]]):
        self.tables = {
            name: {row[DECLARED[name].key]: dict(row) for row in tables[name]}
            for name in STORED_TABLES
        }

    def rows(self, table: str) -> list[tuple]:
        sorted_items = sorted(self.tables[table].items())
        return [
            tuple(row.get(name) for name in DECLARED[table].names)
            for _, row in sorted_items
        ]

    def run(self, write: Row) -> WriteOutcome:
        """Apply a statement or call, and return its outcome, rejection reason and new id."""
        try:
            if "table_name" in write:
                return "applied", None, self._statement(write)
            return self._call(write)
        except WriteRejectedError as error:
            return "rejected", str(error), None

    def _statement(self, statement: Row) -> int:
        table = lower(statement["table_name"])
        names = statement["column_names"]
        values = statement["column_values"]
        if table not in self.tables or names is None or values is None:
            raise WriteRejectedError("malformed")
        spec = DECLARED[table]
        literals = dict(zip(map(lower, names), values))
        if not len(literals) == len(names) == len(values) or literals.keys() - set(
            spec.names[1:]
        ):
            raise WriteRejectedError("malformed")
        parsed_values = {
            name: parse(text, spec.column(name)) for name, text in literals.items()
        }
        return self._insert(table, statement["sent_at"], **parsed_values)

    def _insert(self, table: str, now: datetime, **values: object) -> int:
        spec = DECLARED[table]
        rows_by_key = self.tables[table]
        row = {
            c.name: now if c.default == NOW else c.default for c in spec.value_columns
        } | values
        if any(row[c.name] is None for c in spec.value_columns if c.required):
            raise WriteRejectedError("not_null")
        for check in spec.checks:
            value = row[check.column]
            if value is not None and not check.low <= value <= (check.high or value):
                raise WriteRejectedError("check")
        if any(
            row[c.name] not in (None, *self.tables[c.parent]) for c in spec.foreign_keys
        ):
            raise WriteRejectedError("foreign_key")
        if spec.unique and any(
            existing[spec.unique] == row[spec.unique]
            for existing in rows_by_key.values()
        ):
            raise WriteRejectedError("unique")
        key = max(rows_by_key, default=0) + 1
        rows_by_key[key] = row | {spec.key: key}
        return key

    def _call(self, call: Row) -> WriteOutcome:
        order = self.tables["flight_order"].get(call["order_id"])
        flight = self.tables["flight"].get(call["flight_id"])
        now = call["called_at"]
        text_spec = ColumnSpec("text", "varchar(500)")
        new_id = None
        match call["procedure_name"]:
            case "update_order_status" if order:
                order["status"] = parse(
                    call["new_status"], ColumnSpec("status", "varchar(20)")
                )
            case "update_available_seats" if flight:
                self._change_seats(flight, call["seat_change"])
            case "update_order_status" | "update_available_seats":
                return "ignored", None, None
            case "apply_discount":
                new_id = self._discount(call, order)
            case "add_maintenance_log":
                new_id = self._insert(
                    "maintenance_log",
                    now,
                    flight_id=call["flight_id"],
                    description=parse(call["description"], text_spec),
                    maintenance_status="pending",
                )
            case "record_feedback":
                new_id = self._insert(
                    "customer_feedback",
                    now,
                    customer_id=call["customer_id"],
                    rating=call["rating"],
                    comments=parse(call["comments"], text_spec),
                )
            case _:
                raise WriteRejectedError("unknown_procedure")
        return "applied", None, new_id

    def _change_seats(self, flight: Row, delta: int | None) -> None:
        if delta is None:
            raise WriteRejectedError("not_null")
        seats = flight["available_seats"] + delta
        if not -(2**31) <= seats < 2**31:
            raise WriteRejectedError("overflow")
        if seats <= 0:
            raise WriteRejectedError("check")
        flight["available_seats"] = seats

    def _discount(self, call: Row, order: Row | None) -> int:
        discounts_by_code = {
            row["code"]: row for row in self.tables["discount_code"].values()
        }
        discount = discounts_by_code.get(call["code"])
        if not discount:
            raise WriteRejectedError("invalid_code")
        if not discount["expiry_date"] or discount["expiry_date"] < call["called_at"]:
            raise WriteRejectedError("expired_code")
        if call["order_id"] is not None and not order:
            raise WriteRejectedError("unknown_order")
        percentage = discount["discount_percentage"]
        if order and None in (order["total_amount"], percentage):
            order["total_amount"] = None
        elif order:
            total = round_to_cents(order["total_amount"] * (1 - percentage / 100))
            if abs(total) >= 10**8:
                raise WriteRejectedError("overflow")
            order["total_amount"] = total
        percentage_text = "" if percentage is None else f"{percentage + 0:.2f}"
        return self._insert(
            "order_audit_log",
            call["called_at"],
            order_id=call["order_id"],
            change_description=f"Discount {call['code']} applied with {percentage_text}% off.",
        )
