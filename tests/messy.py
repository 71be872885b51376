"""A small booking database in which nearly every row is an edge case.

All data is synthetic, including names, emails and malformed literals. Foreign keys are skewed: one
customer, one flight and one order each account for about a third of the references to their table.
Timestamps use coarse intervals so that ties and exact boundary values are common.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from skyledger.schema.spec import ColumnSpec
from skyledger.schema.tables import DECLARED, STORED_TABLES
from tests.building import Row, timestamp_at

LARGE_ID = 2**40
IDS = {
    "customer_id": [7, -2, *range(20, 56), LARGE_ID],
    "flight_id": [3, -5, *range(100, 220), LARGE_ID + 1],
    "order_id": [11, -9, *range(1000, 1400, 2), LARGE_ID + 2],
}
CITIES = [
    "Hub",
    "Hub",
    "Hub",
    "hub",
    "Hub ",
    "Åsby",
    "Bex",
    "Cova",
    "￮",
    "🛫 Field",
    "",
]
STATUSES = [
    "Pending",
    "Confirmed",
    "Cancelled",
    " CANCELLED ",
    "cancelled\n",
    "",
    None,
    "🛫" * 20,
]
NEW_STATUSES = [
    *STATUSES,
    "Cancelled",
    "Cancelled",
    "x" * 21,
    "y" * 19 + "    ",
    "z" * 20 + "\t",
]
AMOUNTS = [
    "10.05",
    "0.01",
    "-10.05",
    "250.00",
    "4999.50",
    "99999999.99",
    "-99999999.50",
    "9e7",
]
CODES = {
    "TEN": "10.00",
    "ten": "0.50",
    "TEN ": "99.99",
    "ZERO": "0.00",
    "UP": "-7.50",
    "DOUBLE": "-99.99",
    "BLANK": None,
    "": "33.33",
    "a\nb applied with 1": "5.00",
}
CALLED_CODES = [*CODES, *["TEN", "UP", "ten"] * 3, "OLD", "OPEN", "new1", "?", None]
PROMOTED_PERCENTAGES = ["10", "10", "50", "0", "-5"]
PHONES = ["555 0100", "(555)0100", "555010", "５５５0100", "5550199"]
SEAT_CHANGES = [-1, -1, -2, -4, 1, 2, 3, 0, 30, -40, None, 2**31 - 1, -(2**31)]

# Per type: (valid literals, edge-case or invalid literals).
LITERALS = {
    "int": (
        ["1", "3", " 5 ", "+004"],
        ["0", "-1", "6", "2147483648", "1.0", "３", "", "1\n", "1e1"],
    ),
    "decimal": (
        ["12.345", "7", "-0.004"],
        ["99.995", "99999999.995", "-2.5", ".5", "5.", "1,5"],
    ),
    "date": (
        ["2024-02-29", " 1582-10-10 ", "0001-01-01"],
        ["2023-02-29", "0000-01-01", "2024-2-1"],
    ),
    "timestamp": (
        [
            "2024-02-03",
            "2024-03-01 07:05",
            " 9999-12-31 23:59:59 ",
            "2024-02-01 12:00:00",
        ],
        [
            "2024-02-03 24:00",
            "2024-02-03T07:05",
            "2024-02-03 07:05:60",
            "2024-02-30 07:05",
            "now",
        ],
    ),
}


class RowGenerator:
    """Random row generator. Output is deterministic for a given seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def maybe(self, value: object) -> object:
        return None if self.chance(0.08) else value

    def key(self, column: str) -> int | None:
        """Return the hot key, an existing key, an unknown key, one an insert may add, or null."""
        existing_ids = IDS[column]
        if self.chance(0.35):
            return existing_ids[0]
        if self.chance(0.2):
            return self.pick([None, 999, existing_ids[-1] + self.random.randint(1, 12)])
        return self.pick(existing_ids)

    def instant(self, max_quarter_hours: int = 200) -> datetime:
        jitter = self.pick([0, 0, 0, 0, 1, -1])
        return timestamp_at(
            minutes=15 * self.random.randint(-20, max_quarter_hours),
            microseconds=jitter,
        )

    def customer(self, customer_id: int) -> Row:
        email = f"person{self.random.randint(1, 60)}@example.test"
        padding = " " * IDS["customer_id"].index(customer_id)
        return {
            "customer_id": customer_id,
            "first_name": self.pick(["Ana", "", " Bo "]),
            "last_name": self.pick(["Øst", "Lee"]),
            "email": self.pick([email, email.upper(), "", "É" + email, "é" + email])
            + padding,
            "date_of_birth": self.maybe(date(1900, 1, self.random.randint(1, 5))),
            "phone": self.maybe(self.pick(PHONES)),
            "address": self.maybe("1 Test Row\nNowhere"),
        }

    def flight(self, flight_id: int) -> Row:
        departure = self.pick(
            [self.instant(100)] * 9
            + [timestamp_at(days=29), timestamp_at(days=-20_000)]
        )
        return {
            "flight_id": flight_id,
            "airline": self.pick(["Air A", "AIR A", "Air B"]),
            "departure_city": self.pick(CITIES),
            "arrival_city": self.pick(CITIES),
            "departure_time": departure,
            "arrival_time": departure
            + timedelta(minutes=15 * self.random.randint(-1, 9)),
            "price": Decimal(
                self.pick(["0", "10.05", "10.05", "125", "80", "60000000"])
            ),
            "available_seats": self.pick([5, 5, 1, 40, 40, 0, -3, 2**31 - 1]),
        }

    def order(self, order_id: int) -> Row:
        return {
            "order_id": order_id,
            "customer_id": self.key("customer_id"),
            "flight_id": self.key("flight_id"),
            "order_date": self.maybe(
                self.pick([self.instant()] * 19 + [timestamp_at(days=336)])
            ),
            "status": self.pick(STATUSES),
            "total_amount": self.maybe(Decimal(self.pick(AMOUNTS))),
            "ticket_quantity": self.maybe(self.pick([1, 1, 2, 0, -1, 2**31 - 1])),
        }

    def audit_entry(self, audit_id: int) -> Row:
        code = self.pick([*CODES, "GONE", "🛫" * 20, "L" * 21])
        percentage = self.pick(
            ["10.00", "10.00", "-99.99", "0.50", "-7.50", "", "5", "100.00"]
        )
        suffix = self.pick([""] * 8 + ["\n", " "])
        description = f"Discount {code} applied with {percentage}% off.{suffix}"
        return {
            "audit_id": audit_id,
            "order_id": self.key("order_id"),
            "change_date": self.maybe(self.instant()),
            "change_description": self.maybe(description),
        }

    def drifted_order(self, row_no: int, order: Row) -> Row:
        formatted_date = (
            order["order_date"] and f"{order['order_date']:%Y-%m-%d %H:%M:%S}"
        )
        candidates = {
            "order_id": self.key("order_id"),
            "customer_id": self.key("customer_id"),
            "flight_id": self.key("flight_id"),
            "order_date": self.maybe(self.pick(self.pick(LITERALS["timestamp"]))),
            "status": self.pick(NEW_STATUSES),
            "total_amount": self.maybe(
                Decimal(self.pick(["10.0450", "99999999.995", "-0.005"]))
            ),
        }
        overrides = {
            name: value for name, value in candidates.items() if self.chance(0.25)
        }
        extra_columns = {"row_no": row_no, "booking_channel": self.maybe("web")}
        return order | {"order_date": formatted_date} | overrides | extra_columns

    def call(self, seq: int) -> Row:
        update_procedures = [
            "update_order_status",
            "update_available_seats",
            "apply_discount",
        ]
        insert_procedures = ["add_maintenance_log", "record_feedback"]
        called_at = timestamp_at(minutes=15 * (seq // 20 + self.random.randint(-2, 2)))
        text = self.maybe(
            self.pick(["fine", "", "🛫" * 500, "w" * 499 + "   ", "w" * 501])
        )
        return {
            "seq": seq,
            "called_at": called_at,
            "received_at": called_at
            + timedelta(hours=1, microseconds=self.pick([-9, 0, 1])),
            "procedure_name": self.pick(
                update_procedures * 5 + insert_procedures * 2 + ["Apply_Discount"]
            ),
            **{column: self.key(column) for column in IDS},
            "new_status": self.pick(NEW_STATUSES),
            "code": self.pick(CALLED_CODES),
            "seat_change": self.pick(SEAT_CHANGES),
            "rating": self.maybe(self.random.randint(0, 6)),
            "comments": text,
            "description": text,
        }

    def literal(self, column: ColumnSpec) -> str | None:
        if self.chance(0.03):
            return None
        if column.parent:
            return str(self.key(column.name) or "9223372036854775808")
        if max_length := column.max_length:
            valid_values = [f"new{self.random.randint(1, 20)}"] * 5 + [
                "",
                "TEN",
                "c" * max_length + "  ",
            ]
            choices = (valid_values, ["🛫" * (max_length + 1), "c" * max_length])
        else:
            choices = LITERALS[column.type.partition("(")[0]]
        return self.pick(choices[self.chance(0.12)])

    def statement(self, seq: int) -> Row:
        table = self.pick([*STORED_TABLES, "flight_order"])
        columns = [
            column for column in DECLARED[table].value_columns if self.chance(0.93)
        ]
        self.random.shuffle(columns)
        names = [self.pick([c.name] * 5 + [c.name.upper()]) for c in columns]
        values = [self.literal(column) for column in columns]
        if self.chance(0.15):
            # The last entry contains a Kelvin sign, which lowercases to "k" only under Unicode rules.
            invalid_names = [
                DECLARED[table].key,
                "colour",
                None,
                *names[:1],
                "tic\u212aet_quantity",
            ]
            with_extra_column = ([*names, self.pick(invalid_names)], [*values, "1"])
            variants = [
                with_extra_column,
                with_extra_column,
                (names, values[1:]),
                (None, values),
                (names, None),
                ([], []),
            ]
            names, values = self.pick(variants)
        return {
            "seq": seq,
            "sent_at": timestamp_at(
                minutes=15 * (seq // 20 + self.random.randint(-2, 2))
            ),
            "table_name": self.pick([table] * 18 + [table.upper(), f"{table} "]),
            "column_names": names,
            "column_values": values,
        }

    def delivered(self, writes: list[Row]) -> list[Row]:
        """Simulate out-of-order, at-least-once delivery, with one write heavily duplicated."""
        deliveries = writes + self.random.sample(writes, 40) + [writes[5]] * 30
        self.random.shuffle(deliveries)
        return deliveries


def make_messy_tables(seed: int = 1) -> dict[str, list[Row]]:
    generator = RowGenerator(seed)
    orders = [generator.order(order_id) for order_id in IDS["order_id"]]
    discounts = [
        (code, percentage, timestamp_at(days=1)) for code, percentage in CODES.items()
    ]
    discounts += [("OLD", "20.00", timestamp_at(days=-30)), ("OPEN", "20.00", None)]
    route_cities = [*CITIES, *(f"Town {n}" for n in range(14))]
    return {
        "customer_account": [
            generator.customer(customer_id) for customer_id in IDS["customer_id"]
        ],
        "flight": [generator.flight(flight_id) for flight_id in IDS["flight_id"]],
        "flight_order": orders,
        "loyalty_membership": [
            {"membership_id": n, "customer_id": customer_id}
            for n, customer_id in enumerate([*IDS["customer_id"], None, 999] * 2)
        ],
        "order_audit_log": [generator.audit_entry(3 * n) for n in range(200)],
        "drifted_orders": [
            generator.drifted_order(n, generator.pick(orders)) for n in range(300)
        ],
        "procedure_calls": generator.delivered(
            [generator.call(seq) for seq in range(-50, 2950, 5)]
        ),
        "insert_statements": generator.delivered(
            [generator.statement(seq) for seq in range(-50, 2950, 5)]
        ),
        "customer_feedback": [
            {
                "feedback_id": 2 * n,
                "customer_id": generator.key("customer_id"),
                "feedback_date": generator.maybe(generator.instant()),
                "rating": generator.maybe(
                    generator.pick([1, 2, 3, 4, 5, 0, 2**31 - 1])
                ),
                "comments": generator.maybe(
                    generator.pick(["Good", "NOT good", "  ", "", "🙂", "..."])
                ),
            }
            for n in range(90)
        ],
        "maintenance_log": [
            {
                "log_id": n - 200,
                "flight_id": generator.key("flight_id"),
                "maintenance_date": generator.maybe(generator.instant()),
                "description": generator.maybe("inspect"),
                "maintenance_status": generator.pick(
                    [
                        "completed",
                        "Completed",
                        " completed ",
                        "PENDING",
                        "pending\t",
                        "",
                        None,
                    ]
                ),
            }
            for n in range(120)
        ],
        "discount_code": [
            {
                "discount_id": n,
                "code": code,
                "discount_percentage": percentage and Decimal(percentage),
                "expiry_date": expiry,
            }
            for n, (code, percentage, expiry) in enumerate(
                [*discounts, ("FLY20", "1.00", None)]
            )
        ],
        "flight_route": [
            {
                "routeid": n,
                "departure_city": generator.pick(route_cities),
                "arrival_city": generator.pick(route_cities),
                "distance": generator.pick([100, 100, 200, 300, 0, -1, 2**31 - 1]),
            }
            for n in range(55)
        ],
        "promotions": [
            {
                "promotion_id": n,
                "name": "sale",
                "start_date": generator.pick(
                    [timestamp_at(days=n % 4 - 1).date()] * 5 + [date.min]
                ),
                "end_date": generator.pick(
                    [timestamp_at(days=n % 3 - 1).date()] * 5 + [date.max]
                ),
                "discount_percentage": generator.maybe(
                    Decimal(generator.pick(PROMOTED_PERCENTAGES))
                ),
            }
            for n in range(14)
        ],
    }
