"""Inserts and procedure calls: examples, idempotency, and parity with a sequential reference."""

from __future__ import annotations

from decimal import Decimal

import pytest

from skyledger.schema.tables import BASELINE, STORED_TABLES
from skyledger.schema.views import CUSTOMER_ORDERS
from skyledger.sources.environment import Environment
from skyledger.sources.exports import Exports
from skyledger.sources.files import Location
from skyledger.sources.trial import create_trial_environment
from skyledger.sources.values import literal_rows
from skyledger.writes import procedures
from skyledger.writes.calls import apply_calls
from skyledger.writes.inserts import insert_rows, run_inserts
from skyledger.writes.interleave import apply_both_logs, timeline_with_outcomes
from skyledger.writes.requests import CallRejectedError, call_procedure
from skyledger.writes.seeds import seed_lookups
from skyledger.writes.stored_view import (
    CUSTOMER_ORDERS_COPY,
    refresh_customer_orders,
    store_customer_orders,
)
from tests.building import (
    START,
    timestamp_at,
    call,
    publish_tables,
    make_df,
    make_insert_statement,
    write_exports,
)
from tests.comparing import collect_sorted_rows
from tests.messy import make_messy_tables
from tests.one_at_a_time import ReferenceDatabase, interleave_logs

PROCEDURES_BY_NAME = {procedure.name: procedure for procedure in procedures.PROCEDURES}


def run_calls(env, *calls):
    called_procedures = [
        PROCEDURES_BY_NAME[name] for name in {row["procedure_name"] for row in calls}
    ]
    with env.change("calls") as draft:
        apply_calls(
            draft, make_df(env.spark, "procedure_calls", list(calls)), called_procedures
        )


def make_seat_call(seq, seat_change):
    return call(seq, "update_available_seats", flight_id=1, seat_change=seat_change)


def make_discount_call(seq, code, order_id=1, **extra_fields):
    return call(seq, "apply_discount", order_id=order_id, code=code, **extra_fields)


def publish_discount_tables(env, total_amount, **percentages_by_code):
    codes = [
        {
            "discount_id": discount_id,
            "code": code,
            "discount_percentage": percentage,
            "expiry_date": START,
        }
        for discount_id, (code, percentage) in enumerate(percentages_by_code.items())
    ]
    orders = [{"order_id": 1, "total_amount": Decimal(total_amount)}]
    return publish_tables(
        env, flight_order=orders, discount_code=codes, order_audit_log=[]
    )


def column(env, table, *column_names):
    return collect_sorted_rows(env.read(table).select(*column_names))


def test_applying_both_logs_matches_sequential_reference(spark, messy, tiny_slices):
    tables = make_messy_tables()
    reference_db = ReferenceDatabase(tables)
    writes = interleave_logs(tables["insert_statements"], tables["procedure_calls"])
    expected_outcomes = [
        (write_no, write["seq"], *reference_db.run(write))
        for write_no, write in enumerate(writes, start=1)
    ]

    exports = Exports(spark, messy)
    env = create_trial_environment(exports, *STORED_TABLES)
    with env.change("both logs") as draft:
        timeline_df = apply_both_logs(
            draft, *exports.read_all("insert_statements", "procedure_calls")
        )

    outcomes_df = timeline_with_outcomes(env, timeline_df)
    assert (
        collect_sorted_rows(
            outcomes_df.select("write_no", "seq", "outcome", "reason", "new_id")
        )
        == expected_outcomes
    )
    for table in STORED_TABLES:
        assert collect_sorted_rows(env.read(table)) == reference_db.rows(table), table
    quarantined = column(env, "rejected_calls", "seq", "reason")
    quarantined += column(env, "rejected_statements", "seq", "reason")
    assert sorted(quarantined) == sorted(
        (seq, reason) for _, seq, _, reason, _ in expected_outcomes if reason
    )

    published_version = env.manifest.version
    with env.change("both logs again") as draft:
        apply_both_logs(
            draft, *exports.read_all("insert_statements", "procedure_calls")
        )
    assert env.manifest.version == published_version


def test_calls_affect_new_row_only_after_its_insert(spark, tmp_path):
    flight = dict.fromkeys(["airline", "departure_city", "arrival_city"], "x")
    flight |= dict.fromkeys(["departure_time", "arrival_time"], "2024-03-01")
    statements = [
        make_insert_statement(1, "flight", price="1", available_seats="5", **flight),
        make_insert_statement(2, "flight_order", total_amount="100"),
        make_insert_statement(
            3,
            "discount_code",
            code="TEN",
            discount_percentage="10",
            expiry_date="2024-03-01",
        ),
    ]
    pre_insert_calls = [
        row | {"called_at": timestamp_at(hours=-1)}
        for row in (make_seat_call(1, -1), make_discount_call(2, "TEN"))
    ]
    calls = [*pre_insert_calls, make_seat_call(3, -2), make_discount_call(4, "TEN")]
    export_dir = write_exports(
        tmp_path, insert_statements=statements, procedure_calls=calls
    )

    exports = Exports(spark, export_dir)
    env = create_trial_environment(exports, *STORED_TABLES)
    with env.change("both logs") as draft:
        apply_both_logs(
            draft, *exports.read_all("insert_statements", "procedure_calls")
        )
    assert column(env, "flight", "available_seats") == [(3,)]
    assert column(env, "flight_order", "total_amount") == [(90,)]
    assert column(env, "rejected_calls", "seq", "reason") == [(2, "invalid_code")]


def test_baseline_schema_allows_overbooking(env):
    publish_tables(env, BASELINE, flight=[{"available_seats": 5}])
    run_calls(env, make_seat_call(1, -3), make_seat_call(2, -4), make_seat_call(3, 1))
    assert column(env, "flight", "available_seats") == [(-1,)]


def test_late_call_updates_outcomes_of_already_processed_calls(env):
    publish_tables(env, flight=[{"available_seats": 5}])
    run_calls(
        env, make_seat_call(10, -3), make_seat_call(20, -4), make_seat_call(30, 1)
    )
    assert column(env, "flight", "available_seats") == [(3,)]
    assert column(env, "rejected_calls", "seq", "reason") == [(20, "check")]

    run_calls(env, make_seat_call(15, 3), make_seat_call(20, -4))
    assert column(env, "flight", "available_seats") == [(2,)]
    assert column(env, "rejected_calls", "seq") == []


def test_discounts_round_after_every_call_and_are_valid_at_their_expiry(env):
    publish_discount_tables(env, "10.05", TEN=Decimal(10))
    run_calls(
        env,
        make_discount_call(1, "TEN"),
        make_discount_call(2, "TEN"),
        make_discount_call(3, "TEN", called_at=timestamp_at(microseconds=1)),
        make_discount_call(4, "ten"),
        make_discount_call(5, "TEN", order_id=99),
        make_discount_call(6, "TEN", order_id=None),
    )
    audit_message = "Discount TEN applied with 10.00% off."
    assert column(env, "flight_order", "total_amount") == [(Decimal("8.15"),)]
    assert collect_sorted_rows(env.read("order_audit_log")) == [
        (1, 1, START, audit_message),
        (2, 1, START, audit_message),
        (3, None, START, audit_message),
    ]
    assert column(env, "rejected_calls", "seq", "reason") == [
        (3, "expired_code"),
        (4, "invalid_code"),
        (5, "unknown_order"),
    ]


def test_audit_log_is_updated_when_late_call_changes_outcomes(env):
    publish_discount_tables(env, "60000000", UP=Decimal(-50), HALF=Decimal(50))
    run_calls(env, make_discount_call(30, "UP"))
    run_calls(env, make_discount_call(20, "UP"))
    assert column(env, "call_journal", "seq", "reason", "new_id") == [
        (20, None, 2),
        (30, "overflow", None),
    ]
    assert column(env, "order_audit_log", "audit_id") == [(2,)]

    run_calls(env, make_discount_call(10, "HALF"))
    assert column(env, "flight_order", "total_amount") == [(Decimal("67500000"),)]
    assert column(env, "call_journal", "seq", "new_id") == [(10, 3), (20, 2), (30, 4)]
    assert column(env, "order_audit_log", "audit_id") == [(2,), (3,), (4,)]


def test_failed_run_publishes_nothing_and_retries_are_idempotent(env, monkeypatch):
    publish_discount_tables(env, "100", TEN=Decimal(10))
    with monkeypatch.context() as patch:
        patch.setattr(Location, "publish_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_calls(env, make_discount_call(1, "TEN"))
    reopened_env = Environment(env.spark, env.root)
    assert column(reopened_env, "flight_order", "total_amount") == [(100,)]
    assert reopened_env.read("order_audit_log").isEmpty()

    run_calls(reopened_env, make_discount_call(1, "TEN"))
    published_version = reopened_env.manifest.version
    run_calls(reopened_env, make_discount_call(1, "TEN"))
    assert reopened_env.manifest.version == published_version
    assert column(reopened_env, "flight_order", "total_amount") == [(90,)]
    assert reopened_env.read("order_audit_log").count() == 1


def test_direct_call_batch_is_atomic_in_strict_mode(env):
    publish_discount_tables(env, "100", TEN=Decimal(10))
    arguments = [(1, 1, "TEN"), (2, 1, "ELEVEN")]
    requests_df = literal_rows(
        env.spark, arguments, "seq int, order_id int, code string"
    )
    with pytest.raises(CallRejectedError, match="call 2 .* invalid_code"), env.change(
        "all"
    ) as draft:
        call_procedure(
            draft, procedures.APPLY_DISCOUNT, requests_df, as_of=START, strict=True
        )
    assert column(env, "flight_order", "total_amount") == [(100,)]

    with env.change("whichever are valid") as draft:
        outcomes_df = call_procedure(
            draft, procedures.APPLY_DISCOUNT, requests_df, as_of=START
        )
    assert collect_sorted_rows(outcomes_df) == [
        (1, "applied", None),
        (2, "rejected", "invalid_code"),
    ]
    assert column(env, "flight_order", "total_amount") == [(90,)]


def test_foreign_key_requires_parent_insert_before_child(env):
    publish_tables(
        env, customer_account=[{"customer_id": 4, "email": "a"}], customer_feedback=[]
    )
    name_fields = {"first_name": "", "last_name": ""}
    statements = [
        make_insert_statement(1, "customer_feedback", customer_id="5"),
        make_insert_statement(
            2, "customer_account", email="b", first_name=None, last_name=""
        ),
        make_insert_statement(3, "CUSTOMER_ACCOUNT", email="b", **name_fields),
        make_insert_statement(4, "customer_feedback", customer_id="5"),
        make_insert_statement(5, "customer_account", email="b", **name_fields),
        make_insert_statement(6, "statement_journal"),
    ]
    for batch in (statements[:4], statements):
        with env.change("inserts") as draft:
            run_inserts(draft, make_df(env.spark, "insert_statements", batch))
    assert column(env, "statement_journal", "seq", "reason", "new_id") == [
        (1, "foreign_key", None),
        (2, "not_null", None),
        (3, None, 5),
        (4, None, 1),
        (5, "unique", None),
        (6, "malformed", None),
    ]
    assert column(env, "customer_account", "customer_id", "email") == [
        (4, "a"),
        (5, "b"),
    ]


def test_defaults_apply_to_missing_columns_but_not_explicit_nulls(env):
    publish_tables(env, flight=[], maintenance_log=[])
    missing_status_df = literal_rows(env.spark, [(1,)], "seq bigint")
    null_status_df = literal_rows(
        env.spark, [(1, None)], "seq bigint, maintenance_status string"
    )
    with env.change("insert") as draft:
        for df in (missing_status_df, null_status_df):
            insert_rows(draft, "maintenance_log", df, as_of=START)
    assert column(
        env, "maintenance_log", "log_id", "maintenance_date", "maintenance_status"
    ) == [
        (1, START, "Pending"),
        (2, START, None),
    ]


def test_insert_rejects_explicit_primary_key(env):
    publish_tables(env, flight_route=[])
    df = literal_rows(env.spark, [(1, 7)], "seq bigint, routeid bigint")
    with pytest.raises(ValueError, match="routeid"), env.change("insert") as draft:
        insert_rows(draft, "flight_route", df)


def test_seed_lookups_is_idempotent(env):
    for _ in range(2):
        with env.change("seed") as draft:
            seed_lookups(draft)
    assert collect_sorted_rows(env.read("loyalty_program")) == [
        (1, "Silver", 1),
        (2, "Gold", Decimal("1.5")),
        (3, "Platinum", 2),
    ]
    assert column(env, "discount_code", "discount_id", "code") == [
        (1, "FLY20"),
        (2, "NEWYEAR"),
    ]


def test_refreshed_materialized_view_matches_recomputed_view(spark, messy):
    exports = Exports(spark, messy)
    env = create_trial_environment(exports, "customer_account", "flight_order")
    with env.change("store and refresh") as draft:
        store_customer_orders(draft)
        refresh_customer_orders(draft, exports.read("procedure_calls"))
    expected_df = env.evaluate(CUSTOMER_ORDERS).select(CUSTOMER_ORDERS_COPY.names)
    assert collect_sorted_rows(
        env.read(CUSTOMER_ORDERS_COPY.name)
    ) == collect_sorted_rows(expected_df)


def test_materialized_view_refresh_includes_writes_from_other_jobs(spark, env):
    def refresh_and_verify(*calls):
        with env.change("refresh") as draft:
            refresh_customer_orders(
                draft, make_df(spark, "procedure_calls", list(calls))
            )
        expected_df = env.evaluate(CUSTOMER_ORDERS).select(CUSTOMER_ORDERS_COPY.names)
        assert collect_sorted_rows(
            env.read(CUSTOMER_ORDERS_COPY.name)
        ) == collect_sorted_rows(expected_df)

    def make_status_call(seq, order_id):
        return call(
            seq, "update_order_status", order_id=order_id, new_status=f"at {seq}"
        )

    orders = [{"order_id": n, "customer_id": 1} for n in range(4)]
    with publish_tables(env, customer_account=[{}], flight_order=orders[:3]).change(
        "store"
    ) as draft:
        store_customer_orders(draft)
    run_calls(env, make_status_call(1, 1))
    with env.change("add one order and delete another") as draft:
        draft.append(
            draft.spec("flight_order"), make_df(spark, "flight_order", orders[3:])
        )
        draft.delete(
            draft.spec("flight_order"), make_df(spark, "flight_order", orders[:1])
        )
    refresh_and_verify(make_status_call(2, 2))
    publish_tables(env, customer_account=[{"first_name": "renamed"}])
    refresh_and_verify()
