"""Test environment loading, deployment, rollback, release rehearsal and data repair."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

import pytest

from skyledger.plans import drifted, migrations, release, repairs
from skyledger.plans.baseline import load_exports, build_inventory
from skyledger.plans.expected import DEPLOY_BASELINE
from skyledger.plans.migrations import Migration
from skyledger.plans.preflight import write_check_report
from skyledger.plans.rehearsal import clean, rehearse
from skyledger.plans.steps import (
    AddColumn,
    CreateOrReplaceDefinition,
    RowsInTheWay,
    Step,
)
from skyledger.schema import views
from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.schema.tables import (
    BASELINE,
    CUSTOMER_ACCOUNT,
    DECLARED,
    FLIGHT,
    FLIGHT_ORDER,
)
from skyledger.sources.environment import Environment
from skyledger.sources.exports import Exports
from skyledger.sources.files import Location
from skyledger.sources.values import literal_rows
from skyledger.writes.calls import apply_calls
from skyledger.writes.inserts import insert_rows
from skyledger.writes.procedures import UPDATE_AVAILABLE_SEATS
from tests.building import call, publish_tables, make_df
from tests.comparing import assert_matches_sql, collect_sorted_rows


def publish_baseline(env, seats=1):
    flights = [{"available_seats": seats}]
    publish_tables(
        env, BASELINE, customer_account=[{}], flight_order=[{}], flight=flights
    )
    with env.change("define") as draft:
        draft.define(views.CUSTOMER_ORDERS)
    return env


def get_release_states(env):
    return [version.state for version in sorted(release.release_status(env).collect())]


def change_seats(env, seq, seat_change):
    calls = [call(seq, "update_available_seats", flight_id=1, seat_change=seat_change)]
    with env.change("seats") as draft:
        apply_calls(
            draft,
            make_df(env.spark, "procedure_calls", calls),
            [UPDATE_AVAILABLE_SEATS],
        )


def test_release_migrates_baseline_to_declared_schema():
    schema = BASELINE
    for migration in migrations.RELEASE:
        schema = migration.step.declare(schema)
    assert {
        name: spec for name, spec in schema.items() if isinstance(spec, TableSpec)
    } == DECLARED


def test_interrupted_load_resumes_without_reloading_tables(
    spark, env, sample, monkeypatch
):
    original_publish = Location.publish_text

    def interrupt_at_second_version(location, text):
        if json.loads(text)["version"] == 2:
            raise KeyboardInterrupt
        original_publish(location, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "publish_text", interrupt_at_second_version)
        load_exports(env, Exports(spark, sample))
    committed_table = env.manifest.tables["customer_account"]

    resumed_env = Environment(spark, env.root)
    load_exports(resumed_env, Exports(spark, sample))
    assert resumed_env.manifest.tables["customer_account"] == committed_table
    assert_matches_sql(
        build_inventory(resumed_env).drop("column_count"), DEPLOY_BASELINE, sample
    )


def test_release_stops_on_failure_resumes_after_fix_and_rolls_back(env):
    assert not release.deploy(publish_baseline(env, seats=0))
    assert get_release_states(env) == [
        "baseline",
        *["applied"] * 4,
        "failed",
        "pending",
    ]
    assert env.spec("flight") == FLIGHT

    change_seats(env, 1, +2)
    version_before = env.manifest.version
    assert release.deploy(env)
    assert env.manifest.version == version_before + 2
    assert all(
        env.spec(t) == DECLARED[t] for t in ("flight", "customer_account", "promotions")
    )

    change_seats(env, 2, -2)
    assert collect_sorted_rows(env.read("rejected_calls").select("seq", "reason")) == [
        (2, "check")
    ]

    release.undo(env, down_to="003")
    assert get_release_states(env) == ["baseline", "applied", *["undone"] * 5]
    assert release.find_drift(env, migrations.up_to("002")) == []


def test_production_accepts_only_migrations_applied_in_test(spark, env, tmp_path):
    prod_env = publish_baseline(Environment(spark, str(tmp_path / "prod")))
    release.deploy(publish_baseline(env), migrations.up_to("002"))
    with pytest.raises(release.NotProven, match="003"):
        release.deploy(prod_env, migrations.up_to("003"), after=env)
    assert release.deploy(prod_env, migrations.up_to("002"), after=env)


def test_schema_drift_blocks_deploy_and_leaves_environment_unchanged(env, messy):
    release.deploy(publish_baseline(env), migrations.up_to("002"))
    with env.change("by hand") as draft:
        draft.alter(CUSTOMER_ACCOUNT.with_column(ColumnSpec("nickname", "string")))
        draft.drop("flight")
        draft.define(views.UPCOMING_FLIGHTS)
        draft.attach(FLIGHT_ORDER, f"{messy}/drifted_orders.parquet")
    assert release.find_drift(env, migrations.up_to("002")) == [
        "flight is gone",
        "customer_account was redeclared",
        "get_upcoming_flights comes from no migration",
        "flight_order.order_date is retyped in its files",
        "flight_order.total_amount is retyped in its files",
        "flight_order.ticket_quantity is missing in its files",
        "flight_order.row_no is extra in its files",
        "flight_order.booking_channel is extra in its files",
    ]
    version_before = env.manifest.version
    with pytest.raises(release.SchemaDrift):
        release.deploy(env)
    assert env.manifest.version == version_before


@pytest.mark.parametrize(
    ("columns", "finding"),
    [
        (["*", "'web' AS booking_channel"], "booking_channel is extra"),
        (["* EXCEPT (ticket_quantity)"], "ticket_quantity is missing"),
        (["* EXCEPT (order_date, status)"], "order_date is missing.*status is missing"),
        (
            ["* EXCEPT (order_date)", "'today' AS order_date"],
            "disagree on a column's type",
        ),
    ],
)
def test_schema_drift_in_single_file_blocks_deploy(env, columns, finding):
    (folder,) = publish_baseline(env).manifest.tables["flight_order"].folders
    env.read("flight_order").selectExpr(*columns).write.parquet(folder, mode="append")
    version_before = env.manifest.version
    with pytest.raises(release.SchemaDrift, match=finding):
        release.deploy(env)
    assert Environment(env.spark, env.root).manifest.version == version_before


def test_merge_duplicate_accounts_remaps_foreign_keys_and_is_idempotent(env):
    # These email addresses are synthetic test data.
    emails = {1: "a@x", 2: " A@X", 3: "É@x", 4: "é@x", 5: "", 6: " "}
    accounts = [
        {"customer_id": customer_id, "email": email}
        for customer_id, email in emails.items()
    ]
    orders = [
        {"order_id": 10 + n, "customer_id": customer_id}
        for n, customer_id in enumerate([1, 2, None, 99])
    ]
    with publish_tables(env, customer_account=accounts, flight_order=orders).change(
        "merge"
    ) as draft:
        remapped_df = repairs.merge_duplicate_accounts(draft)
    assert collect_sorted_rows(remapped_df) == [
        ("customer_account", 2, 2, 1),
        ("flight_order", 11, 2, 1),
    ]
    with env.change("merge again") as draft:
        assert repairs.merge_duplicate_accounts(draft).isEmpty()
    assert collect_sorted_rows(
        env.read("merged_accounts").select("email", "survivor_id")
    ) == [(" A@X", 1)]
    assert env.read("customer_account").count() == 5
    assert collect_sorted_rows(env.read("flight_order").select("customer_id")) == [
        (1,),
        (1,),
        (99,),
        (None,),
    ]


def test_reads_rows_written_before_and_after_adding_column(spark, env):
    ddl = "seq bigint, first_name string, last_name string, email string, join_date string"
    new_customer_df = literal_rows(spark, [(1, "A", "B", "new", "2024-02-02")], ddl)
    with publish_baseline(env).change("add twice and insert") as draft:
        migrations.ADD_JOIN_DATE.apply(draft)
        migrations.ADD_JOIN_DATE.apply(draft)
        insert_rows(draft, "customer_account", new_customer_df)
    customers_df = env.read("customer_account")
    assert customers_df.columns == [*CUSTOMER_ACCOUNT.names, "join_date"]
    join_dates = collect_sorted_rows(customers_df.select("customer_id", "join_date"))
    assert join_dates == [(1, None), (2, date(2024, 2, 2))]

    with env.change("drop and add again") as draft:
        migrations.ADD_JOIN_DATE.undo(draft)
        migrations.ADD_JOIN_DATE.apply(draft)
    assert collect_sorted_rows(env.read("customer_account").select("join_date")) == [
        (None,),
        (None,),
    ]


def test_adding_required_column_to_non_empty_table_needs_default(env):
    with publish_baseline(env).change("add") as draft:
        with pytest.raises(RowsInTheWay):
            AddColumn("flight", ColumnSpec("gate", "int", required=True)).apply(draft)
        AddColumn(
            "flight", ColumnSpec("gate", "int", required=True, default="4")
        ).apply(draft)
    assert collect_sorted_rows(env.read("flight").select("gate")) == [(4,)]


def test_replacing_view_cannot_drop_columns(env):
    narrowing_step = CreateOrReplaceDefinition(
        views.CUSTOMER_ORDERS, replaces=views.CUSTOMER_ORDERS_WITH_TICKETS
    )
    with pytest.raises(ValueError, match="only gain"), publish_baseline(env).change(
        "narrow"
    ) as draft:
        narrowing_step.apply(draft)


def test_clean_rejects_non_scratch_environment(env):
    with pytest.raises(PermissionError):
        clean(publish_baseline(env))
    assert env.has("flight")


class FailingUndoChange(Step):
    def undo(self, draft):
        raise RuntimeError("no way back")


def test_rehearsal_raises_on_failed_migration_but_only_reports_failed_rollback(
    spark, env, messy
):
    exports = Exports(spark, messy)
    with pytest.raises(RowsInTheWay):
        rehearse(
            env,
            exports,
            [FLIGHT],
            [],
            [Migration("002", "", migrations.ADD_SEATS_CHECK)],
        )

    steps = [
        Migration("003", "", FailingUndoChange()),
        Migration("002", "", migrations.ADD_JOIN_DATE),
    ]
    assert rehearse(env, exports, [CUSTOMER_ACCOUNT], [], steps).undo_problems == [
        "undoing 003 failed: no way back",
        "customer_account is not as it was before the release",
    ]
    assert rehearse(env, exports, [CUSTOMER_ACCOUNT], [], steps[1:]).undo_problems == []
    assert list(env.manifest.tables) == ["customer_account"]


def test_check_report_path_includes_environment_and_run_id(spark, env, tmp_path):
    version_before = publish_baseline(env, seats=0).manifest.version
    candidate_df = make_df(spark, "drifted_orders", [{"order_id": 2}]).drop("row_no")
    write_check_report(
        env, "flight_order", candidate_df, str(tmp_path / "reports"), "42"
    )
    (report_path,) = (tmp_path / "reports" / "test" / "42").glob("*.csv")
    assert {"changes,added,1", "dry_run,seats_positive,1"} < set(
        report_path.read_text().splitlines()
    )
    assert Environment(spark, env.root).manifest.version == version_before


def test_quarantine_cascades_to_child_rows_and_is_idempotent(env):
    publish_tables(
        env,
        customer_account=[],
        flight=[{"flight_id": 1, "available_seats": 0}, {"flight_id": 2}],
        flight_order=[
            {"order_id": n, "flight_id": n, "status": "kept whole"} for n in (1, 2, 3)
        ],
        order_audit_log=[{"audit_id": n, "order_id": n} for n in (1, 2, 3, 4)],
    )
    for _ in range(2):
        with env.change("quarantine") as draft:
            repairs.quarantine_invalid_rows(draft, DECLARED.values())
        assert collect_sorted_rows(repairs.quarantined_rows(env)) == [
            ("flight", 1, "check"),
            ("flight_order", 1, "parent_removed"),
            ("flight_order", 3, "orphan"),
            ("order_audit_log", 1, "parent_removed"),
            ("order_audit_log", 3, "parent_removed"),
            ("order_audit_log", 4, "orphan"),
        ]
        assert collect_sorted_rows(env.read("order_audit_log").select("audit_id")) == [
            (2,)
        ]
    assert (
        collect_sorted_rows(env.read("flight_order_quarantine").select("status"))
        == [("kept whole",)] * 2
    )


def test_rejected_rows_record_invalid_columns_and_merge_is_idempotent(spark, env):
    drifted_df = make_df(
        spark,
        "drifted_orders",
        [
            {"row_no": 1, "order_id": 1, "total_amount": Decimal("10.005")},
            {"row_no": 2, "order_id": 1, "order_date": "soon", "status": "x" * 21},
            {"row_no": 3, "order_id": None},
            {"row_no": 4, "order_id": 2, "flight_id": 99},
        ],
    )
    with publish_baseline(env).change("migrate and merge twice") as draft:
        drifted.migrate_copy(draft, drifted_df, FLIGHT_ORDER)
        drifted.merge_copy(draft, drifted_df, "flight_order")
        drifted.merge_copy(draft, drifted_df, "flight_order")

    (rejected_row,) = env.read("flight_order_refused_by_migration").collect()
    assert (rejected_row.row_no, rejected_row.misfits) == (2, "order_date,status")
    assert json.loads(rejected_row.original)["order_date"] == "soon"
    assert collect_sorted_rows(
        env.read("flight_order_refused_by_merge").select("row_no", "reason")
    ) == [
        (2, "type"),
        (3, "not_null"),
        (4, "foreign_key"),
    ]
    totals_df = env.read("flight_order").select("order_id", "total_amount")
    assert collect_sorted_rows(totals_df) == [(1, Decimal("10.01"))]
