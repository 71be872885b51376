"""End-to-end CLI tests covering the environment lifecycle."""

from __future__ import annotations

import pytest

from skyledger.audits.queries import check_foreign_key
from skyledger.cli import main
from skyledger.plans.expected import MERGE_DRIFTED_ORDERS, MIGRATE_TABLE
from skyledger.reports.expected import CUSTOMER_OVERVIEW
from skyledger.sources.environment import Environment
from skyledger.sources.jdbc import session_database
from tests.building import publish_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.messy import make_messy_tables


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "customer_overview: One line per customer" in capsys.readouterr().out


def test_query_writes_parquet_output(spark, sample, tmp_path):
    output_path = str(tmp_path / "overview")
    assert main(["query", "customer_overview", sample, "--output", output_path]) == 0
    assert_matches_sql(spark.read.parquet(output_path), CUSTOMER_OVERVIEW, sample)


def test_replay_requires_a_log(tmp_path):
    with pytest.raises(SystemExit):
        main(["replay", str(tmp_path)])


def test_load_deploy_repair_replay_and_publish(spark, sample, tmp_path, capsys):
    root = str(tmp_path / "staging")
    calls_path = f"{sample}/procedure_calls.parquet"
    assert main(["load", root, sample]) == 0
    assert main(["deploy", root]) == 1
    assert main(["repair", root, "quarantine"]) == 0
    assert main(["deploy", root]) == 0
    assert (
        main(
            [
                "replay",
                root,
                "--calls",
                calls_path,
                "--procedure",
                "update_order_status",
            ]
        )
        == 0
    )
    assert main(["stream", root, "procedure_calls", calls_path]) == 0
    assert main(["publish", root]) == 0

    journal_df = Environment(spark, root).read("call_journal")
    assert (
        journal_df.count()
        == spark.read.parquet(calls_path).select("seq").distinct().count()
    )
    assert (
        spark.table("staging_inventory.flight").where("available_seats <= 0").isEmpty()
    )
    assert check_foreign_key(spark, root).isEmpty()
    capsys.readouterr()
    upcoming_flights_sql = (
        "SELECT * FROM get_upcoming_flights('2024-02-01', '2025-01-01')"
    )
    assert main(["sql", root, upcoming_flights_sql]) == 0
    assert "available_seats" in capsys.readouterr().out


def test_migrate_merge_refresh_and_report_drift(env, messy, capsys):
    tables = make_messy_tables()
    publish_tables(
        env,
        **{
            name: tables[name]
            for name in ("customer_account", "flight", "flight_order")
        },
    )
    for command in ("migrate", "merge"):
        assert (
            main([command, env.root, "flight_order", f"{messy}/drifted_orders.parquet"])
            == 0
        )
    env.refresh()
    assert_matches_sql(env.read("flight_order_migrated"), MIGRATE_TABLE, messy)
    assert_matches_sql(env.read("flight_order"), MERGE_DRIFTED_ORDERS, messy)

    assert main(["refresh-view", env.root, f"{messy}/procedure_calls.parquet"]) == 0
    assert main(["status", env.root]) == 0
    stdout = capsys.readouterr().out
    assert "new_status" in stdout and "drift: flight was redeclared" in stdout


def test_copies_table_between_environments_via_jdbc(spark, env, tmp_path):
    publish_tables(env, flight_route=make_messy_tables()["flight_route"])
    url = session_database(spark).url
    target_root = str(tmp_path / "other")
    assert main(["copy-out", env.root, "flight_route", url, "routes"]) == 0
    assert main(["copy-in", target_root, "flight_route", url, "routes"]) == 0
    copied_df = Environment(spark, target_root).read("flight_route")
    assert collect_sorted_rows(copied_df) == collect_sorted_rows(
        env.read("flight_route")
    )


def test_rejected_deploy_is_reported_without_stack_trace(spark, tmp_path, capsys):
    assert (
        main(["deploy", str(tmp_path / "prod"), "--after", str(tmp_path / "test")]) == 1
    )
    assert "not applied in test: 002" in capsys.readouterr().err
