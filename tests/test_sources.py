"""Test exports, environments, scratch storage, catalog registration and JDBC."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger.plans.repairs import compact
from skyledger.reports.queries import get_customer_flight_history, loyalty_points
from skyledger.schema import views
from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.schema.tables import FLIGHT_ORDER
from skyledger.sources import environment
from skyledger.sources.catalog import (
    catalog_name,
    register_in_catalog,
    register_in_session,
)
from skyledger.sources.environment import ConcurrentWrite, Environment
from skyledger.sources.exports import Exports, SchemaMismatch
from skyledger.sources.files import Location
from skyledger.sources.jdbc import session_database
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.trial import create_trial_environment
from skyledger.sources.values import literal_rows
from tests.building import timestamp_at, publish_tables, make_df
from tests.comparing import collect_sorted_rows

NOTES_SPEC = TableSpec(
    "notes", "sales", (ColumnSpec("id", "bigint"), ColumnSpec("note", "string"))
)


def make_notes_df(spark, *rows):
    return literal_rows(spark, rows, NOTES_SPEC.ddl)


def test_export_with_wrong_type_or_missing_column_is_rejected(spark, tmp_path):
    routes = pa.table({"routeid": [1], "departure_city": ["A"], "distance": ["far"]})
    pq.write_table(routes, tmp_path / "flight_route.parquet")
    with pytest.raises(
        SchemaMismatch, match="arrival_city is missing, distance is retyped"
    ):
        Exports(spark, str(tmp_path)).read("flight_route")


def test_patch_merging_and_compaction_preserve_upserts_and_deletes(
    spark, env, monkeypatch
):
    monkeypatch.setattr(environment, "MAX_PATCHES", 2)
    with env.change("start") as draft:
        draft.append(
            NOTES_SPEC, make_notes_df(spark, (1, "a"), (2, "b"), (3, "c"), (9, "z"))
        )
    with env.change("edit") as draft:
        draft.upsert(NOTES_SPEC, make_notes_df(spark, (1, None), (4, "d")))
        draft.delete(NOTES_SPEC, make_notes_df(spark, (2, None), (4, None), (9, None)))
        draft.upsert(NOTES_SPEC, make_notes_df(spark, (2, "again")))
        draft.upsert(NOTES_SPEC, make_notes_df(spark, (2, "and again")))
    expected = [(1, None), (2, "and again"), (3, "c")]
    assert collect_sorted_rows(env.read("notes")) == expected
    assert len(env.manifest.tables["notes"].patches) == 2
    assert env.largest_key("notes") == 9

    with env.change("compact") as draft:
        compact(draft, ["notes"])
    assert collect_sorted_rows(Environment(spark, env.root).read("notes")) == expected
    assert not env.manifest.tables["notes"].patches
    assert Environment(spark, env.root, version=1).read("notes").count() == 4


def test_failed_write_leaves_all_draft_tables_unpublished(spark, env):
    failing_df = spark.range(1).withColumn("note", F.raise_error("made to fail"))
    with pytest.raises(Exception, match="made to fail"), env.change(
        "two tables"
    ) as draft:
        draft.append(FLIGHT_ORDER, make_df(spark, "flight_order", [{}]))
        draft.append(NOTES_SPEC, failing_df)
    assert not Environment(spark, env.root).manifest.tables


def test_second_concurrent_writer_is_rejected(spark, env):
    concurrent_env = Environment(spark, env.root)
    with env.change("first") as draft:
        draft.create(NOTES_SPEC)
    with pytest.raises(ConcurrentWrite), concurrent_env.change("second") as draft:
        draft.create(FLIGHT_ORDER)
    assert list(Environment(spark, env.root).manifest.tables) == ["notes"]


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file, *_ = materialize(spark.range(3)).inputFiles()
        assert Location(spark, scoped_file).exists()
    assert not Location(spark, scoped_file).exists()
    assert outer_df.count() == 3


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), Location(
        spark, str(tmp_path)
    ).temporary_folder():
        pass
    assert tmp_path.exists()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


@pytest.fixture
def bookings(env):
    orders = [
        {"order_id": 1, "customer_id": 7, "flight_id": 1, "order_date": None},
        {
            "order_id": 2,
            "customer_id": 7,
            "flight_id": 1,
            "order_date": timestamp_at(days=2),
        },
        {
            "order_id": 3,
            "customer_id": 7,
            "flight_id": 2,
            "order_date": timestamp_at(days=1),
        },
        {"order_id": 4, "customer_id": 7, "flight_id": None},
        {"order_id": 5, "customer_id": 8, "flight_id": 1},
        {"order_id": 6, "customer_id": None, "flight_id": 1},
    ]
    flights = [
        {"flight_id": n, "departure_time": timestamp_at(days=n)} for n in (1, 2, 3)
    ]
    return publish_tables(
        env, flight_order=orders, flight=flights, customer_account=[{"customer_id": 7}]
    )


@pytest.mark.parametrize(
    ("invocation", "ids"),
    [
        ("get_customer_flight_history(7)", [3, 2, 1]),
        ("get_customer_flight_history(99)", []),
        ("get_customer_flight_history(NULL)", []),
        ("get_upcoming_flights('2024-02-02', '2024-02-03')", [1, 2]),
        ("get_upcoming_flights('2024-02-03', '2024-02-02')", []),
        ("get_upcoming_flights(NULL, '2024-02-03')", []),
    ],
)
def test_table_functions(spark, bookings, invocation, ids):
    register_in_session(bookings, views.CUSTOMER_FLIGHT_HISTORY, views.UPCOMING_FLIGHTS)
    assert [row[0] for row in spark.sql(f"SELECT * FROM {invocation}").collect()] == ids


def test_catalog_reflects_appends_upserts_and_drops(spark, bookings, tmp_path):
    with bookings.change("define") as draft:
        draft.create(NOTES_SPEC)
        draft.define(views.CUSTOMER_ORDERS)
        draft.define(views.CUSTOMER_FLIGHT_HISTORY)
    register_in_catalog(bookings)
    order_df = make_df(spark, "flight_order", [{"order_id": 9, "customer_id": 7}])
    assert spark.table("test_sales.customer_orders_view").count() == 4
    with Environment(spark.newSession(), bookings.root).change(
        "one more order"
    ) as draft:
        draft.append(FLIGHT_ORDER, order_df)
    assert spark.table("test_sales.customer_orders_view").count() == 5
    assert spark.table("test_sales.notes").isEmpty()
    spark.sql("USE test_sales")
    try:
        spark.sql("DROP TEMPORARY FUNCTION IF EXISTS get_customer_flight_history")
        assert spark.sql("SELECT * FROM get_customer_flight_history(7)").count() == 3
    finally:
        spark.sql("USE default")

    bookings.refresh()
    for status in ("first", "second"):
        with bookings.change("edit") as draft:
            draft.upsert(FLIGHT_ORDER, order_df.withColumn("status", F.lit(status)))
            draft.delete(
                FLIGHT_ORDER, make_df(spark, "flight_order", [{"order_id": 1}])
            )
            draft.drop(NOTES_SPEC.name)
            draft.drop(views.CUSTOMER_FLIGHT_HISTORY.name)
    assert collect_sorted_rows(
        spark.table("test_sales.flight_order")
    ) == collect_sorted_rows(bookings.read("flight_order"))
    assert (
        spark.table("test_sales.customer_orders_view")
        .where("status = 'second'")
        .count()
        == 1
    )
    assert not spark.catalog.tableExists("test_sales.notes")
    assert not spark.catalog.functionExists("test_sales.get_customer_flight_history")
    backing_tables_df = spark.sql(
        "SHOW TABLES IN test_sales LIKE 'flight_order_*'"
    ).where("NOT isTemporary")
    assert backing_tables_df.count() == 2
    with pytest.raises(ValueError, match="doesn't belong"):
        register_in_catalog(
            publish_tables(
                Environment(spark, f"{tmp_path}/other/test"), flight_order=[]
            )
        )


def test_trial_environments_have_distinct_catalog_names(spark, sample, messy):
    trial_envs = [
        create_trial_environment(Exports(spark, folder), "flight")
        for folder in (sample, messy)
    ]
    for trial_env in trial_envs:
        register_in_catalog(trial_env)
    for trial_env in trial_envs:
        catalog_df = spark.table(catalog_name(trial_env, trial_env.spec("flight")))
        assert catalog_df.count() == trial_env.read("flight").count()


@pytest.mark.parametrize("customer", [7, 25, None])
def test_flight_history_sql_function_matches_python_api(spark, messy, capsys, customer):
    python_df = get_customer_flight_history(spark, messy, customer)
    sql_df = spark.sql(
        f"SELECT * FROM get_customer_flight_history({customer or 'NULL'})"
    )
    assert (sql_df.dtypes, collect_sorted_rows(sql_df)) == (
        python_df.dtypes,
        collect_sorted_rows(python_df),
    )
    sql_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_loyalty_points_use_environment_specific_multipliers(spark, env):
    silver_program = {"program_name": "Silver", "points_multiplier": Decimal("3.00")}
    orders = [
        {"customer_id": 1, "status": "Confirmed", "total_amount": Decimal("10.50")}
    ]
    publish_tables(
        env,
        customer_account=[{}],
        flight_order=orders,
        loyalty_program=[silver_program],
    )
    assert collect_sorted_rows(
        loyalty_points(spark, env.root).select("base_points", "points")
    ) == [(10, 30)]


@pytest.fixture(scope="module")
def database(spark):
    """Return an embedded database private to this process."""
    return session_database(spark)


def test_jdbc_round_trip_preserves_edge_case_values_and_reads_in_parallel(
    spark, database
):
    edge_case_rows = [
        {"order_id": -(2**62), "status": "", "total_amount": Decimal("-99999999.99")},
        {"order_id": 0},
        {
            "order_id": 5,
            "status": " 🛫 é'\n ",
            "order_date": timestamp_at(microseconds=999_999),
        },
        {
            "order_id": 2**62,
            "order_date": timestamp_at(days=-40_000),
            "ticket_quantity": -(2**31),
        },
    ]
    orders_df = make_df(spark, "flight_order", edge_case_rows)
    database.write(orders_df, FLIGHT_ORDER, "odd_orders")
    jdbc_df = database.read(spark, FLIGHT_ORDER, "odd_orders")
    assert collect_sorted_rows(jdbc_df) == collect_sorted_rows(orders_df)
    assert jdbc_df.select(F.spark_partition_id()).distinct().count() > 1


def test_jdbc_write_retries_with_overwrite_after_duplicate_rows(
    spark, database, monkeypatch
):
    original_save = DataFrameWriter.save
    save_modes = []

    def save_twice_on_first_call(writer, mode):
        save_modes.append(mode)
        original_save(writer, mode=mode)
        if len(save_modes) == 1:
            original_save(writer, mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    database.write(make_df(spark, "flight_order", [{}]), FLIGHT_ORDER, "doubled")
    assert save_modes == ["errorifexists", "overwrite"]
    assert database.read(spark, FLIGHT_ORDER, "doubled").count() == 1


def test_jdbc_write_does_not_overwrite_existing_table(spark, database):
    database.write(make_df(spark, "flight_order", []), FLIGHT_ORDER, "taken")
    with pytest.raises(Exception, match="already exists"):
        database.write(make_df(spark, "flight_order", [{}]), FLIGHT_ORDER, "taken")
    assert database.read(spark, FLIGHT_ORDER, "taken").isEmpty()
