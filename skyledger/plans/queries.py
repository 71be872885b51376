"""Release and repair jobs, exposed as queries over a folder of exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.conform import summarize_schema_drift, find_rollback_losses
from skyledger.operators.constraints import find_check_violations
from skyledger.operators.merge import union_all
from skyledger.plans import drifted, migrations, preflight, release, repairs
from skyledger.plans.baseline import load_exports, build_inventory
from skyledger.plans.rehearsal import rehearse
from skyledger.plans.steps import RowsInTheWay
from skyledger.schema.spec import ColumnSpec
from skyledger.schema.tables import (
    BASELINE,
    CUSTOMER_ACCOUNT,
    DECLARED,
    EXPORTED,
    FLIGHT,
    FLIGHT_ORDER,
    LINKED_TABLES,
    ORDER_AUDIT_LOG,
    PROMOTIONS,
    SEATS_POSITIVE,
)
from skyledger.schema.views import BASELINE_DEFINITIONS, CUSTOMER_ORDERS
from skyledger.sources.catalog import catalog_name, register_in_catalog
from skyledger.sources.environment import Environment
from skyledger.sources.exports import Exports, validate_schema
from skyledger.sources.jdbc import Database, session_database
from skyledger.sources.scratch import new_scratch_path, scratch_scope
from skyledger.sources.trial import create_trial_environment
from skyledger.writes.calls import apply_calls
from skyledger.writes.inserts import run_inserts

DRIFTED_ORDERS = "drifted_orders"

# A lossy schema change: rounds totals to whole units and drops the ticket quantity.
COARSE_ORDERS = FLIGHT_ORDER.without_columns("ticket_quantity").with_column(
    ColumnSpec("total_amount", "decimal(10,0)")
)


def deploy_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new environment, register it in the catalog, and return table and view row counts."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports)
    load_exports(env, exports)
    register_in_catalog(env)
    return build_inventory(env).drop("column_count")


def views_follow_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Register the views in the catalog, apply all procedure calls, then read the views by name."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports)
    views = [d for d in BASELINE_DEFINITIONS if d.is_view]
    schema = BASELINE | {FLIGHT.name: DECLARED[FLIGHT.name]}
    load_exports(env, exports, [schema[table] for table in LINKED_TABLES], views)
    register_in_catalog(env)
    with scratch_scope(spark), env.change("apply calls") as draft:
        apply_calls(draft, exports.read("procedure_calls"))
    return union_all(
        spark.table(catalog_name(env, view)).withColumns(
            {"view_name": F.lit(view.name), "row_id": F.col(view.key)}
        )
        for view in views
    ).select(
        *(
            "view_name",
            "row_id",
            "status",
            "total_amount",
            "average_rating",
            "feedback_count",
        ),
        *("maintenance_count", "completed_maintenance"),
    )


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and load all ten tables, and list each catalog column with its non-null count."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports)
    specs = [*BASELINE.values(), PROMOTIONS]
    load_exports(env, exports, specs, definitions=())
    register_in_catalog(env)

    stats_dfs = []
    for spec in specs:
        df = spark.table(catalog_name(env, spec))
        column_stats = [
            F.struct(
                F.lit(spec.namespace).alias("namespace_name"),
                F.lit(spec.name).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
                F.count(name).alias("value_count"),
            )
            for name, data_type in df.dtypes
        ]
        stats_dfs.append(
            df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
        )
    return union_all(stats_dfs)


def create_promotions_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the promotions table, load it from the export and the insert log, and read it back."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports)
    load_exports(env, exports, [PROMOTIONS], definitions=())
    with scratch_scope(spark), env.change("insert promotions") as draft:
        run_inserts(draft, exports.read("insert_statements"), only=[PROMOTIONS.name])
    register_in_catalog(env)
    promotions_df = spark.table(catalog_name(env, PROMOTIONS))
    validate_schema(promotions_df, PROMOTIONS)
    return promotions_df


def add_join_date_column(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customers, add a nullable `join_date` without rewriting files, and return them."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports)
    load_exports(env, exports, [CUSTOMER_ACCOUNT], definitions=())
    with env.change("add join_date") as draft:
        migrations.ADD_JOIN_DATE.apply(draft)
    return env.read(CUSTOMER_ACCOUNT.name)


def add_seats_check(spark: SparkSession, folder: str) -> DataFrame:
    """Try to add the positive-seats check constraint and return any flights that violate it."""
    env = create_trial_environment(Exports(spark, folder), FLIGHT.name, schema=BASELINE)
    try:
        with env.change("add the seats check") as draft:
            migrations.ADD_SEATS_CHECK.apply(draft)
    except RowsInTheWay as error:
        violations_df = error.rows
    else:
        violations_df = find_check_violations(env.read(FLIGHT.name), SEATS_POSITIVE)
    return violations_df.select("flight_id", "available_seats", "rule_name")


def build_and_undo_release(spark: SparkSession, folder: str) -> DataFrame:
    """Apply and roll back the customer, order and promotion migrations; return per-stage counts."""
    exports = Exports(spark, folder)
    result = rehearse(
        create_trial_environment(exports),
        exports,
        [CUSTOMER_ACCOUNT, FLIGHT_ORDER],
        [CUSTOMER_ORDERS],
        migrations.up_to("005"),
    )
    return result.stages.select("stage", "object_name", "column_count", "row_count")


def deploy_release(spark: SparkSession, folder: str) -> DataFrame:
    """Deploy the release to a populated environment and return the state of each migration."""
    return release.release_status(_create_deployed_environment(spark, folder)).drop(
        "description"
    )


def undo_release(spark: SparkSession, folder: str, down_to: str = "004") -> DataFrame:
    """Deploy the release, roll back through `down_to`, and return the state of each migration."""
    env = _create_deployed_environment(spark, folder)
    release.undo(env, down_to)
    return release.release_status(env).drop("description")


def release_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the pre-release report of key changes, schema drift and check violations."""
    exports = Exports(spark, folder)
    tables = ("flight_order", "customer_feedback", "discount_code", "flight")
    return preflight.write_check_report(
        create_trial_environment(exports, *tables, schema=BASELINE),
        FLIGHT_ORDER.name,
        exports.read_as_found(DRIFTED_ORDERS).drop(drifted.ROW_NO.name),
        reports=new_scratch_path(spark, "reports"),
        run=spark.sparkContext.applicationId,
    )


def dry_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count primary key, foreign key and check constraint violations without writing any data."""
    exports = Exports(spark, folder)
    table_dfs = dict(zip(LINKED_TABLES, exports.read_all(*LINKED_TABLES)))
    drifted_df = exports.read_as_found(DRIFTED_ORDERS)
    constrained_specs = (
        DECLARED[name] for name in table_dfs if DECLARED[name].has_row_rules
    )
    return union_all(
        [
            *(
                preflight.dry_run(spec.name, table_dfs[spec.name], spec, table_dfs)
                for spec in constrained_specs
            ),
            preflight.dry_run(DRIFTED_ORDERS, drifted_df, FLIGHT_ORDER, table_dfs),
            preflight.dry_run_key(DRIFTED_ORDERS, drifted_df, FLIGHT_ORDER.key),
        ]
    )


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the schema drift and invalid row count for each column of the drifted orders."""
    drifted_df = (
        Exports(spark, folder).read_as_found(DRIFTED_ORDERS).drop(drifted.ROW_NO.name)
    )
    return summarize_schema_drift(drifted_df, FLIGHT_ORDER).drop("unmatched_rows")


def change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that were added, removed or changed in the drifted environment."""
    exports = Exports(spark, folder)
    orders_df = exports.read(FLIGHT_ORDER.name)
    drifted_df = exports.read_as_found(DRIFTED_ORDERS)
    return drifted.diff_copy(orders_df, drifted_df, FLIGHT_ORDER)


def migrate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the drifted orders to the declared types and return the rows that convert."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports)
    with env.change("migrate the drifted orders") as draft:
        drifted.migrate_copy(draft, exports.read_as_found(DRIFTED_ORDERS), FLIGHT_ORDER)
    return env.read(drifted.migrated_spec(FLIGHT_ORDER).name)


def merge_drifted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest valid row per order from the drifted environment and return all orders."""
    exports = Exports(spark, folder)
    env = create_trial_environment(
        exports, FLIGHT_ORDER.name, CUSTOMER_ACCOUNT.name, FLIGHT.name
    )
    with scratch_scope(spark), env.change("merge the drifted orders") as draft:
        drifted.merge_copy(
            draft, exports.read_as_found(DRIFTED_ORDERS), FLIGHT_ORDER.name
        )
    return env.read(FLIGHT_ORDER.name)


def orders_lost_by_undo(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that would lose data if migrated to `COARSE_ORDERS` and rolled back."""
    orders_df = Exports(spark, folder).read(FLIGHT_ORDER.name)
    return find_rollback_losses(orders_df, FLIGHT_ORDER, COARSE_ORDERS).select(
        "stored.order_id",
        "stored.total_amount",
        F.col("restored.total_amount").alias("restored_amount"),
        "lost_columns",
    )


def quarantine_broken_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows to satisfy all checks and foreign keys, and return them with the reason."""
    env = create_trial_environment(
        Exports(spark, folder), *LINKED_TABLES, schema=BASELINE
    )
    with env.change("quarantine broken rows") as draft:
        repairs.quarantine_invalid_rows(draft, DECLARED.values())
    return repairs.quarantined_rows(env)


def backfill_join_date(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill `join_date` with each customer's first order date and return the customers."""
    env = create_trial_environment(
        Exports(spark, folder), CUSTOMER_ACCOUNT.name, FLIGHT_ORDER.name
    )
    with env.change("fill join dates") as draft:
        repairs.fill_join_dates(draft)
    return env.read(CUSTOMER_ACCOUNT.name)


def normalize_maintenance_status(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize maintenance statuses and return each log entry's old and new status."""
    env = create_trial_environment(Exports(spark, folder), "maintenance_log")
    with env.change("respell maintenance statuses") as draft:
        normalized_df = repairs.respell_maintenance_statuses(draft)
    return normalized_df.select(
        "log_id", "flight_id", "old_status", "maintenance_status"
    )


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate accounts by email and return the removed accounts and reassigned rows."""
    tables = (CUSTOMER_ACCOUNT.name, *repairs.TABLES_BY_CUSTOMER)
    env = create_trial_environment(Exports(spark, folder), *tables, schema=EXPORTED)
    with env.change("merge duplicate accounts") as draft:
        return repairs.merge_duplicate_accounts(draft)


def rekey_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Reload orders and audit rows with new surrogate keys and return the old-to-new ID mapping."""
    exports = Exports(spark, folder)
    env = create_trial_environment(exports)
    specs = (FLIGHT_ORDER, ORDER_AUDIT_LOG)
    with env.change("reload orders with new keys") as draft:
        reloaded_dfs = repairs.reload_with_new_keys(
            draft, {s: exports.read(s.name) for s in specs}
        )
    return union_all(
        df.select(
            F.lit(spec.name).alias("table_name"),
            "old_id",
            F.col(spec.key).alias("new_id"),
            F.col("order_id").alias("new_order_id"),
        )
        for spec, df in reloaded_dfs.items()
    )


def copy_orders_through_database(
    spark: SparkSession, folder: str, url: str | None = None, table: str | None = None
) -> DataFrame:
    """Write the orders to a new database table over JDBC and read them back."""
    database = Database(url) if url else session_database(spark)
    table = table or f"{FLIGHT_ORDER.name}_{uuid.uuid4().hex[:12]}"
    database.write(Exports(spark, folder).read(FLIGHT_ORDER.name), FLIGHT_ORDER, table)
    return database.read(spark, FLIGHT_ORDER, table)


def _create_deployed_environment(spark: SparkSession, folder: str) -> Environment:
    tables = (CUSTOMER_ACCOUNT.name, FLIGHT_ORDER.name, FLIGHT.name)
    env = create_trial_environment(Exports(spark, folder), *tables, schema=BASELINE)
    with env.change("define the customer orders view") as draft:
        draft.define(CUSTOMER_ORDERS)
    release.deploy(env)
    return env
