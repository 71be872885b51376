"""Data repairs that run before or after a schema migration."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import ascii_lower, equals_normalized
from skyledger.operators.constraints import (
    any_of,
    violates_check,
    first_violated_rule,
    add_parent_flag,
)
from skyledger.operators.identity import assign_identity
from skyledger.operators.merge import salted_left_join, union_all
from skyledger.schema.spec import ColumnSpec, TableSpec, group_by_dependency_level
from skyledger.schema.tables import CUSTOMER_ACCOUNT, JOIN_DATE
from skyledger.sources.environment import Draft, Snapshot

# Canonical status values, as counted by the maintenance view and written by the procedure.
MAINTENANCE_STATUSES = ("completed", "pending")

ID_MAP = TableSpec(
    "id_map",
    "operations",
    (
        ColumnSpec("table_name", "string", required=True),
        ColumnSpec("old_id", "bigint", required=True),
        ColumnSpec("new_id", "bigint", required=True),
    ),
    key_size=2,
)

MERGED_ACCOUNTS = TableSpec(
    "merged_accounts",
    "operations",
    (*CUSTOMER_ACCOUNT.columns, ColumnSpec("survivor_id", "bigint", required=True)),
)
TABLES_BY_CUSTOMER = ("flight_order", "customer_feedback", "loyalty_membership")


def quarantine_spec(spec: TableSpec) -> TableSpec:
    """Return the quarantine table spec: all source columns plus a `reason` column."""
    columns = (
        *(ColumnSpec(c.name, c.type) for c in spec.columns),
        ColumnSpec("reason", "string"),
    )
    return TableSpec(f"{spec.name}_quarantine", "operations", columns)


def quarantine_invalid_rows(
    draft: Draft, constraint_specs: Iterable[TableSpec]
) -> None:
    """Quarantine rows that violate the checks or foreign keys in `constraint_specs`.

    A row is quarantined if it fails a check or references a missing or quarantined parent.
    Tables are processed in dependency order, so one pass per table is enough.
    """
    applicable_specs = [
        table
        for table in constraint_specs
        if draft.has(table.name) and table.has_row_rules
    ]
    for level in group_by_dependency_level(applicable_specs):
        snapshot = draft.snapshot()
        for constraint_spec in level:
            spec = snapshot.spec(constraint_spec.name)
            is_valid = F.col("reason").isNull()
            draft.split(
                _with_reason(snapshot, constraint_spec),
                is_valid,
                spec,
                quarantine_spec(spec),
            )


def _with_reason(snapshot: Snapshot, spec: TableSpec) -> DataFrame:
    df = flagged = snapshot.read(spec.name)
    orphan_conditions = []
    parent_removed_conditions = []
    for column in spec.foreign_keys:
        foreign_key = F.col(column.name)
        flag_name = f"_kept_{column.name}"
        parent_keys = _keys_with_quarantine_reason(snapshot, column.parent)
        flagged = add_parent_flag(
            flagged, foreign_key, parent_keys, flag_name, F.col("reason").isNull()
        )
        orphan_conditions.append(foreign_key.isNotNull() & F.col(flag_name).isNull())
        parent_removed_conditions.append(~F.col(flag_name))
    reason = first_violated_rule(
        {
            "check": any_of([violates_check(check) for check in spec.checks]),
            "orphan": any_of(orphan_conditions),
            "parent_removed": any_of(parent_removed_conditions),
        }
    )
    return flagged.select(*df.columns, reason.alias("reason"))


def _keys_with_quarantine_reason(snapshot: Snapshot, table: str) -> DataFrame:
    """Return a table's current and quarantined keys, with a null `reason` for current keys."""
    spec = snapshot.spec(table)
    current_keys = snapshot.read(table).select(
        spec.key, F.lit(None).cast("string").alias("reason")
    )
    quarantine_table = quarantine_spec(spec).name
    if not snapshot.has(quarantine_table):
        return current_keys
    # A key quarantined in an earlier run may have been reinserted since.
    quarantined_keys = (
        snapshot.read(quarantine_table)
        .select(spec.key, "reason")
        .dropDuplicates([spec.key])
    )
    return union_all(
        [current_keys, quarantined_keys.join(current_keys, spec.key, "left_anti")]
    )


def quarantined_rows(snapshot: Snapshot) -> DataFrame:
    """Return the `table_name`, `row_id` and `reason` of every quarantined row."""
    specs = [table.spec for table in snapshot.manifest.tables.values()]
    return union_all(
        snapshot.read(quarantine_spec(spec).name).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("row_id"),
            "reason",
        )
        for spec in specs
        if snapshot.has(quarantine_spec(spec).name)
    )


def fill_join_dates(draft: Draft) -> None:
    """Add the join date column and backfill nulls with each customer's first order date."""
    spec = draft.spec("customer_account").with_column(JOIN_DATE)
    draft.alter(spec)
    first_orders = (
        draft.read("flight_order")
        .groupBy("customer_id")
        .agg(F.min("order_date").cast("date").alias("first_order_day"))
    )
    customers = draft.read(spec.name).join(first_orders, "customer_id", "left")
    join_date = F.coalesce(JOIN_DATE.name, "first_order_day")
    draft.replace(spec, customers.withColumn(JOIN_DATE.name, join_date))


def normalize_status(status: Column) -> Column:
    """Map known maintenance statuses to their canonical values, leaving others unchanged."""
    cases = (
        F.when(equals_normalized(status, value), value)
        for value in MAINTENANCE_STATUSES
    )
    return F.coalesce(*cases, status)


def respell_maintenance_statuses(draft: Draft) -> DataFrame:
    """Rewrite the maintenance log with normalized statuses and return it with `old_status`."""
    status = F.col("maintenance_status")
    normalized = draft.read("maintenance_log").withColumns(
        {"old_status": status, "maintenance_status": normalize_status(status)}
    )
    draft.replace(draft.spec("maintenance_log"), normalized)
    return normalized


def merge_duplicate_accounts(draft: Draft) -> DataFrame:
    """Deduplicate accounts by email, keeping the account with the lowest id.

    Matching ignores ASCII case and leading or trailing spaces. Blank emails never match.
    Duplicates are archived in `merged_accounts` with their `survivor_id`, and their orders,
    reviews and memberships are reassigned to the surviving account. Returns the `table_name`,
    `row_id`, `old_customer_id` and `new_customer_id` of each deleted or reassigned row.
    """
    snapshot = draft.snapshot()
    customer_id = F.col("customer_id")
    spec = snapshot.spec(CUSTOMER_ACCOUNT.name)
    normalized = snapshot.read(spec.name).withColumn(
        "_email", ascii_lower(F.trim("email"))
    )
    accounts = normalized.where("_email != ''")
    email_groups = accounts.groupBy("_email").agg(
        F.min(customer_id).alias("survivor_id"), F.count("*")
    )
    survivors = email_groups.toDF("_email", "survivor_id", "_accounts").where(
        "_accounts > 1"
    )
    matched = salted_left_join(accounts, survivors, "_email", "customer_id")
    archive = reduce(TableSpec.with_column, spec.columns, MERGED_ACCOUNTS)
    draft.append(archive, matched.where(customer_id != F.col("survivor_id")))
    draft.alter(archive)

    bookmark = snapshot.bookmark(archive.name) if snapshot.has(archive.name) else None
    duplicates = (
        draft.appended_since(archive.name, bookmark)
        if bookmark
        else draft.read(archive.name)
    )
    id_map = duplicates.select(customer_id, "survivor_id")
    draft.delete(spec, id_map)
    affected = {spec: id_map}
    for child in (
        snapshot.spec(table) for table in TABLES_BY_CUSTOMER if snapshot.has(table)
    ):
        affected[child] = snapshot.read(child.name).join(id_map, "customer_id")
        draft.upsert(
            child, affected[child].withColumn("customer_id", F.col("survivor_id"))
        )
    return union_all(
        df.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            customer_id.alias("old_customer_id"),
            F.col("survivor_id").alias("new_customer_id"),
        )
        for table, df in affected.items()
    )


def reload_with_new_keys(
    draft: Draft, sources: Mapping[TableSpec, DataFrame]
) -> dict[TableSpec, DataFrame]:
    """Reload tables with surrogate keys numbered from 1, ordered by the old keys.

    The key mapping is recorded in `id_map`. Foreign keys between these tables are remapped, or
    set to null if the parent is missing. Returns each table's new rows with their `old_id`.
    """
    reloaded: dict[TableSpec, DataFrame] = {}
    id_maps: dict[str, DataFrame] = {}
    for spec in chain.from_iterable(group_by_dependency_level(sources)):
        source = sources[spec].withColumnRenamed(spec.key, "old_id")
        df = assign_identity(source, spec.key, ["old_id"])
        for column in (
            column for column in spec.foreign_keys if column.parent in id_maps
        ):
            parent_id_map = id_maps[column.parent].withColumnRenamed(
                "old_id", column.name
            )
            joined = df.join(parent_id_map, column.name, "left").drop(column.name)
            df = joined.withColumnRenamed("new_id", column.name)
        # Write `old_id` with the data, then drop it from the schema, to avoid a second write.
        draft.replace(spec.with_column(ID_MAP.column("old_id")), df)
        reloaded[spec] = draft.read(spec.name)
        draft.alter(spec)
        id_maps[spec.name] = reloaded[spec].select(
            "old_id", F.col(spec.key).alias("new_id")
        )
    labelled_maps = (
        id_map.withColumn("table_name", F.lit(table))
        for table, id_map in id_maps.items()
    )
    draft.replace(ID_MAP, union_all(labelled_maps))
    return reloaded


def compact(draft: Draft, tables: Iterable[str]) -> None:
    """Compact each table with upserts or multiple folders into one folder, sorted by key."""
    snapshot = draft.snapshot()
    for table in tables:
        spec = snapshot.spec(table)
        manifest_entry = snapshot.manifest.tables[table]
        if manifest_entry.patches or len(manifest_entry.folders) > 1:
            draft.replace(spec, snapshot.read(table).orderBy(spec.keys))
