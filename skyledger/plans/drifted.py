"""Ingest a drifted copy of a table: one altered manually and stored without constraints.

Such a copy has no reliable key, so rows are identified by `row_no`, where higher is newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.conversion import convert
from skyledger.functions.text import quote
from skyledger.operators.conform import conform_to_schema
from skyledger.operators.constraints import (
    any_of,
    violates_check,
    first_violated_rule,
    add_parent_flag,
)
from skyledger.operators.merge import diff_rows, latest_per_key, upsert_columns
from skyledger.schema.spec import ColumnSpec, TableSpec
from skyledger.sources.environment import Draft
from skyledger.sources.scratch import materialize

ROW_NO = ColumnSpec("row_no", "bigint", required=True)


def migrated_spec(spec: TableSpec) -> TableSpec:
    """Return the spec for a migrated copy: declared types, no constraints, keyed by `row_no`."""
    columns = (
        ROW_NO,
        *(ColumnSpec(column.name, column.type) for column in spec.columns),
    )
    return TableSpec(f"{spec.name}_migrated", "operations", columns)


def rejected_rows_spec(spec: TableSpec, job: str) -> TableSpec:
    """Return the spec for a job's rejected rows table.

    `misfits` lists the columns that failed conversion, and `original` holds the source row as JSON.
    """
    detail_cols = (
        ColumnSpec(name, "string") for name in ("reason", "misfits", "original")
    )
    return TableSpec(
        f"{spec.name}_refused_by_{job}", "operations", (ROW_NO, *detail_cols)
    )


def migrate_copy(draft: Draft, copy_df: DataFrame, spec: TableSpec) -> None:
    """Rewrite the copy with the declared types, quarantining rows that fail conversion."""
    has_type_error = F.col("misfits").isNotNull()
    converted = conform_to_schema(copy_df, spec, _source_columns(copy_df)).withColumns(
        {
            "reason": F.when(has_type_error, "type"),
            "original": _original_json_if(has_type_error),
        }
    )
    rejected_spec = rejected_rows_spec(spec, "migration")
    draft.drop(rejected_spec.name)
    draft.split(converted, ~has_type_error, migrated_spec(spec), rejected_spec)


def merge_copy(draft: Draft, copy_df: DataFrame, table: str) -> None:
    """Upsert the copy's latest valid row per key into a table, and quarantine invalid rows.

    Columns missing from the copy keep their existing values. No rows are deleted.
    """
    snapshot = draft.snapshot()
    spec = snapshot.spec(table)
    if spec.unique:
        raise ValueError(f"merging by key cannot keep {table}.{spec.unique} unique")

    # Check foreign keys before converting, so only one representation of each row is shuffled.
    flagged, fk_violations = copy_df, []
    for column in (
        column for column in spec.foreign_keys if column.name in copy_df.columns
    ):
        key = convert(
            F.col(column.name), dict(copy_df.dtypes)[column.name], column
        ).value
        flag_col = f"_has_{column.name}"
        flagged = add_parent_flag(flagged, key, snapshot.read(column.parent), flag_col)
        fk_violations.append(key.isNotNull() & F.col(flag_col).isNull())
    converted = conform_to_schema(
        flagged,
        spec,
        [*_source_columns(copy_df), any_of(fk_violations).alias("dangles")],
    )
    reason = first_violated_rule(
        {
            "type": F.col("misfits").isNotNull(),
            "not_null": any_of(
                [F.col(c.name).isNull() for c in spec.columns if c.required]
            ),
            "check": any_of([violates_check(check) for check in spec.checks]),
            "foreign_key": F.col("dangles"),
        }
    )
    validated = materialize(
        converted.withColumns(
            {"reason": reason, "original": _original_json_if(reason.isNotNull())}
        )
    )

    common_cols = [name for name in spec.names if name in copy_df.columns]
    valid = validated.where(F.col("reason").isNull()).select(ROW_NO.name, *common_cols)
    latest = latest_per_key(valid, [spec.key], ROW_NO.name).drop(ROW_NO.name)
    draft.replace(spec, upsert_columns(snapshot.read(table), latest, spec.key))
    draft.replace(
        rejected_rows_spec(spec, "merge"), validated.where(F.col("reason").isNotNull())
    )


def diff_copy(table_df: DataFrame, copy_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys that the copy's latest rows add, remove or change, with the changed columns.

    String columns declared as another type are parsed to that type; an unparseable string differs
    from every value. Numbers are compared without rounding.
    """
    keyed = copy_df.where(F.col(spec.key).isNotNull())
    before = table_df
    after = latest_per_key(keyed, [spec.key], ROW_NO.name)
    for name, dtype in copy_df.dtypes:
        if name in spec.names and dtype == "string" != spec.column(name).spark_type:
            value, error = convert(F.col(name), dtype, spec.column(name))
            before = before.withColumn(name, _parse_result(F.col(name), F.lit(True)))
            after = after.withColumn(name, _parse_result(value, error.isNull()))
    return diff_rows(before, after, spec.key)


def _parse_result(value: Column, is_parseable: Column) -> Column:
    return F.struct(value.alias("value"), is_parseable.alias("is_readable"))


def _source_columns(copy_df: DataFrame) -> list[Column]:
    return [
        F.col(ROW_NO.name),
        F.struct(*map(quote, copy_df.columns)).alias("original"),
    ]


def _original_json_if(is_rejected: Column) -> Column:
    return F.when(is_rejected, F.to_json("original"))
